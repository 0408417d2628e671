"""Default license templates used for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice and the key phrases that must match exactly. With no key phrases, the whole text must match."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Generic phrases that identify a license family.
BASE_TEMPLATES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)

# GNU licenses as (label, name, version).
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Opening passages of license texts and common one-line notices.
_NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate("mit", "released under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission",
        ("endorse or promote",),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear",
        ("with or without fee", "provided that"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    *[
        LicenseTemplate(label, f"{name}, version {version}")
        for label, name, version in _GNU_LICENSES
    ],
    *[
        LicenseTemplate(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published by the "
            f"Free Software Foundation, either version {version} of the License",
            (name, f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
    ],
    *[
        LicenseTemplate(f"cc-{abbreviation.lower()}-{version}", f"{name} {version}")
        for abbreviation, full_name in _CREATIVE_COMMONS_LICENSES.items()
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
        for version in ("3.0", "4.0")
    ],
)

_SPDX_TAGS = tuple(
    LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
    for label in dict.fromkeys(notice.label for notice in _NOTICES)
)

TEMPLATES = (*BASE_TEMPLATES, *_NOTICES, *_SPDX_TAGS)
