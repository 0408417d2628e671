"""Tests that the rare-word license index matches a brute-force scan of every template at every position."""

import math
import random
import re

import pytest

from leasemill.llm.license_templates import BASE_TEMPLATES, TEMPLATES, LicenseTemplate
from leasemill.llm.licenses import find_licenses
from leasemill.llm.queries import license_report
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    ascii_lower,
    make_documents_df,
    generate_text,
    load_sample_rows,
    write_documents,
)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_matches(text, templates=TEMPLATES, max_shift=6):
    words, matches = words_of(text), []

    def occurs_near(phrase, position):
        return any(
            words[i : i + len(phrase)] == phrase
            for i in range(max(position - max_shift, 0), position + max_shift + 1)
        )

    for template_index, template in enumerate(templates):
        template_words, phrases = words_of(template.text), list(
            map(words_of, template.key_phrases or [template.text])
        )
        offsets = [
            next(
                i
                for i in range(len(template_words))
                if template_words[i : i + len(phrase)] == phrase
            )
            for phrase in phrases
        ]
        for position in [i for i, word in enumerate(words) if word == phrases[0][0]]:
            start = position - offsets[0]
            n_matched = sum(
                occurs_near([word], start + offset)
                for offset, word in enumerate(template_words)
            )
            has_key_phrases = all(
                occurs_near(phrase, start + offset)
                for phrase, offset in zip(phrases, offsets, strict=True)
            )
            if (
                words[position:][: len(phrases[0])] == phrases[0]
                and has_key_phrases
                and n_matched >= math.ceil(4 * len(template_words) / 5)
            ):
                matches.append(
                    (
                        position,
                        template_index,
                        {
                            "label": template.label,
                            "start": position,
                            "score": n_matched / len(template_words),
                        },
                    )
                )
    return [match for *_, match in sorted(matches)]


def damaged_notice(seed):
    """Generate a synthetic license notice with random word deletions, substitutions and insertions."""
    rng = random.Random(seed)
    words = rng.choice(
        [template for template in TEMPLATES if template.key_phrases]
    ).text.split()
    for _ in range(rng.randint(0, 5)):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            seed, rng.randint(0, 4)
        ).split() or ["-"]
    return " ".join(words)


def test_fuzzy_license_detection_matches_reference(spark):
    rows = (
        make_document_rows(
            [
                *map(damaged_notice, range(300)),
                *[template.text for template in TEMPLATES],
            ]
        )
        + EDGE_CASE_ROWS
    )
    expected = [
        (doc_id, "mine", len(words_of(text)), reference_matches(text))
        for doc_id, text, *_ in rows
    ]
    assert sum(match["score"] < 1 for *_, matches in expected for match in matches) > 30
    licenses_df = find_licenses(
        make_documents_df(spark, rows).withColumnRenamed("count", "licenses")
    )
    assert_rows(licenses_df.select("doc_id", "start", "licenses.*"), expected)


def test_license_report_matches_reference(spark, tmp_path):
    phrases = ["CC-BY cc\nby, cc by", "all rights", "reserved", "écc by"]
    phrases += [
        "All  Rights_Reserved; general public license",
        "under the GNU General Public License, version 3.",
    ]
    rows = load_sample_rows() + make_document_rows(phrases, 5000) + EDGE_CASE_ROWS
    expected = []
    for doc_id, text, *_ in rows:
        base_matches, all_matches = reference_matches(
            text, BASE_TEMPLATES
        ), reference_matches(text)
        start_bounds = [
            agg((match["start"] for match in base_matches), default=None)
            for agg in (min, max)
        ]
        labels = [
            ",".join(sorted({match["label"] for match in matches}))
            for matches in (base_matches, all_matches)
        ]
        max_score = max((match["score"] for match in all_matches), default=0.0)
        expected.append(
            (
                doc_id,
                len(words_of(text)),
                len(base_matches),
                *start_bounds,
                *labels,
                max_score,
            )
        )
    assert {"mit", "apache-2.0", "gpl,gpl-3.0", "cc-by", "gpl,reserved"} <= {
        row[6] for row in expected
    }
    assert_rows(license_report(spark, write_documents(tmp_path, rows)), expected)


def test_key_phrases_are_mandatory(spark):
    texts = [
        f"Licensed under the Apache License, Version {version}"
        for version in ("2.0", "1.0")
    ]
    labels_df = find_licenses(
        make_documents_df(spark, make_document_rows(texts))
    ).select("doc_id", "licenses.matches.label")
    assert_rows(labels_df, [(0, ["apache-2.0"]), (1, [])])
    with pytest.raises(ValueError):
        find_licenses(
            make_documents_df(spark, []),
            [LicenseTemplate("own", "free for all", ("for nobody",))],
        )


def test_empty_table(spark):
    assert_rows(find_licenses(make_documents_df(spark, [])), [])
