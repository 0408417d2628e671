"""Lenient per-page parser for HTML extraction. Spark's built-in XPath functions accept only well-formed XML.

A selector is a chain of ``/tag`` and ``//tag`` steps, each with an optional ``[position]`` or
``[@attribute='value']`` predicate, ending in ``/text()`` or ``/@attribute``.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from html import escape, unescape
from html.entities import html5

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NAME_PATTERN = r"[A-Za-z][\w-]*"
_STEP_PATTERN = re.compile(
    rf"""(//?)({_NAME_PATTERN})(?:\[([1-9][0-9]*)\]|\[@({_NAME_PATTERN})=('[^']*'|"[^"]*")\])?"""
)
_SELECTOR_PATTERN = re.compile(
    rf"(?P<steps>(?:{_STEP_PATTERN.pattern})+)/(?:text\(\)|@(?P<attribute>{_NAME_PATTERN}))"
)

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)
       | <(script|style)(?=[\s/>])({_TAG_BODY_PATTERN})>(.*?)(?:</\2(?=[\s/>])[^>]*>?|\Z)
       | <(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>
       | <!(?=--).*?(?:-->|\Z) | <[!?/][^>]*>? | <.*""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_SELF_CLOSING_SUFFIXES = (" /", '"/', "'/")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&(#\w+;?|[A-Za-z0-9]++(?:;|(?!=)))")
_OVERLONG_CHARREF_PATTERN = re.compile(r"(?<=&#)[0-9]{9,}")

# Element categories from the HTML standard, and the open elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6
    header hr li main menu nav ol p pre section table ul""".split()
)
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_BLOCK_TAGS, ("p",)),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
    "li": ("p", "li"),
    "option": ("option",),
    "a": ("a",),
    "body": ("head",),
}

# Step: (path prefix, axis, tag, position or 0, attribute name or '', attribute value).
# Selector: (steps, attribute to extract or '' for text).
Step = tuple[str, str, str, int, str, str]
Selector = tuple[list[Step], str]


def parse_selector(path: str) -> Selector:
    """Validate a selector and split it into steps. Raise ``ValueError`` for unsupported syntax."""
    match = _SELECTOR_PATTERN.fullmatch(path)
    if not match:
        raise ValueError(f"unsupported selector: {path!r}")
    steps = []
    for step in _STEP_PATTERN.finditer(match["steps"]):
        axis, tag, position, name, value = step.groups("")
        steps.append(
            (
                path[: step.end()],
                axis,
                tag.lower(),
                int(position or 0),
                name.lower(),
                value[1:-1],
            )
        )
    return steps, (match["attribute"] or "").lower()


def _unescape_html(text: str) -> str:
    """Decode HTML entities.

    Python rejects overlong numeric references, so they are truncated to eight significant digits, which is still
    outside the Unicode range.
    """
    if "&#" in text:
        text = _OVERLONG_CHARREF_PATTERN.sub(
            lambda match: match[0].lstrip("0")[:8] or "0", text
        )
    return unescape(text)


def _decode_entity(entity: re.Match) -> str:
    return (
        _unescape_html(entity[0])
        if entity[1].startswith("#")
        else html5.get(entity[1], entity[0])
    )


def _get_attribute(tag_body: str, attribute: str) -> str | None:
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_PATTERN.findall(
        tag_body
    ):
        if name.lower() == attribute:
            value = double_quoted or single_quoted or unquoted
            # Unlike in text, '&copy=1' and '&region' in an attribute are query parameters, not entities.
            return (
                _ATTRIBUTE_ENTITY_PATTERN.sub(_decode_entity, value)
                if "&" in value
                else value
            )
    return None


class ParsedPage:
    """Parsed elements and text nodes of an HTML page. Elements are indexed in document order; 0 is the root."""

    def __init__(self, html: str | None):
        self._parents, self._tag_bodies = parents, tag_bodies = [-1], [""]
        self._by_tag_and_parent = by_tag_and_parent = defaultdict(dict)
        self._texts_by_parent = texts_by_parent = defaultdict(list)
        self._found_at = {}
        open_tags = []
        open_by_tag = defaultdict(list)
        nearest_block = [0]
        current = 0

        def close_tag(target_tag: str, element: int) -> int:
            while True:
                closed_tag = open_tags.pop()
                element = parents[element]
                open_by_tag[closed_tag].pop()
                if closed_tag == target_tag:
                    return element

        for index, (text, raw_tag, raw_body, raw_text, slash, tag, body) in enumerate(
            _TOKEN_PATTERN.findall(html or "")
        ):
            if text:
                texts_by_parent[current].append((index, text))
            elif slash:
                if open_by_tag[tag := tag.lower()]:
                    current = close_tag(tag, current)
            elif tag := (tag or raw_tag).lower():
                for end_tag in _IMPLIED_END_TAGS.get(tag, ()):
                    if (
                        open_by_tag[end_tag]
                        and open_by_tag[end_tag][-1] >= nearest_block[current]
                    ):
                        current = close_tag(end_tag, current)
                element = len(parents)
                parents.append(current)
                nearest_block.append(
                    element if tag in _BLOCK_TAGS else nearest_block[current]
                )
                tag_bodies.append(body or raw_body)
                by_tag_and_parent[tag].setdefault(current, []).append(element)
                if raw_text:
                    texts_by_parent[element].append(
                        (index, escape(raw_text, quote=False))
                    )
                elif not (
                    raw_tag
                    or tag in _VOID_TAGS
                    or (body and (body == "/" or body.endswith(_SELF_CLOSING_SUFFIXES)))
                ):
                    open_tags.append(tag)
                    open_by_tag[tag].append(element)
                    current = element

    def select(self, selector: Selector) -> list[str]:
        """Return matching text nodes or attribute values in document order, decoded but not trimmed."""
        steps, attribute = selector
        elements = [0]
        for step in steps:
            # A record's selectors share path prefixes, so cache each prefix's matches per page.
            if step[0] not in self._found_at:
                self._found_at[step[0]] = self._take_step(elements, step)
            elements = self._found_at[step[0]]
        if attribute:
            values = (
                _get_attribute(self._tag_bodies[element], attribute)
                for element in sorted(elements)
            )
            return [value for value in values if value is not None]
        nodes = [
            node for element in elements for node in self._texts_by_parent[element]
        ]
        return [_unescape_html(text) for _, text in sorted(nodes)]

    def _take_step(self, scope: list[int], step: Step) -> list[int]:
        _, axis, tag, position, name, value = step
        by_parent = self._by_tag_and_parent[tag]
        bodies = self._tag_bodies
        if axis == "//" and scope == [0]:
            scope = by_parent
        elif axis == "//":
            scope = set(scope)
            for element, parent in enumerate(self._parents):
                if parent in scope:
                    scope.add(element)
        sibling_slice = slice(position - 1, position) if position else slice(None)
        matches = [
            element
            for parent in scope
            for element in by_parent.get(parent, ())[sibling_slice]
        ]
        if not name:
            return matches
        candidates = [
            element
            for element in matches
            if value in bodies[element] or "&" in bodies[element]
        ]
        return [
            element
            for element in candidates
            if _get_attribute(bodies[element], name) == value
        ]
