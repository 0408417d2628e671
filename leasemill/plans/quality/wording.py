"""Audits of text that literal matching mishandles: negated amenities and place name spelling variants."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasemill.functions.text import normalize_nfc, fold_accents
from leasemill.plans.warehouse.cleaning import get_valid_listings
from leasemill.plans.warehouse.tables import extract_amenities
from leasemill.presets import AMENITY_NAMES, NEGATION

_SPACE = r"\h++"
_WORD = r"[\p{L}\p{M}\p{N}]++"
_WORD_START = r"(?<![\p{L}\p{M}])"
_WORD_END = r"(?![\p{L}\p{M}])"
_CLAUSE_END = r"(?=\h*+(?:[^\p{L}\p{N}]|\z))"

# For each location field, the parent fields within which its names are unique.
_PARENT_FIELDS = {
    "city": (),
    "district": ("city",),
    "ward": ("city", "district"),
    "street": ("city", "district"),
}


def _spelling_variants_pattern(phrases: Iterable[str]) -> str:
    """Build a regex matching the phrases in composed, decomposed or unaccented form, ending at a word boundary."""
    decomposed = [unicodedata.normalize("NFD", phrase) for phrase in phrases]
    unaccented = [
        phrase.replace("đ", "d").encode("ascii", "ignore").decode()
        for phrase in decomposed
    ]
    return f"(?:{'|'.join(map(re.escape, sorted({*phrases, *decomposed, *unaccented})))}){_WORD_END}"


def _negation_pattern() -> str:
    """Build a regex for a negation and the amenities in its scope, which ends at punctuation or a line break."""
    negation = f"{_WORD_START}(?<!{_spelling_variants_pattern(NEGATION.compound_starts)} ){_spelling_variants_pattern(NEGATION.words)}"
    verb, conjunction = (
        _SPACE + _spelling_variants_pattern(words)
        for words in (NEGATION.verbs, NEGATION.conjunctions)
    )
    amenity = _spelling_variants_pattern(AMENITY_NAMES)
    statement_start = _spelling_variants_pattern(
        [*NEGATION.verbs, *NEGATION.statement_starts, *NEGATION.conjunctions]
    )
    list_item = f"(?:{_SPACE}(?!{statement_start}){_WORD}){{1,4}}+"
    list_prefix = (
        f"(?:{verb})++(?:{list_item}{conjunction}){{1,8}}{_SPACE}(?!{statement_start})"
    )
    pre_negation = f"{negation}(?:{list_prefix}|(?:{verb}){{0,4}}{_SPACE}){amenity}"
    post_negation = rf"{amenity}\h*+:\h*+{negation}(?:{verb})*+{_CLAUSE_END}"
    return f"{pre_negation}|{post_negation}"


def find_negated_tags(store: DataFrame) -> DataFrame:
    """Return each post's tags that come only from negated mentions of the amenity.

    Negations take the forms 'không có wifi' (no wifi), 'không có wifi và máy lạnh' (no wifi or air conditioning)
    and 'wifi: không'.
    """
    text = F.lower(F.concat_ws("\n", "content"))
    # Mask each negation with three placeholder tokens so that the text stays long enough to be tagged.
    masked_text = F.regexp_replace(text, _negation_pattern(), "| | |")
    negated_tags = F.array_except(
        extract_amenities("content"), extract_amenities(masked_text)
    )
    posts = (
        get_valid_listings(store)
        .filter("post_id IS NOT NULL")
        .filter(text.rlike(_spelling_variants_pattern(NEGATION.words)))
    )
    return posts.select("post_id", F.explode(negated_tags).alias("amenity_name"))


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def find_place_spelling_variants(raw: DataFrame) -> DataFrame:
    """Map each variant ``spelling`` of a place name to the canonical ``usual_spelling`` in its ``parent_place``.

    Spellings refer to the same place if they differ only in case, whitespace or Unicode form. Accents distinguish
    places, so an unaccented name maps to an accented one only if the match is unambiguous.
    """

    def format_stack_row(field: str, parents: tuple[str, ...]) -> str:
        parent_expr = " || ' / ' || ".join(parents) or "''"
        return f"'{field}', {parent_expr}, {field}"

    stack_args = ", ".join(format_stack_row(*item) for item in _PARENT_FIELDS.items())
    names = raw.selectExpr(
        f"stack({len(_PARENT_FIELDS)}, {stack_args}) AS (field, parent, spelling)"
    ).dropna()
    counts = (
        names.groupBy("field", "parent", "spelling")
        .count()
        .groupBy(
            "field",
            _normalize_whitespace(fold_accents("parent")).alias("parent_place"),
            "spelling",
        )
        .agg(F.sum("count").alias("n_records"))
        .withColumn("name", _normalize_whitespace(F.lower(normalize_nfc("spelling"))))
        .withColumn("bare", fold_accents("name"))
    )
    # Each window partition holds only the distinct spellings of one name, regardless of record count.
    partition_keys = ["field", "parent_place", "bare"]
    accented = F.nullif("name", "bare")
    min_accented, max_accented = (
        agg_fn(accented).over(Window.partitionBy(*partition_keys))
        for agg_fn in (F.min, F.max)
    )
    resolved = counts.withColumn(
        "place",
        F.when(min_accented == max_accented, min_accented).otherwise(F.col("name")),
    )
    preference_window = Window.partitionBy(*partition_keys, "place").orderBy(
        accented.isNull(), F.desc("n_records"), "spelling"
    )
    mapped = resolved.withColumn(
        "usual_spelling", F.first("spelling").over(preference_window)
    )
    variants = mapped.filter("spelling <> usual_spelling")
    return variants.select(
        "field", "parent_place", "spelling", "usual_spelling", "n_records"
    )
