"""Detect and redact credentials, using only built-in Spark expressions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are reported on
their own. Weak matches, such as a username, an address or a random-looking string, are usually harmless and are
reported only when an interval join finds a complementary part nearby in the same scope. A scope ends at a
blank line or a ``[section]`` header.

Null text is treated as empty and has no spans, and long texts are not truncated. Each row is evaluated on its own
text, even if its id is null or duplicated. Empty input gives an empty result. Other columns pass through,
unless one has the same name as the output column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasemill.functions.columns import any_of, bind_once
from leasemill.llm.tables import document_key, make_temp_column_names
from leasemill.sources.workspace import materialize, hint_shuffle_hash

MAX_LINK_DISTANCE = 200


@dataclass(frozen=True)
class _CredentialPattern:
    """A rule matching ``lead`` followed by ``value`` (leftmost, non-overlapping), where the value must pass ``check``.

    The reported span is the value, or the full match if ``with_lead`` is set.
    """

    kind: str
    lead: str
    value: str
    check: str = ""
    with_lead: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_HEX_PATTERN = r"[0-9a-f]{24,}+"
_URL_USER = r"[\w.%+-]{1,128}+"
_URL_PASSWORD = r"[^\s/@]{1,256}+"
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]{1,252}[A-Za-z0-9](?::[0-9]{1,5})?"
_WORD_START_PATTERN = r"""(?<![^\s"'(<,;])"""
_EMAIL_PATTERN = r"[\w.+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}+"
_IP_ADDRESS_PATTERN = r"(?:[0-9]{1,3}+\.){3}[0-9]{1,3}+(?::[0-9]{1,5}+)?+(?!\.?\w)"
_NOT_PLACEHOLDER_PATTERN = r"\A(?![$%{<\[*])"
_MIXED_CASE_AND_DIGIT_PATTERN = r"\A(?=[^a-z]*+.)(?=[^A-Z]*+.)(?=[^0-9]*+.)"
_SCOPE_END = "scope_end"


def _build_setting_pattern(names: str) -> str:
    return rf"(?<![A-Za-z0-9])(?i:{names}){_ASSIGNMENT_PATTERN}"


_PATTERNS = (
    _CredentialPattern(
        "assign",
        f"(?i:{_SECRET_NAME_PATTERN}){_ASSIGNMENT_PATTERN}",
        r"[A-Za-z0-9+/_.=-]++",
        r"\A.{6}",
        with_lead=True,
    ),
    _CredentialPattern("access", "", r"AKIA[A-Z0-9]++", r"\A.{20}"),
    _CredentialPattern("hex", "", _HEX_PATTERN),
    _CredentialPattern(
        "login",
        _build_setting_pattern(
            "login|uid|(?:user|account)(?:_?(?:name|s?id))?|(?:client|key|app)_?id"
        ),
        r"[\w.@+-]++",
    ),
    _CredentialPattern("login", "://", rf"{_URL_USER}(?=:{_URL_PASSWORD}@)"),
    _CredentialPattern("mailbox", _WORD_START_PATTERN, _EMAIL_PATTERN),
    _CredentialPattern(
        "passcode",
        _build_setting_pattern("pass(?:word|wd|phrase|code)?|pwd?|pin|secret"),
        "[^\\s\"',;]{3,}+",
        _NOT_PLACEHOLDER_PATTERN,
    ),
    _CredentialPattern(
        "passcode",
        rf"://{_URL_USER}:",
        rf"{_URL_PASSWORD}(?=@)",
        _NOT_PLACEHOLDER_PATTERN,
    ),
    _CredentialPattern(
        "passcode",
        f"{_WORD_START_PATTERN}{_EMAIL_PATTERN}:",
        r"[^\s/]{3,}+(?!/)",
        _NOT_PLACEHOLDER_PATTERN,
    ),
    _CredentialPattern(
        "blob",
        r"(?<![\w+/.-])(?!//)",
        r"[\w+/-]{20,}+={0,2}",
        _MIXED_CASE_AND_DIGIT_PATTERN,
    ),
    _CredentialPattern("endpoint", r"://(?:[^\s/@]{1,385}+@)?+", _HOST_PATTERN),
    _CredentialPattern(
        "endpoint",
        _build_setting_pattern("host(?:name)?|server|endpoint") + r"(?![\w+]{1,32}://)",
        _HOST_PATTERN,
    ),
    _CredentialPattern("endpoint", _WORD_START_PATTERN, _IP_ADDRESS_PATTERN),
    _CredentialPattern(
        _SCOPE_END, "", r"\n[ \t\r]*+(?:\[[^\]\n]{1,128}+\][ \t\r]*+)?(?=\n)"
    ),
)

# Spans that are always reported: assigned secrets, access key ids and long hexadecimal strings.
STRONG_KINDS = ("assign", "access", "hex")

# Maps each weak kind to the kinds that confirm it. A hash or random string next to a URL does not form a credential.
COMPLEMENTARY_KINDS = {
    "login": ("assign", "hex", "passcode", "blob"),
    "mailbox": ("assign", "passcode"),
    "passcode": ("access", "login", "mailbox", "endpoint"),
    "blob": ("access", "login"),
    "endpoint": ("assign", "access", "passcode"),
}


def _may_contain_credentials() -> Column:
    """Return a cheap prefilter that keeps every text with a strong span, login or passcode. Others have no findings."""
    text = F.col("text")
    return F.coalesce(
        any_of([*map(text.contains, ("=", ":", "AKIA")), text.rlike(_HEX_PATTERN)]),
        F.lit(False),
    )


def _extract_match_offsets(rank: int, pattern: _CredentialPattern) -> Column:
    """Return each match's end offset relative to the previous match's end, with its value and span lengths."""
    regex = f"{pattern.lead}({pattern.value})"
    full_matches, values = (
        F.regexp_extract_all("text", F.lit(regex), group) for group in (0, 1)
    )
    segments = F.arrays_zip(
        F.split("text", regex).alias("gap"),
        full_matches.alias("whole"),
        values.alias("value"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["whole"])).alias("step"),
            (F.octet_length(segment["gap"]) + F.octet_length(segment["whole"])).alias(
                "byte_step"
            ),
            F.length(segment["value"]).alias("length"),
            F.octet_length(segment["value"]).alias("byte_length"),
            F.length(segment["whole" if pattern.with_lead else "value"]).alias(
                "span_length"
            ),
            segment["value"].rlike(pattern.check).alias("is_valid"),
        )

    matches = F.filter(segments, lambda segment: segment["whole"].isNotNull())
    return F.when(F.col("text").rlike(regex), F.transform(matches, build_match_struct))


def _extract_candidate_parts(documents: DataFrame) -> DataFrame:
    """Extract every candidate credential part, with its ``document``, ``scope``, ``kind`` and offsets."""
    matches = F.flatten(
        F.array_compact(
            F.array(*[_extract_match_offsets(*entry) for entry in enumerate(_PATTERNS)])
        )
    )
    # Each window partition is limited to one document's matches. A running sum gives all offsets in linear time.
    pattern_window = Window.partitionBy("document", "rank").orderBy("number")
    document_window = Window.partitionBy("document").orderBy("start", "rank")
    kind = F.lit([pattern.kind for pattern in _PATTERNS])[F.col("rank")]
    is_strong = F.col("kind").isin(*STRONG_KINDS)
    return (
        documents.filter(_may_contain_credentials())
        .select(document_key().alias("document"), "text")
        .select("document", F.inline(matches))
        .distinct()
        .repartition("document")
        .withColumns(
            {
                "end": F.sum("step").over(pattern_window),
                "end_byte": F.sum("byte_step").over(pattern_window),
            }
        )
        .filter("is_valid")
        .withColumns(
            {
                "kind": kind,
                "start": F.expr("end - length"),
                "start_byte": F.expr("end_byte - byte_length"),
            }
        )
        .withColumn(
            "scope", F.count_if(F.col("kind") == _SCOPE_END).over(document_window)
        )
        .withColumn(
            "strong_end",
            F.max(F.when(is_strong, F.col("end")).otherwise(0)).over(document_window),
        )
        .withColumn(
            "is_new",
            ~F.lag(F.struct("start", "end"))
            .over(document_window)
            .eqNullSafe(F.struct("start", "end")),
        )
        .filter(
            is_strong
            | (
                F.col("kind").isin(*COMPLEMENTARY_KINDS)
                & F.expr("is_new AND end > strong_end")
            )
        )
        .select(
            "document",
            "scope",
            "start",
            "rank",
            "kind",
            "end",
            "span_length",
            "start_byte",
            "end_byte",
        )
    )


def _find_linked_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return weak parts that have a complementary part within ``max_distance`` code points in the same scope.

    Offsets are binned and the bin is part of the join key, so each part is compared only with nearby parts.
    """
    bin_size = max(2 * max_distance, 1)
    weak_parts = parts.filter(F.col("kind").isin(*COMPLEMENTARY_KINDS)).withColumn(
        "cell",
        F.expr(
            f"explode(sequence(greatest(start - {max_distance}, 0) div {bin_size}, (end + {max_distance}) div {bin_size}))"
        ),
    )
    bins = f"explode(sequence(start div {bin_size}, end div {bin_size})) AS cell"
    binned_parts = parts.selectExpr(
        "document", "scope", bins, "struct(kind, start, end) AS other"
    )
    is_near = F.expr(
        f"other.start - end BETWEEN 0 AND {max_distance} OR start - other.end BETWEEN 0 AND {max_distance}"
    )
    is_complement = any_of(
        (F.col("kind") == kind) & F.col("other.kind").isin(*kinds)
        for kind, kinds in COMPLEMENTARY_KINDS.items()
    )
    return (
        weak_parts.join(binned_parts, ["document", "scope", "cell"])
        .filter(is_near & is_complement)
        .select(parts.columns)
        .distinct()
    )


def _collect_spans_by_document(documents: DataFrame, max_distance: int) -> DataFrame:
    """Collect sorted spans for each document with findings. ``covered`` is the maximum end byte of earlier spans."""
    parts = materialize(_extract_candidate_parts(documents))
    reported = parts.filter(F.col("kind").isin(*STRONG_KINDS)).union(
        _find_linked_parts(parts, max_distance)
    )
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(
        "start",
        "rank",
        "kind",
        "end",
        "span_length",
        "start_byte",
        "end_byte",
        "covered",
    )
    return (
        reported.withColumn(
            "covered", F.zeroifnull(F.max("end_byte").over(preceding_window))
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(span)))
    )


def find_credentials(
    documents: DataFrame,
    max_distance: int = MAX_LINK_DISTANCE,
    output_col: str = "credentials",
) -> DataFrame:
    """Add an array of credential spans: ``kind``, ``start``, exclusive ``end`` and ``value_start``, in code points.

    An assignment's span starts at its name; other spans cover only the value. Spans are sorted by start, then by
    kind: ``STRONG_KINDS`` first, then the keys of ``COMPLEMENTARY_KINDS``. A weak span inside a strong value is
    omitted, and one that matches several kinds is reported as the first.
    """

    def to_sortable_span(part: Column) -> Column:
        start = (part["end"] - part["span_length"]).alias("start")
        span = F.struct(
            part["kind"].alias("kind"),
            start,
            part["end"].alias("end"),
            part["start"].alias("value_start"),
        )
        return F.struct(start, part["rank"], span.alias("span"))

    key_col, parts_col = make_temp_column_names(documents, "key", "parts")
    findings = _collect_spans_by_document(documents, max_distance).toDF(
        key_col, parts_col
    )
    sorted_spans = F.coalesce(
        F.sort_array(F.transform(parts_col, to_sortable_span))["span"], F.array()
    )
    joined = documents.withColumn(key_col, document_key()).join(
        hint_shuffle_hash(findings), key_col, "left"
    )
    return joined.withColumn(output_col, sorted_spans).drop(key_col, parts_col)


def redact_credentials(
    documents: DataFrame,
    max_distance: int = MAX_LINK_DISTANCE,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace each value reported by ``find_credentials``, or each run of overlapping values, with ``marker``.

    All rows are returned, and null text stays null. Texts that cannot contain a credential are not shuffled.
    """
    key_col, spans_col = make_temp_column_names(documents, "key", "spans")

    def redact_spans(text_bytes: Column) -> Column:
        def get_preceding_text(span: Column) -> Column:
            n_bytes = span["start_byte"] - span["covered"]
            return F.when(
                n_bytes >= 0,
                F.substring(text_bytes, span["covered"] + 1, n_bytes).cast("string"),
            )

        suffix = F.substr(
            text_bytes, F.array_max(F.col(spans_col)["end_byte"]) + 1
        ).cast("string")
        return F.array_join(
            F.array_append(F.transform(spans_col, get_preceding_text), suffix), marker
        )

    # Slice by bytes, because slicing by characters requires a scan to find each offset.
    redacted = F.when(
        F.col(spans_col).isNotNull(),
        bind_once(F.col("text").cast("binary"), redact_spans),
    ).otherwise(F.col("text"))
    candidates = documents.filter(_may_contain_credentials()).withColumn(
        key_col, document_key()
    )
    joined = candidates.join(
        hint_shuffle_hash(
            _collect_spans_by_document(documents, max_distance).toDF(key_col, spans_col)
        ),
        key_col,
        "left",
    )
    return documents.filter(~_may_contain_credentials()).union(
        joined.withColumn("text", redacted).drop(key_col, spans_col)
    )
