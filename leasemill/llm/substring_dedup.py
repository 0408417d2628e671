"""Substring deduplication: remove passages that occur earlier in the corpus.

A paragraph is a line of at least ``min_words`` words or, as in hard-wrapped text, a run of shorter lines up to
a blank or long one. Paragraphs are compared by MinHash banding. Candidate pairs are verified by exact Jaccard
similarity and clustered into connected components, and each component is kept only in its first document.

Paragraphs that share an embedded passage can still be dissimilar overall, so banding alone cannot find it.
Every window of ``passage_words`` words is therefore also treated as a paragraph with a single MinHash: its
fingerprint is the excerpt (n-gram of ``min_words`` words) with the minimum hash (winnowing; Schleimer, Wilkerson
and Aiken, 2003). Identical windows select the same fingerprint. All excerpts around a fingerprint shared between
documents are then compared and removed from all but the first document, so that the passage is removed in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import optimization_barrier
from leasemill.llm.batches import (
    as_bytes,
    byte_lengths,
    sort_for_deterministic_batches,
    slice_by_bytes,
)
from leasemill.llm.linking import cluster_by_similarity
from leasemill.llm.minhash import BandedLSH
from leasemill.llm.tables import document_key, make_temp_column_names
from leasemill.llm.words import (
    HashedWords,
    mix64,
    concat_ranges,
    ngram_hashes,
    ngram_starts,
    split_words,
)
from leasemill.sources.workspace import materialize_steps, hint_shuffle_hash

# 14 bands of 4 hashes.
PARAGRAPH_BANDS = BandedLSH(
    threshold=0.8, shingle_words=5, max_hashes=64, miss_rate=1e-3
)

# Emitting an excerpt per word takes many times the memory of the text, so it runs in batches of this size.
_DENSE_BYTES = 2**21
_MAX_RANK = 2**63 - 1
_ANY_SPACE = re.compile(rb"\s*")
_SPACE_IN_LINE = re.compile(rb"[^\S\n]*")
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    documents: DataFrame,
    bands: BandedLSH = PARAGRAPH_BANDS,
    min_words: int = 30,
    passage_words: int = 50,
    within_documents: bool = False,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans``, in code points of the original text.

    Nothing shorter than ``min_words`` is removed, so common phrases are kept. A passage of at least
    ``passage_words`` that also occurs under a smaller ``doc_id``, ignoring ASCII case, is always removed in full.
    A paragraph repeated only within its own document, such as a refrain, is kept unless ``within_documents`` is set.

    Every row is returned. Null and empty texts are unchanged, and long ones are not truncated. Rows with the same
    id and text count as one document and get the same result. Null ids rank last; for equal ids, a hash of the
    text breaks ties between paragraphs, and excerpts are kept. Empty input produces an empty result.
    Other columns pass through, except that an existing ``removed_spans`` is replaced.
    """
    if not min_words <= passage_words < 2 * min_words:
        raise ValueError(
            "passage_words must be at least min_words, and less than twice that"
        )

    def find_duplicates() -> DataFrame:
        keyed_texts = documents.select(document_key().alias("document"), "text")
        duplicate_paragraphs = _find_repeated_paragraphs(
            keyed_texts, bands, min_words, within_documents
        )
        duplicates = duplicate_paragraphs.unionByName(
            _find_repeated_excerpts(keyed_texts, min_words, passage_words),
            allowMissingColumns=True,
        )
        return duplicates.groupBy("document").agg(
            F.collect_set("paragraph"), F.collect_set("bytes")
        )

    def remove_spans(
        texts: pa.Array, paragraphs: pa.Array, excerpts: pa.Array
    ) -> pa.Array:
        return _remove_spans_batch(texts, paragraphs, excerpts, min_words)

    key_col, paragraphs_col, excerpts_col, result_col = make_temp_column_names(
        documents, "key", "paragraphs", "excerpts", "result"
    )
    duplicates = materialize_steps(documents.sparkSession, find_duplicates).toDF(
        key_col, paragraphs_col, excerpts_col
    )
    remove_spans_udf = F.arrow_udf(
        remove_spans, "text binary, spans array<struct<start: long, end: long>>"
    )
    text_to_dedup = F.when(F.col(paragraphs_col).isNotNull(), F.col("text"))
    return (
        documents.withColumn(key_col, document_key())
        .join(hint_shuffle_hash(duplicates), key_col, "left")
        .withColumn(
            result_col,
            optimization_barrier(
                remove_spans_udf(text_to_dedup, paragraphs_col, excerpts_col)
            ),
        )
        .withColumn(
            "text", F.coalesce(F.col(f"{result_col}.text").cast("string"), "text")
        )
        .withColumn("removed_spans", F.col(f"{result_col}.spans"))
        .drop(key_col, paragraphs_col, excerpts_col, result_col)
    )


def _build_paragraph_pattern(min_words: int) -> str:
    """Build a regex for a run of short lines or any other line. It behaves the same in Java and on Python bytes."""
    short_line = rf"(?!(?:[ \t\x0B\f\r]*+\S++){{{min_words}}})[ \t\x0B\f\r]*+\S[^\n]*+"
    return rf"{short_line}(?>\n{short_line})*+|[^\n]++"


def _find_repeated_paragraphs(
    keyed_texts: DataFrame, bands: BandedLSH, min_words: int, within_documents: bool
) -> DataFrame:
    """Return the ``document`` and ``paragraph`` index of every paragraph but the first in each component.

    Duplicates in the component's first document are included only if ``within_documents`` is set.
    """
    paragraph_texts = F.regexp_extract_all(
        "text", F.lit(_build_paragraph_pattern(min_words)), 0
    )
    paragraphs = (
        keyed_texts.select(
            "document", F.posexplode(paragraph_texts).alias("paragraph", "text")
        )
        .where(F.col("text").rlike(rf"\A(?:\s*+\S++){{{min_words}}}+"))
        .selectExpr(
            "struct(document, paragraph) AS unit",
            "shiftleft(coalesce(document.doc_id, document.text_hash), 16) ^ paragraph AS place",
            "text",
        )
    )
    is_duplicate = (
        "unit <> first" if within_documents else "unit.document <> first.document"
    )
    return cluster_by_similarity(paragraphs, bands).where(is_duplicate).select("unit.*")


def _find_repeated_excerpts(
    keyed_texts: DataFrame, n_words: int, passage_words: int
) -> DataFrame:
    """Return the ``document`` and ``bytes`` range of excerpts near a shared fingerprint that occur in an earlier document."""

    def find_shared_fingerprints() -> DataFrame:
        fingerprints = _flag_shared_excerpts(keyed_texts, n_words, passage_words).where(
            "is_shared"
        )
        return fingerprints.groupBy("document").agg(
            F.sort_array(F.collect_set("bytes")).alias("around")
        )

    def find_candidate_texts() -> DataFrame:
        return keyed_texts.join(
            hint_shuffle_hash(
                materialize_steps(keyed_texts.sparkSession, find_shared_fingerprints)
            ),
            "document",
        )

    # Materializing the candidates frees the shuffle of all texts before the larger excerpt shuffle begins.
    candidates = materialize_steps(keyed_texts.sparkSession, find_candidate_texts)
    return (
        _flag_shared_excerpts(candidates, n_words, passage_words)
        .where("is_repeat")
        .select("document", "bytes")
    )


def _flag_shared_excerpts(
    keyed_texts: DataFrame, n_words: int, passage_words: int
) -> DataFrame:
    """Flag excerpts that are also emitted for another document (``is_shared``) or an earlier one (``is_repeat``).

    Each row has the excerpt's ``document`` and ``bytes`` range. The excerpts are those selected by winnowing or,
    if ``keyed_texts`` has an ``around`` column of byte ranges, all those near the ranges.
    """
    is_extending = "around" in keyed_texts.columns

    def find_excerpts(batch: pa.RecordBatch, rows: slice) -> tuple[np.ndarray, ...]:
        words = split_words(as_bytes(batch["text"][rows]), lower=True)
        digests = ngram_hashes(words.values, n_words)
        if is_extending:
            positions = _find_neighboring_excerpts(
                words, batch["around"][rows], n_words, passage_words
            )
        else:
            positions = _winnow_excerpts(words, digests, n_words, passage_words)
        return _fingerprint_excerpts(words, digests, positions, rows.start, n_words)

    def emit_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if is_extending:
            batches = (
                full_batch[rows]
                for full_batch in batches
                for rows in slice_by_bytes(
                    byte_lengths(full_batch["text"]), _DENSE_BYTES
                )
            )
        for batch in batches:
            excerpt_chunks = [
                find_excerpts(batch, rows)
                for rows in slice_by_bytes(byte_lengths(batch["text"]))
            ]
            row, start, end, digest, check_hash = map(
                np.concatenate, zip(*excerpt_chunks, strict=True)
            )
            # Flag duplicates within the batch here and salt them, so a common passage does not become a hot key.
            rank = batch["rank"].to_numpy()[row]
            ranks_by_hash = pd.Series(rank).groupby([digest, check_hash], sort=False)
            min_rank = ranks_by_hash.transform("min").to_numpy()
            max_rank = ranks_by_hash.transform("max").to_numpy()
            check_hash = np.where(
                rank > min_rank, mix64(rank.view(np.uint64)).view(np.int64), check_hash
            )
            columns = {
                "start": start,
                "end": end,
                "digest": digest,
                "check": check_hash,
            }
            batch_flags = {
                "is_repeat": rank > min_rank,
                "is_shared": max_rank > min_rank,
            }
            yield pa.record_batch(
                {"document": batch["document"].take(row), **columns, **batch_flags}
            )

    rank_expr = f"coalesce(document.doc_id, {_MAX_RANK})"
    key_type = keyed_texts.schema["document"].dataType.simpleString()
    schema = f"document {key_type}, start long, end long, digest long, check long, is_repeat boolean, is_shared boolean"
    return (
        sort_for_deterministic_batches(
            keyed_texts.selectExpr(f"{rank_expr} AS rank", "*")
        )
        .mapInArrow(emit_excerpts, schema)
        .withColumns(
            {
                f"{agg}_rank": F.expr(
                    f"{agg}({rank_expr}) OVER (PARTITION BY digest, check)"
                )
                for agg in ("min", "max")
            }
        )
        .selectExpr(
            "document",
            "array(start, end) AS bytes",
            f"is_repeat OR {rank_expr} > min_rank AS is_repeat",
            "is_shared OR max_rank > min_rank AS is_shared",
        )
    )


def _winnow_excerpts(
    words: HashedWords, digests: np.ndarray, n_words: int, passage_words: int
) -> np.ndarray:
    """Return the positions of each window's minimum-hash excerpt and each text's first and last excerpts."""
    is_selected = np.zeros(len(digests), bool)
    window_starts = ngram_starts(words, passage_words).values
    if len(window_starts):
        is_selected[
            window_starts
            + sliding_window_view(digests, passage_words - n_words + 1).argmin(axis=1)[
                window_starts
            ]
        ] = True
    has_excerpt = words.lengths >= n_words
    is_selected[words.offsets[:-1][has_excerpt]] = is_selected[
        words.offsets[1:][has_excerpt] - n_words
    ] = True
    return np.flatnonzero(is_selected)


def _find_neighboring_excerpts(
    words: HashedWords, byte_ranges: pa.Array, n_words: int, passage_words: int
) -> np.ndarray:
    """Return the positions of all excerpts that share a passage window with an excerpt in their text's ``byte_ranges``."""
    rows = np.repeat(np.arange(len(words)), byte_ranges.value_lengths().to_numpy())
    boundaries = (
        byte_ranges.flatten().flatten().to_numpy().reshape(-1, 2).T
        + words.origins[rows]
    )
    (starts, ends), margin = (
        words.starts.searchsorted(boundaries),
        passage_words - n_words,
    )
    starts = np.maximum(starts - margin, words.offsets[rows])
    ends = np.minimum(ends + margin, words.offsets[rows + 1])
    is_neighbor = np.zeros(len(words.values), bool)
    is_neighbor[concat_ranges(starts, ends - starts - n_words + 1)] = True
    return np.flatnonzero(is_neighbor)


def _fingerprint_excerpts(
    words: HashedWords,
    digests: np.ndarray,
    positions: np.ndarray,
    row_offset: int,
    n_words: int,
) -> tuple[np.ndarray, ...]:
    """Return the row index, byte range and two 64-bit hashes of the excerpts at ``positions``, which must be ascending."""
    rows = words.offsets.searchsorted(positions, "right") - 1

    # Repetitive text selects the same excerpt many times. Merge consecutive overlapping occurrences into one range.
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(digests[positions]) != 0)
        | (np.diff(rows) != 0)
        | (np.diff(positions) > n_words)
    )
    first_positions = positions[is_boundary[:-1]]
    last_positions = positions[is_boundary[1:]]
    rows = rows[is_boundary[:-1]]
    start = words.starts[first_positions] - words.origins[rows]
    end = words.ends[last_positions + n_words - 1] - words.origins[rows]
    check_hashes = ngram_hashes(words.values, n_words, stream=2)
    return (
        rows + row_offset,
        start,
        end,
        digests[first_positions].view(np.int64),
        check_hashes[first_positions].view(np.int64),
    )


def _remove_spans_batch(
    texts: pa.Array, paragraphs: pa.Array, excerpts: pa.Array, min_words: int
) -> pa.Array:
    pattern = re.compile(_build_paragraph_pattern(min_words).encode())
    results = [
        (
            _remove_spans(text.as_py(), pattern, indices.as_py(), byte_ranges.as_py())
            if text.is_valid
            else (None, [])
        )
        for text, indices, byte_ranges in zip(
            texts.cast(pa.large_binary()), paragraphs, excerpts, strict=True
        )
    ]
    deduped_texts = pa.array([text for text, _ in results], pa.binary())
    removed_spans = pa.array([spans for _, spans in results], _SPANS_TYPE)
    return pa.StructArray.from_arrays([deduped_texts, removed_spans], ["text", "spans"])


def _remove_spans(
    text: bytes,
    pattern: re.Pattern[bytes],
    paragraph_indices: list[int],
    byte_ranges: list[list[int]],
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove the given paragraphs and byte ranges, along with their trailing whitespace.

    Return the remaining text and the removed spans as code point offsets.
    """
    paragraph_spans = (
        [list(paragraph.span()) for paragraph in pattern.finditer(text)]
        if paragraph_indices
        else []
    )
    merged: list[list[int]] = []
    for start, end in sorted(
        [*byte_ranges, *(paragraph_spans[index] for index in paragraph_indices)]
    ):
        if merged and start <= _ANY_SPACE.match(text, merged[-1][1]).end():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    segments = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in merged:
        end = _SPACE_IN_LINE.match(text, end).end()
        if text[end : end + 1] == b"\n" and (
            start == 0 or text[start - 1 : start] == b"\n"
        ):
            end += 1
        segments.append(text[byte_offset:start])
        char_start = char_offset + len(segments[-1].decode(errors="replace"))
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode(errors="replace"))
        removed_spans.append((char_start, char_offset))
    return b"".join([*segments, text[byte_offset:]]), removed_spans
