"""License detection using a positional inverted index of each template's rarest words.

A first pass computes the document frequency of every template word. For each template, the index stores only the
words with the highest inverse document frequency, along with their positions. It stores two more words than a match
is allowed to miss, so there are no false negatives. When a document contains an indexed word, each of the word's
postings votes for the implied start position of its template. Only positions where two postings agree are verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from leasemill.functions.columns import optimization_barrier
from leasemill.llm.batches import as_bytes, byte_lengths, map_texts, slice_by_bytes
from leasemill.llm.license_templates import TEMPLATES, LicenseTemplate
from leasemill.llm.words import RaggedArray, concat_ranges, split_words

# The index is shipped to every task, so cap the total word count across all templates.
MAX_TEMPLATE_WORDS = 1_000_000

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNKNOWN_WORD_ID = -1
_POSITIONS_PER_BATCH = 1024
_RESULT_SCHEMA = (
    "n_words long, matches array<struct<label: string, start: long, score: double>>"
)
_MATCHES_TYPE = pa.list_(
    pa.struct({"label": pa.string(), "start": pa.int64(), "score": pa.float64()})
)


def _tokenize(texts: Sequence[bytes]) -> RaggedArray:
    return split_words(texts, lower=True, separators=_SEPARATORS)


def _encode_words(texts: Sequence[bytes], vocabulary: pa.Array) -> RaggedArray:
    words = _tokenize(texts)
    return RaggedArray(
        pc.index_in(words.values, vocabulary).fill_null(_UNKNOWN_WORD_ID).to_numpy(),
        words.offsets,
    )


def _count_document_frequencies(
    documents: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    """Return the number of documents containing each vocabulary word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for rows in slice_by_bytes(byte_lengths(batch["text"])):
                ids = _encode_words(as_bytes(batch["text"][rows]), vocabulary)
                doc_word_keys = (ids.rows() * len(vocabulary) + ids.values)[
                    ids.values != _UNKNOWN_WORD_ID
                ]
                counts += np.bincount(
                    pc.unique(doc_word_keys).to_numpy() % len(vocabulary),
                    minlength=len(vocabulary),
                )
        yield pa.record_batch({"word": np.arange(len(vocabulary)), "n": counts})

    frequencies = np.zeros(len(vocabulary), np.int64)
    for word_id, n in (
        documents.select("text")
        .mapInArrow(count_partition, "word long, n long")
        .groupBy("word")
        .sum("n")
        .collect()
    ):
        frequencies[word_id] = n
    return frequencies


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as word ids.

    ``phrases`` holds the key phrase slices, ``n_needed`` is the minimum number of matching words, and ``slack``
    is the maximum offset of a word from its expected position.
    """

    ids: np.ndarray
    phrases: list[slice]
    n_needed: int
    slack: int

    @classmethod
    def of(
        cls,
        template: LicenseTemplate,
        vocabulary: pa.Array,
        min_score: float,
        slack: int,
    ) -> _EncodedTemplate:
        encoded = _encode_words(
            [text.encode() for text in (template.text, *template.key_phrases)],
            vocabulary,
        )
        ids = encoded[0]
        if not encoded.lengths.all():
            raise ValueError(f"a text or key phrase of {template.label!r} has no words")
        if not template.key_phrases:
            return cls(ids, [slice(0, len(ids))], len(ids), 0)
        phrases = []
        for phrase in (encoded[row] for row in range(1, len(encoded))):
            starts = [
                i
                for i in range(len(ids))
                if np.array_equal(ids[i : i + len(phrase)], phrase)
            ]
            if not starts:
                raise ValueError(
                    f"a key phrase of {template.label!r} is not in its text"
                )
            phrases.append(slice(starts[0], starts[0] + len(phrase)))
        return cls(ids, phrases, math.ceil(round(min_score * len(ids), 9)), slack)

    def verify(
        self, word_ids: np.ndarray, candidate_starts: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield the position of the first key phrase and the score for each match near ``candidate_starts``."""
        first_phrase = self.phrases[0]
        offsets = np.arange(-self.slack, len(self.ids) + self.slack)
        starts = np.unique(
            candidate_starts[:, None] + np.arange(-self.slack, self.slack + 1)
        )
        for position in range(first_phrase.start, first_phrase.stop):
            starts = starts[word_ids[starts + position] == self.ids[position]]
        for batch_offset in range(0, len(starts), _POSITIONS_PER_BATCH):
            batch_starts = starts[batch_offset : batch_offset + _POSITIONS_PER_BATCH]
            # Axes: (start position, shift, template word).
            is_equal = (
                sliding_window_view(
                    word_ids[batch_starts[:, None] + offsets], len(self.ids), axis=1
                )
                == self.ids
            )
            n_found = is_equal.any(axis=1).sum(axis=1)
            is_match = n_found >= self.n_needed
            for phrase in self.phrases[1:]:
                is_match &= is_equal[:, :, phrase].all(axis=2).any(axis=1)
            yield from zip(
                batch_starts[is_match] + first_phrase.start,
                n_found[is_match] / len(self.ids),
                strict=True,
            )


class _RareWordIndex:
    """Inverted index mapping each template's rarest words to (template index, word position) postings."""

    def __init__(self, templates: Sequence[_EncodedTemplate], frequencies: np.ndarray):
        self._notices = templates
        postings, min_votes = [], []
        for template_id, template in enumerate(templates):
            max_missing = len(template.ids) - template.n_needed
            rarest_positions = np.argsort(frequencies[template.ids], kind="stable")[
                : max_missing + 2
            ]
            postings += [
                (template.ids[position], template_id, position)
                for position in rarest_positions
            ]
            min_votes.append(len(rarest_positions) - max_missing)
        word_ids, self._notice_numbers, self._positions = np.array(
            sorted(postings), np.int64
        ).T
        self._first_posting = word_ids.searchsorted(np.arange(len(frequencies) + 1))
        # The trailing entry covers out-of-vocabulary words (id -1).
        self._n_postings = np.append(np.diff(self._first_posting), 0)
        self._votes_needed = np.array(min_votes)
        self._slacks = np.array([template.slack for template in templates])
        self._margin = max(
            len(template.ids) + 2 * template.slack for template in templates
        )

    def search(self, texts: RaggedArray) -> list[list[tuple[int, int, float]]]:
        """Return a sorted list of (start, template index, score) matches for each text."""
        padded = texts.padded(self._margin, _UNKNOWN_WORD_ID)
        word_ids = np.concatenate(
            [np.full(self._margin, _UNKNOWN_WORD_ID), padded.values]
        )
        hits = np.flatnonzero(self._n_postings[word_ids])
        n_postings = self._n_postings[word_ids[hits]]
        postings = concat_ranges(self._first_posting[word_ids[hits]], n_postings)
        implied_starts = np.repeat(hits, n_postings) - self._positions[postings]
        votes = np.sort(self._notice_numbers[postings] * len(word_ids) + implied_starts)
        template_ids, starts = np.divmod(votes, len(word_ids))
        vote_counts = votes.searchsorted(
            votes + 2 * self._slacks[template_ids], "right"
        ) - np.arange(len(votes))
        is_candidate = vote_counts >= self._votes_needed[template_ids]
        template_ids = template_ids[is_candidate]
        starts = starts[is_candidate]

        text_offsets = padded.offsets + self._margin
        matches = [[] for _ in range(len(texts))]
        for template_id in np.unique(template_ids):
            for position, score in self._notices[template_id].verify(
                word_ids, starts[template_ids == template_id]
            ):
                row = text_offsets.searchsorted(position, "right") - 1
                matches[row].append((position - text_offsets[row], template_id, score))
        return [sorted(text_matches) for text_matches in matches]


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
    slack: int = 6,
    column: str = "licenses",
) -> DataFrame:
    """Add a struct column with ``n_words`` and license ``matches``, each with ``label``, ``start`` and ``score``.

    Words are runs of ASCII letters (case-insensitive), digits and non-ASCII characters. A template matches at an
    occurrence of its first key phrase if its other key phrases and at least a ``min_score`` fraction of its words
    appear within ``slack`` words of their expected positions. ``start`` is the zero-based word position of the
    first key phrase, and ``score`` is the fraction of template words found.

    All matches are returned, including overlapping ones, sorted by start and then by template order. A document's
    matches are independent of other documents. Null text is treated as empty, and long texts are not truncated.
    Duplicate rows and null ids are preserved, and empty input gives an empty result. An existing column named
    ``column`` is replaced; all others are unchanged.
    """
    template_words = _tokenize(
        [template.text.encode() for template in templates]
    ).values
    if not 0 < len(template_words) <= MAX_TEMPLATE_WORDS or not 0 < min_score <= 1:
        raise ValueError(
            f"templates need 1 to {MAX_TEMPLATE_WORDS} words, and a score above 0 and at most 1"
        )
    vocabulary = pa.array(np.unique(template_words))
    labels = [template.label for template in templates]
    encoded_templates = [
        _EncodedTemplate.of(template, vocabulary, min_score, slack)
        for template in templates
    ]
    index = _RareWordIndex(
        encoded_templates, _count_document_frequencies(documents, vocabulary)
    )

    def scan_batch(texts: list[bytes]) -> pa.Array:
        ids = _encode_words(texts, vocabulary)
        matches = [
            [(labels[template_id], start, score) for start, template_id, score in hits]
            for hits in index.search(ids)
        ]
        return pa.StructArray.from_arrays(
            [pa.array(ids.lengths), pa.array(matches, _MATCHES_TYPE)],
            ["n_words", "matches"],
        )

    return documents.withColumn(
        column, optimization_barrier(map_texts("text", scan_batch, _RESULT_SCHEMA))
    )
