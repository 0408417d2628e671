"""Verify candidate pairs by exact Jaccard similarity of their shingle sets, one bounded-size tile at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.llm.batches import as_bytes, byte_lengths, slice_by_bytes
from leasemill.llm.minhash import LSHScheme
from leasemill.llm.words import lengths_to_offsets, shingle_sets
from leasemill.operators.forests import find_component_roots

_STRIP_ROWS, _STRIP_COLUMNS = 64, 2048


def verified_links(tile_assignments: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Return component edges (``src``, ``dst``) that connect all similar candidates on different sides of a tile.

    Each input row has a ``text``, its current ``component``, and ``seats``, an array of (``tile``, ``side``)
    assignments. Tasks emit at most one edge per assignment rather than every matching pair.
    """

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = batch["members"]
            byte_offsets = lengths_to_offsets(
                byte_lengths(tiles.flatten().field("text"))
            )
            for rows in slice_by_bytes(
                np.diff(
                    byte_offsets[lengths_to_offsets(tiles.value_lengths().to_numpy())]
                )
            ):
                yield _link_tiles(tiles[rows], scheme)

    return (
        tile_assignments.selectExpr("inline(seats)", "component", "text")
        .repartition("tile")
        .groupBy("tile")
        .agg(
            F.expr("sort_array(collect_list(struct(side, component, text))) AS members")
        )
        .select("members")
        .mapInArrow(emit_edges, "src long, dst long")
    )


def _link_tiles(tiles: pa.ListArray, scheme: LSHScheme) -> pa.RecordBatch:
    members = tiles.flatten()
    sides = members.field("side").to_numpy()
    components = members.field("component").to_numpy()
    shingles = shingle_sets(as_bytes(members.field("text")), scheme.shingle_words)
    sketches = scheme.sketches(shingles)
    max_distance = scheme.max_distance()
    threshold = scheme.exact_threshold()
    roots = np.arange(len(members))
    for start, end in pairwise(lengths_to_offsets(tiles.value_lengths().to_numpy())):
        is_candidate = _candidate_pair_mask(
            sketches[start:end], sides[start:end], max_distance
        )
        candidates = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
        if len(candidates):
            is_similar = _similar_pair_mask(
                [shingles[start + member] for member in candidates], threshold
            )
            edges = (is_similar & is_candidate[candidates][:, candidates]).nonzero()
            roots[start + candidates] = (
                start + candidates[find_component_roots(len(candidates), *edges)]
            )
    is_merged = components != components[roots]
    return pa.record_batch(
        {"src": components[is_merged], "dst": components[roots[is_merged]]}
    )


def _candidate_pair_mask(
    sketches: np.ndarray, sides: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a mask of the pairs within Hamming distance ``max_distance`` whose second member is on a higher side.

    ``sides`` must be sorted in ascending order.
    """
    is_close = np.zeros((len(sides), len(sides)), bool)
    for row_start in range(0, len(sides), _STRIP_ROWS):
        strip = slice(row_start, row_start + _STRIP_ROWS)
        higher_sides = slice(sides.searchsorted(sides[row_start], "right"), None)
        distances = (sketches[strip, None] != sketches[higher_sides]).sum(
            axis=2, dtype=np.uint16
        )
        is_close[strip, higher_sides] = distances <= max_distance
    return is_close & (sides[:, None] < sides)


def _similar_pair_mask(sets: Sequence[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Return a mask of the set pairs whose Jaccard similarity is at least ``threshold``.

    Intersection sizes are exact, computed as incidence matrix products over the shingles found in multiple sets.
    """
    sizes = np.array([len(values) for values in sets])
    values = np.concatenate(sets)
    order = values.argsort()
    equals_previous = np.concatenate([[False], np.diff(values[order]) == 0, [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for column_start in range(0, n_columns, _STRIP_COLUMNS):
        strip = slice(
            *columns.searchsorted([column_start, column_start + _STRIP_COLUMNS])
        )
        incidence = np.zeros(
            (len(sets), min(_STRIP_COLUMNS, n_columns - column_start)), np.float32
        )
        incidence[set_indices[strip], columns[strip] - column_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return (
        intersections * threshold.denominator
        >= (sizes[:, None] + sizes - intersections) * threshold.numerator
    )
