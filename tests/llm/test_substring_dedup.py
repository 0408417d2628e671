"""Tests that duplicate paragraphs and passages are removed from later documents and all other text is preserved."""

import re
from textwrap import fill

import pytest

from leasemill.llm.queries import repeated_passages
from leasemill.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_rows
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_document_rows,
    ascii_lower,
    brute_force_components,
    make_documents_df,
    replace_words,
    generate_text,
    load_sample_rows,
    shingle_set,
    split_words,
    write_documents,
)

PARAGRAPH = generate_text(1, 58)
PASSAGE = generate_text(2, 50)
STOCK_PHRASE = generate_text(3, 29)
# Shares no run of 30 words with PARAGRAPH, so only LSH banding can match it.
REWORDED = " ".join(
    "reworded" if i == 29 else word for i, word in enumerate(PARAGRAPH.split())
)
PLANTED_TEXTS = [
    f"first\n{PARAGRAPH}\nlast",
    f"é😀\n{REWORDED}\nend",
    f"start\n{replace_words(PARAGRAPH, 12, 0)}",
    PARAGRAPH.encode().upper().decode(),
    f"{generate_text(4, 40)}\nbetween\n{generate_text(4, 40)}",
    f"{STOCK_PHRASE}\n{generate_text(5, 80)}",
    f"{STOCK_PHRASE}\n{generate_text(6, 80)}",
    *[
        f"{generate_text(10 + seed, 70 + seed)} {PASSAGE} {generate_text(50 + seed, 70)}"
        for seed in range(20)
    ],
]
ROWS = load_sample_rows() + make_document_rows(PLANTED_TEXTS, 1000) + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def results(spark):
    corpus_df = make_documents_df(spark, ROWS)
    return remove_repeated_passages(
        corpus_df.withColumns(
            {"before": corpus_df.text, "removed_spans": corpus_df.lang}
        )
    ).collect()


def test_removes_injected_duplicate_paragraphs(results):
    rows_by_id = {row.doc_id: row for row in results}
    expected = [PLANTED_TEXTS[0], "é😀\nend", PLANTED_TEXTS[2], "", *PLANTED_TEXTS[4:8]]
    assert [rows_by_id[1000 + i].text for i in range(8)] == expected
    assert rows_by_id[1001].removed_spans == [(3, 4 + len(REWORDED))]


def test_removes_duplicates_within_document_when_enabled(spark):
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, make_document_rows(PLANTED_TEXTS[4:5])),
        within_documents=True,
    )
    assert_rows(
        deduplicated_df.select("text"), [(f"{generate_text(4, 40)}\nbetween\n",)]
    )


def test_line_wrapped_paragraphs_are_compared_as_a_unit(spark):
    other_paragraph = generate_text(7, 58)
    other_reworded = " ".join(
        "reworded" if i == 29 else word
        for i, word in enumerate(other_paragraph.split())
    )
    cases = {
        f"first\n\n{fill(PARAGRAPH, 72)}\n\nlast\n{other_paragraph}": None,
        f"é😀\nb\n\n{fill(REWORDED, 40)}\n\nend": "é😀\nb\n\n\nend",
        f"{generate_text(8, 30)}\n{fill(other_reworded, 60)}\n \nend".replace(
            "\n", "\r\n"
        ): f"{generate_text(8, 30)}\r\n \r\nend",
        f"{fill(STOCK_PHRASE, 40)}\n\none": None,
        f"{fill(STOCK_PHRASE, 40)}\n\ntwo": None,
    }
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, make_document_rows(cases))
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        list(enumerate(expected_text or text for text, expected_text in cases.items())),
    )


def test_removed_spans_match_deleted_text(results):
    for row in (row for row in results if row.before is not None):
        offsets = [
            0,
            *[offset for span in row.removed_spans for offset in span],
            len(row.before),
        ]
        assert offsets == sorted(offsets)
        assert row.text == "".join(
            row.before[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        )


def test_no_long_passage_remains_in_multiple_documents(results):
    doc_id_by_passage = {}
    for row in results:
        for passage in (
            passage for passage in shingle_set(row.text, 50) if len(passage) == 50
        ):
            assert doc_id_by_passage.setdefault(passage, row.doc_id) == row.doc_id


def test_duplicate_passage_is_removed_at_exact_word_boundaries(results):
    rows_by_id = {row.doc_id: row for row in results}
    for i in range(8, 27):
        start = PLANTED_TEXTS[i].index(PASSAGE)
        assert rows_by_id[1000 + i].removed_spans == [(start, start + len(PASSAGE) + 1)]


def test_passages_seen_in_earlier_documents_are_fully_removed(results):
    seen = set()
    for row in sorted(
        (row for row in results if row.doc_id in range(2000)),
        key=lambda row: row.doc_id,
    ):
        word_matches = list(re.finditer(r"\S+", ascii_lower(row.before), re.ASCII))
        words = tuple(match[0] for match in word_matches)
        for i in (i for i in range(len(words) - 49) if words[i : i + 50] in seen):
            start, end = word_matches[i].start(), word_matches[i + 49].end()
            assert any(
                span.start <= start and end <= span.end for span in row.removed_spans
            )
        seen |= shingle_set(row.before, 50)


def test_removals_match_brute_force_paragraph_comparison(results):
    regular_rows = sorted(
        (row for row in results if row.doc_id in range(2000)),
        key=lambda row: row.doc_id,
    )
    paragraphs = []
    for row in regular_rows:
        start = 0
        for line in row.before.split("\n"):
            if len(split_words(line)) >= 30:
                paragraphs.append((row, start, line))
            start += len(line) + 1
    components = brute_force_components([line for *_, line in paragraphs], "0.8")
    doc_ids = [row.doc_id for row, *_ in paragraphs]
    duplicates = [
        paragraph
        for i, paragraph in enumerate(paragraphs)
        if doc_ids[i] > doc_ids[min(components[i])]
    ]
    assert len(duplicates) > 50
    for row, start, line in duplicates:
        assert any(
            span.start <= start and start + len(line) <= span.end
            for span in row.removed_spans
        )

    seen = set()
    doc_ids_with_duplicates = {row.doc_id for row, *_ in duplicates}
    for row in regular_rows:
        shingles = shingle_set(row.before, 30)
        assert (
            row.text == row.before
            or row.doc_id in doc_ids_with_duplicates
            or shingles & seen
        )
        seen |= shingles


def test_edge_case_rows(results):
    edge_case_results = [row for row in results if row.doc_id not in range(2000)]
    assert len(edge_case_results) == len(EDGE_CASE_ROWS)
    assert {
        (row.doc_id, row.text) for row in edge_case_results if row.text != row.before
    } == {(None, ""), (2**63 - 1, "")}
    assert {
        row[column] for row in edge_case_results for column in CLASHING_COLUMNS
    } == {"mine"}


def test_empty_table(spark, tmp_path):
    assert_rows(repeated_passages(spark, write_documents(tmp_path, [])), [])
