"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa

import corpus_pipeline
from leasemill.llm.bpe import Tokenizer
from leasemill.sources.workspace import materialize
from tests.helpers import assert_rows, sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_document_rows,
    make_documents_df,
    replace_words,
    generate_text,
    write_documents,
)


def test_each_stage_produces_expected_output(spark):
    clean_texts = [generate_text(seed, 80) for seed in range(40)]
    # The token is a fake credential.
    secret_text, low_quality_text = (
        f"{generate_text(50, 80)} token=madeup123",
        generate_text(51, 80).replace(" ", "### "),
    )
    docs_df = make_documents_df(
        spark,
        make_document_rows(
            [
                *clean_texts,
                secret_text,
                low_quality_text,
                clean_texts[0],
                replace_words(clean_texts[1], 1, 0),
            ]
        )
        + EDGE_CASE_ROWS,
    )
    columns, outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        outputs.append(docs_df := materialize(stage(spark, docs_df, "")))
    filtered, deduplicated, redacted, mixed = (
        collect_sorted_rows(output_df.select("doc_id", "text"))
        for output_df in outputs[:4]
    )

    valid_edge_case_ids = [(9007,), (9009,), (9010,), (9010,), (None,), (-(2**63),)]
    retained_ids = [(doc_id,) for doc_id in range(41)] + valid_edge_case_ids
    duplicate_ids = [(42,), (43,), (9009,), (None,), (2**63 - 1,)]
    assert sort_rows(row[:1] for row in filtered) == sort_rows(
        retained_ids + duplicate_ids
    )
    assert sort_rows(row[:1] for row in deduplicated) == sort_rows(retained_ids)
    assert redacted == sort_rows(
        (doc_id, text.replace("madeup123", "[REDACTED]"))
        for doc_id, text in deduplicated
    )
    assert outputs[2].filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert set(mixed) < set(redacted)
    assert len(mixed) > len(set(mixed))

    doc_ids, token_ids = zip(
        *outputs[4].select("doc_id", "token_ids").collect(), strict=True
    )
    texts = Tokenizer.load().decode(pa.array(token_ids)).cast(pa.string()).to_pylist()
    assert sort_rows(zip(doc_ids, texts, strict=True)) == mixed


def test_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run_pipeline(spark, write_documents(tmp_path, []))
    assert tokens_df.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert_rows(tokens_df, [])
