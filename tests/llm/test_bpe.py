"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from leasemill.llm.bpe import (
    RANK_FILE,
    SPLIT_PATTERN,
    Tokenizer,
    decode_tokens,
    encode_documents,
)
from leasemill.llm.queries import bpe_round_trip
from tests.helpers import assert_rows, evaluate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    load_sample_rows,
    write_documents,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines()
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x7FF) | st.sampled_from(" \n's 　😀中")),
        max_size=8,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    tokenizer, expected_ids, texts
):
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("n_pieces", [5, 2_000])
def test_merges_leftmost_pair_on_ties_with_random_ranks(n_pieces):
    rng = random.Random(n_pieces)
    tokens = dict.fromkeys(
        "".join(rng.choices("ab", k=rng.randint(2, 6))).encode() for _ in range(80)
    )
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    text = "\n".join(
        "".join(rng.choices("aaab", k=rng.randint(1, 70))) for _ in range(n_pieces)
    )
    assert Tokenizer(ranks).encode([text.encode()]).to_pylist() == [
        make_tiktoken_encoder(ranks)(text)
    ]


def test_encodes_special_tokens_as_plain_text(tokenizer, expected_ids):
    assert tokenizer.encode([b"<|endoftext|>"]).to_pylist() == [
        expected_ids("<|endoftext|>")
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}, BYTE_RANKS | {b"ab": 2**40}]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        Tokenizer(ranks)


def test_round_trip_digests(spark, tmp_path, expected_ids):
    rows = load_sample_rows() + EDGE_CASE_ROWS
    expected = []
    for doc_id, text, *_ in rows:
        ids = expected_ids(text or "")
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text or "")
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows(bpe_round_trip(spark, write_documents(tmp_path, rows)), expected)


def test_decode_handles_edge_case_ids(spark):
    ids = [[104, 105], [], None, [104, None], [256], [-1], [0xC3]]
    decoded = evaluate(
        spark, decode_tokens("value", Tokenizer(BYTE_RANKS)), ids, "array<int>"
    )
    assert decoded == [b"hi", b"", None, None, None, None, b"\xc3"]


def test_encode_keeps_requested_columns_and_handles_empty_input(spark):
    keep_columns = ["a.b", "text", "token_ids"]
    tokenizer = Tokenizer(BYTE_RANKS)
    single_doc_df = make_documents_df(
        spark, [(1, "hi", None, None, None)]
    ).withColumnRenamed("count", "token_ids")
    assert_rows(
        encode_documents(single_doc_df, tokenizer, keep_columns),
        [("mine", "hi", [104, 105])],
    )
    assert_rows(encode_documents(make_documents_df(spark, []), tokenizer), [])
