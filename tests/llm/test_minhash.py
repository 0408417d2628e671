"""Tests for shingling, MinHash signatures and the recall guarantees of banded and multi-index LSH join keys."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leasemill.llm.minhash import BandedLSH, MultiIndexLSH, signatures
from leasemill.llm.words import shingle_hashes, shingle_sets
from tests.llm.corpus import replace_words, generate_text, shingle_set

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", "\0", "abcdefgh", " ", " ", " ", "\n", "\x0b"]
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), min_size=2, max_size=4)
)
def test_hashes_map_one_to_one_to_shingles(texts):
    hashes = shingle_sets([text.encode() for text in texts], 3)
    expected_sets = [shingle_set(text, 3) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected_sets))
    assert len(set(hashes.values)) == len(set().union(*expected_sets))


def test_signature_agreement_has_binomial_mean_and_variance():
    z_scores = []
    for seed in range(300):
        original = generate_text(seed, 150)
        edited = replace_words(generate_text(seed, 150), 3, seed)
        jaccard = len(shingle_set(original) & shingle_set(edited)) / len(
            shingle_set(original) | shingle_set(edited)
        )
        minhashes = signatures(
            shingle_hashes([original.encode(), edited.encode()], 5), 128, 16
        )
        z_scores.append(
            ((minhashes[0] == minhashes[1]).mean() - jaccard)
            / np.sqrt(jaccard * (1 - jaccard) / 128)
        )
    assert abs(np.mean(z_scores)) < 0.2
    assert 0.85 < np.std(z_scores) < 1.15


@pytest.mark.parametrize(
    "index",
    [
        MultiIndexLSH(0.85),
        MultiIndexLSH(chunk_errors=0),
        MultiIndexLSH(bits=1, chunk_errors=2),
    ],
)
def test_every_pair_within_max_hamming_distance_shares_a_key(index):
    rng = np.random.default_rng(0)
    base_signatures = rng.integers(
        0, 2**index.bits, (500, index.n_hashes), dtype=np.uint16
    )
    error_mask = np.tile(np.arange(index.n_hashes) < index.max_distance(), (500, 1))
    # Leave the first pair's errors evenly distributed across chunks, which is the worst case.
    error_mask[1:] = rng.permuted(error_mask[1:], axis=1)
    assert (
        (index.keys(base_signatures) == index.keys(base_signatures ^ error_mask))
        .any(axis=1)
        .all()
    )


def test_bands_are_tuned_to_the_miss_rate():
    assert BandedLSH(0.8, max_hashes=128, miss_rate=1e-4).shape() == (24, 5)
    assert BandedLSH(0.8, max_hashes=64, miss_rate=1e-3).shape() == (14, 4)
    with pytest.raises(ValueError):
        BandedLSH(0.1, max_hashes=8).shape()
