"""Test suffix array construction against a naive sort of all suffixes."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm.suffixes import (
    DIFFERENCE_COVER,
    PERIOD,
    BlockwiseSorter,
    suffix_array,
)

BYTE_RUNS = st.tuples(
    st.sampled_from([b"a", b"\0", b"ab", b"\xff", b"abc\0a"]), st.integers(1, 90)
)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@given(st.lists(st.integers(-1, 2), max_size=200))
def test_prefix_doubling(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@settings(deadline=None)
@given(st.lists(BYTE_RUNS, min_size=1, max_size=8), st.sampled_from([7, 100, 10_000]))
def test_blockwise_sort_with_common_prefixes_longer_than_period(runs, bucket_size):
    text = b"".join(pattern * repeats for pattern, repeats in runs) * 2
    buckets = BlockwiseSorter(text, bucket_size).sorted_buckets(np.arange(len(text)))
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected


def test_buckets_stay_below_twice_target_size():
    text = np.random.default_rng(0).bytes(50_000)
    buckets = BlockwiseSorter(text, 1000).sorted_buckets(np.arange(len(text)))
    assert max(map(len, buckets)) < 2000
