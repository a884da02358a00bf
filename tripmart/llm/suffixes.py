"""In-memory suffix sorting for the bounded text blocks that a task processes one at a time."""

from collections.abc import Iterator

import numpy as np

from tripmart.llm.texts import change_mask

# A difference cover: every residue modulo the period is the difference of two of its members.
PERIOD = 57
DIFFERENCE_COVER = (0, 1, 3, 13, 32, 36, 43, 52)
# For each difference d, the smallest member a such that (a + d) % PERIOD is also in the cover.
_COVER_RESIDUE_BY_DIFFERENCE = np.array(
    [
        min(a for a in DIFFERENCE_COVER if (a + d) % PERIOD in DIFFERENCE_COVER)
        for d in range(PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_SAMPLES_PER_BUCKET = 32


def suffix_array(symbols: np.ndarray, stride: int = 1) -> np.ndarray:
    """Build the suffix array of an integer array by prefix doubling.

    Each suffix consists of every `stride`-th symbol. The last `stride` symbols must be distinct.
    """
    size = len(symbols)
    order = np.arange(size)
    pending = np.arange(size)
    keys = symbols
    ranks = np.zeros(size + 1, np.int64)
    while len(pending):
        permutation = np.argsort(keys)
        order[pending] = suffixes = order[pending][permutation]
        is_group_start = change_mask(keys[permutation])
        ranks[suffixes] = np.maximum.accumulate(
            np.where(is_group_start, pending + 1, 0)
        )
        tied = _tie_mask(is_group_start)
        pending, suffixes = pending[tied], suffixes[tied]
        keys = ranks[suffixes] * (size + 1) + ranks[np.minimum(suffixes + stride, size)]
        stride *= 2
    return order


def sliding_view(text: bytes, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the fixed-width `dtype` value starting at each byte offset."""
    return np.ndarray(
        len(text) - np.dtype(dtype).itemsize + 1, dtype, text, strides=(1,)
    )


class BlockwiseSorter:
    """Sorts suffixes of a text one bucket at a time (Kärkkäinen, 2007).

    The difference cover sample, about a seventh of all suffixes, is ranked up front. For any two
    suffixes, some shift within one period puts both in the sample, so a tie on their first `PERIOD`
    bytes is resolved by comparing two ranks, however long the common prefix is. Sort keys are
    materialised for only one bucket at a time.
    """

    def __init__(self, text: bytes, bucket_size: int = 1 << 16):
        periods = len(text) // PERIOD + 2
        padded = text.ljust((periods + 1) * PERIOD, b"\0")
        self._leads = sliding_view(padded, ">u8")
        self._heads = sliding_view(padded, f"S{PERIOD}")
        self._bucket_size = bucket_size
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample(
            (np.arange(periods)[:, None] * PERIOD + DIFFERENCE_COVER).ravel()
        )

    def sorted_buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffixes in sorted buckets. Those with equal 8-byte prefixes share a bucket."""
        for bucket in self._buckets(starts):
            yield self._break_ties(*self._sort_heads(bucket))

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        prefix_ranks = np.empty(len(sample), np.int64)
        offset = 0
        for bucket in self._buckets(sample):
            order, is_group_start = self._sort_heads(bucket)
            prefix_ranks[_sample_index(order)] = offset + np.cumsum(is_group_start)
            offset += len(order)
        # The last period is all padding, so shorter suffixes sort first.
        prefix_ranks[-len(DIFFERENCE_COVER) :] = -np.arange(len(DIFFERENCE_COVER))
        ranks = np.empty_like(prefix_ranks)
        ranks[suffix_array(prefix_ranks, len(DIFFERENCE_COVER))] = np.arange(
            len(prefix_ranks)
        )
        return ranks

    def _buckets(self, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Range-partition suffixes into buckets using randomly sampled splitters."""
        splits = len(starts) // self._bucket_size
        sampled_keys = self._leads[
            self._random.choice(starts, (splits + 1) * _SAMPLES_PER_BUCKET)
        ]
        splitters = np.sort(sampled_keys)[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
        bucket_ids = np.searchsorted(splitters, self._leads[starts]).astype(
            np.min_scalar_type(splits)
        )
        return (starts[bucket_ids == bucket_id] for bucket_id in range(splits + 1))

    def _sort_heads(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return suffixes sorted by their first `PERIOD` bytes, and a mask of prefix changes."""
        # Presorting on integer keys leaves little work for the slower string sort.
        starts = starts[np.argsort(self._leads[starts].astype(np.uint64))]
        prefixes = self._heads[starts]
        permutation = np.argsort(prefixes, kind="stable")
        return starts[permutation], change_mask(prefixes[permutation])

    def _break_ties(self, order: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
        """Quicksort all groups of tied suffixes at once, comparing by the sample's ranks."""
        pending = np.arange(len(order))
        while (tied := _tie_mask(is_group_start)).any():
            pending = pending[tied]
            is_group_start = is_group_start[tied]
            suffixes, group_ids, offsets = (
                order[pending],
                np.cumsum(is_group_start) - 1,
                np.flatnonzero(is_group_start),
            )
            pivot_indices = self._random.integers(
                offsets, np.append(offsets[1:], len(pending))
            )
            pivots = suffixes[pivot_indices][group_ids]
            shifts = (
                _COVER_RESIDUE_BY_DIFFERENCE[(pivots - suffixes) % PERIOD] - suffixes
            ) % PERIOD
            ranks, pivot_ranks = (
                self._ranks[_sample_index(pos + shifts)] for pos in (suffixes, pivots)
            )
            keys = 3 * group_ids + np.sign(ranks - pivot_ranks)
            permutation = np.argsort(keys, kind="stable")
            order[pending], is_group_start = suffixes[permutation], change_mask(
                keys[permutation]
            )
        return order


def _sample_index(starts: np.ndarray) -> np.ndarray:
    periods = starts // PERIOD
    return periods * len(DIFFERENCE_COVER) + _COVER_INDEX[starts - periods * PERIOD]


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that belong to a group of two or more."""
    return ~(is_group_start & np.roll(is_group_start, -1))
