"""Detect benchmark contamination by binary search over suffix arrays of the training text.

Each corpus partition is split into shards of a few megabytes. A task builds a word-level suffix
array per shard and searches it for every suffix of every benchmark item, so no text is shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, inline, sha2, sort_array

from tripmart.llm.frames import pack_rows, store, unpack_rows
from tripmart.llm.suffixes import suffix_array
from tripmart.llm.tasks import Columns, annotate
from tripmart.llm.texts import (
    MEGABYTE,
    TextBatch,
    byte_class,
    change_mask,
    to_list_array,
    concat_ranges,
)
from tripmart.operators.joins import lookup

_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SHARD_BYTES = 2 * MEGABYTE
_SCHEMA = """n_words long,
    matches array<struct<doc_word: long, length: long, item_id: string, item_word: long>>"""
# Matches are sorted by start position, so each adds only the words past the furthest end so far.
_COVERED_WORDS = """aggregate(matches, named_struct('words', 0L, 'reach', 0L),
    (seen, m) -> named_struct(
        'words', seen.words + greatest(0, m.doc_word + m.length - greatest(m.doc_word, seen.reach)),
        'reach', greatest(seen.reach, m.doc_word + m.length))).words"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Add each document's verbatim `matches` against the benchmark items (`item_id`, `text`).

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Matches
    are maximal in both directions and span at least `window` words, or all of a shorter item.
    Each records its `length` and zero-based start positions in words (`doc_word`, `item_word`).
    Also adds `n_words`, `n_hit` (words covered by any match), the sorted distinct `item_ids`
    as strings, and `contaminated`.

    Null texts have no words and never match, items are deduplicated, and a null item ID becomes
    the empty string. The benchmark is materialized to measure its size, then sent to tasks in
    blocks of about `block_bytes`, with one corpus scan per block.
    """
    columns = ["coalesce(string(item_id), '') AS item_id", "binary(text) AS text"]
    items = store(benchmark.selectExpr(*columns).distinct())
    num_blocks = items.size_bytes // block_bytes + 1

    def search_block(df: DataFrame, block_id: int) -> DataFrame:
        block_items = items.df.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_id}"
        ).toArrow()
        search_fn = partial(_search_shard, items=_BenchmarkBlock(block_items, window))
        return annotate(df, search_fn, _SCHEMA, batch_bytes=_SHARD_BYTES)

    annotated = search_block(docs, 0)
    if num_blocks > 1:
        block_results = (
            search_block(docs.select("text"), block_id)
            for block_id in range(1, num_blocks)
        )
        annotated = _merge_matches(annotated, block_results)
    return (
        annotated.withColumn("matches", sort_array("matches"))
        .withColumn("n_hit", expr(_COVERED_WORDS))
        .withColumn("item_ids", expr("sort_array(array_distinct(matches.item_id))"))
        .withColumn("contaminated", expr("size(matches) > 0"))
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination` and return the rest unchanged."""
    annotated = find_contamination(pack_rows(docs, text=col("text")), benchmark, window)
    return unpack_rows(annotated.filter("NOT contaminated"))


def longest_matches(annotated: DataFrame) -> DataFrame:
    """Return each item's longest `find_contamination` match; break ties by `doc_id` and position."""
    longest_expr = (
        "min(struct(-length AS shortfall, doc_id, doc_word, item_word, length)) AS best"
    )
    per_item = (
        annotated.select("doc_id", inline("matches"))
        .groupBy("item_id")
        .agg(expr(longest_expr))
    )
    return per_item.select("item_id", "best.*").drop("shortfall")


def _merge_matches(
    annotated: DataFrame, block_results: Iterator[DataFrame]
) -> DataFrame:
    """Merge in the remaining blocks' matches, materializing each scan before the next starts."""
    digest = sha2(col("text").cast("binary"), 256).alias("digest")
    match_dfs = [
        store(df.select(digest, explode("matches").alias("hit"))).df
        for df in block_results
    ]
    extra_matches = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("digest")
        .agg(expr("collect_set(hit) AS more"))
    )
    joined = lookup(pack_rows(annotated, digest=digest), extra_matches, "digest")
    matches = expr("concat(doc.matches, coalesce(more, array()))")
    return unpack_rows(joined.withColumn("matches", matches), "matches")


class _EncodedTexts:
    """Texts dictionary-encoded as word IDs, with a unique negative sentinel after each text."""

    def __init__(self, column: pa.Array):
        spans, words = TextBatch(column, lower=True).words(_WORD_BYTES)
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.counts = spans.counts
        self.firsts = spans.bounds[:-1] + np.arange(len(column))
        sentinels = -1 - np.arange(len(column))
        self.symbols = np.insert(
            encoded.indices.to_numpy(), spans.bounds[1:], sentinels
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position in `symbols` to its row index and word offset within that row."""
        rows = np.searchsorted(self.firsts, positions, "right") - 1
        return rows, positions - self.firsts[rows]


class _BenchmarkBlock(_EncodedTexts):
    """A block of benchmark items, with the minimum match length for each suffix."""

    def __init__(self, table: pa.Table, window: int):
        super().__init__(table["text"].combine_chunks())
        self.ids = table["item_id"].combine_chunks()
        self.least = np.repeat(np.clip(self.counts, 1, window), self.counts + 1).astype(
            np.int32
        )

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode items with a shard's vocabulary. Sentinels and unknown words get an unused ID."""
        unknown_id = len(vocabulary)
        word_ids = (
            pc.index_in(self.vocabulary, vocabulary).fill_null(unknown_id).to_numpy()
        )
        return np.append(word_ids, unknown_id)[np.maximum(self.symbols, -1)]


def _search_shard(column: pa.Array, items: _BenchmarkBlock) -> Columns:
    shard = _EncodedTexts(column)
    match_batches = _maximal_matches(
        shard.symbols, items.spelled_in(shard.vocabulary), items.least
    )
    table = np.concatenate([np.empty((3, 0), np.int64), *match_batches], axis=1)
    doc_positions, item_positions, lengths = table[:, np.argsort(table[0])]
    (doc_rows, doc_words), (item_rows, item_words) = shard.locate(
        doc_positions
    ), items.locate(item_positions)
    matches = pa.StructArray.from_arrays(
        [doc_words, lengths, items.ids.take(item_rows), item_words],
        ["doc_word", "length", "item_id", "item_word"],
    )
    return {
        "n_words": shard.counts,
        "matches": to_list_array(matches, doc_rows, len(column)),
    }


def _maximal_matches(
    corpus: np.ndarray, benchmark: np.ndarray, min_lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield arrays of maximal matches: `corpus` positions, `benchmark` positions and lengths.

    Each benchmark suffix narrows its suffix array range one word at a time. Corpus suffixes that
    leave the range at a given depth match exactly that many words. A search stops early once all
    its matches can be extended to the left, because another search reports those.
    """
    suffixes = suffix_array(corpus)
    preceding = corpus[suffixes - 1]
    run_ids = np.cumsum(change_mask(preceding))
    (queries, low, high), depth = (
        _initial_search_ranges(corpus[suffixes], benchmark, min_lengths),
        1,
    )
    while len(queries):
        targets = benchmark[queries + depth]
        next_low = _lower_bounds(corpus[depth:], suffixes, targets, low, high)
        next_high = _lower_bounds(corpus[depth:], suffixes, targets + 1, next_low, high)
        eligible = np.flatnonzero(min_lengths[queries] <= depth)
        for start, stop in (
            (low[eligible], next_low[eligible]),
            (next_high[eligible], high[eligible]),
        ):
            doc_positions = suffixes[concat_ranges(start, stop - start)]
            item_positions = queries[eligible].repeat(stop - start)
            is_left_maximal = corpus[doc_positions - 1] != benchmark[item_positions - 1]
            yield np.stack(
                [doc_positions, item_positions, np.full_like(doc_positions, depth)]
            )[:, is_left_maximal]
        queries, low, high = (
            values[next_low < next_high] for values in (queries, next_low, next_high)
        )
        active = (run_ids[low] != run_ids[high - 1]) | (
            preceding[low] != benchmark[queries - 1]
        )
        queries, low, high, depth = (
            queries[active],
            low[active],
            high[active],
            depth + 1,
        )


def _initial_search_ranges(
    first_words: np.ndarray, benchmark: np.ndarray, min_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate benchmark suffixes and their ranges in the sorted `first_words`.

    Each distinct word is searched for once. A suffix is pruned if it reaches a word missing from
    the shard, or the end of its item, before its minimum match length.
    """
    bounds = np.searchsorted(first_words, np.arange(benchmark.max(initial=0) + 2))
    low = bounds[benchmark]
    high = bounds[benchmark + 1]
    missing = np.flatnonzero(low == high)
    max_lengths = missing.repeat(np.diff(missing, prepend=-1)) - np.arange(
        len(benchmark)
    )
    queries = np.flatnonzero(max_lengths >= min_lengths)
    return queries, low[queries], high[queries]


def _lower_bounds(
    corpus: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each range of `suffixes` for the first index whose symbol is >= its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = corpus[suffixes[middle]] < targets[active]
        low[active[below]], high[active[~below]] = middle[below] + 1, middle[~below]
        active = active[low[active] < high[active]]
    return low
