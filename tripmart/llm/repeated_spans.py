"""Remove long duplicate substrings from a corpus using blockwise suffix sorting.

Spark first partitions the suffixes into blocks, co-locating those with a long common prefix:

1. A suffix's anchor (its minimizer) is the lowest k-gram hash in its prefix, so equal prefixes have
   equal anchors. Adjacent suffixes usually share an anchor and are shuffled as one text piece.
2. A suffix whose anchor is unique in the corpus has no duplicate, so its text is not shuffled.
3. Identical pieces are deduplicated and counted, so even a very common passage is sorted once.

Each block is then sorted with a difference cover, and neighbours in sort order are compared byte
by byte. Hashes only determine partitioning, never whether a suffix is a duplicate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from tripmart.llm.frames import pack_rows, store, text_bytes, unpack_rows
from tripmart.llm.suffixes import BlockwiseSorter, sliding_view
from tripmart.llm.tasks import Columns, flat_map
from tripmart.llm.texts import (
    HASH_BASE,
    MEGABYTE,
    TextBatch,
    change_mask,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)
from tripmart.operators.checkpoints import Measured
from tripmart.operators.joins import lookup
from tripmart.session import task_count

_MIN_SPAN_LENGTH = 8
# Compute anchors for this many suffixes at a time so that the arrays fit in the CPU cache.
_SUFFIX_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_BLOCK_BYTES = 2 * MEGABYTE
_ROW_KEY = ["doc_id", "text_hash"]
_RUN_SCHEMA = "digest binary, first int, last int"

# The kept spans are the complement of the removed spans.
_KEPT_BYTES = """CAST(array_join(zip_with(
    concat(array(0), removed.end), concat(removed.start, array(length(bytes))),
    (first, end) -> CAST(substring(bytes, first + 1, end - first) AS STRING)), '') AS BINARY)"""
# Spans are sorted and never nested, so only adjacent spans need to be checked for overlap.
_MERGED_SPANS = """zip_with(
    filter(spans, (span, i) -> i = 0 OR spans[i - 1].end < span.start).start,
    filter(spans, (span, i) -> i = size(spans) - 1 OR span.end < spans[i + 1].start).end,
    (start, end) -> named_struct('start', start, 'end', end))"""


def remove_repeated_spans(
    docs: DataFrame, length: int = 200, anchor_pieces: int = 10_000
) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once in the corpus.

    Adds `removed`, the maximal removed spans as `start` and `end` UTF-8 byte offsets, and
    `kept_bytes`, the remaining bytes; a span may split a multibyte character. All occurrences are
    removed, including overlapping ones, those within one text and those in duplicate rows.
    Matches never cross document boundaries. Null text is treated as empty, and IDs may be null or
    non-unique.

    To handle skew, an anchor with more than `anchor_pieces` distinct pieces has its suffixes
    partitioned individually by their full prefix. This bounds task memory without changing the
    result.
    """
    if length < _MIN_SPAN_LENGTH:
        raise ValueError(f"length must be at least {_MIN_SPAN_LENGTH} bytes")
    text_hash = xxhash64("text").alias("text_hash")
    texts = docs.select(text_bytes().alias("bytes"), "doc_id", text_hash)
    repeats = _find_repeats(
        _shared_pieces(texts, length), _ROW_KEY, length, anchor_pieces
    )
    span = f"named_struct('start', first, 'end', last + {length})"
    removed = (
        repeats.groupBy(*_ROW_KEY)
        .agg(expr(f"sort_array(collect_set({span})) AS spans"))
        .select(*_ROW_KEY, expr(f"{_MERGED_SPANS} AS removed"))
    )
    deduplicated = (
        lookup(
            pack_rows(docs, doc_id=col("doc_id"), text_hash=text_hash),
            store(removed),
            _ROW_KEY,
        )
        .withColumn("bytes", text_bytes("doc.text"))
        .withColumn("removed", coalesce("removed", array()))
        .withColumn("kept_bytes", expr(_KEPT_BYTES))
    )
    return unpack_rows(deduplicated, "removed", "kept_bytes")


def _shared_pieces(texts: DataFrame, length: int) -> Measured:
    """Extract the text of each run of suffixes whose anchor occurs more than once."""
    key_schema = f"doc_id {dict(texts.dtypes)['doc_id']}, text_hash long, anchor long"
    find_runs = partial(_anchor_runs, length=length)
    runs = flat_map(
        texts, find_runs, f"{key_schema}, start int, suffixes int, sightings int"
    )
    # Adding the partition ID to the sort key spreads even a hot anchor across many tasks.
    sorted_runs = store(runs.withColumn("part", spark_partition_id())).df.orderBy(
        "anchor", "part"
    )
    candidate_runs = (
        sorted_runs.mapInArrow(_drop_singleton_runs, sorted_runs.schema)
        .groupBy(*_ROW_KEY)
        .agg(expr("collect_set(struct(anchor, start, suffixes)) AS runs"))
    )
    piece = expr(f"substring(bytes, start + 1, suffixes + {length - 1})")
    return store(
        lookup(texts, store(candidate_runs), _ROW_KEY, "inner")
        .select(*_ROW_KEY, "bytes", inline("runs"))
        .select(
            *_ROW_KEY,
            "start",
            "anchor",
            expr("1L AS copies"),
            *_piece_with_digest(piece),
        )
    )


def _piece_with_digest(piece: Column) -> list[Column]:
    return [
        piece.alias("piece"),
        substring(unhex(sha2(piece, 256)), 1, 16).alias("digest"),
    ]


def _find_repeats(
    pieces: Measured, key_cols: list[str], length: int, anchor_pieces: int | None = None
) -> DataFrame:
    """Find the runs (`first` to `last`) of suffixes with a duplicated prefix, per `key_cols`."""
    runs = _find_runs_by_sorting(pieces.df, length)
    if anchor_pieces is not None:
        piece_counts = (
            pieces.df.select("anchor", "digest").distinct().groupBy("anchor").count()
        )
        hot_anchors = store(
            piece_counts.filter(f"count > {anchor_pieces}").select("anchor")
        )
        if hot_anchors.rows:
            regular, skewed = (
                lookup(pieces.df, hot_anchors, "anchor", how)
                for how in ("anti", "semi")
            )
            skewed_runs = _find_repeats(
                _explode_suffixes(skewed, length), ["parent"], length
            )
            runs = _find_runs_by_sorting(regular, length).union(skewed_runs)
    occurrences = pieces.df.select(*key_cols, "start", "digest")
    return lookup(occurrences, store(runs), "digest", "inner").selectExpr(
        *key_cols, "start + first AS first", "start + last AS last"
    )


def _find_runs_by_sorting(pieces: DataFrame, length: int) -> DataFrame:
    """Find the runs of repeated suffixes in each distinct piece, keyed by `digest`."""
    partitioned = _merge_duplicate_pieces(pieces).repartition(
        task_count(pieces.sparkSession), "anchor"
    )
    sort = partial(_sort_blocks, length=length)
    return partitioned.sortWithinPartitions("anchor").mapInArrow(sort, _RUN_SCHEMA)


def _merge_duplicate_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("anchor", "digest", "piece").agg(
        expr("sum(copies) AS copies")
    )


def _explode_suffixes(pieces: DataFrame, length: int) -> Measured:
    """Explode `pieces` into one piece per suffix, anchored by the hash of its full prefix."""
    prefix = expr(f"substring(piece, start + 1, {length})")
    anchor = xxhash64(prefix).alias("anchor")
    return store(
        _merge_duplicate_pieces(pieces)
        .withColumn("start", expr(f"explode(sequence(0, length(piece) - {length}))"))
        .select(
            expr("digest AS parent"),
            "start",
            anchor,
            "copies",
            *_piece_with_digest(prefix),
        )
    )


def _anchor_runs(batch: pa.RecordBatch, length: int) -> Iterator[Columns]:
    """Yield runs of adjacent suffixes sharing an anchor, with its occurrence count in each run."""
    texts = TextBatch(batch["bytes"])
    gram_size = length // 4
    window = length - gram_size + 1
    powers = np.cumprod(np.full(_SUFFIX_BATCH_SIZE + length, HASH_BASE))
    inverses = np.cumprod(
        np.full(len(powers), pow(int(HASH_BASE), -1, 1 << 64), np.uint64)
    )
    # Each text has a run of suffixes that are long enough, followed by a run that are too short.
    sizes = np.diff(texts.offsets)
    run_lengths = np.column_stack(
        [np.maximum(sizes - length, 0), np.minimum(sizes, length)]
    )
    is_long_enough = np.repeat(np.tile([True, False], len(texts)), run_lengths.ravel())

    run_batches = []
    for offset in range(0, len(texts.data) - length, _SUFFIX_BATCH_SIZE):
        data = texts.data[offset : offset + _SUFFIX_BATCH_SIZE + length - 1]
        sums = np.append(np.uint64(0), np.cumsum(data * powers[: len(data)]))
        hashes = mix64(
            (sums[gram_size:] - sums[:-gram_size]) * inverses[: len(sums) - gram_size]
        )
        positions = _sliding_argmin(hashes, window)
        positions[~is_long_enough[offset : offset + len(positions)]] = -1
        run_starts = np.flatnonzero(change_mask(positions))
        counts = np.diff(run_starts, append=len(positions))
        anchor_positions = positions[run_starts]
        runs = np.stack(
            [hashes[anchor_positions].view(np.int64), offset + run_starts, counts]
        )
        run_batches.append(runs[:, anchor_positions >= 0])
    if not run_batches:
        return

    anchors, starts, counts = np.concatenate(run_batches, axis=1)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    starts = starts - texts.offsets[rows]
    # In periodic text the same anchor recurs every period; merge the resulting short runs.
    run_starts = np.flatnonzero(
        change_mask(anchors) | change_mask(rows) | change_mask(starts // window)
    )
    yield {
        "anchor": anchors[run_starts],
        **{key: batch[key].take(rows[run_starts]) for key in _ROW_KEY},
        "start": starts[run_starts],
        "suffixes": np.add.reduceat(counts, run_starts),
        "sightings": np.diff(run_starts, append=len(anchors)),
    }


def _drop_singleton_runs(
    incoming: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop runs whose anchor occurs only once, given input sorted by anchor.

    Each batch's first and last rows are always kept, since extra candidates are harmless.
    """
    for batch in incoming:
        is_new_anchor = change_mask(batch["anchor"].to_numpy())
        is_singleton = np.zeros(len(batch), bool)
        is_singleton[1:-1] = is_new_anchor[1:-1] & is_new_anchor[2:]
        yield batch.filter(~is_singleton | (batch["sightings"].to_numpy() > 1))


def _sliding_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing only high bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).view(np.int64)


def _sort_blocks(
    incoming: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Group anchor-sorted pieces into blocks without splitting an anchor, and suffix-sort each."""
    pending = None
    for batch in incoming:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = np.flatnonzero(change_mask(pending["anchor"].to_numpy()))
        byte_offsets = sizes_to_offsets(pc.binary_length(pending["piece"]).to_numpy())[
            group_starts
        ]
        block_starts = group_starts[change_mask(byte_offsets // _BLOCK_BYTES)]
        for start, end in zip(block_starts, block_starts[1:]):
            yield _repeats_in_block(pending[start:end], length)
        pending = pending[block_starts[-1] :]
    if pending is not None:
        yield _repeats_in_block(pending, length)


def _repeats_in_block(block: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts = TextBatch(block["piece"])
    counts = np.diff(texts.offsets) - length
    starts = concat_ranges(texts.offsets[:-1], counts)
    is_repeated = np.zeros(len(texts.raw), bool)
    is_repeated[starts] = np.repeat(block["copies"].to_numpy() > 1, counts)
    prefixes = sliding_view(texts.raw, f"S{length}")
    for order in BlockwiseSorter(texts.raw).sorted_buckets(starts):
        duplicate_indices = np.flatnonzero(~change_mask(prefixes[order]))
        is_repeated[order[duplicate_indices]] = is_repeated[
            order[duplicate_indices - 1]
        ] = True
    runs = texts.runs(is_repeated)
    piece_offsets = texts.offsets[runs.rows]
    return pa.record_batch(
        {
            "digest": block["digest"].take(runs.rows),
            "first": (runs.starts - piece_offsets).astype(np.int32),
            "last": (runs.ends - piece_offsets - 1).astype(np.int32),
        }
    )
