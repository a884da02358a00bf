"""Bigram counts for the whole vocabulary, hash-partitioned into blocks that exchange word classes.

Each block owns a set of words (end token first, then by descending frequency) and stores every
bigram containing one of them. Its local ids cover its own words first, followed by their
neighbours from other blocks. The block that owns a word is called the word's home block.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripmart.llm.tasks import Columns, flat_map
from tripmart.llm.texts import (
    MEGABYTE,
    NOT_SPACE,
    TextBatch,
    binary_array,
    change_mask,
    sizes_to_offsets,
)
from tripmart.operators.checkpoints import Measured, checkpoint
from tripmart.operators.joins import KeyedRows

FOLLOWING, PRECEDING = 0, 1
_BATCH_BYTES = 4 * MEGABYTE
_REQUEST_TYPE = "struct<home: long, part: long, words: binary>"
_BLOCK_SCHEMA = f"block long, size long, words binary, contexts binary, requests array<{_REQUEST_TYPE}>"


@dataclass(frozen=True)
class WordBlocks:
    """Tables with one row per `block`. `routes` lists the words each block requests from it."""

    words: DataFrame
    contexts: KeyedRows
    routes: KeyedRows

    def with_classes(self, assignments: Measured, dtype: np.dtype) -> DataFrame:
        """Join each block's `contexts` to the `classes` of its own words and their neighbours."""

        def route_classes(batch: pa.RecordBatch) -> Iterator[Columns]:
            for row in batch.to_pylist():
                routes = unpack_arrays(row["routes"])
                word_indices = routes["places"]
                classes = np.frombuffer(row["classes"], dtype)[
                    word_indices.flatten().to_numpy()
                ]
                yield {
                    "block": routes["block"].to_numpy(),
                    "part": routes["part"].to_numpy(),
                    "classes": binary_array(
                        classes, word_indices.offsets.to_numpy() * dtype.itemsize
                    ),
                }

        senders = self.routes.lookup(assignments, "inner").select("routes", "classes")
        received = (
            flat_map(senders, route_classes, "block long, part long, classes binary")
            .groupBy("block")
            .agg(expr("listagg(classes) WITHIN GROUP (ORDER BY part) AS classes"))
        )
        joined = self.contexts.lookup(received, "inner")
        return joined.select("contexts", "classes", "block", "size")

    def vocabulary(self, assignments: Measured, dtype: np.dtype) -> DataFrame:
        """Return each `word` with its count `n` and its `word_class`."""

        def unpack_words(batch: pa.RecordBatch) -> Iterator[Columns]:
            for row in batch.to_pylist():
                words = unpack_arrays(row["words"])
                yield {
                    "word": words["word"],
                    "n": words["n"].to_numpy(),
                    "word_class": np.frombuffer(row["classes"], dtype),
                }

        blocks = (
            KeyedRows(self.words, "block")
            .lookup(assignments, "inner")
            .select("words", "classes")
        )
        return flat_map(blocks, unpack_words, "word binary, n long, word_class int")


def build_word_blocks(texts: DataFrame, blocks: int) -> WordBlocks:
    """Count the bigrams in the binary column `text`, storing each in both words' home blocks."""
    count_batch = partial(_count_contexts, blocks=blocks)
    merged = checkpoint(
        flat_map(texts, count_batch, "block long, counted binary", _BATCH_BYTES)
        .repartition(blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda partials: _merge_block_counts(partials, blocks), _BLOCK_SCHEMA
        )
    )
    words = merged.select("words", "block", "size")
    requests = merged.selectExpr("block", "inline(requests)")
    routes = (
        requests.repartition(blocks, "home")
        .groupBy("home")
        .applyInArrow(_resolve_word_indices, "block long, routes binary")
    )
    contexts = merged.select("contexts", "block", "size")
    return WordBlocks(
        words, KeyedRows(contexts, "block"), KeyedRows(checkpoint(routes), "block")
    )


def tokenize(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the token count per text, the token ids and the vocabulary that the ids index."""
    texts = TextBatch(column, lower=True)
    mask = texts.mask(NOT_SPACE)
    spans = texts.runs(mask)
    # The end token is represented by the empty string.
    lengths = np.insert(spans.ends - spans.starts, spans.bounds[1:], 0)
    encoded = binary_array(
        texts.data[mask], sizes_to_offsets(lengths)
    ).dictionary_encode()
    return spans.counts + 1, encoded.indices.to_numpy(), encoded.dictionary


def unpack_arrays(packed: bytes | pa.Buffer) -> dict[str, pa.Array]:
    """Deserialize the named arrays written by `_pack_arrays`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    row = pa.ipc.open_stream(packed, options=options).read_next_batch()
    return {name: column.values for name, column in zip(row.schema.names, row.columns)}


def _pack_arrays(**arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize arrays of any length into one compressed blob, since the JVM only forwards it."""
    lists = [
        pa.ListArray.from_arrays(np.int32([0, len(array)]), array)
        for array in arrays.values()
    ]
    row = pa.record_batch(lists, list(arrays))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _assign_home_blocks(words: pa.Array, blocks: int) -> np.ndarray:
    """Hash each word to its home block. The end token always maps to block 0."""
    hashes = np.fromiter(
        map(zlib.crc32, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
    )
    return (hashes % blocks).astype(np.min_scalar_type(blocks))


def _group_by_home_block(home_blocks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(home_blocks, kind="stable")
    group_starts = np.flatnonzero(change_mask(home_blocks[order]))
    return zip(
        home_blocks[order[group_starts]].tolist(), np.split(order, group_starts[1:])
    )


def _count_contexts(batch: pa.RecordBatch, blocks: int) -> Iterator[Columns]:
    """Count a batch's bigrams per block, storing each distinct `word` and `neighbour` once.

    A bigram's `slot` is `2 * word index + side`. `fresh` flags the first bigram of each
    neighbour.
    """
    _, token_ids, vocab = tokenize(batch["text"])
    words_by_block = dict(_group_by_home_block(_assign_home_blocks(vocab, blocks)))
    # Blocks get disjoint key ranges, so a single sort orders by block, neighbour and slot.
    key_offsets = (
        sizes_to_offsets([len(words) for words in words_by_block.values()])
        * 2
        * len(vocab)
    )
    base_keys, strides = np.empty((2, len(vocab)), np.int64)
    for offset, words in zip(key_offsets, words_by_block.values()):
        base_keys[words], strides[words] = offset + 2 * np.arange(len(words)), 2 * len(
            words
        )
    base_key = base_keys.take(token_ids)
    stride = strides.take(token_ids)
    # Every text follows the previous text's end token; the first wraps around to the batch's last.
    shifts = {FOLLOWING: -1, PRECEDING: 1}
    keys = [
        base_key + side + stride * np.roll(token_ids, shift)
        for side, shift in shifts.items()
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)

    bounds = np.searchsorted(keys, key_offsets)
    partials = []
    for words, offset, start, end in zip(
        words_by_block.values(), key_offsets, bounds, bounds[1:]
    ):
        local_keys = keys[start:end] - offset
        neighbours = local_keys // (2 * len(words))
        is_new_neighbour = change_mask(neighbours)
        packed = _pack_arrays(
            word=vocab.take(words),
            neighbour=vocab.take(neighbours.compress(is_new_neighbour)),
            fresh=is_new_neighbour,
            slot=_downcast(local_keys - neighbours * (2 * len(words))),
            n=_downcast(counts[start:end]),
        )
        partials.append(packed)
    yield {"block": list(words_by_block), "counted": partials}


def _merge_block_counts(partials: pa.Table, blocks: int) -> pa.Table:
    """Merge a block's partial counts and list the words whose classes it needs from each `home`.

    `contexts` is sorted by side, then by word. `sizes` holds the number of distinct bigrams for
    each (side, word) pair, in the same order.
    """
    block = partials["block"][0].as_py()
    encoded_words, encoded_neighbours, slots, neighbours, counts = (
        _concat_partial_counts(partials["counted"])
    )
    word_ids = encoded_words.indices.to_numpy().take(slots >> 1)

    totals = np.bincount(word_ids, counts).astype(np.int64) // 2
    words = pa.table(
        {
            "word": encoded_words.dictionary,
            "n": totals,
            "end": pc.equal(encoded_words.dictionary, b""),
        }
    )
    order = pc.sort_indices(
        words, [("end", "descending"), ("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    packed_words = _pack_arrays(
        word=encoded_words.dictionary.take(order), n=totals[order]
    )

    local_ids = np.array(
        pc.index_in(
            encoded_neighbours.dictionary, encoded_words.dictionary.take(order)
        ).fill_null(-1)
    )
    remote = np.flatnonzero(local_ids < 0)
    num_ids = len(order)
    requests = [{"home": block, "part": 0, "words": packed_words}]
    for home_block, indices in _group_by_home_block(
        _assign_home_blocks(encoded_neighbours.dictionary.take(remote), blocks)
    ):
        requested = _pack_arrays(
            word=encoded_neighbours.dictionary.take(remote[indices])
        )
        requests.append({"home": home_block, "part": len(requests), "words": requested})
        local_ids[remote[indices]] = num_ids + np.arange(len(indices))
        num_ids += len(indices)

    keys = ((slots & 1) * len(order) + np.argsort(order).take(word_ids)) * num_ids
    keys += local_ids.take(encoded_neighbours.indices.to_numpy()).take(neighbours)
    del word_ids, slots, neighbours
    keys, counts = _sum_by_key(keys, counts)
    rows = keys // num_ids
    contexts = _pack_arrays(
        sizes=_downcast(np.bincount(rows)),
        neighbour=(keys - rows * num_ids).astype(np.int32),
        n=_downcast(counts),
    )
    row = {
        "block": block,
        "size": len(order),
        "words": packed_words,
        "contexts": contexts,
    }
    return pa.Table.from_pylist([{**row, "requests": requests}])


def _concat_partial_counts(packed_counts: pa.ChunkedArray) -> tuple:
    """Return dictionary-encoded words and neighbours, and each bigram's slot, neighbour, count."""
    partials = [unpack_arrays(packed.as_buffer()) for packed in packed_counts]
    encoded_words, encoded_neighbours = (
        pa.concat_arrays([part[name] for part in partials]).dictionary_encode()
        for name in ("word", "neighbour")
    )
    slot_offsets = sizes_to_offsets([2 * len(part["word"]) for part in partials])
    slots, counts = (
        np.concatenate([part[name].to_numpy() for part in partials], dtype=np.int64)
        for name in ("slot", "n")
    )
    slots += np.repeat(slot_offsets[:-1], [len(part["slot"]) for part in partials])
    is_new_neighbour = pa.chunked_array([part["fresh"] for part in partials]).to_numpy()
    return (
        encoded_words,
        encoded_neighbours,
        slots,
        np.cumsum(is_new_neighbour) - 1,
        counts,
    )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and summed counts. Most counts are 1 and skip the argsort."""
    unique_keys, sums = np.unique(keys, return_counts=True)
    above_one = np.flatnonzero(counts > 1)
    above_one = above_one[np.argsort(keys[above_one])]
    np.add.at(
        sums, np.searchsorted(unique_keys, keys[above_one]), counts[above_one] - 1
    )
    return unique_keys, sums


def _resolve_word_indices(requests: pa.Table) -> pa.Table:
    """Look up the index of each requested word in its home block.

    The home block's request to itself (part 0) lists all of its words.
    """
    requests = requests.sort_by("part")
    requested = [
        unpack_arrays(words.as_buffer())["word"] for words in requests["words"]
    ]
    indices = pc.index_in(pa.concat_arrays(requested), requested[0])
    index_lists = pa.ListArray.from_arrays(
        sizes_to_offsets([len(words) for words in requested]), indices
    )
    requesters = {name: requests[name].to_numpy() for name in ("block", "part")}
    routes = _pack_arrays(**requesters, places=index_lists)
    return pa.table({"block": requests["home"][:1], "routes": [routes]})
