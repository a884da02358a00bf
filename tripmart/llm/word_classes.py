"""Word classes by distributed exchange clustering (Uszkoreit and Brants, 2008).

The objective is that of Brown et al. (1992): the likelihood of the corpus under a class bigram
model. Each word is reassigned based on its own contexts. Class 0 is reserved for the end token.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.tasks import Columns, flat_map, sum_arrays
from tripmart.llm.texts import change_mask, sizes_to_offsets, concat_ranges
from tripmart.llm.word_blocks import FOLLOWING, PRECEDING, WordBlocks, unpack_arrays
from tripmart.operators.checkpoints import Measured, checkpoint_with_metrics

# A block's most frequent words are reassigned one at a time. Rarer words affect the counts less,
# so the step size grows by one for every `_STEP_GROWTH_DIVISOR` words processed.
_STEP_GROWTH_DIVISOR = 32
_MAX_STEP_SIZE = 2048
# Log-likelihood differences below this are treated as rounding error.
_GAIN_TOLERANCE = 1e-9


def exchange_clustering(
    blocks: WordBlocks, classes: int, num_passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster words and return the vocabulary (`word`, `n`, `word_class`) and class bigram counts.

    Each pass joins the blocks to the classes of their words' neighbours. A block moves a random
    half of its words to the classes with the highest likelihood gain, and the other half in the
    next pass. Spark then recounts the class bigrams, and only those counts are collected.
    Blocks do not see each other's moves, so a pass can lower the likelihood; the best clustering
    found is returned.
    """
    dtype = np.min_scalar_type(classes)

    def assign_classes(
        df: DataFrame, assign_fn: Callable
    ) -> tuple[Measured, DataFrame, np.ndarray]:
        classes_df = flat_map(df, assign_fn, "block long, classes binary")
        assignments = checkpoint_with_metrics(classes_df, in_loop=True)[0]
        contexts = blocks.with_classes(assignments, dtype)
        counts = sum_arrays(
            contexts, partial(_count_class_bigrams, classes=classes), classes**2
        )
        return assignments, contexts, counts.reshape(classes, classes)

    assignments, contexts, counts = assign_classes(
        blocks.words, partial(_init_classes, classes=classes)
    )
    best = assignments, counts
    for pass_index in range(num_passes):
        assignments, contexts, counts = assign_classes(
            contexts, partial(_exchange_batch, counts=counts, turn=pass_index)
        )
        if log_likelihood(counts) > log_likelihood(best[1]):
            best = assignments, counts
    return blocks.vocabulary(best[0], dtype), best[1]


def log_likelihood(counts: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log likelihood."""
    return _x_log_x(counts).sum() - 2 * _x_log_x(counts.sum(axis=1)).sum()


def class_gains(
    counts: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of adding each word to each class.

    Gains are measured after removing the word from its current class. `next_counts` and
    `prev_counts` count each word's neighbours by class, excluding `self_loops` (bigrams of the
    word with itself).
    """
    class_totals = counts.sum(axis=1)
    diagonal = counts.diagonal()
    words = np.arange(len(current_classes))
    word_totals = next_counts.sum(axis=1) + self_loops
    unique_totals, inverse = np.unique(word_totals, return_inverse=True)
    gains = (-2 * _x_log_x_delta(class_totals, unique_totals[:, None])).take(
        inverse, axis=0
    )
    intra_class = (
        next_counts[words, current_classes]
        + prev_counts[words, current_classes]
        + self_loops
    )
    current_gains = 2 * _x_log_x_delta(
        class_totals[current_classes], -word_totals
    ) - _x_log_x_delta(diagonal[current_classes], -intra_class)

    classes = len(counts)
    flat_gains = gains.reshape(-1)
    terms = _x_log_x(counts)
    unit_deltas = _x_log_x(counts + 1) - terms
    has_next = next_counts > 0
    has_prev = prev_counts > 0
    sides = (
        (counts.T, terms.T, unit_deltas.T, has_next, next_counts, prev_counts),
        (counts, terms, unit_deltas, has_prev, prev_counts, next_counts),
    )
    for (
        matrix,
        old_terms,
        side_unit_deltas,
        has_neighbour,
        side_counts,
        opposite_counts,
    ) in sides:
        # A word co-occurs with few classes, so visit only the nonzero cells.
        nonzero = np.flatnonzero(has_neighbour)
        word = nonzero // classes
        n = side_counts.take(nonzero)
        neighbour_class = nonzero - word * classes
        current_class = current_classes[word]

        # Most counts are 1. The rest mostly repeat across words, so compute each delta once.
        gains += (side_counts == 1).astype(float) @ side_unit_deltas
        above_one = np.flatnonzero(n > 1)
        keys = n[above_one].astype(np.int64) * classes + neighbour_class[above_one]
        keys, inverse = np.unique(keys, return_inverse=True)
        increments, row = np.divmod(keys, classes)
        deltas = _x_log_x(matrix[row] + increments[:, None]) - old_terms[row]
        word_starts = np.flatnonzero(change_mask(word[above_one]))
        gains[word[above_one[word_starts]]] += np.add.reduceat(
            deltas.take(inverse, axis=0), word_starts
        )

        # A move subtracts these counts from the current class's cells, while neighbours that
        # remain in that class add counts back.
        cell = matrix[neighbour_class, current_class]
        added_back = opposite_counts[words, current_classes][word]
        removal_deltas = _x_log_x(cell - n) - old_terms[neighbour_class, current_class]
        overlap = np.flatnonzero(added_back > 0)
        flat_gains[nonzero[overlap]] += (
            _x_log_x_delta(cell[overlap] + added_back[overlap], -n[overlap])
            - removal_deltas[overlap]
        )
        current_gains -= np.bincount(
            word,
            removal_deltas * (neighbour_class != current_class),
            len(current_classes),
        )

    needs_correction = has_next & has_prev
    needs_correction[self_loops > 0] = True
    nonzero = np.flatnonzero(needs_correction)
    word, neighbour_class = np.divmod(nonzero, classes)
    n_diagonal = diagonal[neighbour_class]
    n_next = next_counts.take(nonzero)
    n_prev = prev_counts.take(nonzero)
    next_delta, prev_delta, joint_delta = _x_log_x_delta(
        n_diagonal, np.stack([n_next, n_prev, n_next + n_prev + self_loops[word]])
    )
    flat_gains[nonzero] += joint_delta - (next_delta + prev_delta)
    gains[words, current_classes] = current_gains
    return gains


def _init_classes(batch: pa.RecordBatch, classes: int) -> Iterator[Columns]:
    for block, size in zip(batch["block"].to_pylist(), batch["size"].to_pylist()):
        assignments = 1 + (block + np.arange(size) - 1) % (classes - 1)
        if block == 0:
            assignments[0] = 0
        packed = assignments.astype(np.min_scalar_type(classes)).tobytes()
        yield {"block": [block], "classes": [packed]}


def _decode_block(row: pa.StructScalar, classes: int) -> list[np.ndarray]:
    """Decode a block's classes, number of bigrams per side and word, neighbour ids and counts."""
    assignments = np.frombuffer(
        row["classes"].as_buffer(), np.min_scalar_type(classes)
    ).copy()
    contexts = unpack_arrays(row["contexts"].as_buffer())
    sizes, neighbours, n = (
        contexts[name].to_numpy() for name in ("sizes", "neighbour", "n")
    )
    return [assignments, sizes.astype(np.int64).reshape(2, -1), neighbours, n]


def _count_class_pairs(
    first: np.ndarray, second: np.ndarray, weights: np.ndarray, classes: int
) -> np.ndarray:
    return np.bincount(first.astype(np.int64) * classes + second, weights, classes**2)


def _count_class_bigrams(batch: pa.RecordBatch, classes: int) -> np.ndarray:
    counts = np.zeros(classes**2)
    for row in batch.to_struct_array():
        assignments, sizes, neighbours, n = _decode_block(row, classes)
        first = np.repeat(assignments[: sizes.shape[1]], sizes[FOLLOWING])
        counts += _count_class_pairs(
            first, assignments.take(neighbours[: len(first)]), n[: len(first)], classes
        )
    return counts


def _exchange_batch(
    batch: pa.RecordBatch, counts: np.ndarray, turn: int
) -> Iterator[Columns]:
    """Run exchange pass number `turn` on each block in the batch.

    Every block starts from the same counts, so the result does not depend on the partitioning.
    """
    for row in batch.to_struct_array():
        block = row["block"].as_py()
        size = row["size"].as_py()
        is_selected = (
            np.random.default_rng([turn // 2, block]).integers(2, size=size) == turn % 2
        )
        assignments = _exchange_block(
            _decode_block(row, len(counts)), counts.copy(), is_selected
        )
        yield {"block": [block], "classes": [assignments.tobytes()]}


def _exchange_block(
    block: list[np.ndarray], counts: np.ndarray, is_selected: np.ndarray
) -> np.ndarray:
    """Reassign a block's selected words in steps, keeping its local copy of the counts exact."""
    (assignments, sizes, neighbours, weights), classes = block, len(counts)
    starts = sizes_to_offsets(sizes.ravel())[:-1].reshape(sizes.shape)
    moved_mask = np.zeros(len(assignments), bool)
    candidates = np.flatnonzero(is_selected & (assignments[: len(is_selected)] > 0))
    processed = 0

    def get_bigrams(words: np.ndarray, side: int) -> tuple[np.ndarray, ...]:
        """Return the word index, neighbour id, neighbour class and count per bigram on `side`."""
        lengths = sizes[side].take(words)
        entries = concat_ranges(starts[side].take(words), lengths)
        rows = np.repeat(np.arange(len(words)), lengths)
        neighbour_ids = neighbours.take(entries)
        return (
            rows,
            neighbour_ids,
            assignments.take(neighbour_ids),
            weights.take(entries).astype(float),
        )

    while processed < len(candidates):
        words = candidates[
            processed : processed
            + min(1 + processed // _STEP_GROWTH_DIVISOR, _MAX_STEP_SIZE)
        ]
        processed += len(words)
        indices = np.arange(len(words))
        current_classes = assignments[words].astype(np.int64)
        next_bigrams, prev_bigrams = get_bigrams(words, FOLLOWING), get_bigrams(
            words, PRECEDING
        )
        next_counts, prev_counts = (
            np.bincount(
                rows * classes + neighbour_classes, n, len(words) * classes
            ).reshape(-1, classes)
            for rows, _, neighbour_classes, n in (next_bigrams, prev_bigrams)
        )
        rows, neighbour_ids, _, n = next_bigrams
        loop_indices = np.flatnonzero(words.take(rows) == neighbour_ids)
        self_loops = np.bincount(rows[loop_indices], n[loop_indices], len(words))
        next_counts[indices, current_classes] -= self_loops
        prev_counts[indices, current_classes] -= self_loops
        gains = class_gains(
            counts, current_classes, next_counts, prev_counts, self_loops
        )
        gains[:, 0] = -np.inf
        best_classes = gains.argmax(axis=1)
        should_move = (
            gains[indices, best_classes]
            > gains[indices, current_classes] + _GAIN_TOLERANCE
        )
        if not should_move.any():
            continue

        # A bigram of two moved words is listed under both, so count it only under its first word.
        assignments[words[should_move]], moved_mask[words] = (
            best_classes[should_move],
            should_move,
        )
        prev_unmoved = ~moved_mask.take(prev_bigrams[1])
        moved_mask[words] = False
        for matrix, bigrams, include in (
            (counts, next_bigrams, True),
            (counts.T, prev_bigrams, prev_unmoved),
        ):
            changed = np.flatnonzero(should_move.take(bigrams[0]) & include)
            rows, neighbour_ids, neighbour_classes, n = (
                column.take(changed) for column in bigrams
            )
            old_counts = _count_class_pairs(
                current_classes.take(rows), neighbour_classes, n, classes
            )
            new_counts = _count_class_pairs(
                best_classes.take(rows), assignments.take(neighbour_ids), n, classes
            )
            matrix += (new_counts - old_counts).reshape(classes, classes)
    return assignments[: len(is_selected)]


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray | int) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
