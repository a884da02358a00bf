"""SimHash near-duplicate detection, using the anchor points of a covering code as join keys.

The anchors are the Hamming codewords over a fingerprint's low 63 bits. The code is perfect with
covering radius 1: every fingerprint is within one bit of exactly one anchor. If two fingerprints
differ in at most d bits, each is therefore within 1 + d bits of the other's nearest anchor
(Afrati et al., 2012). At most 128 fingerprints share a nearest anchor in any corpus, so the join
has no hot keys once fingerprints are deduplicated.
"""

from collections import defaultdict
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import StructType

from tripmart.functions.sql import aliased_exprs
from tripmart.llm.frames import pack_rows, store, unpack_rows
from tripmart.llm.tasks import Columns, annotate
from tripmart.network.components import connected_components
from tripmart.operators.checkpoints import checkpoint_with_metrics
from tripmart.operators.joins import lookup
from tripmart.session import create_local_df, task_count

_SEED = 42
_CHECK_BITS = 6
_CODE_BITS = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1
# A fingerprint has about 1, 30, 650 and 10,000 candidate anchors at distances 0 to 3.
_MAX_DISTANCE = 3
# Unpacked hashes take 64 bytes each, so the shingles of a long text are processed in batches.
_SHINGLE_BATCH_SIZE = 1 << 14


def add_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: the bits set in over half of a text's shingle hashes.

    Text is split on ASCII whitespace and only A to Z are lowercased. A text shorter than a shingle
    counts as one shingle. Null texts and texts without words have the fingerprint 0.
    """
    return annotate(
        docs, partial(_compute_fingerprints, size=shingle_words), "fingerprint long"
    )


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair (`src`, `dst`) of distinct fingerprints within `max_distance` bits once.

    Each fingerprint is replicated to the anchors within the covering radius plus `max_distance`
    and compared with the fingerprints that decode to them. A pair would match at both of its
    nearest anchors, so replicas for anchors greater than a fingerprint's own are skipped.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_MAX_DISTANCE}")
    spark = fingerprints.sparkSession
    low_bits = f"(fingerprint & {2**_CODE_BITS - 1})"
    syndromes = fingerprints.selectExpr(
        "fingerprint", f"{_syndrome_sql('fingerprint')} AS syndrome"
    )
    nearest_anchor = f"{low_bits} ^ shiftrightunsigned(shiftleft(1L, syndrome), 1)"
    build_side = syndromes.selectExpr(
        f"{nearest_anchor} AS anchor", "fingerprint AS dst"
    )
    probe_side = (
        syndromes.repartition(task_count(spark), "fingerprint")
        .join(
            broadcast(_anchor_flip_masks(spark, _COVERING_RADIUS + max_distance)),
            "syndrome",
        )
        .selectExpr(
            "fingerprint", f"{nearest_anchor} AS home", "explode(steps) AS step"
        )
        .filter(f"{low_bits} ^ step <= home")
        .selectExpr(
            f"{low_bits} ^ step AS anchor", f"fingerprint ^ {low_bits} ^ step AS step"
        )
    )
    same_anchor = f"bit_count(step & {2**_CODE_BITS - 1}) <= {_COVERING_RADIUS}"
    return (
        probe_side.join(build_side.hint("shuffle_hash"), "anchor")
        .withColumn("src", expr("anchor ^ step"))
        .filter(
            f"bit_count(src ^ dst) <= {max_distance} AND (src < dst OR NOT {same_anchor})"
        )
        .select("src", "dst")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` per document.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, so all texts
    without words form one group. `component_id` is the lowest id in the connected component, and
    is null only if all of its ids are null. `is_first` flags the rows with that id, breaking ties
    between different texts by the lowest `text_hash`.
    """
    hashed = docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    fingerprinted = store(add_fingerprints(hashed, shingle_words).drop("text")).df
    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"
    agg_exprs = aliased_exprs({"first": f"min({sort_key})", "copies": "count(*)"})
    nodes = store(fingerprinted.groupBy("fingerprint").agg(*agg_exprs)).df
    components = connected_components(
        store(find_near_duplicate_pairs(nodes, max_distance)).df
    )
    # Most documents are singletons and need no entry in the lookup table.
    members = store(
        nodes.join(components.toDF("fingerprint", "part"), "fingerprint", "left")
        .filter("copies > 1 OR part IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(part, fingerprint) AS part", "first")
    ).df
    canonical = members.groupBy("part").agg(expr("min(first) AS first"))
    canonical = canonical.selectExpr(
        "part", "first.doc_id AS first_id", "first.text_hash AS first_hash"
    )
    groups = lookup(members.drop("first"), canonical, "part").drop("part")
    return lookup(fingerprinted, groups, "fingerprint").selectExpr(
        *fingerprinted.columns,
        "coalesce(first_id, doc_id) AS component_id",
        "first_hash IS NULL OR doc_id <=> first_id AND text_hash = first_hash AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one copy of the first document in each group from `near_duplicate_groups`."""
    keys = ["doc_id", "text_hash"]
    grouped = near_duplicate_groups(docs, shingle_words, max_distance).groupBy(
        *keys, "is_first"
    )
    duplicates, metrics = checkpoint_with_metrics(
        grouped.count().filter("NOT is_first OR count > 1"),
        repeats="count_if(is_first)",
    )
    packed = pack_rows(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    deduplicated = lookup(packed, duplicates, keys, "anti")
    if metrics["repeats"]:
        canonical_copies = lookup(
            packed, duplicates.df.filter("is_first"), keys, "semi"
        )
        deduplicated = deduplicated.unionByName(canonical_copies.dropDuplicates(keys))
    return unpack_rows(deduplicated)


def _compute_fingerprints(column: pa.Array, size: int) -> Columns:
    bit_votes = np.zeros((len(column), 64), np.int32)
    for row, text in enumerate(column.fill_null(b"").to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(islice(words, offset, None) for offset in range(min(size, len(words))))
        )
        digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
        while batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
            bit_votes[row] += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return {"fingerprint": np.packbits(bit_votes > 0).view(">i8").astype(np.int64)}


def _syndrome_sql(value: str) -> str:
    """Build SQL for the Hamming syndrome: the XOR of the 1-based positions of set code bits."""
    masks = [
        sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        for check_bit in range(_CHECK_BITS)
    ]
    return " + ".join(
        f"bit_count({value} & {m}L) % 2 * {1 << i}" for i, m in enumerate(masks)
    )


def _anchor_flip_masks(spark: SparkSession, radius: int) -> DataFrame:
    """Return, per syndrome, all XOR masks of at most `radius` bits that yield a codeword."""
    masks = defaultdict(list)
    for num_flips in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), num_flips):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    return create_local_df(
        spark, masks.items(), StructType.fromDDL("syndrome int, steps array<long>")
    )
