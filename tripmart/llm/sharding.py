"""Size-balanced sharding that co-locates linked documents, implemented in pure Spark SQL.

Uses balanced label propagation (Ugander and Backstrom, 2013): linked nodes move to the shard that
holds most of their neighbours, subject to its quota. Isolated nodes do not affect the edge cut,
so they are assigned last to even out the shard sizes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from tripmart.llm.frames import (
    pack_rows,
    slice_count,
    store,
    text_bytes,
    add_prefix_sum,
    hash_uniform,
    unpack_rows,
)
from tripmart.operators.checkpoints import Measured, checkpoint_with_metrics
from tripmart.operators.joins import KeyedRows, lookup

# Framing overhead per document in a shard, in bytes.
_RECORD_OVERHEAD = 8
# `monotonically_increasing_id` stores the partition id above this many low bits.
_ROW_BITS = 33
_MAX_IDLE_PASSES = 2


def shard_documents(
    docs: DataFrame, shards: int, group_key: Column | None = None, max_passes: int = 8
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `size`, `text_crc32`, `shard` and `slot` for each input row.

    `size` is the text's UTF-8 length plus 8 bytes, and every shard's total is within one document
    of the mean. Documents with the same `group_key` (the text by default) are linked to the first
    in their group and share its shard while capacity allows. Slots are numbered from 0 in shuffled
    order. Null text is treated as empty, a null key creates no links, and ids may be null or
    duplicated; every row gets its own slot. The result is independent of the input partitioning.
    """
    text = text_bytes()
    group_key = text if group_key is None else group_key
    nodes = _add_node_ids(
        docs.select(
            xxhash64(text).alias("text_hash"),
            "doc_id",
            when(group_key.isNotNull(), xxhash64(group_key)).alias("group"),
            (length(text).cast("long") + _RECORD_OVERHEAD).alias("size"),
            crc32(text).alias("text_crc32"),
        )
    )
    roots = nodes.df.groupBy("group").agg(
        expr("min(node) AS dst"), expr("count(group) AS n")
    )
    members = nodes.df.selectExpr("group", "node AS src")
    edges = lookup(members, roots.filter("n > 1").drop("n"), "group", "inner")
    assigned = store(propagate_balanced_labels(nodes.df, edges, shards, max_passes))
    shuffled = assigned.df.withColumn("draw", hash_uniform("node", "shard"))
    slots = add_prefix_sum(
        shuffled, ["shard"], _slice_sql(nodes), ["draw", "node"], "1L"
    )
    return slots.selectExpr(
        "doc_id", "text_hash", "size", "text_crc32", "shard", "before AS slot"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to new `shard=N` Parquet partitions using `shard_documents` assignments.

    Each file holds a sorted range of slots. Rows with the same id and text are deduplicated, and
    an arbitrary one of them is written to all of their slots.
    """
    keys = ["doc_id", "text_hash"]
    packed = pack_rows(docs, doc_id=col("doc_id"), text_hash=xxhash64(text_bytes()))
    slots, packed = assignments.select(*keys, "shard", "slot"), packed.dropDuplicates(
        keys
    )
    joined = slots.join(packed, [slots[key].eqNullSafe(packed[key]) for key in keys])
    ordered = unpack_rows(joined, "shard", "slot").orderBy("shard", "slot")
    ordered.write.parquet(path, partitionBy="shard")


def propagate_balanced_labels(
    nodes: DataFrame, edges: DataFrame, shards: int, max_passes: int = 8
) -> DataFrame:
    """Add `shard` to distinct nodes (`node`, `size` > 0), cutting few edges (`src`, `dst`).

    Propagation stops when no move has a positive gain, after two passes without a move, or at
    `max_passes`. Shard sizes are balanced regardless of when it stops.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    total_size = nodes.selectExpr("coalesce(sum(size), 0)").first()[0]
    capacity = f"({total_size} + shard) DIV {shards}"
    symmetric_sql = (
        "stack(2, src, dst, false, dst, src, true) AS (node, neighbour, followed)"
    )
    adjacency = store(edges.filter("src != dst").selectExpr(symmetric_sql)).df
    linked_nodes = adjacency.groupBy("node").agg(expr("bool_or(followed) AS followed"))
    initial_shard = expr(f"int(pmod(xxhash64(node), {shards})) AS shard")
    labels = store(
        nodes.select("node", "size", initial_shard).join(linked_nodes, "node")
    )

    neighbours = KeyedRows(adjacency.drop("followed"), "neighbour")
    idle_passes = 0
    for i in range(max_passes):
        proposals = store(_propose_moves(neighbours, labels))
        if not proposals.rows:
            break
        # Move a subset of nodes per pass; neighbours moving together would just swap shards.
        eligible = (
            f"xxhash64(node, {(i + 1) // 2}) & 1 = {i % 2}" if i else "NOT followed"
        )
        moves = store(
            _accept_moves(
                proposals.bounding(proposals.df.filter(eligible)), labels.df, capacity
            )
        )
        idle_passes = 0 if moves.rows or not i else idle_passes + 1
        if idle_passes == _MAX_IDLE_PASSES:
            break
        if moves.rows:
            joined = lookup(labels.df, moves, "node")
            labels = store(
                joined.withColumn("shard", coalesce("target", "shard")).drop("target")
            )
    return _fill_shards(nodes, labels, shards, capacity)


def _propose_moves(neighbours: KeyedRows, labels: Measured) -> DataFrame:
    """Return nodes with more neighbours in a `target` shard than their own, and the `gain`."""
    neighbour_labels = labels.bounding(
        labels.df.selectExpr("node AS neighbour", "shard AS target")
    )
    votes = (
        neighbours.lookup(neighbour_labels, "inner").groupBy("node", "target").count()
    )
    return (
        lookup(votes, labels, "node", "inner")
        .groupBy(*labels.df.columns)
        .agg(
            expr("max_by(target, struct(count, xxhash64(node, target))) AS target"),
            expr("max(count) - max(IF(target = shard, count, 0)) AS gain"),
        )
        .filter("gain > 0")
    )


def _accept_moves(proposals: Measured, labels: DataFrame, capacity: str) -> DataFrame:
    """Accept the proposed moves that fit their target shard's quota, highest gain first.

    A shard's quota is its free capacity plus the size it can swap evenly with each other shard.
    """
    swaps = (
        proposals.df.groupBy(expr("sort_array(array(shard, target)) AS pair"))
        .agg(
            expr(
                "(sum(size) - abs(sum(IF(shard < target, size, -size)))) DIV 2 AS room"
            )
        )
        .selectExpr("explode(pair) AS shard", "room")
    )
    quotas = (
        swaps.union(labels.selectExpr("shard", "-size"))
        .groupBy("shard")
        .agg(expr(f"{capacity} + sum(room) AS quota"))
    )
    bucket_sql = f"struct(-gain, {_slice_sql(proposals)})"
    shuffled = proposals.df.withColumn("draw", hash_uniform("node"))
    cumulative = add_prefix_sum(
        shuffled, ["target"], bucket_sql, ["draw", "node"], "size"
    )
    with_quotas = lookup(cumulative, quotas.toDF("target", "quota"), "target")
    return with_quotas.filter("before + size <= quota").select("node", "target")


def _fill_shards(
    nodes: DataFrame, labels: Measured, shards: int, capacity: str
) -> DataFrame:
    """Keep labels up to each shard's capacity and assign all other nodes to the free space."""
    shuffled = labels.df.withColumn("draw", hash_uniform("node"))
    cumulative = add_prefix_sum(
        shuffled, ["shard"], _slice_sql(labels), ["draw", "node"], "size"
    )
    pinned = store(
        cumulative.filter(f"before + size <= {capacity}").select(
            "node", "size", "shard"
        )
    )
    all_shards = nodes.sparkSession.range(shards).selectExpr(
        "int(id) AS shard", "0L AS size"
    )
    free_ranges, metrics = checkpoint_with_metrics(
        all_shards.unionByName(pinned.df.drop("node"))
        .groupBy("shard")
        .agg(expr(f"{capacity} - sum(size) AS room"))
        .withColumn("end", F.sum("room").over(Window.orderBy("shard")))
        .filter("room > 0"),
        width="coalesce(ceil(avg(room)), 1)",
    )
    # Range-join unassigned nodes to free space by cumulative size, keyed on equal-width bins.
    bin_sql = f"explode(sequence((end - room) DIV {metrics['width']}, end DIV {metrics['width']})) AS cell"
    labelled = store(lookup(nodes, pinned.bounding(pinned.df.drop("size")), "node"))
    unassigned = (
        labelled.df.filter("shard IS NULL")
        .drop("shard")
        .withColumn("draw", hash_uniform("node"))
    )
    binned = (
        add_prefix_sum(unassigned, [], _slice_sql(labelled), ["draw", "node"], "size")
        .withColumn("middle", expr("before + size DIV 2"))
        .withColumn("cell", expr(f"middle DIV {metrics['width']}"))
    )
    in_range = "middle >= end - room AND middle < end"
    assigned = lookup(
        binned, free_ranges.df.selectExpr("*", bin_sql), "cell", "inner", in_range
    )
    return labelled.df.filter("shard IS NOT NULL").union(
        assigned.select(*labelled.df.columns)
    )


def _add_node_ids(df: DataFrame) -> Measured:
    """Add `node`, each row's index in sorted order. Even duplicate rows are spread across tasks."""
    sort_keys = [*df.columns, "place"]
    salted = store(df.withColumn("place", monotonically_increasing_id())).df
    ordered = store(
        salted.orderBy(*sort_keys).withColumn("place", monotonically_increasing_id())
    )
    tagged = ordered.df.withColumn("part", shiftright("place", _ROW_BITS))
    partition_start = F.sum("count").over(Window.orderBy("part")) - col("count")
    offset = (partition_start - shiftleft("part", _ROW_BITS)).alias("shift")
    with_offsets = lookup(
        tagged, tagged.groupBy("part").count().select("part", offset), "part"
    )
    return ordered.bounding(
        with_offsets.selectExpr(*df.columns, "place + shift AS node")
    )


def _slice_sql(table: Measured) -> str:
    return f"floor(draw * {slice_count(table.rows)})"
