"""Test shard balance, slot assignment and edge cut size."""

import random
import zlib
from collections import Counter, defaultdict

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, table
from tests.support.compare import rows
from tripmart.llm.queries import SHARDS, balanced_shards
from tripmart.llm.sharding import (
    propagate_balanced_labels,
    shard_documents,
    write_shards,
)


def assert_balanced_and_contiguous(assignments, n_shards):
    mean_shard_size = sum(row.size for row in assignments) / n_shards
    max_doc_size = max(row.size for row in assignments)
    assert {row.shard for row in assignments} <= set(range(n_shards))
    for shard in range(n_shards):
        shard_rows = [row for row in assignments if row.shard == shard]
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_doc_size
        )
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_duplicate_texts_are_assigned_to_same_shard(spark, large_dir):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet")
    assignments = balanced_shards(spark, large_dir).join(docs, "doc_id").collect()
    assert len(assignments) == docs.count()
    assert_balanced_and_contiguous(assignments, SHARDS)
    shards_by_text = defaultdict(set)
    for row in assignments:
        text = row.text.encode()
        assert (row.size, row.text_crc32) == (len(text) + 8, zlib.crc32(text))
        shards_by_text[text].add(row.shard)
    assert (
        len(shards_by_text) < len(assignments)
        and max(map(len, shards_by_text.values())) == 1
    )


def test_shards_stay_balanced_when_duplicate_group_exceeds_shard_size(
    spark, either_plan
):
    other_rows = enumerate(
        [*EDGE_CASE_TEXTS[:9], *(random_text(seed // 2, 10) for seed in range(400))]
    )
    input_rows = [*other_rows, *[(7, random_text(-1, 10))] * 300, (None, "no id")]
    assignments = shard_documents(table(spark, input_rows), 6, max_passes=3).collect()
    assert Counter(row.doc_id for row in assignments) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    assert_balanced_and_contiguous(assignments, 6)


def test_label_propagation_cuts_fewer_edges_than_random_assignment(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(600) for _ in range(4)
    ]
    nodes_df = table(spark, [(node, 1) for node in range(600)], "node long, size long")
    labels_df = propagate_balanced_labels(
        nodes_df, table(spark, edges, "src long, dst long"), shards=4
    )
    shard_by_node = dict(labels_df.select("node", "shard").collect())
    assert Counter(shard_by_node.values()) == dict.fromkeys(range(4), 150)
    assert sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in edges
    ) < 0.15 * len(edges)


def test_written_shards_are_complete_and_deterministic(spark, tmp_path):
    docs = make_documents(
        spark, [None, *(random_text(seed % 20, 9) for seed in range(30))]
    )
    docs = docs.union(docs.filter("doc_id < 5")).withColumnRenamed("lang", "slot")
    write_shards(docs, shard_documents(docs, 3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "text") == rows(docs, "doc_id", "text")
    rerun_df = shard_documents(docs.repartition(5), 3)
    assignment_cols = ("doc_id", "shard", "slot")
    assert rows(written_df, *assignment_cols) == rows(rerun_df, *assignment_cols)
