"""Test every predefined query and the pipeline on edge-case and empty tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support.compare import rows
from tripmart.llm import queries
from tripmart.llm.frames import read_table, store

EXPECTED_LEADING_COLUMNS = {
    queries.repetition_quality: "n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.secret_spans: "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string,"
    " spans string",
    queries.suffix_array_dedup: "n_bytes bigint, n_removed bigint, n_spans bigint,"
    " kept_sha256 string",
    queries.benchmark_contamination: "n_words bigint, n_hit bigint, n_items bigint,"
    " items_sha256 string, contaminated boolean",
    queries.simhash_groups: "fingerprint string, component_id bigint",
    queries.toxicity_scores: "held_out boolean, score double, predicted int",
    queries.class_model_scores: "held_out boolean, n_tokens bigint, n_known bigint,"
    " train_tokens bigint, base_score double, score double",
    queries.source_mix: "size bigint, source_size bigint, target double, taken bigint",
    queries.balanced_shards: "size bigint, text_crc32 bigint, law string, shard int, slot bigint,"
    " grown_shard int",
    queries.language_predictions: "held_out boolean, lang_pred string, score double",
}
CONFLICTING_COLUMNS = "doc bytes Size score matches kept secrets shard count copies _salt row_hash a.b".split()
QUESTION = random_text(1000, 15)


def write_tables(output_dir, row_limit):
    input_rows = [
        *((i, random_text(i, 80), "xx", f"s{i % 4}") for i in range(40)),
        (40, random_text(0, 80), "xx", None),
        (41, f"{random_text(41, 60)} {QUESTION}", "xx", "s0"),
        *[(42, random_text(42, 80), "xx", "s0")] * 2,
        (None, random_text(43, 80), None, None),
        (44, random_text(44, 40_000), "xx", "s1"),
        (45, "Σήμερα ο καιρός είναι καλός και πάμε βόλτα", None, "s1"),
        *(
            (50 + i, text, "yy" if text else None, "s2")
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ]
    documents = dict(zip(("doc_id", "text", "lang", "source"), zip(*input_rows)))
    tables = {
        "documents": documents
        | dict.fromkeys(CONFLICTING_COLUMNS, ["extra"] * len(input_rows)),
        "benchmark": {"item_id": [1, 1, None], "text": [QUESTION, QUESTION, None]},
        "labels": {"doc_id": [*range(60), None], "toxic": [0, 0, 1, None] * 15 + [1]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns)[:row_limit], output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), None)


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("none"), 0)


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
@pytest.mark.parametrize("query", EXPECTED_LEADING_COLUMNS)
def test_query_returns_one_row_per_input_row(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = query(spark, data_dir)
    schema = ", ".join(map(" ".join, result_df.dtypes))
    assert schema.startswith(f"doc_id bigint, {EXPECTED_LEADING_COLUMNS[query]}")
    actual = rows(result_df.drop("broken_rule", "grown_shard"))
    assert [row[:1] for row in actual] == rows(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert not any(None in row[1:] for row in actual if row[0] is not None)


def test_each_pipeline_stage_produces_expected_rows(spark, odd_tables):
    docs, ids = read_table(spark, odd_tables, "documents"), {}
    input_dtypes, ids["input"] = docs.dtypes, [row.doc_id for row in docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, odd_tables)).df
        ids[name] = [doc_id for (doc_id,) in rows(docs, "doc_id")]
    assert set(ids["input"]) - set(ids["language_id"]) == {45, 50, 51, 52, 55}
    assert set(ids["language_id"]) - set(ids["near_dedup"]) == {40}
    assert ids["near_dedup"].count(42) == 1
    assert set(ids["near_dedup"]) - set(ids["decontamination"]) == {41}
    assert {ids["mixing"].count(doc_id) for doc_id in ids["decontamination"]} - {0} == {
        1,
        2,
    }
    assert ids["sharding"] == ids["mixing"]
    assert docs.select("shard", "slot").distinct().count() == len(ids["mixing"])


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.near_dedup, [40, 42, 51, 52]),
        (corpus_pipeline.decontamination, [41]),
        (corpus_pipeline.sharding, []),
    ],
)
def test_stage_handles_unfiltered_input(spark, odd_tables, stage, dropped):
    docs = read_table(spark, odd_tables, "documents")
    output_ids = [row.doc_id for row in stage(spark, docs, odd_tables).collect()]
    assert Counter(output_ids + dropped) == Counter(
        row.doc_id for row in docs.collect()
    )


def test_mixing_drops_blank_texts_and_samples_duplicates_equally(spark, odd_tables):
    docs = read_table(spark, odd_tables, "documents")
    mixed_df = corpus_pipeline.mixing(spark, docs, odd_tables)
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.dtypes == docs.dtypes
    assert (
        not {50, 51, 52} & set(copies)
        and copies[42] in (2, 4)
        and copies[None] in (1, 2)
    )


def test_pipeline_handles_empty_tables(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).count() == 0
