"""Test decontamination against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
)
from tests.support.compare import rows
from tripmart.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)
from tripmart.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_matches(texts, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        yield len(words), len(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("block_bytes", [1500, 1 << 20])
def test_contamination_matches_reference(spark, block_bytes):
    items = [
        (item_id, random_text(item_id, 4 + item_id, vocabulary=3))
        for item_id in range(15)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "two, WORDS"),
        (22, "two words"),
        (None, "ab " * 9),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(-seed, seed, 3) for seed in range(80)),
        random_text(99, 20_000, 4),
    ]
    result_df = find_contamination(
        make_documents(spark, texts),
        table(spark, items, BENCHMARK_SCHEMA),
        6,
        block_bytes,
    )
    expected = list(reference_matches(texts, items, 6))
    assert [
        (row.n_words, row.n_hit, row.item_ids)
        for row in collect_sorted_by_id(result_df)
    ] == expected


def test_reports_maximal_matches_with_offsets(spark):
    item = random_text(1, 40).split()
    texts = [
        f"a b c {' '.join(item[5:30]).upper()} d",
        "-".join(item[:12]),
        " ".join(item[:9]),
    ]
    result_df = find_contamination(
        make_documents(spark, texts),
        table(spark, [(7, " ".join(item))], BENCHMARK_SCHEMA),
    )
    matches = [
        [tuple(match) for match in row.matches]
        for row in collect_sorted_by_id(result_df)
    ]
    assert matches == [[(3, 25, "7", 5)], [(0, 12, "7", 0)], []]
    assert rows(longest_matches(result_df)) == [("7", 0, 3, 5, 25)]


def test_long_item_yields_one_match_per_occurrence(spark):
    item = random_text(1, 20_000)
    docs = make_documents(spark, [item, f"see {item}"]).coalesce(1)
    results = collect_sorted_by_id(
        find_contamination(docs, table(spark, [(7, item)], BENCHMARK_SCHEMA))
    )
    assert [[m[:2] for m in row.matches] for row in results] == [
        [(0, 20_000)],
        [(1, 20_000)],
    ]


def test_only_contaminated_rows_are_removed(spark):
    docs = make_documents(spark, [random_text(1, 30), random_text(2, 30), None])
    docs = docs.withColumnRenamed("source", "contaminated")
    clean_df = decontaminate(
        docs, table(spark, [(1, random_text(1, 12))], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns and rows(clean_df) == rows(
        docs.filter("doc_id > 0")
    )
    assert rows(decontaminate(docs, table(spark, [], BENCHMARK_SCHEMA))) == rows(docs)


def test_report_matches_reference_on_sample_data(spark, medium_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{medium_dir}/documents.parquet")
        )
    ]
    items = spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, item_ids in reference_matches(texts, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert [
        row[1:6]
        for row in collect_sorted_by_id(benchmark_contamination(spark, medium_dir))
    ] == expected
