"""Test source mixing against a reference that iteratively redistributes capped sources' excess."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, table
from tests.support.compare import rows
from tripmart.llm.mixing import cyclic_weights, mix_sources, plan_mix
from tripmart.llm.queries import source_mix

DOC_SIZE_SCHEMA = "doc_id long, source string, tokens long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, scale):
    targets, budget, uncapped = {}, scale * sum(sizes.values()), set(sizes)
    while True:
        budget_per_weight = budget / (sum(weights[source] for source in uncapped) or 1)
        capped = {
            source
            for source in uncapped
            if weights[source] * budget_per_weight > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weights[source] * budget_per_weight for source in uncapped
            }
        targets |= {source: 2 * sizes[source] for source in capped}
        budget, uncapped = (
            budget - sum(targets[source] for source in capped),
            uncapped - capped,
        )


def assert_meets_targets(plan_rows, weights, scale):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in docs) for source, docs in rows_by_source.items()
    }
    for source, target in reference_targets(sizes, weights, scale).items():
        docs = rows_by_source[source]
        assert (docs[0].source_size, docs[0].target) == pytest.approx(
            (sizes[source], target)
        )
        assert sum(row.size * row.rate for row in docs) == pytest.approx(
            target, rel=1e-4
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
            for row in docs
        )
        sampled_size = sum(row.size * row.copies for row in docs)
        assert abs(sampled_size - target) <= max(row.size for row in docs) / 2
        tilts = [math.log(row.rate) / row.size for row in docs if 1e-300 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts), abs=1e-12)


def test_exponentially_tilted_sampling_rates_meet_targets(spark, either_plan):
    rng = random.Random(0)
    weights = {
        "hot": 1.0,
        "wanted": 9.0,
        "even": 1.0,
        "scorned": 0.001,
        None: 0.8,
        "off": 0.0,
    }
    sources = rng.choices(list(weights), [9, 1, 3, 3, 3, 1], k=1500)
    input_rows = [
        (i, source, int(rng.lognormvariate(5, 1.5))) for i, source in enumerate(sources)
    ]
    weights |= {"single": 0.001, "blank": 1.0}
    docs = table(
        spark,
        [*input_rows, (-1, "single", 700), (-2, "blank", 0), (-3, "blank", None)],
        DOC_SIZE_SCHEMA,
    )
    plan_df = plan_mix(
        docs, table(spark, weights.items(), WEIGHTS_SCHEMA), 0.8, size=col("tokens")
    )
    assert_meets_targets(plan_df.collect(), weights, 0.8)


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = table(
        spark,
        [(source,) for source in ["b", None, "B", "é", "a", "b"]],
        "source string",
    )
    expected = {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == expected


def test_mixing_replicates_whole_rows_deterministically(spark):
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed, seed) for seed in range(60))]
    docs = table(spark, [(i, text, "en", "abc"[i % 3]) for i, text in enumerate(texts)])
    docs, weights = docs.withColumnRenamed("lang", "copies"), cyclic_weights(
        docs, (5, 2, 1)
    )
    expected_copies = {
        row.doc_id: row.copies for row in plan_mix(docs, weights, 1.5).collect()
    }
    mixed_df = mix_sources(docs.repartition(7), weights, 1.5)
    assert mixed_df.columns == docs.columns and set(rows(mixed_df)) <= set(rows(docs))
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(expected_copies)


def test_report_meets_targets_on_sample_data(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    plan_rows = source_mix(spark, medium_dir).join(docs, "doc_id").collect()
    sources = sorted({row.source for row in plan_rows})
    assert all(row.size == len(row.text.encode().split()) for row in plan_rows)
    assert all(row.taken == row.size * row.copies for row in plan_rows)
    assert_meets_targets(
        plan_rows, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}, 1.5
    )
