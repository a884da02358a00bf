"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
)
from tests.support.compare import sort_rows, rows
from tripmart.llm.queries import simhash_groups
from tripmart.llm.simhash import (
    add_fingerprints,
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(texts):
    fingerprints = [plain_fingerprint(text) for text in texts]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return list(zip(fingerprints, groups))


def test_fingerprint_uses_all_shingles_of_long_text(spark):
    texts = [
        random_text(word_count, word_count)
        for word_count in (2**14 + 2, 2**14 + 3, 50_000)
    ]
    actual = collect_sorted_by_id(add_fingerprints(make_documents(spark, texts)))
    assert [row.fingerprint % 2**64 for row in actual] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_finds_each_pair_within_hamming_distance_once(spark, distance):
    rng, fingerprints = random.Random(distance), set()
    for base in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))):
        bits = [0, 62, 63, *rng.sample(range(1, 62), 5)]
        fingerprints |= {
            base ^ sum(1 << b for b in rng.sample(bits, i % 5)) for i in range(40)
        }
    signed = [(value - 2**64 * (value >> 63),) for value in fingerprints]
    pairs = find_near_duplicate_pairs(
        table(spark, signed, "fingerprint long"), distance
    ).collect()
    expected = [
        [a, b]
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert sorted(sorted(value % 2**64 for value in pair) for pair in pairs) == expected


def test_groups_include_transitive_matches(spark, either_plan):
    words = random_text(1, 900).split()
    overlapping_texts = [
        " ".join(words[start : start + 800]) for start in range(0, 100, 2)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping_texts,
        random_text(2, 50),
        random_text(2, 50).upper(),
    ]
    actual = collect_sorted_by_id(near_duplicate_groups(make_documents(spark, texts)))
    assert [
        (row.fingerprint % 2**64, row.component_id) for row in actual
    ] == reference_groups(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (random_text(seed, 50) for seed in range(4))
    records = [
        (5, a),
        (3, a),
        (3, a),
        (None, a),
        (3, b),
        (None, c),
        (None, c),
        (9, d),
        (9, f"{d} "),
    ]
    docs = table(spark, [*records, (7, None), (8, "")]).withColumnRenamed(
        "lang", "text_hash"
    )
    deduplicated_df = drop_near_duplicates(docs)
    actual = [
        (row.doc_id, row.text and row.text.strip()) for row in deduplicated_df.collect()
    ]
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(actual) == sort_rows(
        [(3, a), (3, b), (None, c), (9, d), (7, None)]
    )


def test_simhash_groups_query_matches_reference(spark, small_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{small_dir}/documents.parquet")
        )
    ]
    expected = [
        (i, f"{bits:016x}", group)
        for i, (bits, group) in enumerate(reference_groups(texts))
    ]
    assert rows(simhash_groups(spark, small_dir)) == expected
