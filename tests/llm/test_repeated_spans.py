"""Test exact substring deduplication against brute-force substring counts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    table,
)
from tripmart.llm.queries import suffix_array_dedup
from tripmart.llm.repeated_spans import remove_repeated_spans


def reference_span_removal(texts, length):
    """Yield the removed spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes


def assert_matches_reference(spark, texts, length, **options):
    rows = collect_sorted_by_id(
        remove_repeated_spans(make_documents(spark, texts), length, **options)
    )
    actual = [
        ([tuple(span) for span in row.removed], bytes(row.kept_bytes)) for row in rows
    ]
    assert actual == list(reference_span_removal(texts, length))


def test_handles_duplicates_shared_passages_and_edge_cases(spark, either_plan):
    passage = random_text(1, 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(seed, seed)} {passage} {random_text(-seed, 30)}"
            for seed in range(2, 30)
        ),
        *[random_text(40, 100)] * 3,
        *[
            random_text(41, 100)[:size] + suffix
            for size in (199, 200)
            for suffix in ("", "é", "è")
        ],
        f"{random_text(42, 50)} | {random_text(42, 50)}",
        "b" * 200,
        "c" * 201,
        f"{random_text(43, 30_000)} {passage}",
    ]
    assert_matches_reference(spark, texts, 200)


@pytest.mark.parametrize("anchor_pieces", [3, 10_000])
def test_random_binary_alphabet_texts_match_reference(spark, anchor_pieces):
    rng = random.Random(0)
    texts = ["".join(rng.choices("a\n", k=rng.randrange(120))) for _ in range(100)]
    assert_matches_reference(spark, texts, 16, anchor_pieces=anchor_pieces)


def test_matches_do_not_cross_document_boundaries(spark):
    text = random_text(1, 100)[:300]
    docs = make_documents(
        spark, [text[:150], text[151:], f"{text[:150]}\n{text[151:]}"]
    )
    assert not any(
        row.removed for row in remove_repeated_spans(docs.sort("doc_id")).collect()
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, random_text(1, 60)),
        (1, random_text(1, 60)),
        (1, random_text(2, 60)),
        (None, random_text(3, 60)),
    ]
    actual = [
        bytes(row.kept_bytes)
        for row in remove_repeated_spans(table(spark, rows)).collect()
    ]
    assert sorted(actual) == sorted(
        [b"", b"", random_text(2, 60).encode(), random_text(3, 60).encode()]
    )


def test_report_matches_reference_on_sample_data(spark, medium_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{medium_dir}/documents.parquet")
        )
    ]
    sizes = [len(text.encode()) for text in texts]
    expected = [
        (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for size, (spans, kept_bytes) in zip(sizes, reference_span_removal(texts, 200))
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(suffix_array_dedup(spark, medium_dir))
    ] == expected
