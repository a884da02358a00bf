"""Test the repetition rules against a pure-Python reference implementation."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    read_texts,
    make_documents,
    random_text,
)
from tripmart.llm.queries import repetition_quality
from tripmart.llm.repetition import RepetitionLimits, apply_repetition_rules

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = text.split("\n")
    word_chars = sum(map(len, words))
    dup_lines = [
        line
        for i, line in enumerate(lines)
        if line in lines[:i] and re.search(WORD_PATTERN, line)
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(dup_lines),
        "dup_line_share": len("".join(re.findall(WORD_PATTERN, " ".join(dup_lines))))
        / max(word_chars, 1),
    }
    for n in range(5, 11):
        ngrams = list(zip(*(words[offset:] for offset in range(n))))
        counts = Counter(ngrams)
        dup_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }
        metrics[f"dup_{n}gram_share"] = sum(len(words[i]) for i in dup_positions) / max(
            word_chars, 1
        )
        metrics.setdefault("n_repeat_words", len(dup_positions))
    return metrics


def test_metrics_match_reference(spark, small_dir):
    small_vocab_texts = [random_text(seed, 60, vocabulary=2) for seed in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        *read_texts(spark, small_dir),
        random_text(0, 250_000, 12),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(apply_repetition_rules(make_documents(spark, texts))),
        strict=True,
    ):
        expected = reference_metrics(text or "")
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_ngrams_do_not_cross_document_boundaries(spark):
    rows = apply_repetition_rules(
        make_documents(spark, [random_text(1, 30)] * 9).coalesce(1)
    ).collect()
    assert all(row.kept and row.n_repeat_words == 0 for row in rows)


def test_reports_first_violated_rule(spark):
    passage = random_text(1, 9)
    text_by_rule = {
        None: random_text(2, 100),
        "n_words": random_text(3, 9),
        "n_repeat_words": f"{passage} {random_text(4, 40)} {passage}",
        "dup_line_share": "\n".join(
            f"{random_text(i, 6)}\nsubscribe-to-our-news" for i in range(9)
        ),
        "dup_5gram_share": f"{passage} {random_text(5, 80)} {passage}",
    }
    rows = collect_sorted_by_id(
        apply_repetition_rules(make_documents(spark, text_by_rule.values()))
    )
    assert [(row.broken_rule, row.kept) for row in rows] == [
        (rule, not rule) for rule in text_by_rule
    ]


def test_limits_are_configurable(spark):
    limits = RepetitionLimits(min_words=2, ngram_shares={2: 0.5})
    rows = collect_sorted_by_id(
        apply_repetition_rules(make_documents(spark, ["a b c d", "a b a b"]), limits)
    )
    assert [row.broken_rule for row in rows] == [None, "dup_2gram_share"]


def test_high_quality_documents_are_kept(spark, large_dir):
    high_quality_df = spark.read.parquet(f"{large_dir}/labels.parquet").filter(
        "quality = 1"
    )
    result_df = (
        repetition_quality(spark, large_dir)
        .join(high_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    assert result_df.selectExpr("avg(int(kept))").first()[0] > 0.99
