"""Test secret scanning. All credentials in this file are fake."""

import hashlib
import math
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    read_texts,
    make_documents,
    random_text,
)
from tripmart.llm.queries import secret_spans
from tripmart.llm.secret_scan import find_secrets, window_entropies

SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
SECRET_PATTERNS = {
    "assign": (
        rf"""{SECRET_NAME_PATTERN}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
RANDOM_KEY = "q7Zp2LxV9mKd4RbT8wYc1NfH6sJg"


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secrets(spark, texts, **options):
    rows = collect_sorted_by_id(find_secrets(make_documents(spark, texts), **options))
    return [[(s.kind, row.text[s.start : s.end]) for s in row.secrets] for row in rows]


def test_known_secret_formats_match_reference_regexes(spark, small_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        *read_texts(spark, small_dir),
        f'é🙂 Token = "{"3fa9" * 8}" API_KEY:AKIA{"Q7" * 8}',
        "password=short password: token=abcdef secret\n=abcdefgh toKen=abcdefgh",
        f"AKIA{'Z' * 15} {'a' * 23} token=",
        "abcdefgh",
        f"{random_text(0, 200_000)} ü passwd='hunter22'",
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(find_secrets(make_documents(spark, texts))),
        strict=True,
    ):
        assert [
            tuple(s) for s in row.secrets if s.kind in SECRET_PATTERNS
        ] == reference_spans(text or "")


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(spark):
    # These credentials are fake test data.
    hex_digits = "3fa9" * 6
    findings = collect_secrets(
        spark, [f'é🙂 my_Token" = "{hex_digits}"', "password = abcde", "apikey:abcdef"]
    )
    assert findings == [
        [("assign", f'Token" = "{hex_digits}'), ("hex", hex_digits)],
        [],
        [("assign", "apikey:abcdef")],
    ]


@given(st.text("abcdef0", min_size=8, max_size=40), st.integers(1, 8))
def test_sliding_window_entropy_matches_reference(text, window):
    window_counts = (
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    )
    expected = [
        -sum(c / window * math.log2(c / window) for c in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text.encode(), window)) == pytest.approx(
        expected, abs=1e-9
    )


def test_detects_high_entropy_strings_by_character_class(spark):
    padded_key = "x" * 60 + RANDOM_KEY + "x" * 60
    keys = {
        RANDOM_KEY: "entropy_mixed",
        padded_key: "entropy_mixed",
        "9F3A71C0B8E24D56A1F7": "entropy_hex",
        "J5XW2QZK7MRT4VNP6YHL": "entropy_upper",
    }
    findings = collect_secrets(spark, [f"größe {key}, danke" for key in keys])
    assert findings == [[(kind, key)] for key, kind in keys.items()]


def test_detects_short_mixed_case_keys_and_lowercase_keys(spark):
    # These keys are fake test data.
    keys = {RANDOM_KEY[:length]: "entropy_mixed" for length in range(20, 24)}
    keys |= {
        "q7Zp2LxV9mKd4Rbq7Zp2": "entropy_mixed",
        "k3x9q7m2z5w8r4k3x9q7m2z5": "entropy_lower",
    }
    findings = collect_secrets(spark, [f"see {key}." for key in keys])
    assert findings == [[(kind, key)] for key, kind in keys.items()]
    assert (
        collect_secrets(spark, [RANDOM_KEY[:19], "q7Zp2" * 4, "k3x9" * 8]) == [[]] * 3
    )


def test_allowlist_suppresses_only_entropy_findings(spark):
    non_secrets = [
        "3f2b8c1e-9a7d-4e60-b5c4-d1f0a8e7b962",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "org/2024/05/quick-brown-fox-jumps-lazily",
        "98127364509182736450918",
        f"EXAMPLE{RANDOM_KEY}",
    ]
    assert collect_secrets(spark, non_secrets) == [[]] * len(non_secrets)
    assert all(collect_secrets(spark, non_secrets[1:], allow=[]))
    findings = collect_secrets(
        spark, [RANDOM_KEY, f"token={RANDOM_KEY}"], allow=["q7.*"]
    )
    assert findings == [[], [("assign", f"token={RANDOM_KEY}")]]


def test_report_lists_and_hashes_spans(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    for row in secret_spans(spark, medium_dir).join(docs, "doc_id").collect():
        spans = reference_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert (row.spans, row.base_sha256) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            serialized.count(kind) for kind in SECRET_PATTERNS
        ]
