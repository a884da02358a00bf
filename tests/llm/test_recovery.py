"""Test that operators that shuffle return the same rows after repeated loss of shuffle output."""

import pytest

from tests.support.compare import rows
from tests.support.losses import losing_shuffles
from tripmart.llm.queries import (
    balanced_shards,
    simhash_groups,
    source_mix,
    suffix_array_dedup,
)


@pytest.mark.parametrize(
    "query", [suffix_array_dedup, simhash_groups, source_mix, balanced_shards]
)
def test_results_are_unchanged_after_shuffle_loss(spark, small_dir, query):
    expected = rows(query(spark, small_dir))
    with losing_shuffles(spark):
        assert rows(query(spark, small_dir)) == expected
