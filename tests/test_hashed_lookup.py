"""Tests for joining a fact table to a lookup table that is too large to broadcast."""

import pytest

from offerlens.operators import skew
from tests.support import to_multiset, physical_plan


@pytest.mark.parametrize("slice_share", [8.0, 0.25], ids=["none hot", "one hot"])
def test_uses_sort_merge_join_only_when_lookup_is_too_large_to_hash(
    spark, as_if_large, monkeypatch, slice_share
):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "SLICE_SHARE", slice_share)
    facts_df = spark.range(900).selectExpr(
        "id", "nullif(if(id < 400, 0, id % 70), 1) key"
    )
    lookup_df = spark.range(60).selectExpr("nullif(id % 50, 2) key", "id value")
    hash_join_df = skew.skew_aware_join(facts_df, lookup_df, ["key"], "left")
    assert "Sort" not in physical_plan(hash_join_df)

    monkeypatch.setattr(skew, "MAX_HASHED_BYTES", 0)
    sort_merge_join_df = skew.skew_aware_join(facts_df, lookup_df, ["key"], "left")
    assert "SortMergeJoin" in physical_plan(sort_merge_join_df)
    assert to_multiset(hash_join_df) == to_multiset(sort_merge_join_df)
