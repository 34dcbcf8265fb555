from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offerlens.features import labels
from offerlens.features.cleaning import clean_events
from offerlens.operators import joins, skew
from offerlens.operators.quantiles import group_quantiles
from offerlens.operators.skew import BLOCK_WIDTH
from offerlens.schemas import RAW_EVENTS
from offerlens.session import create_report_df
from tests.made_up_tables import generate_edge_case_events, received, viewed
from tests.support import assert_same_rows, to_multiset, compute_reference_labels

TIMES = st.sampled_from(
    [None, -BLOCK_WIDTH, -1, 0, 1, BLOCK_WIDTH - 1, BLOCK_WIDTH, 10**12]
)
EVENT_FIELDS = (
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["o1", "o2", None]),
    TIMES,
)
EVENT_LOGS = st.lists(
    st.builds(received, *EVENT_FIELDS) | st.builds(viewed, *EVENT_FIELDS),
    min_size=40,
    max_size=90,
)


def cleaned(spark, events):
    return clean_events(create_report_df(spark, events, RAW_EVENTS.toDDL()))


@given(events=EVENT_LOGS)
def test_labels_match_brute_force_reference(spark, either_size, events):
    assert to_multiset(labels.label_receipts(cleaned(spark, events))) == to_multiset(
        compute_reference_labels(events)
    )


@given(events=EVENT_LOGS)
def test_labels_from_receipt_view_pairs_match_reference(spark, either_size, events):
    pairs_df = labels.build_receipt_view_pairs(cleaned(spark, events))
    assert to_multiset(labels.build_labels_from_pairs(pairs_df)) == to_multiset(
        compute_reference_labels(events)
    )


@pytest.mark.parametrize(
    ("slice_share", "max_hot_keys", "last_time"),
    [
        (8.0, 1_000, 400_000),
        (1.0, 1_000, 400_000),
        (1.0, 1_000, 240),
        (0.1, 2, 400_000),
    ],
    ids=["none hot", "one hot", "one hot with few times", "too many hot"],
)
def test_train_test_split_is_independent_of_hot_key_detection(
    spark, as_if_large, monkeypatch, slice_share, max_hot_keys, last_time
):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "SLICE_SHARE", slice_share)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    events = [
        event
        for event in generate_edge_case_events(400, seed=3)
        if (event[2] or 0) <= last_time
    ]
    reference_labels = compute_reference_labels(events)
    expected = []
    for person, offer_id, time, *label_fields in reference_labels:
        times = [
            row[2]
            for row in reference_labels
            if row[0] == person and None not in (person, row[2])
        ]
        cutoff = float(np.quantile(times, 0.75)) if times else None
        is_training = None not in (time, cutoff) and time <= cutoff
        expected.append(
            (person, offer_id, time, *label_fields, cutoff, int(is_training))
        )
    assert_same_rows(labels.label_and_split(cleaned(spark, events)), expected)


def test_splitting_skewed_join_key_preserves_all_pairs(spark, either_size, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_SLICE", 50)
    receipt_times = range(0, 120, 3)
    view_times = range(0, 100, 5)
    events = [received("guest", "o1", time) for time in receipt_times]
    events += [viewed("guest", "o1", time) for time in view_times]
    expected = [
        ("guest", "o1", r, v, 1) for r in receipt_times for v in view_times if r <= v
    ]
    expected += [
        ("guest", "o1", r, None, 0) for r in receipt_times if r > max(view_times)
    ]
    assert to_multiset(
        labels.build_receipt_view_pairs(cleaned(spark, events * 2))
    ) == to_multiset(expected)


@given(
    rows=st.lists(st.tuples(st.sampled_from([*"abcdefg", None]), TIMES), min_size=30)
)
def test_group_quantiles_match_numpy(spark, either_size, rows):
    quantiles = {"least": 0.0, "third": 1 / 3, "upper": 0.75, "most": 1.0}
    times_by_key = defaultdict(list, untimed=[])
    for key, time in rows:
        times_by_key[key] += [] if time is None else [time]

    def compute_quantiles(times):
        return [
            float(np.quantile(times, q)) if times else None for q in quantiles.values()
        ]

    expected = [
        (key, len(times), *compute_quantiles(times))
        for key, times in times_by_key.items()
    ]
    df = create_report_df(spark, [*rows, ("untimed", None)], "key string, time bigint")
    assert_same_rows(group_quantiles(df, ["key"], "time", quantiles, "count"), expected)


@pytest.mark.parametrize(("quantile", "cutoff"), [(0.75, 126.0), (0.5, 84.0)])
def test_customer_cutoff_is_interpolated(spark, quantile, cutoff):
    events_df = cleaned(spark, [received("a", "o1", 0), received("a", "o1", 168)])
    cutoffs_df = labels.compute_customer_cutoffs(
        labels.label_receipts(events_df), quantile
    )
    assert to_multiset(cutoffs_df) == to_multiset([("a", 2, cutoff)])
