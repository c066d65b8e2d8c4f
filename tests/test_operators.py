"""Test generic operators against brute-force references on random data with one hot key."""

import random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from fenceline.operators import joins, timeline
from fenceline.operators.ranking import exact_median
from tests.support import make_df, collect_rows, collect_sorted_rows


def random_events(seed, count=600):
    rng = random.Random(seed)
    return [
        (rng.choice("aaabcd"), 900 * rng.randint(-300, 300) + rng.choice([-1, 0, 0, 1]))
        for _ in range(count)
    ]


def make_events_df(spark, events):
    numbered = [(*event, row_num) for row_num, event in enumerate(events)]
    return make_df(
        spark, numbered, key="string", second="bigint", row_num="bigint"
    ).repartition(5)


@pytest.mark.parametrize(("at_least", "within"), [(0, 900), (1, 3600), (900, 200_000)])
def test_join_preceding_events_matches_range_join(spark, monkeypatch, at_least, within):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 2)
    probes = random_events(1)
    events = random_events(2)
    expected = [
        (key, second, len(preceding), max(preceding))
        for key, second in probes
        if (
            preceding := [
                time
                for event_key, time in events
                if event_key == key and at_least <= second - time <= within
            ]
        )
    ]
    result_df = timeline.join_preceding_events(
        make_events_df(spark, probes),
        make_events_df(spark, events),
        ["key"],
        within=within,
        at_least=at_least,
    )
    assert collect_sorted_rows(
        result_df, "key", "second", "matches", "latest.second"
    ) == sorted(expected)


def test_adjacent_events_are_found_across_empty_days(spark):
    events = random_events(3, count=60) + [("a", 10**9), ("lonely", 5)]
    expected = []
    for key in {key for key, _ in events}:
        seconds = sorted({second for event_key, second in events if event_key == key})
        expected += zip(
            [key] * len(seconds),
            seconds,
            [None, *seconds[:-1]],
            [*seconds[1:], None],
            strict=True,
        )
    result_df = timeline.with_adjacent_events(
        make_events_df(spark, events * 2), ["key"]
    )
    assert collect_sorted_rows(
        result_df, "key", "second", "before.second", "after.second"
    ) == sorted(expected)


def test_sessionizing_slots_matches_sessionizing_records(spark):
    events, expected = random_events(4), []
    for key, second in sorted(events):
        if expected and expected[-1][0] == key and second - expected[-1][2] <= 1800:
            expected[-1] = (*expected[-1][:2], second)
        else:
            expected.append((key, second, second))
    sessionized_df = timeline.sessionize_spans(
        timeline.aggregate_slot_spans(make_events_df(spark, events), ["key"], 1800),
        ["key"],
        1800,
    )
    assert (
        collect_sorted_rows(
            sessionized_df.groupBy("key", "run_start").agg(F.max("last_second"))
        )
        == expected
    )


def test_nested_span_does_not_end_session_early(spark):
    spans = [("a", 0, 100), ("a", 10, 11), ("a", 105, 106), ("a", 112, 113)]
    spans_df = make_df(
        spark, spans, key="string", first_second="bigint", last_second="bigint"
    )
    sessionized_df = timeline.sessionize_spans(spans_df, ["key"], 5)
    assert collect_sorted_rows(sessionized_df, "run_start") == [
        (0,),
        (0,),
        (0,),
        (112,),
    ]


def test_exact_median_returns_lower_median(spark):
    events = random_events(5) + [("one", -7), ("two", 10**11), ("two", -(10**11))]
    expected = {
        key: median_low(value for event_key, value in events if event_key == key)
        for key, _ in events
    }
    assert (
        dict(
            collect_rows(exact_median(make_events_df(spark, events), ["key"], "second"))
        )
        == expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_broadcast_and_salted_semi_joins_return_same_rows(spark, max_broadcast_bytes):
    events = random_events(6)
    keys_df = make_df(spark, [("a",), ("d",), (None,)], key="string")
    matched_df = joins.semi_join(
        make_events_df(spark, events), keys_df, max_broadcast_bytes
    )
    assert collect_sorted_rows(matched_df, "key", "second") == sorted(
        event for event in events if event[0] in "ad"
    )


def test_anti_join_is_null_safe(spark):
    events_df = make_events_df(spark, [("a", 1), ("a", None), (None, None), (None, 1)])
    excluded_df = make_events_df(spark, [("a", None), (None, None)]).drop("row_num")
    assert collect_sorted_rows(
        joins.anti_join(events_df, excluded_df), "key", "second"
    ) == [("a", 1), (None, 1)]
