"""Test the generic operators against brute-force results, with and without key skew."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quayflow.operators.asof import asof_join
from quayflow.operators.merge import upsert
from quayflow.operators.ordered import GREATEST, LEAST, SUM, Ordering
from quayflow.operators.quantiles import exact_percentiles
from quayflow.operators.ranges import range_join
from quayflow.operators.sampling import sample_per_group
from quayflow.operators.skew import (
    detect_hot_keys,
    flag_by_bloom_filter,
    prune_by_bloom_filter,
)
from quayflow.settings import HOT_KEY_ROWS, KEY_FILTER_WORDS
from tests.support import LARGE_SCALE_CONF, assert_same_rows, make_df, settings

START = datetime(2024, 3, 31)
KEY_VALUE_SCHEMA = "key string, value long"


def generate_skewed_rows(seed: int, num_rows: int = 300) -> list[tuple]:
    """Generate (key, timestamp, value) rows with timestamp ties and about a third on one hot key."""
    rng = random.Random(seed)
    return [
        (
            "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(50)}",
            START + timedelta(minutes=5 * rng.randrange(100)),
            rng.choice([None, *range(-3, 9)]),
        )
        for _ in range(num_rows)
    ]


def test_detect_hot_keys_flags_only_high_frequency_keys(spark):
    df = make_df(
        spark, generate_skewed_rows(1), "key string, at timestamp_ntz, value long"
    )
    assert detect_hot_keys(df, ["key"]) is None
    with settings(spark, {HOT_KEY_ROWS.name: 1}):
        hot_df = df.filter(detect_hot_keys(df, ["key"]))
    assert_same_rows(hot_df.select("key").distinct(), [("hot",)])


@pytest.mark.parametrize(
    ("words", "most_kept"), [(2**20, 1000), (256, 1400), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_kept):
    recent_df = spark.range(2000).selectExpr("id % 1000 AS id")
    history_df = spark.range(20_000)
    with settings(spark, {KEY_FILTER_WORDS.name: words}):
        retained_keys = [
            key
            for (key,) in prune_by_bloom_filter(recent_df, history_df, ["id"]).collect()
        ]
        flagged_df = flag_by_bloom_filter(recent_df, history_df, ["id"], "kept")
    assert sorted(retained_keys)[:1000] == list(range(1000))
    assert len(retained_keys) <= most_kept
    assert flagged_df.filter("NOT kept").count() == 20_000 - len(retained_keys)


@pytest.mark.parametrize(
    ("fold", "brute", "descending"),
    [(GREATEST, max, False), (LEAST, min, True), (SUM, sum, False)],
)
def test_time_bucketed_running_aggregate_covers_all_preceding_rows(
    spark, fold, brute, descending
):
    deduplicated = {
        (None if key == "k1" else key, ts): value
        for key, ts, value in generate_skewed_rows(2)
    }
    rows = [(*key_and_ts, value) for key_and_ts, value in deduplicated.items()]

    def aggregate_preceding(key, ts):
        other_rows = [
            (time, value)
            for row_key, time, value in rows
            if row_key == key and time != ts
        ]
        values = [
            v for time, v in other_rows if v is not None and (time > ts) == descending
        ]
        return brute(values) if values else None

    ordering = Ordering(["key"], ["at"], descending=descending).in_time_pieces()
    df = make_df(spark, rows, "key string, at timestamp_ntz, value long")
    result_df = ordering.fold_earlier(df, "earlier", fold, F.col("value"))
    assert_same_rows(
        result_df,
        [(key, ts, value, aggregate_preceding(key, ts)) for key, ts, value in rows],
    )


@pytest.mark.parametrize("limits", [{}, LARGE_SCALE_CONF], ids=["one_sort", "crowded"])
@pytest.mark.parametrize("forward", [False, True], ids=["backward", "forward"])
def test_asof_join_finds_the_nearest_event(spark, limits, forward):
    null_rows = [(None, START, 1), ("hot", None, 1), ("k1", None, 1)]
    rows = generate_skewed_rows(3) + null_rows
    events = generate_skewed_rows(4, 150) + null_rows

    def find_nearest_event(key, ts):
        candidates = [
            (time, value)
            for event_key, time, value in events
            if key
            and ts
            and time
            and event_key == key
            and (time >= ts if forward else time <= ts)
        ]
        select_nearest = min if forward else max
        return select_nearest(
            candidates,
            key=lambda e: (e[0], e[1] is not None, e[1]),
            default=(None, None),
        )

    with settings(spark, limits):
        joined_df = asof_join(
            make_df(spark, rows, "key string, at timestamp_ntz, own long"),
            make_df(spark, events, "key string, happened timestamp_ntz, value long"),
            *("key", "at", "happened", forward),
        )
        assert_same_rows(
            joined_df, [(*row, *find_nearest_event(*row[:2])) for row in rows]
        )


def test_range_join_finds_all_matches_for_any_interval_length(spark):
    rng = random.Random(5)
    intervals = [
        (key, start, start + timedelta(days=rng.choice([-1, 0, 1, 31, 32, 33, 400])))
        for key, start, _ in generate_skewed_rows(5, 100)
    ] + [("hot", datetime(1, 1, 1), datetime(9999, 12, 31))]
    points = [
        (key, ts + timedelta(days=rng.choice([0, 0, 1, 31, 32, 90])))
        for key, ts, _ in generate_skewed_rows(6)
    ]
    joined_df = range_join(
        make_df(spark, intervals, "key string, start timestamp_ntz, end timestamp_ntz"),
        make_df(spark, points, "key string, at timestamp_ntz"),
        *("key", "start", "end", "at"),
    )
    pairs = [
        (*interval, ts)
        for interval in intervals
        for key, ts in points
        if key == interval[0]
    ]
    assert_same_rows(
        joined_df, [pair for pair in pairs if pair[1] <= pair[3] <= pair[2]]
    )


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(7)
    groups = {
        "one": [5],
        None: [1, 1, 2, 9],
        "wide": [
            rng.randrange(-(10**n), 10**n) for n in range(1, 18) for _ in range(12)
        ],
        "close": [10**17 + n for n in range(100)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[(p * len(values) - 1) // 100]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    result_df = exact_percentiles(
        make_df(spark, rows, KEY_VALUE_SCHEMA), ["key"], "value", percentiles
    )
    assert_same_rows(result_df, expected)


def test_upsert_updates_inserts_and_preserves_unmatched_rows(spark):
    target_df = make_df(
        spark, [("kept", 1), ("changed", 1), (None, 1)], KEY_VALUE_SCHEMA
    )
    source_df = make_df(
        spark, [("changed", None), ("new", 2), (None, 2)], KEY_VALUE_SCHEMA
    )
    expected = [("kept", 1), ("changed", None), ("new", 2), (None, 2)]
    merged_df = upsert(target_df, source_df, ["key"])
    assert_same_rows(merged_df, expected)
    assert_same_rows(upsert(merged_df, source_df, ["key"]), expected)
    assert_same_rows(
        upsert(target_df, source_df, ["key"], null_safe=False), [*expected, (None, 1)]
    )


def test_upsert_rejects_duplicate_source_keys_that_can_match(spark):
    empty_df = make_df(spark, [], KEY_VALUE_SCHEMA)
    null_keys_df = make_df(spark, [(None, 1), (None, 1)], KEY_VALUE_SCHEMA)
    assert_same_rows(
        upsert(empty_df, null_keys_df, ["key"], null_safe=False), null_keys_df
    )
    for source_df, null_safe in (
        (null_keys_df, True),
        (null_keys_df.fillna("a"), False),
    ):
        with pytest.raises(Exception, match="repeats the key"):
            upsert(empty_df, source_df, ["key"], null_safe).collect()


def test_sample_per_group_treats_duplicates_as_separate_rows(spark):
    """Sample 2 of 10 rows from each of 400 groups, where 7 of the 10 rows are identical."""
    values = [0] * 7 + [1, 2, 3]
    df = make_df(
        spark,
        [(str(group), value) for group in range(400) for value in values],
        KEY_VALUE_SCHEMA,
    )
    sample = sample_per_group(df, "key", 2).collect()
    rank_counts = Counter((row.sample_no, row.group_rows) for row in sample)
    assert rank_counts == {(1, 10): 400, (2, 10): 400}
    value_counts = Counter(row.value for row in sample)
    assert value_counts == pytest.approx({0: 560, 1: 80, 2: 80, 3: 80}, abs=36)
    assert (
        max(Counter((row.key, row.value) for row in sample if row.value).values()) == 1
    )
    assert_same_rows(sample_per_group(df.repartition(5), "key", 2), sample)
