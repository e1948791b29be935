"""Test the generic operators against brute force, using plain windows, buckets and range slices."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_approx_quantile, assert_same_records, to_records
from tests.feeds import make_df
from twinclock.counted import COPIES
from twinclock.operators import ordered
from twinclock.operators.asof import asof_join, asof_join_ties
from twinclock.operators.intervals import label_overlapping_intervals, overlap_join
from twinclock.operators.joins import (
    diff_row_counts,
    left_join_sparse,
    null_safe_anti_join,
)
from twinclock.operators.lookback import find_last_within_limit
from twinclock.operators.ordered import find_hot_keys, build_ordered_groups
from twinclock.operators.quantiles import (
    exact_quantile,
    build_histogram,
    build_weighted_points,
)
from twinclock.operators.runs import number_runs
from twinclock.operators.similarity import resolve_components, find_nearest_neighbors
from twinclock.operators.sliding import with_leading_aggregates, with_trailing_sums
from twinclock.sources.scratch import stage

EVENTS_SCHEMA = "key string, at bigint, id bigint, value bigint"
INTERVALS_SCHEMA = "key string, id bigint, start bigint, end bigint"


def events(seed: int, count: int = 200, values=(None, -2, -1, 0, 1, 5)) -> list[dict]:
    """Generate rows sorted by key, time and id, with one hot key and many tied timestamps."""
    rng = random.Random(seed)
    rows = [
        {
            "key": rng.choice("aaaaaabbc"),
            "at": rng.randrange(-30, 60),
            "id": event_id,
            "value": rng.choice(values),
        }
        for event_id in range(count)
    ]
    return sorted(rows, key=lambda row: (row["key"], row["at"], row["id"]))


def make_intervals(seed: int, lengths=(0, 0, 1, 2, 3, 40)) -> list[dict]:
    return [
        {
            "key": row["key"],
            "id": row["id"],
            "start": row["at"],
            "end": row["at"] + row["value"],
        }
        for row in events(seed, 80, lengths)
    ]


def make_shuffled_df(spark, rows: list[dict], schema: str = EVENTS_SCHEMA):
    return make_df(spark, random.Random(0).sample(rows, len(rows)), schema)


def non_null_values(rows: list[dict]) -> list[int]:
    return [row["value"] for row in rows if row["value"] is not None]


@pytest.mark.parametrize("bucket", [None, 7])
def test_scan_matches_sequential_pass_over_each_group(spark, either_scale, bucket):
    rows, value = events(1), F.col("value")
    result = build_ordered_groups(
        make_shuffled_df(spark, rows), ["key"], ["at", "id"], bucket=bucket
    ).scan(
        place=ordered.row_position(),
        summed=ordered.running_aggregate(F.sum, value),
        least_before=ordered.running_aggregate(F.min, value, inclusive=False),
        latest=ordered.last_non_null(value),
        previous=ordered.previous_value(value),
        total=ordered.total(F.col("id")),
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row["key"]):
        group = list(group)
        for index, row in enumerate(group):
            prefix_values = non_null_values(group[: index + 1])
            window_values = {
                "place": index + 1,
                "summed": sum(prefix_values) if prefix_values else None,
                "least_before": min(non_null_values(group[:index]), default=None),
                "latest": prefix_values[-1] if prefix_values else None,
                "previous": group[index - 1]["value"] if index else None,
                "total": sum(member["id"] for member in group),
            }
            expected.append(row | window_values)
    assert_same_records(to_records(result.rows), expected)


@pytest.mark.parametrize("bucket", [None, 2, 20])
def test_history_spans_short_and_long_slices(spark, bucket):
    rows = events(2)
    groups = build_ordered_groups(
        make_shuffled_df(spark, rows), ["key"], ["at", "id"], bucket=bucket
    )
    history_by_id = {
        row["id"]: row["history"]
        for row in to_records(groups.with_history("history", "id", 4))
    }
    for index, row in enumerate(rows):
        previous_ids = [
            other["id"]
            for other in reversed(rows[:index])
            if other["key"] == row["key"]
        ]
        assert history_by_id.pop(row["id"]) == (previous_ids + [None] * 4)[:4]
    assert not history_by_id


def test_exact_duplicates_split_across_tasks_get_unique_row_numbers(spark, as_if_huge):
    duplicates_df = (
        spark.range(4_000, numPartitions=16)
        .select(F.lit("a"), F.lit(1))
        .toDF("key", "at")
    )
    groups = build_ordered_groups(duplicates_df, ["key"], ["at"])
    numbered_df = groups.scan(place=ordered.row_position()).rows
    assert groups.sliced
    assert sorted(row["place"] for row in to_records(numbered_df)) == list(
        range(1, 4_001)
    )


def test_hot_key_detection_uses_largest_group_or_bucket(spark):
    df = spark.range(100).select(F.lit("a").alias("key"), "id")
    spark.conf.set(ordered.MAX_GROUP_ROWS, 20)
    try:
        assert find_hot_keys(df, ["key"])
        assert not find_hot_keys(df, ["key"], F.floor(F.col("id") / 10))
        assert find_hot_keys(df, ["key"], F.floor(F.col("id") / 50))
        assert find_hot_keys(df, ["key"], F.floor(F.col("id") / 2))
    finally:
        spark.conf.unset(ordered.MAX_GROUP_ROWS)


def test_detects_hot_key_when_duplicates_compress_to_small_file(spark):
    duplicates_df = stage(spark.range(6_000_000).select(F.lit("a").alias("key")))
    assert to_records(find_hot_keys(duplicates_df, ["key"]).groups) == [{"key": "a"}]


@pytest.mark.parametrize("bucket", [None, 60])
def test_scan_handles_mix_of_skewed_and_regular_groups(spark, bucket):
    rows = events(11)
    spark.conf.set(ordered.MAX_GROUP_ROWS, 100)
    try:
        input_df = make_shuffled_df(spark, rows)
        assert to_records(find_hot_keys(input_df, ["key"]).groups) == [{"key": "a"}]
        result = (
            build_ordered_groups(input_df, ["key"], ["at", "id"], bucket=bucket)
            .scan(by_time=ordered.row_position())
            .reordered(["id"])
            .scan(by_id=ordered.row_position())
        )
    finally:
        spark.conf.unset(ordered.MAX_GROUP_ROWS)
    expected = []
    for _, group in groupby(rows, key=lambda row: row["key"]):
        group = list(group)
        ids = sorted(row["id"] for row in group)
        expected += [
            row | {"by_time": position, "by_id": ids.index(row["id"]) + 1}
            for position, row in enumerate(group, start=1)
        ]
    assert_same_records(to_records(result.rows), expected)


def test_run_ends_on_zero_label_or_gap_above_max_step(spark, either_scale):
    labels = [(0, 1), (1, 1), (2, 0), (3, 1), (4, -1), (14, -1), (25, -1)]
    rows = [{"key": "a", "at": ts, "id": ts, "value": label} for ts, label in labels]
    groups = build_ordered_groups(
        make_shuffled_df(spark, rows), ["key"], ["at"], bucket=2
    )
    actual = to_records(number_runs(groups, "value", "run", max_step=10).rows)
    assert {row["at"]: row["run"] for row in actual} == {
        0: 1,
        1: 1,
        3: 2,
        4: 3,
        14: 3,
        25: 4,
    }


def make_join_inputs() -> tuple[list[dict], list[dict]]:
    null_time_row = {"key": "a", "at": None, "id": 999, "value": 1}
    unmatched_row = {"key": "z", "at": 5, "id": 998, "value": 1}
    return [*events(3, 60), null_time_row, unmatched_row], [
        *events(4, 90),
        null_time_row,
    ]


def asof_candidates(row: dict, right: list[dict]) -> list[tuple[int, int]]:
    timestamped = [
        other
        for other in right
        if other["key"] == row["key"] and other["at"] is not None
    ]
    return [
        (o["at"], o["id"])
        for o in timestamped
        if row["at"] is not None and o["at"] <= row["at"]
    ]


@pytest.mark.parametrize("bucket", [None, 3])
def test_asof_join_picks_latest_candidate_and_breaks_ties_by_max_value(
    spark, either_scale, bucket
):
    left, right = make_join_inputs()
    result_df = asof_join(
        make_shuffled_df(spark, left),
        make_shuffled_df(spark, right),
        ["key"],
        {"to": "at"},
        ["id"],
        bucket=bucket,
    )
    expected = [
        {
            "id": row["id"],
            "to": max(asof_candidates(row, right), default=(None, None))[1],
        }
        for row in left
    ]
    assert_same_records(
        to_records(result_df.select("id", F.col("to.id").alias("to"))), expected
    )


def test_asof_join_ties_keeps_every_latest_candidate(spark, either_scale):
    left, right = make_join_inputs()
    right_df = (
        make_shuffled_df(spark, right)
        .select("key", "at", "id")
        .toDF("key", "to_at", "to")
    )
    result_df = asof_join_ties(
        make_shuffled_df(spark, left), right_df, ["key"], "at", "to_at"
    )
    expected = []
    for row in left:
        candidates = asof_candidates(row, right)
        tied_ids = [right_id for ts, right_id in candidates if ts == max(candidates)[0]]
        expected += [
            {"id": row["id"], "to": right_id} for right_id in tied_ids or [None]
        ]
    assert len(expected) > len(left)
    assert_same_records(to_records(result_df.select("id", "to")), expected)


def test_asof_join_ties_counts_duplicates_and_looks_back_one_block(spark, either_scale):
    rng = random.Random(12)
    left, right = (
        [row | {"value": rng.choice((0, 10, 20, 30))} for row in side]
        for side in make_join_inputs()
    )
    left, right = left + left[:20] * 2, right + right[:30]
    right_df = make_shuffled_df(spark, right).toDF("key", "to_at", "to", "value")
    result_df = asof_join_ties(
        make_shuffled_df(spark, left),
        right_df,
        ["value", "key"],
        "at",
        "to_at",
        block=10,
    )
    expected = Counter()
    for row in left:
        candidates = asof_candidates(
            row, [o for o in right if row["value"] - o["value"] in (0, 10)]
        )
        tied_ids = [right_id for ts, right_id in candidates if ts == max(candidates)[0]]
        expected.update((row["id"], right_id) for right_id in tied_ids or [None])
    assert max(expected.values()) == 6
    assert_same_records(
        to_records(result_df.select("id", "to", COPIES)),
        [
            {"id": left_id, "to": right_id, COPIES: count}
            for (left_id, right_id), count in expected.items()
        ],
    )


def test_weighted_quantiles_match_quantiles_of_expanded_rows(spark):
    rng = random.Random(13)
    probabilities = (0.05, 0.3, 0.5, 0.95)
    weights = {
        "even": (1,),
        "mixed": (1, 1, 1, 2, 32),
        "storm": (1,) * 300 + (4_000, 4_010),
    }
    groups = {
        f"{name} {size}": [
            (rng.randrange(10_000), rng.choice(choices)) for _ in range(size)
        ]
        for name, choices in weights.items()
        for size in (1, 2, 7, 49, 99, 100, 101, 3_000)
    }
    rows = [
        {"key": key, "at": v, "value": w}
        for key, group in groups.items()
        for v, w in group
    ]
    rows += [{"key": key, "at": None, "value": 5} for key in (*groups, "none")]
    points_df = build_weighted_points(
        make_shuffled_df(spark, rows), ["key"], {"at": F.col("at")}, F.col("value")
    )
    result_df = points_df.groupBy("key").agg(
        F.max("size").alias("size"),
        F.max("largest").alias("largest"),
        F.array(*[exact_quantile("value", p) for p in probabilities]).alias("picked"),
    )
    assert result_df.count() == len(groups) + 1
    for row in to_records(result_df):
        values = sorted(
            v for v, weight in groups.get(row["key"], []) for _ in range(weight)
        )
        assert (row["size"] or 0, row["largest"]) == (
            len(values),
            max(values, default=None),
        )
        for quantile, p in zip(row["picked"], probabilities, strict=True):
            assert_approx_quantile(quantile, values, p)


def test_exact_quantiles_use_nearest_rank(spark):
    probabilities = (0.05, 0.1, 0.5, 0.7, 0.95, 0.999)
    df = spark.range(1, 121).select(
        "id", F.explode(F.sequence(F.lit(1), "id")).alias("value")
    )
    result_df = (
        build_histogram(df, ["id"], "value", bucket=16)
        .groupBy("id")
        .agg(
            F.array(*[exact_quantile("value", p) for p in probabilities]).alias(
                "picked"
            )
        )
    )
    for row in to_records(result_df):
        assert row["picked"] == [
            math.ceil(Fraction(str(p)) * row["id"]) for p in probabilities
        ]


def test_trailing_sums_exclude_current_time_and_include_window_start(
    spark, either_scale
):
    rows = events(5)
    result_df = with_trailing_sums(
        make_shuffled_df(spark, rows), ["key"], "at", 6, {"ids": F.col("id")}
    )
    for row in to_records(result_df):
        window = [
            o for o in rows if o["key"] == row["key"] and 0 < row["at"] - o["at"] <= 6
        ]
        assert (row["ids"] or 0) == sum(other["id"] for other in window)
    assert result_df.count() == len(rows)


def test_leading_aggregates_include_current_time_and_exclude_window_end(
    spark, either_scale
):
    rows, points = events(6), events(7, 40)
    aggregates = {"summed": (F.sum, F.col("value")), "most": (F.max, F.col("value"))}
    result_df = with_leading_aggregates(
        make_shuffled_df(spark, points),
        make_shuffled_df(spark, rows),
        ["key"],
        "at",
        5,
        aggregates,
    )
    expected = []
    for point in points:
        window = [
            r
            for r in rows
            if r["key"] == point["key"] and 0 <= r["at"] - point["at"] < 5
        ]
        values = non_null_values(window)
        expected.append(
            point
            | {
                "summed": sum(values) if values else None,
                "most": max(values, default=None),
            }
        )
    assert_same_records(to_records(result_df), expected)


def test_overlapping_or_touching_intervals_share_a_label(spark, either_scale):
    rows = make_intervals(8, lengths=(0, 0, 1, 1, 2, 5))
    result_df = label_overlapping_intervals(
        make_shuffled_df(spark, rows, INTERVALS_SCHEMA),
        ["key"],
        "start",
        F.col("end"),
        "by",
        4,
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row["key"]):
        label, max_end = None, -math.inf
        for row in group:
            label = row["start"] if row["start"] > max_end else label
            max_end = max(max_end, row["end"])
            expected.append(row | {"by": label})
    assert_same_records(to_records(result_df), expected)


def test_overlap_join_finds_each_overlapping_pair_once(spark, either_scale):
    left = make_intervals(9)
    right = make_intervals(10)
    result_df = overlap_join(
        *[make_shuffled_df(spark, rows, INTERVALS_SCHEMA) for rows in (left, right)],
        ["key"],
        "start",
        "end",
        8,
    )
    expected = [
        (a["id"], b["id"])
        for a in left
        for b in right
        if a["key"] == b["key"] and a["start"] <= b["end"] and b["start"] <= a["end"]
    ]
    assert sorted(
        (r["left"]["id"], r["right"]["id"]) for r in to_records(result_df)
    ) == sorted(expected)


def test_overlap_join_handles_high_fan_out(spark):
    long_df = make_df(
        spark, [{"key": "a", "id": 0, "start": 0, "end": 8_999}], INTERVALS_SCHEMA
    )
    short_df = (
        spark.range(10_000).select(F.lit("a"), "id", "id", "id").toDF(*long_df.columns)
    )
    result_df = overlap_join(long_df, short_df, ["key"], "start", "end", 1_000).select(
        "right.id"
    )
    assert sorted(row["id"] for row in to_records(result_df)) == list(range(9_000))


def test_sparse_join_distributes_null_keys_across_partitions(spark, as_if_huge):
    left_df = spark.range(2_000).select("id", F.lit("a").alias("key"))
    left_df = left_df.withColumn("to", F.when(F.col("id") < 2, F.col("id")))
    right_df = make_df(
        spark,
        [{"key": "a", "to": 1, "found": 7}],
        "key string, to bigint, found bigint",
    )
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        joined_df = left_join_sparse(left_df, right_df, ["key"], "to")
        rows = to_records(joined_df.withColumn("task", F.spark_partition_id()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert Counter(row["found"] for row in rows) == {None: 1_999, 7: 1}
    assert max(Counter(row["task"] for row in rows).values()) < 500


def test_dataframe_comparisons_are_null_safe_and_nan_safe(spark):
    def make_values_df(*values):
        return make_df(spark, [{"x": value} for value in values], "x double")

    before_df = make_values_df(None, math.nan, 1.0, 1.0)
    after_df = make_values_df(None, math.nan, 1.0, 2.0)
    assert to_records(null_safe_anti_join(after_df, before_df)) == [{"x": 2.0}]
    assert_same_records(
        to_records(diff_row_counts(before_df, after_df)),
        [{"x": 1.0, "count_change": -1}, {"x": 2.0, "count_change": 1}],
    )


@pytest.mark.parametrize("universe, largest", [(6, 4), (40, 12)])
def test_nearest_neighbors_match_brute_force_jaccard(spark, universe, largest):
    rng = random.Random(universe)
    sets = {
        (scope, set_id): frozenset(rng.sample(range(universe), rng.randint(1, largest)))
        for scope in range(12)
        for set_id in range(rng.choice((2, 8, 40)))
    }
    rows = [
        {"scope": s, "id": n, "item": item}
        for (s, n), members in sets.items()
        for item in members
    ]
    result_df = find_nearest_neighbors(
        make_df(spark, rows, "scope int, id int, item int")
    )
    links = {(row["scope"], row["id"]): row["link"] for row in to_records(result_df)}
    for (scope, set_id), items in sets.items():
        candidates = [
            (-Fraction(len(items & other_items), len(items | other_items)), other_id)
            for (other_scope, other_id), other_items in sets.items()
            if other_scope == scope and other_id != set_id and items & other_items
        ]
        neg_similarity, nearest_id = min(candidates, default=(0, set_id))
        assert links[scope, set_id] == (
            min(nearest_id, set_id) if neg_similarity == -1 else nearest_id
        )


def test_resolve_components_follows_chains_of_any_length(spark, either_scale):
    links = {node: node + 1 for node in range(40)} | {40: 39, 50: 50, 51: 50}
    rows = [{"scope": 0, "id": node, "link": link} for node, link in links.items()]
    actual = to_records(
        resolve_components(make_df(spark, rows, "scope int, id int, link int"))
    )
    assert {row["id"]: row["link"] for row in actual} == {
        n: 39 if n < 50 else 50 for n in links
    }


def test_deep_range_min_tree_finds_last_entry_within_each_limit(spark):
    rng = random.Random(3)
    entries = [
        {"key": key, "number": number, "value": rng.randrange(100), "payload": number}
        for key, size in enumerate((0, 2, 70))
        for number in rng.sample(range(80), size)
    ]
    queries = [
        {"key": rng.randrange(3), "number": rng.randrange(90), "limit": limit}
        for limit in (-1, 2, 10, 50, 99) * 60
    ]
    result_df = find_last_within_limit(
        make_df(spark, queries, "key int, number long, limit long"),
        make_df(spark, entries, "key int, number long, value long, payload long"),
        ["key"],
        fan_out=3,
    )
    for query in queries:
        key_entries = [entry for entry in entries if entry["key"] == query["key"]]
        within_limit = [
            entry["number"] for entry in key_entries if entry["value"] <= query["limit"]
        ]
        query["payload"] = max(
            (n for n in within_limit if n <= query["number"]), default=None
        )
    assert_same_records(to_records(result_df), queries)
