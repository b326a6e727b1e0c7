"""Tests that skew handling splits hot keys without changing results."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wearline.operators import skew
from wearline.operators.labels import is_training_unit, assign_unit_fold
from wearline.operators.quantiles import compute_exact_percentile, get_values_at_ranks
from wearline.operators.series import Series
from wearline.operators.skew import join_with_skew_handling
from wearline.sources.folders import create_small_table

pytestmark = pytest.mark.usefixtures("tiny_limits")


def full_key_window():
    return Window.partitionBy("key").orderBy("step", "id")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame.

    Key 1 has most of the rows, about half of them tied on `step`. Key 2 is just over the hot-key threshold and
    key 3 is exactly at it.
    """
    rng = random.Random(1)
    keys = [1] * 400 + [2] * 41 + [3] * 40 + [4]
    records = []
    for row_id, key in enumerate(keys):
        step = rng.choice([5, rng.randrange(10**9)])
        value = rng.choice([None, row_id])
        records.append({"id": row_id, "key": key, "step": step, "value": value})
    return create_small_table(
        spark, records, "id bigint, key bigint, step int, value int"
    ).repartition(3)


def test_segments_do_not_exceed_row_limit(rows):
    sizes = (
        Series.of(rows, "key", "step", "id")
        .segments()
        .groupBy("key", "segment")
        .count()
        .collect()
    )
    assert max(size["count"] for size in sizes) <= 40
    assert sum(size["count"] for size in sizes) == rows.count()
    assert {size.key for size in sizes if size.segment > 0} == {1, 2}


def test_segmented_windows_match_unsegmented_windows(rows):
    series = Series.of(rows, "key", "step", "id")
    preceding_max = F.max("value").over(
        full_key_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        series.numbered("number"),
        rows.withColumn("number", F.row_number().over(full_key_window())),
    )
    assert_same_rows(
        series.with_earlier_max("value", "highest"),
        rows.withColumn("highest", preceding_max),
    )
    lagged_df = series.with_previous("id").withColumn("previous", F.col("previous.id"))
    assert_same_rows(
        lagged_df, rows.withColumn("previous", F.lag("id").over(full_key_window()))
    )


def test_falls_back_to_join_when_hot_keys_exceed_list_limit(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    series = Series.of(rows, "key", "step", "id")
    assert {row.key for row in series.long.collect()} == {1, 2}
    assert_same_rows(
        series.numbered("number"),
        rows.withColumn("number", F.row_number().over(full_key_window())),
    )
    lookup_df = rows.groupBy("key").agg(F.max("id").alias("last_id"))
    assert_same_rows(
        join_with_skew_handling(rows, lookup_df, "key"), rows.join(lookup_df, "key")
    )


def test_deduplicates_heavily_repeated_rows_before_sorting(spark):
    log_df = spark.range(3_000).selectExpr("1L AS key", "if(id < 100, id, 7) AS seq")
    numbered_df = Series.of(log_df, "key", "seq", has_copies=True).numbered("number")
    assert sorted((row.seq, row.number) for row in numbered_df.collect()) == [
        (seq, seq + 1) for seq in range(100)
    ]


def test_skew_join_with_large_lookup_matches_regular_join(rows):
    lookup_df = rows.filter("key != 2").groupBy("key").agg(F.max("id").alias("last_id"))
    assert_same_rows(
        join_with_skew_handling(rows, lookup_df, "key"), rows.join(lookup_df, "key")
    )
    unskewed_df = rows.filter("key > 2")
    assert_same_rows(
        join_with_skew_handling(unskewed_df, lookup_df, "key"),
        unskewed_df.join(lookup_df, "key"),
    )


def make_single_column_df(spark, values, data_type="double"):
    return create_small_table(
        spark, [{"value": value} for value in values], f"value {data_type}"
    )


def test_percentile_interpolates(spark):
    assert compute_exact_percentile(
        make_single_column_df(spark, [1.0, 2.0, 3.0, 4.0, 5.0]), 0.95
    ) == pytest.approx(4.8)
    assert compute_exact_percentile(make_single_column_df(spark, [7.0]), 0.95) == 7.0
    assert compute_exact_percentile(make_single_column_df(spark, []), 0.95) is None


def test_order_statistics_are_exact_despite_heavy_ties(spark):
    values = np.r_[np.random.default_rng(2).lognormal(size=20_000), np.ones(10_000)]
    ranks = [0, 9_000, 15_000, 28_499, 28_500, 29_999]
    actual = get_values_at_ranks(
        make_single_column_df(spark, values).repartition(4), len(values), ranks
    )
    assert actual == dict(zip(ranks, np.sort(values)[ranks]))


@pytest.mark.parametrize("count", [1, 3, 23])
def test_train_split_and_folds_are_assigned_by_unit_rank(spark, count):
    unit_numbers = [2**60 + 3 * rank**2 for rank in range(count)]
    readings_df = make_single_column_df(spark, unit_numbers * 2, "bigint").selectExpr(
        "value AS unit_number", "1 AS cycle"
    )
    actual = (
        readings_df.select(
            "unit_number",
            is_training_unit(readings_df),
            assign_unit_fold(readings_df, 5),
        )
        .distinct()
        .collect()
    )
    expected = [
        (unit, rank < 4 * count // 5, 5 * rank // count + 1)
        for rank, unit in enumerate(unit_numbers)
    ]
    assert sorted(map(tuple, actual)) == expected
