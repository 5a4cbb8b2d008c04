"""Tests for generic operators against standard window functions and brute-force implementations."""

from itertools import product
from math import nan
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, rank, spark_partition_id

from cartilha.operators import checks, ordering, similarity, slices
from cartilha.operators.dedup import first_per_key, last_per_key, nulls_last
from cartilha.operators.key_ranges import key_ranges_predicate
from cartilha.operators.layout import coerce_types, union_tables, add_missing_columns
from cartilha.operators.percentiles import (
    compute_percentiles_from_ranks,
    rank_distinct_values,
)
from cartilha.operators.similarity import fuzzy_join
from tests.support.tables import assert_rows_approx_equal, create_dataframe, settings


@pytest.fixture(
    params=[ordering.ROWS_PER_BLOCK, 20], ids=["whole groups", "cut groups"]
)
def block_size(request, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", request.param)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where most rows share one group and a third share one value."""
    rng = Random(1)
    groups = rng.choices([0, None, *range(1, 41)], [100, 5, *[1] * 40], k=3000)
    rows = [
        (group, row_id, rng.choice([5.0, rng.gauss(0, 9), row_id % 7 - 3.0]))
        for row_id, group in enumerate(groups)
    ]
    return create_dataframe(spark, "group int, row bigint, value double", rows)


@pytest.mark.parametrize("keys", [["group"], []])
def test_ranks_match_window_function(skewed, block_size, keys):
    window = Window.partitionBy(*keys)
    expected_df = skewed.select(
        "*", rank().over(window.orderBy("value")) - 1, F.count("*").over(window)
    )
    assert_rows_approx_equal(ordering.with_rank(skewed, keys, "value"), expected_df)


@pytest.mark.parametrize("keys", [["group"], []])
def test_prefix_sums_match_window_function(skewed, block_size, keys):
    expected_df = skewed.select(
        "*",
        F.sum("value").over(Window.partitionBy(*keys).orderBy("row")) - col("value"),
    )
    assert_rows_approx_equal(
        ordering.with_prefix_sums(skewed, keys, "row", {"before": "value"}), expected_df
    )


def test_ranking_spreads_skewed_groups_and_values_across_partitions(spark):
    df = spark.range(600_000, numPartitions=16).select(
        lit(0).alias("group"), greatest("id", lit(200_000))
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        ranked_df = ordering.with_rank(df.toDF("group", "value"), [], "value")
        partition_counts = (
            ranked_df.groupBy(spark_partition_id())
            .agg(count_if(col("rows_before") >= 0))
            .collect()
        )
    assert max(count for _, count in partition_counts) < 150_000


def test_ranks_stay_exact_when_boundary_sample_reaches_limit(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 1)
    df = spark.range(2 * ordering.MAX_BOUNDARIES).withColumn("group", col("id") < 0)
    ranked_df = ordering.with_rank(df, ["group"], "id")
    assert (
        ranked_df.where(col("rows_before") == col("id")).count()
        == 2 * ordering.MAX_BOUNDARIES
    )


def test_percentiles_match_numpy(skewed, block_size):
    df = skewed.dropna()
    expected = [
        (group, len(values), *np.percentile(values, [10, 50, 100]).tolist())
        for group, values in df.toPandas().groupby("group").value
    ]
    for ranked_df in (
        rank_distinct_values(df, ["group"], "value"),
        ordering.with_rank(df, ["group"], "value"),
    ):
        assert_rows_approx_equal(
            compute_percentiles_from_ranks(
                ranked_df, ["group"], "value", [10, 50, 100]
            ),
            expected,
        )


def test_deduplication_keeps_one_intact_row_per_key(spark):
    df = create_dataframe(
        spark,
        "key int, rank int, text string",
        [(1, None, "a"), (1, 2, None), (1, 3, "b"), (None, 1, "c")],
    )
    deduplicated_df = first_per_key(
        df.union(df), ["key"], nulls_last("rank"), F.count("*").alias("copies")
    )
    assert_rows_approx_equal(deduplicated_df, [(1, 2, None, 6), (None, 1, "c", 2)])
    assert_rows_approx_equal(
        last_per_key(df, ["key"], ["rank"]), [(1, 3, "b"), (None, 1, "c")]
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def test_fuzzy_join_finds_all_pairs_within_edit_distance_two(spark):
    rng = Random(2)

    def misspell(name):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + rng.choice(["", "a", "c"])
                + name[position + rng.randint(0, 1) :]
            )
        return name

    reference_names = {
        "".join(rng.choices("abc", k=length))
        for length in [*range(1, 27), *range(1, 12)]
    }
    misspelled_names = {
        misspell(name) for name in sorted(reference_names) for _ in range(25)
    }
    pairs = [
        pair
        for pair in product(misspelled_names, reference_names)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    ]
    expected = [
        (*pair, distance) for pair in pairs if (distance := edit_distance(*pair)) <= 2
    ]
    join_args = (
        create_dataframe(spark, "typed string", zip(misspelled_names)),
        "typed",
        create_dataframe(spark, "known string", zip(reference_names)),
        "known",
    )
    assert_rows_approx_equal(fuzzy_join(*join_args), expected)


def test_all_checks_run_and_nulls_count_as_violations(spark):
    df = create_dataframe(
        spark,
        "id int, count double, label string",
        [(1, 1, "a"), (1, -1, "A"), (1, nan, "a")],
    )
    df = df.union(
        create_dataframe(
            spark, "id int, count double, label string", [(None, None, None)] * 2
        )
    )
    suite = [
        checks.unique("unique", ["id"]),
        checks.expect_not_null("filled", "label"),
        checks.expect_non_negative("positive", "count"),
        checks.expect_values_in("allowed", "label", ["a"]),
        checks.expect_condition("always", lit(True)),
    ]
    violation_counts = [("unique", 3), ("filled", 2), ("positive", 4), ("allowed", 3)]
    expected = [(*result, False, 20.0, False) for result in violation_counts] + [
        ("always", 0, True, 20.0, False)
    ]
    assert_rows_approx_equal(checks.run_checks(df, suite), expected)
    assert_rows_approx_equal(
        checks.run_checks(df.limit(0), suite),
        [(check.name, 0, True, 100.0, True) for check in suite],
    )


def test_tables_are_unioned_by_name_and_defaults_fill_only_missing_columns(spark):
    union_df = union_tables(
        [
            create_dataframe(spark, "a int, b string", [(1, "x")]),
            create_dataframe(spark, "c int, a int", [(3, 2)]),
        ]
    )
    filled_df = add_missing_columns(
        union_df, {"b": lit("default"), "d": lit("default")}
    )
    assert_rows_approx_equal(
        filled_df, [(1, "x", None, "default"), (2, None, 3, "default")]
    )


def test_coerce_types_returns_null_for_invalid_values(spark):
    df = create_dataframe(
        spark,
        "code double, score string, note int",
        [(1.1e7, " 12.5 ", 1), (1.5, "12,5", None)],
    )
    coerced_df = coerce_types(
        df, {"code": "bigint", "score": "double", "note": "string", "absent": "int"}
    )
    assert_rows_approx_equal(coerced_df, [(11_000_000, 12.5, "1"), (None, None, None)])


def test_range_splits_are_ordered_and_cover_all_rows(skewed):
    splits = [
        [row.value for row in split_df.collect()]
        for split_df in slices.split_by_range(skewed, "value", 4)
    ]
    assert len(splits) > 2
    assert [value for split in splits for value in sorted(split)] == sorted(
        row.value for row in skewed.collect()
    )


def test_fuzzy_join_avoids_all_pairs_comparison_for_long_common_prefix(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "CROWDED", 8)
    rng = Random(3)
    prefix = "santo antonio do rio grande de"
    suffixes = ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(240)]
    reference_names = [prefix + suffix for suffix in suffixes]
    misspelled_names = [
        prefix + suffix[:2] + "z" + suffix[rng.randint(2, 4) :] for suffix in suffixes
    ]

    def find_candidates(num_names):
        rows_per_side = (
            [(name_id, 0, name) for name_id, name in enumerate(names[:num_names])]
            for names in (misspelled_names, reference_names)
        )
        return similarity.find_candidate_pairs(
            *[
                create_dataframe(spark, "id int, bucket bigint, text string", rows)
                for rows in rows_per_side
            ]
        )

    assert find_candidates(240).count() < 5 * find_candidates(60).count()
    pairs = [
        (left, right, edit_distance(left[30:], right[30:]))
        for left, right in product(misspelled_names[:60], reference_names)
    ]
    join_args = (
        create_dataframe(spark, "typed string", zip(misspelled_names[:60])),
        "typed",
        create_dataframe(spark, "known string", zip(reference_names)),
        "known",
    )
    assert_rows_approx_equal(
        fuzzy_join(*join_args), [pair for pair in pairs if pair[2] <= 2]
    )


@pytest.mark.parametrize("years", [2, 100])
def test_key_ranges_predicate_covers_all_sparse_keys(spark, years):
    rng = Random(5)
    rows = [(rng.randrange(-(2**63), 2**63), rng.randrange(years)) for _ in range(500)]
    batch_df = create_dataframe(
        spark, "number bigint, year int", [*rows, (None, 1), (1, None)]
    )
    assert_rows_approx_equal(
        batch_df.dropna().where(key_ranges_predicate(batch_df, ["number", "year"])),
        rows,
    )
