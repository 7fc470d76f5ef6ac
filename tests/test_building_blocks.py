"""Tests for quantiles, running totals, lookup joins and moments, using brute-force references and skewed data."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, desc, lit, spark_partition_id

from cohortlab.operators.grouped import cap_outliers_by_group, scale_leaving_group_out
from cohortlab.operators.lookup import join_lookup
from cohortlab.operators.moments import column_moments
from cohortlab.operators.quantiles import (
    column_quartiles,
    order_statistics,
    quartile_table,
)
from cohortlab.operators.running import running_totals
from tests.helpers import collect_by_key, physical_plan, rows, values

NAN = float("nan")


def test_quartiles_are_exact_across_distributions(table, either_size):
    rng = np.random.default_rng(0)
    columns = {
        "continuous": rng.normal(size=1002),
        "within one cell": 1e9 + rng.random(1002) * 1e-3,
        "heap.of.zeros": np.where(rng.random(1002) < 0.6, 0.0, rng.normal(size=1002)),
        "all magnitudes": rng.choice([-1, 1], 1002)
        * 10 ** rng.uniform(-320, 308, 1002),
        "constant": np.full(1002, 0.1),
    }
    schema = ", ".join(f"`{name}` double" for name in [*columns, "empty"])
    df = table(
        schema, [*zip(*columns.values(), [None] * 1002), (NAN,) * 6, (None,) * 6]
    )
    quartiles = column_quartiles(df, [*columns, "empty"])
    assert list(quartiles) == list(columns)
    for name, numbers in columns.items():
        assert quartiles[name] == pytest.approx(
            np.quantile(numbers, [0.25, 0.5, 0.75]), rel=1e-15, abs=0
        ), name


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.floats(-1e150, 1e150), min_size=1, max_size=12),
        min_size=10,
        max_size=20,
    )
)
def test_quartiles_per_group_match_numpy(table, groups):
    df = table(
        "g int, x double",
        [(group_id or None, x) for group_id, group in enumerate(groups) for x in group],
    )
    quartiles = collect_by_key(quartile_table(df, ["x"], ["g"]), "g")
    for group_id, group in enumerate(groups):
        assert quartiles[group_id or None][2:] == pytest.approx(
            np.quantile(group, [0.25, 0.5, 0.75])
        )


def test_order_statistics_preserve_64_bit_precision(spark, either_size):
    ids = spark.range(2**62, 2**62 + 500).toDF("value")
    result = order_statistics(ids, [], lambda total: array(lit(1), lit(2), total - 1))
    assert sorted(values(result, "value")) == [2**62 + 1, 2**62 + 2, 2**62 + 499]


@pytest.mark.parametrize("by", [["g"], []])
def test_running_totals_carry_across_range_partitions(table, either_size, by):
    records = [
        ("hot" if i % 4 else [None, "a", "z"][i % 3], i, i % 7) for i in range(400)
    ]
    result = collect_by_key(
        running_totals(
            table("g string, i int, x int", records), by, [desc("i")], {"sum": col("x")}
        ),
        "i",
    )
    for group_key in {record[: len(by)] for record in records}:
        group_rows = [
            record for record in reversed(records) if record[: len(by)] == group_key
        ]
        sums = list(accumulate(x for _, _, x in group_rows))
        assert [
            (result[i]["sum"], result[i]["sum_total"]) for _, i, _ in group_rows
        ] == [(s, sums[-1]) for s in sums]


def test_running_totals_split_skewed_group_across_partitions(spark, as_if_large):
    result = running_totals(
        spark.range(4000).withColumn("g", lit("only")), ["g"], ["id"], {"n": lit(1)}
    )
    assert (
        max(
            Counter(
                values(result.withColumn("task", spark_partition_id()), "task")
            ).values()
        )
        < 4000
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_matches_regular_join(table, either_size, how):
    df = table(
        "k int, i int", [([1, 1, None, i][i % 4], i) for i in range(200)]
    ).repartition(4)
    lookup = table(
        "k bigint, name string",
        [(1, "hot"), (3, "three"), (None, "null"), (1000, "unused")],
    )
    assert rows(join_lookup(df, lookup, ["k"], how)) == rows(df.join(lookup, "k", how))


def test_lookup_can_match_null_keys(table, either_size):
    lookup = table("k int, name string", [(None, "null")])
    result = join_lookup(table("k int", [None] * 20), lookup, ["k"], match_nulls=True)
    assert values(result, "name") == ["null"] * 20


def test_large_lookup_avoids_broadcast_and_splits_hot_key_across_partitions(
    spark, as_if_large
):
    df = spark.range(0, 4000, numPartitions=8).select(lit(7).alias("k"), "id")
    joined = join_lookup(
        df, spark.range(10).selectExpr("id AS k", "-id AS code"), ["k"]
    )
    assert "Broadcast" not in physical_plan(joined)
    assert len(set(values(joined.withColumn("task", spark_partition_id()), "task"))) > 1


def test_constant_column_has_exact_mean_and_zero_variance(spark):
    moments = column_moments(
        spark.range(600_000).selectExpr("id * 0 + 0.1D AS x"), ["x"]
    )["x"]
    assert (moments.mean, moments.std) == (0.1, 0.0)


def test_outlier_capping_uses_per_group_bounds(table):
    df = table(
        "g string, x double",
        [
            *((None, x) for x in (1, 2, 3, 4, 100, NAN)),
            ("single", 1e6),
            ("empty", None),
        ],
    )
    assert values(cap_outliers_by_group(df, ["x"], "g"), "x") == [
        1,
        2,
        3,
        4,
        7,
        None,
        1e6,
        None,
    ]


def test_leave_group_out_scaling_is_accurate_with_extreme_values_in_one_group(
    table, either_size
):
    groups = {"a": [1.0, 2.0], "b": [3.0, 5.0], None: [1e13, -3e13, 2.5]}
    df = table(
        "g string, x double",
        [(name, x) for name, members in groups.items() for x in members],
    )
    result = collect_by_key(
        scale_leaving_group_out(df.withColumn("raw", df.x), ["x"], "g"), "raw"
    )
    for name, members in groups.items():
        others = np.concatenate(
            [group for other_name, group in groups.items() if other_name != name]
        )
        assert [result[x]["x"] for x in members] == pytest.approx(
            (members - others.mean()) / others.std(), rel=1e-10
        )


def test_leave_group_out_scaling_when_other_groups_are_constant_or_null(table):
    other_rows = [("a", 0.1, None), ("b", 0.1, None)] * 3
    df = table(
        "g string, x double, y double", [*other_rows, ("c", 0.1, 1.0), ("c", 1.1, 2.0)]
    )
    result = scale_leaving_group_out(df, ["x", "y"], "g").filter("g = 'c'")
    assert (values(result, "x"), values(result, "y")) == (
        [0.0, pytest.approx(1e12)],
        [None, None],
    )
