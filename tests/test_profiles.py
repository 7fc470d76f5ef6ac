"""Tests for data profiling: hand-computed cases, approximation error bounds and the exploration job."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from cohortlab import study
from cohortlab.functions import draws
from cohortlab.operators import audit, drift, information
from cohortlab.operators.distributions import (
    NumericProfile,
    index_profile,
    pair_bin_counts,
)
from cohortlab.operators.information import mutual_information
from cohortlab.operators.profiling import (
    ValueProfile,
    approximate_data_dictionary,
    class_distribution,
    skewness_report,
)
from cohortlab.operators.sampling import stratified_sample
from cohortlab.plans import exploration
from cohortlab.queries import charts, profiling
from cohortlab.sources.tables import read_table, table_path, write_table
from tests.helpers import (
    collect_by_key,
    to_indexed_pandas,
    kolmogorov_distance,
    load,
    rows,
    values,
)

X = [1, 2, 3, 4, 100, None]


def brute_force_mutual_information(x: np.ndarray, labels: np.ndarray) -> float:
    """Compute the k-nearest-neighbour mutual information estimate from all pairwise distances. Assumes no ties."""
    psi = (
        np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(x)))])
        - np.euler_gamma
    )
    terms = []
    for value, label in zip(x, labels):
        distances = np.abs(x - value)
        class_distances = np.sort(distances[labels == label])
        k = min(3, len(class_distances) - 1)
        terms.append(
            psi[k]
            - psi[len(class_distances)]
            - psi[(distances < class_distances[k]).sum()]
        )
    return max(0.0, psi[len(x)] + np.mean(terms))


def test_skewness_of_small_and_constant_columns(table):
    df = table(
        "x double, `con.stant` double, pair int", zip(X, [0.1] * 6, [1, 2, *[None] * 4])
    )
    assert skewness_report(df).collect() == [
        ("x", 5, pytest.approx(2.232396), "Right-skewed", 1),
        ("con.stant", 6, 0.0, "Approximately symmetric", 2),
        ("pair", 2, None, "Approximately symmetric", 3),
    ]


def test_class_distribution_sorts_lexicographically_and_ignores_nulls(table):
    result = class_distribution(table("n int", [2, 10, 10, 10, None]))
    assert rows(result) == [("n", "10", 3, 75.0, 1), ("n", "2", 1, 25.0, 2)]


def test_numeric_column_is_categorical_up_to_twenty_distinct_values(spark):
    df = spark.range(100).selectExpr(
        "id", "id % 20 AS twenty", "id % 21 AS more", "string(id) AS text"
    )
    assert set(values(class_distribution(df), "feature")) == {"twenty", "text"}


def test_data_dictionary_supports_date_decimal_and_array_types(spark, table):
    df = table("x double", X).selectExpr(
        "x", "DATE'2025-01-01' AS day", "array(x) AS list", "1.5 AS exact"
    )
    assert rows(ValueProfile(df).data_dictionary()) == [
        ("day", "date", 0.0, 1, 1),
        ("exact", "decimal(2,1)", 0.0, 1, 2),
        ("list", "array<double>", 0.0, 6, 3),
        ("x", "double", 16.6667, 5, 4),
    ]


def test_histogram_includes_last_edge_and_widens_range_for_constant_column(table):
    bins = NumericProfile(table("x double, c int", zip(X, [7] * 6))).histogram(bins=3)
    assert rows(bins.where("feature = 'x'")) == [
        ("x", 0, 1, 34, 4),
        ("x", 1, 34, 67, 0),
        ("x", 2, 67, 100, 1),
    ]
    bin_range = bins.where("feature = 'c'").agg(
        F.min("lower_edge"), F.max("upper_edge"), max_by("bin", "n")
    )
    assert rows(bin_range) == [(6.5, 7.5, 1)]


def test_violin_uses_scott_bandwidth_and_ends_whiskers_at_observed_values(table):
    profile = NumericProfile(table("x double, c int", zip(X, [7] * 6)))
    first_point = profile.violins().where("point = 0").drop("density").collect()
    assert first_point == [
        ("x", 0, pytest.approx(1 - 2 * 31.6132, abs=1e-3), 2, 3, 4, 1, 4)
    ]


def test_index_profile_with_fewer_rows_than_buckets(table):
    result = index_profile(
        table("id int, x double", [(30, None), (10, 1.0), (20, 2.0)]), "id"
    )
    buckets = rows(result.select("bucket", "first_id", "n", "mean_value"))
    assert buckets == [(0, 10, 1, 1.0), (33, 20, 1, 2.0), (66, 30, 0, None)]


def test_profiles_handle_empty_table(table, tmp_path):
    # Write the table to disk, because Spark would optimize away any plan over an empty local relation.
    df = write_table(
        table("id int, x double, y double, c string", []), tmp_path, "empty"
    )
    num_profile = NumericProfile(df)
    value_profile = ValueProfile(df)
    for report in (
        num_profile.histogram(),
        num_profile.violins(),
        value_profile.unique_values(),
        class_distribution(df),
    ):
        assert report.collect() == []
    assert index_profile(df, "id").collect() == pair_bin_counts(df, "c").collect() == []
    assert ("x", "double", None, 0, 3) in rows(value_profile.data_dictionary())
    assert ("x", "double", None, 0) in rows(approximate_data_dictionary(df))
    assert rows(drift.numeric_shift(df, df, ["x"])) == [("x", 0, 0, None, None, 0, 0)]
    assert rows(audit.null_threshold_sweep(df, ["x"], [0])) == [(0, 1, "", 0, 0)]
    assert rows(mutual_information(df, "c", "id", ["x"])) == [("x", 0, None, 1)]


def test_approx_distinct_counts_are_within_five_percent(spark, data):
    result = profiling.approx_data_dictionary(spark, data).collect()
    names = ("lab_panels", "paper_forms")
    tables = {
        name: pq.read_table(table_path(data, name)).to_pandas(integer_object_nulls=True)
        for name in names
    }
    assert len(result) == sum(len(table.columns) for table in tables.values())
    for row in result:
        raw = tables[row.table_name][row.column_name]
        assert row.pct_missing == pytest.approx(100 * raw.isna().mean())
        assert abs(row.unique_estimate - raw.nunique()) <= 0.05 * raw.nunique()


def test_approx_kde_error_is_within_one_percent_of_peak_density(spark, data):
    panels = load(data, "lab_panels")
    curves = to_indexed_pandas(charts.approx_kde_curve(spark, data))
    assert len(curves) == 20 * 200
    for column, curve in curves.sort_values("point").groupby("feature"):
        observed = panels[column].dropna().to_numpy()
        h, grid = observed.std(ddof=1) * len(observed) ** -0.2, np.linspace(
            observed.min(), observed.max(), 200
        )
        exact = np.exp(-(((grid[:, None] - observed) / h) ** 2) / 2).mean(axis=1) / (
            h * math.sqrt(2 * math.pi)
        )
        np.testing.assert_allclose(
            curve[["x", "bandwidth", "n"]],
            [(x, h, len(observed)) for x in grid],
            atol=1e-12,
        )
        assert np.abs(curve.density - exact).max() <= 0.01 * exact.max()


def test_plot_sample_is_balanced_and_uniform(spark, data):
    exams = load(data, "exams")
    sample = to_indexed_pandas(charts.pair_plot_sample(spark, data))
    for outcome, stratum in exams.groupby("num"):
        sampled = sample.loc[[outcome]]
        sample_size = min(500, len(stratum))
        assert (
            sorted(sampled.draw_no) == list(range(1, sample_size + 1))
            and sampled.id.is_unique
        )
        assert set(zip(sampled.class_rows, sampled.weight)) == {
            (len(stratum), len(stratum) / sample_size)
        }
        np.testing.assert_array_equal(
            sampled[study.MEASURES], stratum.loc[sampled.id, study.MEASURES]
        )
        positions = stratum.index.searchsorted(sampled.id)
        assert kolmogorov_distance(
            positions, lambda x: np.ceil(x) / len(stratum)
        ) < 2.5 / math.sqrt(sample_size)


def test_stratified_sample_is_independent_of_row_order(spark):
    df = spark.range(5000).selectExpr("id", "id % 3 AS c")
    assert rows(stratified_sample(df, "c", "id", 10)) == rows(
        stratified_sample(df.repartition(7), "c", "id", 10)
    )


def test_mutual_information_of_two_separable_classes(table):
    offsets = {"a": 0, "b": 100}
    df = table(
        "x int, c string",
        [
            (x + offset, label)
            for label, offset in offsets.items()
            for x in (0, 1, 3, 7)
        ],
    )
    assert mutual_information(df, "c").collect() == [
        ("x", 8, pytest.approx(0.759524), 1)
    ]


@pytest.mark.parametrize("rows_per_range", [10**6, 9])
def test_mutual_information_matches_brute_force_for_any_range_size(
    table, monkeypatch, rows_per_range
):
    monkeypatch.setattr(information, "VALUES_PER_RANGE", rows_per_range)
    rng = np.random.default_rng(1)
    labels = np.array([*rng.choice(3, 400, p=[0.7, 0.27, 0.03]), 3, 3, 4, 4, 4])
    continuous = rng.normal(size=len(labels)) + labels
    columns = {"smooth": continuous, "heaped": continuous.round().clip(0)}
    valid_rows = list(zip(range(len(labels)), labels.tolist(), *columns.values()))
    excluded_rows = [
        (-1, 5, 0.0, 0.0),
        (-2, None, 0.0, 0.0),
        (-3, 0, math.nan, 0.0),
        (-4, 0, 0.0, None),
    ]
    df = table(
        "id int, c int, smooth double, heaped double", valid_rows + excluded_rows
    )

    result = collect_by_key(mutual_information(df, "c", "id"), "feature")
    for column, x in columns.items():
        noise = np.array(
            values(
                df.where("id >= 0").select(
                    draws.normal(df.id, 0, column).alias("noise")
                ),
                "noise",
            )
        )
        assert result[column]["n"] == len(valid_rows)
        assert result[column]["mutual_information"] == pytest.approx(
            brute_force_mutual_information(x + 1e-8 * noise, labels)
        )


def test_mutual_information_queries_match_brute_force(spark, sample_data):
    exams = load(sample_data, "exams")
    panels = load(sample_data, "lab_panels").join(exams.num, on="id")
    rng = np.random.default_rng(0)
    for query, raw in (
        (profiling.mutual_information, exams),
        (profiling.select_informative_analytes, panels),
    ):
        result = to_indexed_pandas(query(spark, sample_data))
        complete = raw[[*result.index, "num"]].dropna()
        complete = complete[complete.num.duplicated(keep=False)]
        assert set(result.n) == {len(complete)}
        assert result.sort_values("mi_rank").mutual_information.is_monotonic_decreasing
        for column in result.index:
            x = complete[column].to_numpy() + 1e-8 * rng.normal(size=len(complete))
            tolerance = 1e-6 + 3 * math.sqrt(
                complete[column].duplicated(keep=False).sum()
            ) / len(complete)
            expected = brute_force_mutual_information(x, complete.num.to_numpy())
            assert result.mutual_information[column] == pytest.approx(
                expected, abs=tolerance
            )
    assert result.selected.equals(result.mi_rank <= 5)


def test_export_dictionary_writes_single_csv_and_overwrites_on_rerun(
    spark, awkward_data, tmp_path
):
    output_path = tmp_path / "reports" / "new" / "dictionary.csv"
    for name in ("exams", "dx_codes"):
        exploration.export_dictionary(
            spark, table_path(awkward_data, name), str(output_path)
        )
    assert output_path.read_text().splitlines() == [
        "Column,Data Type,% Missing,Unique Values",
        "dx_code,string,0.0,4",
        "dx_group,bigint,25.0,3",
    ]


def test_explore_writes_all_reports_and_overwrites_on_rerun(
    spark, awkward_data, tmp_path
):
    def run_and_count_rows():
        exploration.explore(spark, table_path(awkward_data, "exams"), str(tmp_path))
        return {
            path.stem: read_table(spark, tmp_path, path.stem).count()
            for path in tmp_path.glob("*.parquet")
        }

    row_counts = run_and_count_rows()
    assert (
        len(row_counts) == 12
        and all(row_counts.values())
        and (tmp_path / "data_dictionary.csv").exists()
    )
    assert run_and_count_rows() == row_counts
    expected = NumericProfile(
        read_table(spark, awkward_data, "exams").drop("id")
    ).histogram()
    assert rows(read_table(spark, tmp_path, "histograms")) == rows(expected)


def test_explore_accepts_arbitrary_schema_and_requires_numeric_target(spark, tmp_path):
    lines = [f"{i},{i % 2},{i % 2 * 100 + i / 7},{'ab'[i % 3 > 0]}," for i in range(40)]
    (tmp_path / "any.csv").write_text(
        "\n".join(["serial,class,hue,value,never", *lines])
    )
    source = str(tmp_path / "any.csv")
    output = str(tmp_path / "out")
    for target, reason in (("absent", "lacks"), ("value", "not a number")):
        with pytest.raises(ValueError, match=reason):
            exploration.explore(spark, source, output, target)

    summary = exploration.explore(spark, source, output, "class", ignore=["serial"])
    assert rows(
        summary.select(
            "feature", "n_missing", "n_unique", "is_categorical", "n", "mi_rank"
        )
    ) == [
        ("class", 0, 2, True, None, None),
        ("hue", 0, 40, False, 40, 1),
        ("never", 40, 0, True, None, None),
        ("value", 0, 2, True, None, None),
    ]
    assert collect_by_key(summary, "feature")[
        "hue"
    ].mutual_information == pytest.approx(math.log(2), abs=0.02)


def test_explore_profiles_all_risk_score_and_lab_panel_columns(spark, sample_data):
    result = (
        profiling.explore_any_table(spark, sample_data)
        .toPandas()
        .set_index(["table_name", "feature"])
    )
    panels = (
        load(sample_data, "lab_panels")
        .join(load(sample_data, "exams").num, on="id")
        .drop(columns="id")
    )
    scores = load(sample_data, "risk_scores").drop(columns="id")
    for name, raw in (("lab_panels", panels), ("risk_scores", scores)):
        assert result.n_missing[name].to_dict() == raw.isna().sum().to_dict()
        assert result.n_unique[name].to_dict() == raw.nunique().to_dict()
    assert sorted(result.mi_rank["lab_panels"].dropna()) == list(range(1, 22))
    in_non_singleton_class = (
        scores[["score", "grade"]].dropna().grade.duplicated(keep=False)
    )
    assert result.n["risk_scores"].dropna().to_dict() == {
        "score": in_non_singleton_class.sum()
    }
