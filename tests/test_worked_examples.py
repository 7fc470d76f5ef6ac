"""Test queries on small synthetic tables against hand-calculated results."""

import math

import pytest

from cohortlab.functions.columns import conform_to_schema
from cohortlab.queries import charts, evaluation, features, ingestion, profiling
from cohortlab.sources.tables import read_table, write_table
from tests.helpers import collect_by_key, rows

EXAM_SCHEMA = "id long, dataset string, cp string, age long, chol double, num long"
TABLES = {
    # The valid chol values 100, 200, 210, 220, 900 have quartiles 200 and 220, giving IQR fences at 170 and 250.
    "exams": (
        EXAM_SCHEMA,
        [
            (1, "A", "typical", 40, 100.0, 0),
            (2, "A", "typical", 40, 200.0, 0),
            (3, "A", None, 60, 0.0, 1),
            (4, "A", "rare", 60, math.nan, 2),
            (5, None, "typical", None, 210.0, 0),
            (6, None, "Missing", None, 220.0, None),
            (7, "B", "typical", None, 900.0, None),
            (8, "B", "typical", None, None, None),
        ],
    ),
    "holdout_exams": (
        EXAM_SCHEMA,
        [(11, "A", "typical", 50, None, 0), (12, "A", "Typical", 100, None, 0)],
    ),
    "sites": (
        "dataset string, chol_factor double, bp_factor double",
        [("A", 40.0, 7.5), ("B", None, 1.0)],
    ),
    "paper_forms": (
        "form_id long, dataset string, age_days string, trestbps string, chol string, oldpeak string, activity string, "
        "referrer string",
        [
            (1, "A", " 730 ", "16", "5", "-1", "light", "b"),
            (2, "B", "3.65e3", "140", "5", ".5", "none", None),
            (3, "a", "1d", "160", "300", "5,2", None, "B"),
            (4, None, None, "150", "250", None, "odd", "b"),
            (5, None, None, "900", "", None, "vigorous", "10"),
        ],
    ),
    "lab_panels": (
        "panel_id long, ldl double, hdl double",
        [
            (1, 1.0, 1.0),
            (2, 2.0, None),
            (3, 3.0, math.nan),
            (4, 4.0, 1.0),
            (5, 15.0, 1.0),
        ],
    ),
    "risk_scores": (
        "score_id long, id long, scorer string, score double",
        [
            (1, 1, "t", 0.2),
            (2, 2, "t", 0.5),
            (3, 3, "t", 0.5),
            (3, 3, "t", 0.5),
            (4, 4, "t", 0.9),
            (5, 5, "t", 0.1),
        ],
    ),
}


@pytest.fixture(scope="module")
def run(spark, table, sample_data, tmp_path_factory):
    """Return a function that runs a query on ``TABLES``, with unspecified columns filled with nulls."""
    data_dir = tmp_path_factory.mktemp("worked")
    for name, (schema, records) in TABLES.items():
        write_table(
            conform_to_schema(
                table(schema, records), read_table(spark, sample_data, name).schema
            ),
            data_dir,
            name,
        )
    return lambda query: query(spark, str(data_dir))


def test_harmonize_paper_forms(run):
    assert rows(run(ingestion.harmonize_paper_forms).filter("form_id <= 3")) == [
        (1, True, pytest.approx(2), 120, 200, None, None, 1),
        (2, True, pytest.approx(10), 140, None, None, 0.5, 1),
        (3, False, None, 160, 300, None, None, 0),
    ]


def test_prepare_forms_with_saved_chain(run):
    # Blood pressures 120, 140, 150, 160, 900 are capped at 190, giving a min-max scaling range of 70.
    prepared = run(features.prepare_forms_with_saved_chain)
    assert rows(
        prepared.select(
            "form_id", "trestbps", "chol", "activity", "dx_code", "referrer"
        )
    ) == [
        (1, 0, 0, 1, 0, 3),
        (2, pytest.approx(2 / 7), None, 0, 0, 1),
        (3, pytest.approx(4 / 7), 1, 1, 0, 2),
        (4, pytest.approx(3 / 7), 0.5, -1, 0, 3),
        (5, 1, None, 3, 0, 0),
    ]


def test_cleaning_audit(run):
    audit = (
        run(profiling.cleaning_audit_by_site).filter("feature = 'chol'").drop("feature")
    )
    assert rows(audit) == [
        ("A", 1, 1, 1, 0, 1),
        ("B", 1, 0, 0, 1, 0),
        ("Missing", 0, 0, 0, 0, 2),
    ]


def test_data_dictionary_by_site(run):
    dictionary = (
        run(profiling.data_dictionary_by_site)
        .filter("column_name = 'chol'")
        .drop("column_name")
    )
    assert rows(dictionary) == [
        ("A", 4, 25, 3, False),
        ("B", 2, 50, 1, True),
        ("Missing", 2, 0, 2, False),
    ]


def test_null_threshold_sweep(run):
    sweep = collect_by_key(run(profiling.null_threshold_sweep), "threshold_pct")
    counts = {
        pct: (row.n_kept, row.n_gaps, row.n_complete) for pct, row in sweep.items()
    }
    assert [counts[pct] for pct in (0, 30, 40, 90, 100)] == [(1, 0, 5)] * 2 + [
        (2, 2, 3)
    ] * 2 + [(22, 102, 0)]
    assert (
        sweep[40].dropped_columns.startswith("albumin,bnp,creatinine,")
        and sweep[100].dropped_columns == ""
    )


def test_category_shift(run):
    assert rows(
        run(profiling.holdout_category_shift).filter("feature = 'cp'").drop("feature")
    ) == [
        ("Missing", 2, 0, 25, 0, "gone"),
        ("Typical", 0, 1, 0, 50, "unseen"),
        ("rare", 1, 0, 12.5, 0, "gone"),
        ("typical", 5, 1, 62.5, 50, "shared"),
    ]


def test_numeric_shift(run):
    # Training ages have mean 50, standard deviation 10 and IQR fences at 10 and 90. Holdout z-scores are 0 and 5.
    shift = collect_by_key(run(profiling.holdout_numeric_shift), "feature")
    assert shift["age"][1:] == pytest.approx((2, 0, 2.5, 2.5, 1, 1)) and shift["chol"][
        1:
    ] == (0, 2, None, None, 0, 0)


def test_skewness_after_capping(run):
    # Capping turns 15 into 7. The second and third central moments go from 26 and 180 to 4.24 and 6.048.
    before, after = (
        m3 / m2**1.5 * math.sqrt(20) / 3 for m2, m3 in ((26, 180), (4.24, 6.048))
    )
    report = collect_by_key(run(profiling.skewness_after_capping), "feature")
    assert report["ldl"][1:] == (
        5,
        1,
        pytest.approx(before),
        pytest.approx(after),
        "Right-skewed",
        "Right-skewed",
    )
    assert report["hdl"][1:5] == (3, 0, 0, 0) and report["crp"][1:5] == (
        0,
        0,
        None,
        None,
    )


def test_pair_bin_counts(run):
    # Among the labelled exams chol spans 0 to 210, so 100 and 200 fall in bins 19 and 38.
    cells = [(0, 0, 19, 1), (0, 0, 38, 1), (1, 39, 0, 1)]
    assert rows(run(charts.pair_bin_counts)) == [
        ("age", "chol", *cell) for cell in cells
    ]


def test_class_densities(run):
    # Only healthy-class chol has at least two distinct values: 100, 200, 210 (variance 3700; 3 of 4 labelled values).
    bandwidth = math.sqrt(3700) * 3**-0.2
    kde_at_210 = sum(math.exp(-((dx / bandwidth) ** 2) / 2) for dx in (110, 10, 0)) / (
        4 * bandwidth * math.tau**0.5
    )
    curve = collect_by_key(run(charts.class_densities), "point")
    assert len(curve) == 200 and curve[199] == (
        "chol",
        0,
        199,
        210,
        pytest.approx(kde_at_210),
        3,
    )


def test_metrics_by_site(run):
    assert rows(run(evaluation.metrics_by_site)) == [
        ("t", "A", 4, 2, 1, 1, 0, 0.75, pytest.approx(2 / 3), 1, 0.8, 3.5 / 4),
        ("t", "Missing", 1, 0, 0, 1, 0, 1, None, None, None, None),
    ]
