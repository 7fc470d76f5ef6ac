"""Small versions of the study's tables that cover edge cases. All records are synthetic and describe no real person.

The data is skewed: a third of the exams come from one site, a third of the panels, messages and scores are
duplicates of one row, and a third of the scores reference one exam. IDs include negative values and values
too large to represent exactly as doubles.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cohortlab import study

NAN = float("nan")
SITES = [
    "North, St. Ann",
    "north, st. ann",
    "Zażółć",
    "O'Hare `x`",
    "𝕎est",
    "￮",
    "Missing",
    "",
    None,
]
START_TIME = datetime(2025, 3, 1)

_VALID_LINE = "7,50,Male,North,typical,130,240,true,normal,150,FALSE,1.5,up,0,fixed,1"
# Synthetic CSV lines covering edge cases and deliberately malformed input.
EXPORT_LINES = [
    _VALID_LINE,
    _VALID_LINE + "\r",
    _VALID_LINE + "\r\r",
    _VALID_LINE + ",extra",
    _VALID_LINE[:-2],
    _VALID_LINE.replace(",", ";"),
    _VALID_LINE.replace("North", '"North, ""Old"" wing"'),
    _VALID_LINE.replace("North", '""""'),
    _VALID_LINE.replace("North", '" padded \\ "'),
    _VALID_LINE.replace("North", " # padded\\"),
    _VALID_LINE.replace("North", '"two\r\nlines"'),
    _VALID_LINE.replace("North", 'No"rth'),
    _VALID_LINE.replace("North", '"North" '),
    _VALID_LINE.replace("North", '"North'),
    _VALID_LINE.replace("North", '""'),
    _VALID_LINE.replace("North", "null"),
    _VALID_LINE.replace("North", "a\uffffb\x00c"),
    _VALID_LINE.replace("fixed", '"' + 'long, ""text"" ' * 3000 + '"'),
    _VALID_LINE.replace("130,240,true", '2.4e2,"5,2",yes'),
    _VALID_LINE.replace("130,240,true", " .5 ,1e999, True "),
    _VALID_LINE.replace("130,240", "NaN,\t140"),
    _VALID_LINE.replace("7,50", " +007 ,50.0"),
    _VALID_LINE.replace("7,50", "9223372036854775808,50"),
    _VALID_LINE.replace("7,50", "-9223372036854775808,５０"),
    _VALID_LINE.replace("7,50", "\ufeff7,50"),
    "," * 15,
    ",".join(study.EXAM_SCHEMA.names),
    " ",
    "\r",
    "",
    None,
]


def write_tables(output_dir: Path) -> None:
    """Write all nine tables to ``output_dir`` as Parquet files."""
    rng = np.random.default_rng(7)
    ids = [-5, 0, *range(10, 1510, 2), *range(2**60, 2**60 + 748)]
    tables = {
        "exams": _exams(rng, ids),
        "holdout_exams": _exams(rng, list(range(5000, 5500)), later=True),
        "exam_feed": _generate_feed(rng, ids),
        "export_lines": _generate_export_lines(),
        "paper_forms": _generate_forms(rng),
        "lab_panels": _generate_panels(rng, ids),
        "risk_scores": _scores(rng, ids),
        "sites": pa.table(
            {
                "dataset": SITES[:4],
                "network": ["coast", "hills", "hills", None],
                "chol_factor": [38.67, 1.0, None, 1.0],
                "bp_factor": [1.0, 7.5, 1.0, None],
            }
        ),
        "dx_codes": pa.table(
            {"dx_code": ["A-1", "a-1", "", "B-2"], "dx_group": [0, 5, 7, None]}
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )


def _sample_options(
    rng: np.random.Generator, options: list, n: int, first_share: float = 0.0
) -> list:
    indices = np.where(
        rng.random(n) < first_share, 0, rng.integers(len(options), size=n)
    )
    return [options[index] for index in indices]


def _inject_dirty_values(
    rng: np.random.Generator, values: np.ndarray, dirty_rate: float, dirty_values: list
) -> list:
    replacements = _sample_options(rng, dirty_values, len(values))
    return [
        dirty if rng.random() < dirty_rate else clean
        for clean, dirty in zip(values.tolist(), replacements)
    ]


def _exams(rng: np.random.Generator, ids: list[int], later: bool = False) -> pa.Table:
    """Generate exams in which each clinical feature is only weakly predictive of the outcome on its own."""
    n = len(ids)
    severity = rng.choice([0, 1, 2, 10], n, p=[0.5, 0.25, 0.15, 0.1])
    disease_effect = np.minimum(severity, 3) * 0.12 + (severity > 0) * 0.25
    unseen = ["unseen"] if later else []

    def sample_numeric(mean: float, std: float, decimals: int = 0) -> np.ndarray:
        return (mean + std * (rng.normal(size=n) + disease_effect + 0.1 * later)).round(
            decimals
        )

    def sample_category(*levels: object) -> np.ndarray:
        return np.array(levels)[
            np.digitize(
                rng.normal(size=n) + 2.5 * disease_effect,
                [0.5, 1.5, 2.5][: len(levels) - 1],
            )
        ]

    columns = {
        "id": ids,
        "age": _inject_dirty_values(
            rng, sample_numeric(54, 9).astype(int), 0.05 * later, [None]
        ),
        "sex": _inject_dirty_values(
            rng,
            sample_category("Female", "Male"),
            0.05,
            [None, "male", "Male ", *unseen],
        ),
        "dataset": _sample_options(rng, SITES + unseen, n, first_share=0.3),
        "cp": _inject_dirty_values(
            rng,
            sample_category("none", "atypical", "typical"),
            0.05,
            [None, "Typical", "a.b", "nan", *unseen],
        ),
        "trestbps": _inject_dirty_values(
            rng, sample_numeric(130, 18), 0.1, [None, NAN, 0.0, 270.0]
        ),
        "chol": _inject_dirty_values(
            rng, sample_numeric(240, 50), 0.15, [None, NAN, 0.0, 39.0, 40.0, 700.0]
        ),
        "fbs": _inject_dirty_values(rng, sample_category(False, True), 0.1, [None]),
        "restecg": _inject_dirty_values(
            rng,
            sample_category("normal", "strain"),
            0.05,
            ["", "<MISSING>", "10", "2", *[None] * later],
        ),
        "thalch": _inject_dirty_values(rng, sample_numeric(140, -25), 0.1, [None, NAN]),
        "exang": _inject_dirty_values(rng, sample_category(False, True), 0.1, [None]),
        "oldpeak": _inject_dirty_values(
            rng, sample_numeric(0.6, 1.1, 1).clip(0), 0.15, [None, NAN, -0.0, -0.1, 9.5]
        ),
        "slope": [
            None if i % 5 < 2 else v
            for i, v in enumerate(sample_category("up", "flat", "Missing").tolist())
        ],
        "ca": _inject_dirty_values(
            rng, np.full(n, 0.1), 0.7, [None, NAN, *[0.2] * later]
        ),
        "thal": [None if not later else "fixed"] * n,
        "num": [-1, *_inject_dirty_values(rng, severity, 0.03, [None])[1:]],
    }
    table = pa.table(columns, to_arrow_schema(study.EXAM_SCHEMA))
    # The last 50 exams are duplicates of one record, apart from their IDs.
    return table.take([*range(n - 50), *[2] * 50]).set_column(0, "id", [ids])


def _with_duplicates(table: pa.Table) -> pa.Table:
    n = len(table)
    return table.take([*range(n), *range(0, n, 7), *[3] * (n // 2)])


def _generate_timestamps(rng: np.random.Generator, n: int) -> np.ndarray:
    half_days = rng.integers(12, size=n).tolist()
    return np.array(
        [
            START_TIME + timedelta(hours=12 * count, microseconds=-1)
            for count in half_days
        ]
    )


def _generate_feed(rng: np.random.Generator, ids: list[int]) -> pa.Table:
    n = 600
    exams = _exams(
        rng,
        _sample_options(rng, ids[::10] + list(range(9000, 9300)), n, first_share=0.2),
        later=True,
    )
    envelope = {
        "message_id": range(n),
        "examined_at": _inject_dirty_values(
            rng, _generate_timestamps(rng, n), 0.1, [None]
        ),
    }
    columns = {**envelope, "sent_at": _generate_timestamps(rng, n), **exams.to_pydict()}
    return _with_duplicates(pa.table(columns, to_arrow_schema(study.FEED_SCHEMA)))


def _generate_export_lines() -> pa.Table:
    lines = ["\ufeff" + ",".join(study.EXAM_SCHEMA.names), *EXPORT_LINES]
    rows = [
        (file_name, line_no, line)
        for file_name in ("a.csv", "b.csv")
        for line_no, line in enumerate(lines, start=1)
    ]
    return _with_duplicates(
        pa.table(list(zip(*rows)), names=["file_name", "line_no", "line"])
    )


def _generate_forms(rng: np.random.Generator) -> pa.Table:
    n = 900
    dirty_values = [
        None,
        "",
        " 12\t",
        "\x0b7\n",
        "+5",
        "-0",
        ".5",
        "5.",
        "1.2e+02",
        "5,2",
        "140d",
        "NaN",
        "1e999",
        "１２",
        ".",
    ]
    clean_measures = {
        name: rng.normal(45, 30, n).round(1).astype(str) for name in study.FORM_MEASURES
    }
    measures = {
        name: _inject_dirty_values(rng, values, 0.2, dirty_values)
        for name, values in clean_measures.items()
    }
    referrers = np.array([f"Dr. {i}" for i in range(n)])
    return pa.table(
        {
            "form_id": range(n),
            "dataset": [
                *_sample_options(rng, SITES, n - 1, first_share=0.3),
                "One form only",
            ],
            **measures,
            "activity": (
                [
                    "none",
                    "light",
                    "Light",
                    "vigorous",
                    "light",
                    "none",
                    None,
                    "moderate",
                    "light ",
                ]
                * n
            )[:n],
            "pain_grade": _sample_options(
                rng, [None, "I", "II", "III", "IV", "ii"], n, first_share=0.3
            ),
            "smoker": ([True, False, None] * n)[:n],
            "dx_code": _sample_options(
                rng, ["A-1", "a-1", "", "B-2", "unlisted", None], n, first_share=0.3
            ),
            "referrer": _inject_dirty_values(
                rng, referrers, 0.35, [None, None, "<MISSING>", "", "10", "2", "𝕎", "￮"]
            ),
            "reviewer": pa.nulls(n, pa.string()),
            "remark": _sample_options(
                rng, [None, "", "two\nlines", "x" * 20_000], n, first_share=0.9
            ),
        }
    )


def _generate_panels(rng: np.random.Generator, ids: list[int]) -> pa.Table:
    n = 600
    centroids = rng.normal(size=(4, 19))[rng.integers(4, size=n)]
    log_values = (
        0.3 * (centroids + rng.normal(size=(n, 19)) * 0.6) + rng.normal(size=19) * 3
    )
    analytes = [*study.ROUTINE_ANALYTES, *study.RARE_ANALYTES]
    missing_rates = [0.02] * 16 + [0.3, 0.5, 0.9]
    values = {
        name: [
            None,
            *_inject_dirty_values(rng, np.exp(x), missing_rate, [None, NAN])[1:],
        ]
        for name, x, missing_rate in zip(analytes, log_values.T, missing_rates)
    }
    table = pa.table(
        {
            "id": _inject_dirty_values(
                rng, np.array(_sample_options(rng, ids[1:], n)), 0.05, [None, 123456]
            ),
            "dataset": _sample_options(rng, SITES, n),
            **values,
            "hemolysed": _sample_options(rng, [0.0, -0.0, 1.0], n, first_share=0.9),
            "dilution": _sample_options(rng, [0.1, None, NAN], n, first_share=0.9),
            "homocysteine": pa.nulls(n, pa.float64()),
        }
    ).take([*range(n), *[3] * (n // 2)])
    return table.add_column(0, "panel_id", [list(range(-3, len(table) - 3))])


def _scores(rng: np.random.Generator, ids: list[int]) -> pa.Table:
    n = 1500
    exam_ids = _inject_dirty_values(
        rng,
        np.array(_sample_options(rng, ids[1:], n, first_share=0.3)),
        0.05,
        [None, 123456],
    )
    scorers = _sample_options(rng, ["fine", "coarse", "Coarse", None], n)
    scores = np.array(
        [rng.random() if name == "fine" else rng.integers(5) / 4 for name in scorers]
    )
    columns = {
        "score_id": range(n),
        "id": [ids[0], *exam_ids[1:]],
        "scorer": ["used once", *scorers[1:]],
        "score": [
            0.25,
            *_inject_dirty_values(rng, scores, 0.05, [None, NAN, -0.0])[1:],
        ],
        "grade": _sample_options(rng, [0, 1, 2, 9, -3, None], n),
        "scored_at": _inject_dirty_values(
            rng, _generate_timestamps(rng, n), 0.05, [None]
        ),
    }
    return _with_duplicates(pa.table(columns, to_arrow_schema(study.SCORE_SCHEMA)))
