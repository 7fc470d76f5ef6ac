"""DuckDB SQL reference queries for the exact chart queries."""

from cohortlab.queries.shared_sql import IQR_BOUNDS, LAB_MEASURES, unpivot_sql
from cohortlab.study import MEASURES

_PAIR_PLOT_COLUMNS = [*MEASURES, "ca"]
_FINDINGS_LONG = f"""(SELECT * FROM {unpivot_sql("exams", [*_PAIR_PLOT_COLUMNS, "num"])} WHERE v IS NOT NULL)"""
_VALUES_BY_HUE = f"""(SELECT * FROM {unpivot_sql("exams", _PAIR_PLOT_COLUMNS, "id, (num > 0)::INT AS hue")} WHERE v + hue IS NOT NULL)"""
_HISTOGRAM_RANGE = "min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi"
_BIN = "least(floor((v - lo) * 40 / (hi - lo)), 39)::INT"
_BANDWIDTH = "stddev_samp(v) * pow(count(v), -0.2)"
_KERNEL_MEAN = "avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi())))"

LAB_HISTOGRAMS = f"""
WITH cells AS (SELECT * FROM {unpivot_sql("lab_panels", LAB_MEASURES)} WHERE v IS NOT NULL),
spans AS (SELECT feature, {_HISTOGRAM_RANGE} FROM cells GROUP BY feature),
counts AS (SELECT feature, {_BIN} AS bin, count(*) AS n FROM cells JOIN spans USING (feature) GROUP BY ALL)
SELECT feature, bin, lo + bin * (hi - lo) / 40 AS lower_edge, lo + (bin + 1) * (hi - lo) / 40 AS upper_edge,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(40))::INT AS bin FROM spans) LEFT JOIN counts USING (feature, bin)
"""

EXAM_DENSITIES = f"""
WITH cells AS {_FINDINGS_LONG},
grid AS (
    SELECT feature, count(v) AS n, min(v) AS lo, max(v) AS hi, {_BANDWIDTH} AS h, unnest(range(200))::INT AS point
    FROM cells GROUP BY feature HAVING lo < hi
), curves AS (
    SELECT feature, point, x, n * (hi - lo) / 40 AS scale, {_KERNEL_MEAN} AS raw
    FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM grid) JOIN cells USING (feature) GROUP BY ALL
)
SELECT feature, point, x, if(raw < 1e-12, 0, raw) AS density, density * scale AS scaled_density FROM curves
"""

EXAM_VIOLINS = f"""
WITH cells AS {_FINDINGS_LONG},
shapes AS (
    SELECT feature, {_BANDWIDTH} AS h, min(v) - 2 * h AS lo, max(v) + 2 * h AS hi, {IQR_BOUNDS}
    FROM cells GROUP BY feature HAVING min(v) < max(v)
), grid AS (
    SELECT *, lo + point * (hi - lo) / 99 AS x FROM (SELECT *, unnest(range(100))::INT AS point FROM shapes)
)
SELECT feature, point, x, if({_KERNEL_MEAN} < 1e-12, 0, {_KERNEL_MEAN}) AS density, q1, median, q3,
       min(v) FILTER (v >= lower - 1e-9) AS whisker_low, max(v) FILTER (v <= upper + 1e-9) AS whisker_high
FROM grid JOIN cells USING (feature) GROUP BY feature, point, x, q1, median, q3
"""

EXAM_INDEX_PROFILE = f"""
WITH numbered AS (SELECT *, (100 * (row_number() OVER (ORDER BY id) - 1) // count(*) OVER ())::INT AS bucket FROM exams)
SELECT feature, bucket, min(id) AS first_id, count(*) AS n_rows, count(v) AS n,
       min(v) AS min_value, avg(v) AS mean_value, max(v) AS max_value
FROM {unpivot_sql("numbered", [*_PAIR_PLOT_COLUMNS, "num"], "id, bucket")} GROUP BY feature, bucket
"""

PAIR_BIN_COUNTS = f"""
WITH cells AS {_VALUES_BY_HUE},
binned AS (
    SELECT id, hue, feature, list_position({_PAIR_PLOT_COLUMNS}, feature) AS place, {_BIN} AS bin
    FROM cells JOIN (SELECT feature, {_HISTOGRAM_RANGE} FROM cells GROUP BY feature) USING (feature)
)
SELECT x.feature AS feature_x, y.feature AS feature_y, x.hue, x.bin AS x_bin, y.bin AS y_bin, count(*) AS n
FROM binned AS x JOIN binned AS y ON x.id = y.id AND x.place < y.place GROUP BY ALL
"""

CLASS_DENSITIES = f"""
WITH cells AS {_VALUES_BY_HUE},
spans AS (SELECT feature, count(v) AS n_all, min(v) AS lo, max(v) AS hi FROM cells GROUP BY feature),
classes AS (
    SELECT feature, hue, count(v) AS n, {_BANDWIDTH} AS h, unnest(range(200))::INT AS point
    FROM cells GROUP BY feature, hue HAVING min(v) < max(v)
), curves AS (
    SELECT feature, hue, point, x, n, {_KERNEL_MEAN} * n / n_all AS raw
    FROM (SELECT *, lo + point * (hi - lo) / 199 AS x FROM classes JOIN spans USING (feature))
    JOIN cells USING (feature, hue) GROUP BY feature, hue, point, x, n, n_all
)
SELECT feature, hue, point, x, if(raw < 1e-12, 0, raw) AS density, n FROM curves
"""
