"""Check queries (DuckDB SQL) for the panel jobs."""

from __future__ import annotations

from itertools import combinations

from roadstat.plans.sql_parts import panel_date
from roadstat.schema import DISTRICT_COLUMNS, PANEL_COLUMNS, PANEL_MEASURES

_PD = panel_date()
_NUMERIC = [c for c in PANEL_COLUMNS if c != "date_str"]
_FEATURES = [c for c in _NUMERIC if c not in ("district_id", "accident_rate")]

DATED_SQL = f"SELECT *, {_PD} AS date FROM indicator_panel"
_RATED = (f"SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month "
          f"FROM ({DATED_SQL}) WHERE date IS NOT NULL AND accident_rate IS NOT NULL")

PARSE_PANEL_DATES_SQL = (
    f"SELECT district_id, vehicle_class_code, code, date_str, date, CAST(year(date) AS INTEGER) AS year, "
    f"CAST(month(date) AS INTEGER) AS month FROM ({DATED_SQL})")

LOAD_DECLARED_PANEL_SQL = f"SELECT {', '.join(PANEL_COLUMNS)} FROM indicator_panel"

PANEL_GLOBAL_SUMMARY_SQL = """
SELECT avg(pds) AS avg_pds, sum(psg)::BIGINT AS total_psg, max(dri) AS max_dri, min(t_tfc_acc) AS min_t_tfc_acc,
  avg(soa_fatal) AS avg_soa_fatal, sum(soa_serious)::BIGINT AS total_soa_serious,
  sum(soa_slight)::BIGINT AS total_soa_slight FROM indicator_panel
"""


def _type(c):
    return "string" if c == "date_str" else ("double" if c == "accident_rate" else "bigint")


def _exact_var(c):
    """Sample variance of an integer column from exact integer sums."""
    return (f"CASE WHEN count({c}) >= 2 THEN (count({c})::HUGEINT * sum({c}::HUGEINT * {c}) "
            f"- sum({c})::HUGEINT * sum({c}))::DOUBLE / (count({c})::HUGEINT * (count({c}) - 1))::DOUBLE END")


DESCRIBE_PANEL_SQL = " UNION ALL ".join(
    (f"SELECT '{c}' AS column_name, '{_type(c)}' AS data_type, count({c}) AS n, "
     + ("NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value"
        if c == "date_str" else
        (f"avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS stddev, " if c == "accident_rate" else
         f"sum({c})::DOUBLE / count({c})::DOUBLE AS mean, sqrt({_exact_var(c)}) AS stddev, ")
        + f"min({c})::DOUBLE AS min_value, max({c})::DOUBLE AS max_value")
     + " FROM indicator_panel") for c in PANEL_COLUMNS)

DISPERSION_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, {_exact_var(c)} AS variance, "
    f"sqrt({_exact_var(c)}) AS stddev FROM indicator_panel" for c in _FEATURES)

CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT district_id, '{c}' AS column_name, min({c})::DOUBLE AS value, count({c}) AS n FROM indicator_panel "
    f"GROUP BY district_id HAVING count({c}) >= 2 AND min({c}) = max({c})" for c in _FEATURES)

_CORR_VARS = sorted(PANEL_MEASURES + ("accident_rate",))
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, regr_count({y}::DOUBLE, {x}::DOUBLE) AS n, "
    f"CASE WHEN regr_count({y}::DOUBLE, {x}::DOUBLE) >= 2 AND regr_sxx({y}::DOUBLE, {x}::DOUBLE) > 0 "
    f"AND regr_syy({y}::DOUBLE, {x}::DOUBLE) > 0 THEN greatest(-1.0, least(1.0, "
    f"regr_sxy({y}::DOUBLE, {x}::DOUBLE) / sqrt(regr_sxx({y}::DOUBLE, {x}::DOUBLE) * regr_syy({y}::DOUBLE, {x}::DOUBLE)))) END AS r "
    f"FROM indicator_panel" for x, y in combinations(_CORR_VARS, 2))

_PAIR_VARS = ("pds", "psg", "dri", "t_tfc_acc", "soa_fatal", "accident_rate")


def _bin(v, lo, hi):
    return (f"CAST(CASE WHEN {hi} = {lo} THEN 1 ELSE least(floor(({v} - {lo}) / ({hi} - {lo}) * 20) + 1, 20) END "
            f"AS INTEGER)")


PAIR_DENSITY_BINS_SQL = " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, {_bin('xv', 'xlo', 'xhi')} AS x_bin, {_bin('yv', 'ylo', 'yhi')} AS y_bin,
      count(*) AS n, avg(r) AS mean_rate
    FROM (SELECT {x}::DOUBLE AS xv, {y}::DOUBLE AS yv, accident_rate AS r,
            min({x}::DOUBLE) OVER () AS xlo, max({x}::DOUBLE) OVER () AS xhi,
            min({y}::DOUBLE) OVER () AS ylo, max({y}::DOUBLE) OVER () AS yhi
          FROM indicator_panel WHERE {x} IS NOT NULL AND {y} IS NOT NULL AND accident_rate IS NOT NULL)
    GROUP BY ALL""" for x, y in combinations(_PAIR_VARS, 2))

YEARLY_RATE_TREND_CI_SQL = f"""
SELECT year, count(*) AS n, avg(accident_rate) AS mean_rate, stddev_samp(accident_rate) AS stddev,
  avg(accident_rate) - 1.96 * stddev_samp(accident_rate) / sqrt(count(*)) AS ci_low,
  avg(accident_rate) + 1.96 * stddev_samp(accident_rate) / sqrt(count(*)) AS ci_high
FROM ({_RATED}) GROUP BY year
"""

MONTHLY_RATE_BOX_STATS_SQL = f"""
WITH r AS ({_RATED}),
q AS (SELECT month, count(*) AS n, quantile_cont(accident_rate, 0.25) AS q1, quantile_cont(accident_rate, 0.5) AS median,
        quantile_cont(accident_rate, 0.75) AS q3 FROM r GROUP BY month)
SELECT q.month, q.n, q.q1, q.median, q.q3,
  min(accident_rate) FILTER (WHERE accident_rate >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(accident_rate) FILTER (WHERE accident_rate <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE accident_rate < q1 - 1.5 * (q3 - q1) OR accident_rate > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM r JOIN q USING (month) GROUP BY q.month, q.n, q.q1, q.median, q.q3
"""

ROLLING_30D_RATE_SQL = f"""
SELECT district_id, date, vehicle_class_code, code, accident_rate,
  avg(accident_rate) OVER w AS rolling_mean, count(*) OVER w AS n_window
FROM ({_RATED})
WINDOW w AS (PARTITION BY district_id ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

_HIST = f"SELECT *, CAST(month(date) AS INTEGER) AS month FROM ({DATED_SQL}) WHERE date < DATE '2025-01-01'"

SEASONAL_PROFILE_SQL = (
    "SELECT month, " + ", ".join(f"avg({c}::DOUBLE) AS {c}" for c in PANEL_MEASURES + ("accident_rate",))
    + f" FROM ({_HIST}) GROUP BY month")

SEASONAL_MEAN_FORECAST_SQL = f"""
SELECT district_id, make_date(2025, month, 1) AS date, avg(accident_rate) AS forecast, count(*) AS n_history
FROM ({_HIST}) WHERE accident_rate IS NOT NULL GROUP BY district_id, month
"""

SEASONAL_FORECAST_BACKTEST_SQL = f"""
WITH r AS ({_RATED}),
f AS (SELECT district_id, month, avg(accident_rate) AS forecast FROM r WHERE year < 2024 GROUP BY ALL),
e AS (SELECT r.district_id, r.accident_rate - f.forecast AS e FROM r JOIN f USING (district_id, month) WHERE r.year = 2024)
SELECT district_id, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias FROM e GROUP BY district_id
"""

FUTURE_FRAME_2025_SQL = (
    "SELECT district_id, vehicle_class_code, code, make_date(2025, month, 1) AS date, 2025 AS year, month, "
    + ", ".join(f"avg({c}::DOUBLE) AS {c}" for c in PANEL_MEASURES + ("accident_rate",))
    + f" FROM ({_HIST}) GROUP BY district_id, vehicle_class_code, code, month")

_SPLIT_TEXT = "concat_ws('|', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in PANEL_COLUMNS if c != "accident_rate") + ")"
SPLIT_ROWS_SQL = f"""
SELECT {', '.join(PANEL_COLUMNS)}, date,
  CASE WHEN ('0x' || substr(md5(concat_ws(':', '42', {_SPLIT_TEXT})), 1, 8))::BIGINT / 4294967296.0 < 0.3
       THEN 'test' ELSE 'train' END AS split
FROM ({DATED_SQL}) WHERE date < DATE '2025-01-01' AND accident_rate IS NOT NULL
"""
TRAIN_TEST_SPLIT_SQL = SPLIT_ROWS_SQL

FILL_MEDIAN_SQL = "SELECT " + ", ".join(
    c if c in ("district_id", "date_str", "accident_rate")
    else f"coalesce({c}, (SELECT quantile_disc({c}, 0.5) FROM indicator_panel)) AS {c}"
    for c in PANEL_COLUMNS) + " FROM indicator_panel"

_MODEL_FEATURES = ("year", "month") + PANEL_MEASURES
_IMPUTE_BASE = (
    "SELECT district_id, date, vehicle_class_code, code, split, accident_rate, "
    "CAST(year(date) AS DOUBLE) AS year, CAST(month(date) AS DOUBLE) AS month, "
    + ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in PANEL_MEASURES) + f" FROM ({SPLIT_ROWS_SQL})")
IMPUTE_TRAIN_MEDIANS_SQL = (
    f"WITH b AS ({_IMPUTE_BASE}), m AS (SELECT "
    + ", ".join(f"quantile_disc({c}, 0.5) AS {c}" for c in _MODEL_FEATURES)
    + " FROM b WHERE split = 'train') SELECT district_id, date, vehicle_class_code, code, split, accident_rate, "
    + ", ".join(f"coalesce(b.{c}, m.{c}) AS {c}" for c in _MODEL_FEATURES) + " FROM b, m")

INDEX_CATEGORIES_SQL = " UNION ALL ".join(
    f"""(SELECT '{c}' AS column_name, label, n, (row_number() OVER (ORDER BY n DESC, label) - 1)::DOUBLE AS idx
        FROM (SELECT CAST({c} AS VARCHAR) AS label, count(*) AS n FROM indicator_panel WHERE {c} IS NOT NULL GROUP BY 1)
       UNION ALL
       SELECT '{c}', NULL, 0, count(DISTINCT {c})::DOUBLE FROM indicator_panel)"""
    for c in ("vehicle_class_code", "code"))

_FILLED = FILL_MEDIAN_SQL
STANDARDIZE_FEATURES_SQL = (
    f"WITH f AS ({_FILLED}), s AS (SELECT "
    + ", ".join(f"avg({m}::DOUBLE) AS m_{m}, stddev_samp({m}::DOUBLE) AS s_{m}" for m in PANEL_MEASURES)
    + " FROM f) SELECT district_id, date_str, vehicle_class_code, code, accident_rate, "
    + ", ".join(f"CASE WHEN {m} IS NULL THEN NULL WHEN s_{m} IS NULL OR s_{m} = 0 THEN 0.0 "
                f"ELSE ({m} - m_{m}) / s_{m} END AS z_{m}" for m in PANEL_MEASURES)
    + " FROM f, s")

_NEG = " OR ".join(f"coalesce({m} < 0, false)" for m in PANEL_MEASURES)
VALIDATE_PANEL_ROWS_SQL = f"""
WITH g AS (SELECT *, count(*) AS copies FROM indicator_panel GROUP BY ALL),
c AS (SELECT copies,
   ({_PD}) IS NULL AS r_date, accident_rate IS NULL AS r_label,
   coalesce(accident_rate < 0 OR accident_rate > 1 OR isnan(accident_rate), false) AS r_label_range,
   ({_NEG}) AS r_negative,
   NOT coalesce((vehicle_class_code, code) IN ((1, 1), (2, 3), (27, 2), (34, 22)), false) AS r_class_pair,
   copies > 1 AS r_repeat FROM g),
k AS (SELECT count(*) FILTER (WHERE NOT (r_date OR r_label OR r_label_range OR r_negative OR r_class_pair)) AS n_clean FROM c)
SELECT rule, n_rows, (SELECT n_clean FROM k) AS n_clean FROM (
  SELECT 'date' AS rule, coalesce(sum(copies) FILTER (WHERE r_date), 0)::BIGINT AS n_rows FROM c
  UNION ALL SELECT 'label', coalesce(sum(copies) FILTER (WHERE r_label), 0)::BIGINT FROM c
  UNION ALL SELECT 'label_range', coalesce(sum(copies) FILTER (WHERE r_label_range), 0)::BIGINT FROM c
  UNION ALL SELECT 'negative', coalesce(sum(copies) FILTER (WHERE r_negative), 0)::BIGINT FROM c
  UNION ALL SELECT 'class_pair', coalesce(sum(copies) FILTER (WHERE r_class_pair), 0)::BIGINT FROM c
  UNION ALL SELECT 'repeat', coalesce(sum(copies - 1) FILTER (WHERE r_repeat), 0)::BIGINT FROM c)
"""

MONTHLY_RATE_SEASONALITY_INDEX_SQL = f"""
SELECT district_id, month, n, s / n AS month_mean, sum(s) OVER w / sum(n) OVER w AS district_mean,
  (s / n) / nullif(sum(s) OVER w / sum(n) OVER w, 0) AS seasonality_index
FROM (SELECT district_id, month, count(*) AS n, sum(accident_rate) AS s
      FROM ({_HIST}) WHERE accident_rate IS NOT NULL GROUP BY district_id, month)
WINDOW w AS (PARTITION BY district_id)
"""

RECOVER_PANEL_MEASURES_SQL = f"""
WITH dated AS ({DATED_SQL}),
shared AS (
  SELECT district_id, date,
    {', '.join(f'CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}' for c in DISTRICT_COLUMNS)}
  FROM dated WHERE date IS NOT NULL GROUP BY ALL)
SELECT {', '.join(f'coalesce(p.{c}, s.{c}) AS {c}' if c in DISTRICT_COLUMNS else f'p.{c}' for c in PANEL_COLUMNS)},
  ({' + '.join(f'(p.{c} IS NULL AND s.{c} IS NOT NULL)::INT' for c in DISTRICT_COLUMNS)})::INT AS n_recovered
FROM dated p LEFT JOIN shared s USING (district_id, date)
"""
