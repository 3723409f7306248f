"""Check queries (DuckDB SQL) for the monthly merge and the monthly series."""

from __future__ import annotations

from roadstat.plans.indicators_sql import REGISTRATION_ROWS_SQL
from roadstat.plans.panel_sql import DATED_SQL, ROLLING_30D_RATE_SQL
from roadstat.plans.rate_table_sql import CLEAN_COLLISION_SQL, MERGED_COLUMNS, MERGED_ROWS_SQL
from roadstat.schema import COLLISION_MEASURES, PANEL_MEASURES, VEHICLE_CLASSES

_FLEET = ", ".join(f"(sum(no_vehicle) FILTER (WHERE vehicle_class_code = '{c}'))::BIGINT AS no_vehicle_class{c}"
                   for c in VEHICLE_CLASSES)
_CLASSES = ", ".join(f"'{c}'" for c in VEHICLE_CLASSES)

MERGE_MONTHLY_SOURCES_SQL = f"""
SELECT {MERGED_COLUMNS}, {', '.join(f'no_vehicle_class{c}' for c in VEHICLE_CLASSES)}
FROM ({MERGED_ROWS_SQL}) m
FULL JOIN (SELECT district_id, date, {_FLEET} FROM ({REGISTRATION_ROWS_SQL})
           WHERE vehicle_class_code IN ({_CLASSES}) GROUP BY ALL) v USING (district_id, date)
"""


def _filled(c: str) -> str:
    """One measure's value for a calendar month, looked up from its nearest known months."""
    near = "SELECT {f}(k.{c}, k.at) FROM known k WHERE k.district_id = g.district_id AND k.{c} IS NOT NULL AND k.at {o} g.at"
    at = "SELECT {f}(k.at) FROM known k WHERE k.district_id = g.district_id AND k.{c} IS NOT NULL AND k.at {o} g.at"
    a, ta = (f"({q.format(f=f, c=c, o='<=')})" for q, f in ((near, "arg_max"), (at, "max")))
    b, tb = (f"({q.format(f=f, c=c, o='>=')})" for q, f in ((near, "arg_min"), (at, "min")))
    return f"CASE WHEN {ta} = {tb} THEN {a} ELSE {a} + ({b} - {a}) * (g.at - {ta}) / ({tb} - {ta}) END"


FILL_MISSING_MONTHS_SQL = f"""
WITH known AS (
  SELECT district_id, date, year(date) * 12 + month(date) AS at, {', '.join(f'avg({c}) AS {c}' for c in COLLISION_MEASURES)}
  FROM ({CLEAN_COLLISION_SQL}) GROUP BY ALL),
grid AS (
  SELECT district_id, d::DATE AS date, year(d) * 12 + month(d) AS at FROM (
    SELECT district_id, unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 MONTH)) AS d
    FROM known GROUP BY district_id)),
filled AS (SELECT g.district_id, g.date, {', '.join(f'{_filled(c)} AS {c}' for c in COLLISION_MEASURES)} FROM grid g)
SELECT f.*, ({' + '.join(f'(k.{c} IS NULL AND f.{c} IS NOT NULL)::INT' for c in COLLISION_MEASURES)})::INT AS n_filled
FROM filled f LEFT JOIN known k USING (district_id, date)
"""

RATE_CHANGE_POINTS_SQL = f"""
WITH means AS (SELECT district_id, date, min(rolling_mean) AS rolling_mean FROM ({ROLLING_30D_RATE_SQL}) GROUP BY ALL),
steps AS (SELECT *, lag(rolling_mean) OVER (PARTITION BY district_id ORDER BY date) AS previous_mean FROM means),
spread AS (SELECT district_id, stddev_samp(rolling_mean - previous_mean) AS sd FROM steps GROUP BY district_id)
SELECT district_id, date, previous_mean, rolling_mean, rolling_mean - previous_mean AS shift,
  (rolling_mean - previous_mean) / sd AS n_sd
FROM steps JOIN spread USING (district_id) WHERE sd >= 1e-9 AND abs(rolling_mean - previous_mean) > 2 * sd
"""

_MEASURES = ", ".join(PANEL_MEASURES)
LAGGED_RATE_DRIVERS_SQL = f"""
WITH monthly AS (
  SELECT district_id, year(date) * 12 + month(date) AS m, {', '.join(f'avg({c}) AS {c}' for c in PANEL_MEASURES + ('accident_rate',))}
  FROM ({DATED_SQL}) WHERE date IS NOT NULL GROUP BY ALL),
long AS (UNPIVOT monthly ON {_MEASURES} INTO NAME measure VALUE v),
x AS (SELECT measure, district_id, m, v - avg(v) OVER (PARTITION BY measure, district_id) AS x FROM long),
y AS (SELECT district_id, m, accident_rate - avg(accident_rate) OVER (PARTITION BY district_id) AS y FROM monthly)
SELECT measure, lag::INT AS lag, count(y) AS n,
  CASE WHEN count(y) >= 2 AND max(x) FILTER (y IS NOT NULL) - min(x) FILTER (y IS NOT NULL) >= 1e-9
    AND max(y) - min(y) >= 1e-9 THEN corr(y, x) END AS r
FROM x CROSS JOIN range(13) t(lag) LEFT JOIN y ON y.district_id = x.district_id AND y.m = x.m + lag
GROUP BY measure, lag
"""

DECOMPOSE_RATES_SQL = f"""
WITH monthly AS (
  SELECT district_id, date_trunc('month', date)::DATE AS date, year(date) * 12 + month(date) AS m, avg(accident_rate) AS rate
  FROM ({DATED_SQL}) WHERE date IS NOT NULL AND accident_rate IS NOT NULL GROUP BY ALL),
trends AS (
  SELECT a.district_id, a.m, sum(b.rate * CASE WHEN abs(a.m - b.m) = 6 THEN 0.5 ELSE 1 END) / 12 AS trend
  FROM monthly a JOIN monthly b ON a.district_id = b.district_id AND abs(a.m - b.m) <= 6
  GROUP BY ALL HAVING count(*) = 13),
distances AS (
  SELECT district_id, month(date) AS month, avg(rate - trend) AS distance
  FROM monthly JOIN trends USING (district_id, m) GROUP BY ALL),
centres AS (SELECT district_id, avg(distance) AS centre FROM distances GROUP BY ALL HAVING count(*) = 12)
SELECT a.district_id, a.date, rate, trend, distance - centre AS seasonal, rate - trend - (distance - centre) AS residual
FROM monthly a LEFT JOIN trends USING (district_id, m) LEFT JOIN centres USING (district_id)
LEFT JOIN distances d ON d.district_id = a.district_id AND d.month = month(a.date)
"""
