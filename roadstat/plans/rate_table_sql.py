"""Check queries (DuckDB SQL) for the rate-table jobs."""

from __future__ import annotations

from roadstat.plans.sql_parts import bounded_rate, parse_count, period_date, valid_period
from roadstat.schema import (
    CASUALTY_MEASURES,
    COLLISION_MEASURES,
    LICENCE_MEASURES,
    OFFENCE_MEASURES,
    PROBATION_MEASURES,
)

_V, _D = valid_period(), period_date()

CLEAN_COLLISION_SQL = (
    f"SELECT DISTINCT district_id, {_D} AS date, "
    + ", ".join(f"{parse_count(c)} AS {c}" for c in COLLISION_MEASURES)
    + f" FROM collision_counts WHERE {_V}"
)
CASUALTY_ROWS_SQL = (
    f"SELECT DISTINCT district_id, {_D} AS date, {', '.join(CASUALTY_MEASURES)} "
    f"FROM casualty_counts WHERE {_V}")
OFFENCE_ROWS_SQL = (
    f"SELECT DISTINCT district_id, {_D} AS date, {', '.join(OFFENCE_MEASURES)} "
    f"FROM offence_points WHERE {_V}")
PROBATION_ROWS_SQL = (
    f"SELECT DISTINCT district_id, {_D} AS date, vehicle_class_code, code, "
    f"{', '.join(PROBATION_MEASURES)} FROM probation_licences WHERE {_V}")
LICENCE_PIVOT_SQL = (
    "SELECT district_id, date, "
    + ", ".join(f"max(CASE WHEN c = '{t}' THEN {m} END) AS {m}_type{t}"
                for m in LICENCE_MEASURES for t in "1234")
    + " FROM (SELECT DISTINCT district_id, " + _D + " AS date, "
    "trim(dri_license_holder_type_code) AS c, no_valid_lic, no_nover_3yr_exp_lic, "
    "no_over_3yr_exp_lic, exp_lic FROM licence_holders WHERE " + _V
    + " AND trim(dri_license_holder_type_code) IN ('1', '2', '3', '4')) GROUP BY district_id, date"
)

MERGED_ROWS_SQL = f"""
SELECT * FROM ({CASUALTY_ROWS_SQL}) cas
FULL JOIN ({CLEAN_COLLISION_SQL}) col USING (district_id, date)
FULL JOIN ({OFFENCE_ROWS_SQL}) off USING (district_id, date)
FULL JOIN ({LICENCE_PIVOT_SQL}) lic USING (district_id, date)
FULL JOIN ({PROBATION_ROWS_SQL}) pro USING (district_id, date)
"""

FENCES_SQL = f"""
SELECT district_id,
  count(vct_vehicle) AS n_num,
  quantile_cont(vct_vehicle, 0.25) AS q1_num, quantile_cont(vct_vehicle, 0.75) AS q3_num,
  count(no_issue_warn_8_14pt) AS n_den,
  quantile_cont(no_issue_warn_8_14pt, 0.25) AS q1_den, quantile_cont(no_issue_warn_8_14pt, 0.75) AS q3_den
FROM ({MERGED_ROWS_SQL}) j GROUP BY district_id
"""

MERGED_COLUMNS = (
    "district_id, date, pds, psg, dri, t_tfc_acc, soa_fatal, soa_serious, soa_slight, "
    "vct_vehicle, vct_pds, vct_obj, vct_noncol, no_issue_warn_8_14pt, no_issue_since_1984, "
    "no_summon_15pt_more, no_summon_since_1984, no_dri_incur_pt_5yr, "
    "no_valid_lic_type1, no_valid_lic_type2, no_valid_lic_type3, no_valid_lic_type4, "
    "no_nover_3yr_exp_lic_type1, no_nover_3yr_exp_lic_type2, no_nover_3yr_exp_lic_type3, "
    "no_over_3yr_exp_lic_type1, no_over_3yr_exp_lic_type2, no_over_3yr_exp_lic_type3, "
    "vehicle_class_code, code, no_probat_new_issue, no_probat_endorse")

_FENCED = f"""
SELECT j.*,
  f.q1_num - 1.5 * (f.q3_num - f.q1_num) AS lo_num, f.q3_num + 1.5 * (f.q3_num - f.q1_num) AS hi_num,
  f.q1_den - 1.5 * (f.q3_den - f.q1_den) AS lo_den, f.q3_den + 1.5 * (f.q3_den - f.q1_den) AS hi_den
FROM ({MERGED_ROWS_SQL}) j JOIN ({FENCES_SQL}) f USING (district_id)
"""

BUILD_RATE_TABLE_SQL = f"""
SELECT {MERGED_COLUMNS}, {bounded_rate('vct_vehicle', 'no_issue_warn_8_14pt')} AS accident_rate
FROM ({_FENCED}) x
WHERE vct_vehicle IS NOT NULL AND no_issue_warn_8_14pt IS NOT NULL
  AND vct_vehicle BETWEEN lo_num AND hi_num AND no_issue_warn_8_14pt BETWEEN lo_den AND hi_den
"""

EXACT_QUARTILE_FENCES_SQL = f"""
SELECT district_id, 'vct_vehicle' AS measure, n_num AS n, q1_num AS q1, q3_num AS q3,
  q3_num - q1_num AS iqr, q1_num - 1.5 * (q3_num - q1_num) AS lower, q3_num + 1.5 * (q3_num - q1_num) AS upper
FROM ({FENCES_SQL}) a
UNION ALL
SELECT district_id, 'no_issue_warn_8_14pt', n_den, q1_den, q3_den,
  q3_den - q1_den, q1_den - 1.5 * (q3_den - q1_den), q3_den + 1.5 * (q3_den - q1_den)
FROM ({FENCES_SQL}) b
"""

IQR_OUTLIER_MONTHS_SQL = f"""
SELECT district_id, date, vehicle_class_code, code, vct_vehicle, no_issue_warn_8_14pt,
  CASE WHEN vct_vehicle IS NULL OR no_issue_warn_8_14pt IS NULL THEN 'null'
       WHEN NOT (vct_vehicle BETWEEN lo_num AND hi_num) AND NOT (no_issue_warn_8_14pt BETWEEN lo_den AND hi_den) THEN 'both'
       WHEN NOT (vct_vehicle BETWEEN lo_num AND hi_num) THEN 'numerator'
       ELSE 'denominator' END AS reason
FROM ({_FENCED}) x
WHERE vct_vehicle IS NULL OR no_issue_warn_8_14pt IS NULL
   OR NOT (vct_vehicle BETWEEN lo_num AND hi_num) OR NOT (no_issue_warn_8_14pt BETWEEN lo_den AND hi_den)
"""

DISTRICT_MONTHLY_RATES_SQL = f"""
SELECT district_id, date, vct_vehicle, no_issue_warn_8_14pt,
  {bounded_rate('vct_vehicle', 'no_issue_warn_8_14pt')} AS accident_rate
FROM ({CLEAN_COLLISION_SQL}) c FULL JOIN ({OFFENCE_ROWS_SQL}) o USING (district_id, date)
"""

PIVOT_LICENCE_HOLDERS_SQL = LICENCE_PIVOT_SQL

_MEANS = f"""
SELECT district_id, CAST(year(date) AS INTEGER) AS year, avg(accident_rate) AS mean_rate, count(*) AS n_rows
FROM ({BUILD_RATE_TABLE_SQL}) t GROUP BY ALL
"""

TOP_DISTRICTS_BY_RATE_SQL = f"""
SELECT year, CAST(rank AS INTEGER) AS rank, district_id, mean_rate, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY mean_rate DESC, district_id) AS rank
  FROM ({_MEANS}) m) WHERE rank <= 10
"""

DISTRICT_RATE_PERCENTILE_RANK_SQL = f"""
SELECT district_id, year, mean_rate, percent_rank() OVER (PARTITION BY year ORDER BY mean_rate) AS pct_rank
FROM ({_MEANS}) m
"""

PREVIEW_RATE_HEAD_SQL = f"""
SELECT date, district_id, vct_vehicle, no_issue_warn_8_14pt, accident_rate
FROM ({BUILD_RATE_TABLE_SQL}) t
ORDER BY date, district_id, vehicle_class_code NULLS LAST, code NULLS LAST, accident_rate LIMIT 3
"""

_SRC_KEYS = {
    "casualty_counts": CASUALTY_ROWS_SQL,
    "collision_counts": CLEAN_COLLISION_SQL,
    "offence_points": OFFENCE_ROWS_SQL,
    "licence_holders": LICENCE_PIVOT_SQL,
    "probation_licences": PROBATION_ROWS_SQL,
}
_KEY_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS source, district_id, date, count(*) AS n FROM ({sql}) GROUP BY district_id, date"
    for name, sql in _SRC_KEYS.items())

MERGE_AUDIT_SQL = f"""
WITH kc AS ({_KEY_COUNTS}),
districts AS (SELECT count(DISTINCT district_id) AS nd FROM kc),
merged AS (SELECT sum(p) AS merged_rows FROM (
   SELECT district_id, date, product(n) AS p FROM kc GROUP BY district_id, date))
SELECT source, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_keys,
  count(*) FILTER (WHERE n > 1)::BIGINT AS n_repeated_keys, max(n)::BIGINT AS max_rows_per_key,
  ((SELECT nd FROM districts) * 145 - count(*) FILTER (WHERE date BETWEEN DATE '2013-01-01' AND DATE '2025-01-01'))::BIGINT AS n_missing,
  (SELECT merged_rows FROM merged)::BIGINT AS merged_rows
FROM kc GROUP BY source
"""
