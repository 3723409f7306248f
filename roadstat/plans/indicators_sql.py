"""Check queries (DuckDB SQL) for the indicator and data-quality jobs."""

from __future__ import annotations

from roadstat.plans.rate_table_sql import CASUALTY_ROWS_SQL, CLEAN_COLLISION_SQL, OFFENCE_ROWS_SQL
from roadstat.plans.sql_parts import period_date, valid_period
from roadstat.schema import MONTHLY_SOURCES

_V, _D = valid_period(), period_date()

NATIONAL_MONTHLY_TOTALS_SQL = f"""
SELECT date, count(DISTINCT district_id) AS n_districts,
  sum(soa_fatal)::BIGINT AS soa_fatal, sum(soa_serious)::BIGINT AS soa_serious, sum(soa_slight)::BIGINT AS soa_slight,
  sum(vct_vehicle)::BIGINT AS vct_vehicle, sum(vct_pds)::BIGINT AS vct_pds, sum(vct_obj)::BIGINT AS vct_obj,
  sum(vct_noncol)::BIGINT AS vct_noncol, sum(pds)::BIGINT AS pds, sum(psg)::BIGINT AS psg, sum(dri)::BIGINT AS dri,
  sum(t_tfc_acc)::BIGINT AS t_tfc_acc
FROM (SELECT district_id, date, soa_fatal, soa_serious, soa_slight, vct_vehicle, vct_pds, vct_obj, vct_noncol,
             NULL::BIGINT AS pds, NULL::BIGINT AS psg, NULL::BIGINT AS dri, NULL::BIGINT AS t_tfc_acc
      FROM ({CLEAN_COLLISION_SQL})
      UNION ALL
      SELECT district_id, date, NULL, NULL, NULL, NULL, NULL, NULL, NULL, pds, psg, dri, t_tfc_acc
      FROM ({CASUALTY_ROWS_SQL})) u
GROUP BY date
"""

SEVERITY_MIX_BY_YEAR_SQL = f"""
SELECT district_id, year, n_rows, fatal, serious, slight, fatal + serious + slight AS total,
  fatal / nullif(fatal + serious + slight, 0)::DOUBLE AS fatal_share,
  serious / nullif(fatal + serious + slight, 0)::DOUBLE AS serious_share,
  slight / nullif(fatal + serious + slight, 0)::DOUBLE AS slight_share
FROM (SELECT district_id, CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows,
        coalesce(sum(soa_fatal), 0)::BIGINT AS fatal, coalesce(sum(soa_serious), 0)::BIGINT AS serious,
        coalesce(sum(soa_slight), 0)::BIGINT AS slight
      FROM ({CLEAN_COLLISION_SQL}) GROUP BY ALL)
"""

_MONTH_TOTALS = f"""
SELECT district_id, date, sum(soa_fatal + soa_serious + soa_slight)::BIGINT AS total
FROM ({CLEAN_COLLISION_SQL}) WHERE soa_fatal + soa_serious + soa_slight IS NOT NULL GROUP BY ALL
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
SELECT a.district_id, a.date, a.total, b.total AS prev_total, a.total - b.total AS change,
  (a.total - b.total)::DOUBLE / nullif(b.total, 0)::DOUBLE AS pct_change
FROM ({_MONTH_TOTALS}) a LEFT JOIN ({_MONTH_TOTALS}) b
  ON a.district_id = b.district_id AND b.date = (a.date - INTERVAL 12 MONTH)::DATE
"""

REGISTRATION_ROWS_SQL = f"""
SELECT district_id, date, regexp_replace(trim(vehicle_class_code), '^0+(.)', '\\1') AS vehicle_class_code, no_vehicle
FROM (SELECT DISTINCT district_id, {_D} AS date, vehicle_class_code, no_vehicle
      FROM vehicle_registrations WHERE {_V})
"""

ACCIDENTS_PER_10K_VEHICLES_SQL = f"""
SELECT a.district_id, a.date, a.accidents, f.fleet, a.accidents * 10000.0 / f.fleet AS per_10k
FROM (SELECT district_id, date, sum(soa_fatal + soa_serious + soa_slight)::BIGINT AS accidents
      FROM ({CLEAN_COLLISION_SQL}) WHERE soa_fatal + soa_serious + soa_slight IS NOT NULL GROUP BY ALL) a
JOIN (SELECT district_id, date, sum(no_vehicle)::BIGINT AS fleet FROM ({REGISTRATION_ROWS_SQL}) GROUP BY ALL) f
  USING (district_id, date)
WHERE f.fleet > 0
"""

FLEET_BY_CLASS_MONTHLY_SQL = f"""
SELECT vehicle_class_code, date, count(DISTINCT district_id) AS n_districts,
  sum(no_vehicle)::BIGINT AS vehicles, count(*) FILTER (WHERE no_vehicle = 0) AS n_zero
FROM ({REGISTRATION_ROWS_SQL}) GROUP BY ALL
"""

FLEET_SHARE_BY_CLASS_SQL = f"""
SELECT district_id, date, vehicle_class_code, vehicles,
  vehicles::DOUBLE / nullif(sum(vehicles) OVER (PARTITION BY district_id, date), 0)::DOUBLE AS share
FROM (SELECT district_id, date, vehicle_class_code, coalesce(sum(no_vehicle), 0)::BIGINT AS vehicles
      FROM ({REGISTRATION_ROWS_SQL}) GROUP BY ALL)
"""

RUNNING_TOTAL_CHECK_SQL = f"""
WITH long AS (
  SELECT district_id, date, 'no_issue_since_1984' AS measure, no_issue_since_1984 AS value FROM ({OFFENCE_ROWS_SQL})
  UNION ALL
  SELECT district_id, date, 'no_summon_since_1984', no_summon_since_1984 FROM ({OFFENCE_ROWS_SQL})),
per_date AS (SELECT district_id, measure, date, max(value) AS value FROM long WHERE value IS NOT NULL GROUP BY ALL),
flagged AS (SELECT *, max(value) OVER (PARTITION BY district_id, measure ORDER BY date
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM per_date)
SELECT district_id, date, measure, value, prior_max FROM flagged WHERE value < prior_max
"""

ACCIDENT_TOTAL_RECONCILIATION_SQL = f"""
SELECT district_id, date, reported, severity_sum, reported - severity_sum AS difference FROM (
  SELECT district_id, date, sum(reported)::BIGINT AS reported, sum(severity_sum)::BIGINT AS severity_sum FROM (
    SELECT district_id, date, soa_fatal + soa_serious + soa_slight AS severity_sum, NULL::BIGINT AS reported
    FROM ({CLEAN_COLLISION_SQL})
    UNION ALL
    SELECT district_id, date, NULL, t_tfc_acc FROM ({CASUALTY_ROWS_SQL})) u
  GROUP BY ALL)
WHERE reported IS NULL OR severity_sum IS NULL OR reported <> severity_sum
"""

PROBATION_ENDORSEMENT_RATE_SQL = f"""
SELECT vehicle_class_code, code, year, new_issue, endorse, endorse * 1000.0 / nullif(new_issue, 0) AS per_1000, n_districts
FROM (SELECT trim(vehicle_class_code) AS vehicle_class_code, trim(code) AS code, CAST(year(date) AS INTEGER) AS year,
        sum(no_probat_new_issue)::BIGINT AS new_issue, sum(no_probat_endorse)::BIGINT AS endorse,
        count(DISTINCT district_id) AS n_districts
      FROM (SELECT DISTINCT district_id, {_D} AS date, vehicle_class_code, code, no_probat_new_issue, no_probat_endorse
            FROM probation_licences WHERE {_V}) GROUP BY ALL)
"""

LICENCE_HOLDERS_BY_TYPE_SQL = f"""
SELECT trim(dri_license_holder_type_code) AS dri_license_holder_type_code, date,
  count(DISTINCT district_id) AS n_districts, sum(no_valid_lic)::BIGINT AS valid,
  sum(no_nover_3yr_exp_lic)::BIGINT AS nover_3yr, sum(no_over_3yr_exp_lic)::BIGINT AS over_3yr,
  sum(exp_lic)::BIGINT AS expired
FROM (SELECT DISTINCT district_id, {_D} AS date, dri_license_holder_type_code, no_valid_lic,
        no_nover_3yr_exp_lic, no_over_3yr_exp_lic, exp_lic FROM licence_holders WHERE {_V})
GROUP BY ALL
"""

CASUALTY_ROLE_SHARES_SQL = f"""
SELECT district_id, year, pedestrians, passengers, drivers, pedestrians + passengers + drivers AS casualties,
  pedestrians / nullif(pedestrians + passengers + drivers, 0)::DOUBLE AS pedestrian_share,
  passengers / nullif(pedestrians + passengers + drivers, 0)::DOUBLE AS passenger_share,
  drivers / nullif(pedestrians + passengers + drivers, 0)::DOUBLE AS driver_share
FROM (SELECT district_id, CAST(year(date) AS INTEGER) AS year,
        coalesce(sum(pds) FILTER (WHERE pds IS NOT NULL AND psg IS NOT NULL AND dri IS NOT NULL), 0)::BIGINT AS pedestrians,
        coalesce(sum(psg) FILTER (WHERE pds IS NOT NULL AND psg IS NOT NULL AND dri IS NOT NULL), 0)::BIGINT AS passengers,
        coalesce(sum(dri) FILTER (WHERE pds IS NOT NULL AND psg IS NOT NULL AND dri IS NOT NULL), 0)::BIGINT AS drivers
      FROM ({CASUALTY_ROWS_SQL}) GROUP BY ALL)
"""

VALIDATE_PERIODS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, yr_mth AS raw_period, count(*) AS n_rows FROM {t} WHERE NOT {_V} GROUP BY yr_mth"
    for t in MONTHLY_SOURCES)

CLEAN_COLLISION_COUNTS_SQL = CLEAN_COLLISION_SQL

PROVISIONAL_MONTHS_SQL = f"""
WITH cells AS (
  SELECT district_id, {_D} AS date, trim(m) AS t
  FROM (SELECT * FROM collision_counts WHERE {_V})
  UNPIVOT INCLUDE NULLS (m FOR marker IN (soa_fatal_indi, soa_serious_indi, soa_slight_indi, vct_vehicle_indi,
                                          vct_pds_indi, vct_obj_indi, vct_noncol_indi)))
SELECT district_id, date, count(*) FILTER (WHERE t = '#') AS n_provisional,
  count(*) FILTER (WHERE length(t) > 1) AS n_notes,
  CAST(max(CASE WHEN length(t) > 1 THEN length(t) END) AS INTEGER) AS max_note_chars
FROM cells GROUP BY ALL
HAVING count(*) FILTER (WHERE t = '#') + count(*) FILTER (WHERE length(t) > 1) > 0
"""

REPEATED_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS source, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct, (sum(c) - count(*))::BIGINT AS n_repeated,
        count(*) FILTER (WHERE c > 1) AS n_repeated_groups FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL)"""
    for t in MONTHLY_SOURCES + ("indicator_panel",))

MISSING_MONTHS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, district_id, {_D} AS date FROM {t} WHERE {_V}" for t in MONTHLY_SOURCES)
MISSING_MONTHS_REPORT_SQL = f"""
WITH present AS ({MISSING_MONTHS_REPORT_SQL}),
grid AS (SELECT s.source, d.district_id, m.date::DATE AS date
         FROM (SELECT DISTINCT district_id FROM present) d,
              (SELECT unnest([{', '.join(f"'{t}'" for t in MONTHLY_SOURCES)}]) AS source) s,
              (SELECT unnest(generate_series(DATE '2013-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS date) m)
SELECT * FROM grid g WHERE NOT EXISTS (
  SELECT 1 FROM present p WHERE p.source = g.source AND p.district_id = g.district_id AND p.date = g.date)
"""

_TEXT_COLS = ["yr_mth"] + [c for m in ("soa_fatal", "soa_serious", "soa_slight", "vct_vehicle", "vct_pds",
                                       "vct_obj", "vct_noncol") for c in (m, m + "_indi")]
INFER_COLUMN_TYPES_SQL = (
    "SELECT 'district_id' AS column_name, 'bigint' AS inferred_type, count(district_id) AS n_values, "
    "count(*) FILTER (WHERE district_id IS NULL) AS n_null, 0::BIGINT AS n_not_numeric FROM collision_counts"
    + "".join(
        f""" UNION ALL SELECT '{c}', CASE WHEN count({c}) = 0 THEN 'string'
          WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
          WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double'
          ELSE 'string' END, count({c}), count(*) FILTER (WHERE {c} IS NULL),
          count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
        FROM collision_counts""" for c in _TEXT_COLS))

