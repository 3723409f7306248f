"""DuckDB SQL fragments shared by the check queries of the jobs.

The check queries state in plain SQL what each job returns, over the same
tables registered as views under their names; tests compare the Spark result
with them.  These fragments spell the shared parsing rules once.
"""

from __future__ import annotations


def valid_period(col: str = "yr_mth") -> str:
    return f"coalesce(regexp_full_match(trim({col}), '[0-9]{{4}}(0[1-9]|1[0-2])'), false)"


def period_date(col: str = "yr_mth") -> str:
    return f"strptime(trim({col}) || '01', '%Y%m%d')::DATE"


def parse_count(col: str) -> str:
    cleaned = f"replace(trim({col}), ',', '')"
    return (f"CASE WHEN regexp_full_match({cleaned}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN TRY_CAST(regexp_extract({cleaned}, '^[+-]?[0-9]+') AS BIGINT) END")


def panel_date(col: str = "date_str") -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') "
            f"THEN TRY_CAST(try_strptime({t}, '%Y/%m/%d') AS DATE) "
            f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")


def bounded_rate(num: str, den: str) -> str:
    ratio = f"({num})::DOUBLE / nullif(({den})::DOUBLE, 0)"
    return f"least(greatest(coalesce({ratio}, 0.0), 0.0), 1.0)"
