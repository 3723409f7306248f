"""Model choice, published ranges, tracked forecasts and exposure, each with a planted answer."""

import numpy as np
import pytest
from roadstat.schema import PANEL_COLUMNS, PANEL_MEASURES
from roadstat.sources.stored_schema import load_yearly_files

PANEL_TYPES = ", ".join(f"{c} {'string' if c == 'date_str' else 'double' if c == 'accident_rate' else 'bigint'}"
                        for c in PANEL_COLUMNS)


def panel_rows(spark, rows):
    """Made-up panel rows: measures that aren't given are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in PANEL_COLUMNS) for row in rows], PANEL_TYPES)


@pytest.fixture(scope="module")
def panel(spark):
    # The rate rises with one measure in nine steps, which trees of depth 1 can't tell apart.
    draw = np.random.default_rng(3)
    rows = []
    for year in range(2021, 2025):
        for month in range(1, 13):
            for district in (1, 2, 3, 4):
                pds = int(draw.integers(0, 9))
                rows.append({"district_id": district, "date_str": f"{year}/{month}/1", "vehicle_class_code": 1, "code": 1,
                             **{m: int(x) for m, x in zip(PANEL_MEASURES, draw.integers(0, 9, len(PANEL_MEASURES)))},
                             "pds": pds, "accident_rate": 0.1 + 0.08 * pds})
    return panel_rows(spark, rows)


def test_changed_files_load_under_the_first_schema(spark, tmp_path):
    # Made-up deliveries: the second lacks b, adds d and writes a as decimals.
    for year, text in ((2020, "a,b,c\n1,x,0.5\n,y,\n"), (2021, "d,c,a\nA,1.5,7.0\nA,,8.5\n")):
        (tmp_path / f"{year}.csv").write_text(text)
    report = load_yearly_files(spark, {year: str(tmp_path / f"{year}.csv") for year in (2021, 2020)}, str(tmp_path / "out"))
    assert {tuple(r) for r in report.collect()} == {
        (2021, "a", "bigint", "double", 2), (2021, "b", "string", None, 0), (2021, "d", None, "string", 2)}
    table = spark.read.parquet(str(tmp_path / "out" / "table"))
    assert table.dtypes[:3] == [("a", "bigint"), ("b", "string"), ("c", "double")]
    assert {tuple(r) for r in table.collect()} == {(1, "x", 0.5, 2020), (None, "y", None, 2020), (7, None, 1.5, 2021),
                                                   (None, None, None, 2021)}
