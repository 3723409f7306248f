from roadstat.plans.panel import classify_panel_rows, rule_counts, write_validated
from roadstat.schema import PANEL_COLUMNS, PANEL_MEASURES


def panel_row(**overrides):
    row = {c: 1 for c in PANEL_COLUMNS}
    row.update(date_str="2020/1/1", vehicle_class_code=1, code=1, accident_rate=0.2, district_id=7)
    row.update(overrides)
    return tuple(row[c] for c in PANEL_COLUMNS)


def test_rules_clean_and_quarantine_tables(spark, tmp_path):
    schema = ", ".join(f"{c} {'string' if c == 'date_str' else 'double' if c == 'accident_rate' else 'bigint'}"
                       for c in PANEL_COLUMNS)
    rows = [
        panel_row(), panel_row(), panel_row(),               # one clean row, three copies
        panel_row(pds=-5),                                   # a negative measure
        panel_row(vehicle_class_code=2, code=2),             # not a published class pair
        panel_row(date_str="2020-13-01"),                    # an impossible date
        panel_row(accident_rate=None),                       # no label
        panel_row(accident_rate=1.5), panel_row(accident_rate=1.5),  # out of range, twice
    ]
    df = spark.createDataFrame(rows, schema)
    classified = classify_panel_rows(df)
    counts = {r["rule"]: (r["n_rows"], r["n_clean"]) for r in rule_counts(classified).collect()}
    assert counts == {"date": (1, 1), "label": (1, 1), "label_range": (2, 1), "negative": (1, 1),
                      "class_pair": (1, 1), "repeat": (3, 1)}
    out = write_validated(classified, str(tmp_path / "validated"))
    assert [tuple(r) for r in spark.read.parquet(f"{out}/clean").collect()] == [panel_row()]
    quarantined = {tuple(r["rules"]): r["copies"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantined == {("repeat",): 2, ("negative",): 1, ("class_pair",): 1, ("date",): 1, ("label",): 1,
                           ("label_range", "repeat"): 2}
    assert len(PANEL_MEASURES) == 31
