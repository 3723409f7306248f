"""Differential tests on generated inputs: Spark operators against plain Python."""

import datetime as dt
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadstat.functions import parse_count
from roadstat.operators.quantiles import quartile_fences

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
MONTHS = [dt.date(2020, m, 1) for m in (1, 2, 3)]

def _nulls_last(row):
    return tuple((x is None, x if x is not None else 0) for x in row)


rows_strategy = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(MONTHS), st.integers(0, 4)), max_size=12)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=30))
def test_quartiles_equal_numpy(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], "g long, v long")
    r = quartile_fences(df, ["g"], ["v"]).first()
    present = [v for v in values if v is not None]
    assert r["n"] == len(present)
    if present:
        q1, q3 = np.percentile(present, [25, 75])
        assert abs(r["q1"] - q1) < 1e-9 and abs(r["q3"] - q3) < 1e-9
        assert abs(r["upper"] - (q3 + 1.5 * (q3 - q1))) < 1e-9
    else:
        assert r["q1"] is None


def python_count(text):
    if text is None:
        return None
    t = text.strip(" ").replace(",", "")
    if not re.fullmatch(r"[+-]?[0-9]+(\.0+)?", t):
        return None
    n = int(t.split(".")[0])
    return n if -2 ** 63 <= n < 2 ** 63 else None


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 ,.-+#NAul", max_size=8)), min_size=1, max_size=40))
def test_parse_count_equals_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_count("t")).collect()]
    assert got == [python_count(t) for t in texts]
