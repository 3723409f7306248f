import datetime as dt
from itertools import product

import pytest
from roadstat.plans.rate_table import pivot_licence_holders

from .conftest import rows

D1, D2, D3 = dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1)


def brute_full_join(left, right):
    """Full outer join of two lists of (key, value) rows, by brute force."""
    keys = {k for k, _ in left} | {k for k, _ in right}
    out = []
    for k in keys:
        ls = [v for kk, v in left if kk == k] or [None]
        rs = [v for kk, v in right if kk == k] or [None]
        out += [(k[0], k[1], a, b) for a, b in product(ls, rs)]
    return out


def licence(spark, data):
    return spark.createDataFrame(data, "district_id long, yr_mth string, dri_license_holder_type_code string, "
                                       "no_valid_lic long, no_nover_3yr_exp_lic long, no_over_3yr_exp_lic long, "
                                       "exp_lic long")


def test_pivot_one_row_per_month(spark):
    raw = licence(spark, [
        (1, "202001", "1", 10, 1, 2, None), (1, "202001", " 2", 20, 3, 4, None),
        (1, "202001", "4", 40, None, None, 7), (1, "202001", "4", 40, None, None, 7),  # repeated row
        (1, "202001", "9", 99, 9, 9, None),  # unknown code, ignored
        (1, "202013", "1", 1, 1, 1, None)])  # invalid period, left out
    out = pivot_licence_holders(raw).collect()
    assert len(out) == 1
    r = out[0].asDict()
    assert (r["no_valid_lic_type1"], r["no_valid_lic_type2"], r["no_valid_lic_type3"], r["no_valid_lic_type4"]) == (10, 20, None, 40)
    assert r["no_nover_3yr_exp_lic_type2"] == 3 and r["no_over_3yr_exp_lic_type4"] is None
    assert list(r)[:3] == ["district_id", "date", "no_valid_lic_type1"]


def test_pivot_conflict_fails_naming_the_key(spark):
    raw = licence(spark, [(7, "202001", "1", 10, 1, 2, None), (7, "202001", "1", 11, 1, 2, None)])
    with pytest.raises(Exception, match="conflicting rows for dri_license_holder_type_code 1"):
        pivot_licence_holders(raw).collect()
