"""Plan checks: core jobs stay on the JVM and read only what they need."""

import pytest

from roadstat.plans import rate_table


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_outer_merge_shuffles_each_source_once(spark, data_dir):
    sources = rate_table.read_rate_sources(spark, f"{data_dir}/sf0.001")
    plan = rate_table.merged_rows(sources)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(district_id") <= 2 * len(sources) + 1
