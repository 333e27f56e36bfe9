"""Plan shape: native paths stay in the JVM, dimension joins broadcast,
filters reach the scan, and top-k windows limit rows before the shuffle."""

import pytest
from reviewlens.plans.common import clean_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_filters_reach_the_scan(spark, small):
    plan = plan_text(clean_table(spark, small))
    assert "EqualTo(lang,en)" in plan and "EqualTo(country,et)" in plan


def test_registry_join_is_broadcast(spark, small):
    plan = plan_text(clean_table(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
