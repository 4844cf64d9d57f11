"""Physical plans: window ranges reach the Parquet scan, and scans read only the columns they need."""

import re

import pytest

from meridian.plans import kpis, pages


@pytest.fixture(autouse=True)
def full_scan_descriptions(spark):
    """Show scan filters and schemas in full (Spark shortens them to 100 characters by default)."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [kpis.kpi_window, kpis.product_kpi_window, pages.breakdown_segments,
                                pages.detail_audience, pages.trend_daily, pages.detail_products_top20])
def test_window_predicate_is_pushed_into_the_scan(spark, sf01, fn):
    plan = plan_text(fn(spark, sf01))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and all("GreaterThanOrEqual(event_date" in p and "LessThanOrEqual(event_date" in p for p in pushed)


def test_scope_filter_is_pushed_and_columns_are_pruned(spark, sf01):
    plan = plan_text(kpis.kpi_window(spark, sf01, channel="organic"))
    assert "EqualTo(channel,organic)" in plan
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("country" not in s and "device" not in s for s in schemas)


def test_all_pages_share_one_scan_of_each_mart(spark, sf01):
    from meridian.operators.page_summary import product_summary, session_summary
    from meridian.plans import lenses
    from meridian.plans.context import Job
    job = Job(spark, sf01)
    for summary in (session_summary(job.t.sessions, job.window("30")), product_summary(job.t.products, job.window("30"))):
        assert plan_text(summary).count("FileScan parquet") == 1
    for jobs in (lenses.finding_facts, lenses.page_lenses):
        assert "published_" not in plan_text(jobs(spark, sf01))
