"""Job: the sources of all figures on the dashboard pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.functions.frames import stored
from meridian.functions.scope import PAGES
from meridian.operators import metrics, pages, provenance
from meridian.operators.page_summary import PageSummary
from meridian.plans.context import Job, scope_of
from meridian.plans.pages import breakdown_order, detail_order, page_detail


def figure_provenance(spark: SparkSession, data_dir: str, period="30", channel=None, device=None, country=None) -> DataFrame:
    """Every figure on the six dashboard pages with the mart, dates and number of rows behind it, and how it follows from them.

    Figures and their places are those of ``page_result``, so that no number is published without a source.
    """
    job, scope = Job(spark, data_dir), scope_of(channel, device, country)
    w = job.window(period)
    summary = PageSummary.of(job.t.sessions, job.t.products, w, scope)
    cards = pages.page_fields("metrics", metrics.kpi_cards(job.t.sessions, job.t.products, job.t("metric_catalog"), w, scope), ["metric_id"])
    parts = [cards.withColumn("page", F.explode(F.array(*[F.lit(p) for p in PAGES])))]
    for page in PAGES:
        breakdown = summary.breakdown(page)
        if not w.comparison_available:
            breakdown = breakdown.withColumn("previous", F.lit(None).cast("double"))
        for part in (pages.page_fields("trend", summary.trend(page), ["event_date"]),
                     pages.page_fields("breakdown", breakdown, breakdown_order()),
                     pages.page_fields("detail", page_detail(job, page, period, scope), detail_order(page))):
            parts.append(part.withColumn("page", F.lit(page)))
    fields = stored(reduce(DataFrame.unionByName, parts), "page-figures")
    return provenance.trace_figures(fields, provenance.source_rows(job.t.sessions, job.t.products, w, scope), w)
