"""The dashboard document has every slot of every page once, with the figures of the single history jobs."""

import json

import pytest

from meridian.functions.scope import PAGES
from meridian.operators.payload import distinct_keys, event_summary, missing_parts, product_summary
from meridian.plans import history
from meridian.plans.extras import dashboard_payload
from meridian.sources.tables import Tables


@pytest.fixture(scope="module")
def document(spark, sf01):
    return dashboard_payload(spark, sf01)


@pytest.fixture(scope="module")
def slots(document):
    out = {}
    for r in sorted(document.collect(), key=lambda r: r["ord"]):
        out.setdefault((r["page"], r["slot"]), []).append(r)
    return out


def test_every_page_has_all_slots_in_unique_order(slots):
    assert all([r["ord"] for r in rows] == list(range(1, len(rows) + 1)) for rows in slots.values())
    expected = {(page, slot) for page in PAGES for slot in ("metrics", "trend", "breakdown", "detail")}
    assert set(slots) == expected | {("trust", "filters"), ("document", "meta")}


def test_figures_are_those_of_the_single_jobs(spark, sf01, slots):
    def named(page, slot):
        return {r["name"]: r["value"] for r in slots[page, slot]}

    kpis = history.history_kpis(spark, sf01).first()
    executive, trust, returning = named("executive", "metrics"), named("trust", "metrics"), named("retention", "metrics")
    assert all(executive[k] == float(kpis[k]) for k in ("users", "sessions", "purchasers", "purchases", "revenue"))
    assert executive["conversion"] == kpis["purchasers"] / kpis["users"]
    assert (trust["events"], trust["coverage_days"]) == (kpis["events"], kpis["coverage_days"])
    halves, repeat = history.half_split_counts(spark, sf01).first(), history.history_repeat_rate(spark, sf01).first()
    assert all(returning[k] == halves[k] for k in halves.asDict() if k != "midpoint")
    assert all(returning[k] == repeat[k] for k in repeat.asDict())
    assert [(r["name"], r["value"]) for r in slots["funnel", "trend"]] == [
        (r["label"], r["value"]) for r in sorted(history.history_trend_users(spark, sf01).collect(), key=lambda r: r["event_date"])]
    for page, slot, job, name, value in [("executive", "detail", history.history_countries_top12, "name", "value"), ("funnel", "breakdown", history.journey_reach, "stage", "users"),
                                         ("trust", "breakdown", history.history_event_mix, "name", "value"), ("products", "breakdown", history.history_product_types, "name", "value"),
                                         ("products", "detail", history.history_product_detail_top20, "product", "revenue")]:
        rows = job(spark, sf01).collect()
        assert sorted((r["name"], r["value"]) for r in slots[page, slot]) == sorted((r[name], float(r[value])) for r in rows), slot
    reach = history.history_segment_reach(spark, sf01).collect()
    assert {json.loads(r["detail"])["share"] for r in slots["executive", "breakdown"]} == {r["share"] for r in reach if r["kind"] == "channel"}
    filters = [json.loads(r["detail"]) for r in slots["trust", "filters"]]
    assert [(f["kind"], f["value"], f["events"]) for f in filters] == [
        (r["kind"], r["value"], r["events"]) for r in sorted(history.filter_values(spark, sf01).collect(), key=lambda r: (r["kind"], r["ord"]))]


def test_a_document_without_metrics_or_trend_is_noticed(document):
    assert missing_parts(document) == []
    assert missing_parts(document.where("NOT (page = 'funnel' AND slot = 'trend') AND page != 'document'")) == ["document: meta", "funnel: trend"]


def test_each_fact_is_scanned_once_for_its_summary(spark, sf01, document):
    t = Tables(spark, sf01)
    for summary in (event_summary(t.events), product_summary(t.items), distinct_keys(t.events, None)):
        assert summary._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert "event_facts" not in document._jdf.queryExecution().executedPlan().toString()
