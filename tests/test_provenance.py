"""Every figure of every page is traced, and the rows behind it are counted right."""

import datetime as dt
from collections import Counter

import pytest

from meridian.functions.scope import PAGES, next_dimension
from meridian.plans import pages
from meridian.plans.context import Job
from meridian.plans.provenance import figure_provenance
from meridian.sources.tables import Tables


@pytest.mark.parametrize("folder, options", [("sf01", {}), ("sf01", {"period": "all", "channel": "organic"}), ("odd", {"period": "7"})])
def test_all_figures_are_traced_to_their_rows(spark, request, folder, options):
    data = request.getfixturevalue(folder)
    traced = {(r["page"], r["part"], r["ord"], r["field"]): r for r in figure_provenance(spark, data, **options).collect()}
    shown = {p: pages.page_result(spark, data, page=p, **options).where("part != 'context'").collect() for p in PAGES}
    figures = {(p, r["part"], r["ord"], r["field"]): r["value"] for p, rows in shown.items() for r in rows
               if r["value"] is not None and r["field"] != "delta"}
    assert {k: r["value"] for k, r in traced.items()} == pytest.approx(figures)
    assert all(r["definition"] for r in traced.values())

    window = Job(spark, data).window(options.get("period", "30"))
    stored = {"published_sessions": Tables(spark, data).sessions.collect(), "published_products": Tables(spark, data).products.collect()}
    names = {(p, r["part"], r["ord"], r["field"]): r["text"] for p, rows in shown.items() for r in rows}
    for (page, part, ord_, field), r in list(traced.items())[::7]:
        dates = window.dates("previous" if field == "previous" else "current")
        if part == "trend":
            dates = (dt.date.fromisoformat(names[page, part, ord_, "event_date"]),) * 2
        assert (r["from_date"], r["to_date"]) == dates
        rows = [s for s in stored[r["source"]] if None not in (s["event_date"], *dates) and dates[0] <= s["event_date"] <= dates[1]
                and s["channel"] == options.get("channel", s["channel"])]
        if part in ("breakdown", "detail"):
            key = ("item_name", "product_type") if (page, part) == ("products", "detail") else (next_dimension(page),)
            own = [names[page, part, ord_, f] for f in {"breakdown": ["name"], "detail": ["product", "category"] if len(key) == 2 else ["driver"]}[part]]
            counts = Counter(tuple(s[k] for k in key) for s in rows)
            # A page shows a missing name as Unknown, which may be the name of another segment.
            assert r["source_rows"] in ({counts[tuple(own)]} | ({counts[None,]} if own == ["Unknown"] else set()))
        else:
            assert r["source_rows"] == len(rows)


def test_rows_of_a_trend_add_up_to_the_window(spark, sf01):
    traced = figure_provenance(spark, sf01).collect()
    for page in PAGES:
        whole = {r["source"]: r["source_rows"] for r in traced if (r["page"], r["part"], r["field"]) == (page, "metrics", "value")}
        days = [r for r in traced if (r["page"], r["part"]) == (page, "trend")]
        assert sum(r["source_rows"] for r in days) == whole[days[0]["source"]] > 0
