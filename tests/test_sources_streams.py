"""Sources, sinks and streams: brute-force checks, exact round trips and restarts."""

import collections
import hashlib
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meridian.plans import  extras, files, gates
from meridian.sources.tables import read_table
from meridian.sources.digests import file_digests


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _scratch():
    return tempfile.mkdtemp(prefix="meridian-test-")


def _split(spark, src, out, column, parts):
    """Write a table as several files, one per group of ``column`` values, oldest group first."""
    df = spark.read.parquet(src)
    values = sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)
    chunks = [values[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        p = os.path.join(out, f"part-{i:03d}")
        cond = F.col(column).isin(*chunk)
        if i == 0:
            cond = cond | F.col(column).isNull()
        df.where(cond).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(landing, os.path.basename(p) + ".parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_approximate_counts_within_five_percent(spark, sf01):
    approx = {(r["dimension"], r["name"]): r["users"] for r in extras.approx_segment_users(spark, sf01).collect()}
    s = read_table(spark, sf01, "published_sessions")
    for dim in ("channel", "device", "country"):
        for r in s.groupBy(dim).agg(F.count_distinct("user_id").alias("n")).collect():
            est = approx[(dim, r[dim])]
            assert (est == 0) == (r["n"] == 0)
            assert abs(est - r["n"]) <= 0.05 * r["n"]
    exact = {r["d"]: (r["n"], r["e"]) for r in read_table(spark, sf01, "event_facts").groupBy(
        F.to_date("event_date").alias("d")).agg(F.count_distinct("user_id").alias("n"),
                                                F.count(F.lit(1)).alias("e")).collect()}
    for r in extras.approx_daily_users(spark, sf01).collect():
        n, e = exact[r["event_date"]]
        assert r["events"] == e and abs(r["users"] - n) <= 0.05 * n


def test_csv_export_is_header_plus_json_values(spark, sf01):
    out = os.path.join(_scratch(), "detail.csv")
    rows = extras.export_detail_csv(spark, sf01, out_path=out).collect()
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(part) == 1
    lines = open(os.path.join(out, part[0]), encoding="utf-8").read().splitlines()
    assert lines[0] == "driver,active_users,sessions,purchasers,purchase_records,conversion_pct,item_revenue"
    assert len(lines) == len(rows) + 1
    parsed = [json.loads("[" + ln + "]") for ln in lines[1:]]
    assert sorted(p[0] for p in parsed) == sorted("" if r["driver"] is None else r["driver"] for r in rows)


def test_large_files_are_hashed_as_a_stream(spark):
    folder = tempfile.mkdtemp(prefix="digests-")
    # Made-up contents: line breaks of all kinds, a byte order mark, bytes that are no text, nothing at the end.
    contents = [b"a\nb\n", b"a\r\nb", b"\xef\xbb\xbfmark\n", b"\xef\xbb\xbfmark", b"\n\n", b"\n", os.urandom(300_000), os.urandom(50_000) + b"\n", b"x"]
    for i, content in enumerate(contents):
        with open(os.path.join(folder, f"part [{i}].bin"), "wb") as file:
            file.write(content)
    want = sorted((len(content), hashlib.sha256(content).hexdigest()) for content in contents)
    for limit in (1 << 30, 0):
        assert sorted((r["bytes"], r["sha256"]) for r in file_digests(spark, folder, limit).collect()) == want


def test_fingerprints_match_hashlib(spark, sf01):
    for r in files.input_fingerprints(spark, sf01).collect():
        data = open(r["path"], "rb").read()
        assert r["bytes"] == len(data) and r["sha256"] == hashlib.sha256(data).hexdigest()


def test_inspect_schema_positions_and_types(spark, sf01):
    rows = {(r["table"], r["name"]): r for r in files.inspect_schema(spark, sf01).collect()}
    assert rows[("event_facts", "event_date")]["type"] == "timestamp_ntz"
    assert rows[("event_facts", "event_date")]["position"] == 1
    assert rows[("web_export", "event_params")]["type"].startswith("array<struct<key:string,")


def test_gate_rollup_writes_evidence_and_fails_when_blocked(spark, sf01):
    path = os.path.join(_scratch(), "evidence")
    with pytest.raises(RuntimeError, match="blocked"):
        gates.gate_rollup(spark, sf01, evidence_path=path, fail=True)
    doc = spark.read.json(path).collect()
    assert len(doc) == 12 and {r["verdict"] for r in doc} == {"blocked"}


def test_inspect_schema_reports_declared_nullability(spark):
    d = _scratch()
    df = spark.createDataFrame([(1, "a")], "k bigint not null, v string")
    df.write.parquet(os.path.join(d, "metric_catalog.parquet"))
    rows = {r["name"]: r["nullable"] for r in files.inspect_schema(spark, d, ("metric_catalog",)).collect()}
    assert rows == {"k": False, "v": True}
