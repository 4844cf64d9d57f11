"""Compare a Spark result with DuckDB running expected-result SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("web_export", "event_facts", "item_facts", "published_sessions", "published_products",
          "channel_rules", "metric_catalog")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(directory: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, int)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", round(x, 6) if isinstance(x, float) else str(x))
                 for x in row)


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def same(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches(df, sql, directory, rel=1e-9, abs_=1e-6):
    con = duck(directory)
    scols, srows = rows_of_spark(df)
    ocols, orows = rows_of_sql(con, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in ocols], (scols, ocols)
    assert len(srows) == len(orows), f"row count {len(srows)} != {len(orows)}"
    srows, orows = sorted(srows, key=_key), sorted(orows, key=_key)
    for s, o in zip(srows, orows):
        assert same(s, o, rel, abs_), f"\nspark : {s}\noracle: {o}"
