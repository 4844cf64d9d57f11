"""Per-job context: tables of a data folder plus the resolved global window."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession

from meridian.functions.scope import make_scope
from meridian.functions.windows import Bounds, Window, resolve_bounds, window_for
from meridian.sources.tables import Tables


_BOUNDS: dict = {}


class Job:
    """Tables of one data folder, bounds resolved once (one tiny aggregate) per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.data_dir = self.t.data_dir

    @cached_property
    def bounds(self) -> Bounds:
        """Global bounds of the session mart; remembered while its files are unchanged."""
        sig = self.t.signature("published_sessions")
        key = (id(self.spark), sig)
        if sig is not None and key in _BOUNDS:
            return _BOUNDS[key]
        b = resolve_bounds(self.t.sessions)
        if sig is not None:
            _BOUNDS[key] = b
        return b

    def window(self, period) -> Window:
        return window_for(self.bounds, period)


def scope_of(channel=None, device=None, country=None, path=None):
    return make_scope(channel, device, country, path)
