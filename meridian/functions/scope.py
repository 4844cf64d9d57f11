"""Scopes (channel/device/country filters), drill paths and page hierarchies."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("channel", "device", "country")

# Drill order of the breakdown dimension per dashboard page.
HIERARCHIES = {
    "executive": ("channel", "device", "country"),
    "funnel": ("device", "channel", "country"),
    "acquisition": ("channel", "country", "device"),
    "retention": ("device", "country", "channel"),
    "trust": ("country", "device", "channel"),
}

PAGES = ("executive", "funnel", "acquisition", "products", "retention", "trust")


@dataclass(frozen=True)
class Scope:
    """Optional equality filters; an empty scope selects everything."""

    channel: str | None = None
    device: str | None = None
    country: str | None = None
    path: tuple = field(default_factory=tuple)  # drill path: ((dimension, value), ...)

    def predicate(self) -> Column:
        pred = F.lit(True)
        for dim in DIMENSIONS:
            value = getattr(self, dim)
            if value is not None:
                pred = pred & (F.col(dim) == F.lit(value))
        for dim, value in self.path:
            if dim not in DIMENSIONS:
                raise ValueError(f"unknown drill dimension {dim!r}")
            pred = pred & (F.col(dim) == F.lit(value))
        return pred

    def apply(self, df: DataFrame) -> DataFrame:
        return df if self == Scope() else df.where(self.predicate())


def make_scope(channel=None, device=None, country=None, path=None) -> Scope:
    return Scope(channel, device, country, tuple(tuple(p) for p in (path or ())))


def next_dimension(page: str, path=()) -> str:
    """Breakdown dimension of a page: hierarchy entry at min(len(path), 2)."""
    if page == "products":
        return "product_type"
    if page not in HIERARCHIES:
        raise ValueError(f"unknown page {page!r}")
    return HIERARCHIES[page][min(len(path), 2)]


def can_drill(page: str, path=()) -> bool:
    return page != "products" and len(path) < 2
