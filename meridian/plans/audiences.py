"""Jobs: users of any period and segment, and the users that segments share, from stored daily audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.functions.windows import Window, resolve_bounds, window_for
from meridian.operators import audiences
from meridian.operators.audiences import AudienceStore
from meridian.plans.pages import WINDOWS_30_SQL
from meridian.session import run_folder
from meridian.sources.tables import Tables

SEGMENT_MEMBERS_30_DAY_SQL = WINDOWS_30_SQL + """,
r AS (SELECT user_id, coalesce(channel, 'Unknown') AS channel, coalesce(device, 'Unknown') AS device, coalesce(country, 'Unknown') AS country
      FROM published_sessions, w WHERE event_date BETWEEN cs AND ce),
m AS (SELECT DISTINCT user_id, dimension, name FROM r UNPIVOT (name FOR dimension IN (channel, device, country)))"""

SHARED_USERS_30_DAY_SQL = SEGMENT_MEMBERS_30_DAY_SQL + """,
u AS (SELECT dimension, name, count(user_id) AS users FROM m GROUP BY ALL),
p AS (SELECT a.dimension AS dimension_a, a.name AS name_a, b.dimension AS dimension_b, b.name AS name_b, count(*) AS shared
      FROM m a JOIN m b ON a.user_id = b.user_id AND (a.dimension, a.name) < (b.dimension, b.name) GROUP BY ALL)
SELECT p.dimension_a, p.name_a, p.dimension_b, p.name_b, a.users AS users_a, b.users AS users_b, shared,
  shared / least(a.users, b.users) AS share_of_smaller
FROM p JOIN u a ON (a.dimension, a.name) = (dimension_a, name_a) JOIN u b ON (b.dimension, b.name) = (dimension_b, name_b)
"""

SEGMENT_USERS_30_DAY_SQL = SEGMENT_MEMBERS_30_DAY_SQL + """
SELECT dimension, name, count(user_id) AS users FROM m GROUP BY ALL
UNION ALL SELECT 'all', '', count(DISTINCT user_id) FROM r HAVING count(*) > 0
"""


def _stored_days(spark: SparkSession, data_dir: str, store_path: str | None, update: bool) -> DataFrame:
    store = AudienceStore(spark, store_path or run_folder(spark, "audiences"))
    return (store.add(Tables(spark, data_dir).sessions) if update or store_path is None else store).days()


def _window(days: DataFrame, period) -> Window:
    return window_for(resolve_bounds(days), period)


def audience_users(spark: SparkSession, data_dir: str, period="30", store_path: str | None = None, update: bool = True) -> DataFrame:
    """Exact distinct users of the whole and every channel, device and country in a period, from stored daily audiences.

    ``store_path`` names a lasting store.  With ``update=False`` it is asked as it is, and no
    session row is read.
    """
    days = _stored_days(spark, data_dir, store_path, update)
    return audiences.audience_users(days, _window(days, period))


def audience_overlap(spark: SparkSession, data_dir: str, period="30", store_path: str | None = None, update: bool = True) -> DataFrame:
    """Users shared by any two channel, device or country segments in a period, from stored daily audiences."""
    days = _stored_days(spark, data_dir, store_path, update)
    return audiences.audience_overlap(days, _window(days, period))
