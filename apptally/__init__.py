"""Product analytics for web and mobile apps on Spark.

Raw deliveries (events, session versions, page views, client errors and
collector JSON bodies) are conformed into month-partitioned Parquet tables.
Mergeable daily rollups are kept next to them, in batch or from a stream,
and reports (active users, top events, acquisition, retention, pages,
errors, sessions) are plain DataFrame functions over those tables.
"""

from apptally.session import configure, run_root
from apptally.sources.storage import Store

__all__ = ["Store", "configure", "run_root"]
