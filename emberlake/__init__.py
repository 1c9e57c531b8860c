"""emberlake: Spark-native jobs for a game-event lake, daily crypto portfolios,
product-review text and order streams.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters and projections into the scans and
plan partial aggregation.  Reading and writing live at the edges
(``emberlake.sources`` and ``emberlake.plans``); streaming jobs live in
``emberlake.streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
