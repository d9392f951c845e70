"""A current-state inventory of dashboards across workspaces, kept with Spark.

The inventory is seeded from paged listing crawls, kept current by folding
audit-log events into it with repeatable upserts, and reported on per
environment tier: new dashboards, alert statuses, notifications and
messages, plus data-quality checks and activity reports.
"""

__version__ = "0.1.0"
