"""tablewright: load, maintain, validate and report on relational tables with Spark.

The library imports CSV files into tables named after the files, applies keyed
upserts, inserts, updates and deletes, records every changed row in an audit
log, checks declared constraints, normalizes a flat movie catalogue into
entity, dimension and bridge tables, and joins them back into a rental report
that exports to CSV.  Every job is a composition of DataFrame operations, so
Catalyst plans it and the work runs on the executors.
"""

__all__ = ["session", "tables"]
