"""Spark jobs for an account store and its removed-product feeds.

The package turns a single-request account service and two scheduled
feed pulls into table and stream jobs:

* ``functions``  column expressions: strict JSON decoding, salted
  password hashes, the account search pattern, feed record fields.
* ``sources``    the account snapshots, the request log and the
  authenticated feed reader (a Python data source).
* ``operators``  lookups, batch changes with one outcome per request,
  table checks, request-log and feed analytics.
* ``plans``      multi-step jobs: scheduled pulls, outcome reports.
* ``streaming``  incremental feed ingestion and request-log streams.

Every function takes and returns DataFrames (or takes a folder of
Parquet tables) and leaves planning to Catalyst.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
