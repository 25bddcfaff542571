"""Transfer screening on Spark.

Screens bank transfers for large payments to watchlisted jurisdictions, keeps a keyed
alert table with a live feed, archives cleared transfers as daily JSON-lines objects, and
computes the operational metric queries that watch the service. Everything runs as
DataFrame or Structured Streaming jobs; see the README for the module map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
