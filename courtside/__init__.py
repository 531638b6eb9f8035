"""courtside: Spark-native analytics for head-to-head match results.

The package is a set of lazy ``DataFrame -> DataFrame`` operators over match,
player and ranking tables (``courtside.operators``), the sources and sinks
they read and write (``courtside.sources``, ``courtside.sinks``), reusable
column expressions (``courtside.functions``), batch jobs and named queries
that compose them (``courtside.plans``) and a restartable streaming job
(``courtside.streaming``).  Everything runs as built-in Spark SQL
expressions, so Catalyst can prune, push down and code-generate the plans.
"""

__version__ = "0.1.0"
