"""tallyscope: compare periodic snapshots of keyed counts with Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
writers), ``operators`` (reusable DataFrame operators), ``plans`` (the
queries, each a function of a session and a data folder) and ``streaming``
(Structured Streaming jobs).
"""
