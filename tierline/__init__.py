"""tierline: layered measurement tables, quality gates, profiling, classification
and run-log analytics, all expressed as Spark DataFrame jobs.

Every public operator takes and returns a ``pyspark.sql.DataFrame``; the only
actions are taken by sinks, model fitting and quality gates.
"""

__version__ = "0.1.0"
