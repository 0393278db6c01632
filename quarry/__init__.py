"""quarry: distributed table, raster, clustering and classification jobs on Apache Spark.

Every operator is a plain function from DataFrame to DataFrame (or a job that reads tables from a
folder and writes its outputs), so users chain them with ``DataFrame.transform`` and let Catalyst
plan the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
