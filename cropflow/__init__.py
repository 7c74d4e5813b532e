"""cropflow: crop-observation analytics on Apache Spark.

Raw field observations go through three layers -- bronze (landed as
delivered, after a column check), silver (gaps filled, units normalised,
features derived) and gold (17 curated columns) -- and feed yield reports,
audits, distribution summaries and regression models.

Every transform is a lazy ``DataFrame -> DataFrame`` function built from
Spark column expressions, so Catalyst prunes, pushes down and fuses the
work; the jobs in :mod:`cropflow.jobs` wire them to a folder of Parquet
tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
