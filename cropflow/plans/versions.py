"""Several tables published together as one version.

A refresh writes all its tables into a folder that nobody reads and then
publishes that folder in one step. A refresh that stops before leaves readers
with the version they had, and the next one starts its folder anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cropflow.plans.layers import LayerPaths


@dataclass(frozen=True)
class PublishedLayers:
    """Layers under ``root`` in two folders that take turns.

    ``root/published`` lists the versions, and the greatest one is current.
    One refresh may run at a time. The current version stays as it is until
    the refresh after the next one.
    """

    root: str

    def version(self, spark: SparkSession) -> int:
        """The current version; 0 before the first one is published."""
        try:
            versions = spark.read.schema("version bigint").parquet(f"{self.root}/published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0
        return versions.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def layers(self, version: int) -> LayerPaths:
        """Where the tables of a version lie."""
        return LayerPaths(f"{self.root}/{'even' if version % 2 == 0 else 'odd'}")

    def publish(self, spark: SparkSession, version: int) -> None:
        """Make a version current. Its one row is one file, which appears whole or not at all."""
        spark.range(version, version + 1, numPartitions=1).toDF("version").write.mode("append").parquet(f"{self.root}/published")
