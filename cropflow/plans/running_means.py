"""The means that silver fills and compares with, kept up to date as observations arrive.

Every arrival is read once and stored as sums and counts per month and region.
The means after each month follow from these few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropflow.functions import is_present, round2
from cropflow.schema import SILVER_FILL_COLUMNS

SUMS = [f"{kind}_{name}" for name in SILVER_FILL_COLUMNS for kind in ("sum", "n")]
STATE_DDL = (
    "received_month date, Region string, rows bigint, sum_cm double, "
    + ", ".join(f"sum_{name} double, n_{name} bigint" for name in SILVER_FILL_COLUMNS)
    + ", arrival string"
)


def _centimetres(millimetres: Column) -> Column:
    return round2(round2(millimetres) / 10.0)


def received_month(received_at: Column) -> Column:
    """First day of the calendar month (UTC) of an arrival time."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(received_at) / 86_400_000_000).cast("int")), "month")


def absorb_arrivals(rows: DataFrame, state_dir: str, arrival: Column) -> None:
    """Add newly arrived rows to the stored sums, reading them once.

    ``arrival`` names the delivery of each row, such as a file or a month. A
    delivery that comes again, for example after a stop, replaces its own sums
    and counts once; it has to be whole.
    """
    values = {name: F.when(is_present(F.col(name)), F.col(name)) for name in SILVER_FILL_COLUMNS}
    sums = [F.sum(_centimetres(values["Rainfall_mm"])).alias("sum_cm"), F.count("*").alias("rows")]
    for name, value in values.items():
        sums += [F.sum(value.cast("double")).alias(f"sum_{name}"), F.count(value).alias(f"n_{name}")]
    keyed = rows.withColumns({"arrival": arrival.cast("string"), "received_month": received_month(F.col("received_at"))})
    added = keyed.groupBy("arrival", "received_month", "Region").agg(*sums)
    writer = added.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("arrival").parquet(state_dir)


def means_by_month(spark: SparkSession, state_dir: str) -> DataFrame:
    """After each month with arrivals, every mean over all rows received until its end.

    Measures have a NULL Region. ``Avg_Rainfall`` has a row per region seen so
    far: its mean rainfall in centimetres, gaps filled with the mean of that moment.
    """
    state = spark.read.schema(STATE_DDL).parquet(state_dir)
    sums = ["rows", "sum_cm", *SUMS]
    monthly = state.groupBy("received_month", "Region").agg(*(F.sum(c).alias(c) for c in sums))
    months = F.array(*(F.lit(r[0]) for r in monthly.select("received_month").distinct().orderBy("received_month").collect()))
    later = F.explode(F.filter(months.cast("array<date>"), lambda month: month >= F.col("received_month")))
    so_far = monthly.withColumn("received_month", later).groupBy("received_month", "Region").agg(*(F.sum(c).alias(c) for c in sums))
    totals = so_far.groupBy("received_month").agg(*(F.sum(c).alias(c) for c in SUMS))
    means = [
        F.struct(F.lit(name).alias("measure"), F.try_divide(f"sum_{name}", f"n_{name}").alias("mean")) for name in SILVER_FILL_COLUMNS
    ]
    measures = totals.select("received_month", F.inline(F.array(*means))).withColumn("Region", F.lit(None).cast("string"))
    fill = totals.select("received_month", _centimetres(F.try_divide("sum_Rainfall_mm", "n_Rainfall_mm")).alias("fill"))
    gaps = F.col("rows") - F.col("n_Rainfall_mm")
    filled = F.coalesce("sum_cm", F.lit(0.0)) + F.when(gaps > 0, gaps * F.col("fill")).otherwise(0.0)
    regional = so_far.join(fill, "received_month").select(
        "received_month", F.lit("Avg_Rainfall").alias("measure"), "Region", (filled / F.col("rows")).alias("mean")
    )
    return measures.select(regional.columns).unionByName(regional)
