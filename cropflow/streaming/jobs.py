"""Structured Streaming versions of ingest and the running reports.

Every query keeps its progress in a checkpoint folder: the file source logs
which files each micro-batch took, so a restart resumes after the last
committed batch, and each sink is exactly-once -- the Parquet file sink
through its own commit log, ``foreachBatch`` sinks by overwriting a folder
named after the batch id, which makes a replayed batch replace its own
earlier attempt instead of adding to it.

Queries default to ``availableNow`` triggers: they process everything that
has landed and stop, which suits scheduled runs; pass ``trigger`` to run
continuously instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cropflow.functions import col_of, parse_flag
from cropflow.operators import require_columns
from cropflow.schema import OBSERVATION_SCHEMA_DDL, REQUIRED_SOIL_COLUMNS, UPLOAD_LINES_SCHEMA_DDL
from cropflow.sources import parse_upload_lines, upload_headers

# Whole days after 00:00 UTC of the observed day within which a row is on time.
ON_TIME_DAYS = 31
MICROS_PER_DAY = 1_000_000 * 86_400
DAILY_PARTS_DDL = (
    "observed_on date, Region string, on_time boolean, rows bigint, yield_rows bigint, yield_sum double, "
    "last_received timestamp, level int, batch_id int"
)
MERGED_AT_ONCE = 16  # batch results that are merged into one, and merged ones again


def _source(spark: SparkSession, path: str, schema, fmt: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(path)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def landed_schema(spark: SparkSession, source_dir: str, fmt: str = "parquet"):
    """Schema of the files already landed in ``source_dir``."""
    return spark.read.format(fmt).load(source_dir).schema


def bronze_stream(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    schema=None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append arriving observation files to the bronze table, exactly once.

    The soil columns are checked against the source schema before the query
    starts, so a bad feed fails before its first batch and writes nothing.
    Rows are landed unchanged: every column, name and type as delivered.
    """
    schema = schema if schema is not None else landed_schema(spark, source_dir, fmt)
    stream = _source(spark, source_dir, schema, fmt, max_files_per_trigger)
    require_columns(stream, REQUIRED_SOIL_COLUMNS, "observation stream")
    writer = stream.writeStream.format("parquet").option("path", bronze_dir).option("checkpointLocation", checkpoint_dir)
    return _start(writer.outputMode("append"), trigger)


def upload_stream(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse uploaded observation files as they land, with the batch CSV rules.

    Each landed file holds whole uploads (all lines of a ``file_id``), so
    every micro-batch sees complete files: the batch parser validates their
    headers, lists the rejected ones, and appends the parsed rows.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        headers = upload_headers(batch)
        rejected = headers.where(~F.col("accepted")).select("file_id", "file_name", "missing_columns")
        rejected.write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
        rows = parse_upload_lines(batch, headers)
        rows.write.mode("overwrite").parquet(f"{bronze_dir}/batch_id={batch_id}")

    stream = _source(spark, source_dir, UPLOAD_LINES_SCHEMA_DDL, "parquet", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    return _start(writer, trigger)


def read_batches(spark: SparkSession, folder: str, schema: str | None = None) -> DataFrame:
    """Rows appended by a ``foreachBatch`` sink, without the batch folder column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(folder)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def running_yield_by_support(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep mean yield per support level up to date as observations arrive.

    Nothing is filled, since later rows would change any mean. Support levels
    are at most four groups (0, 1, 2 and NULL), so every batch writes the whole
    table as a new version beside the earlier ones; ``read_latest_batch`` gives
    the newest. The running sums live in the checkpointed state store, so a
    restart resumes without counting a row twice.
    """
    obs = _source(spark, source_dir, OBSERVATION_SCHEMA_DDL, "parquet", max_files_per_trigger)
    level = (parse_flag(col_of("Fertilizer_Used")) + parse_flag(col_of("Irrigation_Used"))).alias("Support_Level")
    y = col_of("Yield_tons_per_hectare")
    agg = obs.groupBy(level).agg(
        F.count(F.lit(1)).alias("obs_count"), F.count(y).alias("yield_rows"), F.avg(y).alias("avg_yield")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # One file for the four rows at most, so that a version appears whole.
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = agg.writeStream.outputMode("complete").foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    return _start(writer, trigger)


def read_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of a table that a stream writes anew with each batch."""
    versions = spark.read.parquet(folder)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def _closes_at(observed_on: Column) -> Column:
    """Last instant, in epoch microseconds, at which a row of this day is on time."""
    return F.unix_date(observed_on).cast("bigint") * MICROS_PER_DAY + F.lit(ON_TIME_DAYS * MICROS_PER_DAY)


def on_time(observed_on: Column, received_at: Column) -> Column:
    """True when ``received_at`` is at most 31 days after 00:00 UTC on the observed day."""
    return F.unix_micros(received_at) <= _closes_at(observed_on)


def daily_observations_by_region(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per observed day and region, counts and mean yield of on-time arrivals.

    A row is late when it arrives after 00:00 UTC on observed day + 31 days.
    Every batch stores its own counts and sums under ``parts``, late rows apart
    from the others; they add up to the current table and the late counts. Parts
    are merged in levels, so that a batch or a reader takes in only a few.

    Arrival time alone closes a day: once a row has arrived after the day's
    last on-time instant, the batch writes the day's rows to ``final``, once.
    Rows dated in the future therefore close nothing. Files have to
    land in arrival order; an on-time row that lands after its day was closed
    still counts in the current table. Rows without either time are left out.
    """
    obs = _source(spark, source_dir, OBSERVATION_SCHEMA_DDL, "parquet", max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        y = col_of("Yield_tons_per_hectare")
        timely = on_time(F.col("observed_on"), F.col("received_at")).alias("on_time")
        parts = batch.groupBy("observed_on", "Region", timely).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(y).alias("yield_rows"),
            F.sum(y).alias("yield_sum"),
            F.max("received_at").alias("last_received"),
        )
        parts.write.mode("overwrite").parquet(f"{out_dir}/parts/level=0/batch_id={batch_id}")
        seen = _daily_parts(batch.sparkSession, out_dir, [*covering_parts(batch_id), (0, batch_id)])
        arrival, earlier = F.unix_micros("last_received"), F.col("batch_id") < batch_id
        now, before = seen.agg(F.max(arrival), F.max(F.when(earlier, arrival))).first()
        closed = _closes_at(F.col("observed_on")) < F.lit(now)
        if before is not None:
            closed = closed & (_closes_at(F.col("observed_on")) >= F.lit(before))
        _daily_totals(seen.where(closed)).write.mode("overwrite").parquet(f"{out_dir}/final/batch_id={batch_id}")
        _merge_daily_parts(batch.sparkSession, out_dir, batch_id)

    return _start(obs.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir), trigger)


def covering_parts(batches: int) -> list[tuple[int, int]]:
    """(level, last batch) of the fewest parts that hold the results of the first ``batches`` batches."""
    found, level, size = [], 0, 1
    while size * MERGED_AT_ONCE <= batches:
        level, size = level + 1, size * MERGED_AT_ONCE
    done = 0
    while done < batches:
        while done + size > batches:
            level, size = level - 1, size // MERGED_AT_ONCE
        done += size
        found.append((level, done - 1))
    return found


def _daily_parts(spark: SparkSession, out_dir: str, parts: list[tuple[int, int]] | None = None) -> DataFrame:
    """The named parts, or those that cover all batches so far."""
    stored = spark.read.schema(DAILY_PARTS_DDL).parquet(f"{out_dir}/parts")
    if parts is None:
        batches = (re.search(r"level=0/batch_id=(\d+)/", name) for name in stored.inputFiles())
        parts = covering_parts(max((int(b[1]) + 1 for b in batches if b), default=0))
    wanted = F.lit(False)
    for level, last in parts:
        wanted = wanted | ((F.col("level") == level) & (F.col("batch_id") == last))
    return stored.where(wanted)


def _merge_daily_parts(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Merge the parts of each level that this batch completes; a repeated batch writes the same again."""
    level, size = 1, MERGED_AT_ONCE
    while (batch_id + 1) % size == 0:
        step = size // MERGED_AT_ONCE
        below = _daily_parts(spark, out_dir, [(level - 1, batch_id - i * step) for i in range(MERGED_AT_ONCE)])
        sums = [F.sum(c).alias(c) for c in ("rows", "yield_rows", "yield_sum")]
        merged = below.groupBy("observed_on", "Region", "on_time").agg(*sums, F.max("last_received").alias("last_received"))
        merged.write.mode("overwrite").parquet(f"{out_dir}/parts/level={level}/batch_id={batch_id}")
        level, size = level + 1, size * MERGED_AT_ONCE


def _daily_totals(parts: DataFrame) -> DataFrame:
    totals = parts.where("on_time").groupBy("observed_on", "Region").agg(
        F.sum("rows").alias("rows"), F.sum("yield_rows").alias("yield_rows"), F.sum("yield_sum").alias("__sum")
    )
    mean = F.when(F.col("yield_rows") > 0, F.col("__sum") / F.col("yield_rows"))
    return totals.select("observed_on", "Region", "rows", "yield_rows", mean.alias("avg_yield"))


def read_daily_observations(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily table: every day and region with an on-time row so far."""
    return _daily_totals(_daily_parts(spark, out_dir))


def read_final_daily_observations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The days that no on-time row can reach any more."""
    return read_batches(spark, f"{out_dir}/final")


def read_late_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Late rows per region over all batches."""
    return _daily_parts(spark, out_dir).where("not on_time").groupBy("Region").agg(F.sum("rows").alias("late_rows"))


# ------------------------------------------------- the same results in DuckDB SQL

# Final state of the running support report: every arrival counted once.
RUNNING_YIELD_BY_SUPPORT_SQL = """
SELECT CAST(Fertilizer_Used AS INTEGER)
    + CASE WHEN lower(trim(Irrigation_Used)) IN ('t', 'true', 'y', 'yes', '1') THEN 1
           WHEN lower(trim(Irrigation_Used)) IN ('f', 'false', 'n', 'no', '0') THEN 0 END AS Support_Level,
  CAST(count(*) AS BIGINT) AS obs_count, CAST(count(Yield_tons_per_hectare) AS BIGINT) AS yield_rows,
  avg(Yield_tons_per_hectare) AS avg_yield
FROM crop_observations GROUP BY 1
"""

# Final daily table: on-time rows per observed day and region.
DAILY_OBSERVATIONS_BY_REGION_SQL = """
SELECT observed_on, Region, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(Yield_tons_per_hectare) AS BIGINT) AS yield_rows, avg(Yield_tons_per_hectare) AS avg_yield
FROM crop_observations
WHERE epoch(received_at) <= epoch(CAST(observed_on AS TIMESTAMP)) + 31 * 86400
GROUP BY observed_on, Region
"""
