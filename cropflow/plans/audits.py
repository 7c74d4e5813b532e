"""Data-quality audits of the raw observation table, for ingest monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropflow.functions import col_of, is_present, parse_flag, round2
from cropflow.operators import column_means
from cropflow.schema import SILVER_FILL_COLUMNS
from cropflow.session import bounded_broadcast, materialize

# Whole days from 00:00 UTC on the observed day after which an arrival is late.
LATE_AFTER_DAYS = 31
MICROS_PER_DAY = 86_400_000_000


def region_null_audit(raw: DataFrame) -> DataFrame:
    """Per exact Region: rows, and rows missing rainfall, temperature, yield or any of N/P/K."""
    rain = col_of("Rainfall_mm")
    return raw.groupBy("Region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rain.isNull() | F.isnan(rain)).cast("bigint").alias("missing_rainfall"),
        F.count_if(col_of("Temperature_Celsius").isNull()).cast("bigint").alias("missing_temperature"),
        F.count_if(col_of("Yield_tons_per_hectare").isNull()).cast("bigint").alias("missing_yield"),
        F.count_if(F.col("N").isNull() | F.col("P").isNull() | F.col("K").isNull()).cast("bigint").alias("missing_npk"),
    )


def irrigation_flag_audit(raw: DataFrame) -> DataFrame:
    """Every distinct raw irrigation text, its frequency and what it parses to."""
    counts = raw.groupBy("Irrigation_Used").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("parsed", parse_flag(F.col("Irrigation_Used")))


def resent_observation_audit(raw: DataFrame) -> DataFrame:
    """Observation ids delivered more than once: copy count and whether all copies agree.

    Most ids occur once, so the full rows are never shuffled for them. A
    first aggregate per id carries only the copy count and the least and
    greatest of two row hashes; copies whose hashes differ cannot agree.
    Ids whose copies all hash alike are checked exactly: only their rows are
    selected (through a size-checked broadcast of the ids) and reduced to
    distinct versions under Spark's grouping equality, where NULL equals
    NULL and NaN equals NaN.
    """
    cols = [col_of(c) for c in raw.columns]
    h1 = F.xxhash64(*cols)
    h2 = F.hash(*cols)
    per_id = raw.groupBy("obs_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min(h1) == F.max(h1)).alias("__h1"),
        (F.min(h2) == F.max(h2)).alias("__h2"),
    )
    repeated = per_id.where(F.col("copies") > 1)
    alike = bounded_broadcast(repeated.where(F.col("__h1") & F.col("__h2")).select(F.col("obs_id").alias("__cid")))
    candidates = raw.join(alike, F.col("obs_id") == F.col("__cid"), "left_semi")
    versions = (
        candidates.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy(F.col("obs_id").alias("__vid"))
        .agg(F.count(F.lit(1)).alias("__versions"))
    )
    joined = repeated.join(versions, F.col("obs_id") == F.col("__vid"), "left")
    identical = F.coalesce(F.col("__versions") == 1, F.lit(False))
    return joined.select("obs_id", F.col("copies").cast("bigint"), identical.alias("identical_copies"))


def late_arrival_audit(raw: DataFrame) -> DataFrame:
    """Per observed month: rows, late rows and the largest whole-day delay.

    A row is late when it arrived after 00:00 UTC on observed day + 31 days.
    Day arithmetic is done on epoch microseconds, independent of the session
    time zone.
    """
    day_start = F.unix_date("observed_on").cast("bigint") * MICROS_PER_DAY
    arrival = F.unix_micros("received_at")
    delay = arrival - day_start
    late = delay > F.lit(LATE_AFTER_DAYS * MICROS_PER_DAY)
    return raw.groupBy(F.trunc("observed_on", "month").alias("observed_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.max(F.floor(delay / F.lit(MICROS_PER_DAY))).cast("int").alias("max_delay_days"),
    )


def unregistered_field_observations(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Cited field ids that the registry lacks, with row counts and observation span.

    Observations are reduced to one row per field id before the anti-join, so
    the join sees one row per field however many observations cite it.
    """
    per_field = raw.where(F.col("field_id").isNotNull()).groupBy("field_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("observed_on").alias("first_observed"),
        F.max("observed_on").alias("last_observed"),
    )
    known = registry.select(F.col("field_id").alias("__fid")).where(F.col("__fid").isNotNull())
    return per_field.join(known, F.col("field_id") == F.col("__fid"), "left_anti")


def observations_per_source_file(raw: DataFrame) -> DataFrame:
    """Per landing batch: rows, distinct observations and arrival window.

    The distinct count is exact: ``(source_file, obs_id)`` pairs are
    de-duplicated map-side first, then counted per file.
    """
    pairs = raw.groupBy("source_file", "obs_id").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min("received_at").alias("__first"),
        F.max("received_at").alias("__last"),
    )
    return pairs.groupBy("source_file").agg(
        F.sum("__rows").alias("rows"),
        F.count("obs_id").alias("distinct_obs"),
        F.min("__first").alias("first_received"),
        F.max("__last").alias("last_received"),
    )


def approx_distinct_fields_by_region(raw: DataFrame, log_size: int = 12) -> DataFrame:
    """Per exact Region: exact row count and an estimate of distinct field ids.

    One HyperLogLog sketch per region, merged across tasks in a single pass.
    A sketch of this kind counts small sets exactly; 2**``log_size`` registers
    keep the error of large ones near two percent.
    """
    return raw.groupBy("Region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("field_id", log_size)), F.lit(0)).alias("approx_fields"),
    )


def field_registry_consistency(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry region: observations of registered fields whose own Region or
    Soil_Type disagrees with the registry.

    Regions are compared trimmed and case-folded (``north `` agrees with
    ``North``); an empty or NULL observed region counts as disagreeing. Soil
    classes are compared exactly where both sides have one. Observations are
    first reduced to one row per (field, observed region, observed soil), so
    the registry join sees a row count bounded by the fields, not the
    observations; a heavily observed field collapses map-side.
    """
    keys = raw.where(F.col("field_id").isNotNull()).groupBy("field_id", "Region", "Soil_Type").agg(
        F.count(F.lit(1)).alias("__n")
    )
    fields = registry.select(
        F.col("field_id").alias("__fid"), F.col("Region").alias("__reg_region"), F.col("Soil_Type").alias("__reg_soil")
    )
    joined = keys.join(fields, F.col("field_id") == F.col("__fid"), "inner")
    observed = F.lower(F.trim(F.col("Region")))
    region_differs = F.coalesce(observed != F.lower(F.trim(F.col("__reg_region"))), F.lit(True)) | (observed == "")
    compared = F.col("Soil_Type").isNotNull() & F.col("__reg_soil").isNotNull()
    soil_differs = compared & (F.col("Soil_Type") != F.col("__reg_soil"))
    n = F.col("__n")
    return joined.groupBy(F.col("__reg_region").alias("Region")).agg(
        F.sum(n).alias("registered_rows"),
        F.sum(F.when(region_differs, n).otherwise(0)).alias("region_mismatch_rows"),
        F.sum(F.when(compared, n).otherwise(0)).alias("soil_compared_rows"),
        F.sum(F.when(soil_differs, n).otherwise(0)).alias("soil_mismatch_rows"),
    )


def observations_after_retirement(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per farm: observations dated after their field left the registry.

    Observations are reduced to (field, day) counts before the join, so the
    join size is bounded by fields times days of the observation span.
    """
    days = raw.where(F.col("field_id").isNotNull()).groupBy("field_id", "observed_on").agg(
        F.count(F.lit(1)).alias("__n")
    )
    retired = registry.where(F.col("retired_on").isNotNull()).select(
        F.col("field_id").alias("__fid"), "farm_code", "retired_on"
    )
    late = days.join(retired, F.col("field_id") == F.col("__fid"), "inner").where(
        F.col("observed_on") > F.col("retired_on")
    )
    return late.groupBy("farm_code").agg(
        F.countDistinct("field_id").alias("retired_fields_observed"),
        F.sum("__n").alias("rows_after_retirement"),
        F.min("observed_on").alias("first_observed_after"),
        F.max("observed_on").alias("last_observed_after"),
    )

def silver_repair_log(raw: DataFrame) -> DataFrame:
    """Every raw value that silver fills, cannot read or cannot divide by, with what silver holds instead.

    Fill values are the means over all rows, as silver takes them; copies of
    an observation are reported once.
    """
    means, types = column_means(raw, SILVER_FILL_COLUMNS), dict(raw.dtypes)

    def problem(name: str, kind: str, when: Column, value: Column) -> Column:
        found = F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("problem"), value.cast("double").alias("silver_value"))
        return F.when(when, found)

    nothing, found = F.lit(None), []
    for name in SILVER_FILL_COLUMNS:
        c = F.lit(means[name]).cast(types[name])
        filled = round2(c) if name in ("Rainfall_mm", "Temperature_Celsius") else c
        found.append(problem(name, "missing", ~F.coalesce(is_present(F.col(name)), F.lit(False)), filled))
    flags = {name: F.col(name) for name in ("Fertilizer_Used", "Irrigation_Used")}
    found += [problem(name, "missing", c.isNull(), nothing) for name, c in flags.items()]
    irrigation = flags["Irrigation_Used"]
    found.append(problem("Irrigation_Used", "unreadable", irrigation.isNotNull() & parse_flag(irrigation).isNull(), nothing))
    found += [problem(name, "zero_divisor", F.col(name) == 0, F.lit(0)) for name in ("Days_to_Harvest", "P", "K")]
    once = raw.select("obs_id", *SILVER_FILL_COLUMNS, *flags).withColumn("found", F.array_compact(F.array(*found)))
    reported = once.where(F.size("found") > 0).select("obs_id", "found").dropDuplicates(["obs_id"])
    return reported.select("obs_id", F.inline("found"))


def reuploaded_files(lines: DataFrame) -> DataFrame:
    """Files that repeat another one line for line, with the smallest file id of that content.

    Files are compared by checksums that depend on the number and text of
    every line, whatever order rows come in, so only files that look alike
    meet. Their lines are then compared one by one. Files whose checksums
    agree by chance are compared among themselves in a further round.
    """
    checks = [F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")).alias(f"check_{seed}") for seed in (1, 2)]
    files = lines.groupBy("file_id").agg(F.count("*").alias("lines"), *checks)
    alike = ["lines", "check_1", "check_2"]
    undecided, found = materialize(files), None
    while True:
        firsts = undecided.groupBy(*alike).agg(F.min("file_id").alias("original_file_id"))
        pairs = materialize(undecided.join(firsts, alike).where("file_id > original_file_id"))
        if pairs.isEmpty():
            return pairs.select("file_id", "original_file_id", "lines") if found is None else found
        original = lines.select(F.col("file_id").alias("original_file_id"), "line_no", "line")
        same = (
            lines.join(pairs, "file_id")
            .join(original, ["original_file_id", "line_no", "line"])
            .groupBy("file_id", "original_file_id", "lines")
            .count()
            .where("count = lines")
            .select("file_id", "original_file_id", "lines")
        )
        same = materialize(same)
        found = same if found is None else found.unionByName(same)
        undecided = materialize(pairs.drop("original_file_id").join(same, "file_id", "left_anti"))


# ------------------------------------------------- the same results in DuckDB SQL

# Missing readings per exact region.
REGION_NULL_AUDIT_SQL = """
SELECT Region, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Rainfall_mm IS NULL OR isnan(Rainfall_mm)) AS BIGINT) AS missing_rainfall,
  CAST(count(*) FILTER (WHERE Temperature_Celsius IS NULL) AS BIGINT) AS missing_temperature,
  CAST(count(*) FILTER (WHERE Yield_tons_per_hectare IS NULL) AS BIGINT) AS missing_yield,
  CAST(count(*) FILTER (WHERE N IS NULL OR P IS NULL OR K IS NULL) AS BIGINT) AS missing_npk
FROM crop_observations GROUP BY Region
"""

# Distinct irrigation texts with counts and parsed values.
IRRIGATION_FLAG_AUDIT_SQL = """
SELECT Irrigation_Used, CAST(count(*) AS BIGINT) AS rows,
  CASE WHEN lower(trim(Irrigation_Used)) IN ('t', 'true', 'y', 'yes', '1') THEN 1
       WHEN lower(trim(Irrigation_Used)) IN ('f', 'false', 'n', 'no', '0') THEN 0 END AS parsed
FROM crop_observations GROUP BY Irrigation_Used
"""

# Ids delivered more than once and whether all copies agree.
RESENT_OBSERVATION_AUDIT_SQL = """
WITH copies AS (
  SELECT obs_id, CAST(count(*) AS BIGINT) AS copies FROM crop_observations GROUP BY obs_id HAVING count(*) > 1
),
versions AS (
  SELECT obs_id, count(*) AS versions FROM (SELECT DISTINCT * FROM crop_observations) GROUP BY obs_id
)
SELECT c.obs_id, c.copies, v.versions = 1 AS identical_copies
FROM copies c JOIN versions v ON c.obs_id = v.obs_id
"""

# Late arrivals per observed month.
LATE_ARRIVAL_AUDIT_SQL = """
WITH d AS (
  SELECT observed_on, epoch(received_at) - epoch(CAST(observed_on AS TIMESTAMP)) AS delay FROM crop_observations
)
SELECT CAST(date_trunc('month', observed_on) AS DATE) AS observed_month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE delay > 31 * 86400) AS BIGINT) AS late_rows,
  CAST(max(floor(delay / 86400)) AS INTEGER) AS max_delay_days
FROM d GROUP BY 1
"""

# Cited field ids missing from the registry.
UNREGISTERED_FIELD_OBSERVATIONS_SQL = """
SELECT o.field_id, CAST(count(*) AS BIGINT) AS rows, min(observed_on) AS first_observed,
  max(observed_on) AS last_observed
FROM crop_observations o
WHERE o.field_id IS NOT NULL AND o.field_id NOT IN (SELECT field_id FROM field_registry WHERE field_id IS NOT NULL)
GROUP BY o.field_id
"""

# Rows, distinct observations and arrival window per landing batch.
OBSERVATIONS_PER_SOURCE_FILE_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT obs_id) AS BIGINT) AS distinct_obs,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM crop_observations GROUP BY source_file
"""


# Observations of registered fields disagreeing with the registry, per registry region.
FIELD_REGISTRY_CONSISTENCY_SQL = """
SELECT r.Region,
  CAST(count(*) AS BIGINT) AS registered_rows,
  CAST(count(*) FILTER (WHERE o.Region IS NULL OR trim(o.Region) = ''
    OR lower(trim(o.Region)) <> lower(trim(r.Region))) AS BIGINT) AS region_mismatch_rows,
  CAST(count(*) FILTER (WHERE o.Soil_Type IS NOT NULL AND r.Soil_Type IS NOT NULL) AS BIGINT) AS soil_compared_rows,
  CAST(count(*) FILTER (WHERE o.Soil_Type <> r.Soil_Type) AS BIGINT) AS soil_mismatch_rows
FROM crop_observations o JOIN field_registry r ON o.field_id = r.field_id
GROUP BY r.Region
"""

# Observations dated after their field's retirement, per farm.
OBSERVATIONS_AFTER_RETIREMENT_SQL = """
SELECT r.farm_code, CAST(count(DISTINCT o.field_id) AS BIGINT) AS retired_fields_observed,
  CAST(count(*) AS BIGINT) AS rows_after_retirement,
  min(o.observed_on) AS first_observed_after, max(o.observed_on) AS last_observed_after
FROM crop_observations o JOIN field_registry r ON o.field_id = r.field_id
WHERE r.retired_on IS NOT NULL AND o.observed_on > r.retired_on
GROUP BY r.farm_code
"""

# Files whose numbered lines all equal those of an earlier file.
REUPLOADED_FILES_SQL = """
WITH files AS (
  SELECT file_id, count(*) AS lines, list(struct_pack(n := line_no, t := line) ORDER BY line_no) AS content
  FROM upload_lines GROUP BY file_id
),
firsts AS (SELECT *, min(file_id) OVER (PARTITION BY content) AS original_file_id FROM files)
SELECT file_id, original_file_id, lines FROM firsts WHERE file_id > original_file_id
"""
