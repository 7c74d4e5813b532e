"""Reports on fields and their seasons, and the merge of both observation feeds.

Each observation counts once, however often it was sent: columns are pruned
first, then copies are dropped by ``obs_id``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropflow.functions import is_present
from cropflow.operators import exact_quantiles, level_segments, nearest_centre, settled_centres
from cropflow.session import bounded_broadcast, materialize

YIELD = "Yield_tons_per_hectare"
MOST_REPEATED_IDS = 4_000_000  # ids sent more than once that every task may hold


def _folded(col: str) -> Column:
    return F.lower(F.trim(col))


def main_crops(raw: DataFrame) -> DataFrame:
    """Per field and season its most observed crop, with the sum and number of that crop's yields.

    Among equally frequent crops the first in byte order counts.
    """
    once = raw.select("obs_id", "field_id", "season_year", _folded("Crop").alias("Crop"), YIELD).dropDuplicates(["obs_id"])
    y = F.when(is_present(F.col(YIELD)), F.col(YIELD))
    crops = (
        once.where(F.col("field_id").isNotNull() & (F.col("Crop") != ""))
        .groupBy("field_id", "season_year", "Crop")
        .agg((-F.count("*")).alias("rank"), F.sum(y).alias("yield_sum"), F.count(y).alias("yield_rows"))
    )
    best = F.min(F.struct("rank", "Crop", "yield_sum", "yield_rows")).alias("best")
    return crops.groupBy("field_id", "season_year").agg(best).select("field_id", "season_year", "best.*").drop("rank")


def crop_rotation_yield(raw: DataFrame) -> DataFrame:
    """Per crop and the crop of the season before on the same field: field seasons and mean yield."""
    seasons = Window.partitionBy("field_id").orderBy("season_year")
    pairs = main_crops(raw).withColumns(
        {"previous_crop": F.lag("Crop").over(seasons), "previous_year": F.lag("season_year").over(seasons)}
    )
    return (
        pairs.where(F.col("previous_year") == F.col("season_year") - 1)
        .groupBy("previous_crop", "Crop")
        .agg(F.count("*").alias("field_seasons"), F.try_divide(F.sum("yield_sum"), F.sum("yield_rows")).alias("avg_yield"))
    )


def _grown(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered fields with an area, per season: main crop, ``tons_per_ha`` and the registry's columns."""
    known = registry.where(is_present(F.col("area_ha")) & (F.col("area_ha") > 0))
    yields = main_crops(raw).where("yield_rows > 0").withColumn("tons_per_ha", F.col("yield_sum") / F.col("yield_rows"))
    return yields.select("field_id", "season_year", "Crop", "tons_per_ha").join(known, "field_id")


def crop_production_by_region(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered region, season and main crop: fields, their area, and area times mean yield."""
    grown = _grown(raw, registry.select("field_id", "Region", "area_ha"))
    return grown.groupBy("Region", "season_year", "Crop").agg(
        F.count("*").alias("fields"),
        F.sum("area_ha").alias("area_ha"),
        F.sum(F.col("area_ha") * F.col("tons_per_ha")).alias("production_tons"),
    )


def yield_gap_by_farm(raw: DataFrame, registry: DataFrame, attainable: float = 0.9) -> DataFrame:
    """Per farm and season, the tons its fields fall short of the best comparable ones.

    Comparable fields share region, season and main crop. The quantile
    ``attainable`` of their yields is what each of them could reach; fields
    above it have no gap. Quantiles come from ranks over all tasks, so a crop
    and region may hold any share of the fields.
    """
    peers = ["Region", "season_year", "Crop"]
    grown = materialize(_grown(raw, registry.select("field_id", "Region", "farm_code", "area_ha")))
    best = exact_quantiles(grown, peers, "tons_per_ha", {"best": attainable}).select(*[F.col(c).alias(f"of_{c}") for c in peers], "best")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in peers]
    gap = F.col("area_ha") * F.greatest(F.col("best") - F.col("tons_per_ha"), F.lit(0.0))
    return (
        grown.join(best, same)
        .groupBy("farm_code", "season_year")
        .agg(
            F.count("*").alias("fields"),
            F.sum(F.col("area_ha") * F.col("tons_per_ha")).alias("production_tons"),
            F.sum(gap).alias("gap_tons"),
        )
    )


ZONE_MEANS = ("Rainfall_cm", "Temperature_C", "N", "P", "K")


def management_zones(silver: DataFrame, zones: int = 8) -> DataFrame:
    """Fields grouped into ``zones`` of similar mean rainfall, temperature and soil nutrients.

    Each mean counts in units of its standard deviation over all fields; one
    that is the same everywhere does not count. Fields without one of the means
    are left out, and fields with equal means share a zone.
    """
    means = silver.where("field_id IS NOT NULL").groupBy("field_id").agg(*[F.avg(c).alias(c) for c in ZONE_MEANS])
    means = materialize(means.where(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ZONE_MEANS)))
    spread = [F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(c) for c in ZONE_MEANS]
    scale = {c: s for c, s in means.agg(*spread).first().asDict().items() if s}
    scaled = means.select("*", *[(F.col(c) / s).alias(f"scaled_{c}") for c, s in scale.items()])
    features = [f"scaled_{c}" for c in scale] or list(ZONE_MEANS)
    centres = settled_centres(scaled, features, zones)
    return scaled.select("field_id", nearest_centre(features, centres).alias("zone"), *ZONE_MEANS)


def yield_anomaly_by_field(raw: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Mean yields of a field, season, crop and region that lie beyond ``sigmas`` deviations from their crop and region."""
    keys = ["field_id", "season_year", "Crop", "Region"]
    once = raw.select(
        "obs_id", "field_id", "season_year", _folded("Crop").alias("Crop"), _folded("Region").alias("Region"), YIELD
    ).dropDuplicates(["obs_id"])
    usable = F.col("field_id").isNotNull() & (F.col("Crop") != "") & (F.col("Region") != "") & is_present(F.col(YIELD))
    seasons = once.where(usable).groupBy(*keys).agg(F.count("*").alias("obs_count"), F.avg(YIELD).alias("season_yield"))
    groups = (
        seasons.groupBy("Crop", "Region")
        .agg(
            F.avg("season_yield").alias("group_mean"),
            F.stddev_pop("season_yield").alias("group_std"),
            (F.min("season_yield") < F.max("season_yield")).alias("varies"),
        )
        .where("varies")
    )
    off = F.col("season_yield") - F.col("group_mean")
    return (
        seasons.join(groups, ["Crop", "Region"])
        .where(F.abs(off) > sigmas * F.col("group_std"))
        .select(*keys, "obs_count", "season_yield", "group_mean", "group_std", (off / F.col("group_std")).alias("deviation"))
    )


def one_per_observation(rows: DataFrame) -> DataFrame:
    """One whole row per ``obs_id``; NULL is one id.

    Ids that occur more than once are found first, so that only their rows
    are shuffled whole.
    """
    repeated = rows.groupBy(F.col("obs_id").alias("__id")).agg(F.count("*").alias("copies")).where("copies > 1").select("__id")
    repeated = bounded_broadcast(repeated, MOST_REPEATED_IDS)
    same = F.col("obs_id").eqNullSafe(F.col("__id"))
    copies = rows.join(repeated, same, "left_semi").dropDuplicates(["obs_id"])
    return rows.join(repeated, same, "left_anti").unionByName(copies)


def merge_feeds(landed: DataFrame, uploaded: DataFrame) -> DataFrame:
    """One whole row per ``obs_id``: the landed one, else the latest uploaded one.

    ``uploaded`` has ``file_id``, ``line_no`` and ``file_name`` beside the
    observation's columns. The latest row has the greatest file and line number.
    """
    once = one_per_observation(landed)
    named = uploaded.where(F.col("obs_id").isNotNull()).withColumnRenamed("file_name", "source_file")
    columns = [F.col(c) if c in named.columns else F.lit(None).cast(landed.schema[c].dataType).alias(c) for c in landed.columns]
    latest = named.groupBy("obs_id").agg(F.max_by(F.struct(*columns), F.struct("file_id", "line_no")).alias("row"))
    only = latest.select("row.*").join(landed.select("obs_id"), "obs_id", "left_anti").select(landed.columns)
    return once.unionByName(only)


def observation_campaigns(raw: DataFrame, longest_break: int = 30) -> DataFrame:
    """Per field, the runs of observation days that are at most ``longest_break`` days apart.

    Observations are counted per field and day first, so a field observed many
    times a day brings no more rows to its run than it has days.
    """
    days = raw.where("field_id IS NOT NULL").groupBy("field_id", "observed_on").agg(F.count_distinct("obs_id").alias("n"))
    in_order = Window.partitionBy("field_id").orderBy("observed_on")
    gap = F.date_diff("observed_on", F.lag("observed_on").over(in_order))
    opened = days.withColumn("gap", gap).withColumn("first", F.coalesce(F.col("gap") > longest_break, F.lit(True)))
    numbered = opened.withColumn("campaign", F.sum(F.col("first").cast("int")).over(in_order))
    return (
        numbered.groupBy("field_id", "campaign")
        .agg(
            F.min("observed_on").alias("first_day"),
            F.max("observed_on").alias("last_day"),
            F.count("*").alias("observed_days"),
            F.sum("n").alias("obs_count"),
            F.max(F.when(F.col("first"), F.col("gap"))).alias("gap_days"),
        )
        .drop("campaign")
    )


def yield_change_points(raw: DataFrame) -> DataFrame:
    """Per crop and region, the periods of steady monthly yield.

    Observations shrink to one mean per month first; the few months of a crop
    and region are then split at once.
    """
    once = raw.select("obs_id", "observed_on", _folded("Crop").alias("Crop"), _folded("Region").alias("Region"), YIELD)
    usable = (F.col("Crop") != "") & (F.col("Region") != "") & is_present(F.col(YIELD))
    month = F.trunc("observed_on", "month").alias("month")
    series = once.dropDuplicates(["obs_id"]).where(usable).groupBy("Crop", "Region", month).agg(F.avg(YIELD).alias("level"))

    def split(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("month")
        months, levels = own["month"].to_list(), own["level"].to_numpy()
        rows = [(months[a], months[b - 1], b - a, levels[a:b].mean()) for a, b in level_segments(levels)]
        out = pd.DataFrame(rows, columns=["first_month", "last_month", "months", "level"])
        return out.assign(Crop=own["Crop"].iloc[0], Region=own["Region"].iloc[0])

    schema = "Crop string, Region string, first_month date, last_month date, months bigint, level double"
    return series.groupBy("Crop", "Region").applyInPandas(split, schema)


# ------------------------------------------------- the same results in DuckDB SQL

# Tons per farm and season below the 90th percentile of fields with the same region, season and main crop.
YIELD_GAP_BY_FARM_SQL = """
WITH once AS (
  SELECT DISTINCT ON (obs_id) obs_id, field_id, season_year, lower(trim(Crop)) AS crop,
    CASE WHEN NOT isnan(Yield_tons_per_hectare) THEN Yield_tons_per_hectare END AS y
  FROM crop_observations
),
crops AS (
  SELECT field_id, season_year, crop, avg(y) AS y,
    row_number() OVER (PARTITION BY field_id, season_year ORDER BY count(*) DESC, crop) AS place
  FROM once WHERE field_id IS NOT NULL AND crop <> '' GROUP BY field_id, season_year, crop
),
grown AS (
  SELECT farm_code, Region, season_year, crop, area_ha, y
  FROM crops JOIN field_registry USING (field_id)
  WHERE place = 1 AND y IS NOT NULL AND area_ha > 0 AND NOT isnan(area_ha)
),
compared AS (SELECT *, quantile_cont(y, 0.9) OVER (PARTITION BY Region, season_year, crop) AS best FROM grown)
SELECT farm_code, season_year, count(*) AS fields, sum(area_ha * y) AS production_tons,
  sum(area_ha * greatest(best - y, 0)) AS gap_tons
FROM compared GROUP BY farm_code, season_year
"""

# Runs of observation days per field with no break of more than 30 days.
OBSERVATION_CAMPAIGNS_SQL = """
WITH days AS (
  SELECT field_id, observed_on, count(DISTINCT obs_id) AS n
  FROM crop_observations WHERE field_id IS NOT NULL GROUP BY ALL
),
gaps AS (
  SELECT *, observed_on - lag(observed_on) OVER (PARTITION BY field_id ORDER BY observed_on) AS gap FROM days
),
runs AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > 30) OVER (PARTITION BY field_id ORDER BY observed_on) AS run FROM gaps
)
SELECT field_id, min(observed_on) AS first_day, max(observed_on) AS last_day, count(*) AS observed_days,
  CAST(sum(n) AS BIGINT) AS obs_count, CAST(first(gap ORDER BY observed_on) AS INTEGER) AS gap_days
FROM runs GROUP BY field_id, run
"""
