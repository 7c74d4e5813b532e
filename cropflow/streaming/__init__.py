"""Structured Streaming jobs: exactly-once ingest and running reports."""

from cropflow.streaming.jobs import (
    bronze_stream,
    daily_observations_by_region,
    landed_schema,
    on_time,
    read_batches,
    read_daily_observations,
    read_final_daily_observations,
    read_late_counts,
    read_latest_batch,
    running_yield_by_support,
    upload_stream,
)

__all__ = [
    "bronze_stream",
    "daily_observations_by_region",
    "landed_schema",
    "on_time",
    "read_batches",
    "read_daily_observations",
    "read_final_daily_observations",
    "read_late_counts",
    "read_latest_batch",
    "running_yield_by_support",
    "upload_stream",
]
