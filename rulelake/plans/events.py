"""Decision-event jobs over raw envelopes and flattened time-series events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulelake.operators import events as ev
from rulelake.session import ensure_utc
from rulelake.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "decision_events")


def _distinct_raw(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row for each event id with the given columns only: nothing else is read or shuffled."""
    events = _raw(spark, data_dir).select("id", *columns, "landed_at")
    if "decision_events" in columns:
        # Unfolding a trace takes far longer than reading it, so small shuffles keep all their partitions.
        events = events.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
    return ev.one_copy_per_id(events)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed envelope headers of every landed event, redeliveries included."""
    return ev.read_events(_raw(spark, data_dir))


def flatten_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node of every stored execution trace."""
    return ev.flatten_trace(_distinct_raw(spark, data_dir, "decision_events"))


def task_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct child rules and subtasks of every traced task."""
    return ev.task_children(_distinct_raw(spark, data_dir, "decision_events"))


def events_to_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events in the flattened time-series form."""
    return ev.events_to_timeseries(_distinct_raw(
        spark, data_dir, "timestamp", "type", "source", "total_duration_ms", "partition", "offset",
        "input_parameters", "output_parameters", "decision_events"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which payload fields each ruleset sends and receives, how often and of which kind."""
    return ev.payload_fields(_distinct_raw(spark, data_dir, "source", "input_parameters", "output_parameters"))


def rekey_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-series events with ``::`` separated payload keys."""
    series = read_table(spark, data_dir, "series_events")
    return ev.rekey_timeseries(series).select("id", "data", "task_names", "task_durations", "rule_names")


def count_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding each payload key of the time-series events."""
    return ev.count_keys(read_table(spark, data_dir, "series_events"))


def task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time spent per task name across raw and flattened events."""
    return ev.task_durations(_distinct_raw(spark, data_dir, "decision_events"), read_table(spark, data_dir, "series_events"))


def decision_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per ruleset and day."""
    return ev.latency_quantiles(_distinct_raw(spark, data_dir, "timestamp", "source", "total_duration_ms"))


# Expected result in DuckDB SQL over the same tables (used by the tests).
PAYLOAD_KEY_COUNTS_SQL = """
SELECT k AS key, count(*) AS events
FROM (SELECT unnest(map_keys(data)) AS k FROM series_events WHERE data IS NOT NULL)
GROUP BY k
"""
