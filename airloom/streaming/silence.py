"""Inactivity alerts for regions that stop reporting, so data gaps aren't mistaken for clean air."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import HOUR_MICROS, MINUTE_MICROS
from airloom.schemas import METRIC_TO_COLUMN
from airloom.sinks.versioned import SnapshotTable, VersionedTable
from airloom.sources.feed import parse_lines
from airloom.storage import cached
from airloom.streaming.ingest import WATERMARK_MINUTES
from airloom.streaming.runtime import Stream, for_each_batch

_INACTIVITY_ALERTS_SCHEMA = (
    "region string, raised_after int, last_ts timestamp, cleared_after int"
)
_REGION_STATE_SCHEMA = (
    "region string, newest_ts timestamp, raised_after int, last_ts timestamp"
)


def silence_alerts(
    lines: DataFrame,
    folder: str,
    silent_hours: float = 1.0,
    watermark_minutes: int = WATERMARK_MINUTES,
) -> Stream:
    """Raise an alert when a region falls more than ``silent_hours`` behind the watermark, and
    clear it when the region has caught up.

    Each batch appends the alerts it raises or clears to ``{folder}/notices``. The result has one
    row per alert. If ``lines`` has no ``delivery`` column, the batch ID is used as the delivery
    number.
    """
    alert_log = VersionedTable(
        lines.sparkSession, f"{folder}/notices", _INACTIVITY_ALERTS_SCHEMA
    )
    region_state = SnapshotTable(
        lines.sparkSession, f"{folder}/regions", _REGION_STATE_SCHEMA
    )
    timeout_micros = (
        round(silent_hours * HOUR_MICROS) + watermark_minutes * MINUTE_MICROS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if region_state.has(batch_id):
            return
        has_delivery = "delivery" in batch_df.columns
        delivery = F.lit(
            batch_df.agg(F.max("delivery")).first()[0] if has_delivery else batch_id
        )
        event_times = (
            parse_lines(batch_df)
            .filter(F.col("metric").isin(*METRIC_TO_COLUMN))
            .dropna(subset=["ts", "value"])
            .select("region", F.col("ts").alias("newest_ts"))
        )
        prev_state = region_state.read_before(batch_id)
        max_exprs = (F.max(name).alias(name) for name in prev_state.columns[1:])
        by_region = prev_state.unionByName(
            event_times, allowMissingColumns=True
        ).groupBy("region")
        with cached(by_region.agg(*max_exprs)) as current_state:
            max_ts_micros = (
                current_state.agg(F.max(F.unix_micros("newest_ts"))).first()[0] or 0
            )
            is_inactive = F.unix_micros("newest_ts") < max_ts_micros - timeout_micros
            alert_cols = {
                "raised_after": F.coalesce("raised_after", delivery),
                "last_ts": F.coalesce("last_ts", "newest_ts"),
            }
            transitions = current_state.filter(
                is_inactive == F.col("raised_after").isNull()
            )
            cleared_cols = {"cleared_after": F.when(~is_inactive, delivery).cast("int")}
            alert_log.commit(
                transitions.withColumns(alert_cols | cleared_cols).drop("newest_ts"),
                batch_id,
            )
            open_alert_cols = {
                name: F.when(is_inactive, expr) for name, expr in alert_cols.items()
            }
            region_state.commit(current_state.withColumns(open_alert_cols), batch_id)

    def read_alerts() -> DataFrame:
        by_alert = alert_log.read_all().groupBy("region", "raised_after", "last_ts")
        return by_alert.agg(F.max("cleared_after").alias("cleared_after"))

    return for_each_batch(lines, process_batch, f"{folder}/checkpoint", read_alerts)
