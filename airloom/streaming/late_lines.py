"""Audit late-arriving lines that a watermark drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import MINUTE_MICROS
from airloom.sinks.versioned import SnapshotTable, VersionedTable
from airloom.sources.feed import parse_lines
from airloom.sources.tables import get_schema_ddl
from airloom.streaming.ingest import WATERMARK_MINUTES
from airloom.streaming.runtime import Stream, for_each_batch

_DELIVERY_AUDIT_SCHEMA = (
    "delivery int, watermark timestamp, line_count bigint, untimed_count bigint, "
    "late_count bigint, on_time_count bigint, newest_micros bigint"
)


def get_late_line_table(lines: DataFrame, folder: str) -> VersionedTable:
    """Return the table where ``late_line_report`` stores late lines for backfill."""
    return VersionedTable(
        lines.sparkSession, f"{folder}/late_lines", get_schema_ddl(lines)
    )


def late_line_report(
    lines: DataFrame, folder: str, watermark_minutes: int = WATERMARK_MINUTES
) -> Stream:
    """Count late, on-time and null-timestamp lines per delivery, and store the late ones.

    Spark does not expose the rows a watermark drops, so its rule is reproduced here: a batch's
    watermark is the maximum event time of earlier batches minus ``watermark_minutes``.
    If there is no ``delivery`` column, each batch counts as one delivery.
    """
    late_line_table = get_late_line_table(lines, folder)
    audit_table = SnapshotTable(
        lines.sparkSession, f"{folder}/ledger", _DELIVERY_AUDIT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if audit_table.has(batch_id):
            return
        previous_df = audit_table.read_before(batch_id)
        max_event_micros = F.lit(
            previous_df.agg(F.max("newest_micros")).first()[0]
        ).cast("long")
        watermark = F.timestamp_micros(
            max_event_micros - watermark_minutes * MINUTE_MICROS
        )
        is_missing_ts = F.col("ts").isNull()
        is_late = (F.col("ts") <= watermark).eqNullSafe(True)
        count_conditions = {
            "line_count": F.lit(True),
            "untimed_count": is_missing_ts,
            "late_count": is_late,
            "on_time_count": ~is_missing_ts & ~is_late,
        }
        parsed_df = parse_lines(batch_df)
        delivery = (
            F.col("delivery") if "delivery" in batch_df.columns else F.lit(batch_id)
        )
        flagged_df = parsed_df.select(
            delivery.cast("int").alias("delivery"),
            watermark.alias("watermark"),
            *(
                condition.cast("long").alias(name)
                for name, condition in count_conditions.items()
            ),
            F.unix_micros("ts").alias("newest_micros"),
        )
        totals_df = (
            flagged_df.unionByName(previous_df)
            .groupBy("delivery")
            .agg(
                F.max("watermark").alias("watermark"),
                *(F.sum(name).alias(name) for name in count_conditions),
                F.max("newest_micros").alias("newest_micros"),
            )
        )
        late_line_table.commit(
            parsed_df.filter(is_late).select(*batch_df.columns), batch_id
        )
        audit_table.commit(totals_df, batch_id)

    return for_each_batch(
        lines,
        process_batch,
        f"{folder}/checkpoint",
        lambda: audit_table.read_latest().drop("newest_micros"),
    )
