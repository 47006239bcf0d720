"""Pivot a stream of sensor lines into finalized wide-format readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airloom.functions.clock import DAY_MICROS
from airloom.operators.reshape import pivot
from airloom.schemas import READING_KEY_COLUMNS
from airloom.sources.feed import parse_lines
from airloom.streaming.runtime import Stream, append_to_files

WATERMARK_MINUTES = 10

_EVENT_TIME_SCALE = 1000
_YEAR_MICROS = 365 * DAY_MICROS
# Roughly 1900 to 2170: the widest range that fits in a timestamp after scaling.
_EXACT_RANGE_MICROS = (-70 * _YEAR_MICROS, 200 * _YEAR_MICROS)


def _scaled_event_time() -> Column:
    """Return ``ts`` scaled by 1000 and shifted so that every year falls after the Unix epoch.

    Spark's watermark has millisecond precision and starts at the epoch. Scaling gives it
    microsecond precision. Time outside ``_EXACT_RANGE_MICROS`` is not scaled, so readings there
    take longer to finalize.
    """
    micros, (range_start, range_end) = F.unix_micros("ts"), map(
        F.lit, _EXACT_RANGE_MICROS
    )
    clamped_offset = F.least(F.greatest(micros, range_start), range_end) - range_start
    return F.timestamp_micros(
        micros + 2000 * _YEAR_MICROS + (_EVENT_TIME_SCALE - 1) * clamped_offset
    )


def pivot_finalized_readings(
    lines: DataFrame, watermark_minutes: int = WATERMARK_MINUTES
) -> DataFrame:
    """Pivot a text stream that has either a ``line`` column or a single column of any name.

    A reading is emitted and its state evicted once the feed's event time is ``watermark_minutes``
    past it. Lines for that reading that arrive afterward are dropped as late.
    """
    text_df = lines.toDF("line") if len(lines.columns) == 1 else lines
    parsed_df = (
        parse_lines(text_df)
        .dropna(subset="ts")
        .withColumn("event_time", _scaled_event_time())
    )
    watermarked_df = parsed_df.withWatermark(
        "event_time", f"{watermark_minutes * _EVENT_TIME_SCALE} minutes"
    )
    return pivot(watermarked_df, key=("event_time", *READING_KEY_COLUMNS)).drop(
        "event_time"
    )


def ingest(
    lines: DataFrame,
    folder: str,
    file_format: str = "csv",
    watermark_minutes: int = WATERMARK_MINUTES,
    number_batches: bool = False,
) -> Stream:
    """Append each finalized reading to ``{folder}/readings`` exactly once.

    With ``number_batches``, add a ``written_in`` column with the batch start time in milliseconds.
    """
    readings_df = pivot_finalized_readings(lines, watermark_minutes)
    if number_batches:
        readings_df = readings_df.withColumn(
            "written_in", F.unix_millis(F.current_timestamp())
        )
    return append_to_files(
        readings_df, f"{folder}/readings", f"{folder}/checkpoint", file_format
    )
