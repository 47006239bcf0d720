"""Clean readings and derive the features used by all downstream stages."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from airloom import schemas
from airloom.jobs.command import FileFormat, main
from airloom.operators.averages import (
    daily_averages,
    hourly_averages,
    hourly_totals,
    mean_of_totals,
)
from airloom.operators.cleaning import Spread
from airloom.operators.features import engineer_features
from airloom.sinks.files import write_tables
from airloom.sources.tables import read_large_table, read_table
from airloom.storage import materialize

_OUTLIER_TREATMENTS = {"replace": Spread.replace, "clip": Spread.clip}


def run(
    spark: SparkSession,
    readings: str,
    output: str,
    input_format: FileFormat = "parquet",
    file_format: FileFormat = "csv",
    outliers: Literal["replace", "clip"] = "replace",
    lag_per_region: bool = False,
) -> DataFrame:
    """Overwrite OUTPUT/features, OUTPUT/daily_averages and OUTPUT/hourly_averages.

    Outliers are replaced with the mean or clipped to the three-sigma bounds. The lag uses a global
    timestamp order across regions unless LAG_PER_REGION is set. Returns the stored features.
    """
    readings_df = read_large_table(
        spark, readings, schemas.READINGS_SCHEMA, input_format
    )
    if input_format == "csv":
        # Statistics, slices and averages each scan the input; materialize to parse the CSV once.
        readings_df = materialize(readings_df, "readings")
    feature_result = engineer_features(
        readings_df,
        _OUTLIER_TREATMENTS[outliers],
        lag_by=["region"] if lag_per_region else [],
    )
    totals_df = materialize(hourly_totals(feature_result.cleaned), "hourly-totals")
    tables = {
        "features": feature_result.features,
        "daily_averages": daily_averages(totals_df, mean_of_totals),
        "hourly_averages": hourly_averages(totals_df, mean_of_totals),
    }
    write_tables(tables, output, file_format)
    return read_table(spark, f"{output}/features", schemas.FEATURES_SCHEMA, file_format)


if __name__ == "__main__":
    main(run)
