"""End-to-end pipeline test, from station exports to dashboard data."""

from unittest.mock import Mock

import numpy as np
import pytest

from airloom.forecasting.tuning import TuningGrid
from airloom.jobs import feature_engineering, forecast_training, monitoring
from airloom.plans.cleaning import FEATURE_ROWS_SQL
from airloom.plans.stations import STATION_READINGS_SQL
from airloom.sources.tables import table_path
from tests.comparison import assert_matches_sql, to_tuples, run_sql
from tests.folders import read_csv_records
from tests.odd_tables import write_tables


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, sample_dir, odd_dir, tmp_path, monkeypatch
):
    exports_path = table_path(sample_dir, "station_lines")
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forecast_training, "run", Mock(side_effect=InterruptedError))
        monitoring.run(spark, exports_path, str(output_dir))
    completed_stages = {path.name for path in (output_dir / "finished").glob("[!.]*")}
    assert completed_stages == {"prepare", "ingest", "features", "trends"}

    monkeypatch.setattr(
        feature_engineering, "run", Mock(side_effect=AssertionError("run again"))
    )
    dashboard_df = monitoring.run(
        spark, exports_path, str(output_dir), grid=TuningGrid([10], [6], folds=2)
    )

    readings_dir = write_tables(
        tmp_path, readings=to_tuples(run_sql(STATION_READINGS_SQL, sample_dir))
    )
    assert_matches_sql(
        dashboard_df.drop("aqi_category", "pm2_5_pred"), FEATURE_ROWS_SQL, readings_dir
    )
    actual, predicted = np.array(
        to_tuples(dashboard_df.select("pm2_5", "pm2_5_pred").dropna())
    ).T
    assert len(actual) == len(read_csv_records(output_dir / "forecast" / "predictions"))
    assert np.mean((actual - predicted) ** 2) < actual.var()

    with pytest.raises(ValueError, match="other exports"):
        monitoring.run(spark, table_path(odd_dir, "station_lines"), str(output_dir))
