"""Next-hour forecasts for live readings, using a fixed model or one retrained on drift."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airloom.forecasting import next_hour
from airloom.forecasting.forest import ForestSize, load_model, save_model
from airloom.functions.clock import add_hours, hour_start
from airloom.functions.statistics import mae
from airloom.schemas import READINGS_SCHEMA
from airloom.session import run_concurrently
from airloom.sinks.versioned import SnapshotTable, VersionedTable
from airloom.sources.tables import create_small_dataframe
from airloom.storage import FileSystemClient, cached
from airloom.streaming.ingest import pivot_finalized_readings
from airloom.streaming.runtime import Stream, append_to_files, for_each_batch

LIVE_FORECASTS_SCHEMA = (
    f"{READINGS_SCHEMA}, target_ts timestamp, prediction double, model_version int"
)
_EXAMPLES_SCHEMA = (
    "pm2_5 double, temperature double, humidity double, hour int, next_pm2_5 double, "
    "prediction double"
)
_DRIFT_CHECKS_SCHEMA = (
    "batch_id bigint, model_version int, example_count bigint, mae_model double, mae_last double, "
    "retrained boolean"
)


def forecast_scoring(lines: DataFrame, folder: str, model_path: str) -> Stream:
    """Append one forecast per finalized, complete reading, using a saved next-hour model.

    The model is copied to ``{folder}/model`` on the first start and always loaded from there, so
    overwriting ``model_path`` with a retrained model does not affect a resumed stream.
    """
    fs = FileSystemClient(lines.sparkSession, folder)
    pinned_model_path = f"{folder}/model"
    if not fs.exists(pinned_model_path):
        fs.copy_in(model_path, pinned_model_path)
    forecasts = next_hour.forecast_readings(
        load_model(pinned_model_path), pivot_finalized_readings(lines)
    )
    return append_to_files(forecasts, f"{folder}/forecasts", f"{folder}/checkpoint")


@dataclass(frozen=True)
class DriftRule:
    """Detects drift when the model's MAE exceeds ``tolerance`` times the last-value baseline's.

    Comparing with the baseline on the same examples avoids retraining on a day that is merely
    volatile, when every forecast is poor.
    """

    tolerance: float = 1.1
    min_examples: int = 30

    def is_broken(
        self, example_count: int, mae_model: float | None, mae_last: float | None
    ) -> bool:
        return (
            example_count >= max(1, self.min_examples)
            and mae_model > self.tolerance * mae_last
        )


class ModelRefresh:
    """Scores live readings, evaluates the forecasts as labels arrive, and retrains on drift.

    ``folder`` holds ``models/N``, the published ``forecasts``, the ``unlabelled`` forecasts of the
    last two hours, the hourly ``examples`` built from older forecasts, and one ``checks`` row per
    non-empty batch. That row is committed last and determines the next batch's model version, so
    the stream can safely stop at any point. Retraining uses the history and all live examples.
    """

    def __init__(
        self,
        history: DataFrame,
        folder: str,
        drift_rule: DriftRule = DriftRule(),
        size: ForestSize = ForestSize(),
    ):
        spark = self._spark = history.sparkSession
        self._history = history
        self._folder = folder
        self._rule = drift_rule
        self._size = size
        self._loaded: dict[int, PipelineModel] = {}
        self.forecasts = VersionedTable(
            spark, f"{folder}/forecasts", LIVE_FORECASTS_SCHEMA
        )
        self._unlabelled = SnapshotTable(
            spark, f"{folder}/unlabelled", LIVE_FORECASTS_SCHEMA
        )
        self._past_examples = VersionedTable(
            spark, f"{folder}/past_examples", _EXAMPLES_SCHEMA
        )
        self._examples = VersionedTable(spark, f"{folder}/examples", _EXAMPLES_SCHEMA)
        self._checks = VersionedTable(spark, f"{folder}/checks", _DRIFT_CHECKS_SCHEMA)

    def stream(self, lines: DataFrame) -> Stream:
        """Build the scoring stream, whose result is the drift check log."""
        readings = pivot_finalized_readings(lines)
        checkpoint = f"{self._folder}/checkpoint"
        return for_each_batch(
            readings, self._advance, checkpoint, self._checks.read_all
        )

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Spark commits a batch's state only once all its rows are read, even on a replay.
            if not batch_df.count() or self._checks.has(batch_id):
                return
            last_check = self._checks.read_latest().first()
            version = (
                last_check.model_version + last_check.retrained if last_check else 0
            )
            if last_check is None:
                self._train(version)
            forecasts = next_hour.forecast_readings(self._model(version), batch_df)
            self.forecasts.commit(
                forecasts.withColumn("model_version", F.lit(version)), batch_id
            )

        unlabelled = self.forecasts.read_version(batch_id)
        if last_check:
            unlabelled = unlabelled.unionByName(
                self._unlabelled.read_version(last_check.batch_id)
            )
        mae_exprs = (
            mae(F.col(next_hour.LABEL), F.col(name)) for name in ("prediction", "pm2_5")
        )
        metrics = (
            self._label(unlabelled, batch_id).agg(F.count("*"), *mae_exprs).first()
        )
        has_drifted = self._rule.is_broken(*metrics)
        if has_drifted:
            self._train(version + 1)
        check_row = (batch_id, version, *metrics, has_drifted)
        self._checks.commit(
            create_small_dataframe(self._spark, [check_row], _DRIFT_CHECKS_SCHEMA),
            batch_id,
        )

    def _model(self, version: int) -> PipelineModel:
        if version not in self._loaded:
            self._loaded = {version: load_model(f"{self._folder}/models/{version}")}
        return self._loaded[version]

    def _train(self, version: int) -> None:
        """Train and save a model version.

        Historical examples are materialized once. Version 0 is trained on those alone.
        """
        self._past_examples.commit(next_hour.examples(self._history), 0)
        examples = self._past_examples.read_all()
        if version:
            examples = examples.unionByName(self._examples.read_all())
        self._loaded = {version: next_hour.fit(examples, self._size)}
        save_model(self._loaded[version], f"{self._folder}/models/{version}")

    def _label(self, forecasts: DataFrame, batch_id: int) -> DataFrame:
        """Commit and return the examples labelled by this batch, with their mean prediction.

        Readings are finalized in event-time order, so every hour before the latest is complete.
        The last complete hour has no label yet, so it carries over to the next batch along with
        the latest hour.
        """
        latest_hour_micros = forecasts.agg(
            F.unix_micros(hour_start(F.max("ts")))
        ).first()[0]
        latest_hour = F.timestamp_micros(F.lit(latest_hour_micros).cast("long"))
        complete_hours_df = forecasts.filter(F.col("ts") < latest_hour)
        labelled = next_hour.examples(
            complete_hours_df, F.avg("prediction").alias("prediction")
        )
        unlabelled = forecasts.filter(F.col("ts") >= add_hours(latest_hour, -1))
        writes = [
            lambda: self._examples.commit(labelled, batch_id),
            lambda: self._unlabelled.commit(unlabelled, batch_id),
        ]
        run_concurrently(self._spark, writes)
        return self._examples.read_version(batch_id)
