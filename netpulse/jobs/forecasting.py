"""Model jobs over the rate datasets: samples, training, scoring and forecasts.

Every dataset is preprocessed with the default preset, its 13 model features
are chosen from the processed schema, and one LSTM per dataset is trained on
its chronological training split. The scaled model rows and the model table
are written once per session and data folder (below the shared folder) and
reused by the scoring and forecasting jobs, so the training runs once.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netpulse.models.lstm import LstmConfig
from netpulse.operators import evaluation, modeling, series
from netpulse.operators.blocked import with_halo
from netpulse.operators.sequences import split_label
from netpulse.plans.preprocess import choose_blocks, preprocess_default
from netpulse.session import run_dir
from netpulse.sources.forecast_files import read_forecast_csv, with_fallback_times, write_forecast_csv
from netpulse.sources.model_store import load_models, read_rows, replace_rows, save_models
from netpulse.sources.tables import read_rate_samples
from netpulse.spec import RATE_SPEC

SPEC = RATE_SPEC
DEFAULT_STEPS = 24
DEFAULT_SIMULATIONS = 100


@dataclass(frozen=True)
class ModelRun:
    """Where one training run left its tables."""

    root: str
    feature_cols: tuple[str, ...]
    #: Folder of the models; other settings over the same prepared rows have their own.
    store: str = ""
    #: The datasets it worked on, if not all; their folder may hold models of others.
    datasets: tuple[str, ...] | None = None

    @property
    def prepared(self) -> str:
        return os.path.join(self.root, "prepared")

    @property
    def models(self) -> str:
        return os.path.join(self.store or self.root, "models")

    @property
    def metrics(self) -> str:
        return os.path.join(self.store or self.root, "metrics")

    @property
    def scalers(self) -> str:
        return os.path.join(self.root, "scalers")


_RUNS: dict[tuple, ModelRun] = {}


def trained_models(spark: SparkSession, run: ModelRun) -> DataFrame:
    """The model rows of a run's own datasets."""
    return read_rows(spark, run.models, run.datasets)


def processed_rates(spark: SparkSession, data_dir: str, datasets: Sequence[str] | None = None) -> DataFrame:
    """The default preset over every rate dataset (blocked when a dataset is very long)."""
    raw = read_rate_samples(spark, data_dir, datasets)
    return preprocess_default(raw, SPEC, blocks=choose_blocks(raw, SPEC))


_PREPARED: dict[tuple, ModelRun] = {}


def prepared_run(
    spark: SparkSession,
    data_dir: str,
    test_size: float = 0.2,
    out_dir: str | None = None,
    datasets: Sequence[str] | None = None,
) -> ModelRun:
    """Preprocess, choose features, split and scale once per session: writes
    ``prepared`` (scaled 2-D model rows) and ``scalers`` below ``out_dir``."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), test_size, _names_key(datasets), _source_version(spark, data_dir))
    if out_dir is None and key in _PREPARED:
        return _PREPARED[key]
    raw = read_rate_samples(spark, data_dir, datasets)
    spec = SPEC.with_blocks(choose_blocks(raw, SPEC))
    processed = preprocess_default(raw, spec)
    feats = tuple(modeling.select_features(processed.schema, SPEC))
    run = ModelRun(out_dir or run_dir(spark, "models"), feats, datasets=_names_key(datasets))
    prepared = modeling.prepare_rows(processed, spec, feats, test_size)
    prepared.write.mode("overwrite").parquet(run.prepared)
    prepared = spark.read.parquet(run.prepared)
    modeling.scaler_table(prepared, SPEC, feats).write.mode("overwrite").parquet(run.scalers)
    _PREPARED[key] = run
    return run


def _names_key(datasets: Sequence[str] | None) -> tuple[str, ...] | None:
    return None if datasets is None else tuple(sorted(datasets))


def _source_version(spark: SparkSession, data_dir: str) -> tuple:
    """Changes when the rate table's files do, so stored runs of older data are not reused."""
    files = spark.read.parquet(f"{data_dir}/rate_samples.parquet").select("_metadata.file_path", "_metadata.file_modification_time")
    return tuple(files.agg(F.max("file_modification_time").cast("string"), F.count("*"), F.approx_count_distinct("file_path")).first())


def model_run(
    spark: SparkSession,
    data_dir: str,
    L: int = modeling.DEFAULT_SEQUENCE_LENGTH,
    seed: int = modeling.DEFAULT_SEED,
    test_size: float = 0.2,
    out_dir: str | None = None,
    datasets: Sequence[str] | None = None,
    epochs: int = LstmConfig.epochs,
    batch_size: int = LstmConfig.batch_size,
) -> ModelRun:
    """Prepare, train and store one model per dataset, once per session and settings.

    Writes ``prepared`` (scaled 2-D model rows), ``scalers`` and ``models``
    below ``out_dir`` (default: the prepared run's folder). ``datasets`` names
    those to work on, else all are; models of others that ``out_dir`` holds stay. The jobs below pass their ``settings`` here.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), L, seed, test_size, _names_key(datasets), epochs, batch_size, _source_version(spark, data_dir))
    if out_dir is None and key in _RUNS:
        return _RUNS[key]
    run = prepared_run(spark, data_dir, test_size, out_dir, datasets)
    run = replace(run, store=os.path.join(run.root, f"length-{L}-seed-{seed}-epochs-{epochs}-batch-{batch_size}"))
    feats = run.feature_cols
    prepared = spark.read.parquet(run.prepared)
    models = modeling.train_models(prepared, SPEC, feats, L=L, seed=seed, cfg_overrides={"epochs": epochs, "batch_size": batch_size})
    # Datasets the preset left empty still get a row, marked too short.
    names = read_rate_samples(spark, data_dir, datasets).select("dataset").distinct()
    models = names.join(models, "dataset", "left").select(
        "dataset",
        *[
            F.coalesce(F.col(c), F.lit("too_short")).alias(c) if c == "status"
            else F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) if c in ("n_train", "n_val")
            else F.col(c)
            for c in models.columns if c != "dataset"
        ],
    )
    save_models(models, run.store)
    _RUNS[key] = run
    return run


def training_samples(spark: SparkSession, data_dir: str, L: int = modeling.DEFAULT_SEQUENCE_LENGTH) -> DataFrame:
    """Model-ready samples: L scaled feature rows, the next scaled target, and the split.

    The fitted scalers are stored with the prepared rows; datasets too short
    for one sample give no rows here and are reported by :func:`training_status`.
    """
    run = prepared_run(spark, data_dir)
    prepared = spark.read.parquet(run.prepared)
    plan, part = choose_blocks(prepared, SPEC), list(SPEC.keys)
    if plan is not None:  # a long dataset is cut into row groups that overlap by a window
        prepared, part = with_halo(prepared, SPEC, plan, L, "i"), [*part, "_g"]
    out = prepared.withColumn("xs", F.collect_list("x").over(Window.partitionBy(*part).orderBy("i").rowsBetween(-L, -1)))
    out = out.filter((F.col("i") >= L) & (F.lit(True) if plan is None else ~F.col("_halo")))
    return out.select(
        "dataset",
        F.col("i").alias("r"),
        "timestamp",
        split_label(F.col("i"), F.col("n"), L, 0.2, 0.1).alias("split"),
        F.col("xs").alias("x"),
        "y",
    )


def training_status(spark: SparkSession, data_dir: str, L: int = modeling.DEFAULT_SEQUENCE_LENGTH) -> DataFrame:
    """Per dataset: rows kept by the preset, training and validation samples, and
    'ok' or 'too_short' (no training or no validation sample), without training."""
    run = prepared_run(spark, data_dir)
    prepared = spark.read.parquet(run.prepared)
    per = prepared.groupBy("dataset").agg(F.max("n").alias("rows"), F.max("n_train").alias("n_train_rows"))
    names = read_rate_samples(spark, data_dir).select("dataset").distinct()
    out = names.join(per, "dataset", "left").fillna(0, ["rows", "n_train_rows"])
    m = F.greatest(F.col("n_train_rows") - F.lit(L), F.lit(0))
    k = F.floor(m.cast("double") * F.lit(0.9)).cast("long")
    return out.select(
        "dataset",
        F.col("rows").cast("long").alias("rows"),
        k.alias("n_train"),
        (m - k).cast("long").alias("n_val"),
        F.when((k > 0) & (m - k > 0), "ok").otherwise("too_short").alias("status"),
    )


def lstm_train(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """One two-layer LSTM per dataset with early stopping; the stored model rows' summary."""
    run = model_run(spark, data_dir, **settings)
    models = trained_models(spark, run)
    trained = F.col("status") == "ok"
    return models.select(
        "dataset", "status", *[F.when(trained, F.col(c)).alias(c) for c in ("n_train", "n_val")], "n_weights", "epochs_run", "best_val_loss", "history"
    )


def lstm_score(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """One-step predictions of each dataset's model for every test window."""
    run = model_run(spark, data_dir, **settings)
    prepared = spark.read.parquet(run.prepared)
    models = trained_models(spark, run)
    return modeling.score_test_windows(prepared, models, SPEC)


def _forecast_times(prepared: DataFrame, steps: int) -> DataFrame:
    return evaluation.future_timestamps(prepared.select("dataset", "i", "timestamp"), SPEC.with_value("timestamp"), steps)


def recursive_forecast(spark: SparkSession, data_dir: str, steps: int = DEFAULT_STEPS, **settings) -> DataFrame:
    """Each dataset's next ``steps`` values, each prediction fed back into the input window."""
    run = model_run(spark, data_dir, **settings)
    prepared = spark.read.parquet(run.prepared)
    models = trained_models(spark, run)
    paths = modeling.forecast_paths(prepared, models, SPEC, steps=steps)
    times = _forecast_times(prepared, steps)
    out = paths.join(times, ["dataset", "t"], "left")
    return out.select("dataset", "t", "timestamp", F.col("value").alias("predicted_traffic"))


def forecast_with_lag_feedback(spark: SparkSession, data_dir: str, steps: int = DEFAULT_STEPS, **settings) -> DataFrame:
    """Each dataset's next ``steps`` values, each prediction fed back as the newest
    lag of the target, with the calendar features moved on by the median step."""
    run = model_run(spark, data_dir, **settings)
    prepared = spark.read.parquet(run.prepared)
    models = trained_models(spark, run)
    paths = modeling.forecast_paths(prepared, models, SPEC, steps=steps, feedback="lags")
    times = _forecast_times(prepared, steps)
    out = paths.join(times, ["dataset", "t"], "left")
    return out.select("dataset", "t", "timestamp", F.col("value").alias("predicted_traffic"))


def mc_forecast(
    spark: SparkSession,
    data_dir: str,
    simulations: int = DEFAULT_SIMULATIONS,
    steps: int = DEFAULT_STEPS,
    seed: int = modeling.DEFAULT_SEED,
    **settings,
) -> DataFrame:
    """``simulations`` forecast paths per dataset with dropout on, for uncertainty bands."""
    run = model_run(spark, data_dir, **settings)
    prepared = spark.read.parquet(run.prepared)
    models = trained_models(spark, run)
    paths = modeling.forecast_paths(prepared, models, SPEC, steps=steps, simulations=simulations, dropout=True, seed=seed)
    return paths.select("dataset", "sim", "t", "value")


def forecast_bands_from_models(spark: SparkSession, data_dir: str, simulations: int = DEFAULT_SIMULATIONS, **settings) -> DataFrame:
    """Mean, spread and 90% band per step over the Monte-Carlo paths."""
    return evaluation.forecast_bands(mc_forecast(spark, data_dir, simulations, **settings), ["dataset"])


def _store_metrics(spark: SparkSession, run: ModelRun) -> None:
    """Score the test windows of a run's models and store their metrics beside them."""
    models = trained_models(spark, run)
    scored = modeling.score_test_windows(spark.read.parquet(run.prepared), models, SPEC)
    metrics = evaluation.regression_metrics(scored, ["dataset"])
    replace_rows(models.select("dataset", "model_name").join(metrics, "dataset", "left"), run.metrics)


def train_and_store_models(spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings) -> DataFrame:
    """Train one model per dataset, score its test split and store model, scalers and metrics.

    Returns per dataset: model name, status, sample counts, epochs and the
    test metrics in original units (also written as ``metrics``).
    """
    run = model_run(spark, data_dir, out_dir=out_dir, **settings)
    models = trained_models(spark, run)
    _store_metrics(spark, run)
    stored = read_rows(spark, run.metrics, run.datasets)
    out = models.select("dataset", "model_name", "status", "n_train", "n_val", "epochs_run", "feature_cols").join(
        stored.drop("model_name"), "dataset", "left"
    )
    return out.select(
        "dataset", "model_name", "status", "n_train", "n_val", "epochs_run",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_test"), "mse", "rmse", "mae", "r2", "feature_cols",
    )


def model_store(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """The stored model table loaded back: settings, scalers and training summary and test metrics per dataset."""
    run = model_run(spark, data_dir, **settings)
    _store_metrics(spark, run)
    models = load_models(spark, run.store)
    models = models if run.datasets is None else models.filter(F.col("dataset").isin(list(run.datasets)))
    return models.select(
        "dataset", "model_name", "model_type", "status", "seed", "sequence_length", "units", "dropout",
        "n_weights", F.size("weights").alias("stored_weights"), "feature_cols", "feature_min", "feature_max",
        "target_min", "target_max", "target_transform", "epochs_run", "best_val_loss", "mse", "rmse", "mae", "r2",
    )


def forecast_from_models(
    spark: SparkSession,
    data_dir: str,
    steps: int = DEFAULT_STEPS,
    out_dir: str | None = None,
    start: datetime = datetime(2024, 3, 18),
    **settings,
) -> DataFrame:
    """Load each dataset's stored model, align and scale its features with the stored
    scaler, forecast recursively, unscale, time-stamp and write one CSV per dataset.

    Times continue each dataset at its median step; where that is undefined,
    one-minute steps from ``start`` are used. Returns the rows read back.
    """
    run = model_run(spark, data_dir, **settings)
    models = trained_models(spark, run)
    processed = processed_rates(spark, data_dir, settings.get("datasets"))
    feats = list(run.feature_cols)
    aligned = modeling.align_features(processed, feats, ["dataset", "line_no", "timestamp"])
    rows = series.with_series_count(series.with_position(aligned, SPEC), SPEC)
    scaler = models.select("dataset", "feature_min", "feature_max")
    rows = series.attach(rows, scaler, ["dataset"], "inner")
    x = F.array(*[
        modeling.scaled(F.col(c).cast("double"), F.col("feature_min")[j], F.col("feature_max")[j])
        for j, c in enumerate(feats)
    ])
    tails = rows.select("dataset", "i", "n", "timestamp", x.alias("x"))
    paths = modeling.forecast_paths(tails, models, SPEC, steps=steps)
    times = _forecast_times(tails, steps)
    fc = paths.join(times, ["dataset", "t"], "left").select("dataset", "t", "timestamp", F.col("value").alias("predicted_traffic"))
    fc = with_fallback_times(fc, start)
    path = out_dir or run_dir(spark, "forecasts")
    write_forecast_csv(fc, path, ["dataset"])
    return read_forecast_csv(spark, path, ["dataset"], {"dataset": models.schema["dataset"].dataType})
