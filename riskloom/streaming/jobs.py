"""Streaming jobs over arriving files.

Each job reads a folder of files as a stream with a declared schema, keeps
its progress in a checkpoint and writes every micro-batch into a folder of
its own (``batch_id=N``) with overwrite.  After a stop, a restart from the
checkpoint replays at most the unfinished batch, whose folder is replaced,
so output is neither lost nor repeated.  The ``availableNow`` trigger
processes what has arrived and stops, which suits scheduled runs.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from riskloom.functions import preset
from riskloom.operators import evaluate, scoring
from riskloom.operators.runs import DEFAULT_PATIENCE, MIN_DELTA
from riskloom.session import scratch_path, ship_package
from riskloom.sources.schemas import TABLES
from riskloom.sources.tables import read_table, table_path


def stream_source(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table read as a stream of its files under the table's declared schema.

    A table stored as one file is matched by an exact glob in its folder.
    """
    path = table_path(tables_dir, name)
    if not (os.path.isdir(path) or "://" in path and not path.startswith("file:")):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append", available_now: bool = True,
         once: bool = False) -> None:
    w = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(once=True) if once else w.trigger(availableNow=available_now)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _latest_by_batch(path: str, spark: SparkSession, keys) -> DataFrame:
    """Rows of the newest micro-batch per key from per-batch update folders."""
    up = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return up.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


# ---------------------------------------------------------------- serving


def score_upload_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        max_files: int | None = None, once: bool = False) -> DataFrame:
    """Score uploads as they arrive; append predictions and log rows per micro-batch.

    Rows are stateless: a row's output never depends on other rows.  The
    log gets one timestamp per micro-batch.  Returns all predictions
    written so far.
    """
    out = (out_dir or scratch_path(spark, "serve-stream")).rstrip("/")
    model = scoring.load_model(*(read_table(spark, tables_dir, n) for n in ("model_registry", "model_state", "model_weights")))
    src = stream_source(spark, tables_dir, "score_uploads", max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = scoring.serve_scores(batch, model, keep_inputs=True)
        scored.write.mode("overwrite").parquet(f"{out}/predictions/batch_id={batch_id}")
        preds = batch.sparkSession.read.parquet(f"{out}/predictions/batch_id={batch_id}")
        ts = _dt.datetime.now().replace(microsecond=0)
        log = scoring.inference_log_rows(preds, model.feature_order, F.lit(ts))
        log = log.withColumn("date", F.substring("timestamp", 1, 10))
        log.write.mode("overwrite").partitionBy("date").parquet(f"{out}/inference_log/batch_id={batch_id}")

    _run(src, sink, f"{out}/checkpoint", once=once)
    return spark.read.parquet(f"{out}/predictions").select(
        "upload_id", "row_no", "id", "prob_default", "prediction", "threshold")


# ---------------------------------------------------------------- log monitoring


def inference_log_buckets_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                 max_files: int | None = None, once: bool = False) -> DataFrame:
    """Per-day counts of logged scores in the five right-closed buckets, kept as streaming state.

    No watermark: late rows for any day update that day's counts; the
    state holds one row per day.  Returns the latest counts per day and
    bucket, with the day's count of exact-zero scores.
    """
    out = (out_dir or scratch_path(spark, "log-buckets")).rstrip("/")
    src = stream_source(spark, tables_dir, "inference_log", max_files)
    edges = preset.SCORE_BUCKET_EDGES
    b = evaluate.score_bucket(F.col("prob_default"))
    agg = src.groupBy(F.to_date(F.substring("timestamp", 1, 10)).alias("day")).agg(
        *[F.count_if(b == k).alias(f"b{k}") for k in range(1, len(edges))],
        F.count_if(F.col("prob_default") == 0).alias("zero_rows"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    _run(agg, sink, f"{out}/checkpoint", output_mode="update", once=once)
    latest = _latest_by_batch(f"{out}/updates", spark, ["day"])
    res = latest.select("day", "zero_rows", F.explode(F.array(*[
        F.struct(F.lit(k).alias("bucket"), F.col(f"b{k}").alias("rows")) for k in range(1, len(edges))
    ])).alias("r")).select("day", "r.bucket", "r.rows", "zero_rows")
    return res.select("day", F.col("bucket").cast("int"), F.col("rows").cast("long"), F.col("zero_rows").cast("long"))


# ---------------------------------------------------------------- early-stopping state


BEST_EPOCH_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("epochs", IntegerType()), StructField("best_epoch", LongType()),
    StructField("best_loss", DoubleType()), StructField("stop_epoch", LongType()),
])
_STATE_SCHEMA = StructType([
    StructField("steps", ArrayType(LongType())), StructField("ts", ArrayType(LongType())),
    StructField("vals", ArrayType(DoubleType())), StructField("patience", IntegerType()),
])


def _pick(old: tuple[int, float] | None, new: tuple[int, float]) -> tuple[int, float]:
    """Latest timestamp wins, then the larger value, NaN counting as largest."""
    def key(t):
        ts, v = t
        return ts, v != v, (0.0 if v != v else v)

    return new if old is None or key(new) > key(old) else old


def early_stopping_walk(history: dict[int, tuple[int, float]], patience: int, min_delta: float = MIN_DELTA):
    """``(epochs, best_epoch, best_loss, stop_epoch)`` of one run's validation losses."""
    best, best_epoch, bad, stop = float("inf"), None, 0, None
    for step in sorted(history):
        v = history[step][1]
        if v < best - min_delta:
            best, best_epoch, bad = v, step, 0
        else:
            bad += 1
            if bad >= patience:
                stop = step
                break
    return len(history), best_epoch, (best if best_epoch is not None else None), stop


def _best_epoch_state(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (run_id,) = key
    hist: dict[int, tuple[int, float]] = {}
    patience = None
    if state.exists:
        steps, ts, vals, patience = state.get
        hist = {int(s): (int(t), float(v)) for s, t, v in zip(steps, ts, vals)}
    for pdf in batches:
        for s, t, v, p in zip(pdf["step"], pdf["ts"], pdf["value"], pdf["patience"]):
            hist[int(s)] = _pick(hist.get(int(s)), (int(t), float(v)))
            if p is not None and p == p:
                patience = int(p)
    patience = patience if patience is not None else DEFAULT_PATIENCE
    steps = sorted(hist)
    state.update((steps, [hist[s][0] for s in steps], [hist[s][1] for s in steps], patience))
    epochs, best_epoch, best_loss, stop = early_stopping_walk(hist, patience)
    yield pd.DataFrame([{"run_id": run_id, "epochs": epochs, "best_epoch": best_epoch, "best_loss": best_loss,
                         "stop_epoch": stop}]).astype({"best_epoch": "Int64", "stop_epoch": "Int64"})


def metrics_stream_best_epoch(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              max_files: int | None = None, once: bool = False) -> DataFrame:
    """Each run's kept epoch and stopping epoch, updated as metric rows stream in.

    Per-run state holds one (timestamp, value) per validation epoch, so a
    late row for an earlier epoch replaces or adds that epoch and the walk
    is replayed; the state of a run is bounded by its epoch count.
    """
    out = (out_dir or scratch_path(spark, "best-epoch-stream")).rstrip("/")
    ship_package(spark)
    runs = read_table(spark, tables_dir, "runs").select(
        "run_id", F.col("params")["early_stopping_patience"].try_cast("int").alias("patience"))
    src = stream_source(spark, tables_dir, "run_metrics", max_files)
    vl = src.where((F.col("key") == "val_loss") & (F.col("step") >= 1)).select(
        "run_id", "step", F.unix_micros(F.col("timestamp").cast("timestamp")).alias("ts"), "value")
    vl = vl.join(runs, "run_id", "left")
    tracked = vl.groupBy("run_id").applyInPandasWithState(
        _best_epoch_state, BEST_EPOCH_SCHEMA, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    _run(tracked, sink, f"{out}/checkpoint", output_mode="update", once=once)
    latest = _latest_by_batch(f"{out}/updates", spark, ["run_id"])
    return latest.select("run_id", F.col("epochs").cast("int"), "best_epoch", "best_loss", "stop_epoch")
