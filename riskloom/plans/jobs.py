"""Whole jobs: each reads its inputs, writes its outputs and returns the main one.

Outputs go under ``out_dir``; a job returns its main table read back from
what it wrote, which keeps the returned plan short and the written result
the single source of truth.  Small fitted statistics reach the Spark driver
as literals; row-level data never does.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import preset
from riskloom.operators import calibration, correlation, evaluate, prepare, profile, scoring
from riskloom.session import scratch_path
from riskloom.sources.tables import read_table, table_path


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    return (out_dir or scratch_path(spark, purpose)).rstrip("/")


def _write(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by=None) -> DataFrame:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    getattr(w, fmt)(path)
    return df.sparkSession.read.parquet(path) if fmt == "parquet" else df


def _write_json_rows(spark: SparkSession, rows: list[dict], path: str) -> None:
    spark.createDataFrame([(json.dumps(r, default=str),) for r in rows], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def _applicants(spark, d, name="applicants", **kw) -> DataFrame:
    return read_table(spark, d, name, nan_as_null=True, **kw)


# ---------------------------------------------------------------- cleaning


CLEAN_COLUMNS = ["dataset", "id", "label", *preset.FEATURES, "sex", "sex_num"]


def clean_file(df: DataFrame, medians: dict, seed: int, dataset: str) -> DataFrame:
    """Add the synthetic sex columns, cap, fill with the training medians."""
    with_sex = prepare.random_category(df, seed)
    with_sex = with_sex.withColumn("sex_num", prepare.encode_binary(F.col("sex")))
    capped = prepare.cap_values(with_sex)
    filled = prepare.impute(capped, medians)
    return filled.select(
        F.lit(dataset).alias("dataset"), "id", "label", *[
            F.col(c).cast("double").alias(c) if c in preset.IMPUTE_COLUMNS else F.col(c) for c in preset.FEATURES
        ], "sex", F.col("sex_num").cast("int"),
    )


def clean_training_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaning job: sex columns, caps, medians fitted on the capped training file, fill both files.

    Writes the cleaned training and scoring tables and a summary (row
    counts, medians, caps); returns both cleaned files with ``dataset``.
    """
    out = _out(spark, out_dir, "clean")
    train = _applicants(spark, tables_dir)
    test = _applicants(spark, tables_dir, "test_applicants")
    med_table = prepare.fit_medians(train)
    medians = prepare.medians_dict(med_table)
    tr = _write(clean_file(train, medians, preset.SEX_SEED_TRAIN, "train"), f"{out}/train_clean")
    te = _write(clean_file(test, medians, preset.SEX_SEED_TEST, "test"), f"{out}/test_clean")
    counts = {"train_rows": tr.count(), "test_rows": te.count()}
    _write_json_rows(spark, [{**counts, "medians": medians, "caps": {k: list(v) for k, v in preset.CAPS.items()}}],
                     f"{out}/cleaning_summary")
    return tr.unionByName(te).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- preparation


def _state_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["feature"], i, r.get("median"), r.get("lo"), r.get("hi"), bool(r.get("log1p")), r["mean"], r["scale"])
         for i, r in enumerate(rows)],
        "feature string, position int, median double, lo double, hi double, log1p boolean, mean double, scale double",
    )


def prepare_scaled_v1(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """First-generation preparation: features and label, stratified split, standardize.

    The scaler is fitted on the training split only.  Writes both splits and
    the scaler; returns ``(split, id, label, features...)``.
    """
    out = _out(spark, out_dir, "prepare-v1")
    a = _applicants(spark, tables_dir)
    feats = list(preset.FEATURES)
    split = prepare.stratified_split(a.select("id", "label", *feats))
    split = _write(split, f"{out}/split")
    scaler = prepare.fit_scaler(split.where(F.col("split") == "train"), feats)
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in scaler.collect()}
    _write(scaler, f"{out}/scaler")
    scaled = prepare.standardize(split.select("split", "id", "label", *feats), stats)
    return _write(scaled, f"{out}/prepared", partition_by=["split"]).select("split", "id", "label", *feats)


def fit_prepare_v2(split: DataFrame, medians: dict, features: Sequence[str] = preset.MODEL_FEATURES) -> list[dict]:
    """Fit the second-generation transform on the training split.

    Winsor bounds (p1, p99) of the skewed columns, then mean and population
    std after clipping and log1p.  Returns one state row per feature.
    """
    train = split.where(F.col("split") == "train")
    bounds = {r["feature"]: (r["lo"], r["hi"]) for r in prepare.fit_winsor(train).collect()}
    rows = [{"feature": f, "median": medians.get(f), "lo": bounds.get(f, (None, None))[0],
             "hi": bounds.get(f, (None, None))[1], "log1p": f in preset.LOG_COLUMNS, "mean": 0.0, "scale": 1.0}
            for f in features]
    clipped = prepare.winsorize(train.select(*features), {f: b for f, b in bounds.items() if b[0] is not None})
    logged = prepare.log_transform(clipped, preset.LOG_COLUMNS)
    stats = {r["feature"]: (r["mean"], r["scale"]) for r in prepare.fit_scaler(logged, features).collect()}
    for r in rows:
        r["mean"], r["scale"] = stats[r["feature"]]
        if r["mean"] is None:
            r["mean"], r["scale"] = 0.0, 1.0
    return rows


# Rows per training shard before another shard is added.
ROWS_PER_SHARD = 1_000_000


def shard_count(spark: SparkSession, rows: int) -> int:
    """Training shards: at least the cluster's parallelism, one more per million rows."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_SHARD))


def prepared_v2(spark: SparkSession, tables_dir: str, out: str) -> tuple[DataFrame, list[dict]]:
    """Clean, split and fit the v2 transform on the training file; returns the written prepared splits and the state."""
    train = _applicants(spark, tables_dir)
    base = prepare.random_category(train, preset.SEX_SEED_TRAIN)
    base = base.withColumn("sex_num", prepare.encode_binary(F.col("sex"))).drop("sex")
    return prepare_splits(base, prepare.medians_dict(prepare.fit_medians(train)), out)


def prepare_splits(base: DataFrame, medians: dict, out: str) -> tuple[DataFrame, list[dict]]:
    """Split raw rows that have ``sex_num``, fit the v2 transform on the training part and apply it to both.

    The prepared table is dealt out evenly into training shards, so repeated
    lines or a hot id never pile into one shard, and every epoch reads the
    same partitions.
    """
    spark = base.sparkSession
    # Drawn from the raw values, as every other job does.
    split = prepare.impute(prepare.cap_values(prepare.stratified_split(base)), medians).select("split", "id", "label", *preset.MODEL_FEATURES)
    split = _write(split, f"{out}/split")
    state = fit_prepare_v2(split, medians)
    _write(_state_table(spark, state), f"{out}/state")
    x = prepare.fitted_transform(split, state, caps={}, keep=("split", "label"))
    shards = shard_count(spark, split.count())
    prepared = _write(x.repartition(shards), f"{out}/prepared", partition_by=["split"])
    return prepared.select("split", "id", "label", *preset.MODEL_FEATURES), state


def prepare_features_v2(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Second-generation preparation: split, fit winsor bounds and scaler on training rows, transform.

    Writes the preprocessing state and both prepared splits; returns the
    prepared rows ``(split, id, label, features...)``.
    """
    prepared, _ = prepared_v2(spark, tables_dir, _out(spark, out_dir, "prepare-v2"))
    return prepared


# ---------------------------------------------------------------- reports


def outlier_correlation_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tail quantiles, severe flags, both correlation matrices with the sex column, target ranking.

    Returns ``(method, feature, corr, rank)``: each feature's correlation
    with the label, ranked among all eleven features of the matrices.
    """
    out = _out(spark, out_dir, "outliers")
    a = _applicants(spark, tables_dir)
    tails = _write(profile.tail_quantiles(a), f"{out}/tail_quantiles")
    _write(profile.severe_outliers(a, tails=tails), f"{out}/severe_outliers")
    cols = [*preset.PROFILE_COLUMNS, "sex_num"]
    # Drawing the sex deals all lines out anew, so it is done once for both matrices.
    a = prepare.random_category(a, preset.SEX_SEED_TRAIN).withColumn("sex_num", prepare.encode_binary(F.col("sex")))
    a = _write(a.select(*cols), f"{out}/lines")
    parts = []
    for method, fn in (("pearson", correlation.corr_pearson), ("spearman", correlation.corr_spearman)):
        m = _write(fn(a, cols), f"{out}/corr_{method}")
        parts.append(m.where((F.col("col_a") == preset.LABEL) & (F.col("col_b") != preset.LABEL)).select(
            F.lit(method).alias("method"), F.col("col_b").alias("feature"), "corr"))
    ranked = parts[0].unionByName(parts[1])
    from pyspark.sql import Window

    # Eleven rows per method.
    w = Window.partitionBy("method").orderBy(F.abs("corr").desc_nulls_last(), F.col("feature"))
    ranked = ranked.withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = _write(ranked, f"{out}/target_correlation")
    return ranked.where(F.col("feature") != "sex_num").select("method", "feature", "corr", "rank")


def explore_training_file(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exploration: shapes and missing values of both files, plus summaries of the training file.

    Side outputs: describe table, class counts, 30-bin age histogram with
    its density curve, Pearson matrix.  Returns per file and column the
    row count, missing count and whether the other file has the column.
    """
    out = _out(spark, out_dir, "explore")
    train = read_table(spark, tables_dir, "applicants")
    clean = _applicants(spark, tables_dir)
    _write(profile.describe_columns(clean, list(preset.PROFILE_COLUMNS)), f"{out}/describe")
    _write(profile.class_counts(train), f"{out}/class_counts")
    _write(profile.histogram(train, "age", 30), f"{out}/age_histogram")
    _write(profile.density(train, "age", 200, 30), f"{out}/age_density")
    _write(correlation.corr_pearson(clean), f"{out}/corr_pearson")
    return _write(profile.explore_columns(*(spark.read.parquet(table_path(tables_dir, t)) for t in ("applicants", "test_applicants"))), f"{out}/columns")


# ---------------------------------------------------------------- registered-model jobs


def _model(spark, tables_dir, run_id=None, stage="prod") -> scoring.Model:
    tables = [read_table(spark, tables_dir, n) for n in ("model_registry", "model_state", "model_weights")]
    return scoring.load_model(*tables, run_id=run_id, stage=stage)


def threshold_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score labelled rows, build both curves, pick the best-F1 threshold, report both thresholds.

    The scored rows are written once and read back, so the model runs once
    however many metrics follow.  The chosen threshold is stored with a copy
    of the model's registry row.
    """
    out = _out(spark, out_dir, "threshold-report")
    model = _model(spark, tables_dir)
    rows = _applicants(spark, tables_dir, "test_applicants").where(F.col("label").isNotNull())
    scored = _write(scoring.score_rows(rows, model, keep=("label",)).select("id", "label", F.col("prob").alias("p")),
                    f"{out}/scored")
    _write(evaluate.roc_curve(scored), f"{out}/roc_curve")
    _write(evaluate.pr_curve(scored), f"{out}/pr_curve")
    best = evaluate.best_f1_threshold(scored).first()
    t_best = float(best["threshold"]) if best is not None else preset.DEFAULT_THRESHOLD
    auc = evaluate.roc_auc(scored).first()["auc"]
    preds = scored.select(
        "id", F.col("label").alias("y_true"), F.col("p").alias("y_prob"),
        evaluate.decide(F.col("p"), 0.5).alias("y_pred_thr_0_5"), evaluate.decide(F.col("p"), t_best).alias("y_pred_best_f1"),
    )
    _write(preds, f"{out}/predictions")
    reg = dict(model.registry_row)
    reg["threshold"] = t_best
    spark.createDataFrame([reg], read_table(spark, tables_dir, "model_registry").schema).write.mode(
        "overwrite").parquet(f"{out}/model_registry")
    parts = []
    for kind, t in (("default", 0.5), ("best_f1", t_best)):
        m = evaluate.threshold_metrics(scored, t)
        parts.append(m.select(F.lit(kind).alias("kind"), "threshold", "accuracy", "precision", "recall", "f1",
                              F.lit(auc).cast("double").alias("roc_auc")))
    return parts[0].unionByName(parts[1])


def predict_and_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None, run_id: str | None = None,
                       threshold: float = 0.5) -> DataFrame:
    """Score the validation split and the scoring file with a model's stored transform; write metrics.

    Metrics (accuracy, precision, recall, f1, roc_auc, threshold) are
    computed per dataset over labelled rows and skipped for a dataset
    without any.  Returns the scoring-file predictions.
    """
    out = _out(spark, out_dir, "export")
    model = _model(spark, tables_dir, run_id)
    scoring.check_width(model, len(model.feature_order))
    train = _applicants(spark, tables_dir)
    val = prepare.stratified_split(train).where(F.col("split") == "validation").drop("split")
    test = _applicants(spark, tables_dir, "test_applicants")
    written = {}
    for name, df in (("validation", val), ("test", test)):
        s = scoring.score_rows(df, model, keep=("label",))
        y = F.coalesce(F.col("label"), F.lit(-1)).cast("int")
        preds = s.select(F.lit(name).alias("dataset"), "id", y.alias("y_true"), F.col("prob").alias("y_prob"),
                         F.when(F.col("prob") >= F.lit(threshold), 1).otherwise(0).alias("y_pred"))
        written[name] = _write(preds, f"{out}/predictions_{name}")
        written[name].write.mode("overwrite").option("header", True).csv(f"{out}/predictions_{name}_csv")
    metric_rows = []
    for name, preds in written.items():
        lab = preds.where(F.col("y_true") >= 0).select(F.col("y_true").alias("label"), F.col("y_prob").alias("p"))
        if lab.isEmpty():
            continue
        m = evaluate.threshold_metrics(lab, threshold).first()
        auc = evaluate.roc_auc(lab).first()["auc"]
        metric_rows.append((name, m["accuracy"], m["precision"], m["recall"], m["f1"], auc, float(threshold)))
    spark.createDataFrame(metric_rows, "dataset string, accuracy double, precision double, recall double, f1 double, "
                                       "roc_auc double, threshold double").write.mode("overwrite").parquet(f"{out}/metrics")
    return written["test"]


def save_fitted_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Store a model's registry row, state and weights, reload them and check they are unchanged."""
    out = _out(spark, out_dir, "fitted-state")
    reg_t = read_table(spark, tables_dir, "model_registry")
    reg = scoring.resolve_run_id(reg_t, run_id, "prod")
    rid = reg["run_id"]
    parts = {
        "model_registry": reg_t.where(F.col("run_id") == rid),
        "model_state": read_table(spark, tables_dir, "model_state").where(F.col("run_id") == rid).dropDuplicates(),
        "model_weights": read_table(spark, tables_dir, "model_weights").where(F.col("run_id") == rid).dropDuplicates(),
    }
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        back = spark.read.parquet(f"{out}/{name}")
        # Model tables are small and fixed in size; compare them exactly.
        if back.exceptAll(df).count() or df.exceptAll(back).count():
            raise ValueError(f"reloaded {name} differs from the stored model {rid!r}")
    model = scoring.load_model(*(spark.read.parquet(f"{out}/{n}") for n in parts), run_id=rid)
    state = spark.read.parquet(f"{out}/model_state")
    return state.select("run_id", "feature", "position", "median", "lo", "hi", "log1p", "mean", "scale",
                        F.lit(model.threshold).alias("threshold"))


def score_upload_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       log_dir: str | None = None) -> DataFrame:
    """Serving job: align, zero-fill, standardize, score, decide; write predictions and append the log.

    The plan is one narrow stage (no shuffle) up to the writes; per-upload
    summaries and bucket counts are the only aggregates.
    """
    from riskloom.plans.queries import bucket_counts

    out = _out(spark, out_dir, "serve")
    model = _model(spark, tables_dir)
    uploads = read_table(spark, tables_dir, "score_uploads")
    scored = scoring.serve_scores(uploads, model, keep_inputs=True)
    preds = _write(scored, f"{out}/predictions")
    append_log(preds, model.feature_order, log_dir or f"{out}/inference_log")
    summary = preds.groupBy("upload_id").agg(F.count(F.lit(1)).alias("total"),
                                             F.count_if(F.col("prediction") == 1).alias("risky"))
    _write(summary.withColumn("not_risky", F.col("total") - F.col("risky")), f"{out}/batch_summary")
    _write(bucket_counts(preds, "upload_id"), f"{out}/score_buckets")
    return preds.select("upload_id", "row_no", "id", "prob_default", "prediction", "threshold")


def append_log(scored: DataFrame, feature_order: Sequence[str], log_dir: str,
               when: _dt.datetime | None = None) -> DataFrame:
    """Append scored rows to the inference log, partitioned by date, one timestamp per call."""
    ts = (when or _dt.datetime.now()).replace(microsecond=0)
    rows = scoring.inference_log_rows(scored, feature_order, F.lit(ts))
    rows = rows.withColumn("date", F.substring("timestamp", 1, 10))
    rows.write.mode("append").partitionBy("date").parquet(log_dir)
    return rows


def append_inference_log(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Score the uploads and append them to an inference log; returns the rows of this call."""
    log = _out(spark, log_dir, "inference-log")
    model = _model(spark, tables_dir)
    uploads = read_table(spark, tables_dir, "score_uploads")
    scored = _write(scoring.serve_scores(uploads, model, keep_inputs=True), scratch_path(spark, "scored-uploads"))
    return append_log(scored, model.feature_order, log).drop("date")


def correct_logged_decisions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the inference log again with the transform that training used, and decide by the production threshold.

    The serving path only standardizes.  Returns every log row as it is plus
    ``new_prob`` and ``new_prediction``, read back from a table of its own.
    Missing values were logged as 0 and stay 0.
    """
    model = _model(spark, tables_dir)
    log = read_table(spark, tables_dir, "inference_log")
    # The last bits of a matrix product depend on a row's place in its batch; equal rows must get equal scores.
    prob = F.round(scoring.sigmoid(scoring.logit_column(spark, model, prepare.fitted_columns(log, model.state))), 12)
    scored = log.select("*", prob.alias("new_prob"))
    return _write(scored.withColumn("new_prediction", evaluate.decide(F.col("new_prob"), model.threshold)), f"{_out(spark, out_dir, 'corrected-log')}/inference_log")


def calibrate_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Real default rates for the production model's scores of the scoring file.

    Class weighting inflates the scores.  Writes the fitted function
    (``default_rates``: the rate from each score on) and returns ``id, prob, pd``
    for every line; ``pd`` is NULL if no line is labelled.
    """
    out = _out(spark, out_dir, "calibration")
    scored = scoring.score_rows(_applicants(spark, tables_dir, "test_applicants"), _model(spark, tables_dir), keep=("label",))
    scored = _write(scored.select("id", "label", F.round("prob", calibration.SCORE_DECIMALS).alias("prob")), f"{out}/scores")
    rates = _write(calibration.fit_default_rates(scored), f"{out}/default_rates")
    return scored.select("id", "prob", calibration.default_rate(rates, F.col("prob")).alias("pd"))
