"""Reports on registered models: reasons for a decline, the weight of each feature, and models side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import preset
from riskloom.functions.columns import clean_col, finite_or_zero, safe_ratio, standardize
from riskloom.functions.ordered import cut_points, running_totals
from riskloom.operators import prepare, scoring
from riskloom.plans.jobs import _applicants, _model
from riskloom.sources.tables import read_table


def _with_neutralized(rows: DataFrame, model: scoring.Model, keep: Sequence[Column]) -> DataFrame:
    """``keep`` and ``z``: the row's logit, then its logit with each feature at its training mean."""
    inputs = prepare.fitted_columns(rows, model.state)
    return rows.select(*keep, scoring.neutralized_logits(rows.sparkSession, model, inputs).alias("z"))


def decline_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every applicant at or above the production threshold, the features that raised the score, strongest first.

    The effect of a feature is the logit less the logit with that feature at
    its training mean.  Features that the file lacks are never reasons.  Every
    line is explained by itself, in one pass without a shuffle.
    """
    model = _model(spark, tables_dir)
    rows = _applicants(spark, tables_dir, "test_applicants")
    own = [(i, f) for i, f in enumerate(model.feature_order) if f in rows.columns]
    values = F.array(*[clean_col(rows, f).cast("double") for _, f in own]).alias("values")
    scored = _with_neutralized(rows, model, ["id", values]).withColumn("prob", scoring.sigmoid(F.col("z")[0])).where(F.col("prob") >= model.threshold)
    effects = F.array(*[F.struct((F.col("z")[i + 1] - F.col("z")[0]).alias("lowered_by"), F.lit(i).alias("position"), F.lit(f).alias("feature"), F.col("values")[k].alias("value"))
                        for k, (i, f) in enumerate(own)])
    reasons = F.array_sort(F.filter(effects, lambda e: e.lowered_by < 0))
    return scored.select("id", "prob", F.posexplode(reasons).alias("at", "r")).select(
        "id", "prob", (F.col("at") + 1).cast("int").alias("rank"), "r.feature", "r.value", (-F.col("r.lowered_by")).alias("effect"))


def grouped_auc(counts: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """``keys, auc`` from the positives ``pos`` and negatives ``neg`` of every distinct score; ties count half, null without both classes."""
    below = running_totals(counts, keys, score, ["neg"])
    won = below.groupBy(*keys).agg(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("won"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return won.select(*keys, F.try_divide("won", F.col("p").cast("double") * F.col("n")).alias("auc"))


def _class_counts(label: Column) -> list[Column]:
    return [F.count_if(label == 1).alias("pos"), F.count_if(label == 0).alias("neg")]


def feature_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the production model's AUC falls when each feature is held at its training mean.

    Labelled lines are scored once for all features; distinct scores are counted
    per feature in one table, from which all AUCs come.
    """
    model = _model(spark, tables_dir)
    rows = _applicants(spark, tables_dir, "test_applicants").where("label is not null")
    scored = _with_neutralized(rows, model, ["label"])
    probs = F.transform("z", lambda z: scoring.sigmoid(z))
    cells = scored.select("label", probs.alias("probs")).select("label", F.col("probs")[0].alias("own"), F.posexplode("probs").alias("position", "prob"))
    counts = cells.groupBy("position", "prob").agg(*_class_counts(F.col("label")), F.sum(F.abs(F.col("own") - F.col("prob"))).alias("change"), F.count("*").alias("rows"))
    changes = counts.groupBy("position").agg((F.sum("change") / F.sum("rows")).alias("mean_change"))
    found = {r.position: r for r in grouped_auc(counts, ["position"], "prob").join(changes, "position").collect()}
    auc = found[0].auc if found else None
    # One row per model input.
    result = [(f, found[i].auc if found else None, found[i].mean_change if found else None) for i, f in enumerate(model.feature_order, 1)]
    result.sort(key=lambda r: (r[1] or 0.0, r[0]))
    return spark.createDataFrame([(rank, f, auc, without, change) for rank, (f, without, change) in enumerate(result, 1)],
                                 "rank int, feature string, auc double, auc_without double, mean_change double")


def compare_registered_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every registered model on the scoring file, and how many decisions it would change.

    All models score each line in one scan.  A registered model without state or
    weights is an error.
    """
    registry = read_table(spark, tables_dir, "model_registry")
    registered = registry.orderBy("version", "run_id").collect()
    models = [_model(spark, tables_dir, r.run_id) for r in registered]
    production = scoring.resolve_run_id(registry)["run_id"]
    rows = _applicants(spark, tables_dir, "test_applicants")
    scores = F.array(*[scoring.sigmoid(scoring.logit_column(spark, m, prepare.fitted_columns(rows, m.state))) for m in models])
    decided = lambda probs: F.array(*[probs[i] >= m.threshold for i, m in enumerate(models)])
    scored = rows.select("label", scores.alias("probs")).withColumn("risky", decided(F.col("probs")))
    at = [m.run_id for m in models].index(production)
    cells = scored.select("label", F.col("risky")[at].alias("now"), F.posexplode(F.arrays_zip("probs", "risky")).alias("model", "m")).select("label", "now", "model", "m.probs", "m.risky")
    counts = cells.groupBy("model", "probs", "risky").agg(*_class_counts(F.col("label")), F.count("label").alias("labelled"), F.count("*").alias("rows"),
                                                           F.count_if(F.col("now") != F.col("risky")).alias("changed"))
    hit = lambda c, risky=True: F.sum(F.when(F.col("risky") == risky, F.col(c)).otherwise(0))
    totals = counts.groupBy("model").agg(F.sum("labelled").alias("labelled"), hit("pos").alias("tp"), hit("neg").alias("fp"), hit("pos", False).alias("fn"), hit("neg", False).alias("tn"),
                                         hit("rows").alias("risky"), F.sum("changed").alias("changed"))
    names = spark.createDataFrame([(i, r.run_id, r.version, r.stage, m.threshold) for i, (r, m) in enumerate(zip(registered, models))],
                                  "model int, run_id string, version int, stage string, threshold double")
    tp, fp, fn, tn = (F.coalesce(c, F.lit(0)) for c in ("tp", "fp", "fn", "tn"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return names.join(totals, "model", "left").join(grouped_auc(counts, ["model"], "probs"), "model", "left").select(
        "run_id", "version", "stage", "threshold", count("labelled"), safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"), safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"), safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"), F.col("auc").alias("roc_auc"), count("risky"), count("changed"))


def sex_disparity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions and errors on uploaded rows by the applicant's sex, and how far the model's sex input moves scores.

    Rows are scored as the serving job does.  ``sex_effect`` is the mean change of
    the probability from female to male with all other inputs as they are.
    Sex is ``unknown`` where the file names none that can be read.
    """
    model = _model(spark, tables_dir)
    uploads = read_table(spark, tables_dir, "score_uploads")
    stats = model.stats()
    inputs = dict(zip(model.feature_order, map(finite_or_zero, scoring.aligned_upload_features(model.feature_order))))

    def prob(**given: float) -> Column:
        values = {f: F.lit(given[f]) if f in given else c for f, c in inputs.items()}
        return scoring.sigmoid(scoring.logit_column(spark, model, [standardize(c, *stats[f]) for f, c in values.items()]))

    number, text = F.col("sex_num"), F.col("sex")
    sex = F.when(F.array_contains("present", "sex_num"), F.when(number == 1, "male").when(number == 0, "female")).when(
        F.array_contains("present", "sex"), F.when(text.isin("male", "female"), text))
    scored = uploads.select(F.coalesce(sex, F.lit("unknown")).alias("sex"), "label", prob().alias("prob"), (prob(sex_num=1.0) - prob(sex_num=0.0)).alias("effect"))
    risky = (F.col("prob") >= F.lit(model.threshold)).cast("int")
    share = lambda flag, label: F.avg(F.when(F.col("label") == label, flag))
    return scored.groupBy("sex").agg(F.count("*").alias("rows"), F.avg(risky).alias("risky_share"), F.avg("prob").alias("mean_prob"),
                                     share(risky, 0).alias("false_alarm_share"), share(1 - risky, 1).alias("missed_share"), F.avg("effect").alias("sex_effect"))


# ---------------------------------------------------------------- drift

DRIFT_BINS = 10
LEAST_SHARE = 0.0001


def feature_drift(spark: SparkSession, tables_dir: str, features: Sequence[str] = preset.FEATURES) -> DataFrame:
    """Population stability index of each feature and month of the inference log against the training file.

    The bins are tenths of the training file.  Both tables are reduced to
    counts first: the training file per distinct value, the log per month and bin.
    """
    def values(df: DataFrame, *keys: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(clean_col(df, f).cast("double"), F.lit(0.0)).alias("v")) for f in features])
        return df.select(*keys, F.explode(cells).alias("c")).select(*keys, "c.feature", "c.v")

    trained = values(read_table(spark, tables_dir, "applicants")).groupBy("feature", "v").agg(F.count("*").alias("n"))
    cuts = cut_points(trained, "feature", "v", "n", DRIFT_BINS)
    limits = F.create_map(*[c for f in features for c in (F.lit(f), F.array(*[F.lit(v) for v in cuts.get(f, ())]).cast("array<double>"))])
    binned = F.size(F.filter(limits[F.col("feature")], lambda cut: cut < F.col("v"))).alias("bin")

    expected = trained.groupBy("feature", binned).agg(F.sum("n").alias("n"))
    log = read_table(spark, tables_dir, "inference_log").withColumn("month", F.trunc(F.to_date(F.substring("timestamp", 1, 10)), "month"))
    actual = values(log, "month").groupBy("month", "feature", binned).agg(F.count("*").alias("n"))
    # From here on: at most ten rows per feature and month.
    shares = lambda df, *keys: df.groupBy(*keys).agg(F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("by_bin"))
    both = shares(actual, "month", "feature").join(shares(expected, "feature").select("feature", F.col("rows").alias("e_rows"), F.col("by_bin").alias("e_by_bin")), "feature", "left")
    share = lambda by_bin, rows, b: F.greatest(F.coalesce(F.try_divide(F.try_element_at(by_bin, b).cast("double"), F.col(rows)), F.lit(0.0)), F.lit(LEAST_SHARE))
    term = lambda b: (share(F.col("by_bin"), "rows", b) - share(F.col("e_by_bin"), "e_rows", b)) * F.log(share(F.col("by_bin"), "rows", b) / share(F.col("e_by_bin"), "e_rows", b))
    psi = F.aggregate(F.transform(F.sequence(F.lit(0), F.size(limits[F.col("feature")])), term), F.lit(0.0), lambda a, b: a + b)
    return both.select("month", "feature", F.col("rows").cast("long"), psi.alias("psi"))
