"""Ready-made queries over a folder of tables, one function per question.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame; whole jobs that
write outputs take an optional output folder and otherwise write under the
session's shared checkpoint folder.  Defaults follow the credit preset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import preset
from riskloom.operators import correlation, evaluate, prepare, profile, scoring
from riskloom.sources.tables import read_table, table_path

PROD = "prod"


def _t(spark: SparkSession, d: str, name: str, **kw) -> DataFrame:
    return read_table(spark, d, name, **kw)


def _applicants(spark, d, name="applicants", **kw) -> DataFrame:
    return _t(spark, d, name, nan_as_null=True, **kw)


def _labelled(spark, d, name="applicants") -> DataFrame:
    return _applicants(spark, d, name).where(F.col(preset.LABEL).isNotNull())


def prod_model(spark: SparkSession, d: str, run_id: str | None = None, need_weights: bool = True) -> scoring.Model:
    return scoring.load_model(_t(spark, d, "model_registry"), _t(spark, d, "model_state"),
                              _t(spark, d, "model_weights"), run_id=run_id, stage=PROD, need_weights=need_weights)


def _rule_scored(spark, d) -> DataFrame:
    return _labelled(spark, d).select(preset.LABEL, evaluate.rule_score().alias("p"))


# ---------------------------------------------------------------- scans and row transforms


def scan_applicants(spark: SparkSession, d: str) -> DataFrame:
    """The raw training file under its declared types, NaN read as NULL, every line kept."""
    return _applicants(spark, d)


def select_features(spark: SparkSession, d: str, features=preset.FEATURES) -> DataFrame:
    """``id``, integer label and the listed raw features in order."""
    return prepare.select_features(_t(spark, d, "applicants"), features)


def select_numeric(spark: SparkSession, d: str) -> DataFrame:
    """Numeric columns of the uploads that are in the profiling list, in its order."""
    return prepare.select_numeric(_t(spark, d, "score_uploads"))


def cap_values(spark: SparkSession, d: str) -> DataFrame:
    """Applicant features under the preset's one-sided caps; NULL stays NULL."""
    a = _applicants(spark, d).drop(preset.LABEL)
    return prepare.cap_values(a)


def fit_medians(spark: SparkSession, d: str) -> DataFrame:
    """Exact medians of capped income and dependents over the training file."""
    return prepare.fit_medians(_applicants(spark, d))


def approx_fit_medians(spark: SparkSession, d: str) -> DataFrame:
    """Sketch medians of capped income and dependents, exact counts."""
    return prepare.approx_fit_medians(_applicants(spark, d))


def impute_medians(spark: SparkSession, d: str) -> DataFrame:
    """Scoring-file income and dependents, capped and filled with training medians."""
    med = prepare.medians_dict(prepare.fit_medians(_applicants(spark, d)))
    test = prepare.cap_values(_applicants(spark, d, "test_applicants").select("id", *preset.IMPUTE_COLUMNS))
    filled = prepare.impute(test, med)
    return filled.select("id", *[F.col(c).cast("double").alias(c) for c in preset.IMPUTE_COLUMNS])


def random_category(spark: SparkSession, d: str, seed: int = preset.SEX_SEED_TRAIN) -> DataFrame:
    """A synthetic male/female column per applicant line, drawn by id, seed and number of the repeat."""
    return prepare.random_category(_t(spark, d, "applicants").select("id"), seed)


def encode_binary(spark: SparkSession, d: str) -> DataFrame:
    """The serving path's 0/1 sex input of every uploaded row."""
    u = _t(spark, d, "score_uploads")
    return u.select("upload_id", "row_no", prepare.upload_sex_num().alias("sex_num_out"))


def labelled_rows(spark: SparkSession, d: str) -> DataFrame:
    """Scoring-file labels with unknown ones as -1, and which rows count for metrics."""
    return prepare.labelled_rows(_t(spark, d, "test_applicants"))


def align_columns(spark: SparkSession, d: str) -> DataFrame:
    """Uploaded rows in the production model's feature order, absent features 0.0."""
    model = prod_model(spark, d, need_weights=False)
    return scoring.align_columns(_t(spark, d, "score_uploads"), model.feature_order)


def sanitize_features(spark: SparkSession, d: str) -> DataFrame:
    """Uploaded features with NULL, NaN and infinities replaced by 0.0."""
    return scoring.sanitize(_t(spark, d, "score_uploads"), preset.FEATURES, keys=("upload_id", "row_no"))


def winsorize(spark: SparkSession, d: str) -> DataFrame:
    """Applicant features clipped to the production model's stored bounds."""
    model = prod_model(spark, d, need_weights=False)
    bounds = {r["feature"]: (r["lo"], r["hi"]) for r in model.state if r["lo"] is not None and r["hi"] is not None}
    cols = [f for f in model.feature_order if f in bounds and f in preset.FEATURES]
    a = _applicants(spark, d).select("id", *cols)
    return prepare.winsorize(a, bounds)


def log_transform(spark: SparkSession, d: str) -> DataFrame:
    """``ln(1 + max(x, 0))`` of the skewed applicant columns."""
    a = _applicants(spark, d).select("id", *preset.LOG_COLUMNS)
    return prepare.log_transform(a, preset.LOG_COLUMNS)


def standardize(spark: SparkSession, d: str) -> DataFrame:
    """Raw applicant features standardized with the production model's statistics."""
    model = prod_model(spark, d, need_weights=False)
    stats = model.stats()
    a = _applicants(spark, d).select("id", *preset.FEATURES)
    return prepare.standardize(a, {f: stats[f] for f in preset.FEATURES if f in stats})


def apply_fitted_state(spark: SparkSession, d: str, run_id: str | None = None) -> DataFrame:
    """Scoring rows turned into model inputs with a registered model's stored transform."""
    model = prod_model(spark, d, run_id, need_weights=False)
    return scoring.model_inputs(_applicants(spark, d, "test_applicants"), model)


def assemble_features(spark: SparkSession, d: str, run_id: str | None = None) -> DataFrame:
    """Model inputs packed as ``array<float>``, width checked against layer 0."""
    model = prod_model(spark, d, run_id)
    return scoring.assemble_features(_applicants(spark, d, "test_applicants"), model)


# ---------------------------------------------------------------- profiles


def table_shape(spark: SparkSession, d: str) -> DataFrame:
    """Rows and columns of the raw training file."""
    return profile.table_shape(_t(spark, d, "applicants"))


def null_counts(spark: SparkSession, d: str) -> DataFrame:
    """Missing values per column of the raw training file."""
    return profile.null_counts(_t(spark, d, "applicants"))


def describe_columns(spark: SparkSession, d: str) -> DataFrame:
    """Count, mean, std, min, quartiles, max of label and the features."""
    return profile.describe_columns(_applicants(spark, d), list(preset.PROFILE_COLUMNS))


def class_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows per label value of the training file."""
    return profile.class_counts(_t(spark, d, "applicants"))


def histogram(spark: SparkSession, d: str) -> DataFrame:
    """Thirty equal-width bins of applicant age."""
    return profile.histogram(_t(spark, d, "applicants"), "age", 30)


def density(spark: SparkSession, d: str) -> DataFrame:
    """Kernel density of applicant age on 200 points, scaled to the histogram."""
    return profile.density(_t(spark, d, "applicants"), "age", 200, 30)


def tail_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Exact p1 and p99 of the outlier-prone columns."""
    return profile.tail_quantiles(_applicants(spark, d))


def approx_tail_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Sketch p1 and p99 of the outlier-prone columns."""
    return profile.approx_tail_quantiles(_applicants(spark, d))


def severe_outliers(spark: SparkSession, d: str) -> DataFrame:
    """Columns whose maximum exceeds five times their p99."""
    return profile.severe_outliers(_applicants(spark, d))


def compare_tables(spark: SparkSession, d: str) -> DataFrame:
    """Training and scoring files side by side: columns, types, missing counts."""
    return profile.compare_tables(*(spark.read.parquet(table_path(d, t)) for t in ("applicants", "test_applicants")))


def preview_rows(spark: SparkSession, d: str) -> DataFrame:
    """The five lowest-id rows of the training file."""
    return profile.preview_rows(_applicants(spark, d), 5)


# ---------------------------------------------------------------- correlation


def corr_pearson(spark: SparkSession, d: str) -> DataFrame:
    """Pairwise Pearson correlation of label and the ten features."""
    return correlation.corr_pearson(_applicants(spark, d))


def corr_spearman(spark: SparkSession, d: str) -> DataFrame:
    """Pairwise Spearman correlation, ranked again per pair."""
    return correlation.corr_spearman(_applicants(spark, d))


def target_correlation(spark: SparkSession, d: str) -> DataFrame:
    """Features ranked by absolute correlation with the label, both methods."""
    return correlation.target_correlation(_applicants(spark, d))


# ---------------------------------------------------------------- fitted statistics


def stratified_split(spark: SparkSession, d: str) -> DataFrame:
    """Seeded 80/20 split of labelled lines with exact class quotas."""
    a = _applicants(spark, d)
    return prepare.stratified_split(a).select("id", "label", "split")


def split_class_sizes(spark: SparkSession, d: str) -> DataFrame:
    """Rows per split and label after the stratified split."""
    a = _applicants(spark, d)
    return prepare.split_class_sizes(prepare.stratified_split(a).select("label", "split"))


def fit_winsor(spark: SparkSession, d: str) -> DataFrame:
    """p1/p99 winsor bounds of the skewed columns on capped labelled lines."""
    return prepare.fit_winsor(prepare.cap_values(_labelled(spark, d)))


def fit_scaler(spark: SparkSession, d: str) -> DataFrame:
    """Mean and population std of the raw features over labelled lines."""
    return prepare.fit_scaler(_labelled(spark, d))


def class_weight(spark: SparkSession, d: str) -> DataFrame:
    """Negatives, positives and the positive-class weight."""
    return prepare.class_weight(_labelled(spark, d))


# ---------------------------------------------------------------- evaluation with the rule score


def threshold_metrics(spark: SparkSession, d: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and ratios of the rule score at a threshold."""
    return evaluate.threshold_metrics(_rule_scored(spark, d), threshold)


def threshold_sweep(spark: SparkSession, d: str, steps: int = 100) -> DataFrame:
    """Confusion counts and ratios of the rule score at every threshold k/100."""
    return evaluate.threshold_sweep(_rule_scored(spark, d), steps)


def roc_auc(spark: SparkSession, d: str) -> DataFrame:
    """Exact AUC of the rule score."""
    return evaluate.roc_auc(_rule_scored(spark, d))


def approx_roc_auc(spark: SparkSession, d: str) -> DataFrame:
    """Binned AUC of the rule score with bounded error."""
    return evaluate.approx_roc_auc(_rule_scored(spark, d))


def roc_curve(spark: SparkSession, d: str) -> DataFrame:
    """ROC point table of the rule score."""
    return evaluate.roc_curve(_rule_scored(spark, d))


def pr_curve(spark: SparkSession, d: str) -> DataFrame:
    """Precision-recall point table of the rule score."""
    return evaluate.pr_curve(_rule_scored(spark, d))


def best_f1_threshold(spark: SparkSession, d: str) -> DataFrame:
    """The best-F1 threshold of the rule score."""
    return evaluate.best_f1_threshold(_rule_scored(spark, d))


# ---------------------------------------------------------------- registered-model scoring


def score_rows(spark: SparkSession, d: str, run_id: str | None = None) -> DataFrame:
    """Probability of default of each scoring line from a registered model."""
    model = prod_model(spark, d, run_id)
    return scoring.score_rows(_applicants(spark, d, "test_applicants"), model).select("id", "prob")


def decide(spark: SparkSession, d: str, threshold: float | None = None) -> DataFrame:
    """Scores and inclusive 0/1 decisions at the model's stored threshold."""
    model = prod_model(spark, d)
    t = model.threshold if threshold is None else float(threshold)
    s = scoring.score_rows(_applicants(spark, d, "test_applicants"), model)
    return s.select("id", "prob", F.lit(t).alias("threshold"), evaluate.decide(F.col("prob"), t).alias("prediction"))


def weighted_log_loss(spark: SparkSession, d: str) -> DataFrame:
    """Class-weighted log loss of the production model on labelled scoring lines."""
    w = prepare.class_weight(_labelled(spark, d)).first()["pos_weight"]
    model = prod_model(spark, d)
    test = _labelled(spark, d, "test_applicants")
    s = scoring.score_rows(test, model, keep=(preset.LABEL,))
    return evaluate.weighted_log_loss(s, w)


def risk_band(spark: SparkSession, d: str) -> DataFrame:
    """Low, medium or high band of every logged score."""
    log = _t(spark, d, "inference_log")
    return log.select("timestamp", "prob_default", evaluate.risk_band(F.col("prob_default")).alias("band"))


def _served(spark, d) -> DataFrame:
    return scoring.serve_scores(_t(spark, d, "score_uploads"), prod_model(spark, d))


def batch_summary(spark: SparkSession, d: str) -> DataFrame:
    """Total, risky and not-risky rows per uploaded file."""
    s = _served(spark, d)
    agg = s.groupBy("upload_id").agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("prediction") == 1).alias("risky"))
    return agg.select("upload_id", "total", "risky", (F.col("total") - F.col("risky")).alias("not_risky"))


def bucket_counts(scored: DataFrame, keys, prob: str = "prob_default") -> DataFrame:
    """Rows per key in the five right-closed buckets, empty buckets kept.

    One aggregate with a count per bucket, then the five counts are
    unpivoted; no join with a key grid is needed.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    edges = preset.SCORE_BUCKET_EDGES
    b = evaluate.score_bucket(F.col(prob))
    per = scored.groupBy(*keys).agg(*[F.count_if(b == k).alias(f"_b{k}") for k in range(1, len(edges))])
    return per.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(k).alias("bucket"), F.lit(float(edges[k - 1])).alias("lo"), F.lit(float(edges[k])).alias("hi"),
                 F.col(f"_b{k}").alias("rows"))
        for k in range(1, len(edges))
    ])).alias("r")).select(*keys, "r.*")


def score_buckets(spark: SparkSession, d: str) -> DataFrame:
    """Per upload, rows in each of five right-closed probability buckets."""
    return bucket_counts(_served(spark, d), "upload_id")


def validate_uploads(spark: SparkSession, d: str) -> DataFrame:
    """Per uploaded file: missing and extra columns, bad values, unreadable sex."""
    reg = scoring.resolve_run_id(_t(spark, d, "model_registry"), None, PROD)
    return scoring.validate_uploads(_t(spark, d, "score_uploads"), list(reg["feature_order"]))


# ---------------------------------------------------------------- inference log monitoring


def inference_log_daily(spark: SparkSession, d: str) -> DataFrame:
    """Rows, calls, risky share and mean score per day and threshold."""
    log = _t(spark, d, "inference_log")
    day = F.to_date(F.substring("timestamp", 1, 10))
    agg = log.groupBy(day.alias("day"), "threshold").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("timestamp").alias("calls"),
        F.count_if(F.col("prediction") == 1).alias("risky"), F.avg("prob_default").alias("mean_prob"),
    )
    return agg.select("day", "threshold", "rows", "calls", "risky",
                      (F.col("risky") / F.col("rows")).alias("risky_share"), "mean_prob")


# ---------------------------------------------------------------- run store

