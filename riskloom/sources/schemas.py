"""Declared schemas of the tables the jobs read."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


APPLICANT_FIELDS = (
    ("id", LongType()),
    ("label", IntegerType()),
    ("utilization", DoubleType()),
    ("age", LongType()),
    ("late_30_59", LongType()),
    ("debt_ratio", DoubleType()),
    ("income", DoubleType()),
    ("open_lines", LongType()),
    ("late_90", LongType()),
    ("real_estate", LongType()),
    ("late_60_89", LongType()),
    ("dependents", LongType()),
)
APPLICANTS = _s(*APPLICANT_FIELDS)

SCORE_UPLOADS = _s(
    ("upload_id", LongType()),
    ("row_no", IntegerType()),
    ("uploaded_at", TimestampNTZType()),
    ("present", ArrayType(StringType())),
    *APPLICANT_FIELDS[:1],
    *APPLICANT_FIELDS[2:],
    ("sex", StringType()),
    ("sex_num", IntegerType()),
    ("label", IntegerType()),
    ("note", StringType()),
)

INFERENCE_LOG = _s(
    *[(n, DoubleType()) for n in (
        "utilization", "age", "late_30_59", "debt_ratio", "income", "open_lines",
        "late_90", "real_estate", "late_60_89", "dependents", "sex_num",
    )],
    ("prob_default", DoubleType()),
    ("prediction", IntegerType()),
    ("threshold", DoubleType()),
    ("timestamp", StringType()),
)

EXPERIMENTS = _s(
    ("experiment_id", StringType()),
    ("name", StringType()),
    ("artifact_location", StringType()),
    ("lifecycle_stage", StringType()),
    ("creation_time", TimestampNTZType()),
)

RUNS = _s(
    ("run_id", StringType()),
    ("experiment_id", StringType()),
    ("run_name", StringType()),
    ("status", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("user_id", StringType()),
    ("params", MapType(StringType(), StringType())),
    ("tags", MapType(StringType(), StringType())),
)

RUN_METRICS = _s(
    ("run_id", StringType()),
    ("key", StringType()),
    ("value", DoubleType()),
    ("step", LongType()),
    ("timestamp", TimestampNTZType()),
)

MODEL_REGISTRY = _s(
    ("run_id", StringType()),
    ("version", IntegerType()),
    ("stage", StringType()),
    ("threshold", DoubleType()),
    ("feature_order", ArrayType(StringType())),
    ("registered_at", TimestampNTZType()),
)

MODEL_STATE = _s(
    ("run_id", StringType()),
    ("feature", StringType()),
    ("position", IntegerType()),
    ("median", DoubleType()),
    ("lo", DoubleType()),
    ("hi", DoubleType()),
    ("log1p", BooleanType()),
    ("mean", DoubleType()),
    ("scale", DoubleType()),
)

MODEL_WEIGHTS = _s(
    ("run_id", StringType()),
    ("layer", IntegerType()),
    ("name", StringType()),
    ("shape", ArrayType(IntegerType())),
    ("values", ArrayType(FloatType())),
)

TABLES = {
    "applicants": APPLICANTS,
    "test_applicants": APPLICANTS,
    "score_uploads": SCORE_UPLOADS,
    "inference_log": INFERENCE_LOG,
    "experiments": EXPERIMENTS,
    "runs": RUNS,
    "run_metrics": RUN_METRICS,
    "model_registry": MODEL_REGISTRY,
    "model_state": MODEL_STATE,
    "model_weights": MODEL_WEIGHTS,
}
