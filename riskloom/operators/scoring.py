"""Registered models: lookup, stored state, and the dense forward pass.

A model is three small tables: its registry row (threshold, feature order),
its preprocessing rows (one per feature) and its dense-layer weights.  They
are bounded by the model's size, not by the data, so they are collected once
on the Spark driver and shipped to tasks as a broadcast variable.  Scoring is
a vectorized pandas UDF over Arrow batches: a row's score never depends on
other rows, and the plan has no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riskloom.functions import preset
from riskloom.functions.columns import finite_or_zero
from riskloom.functions.columns import standardize as standardize_col
from riskloom.operators.prepare import fitted_transform, upload_sex_num
from riskloom.session import ship_package

# Largest model (in parameters) accepted for broadcast scoring.
MAX_PARAMETERS = 50_000_000


class ModelNotFoundError(LookupError):
    """The registry, state or weights lack the requested model."""


class InputWidthError(ValueError):
    """The feature count differs from the model's input width."""


@dataclass
class Model:
    run_id: str
    threshold: float
    feature_order: list[str]
    state: list[dict]
    layers: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    registry_row: dict = field(default_factory=dict)

    @property
    def input_width(self) -> int:
        return int(self.layers[0][0].shape[1]) if self.layers else 0

    def stats(self) -> dict[str, tuple[float, float]]:
        return {r["feature"]: (r["mean"], r["scale"]) for r in self.state}


def resolve_run_id(registry: DataFrame, run_id: str | None = None, stage: str = "prod") -> dict:
    """The registry row of ``run_id``, or of the newest version in ``stage``."""
    if run_id is not None:
        rows = registry.where(F.col("run_id") == run_id).orderBy(F.col("version").desc()).limit(1).collect()
    else:
        rows = registry.where(F.col("stage") == stage).orderBy(F.col("version").desc()).limit(1).collect()
    if not rows:
        what = f"run_id {run_id!r}" if run_id is not None else f"stage {stage!r}"
        raise ModelNotFoundError(f"no registered model with {what}")
    return rows[0].asDict()


def load_layers(weights: DataFrame, run_id: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Dense layers ``(W [out, in], b [out])`` in layer order, from row-major values."""
    rows = weights.where(F.col("run_id") == run_id).dropDuplicates(["name"]).collect()
    if not rows:
        raise ModelNotFoundError(f"no weights stored for model {run_id!r}")
    by_layer: dict[int, dict[str, np.ndarray]] = {}
    total = 0
    for r in rows:
        shape = list(r["shape"])
        vals = np.asarray(r["values"], dtype=np.float64)
        total += vals.size
        if total > MAX_PARAMETERS:
            raise ValueError(f"model {run_id!r} exceeds {MAX_PARAMETERS} parameters")
        kind = "W" if len(shape) == 2 else "b"
        by_layer.setdefault(int(r["layer"]), {})[kind] = vals.reshape(shape)
    layers = []
    for k in sorted(by_layer):
        part = by_layer[k]
        if "W" not in part:
            raise ModelNotFoundError(f"layer {k} of model {run_id!r} has no weight matrix")
        w = part["W"]
        b = part.get("b", np.zeros(w.shape[0]))
        layers.append((w, b))
    for (w1, _), (w2, _) in zip(layers, layers[1:]):
        if w2.shape[1] != w1.shape[0]:
            raise ValueError(f"layer widths of model {run_id!r} do not chain: {w1.shape} then {w2.shape}")
    return layers


def load_model(registry: DataFrame, state: DataFrame, weights: DataFrame, run_id: str | None = None,
               stage: str = "prod", need_weights: bool = True) -> Model:
    """Collect a registered model's (small) tables; missing parts are errors."""
    reg = resolve_run_id(registry, run_id, stage)
    rid = reg["run_id"]
    srows = [r.asDict() for r in state.where(F.col("run_id") == rid).dropDuplicates(["feature"]).orderBy("position").collect()]
    if not srows:
        raise ModelNotFoundError(f"no preprocessing state stored for model {rid!r}")
    order = list(reg["feature_order"])
    by_name = {r["feature"]: r for r in srows}
    absent = [f for f in order if f not in by_name]
    if absent:
        raise ModelNotFoundError(f"state of model {rid!r} lacks feature(s): {', '.join(absent)}")
    ordered = [by_name[f] for f in order]
    layers = load_layers(weights, rid) if need_weights else []
    thr = reg.get("threshold")
    return Model(rid, float(thr) if thr is not None else preset.DEFAULT_THRESHOLD, order, ordered, layers, reg)


def check_width(model: Model, width: int) -> None:
    if model.layers and width != model.input_width:
        raise InputWidthError(f"input has {width} features but model {model.run_id!r} expects {model.input_width}")


def _rest_of_network(h: np.ndarray, layers: Sequence[tuple[np.ndarray, np.ndarray]], activation: str) -> np.ndarray:
    """Logits from the first layer's sums ``h``."""
    from riskloom.operators.mlp import _act

    for w, b in layers[1:]:
        h = _act(h, activation) @ w.T + b
    return h[:, 0]


def _network(spark: SparkSession, model: Model, inputs: Sequence[Column]):
    """What a task needs to run the model: its broadcast layers, its activation and the packed inputs.

    The activation stored with the model (ReLU if none is) follows every layer but the last.
    """
    check_width(model, len(inputs))
    ship_package(spark)
    return (spark.sparkContext.broadcast([(w, b) for w, b in model.layers]), model.registry_row.get("activation") or "relu",
            F.struct(*[c.alias(f"x{i}") for i, c in enumerate(inputs)]))


def _numbers(x: pd.DataFrame) -> np.ndarray:
    return np.nan_to_num(x.to_numpy(dtype=np.float64, na_value=0.0), nan=0.0)


def logit_column(spark: SparkSession, model: Model, inputs: Sequence[Column]) -> Column:
    """The model's output logit for each row, from its ordered input columns; NULL inputs count as 0."""
    bc, activation, packed = _network(spark, model, inputs)

    @pandas_udf("double")
    def _forward(x: pd.DataFrame) -> pd.Series:
        w, b = bc.value[0]
        return pd.Series(_rest_of_network(_numbers(x) @ w.T + b, bc.value, activation))

    return _forward(packed)


def neutralized_logits(spark: SparkSession, model: Model, inputs: Sequence[Column]) -> Column:
    """Array of logits: first the row's own, then one per input with that input set to 0.

    Only the first layer sees the inputs, so each neutralized pass starts from
    its sums less the one input's share.
    """
    bc, activation, packed = _network(spark, model, inputs)

    @pandas_udf("array<double>")
    def _forward(x: pd.DataFrame) -> pd.Series:
        w, b = bc.value[0]
        values = _numbers(x)
        sums = values @ w.T + b
        logits = [_rest_of_network(sums, bc.value, activation)]
        logits += [_rest_of_network(sums - np.outer(values[:, i], w[:, i]), bc.value, activation) for i in range(values.shape[1])]
        return pd.Series(list(np.stack(logits, axis=1)))

    return _forward(packed)


def sigmoid(z: Column) -> Column:
    """``1 / (1 + e^-z)``, always applied, independent of other rows."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def model_inputs(df: DataFrame, model: Model, id_col: str = preset.ID, keep: Sequence[str] = ()) -> DataFrame:
    """Raw rows to the model's standardized inputs with the stored training transform."""
    return fitted_transform(df, model.state, id_col=id_col, keep=keep)


def score_rows(df: DataFrame, model: Model, id_col: str = preset.ID, keep: Sequence[str] = ()) -> DataFrame:
    """``id``, ``keep`` columns, the logit ``z`` and ``prob`` of each raw row."""
    x = model_inputs(df, model, id_col=id_col, keep=keep)
    z = logit_column(df.sparkSession, model, [F.col(f) for f in model.feature_order])
    return x.select(F.col(id_col), *[F.col(k) for k in keep], z.alias("z")).withColumn("prob", sigmoid(F.col("z")))


def assemble_features(df: DataFrame, model: Model, id_col: str = preset.ID) -> DataFrame:
    """``(id, features array<float>)`` in feature order; the width must match layer 0."""
    check_width(model, len(model.feature_order))
    x = model_inputs(df, model, id_col=id_col)
    return x.select(F.col(id_col), F.array(*[F.col(f) for f in model.feature_order]).cast("array<float>").alias("features"))


# ---------------------------------------------------------------- serving path


def aligned_upload_features(feature_order: Sequence[str], present: str = "present",
                            derive_sex: bool = True) -> list[Column]:
    """One double per model feature from an uploaded row; absent features are 0.0.

    With ``derive_sex`` the ``sex_num`` input follows the serving rule
    (kept if uploaded, else encoded from ``sex``); otherwise it is treated
    like any feature.
    """
    cols = []
    for f in feature_order:
        if f == "sex_num" and derive_sex:
            c = upload_sex_num(present).cast("double")
        else:
            c = F.when(F.array_contains(F.col(present), f), F.col(f).cast("double")).otherwise(F.lit(0.0))
        cols.append(c.alias(f))
    return cols


def align_columns(uploads: DataFrame, feature_order: Sequence[str], keys: Sequence[str] = ("upload_id", "row_no", "id")) -> DataFrame:
    """Uploaded rows in model order: absent features 0.0, others as double, extras dropped."""
    return uploads.select(*[F.col(k) for k in keys], *aligned_upload_features(feature_order, derive_sex=False))


def sanitize(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """NULL, NaN and infinities become 0.0 in the listed columns."""
    return df.select(*[F.col(k) for k in keys], *[finite_or_zero(F.col(c)).alias(c) for c in columns])


def serve_scores(uploads: DataFrame, model: Model, keys: Sequence[str] = ("upload_id", "row_no", "id"),
                 threshold: float | None = None, keep_inputs: bool = False) -> DataFrame:
    """The serving job's scores: align, zero-fill, standardize, forward, decide.

    The serving path applies no caps, fills, clipping or log, only the
    stored standardizing statistics.  Returns the keys, optionally the
    aligned (unstandardized) inputs, ``prob_default``, ``prediction`` and
    ``threshold``.
    """
    aligned = uploads.select(*[F.col(k) for k in keys],
                             *[finite_or_zero(c).alias(f) for c, f in
                               zip(aligned_upload_features(model.feature_order), model.feature_order)])
    return score_aligned(aligned, model, keys, threshold, keep_inputs)


def score_aligned(aligned: DataFrame, model: Model, keys: Sequence[str], threshold: float | None = None,
                  keep_inputs: bool = True) -> DataFrame:
    """Standardize, forward and decide for rows that hold one finite double per model feature."""
    thr = model.threshold if threshold is None else float(threshold)
    stats = model.stats()
    scaled = [standardize_col(F.col(f), *stats[f]) for f in model.feature_order]
    prob = sigmoid(logit_column(aligned.sparkSession, model, scaled))
    out = aligned.select(*[F.col(k) for k in keys], *[F.col(f) for f in model.feature_order], prob.alias("prob_default"))
    return out.select(
        *[F.col(k) for k in keys], *([F.col(f) for f in model.feature_order] if keep_inputs else []),
        "prob_default",
        F.when(F.col("prob_default") >= F.lit(thr), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
        F.lit(thr).alias("threshold"),
    )


def validate_uploads(uploads: DataFrame, feature_order: Sequence[str],
                     allowed_extra: Sequence[str] = ("id", "label", "sex")) -> DataFrame:
    """Per uploaded file: rows, missing features, extra columns, bad values, unreadable sex.

    Each row is judged by its own ``present`` list.  A feature is missing if
    any row's list lacks it (``sex_num`` only where ``sex`` is absent too); an
    extra column is one that any row's list names.
    """
    feats = list(feature_order)
    numeric = [f for f in feats if f != "sex_num"]

    def has(name: str) -> Column:
        return F.coalesce(F.array_contains(F.array_compact("present"), name), F.lit(False))

    nonfinite = F.lit(False)
    nulls = F.lit(False)
    for f in numeric:
        d = F.col(f).cast("double")
        nonfinite = nonfinite | (has(f) & (F.isnan(d) | (F.abs(d) == F.lit(float("inf")))))
        nulls = nulls | (has(f) & F.col(f).isNull())
    if "sex_num" in feats:
        nulls = nulls | (has("sex_num") & F.col("sex_num").isNull())
    unknown = has("sex") & ~has("sex_num") & (F.col("sex").isNull() | ~F.col("sex").isin("male", "female"))
    lacks = {f: ~has(f) & ~(has("sex") if f == "sex_num" else F.lit(False)) for f in feats}
    known = F.array(*[F.lit(x) for x in feats + list(allowed_extra)])
    # Rows of a file share few lists, so distinct lists are merged before their names.
    lists = uploads.groupBy("upload_id", "present").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(n) for n, c in (
            ("nonfinite_rows", nonfinite), ("null_rows", nulls), ("unknown_sex", unknown))])
    return lists.groupBy("upload_id").agg(
        F.sum("rows").alias("rows"),
        F.array_compact(F.array(*[F.when(F.bool_or(c), F.lit(f)) for f, c in lacks.items()])).alias("missing_features"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array_except(F.array_compact("present"), known))))).alias("extra_columns"),
        *[F.sum(c).alias(c) for c in ("nonfinite_rows", "null_rows", "unknown_sex")])


def inference_log_rows(scored: DataFrame, feature_order: Sequence[str], timestamp: Column) -> DataFrame:
    """Log rows: aligned inputs, score, decision, threshold and the call's timestamp text."""
    return scored.select(*[F.col(f).cast("double").alias(f) for f in feature_order],
                         "prob_default", "prediction", "threshold",
                         F.date_format(timestamp, "yyyy-MM-dd HH:mm:ss").alias("timestamp"))
