"""Feature preparation: projections, caps, medians, splits and fitted transforms.

Fitting steps are aggregates whose small result (a few numbers per column)
is brought to the Spark driver and applied back as literals, so the apply
step is one narrow projection that fuses into whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskloom.functions import preset
from riskloom.functions.columns import cap, clean_col, clip, log1p_pos, missing, safe_ratio
from riskloom.functions.columns import standardize as standardize_col
from riskloom.functions.keyed import keyed_choice, keyed_hash
from riskloom.functions.ordered import exact_quantiles, running_totals, unpivot_values
from riskloom.sources.tables import MissingColumnError


# ---------------------------------------------------------------- projections


def select_features(df: DataFrame, features: Sequence[str] = preset.FEATURES, label: str = preset.LABEL,
                    id_col: str = preset.ID) -> DataFrame:
    """``id``, the label as int and the listed features in order, NaN read as NULL.

    Naming a column the table lacks raises before any job runs.
    """
    wanted = [id_col, label, *features]
    absent = [c for c in wanted if c not in df.columns]
    if absent:
        raise MissingColumnError(f"missing column(s): {', '.join(absent)}")
    return df.select(
        F.col(id_col),
        F.col(label).cast("int").alias(label),
        *[clean_col(df, c).alias(c) for c in features],
    )


def select_numeric(df: DataFrame, preferred: Sequence[str] = preset.PROFILE_COLUMNS + ("sex_num",)) -> DataFrame:
    """Columns that are numeric and in ``preferred``, in that order, values unchanged."""
    keep = [c for c in preferred if c in df.columns and isinstance(df.schema[c].dataType, NumericType)]
    return df.select(*keep)


def labelled_rows(df: DataFrame, label: str = preset.LABEL, id_col: str = preset.ID) -> DataFrame:
    """``y_true`` is the label, or -1 when unknown; ``labelled`` marks 0/1 rows."""
    y = F.coalesce(F.col(label).cast("int"), F.lit(-1))
    return df.select(F.col(id_col), y.alias("y_true"), y.isin(0, 1).alias("labelled"))


# ---------------------------------------------------------------- capping and imputation


def cap_values(df: DataFrame, caps: Mapping[str, tuple] = preset.CAPS) -> DataFrame:
    """Apply one-sided caps to the columns present; NULL and NaN give NULL.

    Types are kept: a cap on a long column is a long literal.
    """
    out = []
    for c in df.columns:
        if c in caps:
            side, limit = caps[c]
            dtype = df.schema[c].dataType
            out.append(cap(clean_col(df, c), side, limit).cast(dtype).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fit_medians(df: DataFrame, columns: Sequence[str] = preset.IMPUTE_COLUMNS,
                caps: Mapping[str, tuple] = preset.CAPS) -> DataFrame:
    """Exact medians of the capped columns over non-null values.

    Returns ``(feature, median, n)``, one row per column; a column with no
    value has a NULL median and ``n`` 0.
    """
    capped = cap_values(df.select(*columns), caps)
    long = unpivot_values(capped, columns, name="feature", value="v")
    q = exact_quantiles(long, ["feature"], "v", [0.5])
    return _per_feature(df.sparkSession, columns).join(q, "feature", "left").select(
        "feature", F.col("quantile").alias("median"), F.coalesce("n", F.lit(0)).cast("long").alias("n"), "_pos"
    ).orderBy("_pos").drop("_pos")


def approx_fit_medians(df: DataFrame, columns: Sequence[str] = preset.IMPUTE_COLUMNS,
                       caps: Mapping[str, tuple] = preset.CAPS, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based medians for files too large for exact medians.

    Each median is a column value whose rank is within ``n / accuracy`` of
    the middle rank; ``n`` is exact.  One aggregate, no sort.
    """
    capped = cap_values(df.select(*columns), caps)
    aggs = []
    for c in columns:
        aggs.append(F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m_{c}"))
        aggs.append(F.count(c).alias(f"n_{c}"))
    row = capped.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("median"), F.col(f"n_{c}").alias("n"))
        for c in columns
    ])).alias("r")).select("r.feature", "r.median", "r.n")


def medians_dict(medians: DataFrame) -> dict[str, float | None]:
    """Collect a fitted medians table (one row per column) to a dict."""
    return {r["feature"]: r["median"] for r in medians.collect()}


def impute(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Fill NULL (and NaN) with the fitted medians; columns without a median are kept."""
    out = []
    for c in df.columns:
        if c in medians and medians[c] is not None:
            out.append(F.coalesce(clean_col(df, c).cast("double"), F.lit(float(medians[c]))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


# ---------------------------------------------------------------- synthetic and encoded columns


def random_category(df: DataFrame, seed: int = preset.SEX_SEED_TRAIN, column: str = "sex",
                    values: Sequence[str] = ("male", "female")) -> DataFrame:
    """Add a synthetic uniform random category, drawn for every row.

    The draw is a hash of the seed, the row's values and, for equal rows, the
    number of the copy, so it is the same however the rows are laid out, and
    rows that share an id get draws of their own.
    """
    copies = number_copies(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")))
    return copies.select(*df.columns, keyed_choice(list(values), seed, "category:" + column, *df.columns, "_copy").alias(column))


def encode_binary(c, positive: str = "male"):
    """1 when the text is exactly ``positive``; anything else, NULL included, is 0."""
    return F.when(c == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def upload_sex_num(present: str = "present", sex: str = "sex", sex_num: str = "sex_num"):
    """The serving path's 0/1 sex input of an uploaded row.

    A file that has ``sex_num`` keeps it (NULL read as 0); otherwise a file
    with ``sex`` encodes it exactly, case and spaces not normalized; a file
    with neither gives 0.
    """
    return (
        F.when(F.array_contains(F.col(present), sex_num), F.coalesce(F.col(sex_num).cast("int"), F.lit(0)))
        .when(F.array_contains(F.col(present), sex), encode_binary(F.col(sex)))
        .otherwise(F.lit(0))
    )


# ---------------------------------------------------------------- stratified split


def split_quotas(class_counts: Mapping[int, int], share: float = preset.VALIDATION_SHARE) -> dict[int, int]:
    """Validation rows per class: ``ceil(share * n)`` shared by largest remainder.

    Integer arithmetic only; equal remainders go to the smaller label.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    num, den = _as_fraction(share)
    n_val = -(-n * num // den)
    quotas, rema = {}, []
    for label in sorted(class_counts):
        exact = n_val * class_counts[label]
        quotas[label] = exact // n
        rema.append((-(exact % n), label))
    left = n_val - sum(quotas.values())
    for _, label in sorted(rema)[:left]:
        quotas[label] += 1
    return quotas


def _as_fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(x))
    return f.numerator, f.denominator


# Columns that tell a raw applicant line from others: every job draws the same split from them.
SPLIT_COLUMNS = (preset.ID, preset.LABEL, *preset.FEATURES)


def stratified_split(df: DataFrame, label: str = preset.LABEL, seed: int = preset.SPLIT_SEED,
                     share: float = preset.VALIDATION_SHARE, by: Sequence[str] = SPLIT_COLUMNS) -> DataFrame:
    """Seeded stratified split with exact class quotas; adds ``split``.

    Rows with a NULL label are dropped.  Within each class, the rows with
    the smallest keyed hash of the columns ``by`` form the validation share, so
    jobs that add or drop other columns get the same split as long as these
    hold the raw values.  The hash cut-off of a class is found in two steps:
    the count of every hash prefix tells in which prefix the quota is reached,
    and only that prefix is counted by whole hashes.  The split itself is a
    narrow projection.
    """
    rows = df.where(F.col(label).isNotNull())
    rows = rows.withColumn("_h", keyed_hash(seed, "split", *[F.col(c) for c in by if c in df.columns]))
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    quotas = split_quotas(counts, share)

    def reached(counted: DataFrame, at: str, left: Mapping) -> dict:
        """Per class: the first value of ``at`` whose running count reaches what is ``left``, the count before it, and its own."""
        before = Window.partitionBy(label).orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
        quota = F.lit(None).cast("long")
        for lab, q in left.items():
            quota = F.when(F.col(label) == F.lit(lab), F.lit(q)).otherwise(quota)
        run = counted.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
        hits = run.where((F.col("_before") < quota) & (F.col("_before") + F.col("count") >= quota))
        return {r[label]: (r[at], r["_before"], r["count"]) for r in hits.collect()}

    # At most 2^20 prefixes per class.
    prefix = F.shiftright("_h", 44)
    coarse = reached(rows.groupBy(label, prefix.alias("_p")).count(), "_p", quotas)
    boundary = F.lit(False)
    for lab, (p, _, _) in coarse.items():
        boundary = boundary | ((F.col(label) == F.lit(lab)) & (prefix == F.lit(p)))
    left = {lab: quotas[lab] - before for lab, (_, before, _) in coarse.items()}
    fine = reached(rows.where(boundary).groupBy(label, "_h").count(), "_h", left) if coarse else {}
    cut = {lab: (h, left[lab] - before, count) for lab, (h, before, count) in fine.items()}

    val = F.lit(False)
    partial = []
    for lab, q in quotas.items():
        if lab not in cut:
            continue  # quota 0: every row of the class trains
        h, take, cnt = cut[lab]
        is_lab = F.col(label) == F.lit(lab)
        val = val | (is_lab & (F.col("_h") < F.lit(h)))
        if take >= cnt:
            val = val | (is_lab & (F.col("_h") == F.lit(h)))
        else:
            partial.append((lab, h, take))
    out = rows.withColumn("split", F.when(val, F.lit("validation")).otherwise(F.lit("train")))
    if partial:
        # Hash collisions only: the boundary group is a handful of rows.
        cond = F.lit(False)
        for lab, h, _ in partial:
            cond = cond | ((F.col(label) == F.lit(lab)) & (F.col("_h") == F.lit(h)))
        take_col = F.lit(0)
        for lab, h, take in partial:
            take_col = F.when((F.col(label) == F.lit(lab)) & (F.col("_h") == F.lit(h)), F.lit(take)).otherwise(take_col)
        edge = out.where(cond)
        rest = out.where(~cond)
        out = rest.unionByName(_settle_tie(edge, list(df.columns), label, take_col).select(*out.columns))
    return out.drop("_h")


# Copies of one row that one task rebuilds.
COPY_SLICE = 1_000_000


def number_copies(distinct: DataFrame) -> DataFrame:
    """Every row ``_copies`` times, numbered from 0 in ``_copy``.

    Copies are rebuilt in slices of at most ``COPY_SLICE`` that are dealt out
    to all tasks, so a row copied a billion times does not land in one.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPY_SLICE).cast("long"))
    seeds = distinct.withColumn("_start", F.explode(starts))
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    last = F.least(F.col("_start") + F.lit(COPY_SLICE), F.col("_copies")) - 1
    return seeds.repartition(tasks).withColumn("_copy", F.explode(F.sequence(F.col("_start"), last)))


def _settle_tie(edge: DataFrame, columns: list[str], label: str, take: Column) -> DataFrame:
    """Give ``split`` to the rows of the quota-boundary hash groups: the first ``take`` go to validation.

    Rows that share a hash are either copies of one row, which are
    interchangeable, or a true hash collision between a handful of distinct
    rows.  Rows are reduced to distinct values with their copy counts (a
    partial aggregate, so a row copied a billion times is one row), the few
    distinct rows of a group are ordered by value, and each row's copies are
    rebuilt with numbers, the first of them marked validation.
    """
    distinct = edge.groupBy("_h", *columns).agg(F.count(F.lit(1)).alias("_copies"))
    # Distinct rows of one hash group: a collision, so a handful of rows per window partition.
    w = Window.partitionBy(label, "_h").orderBy(*[F.col(c).asc_nulls_first() for c in columns]).rowsBetween(
        Window.unboundedPreceding, -1)
    distinct = distinct.withColumn("_before", F.coalesce(F.sum("_copies").over(w), F.lit(0)))
    val = F.greatest(F.lit(0), F.least(F.col("_copies"), take - F.col("_before")))
    distinct = distinct.withColumn("_val", val.cast("long"))
    in_val = F.col("_copy") < F.col("_val")
    return number_copies(distinct).withColumn("split", F.when(in_val, F.lit("validation")).otherwise(F.lit("train")))


def deal_folds(df: DataFrame, folds: int, label: str = preset.LABEL, key: str = preset.ID, seed: int = preset.SPLIT_SEED) -> DataFrame:
    """Deal the rows into ``folds`` numbered from 0; adds ``fold``.

    Rows that share ``key`` share a fold.  Keys with a positive row, and the other
    keys, are dealt out in turn in the order of a seeded hash, so each fold gets
    the same number of both, give or take one.
    """
    drawn = keyed_hash(seed, "fold", F.col(key))
    keys = df.groupBy(key).agg(F.max((F.col(label) == 1).cast("int")).alias("_positive")).withColumn("_draw", drawn)
    # One row per draw: the hash tells all whole numbers apart, and other keys that share one are numbered by value.
    before = running_totals(keys.groupBy("_positive", "_draw").agg(F.count("*").alias("_keys")), ["_positive"], "_draw", ["_keys"])
    tied = Window.partitionBy("_positive", "_draw").orderBy(key)
    place = keys.withColumn("_tie", F.row_number().over(tied) - 1).join(before, ["_positive", "_draw"]).select(
        F.col(key).alias("_key"), F.pmod(F.col("_keys_before") + F.col("_tie"), F.lit(folds)).cast("int").alias("fold"))
    return df.join(place, F.col(key).eqNullSafe(F.col("_key"))).select(*df.columns, "fold")


def split_class_sizes(split: DataFrame, label: str = preset.LABEL) -> DataFrame:
    """Row counts per ``(split, label)`` of a split table."""
    return split.groupBy("split", label).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- fitted statistics


def fit_winsor(df: DataFrame, columns: Sequence[str] = preset.WINSOR_COLUMNS,
               low: float = 0.01, high: float = 0.99) -> DataFrame:
    """``(feature, lo, hi)``: exact p1 and p99 per column, swapped if inverted."""
    long = unpivot_values(df.select(*columns), columns, name="feature", value="v")
    q = exact_quantiles(long, ["feature"], "v", [low, high])
    wide = q.groupBy("feature").agg(
        F.max(F.when(F.col("q_index") == 0, F.col("quantile"))).alias("a"),
        F.max(F.when(F.col("q_index") == 1, F.col("quantile"))).alias("b"),
    )
    return _per_feature(df.sparkSession, columns).join(wide, "feature", "left").select(
        "feature",
        F.when(F.col("a") > F.col("b"), F.col("b")).otherwise(F.col("a")).alias("lo"),
        F.when(F.col("a") > F.col("b"), F.col("a")).otherwise(F.col("b")).alias("hi"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def fit_scaler(df: DataFrame, columns: Sequence[str] = preset.FEATURES) -> DataFrame:
    """``(feature, mean, scale)``: mean and population std; a zero std becomes 1."""
    aggs = []
    for c in columns:
        v = clean_col(df, c).cast("double")
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"m_{c}").alias("mean"),
            F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("scale"),
        )
        for c in columns
    ])).alias("r")).select("r.feature", "r.mean", "r.scale")


def class_weight(df: DataFrame, label: str = preset.LABEL) -> DataFrame:
    """Negatives, positives and ``pos_weight = negatives / max(positives, 1)``."""
    y = F.col(label)
    row = df.agg(F.count_if(y == 0).alias("negatives"), F.count_if(y == 1).alias("positives"))
    return row.select(
        "negatives", "positives",
        (F.col("negatives").cast("double") / F.greatest(F.col("positives"), F.lit(1)).cast("double")).alias("pos_weight"),
    )


# ---------------------------------------------------------------- applying stored state


def state_rows(state: DataFrame, run_id: str) -> list[dict]:
    """The stored preprocessing rows of one model, in input order (small)."""
    rows = state.where(F.col("run_id") == run_id).dropDuplicates(["feature"]).orderBy("position").collect()
    return [r.asDict() for r in rows]


def winsorize(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Clip each bounded column to ``[lo, hi]`` as double; NULL and NaN give NULL."""
    return df.select(*[
        clip(clean_col(df, c).cast("double"), *bounds[c]).alias(c) if c in bounds else F.col(c)
        for c in df.columns
    ])


def log_transform(df: DataFrame, columns: Sequence[str] = preset.LOG_COLUMNS) -> DataFrame:
    """``ln(1 + max(x, 0))`` on the listed columns; NULL and NaN give NULL."""
    return df.select(*[log1p_pos(clean_col(df, c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def standardize(df: DataFrame, stats: Mapping[str, tuple[float, float]]) -> DataFrame:
    """``(x - mean) / scale`` with stored statistics; NULL and NaN give NULL."""
    return df.select(*[
        standardize_col(clean_col(df, c), *stats[c]).alias(c) if c in stats else F.col(c)
        for c in df.columns
    ])


def fitted_columns(df: DataFrame, rows: Sequence[Mapping], caps: Mapping[str, tuple] = preset.CAPS) -> list[Column]:
    """One double column per stored feature in input order: cap, fill, clip, log, standardize.

    A feature that ``df`` lacks counts as 0 before standardizing.
    """
    cols = []
    for r in rows:
        name = r["feature"]
        if name in df.columns:
            x = clean_col(df, name).cast("double")
            if name in caps:
                x = cap(x, *caps[name])
            if r.get("median") is not None:
                x = F.coalesce(x, F.lit(float(r["median"])))
            if r.get("lo") is not None and r.get("hi") is not None:
                x = clip(x, float(r["lo"]), float(r["hi"]))
            if r.get("log1p"):
                x = log1p_pos(x)
        else:
            x = F.lit(0.0)
        cols.append(standardize_col(x, r["mean"], r["scale"]).alias(name))
    return cols


def fitted_transform(df: DataFrame, rows: Sequence[Mapping], caps: Mapping[str, tuple] = preset.CAPS,
                     id_col: str = preset.ID, keep: Sequence[str] = ()) -> DataFrame:
    """Model inputs from raw rows and stored state; ``keep`` columns pass through."""
    return df.select(F.col(id_col), *[F.col(k) for k in keep], *fitted_columns(df, rows, caps))


def _per_feature(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _pos int")


def null_mask_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Missing (NULL or NaN) values per column, in one aggregate."""
    row = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


__all__ = [
    "select_features", "select_numeric", "labelled_rows", "cap_values", "fit_medians", "approx_fit_medians",
    "medians_dict", "impute", "random_category", "encode_binary", "upload_sex_num", "split_quotas",
    "stratified_split", "deal_folds", "split_class_sizes", "fit_winsor", "fit_scaler", "class_weight", "state_rows",
    "winsorize", "log_transform", "standardize", "fitted_columns", "fitted_transform", "null_mask_counts", "safe_ratio",
]
