"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant is a query over the tables registered as views under their own
names.  The tests run the Spark query and the SQL on the same input and
compare the results; they are specifications, not the implementation.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from riskloom.functions import preset

_DOUBLES = {"utilization", "debt_ratio", "income"}
_CAP_SQL = {
    c: (f"CASE WHEN {{x}} > {lim} THEN {lim} ELSE {{x}} END" if side == "upper"
        else f"CASE WHEN {{x}} < {lim} THEN {lim} ELSE {{x}} END")
    for c, (side, lim) in preset.CAPS.items()
}


def _v(c: str) -> str:
    """The column with NaN read as NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _DOUBLES else c


def _cap(c: str) -> str:
    x = _v(c)
    return _CAP_SQL[c].format(x=f"({x})") if c in _CAP_SQL else x


_RAW_COLS = ", ".join(["id", "label"] + [f"{_v(c)} AS {c}" for c in preset.FEATURES])

SCAN_APPLICANTS_SQL = f"SELECT {_RAW_COLS} FROM applicants"

SELECT_FEATURES_SQL = f"SELECT id, CAST(label AS INTEGER) AS label, " + ", ".join(
    f"{_v(c)} AS {c}" for c in preset.FEATURES) + " FROM applicants"

SELECT_NUMERIC_SQL = ("SELECT label, utilization, age, late_30_59, debt_ratio, income, open_lines, late_90, "
                      "real_estate, late_60_89, dependents, sex_num FROM score_uploads")

CAP_VALUES_SQL = "SELECT id, " + ", ".join(
    f"CAST({_cap(c)} AS {'DOUBLE' if c in _DOUBLES else 'BIGINT'}) AS {c}" for c in preset.FEATURES
) + " FROM applicants"

FIT_MEDIANS_SQL = f"""
SELECT 'income' AS feature, quantile_cont({_cap('income')}, 0.5) AS median, count({_cap('income')}) AS n FROM applicants
UNION ALL
SELECT 'dependents', quantile_cont(CAST({_cap('dependents')} AS DOUBLE), 0.5), count({_cap('dependents')}) FROM applicants
"""

IMPUTE_MEDIANS_SQL = f"""
WITH m AS (
  SELECT quantile_cont({_cap('income')}, 0.5) AS mi, quantile_cont(CAST({_cap('dependents')} AS DOUBLE), 0.5) AS md
  FROM applicants
)
SELECT id, coalesce(CAST({_cap('income')} AS DOUBLE), m.mi) AS income,
       coalesce(CAST({_cap('dependents')} AS DOUBLE), m.md) AS dependents
FROM test_applicants, m
"""

ENCODE_BINARY_SQL = """
SELECT upload_id, row_no,
  CAST(CASE WHEN list_contains(present, 'sex_num') THEN coalesce(sex_num, 0)
            WHEN list_contains(present, 'sex') THEN CASE WHEN sex = 'male' THEN 1 ELSE 0 END
            ELSE 0 END AS INTEGER) AS sex_num_out
FROM score_uploads
"""

LABELLED_ROWS_SQL = """
SELECT id, CAST(coalesce(label, -1) AS INTEGER) AS y_true, coalesce(label, -1) IN (0, 1) AS labelled
FROM test_applicants
"""

_PROD = "(SELECT run_id FROM model_registry WHERE stage = 'prod' ORDER BY version DESC LIMIT 1)"


def _stat(feature: str, field: str) -> str:
    return f"(SELECT any_value({field}) FROM model_state WHERE run_id = {_PROD} AND feature = '{feature}')"


ALIGN_COLUMNS_SQL = "SELECT upload_id, row_no, id, " + ", ".join(
    f"CASE WHEN list_contains(present, '{c}') THEN CAST({c} AS DOUBLE) ELSE 0.0 END AS {c}"
    for c in preset.MODEL_FEATURES
) + " FROM score_uploads"


def _finite0(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE {x} END"


SANITIZE_FEATURES_SQL = "SELECT upload_id, row_no, " + ", ".join(
    f"{_finite0(f'CAST({c} AS DOUBLE)')} AS {c}" for c in preset.FEATURES
) + " FROM score_uploads"

WINSORIZE_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN {_v(c)} < {_stat(c, 'lo')} THEN {_stat(c, 'lo')} WHEN {_v(c)} > {_stat(c, 'hi')} "
    f"THEN {_stat(c, 'hi')} ELSE CAST({_v(c)} AS DOUBLE) END AS {c}"
    for c in ("utilization", "late_30_59", "debt_ratio", "income", "late_90", "late_60_89")
) + " FROM applicants"

LOG_TRANSFORM_SQL = "SELECT id, " + ", ".join(
    f"ln(1 + CASE WHEN {_v(c)} < 0 THEN 0.0 ELSE {_v(c)} END) AS {c}" for c in preset.LOG_COLUMNS
) + " FROM applicants"


def _scaled(x: str, c: str) -> str:
    scale = _stat(c, "scale")
    return f"(CAST({x} AS DOUBLE) - {_stat(c, 'mean')}) / CASE WHEN {scale} = 0 THEN 1.0 ELSE {scale} END"


STANDARDIZE_SQL = "SELECT id, " + ", ".join(f"{_scaled(_v(c), c)} AS {c}" for c in preset.FEATURES) + " FROM applicants"


def _fitted(c: str) -> str:
    if c not in preset.FEATURES:
        return _scaled("0.0", c)
    x = f"CAST({_cap(c)} AS DOUBLE)"
    x = f"coalesce({x}, {_stat(c, 'median')})"
    lo, hi = _stat(c, "lo"), _stat(c, "hi")
    x = f"CASE WHEN {lo} IS NOT NULL AND {hi} IS NOT NULL THEN CASE WHEN {x} < {lo} THEN {lo} WHEN {x} > {hi} THEN {hi} ELSE {x} END ELSE {x} END"
    x = f"CASE WHEN {_stat(c, 'log1p')} THEN ln(1 + CASE WHEN {x} < 0 THEN 0.0 ELSE {x} END) ELSE {x} END"
    return _scaled(x, c)


APPLY_FITTED_STATE_SQL = "SELECT id, " + ", ".join(f"{_fitted(c)} AS {c}" for c in preset.MODEL_FEATURES) + " FROM test_applicants"

TABLE_SHAPE_SQL = "SELECT count(*) AS rows, CAST(12 AS INTEGER) AS columns FROM applicants"

_ALL_COLS = ["id", "label", *preset.FEATURES]

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS column, count(*) FILTER (WHERE {_v(c)} IS NULL) AS nulls FROM applicants"
    for i, c in enumerate(_ALL_COLS)
)

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    f"quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max "
    f"FROM (SELECT CAST({_v(c)} AS DOUBLE) AS x FROM applicants)"
    for c in preset.PROFILE_COLUMNS
)

CLASS_COUNTS_SQL = "SELECT label, count(*) AS rows FROM applicants WHERE label IS NOT NULL GROUP BY label"

HISTOGRAM_SQL = """
WITH r AS (
  SELECT CASE WHEN min(age) = max(age) THEN min(age) - 0.5 ELSE min(age) END AS lo0,
         CASE WHEN min(age) = max(age) THEN max(age) + 0.5 ELSE max(age) END AS hi0
  FROM applicants WHERE age IS NOT NULL
), w AS (SELECT lo0, hi0, (hi0 - lo0) / 30.0 AS w FROM r),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 31) t(b)),
v AS (
  SELECT CAST(age AS DOUBLE) AS x, least(greatest(CAST(floor((age - lo0) / w) AS INTEGER) + 1, 1), 30) AS b0, lo0, w
  FROM applicants, w WHERE age IS NOT NULL
), c AS (
  SELECT CASE WHEN x < lo0 + (b0 - 1) * w THEN b0 - 1
              WHEN x >= lo0 + b0 * w AND b0 < 30 THEN b0 + 1 ELSE b0 END AS bin, count(*) AS n
  FROM v GROUP BY 1
)
SELECT bins.bin, lo0 + (bins.bin - 1) * w AS lo, lo0 + bins.bin * w AS hi, coalesce(c.n, 0) AS count
FROM bins CROSS JOIN w LEFT JOIN c ON c.bin = bins.bin
"""

DENSITY_SQL = """
WITH s AS (
  SELECT min(age) AS lo, max(age) AS hi, count(age) AS n, stddev_samp(age) AS sd FROM applicants
), p AS (SELECT lo, hi, n, sd * pow(n, -0.2) AS h, (hi - lo) / 30.0 AS w FROM s WHERE n >= 2),
g AS (SELECT CAST(k AS INTEGER) AS k, lo + k * (hi - lo) / 199.0 AS x FROM p, range(0, 200) t(k) WHERE h > 0),
v AS (SELECT age AS v, count(*) AS c FROM applicants WHERE age IS NOT NULL GROUP BY age)
SELECT g.k, g.x, sum(v.c * exp(-0.5 * pow((g.x - v.v) / p.h, 2))) * p.w * p.n / (p.n * p.h) / sqrt(2 * pi()) AS density
FROM g CROSS JOIN p CROSS JOIN v GROUP BY g.k, g.x, p.w, p.n, p.h
"""

TAIL_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, quantile_cont(CAST({_v(c)} AS DOUBLE), 0.01) AS p1, "
    f"quantile_cont(CAST({_v(c)} AS DOUBLE), 0.99) AS p99 FROM applicants"
    for c in preset.OUTLIER_COLUMNS
)

SEVERE_OUTLIERS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, p99, mx AS max, coalesce(mx > 5 * p99, false) AS severe FROM "
    f"(SELECT quantile_cont(CAST({_v(c)} AS DOUBLE), 0.99) AS p99, max(CAST({_v(c)} AS DOUBLE)) AS mx FROM applicants)"
    for c in preset.OUTLIER_COLUMNS
)

COMPARE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{t}' AS train_type, '{t}' AS test_type, "
    f"(SELECT count(*) FILTER (WHERE {_v(c)} IS NULL) FROM applicants) AS train_nulls, "
    f"(SELECT count(*) FILTER (WHERE {_v(c)} IS NULL) FROM test_applicants) AS test_nulls, false AS missing_in_test"
    for c, t in [("id", "bigint"), ("label", "int")] + [(f, "double" if f in _DOUBLES else "bigint") for f in preset.FEATURES]
)

PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank, {_RAW_COLS}
FROM (SELECT * FROM applicants ORDER BY id LIMIT 5)
"""


def _pearson_sql(columns) -> str:
    parts = []
    for a, b in combinations_with_replacement(columns, 2):
        va, vb = f"CAST({_v(a)} AS DOUBLE)", f"CAST({_v(b)} AS DOUBLE)"
        both = f"{va} IS NOT NULL AND {vb} IS NOT NULL"
        sel = (f"SELECT count(*) FILTER (WHERE {both}) AS n, covar_pop(CASE WHEN {both} THEN {va} END, CASE WHEN {both} THEN {vb} END) AS c, "
               f"var_pop(CASE WHEN {both} THEN {va} END) AS va, var_pop(CASE WHEN {both} THEN {vb} END) AS vb FROM applicants")
        r = ("CASE WHEN n < 2 OR NOT (va > 0) OR NOT (vb > 0) THEN NULL " +
             ("ELSE 1.0 END" if a == b else "ELSE greatest(-1.0, least(1.0, c / sqrt(va * vb))) END"))
        for x, y in ((a, b), (b, a)) if a != b else ((a, b),):
            parts.append(f"SELECT '{x}' AS col_a, '{y}' AS col_b, CAST({r} AS DOUBLE) AS corr, n FROM ({sel})")
    return "\nUNION ALL\n".join(parts)


def _spearman_sql(columns) -> str:
    parts = []
    for a, b in combinations_with_replacement(columns, 2):
        va, vb = f"CAST({_v(a)} AS DOUBLE)", f"CAST({_v(b)} AS DOUBLE)"
        ranked = (f"SELECT (rank() OVER (ORDER BY x) + count(*) OVER (PARTITION BY x) - 1 + rank() OVER (ORDER BY x)) / 2.0 AS ra, "
                  f"(rank() OVER (ORDER BY y) + count(*) OVER (PARTITION BY y) - 1 + rank() OVER (ORDER BY y)) / 2.0 AS rb "
                  f"FROM (SELECT {va} AS x, {vb} AS y FROM applicants) WHERE x IS NOT NULL AND y IS NOT NULL")
        sel = f"SELECT count(*) AS n, covar_pop(ra, rb) AS c, var_pop(ra) AS va, var_pop(rb) AS vb FROM ({ranked})"
        r = ("CASE WHEN n < 2 OR NOT (va > 0) OR NOT (vb > 0) THEN NULL " +
             ("ELSE 1.0 END" if a == b else "ELSE greatest(-1.0, least(1.0, c / sqrt(va * vb))) END"))
        for x, y in ((a, b), (b, a)) if a != b else ((a, b),):
            parts.append(f"SELECT '{x}' AS col_a, '{y}' AS col_b, CAST({r} AS DOUBLE) AS corr, n FROM ({sel})")
    return "\nUNION ALL\n".join(parts)


CORR_PEARSON_SQL = _pearson_sql(preset.PROFILE_COLUMNS)
CORR_SPEARMAN_SQL = _spearman_sql(preset.PROFILE_COLUMNS)

TARGET_CORRELATION_SQL = f"""
WITH t AS (
  SELECT 'pearson' AS method, col_b AS feature, corr FROM ({CORR_PEARSON_SQL}) WHERE col_a = 'label' AND col_b <> 'label'
  UNION ALL
  SELECT 'spearman', col_b, corr FROM ({CORR_SPEARMAN_SQL}) WHERE col_a = 'label' AND col_b <> 'label'
)
SELECT method, feature, corr,
  CAST(row_number() OVER (PARTITION BY method ORDER BY abs(corr) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM t
"""

SPLIT_CLASS_SIZES_SQL = """
WITH c AS (SELECT label, count(*) AS nc FROM applicants WHERE label IS NOT NULL GROUP BY label),
t AS (SELECT sum(nc) AS n, CAST(ceil(sum(nc) * 0.2) AS BIGINT) AS nv FROM c),
q AS (SELECT label, nc, (nv * nc) // n AS fl, (nv * nc) % n AS rem, nv FROM c, t),
o AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS ord, nv - sum(fl) OVER () AS extra FROM q),
v AS (SELECT label, nc, fl + CASE WHEN ord <= extra THEN 1 ELSE 0 END AS quota FROM o)
SELECT 'validation' AS split, label, CAST(quota AS BIGINT) AS rows FROM v
UNION ALL SELECT 'train', label, CAST(nc - quota AS BIGINT) FROM v
"""

FIT_WINSOR_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, least(a, b) AS lo, greatest(a, b) AS hi FROM "
    f"(SELECT quantile_cont(CAST({_cap(c)} AS DOUBLE), 0.01) AS a, quantile_cont(CAST({_cap(c)} AS DOUBLE), 0.99) AS b "
    f"FROM applicants WHERE label IS NOT NULL)"
    for c in preset.WINSOR_COLUMNS
)

FIT_SCALER_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg(CAST({_v(c)} AS DOUBLE)) AS mean, "
    f"CASE WHEN stddev_pop(CAST({_v(c)} AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST({_v(c)} AS DOUBLE)) END AS scale "
    f"FROM applicants WHERE label IS NOT NULL"
    for c in preset.FEATURES
)

CLASS_WEIGHT_SQL = """
SELECT count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) / greatest(count(*) FILTER (WHERE label = 1), 1)::DOUBLE AS pos_weight
FROM applicants WHERE label IS NOT NULL
"""

_RULE = """(SELECT label, s / (s + 200.0) AS p FROM (
  SELECT label, CAST(80 * least(late_30_59, 10) + 150 * least(late_60_89, 10) + 250 * least(late_90, 10) AS DOUBLE) AS s
  FROM applicants WHERE label IS NOT NULL))"""

THRESHOLD_METRICS_SQL = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE p >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE p >= 0.5 AND label = 0) AS fp,
         count(*) FILTER (WHERE p < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE p < 0.5 AND label = 0) AS tn
  FROM {_RULE}
), r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT 0.5 AS threshold, tp, fp, fn, tn, CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       precision, recall, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

THRESHOLD_SWEEP_SQL = f"""
WITH g AS (SELECT CAST(k AS DOUBLE) / 100 AS threshold FROM range(0, 101) t(k)),
c AS (
  SELECT threshold, count(p) FILTER (WHERE p >= threshold AND label = 1) AS tp,
         count(p) FILTER (WHERE p >= threshold AND label = 0) AS fp,
         count(p) FILTER (WHERE p < threshold AND label = 1) AS fn, count(p) FILTER (WHERE p < threshold AND label = 0) AS tn
  FROM g CROSS JOIN {_RULE} GROUP BY threshold
), r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT threshold, tp, fp, fn, tn, CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       precision, recall, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

ROC_AUC_SQL = f"""
WITH g AS (SELECT p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM {_RULE} GROUP BY p),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL ELSE sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c
"""

_DESC = f"""(SELECT p AS threshold, pos, neg,
   sum(pos) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS tp,
   sum(neg) OVER (ORDER BY p DESC ROWS UNBOUNDED PRECEDING) AS fp,
   row_number() OVER (ORDER BY p DESC) AS i, count(*) OVER () AS m,
   sum(pos) OVER () AS P, sum(neg) OVER () AS N
 FROM (SELECT p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM {_RULE} GROUP BY p))"""

ROC_CURVE_SQL = f"""
WITH b AS (SELECT * FROM {_DESC} WHERE P > 0 AND N > 0),
k AS (SELECT *, lead(pos) OVER (ORDER BY i) AS pn, lead(neg) OVER (ORDER BY i) AS nn FROM b),
kept AS (SELECT * FROM k WHERE i = 1 OR i = m OR pos <> pn OR neg <> nn)
SELECT CAST(0 AS INTEGER) AS point, CAST('inf' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr WHERE EXISTS (SELECT 1 FROM b)
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY i) AS INTEGER), threshold, fp / N, tp / P FROM kept
"""

_PR = f"""(SELECT CAST(m - i AS INTEGER) AS point, threshold,
   CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
   CASE WHEN P = 0 THEN 1.0 ELSE tp / P END AS recall, m FROM {_DESC})"""

PR_CURVE_SQL = f"""
SELECT point, threshold, precision, recall FROM {_PR}
UNION ALL
SELECT CAST(max(m) AS INTEGER), CAST(NULL AS DOUBLE), 1.0, 0.0 FROM {_PR} HAVING count(*) > 0
"""

BEST_F1_THRESHOLD_SQL = f"""
SELECT threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-9) AS f1
FROM {_PR} ORDER BY f1 DESC, threshold ASC LIMIT 1
"""

RISK_BAND_SQL = """
SELECT timestamp, prob_default,
  CASE WHEN prob_default IS NULL THEN NULL WHEN prob_default < 0.33 THEN 'low' WHEN prob_default < 0.66 THEN 'medium'
       ELSE 'high' END AS band
FROM inference_log
"""

INFERENCE_LOG_DAILY_SQL = """
SELECT CAST(substr(timestamp, 1, 10) AS DATE) AS day, threshold, count(*) AS rows, count(DISTINCT timestamp) AS calls,
       count(*) FILTER (WHERE prediction = 1) AS risky, count(*) FILTER (WHERE prediction = 1) / count(*) AS risky_share,
       avg(prob_default) AS mean_prob
FROM inference_log GROUP BY 1, 2
"""

LIST_EXPERIMENTS_SQL = "SELECT experiment_id, name, artifact_location FROM experiments WHERE lifecycle_stage = 'active'"

RECENT_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, run_id) AS INTEGER) AS rank, run_id, run_name, status,
       start_time, end_time
FROM runs WHERE experiment_id IN (SELECT experiment_id FROM experiments WHERE name = 'risk_mlp_phase2')
ORDER BY start_time DESC, run_id LIMIT 30
"""

FIND_RUNS_SQL = """
SELECT * FROM (
  SELECT r.experiment_id, e.name AS experiment_name,
         CAST(row_number() OVER (PARTITION BY r.experiment_id ORDER BY r.start_time DESC, r.run_id) AS INTEGER) AS rank,
         r.run_id, r.run_name
  FROM runs r JOIN experiments e ON r.experiment_id = e.experiment_id
  WHERE e.lifecycle_stage = 'active' AND regexp_matches(coalesce(r.run_name, ''), 'phase2_', 'i')
) WHERE rank <= 50
"""

METRIC_SERIES_SQL = """
SELECT run_id, key, row_number() OVER (PARTITION BY run_id, key ORDER BY step, value, timestamp) AS seq, step, value, timestamp
FROM run_metrics
"""

LEARNING_CURVES_SQL = """
WITH l AS (
  SELECT run_id, key, step, arg_max(value, (timestamp, value)) AS value
  FROM run_metrics WHERE step >= 1 AND key IN ('train_loss', 'val_loss', 'train_roc_auc', 'val_roc_auc')
  GROUP BY run_id, key, step
)
SELECT run_id, step,
  max(value) FILTER (WHERE key = 'train_loss') AS train_loss, max(value) FILTER (WHERE key = 'val_loss') AS val_loss,
  max(value) FILTER (WHERE key = 'train_roc_auc') AS train_roc_auc, max(value) FILTER (WHERE key = 'val_roc_auc') AS val_roc_auc
FROM l GROUP BY run_id, step
"""

FINAL_METRICS_LATEST_SQL = """
SELECT run_id, key, arg_max(value, (timestamp, value)) AS value, count(*) AS copies
FROM run_metrics WHERE starts_with(key, 'final_') GROUP BY run_id, key
"""

RUN_LEADERBOARD_SQL = f"""
WITH f AS ({FINAL_METRICS_LATEST_SQL}),
w AS (
  SELECT run_id, max(value) FILTER (WHERE key = 'final_val_roc_auc') AS auc,
         max(value) FILTER (WHERE key = 'final_val_accuracy') AS acc, max(value) FILTER (WHERE key = 'final_val_f1') AS f1
  FROM f GROUP BY run_id
)
SELECT CAST(row_number() OVER (ORDER BY w.auc DESC, w.run_id) AS INTEGER) AS rank, w.run_id, r.experiment_id,
       e.name AS experiment_name, r.run_name, w.auc AS final_val_roc_auc, w.acc AS final_val_accuracy, w.f1 AS final_val_f1
FROM w LEFT JOIN runs r ON r.run_id = w.run_id LEFT JOIN experiments e ON e.experiment_id = r.experiment_id
WHERE w.auc IS NOT NULL AND NOT isnan(w.auc)
"""

EPOCH_DURATIONS_SQL = """
WITH v AS (SELECT run_id, step, min(timestamp) AS ts FROM run_metrics WHERE key = 'val_loss' AND step >= 1 GROUP BY run_id, step),
g AS (SELECT run_id, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY run_id ORDER BY step)) AS gap FROM v)
SELECT g.run_id, count(gap) AS intervals, avg(gap) / 1e6 AS mean_s, min(gap) / 1e6 AS min_s, max(gap) / 1e6 AS max_s,
       (epoch_us(r.end_time) - epoch_us(r.start_time)) / 1e6 AS wall_s
FROM g LEFT JOIN runs r ON r.run_id = g.run_id
GROUP BY g.run_id, r.end_time, r.start_time
"""

APPROX_ROC_AUC_TOLERANCE = 0.002
