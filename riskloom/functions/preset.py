"""The credit-default preset: column names and the fixed cleaning rules.

The library works for any tabular binary-risk problem with column names as
parameters; these values describe the 90-day-delinquency applicant file and
are the defaults of every job.
"""

from __future__ import annotations

LABEL = "label"
ID = "id"

# Raw applicant features in the model's input order.
FEATURES = (
    "utilization",
    "age",
    "late_30_59",
    "debt_ratio",
    "income",
    "open_lines",
    "late_90",
    "real_estate",
    "late_60_89",
    "dependents",
)

# The model input: the raw features plus the synthetic 0/1 sex column.
MODEL_FEATURES = FEATURES + ("sex_num",)

# Label followed by the features: the columns profiled and correlated.
PROFILE_COLUMNS = (LABEL,) + FEATURES

# Fixed one-sided caps: column -> ("upper" | "lower", limit).
CAPS = {
    "utilization": ("upper", 1.0),
    "age": ("lower", 18),
    "late_30_59": ("upper", 10),
    "debt_ratio": ("upper", 10.0),
    "income": ("upper", 30000.0),
    "late_90": ("upper", 10),
    "late_60_89": ("upper", 10),
    "dependents": ("upper", 10),
}

# Columns whose missing values are filled with training medians.
IMPUTE_COLUMNS = ("income", "dependents")

# Skewed columns clipped to their training p1 and p99.
WINSOR_COLUMNS = ("utilization", "debt_ratio", "income", "late_30_59", "late_60_89", "late_90")

# Columns passed through ln(1 + max(x, 0)).
LOG_COLUMNS = ("utilization", "debt_ratio", "income")

# Outlier-prone columns whose tails are profiled.
OUTLIER_COLUMNS = ("utilization", "debt_ratio", "late_30_59", "late_90", "late_60_89", "income", "dependents")

# Seeds of the synthetic sex column: training file and scoring file.
SEX_SEED_TRAIN = 42
SEX_SEED_TEST = 43

# Seed and validation share of the stratified split.
SPLIT_SEED = 42
VALIDATION_SHARE = 0.2

# Default decision threshold when a model stores none.
DEFAULT_THRESHOLD = 0.5

# Risk bands of a probability: below 0.33 low, below 0.66 medium, else high.
RISK_BANDS = ((0.33, "low"), (0.66, "medium"))
RISK_BAND_TOP = "high"

# Five right-closed probability buckets used by the serving report.
SCORE_BUCKET_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)
