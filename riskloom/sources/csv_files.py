"""Header CSV files of applicants, as the credit data set is distributed, and as users upload them.

The public credit-delinquency data set ships as header CSV files whose first
column has a blank name (a written index) and whose other columns use long
descriptive names.  Columns are bound by the name in each file's own header, so
files may differ in columns and order.  Missing values (empty, ``NA``, ``N/A``,
``NaN``, ``null``) and absent columns are NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.columns import quoted
from riskloom.sources import csv_text
from riskloom.sources.schemas import APPLICANTS, SCORE_UPLOADS
from riskloom.sources.tables import MissingColumnError

# Column names of the distributed credit data set, mapped to the names used here.
SOURCE_NAMES = {
    "SeriousDlqin2yrs": "label",
    "RevolvingUtilizationOfUnsecuredLines": "utilization",
    "age": "age",
    "NumberOfTime30-59DaysPastDueNotWorse": "late_30_59",
    "DebtRatio": "debt_ratio",
    "MonthlyIncome": "income",
    "NumberOfOpenCreditLinesAndLoans": "open_lines",
    "NumberOfTimes90DaysLate": "late_90",
    "NumberRealEstateLoansOrLines": "real_estate",
    "NumberOfTime60-89DaysPastDueNotWorse": "late_60_89",
    "NumberOfDependents": "dependents",
}

# Names Spark or pandas give a blank header: the written row index.
INDEX_NAMES = ("_c0", "Unnamed: 0", "")

OPTIONAL = ("id", "label")


def column_names(target: str, names: Mapping[str, str] = SOURCE_NAMES) -> tuple[str, ...]:
    """The headers under which files carry the column ``target``."""
    return tuple(n for n, t in names.items() if t == target) + (INDEX_NAMES if target == "id" else ()) + (target,)


def applicant_lines(lines: DataFrame, keep: Sequence[str] = (), names: Mapping[str, str] | None = None) -> DataFrame:
    """``keep`` columns, the applicant columns and ``reason``, which tells why a line is unreadable and is null for others.

    ``lines`` has ``header`` and ``fields``.  Without ``names``, only the data set's own names are known.
    """
    own = {t: n for n, t in SOURCE_NAMES.items()} | {"id": ""}
    texts = {f.name: csv_text.named(*(column_names(f.name, names) if names else (own[f.name],))) for f in APPLICANTS.fields}
    kinds = {f.name: f.dataType.simpleString() for f in APPLICANTS.fields}
    return lines.select(*keep, *[csv_text.number(t, kinds[c]).alias(c) for c, t in texts.items()],
                        csv_text.why_unreadable([(own[c], t, kinds[c]) for c, t in texts.items()]).alias("reason"))


def read_applicant_csv(spark: SparkSession, path: str, names: Mapping[str, str] = SOURCE_NAMES) -> DataFrame:
    """Applicant CSV file(s) under ``path`` in the declared applicant schema.

    Files are read in splits of lines, so they may be of any size; fields must
    not hold line breaks.  An absent feature is an error, and so is a line that
    cannot be read, when it is reached.
    """
    raw = spark.read.text(path).where("value != ''").select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                                                            F.monotonically_increasing_id().alias("nth"))
    headers = raw.where("block = 0").groupBy("file").agg(F.min_by("value", "nth").alias("first")).withColumn("header", csv_text.line_fields(F.col("first")))
    for found in headers.select("header").distinct().collect():
        absent = [f.name for f in APPLICANTS.fields if f.name not in OPTIONAL and not set(column_names(f.name, names)) & set(found.header)]
        if absent:
            raise MissingColumnError(f"missing column(s): {', '.join(absent)}")
    lines = raw.join(headers, "file").where("value != first").withColumn("fields", csv_text.line_fields(F.col("value")))
    rows = applicant_lines(lines, ["file"], names)
    readable = F.when(F.col("reason").isNull(), True).otherwise(F.raise_error(F.concat("file", F.lit(": "), "reason")).cast("boolean"))
    return rows.where(readable).select(*APPLICANTS.fieldNames())


def write_applicant_csv(df: DataFrame, path: str, names: Mapping[str, str] = SOURCE_NAMES) -> None:
    """Write applicants as header CSV with the data set's own column names; ``id`` as the blank index."""
    back = {v: k for k, v in names.items()}
    cols = [F.col(c).alias("" if c == "id" else back.get(c, c)) for c in df.columns]
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)


# Column names of uploaded files: the data set's names plus the synthetic category columns.
UPLOAD_NAMES = {**SOURCE_NAMES, "Sex": "sex", "Sex_num": "sex_num"}


def read_upload_csv(spark: SparkSession, path: str, upload_id: int | None = None,
                    names: Mapping[str, str] = UPLOAD_NAMES) -> DataFrame:
    """Uploaded header CSV file(s) as rows of the upload table, ready for the serving path.

    All files under ``path`` must share one header.  ``present`` lists the
    header's columns under the names used here, in header order; columns the
    file lacks are NULL.  ``row_no`` is each row's 0-based line within its
    file, from per-split row counts of the scan (splits are numbered by
    their byte offset in the file), so no task sees a whole file.
    ``upload_id`` defaults to a hash of the file path; ``uploaded_at`` is the
    file's modification time.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    by_target: dict[str, str] = {}
    for col in raw.columns:
        target = "id" if col in INDEX_NAMES else names.get(col, col)
        if target in by_target:
            raise ValueError(f"columns {by_target[target]!r} and {col!r} both map to {target!r}")
        by_target[target] = col
    scan = raw.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"), F.monotonically_increasing_id().alias("_mono"))
    # One row per file split: bounded by the number of input partitions.
    splits = scan.groupBy("_file", "_block").agg(F.min("_mono").alias("_m0"), F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    rows = scan.join(splits, ["_file", "_block"])
    uid = F.lit(int(upload_id)) if upload_id is not None else F.abs(F.xxhash64("_file"))
    cols = [
        uid.cast("long").alias("upload_id"),
        (F.col("_off") + F.col("_mono") - F.col("_m0")).cast("int").alias("row_no"),
        F.col("_mtime").cast("timestamp_ntz").alias("uploaded_at"),
        F.array(*[F.lit(t) for t in by_target]).cast("array<string>").alias("present"),
    ]
    for f in SCORE_UPLOADS.fields[4:]:
        if f.name not in by_target:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif f.dataType.typeName() == "string":
            c = F.col(quoted(by_target[f.name]))
            cols.append(F.when(c == F.lit(""), F.lit(None)).otherwise(c).alias(f.name))
        else:
            text = F.trim(F.col(quoted(by_target[f.name])))
            cols.append(csv_text.number(F.when(~text.isin(*csv_text.NULL_TOKENS), text), f.dataType.simpleString()).alias(f.name))
    return rows.select(*cols)
