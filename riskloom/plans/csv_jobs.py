"""Jobs on raw CSV files held as a table of ``file_id`` and ``content``: import applicants, score uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import finite_or_zero
from riskloom.operators import scoring
from riskloom.plans.jobs import _model, _out, _write, append_log
from riskloom.sources import csv_text
from riskloom.sources.csv_files import UPLOAD_NAMES, applicant_lines
from riskloom.sources.schemas import APPLICANTS
from riskloom.sources.tables import read_table


def import_applicant_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import raw applicant files into the typed applicant table and set unreadable lines aside.

    A line is unreadable if it has more fields than its header or a value that
    is no number of the column's kind.  One pass writes all lines to ``lines``,
    accepted and rejected ones in a folder each; ``applicants`` and
    ``quarantine`` (file, line number, text, reason) are written from them, and
    ``file_counts`` tells how many lines of each file were read, accepted and
    rejected.  Returns the accepted lines.
    """
    out = _out(spark, out_dir, "applicant-import")
    files = read_table(spark, tables_dir, "applicant_csv")
    lines = applicant_lines(csv_text.file_lines(files), ["file_id", "line_no", "text"])
    accepted = F.col("reason").isNull()
    # The text of accepted lines is in their columns already.
    split = _write(lines.withColumn("text", F.when(~accepted, F.col("text"))), f"{out}/lines")
    _write(split.where(~accepted).select("file_id", "line_no", "text", "reason"), f"{out}/quarantine")
    counts = split.groupBy("file_id").agg(F.count("*").alias("read"), F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("rejected"))
    counts = files.select("file_id").join(counts, "file_id", "left").na.fill(0)
    _write(counts, f"{out}/file_counts")
    return _write(split.where(accepted).select("file_id", "line_no", *APPLICANTS.fieldNames()), f"{out}/applicants")


def uploaded_lines(files: DataFrame, feature_order: list[str]) -> DataFrame:
    """``file_id, line_no``, one finite double per feature, and ``reason`` for lines that make their file unreadable.

    Missing and infinite values are 0.  Without a ``Sex_num`` column,
    ``sex_num`` is 1 where ``Sex`` is exactly ``male``.
    """
    own = {t: n for n, t in UPLOAD_NAMES.items()}
    texts = {f: csv_text.named(own[f]) for f in feature_order}
    values = {f: finite_or_zero(csv_text.number(t, "double")) for f, t in texts.items()}
    if "sex_num" in values:
        sex = F.get("fields", F.array_position("header", own["sex"]).cast("int") - 1)
        encoded = F.when(sex == "male", 1.0).otherwise(0.0)
        values["sex_num"] = F.when(csv_text.has_column(own["sex_num"]), values["sex_num"]).otherwise(encoded)
    reason = csv_text.why_unreadable([(own[f], t, "double") for f, t in texts.items()])
    return csv_text.file_lines(files).select("file_id", "line_no", *[v.alias(f) for f, v in values.items()], reason.alias("reason"))


def score_csv_upload(spark: SparkSession, tables_dir: str, out_dir: str | None = None, log_dir: str | None = None) -> DataFrame:
    """Score uploaded CSV files with the production model, export the scores as CSV and append them to the inference log.

    A file with one unreadable line is rejected as a whole, so the lines are
    written first and scored once every file has been decided on.
    ``rejected_files`` lists each with its first unreadable line and the reason.
    Returns features before standardizing, score and decision of every line of
    the other files.
    """
    out = _out(spark, out_dir, "csv-serve")
    model = _model(spark, tables_dir)
    lines = _write(uploaded_lines(read_table(spark, tables_dir, "upload_csv"), model.feature_order), f"{out}/lines")
    unreadable = lines.where("reason is not null").groupBy("file_id").agg(F.min(F.struct("line_no", "reason")).alias("first"))
    rejected = _write(unreadable.select("file_id", "first.*"), f"{out}/rejected_files")
    readable = lines.join(rejected, "file_id", "left_anti")
    scored = _write(scoring.score_aligned(readable, model, ["file_id", "line_no"]), f"{out}/predictions")
    result = scored.drop("threshold")
    result.write.mode("overwrite").option("header", True).csv(f"{out}/predictions_csv")
    append_log(scored, model.feature_order, log_dir or f"{out}/inference_log")
    return result
