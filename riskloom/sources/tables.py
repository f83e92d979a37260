"""Typed scans of the Parquet tables under a tables folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from riskloom.sources.schemas import TABLES


class MissingColumnError(ValueError):
    """A requested column is not in the table."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _conformed(df: DataFrame, schema: StructType, strict: bool, nan_as_null: bool) -> list[Column]:
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if strict and missing:
        raise MissingColumnError(f"missing column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name in have:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if nan_as_null and isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        cols.append(c.alias(f.name))
    return cols


def conform(df: DataFrame, schema: StructType, strict: bool = True, nan_as_null: bool = True) -> DataFrame:
    """Bind columns of ``df`` to ``schema`` by name, casting to declared types.

    Strict mode raises when a declared column is absent; lenient mode adds
    it as NULL.  Floating NaN becomes NULL unless ``nan_as_null`` is False.
    Columns not in the schema are dropped.
    """
    return df.select(*_conformed(df, schema, strict, nan_as_null))


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    nan_as_null: bool = False,
    strict: bool = True,
    with_line: bool = False,
) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` under its declared schema.

    ``with_line`` adds ``line_key``, a hash of the file name and row index of
    each line: a row identity that survives repartitioning, task retries and
    executor loss, and keeps repeated lines distinguishable.
    """
    raw = spark.read.parquet(table_path(tables_dir, name))
    schema = TABLES.get(name)
    cols = _conformed(raw, schema, strict, nan_as_null) if schema is not None else [F.col(c) for c in raw.columns]
    if with_line:
        cols.append(F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index")).alias("line_key"))
    return raw.select(*cols)
