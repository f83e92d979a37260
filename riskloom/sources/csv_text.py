"""Header CSV text as table columns: split files into lines and lines into fields, and bind columns by name.

``spark.read.csv`` binds the columns of all files by the header of the first.
Here every file keeps its own header, so files with other columns, or the same
in another order, can be read together.  Fields may be quoted and then hold
commas, line breaks and doubled quotes.  All of it is built-in functions, linear
in the length of the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that stand for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null")
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_INFINITY = r"(?i)^[+-]?inf(inity)?$"

# Separators outside quotes are marked, so that splitting at a mark leaves quoted ones alone.
_ESCAPE, _ESCAPED, _LINE_END, _COMMA = "\u001e", "\u001e0", "\u001e1", "\u001e2"


def _marked(text: Column) -> Column:
    def mark(piece: Column, nth: Column) -> Column:
        outside = F.replace(F.replace(piece, F.lit("\n"), F.lit(_LINE_END)), F.lit(","), F.lit(_COMMA))
        return F.when(nth % 2 == 0, outside).otherwise(piece)

    text = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPED))
    return F.array_join(F.transform(F.split(text, '"', -1), mark), '"')


def _plain(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(_COMMA), F.lit(",")), F.lit(_ESCAPED), F.lit(_ESCAPE))


def _fields(line: Column) -> Column:
    quoted = lambda f: f.startswith('"') & f.endswith('"') & (F.length(f) > 1)
    unquoted = lambda f: F.when(quoted(f), F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(F.split(line, _COMMA, -1), lambda f: unquoted(F.replace(f, F.lit(_ESCAPED), F.lit(_ESCAPE))))


def line_fields(line: Column) -> Column:
    """The fields of one line that holds no line break."""
    return _fields(_marked(F.regexp_replace(line, "^\ufeff|\r$", "")))


def file_lines(files: DataFrame, key: str = "file_id", content: str = "content") -> DataFrame:
    """``key, line_no, text, header, fields`` for every data line of every file; ``line_no`` starts at 0.

    Empty lines are skipped.  A file without data lines gives no rows.
    """
    lines = F.split(_marked(F.regexp_replace(F.col(content), "^\ufeff", "")), _LINE_END, -1)
    lines = F.filter(F.transform(lines, lambda line: F.regexp_replace(line, "\r$", "")), lambda line: line != "")
    split = files.select(key, lines.alias("lines")).select(key, _fields(F.get("lines", F.lit(0))).alias("header"), F.slice("lines", 2, 2**31 - 1).alias("lines"))
    rows = split.select(key, "header", F.posexplode("lines").alias("line_no", "line"))
    return rows.select(key, F.col("line_no").cast("long"), _plain(F.col("line")).alias("text"), "header", _fields(F.col("line")).alias("fields"))


def named(*names: str) -> Column:
    """The field under the first of ``names`` that the line's header has, trimmed; null where it is absent or missing."""
    text = F.trim(F.get("fields", F.greatest(*[F.array_position("header", n) for n in names], F.lit(0)).cast("int") - 1))
    return F.when(~text.isin(*NULL_TOKENS), text)


def has_column(name: str) -> Column:
    return F.array_contains("header", name)


def number(text: Column, kind: str) -> Column:
    """``text`` as a number of type ``kind``; null if it is not one.  Whole numbers may be written as ``2.0``."""
    value = F.when(text.rlike(_NUMBER) | text.rlike(_INFINITY), F.coalesce(text.try_cast("double"), F.when(text.startswith("-"), float("-inf")).otherwise(float("inf"))))
    if kind == "double":
        return value
    return F.coalesce(F.when(text.rlike(_NUMBER), text.try_cast(kind)), F.when(value == F.floor(value), value.try_cast(kind)))


def why_unreadable(numbers: Sequence[tuple[str, Column, str]]) -> Column:
    """The reason why a line cannot be read, or null: too many fields, or text that is no number in one of ``(name, text, kind)``."""
    reason = F.when(F.size("fields") > F.size("header"), F.concat(F.size("fields"), F.lit(" fields under "), F.size("header"), F.lit(" columns")))
    bad = [F.when(text.isNotNull() & number(text, kind).isNull(), F.concat(F.lit(f"{name or 'index'} is not {'a number' if kind == 'double' else 'a whole number'}: "), text))
           for name, text, kind in numbers]
    return F.coalesce(reason, *bad)
