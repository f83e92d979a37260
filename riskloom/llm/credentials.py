"""Find secrets in texts, linking the parts of a credential that was written down in pieces.

Patterns that stand for themselves (a password assignment, an access key id, a
long hexadecimal string) are always reported.  Weak candidates, such as a user
name, a key of unknown use or an address, are common in harmless text.  They are
reported only where complementary parts stand together: a secret with something
that says whom or what it opens.  Parts belong together when they lie in one
paragraph and at most ``REACH`` characters apart; they are joined as intervals,
by one sweep forward and one back over the parts of each paragraph, so that many
parts in one place never meet in pairs.

Everything is a column expression, and only positions are shuffled, never texts.

Defined results: a null text is empty; texts are searched whole; rows equal in id
and text are returned once; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REACH = 200


@dataclass(frozen=True)
class Part:
    """A pattern, what it is to a credential, and whether it is reported by itself.

    No pattern matches across a line end.  ``group`` must have ``least`` characters.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    least: int = 1
    strong: bool = False


_VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PARTS = (
    Part("assign", "secret", r"(?i)(password|passwd|secret|token|api_?key)" + _VALUE, 2, 6, strong=True),
    Part("access", "identifier", r"AKIA[A-Z0-9]{16,}", strong=True),
    Part("hex", "secret", r"[0-9a-f]{24,}", strong=True),
    Part("login", "identifier", r"(?i)\b(user|user_?name|login|account|client_?id|access_?key(?:_?id)?)" + _VALUE, 2, 3),
    Part("key", "secret", r"(?i)\b(pass|pwd|passphrase|credentials?|(?:private|secret|account|access|secret_access)_?key)" + _VALUE, 2, 6),
    Part("endpoint", "endpoint", r"""(?i)\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+"""),
)
#: What a part of each role needs beside it.
COMPLEMENTS = {"secret": ("identifier", "endpoint"), "identifier": ("secret",), "endpoint": ("secret",)}
PARAGRAPH_END = Part("", "", r"\n[\t\r\x20]*\n")


def _matches(text: Column, number: int, part: Part) -> Column:
    """Array of ``(number, nth, gap, length, counts)``: the gap is the text since the match before."""
    pattern = F.lit(part.pattern)
    pieces = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.regexp_extract_all(text, pattern, F.lit(part.group)).alias("value"),
                          F.split(text, part.pattern, -1).alias("gap"))
    found = F.transform(pieces, lambda p, nth: F.struct(
        F.lit(number).alias("number"), nth.alias("nth"), F.length(p.gap).alias("gap"), F.length(p.match).alias("length"), (F.length(p.value) >= part.least).alias("counts")))
    return F.when(text.rlike(part.pattern), F.filter(found, lambda p: p.length.isNotNull()))


def credential_parts(docs: DataFrame, parts: tuple[Part, ...] = PARTS) -> DataFrame:
    """``doc_id, text_hash, number, start, end, paragraph`` of every candidate; a text without any has one row of nulls.

    ``number`` is the position in ``parts``; ``end`` is exclusive; positions count characters.
    """
    text, none = F.coalesce("text", F.lit("")), F.array().cast("array<struct<number:int,nth:int,gap:int,length:int,counts:boolean>>")
    found = F.concat(*[F.coalesce(_matches(text, i, p), none) for i, p in enumerate(parts)])
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), found.alias("found"), F.coalesce(_matches(text, len(parts), PARAGRAPH_END), none).alias("ends"))
    rows = rows.groupBy("doc_id", "text_hash").agg(F.first("found").alias("found"), F.first("ends").alias("ends"))
    both = F.when(F.size("found") > 1, F.concat("found", "ends")).otherwise(F.col("found"))
    rows = rows.select("doc_id", "text_hash", F.explode_outer(both).alias("p")).select("doc_id", "text_hash", "p.*")
    row = ["doc_id", "text_hash"]
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy(*row, "number").orderBy("nth"))
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))
    ended = F.sum(F.when(F.col("number") == len(parts), 1).otherwise(0)).over(Window.partitionBy(*row).orderBy("start", "number"))
    kept = F.col("number").isNull() | (F.col("counts") & (F.col("number") < len(parts)))
    return rows.withColumn("paragraph", ended).select(*row, F.when(kept, F.col("number")).alias("number"), "start", "end", "paragraph")


def linked_parts(candidates: DataFrame, parts: tuple[Part, ...] = PARTS, reach: int = REACH) -> DataFrame:
    """Add ``reported``: true for strong parts, and for weak ones that complement a part within reach and overlap no strong one."""
    number_in = lambda test: F.col("number").isin(*[i for i, p in enumerate(parts) if test(p)])
    place = Window.partitionBy("doc_id", "text_hash", "paragraph")
    forward = place.orderBy("start", "number").rowsBetween(Window.unboundedPreceding, -1)
    back = place.orderBy(F.desc("start"), F.desc("number")).rowsBetween(Window.unboundedPreceding, -1)
    last_end = lambda test: F.max(F.when(number_in(test), F.col("end"))).over(forward)
    next_start = lambda test: F.min(F.when(number_in(test), F.col("start"))).over(back)
    rows = candidates
    for role in COMPLEMENTS:
        is_role = lambda p, role=role: p.role == role
        rows = rows.withColumn(f"gap_{role}", F.least(F.col("start") - last_end(is_role), next_start(is_role) - F.col("end")))
    overlaps = F.coalesce(last_end(lambda p: p.strong) > F.col("start"), F.lit(False)) | F.coalesce(next_start(lambda p: p.strong) < F.col("end"), F.lit(False))
    linked = F.lit(False)
    for role, needed in COMPLEMENTS.items():
        near = F.coalesce(F.least(*[F.col(f"gap_{n}") for n in needed], F.lit(reach + 1)) <= reach, F.lit(False))
        linked = linked | (number_in(lambda p: p.role == role) & near)
    return (rows.withColumn("overlaps", overlaps).withColumn("reported", number_in(lambda p: p.strong) | (linked & ~F.col("overlaps")))
            .drop("overlaps", *[f"gap_{role}" for role in COMPLEMENTS]))


def find_secrets(docs: DataFrame, parts: tuple[Part, ...] = PARTS, reach: int = REACH) -> DataFrame:
    """``doc_id, text_hash, secrets`` for every text of ``docs`` (``doc_id, text``).

    ``secrets`` is an array of ``(start, number, kind, end)`` in that order.
    """
    kinds = F.array(*[F.lit(p.kind) for p in parts])
    span = F.struct("start", "number", F.get(kinds, F.col("number")).alias("kind"), "end")
    found = linked_parts(credential_parts(docs, parts), parts, reach)
    return found.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.when(F.col("reported"), span))).alias("secrets"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    strong = [i for i, p in enumerate(PARTS) if p.strong]
    count = lambda i: F.size(F.filter("secrets", lambda s: s.number == i)).cast("long").alias(f"n_{PARTS[i].kind}")
    return found.select("doc_id", *[count(i) for i in strong], F.sha2(listed(F.filter("secrets", lambda s: s.number.isin(*strong))), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))
