"""Remove lines that repeat across documents, also when copies differ by a few edits.

Exact repeats are found by hash.  For near repeats every line is cut into one
segment more than the edits allowed, so a line within that distance shares at
least one whole segment at almost the same place.  Each line offers its
substrings at the lengths and offsets where such a segment can lie; lines that
offer the same one are candidates, and a banded bit-parallel edit distance
settles each pair.  Where more than ``SMALL_GROUP`` different lines share a
segment, each is first compared with the first of them.  Those that this does not
settle meet all others, in blocks that tasks share, until one is near enough; a
distance is computed only if the letters of both lines, and their pairs of
neighbouring letters, differ as little as that many edits allow.

All of it is column expressions.  Only lines of at least ``min_chars``
characters count, as short ones repeat by chance.

Defined results: the first occurrence by document id (null first) and position
stays, later ones go; of near repeats one wording stays; lines are compared
without surrounding spaces; a null text stays null; rows that repeat both id and
text are one document and get equal results; extra columns are returned as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tables import materialize

MIN_CHARS = 30
EDITS = 2
SMALL_GROUP = 16
#: Lines in a block of a larger group.
BLOCK_LINES = 256
#: Keys up to this number (16 MB) are broadcast to filter a scan; more of them are joined by shuffle.
BROADCAST_KEYS = 1_000_000


def segment_keys(text: Column, length: Column, edits: int) -> Column:
    """Hashes of the substrings that a line within ``edits`` of this one can have as a segment.

    A line of ``n`` characters has ``edits + 1`` segments of nearly equal
    length.  For each length that the shorter line of a pair can have, the
    segment's start may be shifted only by edits left over on both sides.
    """
    keys = []
    for shorter in range(edits + 1):
        n = length - shorter
        base, longer_from = F.floor(n / (edits + 1)), (edits + 1) - n % (edits + 1)
        for i in range(edits + 1):
            start = 1 + i * base + F.greatest(F.lit(0), i - longer_from)
            size = (base + (F.lit(i) >= longer_from).cast("int")).cast("int")
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                keys.append(F.xxhash64(n, F.lit(i), F.substr(text, (start + shift).cast("int"), size)))
    return F.array(*keys)


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` insertions, deletions and changes apart.

    What both strings begin and end with is cut off first.  The vertical differences of a band of ``2 * edits + 1`` diagonals are bits
    of one number, so each character of ``b`` takes a few bit operations.
    """
    top, full = 2 * edits, (1 << (2 * edits + 1)) - 1

    def cut(pair: Column) -> Column:
        """Both strings without their common beginning, reversed."""
        shared = F.aggregate(F.array(*[F.lit(1 << i) for i in range(24, -1, -1)]), F.lit(0), lambda n, more: F.when(
            F.substr(pair.a, F.lit(1), n + more) == F.substr(pair.b, F.lit(1), n + more), n + more).otherwise(n))
        return _let(shared, lambda n: F.struct(F.reverse(F.substr(pair.a, n + 1)).alias("a"), F.reverse(F.substr(pair.b, n + 1)).alias("b")))

    def compare(pair: Column) -> Column:
        padded = [F.concat(x, F.lit("." * (edits + 1))) for x in (pair.a, pair.b)]  # the same end leaves the distance as it is
        return _let(F.struct(F.split(padded[0], "").alias("a"), F.split(padded[1], "").alias("b"),
                             F.char_length(padded[0]).alias("m"), F.char_length(padded[1]).alias("n")), distance)

    def distance(s: Column) -> Column:
        def step(now: Column, j: Column) -> Column:
            letter = F.get(s.b, j)
            same = sum((F.when(F.get(s.a, j + (d - edits)) == letter, 1 << d).otherwise(0) for d in range(top + 1)), F.lit(0))

            def vertical(x: Column) -> Column:
                zero = (((x.same.bitwiseAND(now.up) + now.up).bitwiseXOR(now.up)).bitwiseOR(x.same).bitwiseOR(now.down)).bitwiseAND(F.lit(full))
                return _let(F.struct(zero.alias("zero")), horizontal)

            def horizontal(x: Column) -> Column:
                up = now.down.bitwiseOR(F.lit(full).bitwiseXOR(x.zero.bitwiseOR(now.up)))
                return _let(F.struct(x.zero.alias("zero"), up.alias("up"), x.zero.bitwiseAND(now.up).alias("down")), after)

            def after(x: Column) -> Column:
                moved = F.shiftright(x.zero, 1)
                edge = top - 1 - (j - (s.m - edits))  # past the last row's diagonal the distance follows that row
                on_row = F.when(F.call_function("shiftright", x.up, edge).bitwiseAND(F.lit(1)) == 1, 1).when(F.call_function("shiftright", x.down, edge).bitwiseAND(F.lit(1)) == 1, -1).otherwise(0)
                return F.struct(
                    x.down.bitwiseOR(F.lit(full).bitwiseXOR(moved.bitwiseOR(x.up))).alias("up"), moved.bitwiseAND(x.up).alias("down"),
                    (now.cost + F.when(j < s.m - edits, 1 - F.shiftright(x.zero, top)).otherwise(on_row)).alias("cost"))

            return _let(F.struct(same.alias("same")), vertical)

        first = F.struct(F.lit(full & (full << edits)).alias("up"), F.lit(0).alias("down"), F.lit(edits).alias("cost"))
        hopeless = 2 * edits + s.n - s.m  # later columns cannot lower the cost by more
        return F.aggregate(F.sequence(F.lit(0), s.n - 1), first, lambda now, j: F.when(now.cost > hopeless, now).otherwise(step(now, j)), lambda x: x.cost)

    pair = F.struct(a.alias("a"), b.alias("b"))
    return (F.abs(F.char_length(a) - F.char_length(b)) <= edits) & (_let(pair, lambda p: _let(cut(p), lambda q: _let(cut(q), compare))) <= edits)


def letter_marks(text: Column, width: int) -> Column:
    """64 bits, each of which tells whether an odd number of the text's runs of ``width`` letters hash to it; an edit changes at most ``2 * width``."""
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(F.substr(text, i, F.lit(width))), F.lit(64)).cast("int"))
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - width + 1, F.lit(1)))
    return F.aggregate(starts, F.lit(0).cast("long"), lambda bits, i: bits.bitwiseXOR(bit(i)))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _having(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Rows whose ``name`` is among ``keys``, a written table of distinct values."""
    return rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys, name, "left_semi")


def near_repeats(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Of ``lines`` (``line, body``; ``line`` is the hash of ``body``), the ids that lie within ``edits`` of a smaller id."""
    length = F.char_length("body")
    offered = materialize(lines.select("line", F.explode(segment_keys(F.col("body"), length, edits)).alias("key")), "segment-keys")
    shared = materialize(offered.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a < b").select("key"), "segments")
    members = materialize(_having(offered, shared, "key").distinct(), "segment-members")
    ids = materialize(members.select("line").distinct(), "segment-lines")
    bodies = materialize(_having(lines, ids, "line").groupBy("line").agg(F.first("body").alias("body")), "segment-bodies")

    def close(pairs: DataFrame) -> DataFrame:
        a, b = bodies.select(F.col("line").alias("low"), F.col("body").alias("a")), bodies.select(F.col("line").alias("line"), F.col("body").alias("b"))
        tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        pairs = materialize(pairs.distinct().join(a, "low").join(b, "line").repartition(tasks, "low", "line"), "line-pairs")
        return pairs.where(within_edits(F.col("a"), F.col("b"), edits)).select("line").distinct()

    groups = materialize(members.groupBy("key").agg(F.count("*").alias("n"), F.min("line").alias("low")), "segment-groups")
    small = members.join(groups.where(F.col("n") <= SMALL_GROUP).select("key"), "key", "left_semi")
    pairs = small.select("key", F.col("line").alias("low")).join(small, "key")
    crowded = members.join(groups.where(F.col("n") > SMALL_GROUP), "key")
    near = materialize(close(pairs.select("low", "line").union(crowded.select("low", "line")).where("low < line")), "near-lines")

    marks = bodies.join(crowded.select("line").distinct(), "line", "left_semi").select("line", "body", letter_marks(F.col("body"), 1).alias("ones"), letter_marks(F.col("body"), 2).alias("twos"))
    marks = materialize(marks.join(near.withColumn("settled", F.lit(True)), "line", "left"), "line-marks")
    blocks = F.ceil(F.col("n") / BLOCK_LINES)
    text = F.struct("line", "ones", "twos", "body")
    dealt = crowded.join(marks, "line").select("key", text.alias("text"), "settled", F.pmod("line", blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    later = dealt.where("settled is null").select("key", F.col("text").alias("b"), F.col("own").alias("block"), F.col("other").alias("low_block"))
    earlier = dealt.select("key", F.col("text").alias("a"), F.col("other").alias("block"), F.col("own").alias("low_block"))
    a, b = F.col("a"), F.col("b")
    alike = [F.bit_count(a[name].bitwiseXOR(b[name])) <= 2 * width * edits for width, name in ((1, "ones"), (2, "twos"))]
    same_block = (later["key"] == earlier["key"]) & (later["block"] == earlier["block"]) & (later["low_block"] == earlier["low_block"])
    found = later.join(earlier, same_block & (a.line < b.line) & alike[0] & alike[1] & within_edits(a.body, b.body, edits), "left_semi")
    return near.union(found.select("b.line").distinct())


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, min_chars: int = MIN_CHARS, edits: int = EDITS) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and ``removed_lines``, the positions (from 0) of what was cut.

    ``docs`` needs ``doc_id`` and ``text``; a column named ``removed_lines`` is replaced.
    """
    own = F.xxhash64("doc_id", "text")
    body = F.trim(F.col("_line"))
    lines = (docs.select("doc_id", own.alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("at", "_line"))
             .select("doc_id", "doc", "at", body.alias("body")).where(F.char_length("body") >= min_chars).withColumn("line", F.xxhash64("body")))
    place = F.struct("doc_id", "doc", "at")
    counted = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = materialize(counted.where("first != last").select("line", "first"), "repeated-lines")
    # Every wording is compared once, where it stands first.
    once = lines.join(F.broadcast(repeated) if repeated.count() <= BROADCAST_KEYS // 4 else repeated, "line", "left").where(F.col("first").isNull() | (place == F.col("first")))
    near = materialize(near_repeats(once.select("line", "body"), edits), "near-repeats")
    marked = repeated.join(near.withColumn("near", F.lit(True)), "line", "full").select("line", "first", "near")
    marked = materialize(marked, "marked-lines")
    marked = F.broadcast(marked) if marked.count() <= BROADCAST_KEYS // 4 else marked
    gone = lines.select("line", "doc_id", "doc", "at").join(marked, "line").where(F.col("near") | (place != F.col("first")))
    gone = gone.groupBy("doc").agg(F.array_sort(F.collect_set("at")).alias("gone"))
    kept = [c for c in docs.columns if c.lower() != "removed_lines"]
    none = F.array().cast("array<int>")
    joined = docs.select(F.struct(*kept).alias("_row"), own.alias("doc")).join(gone, "doc", "left").select("_row", F.coalesce("gone", none).alias("removed_lines"))
    text = F.array_join(F.filter(F.split("_row.text", "\n", -1), lambda _, i: ~F.array_contains("removed_lines", i)), "\n")
    text = F.when(F.size("removed_lines") == 0, F.col("_row.text")).otherwise(text)
    return joined.select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in kept], "removed_lines")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every row of ``documents`` without its repeated lines, with what was cut."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(spark, docs).select("doc_id", F.size("removed_lines").alias("n_removed"), "removed_lines", "text")
