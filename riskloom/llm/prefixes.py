"""The trie of turns that conversations share from their start, with what a shared prefix saves.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it.  Sums over subtrees come from an Euler tour: every node has
an arc that enters and an arc that leaves it, the list of arcs is ranked, and
the difference of running totals at a node's two arcs is the sum over its subtree.

Prefixes are compared by 128-bit fingerprints of their roles and texts.  No step
holds the children or members of one node in one task: children are taken in
slices, long conversations and the tour in blocks.

Defined results: null roles and texts are empty strings; null turn numbers come
first, and equal ones follow role, the text's first 64 characters and its hash;
repeated rows are repeated turns; rows without a conversation id are left out;
texts count whole; an empty table gives no nodes; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.ordered import number_within_groups
from riskloom.llm.tables import materialize

#: Rows of a conversation or of the tour that one window holds.
BLOCK = 100_000
#: Slices into which the children of every node are dealt.
SLICES = 256
#: Conversation ids that are joined into one text before hashing.
IDS_PER_PIECE = 4096
#: A list of at most this many cells is walked by one task.
WALKED_CELLS = 100_000

#: What a cell of a linked list learns in a round: its own row, or what a neighbour that goes leaves it.
NOTE = {"before": "string", "after": "string", "width": "long", "new_before": "string", "new_after": "string", "gained": "long", "gone": "string"}

NODE = ["depth", "a", "b"]
PARENT = ["parent_depth", "parent_a", "parent_b"]


def running(rows: DataFrame, keys: list[str], position: str, values: list[str], total=F.sum, add=lambda x, y: x + y, block: int = BLOCK) -> DataFrame:
    """Replace each of ``values`` by its total up to and including the row, in the order of ``position``.

    ``position`` numbers the rows of each group without gaps, so that a block
    of positions is a bounded window; what lies before a block is added to it.
    """
    rows = rows.withColumn("_block", F.floor(F.col(position) / block))
    inside = Window.partitionBy(*keys, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(*keys, "_block").agg(*[total(v).alias(v) for v in values])
              .select(*keys, "_block", *[total(v).over(earlier).alias(f"_{v}") for v in values]).where("_block > 0"))
    kept = [c for c in rows.columns if c not in values]
    return (rows.select(*kept, *[total(v).over(inside).alias(v) for v in values]).join(before, [*keys, "_block"], "left")
            .select(*[c for c in kept if c != "_block"], *[add(F.coalesce(f"_{v}", F.lit(0)), F.col(v)).alias(v) for v in values]))


def shared_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, parent_a, parent_b, chars`` for every turn: the fingerprint of all turns up to it, and of those before it."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("begins"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("b"), text, role).alias("b"), F.length(text).cast("long").alias("chars"))
    said = number_within_groups(said, ["conv_id"], ["turn", "role", "begins", "a", "b"], "depth")
    said = said.select("conv_id", "depth", "chars", *[F.xxhash64(c, "depth").alias(c) for c in "ab"], *[F.xxhash64(c, "depth").alias(f"parent_{c}") for c in "ab"])
    said = running(said, ["conv_id"], "depth", ["a", "b"], F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return said.withColumns({f"parent_{c}": F.col(c).bitwiseXOR(F.col(f"parent_{c}")) for c in "ab"})


def hash_ids(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` for every node of ``ends`` (``conv_id`` and the node's columns): the hash of its ids in ascending order, joined by commas.

    The ids pass through the hash in short pieces, so a node at which a large
    share of all conversations end takes no more memory than any other.
    """
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    pieces = ends.groupBy(*NODE, piece.alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for depth, a, b, ids in zip(batch["depth"], batch["a"], batch["b"], batch["ids"]):
                if node != (depth, a, b):
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (depth, a, b), hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends_sha256"])

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return ordered.mapInPandas(digest, "depth long, a long, b long, ends_sha256 string")


def list_ranks(cells: DataFrame, walked: int = WALKED_CELLS) -> DataFrame:
    """``cell, rank`` of a linked list ``cell, before, after``; the first cell, whose ``before`` is null, has rank 0.

    While the list is too long for one task, each round takes out the cells
    whose random draw is lower than those of both neighbours, about a third,
    and notes how far they lie behind the cell before them.  After the short
    list has been walked, the cells return in reverse.
    """
    cells = materialize(cells.select("cell", "before", "after", F.lit(1).cast("long").alias("width")), "list")
    rounds: list[DataFrame] = []
    while cells.count() > walked:
        draw = lambda c: F.xxhash64(F.lit(len(rounds)), c)
        goes = F.col("before").isNotNull() & F.col("after").isNotNull() & (draw("cell") < draw("before")) & (draw("cell") < draw("after"))

        def note(cell: str, **values: str) -> Column:
            return F.struct(F.col(cell).alias("cell"), *[(F.col(values[c]) if c in values else F.lit(None)).cast(kind).alias(c) for c, kind in NOTE.items()])

        own = note("cell", before="before", after="after", width="width")
        to_neighbours = F.array(note("before", new_after="after", gained="width", gone="cell"), note("after", new_before="before"))
        notes = cells.select(F.explode(F.when(goes, to_neighbours).otherwise(F.array(own))).alias("n")).select("n.*")
        left = notes.groupBy("cell").agg(
            F.coalesce(F.max("new_before"), F.max("before")).alias("before"), F.coalesce(F.max("new_after"), F.max("after")).alias("after"),
            F.max("width").alias("behind"), F.coalesce(F.max("gained"), F.lit(0)).alias("gained"), F.max("gone").alias("gone"))
        left = materialize(left.select("cell", "before", "after", (F.col("behind") + F.col("gained")).alias("width"), "gone", "behind"), "list")
        rounds.append(left.select("cell", "gone", "behind"))
        cells = left.select("cell", "before", "after", "width")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if held:
            rows = pd.concat(held, ignore_index=True)
            after = dict(zip(rows["cell"], zip(rows["after"], rows["width"])))
            cell, rank, found = rows["cell"][rows["before"].isna()].iloc[0], 0, []
            while cell in after:
                found.append((cell, rank))
                cell, width = after[cell]
                rank += width
            yield pd.DataFrame(found, columns=["cell", "rank"])

    ranks = cells.repartition(1).mapInPandas(walk, "cell string, rank long")
    for left in reversed(rounds):
        both = F.array(F.struct("cell", "rank"), F.struct(F.col("gone").alias("cell"), (F.col("rank") + F.col("behind")).alias("rank")))
        ranks = materialize(left.join(ranks, "cell").select(F.explode(both).alias("c")).select("c.*").where("cell is not null"), "ranks")
    return ranks


def _with_neighbours(nodes: DataFrame) -> DataFrame:
    """Add each node's parent, first and last child and the siblings beside it, each named by its smallest member."""
    nodes = nodes.withColumn("slice", F.pmod(F.xxhash64("conv_id"), F.lit(SLICES)))
    slices = nodes.where("depth > 0").groupBy(*PARENT, "slice").agg(F.min("conv_id").alias("first"), F.max("conv_id").alias("last"), F.count("*").alias("n"))
    along = Window.partitionBy(*PARENT).orderBy("slice")
    slices = slices.withColumns({"slice_before": F.lag("last").over(along), "slice_after": F.lead("first").over(along)})
    families = slices.groupBy(*[F.col(p).alias(n) for p, n in zip(PARENT, NODE)]).agg(
        F.min_by("first", "slice").alias("first_child"), F.max_by("last", "slice").alias("last_child"), F.sum("n").alias("n_children"))
    parents = nodes.select(*[F.col(n).alias(p) for n, p in zip(NODE, PARENT)], F.col("conv_id").alias("parent_conv_id"))
    beside = Window.partitionBy(*PARENT, "slice").orderBy("conv_id")
    return (nodes.join(slices.join(parents, PARENT).drop("first", "last", "n"), [*PARENT, "slice"], "left")
            .withColumns({"sibling_before": F.coalesce(F.lag("conv_id").over(beside), "slice_before"),
                          "sibling_after": F.coalesce(F.lead("conv_id").over(beside), "slice_after")})
            .join(families, NODE, "left").drop("slice", "slice_before", "slice_after", *PARENT))


def _arcs(nodes: DataFrame) -> DataFrame:
    """The tour as a linked list: ``conv_id, depth, cell, before, after`` for the arc into and the arc out of every node."""
    def arc(way: str, conv_id: str, down: int = 0) -> Column:
        return F.when(F.col(conv_id).isNotNull(), F.concat(F.lit(way), F.col(conv_id), F.lit("/"), F.col("depth") + down))

    enters = F.struct(arc("in ", "conv_id").alias("cell"), F.coalesce(arc("out ", "sibling_before"), arc("in ", "parent_conv_id", -1)).alias("before"),
                      F.coalesce(arc("in ", "first_child", 1), arc("out ", "conv_id")).alias("after"))
    leaves = F.struct(arc("out ", "conv_id").alias("cell"), F.coalesce(arc("out ", "last_child", 1), arc("in ", "conv_id")).alias("before"),
                      F.coalesce(arc("in ", "sibling_after"), arc("out ", "parent_conv_id", -1)).alias("after"))
    return nodes.select("conv_id", "depth", F.explode(F.array(enters, leaves)).alias("arc")).select("conv_id", "depth", "arc.*")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, walked: int = WALKED_CELLS, block: int = BLOCK) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (``depth`` 0) down.

    ``turns`` needs ``conv_id, turn, role, text``.  ``conversations`` may name
    further conversations (``conv_id``) that have no turns; they belong to the root.

    ``conv_id`` is the smallest member and names the node together with its
    depth; ``parent_conv_id`` names the parent.  ``n_convs`` counts members,
    ``n_children`` children, ``n_leaves`` the nodes without children in the
    subtree.  ``saved_tokens`` sums, over the subtree, the characters that need
    no second computation when a node's last text is shared by its members.
    ``ends_sha256`` hashes the ids of the conversations that end at the node.
    """
    said = materialize(shared_prefixes(turns), "prefixes")
    last = said.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("n")).select("conv_id", "n.*")
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(last, "conv_id", "left_anti")
        last = last.union(silent.select("conv_id", *[F.lit(0).cast("long") for _ in NODE]))
    last = materialize(last, "ends")
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(c) for c in NODE], *[F.lit(None).cast("long").alias(c) for c in PARENT], "conv_id", "n_convs", F.lit(0).cast("long").alias("chars"))
    below = said.groupBy(*NODE).agg((F.min("depth") - 1).alias(PARENT[0]), F.min("parent_a").alias(PARENT[1]), F.min("parent_b").alias(PARENT[2]),
                                    F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("chars").alias("chars"))
    nodes = materialize(root.union(below), "nodes")
    nodes = materialize(_with_neighbours(nodes).join(hash_ids(last), NODE, "left"), "nodes")

    arcs = materialize(_arcs(nodes), "arcs")
    ranked = arcs.select("conv_id", "depth", "cell").join(list_ranks(arcs, walked), "cell")
    entering = F.col("cell").startswith("in ")
    facts = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "ends_sha256",
                         F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("own_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saved"))
    tour = ranked.join(facts, ["conv_id", "depth"]).withColumns({
        "n_leaves": F.when(entering, F.col("own_leaves")).otherwise(0), "saved_tokens": F.when(entering, F.col("own_saved")).otherwise(0)}).drop("cell")
    tour = running(tour, [], "rank", ["n_leaves", "saved_tokens"], block=block)
    subtree = lambda c, own: (F.max(c) - F.min(c) + F.min(own)).alias(c)
    return tour.groupBy("conv_id", "depth").agg(
        F.min("parent_conv_id").alias("parent_conv_id"), F.min("n_convs").alias("n_convs"), F.min("n_children").alias("n_children"),
        subtree("n_leaves", "own_leaves"), subtree("saved_tokens", "own_saved"),
        F.coalesce(F.min("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
