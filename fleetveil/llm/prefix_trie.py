"""The trie of conversation prefixes, with what sharing them would save.

Conversations that begin with the same turns share a path from the root.
The tree's Euler tour has an enter and an exit arc for every node; pointer
jumping ranks the arcs, and running sums along the tour give each node the
leaves and savings of its subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetveil.llm.common import ranked
from fleetveil.operators.sequence import Scan, ordered_scan
from fleetveil.session import materialize, ship_package

#: Turns or arcs that are summed in one window.
BLOCK = 2 ** 16
#: Ids of one text piece when the members' ids are joined.
PIECE = 256


def numbered_turns(turns: DataFrame, *order: str) -> DataFrame:
    """``turns`` with their number ``at`` (from 1) in their ``conv_id``.

    Also adds the conversation's number of turns, ``length``.
    """
    placed = ranked(turns, "conv_id", *order)
    spans = placed.groupBy("conv_id").agg(F.min("place").alias("first"), F.count("*").alias("length"))
    return placed.join(spans, "conv_id").withColumn(
        "at", F.col("place") - F.col("first") + 1).drop("place", "first")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix, the empty one included.

    A prefix is named by ``key_a`` and ``key_b``: 128 bits that combine the
    hashes of its turns and their numbers by exclusive or, so a prefix's
    parent is found by taking its last turn out again (``up_a``, ``up_b``).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = materialize(turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("bigint").alias("bytes"),
        F.monotonically_increasing_id().alias("row")))
    rows = numbered_turns(rows, "turn", "a", "b", "row").select(
        "conv_id", "at", "bytes", (F.col("at") == F.col("length")).alias("last"),
        F.xxhash64("at", "a").alias("a"), F.xxhash64("at", "b").alias("b"),
        F.floor(F.col("at") / BLOCK).alias("block"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("at")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumns({f"in_{k}": F.bit_xor(k).over(so_far) for k in "ab"})
    blocks = rows.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = blocks.select("conv_id", "block", *[
        F.coalesce(F.bit_xor(k).over(earlier), F.lit(0)).alias(f"before_{k}") for k in "ab"])
    keyed = rows.join(before, ["conv_id", "block"]).select(
        "conv_id", F.col("at").alias("depth"), "bytes", "last",
        *[F.col(f"in_{k}").bitwiseXOR(F.col(f"before_{k}")).alias(f"key_{k}") for k in "ab"], "a", "b")
    keyed = keyed.select("conv_id", "depth", "bytes", "last", "key_a", "key_b",
                         F.col("key_a").bitwiseXOR(F.col("a")).alias("up_a"),
                         F.col("key_b").bitwiseXOR(F.col("b")).alias("up_b"))
    none = F.lit(None).cast("bigint")
    talking = turns.select("conv_id").distinct().withColumn("talks", F.lit(True))
    everyone = conversations.select("conv_id").where("conv_id is not null").union(
        talking.select("conv_id").where("conv_id is not null")).distinct()
    roots = everyone.join(talking, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("bytes"),
        F.col("talks").isNull().alias("last"), F.lit(0).cast("bigint").alias("key_a"),
        F.lit(0).cast("bigint").alias("key_b"), none.alias("up_a"), none.alias("up_b"))
    return materialize(keyed.unionByName(roots))


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of each key's ``conv_id``, ascending.

    Ids are joined to pieces first; one task then reads a key's pieces in
    order, a batch at a time, as the digest itself is sequential.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == key:
                    state.update(b",")
                else:
                    if key:
                        done.append((*key, state.hexdigest()))
                    key, state = (a, b), sha256()
                state.update(ids.encode())
            yield _digest_rows(done)
        if key:
            yield _digest_rows([(*key, state.hexdigest())])

    pieces = ends.groupBy("key_a", "key_b", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (pieces.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "piece")
            .select("key_a", "key_b", "ids")
            .mapInArrow(digests, "key_a long, key_b long, ends_sha256 string"))


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
        ["key_a", "key_b", "ends_sha256"])


def tour(nodes: DataFrame) -> DataFrame:
    """Place of every node's enter and exit arc in the Euler tour, from 1.

    ``nodes`` has ``conv_id``, ``depth``, ``parent_conv_id`` and ``n_convs``.
    Nodes of one smallest member and equally many members follow each other
    without a branch, so their arcs stand in a row: the arcs of such a run
    are ranked together.
    """
    runs = materialize(nodes.groupBy("conv_id", "n_convs").agg(
        F.min(F.struct("depth", "parent_conv_id")).alias("top"), F.max("depth").alias("bottom"))
        .select("conv_id", "n_convs", F.col("top.parent_conv_id").alias("up_id"),
                (F.col("top.depth") - 1).alias("up_depth"), "bottom",
                (F.col("bottom") - F.col("top.depth") + 1).alias("arcs")))
    runs = materialize(ranked(runs, "up_depth", "up_id", "conv_id"))  # siblings side by side
    children = runs.groupBy(F.col("up_id").alias("conv_id"), F.col("up_depth").alias("bottom")).agg(
        F.min("place").alias("first"), F.max("place").alias("final"))
    families = materialize(runs.join(children, ["conv_id", "bottom"]).select("place", "first", "final"))
    # Arc 2 n enters run n and arc 2 n + 1 leaves it.
    enter = runs.join(families.select("place", "first"), "place", "left").select(
        (F.col("place") * 2).alias("arc"), "arcs",
        F.coalesce(F.col("first") * 2, F.col("place") * 2 + 1).alias("next"))
    leave = runs.join(families.select(F.col("final").alias("place"), F.col("place").alias("above")),
                      "place", "left").select(
        (F.col("place") * 2 + 1).alias("arc"), "arcs",
        F.when(F.col("up_depth") >= 0,
               F.coalesce(F.col("above") * 2 + 1, F.col("place") * 2 + 2)).alias("next"))
    places = list_rank(enter.union(leave))
    sides = places.groupBy(F.shiftright("arc", 1).alias("place")).agg(
        F.max(F.when(F.col("arc") % 2 == 0, F.col("left"))).alias("entered"),
        F.max(F.when(F.col("arc") % 2 == 1, F.col("left"))).alias("left"))
    total = nodes.count() * 2
    spans = runs.join(sides, "place").select(
        "conv_id", "n_convs", "bottom", (total - F.col("entered") + F.col("arcs")).alias("entered"),
        (total - F.col("left") + 1).alias("left"))
    below = F.col("bottom") - F.col("depth")
    return nodes.join(spans, ["conv_id", "n_convs"]).withColumns(
        {"entered": F.col("entered") - below, "left": F.col("left") + below}).drop("bottom")


def list_rank(arcs: DataFrame) -> DataFrame:
    """How many steps are ``left`` from each ``arc`` to the end of its list.

    An arc stands for ``arcs`` steps and leads to ``next`` (null at the end).
    Each turn doubles the reach of all arcs.
    """
    reach = materialize(arcs.select("arc", F.col("arcs").alias("left"), "next"))
    while not reach.where("next is not null").isEmpty():
        ahead = reach.select(F.col("arc").alias("next"), F.col("left").alias("more"),
                             F.col("next").alias("then"))
        reach = materialize(reach.join(ahead, "next", "left").select(
            "arc", (F.col("left") + F.coalesce("more", F.lit(0))).alias("left"),
            F.col("then").alias("next")))
    return reach.select("arc", "left")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations' turns.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; turns follow
    each other by ``turn`` (null first), those of one number in an order that
    depends on their content only.  ``conversations`` may name further
    ``conv_id`` without turns.  A null role or text reads as empty, repeated
    turns all stay, turns without ``conv_id`` take no part, other columns are
    ignored and empty tables give no rows.

    A node is named by its smallest member ``conv_id`` and its ``depth``; the
    root has depth 0.  ``parent_conv_id`` names the parent, ``n_convs`` counts
    members, ``n_children`` and ``n_leaves`` the nodes below it without a
    child.  ``saved_tokens`` is what storing each node's last text once would
    save in its subtree, in bytes, and ``ends_sha256`` digests the ids of the
    conversations that end here.
    """
    ship_package(turns.sparkSession)
    rows = prefixes(turns, turns.select("conv_id") if conversations is None else conversations)
    key = ["key_a", "key_b"]
    nodes = materialize(rows.groupBy(*key).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("depth", "bytes", "up_a", "up_b")]))
    above = nodes.select(F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"),
                         F.col("conv_id").alias("parent_conv_id"))
    children = nodes.groupBy(F.col("up_a").alias("key_a"), F.col("up_b").alias("key_b")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(
        nodes.join(above, ["up_a", "up_b"], "left").join(children, key, "left")
        .join(member_digests(rows.where("last").select(*key, "conv_id")), key, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs",
                F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
                ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"),
                F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))
    toured = materialize(tour(nodes.select("conv_id", "depth", "parent_conv_id", "n_convs",
                                           "n_children", "saved")))
    leaf = (F.col("n_children") == 0).cast("bigint")
    arcs = toured.select("conv_id", "depth", F.col("entered").alias("place"), leaf.alias("leaf"),
                         "saved", F.lit(-1).alias("side")).union(
        toured.select("conv_id", "depth", "left", F.lit(0).cast("bigint"), F.lit(0).cast("bigint"),
                      F.lit(1)))
    sums = ordered_scan(arcs, [], ["place"], F.floor(F.col("place") / BLOCK),
                        {"leaves": Scan("sum", F.col("leaf")), "savings": Scan("sum", F.col("saved"))})
    # The sum at the exit less the sum before the entry.
    subtree = sums.groupBy("conv_id", "depth").agg(
        F.sum(F.col("side") * F.col("leaves") + F.col("leaf")).alias("n_leaves"),
        F.sum(F.col("side") * F.col("savings") + F.col("saved")).alias("saved_tokens"))
    return nodes.join(subtree, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        "ends_sha256")
