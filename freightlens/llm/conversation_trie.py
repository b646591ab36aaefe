"""Conversations that begin alike share the nodes of a prefix trie; totals are added up over its subtrees.

Rows stay small and are never gathered by conversation or by node: turns become hashes, and a
prefix is named by the combined hashes of its turns. Long conversations are numbered and combined
chunk by chunk, so one of any length is spread over tasks.

Subtree totals come from a centroid decomposition of the parent edges. The centroid of a component
is the lowest node that still has half of the component's weight at or below it. What lies there is
added to the nodes between the centroid and the component's top; then the component falls apart into
what is left above and one component for each child. Weights halve each time, so rounds grow with
the logarithm of the weight, however deep or wide the trie is. All large components are split in
the same round by joins; small ones are finished within tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.llm.tables import groups, settle

WORD = r"[^\x20\x09-\x0D]+"
CHUNK = 4096  # turns of a conversation that one window scans
TASK_WEIGHT = 20_000  # components up to this weight, so of at most as many nodes, are finished within a task
MANY = 1_000_000  # conversations through a node whose children are joined to it by broadcast


def _before(key: str, chunk: str) -> Window:
    return Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)


def _within(key: str, chunk: str, *order: str) -> Window:
    return Window.partitionBy(key, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def read_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, chunk, place, a, b, words``: hashes and words of every turn, numbered from 1 in its conversation.

    Turns go by ``turn``, nulls first; turns of equal number by role, then by a hash.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        F.coalesce(F.floor(F.col("turn") / CHUNK), F.lit(-(1 << 62))).alias("chunk"),
        *(F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate("ab")),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    turns = settle(turns)
    chunks = turns.groupBy("conv_id", "chunk").agg(F.count("*").alias("n"))
    earlier = chunks.select("conv_id", "chunk", F.sum("n").over(_before("conv_id", "chunk")).alias("earlier")).where("earlier > 0")
    place = F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy("turn", "role", "a"))
    numbered = turns.withColumn("place", place).join(earlier, ["conv_id", "chunk"], "left")
    return numbered.select(
        "conv_id", "chunk", (F.col("place") + F.coalesce("earlier", F.lit(0))).alias("place"), "a", "b", "words"
    )


def share_openings(turns: DataFrame, donor: Column, shared: Column) -> DataFrame:
    """Rebuild conversations so that each opens with turns of another: ``conv_id, length, depth, a, b, words``.

    The first ``shared`` turns (three at most) come from conversation ``donor``, both given by
    ``conv_id``; the conversation's own turns after as many follow. A row of depth 0 stands for each
    conversation, even if it has no turns.
    """
    openings = (
        turns.where(F.col("place") <= 3)
        .groupBy(F.col("conv_id").alias("donor"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "a", "b", "words"))).alias("opening"))
    )
    chunks = turns.groupBy("conv_id", "chunk").agg(F.count("*").alias("n"))
    sizes = chunks.groupBy("conv_id").agg(F.sum("n").alias("n")).select("*", donor.alias("donor"), shared.alias("shared"))
    opening = F.slice(F.coalesce("opening", F.array()), 1, F.col("shared"))
    whole = sizes.join(openings, "donor", "left").select("conv_id", "n", "shared", opening.alias("opening"))
    length = F.size("opening") + F.greatest(F.col("n") - F.col("shared"), F.lit(0))
    whole = settle(whole.withColumn("length", length.cast("long")))
    zero = F.lit(0).cast("long")
    no_turn = F.struct(zero.alias("place"), zero.alias("a"), zero.alias("b"), F.lit(0).alias("words"))
    first = F.concat(F.array(no_turn), "opening")
    given = whole.select("conv_id", "length", F.explode(first).alias("x")).select(
        "conv_id", "length", F.col("x.place").alias("depth"), "x.a", "x.b", "x.words"
    )
    # By chunk, so that no conversation has to fit a task.
    moved = chunks.select("conv_id", "chunk").join(
        whole.select("conv_id", "length", "shared", F.size("opening").alias("taken")), "conv_id"
    )
    own = turns.join(moved, ["conv_id", "chunk"]).where(F.col("place") > F.col("shared"))
    depth = F.col("place") - F.col("shared") + F.col("taken")
    return given.unionByName(own.select("conv_id", "length", depth.alias("depth"), "a", "b", "words"))


def name_prefixes(rows: DataFrame) -> DataFrame:
    """Add ``node`` and ``parent``, the names of the prefix up to each row and of the one before it."""
    salted = rows.select(
        "conv_id", "length", "depth", "words", F.floor(F.col("depth") / CHUNK).alias("chunk"),
        *(F.when(F.col("depth") > 0, F.xxhash64("depth", name)).otherwise(0).alias(name) for name in "ab"),
    )
    chunks = salted.groupBy("conv_id", "chunk").agg(*(F.bit_xor(name).alias(name) for name in "ab"))
    earlier = chunks.select(
        "conv_id", "chunk", *(F.bit_xor(name).over(_before("conv_id", "chunk")).alias(f"earlier_{name}") for name in "ab")
    ).where("earlier_a is not null")
    within = _within("conv_id", "chunk", "depth")
    named = salted.select("*", *(F.bit_xor(name).over(within).alias(f"all_{name}") for name in "ab"))
    named = named.join(earlier, ["conv_id", "chunk"], "left")
    node = {name: F.col(f"all_{name}").bitwiseXOR(F.coalesce(f"earlier_{name}", F.lit(0))) for name in "ab"}
    parent = F.struct(*(node[name].bitwiseXOR(F.col(name)).alias(name) for name in "ab"))
    return named.select(
        "conv_id", "length", "depth", "words",
        F.struct(*(node[name].alias(name) for name in "ab")).alias("node"), F.when(F.col("depth") > 0, parent).alias("parent"),
    )


def add_up(parents: list[int], weights: list[int], values: list[list[int]]) -> list[list[int]]:
    """Totals of each value over every subtree of one tree, by centroid decomposition.

    Parents come before their children, the first node is the top; ``weights`` are those at or below
    each node, and every node adds to them.
    """
    children: list[dict[int, None]] = [{} for _ in parents]
    for node, parent in enumerate(parents[1:], 1):
        children[parent][node] = None
    weights, totals, tops = [*weights], [[0] * len(column) for column in values], [0]
    while tops:
        top = centroid = tops.pop()
        above = []
        while heavy := next((x for x in children[centroid] if 2 * weights[x] >= weights[top]), None):
            above.append(centroid)
            centroid = heavy
        below = [centroid]
        for node in below:
            below.extend(children[node])
        for total, column in zip(totals, values, strict=True):
            found = sum([column[node] for node in below])
            for node in above:
                total[node] += found
            total[centroid] += found
        for node in above:
            weights[node] -= weights[centroid]
        if above:
            del children[above[-1]][centroid]
            tops.append(top)
        tops.extend(children[centroid])
    return totals


def _finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up small components; rows come sorted by component and depth."""
    out: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = [pa.array(x, pa.int64()) for x in zip(*out, strict=True)]
        out.clear()
        return pa.record_batch(columns, ["a", "b", "n_leaves", "saved"])

    for _, rows in groups(batches, 2):
        index = {row[1:3]: i for i, row in enumerate(rows)}
        _, a, b, pa_, pb, weights, leaf, saves, leaves, saved = zip(*rows, strict=True)
        sums = add_up([index.get(x, -1) for x in zip(pa_, pb, strict=True)], weights, [leaf, saves])
        out += zip(a, b, map(sum, zip(leaves, sums[0])), map(sum, zip(saved, sums[1])), strict=True)
        if len(out) > 20_000:
            yield flush()
    if out:
        yield flush()


def sum_subtrees(nodes: DataFrame, rows: DataFrame, task_weight: int = TASK_WEIGHT) -> DataFrame:
    """``node, n_leaves, saved``: totals of ``leaf`` and ``saves`` over the subtree of each node.

    ``nodes(node, parent, top, conv_id, depth, weight, leaf, saves)`` is the trie of the conversations
    in ``rows(conv_id, depth, node, parent)``, with its top named in every row and the number of
    their rows at or below each node as its weight. Components of more than ``task_weight`` are
    split by joins.
    """
    names = ("node", "parent", "conv_id", "depth", "weight", "leaf", "saves", "top", "n_leaves", "saved")
    zero = F.lit(0).cast("long")
    state = nodes.withColumns({"n_leaves": zero, "saved": zero}).select(*names)
    small, centroids = [], []
    while True:
        # Weights of components add up to those of all rows, so few can be large.
        tops = state.where("node = top").select("top", F.col("weight").alias("whole"), F.col("depth").alias("top_depth"))
        large = settle(tops.where(F.col("whole") > task_weight))
        if large.isEmpty():
            break
        small.append(state.join(large, "top", "left_anti"))
        lowest = F.min_by(F.struct("node", "conv_id", "depth", "weight"), "weight").alias("x")
        split = settle(
            state.join(large, "top").where("2 * weight >= whole").groupBy("top", "top_depth").agg(lowest).select(
                "top", "top_depth", F.col("x.node").alias("centroid"), F.col("x.conv_id").alias("through"),
                F.col("x.depth").alias("level"), F.col("x.weight").alias("cut"),
            )
        )
        # A node below a centroid lies on a conversation that passes one of the centroid's children.
        branches = rows.select("conv_id", F.col("node").alias("branch"), F.col("parent").alias("centroid"))
        branches = branches.join(split.select("top", "centroid"), "centroid").drop("centroid")
        parted = settle(
            state.join(split, "top")
            .join(branches, ["conv_id", "top"], "left")
            .withColumn("branch", F.when(F.col("depth") > F.col("level"), F.col("branch")))
        )
        below = parted.where("branch is not null or node = centroid").groupBy("top")
        below = settle(below.agg(F.sum("leaf").alias("more_leaves"), F.sum("saves").alias("more_saved")))
        centroids.append(
            parted.where("node = centroid").join(below, "top").selectExpr(
                "node", "n_leaves + more_leaves as n_leaves", "saved + more_saved as saved"
            )
        )
        between = rows.select(F.col("conv_id").alias("through"), F.col("depth").alias("at"), "node").join(split, "through")
        between = between.where("at >= top_depth and at < level").join(below, "top")
        added = between.select("node", F.col("cut").alias("less"), "more_leaves", "more_saved")
        left = parted.where("node <> centroid").join(added, "node", "left")
        state = settle(
            left.select(
                "node", "parent", "conv_id", "depth", (F.col("weight") - F.coalesce("less", zero)).alias("weight"), "leaf", "saves",
                F.coalesce("branch", "top").alias("top"), (F.col("n_leaves") + F.coalesce("more_leaves", zero)).alias("n_leaves"),
                (F.col("saved") + F.coalesce("more_saved", zero)).alias("saved"),
            )
        )
    flat = reduce(DataFrame.unionByName, small, state).select(
        *(F.col(f"top.{name}").alias(f"top_{name}") for name in "ab"),
        "depth",
        *(F.col(f"{group}.{name}").alias(f"{group}_{name}") for group in ("node", "parent") for name in "ab"),
        "weight", "leaf", "saves", "n_leaves", "saved",
    )
    finished = flat.repartition("top_a", "top_b").sortWithinPartitions("top_a", "top_b", "depth")
    finished = finished.mapInArrow(_finish, "a long, b long, n_leaves long, saved long")
    return reduce(DataFrame.unionByName, centroids, finished.select(F.struct("a", "b").alias("node"), "n_leaves", "saved"))


def digest_ends(rows: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ascending ``conv_id`` of the conversations that end at a node.

    The digest takes its input in order, so those of one node pass one task, a batch at a time.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            out = []
            for a, b, conv_id in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (a, b) == current:
                    state.update(b",%d" % conv_id)
                    continue
                if state:
                    out.append((*current, state.hexdigest()))
                current, state = (a, b), hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), x)) for x in out], schema)
        if state:
            yield pa.RecordBatch.from_pylist([{"a": current[0], "b": current[1], "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema({"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()})
    ends = rows.where("depth = length").select("node.a", "node.b", "conv_id").repartition("a", "b")
    digests = ends.sortWithinPartitions("a", "b", "conv_id").mapInArrow(digest, "a long, b long, ends_sha256 string")
    return digests.select(F.struct("a", "b").alias("node"), "ends_sha256")


def build_trie(conversations: DataFrame, donor: Column, shared: Column, task_weight: int = TASK_WEIGHT) -> DataFrame:
    """The prefix trie of ``conversations(conv_id, turn, role, text)``, a row for each node.

    Each conversation is first rebuilt to open with the first ``shared`` turns (at most three) of
    conversation ``donor``; both are columns computed from ``conv_id``. Every distinct sequence of
    opening turns is a node, from the one without turns down. Gives the least ``conv_id`` that begins
    so and ``depth``, which name the node; ``parent_conv_id`` (null at the top); ``n_convs``
    conversations through it; ``n_children``; ``n_leaves`` at or below it; ``saved_tokens``, words
    that needn't be processed again if every node at or below it is processed once; and a digest of
    the conversations that end there.

    Null roles and texts count as empty. Turns go by number, nulls first, equal numbers by role and
    then in a fixed order; a repeated row is a turn of its own. Rows without ``conv_id`` are left out,
    an empty table gives no nodes, and other columns are ignored.
    """
    rows = settle(name_prefixes(share_openings(read_turns(conversations), donor, shared)))
    nodes = rows.groupBy("node").agg(
        F.first("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.first("words").alias("words"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    # Stored with its top: as a constant in the plan it would turn joins on it into cross joins.
    nodes = nodes.withColumns({
        "top": F.struct(*(F.lit(0).cast("long").alias(name) for name in "ab")),
        "leaf": (F.col("n_children") == 0).cast("long"), "saves": (F.col("n_convs") - 1) * F.col("words")
    })
    nodes = settle(nodes)
    named = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    # One node in MANY rows at most has so many conversations, and it may have as many children.
    busy = F.broadcast(named.where(F.col("n_convs") >= MANY).drop("n_convs"))
    calm = named.where(F.col("n_convs") < MANY).drop("n_convs")
    parents = nodes.select("node", "parent")
    parents = parents.join(busy, "parent").unionByName(parents.join(busy, "parent", "left_anti").join(calm, "parent"))
    return (
        nodes.join(sum_subtrees(nodes, rows, task_weight), "node")
        .join(digest_ends(rows), "node", "left")
        .join(parents.drop("parent"), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
