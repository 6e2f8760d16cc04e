"""The trie of conversations: every beginning that conversations share, and what sharing it saves.

A node is a distinct sequence of first turns. It is named by its depth and the
smallest conversation that starts with it, so no turn's text is stored twice.

1. Turns are reduced to digests and word counts. Every ``BLOCK`` turns form a
   block, and a conversation's beginning up to a block's end has one digest.
2. Conversations are grouped by these digests, block after block. What follows
   looks at each distinct block once, however many conversations have it.
3. A block that all continuing conversations share is a plain chain: its nodes
   have the block's members. Only where conversations part within a block are its
   turns looked at one by one.
4. Nodes of the same name form a chain to the end of that conversation. Sums over
   subtrees are sums along a chain, plus those of whole chains, which each counts
   once for all blocks above it.

No step goes level by level, so long conversations need no more jobs than short ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.storage import stored

BLOCK = 4
_WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: turns counted from 1 by `turn` (NULL first, ties by role and text); NULL is empty."""
    said = conversations.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return said.select("conv_id", F.row_number().over(order).cast("long").alias("position"), "role", "text")


def _joined(marks: Column) -> Column:
    """Digest of some turns, made of those of each one and its position."""
    empty = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return F.aggregate(marks, empty, lambda sofar, turn: F.struct(
        sofar["a"].bitwiseXOR(turn["a"]).alias("a"), sofar["b"].bitwiseXOR(turn["b"]).alias("b")
    ))


def _both(one: Column, two: Column) -> Column:
    return F.struct(one["a"].bitwiseXOR(two["a"]).alias("a"), one["b"].bitwiseXOR(two["b"]).alias("b"))


def _blocks(turns: DataFrame) -> DataFrame:
    """``conv_id, block, before, after, steps``: digests of a conversation's beginning up to and after each of its blocks.

    Conversations without turns have one empty block, numbered -1.
    """
    said = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    marks = [F.xxhash64(F.lit(seed), "position", said).alias(name) for name, seed in (("a", 1), ("b", 2))]
    steps = F.struct("position", *marks, F.regexp_count("text", F.lit(_WORD)).cast("long").alias("words"))
    block = F.coalesce(F.floor((F.col("position") - 1) / BLOCK), F.lit(-1)).alias("block")
    blocks = (
        turns.where("conv_id IS NOT NULL").select("conv_id", block, F.when(F.col("position").isNotNull(), steps).alias("step"))
        .groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("step")).alias("steps")).withColumn("own", _joined(F.col("steps")))
    )
    sofar = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.struct(*(F.bit_xor(F.col("own")[name]).over(sofar).alias(name) for name in ("a", "b")))
    return blocks.withColumn("after", after).select("conv_id", "block", _both(F.col("after"), F.col("own")).alias("before"), "after", "steps")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    `turns` has ``conv_id, position, role, text`` with positions 1, 2, ... in
    every conversation (see :func:`numbered_turns`); one without turns is a row
    with NULL as its position. Returns ``conv_id`` (the smallest that begins so),
    ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children below it or itself), ``saved_words``
    (over the same nodes: words of the last turn, times the conversations beyond
    the first) and ``ended``, the ascending ids of conversations that end there.
    Without conversations there is no node.
    """
    blocks, _ = stored(_blocks(turns), "turn-blocks")
    classes = blocks.groupBy("block", "before", "after").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("steps").alias("steps")
    )
    classes, _ = stored(classes, "block-classes")
    plain = classes.groupBy("block", "before").agg(F.count("*").alias("ways"), F.first("after").alias("after")).where("ways = 1")
    classes = classes.join(plain.select("block", "after", F.lit(True).alias("plain")), ["block", "after"], "left")
    steps = classes.select(
        "block", "after", "conv_id", "n_convs", "plain", F.posexplode("steps").alias("nth", "step"),
        F.col("before").alias("start"), "steps",
    ).select(
        "block", "after", "conv_id", "n_convs", "plain", F.col("step.position").alias("depth"), F.col("step.words").alias("words"),
        _both(F.col("start"), _joined(F.slice("steps", F.lit(1), F.col("nth")))).alias("above"),
        _both(F.col("start"), _joined(F.slice("steps", F.lit(1), F.col("nth") + 1))).alias("mark"),
    )
    steps, _ = stored(steps, "block-steps")

    # Nodes, and for the first node of every chain the name of the one above it.
    parted = steps.where("plain IS NULL").groupBy("depth", "mark").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("words").alias("words"), F.first("above").alias("above")
    )
    nodes = steps.where("plain").select("depth", "mark", "conv_id", "n_convs", "words", "above").unionByName(parted)
    everyone = blocks.agg(F.min("conv_id").alias("conv_id"), F.count_distinct("conv_id").alias("n_convs")).where("n_convs > 0")
    nothing = _joined(F.array().cast("array<struct<a:bigint,b:bigint>>"))
    root = everyone.select(F.lit(0).cast("long").alias("depth"), nothing.alias("mark"), "conv_id", "n_convs",
                           F.lit(0).cast("long").alias("words"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("above"))
    nodes, _ = stored(nodes.unionByName(root), "prefix-nodes")
    chains = nodes.groupBy("conv_id").agg(
        F.min_by("above", "depth").alias("mark"), F.min("depth").alias("top"), F.max("depth").alias("end"),
        F.sum((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    heads, _ = stored(
        chains.withColumn("depth", F.col("top") - 1)
        .join(nodes.select("depth", "mark", F.col("conv_id").alias("parent_conv_id")), ["depth", "mark"], "left").drop("mark"),
        "prefix-chains",
    )
    branches = heads.where("top > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), "depth").agg(F.count("*").alias("branches"))
    # The last node of a chain is a leaf unless other conversations go on from there.
    chains = heads.drop("depth").join(branches.select("conv_id", F.col("depth").alias("end"), "branches"), ["conv_id", "end"], "left").select(
        "conv_id", "top", "end", "saved", "parent_conv_id", F.col("branches").isNull().cast("long").alias("leaf")
    )

    # A chain counts for each node above its top: by whole blocks, then within its top's block.
    totals = chains.where("top > 0").select("conv_id", "top", "saved", "leaf")
    whole = blocks.select("conv_id", "block", "after").join(totals, "conv_id").where((F.col("block") + 1) * BLOCK < F.col("top")).groupBy(
        "block", "after"
    ).agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved"))
    within = F.col("depth") < F.col("top")
    passed = steps.join(whole, ["block", "after"], "left").join(
        totals.select("conv_id", "top", "leaf", F.col("saved").alias("own")), "conv_id", "left"
    ).groupBy("depth", "mark").agg(
        F.sum(F.coalesce("leaves", F.lit(0)) + F.when(within, F.col("leaf")).otherwise(0)).alias("leaves"),
        F.sum(F.coalesce("saved", F.lit(0)) + F.when(within, F.col("own")).otherwise(0)).alias("saved"),
    )
    length = F.coalesce(F.get("steps", F.size("steps") - 1)["position"], F.lit(0))
    ended = blocks.groupBy("conv_id").agg(F.max(length).alias("depth"), F.max_by("after", "block").alias("mark")).groupBy("depth", "mark").agg(
        F.sort_array(F.collect_list("conv_id")).alias("ended")
    )
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = F.sum((F.col("n_convs") - 1) * F.col("words")).over(onward)
    everything = totals.agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("saved")).select(
        F.lit(0).cast("long").alias("depth"), nothing.alias("mark"), F.coalesce("leaves", F.lit(0)).alias("leaves"), F.coalesce("saved", F.lit(0)).alias("saved")
    )
    return (
        nodes.join(passed.unionByName(everything), ["depth", "mark"], "left").join(ended, ["depth", "mark"], "left")
        .withColumn("below", below)
        .join(chains.select("conv_id", "top", "end", "parent_conv_id", "leaf"), "conv_id").join(branches, ["conv_id", "depth"], "left")
        .select(
            "conv_id", "depth", F.when(F.col("depth") == F.col("top"), F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
            "n_convs", (F.coalesce("branches", F.lit(0)) + F.when(F.col("depth") < F.col("end"), 1).otherwise(0)).alias("n_children"),
            (F.coalesce("leaves", F.lit(0)) + F.col("leaf")).alias("n_leaves"),
            (F.coalesce("saved", F.lit(0)) + F.col("below")).cast("long").alias("saved_words"),
            F.coalesce("ended", F.array().cast(f"array<{turns.schema['conv_id'].dataType.simpleString()}>")).alias("ended"),
        )
    )
