"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

The join returns groups, not pairs, and avoids comparing all members of a group:

1. Documents with equal sets form a class; one of them stands for it.
2. Sets that reach the threshold share one of the first elements of each (the
   prefix, rare elements first). These elements index the sets. In every index
   list the member with the smallest id leads, and the others are compared with
   it. Lists of a single set are skipped.
3. Members close to a leader keep how they differ from it. Whether two of them
   are similar follows from these differences alone, so a set's answers are
   derived from those of a set that is nearly the same.
4. Members far from the leader stay in the list. Pairs of them that are left
   are skipped by size, by parities of both sets, and by their positions in
   them: elements that stand before the shared one in only one set, or after
   it, must differ.

Steps 3 and 4 lose no pair: if a set is within distance 0.25 of the leader, all
sets similar to it are within 0.25 plus the join's own distance, as the Jaccard
distance obeys the triangle inequality, and those all keep their differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.shingles import chosen_documents, distinct, document_shingles, frequent_shingles, shingle_lists
from encore.llm.storage import stored
from encore.llm.textarrays import list_bounds

SHINGLE = 4
PERCENT = 85
RESOLVED = 0.25
BLOCK = 256
COARSE = 4


def _similar(n_a: Column, n_b: Column, differing: Column, percent: int) -> Column:
    """Whether the similarity of sets of these sizes and with so many differing elements reaches `percent`."""
    return 100 * (n_a + n_b - differing) >= percent * (n_a + n_b + differing)


def parities(found: np.ndarray) -> np.ndarray:
    """For each of 256, 512, 1024, ... places, at least two per element, whether an odd number of elements falls there.

    Two sets differ in at least as many elements as their parities differ in places.
    """
    places = max(64 * COARSE, 1 << (2 * len(found)).bit_length())
    odd = np.bincount((found & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _signatures(documents: DataFrame, shingle: int, percent: int, frequent) -> DataFrame:
    """``id, n, mark_a, mark_b, prefix, parities``: a document's set by size, two checksums, first elements and parities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, prefixes, odd = [], [], [], []
            for _, found in document_shingles(batch.column("text"), shingle):
                found = distinct(frequent.value.ordered(found))
                sizes.append(len(found))
                marks.append((np.bitwise_xor.reduce(found * np.uint64(0x9E3779B97F4A7C15)), np.add.reduce(found * found)))
                prefixes.append(found[: len(found) - -(-percent * len(found) // 100) + 1].astype(np.int64))
                odd.append(parities(found))
            marks = np.array(marks, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(marks[:, 0]), pa.array(marks[:, 1]),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))],
                ["id", "n", "mark_a", "mark_b", "prefix", "parities"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"id {kind}, n bigint, mark_a bigint, mark_b bigint, prefix array<bigint>, parities array<bigint>")


def _with_both(pairs: DataFrame, table: DataFrame, *names: str) -> DataFrame:
    """Add columns of `table` for both ends ``a, b`` of the pairs, named ``<name>_a`` and ``<name>_b``."""
    for end in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(end), *(F.col(name).alias(f"{name}_{end}") for name in names)), end)
    return pairs


def _folded(name: str, length: Column) -> Column:
    """Parities folded to so many numbers."""
    return F.transform(F.sequence(F.lit(0), length - 1), lambda place: F.aggregate(
        F.sequence(place, F.size(name) - 1, length), F.lit(0).cast("bigint"), lambda odd, at: odd.bitwiseXOR(F.get(name, at))
    ))


def _with_least_differing(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b, n_a, n_b`` with ``least``, a number of elements in which the sets differ at least.

    The longer parities are folded to the length of the shorter ones.
    """
    length = F.least(F.size("parities_a"), F.size("parities_b"))
    apart = F.zip_with(_folded("parities_a", length), _folded("parities_b", length), lambda one, two: F.bit_count(one.bitwiseXOR(two)))
    return _with_both(pairs, sets, "n", "parities").select(
        "a", "b", "n_a", "n_b", F.aggregate(apart, F.lit(0), lambda total, places: total + places).alias("least")
    )


def _compared(pairs: DataFrame, documents: DataFrame, shingle: int, frequent) -> DataFrame:
    """Pairs ``a, b, n_a, n_b`` with the elements in which the whole sets differ: those only in b, then those only in a."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    ids, _ = stored(ids, "compared-ids")
    lists, _ = stored(shingle_lists(chosen_documents(documents, ids, "id"), shingle, frequent, True), "sets")
    return _with_both(pairs, lists, "shingles").select(
        "a", "b", "n_a", "n_b",
        F.concat(F.array_except("shingles_b", "shingles_a"), F.array_except("shingles_a", "shingles_b")).alias("differing"),
    )


def _derived(near: DataFrame, percent: int) -> DataFrame:
    """Similar pairs among the sets close to one leader, of which at least one is not similar to the leader.

    Sets that are both similar to the leader are in its group already. The
    others of a leader and its similar ones are dealt into blocks of about
    ``BLOCK``, and blocks of others are compared with all blocks by their
    differences from the leader alone.
    """
    counts = near.groupBy("a").agg(F.count("*").alias("members"), F.count_if(~F.col("similar")).alias("others"))
    counts = counts.where("members > 1 AND others > 0")
    blocks = F.ceil(F.when(F.col("similar"), F.col("members") - F.col("others")).otherwise(F.col("others")) / BLOCK)
    blocks = (
        near.join(counts, "a").withColumn("block", F.pmod(F.xxhash64("b"), blocks))
        .select("a", "similar", "block", F.struct("b", F.col("n_b").alias("n"), "differing").alias("set"))
        .repartition("a", "similar", "block").groupBy("a", "similar", "block").agg(F.collect_list("set").alias("sets"))
    )
    blocks, _ = stored(blocks, "leader-blocks")
    pairs = blocks.where("NOT similar").select("a", F.col("block").alias("other"), F.col("sets").alias("one")).join(
        blocks.withColumnRenamed("sets", "two"), "a"
    ).where("similar OR other <= block")
    kind = near.schema["b"].dataType.simpleString()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, two = (batch.column(name)[row].values for name in ("one", "two"))
                found = similar_members(one, two, percent)
                yield pa.RecordBatch.from_arrays([one.field("b").take(found[0]), two.field("b").take(found[1])], ["a", "b"])

    return pairs.select("one", "two").mapInArrow(links, f"a {kind}, b {kind}")


def similar_members(one: pa.StructArray, two: pa.StructArray, percent: int) -> tuple[pa.Array, pa.Array]:
    """Row numbers of the similar sets of two blocks with the same leader.

    With D the differences from the leader, two sets differ in
    ``|D1| + |D2| - 2 |D1 and D2|`` elements, so the common differences of a set
    and a whole block are counted in the block's index of differences.
    """
    n_one, n_two = (block.field("n").to_numpy() for block in (one, two))
    lists_one, lists_two = (block.field("differing") for block in (one, two))
    sizes = lists_two.value_lengths().to_numpy()
    elements, owners = lists_two.flatten().to_numpy(), np.repeat(np.arange(len(two)), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owners = elements[order], owners[order]
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row in range(len(one)):
        own = lists_one[row].values.to_numpy()
        low, high = np.searchsorted(elements, own, "left"), np.searchsorted(elements, own, "right")
        places = np.repeat(low - list_bounds(high - low)[:-1], high - low) + np.arange((high - low).sum())
        differing = len(own) + sizes - 2 * np.bincount(owners[places], minlength=len(two))
        total = n_one[row] + n_two
        near = np.flatnonzero(100 * (total - differing) >= percent * (total + differing))
        left.append(np.full(len(near), row))
        right.append(near)
    return pa.array(np.concatenate(left)), pa.array(np.concatenate(right))


def similar_groups(documents: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id``, one row per document.

    A document's set holds its distinct runs of `shingle` words (text between
    ASCII white space, ASCII case ignored); a shorter text is one element. Two
    documents are linked if their sets' Jaccard similarity is at least `percent`
    percent, and `component_id` is the smallest key reachable over links. NULL
    texts and texts without words have empty sets and no links. Keys must be
    integers; rows with equal keys share a component only if their sets do.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(documents, shingle))
    signatures, _ = stored(_signatures(documents, shingle, percent, frequent), "signatures")
    same = ["n", "mark_a", "mark_b"]
    sets, _ = stored(
        signatures.where("n > 0").groupBy(*same).agg(
            F.min("id").alias("id"), F.first("prefix").alias("prefix"), F.first("parities").alias("parities")
        ),
        "classes",
    )
    entries = sets.select("id", "n", F.posexplode("prefix").alias("place", "element"))
    leaders = entries.groupBy("element").agg(F.min(F.struct("id", "n")).alias("first"), F.count("*").alias("members")).where(
        "members > 1"
    ).select("element", F.col("first.id").alias("leader"), F.col("first.n").alias("n_leader"))
    lists, _ = stored(entries.join(leaders, "element"), "index-lists")

    widest = RESOLVED + (100 - percent) / 100
    comparable = F.least("n", "n_leader") >= (1 - widest - 1e-9) * F.greatest("n", "n_leader")
    led = lists.where(comparable & (F.col("id") != F.col("leader"))).select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    likely = _with_least_differing(led, sets).where(
        2 * F.col("least") <= (widest + 1e-9) * (F.col("n_a") + F.col("n_b") + F.col("least"))
    ).drop("least")
    differing = F.size("differing")
    near, _ = stored(
        _compared(likely, documents, shingle, frequent)
        .withColumn("similar", _similar(F.col("n_a"), F.col("n_b"), differing, percent))
        .withColumn("distance", 2 * differing / (F.col("n_a") + F.col("n_b") + differing))
        .where(F.col("distance") <= widest + 1e-9),
        "near-leader",
    )
    resolved = near.where(F.col("distance") <= RESOLVED).select(F.col("a").alias("leader"), F.col("b").alias("id"))
    coarse = sets.select("id", _folded("parities", F.lit(COARSE)).alias("coarse"))
    open_lists, _ = stored(
        lists.where("id <> leader").join(resolved, ["leader", "id"], "left_anti").join(coarse, "id")
        .select("element", "id", "n", "place", *(F.get("coarse", F.lit(at)).alias(f"odd{at}") for at in range(COARSE))),
        "open-lists",
    )
    one, two = (
        open_lists.select("element", *(F.col(name).alias(f"{name}_{end}") for name in open_lists.columns[1:])) for end in ("a", "b")
    )
    apart = F.abs(F.col("place_a") - F.col("place_b")) + F.abs(
        (F.col("n_a") - F.col("place_a")) - (F.col("n_b") - F.col("place_b"))
    )
    uneven = sum(F.bit_count(F.col(f"odd{at}_a").bitwiseXOR(F.col(f"odd{at}_b"))) for at in range(COARSE))
    met = one.join(two, "element").where(
        (F.col("id_a") < F.col("id_b")) & _similar(F.col("n_a"), F.col("n_b"), F.greatest(apart, uneven), percent)
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    possible = _with_least_differing(met, sets).where(_similar(F.col("n_a"), F.col("n_b"), F.col("least"), percent)).drop("least")
    others = _compared(possible, documents, shingle, frequent).where(_similar(F.col("n_a"), F.col("n_b"), differing, percent))
    links = near.where("similar").select("a", "b").union(_derived(near, percent)).union(others.select("a", "b"))
    groups = connected_components(links)
    classes = sets.select(*same, "id").join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    return signatures.drop("prefix", "parities").join(classes, same, "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
