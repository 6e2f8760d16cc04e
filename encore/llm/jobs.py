"""Named jobs of the text operators: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import scratch_path
from encore.llm import bpe, chat, codes, contamination, jaccard, language, minhash, neighbours, passages, prefixes, quality, tokenfile, toxicity
from encore.llm.storage import stored
from encore.llm.vocabulary import vocabulary_path
from encore.sources.tables import read_table


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    vocabulary = vocabulary_path("byte_bpe_50k.json")
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark's items."""
    names = F.array_sort(F.transform("item_ids", lambda item: item.cast("string")))
    found = contamination.find(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "hit_spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(documents, ~held_out)
    return language.identify(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted"
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations ``conv_id, turn, role, text`` formatted for training, then read back as counts and digests."""
    messages = conversations.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("content"))
    turns = chat.read_turns(F.col("formatted"))
    told = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return (
        chat.format_conversations(messages)
        .withColumns({"turns": turns, "learned": chat.masked_text(F.col("formatted"), F.col("loss_spans"))})
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(told, 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2(F.col("learned"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to a compressed token file and read back, with a checksum of each one's ids."""
    path = scratch_path(spark, "token-file")
    tokenfile.write(read_table(spark, data_dir, "documents"), path, vocabulary_path("word_bpe_49k.json"))
    return tokenfile.read(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents is held out of the labelled examples."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(documents, labels, ~held_out)
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "evidence",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from rules alone."""
    documents = read_table(spark, data_dir, "documents")
    return quality.score(documents, quality.fit(documents)).select("doc_id", "quality", "rules_quality", "good")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.85 of their four-word shingles."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that nearly repeat one of an earlier document."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as four codebook entries, with its error, that of all vectors of its label, and the codebooks' digest."""
    rows = read_table(spark, data_dir, "embeddings").select(F.struct("vec_id", "label").alias("row"), "embedding")
    books, chunks = codes.fit(rows, "row")
    coded, _ = stored(codes.encode(chunks, books, "row"), "vector-codes")
    totals = coded.groupBy(F.col("row.label").alias("label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("entries", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, coded["row.label"].eqNullSafe(totals["label"])).select(
        "row.vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """The trie of conversations ``conv_id, position, role, text``, with a digest of the ids that end at each node."""
    return prefixes.prefix_tree(turns).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.sha2(F.array_join("ended", ","), 256).alias("ends_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by min-hashes, with the one of each group that is kept."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"))
