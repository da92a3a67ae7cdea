"""The corpus operators applied to whole tables of a folder: functions ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    cover_tree,
    decontamination,
    kmeans_tree,
    language_id,
    line_dedup,
    lsh_forest,
    markov_model,
    piece_lattice,
    ring_sharding,
    suffix_passages,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(parts: int) -> F.Column:
    """True for the fixed share of documents, one in ``parts``, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents that are not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels.filter(~held_out(5))).persist())
    return toxicity.score(docs, model).select(
        "doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of each document under a hidden Markov model, beside that of word counts alone."""
    docs = _table(spark, data_dir, "documents").withColumn("learned", ~held_out(10))
    scored = markov_model.score_texts(docs, "learned")
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of 16 with equal row counts, and its slot there."""
    data = F.col("text").cast("binary")
    sized = _table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.length(data), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce(data, F.lit(b""))).alias("text_crc32")
    )
    return ring_sharding.assign_shards(sized, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "home_shard"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in ten-word passages of the benchmark, and of which items."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share a passage of fifty or more words with another, and where."""
    return suffix_passages.repeated_passages(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as SentencePiece ids, with a check that they decode to its text."""
    encoded = piece_lattice.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), piece_model())
    back = piece_lattice.decode(encoded, piece_model(), "decoded")
    return back.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of the same label that are nearly equal, as groups."""
    return cover_tree.near_embeddings(_table(spark, data_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with later copies of three-line passages cut out."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents"), "n_removed")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by four fifths or more."""
    return lsh_forest.near_duplicates(_table(spark, data_dir, "documents"), words_each=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    found = language_id.identify(docs, docs.filter(~held_out(5)))
    return found.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return kmeans_tree.nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))
