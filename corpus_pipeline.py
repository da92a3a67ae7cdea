"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet
and read again.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.language_id import keep_identified
from tillroll.llm.line_dedup import remove_repeated_lines
from tillroll.llm.lsh_forest import drop_near_duplicates
from tillroll.llm.piece_lattice import decode, encode
from tillroll.llm.queries import piece_model
from tillroll.llm.textblocks import stored


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognisable language."""
    return keep_identified(docs, docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of three-line passages."""
    return remove_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, four fifths alike)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the SentencePiece ids of their texts in ``pieces``, and whether these decode to the same text in ``exact``."""
    back = decode(encode(docs, piece_model()), piece_model(), "decoded")
    return back.withColumn("exact", F.col("decoded").eqNullSafe(F.col("text"))).drop("decoded")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, data_dir)
