"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``: the documents its predecessor kept,
and the folder of tables for what it compares them with.  All but the last
return documents with their columns unchanged.  ``run`` writes every stage's
result below the shared checkpoint folder and reads it again for the next one,
so a lost executor never sets back more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.llm import decontamination, exact_dedup, language_id, packing, simhash
from staylytics.llm.jobs import tokenizer_file
from staylytics.workspace import run_folder

LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str, languages: list[str] | None = None) -> DataFrame:
    """Keep documents in the wanted languages: all that labelled documents teach, unless some are named.

    A text must be more likely in its language than in all others together.  One
    that is null, empty or without a letter has no language."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.language_of(F.col("text"), model)
    return docs.where(found["lang_pred"].isin(model.languages if languages is None else languages) & (found["score"] >= LEAST_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-copy group."""
    return simhash.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or slightly edited."""
    leaks = decontamination.leaks_in(F.col("text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.where(F.size(leaks) == 0)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the tokens of all documents into training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; the stages' tables stay in the run's folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
