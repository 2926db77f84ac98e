"""The operators applied to the tables of a data folder.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns the result over the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.llm import decontamination, exact_dedup, language_id, language_model, main_text, manifest, packing, repeated_text, secrets, sharding, simhash, token_alignment, warc
from staylytics.workspace import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _held_out(one_in: int, remainder: int = 2):
    """Documents kept from training: a checksum of their id has this remainder."""
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return checksum % one_in == remainder


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = language_id.train(docs.where(~_held_out(4)))
    found = docs.select("doc_id", _held_out(4).alias("held_out"), language_id.language_of(F.col("text"), model).alias("_found"))
    return found.select("doc_id", "held_out", "_found.lang_pred", "_found.score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document: where it starts, in words, and how many words differ."""
    items = _table(spark, root, "benchmark")
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", F.explode(decontamination.leaks_in(F.col("text"), items)).alias("_leak"))
    return found.select("doc_id", "_leak.*")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Contents of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens in training sequences of at most 2048."""
    return packing.pack(_table(spark, root, "documents"), tokenizer_file())


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one stays of all with its text."""
    return exact_dedup.copy_report(_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash.near_copy_groups(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to the shared folder in eight shards of near-equal bytes, read them back and list them."""
    written = sharding.write_shards(_table(spark, root, "documents"), run_folder(spark, "shards"), shards=8)
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    return written.select("doc_id", "size", checksum, F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_pages(_table(spark, root, "pages"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as web archives to the shared folder, read them back and list their records."""
    folder = run_folder(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), folder)
    page_number = r"<urn:page:(-?\d+)>"
    return warc.salvage(spark, folder).where("record_type IS NOT NULL").select(
        F.regexp_extract("record_id", page_number, 1).try_cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", page_number, 1).try_cast("long").alias("refers_to"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = _table(spark, root, "documents")
    scores = language_model.fit_and_score(docs.where(~_held_out(7)), docs)
    return scores.select("doc_id", _held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    return repeated_text.remove_repeats(_table(spark, root, "documents"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle manifest of all documents, and which of them still match it after texts of some were lower-cased."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    docs = _table(spark, root, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                     manifest.row_digest(*columns, F.translate("text", ascii_uppercase, ascii_lowercase)))
    rows = docs.select("doc_id", "source", manifest.row_digest(*columns, "text").alias("leaf"), changed.alias("changed"))
    proved = manifest.with_proofs(rows).withColumn("folded_root", manifest.folded_root(F.coalesce("changed", "leaf")))
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document, and how common its token pairs are."""
    pieces = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return token_alignment.align(_table(spark, root, "documents"), tokenizer_file(), pieces)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of what the patterns find, and all spans."""
    docs = _table(spark, root, "documents")
    found = secrets.find_secrets(docs, secrets.fit(secrets.excerpts(docs)))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_patterns = F.filter("spans", lambda s: s["kind"].isin(secrets.PATTERN_KINDS))
    return found.select("doc_id", *map(count, secrets.PATTERN_KINDS), F.sha2(written(of_patterns), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
