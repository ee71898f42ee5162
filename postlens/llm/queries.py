"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (collocations, exact_copies, language_model, licenses, merkle, mixing, near_copies, page_text,
               secret_scan, subwords, token_files, toxicity, vector_links)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies.copy_groups(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with sources weighing 1, 2, 3 in turn."""
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, draw: total + draw["words"])
    return mixing.draw(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label linked by cosine, with the component of each."""
    return vector_links.link_vectors(_table(spark, data_dir, "embeddings"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies."""
    return near_copies.near_copy_groups(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "class_id", "kept")


def _held_out(doc_id: str, parts: int, part: int):
    """Documents outside the training set, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def toxicity_index(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Index:
    """Index of the labelled documents that are not held out."""
    labels = _table(spark, data_dir, "labels").where(~_held_out("doc_id", 5, 0))
    return toxicity.fit(docs, labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score and the labelled document nearest to it."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.with_toxicity(docs, toxicity_index(spark, docs, data_dir))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", _held_out("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices inside documents."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a bigram model of the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = language_model.train(docs.where(~_held_out("doc_id", 7, 2)))
    return language_model.with_scores(docs, model).select(
        F.col("id").alias("doc_id"), _held_out("id", 7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def subword_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids under the SentencePiece model in TOKENIZER_DIR."""
    return subwords.encode(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "ids", F.size("ids").alias("n_tokens"), "round_trip")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in files of compressed token ids, read back from them."""
    path = token_files.new_folder(spark)
    token_files.write_ids(_table(spark, data_dir, "documents"), path)
    return token_files.read_ids(spark, path, with_tokens=False).withColumnRenamed("id", "doc_id")


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, tried on a copy of the table in which a fifth of the texts were lower-cased.

    ``verified`` is false for just those documents whose text the lower-casing changed.
    """
    docs = _table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ["doc_id", "source", "lang", "n_chars"]]
    leaf = merkle.row_digest([*fields, F.col("text")])
    changed = merkle.row_digest([*fields, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)])
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"),
                         F.when(_held_out("doc_id", 5, 0), changed).otherwise(leaf).alias("found"))
    proved = merkle.proofs(leaves, "source", "doc_id", "leaf")
    return proved.select("doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"),
                         merkle.folded(F.col("found"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two or three words that are most typical of each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document.  The counts and ``base_sha256`` cover only those that stand in the text unencoded."""
    plain = F.filter("spans", lambda span: span["inside"] == "")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    counts = [F.size(F.filter(plain, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in secret_scan.KINDS]
    return secret_scan.scan_secrets(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
