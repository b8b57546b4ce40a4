"""The training-data operators applied to a folder of tables.

Every function takes ``(spark, tables)``, reads whole tables and returns one row per
input row (or per piece), with digests where texts would only repeat the input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricelift.llm import (byte_bpe, embeddings, packing, pii, quality, resampling, secret_scan, sharding, simhash,
                           suffixes, token_counts, toxicity)
from pricelift.llm.common import crc32_text


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_text(name: str) -> str:
    with open(tokenizer_file(name), encoding="utf-8") as f:
        return f.read()


def fold(key: str = "doc_id") -> F.Column:
    """0 for documents held out from training, 1 to 4 for the others."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5


def toxicity_model(spark: SparkSession, tables: str, docs: DataFrame) -> toxicity.SentenceModel:
    """A sentence model taught by the labels of the documents that are not held out."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(fold() != 0)
    return toxicity.fit(toxicity.labelled_sample(docs, labels).toPandas())


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out from training."""
    docs = documents(spark, tables).select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, tables, docs))
    return scored.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """24 contiguous shards of nearly equal byte size, over all documents."""
    text = F.col("text")
    slim = documents(spark, tables).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        crc32_text(text).alias("text_crc32"))
    return sharding.contiguous_shards(slim, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Rule counts, likelihood-ratio score and verdict of each document."""
    docs = documents(spark, tables).select("doc_id", "text")
    good = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1")
    rated = quality.quality_rules(docs, quality.ngram_weights(docs, good))
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "score")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Exact token counts of each document."""
    docs = documents(spark, tables).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(docs, tokenizer_text("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = documents(spark, tables).select("doc_id", "text")
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of near-duplicate vectors; the smallest id of a group is kept."""
    found = embeddings.near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without passages that an earlier document holds."""
    docs = documents(spark, tables).select("doc_id", "text")
    return suffixes.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate groups of all documents."""
    found = simhash.near_duplicates(documents(spark, tables))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: pattern matches, and all spans with the model's."""
    docs = documents(spark, tables).select("doc_id", "text")
    found = pii.find_personal_data(docs, pii.fit_field(pii.sample_texts(docs)))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    line = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts, F.sha2(line("base_spans"), 256).alias("base_sha256"),
                        line("spans").alias("spans"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents' tokens in sequences of at most 2048."""
    docs = documents(spark, tables).select("doc_id", "text")
    return packing.pack(packing.token_pieces(docs, tokenizer_text("word_bpe_49k.json")))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, ranked by score."""
    docs = documents(spark, tables).select("doc_id", "text")
    target = resampling.bucket_counts(spark.read.parquet(f"{tables}/benchmark.parquet"))
    return resampling.resample(docs, resampling.bucket_gains(resampling.bucket_counts(docs), target))


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: pattern matches, and all spans with those that look random."""
    docs = documents(spark, tables).select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.fit_models(secret_scan.labelled_strings(docs)))
    count = lambda k: F.size(F.filter("base_spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
    line = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")),
                        F.sha2(line("base_spans"), 256).alias("base_sha256"), line("spans").alias("spans"))
