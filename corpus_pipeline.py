"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, which are written as
Parquet and read again in between, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from pricelift.llm import jobs, packing, pii, simhash, suffixes, toxicity
from pricelift.llm.common import store


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` brought in line with the changed texts."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, sf_dir, docs), keep_text=True)
    return scored.where("score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 bytes or more that an earlier one holds."""
    return _like(docs, suffixes.remove_repeats(docs, keep_text=True))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    model = pii.fit_field(pii.sample_texts(docs))
    return _like(docs, pii.find_personal_data(docs, model, redacted=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, as pieces with their place in sequences of at most 2048."""
    pieces = packing.token_pieces(docs.select("doc_id", "text"), jobs.tokenizer_text("word_bpe_49k.json"))
    return packing.pack(pieces)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages, applied to the documents of a folder of tables."""
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
