"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last returns the pieces of the packed sequences. Stages are kept
as Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.llm.encoding import tokenizer_path
from salescube.llm.language import UNDETERMINED, learn_languages, predict_languages
from salescube.llm.mixing import mixed_documents
from salescube.llm.packing import pack_documents
from salescube.llm.passages import remove_repeats
from salescube.llm.simhash import drop_near_copies
from salescube.llm.storage import materialize

# A text is rejected if no language has this share of its words.
LEAST_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mostly in a language of the labelled ones; a missing lang is filled in."""
    found = predict_languages(docs, learn_languages(docs, labelled=F.lit(True)))
    sure = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SHARE)
    return found.where(sure).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_copies(docs, shingle_words=4, max_distance=4).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stay in another one."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix takes them."""
    return mixed_documents(docs, weights=[3, 1, 2], share=1.5, most=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
