"""Ready-made runs of the operators over the tables below a base path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescube.llm import (
    fingerprints,
    item_search,
    language,
    licenses,
    line_frequency,
    minhash,
    mixing,
    packing,
    passages,
    records,
    simhash,
    warc,
)
from salescube.llm.encoding import tokenizer_path


def documents(spark: SparkSession, base_path: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/documents.parquet")


def token_records(spark: SparkSession, base_path: str) -> DataFrame:
    """Write all documents as token records and list, from the files, where each one's ids lie."""
    files = records.write_token_records(documents(spark, base_path), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return records.read_token_records(files).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def simhash_near_duplicates(spark: SparkSession, base_path: str) -> DataFrame:
    """Fingerprint of every document with the smallest id among its near duplicates."""
    groups = simhash.simhash_groups(documents(spark, base_path), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, base_path: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with how alike they are."""
    pairs = fingerprints.edited_pairs(documents(spark, base_path))
    a, b = F.col("a"), F.col("b")
    return pairs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(a).alias("fingerprint"), fingerprints.as_text(b).alias("edited_fingerprint"),
        fingerprints.resemblance(a, b).alias("near_edited"), fingerprints.resemblance(a, F.col("next_a")).alias("near_next"),
        fingerprints.containment(b, a).alias("edited_in_text"), fingerprints.distinct_shingles(a).alias("distinct_shingles"),
    )


def source_mix(spark: SparkSession, base_path: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    sizes, limits = mixing.mix_sources(documents(spark, base_path), weights=[3, 1, 2], share=1.5, most=2.0)
    return mixing.taken_copies(sizes, limits).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, base_path: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    return line_frequency.judge_documents(documents(spark, base_path), host="source")


def page_archives(spark: SparkSession, base_path: str) -> DataFrame:
    """Archive all web pages and list the records as read back."""
    index = warc.write_archives(spark.read.parquet(f"{base_path}/pages.parquet"), least_revisit_bytes=0)
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_notices(spark: SparkSession, base_path: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.find_licenses(documents(spark, base_path))


def document_languages(spark: SparkSession, base_path: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, base_path).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn_languages(docs, labelled=~held_out)
    return language.predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, base_path: str) -> DataFrame:
    """Every document without the passages that another one keeps, and where these stood and are kept."""
    docs = documents(spark, base_path).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = passages.repeated_paragraphs(docs)
    repeats = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("begin").alias("first_word"), F.col("end").alias("end_word"), "kept_doc_id"))).alias("repeats"))
    return passages.remove_repeats(docs.join(repeats, "doc_id", "left"), found, keep_emptied=True)


def packed_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, base_path), tokenizer_path("byte_bpe_50k.json"), end_id=0)


def item_matches(spark: SparkSession, base_path: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(f"{base_path}/benchmark.parquet")
    return item_search.search_items(items, documents(spark, base_path), k=10)


def minhash_near_duplicates(spark: SparkSession, base_path: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates by word pairs."""
    groups = minhash.minhash_groups(documents(spark, base_path), shingle_words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
