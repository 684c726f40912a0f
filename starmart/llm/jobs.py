"""Jobs over a folder of corpus tables; each takes a session and the folder."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    collocations,
    decontaminate,
    language_id,
    licenses,
    packing,
    quality_compression,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    warc,
)
from starmart.llm.tables import id_remainder, read_table, stage, work_folder


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with a third of the ids held out of the fit."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(id_remainder("doc_id", 3) != 1)
    model = quality_compression.fit_on_labels(documents, labels)
    scored = quality_compression.score_quality(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        (id_remainder("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    measured = stage(quality_rules.measure(documents).drop("text"), "measured")
    cutoffs = quality_rules.fit_cutoffs(measured, read_table(spark, folder, "labels"))
    return quality_rules.judge(measured, cutoffs).drop("lang")


def tokenizer_file() -> str:
    """The tokenizer for sequence packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A place in a training sequence for every piece of every document."""
    documents = read_table(spark, folder, "documents")
    return packing.pack(stage(packing.tokenize_pieces(documents, tokenizer_file()), "pieces"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, and each document's slot in its shard.

    Only sizes and checksums are shuffled, never the texts.
    """
    text = F.col("text")
    documents = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        sharding.text_key(text, F.col("doc_id")).alias("key"),
    )
    return sharding.assign_shards(documents, F.col("key"), F.col("size")).select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark's test items, and in which."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    matched = decontaminate.match_benchmark(documents, read_table(spark, folder, "benchmark"))
    return matched.withColumn("n_hit", decontaminate.n_hit()).select(
        "doc_id", "n_words", "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.contaminated(F.col("n_hit")).alias("contaminated"),
    )


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and report what the archives hold."""
    archives = work_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives,
                        datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    # What was just written must read back whole.
    damage = F.raise_error(F.concat(F.lit("damaged archive "), "path", F.lit(": "), "problem")).cast("long")
    return warc.read_archives(spark, archives).select(
        F.when(F.col("problem").isNull(), warc.page_of(F.col("record_id"))).otherwise(damage).alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        warc.page_of(F.col("refers_to")).alias("refers_to"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a quarter of the ids held out of the fit."""
    documents = read_table(spark, folder, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = language_id.fit_on_documents(documents.where(~held_out))
    predicted = language_id.predict_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rank_files() -> list[str]:
    """The vocabularies that token totals are kept for, in the folder that TOKENIZER_DIR names."""
    return [os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
            for name in ("byte_bpe_50k", "byte_bpe_multi_50k")]


def count_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the documents, committed as the first batch of a new store."""
    store = work_folder(spark, "token-totals")
    token_counts.open_store(spark, store)
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), rank_files())
    token_counts.commit_batch(token_counts.inserts(counts), store, "documents")
    return token_counts.totals(spark, store)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or whose notices it contains."""
    scanned = licenses.scan_licenses(read_table(spark, folder, "documents"))
    return scanned.select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest collocations in the documents."""
    return collocations.collocations(read_table(spark, folder, "documents"))
