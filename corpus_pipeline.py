"""Corpus preparation in stages, from raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before kept, and the
folder of tables (labels, benchmark), and returns a DataFrame. ``run`` applies
them in turn, with a written table between any two, so a lost executor never
costs more than its own stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, packing, quality_compression, quality_rules, simhash
from starmart.llm.jobs import tokenizer_file
from starmart.llm.tables import read_table, shield, stage, unshield, unused_name


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a proven cutoff."""
    measured = stage(quality_rules.measure(shield(docs, ["doc_id", "text", "lang"])), "measured")
    cutoffs = quality_rules.fit_cutoffs(measured, read_table(spark, sf_dir, "labels"))
    return unshield(quality_rules.judge(measured, cutoffs).where("kept"), docs.columns)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier scores below one half."""
    model = quality_compression.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    scored = quality_compression.score_quality(shield(docs, ["doc_id", "text"]), model)
    return unshield(scored.where("score >= 0.5"), docs.columns)


def keep_one_of_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Rows that repeat a doc_id are one document and leave one row.
    """
    groups = simhash.near_duplicates(docs)
    own = unused_name(docs, "_kept_id")
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(own)).count()
    kept = docs.join(first, docs["doc_id"] == first[own], "left_semi")
    repeated = first.where("count > 1").limit(1).count()
    return kept.dropDuplicates(["doc_id"]) if repeated else kept


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and cut lesser benchmark passages from the others."""
    return decontaminate.remove_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document's tokens a place in a training sequence."""
    return packing.pack(stage(packing.tokenize_pieces(docs, tokenizer_file()), "pieces"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", keep_one_of_group),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the folder; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
