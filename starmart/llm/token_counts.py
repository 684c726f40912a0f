"""Token totals by source, language and tokenizer, kept by signed changes.

Totals are sums, so they are kept as a pile of small deltas: an inserted
document adds its tokens, a deleted one takes them away, a revised one does
both. A batch is committed under an id, once: its deltas are written first, and
then one row in the list of commits makes them count. A batch that is tried
again, after a crash or by mistake, changes nothing.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import append_columns

KEYS = ["source", "lang", "tokenizer"]
# How these vocabularies split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The tokenizer's pattern search fails on far longer runs of white space than these.
LONG_BLANK = 10_000
DELTA_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"
COMMIT_SCHEMA = "batch_id string, attempt string"


@lru_cache(maxsize=4)
def _encoding(ranks: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def number_of_tokens(encoding: tiktoken.Encoding, text: str | None, long_blank: int = LONG_BLANK) -> int:
    """How many tokens a text has.

    Very long runs of white space are encoded by themselves. A run is one piece
    for the tokenizer too, but for its last character if text follows.
    """
    if not text:
        return 0
    total = at = 0
    for blanks in _long_blanks(long_blank).finditer(text):
        end = blanks.end() - (blanks.end() < len(text))
        total += len(encoding.encode_to_numpy(text[at:blanks.start()]))
        total += len(encoding._encode_single_piece(text[blanks.start():end]))
        at = end
    return total + len(encoding.encode_to_numpy(text[at:]))


@lru_cache(maxsize=4)
def _long_blanks(least: int) -> regex.Pattern:
    return regex.compile(rf"\p{{White_Space}}{{{least},}}+")


def tokenizer_name(path: str, ranks: str) -> str:
    """The file's name and the start of its content's hash: a changed vocabulary is another tokenizer."""
    return f"{os.path.basename(path).partition('.')[0]}-{hashlib.sha256(ranks.encode()).hexdigest()[:8]}"


def count_tokens(documents: DataFrame, rank_files: list[str]) -> DataFrame:
    """doc_id, source, lang, tokenizer and tokens: a row for each document and rank file.

    See ``tokenizer_name`` for the tokenizer's name. Texts may be of any length
    and hold runs of white space of any length. Null and empty texts have 0 tokens;
    null sources and languages are kept as null and form their own totals.
    """
    contents = {}
    for path in rank_files:
        with open(path, encoding="ascii") as file:
            ranks = file.read()
        contents[tokenizer_name(path, ranks)] = ranks
    shared = documents.sparkSession.sparkContext.broadcast(contents)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column("text").to_pylist()
        counts = [[number_of_tokens(_encoding(ranks), t) for t in texts]
                  for ranks in shared.value.values()]
        rows = [list(zip(shared.value, row, strict=True)) for row in zip(*counts, strict=True)]
        return [pa.array(rows, pa.map_(pa.string(), pa.int64()))]

    counted = append_columns(documents.select("doc_id", "source", "lang", "text"),
                             "counts map<string,bigint>", compute)
    return counted.select("doc_id", "source", "lang", F.explode("counts").alias("tokenizer", "tokens"))


def inserts(counts: DataFrame) -> DataFrame:
    """The signed changes that add every row of ``counts``."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), "tokens")


def deletes(counts: DataFrame) -> DataFrame:
    """The signed changes that take every row of ``counts`` away."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """The signed changes from earlier counts of some documents to their new ones.

    Documents may have changed source or language as well as text.
    """
    return deletes(before).unionAll(inserts(after))


def committed(spark: SparkSession, store: str) -> DataFrame:
    """The attempt that counts for every batch: the first in name order."""
    commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{store}/commits/*")
    return commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def open_store(spark: SparkSession, store: str) -> None:
    """Set up an empty store in a new folder."""
    spark.createDataFrame([], COMMIT_SCHEMA).write.parquet(f"{store}/commits/start")
    spark.createDataFrame([], DELTA_SCHEMA).write.parquet(f"{store}/deltas/start")


def commit_batch(changes: DataFrame, store: str, batch_id: str) -> bool:
    """Add a batch of signed changes; False if the batch was committed before."""
    spark = changes.sparkSession
    if committed(spark, store).where(F.col("batch_id") == batch_id).count():
        return False
    attempt = uuid.uuid4().hex
    (changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .withColumn("attempt", F.lit(attempt)).write.parquet(f"{store}/deltas/{attempt}"))
    spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).coalesce(1).write.parquet(
        f"{store}/commits/{attempt}")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches."""
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(f"{store}/deltas/*")
    return (deltas.join(committed(spark, store), "attempt", "left_semi").groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
