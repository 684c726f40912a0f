"""Grouping the spelling variants of words: the words that one edit turns into each other.

Comparing every word with every other does not scale. Instead, each word is
reduced: its letters are hashed to a few symbols, so that it has few possible
neighbours. All reduced words one edit away are then written down and joined with
the reduced vocabulary. Two words one edit apart always meet there, since
reducing them keeps them at most one edit apart; the words that meet only
because letters share symbols are told apart by their own letters.

Very long words have very many neighbours. They meet by their beginnings and ends
instead, of which one edit leaves at least one alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.chains import chain_ends
from starmart.llm.tables import stage

LEAST_LETTERS = 6
LEAST_COUNT = 5
# A variant's form is at least this many times as frequent.
FORM_RATIO = 5
SYMBOLS = "01234567"
# Longer words are compared with those that begin or end with as many letters as this halved.
LONG_WORD = 40
# Different words that a worker counts before it passes them on, about 150 bytes each.
MOST_COUNTED = 500_000

# Letters are A-Z, a-z and U+00C0 to U+00FF.
_LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100))
# In ISO-8859-1: A-Z lower-cased, other letters kept, anything else a blank.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b in _LETTERS else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased runs of letters of a text, one ISO-8859-1 byte a letter."""
    return text.encode("latin-1", "replace").translate(_BYTES).split() if text else []


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """word and n: how often each word of at least ``least_letters`` letters occurs in ``text``.

    Only A-Z are lower-cased. Null and empty texts have no words; repeated rows
    count each time.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update([w for w in words_of(text.as_py()) if len(w) >= least_letters])
                if len(counts) > MOST_COUNTED:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return (documents.select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def reduced(word: Column) -> Column:
    """The word with each letter replaced by one of ``SYMBOLS``."""
    letters = _LETTERS.decode("latin-1")
    return F.translate(word, letters, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in letters))


def neighbourhood(text: Column) -> Column:
    """A reduced word, and all that come of it by deleting or replacing one symbol.

    Inserted symbols are not tried: the longer word's deletions find the shorter.
    """
    def put(symbol: str) -> Column:
        """The word with ``symbol`` in place of each of its own, one at a time."""
        return F.transform(F.sequence(F.lit(1), F.length(text)), lambda at: F.concat(
            F.substring(text, F.lit(1), at - 1), F.lit(symbol), F.substr(text, at + 1)))

    return F.array_distinct(F.concat(*[put(symbol) for symbol in ("", *SYMBOLS)]))


def ends_of(text: Column) -> Column:
    """The beginning and the end of a long reduced word, marked as such."""
    half = LONG_WORD // 2
    return F.array(F.concat(F.lit("<"), F.left(text, F.lit(half))), F.concat(F.lit(">"), F.right(text, F.lit(half))))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every two words one edit apart, in both directions: word, n, near and near_n.

    ``vocabulary`` has each word once, with its count ``n``. An edit inserts,
    deletes or replaces one letter.
    """
    symbols, letters = reduced(F.col("word")), F.length("word")
    tried = F.when(letters > LONG_WORD, ends_of(symbols)).otherwise(neighbourhood(symbols))
    # A word of just the limit may be the shorter one of either kind of pair.
    known = F.when(letters < LONG_WORD, F.array(symbols)).when(
        letters == LONG_WORD, F.concat(F.array(symbols), ends_of(symbols))).otherwise(ends_of(symbols))
    a = vocabulary.select("word", "n", F.explode(tried).alias("_key"))
    b = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(known).alias("_key"))
    longer = F.length("word") - F.length("near")
    first = (longer == 1) | ((longer == 0) & (F.col("word") > F.col("near")))
    # Words that agree at both ends are a pair by their beginnings only.
    again = F.col("_key").startswith(">") & (ends_of(reduced(F.col("word")))[0] == ends_of(reduced(F.col("near")))[0])
    pairs = a.join(b, "_key").where(first & ~again & (F.levenshtein("word", "near", 1) == 1)).drop("_key")
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("_pair")).select("_pair.*")


def group_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """word, form, root, n, n_near and form_n for every frequent enough word of ``documents``.

    ``form`` is the most frequent word one edit away (of equal ones the first in
    code-point order), if it is at least ``FORM_RATIO`` times as frequent; else
    null. ``root`` is the last word that forms lead to, the word itself without
    a form. ``n_near`` counts the words one edit away.
    """
    counts = count_words(documents, least_letters).where(F.col("n") >= least_count)
    vocabulary = stage(counts, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("_rank"), "near"))
    near = (near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
            .select(F.col("word").alias("_word"), "n_near", F.col("_best.near").alias("_near"),
                    (-F.col("_best._rank")).alias("_near_n")))
    is_form = F.col("_near_n") >= FORM_RATIO * F.col("n")
    formed = stage(vocabulary.join(near, F.col("word") == F.col("_word"), "left").select(
        "word", F.when(is_form, F.col("_near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("_near_n")).alias("form_n")), "word-forms")
    # Each form is more frequent than its word, so chains of forms end.
    roots = chain_ends(formed.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("to")))
    return (formed.join(roots, F.col("word") == F.col("node"), "left")
            .select("word", "form", F.coalesce("end", "word").alias("root"), "n", "n_near", "form_n"))
