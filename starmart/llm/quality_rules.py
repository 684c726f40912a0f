"""Quality rules whose cutoffs come with a guarantee against false rejection.

Each text is measured (words, symbols, repeated lines and phrases). A rule
rejects a text when one measured rate is above a cutoff. Cutoffs are chosen
per stratum (the document's language) on texts labelled good: an exact
binomial test must show, for every cutoff in use, that at most ``risk`` of the
good texts of the stratum lie above it. A rule's cutoffs are tested from lax to
strict up to the first failure, which needs no correction for their number;
corrected for strata and rules, all guarantees hold at once with probability
``1 - error``.

Where a stratum's labels cannot prove a rule safe, the rule rejects nothing there:
what holds for other languages proves nothing about this one.

Everything here is DataFrame functions; a text is measured in its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import quoted, stage, unused_name, without
from starmart.session import broadcast_if_small

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"
PHRASE_WORDS = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Rates that rules look at, and the cutoffs tried for each, from strict to lax.
RATES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "chars_per_word": "word_chars / n_words",
}
CUTOFFS = {
    "symbols_per_word": (0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0),
    "repeated_words": (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4),
    "repeated_lines_per_word": (0.005, 0.01, 0.02, 0.04, 0.08, 0.16),
    "chars_per_word": (8.0, 10.0, 12.0, 15.0, 20.0, 30.0),
}
# At most this share of a stratum's good texts may fall to one rule, with this
# probability that any guarantee at all is wrong.
RISK = 0.02
ERROR = 0.05


def measure(documents: DataFrame) -> DataFrame:
    """``documents`` with the five long columns of ``MEASURES``.

    Words are runs of anything but ASCII white space. ``word_chars`` counts
    their code points, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside three-word phrases found at least twice
    in the text. A null or empty text measures zero. Columns that already have
    these names are replaced.
    """
    df = without(documents, MEASURES)
    kept = [quoted(c) for c in df.columns]
    words, lines, shift, phrases, likely, places = (
        unused_name(df, n) for n in ("_words", "_lines", "_shift", "_phrases", "_likely", "_places"))
    text = F.coalesce(F.col("text"), F.lit(""))
    df = df.withColumns({
        words: F.array_remove(F.split(text, WORD_BREAK), ""),
        lines: F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD)),
    })
    # A phrase becomes one long: its hash above, its place in the text below,
    # with as many bits for the place as the text needs. Sorted, equal phrases
    # are neighbours, so finding them takes no more than a sort of the text.
    df = df.withColumn(shift, F.length(F.bin(F.size(words))))
    df = df.withColumn(phrases, F.when(F.size(words) > PHRASE_WORDS, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS),
        lambda i: F.call_function("shiftleft", F.xxhash64(
            *[F.get(words, i + k) for k in range(PHRASE_WORDS)]), F.col(shift)).bitwiseOR(i.cast("long")),
    ))).otherwise(F.array().cast("array<bigint>")))

    def phrase(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col(shift))

    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(shift)) - 1
    # Different phrases may share a hash, so those found are sorted by their words.
    df = df.withColumn(likely, F.sort_array(F.transform(
        F.filter(phrases, lambda x, i: (phrase(x) == phrase(F.get(phrases, i + 1)))
                 | (phrase(x) == phrase(F.get(phrases, i - 1)))),
        lambda x: F.struct(
            F.struct(*[F.get(words, (x.bitwiseAND(mask) + k).cast("int")).alias(f"w{k}")
                       for k in range(PHRASE_WORDS)]).alias("phrase"),
            x.bitwiseAND(mask).alias("place")))))
    df = df.withColumn(places, F.filter(likely, lambda x, i:
                                        (x["phrase"] == F.get(likely, i + 1)["phrase"])
                                        | (x["phrase"] == F.get(likely, i - 1)["phrase"])))
    covered = F.array_distinct(F.flatten(F.transform(
        places, lambda x: F.array(*[x["place"] + k for k in range(PHRASE_WORDS)]))))
    return df.select(
        *kept,
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Too short (under 50 words), or more than half of the words in repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def stratum() -> Column:
    return F.coalesce(F.col("lang"), F.lit(""))


def is_safe(rejected: Column, total: Column, risk: float, error: Column) -> Column:
    """Whether ``rejected`` of ``total`` good texts prove a rejection rate of at most ``risk``.

    Exact one-sided binomial test: were the true rate ``risk``, so few
    rejections would come up with a probability of at most ``error``. The terms
    are summed from their logarithms, which stay finite for any total.
    """
    start = total * F.log(F.lit(1 - risk))
    step = F.log(F.lit(risk / (1 - risk)))
    tail = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(rejected, F.lit(1))),
        F.struct(start.alias("term"), F.exp(start).alias("sum")),
        lambda acc, j: F.struct(
            (acc["term"] + F.log((total - j + 1) / j) + step).alias("term"),
            (acc["sum"] + F.exp(acc["term"] + F.log((total - j + 1) / j) + step)).alias("sum")),
        lambda acc: acc["sum"])
    return F.when(rejected >= risk * total, False).when(
        rejected == 0, F.exp(start) <= error).otherwise(tail <= error)


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK,
                error: float = ERROR) -> DataFrame:
    """The strictest cutoff of every rule that is proven: stratum and one column per rate.

    ``measured`` has doc_id, lang and ``MEASURES`` and should be a written table,
    or every rule would measure the texts again; ``labels`` has doc_id and
    quality. A null cutoff means that no cutoff is proven safe. Strata without
    good labels have no row. The allowed error is divided by the number of
    rules times strata.

    A document is one piece of evidence, however often its row or its label is
    repeated: it counts with the highest rates of its rows, and as good only if
    all of its labels say so.
    """
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    tried = [(rule, cut) for rule, cuts in CUTOFFS.items() for cut in cuts]
    texts = (measured.where(~base_failed()).join(good, "doc_id").groupBy("doc_id")
             .agg(F.max(stratum()).alias("stratum"), *[F.max(F.expr(e)).alias(r) for r, e in RATES.items()]))
    counts = stage(texts.groupBy("stratum").agg(F.count("*").alias("total"), *[
        F.count_if(F.col(rule) > cut).alias(f"above_{i}") for i, (rule, cut) in enumerate(tried)]), "cutoff-counts")
    allowed = F.lit(error / (len(CUTOFFS) * max(1, counts.count())))

    def strictest(rule: str) -> Column:
        # Laxer cutoffs have no more texts above them, so they are proven as well.
        return F.coalesce(*[F.when(is_safe(F.col(f"above_{i}"), F.col("total"), risk, allowed), cut)
                            for i, (r, cut) in enumerate(tried) if r == rule]).alias(f"max_{rule}")

    return counts.select("stratum", *[strictest(rule) for rule in CUTOFFS])


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    A text is kept unless it fails the base rule or lies above a proven cutoff
    of its stratum. Columns that already have these names are replaced.
    """
    df = without(measured, ["base_failed", "kept"])
    names = df.columns
    rules = cutoffs.select(*[F.col(c).alias(f"_rule_{c}") for c in cutoffs.columns])
    above = [F.coalesce(F.expr(e) > F.col(f"_rule_max_{r}"), F.lit(False)) for r, e in RATES.items()]
    rejected = above[0]
    for rule in above[1:]:
        rejected = rejected | rule
    return (df.join(broadcast_if_small(rules), stratum() == F.col("_rule_stratum"), "left")
            .select(*[quoted(c) for c in names], base_failed().alias("base_failed"),
                    (~base_failed() & ~rejected).alias("kept")))
