"""Collocations: phrases whose words stand together far more often than by chance.

The corpus becomes a weighted de Bruijn graph. Its nodes are two-word phrases,
and an edge joins two nodes that overlap in a word: a three-word phrase, weighted
by its occurrences. Only these longest phrases are counted in the texts, one at
every word; where a piece of text ends, what is left of it counts as its end.
Shorter phrases follow from the flow: a node occurs as often as its edges and
ends together, a word as often as the nodes that it opens.

Stretches of the graph without branches, where every occurrence of a phrase goes
on in the same way, are compacted into paths. A phrase on a long path belongs to
a passage that is repeated as a whole, such as a notice, rather than to the
language.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.chains import chain_ends
from starmart.llm.tables import stage, utf8_values

EDGE_WORDS = 3
LEAST_COUNT = 10
TOP_PHRASES = 2_000
RANK_SLICES = 64
UNKNOWN = "und"
SCORE_SCALE = 1_000_000
# A phrase goes if a longer one holds it in at least this share of its places.
COVERED_PERCENT = 50
# Words that a worker reads before it passes its counts on, about 50 bytes each.
MOST_READ = 3_000_000
# Different words that fit into a third of a long, and the words read at a time.
WORD_BITS = 21
PART_WORDS = 1_000_000

PIECE_END = b"\xff"  # no UTF-8 text holds this byte
# A-Z become a-z, and the characters that end a piece its mark.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else PIECE_END[0] if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
EDGE_SCHEMA = pa.schema([("node", pa.string()), ("next", pa.string()), ("weight", pa.int64())])


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a text, with ``PIECE_END`` wherever one of ``.,;:!?`` or a line ends a piece."""
    return text.translate(_BYTES).replace(PIECE_END, b" " + PIECE_END + b" ").split() if text else []


class _Numbers(dict):
    """Words numbered as they come; the end of a piece is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _edges_from(words: np.ndarray, starts: int) -> np.ndarray:
    """The edge that opens at each of the first ``starts`` words, as one number."""
    words = np.append(words, [0, 0])
    first, second, third = words[:starts], words[1:starts + 1], words[2:starts + 2]
    edges = first << 2 * WORD_BITS | second << WORD_BITS | np.where(second > 0, third, 0)
    return edges[first > 0]


def _weigh(edges: list[np.ndarray], numbers: _Numbers, lang: str) -> pa.RecordBatch:
    """The different edges of one language with their weights, in words again."""
    vocabulary = pa.array([b"", *list(numbers)[1:]], pa.binary())
    # In the order of the alphabet, neighbours look alike and take less to send.
    order = pc.sort_indices(vocabulary)
    place = np.argsort(order.to_numpy())
    found, shifts, mask = np.concatenate(edges), (2 * WORD_BITS, WORD_BITS, 0), (1 << WORD_BITS) - 1
    found, weights = np.unique(sum(place[found >> s & mask] << s for s in shifts), return_counts=True)
    vocabulary = vocabulary.take(order)
    first, second, third = (vocabulary.take(pa.array(found >> s & mask)) for s in shifts)
    node = pc.binary_join_element_wise(first, pc.binary_join_element_wise(second, lang.encode(), b"\t"), b" ")
    return pa.RecordBatch.from_arrays([node.cast(pa.string()), third.cast(pa.string()), pa.array(weights)], schema=EDGE_SCHEMA)


def count_edges(documents: DataFrame) -> DataFrame:
    """node, next and weight: what the words of ``documents`` (lang, text) lead to.

    Every word counts once, with the two that follow it: an edge from the node of
    the first two words to that of the last two. Near the end of a piece, words
    that are missing are empty, and the row counts pieces that end so. ``node``
    has two words, a tab and their language, ``next`` the third word. A row may
    come up once for each part of the texts. A null text has no words; a null
    lang is ``und``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, read, size = _Numbers({PIECE_END: 0}), defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), utf8_values(batch, "text"), strict=True):
                words = words_of(text)
                for at in range(0, len(words), PART_WORDS):
                    part = words[at:at + PART_WORDS + 2]
                    if size > MOST_READ or len(numbers) + len(part) >= 1 << WORD_BITS:
                        yield from (_weigh(edges, numbers, own) for own, edges in read.items())
                        numbers, read, size = _Numbers({PIECE_END: 0}), defaultdict(list), 0
                    found = np.fromiter(map(numbers.__getitem__, part), np.int64, len(part))
                    read[UNKNOWN if lang is None else lang].append(_edges_from(found, min(len(part), PART_WORDS)))
                    size += len(part)
        yield from (_weigh(edges, numbers, own) for own, edges in read.items())

    return documents.select("lang", "text").mapInArrow(run, "node string, next string, weight long")


def phrase_counts(edges: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """lang, phrase, words and places: every word, and every phrase of two or three words
    found in at least ``least`` places.

    Edges are brought to the node that they leave and read there in order, so
    that their weights and the node's flow are running sums.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last edge so far, which may go on, and what its node had before it.
        last, flow_before = None, 0
        for batch in itertools.chain(batches, [None]):
            parts = [b for b in (last, batch) if b is not None]
            table = pa.Table.from_batches(parts, schema=EDGE_SCHEMA).combine_chunks()
            if not table.num_rows:
                continue
            same_node = _repeats(table["node"])
            node_at = np.flatnonzero(~same_node)
            edge_at = np.flatnonzero(~(same_node & _repeats(table["next"])))
            weights = table["weight"].to_numpy()
            edges = table.take(edge_at).set_column(2, "weight", pa.array(np.add.reduceat(weights, edge_at)))
            nodes, flow = table.take(node_at), np.add.reduceat(weights, node_at)
            flow[0] += flow_before
            if batch is not None:
                last = edges.slice(edges.num_rows - 1).combine_chunks().to_batches()[0]
                flow_before = int(flow[-1]) - last.column("weight")[0].as_py()
                edges, nodes, flow = edges.slice(0, edges.num_rows - 1), nodes.slice(0, len(flow) - 1), flow[:-1]
            yield from _frequent(edges, nodes.set_column(2, "weight", pa.array(flow)), least)

    counted = (edges.repartition("node").sortWithinPartitions("node", "next")
               .mapInArrow(run, "lang string, phrase string, words int, places long"))
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("places").alias("places"))


def _repeats(column: pa.ChunkedArray) -> np.ndarray:
    """Whether each value equals the one before it."""
    same = pc.equal(column.slice(1), column.slice(0, len(column) - 1))
    return np.concatenate([[False], same.to_numpy()])


def _frequent(edges: pa.Table, nodes: pa.Table, least: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``phrase_counts`` from summed edges and nodes; a word's come in parts."""
    edges = edges.filter((pc.field("weight") >= least) & (pc.field("next") != ""))
    first, second, lang = _node_parts(edges)
    yield _phrases(lang, [first, second, edges["next"]], edges["weight"])
    first, second, lang = _node_parts(nodes)
    words = pa.table({"first": first, "lang": lang, "weight": nodes["weight"]}).group_by(
        ["first", "lang"], use_threads=False).aggregate([("weight", "sum")])
    yield _phrases(words["lang"], [words["first"]], words["weight_sum"])
    often = pc.and_(pc.greater_equal(nodes["weight"], least), pc.not_equal(second, ""))
    yield _phrases(lang.filter(often), [first.filter(often), second.filter(often)], nodes["weight"].filter(often))


def _node_parts(table: pa.Table) -> list[pa.ChunkedArray]:
    """The first word, the second word and the language of every node."""
    words = pc.split_pattern(table["node"], " ", max_splits=1)
    rest = pc.split_pattern(pc.list_element(words, 1), "\t", max_splits=1)
    return [pc.list_element(words, 0), pc.list_element(rest, 0), pc.list_element(rest, 1)]


def _phrases(lang: pa.ChunkedArray, words: list[pa.ChunkedArray], places: pa.ChunkedArray) -> pa.RecordBatch:
    size = pa.array(np.full(len(lang), len(words), np.int32))
    table = pa.table({"lang": lang, "phrase": pc.binary_join_element_wise(*words, " "), "words": size, "places": places})
    return pa.RecordBatch.from_arrays([pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type)
                                       for c in table.columns], names=table.column_names)


def _first_words(phrase: Column, words: int) -> Column:
    return F.substring_index(phrase, " ", words)


def _without_first(phrase: Column, words: int) -> Column:
    return F.substr(phrase, F.length(_first_words(phrase, words)) + 2)


def cut_scores(counts: DataFrame) -> DataFrame:
    """Each phrase's weakest cut: lang, phrase, words, a, l, r and score.

    A cut divides a phrase found in ``a`` places into two parts found in ``l``
    and ``r``; its score is ``a * a / (l * r)`` in millionths, rounded down. The
    lowest-scoring cut counts, of equal ones the earliest. Sums are exact for
    phrases in up to 10^15 places.
    """
    phrases = counts.where("words > 1")
    cuts = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    phrase = F.col("phrase")
    halves = phrases.select("lang", "phrase", "words", F.col("places").alias("a"), cuts.alias("cut")).select(
        "*", *[F.when(F.col("cut") == 1, part(phrase, 1)).otherwise(part(phrase, 2)).alias(name)
               for name, part in (("_first", _first_words), ("_rest", _without_first))])
    known = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), "places")
    for part, name in (("_first", "l"), ("_rest", "r")):
        halves = halves.join(known, (F.col("lang") == F.col("_lang")) & (F.col(part) == F.col("_part"))).drop(
            "_lang", "_part").withColumnRenamed("places", name)
    # Longs are decimals of 20 digits here; the quotient is a long again.
    exact = F.expr(f"(cast(a as decimal(16,0)) * cast(a as decimal(16,0)) * {SCORE_SCALE}) "
                   "div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))")
    weakest = F.min(F.struct(exact.alias("score"), "cut", "l", "r")).alias("_weakest")
    return (halves.groupBy("lang", "phrase", "words", "a").agg(weakest)
            .select("lang", "phrase", "words", "a", "_weakest.l", "_weakest.r", "_weakest.score"))


def _edge_nodes(counts: DataFrame) -> DataFrame:
    """The edges with the nodes that they leave and enter."""
    phrase = F.col("phrase")
    return counts.where(F.col("words") == EDGE_WORDS).select(
        "lang", "phrase", "places", _first_words(phrase, 2).alias("tail"), _without_first(phrase, 1).alias("head"))


def drop_covered(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """``scored`` without phrases that mostly stand inside one and the same longer phrase."""
    inner = (_edge_nodes(counts).select("lang", F.explode(F.array("tail", "head")).alias("phrase"), "places")
             .groupBy("lang", "phrase").agg(F.max("places").alias("_inside")))
    covered = 100 * F.coalesce("_inside", F.lit(0)) >= COVERED_PERCENT * F.col("a")
    return scored.join(inner, ["lang", "phrase"], "left").where(~covered).drop("_inside")


def unary_paths(counts: DataFrame) -> DataFrame:
    """lang, phrase and path_words: the edges without branches and the length of their path.

    On such an edge, both of its nodes occur exactly as often as the edge.
    """
    nodes = counts.where("words = 2").select("lang", F.col("phrase").alias("_node"), F.col("places").alias("_flow"))
    edges = _edge_nodes(counts)
    for end in ("tail", "head"):
        edges = edges.join(nodes.withColumnRenamed("_node", end), ["lang", end]).where("_flow = places").drop("_flow")
    edges = stage(edges.select("phrase", F.struct("lang", F.col("tail").alias("at")).alias("node"),
                               F.struct("lang", F.col("head").alias("at")).alias("to")), "unary-edges")
    ends = chain_ends(edges)
    length = ends.groupBy("end").agg((F.max("steps") + 2).alias("path_words"))
    return (edges.join(ends, "node").join(length, "end")
            .select("node.lang", "phrase", "path_words"))


def collocations(documents: DataFrame, least: int = LEAST_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """Each language's ``top`` phrases of two or three words: lang, rank, phrase, a, l, r, n,
    score and path_words.

    Phrases stand in at least ``least`` places; see ``cut_scores`` for a, l, r
    and score. ``n`` counts the language's words and ``path_words`` the words of
    the passage that is always repeated around the phrase, the phrase itself
    included. Equal scores are ordered by ``a``, then by phrase. Repeated rows
    count each time; an empty table gives no rows.
    """
    counts = stage(phrase_counts(count_edges(documents), least), "phrase-counts")
    kept = drop_covered(cut_scores(counts), counts)
    # The best of each slice hold the best of all, so no task ranks all phrases of a language.
    for groups in (["lang", F.pmod(F.hash("phrase"), F.lit(RANK_SLICES))], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = counts.where("words = 1").groupBy("lang").agg(F.sum("places").alias("n"))
    return (kept.join(total, "lang").join(unary_paths(counts), ["lang", "phrase"], "left")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score",
                    F.coalesce("path_words", F.col("words").cast("long")).alias("path_words")))
