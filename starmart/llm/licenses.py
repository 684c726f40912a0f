"""Finding licence notices in texts by an exact set-similarity join with templates.

A text is cut into overlapping blocks of words, at each of a few lengths, so that
a notice of up to half a block stands whole in one of them. A block contains a
template if it has nearly all of the template's different words. Every such block
is found, without comparing all blocks with all templates:

* Blocks with too few of the templates' words are dropped where they are read
  (length filter).
* Words are ordered by how rare they are over all blocks. Two sets with enough
  words in common share one among the first few, their prefixes; only sets that
  do so meet (prefix filter).
* Pairs whose words after the shared one would no longer suffice are dropped
  (positional filter), and the words of the others are compared.

Where templates differ by a word or two, the one that explains a block best counts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import append_columns, stage, utf8_values

# Share of a template's words that a block must have. Templates of under ten
# words must be there whole.
CONTAINMENT = 0.9
# Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Common notices: label and wording.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
             "published by the Free Software Foundation"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
             "published by the Free Software Foundation"),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "Licensed under CC0 1.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("all-rights-reserved", "All rights reserved"),
]
# Blocks have twice as many words as the longest template of their size, at least these.
SHORTEST_STEP = 16

# Words are runs of digits, letters a-z (A-Z lower-cased) and all non-ASCII.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_BYTES).split() if text else []


def step_of(words: int) -> int:
    """The distance of the blocks that hold any stretch of so many words: a power of two."""
    return max(SHORTEST_STEP, 1 << (words - 1).bit_length())


def needed(words: int, containment: float) -> int:
    """How many of a template's different words a block must have."""
    return math.ceil(round(containment * words, 9))


class BlockReader:
    """Cuts texts into the blocks that may contain a template, and finds phrases."""

    def __init__(self, templates: Sequence[tuple[str, str]], phrases: dict[str, str], containment: float):
        self.phrases = [(tuple(p.encode().split()), label) for p, label in phrases.items()]
        self.endings = {words[-1] for words, _ in self.phrases}
        self.known: dict[int, set[bytes]] = defaultdict(set)
        self.least: dict[int, int] = {}
        for _, text in templates:
            words = words_of(text.encode())
            step = step_of(len(words))
            self.known[step].update(words)
            self.least[step] = min(self.least.get(step, len(words)), needed(len(set(words)), containment))
        self.all_known = self.endings.union(*self.known.values())

    def read(self, text: bytes | None) -> tuple[int, list[tuple[int, str]], list[dict]]:
        """The number of words, the places of phrases, and the blocks with their known words."""
        words = words_of(text)
        found = [at for at, word in enumerate(words) if word in self.all_known]
        places = [(at + 1 - len(phrase), label) for at in found if words[at] in self.endings
                  for phrase, label in self.phrases if tuple(words[max(0, at + 1 - len(phrase)):at + 1]) == phrase]
        blocks = []
        for step, known in self.known.items():
            # A block is two halves, and each half but the first ends one block and begins the next.
            halves: dict[int, set[bytes]] = {}
            for at in found:
                if words[at] in known:
                    halves.setdefault(at // step, set()).add(words[at])
            for block in sorted({half - before for half in halves for before in (0, 1) if half >= before}):
                own = halves.get(block, set()) | halves.get(block + 1, set())
                if len(own) >= self.least[step]:
                    blocks.append({"step": step, "block": block, "words": [w.decode() for w in own]})
        return len(words), places, blocks


def read_blocks(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                phrases: dict[str, str] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, n_words, places and blocks of ``documents`` (doc_id, text).

    ``places`` has the first word and label of every phrase; ``blocks`` those
    with enough of the templates' words, and these words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(BlockReader(templates, phrases, containment))
    place_type = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    block_type = pa.list_(pa.struct([("step", pa.int64()), ("block", pa.int64()), ("words", pa.list_(pa.string()))]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        read = [shared.value.read(text) for text in utf8_values(batch, "text")]
        return [pa.array([n for n, _, _ in read], pa.int64()),
                pa.array([[{"word": at, "label": label} for at, label in places] for _, places, _ in read], place_type),
                pa.array([blocks for _, _, blocks in read], block_type)]

    return append_columns(documents.select("doc_id", "text"),
                          "n_words long, places array<struct<word:long,label:string>>, "
                          "blocks array<struct<step:long,block:long,words:array<string>>>", compute).drop("text")


def contained_templates(blocks: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                        containment: float = CONTAINMENT) -> DataFrame:
    """Every block with every template that it contains: doc_id, step, block, label, share and shared.

    ``blocks`` has doc_id, step, block and words, and is read twice. ``shared``
    has the numbers of the words in common, ``share`` is their part of the
    template's. The templates are a plain list, so they and the counts of their
    words are small enough to send to every task.
    """
    counts = blocks.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("blocks"))
    found = {r.word: r.blocks for r in counts.collect()}
    sets = [{w.decode() for w in words_of(text.encode())} for _, text in templates]
    order = {word: i for i, word in enumerate(sorted(set().union(*sets), key=lambda w: (found.get(w, 0), w)))}
    prefixes = []
    for (label, text), words in zip(templates, sets, strict=True):
        own, need = sorted(order[w] for w in words), needed(len(words), containment)
        prefixes += [(step_of(len(words_of(text.encode()))), label, own, need, at, own[at])
                     for at in range(len(own) - need + 1)]
    wanted = blocks.sparkSession.createDataFrame(
        prefixes, "own_step long, label string, own array<int>, need int, own_at int, own_word int")

    numbers = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    ordered = F.sort_array(F.array_compact(F.transform("words", lambda w: F.element_at(numbers, w))))
    theirs = blocks.select("doc_id", "step", "block", ordered.alias("theirs"))
    theirs = theirs.select("*", F.posexplode("theirs").alias("at", "word"))
    # Both may still share this word and those after it in the shorter rest.
    enough = F.least(F.size("own") - F.col("own_at"), F.size("theirs") - F.col("at")) >= F.col("need")
    shared = F.array_intersect("theirs", "own")
    return (theirs.join(F.broadcast(wanted), (F.col("step") == F.col("own_step")) & (F.col("word") == F.col("own_word")) & enough)
            .withColumn("shared", shared)
            # A pair counts where it meets first.
            .where((F.size("shared") >= F.col("need")) & (F.col("shared")[0] == F.col("word")))
            .select("doc_id", "step", "block", "label", (F.size("shared") / F.size("own")).alias("share"), "shared"))


def best_templates(contained: DataFrame) -> DataFrame:
    """doc_id, label and share, without templates whose words another one in the block explains better.

    That is one with all of the shared words, and a larger share of its own or,
    with equal shares, more words.
    """
    def better(a: Column, b: Column) -> Column:
        return (F.size(F.array_except(b["shared"], a["shared"])) == 0) & (
            (a["share"] > b["share"]) | ((a["share"] == b["share"]) & (F.size(a["shared"]) > F.size(b["shared"]))))

    # A block has no more matches than there are templates.
    matches = (contained.groupBy("doc_id", "step", "block")
               .agg(F.collect_set(F.struct("label", "share", "shared")).alias("matches")))
    best = F.filter("matches", lambda b: ~F.exists("matches", lambda a: better(a, b)))
    return matches.select("doc_id", F.inline(best)).groupBy("doc_id", "label").agg(F.max("share").alias("share"))


def scan_licenses(documents: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, n_words, places, base_labels, labels and score of ``documents`` (doc_id, text).

    ``places`` lists where phrases stand (word, from 0, and label), in order.
    ``base_labels`` are their labels and ``labels`` also those of the templates
    found, both sorted and each once. ``score`` is the largest share of a
    template that a block has; a phrase counts as 1 and nothing found as 0. Null
    and empty texts have no words. Each row gives one; rows with the same doc_id
    share the templates found in any of them.
    """
    read = stage(read_blocks(documents, templates, phrases, containment), "licence-blocks")
    blocks = read.select("doc_id", F.inline("blocks"))
    found = (best_templates(contained_templates(blocks, templates, containment)).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_set("label").alias("_labels"), F.max("share").alias("_share")))
    base = F.array_distinct(F.col("places.label"))
    nothing = F.array().cast("array<string>")
    return read.join(found, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "n_words", "places", F.array_sort(base).alias("base_labels"),
        F.array_sort(F.array_union(base, F.coalesce("_labels", nothing))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"))
