"""Finding and cutting benchmark passages in training documents.

All test items go into one suffix automaton, the smallest machine that knows
every run of words in any item. A document's words are streamed through it once;
after each word the automaton's state tells the longest run ending there that
some item also holds. Runs of at least a window's length are hits. An item
shorter than a window hits only as a whole.

A document with too large a share of hit words is contaminated as a whole; in
the others, the hit passages of at least a window's length can be cut. Shorter
items, which may be everyday words, count for the verdict but are never cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import append_columns, shield, stage, unshield, utf8_values

WINDOW_WORDS = 13
# A document is contaminated if at least one word in so many is hit.
CONTAMINATED_ONE_IN = 20
# Words of test items in one automaton, about 1 KB each in a worker. Larger
# benchmarks are matched block after block.
BLOCK_WORDS = 200_000

# Words are runs of digits, letters a-z (A-Z lower-cased) and all non-ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the items behind each window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Per state: (words needed, items) of each target that ends there or,
        # being shorter, at a state it links to.
        ends: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            state = matched = 0
            need = min(window, len(words))
            for word in words:
                state = self.next[state][word]
                matched += 1
                if matched >= need:
                    at = state
                    while self.length[self.link[at]] >= need:
                        at = self.link[at]
                    ends.setdefault(at, {}).setdefault(need, set()).add(name)
        self.targets: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = tuple((need, frozenset(names)) for need, names in ends.get(state, {}).items())
            self.targets[state] = own + self.targets[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the sequence so far plus ``word``, made if it is new."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._add({}, 0, self.length[last] + 1)
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at != -1:
            old = self.next[at][word]
            self.link[new] = (old if self.length[old] == self.length[at] + 1
                              else self._split(at, word, old))
        return new

    def _split(self, at: int, word: bytes, old: int) -> int:
        """Give the shorter runs of state ``old`` a state of their own."""
        short = self._add(dict(self.next[old]), self.link[old], self.length[at] + 1)
        self.link[old] = short
        while at != -1 and self.next[at].get(word) == old:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def _add(self, following: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The hit spans (word positions, end exclusive; merged) and the items hit."""
        spans, _, items = self.match_passages(words)
        return spans, items

    def match_passages(self, words: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int]], set[str]]:
        """As ``match``, with the spans of runs of at least a window's length second."""
        following, link, length, targets = self.next, self.link, self.length, self.targets
        window, root = self.window, self.next[0]
        spans: list[tuple[int, int]] = []
        passages: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for at, word in enumerate(words):
            if not state:
                state = root.get(word, 0)
                matched = 1 if state else 0
            else:
                to = following[state].get(word)
                while to is None and state:
                    state = link[state]
                    matched = length[state]
                    to = following[state].get(word)
                state = to or 0
                matched = matched + 1 if to else 0
            if targets[state]:
                longest = 0
                for need, names in targets[state]:
                    if need <= matched:
                        items |= names
                        longest = max(longest, matched if need == window else need)
                if longest:
                    _add_span(spans, at + 1 - longest, at + 1)
                if longest >= window:
                    _add_span(passages, at + 1 - longest, at + 1)
        return spans, passages, items


def _add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span that ends last, merged with those it overlaps or touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The test items and their words, in blocks of bounded size, one at a time."""
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("binary").alias("text"))
    for row in rows.where("item is not null and text is not null").toLocalIterator():
        words = words_of(bytes(row.text))
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row.item, words))
        size += len(words)
    yield block


def match_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                    cut: bool = False) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_spans``, ``hit_passages`` and ``hit_items``.

    ``hit_spans`` has word positions (end exclusive), merged and in order;
    ``hit_passages`` the same without the hits of items shorter than a window;
    ``hit_items`` the ids, as strings in order, of the items with a window in
    the document. Null and empty texts have no words and no hits; items without
    id or words are ignored, and repeated items count once. ``cut`` adds
    ``cut_text``: the text without its hit passages, null if it has none. Columns
    with these names are replaced.
    """
    added = ("n_words long, hit_spans array<struct<start:int,end:int>>, "
             "hit_passages array<struct<start:int,end:int>>, hit_items array<string>")
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    matched = None
    blocks = item_blocks(benchmark)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        # Texts are cut where they are matched last: a step of its own would keep a
        # second worker process, and its memory, for every running task.
        cutting = cut and following is None
        automaton = documents.sparkSession.sparkContext.broadcast(ItemAutomaton(block, window))

        def compute(batch: pa.RecordBatch, automaton=automaton, cutting=cutting,
                    again=matched is not None) -> list[pa.Array]:
            counts, spans, passages, items, texts = [], [], [], [], []
            match = automaton.value.match_passages
            earlier = batch.column("_earlier_passages") if again else pa.nulls(len(batch))
            for text, before in zip(utf8_values(batch, "text"), earlier, strict=True):
                words = words_of(text)
                found, long, names = match(words)
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in found])
                passages.append([{"start": a, "end": b} for a, b in long])
                items.append(sorted(names))
                if cutting:
                    merged: list[tuple[int, int]] = []
                    known = [(s["start"], s["end"]) for s in before.as_py() or []]
                    for start, end in sorted(long + known, key=lambda span: span[1]):
                        _add_span(merged, start, end)
                    texts.append(cut_spans(text, merged) if merged else None)
            columns = [pa.array(counts, pa.int64()), pa.array(spans, span_type),
                       pa.array(passages, span_type), pa.array(items, pa.list_(pa.string()))]
            return [*columns, pa.array(texts, pa.binary()).cast(pa.string())] if cutting else columns

        added += ", cut_text string" if cutting else ""
        block = following
        if matched is None:
            matched = append_columns(documents, added, compute)
            continue
        earlier = stage(matched, "matched").withColumnsRenamed(
            {"hit_spans": "_earlier_spans", "hit_passages": "_earlier_passages", "hit_items": "_earlier_items"})
        matched = (append_columns(earlier, added, compute)
                   .withColumn("hit_items", F.array_sort(F.array_union("hit_items", "_earlier_items")))
                   .withColumn("hit_spans", merge_spans(F.concat("hit_spans", "_earlier_spans")))
                   .withColumn("hit_passages", merge_spans(F.concat("hit_passages", "_earlier_passages")))
                   .drop("_earlier_spans", "_earlier_passages", "_earlier_items"))
    return matched


def merge_spans(spans: Column) -> Column:
    """Overlapping and touching spans as one, in order."""
    nothing = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (last["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), nothing, add)


def n_hit() -> Column:
    """Words inside hit spans."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"),
                       lambda total, s: total + (s["end"] - s["start"]).cast("long"))


def contaminated(hit: Column) -> Column:
    return (hit > 0) & (CONTAMINATED_ONE_IN * hit >= F.col("n_words"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of the spans and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without contaminated ones, and with lesser passages cut from the text.

    The columns stay as they are; only ``text`` changes, and only where it holds
    at least ``WINDOW_WORDS`` words in a row of a test item.
    """
    matched = match_benchmark(shield(documents, ["text"]), benchmark, cut=True)
    kept = matched.where(~contaminated(n_hit())).withColumn("text", F.coalesce("cut_text", "text"))
    return unshield(kept, documents.columns)
