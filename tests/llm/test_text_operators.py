"""Corpus operators against plain-Python versions, on small rows with odd cases.

All texts and labels are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import decontaminate, language_id, packing, quality_compression, quality_rules, sharding, simhash
from starmart.llm.components import smallest_reachable
from starmart.llm.tables import stage, utf8_values

SCHEMA = "doc_id long, text string, lang string, score string, n_words string, `odd.name` int"


def words(rng: random.Random, number: int, alphabet: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(number))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, blanks, repeated rows, one very long text, and columns whose names clash."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "Ein Wort. Ein Wort. Ein Wort.", "a\na\n\na\x0b b$#", "漢字 😀 é",
             words(rng, 30_000, "ab"), *[words(rng, rng.randint(1, 300)) for _ in range(40)]]
    rows = [(i, t, None if i % 7 == 0 else "en", "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:9], SCHEMA)


def test_measures_equal_plain_count(docs):
    def measure(text):
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        phrases = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        number = Counter(phrases)
        repeated = {i + k for i, p in enumerate(phrases) if number[p] > 1 for k in range(3)}
        return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text),
                len(lines) - len(set(lines)), len(repeated))

    rows = quality_rules.measure(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row[c] for c in quality_rules.MEASURES) == measure(row.text)


def test_equal_hashes_are_not_equal_phrases(spark, monkeypatch):
    monkeypatch.setattr(quality_rules.F, "xxhash64", lambda *columns: quality_rules.F.length(columns[0]).cast("long"))
    texts = ["ab cd ef gh ij kl mn", "ab cd ef gh ab cd ef ij"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_repeat_words for r in quality_rules.measure(df).collect()} == {0: 0, 1: 6}


def test_cutoffs_are_safe_and_strict(spark):
    rng = random.Random(1)
    rows = [(i, "en", 100, 400, 0 if rng.random() > 0.001 else 500, 0, 0) for i in range(4000)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, " + ", ".join(
        f"{m} long" for m in quality_rules.MEASURES))
    good = measured.selectExpr("doc_id", "1 quality")
    row = quality_rules.fit_cutoffs(measured, good).first()
    assert row.max_symbols_per_word == min(quality_rules.CUTOFFS["symbols_per_word"])
    few = quality_rules.fit_cutoffs(measured.limit(100), good).first()
    assert few.max_symbols_per_word is None, "a hundred texts prove nothing at this risk"
    none = quality_rules.fit_cutoffs(measured, good.where("false"))
    assert quality_rules.judge(measured, none).where("kept").count() == 4000


def test_each_language_proves_its_own_cutoffs(spark):
    sizes = {"en": 1000, "de": 300, "fr": 200, "zh": 20}
    rows = [(lang, 100, 400, 0, 0, 0) for lang, n in sizes.items() for _ in range(n)]
    measured = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, " + ", ".join(
        f"{m} long" for m in quality_rules.MEASURES))
    good = measured.selectExpr("doc_id", "1 quality")
    strictest = min(quality_rules.CUTOFFS["symbols_per_word"])
    want = {"en": strictest, "de": strictest, "fr": None, "zh": None}

    def found(table, labels):
        return {r.stratum: r.max_symbols_per_word for r in quality_rules.fit_cutoffs(table, labels).collect()}

    assert found(measured, good) == want
    # Repeated rows and labels are no further evidence; one bad label outweighs good ones.
    for _ in range(2):
        measured, good = measured.unionAll(measured), good.unionAll(good)
    assert found(measured, good) == want
    assert found(measured, good.unionAll(good.selectExpr("doc_id", "0 quality"))) == {}


def test_binomial_test_is_exact(spark):
    from math import comb

    from pyspark.sql import functions as F
    for total, hit in ((500, 0), (3000, 3), (3000, 8), (900, 4), (900, 5)):
        tail = sum(comb(total, j) * 0.005**j * 0.995 ** (total - j) for j in range(hit + 1))
        for error in (tail * 0.99, tail * 1.01):
            df = spark.range(1).select(F.lit(hit).cast("long").alias("k"), F.lit(total).cast("long").alias("n"))
            safe = df.select(quality_rules.is_safe(F.col("k"), F.col("n"), 0.005, F.lit(error))).first()[0]
            assert safe == (hit < 0.005 * total and tail <= error)


def test_compression_score_separates_styles(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        text = words(rng, 120)
        rows.append((i, text.replace(" ", "$$$ ") if i % 3 == 0 else text, int(i % 3 > 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_compression.fit_on_labels(df.drop("quality"), df.where("doc_id < 400"))
    held = quality_compression.score_quality(df.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in held]) > 0.98


def test_scores_without_labels_and_for_odd_rows(docs):
    model = quality_compression.fit_on_labels(docs, docs.selectExpr("doc_id", "null quality"))
    scored = quality_compression.score_quality(docs, model)
    assert scored.where("score between 0 and 1").count() == docs.count()
    assert quality_compression.score_quality(docs.where("false"), model).count() == 0


def test_language_model_on_held_out_texts(spark, docs):
    rng = random.Random(2)
    rows = [(i, words(rng, 40, ("abcde", "aklmn", "öüßab")[i % 3]), ("x", "y", "z")[i % 3]) for i in range(450)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_on_documents(df.where("doc_id < 300"))
    held = language_id.predict_language(df.where("doc_id >= 300"), model)
    assert held.where("lang = lang_pred").count() >= 148
    odd = {r.text: r for r in language_id.predict_language(docs, model).collect()}
    assert odd[None].lang_pred == odd[""].lang_pred == odd[" \t\n"].lang_pred == "und"
    assert odd["one"].lang_pred in "xyz"


def test_every_language_is_learned(spark):
    """Made-up languages, each with three letters of its own, one of them only in long texts."""
    def text(language: int, seed: int, size: int = 30) -> str:
        return words(random.Random(seed), size, "".join(chr(0x4E00 + 3 * language + k) for k in range(3)))

    rows = [(6 * i + k, text(i, k, 30_000 if i == 7 else 30), f"l{i}") for i in range(260) for k in range(1 + i % 6)]
    model = language_id.fit_on_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(model.languages) == 260
    assert model.weights.size <= language_id.MOST_WEIGHTS
    assert sum(model.predict(text(i, 99))[0] == f"l{i}" for i in range(260)) >= 257


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = stage(packing.tokenize_pieces(docs, path, 256, keep_ids=True), "test-pieces")
    packed = packing.pack(pieces, 256)
    want = Counter()
    for row in docs.collect():
        ids = (tokenizer.encode(row.text, add_special_tokens=False).ids if row.text else []) + [1]
        for at in range(0, len(ids), 256):
            want[row.doc_id, at // 256, at, zlib.crc32(np.array(ids[at:at + 256], "<u4").tobytes())] += 1
    rows = packed.collect()
    assert Counter((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows) == want
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 256
    made = {r.sequence_id: len(r.ids) for r in packing.sequences(packed).collect()}
    assert made == filled
    assert packing.pack(pieces.where("false"), 256).count() == 0


def test_plan_equals_best_fit_one_by_one():
    rng = random.Random(4)
    for _ in range(200):
        capacity = rng.randint(5, 40)
        lengths = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 80))), reverse=True)
        free: list[int] = []
        for n in lengths:
            best = min((f for f in free if f >= n), default=None)
            if best is not None:
                free.remove(best)
            free.append((capacity if best is None else best) - n)
        plan = packing.plan_slots(Counter(lengths), capacity)
        last = max(s.first_sequence - (-(s.end_rank - s.first_rank) // s.per_sequence) for s in plan)
        assert last == len(free)


def test_shards_are_even_and_gapless(spark, docs):
    from pyspark.sql import functions as F
    rng = random.Random(6)
    rows = [(i, "the same text" if i % 3 == 0 else words(rng, rng.randint(0, 9))) for i in range(3000)]
    for df in (spark.createDataFrame(rows, "doc_id long, text string"), docs, docs.where("false")):
        size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
        found = sharding.assign_shards(df, sharding.text_key(F.col("text"), F.col("doc_id")), size, 4).collect()
        assert len(found) == df.count()
        sizes = Counter()
        for r in found:
            sizes[r.shard] += len((r.text or "").encode()) + 1
        for shard in sizes:
            assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
        if len(found) == 3000:
            assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_written_shards_hold_every_row_in_order(spark, docs, tmp_path, monkeypatch):
    from pyspark.sql import functions as F
    # A sample this small leaves ranges overfull, so that they are split again.
    monkeypatch.setattr(sharding, "SAMPLE_PER_RANGE", 0.2)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sharded = sharding.assign_shards(docs, sharding.text_key(F.col("text"), F.col("doc_id")), size, 3)
    sharding.write_shards(sharded, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter(map(tuple, written.drop("shard", "slot").collect())) == Counter(map(tuple, docs.collect()))
    for folder in (tmp_path / "shards").glob("shard=*"):
        slots = [[r.slot for r in spark.read.parquet(str(file)).collect()] for file in folder.glob("*.parquet")]
        assert all(own == sorted(own) for own in slots)
        assert sorted(sum(slots, [])) == list(range(sum(map(len, slots))))


def test_near_duplicate_groups_equal_brute_force(spark, docs):
    rng = random.Random(8)
    base = [rng.getrandbits(64) for _ in range(60)]
    prints = [0, 1, *base]
    for value in base:
        for _ in range(rng.randint(0, 6)):
            value ^= 1 << rng.randrange(64)
            value ^= (rng.random() < 0.6) << rng.randrange(64)
            value ^= (rng.random() < 0.2) << rng.randrange(64)
            prints.append(value)
    rng.shuffle(prints)
    group = list(range(len(prints)))
    for _ in range(12):
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    found = simhash.duplicate_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))
    odd = simhash.near_duplicates(docs).collect()
    assert len(odd) == docs.count()
    assert {r.component_id for r in odd if r.doc_id in (0, 1, 2)} == {0}, "texts without words are one group"


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 3000).selectExpr("id - 1 a", "id b")
    assert {r.component for r in smallest_reachable(links).collect()} == {0}


def test_automaton_equals_window_search():
    rng = random.Random(5)
    for _ in range(300):
        alphabet = rng.choice(["abc", "abcdefg"])
        items = [(str(i), rng.choices(alphabet, k=rng.randint(0, 9))) for i in range(6)]
        text, window = rng.choices(alphabet, k=50), rng.randint(2, 5)
        hit, names = set(), set()
        for name, item in items:
            size = min(window, len(item))
            for i in range(len(item) - size + 1 if item else 0):
                for at in range(len(text) - size + 1):
                    if text[at:at + size] == item[i:i + size]:
                        names.add(name)
                        hit |= set(range(at, at + size))
        spans, found = decontaminate.ItemAutomaton(items, window).match(text)
        assert {i for a, b in spans for i in range(a, b)} == hit
        assert found == names


def test_benchmark_passages_are_cut_or_dropped(spark, docs, monkeypatch):
    rng = random.Random(9)
    item = words(rng, 20)
    rows = [(100, item), (101, f"{words(rng, 900)}, {item}! {words(rng, 900)}"), (102, words(rng, 50)), (103, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(1, item), (2, words(rng, 15)), (3, None), (None, "x"), (1, item)],
                                  "item_id long, text string")
    for block in (200_000, 10):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        kept = {r.doc_id: r.text for r in decontaminate.remove_benchmark(df, tests).collect()}
        assert sorted(kept) == [101, 102, 103]
        assert kept[101] == rows[1][1].replace(item, "")
        assert kept[102] == rows[2][1]
    assert decontaminate.remove_benchmark(docs, tests.where("false")).count() == docs.count()


def test_short_items_count_but_are_not_cut(spark):
    rng = random.Random(10)
    item = words(rng, 20)
    texts = [f"{words(rng, 500)} yes {words(rng, 500)}", f"{words(rng, 500)} {'yes ' * 14}{words(rng, 500)}",
             f"{words(rng, 500)} yes {item} {words(rng, 500)}", "yes"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(1, "yes"), (2, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontaminate.remove_benchmark(df, tests).collect()}
    assert kept == {0: texts[0], 1: texts[1], 2: texts[2].replace(item, "")}


def test_passages_are_matched_and_cut_by_one_worker(spark):
    df = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, "three four")], "item_id long, text string")
    plan = decontaminate.remove_benchmark(df, tests)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_passages_of_several_blocks_are_cut_together(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 10)
    text = words(random.Random(11), 2000).split()
    items = [text[100:120], text[110:130], text[300:315]]
    df = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    tests = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    kept = decontaminate.remove_benchmark(df, tests).first()
    assert kept.text.split() == [*text[:100], *text[130:300], *text[315:]]


def test_texts_are_taken_from_a_batch_one_at_a_time():
    values = utf8_values(pa.RecordBatch.from_pydict({"text": ["é", None, ""]}), "text")
    assert next(values) == "é".encode()
    assert list(values) == [None, b""]
