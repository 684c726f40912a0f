"""Every corpus job over whole tables with odd rows, against plain-Python versions, and over empty ones."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import zlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starmart.llm import jobs

TABLES = ("documents", "labels", "benchmark", "pages")
JOBS = [jobs.score_documents, jobs.judge_documents, jobs.pack_documents, jobs.shard_documents,
        jobs.group_near_duplicates, jobs.find_contamination, jobs.archive_pages, jobs.identify_languages,
        jobs.count_corpus_tokens, jobs.find_licenses, jobs.mine_collocations, corpus_pipeline.run]


@pytest.fixture(scope="module")
def documents(odd):
    return pq.read_table(f"{odd}/documents.parquet").to_pylist()


@pytest.fixture(scope="module")
def nothing(odd):
    """The same tables without rows."""
    folder = tempfile.mkdtemp(prefix="starmart-empty-")
    for name in TABLES:
        pq.write_table(pa.Table.from_batches([], pq.read_schema(f"{odd}/{name}.parquet")), f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, nothing, job):
    assert job(spark, nothing).count() == 0


def _held_out(doc_id, divisor, remainder):
    return zlib.crc32(str(doc_id).encode()) % divisor == remainder


def test_scores_and_languages_cover_every_document(spark, odd, documents):
    ids = sorted(d["doc_id"] for d in documents)
    scored = jobs.score_documents(spark, odd).collect()
    assert sorted(r.doc_id for r in scored) == ids
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.held_out == _held_out(r.doc_id, 3, 1) for r in scored)
    found = jobs.identify_languages(spark, odd).collect()
    known = {d["doc_id"]: d["lang"] for d in documents if d["text"] and len(d["text"]) > 200 and d["lang"]}
    tested = [r for r in found if r.held_out and r.doc_id in known]
    assert sorted(r.doc_id for r in found) == ids and all(r.held_out == _held_out(r.doc_id, 4, 2) for r in found)
    assert sum(r.lang_pred == known[r.doc_id] for r in tested) > 0.9 * len(tested) > 90


def test_archives_hold_every_page(spark, odd):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in pq.read_table(f"{odd}/pages.parquet").to_pylist()}
    last = defaultdict(int)
    for page, payload in pages.items():
        last[payload] = max(last[payload], page)
    want = {(page, len(payload), hashlib.sha1(payload).hexdigest(),
             *(("revisit", last[payload]) if len(payload) >= 1000 and page < last[payload] else ("response", None)))
            for page, payload in pages.items()}
    assert {tuple(r) for r in jobs.archive_pages(spark, odd).collect()} == want


def test_shards_hold_every_document_once(spark, odd, documents):
    rows = jobs.shard_documents(spark, odd).collect()
    texts = {d["doc_id"]: (d["text"] or "").encode() for d in documents}
    assert sorted(r.doc_id for r in rows) == sorted(d["doc_id"] for d in documents)
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in rows)
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    sizes = [sum(r.size for r in own) for own in shards.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * max(r.size for r in rows)


def _lower_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_equals_a_window_search(spark, odd, documents):
    windows = defaultdict(set)
    for r in pq.read_table(f"{odd}/benchmark.parquet").to_pylist():
        words = _lower_words(r["text"])
        if words and r["item_id"] is not None:
            size = min(13, len(words))
            for i in range(len(words) - size + 1):
                windows[tuple(words[i:i + size])].add(str(r["item_id"]))
    lengths = {len(w) for w in windows}
    want = {}
    for d in documents:
        words, hit, items = _lower_words(d["text"]), set(), set()
        for size in lengths:
            for i in range(len(words) - size + 1):
                names = windows.get(tuple(words[i:i + size]))
                if names:
                    hit.update(range(i, i + size))
                    items |= names
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[d["doc_id"]] = (len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words))
    assert {r.doc_id: tuple(r)[1:] for r in jobs.find_contamination(spark, odd).collect()} == want


def test_licence_phrases_equal_a_word_search(spark, odd, documents):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    want = {}
    for d in documents:
        words = _lower_words(d["text"])
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        places = [i for i, _ in found]
        want[d["doc_id"]] = (len(words), len(found), min(places, default=None), max(places, default=None),
                             ",".join(sorted({label for _, label in found})))
    rows = jobs.find_licenses(spark, odd).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == want
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)
    assert {"cc-by-nc", "all-rights-reserved"} <= {label for r in rows for label in r.labels.split(",")}


def test_pipeline_packs_what_its_stages_keep(spark, odd, documents):
    assert os.environ["TOKENIZER_DIR"]
    packed = corpus_pipeline.run(spark, odd)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept < {d["doc_id"] for d in documents} and len(kept) > len(documents) / 3
    texts = defaultdict(list)
    for d in documents:
        texts[d["text"]].append(d["doc_id"])
    assert all(len(kept.intersection(ids)) <= 1 for ids in texts.values()), "one of each group of copies"
