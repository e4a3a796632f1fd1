"""Corpus operators on small tables with odd rows, against plain versions of what they compute."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopflow.llm import (
    line_dedup,
    merkle,
    mixing,
    near_copies,
    packing,
    pii,
    quality,
    search,
    substring_dedup,
    warc,
)
from shopflow.llm.components import components
from shopflow.llm.words import hash_runs, hash_words
from shopflow.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, gone string, component string"


def _texts() -> list[tuple]:
    rng = random.Random(7)
    words = [f"{a}{b}" for a in ("ta", "re", "mi", "So") for b in ("lo", "ni", "É", "ku", "x.")]

    def text(n: int) -> list[str]:
        return [rng.choice(words) + str(rng.randint(0, 40)) for _ in range(n)]

    base, passage = text(120), text(45)
    out = [(i, " ".join(text(rng.randint(1, 90))) + "\n" + rng.choice(["Shared line of text", "  shared LINE of text\t", "short"])) for i in range(1, 25)]
    for i in range(30, 42):  # near copies of one text
        copy = list(base)
        copy[i] = f"edit{i}"
        out.append((i, " ".join(copy)))
    out += [(50, " ".join(base)), (51, " ".join(base)), (52, " ".join(text(20) + passage + text(9))), (53, "\n".join(passage))]
    out += [(54, "la " * 3000), (55, "LA\nla " * 20), (56, None), (57, ""), (58, " \t\n"), (59, "one two"), (60, "ONE  two"), (None, " ".join(base))]
    out += [(61, "x" * 5000), (62, "a b\x0bc"), (63, "same row"), (63, "same row")]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), 5, "extra", "extra") for i, t in out]


ROWS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def _words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]


def test_word_hashes_depend_on_the_words_only():
    texts = pa.array(["a bc  Def", None, "", "bc", "def\x1ca", "q" * 9000])
    hashes, at = hash_words(texts, lower=True)
    assert at.tolist() == [0, 3, 3, 3, 4, 5, 6]
    assert hashes[1] == hashes[3] and len(set(hashes.tolist())) == 5
    assert hash_words(pa.array(["def"]))[0][0] == hashes[2]
    long = hash_words(pa.array(["a b c d e f a b c d e"]))[0]
    runs = hash_runs(long, 5)
    assert len(runs) == 7 and runs[0] == runs[6] and len(set(runs.tolist())) == 6


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 99), (99, 99), (7, 7)]
    got = components(spark.createDataFrame(chain, "a long, b long"), Workspace(spark, "test")).collect()
    assert {tuple(r) for r in got} == {(i, 1) for i in range(1, 41)} | {(99, 99), (100, 99)}


def test_near_copies_equal_all_pairs(docs):
    got = near_copies.near_copies(docs).collect()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text, *_ in ROWS:
        w = [x.translate(lower) for x in _words(text)]
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets if i is not None}
    for _ in label:
        for a in label:
            for b in label:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
    assert len(got) == len(ROWS)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), label.get(i)) for i, s in sets.items()}


def test_copies_on_both_sides_of_the_threshold(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]

    def copy(edits: int, length: int) -> str:
        words = base[:length]
        for place in rng.sample(range(length), edits):
            words[place] = f"e{rng.randrange(10**6)}"
        return " ".join(words)

    texts = [copy(rng.choice([0, 1, 2, 3, 3, 4, 5, 6]), rng.choice([150, 150, 140, 128])) for _ in range(90)]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(texts)))
    links = [(a, b) for a in label for b in label if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))


def test_all_texts_of_a_repeated_id_are_linked(spark):
    rows = [(i, f"text number {i} is unlike the others") for i in (1, 2, 3)]
    docs = spark.createDataFrame([*rows, *((5, text) for _, text in rows)], "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copies(docs).collect()} == {1}


def test_shared_lines_stay_once(docs):
    got = line_dedup.drop_repeated_lines(docs).collect()
    holders: dict[str, set] = {}

    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").lower()

    for i, text, *_ in ROWS:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    want = Counter()
    for i, text, *_ in ROWS:
        lines = (text or "").split("\n")
        keep = [x for x in lines if i is None or len(holders.get(key(x), ())) < 2 or min(holders[key(x)]) == i]
        want[i, "\n".join(keep), len(lines), len(lines) - len(keep), "extra"] += 1
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped, r.component) for r in got) == want


def test_unshared_lines_are_spread_over_tasks(spark, monkeypatch):
    probe = line_dedup._probe

    def bounded(probes, shard):
        assert len(probes) <= 600, "too many lines in one task"
        return probe(probes, shard)

    monkeypatch.setattr(line_dedup, "_probe", bounded)
    monkeypatch.setattr(line_dedup, "SHARD_PROBES", 100)
    rows = [(i, "\n".join(["a line that all share", *(f"line {k} of document {i}" for k in range(50))])) for i in range(40)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.n_dropped) for r in got} == {(i, int(i > 0)) for i in range(40)}


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 5000).astype(np.uint64))
    keys = np.stack([keys, keys[::-1]])
    index = line_dedup.PerfectHash.load(line_dedup.PerfectHash.build(keys).dump())
    assert sorted(index(keys)) == list(range(keys.shape[1]))


def test_repeated_passages_go_everywhere(docs):
    got = substring_dedup.remove_repeated_passages(docs).collect()
    seen = Counter(tuple(w[k : k + 35]) for w in (_words(r[1]) for r in ROWS) for k in range(len(w) - 34))
    want = Counter()
    for i, text, *_ in ROWS:
        words = _words(text)
        keep = [True] * len(words)
        for k in range(len(words) - 34):
            if seen[tuple(words[k : k + 35])] > 1:
                keep[k : k + 35] = [False] * 35
        kept = " ".join(w for w, x in zip(words, keep, strict=True) if x)
        want[i, kept, len(words), keep.count(False)] += 1
    assert Counter((r.doc_id, r.text, r.n_words, r.n_removed) for r in got) == want


def test_pieces_hold_all_tokens_and_fill_sequences(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = packing.pack(docs, path, length=64, with_ids=True).collect()
    plain, texts = Tokenizer.from_file(path), Counter()
    for i, text, *_ in ROWS:
        texts[i, np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()] += 1
    whole, sequences = {}, {}
    for r in sorted(got, key=lambda r: r.piece):
        assert r.length <= 64 and (r.piece == 0 or r.length == 64) and r.ids_crc32 == zlib.crc32(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault(r.doc_id, []).append(bytes(r.ids))
    assert all(b"".join(whole[i]) == ids for (i, ids), n in texts.items() if n == 1)
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / 64 + 1


def test_mixture_follows_its_targets(spark, docs):
    space = Workspace(spark, "test")
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 50), (None, "x", 30), (None, "y", 20)], "source string, lang string, tokens long")
    targets = {
        "source": spark.createDataFrame([("a", 1.0), (None, 1.0)], "source string, share double"),
        "lang": spark.createDataFrame([("x", 3.0), ("y", 1.0)], "lang string, share double"),
    }
    raked = mixing.rake(cells, targets, space, sweeps=15).collect()
    assert sum(r.wanted for r in raked if r.lang == "x") == pytest.approx(750)
    assert sum(r.wanted for r in raked if r.source == "a") == pytest.approx(500, rel=1e-3)
    got = mixing.sample_mixture(docs).select("doc.*", "probability").collect()
    assert 0 < len(got) <= len(ROWS) and all(0 < r.probability <= 1 and _words(r.text) for r in got)
    assert mixing.sample_mixture(docs.limit(0)).count() == 0


def test_a_rare_source_leaves_the_other_rates_alone(spark):
    rows = [(i, "some plain words " * 20, "en", "ab"[i % 3 == 0]) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, "one more", "en", "rare")], "doc_id long, text string, lang string, source string")
    got = mixing.sample_mixture(docs, keep=0.75).collect()
    assert next(r.probability for r in got if r.source == "rare") == pytest.approx(1)
    assert sum(r.tokens for r in got) == pytest.approx(0.75 * 600 * 60, rel=0.1)
    rates = {r.source: r.probability for r in got}
    assert 200 * rates["b"] + 400 * rates["a"] == pytest.approx(450, rel=1e-3) and rates["a"] < rates["b"]


def test_quality_finds_faults_in_unseen_documents(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]

    def row(i: int) -> tuple:  # texts and grades made up for the test
        bad, junk = rng.random() < 0.3, rng.random() < 0.2
        text = rng.choices(words, k=rng.randint(5, 60)) + ["awful"] * bad
        return i, " ".join(w.upper() + "!!" if junk else w for w in text), int(not junk), int(bad)

    rows = [row(i) for i in range(900)]
    table = spark.createDataFrame([*rows, (None, None, None, None), (901, "", 1, 0)], "doc_id long, text string, quality int, toxic int")
    kept = {r.doc_id for r in quality.good_documents(table.select("doc_id", "text"), table.where("doc_id < 600 or doc_id is null")).collect()}
    right = [(i in kept) == (q == 1 and t == 0) for i, _, q, t in rows[600:]]
    assert sum(right) / len(right) > 0.95
    assert quality.good_documents(table.select("doc_id", "text"), table.limit(0)).count() == 902
    strangers = table.where("doc_id < 9").withColumn("doc_id", F.col("doc_id") + 5000)
    assert quality.good_documents(table.select("doc_id", "text"), strangers).count() == 902


def test_quality_reads_documents_in_many_tasks(spark):
    elsewhere = spark.sparkContext.accumulator(0)

    def read(batches):
        from pyspark import TaskContext

        elsewhere.add(int(TaskContext.get().partitionId() > 0))
        yield from batches

    docs = spark.range(0, 80, 1, 4).selectExpr("id as doc_id", "concat('word ', id) as text").mapInArrow(read, "doc_id long, text string")
    quality.fit_quality(docs, spark.range(80).selectExpr("id as doc_id", "cast(id % 2 as int) as grade"))
    assert elsewhere.value > 0


def test_archives_survive_damage(spark, docs):
    pages = [(1, "http://a/ b", "x" * 2000), (5, None, "x" * 2000), (2, "u", "x"), (3, "u", None), (4, "u", "é\r\n\r\nWARC/1.1\r\n"), (None, "u", "y" * 1500)]
    space = Workspace(spark, "test")
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), space)
    got = {r.record_id: r for r in warc.read_archives(files).collect()}
    assert len(got) == 6 and got["<urn:page:1>"].refers_to == "<urn:page:5>" and got["<urn:page:1>"].payload_bytes == 2000
    assert bytes(got["<urn:page:4>"].payload).decode() == pages[4][2]
    assert got["<urn:page:1>"].payload_digest == hashlib.sha1(b"x" * 2000).hexdigest()
    # two archives deliberately corrupted for the test: packed members and plain records
    plain = [warc.make_record(i, "u", f"page {i}".encode() * 50, None, "1970-01-01T00:00:00Z") for i in range(4)]
    for records in (plain, [zlib.compress(r, wbits=31) for r in plain]):
        data = bytearray(b"".join(records))
        data[len(records[0]) + len(records[1]) // 2] ^= 0xFF
        found = list(warc.salvage(bytes(data)))
        assert [r.get("record_id") for r in found] == ["<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>"]
        assert (found[1]["start"], found[1]["length"]) == (len(records[0]), len(records[1]))
        assert list(warc.salvage(bytes(data[:-5])))[-1]["record_type"] == "gap"


def test_archives_of_other_writers_are_read():
    # records made up for the test, with digests in base32, of another or of an unknown algorithm
    plain = [warc.make_record(i, "u", f"page {i}".encode(), None, "1970-01-01T00:00:00Z") for i in range(4)]
    digests = [hashlib.sha1(f"page {i}".encode()) for i in range(4)]
    for i, new in enumerate([f"sha1:{base64.b32encode(digests[0].digest()).decode()}", f"sha-256:{hashlib.sha256(b'page 1').hexdigest()}", "other:1"]):
        plain[i] = plain[i].replace(f"sha1:{digests[i].hexdigest()}".encode(), new.encode())
    for data in (b"".join(plain), b"".join(zlib.compress(r, wbits=31) for r in plain), zlib.compress(b"".join(plain), wbits=31)):
        found = list(warc.salvage(data))
        assert [r.get("record_id") for r in found] == [f"<urn:page:{i}>" for i in range(4)]
        assert found[0]["payload_digest"] == digests[0].hexdigest()
    plain[1] = plain[1].replace(b"page 1", b"page x")
    found = list(warc.salvage(zlib.compress(b"".join(plain), wbits=31)))
    assert [r.get("record_id") for r in found] == ["<urn:page:0>", "<urn:page:2>", "<urn:page:3>", None]


def test_fingerprints_locate_edits(spark, docs):
    got = merkle.edit_likeness(docs.where("doc_id is null or doc_id <> 63")).collect()
    texts = {i: t or "" for i, t, *_ in ROWS if i != 63}
    order = [*sorted((i for i in texts if i is not None), reverse=True), None]
    after = dict(zip(order, [*order[1:], order[0]], strict=True))
    prints: dict[str, str] = {}
    for r in got:
        text, third = texts[r.doc_id], len(texts[r.doc_id]) // 3
        edited = text[: len(text) - third] + texts[after[r.doc_id]][:third]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert (edited == text) == (r.fingerprint == r.edited_fingerprint)
    assert len(set(prints.values())) == len(prints) and len(got) == len(texts)
    pair = spark.createDataFrame([("one\ntwo\n\nthree", "one\n2\n\nthree")], "a string, b string")
    changed = pair.select(merkle.changed_paragraphs(merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b")))).first()[0]
    assert changed == [1]
    assert merkle.edit_likeness(docs.limit(0)).count() == 0


def test_personal_data_rules_and_model(spark):
    # addresses and numbers made up for the test
    texts = [
        "write to a.b@c-d.example.org, or +1 (222) 555-0100.",
        "from 10.0.0.1 not 300.1.1.1; card 4111 1111 1111 1111",
        "version 2.0 of 2024-01-31, 12 items",
        "mistyped 4111111111111112 here",
        None,
        "",
    ]
    rows = [(i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in pii.find_personal_data(docs, pii.fit_from_rules(docs)).collect()}
    assert got[0].rule_spans == "email:9:28,phone:33:50" and got[0].n_phone == 1
    assert got[1].rule_spans == "ip:5:13,card:34:53"
    assert got[2].spans == "" and got[3].rule_spans == "" and got[3].spans == "card:9:25"
    assert got[4].spans == got[5].spans == ""


def test_search_equals_scoring_everything(spark, docs):
    space = Workspace(spark, "test")
    index = search.build_index(docs, space)
    asked = search.telling_terms(index, docs.where("doc_id % 5 = 0"))
    got = {(r.query, r.place): (r.doc_id, round(r.score, 9)) for r in search.search(index, asked, space, k=3).collect()}
    terms: dict[int, dict[int, float]] = {}
    for r in asked.collect():
        terms.setdefault(r["query"], {})[r.term] = r.weight
    rows = [(i, Counter(hash_words(pa.array([t or ""]), lower=True)[0].view(np.int64).tolist())) for i, t, *_ in ROWS if i is not None]
    mean = sum(sum(c.values()) for _, c in rows) / len(rows)
    want = {}
    for query, weights in terms.items():
        scored = []
        for i, c in rows:
            norm = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            score = sum(w * c[t] * 2.2 / (c[t] + norm) for t, w in weights.items() if t in c)
            if score and i != query:
                scored.append((-round(score, 9), i))
        want |= {(query, k + 1): (i, -s) for k, (s, i) in enumerate(sorted(scored)[:3])}
    assert {k: v[1] for k, v in got.items()} == pytest.approx({k: v[1] for k, v in want.items()})


def test_search_scores_every_word_of_a_long_document(spark):
    rare, common = [f"rare{i}" for i in range(12)], [f"word{i}" for i in range(40)]
    texts = [rare + common, rare[:4] * 2, common, *([w] for w in common), *(["filler"] for _ in range(60))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.union(spark.createDataFrame([(1000, " ".join(rare[4:]))], docs.schema))
    space = Workspace(spark, "test")
    index = search.build_index(docs, space)
    asked = search.telling_terms(index, docs.where("doc_id = 0"))
    assert asked.count() == 52
    assert [r.doc_id for r in search.search(index, asked, space, k=1).collect()] == [2]


def test_search_by_matrix_equals_search_by_postings(monkeypatch):
    texts = [f"all w{i % 2} w{i % 7} w{i % 31} w{i % 31} only{i // 2}" for i in range(200)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(200)), "text": texts})
    (shard,) = next(search._index([batch])).to_pylist()
    (asked,) = search._query_terms([batch])
    twice = (np.tile(asked.column(i).to_numpy(), 2) for i in range(3))  # weights of a repeated term add up
    given = (shard | {"own": np.arange(200)}, *twice, 6.0, 5)
    found = []
    for products in (0, search.PRODUCTS, 10**9):
        monkeypatch.setattr(search, "PRODUCTS", products)
        found.append([x.tolist() for x in search.search_shard(*given)])
    assert found[0] == found[1] == found[2]
    assert len(found[0][0]) == 1000 and not any(q == d for q, d in zip(*found[0][:2], strict=True))


def test_search_by_language_equals_search_of_one_shard():
    texts = [f"all {'en' if i % 3 else 'de'}{i % 5} {'en' if i % 3 else 'de'}{i % 11} w{i % 4} w{i % 23}" for i in range(300)]
    langs = [None if i % 50 == 0 else "en" if i % 3 else "de" for i in range(300)]
    whole = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "text": texts})
    parted = whole.append_column("lang", pa.array(langs))
    (asked,) = search._query_terms([whole])
    given, own, found = [asked.column(i).to_numpy() for i in range(3)], np.arange(300), []
    for batch in (whole, parted):
        shards, floor, rows = [s.to_pylist()[0] for s in search._index([batch])], np.zeros(300), []
        for shard in shards:
            rows += zip(*(x.tolist() for x in search.search_shard(shard | {"own": own}, *given, 5.0, 4, floor)), strict=True)
        rows.sort(key=lambda r: (r[0], -r[2], r[1]))
        found.append([r for i, r in enumerate(rows) if i < 4 or rows[i - 4][0] != r[0]])
    assert len(shards) == 3 and max(s["n_docs"] for s in shards) < 200
    assert found[0] == found[1] and len(found[0]) == 1200


def test_search_keeps_equal_scores_of_later_shards():
    shards = [next(search._index([pa.RecordBatch.from_pydict({"doc_id": [i], "text": ["word"]})])).to_pylist()[0] for i in (9, 5)]
    for weight in np.linspace(0.001, 0.1, 40):
        floor, asked = np.zeros(1), (np.zeros(1, np.int64), np.frombuffer(shards[0]["terms"], np.int64), np.array([weight]))
        found = [search.search_shard(s | {"own": np.array([0])}, *asked, 1.7, 1, floor) for s in shards]
        assert [f[1].tolist() for f in found] == [[9], [5]]


def test_search_holds_few_postings_at_once(monkeypatch):
    """Memory stays bounded however many postings a group of queries has."""
    texts = [f"w{i % 7} w{i % 11} w{i % 13} only{i // 2}" for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2000)), "text": texts})
    (shard,) = next(search._index([batch])).to_pylist()
    (asked,) = search._query_terms([batch])
    held, ranges = [], search._ranges
    monkeypatch.setattr(search, "PRODUCTS", 0)  # all terms by their postings
    monkeypatch.setattr(search, "POSTINGS", 5000)
    monkeypatch.setattr(search, "_ranges", lambda starts, sizes: held.append(int(sizes.sum())) or ranges(starts, sizes))
    search.search_shard(shard | {"own": np.arange(2000)}, *(asked.column(i).to_numpy() for i in range(3)), 4.0, 5)
    assert sum(held) > 1_000_000 and max(held) <= 5000 + 2000


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert near_copies.near_copies(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert packing.pack(none, path).count() == 0
    space = Workspace(spark, "test")
    index = search.build_index(none, space)
    assert search.search(index, search.telling_terms(index, none), space).count() == 0
    assert json.dumps(pii.fit_from_rules(none) is not None) == "true"


def test_labels_of_other_documents_do_not_crowd_out_the_known_ones(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "if(id % 3 = 0, 'spam spam buy now', concat('calm text number ', id)) as text")
    labels = spark.range(40_000).selectExpr("id as doc_id", "cast(if(id % 3 = 0, 0, 1) as int) as grade")
    model = quality.fit_quality(docs, labels, max_rows=100)
    assert len(model.thresholds) == 1 and np.isfinite(model.thresholds).all()


def test_perfect_hash_separates_keys_with_an_equal_half():
    keys = np.array([[7, 7, 7, 9], [1, 2, 3, 1]], np.uint64)
    assert sorted(line_dedup.PerfectHash.build(keys)(keys)) == [0, 1, 2, 3]


def test_records_without_http_headers_keep_their_payload():
    block = b"hello\r\n\r\nworld"
    record = b"WARC/1.1\r\nWARC-Type: conversion\r\nContent-Type: text/plain\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    assert [r["payload"] for r in warc.salvage(record)] == [block]


def test_next_document_with_ids_of_any_spread(spark):
    rng = random.Random(9)
    ids = [*range(5000), 10**12, *(rng.randrange(-(2**63), 2**63) for _ in range(5000))]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in merkle.with_next(docs, ["text"]).collect()}
    down = sorted(ids, reverse=True)
    assert got == {a: str(b) for a, b in zip(down, [*down[1:], down[0]], strict=True)}
    parts = docs.groupBy(merkle._ranges(docs)).count().agg(F.max("count")).first()[0]
    assert parts <= 2 * merkle.NEIGHBOURS
