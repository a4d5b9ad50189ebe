"""Operators on texts against brute-force versions, on rows with nulls, empty
and long texts, ties and repeats."""

import hashlib
import itertools
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import DOCUMENTS, documents
from tidewatch.llm import encoding, line_dedup, mixing, packing, passages, shingle_join, token_files
from tidewatch.llm.storage import scratch_path

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.mark.parametrize("width, percent, crowd", [(3, 90, 32), (5, 80, 2)])
def test_components_equal_those_of_all_pairs(docs, rows, monkeypatch, width, percent, crowd):
    monkeypatch.setattr(shingle_join, "PAIRED_DOCS", crowd)
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs, width, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_texts_of_pairs_that_fail_a_hash_order_are_not_joined(spark, monkeypatch):
    one, two = [[f"{c}{i}" for i in range(300)] for c in "xy"]
    rare = [[f"t{i}{k}" for k in range(5)] for i in range(3)]
    rows = [(i + at, " ".join(base + rare[i]), None, None, 0) for at, base in ((0, one), (10, two)) for i in range(3)]
    joined, link = set(), shingle_join.link_pairs

    def watched(pairs, *rest):
        joined.update(map(tuple, pairs.collect()))
        return link(pairs, *rest)

    monkeypatch.setattr(shingle_join, "link_pairs", watched)
    got = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 10: 10, 11: 10, 12: 10}
    assert joined == {(0, 1), (0, 2), (1, 2), (10, 11), (10, 12), (11, 12)}


def test_other_texts_under_one_id_stay(spark):
    words = [f"w{i}" for i in range(100)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "changed"]), " ".join(words[::-1])
    rows = [(7, text, "en", None, 1), (7, near, None, "en", 1), (7, other, "en", "s", 1), (3, other + " end", "en", "s", 1), (9, "alone", None, None, 1), (9, "alone", None, None, 1), (None, text, None, None, 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = [sorted(map(tuple, shingle_join.keep_one_of_each(d).collect()), key=str) for d in (docs.repartition(1), spark.createDataFrame(rows[::-1], DOCUMENTS).repartition(5))]
    assert kept[0] == kept[1]
    assert Counter(r[0] for r in kept[0]) == {7: 1, 3: 1, 9: 1, None: 1}
    assert {r[1] for r in kept[0] if r[0] == 7} <= {text, near}
    apart = spark.createDataFrame([(7, text, "en", None, 1), (7, other, "en", None, 1)], DOCUMENTS)
    assert {r.text for r in shingle_join.keep_one_of_each(apart).collect()} == {text, other}


def test_columns_named_like_helpers_stay_as_they_are(spark):
    docs = spark.createDataFrame([(i, f"the same text of every document here\nits own line {i}" if i < 3 else "one two three four five six seven", "en", "s", 0) for i in range(5)], DOCUMENTS)
    taken = ["row_key", "rest", "others", "n_lines", "n_dropped", "component_id", "a", "token"]
    docs = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in taken})
    stages = dict(corpus_pipeline.STAGES)
    for name in ("line dedup", "near-duplicate documents"):
        kept = stages[name](spark, docs, "")
        assert kept.columns == docs.columns and kept.count() == (5 if name == "line dedup" else 4)
        assert all(r[c] == f"{c}{r.doc_id}" for r in kept.collect() for c in taken)


@pytest.mark.parametrize("most", [passages.SORTED_ROWS, 3])
def test_repeated_bytes_equal_those_of_every_window(docs, rows, monkeypatch, most):
    sort_groups = passages.repeated_starts

    def sort_small_groups(gram, *surroundings):
        assert np.unique(gram, return_counts=True)[1].max() <= most
        return sort_groups(gram, *surroundings)

    monkeypatch.setattr(passages, "SORTED_ROWS", most)
    monkeypatch.setattr(passages, "repeated_starts", sort_small_groups)
    data = {i: (t or "").encode() for i, t, *_ in rows}
    seen = Counter(d[k:k + 200] for d in data.values() for k in range(len(d) - 199))
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, int)
        for k in range(len(d) - 199):
            if seen[d[k:k + 200]] > 1:
                gone[k:k + 200] = 1
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(d), gone.sum(), (np.diff(gone, prepend=0) == 1).sum(), kept)


@pytest.mark.parametrize("batches, fanout", [(1, 2), (5, 2)])
def test_lines_stay_only_in_their_first_document(docs, rows, batches, fanout):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(FOLD)
    owner = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    kept = line_dedup.drop_repeated_lines(docs.withColumn("dropped", docs.doc_id).withColumn("doc", docs.source), batches=batches, fanout=fanout)
    got = {r.doc_id: r for r in kept.collect()}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        assert (got[i].text or "", got[i].n_lines, got[i].n_dropped, got[i].dropped) == ("\n".join(stay), len(lines), len(lines) - len(stay), i)


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (1 + i % 17), None, "abcd"[(i % 10) // 3] if i % 11 else None, 0) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    mixed = Counter(r.source for r in mixing.mix_sources(docs).select("source", "text").collect() for _ in r.text.split())
    again = Counter(r.source for r in mixing.mix_sources(docs.repartition(5)).select("source", "text").collect() for _ in r.text.split())
    size = Counter()
    for _, text, _, source, _ in rows:
        size[source] += len(text.split())
    weight, target, left = dict(zip(sorted(size, key=lambda s: (s is None, s)), (5, 2, 1, 5, 2), strict=True)), {}, sum(size.values())
    while True:
        level = left / sum(w for s, w in weight.items() if s not in target)
        full = [s for s in weight if s not in target and level * weight[s] > 3 * size[s]]
        if not full:
            break
        for s in full:
            target[s] = 3 * size[s]
            left -= target[s]
    target |= {s: level * w for s, w in weight.items() if s not in target}
    assert mixed == again
    assert all(abs(mixed[s] - target[s]) <= 0.02 * target[s] + 17 for s in size)


def test_token_files_give_back_every_token(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 3000)
    path, vocabulary = scratch_path(spark, "tokens"), encoding.tokenizer_path("word_bpe_49k.json")
    token_files.write_tokens(docs, path, vocabulary, end_id=1)
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    got = sorted(token_files.read_documents(spark, path).collect(), key=lambda r: r.doc_id)
    for (i, text, *_), r in zip(rows, got, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, len(ids), ids)
        start += len(ids)


def test_any_single_token_is_found_without_decoding():
    ids = np.random.default_rng(2).choice([0, 5, 255, 256, 49_000, 70_000, 1 << 25], 3000)
    chunks, more, ranks = token_files.pack(ids)
    assert token_files.unpack(chunks, more).tolist() == ids.tolist()
    assert [token_files.token_at(chunks, more, ranks, i) for i in range(3000)] == ids.tolist()


def test_packed_pieces_cover_each_document_once(docs, rows):
    path = encoding.tokenizer_path("byte_bpe_50k.json")
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text, *_ in rows:
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"), 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for placed in by_sequence.values():
        at = 0
        for r in sorted(placed, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert sum(r.length for x in by_sequence.values() for r in x) > 0.95 * 1024 * (len(by_sequence) - 1)


@pytest.mark.parametrize("text, n", [(None, 3000), ("a b", 1500)])
def test_short_pieces_fill_their_sequences(spark, text, n):
    docs = spark.createDataFrame([(i, text, None, None, 0) for i in range(n)], DOCUMENTS)
    placed = packing.pack_documents(docs, encoding.tokenizer_path("byte_bpe_50k.json")).collect()
    filled = Counter()
    for r in placed:
        filled[r.sequence_id] += r.length
    assert len(placed) == n
    assert len(filled) == -(-n // (1024 // placed[0].length)) and max(filled.values()) <= 1024


def test_empty_tables_give_empty_results(nothing):
    assert shingle_join.keep_one_of_each(nothing).count() == 0
    assert passages.remove_repeated_passages(nothing).count() == 0
    assert line_dedup.drop_repeated_lines(nothing).count() == 0
    assert mixing.mix_sources(nothing).count() == 0
    assert packing.pack_documents(nothing, encoding.tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_kept_hashes_are_of_the_kept_text(spark, sf):
    first = line_dedup.document_lines(spark, sf).orderBy("doc_id").first()
    assert first.n_dropped == 0 and len(first.kept_sha256) == len(hashlib.sha256(b"").hexdigest())
