"""Token alignment against whole texts encoded at once and linked token by token."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from tests.llm.samples import DOCUMENTS, documents
from tidewatch.llm import alignment
from tidewatch.llm.encoding import tokenizer_path


@pytest.fixture(scope="module")
def models():
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def by_hand(models):
    a, b = Tokenizer.from_file(models[0]), SentencePieceProcessor(model_file=models[1])
    a.encode_special_tokens = True
    whole, symbols = decoders.ByteLevel(), alignment.byte_symbols()

    def groups(text):
        """The two lists of ids of every group, cut where both sides end."""
        if not text:
            return []
        x, y = a.encode(" " + text, add_special_tokens=False), b.encode(text)
        assert whole.decode(x.tokens) == " " + text
        sides = [[len(bytes(symbols[c] for c in t)) for t in x.tokens], [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in y]]
        given_back = b"".join(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in y)
        if given_back != (" " + text).encode():
            return []
        out, i, j, at_a, at_b, left, right = [], 0, 0, 0, 0, [], []
        while i < len(x.ids) or j < len(y):
            if at_a <= at_b:
                left.append(x.ids[i])
                at_a += sides[0][i]
                i += 1
            else:
                right.append(y[j])
                at_b += sides[1][j]
                j += 1
            if at_a == at_b:
                out.append((left, right))
                left, right = [], []
        return out

    return groups


def odd_texts(n: int) -> list[str]:
    rng = random.Random(6)
    parts = ["the", " ", "  ", "\n", "\t", "\r", "\n\n ", "word", "'s", "é", "漢字", "\xa0", "　", "<s>", "<|endoftext|>", "<0x0A>", "123", ",", ";\r", "{", "}", "\x00", "🙂", "a" * 30, "\x1c", "x" * 7, "▁"]
    return ["".join(rng.choices(parts, weights=[9, 30, 3] + [2] * (len(parts) - 4) + [0.2], k=rng.randint(1, 25))) for _ in range(n)]


def test_links_equal_those_of_whole_texts(spark, models, by_hand, monkeypatch):
    monkeypatch.setattr(alignment, "MEMO_CHARS", 3000)
    monkeypatch.setattr(alignment, "SLICE_DOCS", 40)
    rows = [r for r in documents() if not r[1] or len(r[1]) < 5000]
    rows += [(100 + i, t, None, None, 0) for i, t in enumerate(odd_texts(2000))] + [(3, "repeated id", None, None, 0), (None, "no id", None, None, 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("pairs", F.lit(1)).repartition(2)
    aligned = alignment.align_tokens(docs, *models).select(F.monotonically_increasing_id().alias("row"), "*").cache()
    want, held = {}, Counter()
    for doc_id, text, *_ in rows:
        groups = by_hand(text)
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        held.update(links.keys())
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        want[doc_id, written] = (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), links.total()), links
    got = aligned.collect()
    assert len(got) == len(rows)
    for r in got:
        sums, links = want[r.doc_id, r.groups]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == sums
        assert {(p >> alignment.ID_BITS, p & (1 << alignment.ID_BITS) - 1): t for p, t in zip(r.pairs, r.times, strict=True)} == links
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    counts = alignment.pair_counts(aligned)
    assert {(r.a_id, r.b_id): (r.docs, r.best) for r in counts.collect()} == {(a, b): (n, n == most[a]) for (a, b), n in held.items()}
    for common in (1 << 20, 500):  # all pairs are broadcast, or only the frequent ones
        support = {r.row: (r.n_best, r.count_sum) for r in alignment.link_support(aligned, counts, common).collect()}
        for r in got:
            links = want[r.doc_id, r.groups][1]
            assert support.get(r.row, (0, 0)) == (sum(t for x, t in links.items() if held[x] == most[x[0]]), sum(t * held[x] for x, t in links.items()))
    assert alignment.align_tokens(docs.limit(0), *models).count() == 0


def test_a_long_run_without_common_ends_is_linked_by_its_ids():
    import numpy as np
    n = 200_000
    group, side = np.zeros(2 * n, np.int64), np.repeat([0, 1], n)
    _, pairs, times = alignment.group_links(group, np.where(side == 0, 5, 7), side)
    assert (pairs.tolist(), times.tolist()) == ([5 << alignment.ID_BITS | 7], [n * n])


def test_digest_is_of_the_written_groups(spark, sf, by_hand):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").where("doc_id < 50").collect()}
    rows = alignment.token_alignment(spark, sf).where("doc_id < 50").collect()
    assert len(rows) == len(texts)
    for r in rows:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in by_hand(texts[r.doc_id]))
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert r.n_best <= r.n_links <= r.count_sum
