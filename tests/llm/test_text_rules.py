"""Quality rules against a comparison of all windows and all pairs of suffixes."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from tests.llm.samples import DOCUMENTS, documents
from tidewatch.llm import text_rules


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_hand(text: str | None, least_run: int) -> list[int]:
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
    again = {j for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
    longest, inside = 0, set()
    for i in range(len(w)):
        for j in range(len(w)):
            n = 0
            while i != j and max(i, j) + n < len(w) and w[i + n] == w[j + n]:
                n += 1
            longest = max(longest, n)
            inside |= set(range(i, i + n)) if n >= least_run else set()
    return [len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again), longest, sum(len(w[i]) for i in inside)]


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh"])
def test_counts_equal_those_of_all_suffix_pairs(alphabet):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(0, 40))) + rng.choice(["", "\n", "\na b\n\na b", " é#ñ", "\t\n a b"]) for _ in range(150)]
    texts += [None, "", "\n \n", "one", "漢字 # " * 12, "\n".join(["a b", " ", "a b", "a  b", ""] * 4)]
    assert text_rules.text_counts(pa.array(texts), 4).tolist() == [by_hand(t, 4) for t in texts]


def test_one_very_long_repeat_is_measured_whole():
    rng = random.Random(4)
    half = [f"w{rng.randrange(10 ** 9)}" for _ in range(30_000)]
    n, _, _, _, again, longest, _ = text_rules.text_counts(pa.array([" ".join(half + ["middle"] + half)]), 4)[0]
    assert (n, again, longest) == (60_001, 60_000, 30_000)


def test_every_row_is_judged(spark):
    rows = documents()
    phrase, rng = "one two three four five", random.Random(5)
    filler = [f"w{rng.randrange(10 ** 9)}" for _ in range(120)]
    rows += [(900, " ".join(filler), None, None, 0), (900, " ".join(filler), None, None, 0), (None, "a b", None, None, 0),
             # runs too short for the base rule that cover most of the text
             (901, " ".join(f"{phrase} {w}" for w in filler[:40]), None, None, 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("kept", F.lit("other"))
    got = text_rules.judge_texts(docs).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id: (r.base_failed, r.kept) for r in got}
    assert kept[900] == (False, True) and kept[901] == (False, False)
    assert text_rules.judge_texts(docs.limit(0)).count() == 0
