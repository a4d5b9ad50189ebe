"""The source audit against sums over every term of every pair of sources."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.samples import DOCUMENTS, documents
from tidewatch.llm import source_terms

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_hand(rows, least_docs, top):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        groups.add((lang, source))
        count[lang, source].update(terms)
        count[lang].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(group, kept=kept):
            total = sum(count[group][t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[group][t] + 1) // (total + len(kept)) for t in kept}

        p, whole = shares((lang, source)), shares(lang)
        far = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for x, other in groups if x == lang and other != source for q in [shares((lang, other))]]
        apart = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if count[lang, source][t] and p[t] > whole[t]]
        by_bytes = lambda x: (x[0], x[1].encode())
        for part, found in (("pair", sorted(far, key=by_bytes)), ("term", sorted(apart, key=by_bytes)[:top])):
            out |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_audit_equals_sums_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(source_terms, "HELD_TERMS", 500)
    rows = documents()
    rows += rows[:3] + [(1000 + i, f"Shared{'é' * (i % 3)} word-pair x{i % 5}x " * (i % 7), "de", f"s{i % 6}", 0) for i in range(60)]
    rows += [(2000, "!!", "de", "no terms", 0), (2001, None, "xx", "alone", 0), (2002, "only here", "yy", "a", 0), (2003, "there", "yy", "b", 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(3).withColumn("term", F.lit(1)).withColumn("n", F.lit("x"))
    for top in (200, 5):
        got = [tuple(r) for r in source_terms.source_divergence(docs, top=top).collect()]
        assert len(got) == len(set(got)) and set(got) == by_hand(rows, 3, top)
    assert source_terms.source_divergence(docs.limit(0)).count() == 0
