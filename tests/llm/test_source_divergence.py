"""Differences between sources against plain counting."""

import random
import re
from collections import Counter

import pytest

from marketlens.llm import source_divergence
from marketlens.llm.source_divergence import audit_sources, shares


def expected(docs, min_documents):
    out = []
    words = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for lang, source, text in docs]
    words = [(lang, source, ["".join(c.lower() if c.isascii() else c for c in w) for w in found]) for lang, source, found in words]
    for lang in {w[0] for w in words}:
        spread = Counter(t for w in words if w[0] == lang for t in set(w[2]))
        kept = [t for t, n in spread.items() if n >= min_documents]
        counts = {s: Counter(t for w in words if w[:2] == (lang, s) for t in w[2]) for s in {w[1] for w in words if w[0] == lang}}
        every = sum(counts.values(), Counter())
        def share(c, t):
            return 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))
        def differ(p, q):
            return (p - q) ** 2 // (p + q)
        for s, c in counts.items():
            pairs = [(-sum(differ(share(c, t), share(d, t)) for t in kept), o.encode(), o) for o, d in counts.items() if o != s]
            terms = [(-differ(share(c, t), share(every, t)), t.encode(), t) for t in kept if c[t] and share(c, t) > share(every, t)]
            out += [(lang, s, "pair", o, -v, i + 1) for i, (v, _, o) in enumerate(sorted(pairs))]
            out += [(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(sorted(terms)[:10])]
    return sorted(out)


@pytest.mark.parametrize("terms, sources", [(1_024, 256), (8, 2)])
def test_equals_plain_counting(spark, monkeypatch, terms, sources):
    draw = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("w", "É", "Öx", "日", "Q") for b in "abcdefghij"] + ["mixed1split", "non breaking"]
    docs = [(draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "s3", "S", None, "é"]),
             " ".join(draw.choice(vocabulary[: draw.randint(1, 52)]) for _ in range(draw.randint(0, 40)))) for _ in range(300)]
    docs += [("en", "empty", None), ("en", "empty", ""), ("one", "a", "word"), ("one", "b", "word"), ("en", "long", "word " * 5_000)] + [docs[0]] * 20
    monkeypatch.setattr(source_divergence, "TERMS_PER_RANGE", terms)
    monkeypatch.setattr(source_divergence, "SOURCES_PER_BLOCK", sources)
    monkeypatch.setattr(source_divergence, "BYTES_AT_ONCE", 1_000)
    df = spark.createDataFrame([(i, *d, 1) for i, d in enumerate(docs)], "doc_id long, lang string, source string, text string, term int")
    assert sorted(map(tuple, audit_sources(df).collect())) == expected(docs, 10)
    assert audit_sources(df.limit(0)).count() == 0


def test_shares_of_very_large_counts():
    import numpy as np
    total = 10 ** 18
    assert shares(np.array([0, 10 ** 17]), total, 5).tolist() == [1 + 2 * 10 ** 9 // (total + 10), 1 + 10 ** 9 * (10 ** 17 + 2) // (total + 10)]
