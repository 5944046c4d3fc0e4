"""Hard negatives against plain sorting, and packed products against NumPy's own."""

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import hard_negatives
from marketlens.llm.hard_negatives import mine_hard_negatives, packed_scores


def test_packed_scores_are_exact():
    rng = np.random.default_rng(1)
    for top, rows in ((3, 17), (300, 50), (40_000, 9), (1 << 26, 5), (1 << 29, 3)):
        a, c = rng.integers(-top, top, (4, 12)), rng.integers(-top, top, (rows, 12))
        assert (packed_scores(a, c) == a @ c.T).all()
    assert (packed_scores(a, np.abs(c)) == a @ np.abs(c).T).all() and packed_scores(a, c[:0]).shape == (4, 0)


def expected(rows, is_anchor):
    whole = {i: (label, np.floor(256 * np.array(v, np.float64)).astype(np.int64)) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a in filter(is_anchor, whole):
        scores = sorted(((-int(whole[a][1] @ v), i) for i, (_, v) in whole.items() if i != a))
        for p, positive in [s for s in scores if whole[s[1]][0] == whole[a][0]][:5]:
            hard = [s for s in scores if whole[s[1]][0] != whole[a][0] and -30 * p <= -100 * s[0] <= -90 * p][:10]
            out += [(a, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(hard)]
    return sorted(out)


def test_equals_sorting_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 8))
    rows = [(i, [float(x) for x in np.float32(centres[i % 3] + rng.normal(size=8))], int(rng.integers(0, 4))) for i in range(400)]
    rows += [(1_000 + i, rows[0][1], i % 2) for i in range(60)]
    rows += [(2_000, None, 1), (2_010, rows[1][1], None), (2_020, [None] * 8, 1), (2_030, [float("nan")] * 8, 1), (2_040, [0.0] * 8, 2), (2_050, [1.0] * 3, 2)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, id int")
    monkeypatch.setattr(hard_negatives, "CANDIDATES_PER_BLOCK", 100)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 20)
    found = mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows[:-1], lambda i: i % 10 == 0)
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
