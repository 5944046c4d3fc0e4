"""Exact medians of groups of every size, with ties and a group that holds most rows, against pandas."""

import numpy as np
import pandas as pd

from marketlens.operators.group_stats import exact_group_median


def test_medians_equal_pandas(spark):
    rng = np.random.default_rng(8)
    parts = [pd.DataFrame({"g": f"n{n}", "x": rng.permutation(n).astype(float) ** 2}) for n in [*range(1, 40), 999, 1_000, 2_001]]
    parts += [pd.DataFrame({"g": "hot", "x": rng.exponential(size=60_000)}), pd.DataFrame({"g": "ties", "x": rng.choice([0.0, 1.0, 9.0], 5_000)}),
              pd.DataFrame({"g": "two", "x": [1.0, 2.0] * 500}), pd.DataFrame({"g": "gaps", "x": [None, 4.0, None]}), pd.DataFrame({"g": "none", "x": [None]})]
    frame = pd.concat([p.astype({"x": float}) for p in parts]).sample(frac=1, random_state=1)
    df = spark.createDataFrame([(g, None if np.isnan(x) else float(x)) for g, x in frame.itertuples(index=False)], "g string, x double").repartition(5)
    found = {r.g: r.median for r in exact_group_median(df, "g", "x").collect()}
    assert found == frame.groupby("g").x.median().dropna().to_dict()
