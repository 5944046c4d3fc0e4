"""Column expressions for the derived listing features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.text import words


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_length(name: Column | str) -> Column:
    """Length of a cleaned name in Unicode code points; 0 for '' or null."""
    return F.coalesce(F.length(_col(name)), F.lit(0)).cast("int")


def word_count(name: Column | str) -> Column:
    """Number of non-empty space-separated words; 0 for '' or null."""
    return F.coalesce(F.size(words(_col(name))), F.lit(0)).cast("int")


def keyword_flag(text: Column | str, keyword: str) -> Column:
    """1 if ``keyword`` occurs in the text as a substring, ignoring case, else 0."""
    return F.coalesce(F.contains(F.lower(_col(text)), F.lit(keyword.lower())), F.lit(False)).cast("int")


def brand_match_score(brand: Column | str, name: Column | str, max_distance: int = 2) -> Column:
    """-1 for an empty brand, 1 if the brand is a substring of the name, 0.5 if some name word is
    within ``max_distance`` edits of the whole brand, else 0.

    ``levenshtein`` with a threshold returns -1 once the distance exceeds it, so the near-miss
    test stops early on long words.
    """
    b = F.coalesce(_col(brand), F.lit(""))
    n = F.coalesce(_col(name), F.lit(""))
    near = F.exists(words(n), lambda w: F.levenshtein(b, w, max_distance) >= 0)
    return (F.when(b == "", F.lit(-1.0))
            .when(F.contains(n, b), F.lit(1.0))
            .when(near, F.lit(0.5))
            .otherwise(F.lit(0.0)))


def present(c: Column | str) -> Column:
    """1 if the value is not null, else 0."""
    return _col(c).isNotNull().cast("int")


def positive(c: Column | str) -> Column:
    """1 if the value is above 0; null gives 0."""
    return F.coalesce(_col(c) > 0, F.lit(False)).cast("int")


def sigmoid(z: Column | str) -> Column:
    """Logistic function, finite for any finite logit; NaN stays NaN."""
    z = _col(z)
    return F.when(z >= 0, 1.0 / (1.0 + F.exp(-z))).otherwise(F.exp(z) / (1.0 + F.exp(z)))


def binary_cross_entropy(logit: Column | str, label: Column | str) -> Column:
    """max(z, 0) - z*y + ln(1 + exp(-|z|)): cross-entropy from a logit, stable for large |z|."""
    z, y = _col(logit), _col(label).cast("double")
    return F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))


def decide(logit: Column | str, round_logit: bool = False) -> Column:
    """Predicted class: 1 if the logit is above 0, else 0 (NaN gives 0).

    ``round_logit`` instead rounds the raw logit half to even, as a model trained without a
    final sigmoid and scored by rounding does; the "classes" are then any integers.
    """
    z = _col(logit)
    if round_logit:
        return F.when(F.isnan(z), F.lit(0)).otherwise(F.bround(z, 0).cast("int"))
    return F.when(F.isnan(z), F.lit(0)).otherwise((z > 0).cast("int"))


def half_precision(x: Column | str) -> Column:
    """Rounds a double to the nearest IEEE half-precision value (ties to even), as storing it
    in 16 bits would: rint(x / s) * s with s = 2^(max(floor(log2 |x|), -14) - 10); 0 and null
    pass through."""
    x = _col(x)
    e = F.greatest(F.floor(F.log2(F.abs(x))), F.lit(-14)) - 10
    s = F.pow(F.lit(2.0), e)
    return F.when(x == 0, x).otherwise(F.rint(x / s) * s)
