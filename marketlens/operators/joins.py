"""Skew-safe lookup joins.

A lookup joins a large fact table to a table holding at most one row per key (fitted encodings,
category medians, lemma mappings). The lookup side is broadcast only after its size has
been measured. Beyond that bound it is joined with a shuffle, salted for hot keys: keys that carry
a large share of the fact rows (a mega-seller, the missing-brand placeholder) get a salt drawn
from a hash of each fact row, and their lookup rows are copied once per salt, so a hot key's
rows spread over many tasks. Hot keys number at most ``1 / hot_share``, which bounds both the
broadcast list of hot keys and the copied lookup rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast whole (bytes of its values).
BROADCAST_BYTES = 64 << 20
# Copies of each lookup row in a stream, where hot keys cannot be counted beforehand.
STREAM_SALTS = 16
# A key holding at least this share of the fact rows is treated as hot.
HOT_SHARE = 1e-4


def value_bytes(df: DataFrame) -> int:
    """Bytes that the values of ``df`` take, counted as text and at least 8 each."""
    if not df.columns:
        return 0
    width = sum((F.greatest(F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)), F.lit(8))
                 for c in df.columns), F.lit(0))
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def lookup_join(fact: DataFrame, lookup: DataFrame, keys: list[str] | str, how: str = "left",
                broadcast_bytes: int = BROADCAST_BYTES, hot_share: float = HOT_SHARE) -> DataFrame:
    """``fact.join(lookup, keys, how)`` for a lookup side with unique keys, safe under key skew.

    In a stream every lookup row beyond the bound is copied ``STREAM_SALTS`` times and fact rows are
    dealt over the copies, since the keys of later rows are not known.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if value_bytes(lookup) <= broadcast_bytes:
        return fact.join(F.broadcast(lookup), keys, how)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in fact.columns])
    if fact.isStreaming:
        copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STREAM_SALTS - 1).cast("long"))))
        salted = fact.withColumn("_salt", F.pmod(row_hash, F.lit(STREAM_SALTS).cast("long")))
        return salted.join(copies, [*keys, "_salt"], how).drop("_salt")
    counts = fact.groupBy(*keys).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    threshold = max(1, int(total * hot_share))
    hot = counts.filter(F.col("count") >= threshold).select(*keys).withColumn("_hot", F.lit(True))
    salts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_fact = (fact.join(F.broadcast(hot), keys, "left")
                   .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
                   .drop("_hot"))
    salted_lookup = (lookup.join(F.broadcast(hot), keys, "left")
                     .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                                     .otherwise(F.array(F.lit(0)))))
                     .drop("_hot"))
    return salted_fact.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
