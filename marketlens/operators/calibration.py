"""Probabilities that match observed rates: isotonic regression of labels on logits, per group.

Neighbouring logits are pooled until shares of positives rise with the logit. Pooling parts of the
logit range first and then their blocks gives the same result, and few blocks remain of any part, since
their shares are distinct fractions of the part's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.shipping import ship_by_value
from marketlens.operators.joins import lookup_join
from marketlens.operators.ranking import running_totals
from marketlens.session import write_once

ship_by_value()


def pool_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pools rows ``(group, start, positives, rows)``, sorted by group and start, into blocks with rising shares."""
    columns, group, blocks = None, None, []
    for batch in batches:
        columns, done = batch.columns, []
        for of, start, positives, rows in batch.itertuples(index=False, name=None):
            if of != group:
                done += [(group, *b) for b in blocks]
                group, blocks = of, []
            while blocks and blocks[-1][1] * rows >= positives * blocks[-1][2]:
                start, more, others = blocks.pop()
                positives, rows = positives + more, rows + others
            blocks.append((start, positives, rows))
        yield pd.DataFrame(done, columns=columns)
    if blocks:
        yield pd.DataFrame([(group, *b) for b in blocks], columns=columns)


def isotonic_blocks(df: DataFrame, group: str, label: str = "label", logit: str = "logit") -> DataFrame:
    """``group``, ``start`` (the block's smallest logit), ``positives`` and ``rows`` of every block of labelled rows."""
    counts = (df.where(F.col(label).isNotNull()).groupBy(group, (F.col(logit) + F.lit(0.0)).alias("start"))
              .agg(F.count_if(F.col(label) == 1).alias("positives"), F.count(F.lit(1)).alias("rows")))
    schema = counts.schema
    parts = (counts.repartitionByRange(group, "start").sortWithinPartitions(group, "start")
             .mapInPandas(pool_blocks, schema))
    return parts.repartition(group).sortWithinPartitions(group, "start").mapInPandas(pool_blocks, schema)


def calibrate(df: DataFrame, group: str, label: str = "label", logit: str = "logit") -> DataFrame:
    """Adds ``calibrated``: the positive share that isotonic regression gives the greatest labelled logit not above the row's.

    Rows below all labelled logits take the smallest one's share. Label 1 is positive, any other negative, null
    unlabelled; groups without labels get null. Rows whose logit is null or NaN are left out. Groups must not be null.
    """
    rows = df.where(F.col(logit).isNotNull() & ~F.isnan(logit))
    blocks = write_once(isotonic_blocks(rows, group, label, logit).select(group, "start", (F.col("positives") / F.col("rows")).alias("share")),
                        "isotonic-blocks")
    line = (rows.withColumns({"start": F.col(logit) + F.lit(0.0), "is_row": F.lit(True)})
            .unionByName(blocks.withColumn("is_row", F.lit(False)), allowMissingColumns=True))
    # shares rise with the logit, so the greatest one so far is that of the nearest block below
    reached = running_totals(line, [group], ["start", "is_row"], {"calibrated": F.col("share")}, largest=True).where("is_row")
    lowest = blocks.groupBy(group).agg(F.min("share").alias("lowest"))
    return (lookup_join(reached, lowest, group)
            .select(*df.columns, F.coalesce("calibrated", "lowest").alias("calibrated")))
