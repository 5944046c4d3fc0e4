"""Token counts of whole texts and of all their prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.byte_bpe import PrefixCounts, shared


def running_counts(steps: bytes) -> np.ndarray:
    """Token counts after each character, from the stored changes."""
    return np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)


def longest_prefix(counts: np.ndarray, budget: int) -> int:
    """Characters in the longest prefix of at most ``budget`` tokens."""
    if not len(counts) or counts[-1] <= budget:
        return len(counts)
    fitting = np.flatnonzero(counts <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def count_tokens(df: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024, keep_prefix_counts: bool = False) -> DataFrame:
    """Per row: ``n_bytes``, ``n_tokens``, ``over_limit`` and ``chars_within_limit``.

    ``chars_within_limit`` is the longest prefix, in characters, that has at most ``limit`` tokens.
    With ``keep_prefix_counts``, ``prefix_steps`` holds one signed byte per character: the change of
    the token count there. ``running_counts`` turns them into the exact count of every prefix, so
    any later budget or cut needs no tokenizer (see ``fit_to_budget``).

    Null texts count as empty: 0 bytes and tokens. Repeated rows are each counted. Other columns
    of the input are not read. The tokenizer is a byte-level BPE file of the tokenizers library;
    special tokens in a text count as one token each, as that library has it by default.
    """
    id_type = df.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("chars_within_limit", T.LongType()),
                           *([T.StructField("prefix_steps", T.BinaryType())] if keep_prefix_counts else [])])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared(PrefixCounts, tokenizer_path)
        for batch in batches:
            texts = batch.column(1)
            totals, fitting, kept = [], [], []
            for text in texts:
                steps = encoder.encode(text.as_py())
                counts = running_counts(steps)
                totals.append(int(counts[-1]) if len(counts) else 0)
                fitting.append(longest_prefix(counts, limit))
                if keep_prefix_counts:
                    kept.append(steps)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(fitting, pa.int64()),
                 *([pa.array(kept, pa.binary())] if keep_prefix_counts else [])], names=schema.names)

    counted = df.select(id_col, text_col).mapInArrow(count, schema)
    over = (F.col("n_tokens") > limit).alias("over_limit")
    return counted.select(id_col, "n_bytes", "n_tokens", over, *schema.names[3:])


def fit_to_budget(df: DataFrame, budget: int, *, text_col: str = "text", steps_col: str = "prefix_steps") -> DataFrame:
    """Cuts texts to the longest prefix of at most ``budget`` tokens, from stored prefix counts."""

    @F.pandas_udf("long")
    def cut(steps):
        return steps.map(lambda s: longest_prefix(running_counts(s), budget) if s is not None else 0)

    return df.withColumn(text_col, F.substring(F.col(text_col), F.lit(1), cut(F.col(steps_col)).cast("int")))
