"""How much a micro-batch of an arriving file table takes at once."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamReader

# Every micro-batch runs a task per part of the state and sends the fixed tables anew, however little has arrived.
# Batches cut by size grow in number with the data, not with how many files it is split into.
BATCH_BYTES = 256 << 20


def limit_batches(reader: DataStreamReader, files_per_trigger: int | None = None) -> DataStreamReader:
    """Takes files up to ``BATCH_BYTES`` at a time, at least one, or ``files_per_trigger`` of them if given."""
    if files_per_trigger:
        return reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)
