"""All pairs of texts whose word shingles overlap, and the groups that they form.

Two sets with a Jaccard similarity of at least ``t`` differ in few elements. If hashing deals all
shingles into more segments than that, some segment must be equal in both sets. Each text therefore
publishes its first non-empty segments as keys, some more than the number of elements in which a
partner may differ, so that partners share several keys:

* A text with fewer shared keys than that has no partner and drops out, which removes the texts
  that only share a common passage.
* A text with too few non-empty segments also publishes its segments with one shingle left out, so
  that each of them covers two differences.
* Because partners share several keys, each text may leave out its most common ones, all but one of
  those that a partner must share, and still meets every partner under a rarer key.

What remains is compared by small sketches first and then on the full sets. Equal sets are handled once, under their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.storage import join_side, written
from marketlens.llm.text_blocks import mix, shingle_sets

BAND_BITS = 6
# Earlier keys of a text that a row remembers, so that two texts meet under few of their shared keys.
REMEMBERED_KEYS = 4
# Buckets of the short sketches that stand beside keys, and about how many texts of a key meet those of another block in one task.
SHORT_BUCKETS = 1_024
TEXTS_PER_BLOCK = 1_024


def spare_keys(size: int) -> int:
    """Keys that a set of this size publishes beyond those that a partner may spoil."""
    return max(min(size // 4, 64), size // 24) if size >= 8 else 0


def fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    total = np.array([len(shingles)], np.uint64) + mix(shingles, 3).sum(dtype=np.uint64)
    return int(mix(total, 4).view(np.int64)[0])


def sketch(shingles: np.ndarray, buckets: int = 0) -> bytes:
    """Bits that say whether an odd number of shingles falls into each of some buckets.

    Every element in which two sets differ flips one bit, so no more bits differ than elements.
    Unless given, there are two to four buckets per shingle, always a power of two.
    """
    buckets = buckets or max(64, 1 << (2 * len(shingles) - 1).bit_length())
    counts = np.bincount((mix(shingles, 8) % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Elements in which the sets of two sketches differ at least."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    if len(x) < len(y):  # with fewer buckets, those with equal last bits fall together
        y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def bands(size: int, percent: int) -> Iterator[tuple[int, int, int, int]]:
    """The bands of a set, each with its number of segments, the differences to allow and the keys to publish.

    A band holds the pairs whose larger set has more than half of, and at most, ``2 ** band``
    shingles; a set belongs to one band or two.
    """
    largest = 100 * size // percent
    for band in range((size - 1).bit_length(), (largest - 1).bit_length() + 1):
        limit = 1 << band
        differences = (size + min(limit, largest)) * (100 - percent) // (100 + percent)
        segments = limit // 2 if limit > 512 else limit if limit > 128 else 2 * limit
        yield band, segments, differences, differences + 1 + spare_keys(size)


def is_sparse(shingles: np.ndarray, percent: int) -> bool:
    """Whether a set has fewer non-empty segments in some band than it should publish."""
    order = mix(shingles, 5)
    return any(np.count_nonzero(np.bincount((order % np.uint64(segments)).astype(np.int64))) < wanted
               for _, segments, _, wanted in bands(len(shingles), percent))


def segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set. The band stands in the last bits of a key."""
    size, keys, places_of, parts_of = len(shingles), [], mix(shingles, 5), mix(shingles, 6)
    for band, segments, differences, wanted in bands(size, percent):
        order = places_of % np.uint64(segments)
        ranked = np.argsort(order, kind="stable")
        order, parts = order[ranked], parts_of[ranked]
        starts = np.flatnonzero(np.r_[True, order[1:] != order[:-1]])
        sums, places = np.add.reduceat(parts, starts), order[starts]
        if len(starts) < wanted:
            sizes = np.diff(np.r_[starts, size])
            several = np.repeat(sizes > 1, sizes)
            shorter = np.repeat(sums, sizes)[several] - parts[several]
            if np.minimum(sizes, 2).sum() <= differences:  # then partners share at least one single shingle
                shorter, order = np.r_[shorter, parts], np.r_[order[several], np.full(size, segments, np.uint64)]
            else:
                order = order[several]
            sums, places = np.r_[sums, shorter], np.r_[places, order]
        else:
            sums, places = sums[:wanted], places[:wanted]
        hashed = mix(sums + places * np.uint64(0x9E3779B97F4A7C15), 7 + band)
        keys.append(hashed >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(band))
    return np.unique(np.concatenate(keys))


def text_sets(df: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """One row per text: its id, the fingerprint and size of its set, and how many keys partners share."""
    kind = df.schema[id_col].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, sizes, needed = [], [], []
            for s in shingle_sets(batch.column(1), words):
                prints.append(fingerprint(s) if len(s) else None)
                sizes.append(len(s))
                needed.append(1 if not len(s) or is_sparse(s, percent) else 1 + spare_keys(len(s) * percent // 100))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(needed, pa.int64())], names=[id_col, "print", "n_shingles", "needed"])

    return df.select(id_col, text_col).mapInArrow(describe, f"`{id_col}` {kind}, print long, n_shingles long, needed long")


def published_keys(df: DataFrame, text_col: str, words: int, percent: int) -> DataFrame:
    """Rows ``key, print`` of all sets; within a task equal sets publish once."""
    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, prints, held = [], [], 0
            for s in shingle_sets(batch.column(0), words):
                if not len(s) or (p := fingerprint(s)) in seen:
                    continue
                seen.add(p)
                keys.append(segment_keys(s, percent).view(np.int64))
                prints.append(np.full(len(keys[-1]), p))
                held += len(keys[-1])
                if held > 200_000:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(prints))], names=["key", "print"])
                    keys, prints, held = [], [], 0
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(prints))], names=["key", "print"])

    return df.select(text_col).mapInArrow(publish, "key long, print long")


def shared_keys(keys: DataFrame) -> DataFrame:
    """Rows of keys that several sets have, with ``first``, the smallest of these sets.

    Rows arrive sorted, so a task holds one batch at a time, however many sets share a key.
    """
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_first = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key, sets = np.r_[last_key, batch.column(0).to_numpy()], np.r_[last_first, batch.column(1).to_numpy()]
            if not len(key):
                continue
            new = np.r_[True, (key[1:] != key[:-1]) | (sets[1:] != sets[:-1])]
            key, sets = key[new], sets[new]
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[starts, len(key)])
            shared = np.repeat(sizes > 1, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(key[shared]), pa.array(sets[shared]), pa.array(np.repeat(sets[starts], sizes)[shared])],
                                             names=["key", "print", "first"])
            last_key, last_first = key[-1:], sets[starts[-1]:starts[-1] + 1]

    return (keys.repartition("key").sortWithinPartitions("key", "print")
            .mapInArrow(groups, "key long, print long, first long"))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough; full sets travel only for pairs whose sketches allow it."""
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stays = [(100 + percent) * least_difference(x, y) <= (100 - percent) * sizes
                     for sizes, x, y in zip(*(batch.column(c).to_pylist() for c in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(stays, pa.bool_()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(*[F.col(c).alias(f"{name}_{c}") for c in ("print", *columns)])

    def with_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        return (pairs.join(side("b", *columns), F.col("b") == F.col("b_print"))
                .join(side("a", *columns), F.col("a") == F.col("a_print")))

    close = (with_sides(pairs, "size", "sketch").select("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"), "a_sketch", "b_sketch")
             .mapInArrow(possible, "a long, b long").distinct())
    return with_sides(written(close, "close-pairs"), "shingles").select("a", "b", "a_shingles", "b_shingles").mapInArrow(compare, "a long, b long")


def similar_texts(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                  percent: int = 75) -> DataFrame:
    """Per row ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two texts link when the distinct runs of ``words`` words that they share make up at least
    ``percent`` percent of those that either has. A-Z count as a-z. A text with fewer words has its
    whole sequence as the one run. Null texts and texts without words link with nothing. Equal
    texts, repeated rows included, link with each other. An empty table gives no rows; ids must not be null.
    """
    members = written(text_sets(df, id_col, text_col, words, percent), "text-sets")
    # one text stands for all with an equal set
    distinct_sets = (members.where("print is not null").groupBy("print")
                     .agg(F.min(id_col).alias("_id"), F.max("needed").alias("needed"), F.max("n_shingles").alias("size")))
    band = F.col("key").bitwiseAND(F.lit((1 << BAND_BITS) - 1))
    shared = written(shared_keys(published_keys(df, text_col, words, percent)).select("key", "print"), "shared-keys")
    counted = shared.groupBy("print", band.alias("band")).agg(F.count("*").alias("n"))
    candidates = written(counted.join(distinct_sets, "print").where("n >= needed").select("print", "band", "needed", "size", "_id"), "candidates")
    able = candidates.select(F.col("print").alias("_of"), F.col("band").alias("_band"))
    groups = written(shared_keys(shared.join(join_side(able), (F.col("print") == F.col("_of")) & (band == F.col("_band")), "left_semi")), "key-groups")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # an id may stand on several rows; only the row with this very set is wanted
            found = [(p, len(s), sketch(s, SHORT_BUCKETS), sketch(s), s.tobytes()) for p, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words))
                     if len(s) and fingerprint(s) == p]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in
                                              enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                                             names=["print", "size", "short", "sketch", "shingles"])

    standing = join_side(written(candidates.select("print", "_id").distinct(), "standing-texts"))
    texts = df.select(F.col(id_col), text_col).join(standing, F.col(id_col) == F.col("_id")).select("print", text_col)
    sets = written(texts.mapInArrow(sets_of, "print long, size long, short binary, sketch binary, shingles binary"), "candidate-sets")

    firsts = groups.where("print != first").select(F.col("first").alias("a"), F.col("print").alias("b")).distinct()
    links = written(linked(firsts, sets, percent), "text-links")
    open_texts = written(texts_of_open_keys(groups, components(links), candidates, sets, band), "open-keys")
    # the nearest partner of every text first; it joins most groups, so few of the other pairs are left to form and compare
    near = written(close_pairs(open_texts, percent, nearest=True), "near-pairs")
    nearest = near.groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b")).union(
        near.groupBy("b").agg(F.min_by("a", F.struct("apart", "a")).alias("a")).select("a", "b"))
    links = written(links.union(linked(nearest.distinct(), sets, percent)), "near-links")
    others = written(close_pairs(still_open(open_texts, components(links)), percent), "other-pairs")
    links = links.union(linked(others.select("a", "b"), sets, percent))
    whole = components(links).withColumnRenamed("node", "_node")
    grouped = members.join(whole, F.col("print") == F.col("_node"), "left").withColumn("_group", F.coalesce("component", "print"))
    smallest = grouped.where("_group is not null").groupBy(F.col("_group").alias("_of")).agg(F.min(id_col).alias("_smallest"))
    return (grouped.join(smallest, F.col("_group") == F.col("_of"), "left")
            .select(id_col, "n_shingles", F.coalesce("_smallest", id_col).alias("component_id")))


def still_open(texts: DataFrame, joined: DataFrame) -> DataFrame:
    """The texts under keys that still lie in different groups, with their present groups as ``component``."""
    groups = join_side(written(joined.toDF("_node", "_group"), "joined-texts"))
    placed = (texts.join(groups, F.col("print") == F.col("_node"), "left")
              .withColumn("component", F.coalesce("_group", "component")).drop("_node", "_group"))
    apart = (placed.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
             .where("_low != _high").select(F.col("key").alias("_key")))
    return placed.join(join_side(written(apart, "still-open-keys")), F.col("key") == F.col("_key"), "left_semi")


def close_pairs(texts: DataFrame, percent: int, nearest: bool = False) -> DataFrame:
    """Pairs (``a``, ``b``) of texts under one key that may link: not connected yet, fitting in size and close by their short sketches.

    ``apart`` is the number of elements in which they differ at least. With ``nearest``, a task keeps only the nearest
    partners of each text, so its pairs do not outgrow its texts.

    Rows have ``key``, ``texts`` (their number under the key), ``print``, ``component``, ``size``, ``short`` and the keys before.
    The texts of a key are dealt into blocks, and every two blocks meet in a task, so a very common key is
    spread over many tasks. Only pairs that may link leave a task.
    """
    before = [c for c in texts.columns if c.startswith("before_")]
    blocks = F.ceil(F.col("texts") / TEXTS_PER_BLOCK)
    dealt = (texts.withColumn("block", F.pmod(F.xxhash64("print"), blocks)).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("key", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"), "print", "block", "component", "size", *before, "short"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            longs = np.stack([c.to_numpy() for c in batch.columns[:-1]], 1)
            shorts = np.frombuffer(b"".join(batch.column(batch.num_columns - 1).to_pylist()), np.uint64).reshape(len(longs), -1)
            if rest is not None:
                longs, shorts = np.concatenate([rest[0], longs]), np.concatenate([rest[1], shorts])
            if len(longs):
                # the last group may go on in the next batch; its rows meet again there, and only new pairs with them count
                known = 0 if rest is None else len(rest[0])
                pairs = possible_pairs(longs, shorts, known, percent)
                pairs = nearest_pairs(pairs) if nearest else pairs
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in pairs.T], names=["a", "b", "apart"])
                last = (longs[:, :3] == longs[-1, :3]).all(1)
                rest = longs[last], shorts[last]

    return (dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(meet, "a long, b long, apart long").distinct())


def possible_pairs(longs: np.ndarray, shorts: np.ndarray, known: int, percent: int) -> np.ndarray:
    """Rows ``a, b, apart`` of pairs among sorted rows of the same group, of which the second lies beyond the first ``known`` rows."""
    group, (prints, block, component, size), before = longs[:, :3], np.ascontiguousarray(longs[:, 3:7].T), longs[:, 7:]
    starts = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]).any(1)])
    sizes = np.diff(np.r_[starts, len(longs)])
    ends, within = np.repeat(starts + sizes, sizes), group[:, 1] == group[:, 2]
    found = [np.zeros((0, 3), np.int64)]
    left, step = np.arange(len(longs)), 1
    while len(left := left[left + step < ends[left]]):
        a = left[(component[left] != component[left + step]) & (left + step >= known)]
        b = a + step
        step += 1
        small, large = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        wanted = (100 * small >= percent * large) & (within[a] | (block[a] != block[b]))
        a, b = a[wanted], b[wanted]
        flipped = np.bitwise_count(shorts[a] ^ shorts[b]).sum(1, dtype=np.int64)
        near = (100 + percent) * flipped <= (100 - percent) * (size[a] + size[b])
        a, b, flipped = a[near], b[near], flipped[near]
        met = ((before[a][:, :, None] == before[b][:, None, :]) & (before[a] != 0)[:, :, None]).any((1, 2))
        a, b = prints[a[~met]], prints[b[~met]]
        found.append(np.stack([np.minimum(a, b), np.maximum(a, b), flipped[~met]], 1))
    return np.unique(np.concatenate(found), axis=0)


def nearest_pairs(pairs: np.ndarray) -> np.ndarray:
    """Of rows ``a, b, apart``, the nearest ``b`` of every ``a`` and the nearest ``a`` of every ``b``; among equals the smallest."""
    kept = np.zeros(len(pairs), bool)
    for text, partner in ((0, 1), (1, 0)):
        order = np.lexsort((pairs[:, partner], pairs[:, 2], pairs[:, text]))
        texts = pairs[order, text]
        kept[order[np.r_[True, texts[1:] != texts[:-1]][:len(order)]]] = True
    return pairs[kept]


def texts_of_open_keys(groups: DataFrame, joined: DataFrame, candidates: DataFrame, sets: DataFrame, band) -> DataFrame:
    """The texts under each key whose texts are not all connected yet, as ``close_pairs`` takes them.

    A text leaves out its most common keys, one fewer than a partner must share. All texts rank keys
    alike, so the rarest key that two partners share stays with both. Two texts meet under a key only if
    none of the keys just before it is shared as well, because they have met there already.
    """
    nodes = written(candidates.join(joined, F.col("print") == F.col("node"), "left")
                    .select(F.col("print").alias("_of"), F.col("band").alias("_band"), "needed", "size",
                            F.coalesce("component", "print").alias("component")), "placed-texts")
    placed = (groups.select("key", "print").join(join_side(nodes), (F.col("print") == F.col("_of")) & (band == F.col("_band"))))
    open_keys = (placed.groupBy("key").agg(F.count("*").alias("texts"), F.min("component").alias("_low"), F.max("component").alias("_high"))
                 .where("_low != _high").select(F.col("key").alias("_key"), "texts"))
    own = Window.partitionBy("print", "_band").orderBy(F.desc("texts"), "key")
    kept = (placed.join(open_keys, F.col("key") == F.col("_key"))
            .withColumn("_rank", F.row_number().over(own)).where("_rank >= needed")
            .withColumns({f"before_{i}": F.lag("key", i, 0).over(own) for i in range(1, REMEMBERED_KEYS + 1)})
            .drop("_of", "_band", "_key", "_rank", "needed"))
    shorts = sets.select(F.col("print").alias("_of"), "short")
    return kept.join(join_side(shorts), F.col("print") == F.col("_of")).drop("_of")
