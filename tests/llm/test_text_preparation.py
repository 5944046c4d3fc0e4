"""Text preparation operators against brute force and exact round trips, on small made-up rows."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import (language_id, mixing, packing, shingle_join, site_quality, token_counts, toxicity,
                            vector_near_duplicates, vector_search, web_archive)
from marketlens.session import new_work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "one", "Don't we're  all\n\n go", "日本語 🙂 text", "a <|endoftext|> b", "word " * 3000, "same text here now ok", "same text here now ok"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 3 else None, "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


def test_token_counts_of_all_prefixes(docs):
    library = Tokenizer.from_file(TOKENIZER)
    for row in token_counts.count_tokens(docs, TOKENIZER, keep_prefix_counts=True).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids) and row.n_bytes == len(text.encode())
        counts = token_counts.running_counts(bytes(row.prefix_steps))
        for end in range(1, min(len(text), 60) + 1):
            assert counts[end - 1] == len(library.encode(text[:end], add_special_tokens=False).ids)


def test_vast_white_space(spark):
    library, text = Tokenizer.from_file(TOKENIZER), "a" + "\n" * 1_200_000 + "b c" + "\n" * 50_000
    df, ids = spark.createDataFrame([(1, text)], "doc_id long, text string"), library.encode(text, add_special_tokens=False).ids
    assert token_counts.count_tokens(df, TOKENIZER).first().n_tokens == len(ids)
    pieces = sorted(packing.pack_documents(df, TOKENIZER).collect(), key=lambda p: p.start)
    assert sum(p.length for p in pieces) == len(ids) + 1 == pieces[0].doc_tokens
    assert pieces[0].ids_crc32 == zlib.crc32(np.array([*ids, 1], "<u4")[:pieces[0].length].tobytes())


def test_web_archive_equals_plain_grouping(spark):
    pages = [(i, f"http://h{i % 5}.example.com/{i % 40}?q={i}", None if i % 17 == 0 else "<p>é日" + "x" * (i % 23) * (i % 3)) for i in range(300)]
    captures = web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), new_work_dir(spark, "archive-test"))
    largest = {html or "": i for i, _, html in pages}
    found = {r.page_id: r for r in captures.collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        payload, first = html or "", largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        assert found[i][1:] == (payload if i == first else None, digest, "response" if i == first else "revisit", None if i == first else first, len(payload.encode()))


def test_packing_is_an_exact_round_trip(docs):
    library, pieces = Tokenizer.from_file(TOKENIZER), packing.pack_documents(docs, TOKENIZER, capacity=64).collect()
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in enumerate(TEXTS)}
    taken, used = Counter(), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == taken[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        taken[p.doc_id] += p.length
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert taken == {i: len(x) for i, x in ids.items()}
    for spans in used.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_mixing_meets_targets(spark, docs):
    assert mixing.mix_sources(docs).count() == len(TEXTS) and mixing.mix_sources(docs.limit(0)).count() == 0
    many = spark.range(3000).selectExpr("id AS doc_id", "concat('s', id % 4) AS source", "repeat('w ', cast(1 + id % 50 AS int)) AS text")
    rows = mixing.mix_sources(many).groupBy("source").agg(F.first("source_size"), F.first("target"), F.sum("taken"), F.max("copies")).collect()
    assert abs(sum(r[2] for r in rows) - sum(r[1] for r in rows)) < 1e-3
    assert all(abs(r[3] - r[2]) <= 100 and r[4] <= 3 for r in rows)


def jaccard_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_shingle_join_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = list(TEXTS[:7])
    for size in (1, 4, 5, 6, 9, 30, 200, 600):
        base = [f"w{k}" for k in rng.integers(0, 5000, size)]
        for edits in (0, 0, 1, 2, size // 40, size // 25, size // 10):
            copy = list(base)
            for at in rng.integers(0, size, edits):
                copy[at] = f"x{rng.integers(0, 99)}"
            texts.append(" ".join([*copy, "shared line that many texts have at their end"] if size > 100 else copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, shingle_join.similar_texts(df).collect())) == jaccard_groups(texts)
    assert shingle_join.similar_texts(df.limit(0)).count() == 0


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for size in (1, 7, 40, 300, 1025, 3000):
        whole = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        for start in (0, size // 10, size // 3, size):
            a, b = np.unique(whole[:size]), np.unique(whole[start:start + size + size // 4])
            least = shingle_join.least_difference(shingle_join.sketch(a), shingle_join.sketch(b))
            assert least <= len(np.setxor1d(a, b))
            assert start < size or size < 40 or least > size // 2  # sets without common elements look different


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 32))
    near = base[:60] + rng.normal(size=(60, 32)) * 0.1
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.r_[base, near, base[:5]].astype(np.float32))]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    return spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>"), np.array([r[1] for r in rows])


def test_near_duplicate_vectors(vectors):
    df, x = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {r.vec_id: r for r in vector_near_duplicates.near_duplicates(df).collect()}
    assert [found[i].n_links for i in range(len(x))] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1005))


@pytest.mark.parametrize("blocks", [1, 2, 3, 4, 5])
def test_near_vectors_share_a_cell_for_every_number_of_blocks(blocks):
    rng = np.random.default_rng(1)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 4000, 64)))
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.9 ** 2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = np.zeros(len(a), bool)
    for table in range(vector_near_duplicates.table_count(blocks)):
        x, y = (vector_near_duplicates.cells(side, table, blocks) for side in (a, b))
        met |= (x[:, :, None] == y[:, None, :]).any((1, 2))
    assert met.mean() >= 0.98


def test_all_near_vectors_of_a_cell_are_in_one_group(spark):
    rng = np.random.default_rng(12)
    x = (rng.normal(size=32) + rng.normal(size=(300, 32)) * 0.4).astype(np.float32)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True).astype(np.float64)
    near, met = unit @ unit.T >= 0.9, np.zeros((300, 300), bool)
    for table in range(vector_near_duplicates.table_count(1)):
        found = vector_near_duplicates.cells(unit, table, 1)
        met |= (found[:, None, :, None] == found[None, :, None, :]).any((2, 3))
    df = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    group = {r.vec_id: r.component_id for r in vector_near_duplicates.near_duplicates(df).collect()}
    assert all(group[a] == group[b] for a, b in np.argwhere(near & met).tolist())


def test_nearest_neighbours_recall(vectors):
    df, x = vectors
    rows, hits = vector_search.nearest_neighbours(df, F.col("vec_id") % 10 == 0).collect(), 0
    for q in range(0, len(x), 10):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        hits += len(set(np.lexsort((np.arange(len(x)), far))[:10]) & {r.vec_id for r in rows if r.query_id == q})
    assert hits >= 0.9 * 10 * len(range(0, len(x), 10))


def test_neighbours_are_found_when_the_first_ids_form_one_cluster(spark):
    rng = np.random.default_rng(6)
    x = np.r_[5 + rng.normal(size=(400, 16)) * 0.001, rng.normal(size=(4000, 16))].astype(np.float32).astype(np.float64)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    asked, hits = range(400, len(x), 40), 0
    rows = vector_search.nearest_neighbours(df, (F.col("vec_id") >= 400) & (F.col("vec_id") % 40 == 0)).collect()
    for q in asked:
        far = ((x - x[q]) ** 2).sum(1)
        far[q] = np.inf
        hits += len(set(np.argsort(far)[:10]) & {r.vec_id for r in rows if r.query_id == q})
    assert hits >= 0.9 * 10 * len(asked)


def test_queries_in_small_lists_get_all_their_neighbours(spark):
    rng = np.random.default_rng(7)
    x = np.r_[rng.normal(size=(1200, 8)), 1e5 + rng.normal(size=(4, 8))]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    rows = vector_search.nearest_neighbours(df, F.col("vec_id") >= 1195).collect()
    assert Counter(r.query_id for r in rows) == {q: 10 for q in range(1195, 1204)}


def test_web_archive_round_trip(spark):
    pages = [(1, "http://b.example.com/x?q=1", "<p>é\r\n\r\n</p>"), (2, None, None), (3, "not a url\n", ""), (4, "http://a.example.com/", "<p>é\r\n\r\n</p>")]
    folder = new_work_dir(spark, "archive-test")
    back = {r.page_id: r for r in web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in back.items()} == {1: ("revisit", 4), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None)}
    assert back[4].payload == pages[0][2] and back[1].payload_bytes == len(pages[0][2].encode())
    assert len(web_archive.find_captures(spark, f"{folder}/index", ["http://a.example.com/"])) == 1
    page = next(p for p in pages if p[1] == "http://a.example.com/")
    assert [r[1] for r in web_archive.look_up(spark, f"{folder}/index", [page[1]])] == [page[2] or ""]


def test_classifiers_on_held_out_rows(spark, data_root):
    from marketlens.llm.storage import held_out, table
    folder = os.path.join(data_root, "sf0.01")
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    languages = language_id.identify_languages(documents, language_id.fit_language_model(documents.where(~held_out())))
    assert languages.join(documents, "doc_id").where(held_out() & F.col("lang").isNotNull()).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    good = site_quality.rate_documents(documents, site_quality.fit_quality_model(documents, labels.where(~held_out())))
    assert good.join(labels, "doc_id").where(held_out()).agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.9
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity_model(documents, labels.where(~held_out())))
    assert scored.join(labels, "doc_id").where(held_out()).agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9


def test_models_without_labels(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, none)).where("predicted = 1").count() == 0
    assert site_quality.rate_documents(docs.drop("score"), site_quality.fit_quality_model(docs, none)).where("not keep").count() == 0
    model = language_id.fit_language_model(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language_id.identify_languages(docs, model).collect()} == {"und"}


def test_nearest_pairs_keep_one_partner_of_each_text():
    rng = np.random.default_rng(3)
    pairs = np.unique(np.sort(rng.integers(0, 30, (200, 2)), 1), axis=0)
    pairs = np.c_[pairs[pairs[:, 0] < pairs[:, 1]], rng.integers(0, 4, (pairs[:, 0] < pairs[:, 1]).sum())]
    rows = [tuple(map(int, p)) for p in pairs]
    expected = {min((r for r in rows if r[0] == a), key=lambda r: (r[2], r[1])) for a in {r[0] for r in rows}}
    expected |= {min((r for r in rows if r[1] == b), key=lambda r: (r[2], r[0])) for b in {r[1] for r in rows}}
    assert {tuple(map(int, p)) for p in shingle_join.nearest_pairs(pairs)} == expected
    assert len(shingle_join.nearest_pairs(pairs[:0])) == 0
