"""Stages of the corpus pipeline on documents with null and repeated ids."""

import random
from collections import Counter

import corpus_pipeline
from marketlens.llm import mixing

COLUMNS = "doc_id long, text string, source string"


def test_mixing_takes_each_row_as_often_as_decided(spark):
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, "w " * (1 + i % 5), f"s{i % 2}") for i in range(60)]
    docs = spark.createDataFrame(rows, COLUMNS)
    wanted = Counter()
    for r in mixing.mix_sources(docs).collect():
        wanted[r.doc_id, r.source, r.size] += r.copies
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert Counter((r.doc_id, r.source, len(r.text.split())) for r in mixed.collect()) == +wanted


def test_one_document_of_each_group_stays(spark):
    same, near, other = "a b c d e f g", " ".join(map(str, range(60))), "another text of more than five words"
    rows = [(5, same, "x"), (5, same, "x"), (None, same, "y"), (9, near, "x"), (3, near + " end", "x"), (None, near, "x"),
            (None, other, "x"), (None, other, "x"), (1, None, "x"), (None, None, "x")]
    kept = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(5, same, "x"), (3, near + " end", "x"), (None, other, "x"), (1, None, "x"), (None, None, "x")])


def test_all_stages_on_documents_with_clashing_columns(spark, tmp_path):
    """Made-up documents: good ones, junk, toxic ones and copies, with columns that operators add too."""
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(400)]
    rows = []
    for i in range(400):
        text = " ".join(draw.choices(words, k=60)) + "."
        kind = i % 10
        if kind == 7:
            text = "$$$ ### 123 " * 20 + str(i)
        elif kind == 8:
            text += " vilest hateful" * 6
        elif kind == 9:
            text = rows[i - 9][1]
        rows.append((i, text, "en", f"s{i % 2}", len(text), 0.5, "mine", 3, 1))
    rows.append((None, None, None, None, None, None, None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, evidence string, copies int, _row int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 10 != 7), int(i % 10 == 8)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns
    kept = {r.doc_id for r in left.where("evidence = 'mine' and copies = 3 and score = 0.5 and _row = 1").collect()}
    clean = {i for i in range(400) if i % 10 < 7}
    assert len(kept & clean) >= 0.97 * len(clean) and len(kept - clean) <= 4
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 0
