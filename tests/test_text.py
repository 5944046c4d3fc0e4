"""Text cleaning and text-derived features on small hand-made rows."""

import re
import time

from pyspark.sql import functions as F

from marketlens.functions import features as fx
from marketlens.functions import text as tx
from marketlens.operators.text import clean_columns, remove_stopwords, lemmatize_tokens
from marketlens.session import write_once


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_normalize_text_cases(spark):
    got = one_col(spark, ["JBL.", "Картридж, чернила, тонер", "__MISSING__", "Café", "Ёж", "***", None,
                          "  Sony\tTV\n®  ", "ＡＢＣ"], tx.normalize_text)
    assert got == ["jbl", "картридж чернила тонер", "missing", "caf", "ёж", "", "", "sony tv", ""]


def test_every_character_is_a_word_character_or_a_gap(spark):
    codes = [c for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{chr(c)}" for c in codes[i:i + 4096]) for i in range(0, len(codes), 4096)]
    got = one_col(spark, [*texts, "a\0b"], lambda c: F.regexp_replace(c, tx.NON_WORD_RUN, " "))
    assert got == [re.sub("[^a-zа-яё0-9]+", " ", t) for t in [*texts, "a\0b"]]


def test_russian_texts_are_normalized_about_as_fast_as_markup_is_removed(spark):
    text = F.concat(F.repeat(F.lit("чехол для телефона, новый "), 40), F.col("id").cast("string"))
    rows = write_once(spark.range(0, 20_000, 1, 4).select(text.alias("x")), "made-up-texts")

    def seconds(expr):
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            rows.select(expr).write.format("noop").mode("overwrite").save()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(F.regexp_replace("x", tx.NON_WORD_RUN, " ")) < 5 * seconds(F.regexp_replace("x", "[ ,]+", " "))


def test_normalize_is_idempotent(spark):
    values = ["  A  b--C ", "Ёлка, ЁЖ!", "x y", "", "123 45"]
    once = one_col(spark, values, tx.normalize_text)
    twice = one_col(spark, once, tx.normalize_text)
    assert once == twice
    assert all("  " not in v and v == v.strip() and v == v.lower() for v in once)


def test_strip_html_then_normalize(spark):
    got = one_col(spark, ["<li><b>Тип</b> Картридж", "a&nbsp;b", "5 < 7 и 9 > 2"],
                  lambda c: tx.normalize_text(tx.strip_html(c)))
    assert got == ["тип картридж", "a b", "5 2"]
    raw = one_col(spark, ["5 < 7 и 9 > 2", None, "&#171;x&raquo;"], tx.strip_html)
    assert raw == ["5   2", None, " x "]


def test_stopwords_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(1, "чехол для телефона и the чехол"), (2, ""), (3, None)], "id int, description string")
    out = remove_stopwords(df, ["для", "и", "the"], "description", "tokens").orderBy("id").collect()
    assert [r.tokens for r in out] == [["чехол", "телефона", "чехол"], [], []]


def dictionary(spark, rows):
    """A made-up dictionary of ``rows`` rows with two real entries among invented words."""
    filler = spark.range(rows - 2).selectExpr("concat('слово', id) AS token", "concat('лемма', id) AS lemma")
    return filler.union(spark.createDataFrame([("телефона", "телефон"), ("емкость", "ёмкость")], "token string, lemma string"))


def test_lemmatize_with_dictionaries_of_any_size(spark):
    df = spark.createDataFrame([(1, ["чехол", "телефона", "слово7", "телефона"]), (2, []), (3, None)], "id int, tokens array<string>")
    for rows in (100, 100_000):
        got = lemmatize_tokens(df, dictionary(spark, rows)).orderBy("id").collect()
        assert [r.lemmas for r in got] == [["чехол", "телефон", "лемма7", "телефон"], [], None]
    assert lemmatize_tokens(df, None).first().lemmas == ["чехол", "телефона", "слово7", "телефона"]


def test_clean_columns_full_chain(spark):
    df = spark.createDataFrame([(1, "<li><b>Тип</b> Картридж для телефона", "Чехол ТЕЛЕФОНА"), (2, None, "")],
                               "id int, description string, name_rus string")
    lemmas = spark.createDataFrame([("телефона", "телефон")], "token string, lemma string")
    out = clean_columns(df, ["description", "name_rus"], ["для"], lemmas).orderBy("id").collect()
    assert (out[0].description, out[0].name_rus) == ("тип картридж телефон", "чехол телефон")
    assert (out[1].description, out[1].name_rus) == ("", "")


def test_length_and_keywords(spark):
    df = spark.createDataFrame([("чехол телефон", "несовместимый"), ("", "аналогичный"), (None, "КОПИЯ")],
                               "name string, d string")
    rows = df.select(fx.name_length("name"), fx.word_count("name"), fx.keyword_flag("d", "совместимый"),
                     fx.keyword_flag("d", "аналог"), fx.keyword_flag("d", "копия")).collect()
    assert [tuple(r) for r in rows] == [(13, 2, 1, 0, 0), (0, 0, 0, 1, 0), (0, 0, 0, 0, 1)]


def test_brand_match_score(spark):
    cases = [("", "x", -1.0), ("jbl", "колонка jbl", 1.0), ("sony", "soni tv", 0.5), ("lg", "тв", 0.5),
             ("hp", "", 0.0), ("samsung", "чехол", 0.0), ("ёж", "ежи", 0.5)]
    df = spark.createDataFrame([(b, n) for b, n, _ in cases], "b string, n string")
    got = [r[0] for r in df.select(fx.brand_match_score("b", "n")).collect()]
    assert got == [c[2] for c in cases]


def test_concat_text_and_parity_option(spark):
    df = spark.createDataFrame([("a b", "c"), ("", ""), (None, "x")], "d string, n string")
    assert [r[0] for r in df.select(tx.concat_text("d", "n")).collect()] == ["a b [SEP] c", " [SEP] ", " [SEP] x"]
    assert [r[0] for r in df.select(tx.concat_text("d", "n", empty_text="nan")).collect()] == \
        ["a b [SEP] c", "nan [SEP] nan", "nan [SEP] x"]


def test_clean_columns_keeps_texts_on_their_rows_for_large_dictionaries(spark, small_dir):
    from marketlens.plans import tables as tb
    listings, stops = tb.listings(spark, small_dir).select("id", "description", "name_rus"), tb.stop_words(spark, small_dir)
    lemmas = tb.lemmas(spark, small_dir)
    more = lemmas.union(spark.range(100_000).selectExpr("concat('zz', id) AS token", "'x' AS lemma"))
    small, large = (clean_columns(listings, ["description", "name_rus"], stops, words).collect() for words in (lemmas, more))
    assert sorted(map(tuple, small)) == sorted(map(tuple, large))
    known = {r.token: r.lemma for r in lemmas.collect()}
    stopped = {r.word for r in stops.collect()}
    expected = []
    for row in listings.collect():
        texts = []
        for text in row[1:]:
            text = re.sub("&[a-zA-Z0-9#]+;", " ", re.sub("<[^>]+>", " ", text or ""))
            words = re.sub("[^a-zа-яё0-9]+", " ", text.lower()).split()
            texts.append(" ".join(known.get(w, w) for w in words if w not in stopped))
        expected.append((row.id, *texts))
    assert sorted(expected) == sorted(map(tuple, small))
