"""Description and name cleaning: markup removal, normalisation, stop words and lemmas.

A stop-word list or a lemma dictionary of any size becomes one hashed table value: an array of small
maps, where a word's hash names its map. Spark computes that value once and ships it to the tasks, so
every row is cleaned by JVM expressions alone, in batch and in streams, without a shuffle or a row key.
These tables do not grow with the listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import text as tx


def word_table(words: DataFrame | dict[str, str] | list[str] | None, word: str, value: str | None = None) -> Column | None:
    """A hashed table from words to values (to '' without a value column), as one column value.

    Of a word that stands there twice, the largest value counts. None and empty lists give None.
    """
    if words is None:
        return None
    if not isinstance(words, DataFrame):
        pairs = list(words.items()) if isinstance(words, dict) else [(w, "") for w in words]
        words = SparkSession.getActiveSession().createDataFrame(pairs, "word string, value string")
        word, value = "word", "value"
    found = F.col(value) if value else F.lit("")
    words = words.where(F.col(word).isNotNull()).groupBy(F.col(word).alias("k")).agg(F.max(found).alias("v"))
    rows = words.count()
    if not rows:
        return None
    buckets = 1 << max(0, rows.bit_length() - 1)
    number = F.pmod(F.xxhash64("k"), F.lit(buckets))
    maps = words.groupBy(number.alias("b")).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("m"))
    every = words.sparkSession.range(buckets).join(maps, F.col("id") == F.col("b"), "left")
    filled = F.coalesce("m", F.create_map().cast("map<string,string>"))
    # a map cannot be sorted, so only its number is compared
    ordered = F.array_sort(F.collect_list(F.struct("id", filled.alias("m"))),
                           lambda x, y: F.when(x["id"] < y["id"], -1).when(x["id"] > y["id"], 1).otherwise(0))
    return every.agg(F.transform(ordered, lambda x: x["m"]).alias("table")).scalar()


def look_up(table: Column, word: Column) -> Column:
    """The value of a word in a table made by ``word_table``, or null."""
    number = F.pmod(F.xxhash64(word), F.size(table).cast("long")).cast("int")
    return F.try_element_at(F.get(table, number), word)


def with_tables(df: DataFrame, **tables: Column | None) -> tuple[DataFrame, dict[str, Column | None]]:
    """Makes word tables usable inside expressions over arrays of ``df``."""
    present = {f"_{name}": table for name, table in tables.items() if table is not None}
    return df.withColumns(present) if present else df, {n: F.col(f"_{n}") if t is not None else None for n, t in tables.items()}


def tokens_expr(c: Column | str, stop: Column | None) -> Column:
    """Words of strip_html + normalize_text of ``c`` with stop words dropped."""
    words = tx.words(tx.normalize_text(tx.strip_html(c)))
    return words if stop is None else F.filter(words, lambda w: look_up(stop, w).isNull())


def replaced(tokens: Column, lemmas: Column | None) -> Column:
    return tokens if lemmas is None else F.transform(tokens, lambda w: F.coalesce(look_up(lemmas, w), w))


def remove_stopwords(df: DataFrame, stop_words: DataFrame | list[str] | None,
                     column: str = "description", out: str = "tokens") -> DataFrame:
    """Adds ``out``: the normalised words of ``column`` without stop words, order and repeats kept."""
    df, tables = with_tables(df, stop=word_table(stop_words, "word"))
    return df.withColumn(out, tokens_expr(column, tables["stop"])).drop("_stop")


def lemmatize_tokens(df: DataFrame, lemmas: DataFrame | dict[str, str] | None, column: str = "tokens",
                     out: str = "lemmas") -> DataFrame:
    """Replaces each token of the array ``column`` by its dictionary normal form."""
    df, tables = with_tables(df, lemmas=word_table(lemmas, "token", "lemma"))
    return df.withColumn(out, replaced(F.col(column), tables["lemmas"])).drop("_lemmas")


def clean_columns(df: DataFrame, columns: list[str], stop_words: DataFrame | list[str] | None,
                  lemmas: DataFrame | dict[str, str] | None) -> DataFrame:
    """Full cleaning of each column: markup removed, normalised, stop words dropped, lemmas,
    joined by single spaces. Null gives ''."""
    df, tables = with_tables(df, stop=word_table(stop_words, "word"), lemmas=word_table(lemmas, "token", "lemma"))
    cleaned = {c: tx.join_words(replaced(tokens_expr(c, tables["stop"]), tables["lemmas"])) for c in columns}
    return df.withColumns(cleaned).drop("_stop", "_lemmas")


def token_vocabulary(df: DataFrame, stop_words: DataFrame | list[str] | None,
                     lemmas: DataFrame | None, columns: tuple[str, ...] = ("description", "name_rus")
                     ) -> DataFrame:
    """Distinct words of the cleaned (not lemmatised) texts with their frequencies.

    occurrences counts every token over all columns and rows; listing_rows counts the rows in
    which a token appears at least once. Partial aggregation keeps frequent words cheap.
    """
    df, tables = with_tables(df, stop=word_table(stop_words, "word"))
    tokens = F.array_sort(F.concat(*[tokens_expr(c, tables["stop"]) for c in columns]))
    sorted_rows = df.select(tokens.alias("_words"))
    # equal words lie together, so a word is new in its row if it differs from the one before
    marked = F.transform("_words", lambda w, i: F.struct(
        w.alias("token"), F.when(i == 0, True).otherwise(F.get("_words", i - 1) != w).alias("new")))
    vocab = (sorted_rows.select(F.inline(marked)).groupBy("token")
             .agg(F.count(F.lit(1)).alias("occurrences"), F.sum(F.col("new").cast("long")).alias("listing_rows")))
    if lemmas is None:
        return vocab.withColumn("has_lemma", F.lit(False))
    known = lemmas.select("token").distinct().withColumn("has_lemma", F.lit(True))
    return (vocab.join(known, "token", "left")
            .select("token", "occurrences", "listing_rows",
                    F.coalesce("has_lemma", F.lit(False)).alias("has_lemma")))
