"""Column expressions for cleaning listing text. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive normalisation: Latin and Russian lower-case letters, ё and digits.
# Every maximal run of anything else (white space included) becomes one space. The other characters are
# listed as ranges, since Java takes over ten times as long to match "[^a-zа-яё0-9]+".
NON_WORD_RUN = r"[\x00-/:-`{-Яѐђ-\x{10ffff}]+"
# An HTML tag: '<', at least one character other than '>', then '>'.
HTML_TAG = "<[^>]+>"
# An HTML entity reference such as &nbsp; or &#171; (never decoded).
HTML_ENTITY = "&[a-zA-Z0-9#]+;"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Lower-case, keep only a-z, а-я, ё and 0-9, single spaces, no edge spaces; null gives ''."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), NON_WORD_RUN, " "))


def strip_html(c: Column | str) -> Column:
    """Replaces tags, then entity references, by one space each. Null stays null."""
    return F.regexp_replace(F.regexp_replace(_col(c), HTML_TAG, " "), HTML_ENTITY, " ")


def words(c: Column | str) -> Column:
    """The space-separated non-empty words of a normalised text (empty array for '')."""
    return F.filter(F.split(_col(c), " "), lambda w: w != F.lit(""))


def join_words(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


def concat_text(description: Column | str, name: Column | str, sep: str = " [SEP] ",
                empty_text: str = "") -> Column:
    """Description, separator, name; a missing or empty part counts as ``empty_text``.

    ``empty_text="nan"`` reproduces tables whose empty cleaned texts were read back from CSV as
    missing values and then turned into the text 'nan'.
    """
    def part(c: Column | str) -> Column:
        x = _col(c)
        return F.when(x.isNull() | (x == ""), F.lit(empty_text)).otherwise(x)
    return F.concat(part(description), F.lit(sep), part(name))
