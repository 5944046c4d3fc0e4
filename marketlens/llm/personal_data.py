"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust their score.

Everything is a column expression, so texts never leave the JVM. No pattern reads a stretch of text more
than a few times, so long runs of letters or digits take time in line with their length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters before and after a span that are searched for telling words.
NEARBY = 48
# What a telling word adds to a span's score, and the score a span needs.
CONTEXT_BONUS = 0.3
ACCEPTED = 0.5
# Spans are placed this many at a time, so that very long texts don't copy their list of spans for each one.
PLACED_AT_ONCE = 256
SPAN = "struct<start:int,kind_order:int,end:int,kind:string,text:string,score:double>"


def digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def byte_sized_parts(span: Column) -> Column:
    """Whether all numbers between dots are at most 255."""
    parts = F.transform(F.split(span, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.lpad(p, 3, "0") <= "255"))


def luhn_card(span: Column) -> Column:
    return F.length(digits(span)).between(12, 19) & F.call_function("luhn_check", digits(span))


def dialled(span: Column) -> Column:
    return F.length(digits(span)).between(9, 15)


def mod_97(span: Column) -> Column:
    """The checksum of bank account numbers: country and check digits go last, letters count 10 to 35, the rest must be 1."""
    compact = F.replace(span, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    values = F.transform(F.regexp_extract_all(moved, F.lit("(.)")), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v < 10, 10).otherwise(100) + v) % 97)
    return F.length(compact).between(15, 34) & (rest == 1)


def always(span: Column) -> Column:
    return span.isNotNull()


@dataclass(frozen=True)
class Kind:
    """A kind of personal data; ``score`` is that of a confirmed span without a telling word nearby.

    Only texts that hold ``sign`` are searched.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    sign: str = ""


# The start of an address is looked for only where a run of its characters begins or the last match ended.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", always, 0.7, "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", byte_sized_parts, 0.5, "address|host|server|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", luhn_card, 0.6, "card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", dialled, 0.6, "phone|call|tel|mobile|fax", "+"),
    Kind("iban", r"(?=[A-Z])(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", mod_97, 0.7, "iban|account|bank"),
    Kind("local_phone", r"(?=[(2-9])(?<![0-9.(-])(?<!\+[0-9]{1,3}[ .-]?)\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-]*[0-9])", always, 0.3, "phone|call|tel|mobile|fax"),
    Kind("social_security", r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", always, 0.3, "ssn|social security"),
)


def place(candidates: Column, kind: Kind, order: int) -> Column:
    """Accepted candidates with their positions, each candidate being (gap before it, text, score)."""
    nothing = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, c: Column) -> Column:
        start = state["end"] + F.length(c["gap"])
        end = start + F.length(c["text"])
        span = F.struct(start, F.lit(order), end, F.lit(kind.name), c["text"], c["score"]).cast(SPAN)
        return F.struct(end.alias("end"), F.when(c["score"] >= ACCEPTED, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def some(state: Column, turn: Column) -> Column:
        part = F.slice(candidates, turn * PLACED_AT_ONCE + 1, PLACED_AT_ONCE)
        read = F.aggregate(part, F.struct(state["end"].alias("end"), nothing.alias("spans")), step)
        return F.transform(F.array(read), lambda r: F.struct(r["end"].alias("end"), F.concat(state["spans"], r["spans"]).alias("spans")))[0]

    turns = F.sequence(F.lit(0), F.floor(F.size(candidates) / PLACED_AT_ONCE).cast("int"))
    return F.aggregate(turns, F.struct(F.lit(0).alias("end"), nothing.alias("spans")), some)["spans"]


def find_personal_data(df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``id_col`` and ``spans`` of every row: start, end (exclusive, in characters), kind, text and score of each span, by start.

    Within a kind, spans are the leftmost matches of its pattern that don't overlap; a match whose checksum
    or length is wrong is dropped and not searched again. Spans of different kinds may overlap. A word of the
    kind's ``context`` among the 48 characters around a span, up to the next match of the kind, raises its score.

    Null and empty texts have no spans. Repeated rows and null ids are returned as they are; an empty table
    gives no rows. Other columns of ``df`` are not read, whatever their names.
    """
    text = F.col("text")
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("*", *[F.when(text.contains(k.sign), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).alias(f"hits_{k.name}") for k in kinds])
    rows = rows.select("*", *[F.when(F.size(f"hits_{k.name}") > 0, F.split(text, k.pattern, -1)).alias(f"gaps_{k.name}") for k in kinds])

    def candidates(kind: Kind) -> Column:
        hits, gaps = F.col(f"hits_{kind.name}"), F.col(f"gaps_{kind.name}")

        def judged(hit: Column, i: Column) -> Column:
            around = F.lower(F.concat_ws(" ", F.right(gaps[i], F.lit(NEARBY)), F.left(gaps[i + 1], F.lit(NEARBY))))
            score = F.lit(kind.score) + F.when(around.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(gaps[i].alias("gap"), hit.alias("text"), F.when(kind.confirmed(hit), score).otherwise(0.0).alias("score"))

        return F.when(F.size(hits) > 0, F.transform(hits, judged)).alias(f"found_{kind.name}")

    rows = rows.select("id", *[candidates(k) for k in kinds])
    placed = [F.when(F.size(f"found_{k.name}") > 0, place(F.col(f"found_{k.name}"), k, i)).otherwise(F.array().cast(f"array<{SPAN}>"))
              for i, k in enumerate(kinds)]
    return rows.select(F.col("id").alias(id_col), F.array_sort(F.flatten(F.array(*placed))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
