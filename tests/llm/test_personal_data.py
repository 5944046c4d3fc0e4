"""Personal data against Python's own regular expressions, on texts made up for the test."""

import hashlib
import re

from pyspark.sql import functions as F

from marketlens.llm.personal_data import find_personal_data, listed

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Invented addresses, numbers and accounts; none belongs to anyone.
TEXTS = [
    None, "", "no data here", "a@b.c@d.e x@y a.b+c@d-e.f.gg. @k.l", "a@b.c_d@e.f..g@h.i", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4 1.2.3 9.9.9.9",
    "4539 1488 0343 6467 and 4539148803436467 or 4539148803436468, 1-2-3  4", "+1 (523) 555-1055 +12345 +1 2 3 4 5 6 7 8 9... ++49 30 1234567-",
    "日本 🙂 a@b.co 🙂 +49 30 1234567 é1.1.1.1é", "call me: 415-555-2671, fax 415 555 2672", "the number 415-555-2671 alone", "ssn 078-05-1120 but not 078-05-1121x in a far away sentence that says nothing of it",
    "IBAN GB82 WEST 1234 5698 7654 32, DE89370400440532013000 and GB83 WEST 1234 5698 7654 32",
    "x@y.zz " * 700 + "+1 555 555 5555", "a" * 200_000, "1" * 200_000, "a@" * 50_000, "1." * 50_000, "+1" + "(" * 100_000,
]


def luhn(number):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(number))) % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            right = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                     "card": lambda: 12 <= len(number) <= 19 and luhn(number), "phone": lambda: 9 <= len(number) <= 15}[kind]
            if right():
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for _, _, s in sorted(found))


def test_spans_equal_plain_matches(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id int, text string, spans string, hits_ip int")
    found = find_personal_data(docs)
    rows = {r.doc_id: r for r in found.select("doc_id", "spans", listed(F.filter("spans", lambda s: s["kind_order"] < 4)).alias("plain")).collect()}
    for i, text in enumerate(TEXTS):
        if len(text or "") < 100_000:
            assert rows[i].plain == plain_spans(text or ""), text[:80]
        for span in rows[i].spans:
            assert text[span.start:span.end] == span.text
    assert hashlib.sha256(rows[1].plain.encode()).hexdigest().startswith("e3b0c442")
    added = {i: [s.kind for s in r.spans if s.kind_order > 3] for i, r in rows.items()}
    assert added[9] == ["local_phone"] * 2 and not added[10] and added[11] == ["social_security"] and added[12] == ["iban"] * 2
    assert find_personal_data(docs.limit(0)).count() == 0


def test_words_nearby_raise_the_score(spark):
    docs = spark.createDataFrame([(None, "phone +49 30 1234567"), (None, "so +49 30 1234567")], "doc_id int, text string")
    scores = sorted(r.spans[0].score for r in find_personal_data(docs).collect())
    assert scores[0] < scores[1]


def test_stays_in_the_jvm(spark):
    plan = find_personal_data(spark.createDataFrame([(1, "a")], "doc_id int, text string"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
