import hashlib
import re

import pytest
from pyspark.sql import functions as F

from larder.llm.private import find_private, sanitised, span_digests

# Made-up personal data and texts that come close to it.
TEXTS = [
    "write to a.b@c.example.org, x@y or é@q.com; a@b.c@d.e _a@b.co_m@x.yz @a.b ..@--.-", "", None,
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.002.3.255 1.2.3 10.0.0.1", "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111",
    "+49 (30) 1234-5678, +1 2, ++4412345678901 +1234567890123456 +4111111111111111", "😀 é 😀 a@b.cd 😀 10.0.0.1",
    "0" * 30000 + " " + "a" * 30000 + " " + "1 " * 5000 + "x@y.zz", "4111111111111111" * 2, "378282246310005 5105-1051 0510 5100.",
    "a@b.cd", "a@b.cd",
]


def expected(text):
    text, out = text or "", []
    out += [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]{1,300}@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text[-29000:] if len(text) > 30000 else text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def test_spans_equal_a_plain_search(spark):
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, kind int")
    found = find_private(table)
    rows = {r.doc_id: r for r in span_digests(found).collect()}
    assert found.columns == ["doc_id", "text", "kind", "spans"] and len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        spans = expected(text)
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert rows[i].spans == joined, text and text[:50]
        assert rows[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert rows[i].n_email == sum(k == "email" for k, _, _ in spans)
    assert sum(len(expected(t)) for t in TEXTS) > 15
    assert find_private(table.where("false")).count() == 0
    with pytest.raises(ValueError):
        find_private(table.withColumnRenamed("kind", "Spans"))


def test_terms_that_reveal_a_value(spark):
    rows = [(i, f"Ask number {i} the dentist Quimby at q@tooth.example now, {w}. Quimby knows Vex.")
            for i, w in enumerate("red green blue white black".split())]
    rows += [(i, "For now ask the dentist for a number at the desk, no one knows.") for i in range(10, 200)]
    rows += [(i, "Quimby") for i in range(300, 305)]
    found = find_private(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.t for r in found.select("doc_id", sanitised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert texts[0] == "Ask number 0 the dentist [term] at [email] now, red. [term] knows ."
    assert texts[10] == rows[5][1]


def test_terms_far_from_the_value(spark):
    # Made-up letters: the name stands at the top, the address at the end.
    filler = "For now the letter goes on and on, as no one knows the end of it. " * 5
    rows = [(i, f"Dear Quimby, {filler} The {w} answer goes to q@tooth.example, {w}.") for i, w in enumerate("red green blue white".split())]
    rows += [(i, f"Dear reader, {filler} The red green blue white answer goes to no one. Tooth example.") for i in range(10, 60)]
    rows.append((70, f"Unique words stay. {filler} One r@tooth.example, two r@tooth.example, three r@tooth.example."))
    found = find_private(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.t for r in found.select("doc_id", sanitised(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert texts[0] == f"Dear , {filler} The red answer goes to [email], red."
    assert texts[10] == rows[4][1] and texts[70].startswith("Unique words stay.")
