"""Personal data against a plain Python version. All names, numbers and addresses are
made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from quarry.llm.personal_data import find_personal_data, find_personal_data_in_documents, gather_given_names
from quarry.llm.words import spans_text
from tests.llm.odd_rows import odd_documents, with_clashing_columns


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def strict(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return ",".join(
        f"{kind}:{m.start()}:{m.end()}" for kind, (form, keep) in kinds.items() for m in re.finditer(form, text) if keep(m[0])
    )


TEXTS = [
    "write a.b+c@x-y.example.org_d@e.f or \U0001f600 me@host, me@host.example..com 1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.255",
    "4111 1111-1111 1111 4111111111111112 1 2 3 +1 (212) 555-0123 +49-30-1234567890123456 +1 2 +12345678.",
    "." * 50 + "1." * 3000 + " a@b" + ".c" * 9000 + " " + "7" * 9000 + "@",
]


def test_strict_forms_match_a_plain_version(spark):
    docs = with_clashing_columns(odd_documents(spark, TEXTS), "judged_personal", "strict", "start", "s")
    rows = find_personal_data(docs).select("text", spans_text(F.col("strict_personal")).alias("found")).collect()
    assert len(rows) == docs.count()
    assert all(r.found == strict(r.text or "") for r in rows)


def test_judged_spans_on_held_out_labels(spark):
    rng = random.Random(3)
    digits = lambda n: "".join(rng.choices("23456789", k=n))
    personal = [
        lambda: ("call ", f"{digits(3)}-{digits(3)}-{digits(4)}"),
        lambda: ("SSN: ", f"{digits(3)}-{digits(2)}-{digits(4)}"),
        lambda: ("my name is ", f"{rng.choice(['Laura', 'Peter', 'Fatima'])} {rng.choice(['Stone', 'Rivera'])}"),
    ]
    harmless = [
        lambda: ("since ", f"20{digits(2)}-1{rng.randint(0, 2)}-{rng.randint(10, 28)}"),
        lambda: ("ISBN ", f"978-{digits(2)}-{digits(4)}-{digits(3)}"),
        lambda: ("page ", f"{digits(4)} {digits(4)}"),
    ]
    rows = []
    for i in range(400):
        right = i % 4 == 0
        before, span = rng.choice(personal if right else harmless)()
        rows.append((i, f"words around {before}{span} and more", right))
    found = find_personal_data(spark.createDataFrame(rows, "id long, text string, right boolean")).collect()
    wrong = [r.text for r in found if bool(r.judged_personal) != r.right]
    assert len(wrong) <= 0.05 * len(rows), wrong[:5]


def test_given_names_are_gathered_from_the_texts(spark):
    surnames = ["Stone", "Rivera", "Keller", "Moor"]
    texts = [f"{cue} {name} {s} wrote" for s in surnames for cue, name in (("my name is", "Zorvan"), ("Dear Dr.", "Ilmarit"))]
    texts += ["Dear Customer Service, hello", "Dear Customer Support, hello"] * 5 + ["Mr. The Stone"] * 4 + [None, ""]
    dates = [f"since 2019-1{i % 3}-{10 + i % 18} it rained" for i in range(60)]
    held_out = ["we met Zorvan Hill there", "then Ilmarit Brook left", "then Customer Brook left"]
    docs = spark.createDataFrame([(t,) for t in texts + dates + held_out], "text string")
    assert gather_given_names(docs) == ["ilmarit", "zorvan"]
    found = {r.text: [s.match for s in r.judged_personal] for r in find_personal_data(docs).collect()}
    assert [found[t] for t in held_out] == [["Zorvan Hill"], ["Ilmarit Brook"], []]
    assert not any(found[t] for t in dates)


def test_documents_without_candidates_and_empty_tables(spark, small_dir):
    assert find_personal_data(spark.createDataFrame([], "text string")).collect() == []
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = find_personal_data_in_documents(spark, small_dir).collect()
    assert len(rows) == len(texts) and all(r.spans.startswith(strict(texts[r.doc_id] or "")) for r in rows)
