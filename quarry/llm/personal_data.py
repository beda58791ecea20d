"""Personal data: exact forms, and a classifier trained without labelled spans.

Email addresses, IP addresses, payment cards and international phone numbers have strict
forms, and matches of these always count. Other personal numbers and names (national phone
numbers, tax numbers, accounts, people) look like much harmless text, so they are judged:

1. Loose patterns collect candidate spans.
2. Three labelers vote on each: its form (regular expressions), its words (a gazetteer of
   given names, or known harmless values) and its context (cue words right before it). The
   gazetteer is gathered from the texts: a given name follows a title or "my name is" with
   several different surnames. A few frequent names start it.
   Each says personal, harmless or nothing.
3. Expectation-maximisation over the counts of equal votes estimates how reliable each
   labeler is, and with it how likely every combination of votes means personal data.
4. These likelihoods train a naive Bayes classifier on features of the spans, which decides.

Steps 2 to 4 gather one row for each combination of votes and features. Their number is
bounded by the features' values, not by the documents, so the driver holds a small model
while all counting is done by aggregates. Scanning is built-in expressions only.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import match_spans, of_kind, spans_text
from quarry.sources.tables import read_table

# Possessive quantifiers and look-behinds find the same matches as the plain forms, but in
# linear time and without recursion on very long runs.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

#: Loosely shaped numbers (7 to 19 digits in groups) and names (two capitalised words).
LOOSE_NUMBER = r"(?<![0-9A-Za-z.,+-])\(?[0-9]{2,}+\)?(?:[\x20./-]?[0-9]{2,}+){1,6}(?![0-9A-Za-z])"
LOOSE_NAME = r"(?<!\p{L})\p{Lu}\p{Ll}{1,20}\x20\p{Lu}\p{Ll}{1,20}(?!\p{L})"

#: A name after words that introduce people.
INTRODUCED_NAME = r"\b(?i:mr|mrs|ms|dr|name is|named|dear|signed)[\x20.:]{1,3}\p{Lu}\p{Ll}{1,20}\x20\p{Lu}\p{Ll}{1,20}(?!\p{L})"
#: A gathered given name was introduced with this many surnames, and with this share of all
#: introduced names. So the gazetteer can't grow beyond one name for each such share.
MIN_SURNAMES, MIN_SHARE = 3, 1 / 5000

#: Frequent given names, in lower case.
GIVEN_NAMES = (
    "james mary robert patricia john jennifer michael linda david elizabeth william barbara richard "
    "susan joseph jessica thomas sarah charles karen daniel lisa matthew nancy anthony sandra mark "
    "emma paul anna peter laura maria jose juan carlos ana luis carmen pierre marie jean claire "
    "hans petra klaus ursula stefan sabine mohammed fatima ahmed wei ming yuki priya raj"
)
PERSONAL_FORM = {
    "number": r"^(\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|0[0-9]{2,4}[\x20/-][0-9]{5,8})$",
    "name": r"^$",
}
HARMLESS_FORM = {
    "number": r"^((19|20)[0-9]{2}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](19|20)[0-9]{2}|([0-9])\3+|97[89].*|(19|20)[0-9]{2}[\x20/-](19|20)[0-9]{2})$",
    "name": r"^(The|And|In|Of|To|Der|Die|Das|Le|La|Les|El|Los|Un|Une|New|North|South|University)\x20",
}
PERSONAL_CUE = r"(?i)\b(call|phone|tel|telephone|mobile|fax|ssn|tax id|account|iban|passport|mr|mrs|ms|dr|name is|named|contact|born|dear|signed)[\x20.:#]*$"
HARMLESS_CUE = r"(?i)\b(isbn|version|invoice|order|page|pages|figure|no|item|total|year|years|since|article)[\x20.:#]*$"

LABELERS = ("form", "words", "context")
#: Personal data among candidates, before any vote: the first guess of the estimation.
PRIOR = 0.1
ROUNDS = 50


def _apart(spans: Column, others: Column) -> Column:
    return F.filter(
        spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    )


def strict_spans(text: Column) -> Column:
    """Spans of the kinds email, ip, card and phone, in this order and then by start."""
    digits = lambda m: F.regexp_replace(m, "[^0-9]", "")
    card = lambda m: F.length(digits(m)).between(16, 19) & F.call_function("luhn_check", digits(m))
    return F.concat(
        of_kind(match_spans(text, EMAIL, "@"), "email", 0),
        of_kind(match_spans(text, IP, "[0-9]"), "ip", 1, lambda m: m.rlike(IP_PARTS)),
        of_kind(match_spans(text, CARD, "[0-9]{2}|[0-9][ -][0-9]"), "card", 2, card),
        of_kind(match_spans(text, PHONE, "\\+[0-9]"), "phone", 3, lambda m: F.length(digits(m)).between(8, 15)),
    )


def gather_given_names(texts: DataFrame) -> list[str]:
    """Given names, in lower case, that the column ``text`` introduces (see ``MIN_SURNAMES``)."""
    full = F.explode(F.regexp_extract_all("text", F.lit(INTRODUCED_NAME), F.lit(0)))
    words = F.split(F.substring_index("name", " ", -2), " ")
    pairs = texts.select(full.alias("name")).where(~F.substring_index("name", " ", -2).rlike(HARMLESS_FORM["name"]))
    pairs = pairs.select(F.lower(F.regexp_replace(words[0], "^.*[.:]", "")).alias("given"), words[1].alias("surname")).distinct()
    counts = pairs.groupBy("given").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    known = counts.crossJoin(F.broadcast(total)).where((F.col("n") >= MIN_SURNAMES) & (F.col("n") >= F.col("total") * MIN_SHARE))
    return sorted(r["given"] for r in known.collect())  # at most 1 / MIN_SHARE


def _voted(text: Column, span: Column, kind: str, names: list[str]) -> Column:
    """A candidate with its votes (1 personal, -1 harmless, 0 nothing) and features."""
    found = span["match"]
    before = F.substring(text, F.greatest(span["start"] - 19, F.lit(1)), F.least(span["start"], F.lit(20)))
    vote = lambda yes, no: F.when(no, F.lit(-1)).when(yes, F.lit(1)).otherwise(F.lit(0))
    if kind == "name":
        known = F.lower(F.substring_index(found, " ", 1)).isin(names)
        words = vote(known, F.lit(False))
    else:
        words = vote(F.lit(False), found.rlike("555[ .-]?01[0-9]{2}$|^1234567|^0000"))
    digits = F.length(F.regexp_replace(found, "[^0-9]", ""))
    shape = F.regexp_replace(F.regexp_replace(found, "[0-9]+", "9"), r"\p{L}+", "a")
    return F.struct(
        span["order"].alias("order"), span["start"].alias("start"), span["end"].alias("end"),
        span["kind"].alias("kind"), found.alias("match"),
        vote(found.rlike(PERSONAL_FORM[kind]), found.rlike(HARMLESS_FORM[kind])).alias("form"),
        words.alias("words"),
        vote(before.rlike(PERSONAL_CUE), before.rlike(HARMLESS_CUE)).alias("context"),
        # Both features have a few dozen values at most.
        F.concat_ws("|", F.lit(kind), digits, F.least(F.length(shape), F.lit(12))).alias("shape"),
        F.concat_ws("|", F.lit(kind), before.rlike(PERSONAL_CUE), before.rlike(r"[:#]\x20?$"), before.rlike(r"(^|[.!?\n]\x20?)$")).alias("place"),
    )


def candidates(text: Column, strict: Column, given: list[str]) -> Column:
    """Loosely shaped numbers and names that overlap no strict span, with their votes.
    A name needs one of the ``given`` names or a cue before it to be one."""
    numbers = _apart(of_kind(match_spans(text, LOOSE_NUMBER, "[0-9]{2}"), "number", 4), strict)
    names = of_kind(match_spans(text, LOOSE_NAME), "name", 5)
    numbers = F.transform(
        F.filter(numbers, lambda s: F.length(F.regexp_replace(s["match"], "[^0-9]", "")).between(7, 19)),
        lambda s: _voted(text, s, "number", given),
    )
    names = F.filter(
        F.transform(names, lambda s: _voted(text, s, "name", given)), lambda s: (s["words"] != 0) | (s["context"] != 0)
    )
    return F.concat(numbers, names)


def estimate_reliability(counts: dict[tuple[int, ...], float]) -> dict[tuple[int, ...], float]:
    """For every combination of votes its probability to mean personal data.

    Expectation-maximisation for independent labelers (Dawid and Skene, 1979). Each
    starts out as right in 8 of 10 votes; one vote of either sort is added everywhere, so
    rare votes don't become certain."""
    if not counts:
        return {}
    n = len(next(iter(counts)))
    share, total = PRIOR, sum(counts.values())
    start = {True: {1: 0.4, 0: 0.5, -1: 0.1}, False: {1: 0.1, 0: 0.5, -1: 0.4}}
    rates = [{side: dict(start[side]) for side in start} for _ in range(n)]
    likely: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        for votes in counts:
            yes = share * math.prod(rates[i][True][v] for i, v in enumerate(votes))
            no = (1 - share) * math.prod(rates[i][False][v] for i, v in enumerate(votes))
            likely[votes] = yes / (yes + no)
        share = (sum(counts[v] * likely[v] for v in counts) + PRIOR * 10) / (total + 10)
        for i in range(n):
            for side in (True, False):
                mass = {k: 10 * start[side][k] for k in (1, 0, -1)}
                for votes, count in counts.items():
                    mass[votes[i]] += count * (likely[votes] if side else 1 - likely[votes])
                rates[i][side] = {k: m / sum(mass.values()) for k, m in mass.items()}
    return likely


def train_classifier(rows: list[tuple[tuple[int, ...], tuple[str, ...], int]]) -> dict[str, float]:
    """Weights of a naive Bayes classifier, from (votes, features, count) rows: for every
    vote combination and feature value the log odds that it adds. A span is personal if
    its weights and the weight "" sum to more than 0."""
    counts: dict[tuple[int, ...], float] = defaultdict(float)
    for votes, _, n in rows:
        counts[votes] += n
    likely = estimate_reliability(counts)
    yes: dict[str, float] = defaultdict(lambda: 1.0)
    no: dict[str, float] = defaultdict(lambda: 1.0)
    total_yes = total_no = 1.0
    for votes, features, n in rows:
        total_yes += n * likely[votes]
        total_no += n * (1 - likely[votes])
        for f in (*features, ",".join(map(str, votes))):
            yes[f] += n * likely[votes]
            no[f] += n * (1 - likely[votes])
    weights = {f: math.log(yes[f] / (total_yes + 1) * (total_no + 1) / no[f]) for f in yes}
    return weights | {"": math.log(total_yes / total_no)}


def _vote_key(s: Column) -> Column:
    return F.concat_ws(",", *[s[name] for name in LABELERS])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the personal data in its whole text, in two arrays of
    structs (order, start, end, kind, match): ``strict_personal`` (email, ip, card, phone)
    and ``judged_personal`` (number, name), each by kind and then start. Positions count
    code points; ends are exclusive.

    The gazetteer and the classifier are trained on all rows of ``docs``. A null text counts as empty and
    has none; repeated rows get equal results; an empty table stays empty. Columns of
    ``docs`` with the names of the results are replaced; other columns can't clash.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    plain = docs.select(full.alias("text")).withColumn("strict", strict_spans(F.col("text")))
    given = sorted({*GIVEN_NAMES.split(), *gather_given_names(plain.select("text"))})
    spans = plain.select(F.explode_outer(candidates(F.col("text"), F.col("strict"), given)).alias("s"))
    cells = spans.where("s is not null").groupBy(*[f"s.{x}" for x in (*LABELERS, "shape", "place")]).count()
    rows = [(tuple(r[:3]), tuple(r[3:5]), r[5]) for r in cells.collect()]  # one for each combination of values
    weights = train_classifier(sorted(rows))
    found = docs.withColumn("strict_personal", strict_spans(full))
    if not rows:
        return found.withColumn("judged_personal", F.filter("strict_personal", lambda _: F.lit(False)))
    model = F.create_map(*[F.lit(x) for item in sorted(weights.items()) for x in item])
    weight = lambda key: F.coalesce(F.try_element_at(model, key), F.lit(0.0))
    judged = F.filter(
        candidates(full, F.col("strict_personal"), given),
        lambda s: weight(_vote_key(s)) + weight(s["shape"]) + weight(s["place"]) + F.lit(weights[""]) > 0,
    )
    plain_span = lambda s: F.struct(*[s[c].alias(c) for c in ("order", "start", "end", "kind", "match")])
    return found.withColumn("judged_personal", F.transform(judged, plain_span))


def find_personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document of the ``documents`` table: counts by strict kind,
    a digest of the strict spans, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("strict_personal", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")],
        F.sha2(spans_text(F.col("strict_personal")), 256).alias("base_sha256"),
        spans_text(F.concat("strict_personal", "judged_personal")).alias("spans"),
    )
