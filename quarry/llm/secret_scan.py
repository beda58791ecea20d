"""Secret scan: credentials by their form, and random strings by their entropy.

Three forms are always secrets: a value assigned to a password-like name, an access key id
and a long hexadecimal string. Besides, every run of characters of one class (hexadecimal
or base-64) is a candidate, less the secrets found in it before. A window slides over it, and the Shannon entropy of the
window follows from character counts that change by one character in and one out a step.
Where it reaches the class's limit, the characters are too random for words, and the
stretch is reported. Texts that an allow-list knows as harmless count as one repeated
character, so they hide nothing but themselves.

The scan is one pass of built-in expressions over each text: no shuffle, no Python.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import SPANS, match_spans, of_kind, spans_text
from quarry.sources.tables import read_table

ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"

#: Characters in an entropy window.
WINDOW = 20
#: Character classes: name, characters, entropy in bits from which a window is random.
CLASSES = (
    ("hex", "0123456789abcdefABCDEF", 3.0),
    ("base64", string.ascii_letters + string.digits + "+/_-", 3.7),
)
#: Random-looking texts that are no secrets: UUIDs, alphabets, placeholders and the key of
#: AWS's manuals. Each has one length.
ALLOWED = (
    "(?<![0-9a-f])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-f])",
    "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    string.ascii_lowercase,
    "0123456789abcdef",
    "placeholder",
    "abcdefghij",
    "0123456789",
    "example",
)
_ALLOWED_LENGTHS = (36, *map(len, ALLOWED[1:]))
#: Labels of published checksums, looked for right before a string.
ALLOWED_BEFORE = r"(?i)(sha-?[0-9]{1,3}|md5|checksum|digest|integrity|commit)[\x20:=\"'-]*$"

_PLAIN = "array<struct<order:int,start:int,end:int,kind:string,match:string>>"


def _without_allowed(run: Column) -> Column:
    """A run with every allowed text in it replaced by as many equal characters."""
    for pattern, length in zip(ALLOWED, _ALLOWED_LENGTHS):
        run = F.regexp_replace(run, f"(?i){pattern}", "a" * length)
    return run


def _random_stretch(run: Column, characters: str, limit: float) -> Column:
    """Of a run of ``characters``: struct (first, last), the first and the last position
    at which a window of high entropy ends; nulls if there is none."""
    share = F.array(*[F.lit(0.0 if n < 2 else n * math.log2(n)) for n in range(WINDOW + 2)])
    places = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(characters), c) - 1)
    steps = F.zip_with(
        places,
        F.concat(F.array_repeat(F.lit(-1), WINDOW), places),
        lambda new, old: F.struct(new.alias("new"), old.alias("old")),
    )

    def step(state: Column, x: Column) -> Column:
        count = lambda place: F.coalesce(F.get(state["counts"], place), F.lit(1))
        moved = lambda place, by: F.get(share, count(place) + by) - F.get(share, count(place))
        # Σ n log2 n over the window's characters; the entropy is log2(WINDOW) less its mean.
        total = state["total"] + F.when(x["new"] == x["old"], F.lit(0.0)).otherwise(
            moved(x["new"], 1) + F.when(x["old"] < 0, F.lit(0.0)).otherwise(moved(x["old"], -1))
        )
        counts = F.transform(
            state["counts"], lambda n, i: n + (i == x["new"]).cast("int") - (i == x["old"]).cast("int")
        )
        random = (state["at"] >= WINDOW - 1) & (total <= WINDOW * (math.log2(WINDOW) - limit))
        return F.struct(
            (state["at"] + 1).alias("at"),
            counts.alias("counts"),
            total.alias("total"),
            F.when(state["first"].isNotNull(), state["first"]).when(random, state["at"]).alias("first"),
            F.when(random, state["at"]).otherwise(state["last"]).alias("last"),
        )

    start = F.struct(
        F.lit(0).alias("at"),
        F.array_repeat(F.lit(0), len(characters)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )
    steps = F.filter(steps, lambda x: x["new"].isNotNull())
    return F.aggregate(steps, start, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))


def _without(runs: Column, others: Column) -> Column:
    """What the ``others`` leave of every run, in pieces of at least one window."""

    def pieces(run: Column) -> Column:
        cuts = F.filter(others, lambda o: (o["start"] < run["end"]) & (run["start"] < o["end"]))
        cuts = F.sort_array(F.transform(cuts, lambda o: F.struct(o["start"].alias("start"), o["end"].alias("end"))))
        end = F.struct(run["end"].alias("start"), run["end"].alias("end"))
        piece = lambda start, end: F.struct(
            start.alias("start"),
            end.alias("end"),
            F.substring(run["match"], start - run["start"] + 1, end - start).alias("match"),
        )
        return F.aggregate(
            F.concat(cuts, F.array(end)),
            F.struct(run["start"].alias("at"), F.array().cast(SPANS).alias("pieces")),
            lambda done, cut: F.struct(
                F.greatest(done["at"], cut["end"]).alias("at"),
                F.when(cut["start"] - done["at"] < WINDOW, done["pieces"])
                .otherwise(F.concat(done["pieces"], F.array(piece(done["at"], cut["start"]))))
                .alias("pieces"),
            ),
            lambda done: done["pieces"],
        )

    return F.flatten(F.transform(runs, pieces))


def _random_spans(text: Column, others: Column, name: str, characters: str, limit: float, order: int) -> Column:
    """Random stretches of one character class, outside the ``others``. Both letters
    and digits must occur, as they do in keys but not in words or numbers."""
    letters = characters.replace("-", "") + "-" * characters.count("-")  # last, so that it makes no range
    pattern = f"[{letters}]{{{WINDOW},}}"
    mixed = F.filter(
        _without(match_spans(text, pattern), others),
        lambda s: s["match"].rlike("[0-9]") & s["match"].rlike("[A-Za-z]")
        & ~F.substring(text, F.greatest(s["start"] - 15, F.lit(1)), F.least(s["start"], F.lit(16))).rlike(ALLOWED_BEFORE),
    )
    placed = F.transform(mixed, lambda s: F.struct(s.alias("s"), _random_stretch(_without_allowed(s["match"]), characters, limit).alias("r")))
    start = lambda x: x["s"]["start"] + x["r"]["first"] - (WINDOW - 1)
    return F.transform(
        F.filter(placed, lambda x: x["r"]["first"].isNotNull()),
        lambda x: F.struct(
            F.lit(order).alias("order"),
            start(x).alias("start"),
            (x["s"]["start"] + x["r"]["last"] + 1).alias("end"),
            F.lit(f"random_{name}").alias("kind"),
            F.substring(
                x["s"]["match"], x["r"]["first"] - (WINDOW - 2), x["r"]["last"] - x["r"]["first"] + WINDOW
            ).alias("match"),
        ),
    )


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the secrets in its whole text, in two arrays of structs
    (order, start, end, kind, match) sorted by start: ``known_secrets`` by form (kinds
    assign, access, hex) and ``random_secrets`` by entropy, which overlap none of the
    former. Positions count code points; ends are exclusive.

    A null text counts as empty and has none. Rows are judged one by one, so repeated
    rows get equal results and an empty table stays empty. Columns of ``docs`` with the
    names of the results are replaced; other columns can't clash.
    """
    full = F.coalesce(F.col(text), F.lit(""))
    known = F.array_sort(
        F.concat(
            of_kind(
                match_spans(full, ASSIGNED), "assign", 0,
                lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6,
            ),
            of_kind(match_spans(full, ACCESS_KEY), "access", 1, lambda m: F.length(m) >= 20),
            of_kind(match_spans(full, HEX), "hex", 2),
        ),
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["order"] - b["order"]),
    )
    found = docs.withColumn("known_secrets", known)
    found = found.withColumn("random_secrets", _random_spans(full, F.col("known_secrets"), *CLASSES[0], 3))
    others = F.concat("known_secrets", "random_secrets")
    both = F.concat("random_secrets", _random_spans(full, others, *CLASSES[1], 4))
    return found.withColumn("random_secrets", F.array_sort(both, lambda a, b: a["start"] - b["start"]))


def scan_documents_for_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document of the ``documents`` table: counts by known form, a
    digest of the known spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known_secrets", lambda s: s["kind"] == kind)).cast("long")
    every = F.array_sort(
        F.concat("known_secrets", "random_secrets"),
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["order"] - b["order"]),
    )
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(spans_text(F.col("known_secrets")), 256).alias("base_sha256"),
        spans_text(every).alias("spans"),
    )
