"""Secrets in texts: known formats, and strings that look random.

Known formats are found by pattern.  Other long tokens are judged by two character
Markov models, one of random strings and one of ordinary identifiers: a token whose
transitions are much likelier under the first is a secret too.  Everything runs as
column expressions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.llm.corpus import read

#: Known formats in the order in which equal starts are listed: pattern, the group that is measured, its least length.
FORMATS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: A cheap test that every text with a valid match passes.
HINTS = {"assign": r"(?i:password|passwd|secret|token|api_?key)", "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}
#: Tokens that the models judge, and their characters.
TOKEN, LETTERS = r"[A-Za-z0-9+/_=-]{16,}", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPAN = "array<struct<start:int,place:int,end:int,kind:string>>"


def matches(text: Column, pattern: str, group: int, least: int, hint: str, kind: str, place: int) -> Column:
    """Spans in code points of the matches whose ``group`` has at least ``least`` characters.

    Splitting at the pattern gives the texts between matches, so running lengths give positions.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"), F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(hint), F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(F.array().cast(SPAN))


def transitions(tokens: DataFrame) -> DataFrame:
    """How often one character follows another in random and in ordinary tokens."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, F.lit(2)))
    return tokens.where(F.length("token") > 1).select("random", F.explode(pairs).alias("pair")).groupBy("random", "pair").count()


def fit(documents: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 4000) -> list[float]:
    """Log-likelihood ratio of every transition, learned from about ``sample`` documents.

    Ordinary tokens are words of the documents that no known format covers.  Random ones
    are the secrets in known formats, and hexadecimal and base-64 strings drawn for
    each document by a hash of its id.
    """
    share = max(1, documents.count() // sample)
    rows = documents.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(share)) == 0).select(F.col(key).cast("string").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    words = F.filter(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9_]+"), F.lit(0)), lambda w: ~w.rlike(r"^(AKIA[A-Z0-9]{16,}|[0-9a-f]{16,}|[0-9]+)$"))
    ordinary = rows.select(F.lit(False).alias("random"), F.explode(words).alias("token"))
    known = F.regexp_extract_all("text", F.lit(r"(AKIA[A-Z0-9]{16,}|[0-9a-f]{24,})"), F.lit(1))
    drawn = F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.sha2(F.concat_ws(":", F.coalesce("key", F.lit("")), i), 256))
    random = rows.select(F.lit(True).alias("random"), F.explode(F.concat(known, F.slice(drawn, 1, 2), F.transform(drawn, lambda x: F.base64(F.unhex(x))))).alias("token"))
    counts = {(r["random"], r["pair"]): r["count"] for r in transitions(ordinary.unionByName(random)).where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).collect()}
    chance = {}
    for random in (False, True):
        for a in LETTERS:
            row = [counts.get((random, a + b), 0) + 0.5 for b in LETTERS]
            chance[random, a] = [x / sum(row) for x in row]
    return [round(log(r / o), 4) for a in LETTERS for r, o in zip(chance[True, a], chance[False, a], strict=True)]


def likelihood_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's transitions: above 0 it looks random."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(LETTERS), c) - 1)
    total = F.aggregate(places, F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("sum")),
                        lambda s, p: F.struct(p.alias("before"), (s["sum"] + F.when(s["before"] >= 0, F.get(table, s["before"] * len(LETTERS) + p)).otherwise(0.0)).alias("sum")),
                        lambda s: s["sum"])
    return total / (F.length(token) - 1)


def find(documents: DataFrame, ratios: list[float], text: str = "text", least: float = 0.7, out: str = "secrets") -> DataFrame:
    """``documents`` with the spans of all secrets in ``out``, ordered by start.

    ``end`` is exclusive; positions are code points.  Spans of kind ``random`` come from
    the models and never overlap those of known formats.  A null text has none.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(*[matches(value, pattern, group, least_, HINTS[kind], kind, i) for i, (kind, (pattern, group, least_)) in enumerate(FORMATS.items())])
    rows = documents.withColumn("_known", known).withColumn("_tokens", matches(value, TOKEN, 0, 16, TOKEN, "random", len(FORMATS)))
    free = F.filter("_tokens", lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
                    & (likelihood_ratio(F.substring(value, s["start"] + 1, s["end"] - s["start"]), ratios) >= least))
    return rows.withColumn(out, F.array_sort(F.concat("_known", free))).drop("_known", "_tokens")


def redact(documents: DataFrame, ratios: list[float], text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with ``mark`` in place of every secret; other texts stay as they are."""
    found = find(documents, ratios, text, out="_secrets")
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        inside = s["start"] < state["at"]
        between = F.concat(state["text"], F.substring(F.col(text), state["at"] + 1, s["start"] - state["at"]), F.lit(mark))
        return F.struct(F.when(inside, state["text"]).otherwise(between).alias("text"), F.greatest(state["at"], s["end"]).alias("at"))

    clean = F.aggregate("_secrets", start, step, lambda s: F.concat(s["text"], F.substring(F.col(text), s["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("_secrets") > 0, clean).otherwise(F.col(text))).drop("_secrets")


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kind(kind: str):
    return lambda span: span["kind"] == kind


def document_secrets(spark, folder: str) -> DataFrame:
    """Number of secrets of each known format in every document, and the spans of all secrets."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = find(documents, fit(documents)).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[F.size(F.filter("secrets", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in FORMATS],
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
