"""Secrets in texts: credentials by their form, and random-looking strings by the entropy of their characters.

Everything is built-in Spark SQL functions inside one scan: no shuffle and no Python, so a very long text or a
lost executor concerns one task only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtables.llm.common import filled
from feedtables.sources.tables import read_table


@dataclass(frozen=True)
class Form:
    """Strings of one form: ``pattern``, of which group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


@dataclass(frozen=True)
class RandomStrings:
    """Strings of one character class whose entropy reaches ``bits`` in some window of ``window`` characters."""

    kind: str
    pattern: str
    letters: str
    bits: float
    window: int = 20


#: Credentials by their form. Runs that are long enough are found directly; an assignment is judged after the
#: match, because a short value still uses up its text.
FORMS = (
    Form("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Form("access", r"AKIA[A-Z0-9]{14,}"),
    Form("hex", r"[0-9a-f]{16,}"),
)
#: Whole runs of a character class with at least one digit, judged by entropy.
RANDOM = (
    RandomStrings("random_hex", r"(?<![0-9A-Za-z+/_-])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{20,}(?![0-9A-Za-z+/_-])",
                  "0123456789abcdefABCDEF", 3.0),
    RandomStrings("random_text", r"(?<![0-9A-Za-z+/_-])(?=[A-Za-z+/_-]*[0-9])[0-9A-Za-z+/_-]{20,}",
                  "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-", 3.9),
)
#: Random-looking strings that are no secrets: placeholders, runs of the alphabet, identifiers of records, paths. A word
#: that stands alone between separators, as in ``/sample/<key>``, says nothing about the rest of the string.
ALLOWED = (r"(?i)(?<=[^/_-])(?:example|sample|dummy|placeholder)|(?:example|sample|dummy|placeholder)(?=[^/_-])|x{6}|0123456789|abcdefghij"
           r"|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$|^[a-z]*(/[a-z0-9_-]{1,19})+/?$")
#: Spans gathered in one list before the list is set aside, so that long texts don't copy one list again and again.
PART = 512


def _matches(text: Column, form: Form) -> Column:
    """Every match in order: characters before it since the last one, its text and the length of its group."""
    pattern = F.lit(form.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    group = F.regexp_extract_all(text, pattern, F.lit(form.group))
    steps = F.zip_with(F.zip_with(whole, group, lambda w, g: F.struct(w.alias("found"), F.length(g).alias("size"))),
                       F.slice(F.split(text, form.pattern, -1), F.lit(1), F.size(whole)),
                       lambda m, gap: F.struct(F.length(gap).alias("gap"), m["found"].alias("found"), m["size"].alias("size")))
    return F.when(text.rlike(form.pattern), steps)


def _located(matches: Column, form: Form) -> Column:
    """Spans (start, end, found) of the matches that are long enough, in code points, end exclusive."""
    span = "struct<start:int,end:int,found:string>"
    empty = F.array().cast(f"array<{span}>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("part"), F.array().cast(f"array<array<{span}>>").alias("done"))

    def step(acc: Column, m: Column) -> Column:
        begin = acc["at"] + m["gap"]
        end = begin + F.length(m["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), m["found"].alias("found"))
        new = F.when(m["size"] >= form.least, F.array(span)).otherwise(empty)
        full = F.size(acc["part"]) >= PART
        return F.struct(end.alias("at"), F.concat(F.when(full, empty).otherwise(acc["part"]), new).alias("part"),
                        F.when(full, F.concat(acc["done"], F.array(acc["part"]))).otherwise(acc["done"]).alias("done"))

    return F.coalesce(F.aggregate(matches, start, step, lambda acc: F.concat(F.flatten(acc["done"]), acc["part"])), empty)


def _random_part(found: Column, rule: RandomStrings) -> Column:
    """Struct (first, last): from the first to the last window whose entropy reaches the limit; null without any.

    The window slides by one character: its count goes up, that of the character that leaves goes down, and the
    sum of n*log2(n) over the counts changes by these two terms only.
    """
    term = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(rule.window + 2)])
    most = rule.window * (math.log2(rule.window) - rule.bits) + 1e-9   # of the sum, for enough entropy
    codes = F.transform(F.split(found, ""), lambda c: F.instr(F.lit(rule.letters), c) - 1)
    steps = F.transform(codes, lambda c, i: F.struct(
        i.alias("at"), c.alias("enters"),
        F.when(i >= rule.window, F.get(codes, i - rule.window)).otherwise(-1).alias("leaves")))
    start = F.struct(F.array_repeat(F.lit(0), len(rule.letters)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def count(counts: Column, code: Column) -> Column:
        return F.coalesce(F.get(counts, code), F.lit(0))

    def step(acc: Column, s: Column) -> Column:
        same = s["enters"] == s["leaves"]
        up, down = count(acc["counts"], s["enters"]), count(acc["counts"], s["leaves"])
        total = F.when(same, acc["total"]).otherwise(
            acc["total"] + F.get(term, up + 1) - F.get(term, up)
            + F.when(s["leaves"] >= 0, F.get(term, down - 1) - F.get(term, down)).otherwise(0.0))
        counts = F.when(same, acc["counts"]).otherwise(F.transform(acc["counts"], lambda n, k: n
                        + F.when(k == s["enters"], 1).when(k == s["leaves"], -1).otherwise(0)))
        hit = (s["at"] >= rule.window - 1) & (total <= most)
        return F.struct(counts.alias("counts"), total.alias("total"),
                        F.coalesce(acc["first"], F.when(hit, s["at"] - (rule.window - 1))).alias("first"),
                        F.when(hit, s["at"] + 1).otherwise(acc["last"]).alias("last"))

    return F.aggregate(steps, start, step, lambda acc: F.when(acc["first"].isNotNull(), F.struct(
        acc["first"].alias("first"), acc["last"].alias("last"))))


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets", allowed: str = ALLOWED) -> DataFrame:
    """``docs`` with all secrets of each whole text in column ``spans``: an array of (start, rank, kind, end) in
    code points, end exclusive, ordered by start and then by the order of ``FORMS`` and ``RANDOM``.

    Strings of a known form are always reported. Random-looking strings are reported where no such span overlaps
    them and ``allowed`` doesn't match them. A null or empty text has an empty array; repeated rows each get their
    spans; an empty table stays empty; a column that is already named ``spans`` is replaced.
    """
    rules = [*FORMS, *(Form(rule.kind, rule.pattern) for rule in RANDOM)]
    found = docs.select(F.struct("*").alias("row"), filled(text).alias("text"))
    found = found.select("row", *(_matches(F.col("text"), rule).alias(rule.kind) for rule in rules))
    found = found.select("row", *(_located(F.col(rule.kind), rule).alias(rule.kind) for rule in rules))

    def plain(kind: Column, rank: int, name: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                    F.lit(name).alias("kind"), s["end"].alias("end")))

    known = F.concat(*(plain(F.col(form.kind), rank, form.kind) for rank, form in enumerate(FORMS)))
    found = found.select("row", known.alias("known"), *(rule.kind for rule in RANDOM))

    def random(rank: int, rule: RandomStrings) -> Column:
        candidates = F.filter(F.col(rule.kind), lambda s: ~s["found"].rlike(allowed))
        parts = F.transform(candidates, lambda s: F.struct(s["start"].alias("start"), _random_part(s["found"], rule).alias("hot")))
        located = F.transform(F.filter(parts, lambda p: p["hot"].isNotNull()), lambda p: F.struct(
            (p["start"] + p["hot"]["first"]).alias("start"), (p["start"] + p["hot"]["last"]).alias("end")))
        return plain(F.filter(located, lambda s: ~F.exists(
            F.col("known"), lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))), rank, rule.kind)

    added = [random(len(FORMS) + rank, rule) for rank, rule in enumerate(RANDOM)]
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name != spans]
    return found.select(*kept, F.array_sort(F.concat("known", *added)).alias(spans))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secret_report(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of these spans, and all spans as text."""
    found = find_secrets(docs.select("doc_id", "text"))
    return found.select(
        "doc_id", *(_number(form.kind).alias(f"n_{form.kind}") for form in FORMS),
        F.sha2(_listed(F.filter("secrets", lambda s: s["rank"] < len(FORMS))).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))


def secret_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`secret_report` of the ``documents`` table."""
    return secret_report(read_table(spark, base_dir, "documents"))
