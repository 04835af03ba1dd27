"""Find personal data in texts: exact rules, and candidates judged by boosted trees.

Four rules give the certain spans: e-mail addresses, IP addresses, card numbers and
international phone numbers. Two generators with high recall propose further spans, which may
overlap the certain ones: any formatted run of digits, and any phrase built like an address,
also when its signs are spelled out ("name at host dot org").

Boosted trees judge the candidates by format and context. There are no hand-made labels: a
candidate that overlaps a certain span is a positive example, any other a negative one, and the
features leave out the signs by which the rules decide (a leading plus, ``@``, check digits). So a
number written like phone numbers scores high without the plus. The examples are counted by
feature values over the whole corpus; only that table of counts, bounded by the number of
possible values, reaches the driver. The threshold of each kind is the lowest score at which the
counts keep ``PRECISION``.

All work on texts is done by SQL functions and expressions. Null texts count as empty. Positions are
code points, ends exclusive.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchdown.llm.boosting import fit_trees, predict_trees, trees_sql
from touchdown.session import materialize

KINDS = ("email", "ip", "card", "phone")
_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Leftmost longest runs. Possessive repeats and look-behinds keep the search linear on very long runs.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "number": r"(?<![0-9A-Za-z])[(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![0-9A-Za-z])",
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:@|\x20?[(\[]at[)\]]\x20?|\x20at\x20)[A-Za-z0-9-]{1,63}+(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z]{2,}+",
}
FEATURES = ("size", "groups", "mark", "context", "tail")
PRECISION = 0.8
CONTEXT = 24
_HINTS = r"(?i)phone|tel|call|mobile|fax|card|account|mail|contact|write|ip|server"


def spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, left to right, as structs of ``start``, ``end`` and ``value``."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.transform(hits, F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.array().cast("array<int>")
    starts = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), lengths.alias("size")), F.struct(F.lit(0).alias("at"), empty.alias("all")),
        lambda acc, x: F.struct((acc["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"), F.concat(acc["all"], F.array(acc["at"] + x["gap"])).alias("all")),
        lambda acc: acc["all"])
    found = F.zip_with(hits, starts, lambda v, s: F.struct(s.alias("start"), (s + F.length(v)).alias("end"), v.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.size(hits) > 0, F.filter(found, lambda x: x["value"].isNotNull())).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the check: from the right, every second one counts double, less 9 if above 9."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = 2 * digit
        return total + F.when(i % 2 == 0, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def certain_spans(text: Column, kind: str) -> Column:
    """Spans of one rule, after its numeric test."""
    tests = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: x["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": lambda x: F.length(_digits(x["value"])).between(13, 19) & _luhn(_digits(x["value"])),
        "phone": lambda x: F.length(_digits(x["value"])).between(9, 15),
    }
    return F.filter(spans(text, RULES[kind]), tests[kind])


def _described(text: Column, kind: str) -> Column:
    """Candidates of one generator with their features."""
    def describe(x: Column) -> Column:
        value, before = x["value"], F.substr(text, F.greatest(F.lit(1), x["start"] - CONTEXT + 1), F.least(F.lit(CONTEXT), x["start"]))
        parts = F.split(value, r"[^0-9A-Za-z]+")
        return F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
            F.least(F.length(F.regexp_replace(value, "[^0-9A-Za-z]", "")), F.lit(24)).alias("size"),
            F.least(F.size(parts), F.lit(8)).alias("groups"),
            F.when(F.lit(kind == "address"), 0).when(value.contains("("), 4).when(value.contains("."), 3).when(value.contains("-"), 2).when(value.contains(" "), 1).otherwise(0).alias("mark"),
            before.rlike(_HINTS).cast("int").alias("context"),
            F.least(F.length(F.element_at(parts, -1)), F.lit(8)).alias("tail"))
    return F.transform(spans(text, GENERATORS[kind]), describe)


def _judge(found: DataFrame) -> dict[str, tuple[str, float]]:
    """For each generator, the trees as SQL over the fields of ``x``, and the threshold."""
    counts = found.select(F.explode("candidates").alias("x")).groupBy("x.kind", *[f"x.{f}" for f in FEATURES]).agg(
        F.sum(F.col("x.certain").cast("int")).alias("yes"), F.count(F.lit(1)).alias("n")).toPandas()
    out = {}
    for kind, own in counts.groupby("kind"):
        x, yes, n = own[list(FEATURES)].to_numpy(float), own["yes"].to_numpy(float), own["n"].to_numpy(float)
        if not 0 < yes.sum() < n.sum():
            continue
        model = fit_trees(np.concatenate([x, x]), np.repeat([1.0, 0.0], len(x)), np.concatenate([yes, n - yes]), rounds=20)
        score = predict_trees(model, x)
        order = np.argsort(-score, kind="stable")
        precise = np.cumsum(yes[order]) / np.cumsum(n[order]) >= PRECISION
        if precise.any():
            out[kind] = trees_sql(model, [f"x.{f}" for f in FEATURES]), float(score[order][np.flatnonzero(precise).max()]) - 1e-9
    return out


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, certain spans in one array per kind, and ``added`` spans.

    Added spans overlap no certain one and carry the kind of their generator, ``number`` or ``address``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.select(
        F.col(doc_id).alias("id"), *[F.transform(certain_spans(whole, k), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias(k) for k in KINDS],
        F.concat(*[_described(whole, k) for k in GENERATORS]).alias("candidates"))
    certain = F.concat(*[F.col(k) for k in KINDS])
    found = materialize(found.withColumn("candidates", F.transform("candidates", lambda x: x.withField(
        "certain", F.exists(certain, lambda c: (c["start"] < x["end"]) & (x["start"] < c["end"]))))))
    rules = " or ".join(f"(x.kind = '{kind}' and {sql} >= {limit!r}D)" for kind, (sql, limit) in _judge(found).items()) or "false"
    added = F.expr(f"transform(filter(candidates, x -> not x.certain and ({rules})), x -> struct(x.kind, x.start, x.end))")
    return found.select("id", *KINDS, added.alias("added"))
