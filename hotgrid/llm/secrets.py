"""Secret scanning with a trigram index, in DataFrame expressions only.

A regular expression that matches must contain certain character triples. These
are derived from each rule as a Boolean query: one of several alternatives, each
a set of trigrams that all have to occur. An inverted index lists, for the
trigrams that rules ask for, the documents that hold them; intersecting the lists
gives each rule's candidates, and only there does the expression run. A rule
without a mandatory trigram, such as a run of hexadecimal digits, scans every text.

Posting lists are kept per block of POSTING_BLOCK consecutive ids, so a trigram
that nearly every document holds still makes lists of bounded length.

Spans are code-point positions, end exclusive, of the leftmost non-overlapping
matches of each rule. Matches whose value is too short are dropped afterwards.

Defined results: a null text is empty and has no spans; repeated rows are scanned
one by one; rows with a null id are scanned by every rule.
"""

from __future__ import annotations

import re._parser as regex_parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.llm.words import read_corpus_table

POSTING_BLOCK = 4096
GAP = "\0"


@dataclass(frozen=True)
class Rule:
    """`value_group` is the group that must have `min_chars` characters; 0 is the whole match."""

    kind: str
    regex: str
    value_group: int = 0
    min_chars: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),  # runs are maximal, so a length in the pattern drops the same ones
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def _texts_of(tokens) -> set[str]:
    """What a parsed expression can match, with GAP for any stretch that is not spelled out."""
    found = {""}
    for op, value in tokens:
        name = str(op)
        if name == "LITERAL":
            part = {chr(value)}
        elif name == "IN" and len(value) <= 8 and all(str(kind) == "LITERAL" for kind, _ in value):
            part = {chr(c) for _, c in value}
        elif name == "BRANCH":
            part = set().union(*map(_texts_of, value[1]))
        elif name == "SUBPATTERN":
            part = _texts_of(value[-1])
        elif name == "MAX_REPEAT":
            least, most, inner = value
            once = _texts_of(inner)
            part = once | {""} if (least, most) == (0, 1) else {t + GAP for t in once} if least else {GAP}
        elif name == "AT":
            part = {""}
        else:
            part = {GAP}
        found = {a + b for a in found for b in part}
        if len(found) > 500:
            return {GAP}
    return found


def trigram_query(regex: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-case trigrams, one of which every match contains in full; None if there is no such query."""
    alternatives = set()
    for text in _texts_of(regex_parser.parse(regex)):
        runs = text.lower().split(GAP)
        alternatives.add(frozenset(r[i : i + 3] for r in runs for i in range(len(r) - 2)))
    if frozenset() in alternatives:
        return None
    # An alternative that asks for more than another one adds nothing.
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """`block, trigram, doc_ids`: where each of `trigrams` occurs, ignoring case."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.explode(held).alias("trigram"))
        .groupBy(F.floor(F.col("doc_id") / POSTING_BLOCK).alias("block"), "trigram")
        .agg(F.collect_set("doc_id").alias("doc_ids"))
    )


def rule_candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """`doc_id, kinds`: the indexed rules whose trigram query each document satisfies."""
    trigrams = sorted({t for query in queries.values() for needed in query for t in needed})
    lists = [F.first(F.when(F.col("trigram") == t, F.col("doc_ids")), True).alias(f"t{i}") for i, t in enumerate(trigrams)]
    nothing = F.array().cast("array<bigint>")
    column = {t: F.coalesce(F.col(f"t{i}"), nothing) for i, t in enumerate(trigrams)}

    def matching(query: list[frozenset[str]]) -> Column:
        return reduce(F.array_union, [reduce(F.array_intersect, [column[t] for t in sorted(needed)]) for needed in query])

    per_kind = F.array(*[F.struct(F.lit(kind).alias("kind"), matching(q).alias("doc_ids")) for kind, q in queries.items()])
    return (
        trigram_postings(docs, trigrams)
        .groupBy("block")
        .agg(*lists)
        .select(F.inline(per_kind))
        .select("kind", F.explode("doc_ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of `rule` as structs (start, order, kind, end); positions come from the texts between matches."""
    regex = F.lit(rule.regex)
    matches = F.arrays_zip(
        F.transform(F.split(text, rule.regex, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(rule.value_group)), F.length).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:int>>")

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        fields = {"start": start, "order": F.lit(order), "kind": F.lit(rule.kind), "end": start + m["size"], "value": m["value"]}
        span = F.struct(*[value.alias(name) for name, value in fields.items()])
        return F.struct((start + m["size"]).alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    state = F.struct(F.lit(0).alias("at"), none.alias("found"))
    whole = F.filter(matches, lambda m: m["size"].isNotNull())  # the last gap has no match after it
    found = F.aggregate(whole, state, add)["found"]
    return F.when(F.rlike(text, regex), F.filter(found, lambda s: s["value"] >= rule.min_chars)).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """`doc_id, spans` for every row of `docs` (doc_id, text): array of (start, order, kind, end, value), sorted."""
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := trigram_query(r.regex))}
    if queries:
        docs = docs.join(rule_candidates(docs, queries), "doc_id", "left")
    else:
        docs = docs.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:int>>")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, order)
        if rule.kind in queries:
            spans = F.when(F.col("doc_id").isNull() | F.array_contains("kinds", rule.kind), spans).otherwise(none)
        found.append(spans)
    return docs.select("doc_id", F.array_sort(F.concat(*found)).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base rules, a digest of their spans, and all spans."""
    found = find_secrets(read_corpus_table(spark, data_dir, "documents", "doc_id", "text"))
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[_count(rule.kind) for rule in BASE_RULES],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )
