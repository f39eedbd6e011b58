"""Find credentials in documents through a trigram index.

Each rule is a regular expression.  From it we derive a Boolean trigram query:
alternatives, each a set of trigrams that any match must contain.  The inverted
index lists, per block of documents, the documents holding each trigram that
some query asks for; intersecting its postings gives the candidates, and only
those are searched with the expression.  A rule without mandatory trigrams
searches every document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from re import _constants as op
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.llm.row_filter import mark_likely
from payrecon.llm.staging import corpus_table


class Rule(NamedTuple):
    """``pattern`` finds matches; those whose group ``group`` is shorter than
    ``least`` characters are dropped after matching."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("git_token", r"gh[opsur]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 60),
)

# Documents per block of the index; bounds the length of a posting list.
BLOCK = 4096
# A query with more alternatives than this is not worth asking.
MAX_ALTERNATIVES = 1024
ANYTHING = "\0"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _texts(tokens) -> list[str]:
    """The alternatives a parsed expression can match, lower-cased, with
    ``ANYTHING`` where the text is open."""
    found = [""]
    for kind, value in tokens:
        if kind is op.LITERAL:
            nexts = [chr(value).lower()]
        elif kind is op.SUBPATTERN:
            nexts = _texts(value[3])
        elif kind is op.BRANCH:
            nexts = [t for branch in value[1] for t in _texts(branch)]
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 8:
            nexts = sorted({chr(v).lower() for _, v in value})
        elif kind is op.MAX_REPEAT and value[0] > 0:
            nexts = [t + ANYTHING for t in _texts(value[2])]
        elif kind is op.MAX_REPEAT and value[1] == 1:
            nexts = ["", *_texts(value[2])]
        elif kind is op.AT:
            nexts = [""]
        else:
            nexts = [ANYTHING]
        found = sorted({a + b for a in found for b in nexts})
        if len(found) > MAX_ALTERNATIVES:
            return [ANYTHING]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of mandatory trigrams (lower case): every match contains
    all trigrams of one of them.  Empty if some match need not contain any."""
    sets = {frozenset(run[i:i + 3] for run in text.split(ANYTHING) for i in range(len(run) - 2))
            for text in _texts(regex_parser.parse(pattern))}
    if frozenset() in sets:
        return []
    return sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Column doc_id: the documents that must be searched for indexed rules.
    Some come more than once."""
    terms: dict[str, list[tuple[str, int, int]]] = {}
    for rule in rules:
        for number, grams in enumerate(trigram_query(rule.pattern)):
            for gram in grams:
                terms.setdefault(gram, []).append((rule.kind, number, len(grams)))
    folded = docs.where("doc_id IS NOT NULL").select("doc_id", F.lower("text").alias("folded"))
    present = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(g)), F.lit(g))
                                        for g in sorted(terms)]))
    blocks = max(1, math.ceil(docs.count() / BLOCK))
    index = (folded.select("doc_id", F.explode(present).alias("gram"))
             .groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), "gram")
             .agg(F.collect_set("doc_id").alias("docs")))
    asks = F.create_map(*[x for gram, uses in sorted(terms.items()) for x in (
        F.lit(gram), F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(n).alias("number"),
                                        F.lit(size).alias("size")) for k, n, size in uses]))])
    lists = (index.select("block", "docs", F.explode(asks[F.col("gram")]).alias("ask"))
             .groupBy("block", "ask").agg(F.collect_list("docs").alias("lists"))
             .where(F.size("lists") == F.col("ask.size")))
    both = F.aggregate(F.slice("lists", 2, F.greatest(F.size("lists") - 1, F.lit(1))),
                       F.col("lists")[0], F.array_intersect)
    return lists.select(F.explode(both).alias("doc_id"))


def match_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of the leftmost non-overlapping matches, as an array.

    Splitting at the matches gives the texts between them, so adding up the
    lengths of both gives every position.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.array(F.struct(start, F.lit(rank), end, F.lit(rule.kind))).cast(SPAN)
        kept = F.when(F.length(part["value"]) >= rule.least, F.concat(state["spans"], span))
        return F.struct(end.alias("at"), F.coalesce(kept, state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(parts, start, step)["spans"]


def _worth_splitting(text: Column, rule: Rule) -> Column:
    """Whether any match is long enough, without listing the short ones."""
    long_enough = rule.pattern
    if rule.group == 0 and rule.pattern.endswith("]+") and rule.pattern.startswith("["):
        long_enough = f"{rule.pattern[:-1]}{{{rule.least},}}"
    return text.rlike(long_enough)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``spans`` to ``docs``, in place of a column of that name: start, end
    (code points, end exclusive), kind and rank of each match, by start and then
    in the order of ``rules``.

    ``docs`` has doc_id and text.  Null and empty texts have no spans.  Rows
    without a doc_id are not indexed but searched for every rule.
    """
    rows = mark_likely(docs, candidates(docs, rules), "doc_id", "secret_candidate")
    spans = []
    for rank, rule in enumerate(rules):
        search = _worth_splitting(F.col("text"), rule)
        if trigram_query(rule.pattern):
            search = (F.col("doc_id").isNull() | F.col("secret_candidate")) & search
        spans.append(F.when(search, match_spans(F.col("text"), rule, rank))
                     .otherwise(F.array().cast(SPAN)))
    return rows.withColumn("spans", F.array_sort(F.concat(*spans))).drop("secret_candidate")


def redact(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with every match replaced by ``[kind]``; the text around it and
    documents without matches stay as they are.  Overlapping matches are
    replaced as one, under the kind that starts first."""
    others = [c for c in docs.columns if c != "text"]
    found = find_secrets(docs.select("doc_id", "text", F.struct(*others).alias("others")), rules)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(
            state["parts"], F.array(gap, F.concat(F.lit("["), span["kind"], F.lit("]")))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.coalesce(parts, state["parts"]).alias("parts"))

    tail = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text")))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, tail)).otherwise(F.col("text"))
    return found.select(*[(clean if c == "text" else F.col("others")[c]).alias(c) for c in docs.columns])


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of credentials in every document, with counts of the three main
    kinds and a digest of their spans."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    main = [r.kind for r in RULES[:3]]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in main],
        F.sha2(written(F.filter("spans", lambda s: s["kind"].isin(main))), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
