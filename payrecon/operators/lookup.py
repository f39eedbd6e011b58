"""Lookups that are not plain equality joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lowest_containing(terms: DataFrame, partners: DataFrame, term: str = "term",
                      text: str = "card_name", code: str = "card_code") -> DataFrame:
    """For each distinct ``term``, the lowest ``code`` whose ``text`` contains
    it (case-sensitive, as stored); NULL when none does.

    A containment test is a theta join.  Instead of pairing every term with
    every partner, each partner text is expanded into its substrings of the
    lengths that terms have, reduced to the lowest code per substring (partial
    aggregation), and equi-joined with the terms.  The work grows with the
    partner table, not with terms times partners, and the result is exact.
    """
    wanted = terms.select(F.col(term).alias("_term")).where(F.col("_term").isNotNull()).distinct()
    lengths = wanted.select(F.collect_set(F.length("_term"))).scalar()
    name = F.col(text)
    size = F.length(name)
    usable = partners.where(name.isNotNull() & (size >= 1)).select(code, text)
    by_length = usable.select(code, text, F.explode(lengths).alias("_n")).where(
        (F.col("_n") >= 1) & (F.col("_n") <= size))
    by_start = by_length.select(code, text, "_n", F.explode(
        F.sequence(F.lit(1), size - F.col("_n") + 1)).alias("_s"))
    best = (by_start.select(code, name.substr(F.col("_s"), F.col("_n")).alias("_sub"))
            .groupBy("_sub").agg(F.min(code).alias(code)))
    return (wanted.join(best, wanted["_term"] == best["_sub"], "left")
            .select(F.col("_term").alias(term), F.col(code)))
