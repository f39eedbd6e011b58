"""Operators checked against brute-force Python on small built inputs."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payrecon.operators.keyed import earlier_counts, first_per_key
from payrecon.operators.lookup import lowest_containing
from payrecon.schemas import ERP_ENTRY
from payrecon.sources.messages import result_set


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.booleans()), min_size=1,
                max_size=40),
       st.sampled_from([1, 2, 5, 1 << 20]))
def test_earlier_counts_match_brute_force(spark, rows, width):
    data = [(k, i, flag) for i, (k, flag) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, seq long, flag boolean")
    out = earlier_counts(df, ["k"], "seq", {"n_flag": F.col("flag"), "n_all": F.lit(True)},
                         bucket_width=width)
    got = {r.seq: (r.n_flag, r.n_all) for r in out.collect()}
    for k, seq, _ in data:
        earlier = [d for d in data if d[0] == k and d[1] < seq]
        assert got[seq] == (sum(1 for d in earlier if d[2]), len(earlier))


def test_lowest_containing_matches_brute_force(spark):
    # Names and terms made up for the test, with blanks, NULLs and repeats.
    partners = [("P3", "Settlement EDC NUSA"), ("P1", "EDC NUSA backup"), ("P2", "CASH ON HAND"),
                ("P4", None), ("P5", ""), ("P0", "edc nusa"), ("P6", "Toko  CASH ON HAND 2")]
    terms = ["EDC NUSA", "CASH ON HAND", "nusa", "missing", "A", "EDC NUSA"]
    pdf = spark.createDataFrame(partners, "card_code string, card_name string")
    tdf = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r.term: r.card_code for r in lowest_containing(tdf, pdf).collect()}
    for t in set(terms):
        hits = [c for c, n in partners if n is not None and t in n]
        assert got[t] == (min(hits) if hits else None), t


def test_result_set_forms_agree(spark):
    entries = [{"rowNo": 1, "cashFlowId": 10, "amount": "5.00"},
               {"rowNo": 2, "cashFlowId": 11, "amount": "6.00"},
               {"rowNo": 3, "cashFlowId": 12, "amount": "7.00"}]
    as_array = json.dumps(entries)
    # keys deliberately out of order and past 9, to check numeric ordering
    as_object = json.dumps({"10": entries[2], "0": entries[0], "2": entries[1]})
    df = spark.createDataFrame([(as_array,), (as_object,), ("not json",), ('"x"',)], "body string")
    out = df.select(result_set(F.col("body"), ERP_ENTRY["cash_flow"]).alias("r")).collect()
    assert [(x.pos, x.e.rowNo) for x in out[0].r] == [(0, 1), (1, 2), (2, 3)]
    assert [(x.pos, x.e.rowNo) for x in out[1].r] == [(0, 1), (2, 2), (10, 3)]
    assert out[2].r is None and out[3].r is None


def test_first_per_key_puts_nulls_last(spark):
    rows = [("t1", None, "r1", 5), ("t1", 3, "r2", 9), ("t1", 3, None, 1), ("t2", None, "r", 1)]
    df = spark.createDataFrame(rows, "k string, d int, ref string, amt int")
    got = {r.k: (r.d, r.ref, r.amt, r.n) for r in
           first_per_key(df, "k", ["d", "ref", "amt"], count_as="n").collect()}
    assert got == {"t1": (3, "r2", 9, 3), "t2": (None, "r", 1, 1)}

