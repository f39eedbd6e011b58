"""Small hand-built cases of rules that are easy to get wrong."""

import datetime as dt
from payrecon.plans.lifecycle import record_send_timeouts, send_timeouts
from payrecon.plans.pos import plan_postings
from payrecon.schemas import TABLES


def test_only_timeouts_are_logged_once_and_up_to_the_cap(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(i, 1, "OUT/1/1", i + 1, at, "timeout") for i in range(7)]
    rows += [(20, 1, "OUT/1/1", 1, at, "timeout"), (21, 2, "OUT/1/1", 1, at, "refused"), (22, 3, "OUT/2/1", 1, at, "timeout")]
    failures = send_timeouts(spark.createDataFrame(rows, TABLES["send_failures"]))
    headers = spark.createDataFrame([("OUT/1/1",)], "reference string")
    log = spark.createDataFrame([(90, "OUT/1/1", "RTO")], "seq long, reference string, error_code string")
    out = record_send_timeouts(headers, log, failures).orderBy("seq").collect()
    assert [(r.seq, r.rto_no, r.fails_header) for r in out] == [(0, 2, False), (1, 3, False), (2, 4, False), (3, 5, True)]


def test_posting_plan_follows_what_is_held(spark):
    outcomes = spark.createDataFrame([("a", "posted"), ("b", "posted"), ("c", "posted"), ("d", "conflict")],
                                     "docnumber string, status string")
    held = lambda *names: spark.createDataFrame([(n,) for n in names], "doc_number string")
    plan = {r.docnumber: r.action for r in plan_postings(outcomes, held("a", "b"), held("a")).collect()}
    assert plan == {"a": "skip", "b": "post_journal", "c": "post_both", "d": "none"}
