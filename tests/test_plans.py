"""Physical plans stay on the JVM, never pair all rows, and prune columns at the scan."""

import contextlib
import io

import pytest

from payrecon.catalog import JOBS

STREAMING = {"stream_dispatch", "stream_receipts", "stream_timeouts", "stream_verification",
             "stream_lifecycle", "late_callbacks", "stream_payment_log"}
BATCH = sorted(set(JOBS) - STREAMING)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_plan_has_no_pairing_or_python(spark, sf_small, name):
    text = plan_text(JOBS[name](spark, sf_small))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_queue_scan_reads_only_needed_columns(spark, sf_small):
    text = plan_text(JOBS["pending_queue"](spark, sf_small))
    log_scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert any(line.strip() == "ReadSchema: struct<reference:string,trx_id:string>"
               for line in log_scan), log_scan
    assert "PushedFilters: [IsNotNull(interfacing), EqualTo(interfacing,0)" in text


def test_attempt_grouping_is_partial_aggregation(spark, sf_small):
    text = plan_text(JOBS["top_attempt"](spark, sf_small))
    assert "partial_max" in text and "Window" not in text
