"""Streams give the batch answer however the input is cut, and survive restarts."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from payrecon.plans.lifecycle import replay_lifecycle
from payrecon.schemas import TABLES
from payrecon.sources.tables import read_table
from payrecon.streaming.callbacks import late_callbacks
from payrecon.streaming.common import folder_stream, run_to_end, table_stream
from payrecon.streaming.deadlines import stream_timeouts, stream_verification
from payrecon.streaming.dispatch import stream_dispatch
from payrecon.streaming.lifecycle import stream_lifecycle
from payrecon.streaming.log_ingest import ingest_log
from payrecon.streaming.receipts import stream_receipts
from tests.builders import counted, raw_submission, submission, table, ts


def split_table(src: str, name: str, parts: int) -> str:
    """Copy table ``name`` into ``parts`` files cut by seq, oldest first."""
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    t = pq.read_table(f"{src}/{name}.parquet")
    t = t.sort_by("seq")
    size = -(-t.num_rows // parts)
    for i in range(parts):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(t.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def src(sf_small):
    return sf_small


def test_dispatch_stream_reads_each_table_once_a_batch(spark):
    # Payments and amounts are made up for the test.
    folder, out = (tempfile.mkdtemp(prefix="dispatch-once-") for _ in range(2))
    sent = [submission(1, "A"), submission(2, "B"), submission(3, None), submission(4, "B", "RESEND"), raw_submission(5, "[")]
    table(spark, "submissions", sent).coalesce(1).write.mode("append").parquet(folder)
    total = lambda seq, reference: {"seq": seq, "db": "ERP_A", "kind": "total", "lookup_key": reference,
                                    "received_ts": ts("2025-01-01T07:00:00"), "body": '[{"TotalAmount": 100.01}]'}
    payments, payments_read = counted(table(spark, "payments", [
        {"reference": "B", "resend_count": 1}, {"reference": "C"}, {"reference": "B"}]), "reference")
    receipts, receipts_read = counted(table(spark, "receipts", [{"reference": "C"}, {"reference": None}]), "reference")
    replies, replies_read = counted(table(spark, "erp_replies", [total(1, "A"), total(2, "B"), total(3, "C")]), "lookup_key")
    got = stream_dispatch(
        spark, folder_stream(spark, folder, TABLES["submissions"]), payments, receipts,
        table(spark, "tenants", [{"db": "ERP_A", "cutoff_windows": [("1", "0000", "2359")]}]), replies, out)
    assert rows(got, "seq", "decision", "resend_no") == [
        (1, "new", None), (2, "duplicate", None), (3, "rejected", None), (4, "resend", 2), (5, "rejected", None)]
    assert rows(spark.read.parquet(f"{out}/routes"), "reference", "resend_count") == [("A", 0), ("B", 2)]
    assert (payments_read.value, receipts_read.value, replies_read.value) == (3, 2, 3)


def test_log_stream_drops_replays_in_any_cut(spark, src):
    log = read_table(spark, src, "payment_log")
    want = log.select("seq").distinct().count()
    for parts in (1, 4):
        folder = split_table(src, "payment_log", parts)
        out = tempfile.mkdtemp(prefix="log-")
        stream = folder_stream(spark, folder, TABLES["payment_log"], max_files_per_trigger=1)
        got = ingest_log(spark, stream, f"{out}/t", f"{out}/c")
        assert got.count() == want
        # a restart over the same input adds nothing
        stream = folder_stream(spark, folder, TABLES["payment_log"], max_files_per_trigger=1)
        assert ingest_log(spark, stream, f"{out}/t", f"{out}/c").count() == want
    dates = got.where(F.col("log_date") != F.to_date("trans_ts")).count()
    assert dates == 0


def test_gateway_streams_agree_across_cuts(spark, src):
    log = read_table(spark, src, "payment_log", ["reference", "status", "trans_ts"])
    stored = read_table(spark, src, "receipts", ["trx_id"])
    results = []
    for parts in (1, 5):
        folder = split_table(src, "gateway_events", parts)

        def stream():
            return folder_stream(spark, folder, TABLES["gateway_events"], max_files_per_trigger=1)

        out = tempfile.mkdtemp(prefix="gw-")
        results.append((
            rows(stream_receipts(spark, stream(), stored, f"{out}/r", f"{out}/rc"), "trx_id",
                 "first_seq"),
            rows(stream_timeouts(spark, stream(), f"{out}/t"), "accept_seq"),
            rows(stream_verification(spark, stream(), f"{out}/v"), "seq", "found", "reference",
                 "answered_ts"),
            rows(late_callbacks(spark, stream(), log, f"{out}/l"), "seq", "late")))
    assert results[0] == results[1]


@pytest.mark.parametrize("responses_first", [True, False])
def test_later_runs_correct_answers(spark, src, responses_first):
    """Events that settle an item may be read in a later run than the item."""
    events = pq.read_table(f"{src}/gateway_events.parquet")
    responses = pc.fill_null(pc.equal(events["kind"], "response"), False)
    parts = [events.filter(responses), events.filter(pc.invert(responses))]
    folder, out = tempfile.mkdtemp(prefix="stream-runs-"), tempfile.mkdtemp(prefix="runs-")
    run, cols = ((stream_timeouts, ["accept_seq"]) if responses_first else
                 (stream_verification, ["seq", "found", "reference", "answered_ts"]))
    for i, part in enumerate(parts if responses_first else parts[::-1]):
        pq.write_table(part, f"{folder}/part-{i}.parquet")
        got = run(spark, folder_stream(spark, folder, TABLES["gateway_events"]), f"{out}/parts")
    assert rows(got, *cols) == rows(run(spark, folder_stream(spark, folder, TABLES["gateway_events"]), f"{out}/whole"), *cols)


def test_lifecycle_stream_agrees_with_replay_in_any_cut(spark, src):
    payments = read_table(spark, src, "payments", ["reference", "resend_count"])
    receipts = read_table(spark, src, "receipts", ["reference"])
    cols = ["reference", "trx_id", "resend_count", "paid", "events"]
    batch = replay_lifecycle(read_table(spark, src, "submissions"), read_table(spark, src, "gateway_events"),
                             payments, receipts)
    want, answers = rows(batch, *cols, "status", "error_code"), []
    for parts in (1, 5):
        out = tempfile.mkdtemp(prefix="life-")
        folders = {name: split_table(src, name, parts) for name in ("submissions", "gateway_events")}
        streams = [folder_stream(spark, folders[name], TABLES[name], 1) for name in folders]
        answers.append(stream_lifecycle(spark, *streams, payments, receipts, out))
        # An acceptance that timed out is failed in the stream's state alone.
        undone = answers[-1].withColumns({"code": F.when(~F.col("timed_out"), F.col("code")),
                                          "status": F.when(F.col("timed_out"), "2").otherwise(F.col("status"))})
        assert rows(undone, *cols, "status", "code") == want
    assert rows(answers[0], *answers[0].columns) == rows(answers[1], *answers[1].columns)
    # Each file in a run of its own, submissions last.
    out, folder = tempfile.mkdtemp(prefix="life-"), tempfile.mkdtemp(prefix="life-runs-")
    for name in folders:
        os.mkdir(f"{folder}/{name}")
    for name, i in [("gateway_events", 1), ("gateway_events", 0), ("submissions", 1), ("submissions", 0)]:
        os.rename(f"{folders[name]}/part-{i}.parquet", f"{folder}/{name}/part-{i}.parquet")
        streams = [folder_stream(spark, f"{folder}/{n}", TABLES[n]) for n in folders]
        got = stream_lifecycle(spark, *streams, payments, receipts, out)
    whole = [spark.read.schema(TABLES[n]).parquet(f"{folder}/{n}") for n in folders]
    expected = replay_lifecycle(*whole, payments, receipts)
    assert rows(got, *cols) == rows(expected, *cols)


def test_table_stream_reads_a_file_and_a_folder(spark, src):
    folder = tempfile.mkdtemp(prefix="tables-")
    os.rename(split_table(src, "submissions", 3), f"{folder}/submissions.parquet")
    expected = read_table(spark, src, "submissions").count()
    for tables_dir in (src, folder):
        counts = []
        run_to_end(table_stream(spark, tables_dir, "submissions"), tempfile.mkdtemp(prefix="ckpt-"),
                   lambda batch, _: counts.append(batch.count()))
        assert sum(counts) == expected
    with pytest.raises(AnalysisException):
        table_stream(spark, folder, "receipts")
