"""Tables that gateway traffic writes.  All events are made up for the tests."""

from tests.builders import gateway, table, ts

from payrecon.plans import gateway as G
from payrecon.session import run_folder
from payrecon.sources.sinks import append_log

WHEN = "2025-03-01T10:00:00"


def header(reference, **extra):
    return {"reference": reference, "db": "ERP_A", "out_type": "OUT", "trx_id": "old", "interfacing": "0",
            "success": "", "trans_ts": ts("2025-02-28T08:00:00"), **extra}


def read(spark, path, *columns):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*columns).collect())


def test_responses_update_headers_and_log(spark):
    events = table(spark, "gateway_events", [
        gateway(1, "response", {"resultCode": "1", "data": {"trxId": "T1"}}, WHEN, "A"),
        gateway(2, "response", {"resultCode": "0", "errorCode": "E7"}, WHEN, "B"),
        gateway(3, "response", {"resultCode": "9"}, WHEN, "C"),
        gateway(4, "response", {"resultCode": "1"}, WHEN, "unknown")])
    payments = table(spark, "payments", [header(r) for r in "ABC"])
    folder = run_folder(spark, "test")
    G.record_responses(events, payments, folder)
    assert read(spark, f"{folder}/payments", "reference", "interfacing", "success", "trx_id") == [
        ("A", "1", "Y", "T1"), ("B", "1", "N", "old"), ("C", "0", "", "old")]
    assert read(spark, f"{folder}/rejects", "seq") == [(3,)]
    assert read(spark, f"{folder}/log", "seq", "reference", "status", "error_code") == [(1, "A", "2", ""), (2, "B", "4", "E7")]
    # Appended twice, the history holds each event once.
    for _ in range(2):
        append_log(spark, spark.read.parquet(f"{folder}/log"), f"{folder}/history")
    assert read(spark, f"{folder}/history", "seq") == [(1,), (2,)]


def test_callbacks_write_receipts_headers_log_and_rejects(spark):
    done = {"resultCode": "1", "valueAmount": "10.00"}
    events = table(spark, "gateway_events", [
        gateway(1, "callback", {**done, "trxId": "T1", "customerReffNumber": "A"}, WHEN),
        gateway(2, "callback", {**done, "trxId": "T1", "customerReffNumber": "B"}, WHEN),
        gateway(3, "callback", {**done, "trxId": "T0", "customerReffNumber": "A"}, WHEN),
        gateway(4, "callback", {"resultCode": "E1", "trxId": "", "customerReffNumber": "B"}, WHEN),
        gateway(5, "callback", {**done, "trxId": "T5", "customerReffNumber": "none"}, WHEN),
        gateway(6, "callback", "not json", WHEN)])
    payments = table(spark, "payments", [header("A"), header("B"), header("C")])
    receipts = table(spark, "receipts", [{"trx_id": "T0", "reference": "X"}])
    folder = run_folder(spark, "test")
    G.record_callbacks(events, payments, receipts, folder)
    assert read(spark, f"{folder}/receipts", "trx_id", "reference") == [("T0", "X"), ("T1", "A"), ("T5", "none")]
    assert read(spark, f"{folder}/payments", "reference", "interfacing", "success", "trx_id") == [
        ("A", "0", "", "old"), ("B", "1", "N", "old"), ("C", "0", "", "old")]
    assert read(spark, f"{folder}/patch_queue", "reference") == [("A",), ("B",)]
    assert read(spark, f"{folder}/rejects", "seq") == [(6,)]
    assert read(spark, f"{folder}/log", "seq", "status") == [(1, "0"), (2, "0"), (3, "0"), (4, "4")]


def test_closes_settle_headers_and_receipts(spark):
    events = table(spark, "gateway_events", [gateway(i, "close", {"referency": r}, WHEN) for i, r in enumerate("AAZ")])
    payments = table(spark, "payments", [header("A"), header("B")])
    receipts = table(spark, "receipts", [{"trx_id": "1", "reference": "A", "flag": "0"}, {"trx_id": "2", "reference": "B", "flag": "0"}])
    folder = run_folder(spark, "test")
    G.record_closes(events, payments, receipts, folder)
    assert read(spark, f"{folder}/payments", "reference", "interfacing", "success") == [("A", "1", "Y"), ("B", "0", "")]
    assert read(spark, f"{folder}/receipts", "trx_id", "flag") == [("1", "1"), ("2", "0")]
    assert read(spark, f"{folder}/log", "seq", "reference", "status") == [(0, "A", "0")]
