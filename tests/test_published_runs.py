"""What jobs write, read back.  All payments and messages are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.builders import counted, gateway, table, ts

from payrecon.catalog import JOBS
from payrecon.plans import dispatch, history, ledger, masterdata, pos, positions, writeback
from payrecon.session import run_folder
from payrecon.sources.published import latest_run, publish, read_published
from payrecon.sources.sinks import append_log
from payrecon.streaming import callbacks

NOW = "2025-03-01T10:00:00Z"


def header(reference, **extra):
    return {"reference": reference, "db": "ERP_A", "out_type": "OUT", "trx_id": "", "interfacing": "0", "success": "",
            "transfer_type": "1", "cutoff": "N", "payment_no": "P1", "status": "1", "trans_ts": ts("2025-02-28T08:00:00"), **extra}


def read(spark, path, *columns):
    return sorted((tuple(r) for r in spark.read.parquet(path).select(*columns).collect()), key=repr)


def tenants(spark):
    return table(spark, "tenants", [{"db": "ERP_A", "cutoff_windows": [("1", "0000", "2400"), ("2", "1200", "1300")]}])


def test_readers_see_whole_runs_only(spark):
    root = run_folder(spark, "test")
    before = spark.createDataFrame([("old",)], "state string")
    tables = {"payments": spark.createDataFrame([("new",)], "state string"), "log": spark.range(1)}
    assert read_published(spark, root, "payments", before).first()[0] == "old"
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("x"))
    with pytest.raises(Exception, match="stopped"):
        publish(f"{root}/first", {**tables, "receipts": broken})
    assert read_published(spark, root, "payments", before).first()[0] == "old"
    publish(f"{root}/second", tables)
    assert read_published(spark, root, "payments", before).first()[0] == "new"
    publish(f"{root}/third", {"payments": before})
    assert read_published(spark, root, "payments", before).first()[0] == "old"


def test_dispatch_writes_documents_and_failures_once(spark):
    payments = table(spark, "payments", [
        header("send"), header("closed", transfer_type="2"), header("wrong"), header("held", db="none"), header("bare"),
        header("sent", interfacing="1"), header("closed", transfer_type="2", interfacing="1", success="Y")])
    log = table(spark, "payment_log", [{"seq": i, "reference": r, "trx_id": ""} for i, r in enumerate(["send", "closed", "wrong", "held", "bare", "sent"])])
    instructions = table(spark, "instructions", [{"reference": r, "debit_amount": Decimal(5)} for r in ("send", "closed", "wrong", "held")])
    totals = [{"seq": i, "db": "ERP_A", "lookup_key": r, "kind": "total", "body": json.dumps([{"reference": r, "totalAmount": a}])}
              for i, (r, a) in enumerate([("send", "5.000000"), ("wrong", "6.000000")])]
    folder, routes = run_folder(spark, "test"), None
    for run in ("first", "again"):
        routes = dispatch.record_dispatch(payments, log, instructions, tenants(spark), table(spark, "erp_replies", totals), f"{folder}/{run}", NOW)
        append_log(spark, spark.read.parquet(f"{folder}/{run}/log"), f"{folder}/history")
    assert sorted((r.reference, r.route) for r in routes.collect()) == [
        ("bare", "no_instruction"), ("closed", "cutoff"), ("held", "hold"), ("send", "send"), ("wrong", "mismatch")]
    assert read(spark, f"{folder}/again/outbox", "reference", "resend_count") == [("send", 0)]
    assert read(spark, f"{folder}/again/payments", "reference", "interfacing", "success", "cutoff") == [
        ("bare", "0", "", "N"), ("closed", "1", "N", "Y"), ("closed", "1", "Y", "N"), ("held", "0", "", "N"), ("send", "0", "", "N"),
        ("sent", "1", "", "N"), ("wrong", "1", "", "N")]
    assert read(spark, f"{folder}/history", "reference", "status", "error_code", "reason") == [
        ("closed", "4", "EOD", dispatch.CLOSED), ("wrong", "4", "EOD", dispatch.MISMATCH)]


def test_deferred_cutoff_keeps_payments_queued(spark):
    payments = table(spark, "payments", [header("closed", transfer_type="2"), header("open", cutoff="Y"), header("other")])
    log = table(spark, "payment_log", [{"seq": i, "reference": r} for i, r in enumerate(["closed", "open", "other"])])
    changes = dispatch.apply_cutoff(payments, log, tenants(spark), NOW, "defer").withColumn("reason", F.lit("r"))
    folder = f"{run_folder(spark, 'test')}/run"
    dispatch.record_failures(payments, changes, folder, NOW)
    assert read(spark, f"{folder}/payments", "reference", "interfacing", "success", "cutoff") == [
        ("closed", "0", "", "Y"), ("open", "0", "", "N"), ("other", "0", "", "N")]
    assert read(spark, f"{folder}/log", "reference") == [("closed",)]


def test_timeouts_fail_headers_and_queue_patches(spark):
    payments = table(spark, "payments", [header("A", interfacing="1", success="Y", out_type="OUTSTATUS"), header("B", interfacing="1", success="Y")])
    timeouts = spark.createDataFrame([("A", "T1"), ("A", "T2")], "reference string, trx_id string")
    folder = f"{run_folder(spark, 'test')}/run"
    history.record_timeouts(timeouts, payments, folder, NOW)
    assert read(spark, f"{folder}/payments", "reference", "success", "cutoff") == [("A", "N", "Y"), ("B", "Y", "N")]
    assert read(spark, f"{folder}/log", "reference", "status", "error_code") == [("A", "4", "EOD")]
    assert read(spark, f"{folder}/patch_queue", "db", "reference", "fails_original") == [("ERP_A", "A", True)]


def reply(seq, kind, key, entries, db="ERP_A"):
    return {"seq": seq, "db": db, "lookup_key": key, "kind": kind, "body": json.dumps(entries)}


def test_patches_become_one_document_per_erp_document(spark):
    lines = [{"docEntry": 7, "lineId": i, "outType": "OUT"} for i in range(2)] + [{"docEntry": 8, "lineId": 0, "outType": "OUT"}]
    replies = table(spark, "erp_replies", [reply(1, "lines", "A", lines), reply(2, "lines", "A", lines[:1], "ERP_B")])
    payments = table(spark, "payments", [header("A", interfacing="1", success="N"), header("A", interfacing="1", success="N", db="ERP_B")])
    documents = writeback.patch_documents(writeback.build_erp_patches(payments, replies))
    path = f"{run_folder(spark, 'test')}/outbox"
    for _ in range(2):
        dispatch.write_outbox(spark, documents, path)
    found = read(spark, path, "db", "doc_entry", F.size(F.from_json("payload", "struct<lines:array<struct<line_id:int>>>")["lines"]))
    assert found == [("ERP_A", 7, 2), ("ERP_A", 8, 1), ("ERP_B", 7, 1)]
    audited = writeback.audit_patches(payments, replies, NOW)
    for _ in range(2):
        writeback.append_audit(spark, audited, f"{path}-audit")
    assert read(spark, f"{path}-audit", "db", "doc_entry", "flag") == [("ERP_A", 7, "N")] * 2 + [("ERP_A", 8, "N"), ("ERP_B", 7, "N")]


def test_outgoing_payments_have_invoices_charge_and_a_document(spark):
    replies = table(spark, "erp_replies", [
        reply(1, "pay_header", "T1", [{"cardCode": "old", "amount": "1"}]),
        reply(2, "pay_header", "T1", {"0": {"cardCode": "V0", "amount": "1"}, "1": {"cardCode": "V1", "paymentNo": "9", "amount": "100.00"}}),
        reply(3, "ap_invoices", "T1", [{"docEntry": 5, "docType": "AP", "requestedTotal": "60"}, {"docEntry": 6, "docType": "APDP", "requestedTotal": "40"}]),
        reply(4, "cash_flow", "T1", [{"rowNo": 1, "cashFlowId": 3, "amount": "100"}, {"rowNo": 2, "cashFlowId": 3, "amount": "1"}]),
        reply(5, "pay_header", "T2", [{"cardCode": "V2", "amount": "1"}])])
    payments = table(spark, "payments", [header("A", trx_id="T1", bank_charge=Decimal(2)), header("B", trx_id="T1", bank_charge=Decimal(5))])
    outgoing = ledger.build_outgoing_payments(replies, payments, NOW)
    row, = outgoing.collect()
    assert (row.trx_id, row.card_code, row.payment_no, row.transfer_sum) == ("T1", "V1", "9", 105)
    assert [(i.doc_entry, i.invoice_type, i.line_num) for i in row.invoices] == [(5, "18", 0), (6, "204", 1)]
    assert [c.amount for c in row.cash_flow] == [105, 1]
    document, = ledger.payment_documents(outgoing).collect()
    assert json.loads(document.payload)["card_code"] == "V1"


def test_late_successes_become_receipts(spark, tmp_path):
    done = {"resultCode": "1", "valueAmount": "10.00"}
    events = table(spark, "gateway_events", [
        gateway(1, "callback", {"resultCode": "E1", "trxId": "T1", "customerReffNumber": "A"}, "2025-03-01T10:00:00"),
        gateway(2, "callback", {**done, "trxId": "T1", "customerReffNumber": "A"}, "2025-03-01T11:00:00"),
        gateway(3, "callback", {**done, "trxId": "T1", "customerReffNumber": "A"}, "2025-03-01T12:00:00"),
        gateway(4, "callback", {**done, "trxId": "T2", "customerReffNumber": "B"}, "2025-03-01T11:00:00")])
    events.write.parquet(f"{tmp_path}/events")
    stream = spark.readStream.schema(events.schema).parquet(f"{tmp_path}/events")
    log = table(spark, "payment_log", [])
    callbacks.late_callbacks(spark, stream, log, f"{tmp_path}/out")
    receipts = read_published(spark, f"{tmp_path}/out/late", "receipts", table(spark, "receipts", []))
    assert [(r.trx_id, r.reference, r.amount, r.flag) for r in receipts.collect()] == [("T1", "A", 10, "0")]


def sale(doc, row=1, **extra):
    return {"docnumber": doc, "rownumber": row, "itemcode": f"I{row}", "store": "ST1", "cardtype": "QPAY", "edc": "",
            "totalamount": Decimal(50), "discountvalue": Decimal(10), "rounding": Decimal(1), **extra}


def test_second_posting_of_a_batch_skips_every_document(spark):
    partners = table(spark, "partners", [{"card_code": "S-1", "u_whsstore": "ST1"}])
    rows = [sale("A"), sale("A", 2), sale("A", 2), sale("B"), sale("B", 2, remarks="other"), sale("C", store="?"), sale("D"), sale("E")]
    held = spark.createDataFrame([("invoice", "D"), ("invoice", "E"), ("journal", "E")], "kind string, doc_number string")
    root, nothing = run_folder(spark, "test"), spark.createDataFrame([], pos.ERRORS)
    runs = []
    for batch in (rows, rows, [sale("B"), sale("C", store="?")]):
        outcomes = pos.post_sales(table(spark, "pos_lines", batch), partners, held, root)
        run = latest_run(spark, root)
        runs.append((read(spark, f"{run}/invoices", "doc_number", F.size("lines")),
                     read(spark, f"{run}/journals", "doc_number", "account", F.col("debit").cast("int"), F.col("credit").cast("int")),
                     sorted(map(tuple, read_published(spark, root, "errors", nothing).collect()))))
    entry = lambda doc, total: [(doc, "B-WALLET", total, 0), (doc, "S-1", 0, total)]
    failed = [("B", "conflict"), ("C", "no_store")]
    assert runs == [([("A", 2)], entry("A", 91) + entry("D", 41), failed), ([], [], failed),
                    ([("B", 1)], entry("B", 41), [("C", "no_store")])]
    assert outcomes.count() == 2 and spark.read.parquet(f"{root}/archive").count() == 2 * len(rows) + 2


def test_extract_files_read_by_name_are_sorted(spark):
    partners = table(spark, "partners", [{"card_code": f"C{i * 7919 % 5000:04}", "update_date": dt.date(2025, 2, 1), "notes": "é\n" * 300,
                                          "addresses": []} for i in range(5000)])
    folder = f"{run_folder(spark, 'test')}/partners"
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        masterdata.exported(masterdata.partner_extract(partners), folder)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    files = sorted(Path(folder).glob("*.json"))
    codes = [json.loads(line)["card_code"] for f in files for line in f.read_text().splitlines()]
    assert len(files) > 1 and codes == sorted(codes) and len(codes) == 5000


def test_extracts_as_sql_functions(spark, sf_small):
    masterdata.register_table_functions(spark, sf_small)
    for name, call in (("partner_extract", "(DATE'2025-02-01')"), ("item_extract", "()"), ("store_extract", "(DATE'2025-02-01')")):
        job = JOBS[name](spark, sf_small, *["2025-02-01"] * ("DATE" in call))
        found = spark.sql(f"SELECT * FROM {name}{call}")
        assert found.columns == job.columns and found.exceptAll(job).isEmpty() and job.exceptAll(found).isEmpty()


@pytest.mark.parametrize("name", ["dispatch_tick", "apply_cutoff", "sweep_timeouts", "build_erp_patches",
                                  "build_outgoing_payments", "audit_patches"])
def test_jobs_return_what_they_stored(spark, sf_small, name):
    assert JOBS[name](spark, sf_small).count() > 0


def test_archive_deals_whole_log_rows_once(spark):
    row = lambda seq, reference, status="0", when="2025-01-05T00:00:00": {
        "seq": seq, "reference": reference, "status": status, "trans_ts": ts(when), "reason": f"row {seq}"}
    log, read_rows = counted(table(spark, "payment_log", [
        row(1, "A", "1", "2025-01-01T00:00:00"), row(2, "A"), row(2, "A"), row(3, "recent", when="2025-03-20T00:00:00"),
        row(4, "no receipt"), row(5, "open", "1"), row(None, "B"), row(6, None), row(7, "C"), row(7, "open", "1")]), "reason")
    receipts = table(spark, "receipts", [{"reference": r} for r in ("A", "A", "B", "C", "recent", "open", "unknown", None)])
    folder = run_folder(spark, "test")
    done = positions.archive_log(log, receipts, folder, "2025-04-01T00:00:00Z")
    assert sorted((r.reference, r.log_rows) for r in done.collect()) == [("A", 2), ("B", 1), ("C", 1)]
    # A seq given to two payments stands for one row.
    assert read(spark, f"{folder}/archived", "seq", "reference", "reason") == [
        (1, "A", "row 1"), (2, "A", "row 2"), (7, "C", "row 7"), (None, "B", "row None")]
    assert read(spark, f"{folder}/payment_log", "seq", "reference") == [
        (3, "recent"), (4, "no receipt"), (5, "open"), (6, None)]
    assert spark.read.parquet(f"{folder}/archived").columns == log.columns
    assert read_rows.value == 10
