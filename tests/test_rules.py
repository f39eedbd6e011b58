"""Edge cases of the column rules, on rows built by the tests (all made up)."""

from decimal import Decimal

from pyspark.sql import functions as F

from payrecon.functions.text import reference_parts
from payrecon.plans.dispatch import check_cutoff
from payrecon.plans.gateway import apply_callbacks
from payrecon.plans.history import sweep_timeouts
from tests.builders import gateway, table, ts


def windows(*w):
    return [{"transfer_type": t, "open_hhmm": o, "close_hhmm": c} for t, o, c in w]


def test_cutoff_windows_are_open_inclusive_close_exclusive(spark):
    tenants = table(spark, "tenants", [
        {"db": "A", "cutoff_windows": windows(("1", "0800", "1200"), ("1", "1300", "2400"))},
        {"db": "B", "cutoff_windows": None}])
    payments = table(spark, "payments", [{"reference": "r", "db": d, "transfer_type": t}
                                         for d, t in [("A", "1"), ("A", "2"), ("B", "1"),
                                                      ("C", "1"), ("a", "1"), (None, "1")]])

    def closed(at):
        return {(r.db, r.transfer_type): r.closed
                for r in check_cutoff(payments, tenants, at).collect()}

    assert closed("2025-04-01T08:00:00Z")[("A", "1")] is False
    assert closed("2025-04-01T11:59:59Z")[("A", "1")] is False
    assert closed("2025-04-01T12:00:00Z")[("A", "1")] is True
    assert closed("2025-04-01T23:59:00Z")[("A", "1")] is False
    at_night = closed("2025-04-01T07:59:00Z")
    assert at_night[("A", "1")] is True
    for unknown in [("A", "2"), ("B", "1"), ("C", "1"), ("a", "1"), (None, "1")]:
        assert at_night[unknown] is None


def test_reference_parts(spark):
    refs = ["OUT/7/1202", "OUT/7/101", "OUT/7/801", "OUT/7/12", "OUT/7", "OUT/7/1x01",
            "OUT/7/0903", "X", ""]
    df = spark.createDataFrame([(r,) for r in refs], "reference string")
    t, d, line = reference_parts(F.col("reference"))
    got = {r.reference: (r.t, r.d, r.line) for r in
           df.select("reference", t.alias("t"), d.alias("d"), line.alias("line")).collect()}
    assert got["OUT/7/1202"] == ("OUT", "7", 12)
    assert got["OUT/7/101"] == ("OUT", "7", 1)
    assert got["OUT/7/801"] == ("OUT", "7", 8)
    assert got["OUT/7/12"] == ("OUT", "7", None)
    assert got["OUT/7"] == ("OUT", "7", None)
    assert got["OUT/7/1x01"] == ("OUT", "7", None)
    assert got["OUT/7/0903"] == ("OUT", "7", None)
    assert got["X"] == ("X", None, None)


def test_callback_outcomes(spark):
    ok = {"trxId": "T1", "resultCode": "1", "valueAmount": "10.00", "customerReffNumber": "R1"}
    events = table(spark, "gateway_events", [
        gateway(1, "callback", {**ok, "resultCode": 1}, "2025-01-01T10:00:00"),
        gateway(2, "callback", ok, "2025-01-01T10:01:00"),
        gateway(3, "callback", {**ok, "trxId": "T2", "resultCode": "E101"}, "2025-01-01T10:02:00"),
        gateway(4, "callback", {**ok, "trxId": "T3"}, "2025-01-01T10:03:00"),
        gateway(5, "callback", '{"trxId": "T9", "resultCode"', "2025-01-01T10:04:00"),
        gateway(6, "callback", {"resultCode": "1", "customerReffNumber": "R9"},
                "2025-01-01T10:05:00")])
    payments = table(spark, "payments", [{"reference": "R1"}])
    receipts = table(spark, "receipts", [{"trx_id": "T3", "reference": "R1"}])
    got = {r.seq: (r.trx_id, r.result_code, r.has_header, r.outcome)
           for r in apply_callbacks(events, payments, receipts).collect()}
    assert got == {1: ("T1", "1", True, "receipt"), 2: ("T1", "1", True, "repeat"),
                   3: ("T2", "E101", True, "failed"), 4: ("T3", "1", True, "repeat"),
                   6: ("", "1", False, "receipt")}


def test_sweep_boundary_and_exemptions(spark):
    as_of = "2025-04-01T00:20:00Z"
    log = table(spark, "payment_log", [
        {"seq": 1, "reference": "A", "trx_id": "a", "status": "2",
         "trans_ts": ts("2025-04-01T00:00:00")},                      # exactly 20 minutes old
        {"seq": 2, "reference": "B", "trx_id": None, "status": "2",
         "trans_ts": ts("2025-04-01T00:00:01")},                      # too recent
        {"seq": 3, "reference": "C", "trx_id": "c", "status": "2",
         "trans_ts": ts("2025-03-31T00:00:00")},
        {"seq": 4, "reference": "C", "trx_id": "c", "status": "4",
         "trans_ts": ts("2025-03-30T00:00:00")},                      # failed before: exempt
        {"seq": 5, "reference": "D", "trx_id": "d", "status": "2",
         "trans_ts": ts("2025-03-31T00:00:00")},
        {"seq": 6, "reference": "D", "trx_id": "d", "status": "0",
         "trans_ts": ts("2025-03-31T00:05:00")}])                     # paid, no receipt
    payments = table(spark, "payments", [{"reference": r, "interfacing": "1"}
                                         for r in "ABCD"])
    receipts = table(spark, "receipts", [{"trx_id": "x", "reference": None}])
    default = {r.reference for r in sweep_timeouts(payments, log, receipts, as_of).collect()}
    assert default == {"A", "D"}
    per_attempt = {r.reference for r in
                   sweep_timeouts(payments, log, receipts, as_of, per_attempt=True).collect()}
    assert per_attempt == {"A", "C"}
    ages = {r.reference: r.age_minutes for r in
            sweep_timeouts(payments, log, receipts, as_of).collect()}
    assert ages["A"] == 20.0


def test_extract_rows_come_in_card_code_order(spark, sf_mid):
    from payrecon.catalog import JOBS
    for name in ("partner_extract", "sort_output"):
        codes = [r.card_code for r in JOBS[name](spark, sf_mid).collect()]
        present = [c for c in codes if c is not None]
        assert present == sorted(present), name
        assert codes[:len(present)] == present, name


def test_route_order_of_checks(spark):
    from payrecon.plans.dispatch import route_dispatch
    tenants = table(spark, "tenants", [
        {"db": "A", "cutoff_windows": windows(("1", "0000", "2400"), ("2", "0800", "0900"))}])
    base = {"interfacing": "0", "transfer_type": "1", "db": "A"}
    payments = table(spark, "payments", [
        {**base, "reference": "hold", "transfer_type": "3"},
        {**base, "reference": "cut", "transfer_type": "2"},
        {**base, "reference": "noins"},
        {**base, "reference": "diff"},
        {**base, "reference": "nototal"},
        {**base, "reference": "send"},
        {**base, "reference": "nolog"},
        {**base, "reference": "done", "interfacing": "1"}])
    log = table(spark, "payment_log", [{"seq": i, "reference": r, "status": "1",
                                        "trans_ts": ts("2025-03-01T00:00:00")}
                                       for i, r in enumerate(["hold", "cut", "noins", "diff",
                                                              "nototal", "send", "done"])])
    instructions = table(spark, "instructions", [
        {"reference": "diff", "debit_amount": Decimal("10.00")},
        {"reference": "nototal", "debit_amount": Decimal("10.00")},
        {"reference": "send", "debit_amount": Decimal("9.00")},
        {"reference": "send", "debit_amount": Decimal("10.00")}])
    replies = table(spark, "erp_replies", [
        {"seq": 1, "db": "A", "lookup_key": "diff", "kind": "total",
         "body": '[{"totalAmount": "10.004000"}]', "received_ts": ts("2025-03-01T00:00:00")},
        {"seq": 2, "db": "A", "lookup_key": "send", "kind": "total",
         "body": '{"0": {"totalAmount": "1.000000"}, "1": {"totalAmount": "10.000000"}}',
         "received_ts": ts("2025-03-01T00:00:00")},
        {"seq": 3, "db": "B", "lookup_key": "nototal", "kind": "total",
         "body": '[{"totalAmount": "10.000000"}]', "received_ts": ts("2025-03-01T00:00:00")}])
    routes = {r.reference: r.route for r in route_dispatch(
        payments, log, instructions, tenants, replies, "2025-04-01T10:00:00Z").collect()}
    assert routes == {"hold": "hold", "cut": "cutoff", "noins": "no_instruction",
                      "diff": "mismatch", "nototal": "mismatch", "send": "send"}


def test_tender_rules(spark):
    from payrecon.plans.pos import resolve_tender
    partners = spark.createDataFrame(
        [("B-CASH2", "Kas CASH ON HAND"), ("B-CASH1", "CASH ON HAND toko"), ("B-NUSA", "EDC NUSA"),
         ("B-NUSA0", "Settlement EDC NUSA"), ("B-low", "edc nusa")],
        "card_code string, card_name string")
    keys = spark.createDataFrame(
        [("d1", "Tunai", ""), ("d2", "Tunai", "  "), ("d3", "QPAY", "EDC NUSA"),
         ("d4", "Debit", "EDC NUSA"), ("d5", "Debit", ""), ("d6", "Tunai", "EDC NUSA"),
         ("d7", "Debit", "EDC NONE"), ("d8", "tunai", None)],
        "docnumber string, cardtype string, edc string")
    got = {r.docnumber: (r.rule, r.tender_account)
           for r in resolve_tender(keys, partners).collect()}
    assert got == {"d1": ("cash", "B-CASH1"), "d2": ("cash", "B-CASH1"),
                   "d3": ("wallet", "B-WALLET"), "d4": ("terminal", "B-NUSA"),
                   "d5": ("unresolved", None), "d6": ("terminal", "B-NUSA"),
                   "d7": ("terminal", None), "d8": ("unresolved", None)}
