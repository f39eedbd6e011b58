"""Payments asked for twice, on requests made up for the tests."""

from decimal import Decimal

from payrecon.plans.reports import double_payments
from tests.builders import raw_submission, submission, table, ts


def payment(reference, when, vendor="V1", account="111", amount="10.00"):
    return {"reference": reference, "vendor": vendor, "account": account, "trans_ts": ts(when) if when else None,
            "amount": Decimal(amount) if amount else None}


def found(spark, payments, submissions=(), receipts=(), **options):
    rows = double_payments(table(spark, "payments", payments), table(spark, "submissions", list(submissions)),
                           table(spark, "receipts", [{"reference": r} for r in receipts]), **options).collect()
    return sorted((r.vendor, r.first_ts.day, r.last_ts.day, r.payments, r.paid, str(r.excess)) for r in rows)


def test_groups_end_after_a_gap(spark):
    payments = [payment("A", "2025-01-01T12:00:00"), payment("B", "2025-01-31T12:00:00", " v1 "),
                payment("C", "2025-03-02T12:00:01"), payment("D", "2025-03-03T00:00:00"),
                payment("E", "2025-06-01T00:00:00")]
    assert found(spark, payments, receipts=["A", "A", "D", "C"]) == [
        ("v1", 1, 31, 2, 1, "10.00"), ("v1", 2, 3, 2, 2, "10.00")]
    assert found(spark, payments, days=1) == [("v1", 2, 3, 2, 0, "10.00")]


def test_resends_blanks_and_other_amounts_make_no_group(spark):
    when = "2025-01-01T12:00:00"
    payments = [payment("A", when), payment("A", "2025-01-02T12:00:00"), payment("B", when, amount="10.01"),
                payment("C", when, account="112"), payment(" ", when), payment(None, when), payment("D", None),
                payment("E", when, vendor=""), payment("F", when, account=None), payment("G", when, amount=None)]
    assert found(spark, payments, [raw_submission(1, '{"referency": "H"'), raw_submission(2, "[]")]) == []
    assert found(spark, []) == []


def test_submissions_count_and_long_series_stay_whole(spark):
    sent = [submission(i, f"S{i % 400}", amount=10 if i % 2 else "9.995", when=f"2025-01-{1 + i % 28:02}T08:00:00")
            for i in range(1200)]
    assert found(spark, [payment("P", "2025-01-05T00:00:00")], sent, ["S3", "none"]) == [
        ("v1", 1, 28, 401, 1, "4000.00")]


def test_requests_are_shuffled_by_reference_only_to_count_them(spark):
    rows = double_payments(*[table(spark, name, []) for name in ("payments", "submissions", "receipts")])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(vendor" in line]
    assert ["first_ts#" in line for line in shuffles if "reference#" in line] == [True]


def test_repeated_requests_of_a_day_count_once(spark):
    payments = [payment("A", f"2025-01-01T{hour:02}:00:00") for hour in (9, 12, 12, 23)] + [
        payment("B", "2025-01-31T23:00:00"), payment("B", "2025-01-31T23:00:00")]
    assert found(spark, payments, [submission(1, "A", amount="10.00", when="2025-01-01T10:00:00")], ["B", "B", None]) == [
        ("v1", 1, 31, 2, 1, "10.00")]
