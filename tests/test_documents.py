"""Documents and postings: payload round trips, idempotent outbox, balanced journals."""

import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from payrecon.plans.dispatch import outbox_documents, write_outbox
from payrecon.plans.pos import build_journals, maintain_errors, sale_outcomes
from payrecon.schemas import INSTRUCTION_FIELDS, camel
from payrecon.sources.tables import read_table
from payrecon.catalog import JOBS


def test_encoded_payload_parses_back_to_the_row(spark, sf_small):
    rows = read_table(spark, sf_small, "instructions").collect()
    payloads = JOBS["encode_payload"](spark, sf_small).collect()
    assert len(rows) == len(payloads)
    by_ref = {}
    for r in rows:
        by_ref.setdefault(r.reference, []).append(r)
    for p in payloads:
        doc = json.loads(p.payload)
        assert len(doc) == 1 + len(INSTRUCTION_FIELDS)
        assert doc["customerReferenceNumber"] == p.reference

        def same(row):
            for name in INSTRUCTION_FIELDS:
                want, got = getattr(row, name), doc[camel(name)]
                if want is None:
                    if got is not None:
                        return False
                elif isinstance(want, Decimal):
                    if Decimal(str(got)) != want:
                        return False
                elif str(want) != str(got):
                    return False
            return True

        assert any(same(r) for r in by_ref[p.reference])


def test_outbox_rewrite_adds_nothing(spark, sf_small):
    docs = outbox_documents(read_table(spark, sf_small, "payments"),
                            read_table(spark, sf_small, "instructions"))
    path = f"{tempfile.mkdtemp(prefix='outbox-')}/outbox"
    first = write_outbox(spark, docs, path).count()
    again = write_outbox(spark, docs, path).count()
    assert first == again == docs.count()
    key = docs.select("idempotency_key", "reference", "resend_count").first()
    import hashlib
    want = hashlib.sha256(f"gateway|{key.reference}|{key.resend_count}".encode()).hexdigest()
    assert key.idempotency_key == want


def test_journals_balance_and_errors_are_stable(spark, sf_mid):
    lines = read_table(spark, sf_mid, "pos_lines")
    partners = read_table(spark, sf_mid, "partners")
    journals = build_journals(lines, partners)
    sums = journals.groupBy("doc_number").agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"),
                                             F.count(F.lit(1)).alias("n"))
    assert sums.where((F.col("d") != F.col("c")) | (F.col("n") != 2)).count() == 0
    outcomes = sale_outcomes(lines, partners)
    empty = spark.createDataFrame([], "doc_number string, reason string")
    once = maintain_errors(empty, outcomes)
    twice = maintain_errors(once, outcomes)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_duplicated_lines_do_not_change_totals(spark, sf_small):
    lines = read_table(spark, sf_small, "pos_lines")
    partners = read_table(spark, sf_small, "partners")
    base = {r.docnumber: r.invoice_total for r in sale_outcomes(lines, partners).collect()}
    doubled = {r.docnumber: r.invoice_total
               for r in sale_outcomes(lines.unionByName(lines), partners).collect()}
    assert base == doubled
