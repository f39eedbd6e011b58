"""Sketch-based reports stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from payrecon.plans.reports import acceptance_latencies, approx_distinct_vendors, \
    callback_latency_quantiles
from payrecon.sources.tables import read_table


def test_latency_quantiles_rank_error(spark, sf_mid):
    log = read_table(spark, sf_mid, "payment_log")
    payments = read_table(spark, sf_mid, "payments", ["reference", "db"])
    got = {r.db: r for r in callback_latency_quantiles(log, payments).collect()}
    tenant = payments.groupBy("reference").agg(F.min("db").alias("db"))
    lat = acceptance_latencies(log).join(tenant, "reference", "left").collect()
    by_db = {}
    for r in lat:
        by_db.setdefault(r.db, []).append(r.latency)
    for db, values in by_db.items():
        values.sort()
        n = len(values)
        assert got[db].pairs == n
        for q, est in ((0.5, got[db].p50), (0.9, got[db].p90), (0.99, got[db].p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - est) < 1e-9]
            assert ranks, (db, q)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (db, q)


def test_distinct_vendor_estimate_error(spark, sf_mid):
    payments = read_table(spark, sf_mid, "payments", ["db", "vendor", "trans_ts"])
    est = {(r.db, r.month): (r.rows, r.vendors) for r in approx_distinct_vendors(payments).collect()}
    exact = (payments.where(F.col("trans_ts").isNotNull())
             .groupBy("db", F.date_format("trans_ts", "yyyy-MM").alias("month"))
             .agg(F.count_distinct(F.when(F.lower(F.trim("vendor")) != "",
                                          F.lower(F.trim("vendor")))).alias("v"))).collect()
    within = 0
    for r in exact:
        rows, v = est[(r.db, r.month)]
        assert v <= rows
        within += abs(v - r.v) <= 0.03 * max(r.v, 1)
    assert within >= 0.95 * len(exact)
