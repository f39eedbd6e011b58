"""Small hand-built tables for tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from payrecon.schemas import TABLES

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name`` with its declared schema; missing columns are NULL."""
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def counted(rows, column: str):
    """The same rows, with a counter of how often their text ``column`` is read."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def see(value):
        seen.add(1)
        return value

    return rows.withColumn(column, F.udf(see, "string").asNondeterministic()(column)), seen


def submission(seq: int, reference: str | None, out_type: str | None = "OUT", details: int = 1,
               when: str = "2025-01-01T08:00:00", **extra) -> dict:
    body = {"paymentOutType": out_type, "paymentNo": "1", "trxId": "", "referency": reference,
            "vendor": "V1", "account": "111", "amount": "100.00", "transDate": "2025-01-01",
            "transTime": "08:00:00", "status": "1", "reason": "", "bankCharge": "5.00",
            "flagUdo": "N", "sourceAccount": "222", "transferType": "1", "clientId": "CLI-1",
            "db": "ERP_A", "chargingModelId": "OUR", "action": "PAYMENT",
            "details": [{"customerReferenceNumber": reference, "debitAmount": f"{100 + i}.005",
                         "remark1": f"r{i}"} for i in range(details)]}
    body.update(extra)
    body = {k: v for k, v in body.items() if v is not None}
    return {"seq": seq, "event_ts": ts(when), "body": json.dumps(body)}


def raw_submission(seq: int, text: str, when: str = "2025-01-01T08:00:00") -> dict:
    return {"seq": seq, "event_ts": ts(when), "body": text}


def gateway(seq: int, kind: str, body, when: str, reference: str | None = None) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return {"seq": seq, "event_ts": ts(when), "kind": kind, "reference": reference, "body": text}
