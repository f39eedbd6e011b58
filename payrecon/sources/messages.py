"""Parsing raw JSON traffic with declared schemas.

Submissions from the ERP, gateway responses and callbacks, operator requests,
and ERP lookup result sets all arrive as JSON text.  A body counts as valid
only when it is a JSON object; everything else is kept with ``valid`` false
so callers can route it to a reject table instead of dropping it silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrecon.functions.money import plain_number_text, to_erp_amount, to_money
from payrecon.functions.times import join_date_time
from payrecon.schemas import (ERP_ENTRY, GATEWAY_BODY, INSTRUCTION_FIELDS, INSTRUCTION_WIRE,
                              SUBMISSION_BODY, camel, instruction_type)


def is_json_object(body: Column) -> Column:
    """True when the text parses as a JSON object (not an array, scalar or truncated text)."""
    return F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))


def is_text_field(body: Column, name: str) -> Column:
    """Whether a JSON object's field holds text, and not a number or nothing."""
    field = F.try_variant_get(F.try_parse_json(body), f"$.{name}", "variant")
    return F.coalesce(F.schema_of_variant(field) == "STRING", F.lit(False))


def parse_object(body: Column, schema: T.StructType) -> Column:
    """The parsed struct when the body is a JSON object, else NULL."""
    return F.when(is_json_object(body), F.from_json(body, schema))


# ---------------------------------------------------------------- submissions

def submission_bodies(submissions: DataFrame) -> DataFrame:
    """seq, event_ts, valid and the parsed body ``b`` (NULL when not valid).
    Submissions that are already parsed stay as they are."""
    if "b" in submissions.columns:
        return submissions
    return submissions.select(
        "seq", "event_ts", is_json_object(F.col("body")).alias("valid"),
        parse_object(F.col("body"), SUBMISSION_BODY).alias("b"))


def details_count(details: Column) -> Column:
    """Number of detail elements; absent (or not an array) gives 0."""
    return F.greatest(F.coalesce(F.size(details), F.lit(0)), F.lit(0)).cast("int")


def last_element(details: Column) -> Column:
    """Last element of ``details[]``; NULL when empty or absent."""
    return F.try_element_at(details, F.lit(-1))


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Typed header fields and instruction-detail facts per submission."""
    b = F.col("b")
    last = last_element(b["details"])
    return submission_bodies(submissions).select(
        "seq", "event_ts", "valid",
        b["referency"].alias("reference"), b["paymentOutType"].alias("out_type"),
        b["paymentNo"].alias("payment_no"), b["vendor"].alias("vendor"),
        b["account"].alias("account"), b["db"].alias("db"),
        b["transferType"].alias("transfer_type"), b["clientId"].alias("client_id"),
        b["action"].alias("action"),
        to_money(b["amount"]).alias("amount"), to_money(b["bankCharge"]).alias("bank_charge"),
        join_date_time(b["transDate"], b["transTime"]).alias("trans_ts"),
        details_count(b["details"]).alias("details_count"),
        to_money(last["debitAmount"]).alias("last_debit_amount"))


def admissible(parsed: DataFrame) -> Column:
    """A JSON-object body with a non-empty referency."""
    return F.col("valid") & F.coalesce(F.col("b.referency") != "", F.lit(False))


def header_fields(b: Column) -> list[Column]:
    """Payment header columns from a parsed submission body."""
    return [
        b["referency"].alias("reference"), b["paymentOutType"].alias("out_type"),
        b["paymentNo"].alias("payment_no"), F.coalesce(b["trxId"], F.lit("")).alias("trx_id"),
        b["vendor"].alias("vendor"), b["account"].alias("account"),
        to_money(b["amount"]).alias("amount"),
        join_date_time(b["transDate"], b["transTime"]).alias("trans_ts"),
        b["status"].alias("status"), b["reason"].alias("reason"),
        to_money(b["bankCharge"]).alias("bank_charge"), b["flagUdo"].alias("flag_udo"),
        b["sourceAccount"].alias("source_account"), b["transferType"].alias("transfer_type"),
        b["clientId"].alias("client_id"), b["db"].alias("db"),
    ]


def instruction_from_detail(detail: Column) -> list[Column]:
    """The 72 instruction columns from one wire-format detail element."""
    cols = [detail["customerReferenceNumber"].alias("reference")]
    for name in INSTRUCTION_FIELDS:
        raw = detail[camel(name)]
        kind = instruction_type(name)
        if isinstance(kind, T.DecimalType):
            value = to_money(raw)
        elif isinstance(kind, T.DateType):
            value = F.try_to_date(raw, "yyyy-MM-dd")
        else:
            value = raw
        cols.append(value.alias(name))
    return cols


def raw_amount_text(raw: Column) -> Column:
    """A JSON number in plain decimal form."""
    return plain_number_text(raw)


# ---------------------------------------------------------------- gateway

def gateway_bodies(events: DataFrame) -> DataFrame:
    """Gateway events with ``valid`` and the parsed body ``g``."""
    return events.select(
        "seq", "event_ts", "kind", F.col("reference").alias("ref_column"),
        is_json_object(F.col("body")).alias("valid"),
        parse_object(F.col("body"), GATEWAY_BODY).alias("g"))


def parse_gateway_messages(events: DataFrame) -> DataFrame:
    """One typed row per gateway event (response, callback, close, verify, flag)."""
    g = F.col("g")
    kind = F.col("kind")
    trx = F.when(kind == "response", g["data"]["trxId"]).otherwise(g["trxId"])
    reference = (F.when(kind == "response", F.col("ref_column"))
                 .when(kind == "callback", g["customerReffNumber"])
                 .when(kind == "close", g["referency"]))
    error = (F.when(kind == "response", g["errorCode"])
             .when((kind == "callback") & (g["resultCode"] != "1"), g["resultCode"]))
    valid = F.col("valid")
    return gateway_bodies(events).select(
        "seq", "kind", "event_ts", "valid",
        F.when(valid, trx).alias("trx_id"),
        F.when(valid, reference).alias("reference"),
        g["resultCode"].alias("result_code"),
        F.when(valid, error).alias("error_code"),
        to_money(g["valueAmount"]).alias("amount"))


def callbacks(events: DataFrame) -> DataFrame:
    """Parsed callback events: seq, event_ts, trx_id ('' when absent), reference,
    result_code, amount, message."""
    g = F.col("g")
    return (gateway_bodies(events.where(F.col("kind") == "callback"))
            .where(F.col("valid"))
            .select("seq", "event_ts",
                    F.coalesce(g["trxId"], F.lit("")).alias("trx_id"),
                    g["customerReffNumber"].alias("reference"),
                    g["resultCode"].alias("result_code"),
                    to_money(g["valueAmount"]).alias("amount"),
                    g["message"].alias("message"),
                    g["errorMessage"].alias("error_message"),
                    g["debitAccount"].alias("debit_account"),
                    g["creditAccount"].alias("credit_account"),
                    g["valueCurrency"].alias("currency")))


def success_callbacks(events: DataFrame) -> DataFrame:
    """Callbacks reporting payment (result code '1') with a non-empty id."""
    return callbacks(events).where((F.col("result_code") == "1") & (F.col("trx_id") != ""))


def responses(events: DataFrame) -> DataFrame:
    """Parsed send responses: seq, event_ts, reference, result_code, trx_id
    (absent as NULL), error_code, message."""
    g = F.col("g")
    return (gateway_bodies(events.where(F.col("kind") == "response"))
            .where(F.col("valid"))
            .select("seq", "event_ts", F.col("ref_column").alias("reference"),
                    g["resultCode"].alias("result_code"), g["data"]["trxId"].alias("trx_id"),
                    g["errorCode"].alias("error_code"), g["message"].alias("message")))


def requests(events: DataFrame, kind: str) -> DataFrame:
    """Operator requests of one kind ('close', 'verify', 'flag') with a parsable body:
    seq, event_ts, trx_id and reference (referency)."""
    g = F.col("g")
    return (gateway_bodies(events.where(F.col("kind") == kind))
            .where(F.col("valid"))
            .select("seq", "event_ts", g["trxId"].alias("trx_id"),
                    g["referency"].alias("reference")))


# ---------------------------------------------------------------- ERP result sets

def result_set(body: Column, entry_type: T.DataType) -> Column:
    """Entries of a result set sent as a JSON array or as an object keyed by
    row number, as ``array<struct<pos:int, e:entry>>`` ordered by position."""
    as_array = F.from_json(body, T.ArrayType(entry_type))
    as_map = F.from_json(body, T.MapType(T.StringType(), entry_type))
    from_array = F.transform(as_array, lambda e, i: F.struct(i.cast("int").alias("pos"),
                                                              e.alias("e")))
    from_map = F.array_sort(F.transform(
        F.map_entries(as_map),
        lambda kv: F.struct(kv["key"].try_cast("int").alias("pos"), kv["value"].alias("e"))))
    text = F.ltrim(body)
    return (F.when(text.startswith("["), from_array)
            .when(text.startswith("{"), from_map))


def latest_replies(replies: DataFrame, kind: str) -> DataFrame:
    """Per (db, lookup_key) the highest-seq reply of ``kind``: db, lookup_key,
    seq, body, replies (how many replies of that kind the pair has).

    A max over a struct keeps one body per group on the map side, so a
    frequently re-asked key does not ship all its bodies through the shuffle.
    """
    latest = F.max(F.struct("seq", "body"))
    return (replies.where(F.col("kind") == kind)
            .groupBy("db", "lookup_key")
            .agg(latest.alias("r"), F.count(F.lit(1)).alias("replies"))
            .select("db", "lookup_key", F.col("r.seq").alias("seq"),
                    F.col("r.body").alias("body"), "replies"))


def reply_entries(replies: DataFrame, kind: str) -> DataFrame:
    """One row per entry of the latest reply of ``kind`` per (db, lookup_key):
    db, lookup_key, pos, position (1-based order), entry fields as ``e``."""
    latest = latest_replies(replies, kind)
    entries = result_set(F.col("body"), ERP_ENTRY[kind])
    return (latest.select("db", "lookup_key", "replies",
                          F.posexplode(entries).alias("idx", "x"))
            .select("db", "lookup_key", "replies", F.col("x.pos").alias("pos"),
                    (F.col("idx") + 1).cast("int").alias("position"), F.col("x.e").alias("e")))


def last_totals(replies: DataFrame, by_db: bool = True) -> DataFrame:
    """The ERP-approved total per (db, reference): the last entry of the
    latest 'total' reply, as decimal(21,6).  With ``by_db`` false the latest
    reply across all tenants counts.  Columns: [db,] reference, erp_total,
    entries, replies."""
    keys = ["db", "lookup_key"] if by_db else ["lookup_key"]
    latest = F.max(F.struct("seq", "body"))
    grouped = (replies.where(F.col("kind") == "total").groupBy(*keys)
               .agg(latest.alias("r"), F.count(F.lit(1)).alias("replies")))
    entries = result_set(F.col("r.body"), ERP_ENTRY["total"])
    out = grouped.select(*keys, "replies", entries.alias("entries"))
    last = F.try_element_at(F.col("entries"), F.lit(-1))
    return out.select(*[c for c in keys if c != "lookup_key"],
                      F.col("lookup_key").alias("reference"),
                      to_erp_amount(last["e"]["totalAmount"]).alias("erp_total"),
                      F.size("entries").cast("int").alias("entries"), "replies")


def flatten_result_sets(replies: DataFrame) -> DataFrame:
    """One row per entry of every ERP reply body, the entry as compact JSON text
    with its fields in their original order."""
    raw = result_set(F.col("body"), T.StringType())
    return (replies.select("seq", "db", "lookup_key", "kind", F.explode(raw).alias("x"))
            .select("seq", "db", "lookup_key", "kind", F.col("x.pos").alias("pos"),
                    F.col("x.e").alias("entry")))


def latest_result_sets(replies: DataFrame, kind: str) -> DataFrame:
    """Per (db, lookup_key) the entries of the latest reply of ``kind`` as one
    ordered array ``entries`` of ``struct<pos, e>``; nested documents are
    built from it with array functions, without exploding and regrouping."""
    latest = latest_replies(replies, kind)
    return latest.select("db", "lookup_key", "replies",
                         result_set(F.col("body"), ERP_ENTRY[kind]).alias("entries"))
