"""Declared schemas of the stored tables and of the raw JSON messages.

Nothing is inferred: every reader passes one of these schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
ERP_AMOUNT = T.DecimalType(21, 6)

S, L, I, D, TS, DBL, SH = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(),
                           T.TimestampType(), T.DoubleType(), T.ShortType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Transfer-instruction fields after the reference, in wire order (snake_case
# of the gateway's camelCase names).
INSTRUCTION_FIELDS = [
    "preferred_transfer_method_id", "debit_account", "credit_account", "charging_model_id",
    "default_currency_code", "debit_currency", "credit_currency", "charges_currency",
    "remark1", "remark2", "remark3", "remark4", "payment_method", "extended_payment_detail",
    "preferred_currency_deal_id", "destination_bank_code", "beneficiary_bank_name", "switcher",
    "beneficiary_bank_address1", "beneficiary_bank_address2", "beneficiary_bank_address3",
    "value_date", "debit_amount", "beneficiary_name", "beneficiary_email_address",
    "beneficiary_address1", "beneficiary_address2", "beneficiary_address3",
    "debit_account2", "debit_amount2", "debit_account3", "debit_amount3",
    "credit_account2", "credit_account3", "credit_account4",
    "instruction_code1", "instruction_remark1", "instruction_code2", "instruction_remark2",
    "instruction_code3", "instruction_remark3",
    "payment_remark1", "payment_remark2", "payment_remark3", "payment_remark4",
    "reserved_account1", "reserved_amount1", "reserved_account2", "reserved_amount2",
    "reserved_account3", "reserved_amount3",
] + [f"reserved_field{i}" for i in range(1, 21)]


def instruction_type(name: str) -> T.DataType:
    if name == "value_date":
        return D
    if name.startswith("debit_amount") or name.startswith("reserved_amount"):
        return MONEY
    return S


def camel(name: str) -> str:
    """snake_case column name to the camelCase wire name."""
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


# The instruction's own reference travels as customerReferenceNumber.
INSTRUCTION_REFERENCE_WIRE = "customerReferenceNumber"

PAYMENT_COLUMNS = [
    ("reference", S), ("out_type", S), ("payment_no", S), ("trx_id", S), ("vendor", S),
    ("account", S), ("amount", MONEY), ("trans_ts", TS), ("status", S), ("reason", S),
    ("bank_charge", MONEY), ("flag_udo", S), ("source_account", S), ("transfer_type", S),
    ("client_id", S), ("db", S), ("interfacing", S), ("success", S),
    ("charging_model_id", S), ("action", S), ("resend_count", I), ("cutoff", S),
]

LOG_COLUMNS = [
    ("seq", L), ("reference", S), ("out_type", S), ("payment_no", S), ("trx_id", S),
    ("vendor", S), ("account", S), ("amount", MONEY), ("trans_ts", TS), ("status", S),
    ("reason", S), ("bank_charge", MONEY), ("flag_udo", S), ("source_account", S),
    ("transfer_type", S), ("client_id", S), ("error_code", S),
]

RECEIPT_COLUMNS = [
    ("trx_id", S), ("result_code", S), ("message", S), ("error_message", S),
    ("debit_account", S), ("credit_account", S), ("currency", S), ("amount", MONEY),
    ("reference", S), ("flag", S), ("received_date", D),
]

CUTOFF_WINDOW = _struct(("transfer_type", S), ("open_hhmm", S), ("close_hhmm", S))
ADDRESS = _struct(("address", S), ("street", S), ("block", S), ("zip_code", S), ("city", S),
                  ("county", S), ("country", S), ("state", S))
STOCK = _struct(("whs_code", S), ("min_stock", DBL), ("max_stock", DBL))

POS_MONEY = {"subtotal", "discountpercent", "discountvalue", "discountcoupon", "taxpercent",
             "taxvalue", "additionalcost", "rounding", "grandtotal", "cash", "card",
             "extracharge", "voucher", "transfer", "giro", "changed", "totalpayment",
             "quantity", "sellingprice", "ddiscountpercent", "ddiscountvalue", "totalamount",
             "cogs"}
POS_DATES = {"transdate", "transferdate", "duedate", "deliverydate"}
# Point-of-sale line columns as delivered by the till export, in order.
POS_FIELDS = [
    "docnumber", "moduletype", "specialprice", "customercode", "employeecode", "transdate",
    "transtime", "remarks", "subtotal", "discountpercent", "discountvalue", "coupon",
    "discountcoupon", "taxpercent", "taxvalue", "additionalcost", "rounding", "grandtotal",
    "cash", "card", "extracharge", "voucher", "transfer", "giro", "changed", "totalpayment",
    "edc", "edcCode", "cardtype", "cardno", "cardholder", "bank", "transferdate", "girono",
    "duedate", "imei", "store", "tokenid", "rownumber", "itemcode", "quantity",
    "sellingprice", "ddiscountpercent", "ddiscountvalue", "totalamount", "taxdetail",
    "promotiontype", "promotionid", "remarks_d", "cogs", "promotionpoint", "point",
    "deliverydate", "specialpoint", "returType", "userid", "username", "top", "billto",
    "shipto", "sendtogether",
]


def _pos_type(name: str) -> T.DataType:
    if name in POS_MONEY:
        return MONEY
    if name in POS_DATES:
        return D
    if name == "rownumber":
        return I
    return S


TABLES: dict[str, T.StructType] = {
    "payments": _struct(*PAYMENT_COLUMNS),
    "payment_log": _struct(*LOG_COLUMNS),
    "receipts": _struct(*RECEIPT_COLUMNS),
    "instructions": _struct(("reference", S),
                            *[(n, instruction_type(n)) for n in INSTRUCTION_FIELDS]),
    "submissions": _struct(("seq", L), ("event_ts", TS), ("body", S)),
    "gateway_events": _struct(("seq", L), ("event_ts", TS), ("kind", S), ("reference", S),
                              ("body", S)),
    "send_failures": _struct(("seq", L), ("send_id", L), ("reference", S), ("attempt", I),
                             ("failed_ts", TS), ("cause", S)),
    "erp_documents": _struct(("doc_entry", L), ("kind", S), ("sale_ref", S), ("card_code", S),
                             ("doc_status", S), ("doc_total", MONEY), ("doc_date", D)),
    "erp_replies": _struct(("seq", L), ("received_ts", TS), ("db", S), ("lookup_key", S),
                           ("kind", S), ("body", S)),
    "tenants": _struct(("db", S), ("db_code", S), ("client_id", S), ("client_secret", S),
                       ("company_name", S), ("cutoff_windows", T.ArrayType(CUTOFF_WINDOW))),
    "pos_lines": _struct(*[(n, _pos_type(n)) for n in POS_FIELDS]),
    "partners": _struct(
        ("card_code", S), ("doc_entry", L), ("card_name", S), ("card_type", S),
        ("group_code", SH), ("phone1", S), ("cellular", S), ("fax", S), ("e_mail", S),
        ("cntct_prsn", S), ("notes", S), ("slp_code", I), ("alias_name", S),
        ("valid_for", S), ("frozen_for", S), ("ship_to_def", S), ("bill_to_def", S),
        ("group_num", SH), ("intrst_rate", ERP_AMOUNT), ("list_num", SH), ("free_text", S),
        ("user_sign", SH), ("update_date", D), ("u_whsstore", S),
        ("addresses", T.ArrayType(ADDRESS))),
    "item_master": _struct(
        ("item_code", S), ("code_bars", S), ("item_name", S), ("sal_unit_msr", S),
        ("user_text", S), ("create_date", D), ("update_date", D), ("avg_price", DBL),
        ("on_hand", DBL), ("vat_group_sa", S), ("valid_for", S), ("item_type", S),
        ("stock", T.ArrayType(STOCK))),
    "tax_groups": _struct(("code", S), ("rate", DBL)),
}

# ---- raw JSON message bodies (all scalars read as text, converted later) ----

INSTRUCTION_WIRE = T.StructType(
    [T.StructField(INSTRUCTION_REFERENCE_WIRE, S)]
    + [T.StructField(camel(n), S) for n in INSTRUCTION_FIELDS])

SUBMISSION_BODY = T.StructType(
    [T.StructField(n, S) for n in (
        "paymentOutType", "paymentNo", "trxId", "referency", "vendor", "account", "amount",
        "transDate", "transTime", "status", "reason", "bankCharge", "flagUdo",
        "sourceAccount", "transferType", "clientId", "db", "chargingModelId", "action")]
    + [T.StructField("details", T.ArrayType(INSTRUCTION_WIRE))])

GATEWAY_BODY = T.StructType(
    [T.StructField(n, S) for n in (
        "resultCode", "message", "errorCode", "trxId", "errorMessage", "debitAccount",
        "creditAccount", "valueCurrency", "valueAmount", "customerReffNumber", "referency")]
    + [T.StructField("data", _struct(("trxId", S)))])

# ERP lookup result-set entries, per reply kind.
ERP_ENTRY = {
    "total": _struct(("reference", S), ("totalAmount", S)),
    "lines": _struct(("docEntry", L), ("lineId", I), ("trxId", S), ("outType", S),
                     ("processType", S), ("paymentMeans", S), ("bankPaymentMeans", S),
                     ("sourcePayment", S)),
    "pay_header": _struct(("series", S), ("cardCode", S), ("paymentNo", S), ("account", S),
                          ("amount", S)),
    "ap_invoices": _struct(("docEntry", L), ("docType", S), ("requestedTotal", S),
                           ("installment", I)),
    "cash_flow": _struct(("rowNo", I), ("cashFlowId", I), ("amount", S)),
}
