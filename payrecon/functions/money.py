"""Money parsing: amounts arrive as JSON text or JSON numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrecon.schemas import ERP_AMOUNT, MONEY

_EXPONENT = r"^[+-]?[0-9]*\.?[0-9]+[eE][+-]?[0-9]+$"


def plain_number_text(raw: Column) -> Column:
    """JSON numbers from the parser may come back in E-notation
    (``1.23456789E7``); render those as plain decimals (``12345678.9``).
    Other text is kept as sent."""
    plain = raw.try_cast("decimal(38,12)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(raw.rlike(_EXPONENT), plain).otherwise(raw)


def to_money(raw: Column) -> Column:
    """Text or number to decimal(18,2), halves rounded away from zero;
    unparsable text gives NULL."""
    return F.trim(raw).try_cast(MONEY)


def to_erp_amount(raw: Column) -> Column:
    """ERP totals carry six decimals."""
    return F.trim(raw).try_cast(ERP_AMOUNT)
