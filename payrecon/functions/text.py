"""Text built for the ERP and the gateway."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TEXT = 1000


def cut_text(text: Column, limit: int = MAX_TEXT) -> Column:
    """First ``limit`` characters (code points)."""
    return F.substring(text, 1, limit)


def status_remark(payment_no: Column, reason: Column) -> Column:
    """'Payment <no> - <reason>', cut to 1,000 characters; NULL if a part is NULL."""
    return cut_text(F.concat(F.lit("Payment "), payment_no, F.lit(" - "), reason))


def line_label(out_type: Column, payment_no: Column) -> Column:
    """'H2H' for a first send, else '<payment no> - Open'."""
    return F.when(out_type == "OUT", F.lit("H2H")).otherwise(
        F.concat(payment_no, F.lit(" - Open")))


def reference_parts(reference: Column) -> tuple[Column, Column, Column]:
    """Split 'TYPE/DOC/<line><width>' into type, document number and line.

    The last two digits of the third part give the width of the line number,
    which is the leading part: 'OUT/7/1202' is document 7, line 12.
    """
    parts = F.split(reference, "/")
    ref_type = F.try_element_at(parts, F.lit(1))
    doc_num = F.try_element_at(parts, F.lit(2))
    third = F.try_element_at(parts, F.lit(3))
    width = F.right(third, F.lit(2)).try_cast("int")
    fits = (third.rlike("^[0-9]{3,}$") & (width >= 1) & (width <= F.length(third) - 2))
    line = F.when(fits, third.substr(F.lit(1), width).try_cast("int"))
    return ref_type, doc_num, line
