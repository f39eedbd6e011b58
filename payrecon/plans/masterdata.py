"""ERP master-data extracts: changed partners with addresses, the item
catalogue per warehouse with tax rates, and the store list; also exposed as
parameterised SQL table functions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.functions.text import cut_text
from payrecon.schemas import ADDRESS
from payrecon.session import run_folder
from payrecon.sources.tables import read_table

DEFAULT_SINCE = "2025-01-01"
ADDRESS_FIELDS = [f.name for f in ADDRESS.fields]


def _date(value) -> F.Column:
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.lit(str(value)).cast("date")


def changed_since(partners: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Partners updated on or after ``since``; a missing update date is dropped."""
    return partners.where(F.col("update_date") >= _date(since))


def changed_since_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Business partners changed on or after a date."""
    return changed_since(read_table(spark, tables_dir, "partners",
                                    ["card_code", "update_date"]), since)


def with_addresses(partners: DataFrame) -> DataFrame:
    """One row per address; a partner with no addresses keeps one row of NULLs."""
    rest = [c for c in partners.columns if c != "addresses"]
    return (partners.select(*rest, F.explode_outer("addresses").alias("_a"))
            .select(*rest, *[F.col("_a")[f].alias(f) for f in ADDRESS_FIELDS]))


def join_partner_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every partner paired with each of its addresses."""
    p = read_table(spark, tables_dir, "partners", ["card_code", "card_name", "addresses"])
    return with_addresses(p).select("card_code", "card_name", "address", "street", "city",
                                    "zip_code", "country")


def partner_extract(partners: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Changed partners, one row per address, ordered by card code."""
    rows = with_addresses(changed_since(partners, since)).drop("u_whsstore")
    return rows.orderBy(F.col("card_code").asc_nulls_last())


def partner_extract_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Partner extract for partners changed on or after a date, also written as JSON."""
    return exported(partner_extract(read_table(spark, tables_dir, "partners"), since), f"{run_folder(spark, 'extracts')}/partners")


def active_items(items: DataFrame) -> DataFrame:
    """Valid items that are not of type 'F'; NULL fails either test."""
    return items.where((F.col("valid_for") == "Y") & (F.col("item_type") != "F"))


def active_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items valid for sale and not of type F."""
    return active_items(read_table(spark, tables_dir, "item_master",
                                   ["item_code", "item_type", "valid_for"]))


def item_stock_tax(items: DataFrame, tax_groups: DataFrame) -> DataFrame:
    """Items with each warehouse stock row and their tax rate (inner on both).
    The tax-group table is a small dimension broadcast by the planner."""
    stock = (items.select(*[c for c in items.columns if c != "stock"],
                          F.explode("stock").alias("_s"))
             .select("*", F.col("_s.whs_code").alias("whs_code"),
                     F.col("_s.min_stock").alias("min_stock"),
                     F.col("_s.max_stock").alias("max_stock")).drop("_s"))
    return stock.join(tax_groups.select(F.col("code").alias("vat_group_sa"), "rate"),
                      "vat_group_sa", "inner")


def join_item_stock_tax_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item joined to its warehouse stock rows and tax rate."""
    rows = item_stock_tax(read_table(spark, tables_dir, "item_master",
                                     ["item_code", "vat_group_sa", "stock"]),
                          read_table(spark, tables_dir, "tax_groups"))
    return rows.select("item_code", "whs_code", "min_stock", "max_stock", "vat_group_sa", "rate")


def item_extract(items: DataFrame, tax_groups: DataFrame) -> DataFrame:
    """Active items per warehouse with tax rate; long text cut to 1,000 characters."""
    rows = item_stock_tax(active_items(items), tax_groups)
    return rows.select("item_code", "code_bars", "item_name", "sal_unit_msr",
                       cut_text(F.col("user_text")).alias("user_text"), "create_date",
                       "update_date", "avg_price", "on_hand", "whs_code", "min_stock",
                       "max_stock", "rate").distinct()


def item_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue of active items per warehouse with tax rates, also written as JSON."""
    return exported(item_extract(read_table(spark, tables_dir, "item_master"), read_table(spark, tables_dir, "tax_groups")),
                    f"{run_folder(spark, 'extracts')}/items")


def store_extract(partners: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Store partners (with a warehouse code) changed on or after ``since``."""
    stores = changed_since(partners, since).where(
        F.col("u_whsstore").isNotNull() & (F.trim("u_whsstore") != ""))
    return stores.select("card_code", "card_name", "u_whsstore", "update_date")


def store_extract_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Store partners changed on or after a date, also written as JSON."""
    stores = store_extract(read_table(spark, tables_dir, "partners",
                                      ["card_code", "card_name", "u_whsstore", "update_date"]), since)
    return exported(stores, f"{run_folder(spark, 'extracts')}/stores")


def exported(extract: DataFrame, folder: str) -> DataFrame:
    """Write an extract as JSON lines and return it.  An ordered extract fills
    files with rising numbers, each sorted, so reading them by name gives the
    order back."""
    extract.write.option("dateFormat", "yyyy-MM-dd").json(folder)
    return extract


def export_json(spark: SparkSession, extract: DataFrame, folder: str) -> DataFrame:
    """Write an extract as JSON lines (dates as yyyy-MM-dd) and read it back."""
    extract.write.mode("errorifexists").option("dateFormat", "yyyy-MM-dd").json(folder)
    return spark.read.schema(extract.schema).option("dateFormat", "yyyy-MM-dd").json(folder)


def export_json_job(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """The store extract written as JSON records, read back from the folder."""
    extract = store_extract(read_table(spark, tables_dir, "partners",
                                       ["card_code", "card_name", "u_whsstore",
                                        "update_date"]), since)
    return export_json(spark, extract, f"{run_folder(spark, 'export_json')}/stores")


# ---------------------------------------------------------------- SQL table functions

TABLE_FUNCTIONS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION partner_extract(since DATE)
RETURNS TABLE (card_code STRING, doc_entry BIGINT, card_name STRING, card_type STRING,
  group_code SMALLINT, phone1 STRING, cellular STRING, fax STRING, e_mail STRING,
  cntct_prsn STRING, notes STRING, slp_code INT, alias_name STRING, valid_for STRING,
  frozen_for STRING, ship_to_def STRING, bill_to_def STRING, group_num SMALLINT,
  intrst_rate DECIMAL(21,6), list_num SMALLINT, free_text STRING, user_sign SMALLINT,
  update_date DATE, address STRING, street STRING, block STRING, zip_code STRING,
  city STRING, county STRING, country STRING, state STRING)
RETURN SELECT card_code, doc_entry, card_name, card_type, group_code, phone1, cellular, fax,
  e_mail, cntct_prsn, notes, slp_code, alias_name, valid_for, frozen_for, ship_to_def,
  bill_to_def, group_num, intrst_rate, list_num, free_text, user_sign, update_date,
  a.address, a.street, a.block, a.zip_code, a.city, a.county, a.country, a.state
  FROM {partners} LATERAL VIEW OUTER explode(addresses) x AS a
  WHERE update_date >= partner_extract.since;

CREATE OR REPLACE TEMPORARY FUNCTION item_extract()
RETURNS TABLE (item_code STRING, code_bars STRING, item_name STRING, sal_unit_msr STRING,
  user_text STRING, create_date DATE, update_date DATE, avg_price DOUBLE, on_hand DOUBLE,
  whs_code STRING, min_stock DOUBLE, max_stock DOUBLE, rate DOUBLE)
RETURN SELECT DISTINCT i.item_code, i.code_bars, i.item_name, i.sal_unit_msr,
  substring(i.user_text, 1, 1000), i.create_date, i.update_date, i.avg_price, i.on_hand,
  s.whs_code, s.min_stock, s.max_stock, t.rate
  FROM {items} i JOIN {tax_groups} t ON t.code = i.vat_group_sa
  LATERAL VIEW explode(i.stock) x AS s
  WHERE i.valid_for = 'Y' AND i.item_type <> 'F';

CREATE OR REPLACE TEMPORARY FUNCTION store_extract(since DATE)
RETURNS TABLE (card_code STRING, card_name STRING, u_whsstore STRING, update_date DATE)
RETURN SELECT card_code, card_name, u_whsstore, update_date FROM {partners}
  WHERE u_whsstore IS NOT NULL AND trim(u_whsstore) <> ''
    AND update_date >= store_extract.since
"""

VIEW_PREFIX = "payrecon_"


def register_table_functions(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the extracts as SQL table functions ``partner_extract(since)``,
    ``item_extract()`` and ``store_extract(since)`` over the tables in
    ``tables_dir``; returns the function names."""
    names = {"partners": f"{VIEW_PREFIX}partners", "items": f"{VIEW_PREFIX}item_master",
             "tax_groups": f"{VIEW_PREFIX}tax_groups"}
    read_table(spark, tables_dir, "partners").createOrReplaceTempView(names["partners"])
    read_table(spark, tables_dir, "item_master").createOrReplaceTempView(names["items"])
    read_table(spark, tables_dir, "tax_groups").createOrReplaceTempView(names["tax_groups"])
    for statement in TABLE_FUNCTIONS_SQL.format(**names).split(";"):
        if statement.strip():
            spark.sql(statement)
    return ["partner_extract", "item_extract", "store_extract"]


def sql_table_functions_job(spark: SparkSession, tables_dir: str,
                            since=DEFAULT_SINCE) -> DataFrame:
    """Registers the extract table functions and calls each from SQL:
    one row per function with the rows it returns."""
    register_table_functions(spark, tables_dir)
    return spark.sql(
        "SELECT 'partner_extract' AS function, count(*) AS rows "
        "FROM partner_extract(CAST(:since AS DATE)) "
        "UNION ALL SELECT 'item_extract', count(*) FROM item_extract() "
        "UNION ALL SELECT 'store_extract', count(*) FROM store_extract(CAST(:since AS DATE))",
        args={"since": str(since)})
