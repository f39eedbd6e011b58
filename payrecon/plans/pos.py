"""Point-of-sale posting: sale lines to ERP invoices and balancing journals.

Sale lines carry their document header on every line.  A document whose
lines disagree on a header field is a conflict and is not posted.  A valid
document is billed to its store's warehouse partner and paid through a
tender account: cash, a wallet, or the settlement partner named after the
card terminal.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.operators.lookup import lowest_containing
from payrecon.schemas import MONEY
from payrecon.session import run_folder
from payrecon.sources.published import publish, read_published, stored
from payrecon.sources.tables import read_table

# Tender rules of the till export: the cash card type, the partner-name label
# of the cash account, the wallet card types and the wallet's ledger account.
CASH_MARKER = "Tunai"
CASH_LABEL = "CASH ON HAND"
WALLET_ALIASES = ("QPAY", "ZWALLET")
WALLET_ACCOUNT = "B-WALLET"

# Header fields whose disagreement across a document's lines is a conflict.
ERRORS = "doc_number string, reason string"
CONFLICT_FIELDS = ["remarks", "grandtotal", "store", "cardtype", "edc", "transdate",
                   "customercode"]
SALE_HEADER_FIELDS = ["docnumber", "customercode", "transdate", "remarks", "grandtotal",
                      "store", "cardtype", "edc"]


def _blank(c: Column) -> Column:
    return F.coalesce(F.trim(c) == "", F.lit(True))


def unique_lines(lines: DataFrame) -> DataFrame:
    """Exact repeated lines count once.  Lines are dealt by document first, so
    grouping them by document afterwards needs no further shuffle."""
    return lines.repartition("docnumber").distinct()


def sale_headers(lines: DataFrame) -> DataFrame:
    """Distinct header variants per document and how many variants it has."""
    variants = lines.select(*SALE_HEADER_FIELDS).distinct()
    counts = variants.groupBy("docnumber").agg(F.count(F.lit(1)).alias("variants"))
    return variants.join(counts, "docnumber", "inner")


def sale_headers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header variants of each sale document; more than one is a conflict, which
    is also written to an error table."""
    folder = run_folder(spark, "sale-headers")
    headers = stored(folder, "headers", sale_headers(read_table(spark, tables_dir, "pos_lines", SALE_HEADER_FIELDS)))
    publish(folder, {"errors": headers.where("variants > 1").select(
        F.col("docnumber").alias("doc_number"), F.lit("conflict").alias("reason")).distinct()})
    return headers


def store_partners(partners: DataFrame) -> DataFrame:
    """Lowest partner code per warehouse store code."""
    return (partners.where(F.col("u_whsstore").isNotNull())
            .groupBy("u_whsstore").agg(F.min("card_code").alias("store_card_code")))


def resolve_warehouse(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Store code of each sale to its warehouse partner; blank never matches."""
    pairs = lines.select("docnumber", "store").distinct()
    stores = store_partners(partners)
    joined = pairs.join(stores, (pairs["store"] == stores["u_whsstore"]) & ~_blank(pairs["store"]),
                        "left")
    return joined.select("docnumber", "store", "store_card_code",
                         F.col("store_card_code").isNotNull().alias("resolved"))


def resolve_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse partner of each sale's store."""
    return resolve_warehouse(read_table(spark, tables_dir, "pos_lines", ["docnumber", "store"]),
                             read_table(spark, tables_dir, "partners",
                                        ["card_code", "u_whsstore"]))


def tender_rule(cardtype: Column, edc: Column) -> Column:
    return (F.when((cardtype == CASH_MARKER) & _blank(edc), F.lit("cash"))
            .when(cardtype.isin(*WALLET_ALIASES), F.lit("wallet"))
            .when(~_blank(edc), F.lit("terminal"))
            .otherwise(F.lit("unresolved")))


def resolve_tender(keys: DataFrame, partners: DataFrame) -> DataFrame:
    """Add ``rule`` and ``tender_account`` to rows carrying cardtype and edc.

    Cash uses the partner whose name contains the cash label, a wallet its
    fixed account, a card the partner named after its terminal; the lowest
    code wins when several partners match.
    """
    ruled = keys.withColumn("rule", tender_rule(F.col("cardtype"), F.col("edc")))
    term = (F.when(F.col("rule") == "cash", F.lit(CASH_LABEL))
            .when(F.col("rule") == "terminal", F.col("edc")))
    ruled = ruled.withColumn("_term", term)
    found = lowest_containing(ruled.select(F.col("_term").alias("term")), partners)
    joined = ruled.join(found.withColumnRenamed("term", "_term"), "_term", "left")
    account = (F.when(F.col("rule") == "wallet", F.lit(WALLET_ACCOUNT))
               .when(F.col("rule").isin("cash", "terminal"), F.col("card_code")))
    return joined.withColumn("tender_account", account).drop("_term", "card_code")


def resolve_tender_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger account of each sale's tender."""
    keys = read_table(spark, tables_dir, "pos_lines", ["docnumber", "cardtype", "edc"]).distinct()
    partners = read_table(spark, tables_dir, "partners", ["card_code", "card_name"])
    return resolve_tender(keys, partners).select("docnumber", "cardtype", "edc", "rule",
                                                 "tender_account")


def sale_documents(lines: DataFrame) -> DataFrame:
    """One row per document, from one aggregation of its unique lines.

    The header is that of the line with the smallest rownumber (ties: smallest
    grandtotal), and ``lines_total`` the sum of all lines.  ``conflict`` tells
    whether lines disagree on a header field, ``one_tender`` whether all name the
    same card type and terminal: a field differs if its smallest and greatest
    values do.  ``items`` has the lines as an invoice lists them.
    """
    order = ["rownumber", "grandtotal"]
    rest = [c for c in lines.columns if c not in (*order, "docnumber")]
    nulls_last = [x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    span = lambda fields: [limit(F.struct(*fields)) for limit in (F.min, F.max)]
    (low, high), (first, last) = span(CONFLICT_FIELDS), span(["cardtype", "edc"])
    item = F.struct("rownumber", F.col("itemcode").alias("item_code"), "quantity",
                    F.col("sellingprice").alias("price_after_vat"), F.col("store").alias("warehouse_code"),
                    F.col("deliverydate").alias("ship_date"), F.col("ddiscountpercent").alias("discount_percent"),
                    F.col("remarks_d").alias("free_text"))
    documents = unique_lines(lines).groupBy("docnumber").agg(
        F.min(F.struct(*nulls_last, *rest)).alias("head"), F.sum("totalamount").alias("lines_total"),
        (~low.eqNullSafe(high)).alias("conflict"), first.eqNullSafe(last).alias("one_tender"),
        F.array_sort(F.collect_list(item)).alias("items"))
    return documents.select("docnumber", *[F.col(f"head.{c}").alias(c) for c in (*order, *rest)], "lines_total", "conflict",
                            "one_tender", F.transform("items", lambda x: x.dropFields("rownumber")).alias("items"))


def sale_outcomes(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Per document: status (conflict, no_store, no_tender, posted), store
    partner, tender account, invoice total and the header used."""
    docs, stores = sale_documents(lines), store_partners(partners)
    docs = docs.join(stores, (docs["store"] == stores["u_whsstore"]) & ~_blank(docs["store"]),
                     "left").drop("u_whsstore")
    # Lines that name different tenders leave the document without one.
    docs = resolve_tender(docs, partners.select("card_code", "card_name")).withColumn(
        "tender_account", F.when(F.col("one_tender"), F.col("tender_account")))
    status = (F.when(F.col("conflict"), F.lit("conflict"))
              .when(F.col("store_card_code").isNull(), F.lit("no_store"))
              .when(F.col("tender_account").isNull(), F.lit("no_tender"))
              .otherwise(F.lit("posted")))
    total = (F.col("lines_total") - F.col("discountvalue") + F.col("rounding")).cast(MONEY)
    return (docs.withColumn("status", status)
            .withColumn("invoice_total", F.when(F.col("status") == "posted", total))
            .drop("one_tender"))


def invoices(outcomes: DataFrame) -> DataFrame:
    """The invoice of each document: billed to the store, lines nested in order."""
    return outcomes.select(
        F.col("store_card_code").alias("card_code"), F.col("docnumber").alias("doc_number"),
        F.col("billto").alias("bill_to"), F.col("shipto").alias("ship_to"),
        F.col("transdate").alias("doc_date"), F.col("duedate").alias("due_date"),
        F.col("remarks").alias("comments"), F.col("taxpercent").alias("vat_percent"),
        F.col("discountpercent").alias("discount_percent"), "rounding",
        F.col("userid").alias("user_id"), F.col("customercode").alias("member"),
        F.col("items").alias("lines"))


def build_invoices(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """One invoice per document that is not in conflict and whose store has a
    partner, billed to that partner, with its lines nested in rownumber order."""
    return invoices(sale_outcomes(lines, partners).where(~F.col("conflict") & F.col("store_card_code").isNotNull()))


def build_invoices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP invoices for the sale documents, lines nested.  Documents in conflict
    are written to an error table."""
    folder = run_folder(spark, "invoices")
    outcomes = stored(folder, "documents", sale_outcomes(read_table(spark, tables_dir, "pos_lines"),
                                                         read_table(spark, tables_dir, "partners")))
    publish(folder, {"errors": failures(outcomes.where("conflict"))})
    return invoices(outcomes.where("NOT conflict AND store_card_code IS NOT NULL"))


def journals(outcomes: DataFrame) -> DataFrame:
    """Two lines per posted document: debit the tender, credit the store, both by
    the invoice total, so each journal balances."""
    zero = F.lit(0).cast(MONEY)
    total = F.col("invoice_total")
    sides = F.array(
        F.struct(F.lit(0).alias("line_no"), F.col("tender_account").alias("account"),
                 F.col("store_card_code").alias("contra_account"), total.alias("debit"),
                 zero.alias("credit")),
        F.struct(F.lit(1).alias("line_no"), F.col("store_card_code").alias("account"),
                 F.col("tender_account").alias("contra_account"), zero.alias("debit"),
                 total.alias("credit")))
    return outcomes.where(F.col("status") == "posted").select(
        F.col("docnumber").alias("doc_number"), F.col("transdate").alias("reference_date"), F.inline(sides)).select(
        "doc_number", "reference_date", F.col("line_no").cast("int"), "account", "contra_account", "debit", "credit")


def build_journals(lines: DataFrame, partners: DataFrame) -> DataFrame:
    """Balancing journals of all documents that can be posted."""
    return journals(sale_outcomes(lines, partners))


def build_journals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balancing journals for the invoiceable sale documents."""
    return build_journals(read_table(spark, tables_dir, "pos_lines"),
                          read_table(spark, tables_dir, "partners"))


def failures(outcomes: DataFrame) -> DataFrame:
    """Error rows of the documents that cannot be posted."""
    return outcomes.where(F.col("status") != "posted").select(
        F.col("docnumber").alias("doc_number"), F.col("status").alias("reason"))


def maintain_errors(errors: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next error table: documents failing now replace their old rows, posted
    documents clear theirs, others keep theirs.  Re-running a batch changes
    nothing."""
    touched = outcomes.select(F.col("docnumber").alias("doc_number")).distinct()
    kept = errors.join(touched, "doc_number", "left_anti")
    return kept.unionByName(failures(outcomes))


def maintain_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open posting failures after processing the sale lines as one batch, as the
    error table of this run holds them."""
    outcomes = sale_outcomes(read_table(spark, tables_dir, "pos_lines"),
                             read_table(spark, tables_dir, "partners"))
    return stored(run_folder(spark, "pos-errors"), "errors",
                  maintain_errors(spark.createDataFrame([], ERRORS), outcomes))


def post_sales(batch: DataFrame, partners: DataFrame, held: DataFrame, root: str) -> DataFrame:
    """Post one batch of sale lines; returns the outcome of each document.

    ``held`` lists what the ERP holds already, as (kind, doc_number) with the
    kinds 'invoice' and 'journal'.  What earlier batches below ``root`` posted
    counts as held too.  The run writes ``stage`` and, once all is done,
    publishes the new ``invoices`` and ``journals``, the open ``errors``, and
    ``posted``: everything posted so far.  The batch joins the ``archive``.
    """
    spark, folder = batch.sparkSession, f"{root}/{uuid.uuid4().hex}"
    stage = stage_pos_batch(spark, batch, f"{folder}/stage", f"{root}/archive")
    posted = read_published(spark, root, "posted", held.limit(0))
    errors = read_published(spark, root, "errors", spark.createDataFrame([], ERRORS))
    known = held.unionByName(posted).distinct()
    outcomes = stored(folder, "documents", sale_outcomes(stage, partners))
    plan = plan_postings(outcomes, known.where("kind = 'invoice'"), known.where("kind = 'journal'")).select("docnumber", "action")
    due = outcomes.join(plan, "docnumber").where(F.col("action").startswith("post_"))
    new = {"invoices": stored(folder, "invoices", invoices(due.where("action = 'post_both'"))),
           "journals": stored(folder, "journals", journals(due))}
    sent = [rows.select(F.lit(kind.removesuffix("s")).alias("kind"), "doc_number") for kind, rows in new.items()]
    publish(folder, {"posted": posted.unionByName(sent[0]).unionByName(sent[1]).distinct(),
                     "errors": maintain_errors(errors, outcomes)})
    return outcomes


def held_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices and journals that the ERP holds, by sale document."""
    return read_table(spark, tables_dir, "erp_documents", ["kind", "sale_ref"]).select(
        "kind", F.trim("sale_ref").alias("doc_number"))


def post_pos_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting status, invoice total and tender account of every sale document,
    whose invoices and journals are written to tables of this run."""
    outcomes = post_sales(read_table(spark, tables_dir, "pos_lines"), read_table(spark, tables_dir, "partners"),
                          held_documents(spark, tables_dir), run_folder(spark, "postings"))
    return outcomes.select("docnumber", "status", "invoice_total", "tender_account")


def plan_postings(outcomes: DataFrame, held_invoices: DataFrame,
                  held_journals: DataFrame) -> DataFrame:
    """What to send per document given what the ERP already holds: both held
    skips (code 301), an invoice alone needs its journal, nothing held needs
    both; failed documents send nothing (code 300)."""
    inv = held_invoices.select(F.col("doc_number").alias("docnumber")).distinct() \
        .withColumn("_inv", F.lit(True))
    jrn = held_journals.select(F.col("doc_number").alias("docnumber")).distinct() \
        .withColumn("_jrn", F.lit(True))
    joined = outcomes.join(inv, "docnumber", "left").join(jrn, "docnumber", "left")
    has_inv = F.coalesce("_inv", F.lit(False))
    has_jrn = F.coalesce("_jrn", F.lit(False))
    posted = F.col("status") == "posted"
    action = (F.when(~posted, F.lit("none"))
              .when(has_inv & has_jrn, F.lit("skip"))
              .when(has_inv, F.lit("post_journal"))
              .otherwise(F.lit("post_both")))
    code = (F.when(~posted, F.lit(300)).when(has_inv & has_jrn, F.lit(301))
            .otherwise(F.lit(200)))
    return joined.select("docnumber", "status", has_inv.alias("invoice_held"),
                         has_jrn.alias("journal_held"), action.alias("action"),
                         code.alias("code"))


def plan_postings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting plan of the sale lines, given the invoices and journals that the
    ERP already holds."""
    outcomes = sale_outcomes(read_table(spark, tables_dir, "pos_lines"),
                             read_table(spark, tables_dir, "partners"))
    held = held_documents(spark, tables_dir)
    return plan_postings(outcomes, held.where("kind = 'invoice'"), held.where("kind = 'journal'"))


def pos_totals_check(lines: DataFrame) -> DataFrame:
    """Header totals against line sums and tenders, per document."""
    docs = sale_documents(lines)
    expected = (F.col("lines_total") - F.col("discountvalue") + F.col("rounding")).cast(MONEY)
    tendered = (F.col("cash") + F.col("card") + F.col("transfer") + F.col("giro")
                + F.col("voucher")).cast(MONEY)
    return docs.select(
        "docnumber", F.col("lines_total").cast(MONEY).alias("lines_total"), "grandtotal",
        expected.alias("expected_total"), tendered.alias("tendered"),
        (expected == F.col("grandtotal")).alias("totals_ok"),
        ((tendered - F.col("changed")) == F.col("totalpayment")).alias("tender_ok"))


def pos_totals_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do each sale document's header totals agree with its lines and tenders?"""
    return pos_totals_check(read_table(spark, tables_dir, "pos_lines"))


def reconcile_pos_ledger(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Each sale document against the ERP's invoices and journals for it."""
    sales = lines.groupBy("docnumber").agg(F.max("grandtotal").alias("sale_total"), F.lit(True).alias("sold"))
    of = lambda kind: F.col("kind") == kind
    held = documents.where(F.col("sale_ref").isNotNull()).groupBy(F.col("sale_ref").alias("docnumber")).agg(
        *[F.count_if(of(k)).alias(f"{k}s") for k in ("invoice", "journal")],
        *[F.sum(F.when(of(k), F.col("doc_total"))).cast("decimal(28,2)").alias(f"{k}_total") for k in ("invoice", "journal")])
    both = sales.join(held, "docnumber", "full").fillna(0, ["invoices", "journals"])
    equal = (F.col("sale_total") == F.col("invoice_total")) & (F.col("invoice_total") == F.col("journal_total"))
    status = (F.when(F.col("sold").isNull(), "unknown_sale").when(F.col("invoices") == 0, "not_invoiced")
              .when(F.col("journals") == 0, "no_journal").when((F.col("invoices") > 1) | (F.col("journals") > 1), "doubled")
              .when(equal, "matched").otherwise("amount_diff"))
    return both.select("docnumber", "sale_total", "invoices", "journals", "invoice_total", "journal_total", status.alias("status"))


def reconcile_pos_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale documents that the ERP's ledger lacks, doubles, or books differently."""
    return reconcile_pos_ledger(read_table(spark, tables_dir, "pos_lines", ["docnumber", "grandtotal"]),
                                read_table(spark, tables_dir, "erp_documents", ["kind", "sale_ref", "doc_total"]))


def stage_pos_batch(spark: SparkSession, batch: DataFrame, stage_path: str,
                    archive_path: str) -> DataFrame:
    """Replace the stage with the batch and append the batch to the archive;
    return the stage as written."""
    batch.write.mode("overwrite").parquet(stage_path)
    batch.write.mode("append").parquet(archive_path)
    return spark.read.schema(batch.schema).parquet(stage_path)


def stage_pos_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the sale lines as one batch and report the staged rows."""
    folder = run_folder(spark, "pos_stage")
    stage = stage_pos_batch(spark, read_table(spark, tables_dir, "pos_lines"),
                            f"{folder}/stage", f"{folder}/archive")
    rows = stage.select(F.count(F.lit(1))).scalar()
    return stage.select("docnumber", "rownumber", "itemcode", "totalamount",
                        rows.alias("batch_rows"))
