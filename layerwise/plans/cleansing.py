"""Cleansing rules for the CRM customer, product and sales extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise import schemas as S
from layerwise.functions import empty_to_null, parse_date, parse_decimal, parse_int
from layerwise.operators.cleanse import CleanseResult, cleanse, count_copies
from layerwise.plans import silver
from layerwise.plans.quality import amount_issue, expected_amount
from layerwise.plans.storage import Warehouse


def _unparsed(raw: str, parsed) -> F.Column:
    return F.col(raw).isNotNull() & parsed.isNull()


def cleanse_customers(crm: DataFrame) -> CleanseResult:
    """Reject bad casts and NULL ids; keep the latest-created row per customer id."""
    cols = list(S.RAW_COLUMNS[S.CRM_CUSTOMERS])
    created = parse_date("cst_create_date")
    bad = _unparsed("cst_id", parse_int("cst_id")) | _unparsed("cst_create_date", created)
    preference = [created] + [F.col(c) for c in cols if c != "cst_create_date"] + [F.col("cst_create_date")]
    return cleanse(crm, parse_int("cst_id"), bad, preference, cols)


def cleanse_products(crm: DataFrame) -> CleanseResult:
    """Reject bad casts and NULL ids; keep the latest-starting row per product id."""
    cols = list(S.RAW_COLUMNS[S.CRM_PRODUCTS])
    start = parse_date("prd_start_dt")
    cost = empty_to_null("prd_cost")
    bad = (
        _unparsed("prd_id", parse_int("prd_id"))
        | (cost.isNotNull() & parse_decimal(cost).isNull())
        | _unparsed("prd_start_dt", start)
        | _unparsed("prd_end_dt", parse_date("prd_end_dt"))
    )
    preference = [start] + [F.col(c) for c in cols if c != "prd_start_dt"] + [F.col("prd_start_dt")]
    return cleanse(crm, parse_int("prd_id"), bad, preference, cols)


# Copies written out per generated array, so that no array grows with the number of copies.
COPIES_PER_ARRAY = 10_000


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its ``times`` column says; zero drops it."""
    last = F.col(times) - 1
    blocks = rows.filter(last >= 0).withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor(last / COPIES_PER_ARRAY))))
    left = F.least(F.lit(COPIES_PER_ARRAY), F.col(times) - F.col("_block") * COPIES_PER_ARRAY)
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), left))).drop("_block", "_copy", times)


def cleanse_sales(raw: DataFrame) -> CleanseResult:
    """Count re-sent lines once, repair wrong amounts and set aside lines without a usable one.

    Lines equal in all raw columns are one line sent again: one copy goes on, the others
    are rejected as 'resent'. A missing, non-positive or inconsistent amount becomes
    quantity times price; where that gives no positive amount, the line is rejected as
    'no_amount'. Accepted lines are typed and say whether they were ``repaired``; rejected
    ones keep their raw columns. Copies are counted before the shuffle, so a line sent
    millions of times costs one row per task.
    """
    columns = list(S.RAW_COLUMNS[S.CRM_SALES])
    once, repeated = count_copies(raw, columns)
    lines = repeated.withColumnRenamed("copies", "_copies")
    if once is not None:
        lines = lines.unionByName(once.withColumn("_copies", F.lit(1).cast("bigint")))
    typed = F.struct(*silver.sales_columns())
    amount = lambda: F.col("_typed.sales_amount")
    judged = lines.withColumn("_typed", typed)
    quantity, price = F.col("_typed.quantity"), F.col("_typed.price")
    repaired = amount_issue(amount(), quantity, price).isNotNull()
    usable = expected_amount(quantity, price).try_cast("decimal(12,2)")
    judged = judged.withColumn("_repaired", repaired).withColumn(
        "_amount", F.when(~repaired, amount()).when(usable > 0, usable)
    )
    accepted = judged.filter(F.col("_amount").isNotNull()).select(
        *[F.col("_amount").alias(c) if c == "sales_amount" else F.col(f"_typed.{c}") for c in S.SALES_SCHEMA.names],
        F.col("_repaired").alias("repaired"),
    )
    resent = _repeated(judged.select(*columns, (F.col("_copies") - 1).alias("_copies")), "_copies")
    without = judged.filter(F.col("_amount").isNull()).select(*columns)
    rejected = resent.withColumn("reason", F.lit("resent")).unionByName(without.withColumn("reason", F.lit("no_amount")))
    return CleanseResult(accepted=accepted, rejected=rejected)


def store(warehouse: Warehouse, table: str, result: CleanseResult) -> CleanseResult:
    """Publish accepted and rejected rows together, and return them as stored."""
    names = (f"{table}_accepted", f"{table}_rejected")
    warehouse.replace_all("bronze", dict(zip(names, (result.accepted, result.rejected))))
    return CleanseResult(*(warehouse.table("bronze", name) for name in names))
