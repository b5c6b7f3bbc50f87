"""Erasure of inactive customers' personal data from every stored layer.

Rows, ids, countries, creation dates and sales lines stay, so counts and totals keep
their values. Who is inactive follows from columns that are never erased: repeating
the job, also after it broke off, gives the same tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise import schemas as S
from layerwise.config import write_once
from layerwise.functions import normalize_customer_id, parse_int
from layerwise.functions.codes import UNKNOWN
from layerwise.functions.keys import DEMOGRAPHICS_PREFIX
from layerwise.plans.refresh import follow_silver
from layerwise.plans.storage import Warehouse

# What an erased raw row loses, and what an erased typed row holds instead.
CRM_PERSONAL = dict.fromkeys(("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"))
ERP_PERSONAL = dict.fromkeys(("bdate", "gen"))
TYPED_PERSONAL = dict.fromkeys(("customer_key", "first_name", "last_name", "birth_date")) | {
    "gender": UNKNOWN, "marital_status": UNKNOWN,
}


def inactive_customers(customers: DataFrame, sales: DataFrame, since: date) -> DataFrame:
    """Ids of customers whose creation and order dates, as far as known, all lie before ``since``."""
    ordered = sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("order_date").alias("last_order"))
    last_seen = F.greatest("created_date", "last_order")  # skips NULLs; NULL if both are missing
    return customers.join(ordered, "customer_id", "left").filter(last_seen < F.lit(since)).select("customer_id")


def _erase(rows: DataFrame, customer: Column, personal: dict[str, str | None], inactive: DataFrame) -> DataFrame:
    marked = rows.withColumn("_customer", customer).join(
        inactive.select(F.col("customer_id").alias("_customer"), F.lit(True).alias("_inactive")), "_customer", "left"
    )
    return marked.select(*[
        F.when(F.col("_inactive"), F.lit(personal[c])).otherwise(F.col(c)).cast(rows.schema[c].dataType).alias(c)
        if c in personal else F.col(c)
        for c in rows.columns
    ])


def erase_inactive_customers(warehouse: Warehouse, since: date) -> tuple[DataFrame, list[str]]:
    """Erase customers inactive since before ``since`` wherever the warehouse stores them.

    Covers the raw CRM and demographics rows, cleansed and set-aside rows, silver
    customers and their stored history. Returns the silver customers with an ``erased``
    mark, and the folders of older table versions that still hold erased values: the
    job removes those written through ``warehouse`` and leaves any other to its owner.
    """
    silver = warehouse.table("silver", "customers")
    inactive = write_once(inactive_customers(silver, warehouse.table("silver", "sales"), since), "inactive-customers")
    crm_id, erp_id = parse_int(normalize_customer_id("cst_id")), parse_int(normalize_customer_id("cid", DEMOGRAPHICS_PREFIX))
    stored = {
        "bronze": {
            S.CRM_CUSTOMERS: (crm_id, CRM_PERSONAL), "customers_accepted": (crm_id, CRM_PERSONAL),
            "customers_rejected": (crm_id, CRM_PERSONAL), S.ERP_DEMOGRAPHICS: (erp_id, ERP_PERSONAL),
        },
        "silver": {table: (F.col("customer_id"), TYPED_PERSONAL) for table in ("customers", "customer_history")},
    }
    left = []
    for layer, tables in stored.items():
        held = {table: rule for table, rule in tables.items() if warehouse.holds(layer, table)}
        warehouse.replace_all(layer, {t: _erase(warehouse.table(layer, t), *rule, inactive) for t, rule in held.items()})
        for table in held:
            left += warehouse.remove_old_versions(layer, table)
    follow_silver(warehouse)
    marks = inactive.withColumn("erased", F.lit(True))
    result = warehouse.table("silver", "customers").join(marks, "customer_id", "left")
    return result.withColumn("erased", F.coalesce("erased", F.lit(False))), left
