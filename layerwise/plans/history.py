"""Customer versions over dated full extracts, and sales lines as seen at their time.

A version holds a customer's attributes from the first extract that shows them until
the first later extract that shows others or no longer lists the customer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerwise.functions import parse_date
from layerwise.operators.versions import valid_on
from layerwise.plans import cleansing, silver
from layerwise.plans.changes import history_merge
from layerwise.plans.storage import Warehouse

HISTORY = "customer_history"
VERSIONED = ("customer_key", "first_name", "last_name", "gender", "marital_status", "country")


def customer_states(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """One typed row per customer of a single extract.

    Rows that the cleansing step sets aside don't count. Locations match on the exact id
    text; of several countries the greatest counts.
    """
    accepted = cleansing.cleanse_customers(customers).accepted
    country = locations.groupBy(F.col("cid").alias("cst_id")).agg(F.max("cntry").alias("cntry"))
    joined = accepted.join(country, "cst_id", "left").withColumn("bdate", F.lit(None).cast("string"))
    return silver.customers_from_joined(joined, strict_casts=False).select("customer_id", *VERSIONED)


def extract_dates(extracts: DataFrame) -> dict[date, list[str]]:
    """The dates of the extracts, in order, each with its spellings; text that is no date is left out."""
    found = extracts.select("load_dt", parse_date("load_dt").alias("day")).distinct().filter("day IS NOT NULL").collect()
    return {day: [r.load_dt for r in found if r.day == day] for day in sorted({r.day for r in found})}


def apply_extracts(warehouse: Warehouse, customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Bring the stored customer history up to date and return it.

    Extracts apply one after another in date order, each read alone; one that the history
    already holds changes nothing. An extract older than the latest applied one is refused,
    as its versions would overlap later ones.
    """
    spellings = extract_dates(locations)
    for day, texts in extract_dates(customers).items():
        extract_id = f"customers of {day}"
        if ("silver", HISTORY) in warehouse.completed(extract_id):
            continue
        stored = warehouse.table("silver", HISTORY) if warehouse.holds("silver", HISTORY) else None
        if stored is not None:
            latest = stored.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
            if latest and latest > day:
                raise ValueError(f"the customer history already reaches {latest}, after the extract of {day}")
        states = customer_states(
            customers.filter(F.col("load_dt").isin(texts)), locations.filter(F.col("load_dt").isin(spellings.get(day, [])))
        )
        warehouse.replace("silver", HISTORY, history_merge(stored, states, "customer_id", str(day)), refresh_id=extract_id)
    return warehouse.table("silver", HISTORY)


def sales_with_customer_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sales line with the customer version valid on its order date.

    A customer's first version also covers all earlier dates, and a line without an
    order date takes the current version. Versions of a customer never overlap, so no
    line multiplies; a line that no version fits keeps NULLs.
    """
    first = F.min("valid_from").over(Window.partitionBy("customer_id"))
    v = versions.select(
        "customer_id", "marital_status", "country", "valid_to", F.col("valid_from").alias("version_from"),
        F.when(F.col("valid_from") > first, F.col("valid_from")).alias("_from"),
    ).alias("v")
    s = sales.alias("s")
    fits = valid_on(F.col("s.order_date"), F.col("v._from"), F.col("v.valid_to"), F.col("v.valid_to").isNull())
    return s.join(v, (F.col("s.customer_id") == F.col("v.customer_id")) & fits, "left").select(
        *[F.col(f"s.{c}") for c in ("order_number", "product_key", "customer_id", "order_date", "quantity", "revenue")],
        "v.version_from", "v.marital_status", "v.country",
    )
