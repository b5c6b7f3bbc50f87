"""Business reports over the gold sales tables.

Every report aggregates first (partial aggregation happens before the shuffle),
and windows run only over aggregated rows partitioned by an entity key, never
over raw lines of a possibly hot key. Global figures (a total, a latest date, a
top-k cut-off) are one-row aggregates broadcast to the rows that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwise.config import run_folder
from layerwise.plans.gold import order_month


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and read it back.

    Used where several steps read the same aggregate: it is computed once and
    its lineage is cut, so a lost executor does not recompute the inputs.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def whole_years(start: Column, end: Column) -> Column:
    """Completed years from ``start`` to ``end`` (birthdays count on the day)."""
    years = F.year(end) - F.year(start)
    before_birthday = (F.month(end) * 100 + F.dayofmonth(end)) < (F.month(start) * 100 + F.dayofmonth(start))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def with_global(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row (broadcast, no shuffle)."""
    return df.join(F.broadcast(one_row), on=F.lit(True), how="inner")


def revenue_sum(c: str = "revenue") -> Column:
    return F.sum(c).cast("decimal(22,2)")


def monthly_sales_trend(flat: DataFrame) -> DataFrame:
    """Revenue, customers, orders, units and lines per order month."""
    return flat.filter(F.col("order_date").isNotNull()).groupBy(order_month().alias("order_month")).agg(
        revenue_sum().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def running_total_sales(flat: DataFrame) -> DataFrame:
    """Monthly revenue with a running total and a moving average price within each year."""
    monthly = flat.filter(F.col("order_date").isNotNull()).groupBy(order_month().alias("order_month")).agg(
        revenue_sum().alias("revenue"),
        F.avg(F.col("price").cast("double")).alias("average_price"),
    )
    w = Window.partitionBy(F.year("order_month")).orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "order_month",
        "revenue",
        F.sum("revenue").over(w).cast("decimal(22,2)").alias("running_revenue"),
        "average_price",
        F.avg("average_price").over(w).alias("moving_average_price"),
    )


def _compare(value: Column, reference: Column, labels: tuple[str, str, str]) -> Column:
    return (
        F.when(value.isNull() | reference.isNull(), F.lit(None).cast("string"))
        .when(value > reference, labels[0])
        .when(value < reference, labels[1])
        .otherwise(labels[2])
    )


def product_yoy_performance(flat: DataFrame) -> DataFrame:
    """Each product's yearly revenue against its average year and the year before."""
    yearly = (
        flat.filter(F.col("order_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("product_id", F.year("order_date").cast("int").alias("order_year"))
        .agg(F.max("product_name").alias("product_name"), revenue_sum().alias("revenue"))
    )
    per_product = Window.partitionBy("product_id")
    ordered = per_product.orderBy("order_year")
    average = F.avg("revenue").over(per_product)
    prev_year = F.lag("order_year").over(ordered)
    previous = F.when(prev_year == F.col("order_year") - 1, F.lag("revenue").over(ordered))
    return (
        yearly.select("*", average.alias("_avg"), previous.alias("previous_revenue"))
        .select(
            "product_id", "order_year", "product_name", "revenue",
            F.avg(F.col("revenue").cast("double")).over(per_product).alias("average_revenue"),
            _compare(F.col("revenue"), F.col("_avg"), ("above", "below", "average")).alias("vs_average"),
            "previous_revenue",
            _compare(F.col("revenue"), F.col("previous_revenue"), ("increase", "decrease", "no change")).alias("vs_previous"),
        )
    )


def category_share(flat: DataFrame) -> DataFrame:
    """Each category's revenue and its percentage of all revenue."""
    per_category = flat.groupBy("category").agg(revenue_sum().alias("revenue"))
    total = per_category.agg(F.sum("revenue").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("revenue").cast("double") * 100.0 / F.col("_total").cast("double"))
    return with_global(per_category, total).select("category", "revenue", share.alias("share_pct"))


def cost_band(cost: Column) -> Column:
    return (
        F.when(cost < 100, "below 100")
        .when(cost < 500, "100-500")
        .when(cost < 1000, "500-1000")
        .when(cost >= 1000, "above 1000")
    )


def product_cost_segments(products_dim: DataFrame) -> DataFrame:
    """Current products counted per cost band."""
    return (
        products_dim.filter(F.col("is_current"))
        .groupBy(cost_band(F.col("product_cost")).alias("cost_band"))
        .agg(F.count(F.lit(1)).alias("products"))
    )


# Spending above which a long-standing customer is a VIP, and the months that make one long-standing.
VIP_REVENUE = 5000
LONG_STANDING_MONTHS = 12


def customer_segments(flat: DataFrame) -> DataFrame:
    """VIP, Regular or New by total revenue and months between first and last order."""
    per_customer = (
        flat.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(F.coalesce(F.col("revenue"), F.lit(0))).cast("decimal(22,2)").alias("total_revenue"),
            (_month_index(F.max("order_date")) - _month_index(F.min("order_date"))).cast("int").alias("lifespan_months"),
        )
    )
    segment = (
        F.when((F.col("lifespan_months") >= LONG_STANDING_MONTHS) & (F.col("total_revenue") > VIP_REVENUE), "VIP")
        .when(F.col("lifespan_months") >= LONG_STANDING_MONTHS, "Regular")
        .otherwise("New")
    )
    return per_customer.select("customer_id", "total_revenue", "lifespan_months", segment.alias("segment"))


def top_k(ranked: DataFrame, value: str, k: int, descending: bool) -> DataFrame:
    """Rows ranked 1 + (number of rows strictly better), kept while the rank is at most k.

    A distributed top-k (each partition keeps k rows) finds the k-th best value,
    and every row at least that good is kept, ties included, however many there
    are. Ranks come from the kept rows' distinct values (at most k of them): a
    running count over those few values, broadcast back to the rows. The
    ranked rows (one per entity) are written once to a folder of this run in
    the shared root and read back, since every step reads them.
    """
    candidates = materialize(ranked.filter(F.col(value).isNotNull()), "top-k")
    order = F.desc(value) if descending else F.asc(value)
    kth = candidates.orderBy(order).limit(k).agg((F.min if descending else F.max)(value).alias("_cut"))
    cond = (F.col(value) >= F.col("_cut")) if descending else (F.col(value) <= F.col("_cut"))
    kept = candidates.join(F.broadcast(kth), cond, "inner").drop("_cut")
    per_value = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    better = F.sum("_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_value.select(value, (F.coalesce(better, F.lit(0)) + 1).cast("int").alias("rank_no"))
    return kept.join(F.broadcast(ranks), value, "inner").select(*kept.columns, "rank_no")


TOP_K = 10


def top_products(flat: DataFrame) -> DataFrame:
    """The ten products by revenue, ties included."""
    per_product = (
        flat.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.max("product_name").alias("product_name"), revenue_sum().alias("revenue"))
    )
    return top_k(per_product, "revenue", TOP_K, descending=True)


def top_customers(flat: DataFrame) -> DataFrame:
    """The ten customers by revenue and the ten with the fewest orders, ties included."""
    per_customer = materialize(
        flat.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(revenue_sum().alias("revenue"), F.count_distinct("order_number").alias("orders")),
        "per-customer",
    )
    by_revenue = top_k(per_customer, "revenue", TOP_K, descending=True).withColumn("list_name", F.lit("top_revenue"))
    by_orders = top_k(per_customer, "orders", TOP_K, descending=False).withColumn("list_name", F.lit("fewest_orders"))
    cols = ["list_name", "customer_id", "revenue", "orders", "rank_no"]
    return by_revenue.select(cols).unionByName(by_orders.select(cols))


def country_sales(flat: DataFrame) -> DataFrame:
    """Revenue, customers and units by customer country as stored."""
    return flat.groupBy("country").agg(
        revenue_sum().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def age_band(age: Column) -> Column:
    return (
        F.when(age.isNull() | (age < 0), "unknown")
        .when(age < 20, "under 20")
        .when(age < 30, "20-29")
        .when(age < 40, "30-39")
        .when(age < 50, "40-49")
        .when(age < 60, "50-59")
        .otherwise("60 and over")
    )


def age_group_sales(flat: DataFrame) -> DataFrame:
    """Revenue and customers by the customer's age band at the order date."""
    band = age_band(whole_years(F.col("birth_date"), F.col("order_date")))
    return flat.groupBy(band.alias("age_band")).agg(
        revenue_sum().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def gender_marital_sales(flat: DataFrame) -> DataFrame:
    """Revenue and customers by standardised gender and marital status."""
    return flat.groupBy("gender", "marital_status").agg(
        revenue_sum().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def _late_share(late: Column, known: Column) -> Column:
    return F.when(known > 0, late.cast("double") / known.cast("double"))


def shipping_performance(flat: DataFrame) -> DataFrame:
    """Late share and days to ship per order month."""
    monthly = flat.filter(F.col("order_date").isNotNull()).groupBy(order_month().alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_lines"),
        F.count("is_late").alias("_known"),
        F.avg("days_to_ship").cast("double").alias("avg_days_to_ship"),
        F.max("days_to_ship").alias("max_days_to_ship"),
    )
    return monthly.select(
        "order_month", "lines", "late_lines", _late_share(F.col("late_lines"), F.col("_known")).alias("late_share"),
        "avg_days_to_ship", "max_days_to_ship",
    )


def late_sales_by_product(flat: DataFrame) -> DataFrame:
    """Late shipment rate per product category and line."""
    grouped = flat.groupBy("category", "product_line").agg(
        F.count("is_late").alias("lines"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_lines"),
    )
    return grouped.select("*", _late_share(F.col("late_lines"), F.col("lines")).alias("late_share"))


def order_totals(fact: DataFrame) -> DataFrame:
    """One header row per order number with customer, date, line count, units and revenue."""
    grouped = fact.groupBy("order_number").agg(
        F.min("customer_id").alias("customer_id"),
        F.max("customer_id").alias("_max_customer"),
        F.min("order_date").alias("order_date"),
        F.max("order_date").alias("_max_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("product_key").alias("distinct_products"),
        F.sum("quantity").cast("bigint").alias("units"),
        revenue_sum().alias("revenue"),
    )
    conflict = F.coalesce(F.col("customer_id") != F.col("_max_customer"), F.lit(False)) | F.coalesce(
        F.col("order_date") != F.col("_max_date"), F.lit(False)
    )
    return grouped.select(
        "order_number", "customer_id", "order_date", conflict.alias("has_conflict"),
        "lines", "distinct_products", "units", "revenue",
    )


def cohort_retention(flat: DataFrame) -> DataFrame:
    """Customers by first-order month and how many are active in each later month."""
    active = (
        flat.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", order_month().alias("active_month"))
        .distinct()
    )
    cohort = F.min("active_month").over(Window.partitionBy("customer_id"))
    with_cohort = active.select("customer_id", "active_month", cohort.alias("cohort_month"))
    since = (_month_index(F.col("active_month")) - _month_index(F.col("cohort_month"))).cast("int")
    counts = with_cohort.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "customers", size.alias("cohort_size"))


def repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Days between consecutive order dates of each customer, summarised per customer."""
    days = (
        orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", "order_date")
        .distinct()
    )
    gap = F.datediff(F.col("order_date"), F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    per_customer = days.select("customer_id", "order_date", gap.alias("gap")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("gap").alias("min_gap_days"),
        F.max("gap").alias("max_gap_days"),
        F.datediff(F.max("order_date"), F.min("order_date")).alias("_span"),
    )
    return per_customer.filter(F.col("order_days") >= 2).select(
        "customer_id", "order_days", "min_gap_days", "max_gap_days",
        (F.col("_span") / (F.col("order_days") - 1)).cast("double").alias("avg_gap_days"),
    )


def product_cost_history(products_dim: DataFrame) -> DataFrame:
    """Cost change between consecutive versions of each product key."""
    order = F.coalesce(F.col("start_date"), F.lit("1900-01-01").cast("date"))
    previous = F.lag("product_cost").over(Window.partitionBy("product_key").orderBy(order, F.col("product_id")))
    with_prev = products_dim.select("product_id", "product_key", "valid_from", "product_cost", previous.alias("previous_cost"))
    change = F.when(
        F.col("previous_cost") != 0,
        (F.col("product_cost") - F.col("previous_cost")).cast("double") * 100.0 / F.col("previous_cost").cast("double"),
    )
    return with_prev.filter(F.col("valid_from").isNotNull()).select(
        "product_id", "product_key", "valid_from", "product_cost", "previous_cost", change.alias("change_pct")
    )


def first_purchase_products(fact: DataFrame) -> DataFrame:
    """Products bought in customers' first orders (all orders on their earliest date).

    The earliest date per customer is a partial aggregate; lines join back on
    (customer, date), so a customer with many lines spreads over many tasks.
    """
    lines = fact.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("product_key").isNotNull()
    )
    first = lines.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    return lines.join(first, ["customer_id", "order_date"], "left_semi").groupBy("product_key").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
    )


def customer_profile_report(customers_dim: DataFrame, flat: DataFrame) -> DataFrame:
    """One row per known customer with segment, age, recency and averages.

    A single aggregation per customer feeds every measure, the segment included.
    """
    dated = F.col("order_date").isNotNull()
    per_customer = flat.groupBy("customer_id").agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).cast("decimal(22,2)").alias("revenue"),
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("_first"),
        F.sum(F.when(dated, F.coalesce(F.col("revenue"), F.lit(0)))).cast("decimal(22,2)").alias("_dated_revenue"),
    )
    latest = per_customer.agg(F.max("last_order_date").alias("_latest"))
    joined = with_global(
        customers_dim.select("customer_id", "full_name", "birth_date").join(
            per_customer.filter(F.col("customer_id").isNotNull()), "customer_id", "left"
        ),
        latest,
    )
    lifespan = _month_index(F.col("last_order_date")) - _month_index(F.col("_first"))
    segment = (
        F.when(F.col("last_order_date").isNull(), F.lit(None).cast("string"))
        .when((lifespan >= LONG_STANDING_MONTHS) & (F.col("_dated_revenue") > VIP_REVENUE), "VIP")
        .when(lifespan >= LONG_STANDING_MONTHS, "Regular")
        .otherwise("New")
    )
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)"))
    return joined.select(
        "customer_id",
        "full_name",
        whole_years(F.col("birth_date"), F.col("_latest")).alias("age"),
        orders.alias("orders"),
        revenue.alias("revenue"),
        "last_order_date",
        (_month_index(F.col("_latest")) - _month_index(F.col("last_order_date"))).cast("int").alias("recency_months"),
        F.when(orders > 0, revenue.cast("double") / orders.cast("double")).otherwise(F.lit(0.0)).alias("avg_order_value"),
        segment.alias("segment"),
    )


# Quantiles reported per category, and the sketch accuracy (relative rank error 1/accuracy).
REVENUE_QUANTILES = (0.25, 0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def approx_revenue_quantiles(flat: DataFrame) -> DataFrame:
    """Approximate revenue quantiles per category from mergeable per-partition sketches."""
    per_category = flat.filter(F.col("revenue").isNotNull()).groupBy("category").agg(
        F.percentile_approx("revenue", list(REVENUE_QUANTILES), QUANTILE_ACCURACY).alias("_values"),
        F.count(F.lit(1)).alias("lines"),
    )
    qs = F.array(*[F.lit(q) for q in REVENUE_QUANTILES])
    zipped = F.arrays_zip(qs.alias("quantile"), F.col("_values").alias("revenue_at_q"))
    return per_category.select("category", F.explode(zipped).alias("_q"), "lines").select(
        "category",
        F.col("_q.quantile").alias("quantile"),
        F.col("_q.revenue_at_q").cast("decimal(12,2)").alias("revenue_at_q"),
        "lines",
    )


def customer_monthly_snapshot(sales: DataFrame) -> DataFrame:
    """Every customer's orders and revenue per month and to date, from their first order month on.

    Rows run to the latest order month of any customer; months without orders repeat the
    totals so far. Nothing in a row depends on later lines, so it can train a model that
    predicts the future. An order seen in several months counts in the first for the
    totals to date. Windows hold one row per month and order, never raw lines.
    """
    lines = sales.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_order = lines.groupBy("customer_id", "order_number", order_month().alias("month")).agg(
        F.sum("revenue").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("customer_id", "order_number"))
    monthly = per_order.withColumn("_first", first).groupBy("customer_id", "month").agg(
        F.count("order_number").alias("orders"),
        F.count(F.when(F.col("month") == F.col("_first"), F.col("order_number"))).alias("_new_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
    )
    in_time = Window.partitionBy("customer_id").orderBy("month")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    latest = lines.agg(F.trunc(F.max("order_date"), "month").alias("_latest"))
    until = F.coalesce(F.add_months(F.lead("month").over(in_time), -1), F.col("_latest"))
    filled = with_global(monthly, latest).select(
        "customer_id", "month", "orders", "revenue",
        F.sum("_new_orders").over(so_far).alias("orders_to_date"),
        F.sum("revenue").over(so_far).cast("decimal(22,2)").alias("revenue_to_date"),
        F.sequence(F.col("month"), until, F.expr("INTERVAL 1 MONTH")).alias("_months"),
    ).withColumn("snapshot_month", F.explode("_months"))
    has_lines = F.col("snapshot_month") == F.col("month")
    return filled.select(
        "customer_id", "snapshot_month",
        F.when(has_lines, F.col("orders")).otherwise(0).cast("bigint").alias("orders"),
        F.when(has_lines, F.col("revenue")).otherwise(0).cast("decimal(22,2)").alias("revenue"),
        "orders_to_date", "revenue_to_date",
        (_month_index(F.col("snapshot_month")) - _month_index(F.col("month"))).cast("int").alias("months_since_order"),
    )
