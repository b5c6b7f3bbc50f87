"""Data-quality audits over the raw extracts and the silver builds.

Audits that compare a large table with key sets first reduce the large side to
one row per distinct value with its count (partial aggregation before the
shuffle), so a hot key costs one row, not a skewed partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise import schemas as S
from layerwise.functions import (
    normalize_customer_id,
    normalize_product_key,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_int,
    standardize_gender,
    standardize_marital_status,
)
from layerwise.functions.keys import DEMOGRAPHICS_PREFIX, LOCATIONS_PREFIX
from layerwise.operators.cleanse import count_copies
from layerwise.operators.integrity import key_violations
from layerwise.plans import silver
from layerwise.sources.raw import RawTables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ERP customer tables with the prefix each one puts before the CRM id.
ERP_CUSTOMER_PREFIXES = {S.ERP_DEMOGRAPHICS: DEMOGRAPHICS_PREFIX, S.ERP_LOCATIONS: LOCATIONS_PREFIX}


def primary_key_violations_customers(raw: RawTables) -> DataFrame:
    """Customer ids that are NULL or repeated after the ERP joins (ids read leniently)."""
    joined = silver.join_customer_sources(raw.customers, raw.demographics, raw.locations)
    return key_violations(joined.select(parse_int("cst_id").alias("customer_id")), "customer_id")


def primary_key_violations_products(raw: RawTables) -> DataFrame:
    """Product ids that are NULL or repeated after the category join (ids read leniently)."""
    joined = silver.join_product_sources(raw.products, raw.categories)
    return key_violations(joined.select(parse_int("prd_id").alias("product_id")), "product_id")


def _erp_keys(raw: RawTables) -> list[tuple[str, DataFrame, DataFrame]]:
    """(ERP table, its key column as source_key, the CRM keys it should match)."""
    crm_customer_ids = raw.customers.select(F.col("cst_id").alias("crm_key"))
    crm_product_keys = raw.products.select(F.col("prd_key").alias("crm_key"))
    return [
        (S.ERP_DEMOGRAPHICS, raw.demographics.select(F.col("cid").alias("source_key")), crm_customer_ids),
        (S.ERP_LOCATIONS, raw.locations.select(F.col("cid").alias("source_key")), crm_customer_ids),
        (S.ERP_CATEGORIES, raw.categories.select(F.col("id").alias("source_key")), crm_product_keys),
    ]


def _normalized(table: str, c: Column) -> Column:
    if table == S.ERP_CATEGORIES:
        return normalize_product_key(c)
    return normalize_customer_id(c, ERP_CUSTOMER_PREFIXES.get(table))


def _crm_normalized(table: str, c: Column) -> Column:
    return normalize_product_key(c) if table == S.ERP_CATEGORIES else normalize_customer_id(c)


def fanout_keys(raw: RawTables) -> DataFrame:
    """ERP keys held by more than one row, and whether they match a CRM row."""
    frames = []
    for table, keys, crm in _erp_keys(raw):
        repeated = keys.filter(F.col("source_key").isNotNull()).groupBy("source_key").agg(
            F.count(F.lit(1)).alias("row_count")
        ).filter(F.col("row_count") > 1)
        known = crm.filter(F.col("crm_key").isNotNull()).distinct().withColumn("_hit", F.lit(True))
        frames.append(
            repeated.join(known, repeated.source_key == known.crm_key, "left").select(
                F.lit(table).alias("source_table"), "source_key", "row_count",
                F.coalesce(F.col("_hit"), F.lit(False)).alias("matches_crm"),
            )
        )
    return _union(frames)


def normalize_keys(raw: RawTables) -> DataFrame:
    """Every customer-table row with its id normalised and whether it meets a CRM id."""
    rows = [
        raw.customers.select(F.lit(S.CRM_CUSTOMERS).alias("source_table"), F.col("cst_id").alias("raw_key"),
                             normalize_customer_id("cst_id").alias("normalized_key")),
        raw.demographics.select(F.lit(S.ERP_DEMOGRAPHICS).alias("source_table"), F.col("cid").alias("raw_key"),
                                normalize_customer_id("cid", DEMOGRAPHICS_PREFIX).alias("normalized_key")),
        raw.locations.select(F.lit(S.ERP_LOCATIONS).alias("source_table"), F.col("cid").alias("raw_key"),
                             normalize_customer_id("cid", LOCATIONS_PREFIX).alias("normalized_key")),
    ]
    crm_keys = (
        raw.customers.select(normalize_customer_id("cst_id").alias("_crm"))
        .filter(F.col("_crm").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    )
    everything = _union(rows)
    return everything.join(crm_keys, everything.normalized_key == crm_keys._crm, "left").select(
        "source_table", "raw_key", "normalized_key",
        F.when(F.col("normalized_key").isNotNull(), F.coalesce(F.col("_hit"), F.lit(False))).alias("matches_crm"),
    )


def _code_audit(df: DataFrame, column: str, mapped: Column, name: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("raw_code")).agg(F.count(F.lit(1)).alias("row_count")).select(
        "raw_code", mapped.alias(name), "row_count"
    )


def standardize_gender_audit(raw: RawTables) -> DataFrame:
    """Each raw gender code, the standard value it becomes and its row count."""
    return _code_audit(raw.customers, "cst_gndr", standardize_gender("raw_code"), "gender")


def standardize_marital_status_audit(raw: RawTables) -> DataFrame:
    """Each raw marital status code, the standard value it becomes and its row count."""
    return _code_audit(raw.customers, "cst_marital_status", standardize_marital_status("raw_code"), "marital_status")


def parse_flag_audit(raw: RawTables) -> DataFrame:
    """Each raw maintenance code, the flag it becomes and its row count."""
    return _code_audit(raw.categories, "maintenance", parse_flag("raw_code"), "maintenance_flag")


def _value_counts(df: DataFrame, table: str, column: str, extra: Column | None = None) -> DataFrame:
    """One row per raw value of a column with its row count (and any extra max)."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if extra is not None:
        aggs.append(F.max(extra).alias("_extra"))
    return df.groupBy(F.col(column).alias("raw_value")).agg(*aggs).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
    )


def cast_date_failures(raw: RawTables) -> DataFrame:
    """Date texts the strict loads would reject, with counts and whether a load reads them."""
    crm_ids = raw.customers.select(F.col("cst_id").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    demo = raw.demographics.join(
        crm_ids.withColumn("_matched", F.lit(True)), raw.demographics.cid == crm_ids._id, "left"
    )
    frames = [
        _value_counts(raw.customers, S.CRM_CUSTOMERS, "cst_create_date").withColumn("affects_load", F.lit(True)),
        _value_counts(demo.filter(F.col("bdate") != ""), S.ERP_DEMOGRAPHICS, "bdate",
                      F.coalesce(F.col("_matched"), F.lit(False)))
        .withColumnRenamed("_extra", "affects_load"),
        _value_counts(raw.products, S.CRM_PRODUCTS, "prd_start_dt").withColumn("affects_load", F.lit(True)),
        _value_counts(raw.products, S.CRM_PRODUCTS, "prd_end_dt").withColumn("affects_load", F.lit(True)),
    ] + [
        _value_counts(raw.sales, S.CRM_SALES, c).withColumn("affects_load", F.lit(False))
        for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
    ]
    counted = _union(frames)
    return counted.filter(F.col("raw_value").isNotNull() & parse_date("raw_value").isNull()).select(
        "table_name", "column_name", "raw_value", "row_count", "affects_load"
    )


# Number columns of products and sales with their target types.
INTEGER_COLUMNS = ((S.CRM_PRODUCTS, "prd_id"), (S.CRM_SALES, "sls_cust_id"), (S.CRM_SALES, "sls_quantity"))
DECIMAL_COLUMNS = ((S.CRM_PRODUCTS, "prd_cost"), (S.CRM_SALES, "sls_sales"), (S.CRM_SALES, "sls_price"))


def cast_decimal_failures(raw: RawTables) -> DataFrame:
    """Number texts that do not parse as their target type, with counts."""
    tables = raw.by_name()
    ints = [_value_counts(tables[t], t, c).withColumn("_kind", F.lit("int")) for t, c in INTEGER_COLUMNS]
    decs = [_value_counts(tables[t], t, c).withColumn("_kind", F.lit("decimal")) for t, c in DECIMAL_COLUMNS]
    counted = _union(ints + decs)
    failed = F.when(F.col("_kind") == "int", parse_int("raw_value").isNull()).otherwise(
        (F.col("raw_value") != "") & parse_decimal("raw_value").isNull()
    )
    return counted.filter(F.col("raw_value").isNotNull() & failed).select(
        "table_name", "column_name", "raw_value", "row_count"
    )


def erp_match_rates(raw: RawTables) -> DataFrame:
    """How many CRM rows each ERP table matches, exactly and after normalisation, and its orphans."""
    frames = []
    crm_tables = {S.ERP_DEMOGRAPHICS: raw.customers.select(F.col("cst_id").alias("k")),
                  S.ERP_LOCATIONS: raw.customers.select(F.col("cst_id").alias("k")),
                  S.ERP_CATEGORIES: raw.products.select(F.col("prd_key").alias("k"))}
    for table, keys, _ in _erp_keys(raw):
        crm = crm_tables[table]
        erp_exact = keys.select(F.col("source_key").alias("_e")).filter(F.col("_e").isNotNull()).distinct()
        erp_norm = keys.select(_normalized(table, F.col("source_key")).alias("_n")).filter(F.col("_n").isNotNull()).distinct()
        crm_side = (
            crm.select("k", _crm_normalized(table, F.col("k")).alias("kn"))
            .join(erp_exact.withColumn("_x", F.lit(1)), F.col("k") == F.col("_e"), "left")
            .join(erp_norm.withColumn("_y", F.lit(1)), F.col("kn") == F.col("_n"), "left")
            .agg(F.count(F.lit(1)).alias("crm_rows"),
                 F.count("_x").alias("crm_matched_exact"),
                 F.count("_y").alias("crm_matched_normalized"))
        )
        crm_norm = crm.select(_crm_normalized(table, F.col("k")).alias("_c")).filter(F.col("_c").isNotNull()).distinct()
        erp_side = (
            keys.select(_normalized(table, F.col("source_key")).alias("kn"))
            .join(crm_norm.withColumn("_z", F.lit(1)), F.col("kn") == F.col("_c"), "left")
            .agg(F.count(F.lit(1)).alias("erp_rows"), F.count(F.when(F.col("_z").isNull(), 1)).alias("erp_orphans"))
        )
        frames.append(
            crm_side.join(erp_side, on=F.lit(True), how="inner").select(
                F.lit(table).alias("table_name"), "crm_rows", "crm_matched_exact", "crm_matched_normalized",
                "erp_rows", "erp_orphans",
            )
        )
    return _union(frames)


def erp_orphans(raw: RawTables) -> DataFrame:
    """ERP keys equal to no CRM key, with their row counts and whether normalising would help."""
    crm_tables = {S.ERP_DEMOGRAPHICS: raw.customers.select(F.col("cst_id").alias("k")),
                  S.ERP_LOCATIONS: raw.customers.select(F.col("cst_id").alias("k")),
                  S.ERP_CATEGORIES: raw.products.select(F.col("prd_key").alias("k"))}
    frames = []
    for table, keys, _ in _erp_keys(raw):
        crm = crm_tables[table]
        counted = keys.groupBy("source_key").agg(F.count(F.lit(1)).alias("row_count"))
        exact = crm.filter(F.col("k").isNotNull()).distinct()
        orphans = counted.join(exact, counted.source_key == exact.k, "left_anti")
        crm_norm = crm.select(_crm_normalized(table, F.col("k")).alias("_c")).filter(F.col("_c").isNotNull()).distinct()
        frames.append(
            orphans.join(crm_norm.withColumn("_hit", F.lit(True)),
                         _normalized(table, F.col("source_key")) == F.col("_c"), "left").select(
                F.lit(table).alias("source_table"), "source_key", "row_count",
                F.when(F.col("source_key").isNotNull(), F.coalesce(F.col("_hit"), F.lit(False))).alias("normalized_match"),
            )
        )
    return _union(frames)


def product_category_coverage(raw: RawTables) -> DataFrame:
    """Per product key: its versions and how many category rows cover it."""
    versions = raw.products.groupBy(F.col("prd_key").alias("product_key")).agg(F.count(F.lit(1)).alias("versions"))
    rows = raw.categories.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_rows"))
    joined = versions.join(rows, versions.product_key == rows.id, "left")
    category_rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    status = F.when(category_rows == 0, "missing").when(category_rows == 1, "ok").otherwise("ambiguous")
    return joined.select("product_key", "versions", category_rows.alias("category_rows"), status.alias("status"))


def sales_orphans(raw: RawTables) -> DataFrame:
    """Sales lines naming an unknown product key or customer id, counted per offending value."""
    per_product = raw.sales.groupBy(F.col("sls_prd_key").alias("raw_value")).agg(F.count(F.lit(1)).alias("line_count"))
    product_keys = raw.products.select(F.col("prd_key").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    unknown_products = per_product.join(product_keys, per_product.raw_value == product_keys._k, "left_anti")

    per_customer = raw.sales.groupBy(F.col("sls_cust_id").alias("raw_value")).agg(F.count(F.lit(1)).alias("line_count"))
    customer_ids = raw.customers.select(parse_int("cst_id").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    unknown_customers = per_customer.join(customer_ids, parse_int(per_customer.raw_value) == customer_ids._id, "left_anti")
    return unknown_products.select(F.lit("unknown_product").alias("problem"), "raw_value", "line_count").unionByName(
        unknown_customers.select(F.lit("unknown_customer").alias("problem"), "raw_value", "line_count")
    )


def expected_amount(quantity: Column, price: Column) -> Column:
    """Quantity times the absolute price, NULL if either is missing."""
    return (quantity * F.abs(price)).cast("decimal(23,2)")


def amount_issue(amount: Column, quantity: Column, price: Column) -> Column:
    """What is wrong with a line's amount, or NULL."""
    return (
        F.when(amount.isNull(), "missing")
        .when(amount <= 0, "non_positive")
        .when(amount != expected_amount(quantity, price), "mismatch")
    )


def sales_amount_mismatches(sales: DataFrame) -> DataFrame:
    """Typed sales lines whose amount is missing, not positive, or not quantity times price."""
    expected = expected_amount(F.col("quantity"), F.col("price"))
    issue = amount_issue(F.col("sales_amount"), F.col("quantity"), F.col("price"))
    return sales.select(
        "order_number", "product_key", "sales_amount", "quantity", "price",
        expected.alias("expected_amount"), issue.alias("issue"),
    ).filter(F.col("issue").isNotNull())


def product_version_anomalies(products_dim: DataFrame) -> DataFrame:
    """Product versions with impossible or conflicting lifecycle dates, one row per issue."""
    checks = [
        ("missing_start", F.col("start_date").isNull()),
        ("end_before_start", F.col("end_date") < F.col("start_date")),
        ("overlaps_next", F.col("end_date").isNotNull() & ~F.col("is_current") & (F.col("end_date") >= F.col("valid_to"))),
        ("open_not_last", F.col("end_date").isNull() & ~F.col("is_current")),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return products_dim.select("product_id", F.explode(issues).alias("issue"), "product_key")


def _unpivot(raw: RawTables) -> DataFrame:
    """(table_name, column_name, value) for every cell of the six raw tables."""
    frames = []
    for table, df in raw.by_name().items():
        cols = S.RAW_COLUMNS[table]
        pairs = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
        ]))
        frames.append(df.select(F.lit(table).alias("table_name"), pairs.alias("_cell")).select(
            "table_name", "_cell.column_name", "_cell.value"
        ))
    return _union(frames)


def column_profile(raw: RawTables) -> DataFrame:
    """Nulls, empty, blank and padded values, distinct values and lengths of every raw column.

    Cells are first reduced to one row per distinct (table, column, value) with
    its count, so repeated values cost nothing downstream.
    """
    values = _unpivot(raw).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    blank = (v != "") & v.rlike(r"\A +\z")
    padded = ~blank & (v.startswith(" ") | v.endswith(" "))
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum(F.when(v.isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("null_count"),
        F.sum(F.when(v == "", F.col("n")).otherwise(0)).cast("bigint").alias("empty_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).cast("bigint").alias("blank_count"),
        F.sum(F.when(padded, F.col("n")).otherwise(0)).cast("bigint").alias("padded_count"),
        F.count(v).alias("distinct_count"),
        F.min(F.length(v)).alias("min_length"),
        F.max(F.length(v)).alias("max_length"),
    )


# Size of the distinct-count sketch (2**14 entries): exact below that many values,
# and within about 1% beyond.
SKETCH_LOG_SIZE = 14


def approx_column_profile(raw: RawTables) -> DataFrame:
    """Row, NULL and approximate distinct counts of every raw column, one aggregate per table."""
    frames = []
    for table, df in raw.by_name().items():
        # The sketch ignores empty strings, so every value gets a prefix.
        counted = [
            F.struct(
                F.lit(c).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count(F.when(F.col(c).isNull(), 1)).alias("null_count"),
                F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("v"), c), SKETCH_LOG_SIZE)), F.lit(0)).alias("approx_distinct"),
            )
            for c in S.RAW_COLUMNS[table]
        ]
        frames.append(df.agg(F.array(*counted).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns")))
    return _union(frames)


# Share of all sales lines from which a key counts as hot.
HOT_KEY_SHARE = 0.01


def hot_keys(sales_raw: DataFrame) -> DataFrame:
    """Product keys and customer ids that each hold at least one percent of all sales lines."""
    total = sales_raw.agg(F.count(F.lit(1)).alias("_total"))
    frames = []
    for column in ("sls_prd_key", "sls_cust_id"):
        counts = sales_raw.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value")).agg(
            F.count(F.lit(1)).alias("line_count")
        )
        frames.append(counts.withColumn("column_name", F.lit(column)))
    counted = _union(frames).join(F.broadcast(total), on=F.lit(True), how="inner")
    return counted.filter(F.col("line_count") >= F.col("_total") * HOT_KEY_SHARE).select(
        "column_name", "key_value", "line_count", (F.col("line_count") / F.col("_total")).alias("share")
    )


def duplicate_sales_lines(sales_raw: DataFrame) -> DataFrame:
    """Raw sales lines sent more than once, with the number of copies (NULL equals NULL)."""
    cols = list(S.RAW_COLUMNS[S.CRM_SALES])
    return count_copies(sales_raw, cols)[1].filter(F.col("copies") > 1)


def country_variants(raw: RawTables) -> DataFrame:
    """Spellings of country in the ERP locations with row and matched-customer counts."""
    spellings = raw.locations.groupBy(F.col("cntry").alias("raw_country")).agg(F.count(F.lit(1)).alias("location_rows"))
    pairs = raw.locations.select("cid", F.col("cntry").alias("raw_country")).filter(F.col("cid").isNotNull()).distinct()
    crm_rows = raw.customers.filter(F.col("cst_id").isNotNull()).groupBy("cst_id").agg(F.count(F.lit(1)).alias("_rows"))
    matched = pairs.join(crm_rows, pairs.cid == crm_rows.cst_id, "inner").groupBy("raw_country").agg(
        F.sum("_rows").cast("bigint").alias("customers")
    )
    return spellings.join(matched, spellings.raw_country.eqNullSafe(matched.raw_country), "left").select(
        spellings.raw_country,
        "location_rows",
        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"),
        F.upper(F.trim(spellings.raw_country)).alias("normalized"),
    )


def customer_enrichment_gaps(raw: RawTables) -> DataFrame:
    """Silver customers missing ERP birth date or country, by why the value is missing."""
    customers = raw.customers.select(F.col("cst_id").alias("_id"), normalize_customer_id("cst_id").alias("_nid"))
    frames = []
    for attribute, erp, value, prefix in (
        ("birth_date", raw.demographics, "bdate", DEMOGRAPHICS_PREFIX),
        ("country", raw.locations, "cntry", LOCATIONS_PREFIX),
    ):
        exact = erp.filter(F.col("cid").isNotNull()).groupBy(F.col("cid").alias("_e")).agg(
            F.max(F.coalesce(F.col(value) != "", F.lit(False))).alias("_has_value")
        )
        norm = erp.select(normalize_customer_id("cid", prefix).alias("_n")).filter(F.col("_n").isNotNull()).distinct()
        judged = (
            customers.join(exact, customers._id == exact._e, "left")
            .join(norm.withColumn("_norm_hit", F.lit(True)), customers._nid == F.col("_n"), "left")
        )
        reason = (
            F.when(F.col("_e").isNotNull(), F.when(~F.col("_has_value"), F.lit("empty_value")))
            .when(F.col("_norm_hit"), "key_format")
            .otherwise("no_row")
        )
        frames.append(judged.select(F.lit(attribute).alias("attribute"), reason.alias("reason")))
    return _union(frames).filter(F.col("reason").isNotNull()).groupBy("attribute", "reason").agg(
        F.count(F.lit(1)).alias("customers")
    )
