"""Table layouts of the warehouse: the six raw extracts and the typed silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

CRM_CUSTOMERS = "crm_cust_info_raw"
CRM_PRODUCTS = "crm_prd_info_raw"
CRM_SALES = "crm_sales_details_raw"
ERP_DEMOGRAPHICS = "erp_cust_az12_raw"
ERP_LOCATIONS = "erp_loc_a101_raw"
ERP_CATEGORIES = "erp_px_cat_g1v2_raw"

# Raw extracts: column names in file order. Every column is nullable text.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    CRM_CUSTOMERS: (
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        "cst_marital_status", "cst_gndr", "cst_create_date",
    ),
    CRM_PRODUCTS: ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"),
    CRM_SALES: (
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
    ),
    ERP_DEMOGRAPHICS: ("cid", "bdate", "gen"),
    ERP_LOCATIONS: ("cid", "cntry"),
    ERP_CATEGORIES: ("id", "cat", "subcat", "maintenance"),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# Dated full extracts, kept month after month: the raw columns behind the date of the extract.
CRM_CUSTOMER_LOADS = "crm_cust_info_loads"
ERP_LOCATION_LOADS = "erp_loc_a101_loads"
LOAD_COLUMNS: dict[str, tuple[str, ...]] = {
    CRM_CUSTOMER_LOADS: ("load_dt", *RAW_COLUMNS[CRM_CUSTOMERS]),
    ERP_LOCATION_LOADS: ("load_dt", *RAW_COLUMNS[ERP_LOCATIONS]),
}

# Source files of each extract, relative to the folder that holds the exports.
RAW_SOURCE_FILES: dict[str, str] = {
    CRM_CUSTOMERS: "source_crm/cust_info.csv",
    CRM_PRODUCTS: "source_crm/prd_info.csv",
    CRM_SALES: "source_crm/sales_details.csv",
    ERP_DEMOGRAPHICS: "source_erp/CUST_AZ12.csv",
    ERP_LOCATIONS: "source_erp/LOC_A101.csv",
    ERP_CATEGORIES: "source_erp/PX_CAT_G1V2.csv",
}

# The CRM's marketing side: addressees of printed catalogues.
CRM_MAILING = "crm_mailing_raw"
MARKETING_COLUMNS: dict[str, tuple[str, ...]] = {CRM_MAILING: ("ml_id", "ml_name", "ml_street", "ml_city")}


def raw_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in (RAW_COLUMNS | LOAD_COLUMNS | MARKETING_COLUMNS)[table]])


CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("customer_key", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_date", T.DateType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("product_key", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("product_cost", T.DecimalType(12, 2)),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("maintenance_flag", T.BooleanType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

SALES_SCHEMA = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("product_key", T.StringType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("sales_amount", T.DecimalType(12, 2)),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DecimalType(12, 2)),
])

SALES_DERIVED_SCHEMA = T.StructType(SALES_SCHEMA.fields + [
    T.StructField("days_to_ship", T.IntegerType()),
    T.StructField("is_late", T.BooleanType()),
    T.StructField("revenue", T.DecimalType(12, 2)),
])

# Silver tables declared by the setup job, with their primary keys.
SILVER_TABLES: dict[str, T.StructType] = {"customers": CUSTOMERS_SCHEMA, "products": PRODUCTS_SCHEMA}
SILVER_KEYS: dict[str, str] = {"customers": "customer_id", "products": "product_id"}
