import datetime as dt
from decimal import Decimal

import pytest

from layerwise import schemas as S
from layerwise.operators.integrity import KeyViolation
from layerwise.plans import gold, silver
from tests.conftest import rows

CRM_CUSTOMERS = [
    ("1", "C1", " Ana ", "Ruiz ", "m", "FEMALE", "2024-01-05"),
    ("2", " C2", "\tBo", None, "Married", " M", None),
    ("3", "C3", " ", "Ito", "S", None, "20240229"),
    ("007", "C7", "Dev", "Rao", None, "m", "2024-03-01"),
]
DEMOGRAPHICS = [("1", "2999-01-01", "Male"), ("3", "", "Female"), ("7", "not a date", None)]
LOCATIONS = [("1", "DE "), ("2", ""), ("7", "US"), ("7", "FR")]
PRODUCTS = [
    ("10", "A", " Bolt ", "12.345", "R ", "2023-01-01", "2022-01-01"),
    ("11", "A", "Bolt", "", "R", "2024-01-01", None),
    ("12", "B", "Nut", None, None, None, None),
    ("13", "C", "Gear", "-12.345", "M", "2024-01-01", None),
    ("14", "a", "Ring", "12.3449", "T", "2024-01-01", None),
]
CATEGORIES = [("A", " Parts", "Fixings ", "YES"), ("B", "Parts", None, "0"), ("C", "Drive", "Gears", " yes")]


def frame(spark, table, data):
    return spark.createDataFrame(data, S.raw_schema(table))


def customers(spark, crm=CRM_CUSTOMERS, demo=DEMOGRAPHICS, loc=LOCATIONS):
    return silver.load_customers(
        frame(spark, S.CRM_CUSTOMERS, crm), frame(spark, S.ERP_DEMOGRAPHICS, demo), frame(spark, S.ERP_LOCATIONS, loc)
    )


def products(spark, crm=PRODUCTS, cats=CATEGORIES):
    return silver.load_products(frame(spark, S.CRM_PRODUCTS, crm), frame(spark, S.ERP_CATEGORIES, cats))


def test_customers_example(spark):
    d = dt.date
    assert rows(customers(spark)) == [
        (1, "C1", "Ana", "Ruiz", "Female", "Married", d(2999, 1, 1), "DE ", d(2024, 1, 5)),
        (2, " C2", "\tBo", None, "Unknown", "Unknown", None, "", None),
        (3, "C3", "", "Ito", "Unknown", "Single", None, None, d(2024, 2, 29)),
        (7, "C7", "Dev", "Rao", "Male", "Unknown", None, None, d(2024, 3, 1)),
    ]


def test_products_example(spark):
    d = dt.date
    assert rows(products(spark)) == [
        (10, "A", "Bolt", "R", Decimal("12.35"), "Parts", "Fixings", True, d(2023, 1, 1), d(2022, 1, 1)),
        (11, "A", "Bolt", "R", Decimal("0.00"), "Parts", "Fixings", True, d(2024, 1, 1), None),
        (12, "B", "Nut", None, Decimal("0.00"), "Parts", None, False, None, None),
        (13, "C", "Gear", "M", Decimal("-12.35"), "Drive", "Gears", None, d(2024, 1, 1), None),
        (14, "a", "Ring", "T", Decimal("12.34"), None, None, None, d(2024, 1, 1), None),
    ]


def replace_first(data, index, position, value):
    changed = [list(r) for r in data]
    changed[index][position] = value
    return [tuple(r) for r in changed]


@pytest.mark.parametrize("crm,demo,loc", [
    (replace_first(CRM_CUSTOMERS, 0, 0, None), DEMOGRAPHICS, LOCATIONS),
    (replace_first(CRM_CUSTOMERS, 1, 0, "1"), DEMOGRAPHICS, LOCATIONS),
    (CRM_CUSTOMERS + [("03", "C03", "X", "Y", "S", "F", None)], DEMOGRAPHICS, LOCATIONS),
    (CRM_CUSTOMERS, DEMOGRAPHICS + [("1", "1990-01-01", "F")], LOCATIONS),
    (replace_first(CRM_CUSTOMERS, 0, 0, ""), DEMOGRAPHICS, LOCATIONS),
    (replace_first(CRM_CUSTOMERS, 0, 0, "7.0"), DEMOGRAPHICS, LOCATIONS),
    (replace_first(CRM_CUSTOMERS, 0, 0, "2147483648"), DEMOGRAPHICS, LOCATIONS),
    (CRM_CUSTOMERS, replace_first(DEMOGRAPHICS, 0, 1, " "), LOCATIONS),
    (CRM_CUSTOMERS, replace_first(DEMOGRAPHICS, 0, 1, "2024-02-30"), LOCATIONS),
    (replace_first(CRM_CUSTOMERS, 0, 6, ""), DEMOGRAPHICS, LOCATIONS),
    (replace_first(CRM_CUSTOMERS, 0, 6, "2024"), DEMOGRAPHICS, LOCATIONS),
])
def test_customer_loads_that_must_fail(spark, crm, demo, loc):
    with pytest.raises(Exception):
        customers(spark, crm, demo, loc)


@pytest.mark.parametrize("crm,cats", [
    (replace_first(PRODUCTS, 0, 0, None), CATEGORIES),
    (replace_first(PRODUCTS, 1, 0, "10"), CATEGORIES),
    (PRODUCTS, CATEGORIES + [("A", "Other", "Sub", "no")]),
    (replace_first(PRODUCTS, 0, 3, " "), CATEGORIES),
    (replace_first(PRODUCTS, 0, 3, "1,000"), CATEGORIES),
    (replace_first(PRODUCTS, 0, 3, "9999999999.995"), CATEGORIES),
    (replace_first(PRODUCTS, 0, 5, ""), CATEGORIES),
    (replace_first(PRODUCTS, 0, 6, ""), CATEGORIES),
])
def test_product_loads_that_must_fail(spark, crm, cats):
    with pytest.raises(Exception):
        products(spark, crm, cats)


def test_key_violation_names_the_key(spark):
    with pytest.raises(KeyViolation, match="customer_id"):
        customers(spark, CRM_CUSTOMERS + [("1", "C1b", "A", "B", "M", "M", None)])


def test_sales_typing_is_lenient_and_derives_columns(spark):
    raw = frame(spark, S.CRM_SALES, [
        ("SO1", "A", "1", "20240101", "20240105", "20240111", "10.00", "2", "5.00"),
        ("SO1", "A", "1", "20240101", "20240115", "20240111", None, "3", "-2.005"),
        ("SO2", None, "-1", "0", "20240105", "20240111", "", "x", ""),
        ("SO2", "B", "0", "2024-01-03", None, "2019010", "7", None, "7"),
    ])
    d = dt.date
    assert rows(silver.build_sales_derived(raw)) == [
        ("SO1", "A", 1, d(2024, 1, 1), d(2024, 1, 5), d(2024, 1, 11), Decimal("10.00"), 2, Decimal("5.00"), 4, False, Decimal("10.00")),
        ("SO1", "A", 1, d(2024, 1, 1), d(2024, 1, 15), d(2024, 1, 11), None, 3, Decimal("-2.01"), 14, True, Decimal("-6.03")),
        ("SO2", None, -1, None, d(2024, 1, 5), d(2024, 1, 11), None, None, None, None, False, None),
        ("SO2", "B", 0, d(2024, 1, 3), None, None, Decimal("7.00"), None, Decimal("7.00"), None, None, Decimal("7.00")),
    ]


def test_version_join_resolves_one_version_per_line(spark):
    prods = products(spark, [
        ("1", "K", "Old", "1", "R", "2020-01-01", None),
        ("2", "K", "New", "2", "R", "2022-01-01", None),
        ("3", "K", "Newer", "3", "R", None, None),
        ("4", "L", "Only", "4", "R", "2021-01-01", None),
    ], [])
    dim = gold.dim_products(prods)
    assert [(r.product_id, r.valid_from, r.valid_to, r.is_current) for r in dim.orderBy("product_id").collect()] == [
        (1, dt.date(2020, 1, 1), dt.date(2022, 1, 1), False),
        (2, dt.date(2022, 1, 1), None, True),
        (3, None, dt.date(2020, 1, 1), False),
        (4, None, None, True),
    ]
    sales = silver.build_sales_derived(frame(spark, S.CRM_SALES, [
        ("S1", "K", "1", "19991231", None, None, "1", "1", "1"),
        ("S2", "K", "1", "20200101", None, None, "1", "1", "1"),
        ("S3", "K", "1", "20211231", None, None, "1", "1", "1"),
        ("S4", "K", "1", "20220101", None, None, "1", "1", "1"),
        ("S5", "K", "1", None, None, None, "1", "1", "1"),
        ("S6", "k", "1", "20220101", None, None, "1", "1", "1"),
        ("S7", None, "1", "20220101", None, None, "1", "1", "1"),
        ("S8", "L", "1", "19000101", None, None, "1", "1", "1"),
    ]))
    fact = gold.fact_sales(sales, dim)
    assert sorted((r.order_number, r.product_id) for r in fact.collect()) == [
        ("S1", 3), ("S2", 1), ("S3", 1), ("S4", 2), ("S5", 2), ("S6", None), ("S7", None), ("S8", 4),
    ]
