"""Learned models over the gold sales tables, trained and scored with Spark ML.

Feature engineering is done with DataFrame expressions; training runs on
``pyspark.ml`` estimators, whose optimisers aggregate gradients across
partitions, so neither training nor scoring gathers rows on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerwise.config import write_once
from layerwise.plans.gold import order_month


def _category(c: str) -> F.Column:
    """A categorical feature value: NULL, empty and blank values become 'none'."""
    return F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit("none"))


def _categorical(columns: list[str]) -> tuple[list, list[str]]:
    """One indexer and one encoder for all string columns; unseen and NULL values get their own slot."""
    indexed, encoded = [f"{c}_idx" for c in columns], [f"{c}_vec" for c in columns]
    stages = [
        StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
    ]
    return stages, encoded


def _probability() -> F.Column:
    """The positive-class probability of a fitted classifier's output."""
    return vector_to_array(F.col("probability")).getItem(1)


def late_shipment_features(flat: DataFrame) -> DataFrame:
    """Order facts known before shipping: order month and weekday, product, quantity, price, country."""
    return flat.filter(F.col("is_late").isNotNull()).select(
        "order_number", "product_key", "is_late",
        F.coalesce(F.month("order_date").cast("string"), F.lit("none")).alias("order_month_of_year"),
        F.coalesce(F.dayofweek("order_date").cast("string"), F.lit("none")).alias("order_weekday"),
        _category("category").alias("category_feature"),
        _category("product_line").alias("product_line_feature"),
        _category("country").alias("country_feature"),
        F.log1p(F.greatest(F.coalesce(F.col("quantity"), F.lit(0)), F.lit(0)).cast("double")).alias("log_quantity"),
        (F.coalesce(F.col("quantity"), F.lit(0)) >= 50).cast("double").alias("bulk"),
        F.log1p(F.abs(F.coalesce(F.col("price"), F.lit(0))).cast("double")).alias("log_price"),
        F.col("is_late").cast("double").alias("label"),
    )


def is_held_out(order_number: F.Column) -> F.Column:
    """Lines kept out of training to measure the model: order numbers ending in 0 or 5."""
    return F.coalesce(F.substring(order_number, -1, 1).isin("0", "5"), F.lit(False))


# Lines that a task holds in memory while a model passes over them many times, about.
TRAINING_ROWS = 500_000


def spread_for_training(rows: DataFrame, count: int) -> DataFrame:
    """Up to ``count`` rows in tasks of bounded size, as Spark fills a task by the size of compressed files."""
    parts = -(-count // TRAINING_ROWS)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


def late_shipment_model(flat: DataFrame) -> DataFrame:
    """Train a logistic model of late shipment and score every line with a known outcome."""
    features = write_once(late_shipment_features(flat), "late-shipment-features")
    cat_stages, encoded = _categorical(
        ["order_month_of_year", "order_weekday", "category_feature", "product_line_feature", "country_feature"]
    )
    assembler = VectorAssembler(inputCols=encoded + ["log_quantity", "bulk", "log_price"], outputCol="features")
    training = features.filter(~is_held_out(F.col("order_number"))).drop("order_number", "product_key", "is_late")
    model = Pipeline(stages=cat_stages + [assembler, LogisticRegression(maxIter=50, regParam=0.001)]).fit(
        spread_for_training(training, features.count())
    )
    return model.transform(features).select(
        "order_number", "product_key", "is_late", _probability().alias("late_probability")
    )


# Number of customer segments found by k-means, and its seed for repeatable runs.
RFM_SEGMENTS = 4
RFM_SEED = 7


def rfm_table(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency (days before the latest order date), frequency (orders) and monetary value per CRM customer."""
    known = customers.select(F.col("customer_id")).filter(F.col("customer_id").isNotNull()).distinct()
    lines = sales.filter(F.col("customer_id").isNotNull()).join(known, "customer_id", "left_semi")
    per_customer = write_once(lines.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("frequency"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).cast("decimal(22,2)").alias("monetary"),
    ), "customer-sums")
    latest = per_customer.agg(F.max("last_order_date").alias("_latest"))
    return per_customer.join(F.broadcast(latest), on=F.lit(True), how="inner").select(
        "customer_id",
        F.datediff("_latest", "last_order_date").alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_kmeans(sales: DataFrame, customers: DataFrame, k: int = RFM_SEGMENTS) -> DataFrame:
    """Cluster customers on scaled recency, frequency and monetary value.

    Segments are numbered by the mean monetary value of their members, 1 being
    the most valuable. Training passes over the customers many times, so the sales lines
    are summed up once (see ``rfm_table``) and only the written sums are read again.
    """
    rfm = rfm_table(sales, customers).filter(F.col("recency_days").isNotNull())
    prepared = rfm.select(
        "*",
        F.col("recency_days").cast("double").alias("r"),
        F.log1p(F.col("frequency").cast("double")).alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")).alias("m"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=RFM_SEED, featuresCol="features", predictionCol="cluster"),
    ])
    clustered = pipeline.fit(prepared).transform(prepared)
    value = clustered.groupBy("cluster").agg(F.avg("m").alias("_value"))
    ranked = value.select("cluster", F.row_number().over(Window.orderBy(F.desc("_value"))).alias("segment"))
    return clustered.join(F.broadcast(ranked), "cluster").select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment")
    )


# Months forecast beyond the last month with sales.
FORECAST_MONTHS = 12


def revenue_forecast(flat: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Monthly revenue history and a trend-plus-season forecast for the next ``horizon`` months.

    The model is a linear regression on a month counter and month-of-year
    indicators, fitted on monthly totals (one row per month).
    """
    monthly = flat.filter(F.col("order_date").isNotNull()).groupBy(order_month().alias("order_month")).agg(
        F.sum("revenue").cast("double").alias("revenue")
    )
    bounds = monthly.agg(F.min("order_month").alias("_first"), F.max("order_month").alias("_last"))
    future = bounds.select(
        F.explode(F.sequence(F.add_months("_last", 1), F.add_months("_last", horizon), F.expr("INTERVAL 1 MONTH"))).alias("order_month")
    )
    calendar = monthly.unionByName(future.withColumn("revenue", F.lit(None).cast("double")))
    with_bounds = calendar.join(F.broadcast(bounds), on=F.lit(True), how="inner")
    featured = with_bounds.select(
        "order_month", "revenue",
        F.months_between("order_month", "_first").cast("double").alias("t"),
        F.month("order_month").cast("string").alias("month_of_year"),
    )
    stages, encoded = _categorical(["month_of_year"])
    pipeline = Pipeline(stages=stages + [
        VectorAssembler(inputCols=["t"] + encoded, outputCol="features"),
        LinearRegression(labelCol="revenue", featuresCol="features", regParam=0.01),
    ])
    model = pipeline.fit(featured.filter(F.col("revenue").isNotNull()))
    scored = model.transform(featured)
    return scored.select(
        "order_month",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"),
        F.col("revenue").isNull().alias("is_forecast"),
    )


# A customer has churned when they place no order in this many days before the latest order date.
CHURN_DAYS = 180


def _customer_history(flat: DataFrame, customers: DataFrame, as_of: F.Column) -> DataFrame:
    lines = flat.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") <= as_of))
    history = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_number").alias("orders"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0))).cast("double").alias("revenue"),
    )
    return customers.select("customer_id", "gender", "marital_status", "country", "birth_date").join(
        history, "customer_id", "left"
    )


def _churn_features(profile: DataFrame, as_of: F.Column) -> DataFrame:
    return profile.select(
        "customer_id",
        F.datediff(as_of, "last_order").cast("double").alias("recency_days"),
        F.coalesce(F.datediff(as_of, "last_order"), F.lit(0)).cast("double").alias("known_recency"),
        F.col("last_order").isNull().cast("double").alias("never_ordered"),
        F.coalesce(F.datediff("last_order", "first_order"), F.lit(0)).cast("double").alias("tenure_days"),
        F.log1p(F.coalesce(F.col("orders"), F.lit(0)).cast("double")).alias("log_orders"),
        F.log1p(F.greatest(F.coalesce(F.col("revenue"), F.lit(0.0)), F.lit(0.0))).alias("log_revenue"),
        F.coalesce(F.floor(F.datediff(as_of, "birth_date") / 365.25), F.lit(-1)).cast("double").alias("age_years"),
        _category("gender").alias("gender_feature"),
        _category("marital_status").alias("marital_feature"),
        _category("country").alias("country_feature"),
    )


def customer_churn_model(flat: DataFrame, customers: DataFrame) -> DataFrame:
    """Learn who stops buying and score every customer on their full history.

    Training looks back from a cut-off ``CHURN_DAYS`` before the latest order
    date: features use only history up to the cut-off and the label says
    whether the customer ordered again after it. Scoring uses the same features
    computed at the latest order date.
    """
    latest_date = flat.agg(F.max("order_date")).first()[0]
    latest = F.lit(latest_date).cast("date")
    cutoff = F.date_sub(latest, CHURN_DAYS)
    past = _churn_features(_customer_history(flat, customers, cutoff), cutoff)
    after = flat.filter(F.col("customer_id").isNotNull() & (F.col("order_date") > cutoff)).select(
        "customer_id"
    ).distinct().withColumn("_active", F.lit(1.0))
    training = past.filter(F.col("recency_days").isNotNull()).join(after, "customer_id", "left").withColumn(
        "label", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)
    )
    stages, encoded = _categorical(["gender_feature", "marital_feature", "country_feature"])
    numeric = ["known_recency", "never_ordered", "tenure_days", "log_orders", "log_revenue", "age_years"]
    pipeline = Pipeline(stages=stages + [
        VectorAssembler(inputCols=numeric + encoded, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(write_once(training, "churn-training"))
    current = _churn_features(_customer_history(flat, customers, latest), latest)
    return model.transform(current).select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.round(F.expm1("log_orders")).cast("bigint").alias("orders"),
        _probability().alias("churn_probability"),
    )
