"""Learned models checked on held-out data."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from layerwise import jobs
from layerwise.plans import models, reports
from layerwise.plans.models import is_held_out
from tests.conftest import data_folder


def test_late_shipment_model_on_held_out_lines(spark):
    scored = jobs.late_shipment_model(spark, data_folder("sf0.01")).cache()
    known = jobs.sales_flat(spark, data_folder("sf0.01")).filter(F.col("is_late").isNotNull()).count()
    assert scored.count() == known
    held = scored.filter(is_held_out(F.col("order_number"))).select(
        F.col("is_late").cast("double").alias("label"), "late_probability"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(held)
    mean_p, share = held.agg(F.avg("late_probability"), F.avg("label")).first()
    assert auc >= 0.65
    assert abs(mean_p - share) <= 0.02
    assert scored.filter((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0


def test_rfm_segments_and_forecast(spark):
    folder = data_folder("sf0.001")
    segments = jobs.rfm_kmeans(spark, folder)
    assert segments.select("customer_id").distinct().count() == segments.count()
    assert {r.segment for r in segments.select("segment").distinct().collect()} <= {1, 2, 3, 4}
    forecast = jobs.revenue_forecast(spark, folder)
    assert forecast.filter("is_forecast").count() == 12
    assert forecast.filter("forecast_revenue < 0").count() == 0
    churn = jobs.customer_churn_model(spark, folder)
    assert churn.filter("churn_probability < 0 OR churn_probability > 1").count() == 0


def test_churn_on_held_out_months(spark):
    folder = data_folder("sf0.01")
    sales = jobs.sales_derived_columns(spark, folder).filter(F.col("order_date").isNotNull())
    cutoff = F.date_sub(F.lit(sales.agg(F.max("order_date")).first()[0]), models.CHURN_DAYS)
    known, later = sales.filter(F.col("order_date") <= cutoff), sales.filter(F.col("order_date") > cutoff)

    stayed = later.select("customer_id").distinct().withColumn("stayed", F.lit(1.0))
    scored = models.customer_churn_model(known, jobs.dim_customers(spark, folder)).join(stayed, "customer_id", "left")
    held = scored.select(F.when(F.col("stayed").isNull(), 1.0).otherwise(0.0).alias("label"), "churn_probability")
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(held)
    assert auc >= 0.6


def test_forecast_beats_the_past_mean_on_held_out_months(spark):
    # Needs the larger tables: with few orders a month, single bulk orders decide the revenue.
    sales = jobs.sales_derived_columns(spark, data_folder("sf0.1"))
    months = {r.order_month: float(r.revenue) for r in reports.monthly_sales_trend(sales).collect()}
    start = sorted(months)[-6]
    forecast = models.revenue_forecast(sales.filter(F.col("order_date") < F.lit(start))).filter("is_forecast")
    expected = {r.order_month: r.forecast_revenue for r in forecast.collect()}
    past = [v for m, v in months.items() if m < start]
    held = {m: v for m, v in months.items() if m >= start}
    error = sum(abs(v - expected[m]) for m, v in held.items())
    assert error < sum(abs(v - sum(past) / len(past)) for v in held.values())


def test_segments_sum_up_the_sales_lines_once(spark):
    # Made-up customers: 40 of them, in two clearly different groups.
    lines = [(c, f"O{c}-{i}", f"2024-0{1 + c % 2}-01", 10.0 + 1000 * (c % 2)) for c in range(40) for i in range(1 + c % 2)]
    read = spark.sparkContext.accumulator(0)
    sales = spark.createDataFrame(
        spark.sparkContext.parallelize(lines, 2).map(lambda line: read.add(1) or line),
        "customer_id int, order_number string, order_date string, revenue double",
    ).withColumn("order_date", F.to_date("order_date"))
    segments = models.rfm_kmeans(sales, spark.range(40).select(F.col("id").cast("int").alias("customer_id")), k=2)
    assert {(r.customer_id % 2, r.segment) for r in segments.collect()} == {(1, 1), (0, 2)}
    assert read.value == len(lines)


def test_training_tasks_stay_small(spark, monkeypatch):
    monkeypatch.setattr(models, "TRAINING_ROWS", 100)
    assert models.spread_for_training(spark.range(1000).coalesce(1), 1000).rdd.getNumPartitions() == 10
    assert models.spread_for_training(spark.range(50).coalesce(1), 50).rdd.getNumPartitions() == 1
