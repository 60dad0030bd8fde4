"""Which customers are about to stop using data.

What is known about a customer at a date comes from sessions before that date
alone. The model learns from past dates, whose following 30 days are known, and is
applied at the date in question.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simsight.operators.usage import distinct_sessions
from simsight.settings import fresh_path
from simsight.sources.raw import read_raw

HORIZON_DAYS = 30
RECENT_DAYS = (7, 30, 90)
FEATURES = ["recency", "tenure", "sessions", "gap", "active_days", "minutes", *(f"last_{n}" for n in RECENT_DAYS)]


def customers_before(daily: DataFrame, day: Column) -> DataFrame:
    """What is known about each customer at `day`, and whether none of the following 30 days has a session.

    Takes customer_id, date, sessions and minutes, one row per active day.
    """
    age = F.datediff(day, "date")
    past = age > 0
    counted = daily.groupBy("customer_id").agg(
        F.min(F.when(past, age)).cast("double").alias("since"),
        F.max(F.when(past, age)).cast("double").alias("first"),
        F.sum(F.when(past, F.col("sessions"))).alias("n"),
        F.count_if(past).alias("days"),
        F.sum(F.when(past, F.col("minutes"))).alias("used"),
        *(F.sum(F.when(past & (age <= n), F.col("sessions")).otherwise(0)).alias(f"n_{n}") for n in RECENT_DAYS),
        (F.count_if(age.between(1 - HORIZON_DAYS, 0)) == 0).cast("int").alias("churned"),
    )
    return counted.where("days > 0").select(
        "customer_id",
        "churned",
        F.log1p("since").alias("recency"),
        F.log1p("first").alias("tenure"),
        F.log1p("n").alias("sessions"),
        F.log1p(F.col("first") / F.col("days")).alias("gap"),
        F.log1p("days").alias("active_days"),
        F.log1p(F.coalesce("used", F.lit(0))).alias("minutes"),
        *(F.log1p(f"n_{n}").alias(f"last_{n}") for n in RECENT_DAYS),
    )


def active_days(usage: DataFrame) -> DataFrame:
    """Sessions and minutes of each customer and day; a session delivered twice counts once."""
    return distinct_sessions(usage).groupBy("customer_id", F.to_date("timestamp").alias("date")).agg(
        F.count("*").alias("sessions"), F.coalesce(F.sum("session_duration_min"), F.lit(0)).alias("minutes")
    )


def fit_churn(daily: DataFrame, day: str, periods: int = 1) -> PipelineModel:
    """Learn from the `periods` latest stretches of 30 days before `day`; older ones may no longer be typical."""
    day_ = F.lit(day).cast("date")
    known = daily.where(F.col("date") < day_)
    examples = customers_before(known, F.date_sub(day_, HORIZON_DAYS))
    for n in range(2, periods + 1):
        examples = examples.unionAll(customers_before(known, F.date_sub(day_, n * HORIZON_DAYS)))
    examples = examples.persist()
    try:
        return Pipeline(
            stages=[
                VectorAssembler(inputCols=FEATURES, outputCol="raw"),
                StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                LogisticRegression(labelCol="churned", regParam=0.001, maxIter=50),
            ]
        ).fit(examples)
    finally:
        examples.unpersist()


def customer_churn_model(spark: SparkSession, root: str, day: str = "2025-12-01", model_path: str | None = None) -> DataFrame:
    """Probability that a customer seen before `day` has no session in the 30 days from then on, and whether that came true.

    The fitted model is saved at `model_path`, or in a new folder of its own.
    """
    daily = active_days(read_raw(spark, root, "esim_usage"))
    path = model_path or fresh_path(spark, "models", "churn")
    fit_churn(daily, day).write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(customers_before(daily, F.lit(day).cast("date")))
    return scored.select("customer_id", "churned", vector_to_array("probability")[1].alias("churn_probability"))
