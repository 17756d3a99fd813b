"""Forecasting how many people accept an event, from what earlier versions of it said."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.operators.sampling import split_sides
from feedyard.plans.history import current_events_history
from feedyard.plans.models import SPLIT_SEED, written
from feedyard.session import fresh_dir

DAY = 86_400_000
FEATURES = ("known", "accepted", "growth", "days_left", "versions")


def earlier_facts(history: DataFrame) -> DataFrame:
    """Per event with several versions: ``actual``, its current count, and what its earlier versions say.

    Earlier versions are those last modified before the current one; versions without that time count for nothing.
    Counts and days enter as logarithms, so that a few very large events do not rule the others.
    """
    event = Window.partitionBy("event_id")
    when = F.max(F.when(F.col("is_current"), F.col("mtime"))).over(event)
    rows = history.withColumns({"now": when, "all_versions": F.count(F.lit(1)).over(event)})
    before = F.col("mtime") < F.col("now")
    counted = before & F.col("yes_rsvp_count").isNotNull()
    version = F.struct("mtime", "version", "yes_rsvp_count", "time")
    facts = rows.where("all_versions > 1 and now is not null").groupBy("event_id").agg(
        F.max(F.when(F.col("is_current"), F.col("yes_rsvp_count"))).alias("actual"),
        F.count_if(before).alias("earlier"),
        F.max(F.when(counted, version)).alias("last"),
        F.min(F.when(counted, version)).alias("first"),
    )
    size = lambda count: F.log1p(F.greatest(count, F.lit(0)).cast("double"))
    known = lambda value: F.coalesce(value, F.lit(0.0))
    return facts.where("actual is not null").select(
        "event_id",
        "actual",
        F.col("last").isNotNull().cast("double").alias("known"),
        known(size(F.col("last.yes_rsvp_count"))).alias("accepted"),
        known(size(F.col("last.yes_rsvp_count")) - size(F.col("first.yes_rsvp_count"))).alias("growth"),
        known(size((F.col("last.time").cast("double") - F.col("last.mtime")) / DAY)).alias("days_left"),
        F.log1p(F.col("earlier").cast("double")).alias("versions"),
    )


def forecast(facts: DataFrame, out: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Learn from three quarters of the events and forecast the others.

    Under ``out``: the events with their side, the model, the forecasts, and their mean absolute error beside that
    of always answering the mean of the training events.  Without training events the last known count is the forecast.
    """
    sides = written(split_sides(facts, F.col("event_id"), 0.25, seed), f"{out}/events")
    sides = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sides)
    train, test = sides.where("side = 'train'"), sides.where("side = 'test'")
    if train.isEmpty():
        scored = test.withColumn("prediction", F.col("accepted"))
    else:
        target = F.log1p(F.greatest("actual", F.lit(0)).cast("double"))
        model = LinearRegression(labelCol="target", regParam=0.001).fit(train.withColumn("target", target))
        model.write().overwrite().save(f"{out}/model")
        scored = model.transform(test)
    # The logarithm of any count is below 44.
    predicted = F.greatest(F.expm1(F.least("prediction", F.lit(44.0))), F.lit(0.0))
    found = written(scored.select("event_id", "actual", predicted.alias("predicted")), f"{out}/forecasts")
    error = lambda guess: F.avg(F.abs(F.col("actual") - guess))
    mean = train.agg(F.avg("actual").alias("mean"))
    errors = found.join(mean, how="left").agg(error(F.col("predicted")).alias("error"), error(F.col("mean")).alias("error_of_mean"), F.count(F.lit(1)).alias("events"))
    errors.write.mode("overwrite").parquet(f"{out}/error")
    return found


def forecast_rsvps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forecast the accepted invitations of held-out events, beside the actual number."""
    return forecast(earlier_facts(current_events_history(spark, root)), out or fresh_dir(spark, "rsvp-forecast"))
