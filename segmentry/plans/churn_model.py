"""How likely each carrier's users are to leave next month, learnt from their history.

A device's history is the set of carriers and months it was seen with, one
short row per device. Every past month in which it used a carrier is an
example: the months before it are the facts, the month after it the outcome.
Facts are few yes-or-no values, so equal examples are counted and the model is
fitted to the counts; their number does not grow with the devices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.columns import array_of, month_number
from segmentry.plans.defaults import CARRIERS
from segmentry.session import output_target
from segmentry.sources.tables import Tables

LAGS = 11  # earlier months that count as facts
RECENT = 6  # months, the current one included, that are also counted together


def carrier_history(connections: DataFrame, carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """``ifa`` and ``uses``: every (carrier, month number) a device was seen with."""
    named = F.array_intersect(array_of(carriers), F.col("req_connection.req_carrier_name"))
    return (connections.where(F.col("ifa").isNotNull())
            .select("ifa", F.explode(named).alias("carrier"), month_number("period").alias("month"))
            .groupBy("ifa").agg(F.collect_set(F.struct("carrier", "month")).alias("uses")))


def _used(ago: int) -> Column:
    return F.array_contains("uses", F.struct("carrier", (F.col("month") - ago).alias("month")))


def examples(history: DataFrame, months: Column, carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """One row per device, carrier and used month that ``months`` picks: its ``facts`` and whether it ``left``."""
    rows = history.select("ifa", "uses", F.inline("uses")).where(months)
    before = [_used(k).cast("double") for k in range(1, LAGS + 1)]
    recent = sum(before[:RECENT - 1], F.lit(0.0))
    others = F.size(F.filter("uses", lambda u: (u["month"] == F.col("month")) & (u["carrier"] != F.col("carrier"))))
    # The first carrier is the one that the others are compared with.
    named = [(F.col("carrier") == c).cast("double") for c in carriers[1:]]
    return rows.select("ifa", "carrier", F.array(*before, recent * recent, others.cast("double"), *named).alias("facts"),
                       (~_used(-1)).alias("left"))


def train(history: DataFrame, first: int, last: int, carriers: Sequence[str] = CARRIERS) -> LogisticRegressionModel:
    """A model of leaving, from the months ``first`` to ``last`` and what came after each.

    The month after ``last`` is the newest that the model knows of. Two made
    examples, one of each outcome, keep it defined where there are none.
    """
    found = examples(history, F.col("month").between(first, last), carriers)
    counts = found.groupBy("facts", F.col("left").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    width = LAGS + 2 + len(carriers) - 1
    made = history.sparkSession.createDataFrame([([0.0] * width, 0.0, 1.0), ([0.0] * width, 1.0, 1.0)], counts.schema)
    rows = counts.unionByName(made).withColumn("features", array_to_vector("facts"))
    return LogisticRegression(weightCol="weight", regParam=0.01).fit(rows)


def score(history: DataFrame, model: LogisticRegressionModel, month: int, carriers: Sequence[str] = CARRIERS) -> DataFrame:
    """``carrier``, ``ifa``, ``left`` and ``score`` for every user of a month."""
    users = examples(history, F.col("month") == month, carriers).withColumn("features", array_to_vector("facts"))
    return model.transform(users).select("carrier", "ifa", "left", vector_to_array("probability")[1].alias("score"))


def churn_scores(spark: SparkSession, root: str, period: str = "202111", carriers: Sequence[str] = CARRIERS,
                 train_months: int = 12, out: str | None = None) -> DataFrame:
    """Every user of each carrier in ``period`` with its estimated probability of leaving.

    The model learns from the ``train_months`` months before ``period`` and
    never sees what came after it. It is saved under ``out`` (else the
    session's output folder), one folder per period, so later months can be
    scored with it: ``LogisticRegressionModel.load`` and ``score``.
    ``churned`` says whether the user was absent from the carrier in the next month.
    """
    history = carrier_history(Tables(spark, root).connections, carriers)
    month = int(period[:4]) * 12 + int(period[4:6])
    model = train(history, month - train_months, month - 1, carriers)
    model.write().overwrite().save(f"{out or output_target(spark, 'churn_scores')}/model-{period}")
    return score(history, model, month, carriers).withColumnRenamed("left", "churned")
