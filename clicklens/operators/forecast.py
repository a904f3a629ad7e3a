"""Forecast of which users will pay soon, learned from the log itself.

The model learns from past dates: what users had done before each date, and
whether they paid in the days after it. The same measures of what users have
done until now then give the forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize

#: Days before a date over which a user's sessions are counted.
WINDOWS = (7, 14)


def _pays() -> Column:
    return F.size("pay_category_ids") > 0


def activity(actions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(user_id, features) of every user with an action before ``as_of``: how many
    sessions, actions and payments the user had in the last days, and how long ago
    the last action and the last payment were. What is older counts only as
    having happened, so that the length of the log does not matter."""
    sessions = (
        actions.where(F.col("action_time") < F.lit(as_of))
        .groupBy("user_id", "session_id")
        .agg(
            F.max("action_time").alias("last_action"),
            F.max(F.when(_pays(), F.col("action_time"))).alias("last_payment"),
            F.count("*").alias("actions"),
            F.count_if(_pays()).alias("payments"),
        )
    )
    measures = []
    for days in WINDOWS:
        recent = (F.col("last_action") >= F.lit(as_of - dt.timedelta(days=days))).cast("bigint")
        measures += [F.log1p(F.sum(recent * n)) for n in (F.lit(1), F.col("actions"), F.col("payments"))]
    oldest = F.lit(float(max(WINDOWS)))
    for last in ("last_action", "last_payment"):
        days = (F.unix_seconds(F.lit(as_of)) - F.unix_seconds(F.max(last))) / F.lit(86400.0)
        measures.append(F.least(F.coalesce(days, oldest), oldest))
    return sessions.groupBy("user_id").agg(F.array(*measures).alias("features"))


def with_payers(users: DataFrame, actions: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """``users`` with ``paid``: whether they pay within ``days`` days from ``as_of``."""
    soon = (F.col("action_time") >= F.lit(as_of)) & (F.col("action_time") < F.lit(as_of + dt.timedelta(days=days)))
    # Written, so that Spark can tell its size and split a large join.
    payers = materialize(actions.where(soon & _pays()).select("user_id").distinct())
    return users.join(payers.withColumn("paid", F.lit(True)), "user_id", "left").fillna(False, ["paid"])


def learn(actions: DataFrame, as_of: dt.datetime, days: int = 7) -> LogisticRegressionModel:
    """A model of who pays within ``days`` days, from actions before ``as_of`` only.

    One payer and one other user without recent actions are added, so that a
    log that is too short or holds no payment gives a cautious model too."""
    known = actions.where(F.col("action_time") < F.lit(as_of))
    start = as_of - dt.timedelta(days=days)
    examples = with_payers(activity(known, start), known, start, days).select("features", "paid")
    idle = [0.0] * (3 * len(WINDOWS)) + [float(max(WINDOWS))] * 2
    added = actions.sparkSession.createDataFrame([(idle, True), (idle, False)], examples.schema)
    rows = materialize(examples.unionByName(added))
    labelled = rows.select(array_to_vector("features").alias("features"), F.col("paid").cast("double").alias("label"))
    return LogisticRegression(regParam=0.01, maxIter=50).fit(labelled)


def forecast(model: LogisticRegressionModel, actions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(user_id, probability) of every user with an action before ``as_of``, rounded,
    since the order in which Spark adds up numbers moves the last digits."""
    users = activity(actions, as_of).select("user_id", array_to_vector("features").alias("features"))
    pays = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(users).select("user_id", F.round(pays, 6).alias("probability"))
