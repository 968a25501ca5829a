"""Finish propensity: score recent starters from their first minutes, to target reminders.

Features come only from a starter's clean events up to ``window_minutes`` after
their first start: how much they answered, how fast, how often they skipped or
re-submitted, and the screen they used.  A gradient-boosted tree model from Spark
ML is trained on starters who entered before ``split_at`` and scores those who
entered at or after it.  Feature extraction is one aggregate per visitor; training
and scoring are distributed by Spark ML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise import config as C
from stepwise.config import DEFAULT_ROLES, Roles
from stepwise.operators.cohorts import action_cohorts
from stepwise.session import shared_dir

FEATURES = [
    "events",
    "answers",
    "distinct_questions",
    "max_question",
    "retries",
    "skips",
    "median_time",
    "negative_times",
    "resumes",
    "minutes_active",
    "screen_width",
    "entry_hour",
]


def starter_features(log: DataFrame, summary: DataFrame, window_minutes: int = 10, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One row per starter: label ``finished`` and features from the first minutes."""
    starters = action_cohorts(summary).join(
        summary.select(C.VISITOR, (F.col("finish_count") > 0).cast("int").alias("finished")), C.VISITOR
    )
    horizon = F.col("entered_at") + F.make_dt_interval(mins=F.lit(window_minutes))
    early = log.join(starters.select(C.VISITOR, "entered_at"), C.VISITOR).filter(F.col(C.TS) <= horizon)
    answer = F.col(C.STEP) == roles.answer
    t = F.col("time_taken")
    feats = early.groupBy(C.VISITOR).agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count_if(answer).cast("double").alias("answers"),
        F.count_distinct(F.when(answer, F.col("question_sequence"))).cast("double").alias("distinct_questions"),
        F.max(F.when(answer, F.col("question_sequence"))).cast("double").alias("max_question"),
        F.count_if(answer & F.col("is_retrying")).cast("double").alias("retries"),
        F.count_if(F.col("action") == "skipped").cast("double").alias("skips"),
        F.percentile_approx(F.when(answer & (t >= 0), t), 0.5).cast("double").alias("median_time"),
        F.count_if(answer & (t < 0)).cast("double").alias("negative_times"),
        F.count_if(F.col(C.STEP) == roles.resume).cast("double").alias("resumes"),
        ((F.unix_micros(F.max(C.TS)) - F.unix_micros(F.min(C.TS))) / F.lit(60e6)).alias("minutes_active"),
        F.max("context_screen_width").cast("double").alias("screen_width"),
        F.hour(F.min("entered_at")).cast("double").alias("entry_hour"),
    )
    return starters.join(feats, C.VISITOR, "left").na.fill(-1.0, subset=FEATURES)


def finish_propensity(
    log: DataFrame,
    summary: DataFrame,
    split_at: dt.datetime,
    window_minutes: int = 10,
    seed: int = 7,
) -> DataFrame:
    """Probability of finishing for starters entering at or after ``split_at``.

    Training reads its input many times, so the features (one row per starter) are kept in the
    session's shared folder and the log is read once.
    """
    shared_dir(log.sparkSession)  # checkpoints go to the session's shared folder
    data = starter_features(log, summary, window_minutes).checkpoint(eager=True)
    train = data.filter(F.col("entered_at") < F.lit(split_at)).withColumn("label", F.col("finished").cast("double"))
    score = data.filter(F.col("entered_at") >= F.lit(split_at))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"),
            GBTClassifier(maxIter=40, maxDepth=4, stepSize=0.1, seed=seed),
        ]
    ).fit(train)
    scored = model.transform(score)
    return scored.select(
        C.VISITOR,
        vector_to_array("probability")[1].alias("finish_probability"),
        F.col("finished").cast("int").alias("finished"),
    )
