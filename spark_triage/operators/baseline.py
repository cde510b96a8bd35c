"""What share of errors is usual at each hour of the day, learned from past windows.

The model is a small table.  A window's score says how much more likely its
errors are under its own error share than under the usual one (a signed
log-likelihood ratio), so that a few errors among few rows weigh little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_SCHEMA = "hour int, usual_share double"
_PRIOR_ROWS = 100  # rows with the overall share that each hour starts from
_TYPICAL = 0.99  # share of the windows that the final model is learned from


def train(stats: DataFrame) -> DataFrame:
    """The model of windows with ``window_start``, ``total_count`` and ``error_count``.

    It is learned twice: the second time without the most unusual windows, so that
    past outages do not count as usual.  Without any windows it has no rows.
    """
    model = _shares(stats)
    scored = score(stats, model)
    limit = scored.agg(F.percentile_approx("anomaly_score", F.lit(_TYPICAL)).alias("limit"))
    return _shares(scored.join(F.broadcast(limit), F.col("anomaly_score") <= F.col("limit")))


def _shares(stats: DataFrame) -> DataFrame:
    sums = [F.sum("error_count").alias("errors"), F.sum("total_count").alias("rows")]
    hours = stats.groupBy(F.hour("window_start").alias("hour")).agg(*sums)
    overall = hours.agg(((F.sum("errors") + 1) / (F.sum("rows") + 2)).alias("overall"))
    usual = (F.col("errors") + _PRIOR_ROWS * F.col("overall")) / (F.col("rows") + _PRIOR_ROWS)
    return hours.join(F.broadcast(overall)).select("hour", usual.alias("usual_share"))


def write_model(model: DataFrame, path: str) -> None:
    model.coalesce(1).write.parquet(path)


def read_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def score(stats: DataFrame, model: DataFrame) -> DataFrame:
    """``stats`` with ``anomaly_score``: positive above the usual share, higher for more unusual windows.

    An hour that the model does not know counts as the mean of the others.
    """
    mean = model.agg(F.coalesce(F.avg("usual_share"), F.lit(0.5)).alias("_mean"))
    known = stats.withColumn("hour", F.hour("window_start")).join(F.broadcast(model), "hour", "left").join(F.broadcast(mean))
    usual, share = F.coalesce("usual_share", "_mean"), F.col("error_count") / F.col("total_count")

    def part(count, own, expected):
        return F.when(count > 0, count * F.log(own / expected)).otherwise(0.0)

    ratio = part(F.col("error_count"), share, usual) + part(F.col("total_count") - F.col("error_count"), 1 - share, 1 - usual)
    return known.withColumn("anomaly_score", F.when(share >= usual, ratio).otherwise(-ratio)).drop("hour", "usual_share", "_mean")
