"""Error-spike detection over decoded log rows.

An error is a row with status exactly 500 and a message present (an empty
message counts, a null one does not).  Per event-time window the statistics
are the row count, the error count and their ratio; a window fires when the
rate and the count both pass their strict thresholds.  The evidence of a
firing window is its distinct error messages in code-point order, capped at
10, joined by newlines.

Plan shape: the statistics are a two-level aggregate (de-duplicated records,
then windows with map-side partial counts), so a window that holds a large
share of all rows is combined before the shuffle.  Evidence is taken from
distinct (window, message) pairs, also combined map-side, and is ranked with a
per-window top-k that Spark applies before the shuffle as well.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_triage import config


def is_error(status: str = "status_code", message: str = "error_message", error_status: int = config.ERROR_STATUS) -> Column:
    """Status exactly ``error_status`` with a non-null message."""
    return F.coalesce((F.col(status) == error_status) & F.col(message).isNotNull(), F.lit(False))


def error_logs(logs: DataFrame, error_status: int = config.ERROR_STATUS) -> DataFrame:
    """The rows that count as errors."""
    return logs.where(is_error(error_status=error_status))


def with_window(df: DataFrame, window: str = config.WINDOW, time: str = "event_time") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling event-time
    window (epoch-aligned); rows without a time are left out."""
    w = F.window(F.col(time), window)
    return df.where(F.col(time).isNotNull()).withColumn("window_start", w.start).withColumn("window_end", w.end)


def errors_only(logs: DataFrame, error_status: int = config.ERROR_STATUS) -> DataFrame:
    """All rows, but with status and message only where they count as errors,
    which is all that detection needs."""
    error = is_error(error_status=error_status)
    return logs.withColumns({name: F.when(error, F.col(name)) for name in ("status_code", "error_message")})


def stats_columns(error: Column | None = None, error_status: int = config.ERROR_STATUS) -> list[Column]:
    """The two counts as aggregate expressions."""
    error = is_error(error_status=error_status) if error is None else error
    return [
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(error).alias("error_count"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("error_rate", F.try_divide(F.col("error_count").cast("double"), F.col("total_count")))


def error_stats(
    logs: DataFrame, window: str = config.WINDOW, error_status: int = config.ERROR_STATUS, error: Column | None = None
) -> DataFrame:
    """Per window with rows: ``total_count``, ``error_count``, ``error_rate``.

    ``error`` says which rows are errors, for rows without status and message."""
    return with_rate(
        with_window(logs, window).groupBy("window_start", "window_end").agg(*stats_columns(error, error_status))
    )


def fires(
    rate: float = config.ERROR_RATE_THRESHOLD, count: int = config.ERROR_COUNT_THRESHOLD
) -> Column:
    """The spike rule on the two counts, exact and strict:
    ``error_count / total_count > rate`` and ``error_count > count``."""
    f = Fraction(str(rate))
    e = F.col("error_count").cast("decimal(38,0)")
    t = F.col("total_count").cast("decimal(38,0)")
    return (e * f.denominator > t * f.numerator) & (F.col("error_count") > count)


def alert_rule(
    stats: DataFrame, rate: float = config.ERROR_RATE_THRESHOLD, count: int = config.ERROR_COUNT_THRESHOLD
) -> DataFrame:
    """The windows (or batches) whose statistics fire."""
    return stats.where(fires(rate, count))


def distinct_errors(logs: DataFrame, window: str = config.WINDOW, error_status: int = config.ERROR_STATUS) -> DataFrame:
    """Distinct error messages per window, compared as exact strings."""
    return with_window(error_logs(logs, error_status), window).select("window_start", "error_message").distinct()


def ranked_sample(messages: DataFrame, group: list[str], limit: int = config.EVIDENCE_LIMIT) -> DataFrame:
    """The first ``limit`` messages of each group in code-point order, with
    ``rank`` 1..limit.  ``messages`` holds distinct (group, error_message)."""
    w = Window.partitionBy(*group).orderBy(F.col("error_message").asc())
    return messages.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)


def evidence_sample(
    alerts: DataFrame, messages: DataFrame, group: list[str] | None = None, limit: int = config.EVIDENCE_LIMIT
) -> DataFrame:
    """Evidence of the firing groups: ``group..., rank, error_message``."""
    group = group or ["window_start"]
    firing = messages.join(alerts.select(*group), group, "left_semi")
    return ranked_sample(firing, group, limit).select(*group, F.col("rank").cast("int"), "error_message")


def evidence_text(sample: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Join each group's sample in rank order with single newlines."""
    group = group or ["window_start"]
    ordered = F.sort_array(F.collect_list(F.struct("rank", "error_message")))
    return sample.groupBy(*group).agg(F.array_join(F.transform(ordered, lambda s: s["error_message"]), "\n").alias("evidence"))


def spike_windows(
    logs: DataFrame,
    window: str = config.WINDOW,
    rate: float = config.ERROR_RATE_THRESHOLD,
    count: int = config.ERROR_COUNT_THRESHOLD,
    limit: int = config.EVIDENCE_LIMIT,
    error_status: int = config.ERROR_STATUS,
) -> DataFrame:
    """Which windows had an error spike, and what the errors were:
    ``window_start, window_end, total_count, error_count, error_rate, evidence``."""
    alerts = alert_rule(error_stats(logs, window, error_status), rate, count)
    sample = evidence_sample(alerts, distinct_errors(logs, window, error_status), limit=limit)
    text = evidence_text(sample)
    return alerts.join(text, "window_start", "left").select(
        "window_start", "window_end", "total_count", "error_count", "error_rate", F.coalesce("evidence", F.lit("")).alias("evidence")
    )
