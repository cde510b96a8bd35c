"""Reports over the log history: outages, silences, visits, and how a detection rule would have done."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_triage import config
from spark_triage.operators import baseline, detect
from spark_triage.operators.stretches import joined_spans, silences
from spark_triage.plans import logs as log_plans
from spark_triage.sources import logs as L

MINUTE = 60_000_000  # microseconds
RATE_PERCENTS = (5, 10, 20, 30, 50)
ERROR_THRESHOLDS = (2, 5, 10, 20, 50)


def incident_report(spark: SparkSession, tables_dir: str, gap: int = 5 * MINUTE) -> DataFrame:
    """What each outage was: neighbouring spike windows joined into incidents.

    The records are counted once, per window and kind of error.  Both the spikes
    and the incidents' figures come from these counts, which are joined to the
    windows that an incident spans.  So no incident is gathered in one task."""
    failed = detect.is_error()
    rows = log_plans._landed(spark, tables_dir).select(
        *L.RECORD_KEY,
        "event_time",
        failed.alias("failed"),
        *[F.when(failed, F.col(name)).alias(name) for name in ("user_id", "error_message")],
    )
    kinds = detect.with_window(L.unique_records(rows)).groupBy("window_start", "window_end", "failed", "user_id", "error_message")
    counts = config.checkpoint(kinds.agg(F.count("*").alias("n")))
    errors = F.coalesce(F.sum(F.when(F.col("failed"), F.col("n"))), F.lit(0))

    stats = counts.groupBy("window_start", "window_end").agg(F.sum("n").alias("total_count"), errors.alias("error_count"))
    spikes = detect.alert_rule(stats).select(
        F.col("window_start").alias("start"), F.col("window_end").alias("end"), F.lit(1).cast("long").alias("firing_windows")
    )
    incidents = config.checkpoint(joined_spans(spikes, gap, sums=["firing_windows"]))
    step = F.expr(f"INTERVAL {config.WINDOW}")
    spanned = incidents.select("start", F.explode(F.sequence("start", F.col("end") - step, step)).alias("window_start"))
    own = spanned.join(counts, "window_start")

    totals = own.groupBy("start").agg(F.sum("n").alias("total_count"), errors.alias("error_count"))
    users = own.where("failed and user_id is not null").select("start", "user_id").distinct()
    users = users.groupBy("start").agg(F.count("*").alias("affected_users"))
    messages = own.where("failed").groupBy("start", "error_message").agg(F.sum("n").alias("n"))
    top = messages.groupBy("start").agg(F.min(F.struct(-F.col("n"), F.col("error_message").alias("text"))).alias("top"))
    report = incidents.join(totals, "start").join(users, "start", "left").join(top, "start")
    return report.select(
        F.col("start").alias("incident_start"),
        F.col("end").alias("incident_end"),
        "firing_windows",
        "total_count",
        "error_count",
        F.coalesce("affected_users", F.lit(0)).alias("affected_users"),
        F.col("top.text").alias("top_message"),
        (-F.col("top.col1")).alias("top_message_count"),
    )


def silent_periods(spark: SparkSession, tables_dir: str, least: int = 5 * MINUTE) -> DataFrame:
    """The stretches of five minutes or more in which no record arrived, well-formed or not."""
    config.use_utc(spark)
    return silences(L.read_log_records(spark, config.table_path(tables_dir, "log_records")), "kafka_time", least)


def customer_visits(spark: SparkSession, tables_dir: str, pause: int = 30 * MINUTE) -> DataFrame:
    """Each customer's visits, with those that broke off on an error.

    The requests of one customer are joined hour by hour first, so that a
    customer with a large share of the traffic is spread over many tasks."""
    # Before the copies are dropped, this condition would have each row's time parsed a second time.
    rows = L.unique_records(log_plans._landed(spark, tables_dir).select(
        *L.RECORD_KEY,
        "user_id",
        "event_time",
        detect.is_error().cast("int").alias("failed"),
        F.coalesce(F.col("event_type").isin("checkout_page", "payment_status"), F.lit(False)).alias("reached_checkout"),
    )).where("user_id is not null and event_time is not null")
    moments = rows.groupBy("user_id", F.col("event_time").alias("start")).agg(
        F.count("*").alias("request_count"), F.sum("failed").alias("error_count"), F.max("reached_checkout").alias("reached_checkout")
    )
    moments = moments.withColumns({"end": F.col("start"), "last": F.struct("start", (F.col("error_count") > 0).alias("failed"))})
    visits = joined_spans(
        moments, pause, by=["user_id"], sums=["request_count", "error_count"], greatest=["reached_checkout", "last"]
    )
    return visits.select(
        "user_id",
        F.col("start").alias("visit_start"),
        F.col("end").alias("visit_end"),
        "request_count",
        "error_count",
        "reached_checkout",
        F.col("last.failed").alias("ended_on_error"),
    )


def threshold_backtest(
    spark: SparkSession,
    tables_dir: str,
    rate_percents: tuple[int, ...] = RATE_PERCENTS,
    error_thresholds: tuple[int, ...] = ERROR_THRESHOLDS,
) -> DataFrame:
    """How many windows, with how many errors, each pair of thresholds would have reported.

    One pass over the window statistics adds up all pairs; a pair that never fires gives zeros."""
    fires = {
        (rate, least): (F.col("error_count") * 100 > rate * F.col("total_count")) & (F.col("error_count") > least)
        for rate in rate_percents
        for least in error_thresholds
    }
    sums = F.array(*[
        F.struct(
            F.lit(rate).alias("rate_percent"),
            F.lit(least).alias("error_threshold"),
            F.count_if(fired).alias("alert_windows"),
            F.coalesce(F.sum(F.when(fired, F.col("error_count"))), F.lit(0)).alias("alerted_errors"),
        )
        for (rate, least), fired in fires.items()
    ])
    return log_plans.error_stats(spark, tables_dir).agg(sums.alias("pairs")).select(F.inline("pairs"))


def learned_detector(
    spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2026, 2, 4, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """How unusual each window from ``since`` on is, by a model of the windows before it.

    The model is stored, and the windows are scored with the stored one."""
    stats = config.checkpoint(log_plans.error_stats(spark, tables_dir))
    path = config.run_folder(spark, "usual-errors")
    baseline.write_model(baseline.train(stats.where(F.col("window_start") < F.lit(since))), path)
    scored = baseline.score(stats.where(F.col("window_start") >= F.lit(since)), baseline.read_model(spark, path))
    return scored.select("window_start", "total_count", "error_count", "anomaly_score")
