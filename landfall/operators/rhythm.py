"""Forecasting and anomaly detection for hourly counts with daily and weekly seasonality.

A series' baseline is its median count for the hour of day, multiplied by a day-of-week factor.
Medians make the model robust to past outages and spikes. Everything here operates on hourly
aggregates, so data size depends on the time range rather than on message volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.routing import ROW_CHANGE_TYPES
from landfall.functions.times import hour_start, add_hours, to_millis
from landfall.operators.envelopes import TABLE, row_count
from landfall.operators.offsets import pack_offsets

# Weekday factors are shrunk toward 1 and get 50% weight at this many expected messages.
_HALF_TRUST_COUNT = 200
# Overdispersion: approximate relative noise on top of Poisson variance (equal to the mean).
_RELATIVE_NOISE = 0.1
# Floor on the expected count, so a zero median does not make a single message impossible.
_MIN_EXPECTED = 1.0
# Besides being statistically unlikely, a flood or stall must differ from baseline by this factor.
_MIN_ANOMALY_RATIO = 2.5
_LATE_FACTOR = 10
_MIN_LATE_MS = 60_000


def get_date_range(messages: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest ``msg_time`` dates; both are None if there are no messages."""
    msg_date = F.col("msg_time").cast("date")
    return tuple(messages.agg(F.min(msg_date), F.max(msg_date)).first())


def count_hourly_messages(messages: DataFrame) -> DataFrame:
    """Count distinct records per topic and clock hour as ``actual_count``."""
    with_hour = messages.withColumn("hour_start", hour_start(F.col("msg_time")))
    return (
        pack_offsets(with_hour, ["hour_start"])
        .groupBy("topic", "hour_start")
        .agg(F.sum(F.bit_count("bits")).alias("actual_count"))
    )


def hour_sequence(start_date: Column, end_date: Column) -> Column:
    """Return an array of hourly timestamps from ``start_date`` through the end of ``end_date``."""
    hours = F.sequence(F.lit(0), F.datediff(end_date, start_date) * 24 + 23)
    return F.when(
        start_date <= end_date, F.transform(hours, lambda n: add_hours(start_date, n))
    )


def fill_missing_hours(
    hourly: DataFrame, key_cols: Sequence[str], end_date: Column
) -> DataFrame:
    """Fill gaps so each series has a row for every hour from its first day through ``end_date``."""
    start_dates = hourly.groupBy(*key_cols).agg(
        F.min("hour_start").cast("date").alias("first_day")
    )
    hours = F.explode(hour_sequence(F.col("first_day"), end_date)).alias("hour_start")
    return start_dates.select(*key_cols, hours).join(
        hourly, [*key_cols, "hour_start"], "left"
    )


def _with_weekday_and_hour(hourly: DataFrame) -> DataFrame:
    day = F.col("hour_start").cast("date")
    return hourly.withColumns({"weekday": F.weekday(day), "hour": F.hour("hour_start")})


def fit(hourly: DataFrame, key_cols: Sequence[str], count_col: str) -> DataFrame:
    """Fit a seasonal model to gap-filled hourly counts.

    Return one row per series, with the maps ``by_hour`` and ``by_weekday``.
    """
    baseline = F.median(count_col).over(Window.partitionBy(*key_cols, "hour"))
    expected_total = F.sum("usual")
    weight = expected_total / (expected_total + _HALF_TRUST_COUNT)
    weekday_effect = F.coalesce(
        F.median(F.try_divide(count_col, "usual")) - 1, F.lit(0.0)
    )
    weekday_factors = (
        _with_weekday_and_hour(hourly)
        .withColumn("usual", baseline)
        .groupBy(*key_cols, "weekday")
        .agg(
            (1 + weight * weekday_effect).alias("factor"),
            F.collect_set(F.struct("hour", "usual")).alias("hours"),
        )
    )
    hourly_baselines = F.array_distinct(F.flatten(F.collect_list("hours")))
    return weekday_factors.groupBy(*key_cols).agg(
        F.map_from_entries(hourly_baselines).alias("by_hour"),
        F.map_from_entries(F.collect_list(F.struct("weekday", "factor"))).alias(
            "by_weekday"
        ),
    )


def predict(hours: DataFrame, model: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add the ``forecast`` for each series and ``hour_start``; 0 for series not in the model."""
    baseline = F.coalesce(F.col("by_hour")[F.col("hour")], F.lit(0.0))
    weekday_factor = F.coalesce(F.col("by_weekday")[F.col("weekday")], F.lit(1.0))
    return (
        _with_weekday_and_hour(hours)
        .join(model, list(key_cols), "left")
        .select(*hours.columns, (baseline * weekday_factor).alias("forecast"))
    )


def compute_hourly_metrics(envelopes: DataFrame) -> DataFrame:
    """Compute the message count, row counts by change type and median delay per table and hour."""
    return (
        envelopes.filter(
            F.col("is_named") & F.col("change_type").isin(*ROW_CHANGE_TYPES)
        )
        .withColumns(
            {
                "rows": row_count(),
                "delay": to_millis(F.col("msg_time")) - F.col("commit_ms"),
            }
        )
        .groupBy(*TABLE, hour_start(F.col("msg_time")).alias("hour_start"))
        .agg(
            F.count("*").alias("message_count"),
            *(
                F.sum(F.when(F.col("change_type") == change_type, F.col("rows"))).alias(
                    _row_count_column_name(change_type)
                )
                for change_type in ROW_CHANGE_TYPES
            ),
            F.percentile_approx("delay", 0.5, 200).alias("median_delay_ms"),
        )
    )


def _row_count_column_name(change_type: str) -> str:
    return f"{change_type.lower()}_rows"


def _signed_poisson_deviance(observed: Column, expected: Column) -> Column:
    """Return the signed Poisson deviance, comparable to a z-score even for small counts."""
    mean = F.greatest(expected, F.lit(_MIN_EXPECTED))
    deviance = 2 * (
        F.coalesce(observed * F.log(observed / mean), F.lit(0)) - (observed - mean)
    )
    return F.signum(observed - mean) * F.sqrt(
        F.abs(deviance) / (1 + _RELATIVE_NOISE**2 * mean)
    )


def flag_anomalous_hours(
    metrics: DataFrame,
    threshold: float,
    min_mass_rows: int = 100,
    min_late_messages: int = 10,
) -> DataFrame:
    """Flag hours from :func:`compute_hourly_metrics` over ``threshold`` deviations from baseline.

    - ``stall``, ``flood``: far fewer or far more messages than expected for that hour. Consecutive
      empty hours are scored together, so stalls are also detected in low-volume tables.
    - ``mass_insert``, ``mass_update``, ``mass_delete``: far more rows of that type than expected
      for the message count, with an excess of at least ``min_mass_rows``.
    - ``delayed``: at least ``min_late_messages`` messages, with a median delay far above baseline.

    Hours before a table's first message or after the feed's last message are excluded.
    """
    feed_end = F.lit(metrics.agg(F.max("hour_start").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    count_cols = ["message_count", *map(_row_count_column_name, ROW_CHANGE_TYPES)]
    message_count = F.col("message_count")
    table_window = Window.partitionBy(*TABLE)
    first_hour = F.min(F.when(message_count > 0, F.col("hour_start"))).over(
        table_window
    )
    hourly = (
        fill_missing_hours(metrics, TABLE, feed_end.cast("date"))
        .fillna(0, count_cols)
        .withColumn(
            "active_hours",
            F.count_if(message_count > 0).over(table_window.orderBy("hour_start")),
        )
        .withColumn("in_span", F.col("hour_start").between(first_hour, feed_end))
        .filter("in_span")
    )
    forecast = F.col("forecast")

    def is_spike(observed: Column, expected: Column) -> Column:
        return (_signed_poisson_deviance(observed, expected) > threshold) & (
            observed > _MIN_ANOMALY_RATIO * expected
        )

    def is_mass_change(change_type: str) -> Column:
        observed = F.col(_row_count_column_name(change_type))
        expected = message_count * F.median(F.try_divide(observed, message_count)).over(
            table_window
        )
        return is_spike(observed, expected) & (observed - expected >= min_mass_rows)

    baseline_delay = F.median("median_delay_ms").over(table_window)
    delay_threshold = F.greatest(
        _LATE_FACTOR * baseline_delay, baseline_delay + _MIN_LATE_MS
    )
    is_complete_hour = (F.col("hour_start") > first_hour) & (
        F.col("hour_start") < feed_end
    )
    interval_forecast = F.sum(forecast).over(
        Window.partitionBy(*TABLE, "active_hours", message_count == 0)
    )
    is_volume_drop = (
        _signed_poisson_deviance(message_count, interval_forecast) < -threshold
    ) & (message_count * _MIN_ANOMALY_RATIO < forecast)
    checks = {
        "stall": is_volume_drop & is_complete_hour,
        "flood": is_spike(message_count, forecast),
        **{
            f"mass_{change_type.lower()}": is_mass_change(change_type)
            for change_type in ROW_CHANGE_TYPES
        },
        "delayed": (F.col("median_delay_ms") > delay_threshold)
        & (message_count >= min_late_messages),
    }
    findings = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        predict(hourly, fit(hourly, TABLE, "message_count"), TABLE)
        .select(
            *TABLE,
            "hour_start",
            findings.alias("findings"),
            *count_cols,
            "median_delay_ms",
            forecast.alias("usual_messages"),
            _signed_poisson_deviance(message_count, forecast).alias("deviation"),
        )
        .filter(F.col("findings") != "")
    )
