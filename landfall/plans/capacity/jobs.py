"""Estimate, forecast and monitor load from the messages in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import rhythm, statistics
from landfall.operators.envelopes import change_rows, decode
from landfall.operators.merge import KEY
from landfall.runtime import checkpoint, resolve_output_folder
from landfall.sinks.tables import VersionedTable
from landfall.sources.data_folder import MESSAGES, read_messages, read_table


def _read_changes_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_rows(read_messages(spark, data_dir)).filter(F.col(KEY).isNotNull())


def estimate_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct rows of each table change per day and overall, to size merges.

    ``row_count`` is exact, and ``id_estimate`` has a standard error of under 1%.
    """
    return statistics.count_changed_ids(_read_changes_with_id(spark, data_dir))


def estimate_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit-to-topic latency percentiles per topic and day."""
    return statistics.compute_delay_percentiles(decode(read_messages(spark, data_dir)))


def find_hot_rows(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot keys: source rows that account for at least ``min_share`` of their table's changes.

    Hot keys skew every merge. There are no false negatives, and keys below half of ``min_share``
    are never reported.
    """
    return statistics.find_hot_ids(_read_changes_with_id(spark, data_dir), min_share)


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a seasonality model per topic, holding out the last day, then forecast that day.

    Returns ``forecast`` and ``actual_count`` for each holdout hour so that the model's accuracy can
    be evaluated.
    """
    messages = read_table(spark, data_dir, MESSAGES)
    last_day = F.lit(rhythm.get_date_range(messages)[1]).cast("date")
    hourly_counts = checkpoint(rhythm.count_hourly_messages(messages))
    prior_counts = hourly_counts.filter(F.col("hour_start").cast("date") < last_day)
    training_df = rhythm.fill_missing_hours(
        prior_counts, ["topic"], F.date_sub(last_day, 1)
    ).fillna(0)
    model_table = VersionedTable(resolve_output_folder(spark, out_dir) / "volume_model")
    model = model_table.write(rhythm.fit(training_df, ["topic"], "actual_count"))

    hours = F.explode(rhythm.hour_sequence(last_day, last_day)).alias("hour_start")
    holdout_hours = hourly_counts.select("topic").distinct().select("topic", hours)
    actual_counts = holdout_hours.join(
        hourly_counts, ["topic", "hour_start"], "left"
    ).fillna(0)
    return rhythm.predict(actual_counts, model, ["topic"])


def flag_abnormal_batches(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 4.0,
    min_bulk_rows: int = 100,
    min_late_messages: int = 10,
) -> DataFrame:
    """Detect hourly anomalies per table: stalls, volume spikes, bulk changes and backlogs.

    Returns only the flagged hours, with their ``findings`` and counts. ``threshold`` is in standard
    deviations; higher values flag fewer hours. A bulk change requires ``min_bulk_rows`` rows above
    the baseline, and a backlog requires ``min_late_messages``. Lower both to monitor small tables.
    """
    hourly_metrics = checkpoint(
        rhythm.compute_hourly_metrics(decode(read_messages(spark, data_dir)))
    )
    return rhythm.flag_anomalous_hours(
        hourly_metrics, threshold, min_bulk_rows, min_late_messages
    )
