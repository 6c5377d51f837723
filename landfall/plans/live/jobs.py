"""Replay a data directory's messages as a stream and return the resulting tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from landfall.runtime import resolve_output_folder
from landfall.sources.data_folder import (
    MESSAGES,
    read_table,
    stream_messages,
    table_location,
)
from landfall.sources.messages import read_archive_stream
from landfall.streaming.mirroring import CdcMirror
from landfall.streaming.monitors import HourlyVolumeMonitor, PartitionGapMonitor
from landfall.streaming.orders import OrderTotals, PaymentMatches, EnrichedOrders
from landfall.streaming.resends import DeduplicatedChangeTable
from landfall.streaming.runner import DRAIN_TRIGGER, Pace


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Append each message's rows exactly once, deduplicating resent and redelivered messages.

    Messages with the same topic and payload bytes are duplicates, however far apart they arrive.
    """
    table = DeduplicatedChangeTable(resolve_output_folder(spark, out_dir))
    table.run(read_archive_stream(table_location(spark, data_dir, MESSAGES)), trigger)
    return table.read().drop("row_json")


def stream_mirror_all_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Maintain a replica of every keyed source table, also applying deletes and truncates.

    Each id keeps its last committed change. A late-arriving older change never restores a deleted row.
    """
    mirror = CdcMirror(resolve_output_folder(spark, out_dir))
    mirror.run(stream_messages(spark, data_dir), trigger)
    return mirror.read()


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Maintain message, row and byte counts per hour and staging key.

    Late messages count toward their event-time hour. Unparseable messages use the key ``malformed``.
    """
    monitor = HourlyVolumeMonitor(resolve_output_folder(spark, out_dir))
    monitor.run(stream_messages(spark, data_dir), trigger)
    return monitor.read()


def stream_partition_silences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
    minutes: int = 60,
) -> DataFrame:
    """Report gaps longer than ``minutes`` minutes in which a partition received no messages."""
    monitor = PartitionGapMonitor(
        resolve_output_folder(spark, out_dir), timedelta(minutes=minutes)
    )
    monitor.run(read_archive_stream(table_location(spark, data_dir, MESSAGES)), trigger)
    return monitor.read()


def stream_match_payments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
    minutes: int = 60,
) -> DataFrame:
    """Left join each new order to the payments committed up to ``minutes`` minutes after it.

    Either side may arrive first or late. An order with no payment produces one row with nulls.
    """
    matches = PaymentMatches(
        resolve_output_folder(spark, out_dir), timedelta(minutes=minutes)
    )
    matches.run(stream_messages(spark, data_dir), trigger)
    return matches.read()


def stream_enrich_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Load new orders into a denormalized table, enriched from the member and goods exports."""
    members = read_table(spark, data_dir, "member_export")
    goods = read_table(spark, data_dir, "goods_export")
    orders = EnrichedOrders(resolve_output_folder(spark, out_dir), members, goods)
    orders.run(stream_messages(spark, data_dir), trigger)
    return orders.read()


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trigger: Pace = DRAIN_TRIGGER,
) -> DataFrame:
    """Maintain the count and total amount of non-deleted orders per day and state.

    An update or delete retracts the order's previous contribution. Amounts that are not plain
    decimals are excluded from the total.
    """
    totals = OrderTotals(resolve_output_folder(spark, out_dir))
    totals.run(stream_messages(spark, data_dir), trigger)
    return totals.read()
