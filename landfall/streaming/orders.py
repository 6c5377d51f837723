"""Derived order tables for the shop, maintained incrementally from the CDC stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.routing import DELETE, INSERT
from landfall.functions.times import from_millis
from landfall.functions.typed_text import from_text
from landfall.location import Location
from landfall.operators.envelopes import (
    COMMIT_ORDER,
    change_rows,
    field,
    filter_keyed_changes,
)
from landfall.operators.merge import KEY, last_per_key, get_matched_rows
from landfall.runtime import materialize
from landfall.shop import MONEY, ORDERS, PAYMENTS
from landfall.sinks.folded import MergeOnReadTable, Upkeep
from landfall.sinks.tables import BatchTable, VersionedTable
from landfall.streaming.runner import HOURLY_TRIGGER, Pace, run_foreach_batch

_ORDER_KEY_COLUMNS = ["order_id", "ordered_ms"]
# IDs that differ only in this many trailing characters share a bucket.
_NEIGHBOUR_CHARS = 5


class EnrichedOrders:
    """Enriches new orders from member and goods dimension snapshots, which must have unique IDs.

    Lookups run as batch joins, so Spark broadcasts a dimension only if it is small and otherwise
    splits skewed join keys, such as a best-selling product, across multiple tasks.
    """

    def __init__(self, folder: Location, members: DataFrame, goods: DataFrame):
        self.folder = folder
        self.table = BatchTable(folder / "wide_orders")
        join_key = F.col(KEY).cast("string")
        self.members = members.select(join_key.alias("member_id"), "city", "tier")
        self.goods = goods.select(
            join_key.alias("goods_id"), F.col("name").alias("goods_name"), "category"
        )

    def run(self, messages: DataFrame, trigger: Pace = HOURLY_TRIGGER) -> None:
        fields = [KEY, "member_id", "goods_id", "amount"]
        orders = change_rows(messages, [ORDERS], [INSERT], fields).select(
            *map(field, fields)
        )
        run_foreach_batch(orders, self.folder, self._append, trigger)

    def read(self) -> DataFrame:
        return self.table.read()

    def enrich(self, orders: DataFrame) -> DataFrame:
        """Left join dimension attributes to a batch of orders. Null or unmatched IDs yield nulls."""
        enriched_df = orders.join(self.members, "member_id", "left").join(
            self.goods, "goods_id", "left"
        )
        return enriched_df.select(
            *orders.columns, "city", "tier", "goods_name", "category"
        )

    def _append(self, orders: DataFrame, batch_id: int) -> None:
        self.table.append(self.enrich(orders), batch_id)


class OrderTotals:
    """Maintains the count and total amount of non-deleted orders per day and order state.

    The latest change is stored for each order. A batch looks up only the affected orders, retracts
    their previous contributions and adds the new ones. Most changes affect recent orders, so the
    table is bucketed by ID prefix and each batch reads only a few buckets.
    """

    def __init__(self, folder: Location, compaction: Upkeep = Upkeep()):
        self.folder = folder
        id_prefix = F.left(KEY, F.length(KEY) - _NEIGHBOUR_CHARS)
        self.orders = MergeOnReadTable(
            folder / "orders", [KEY], self._last_changes, compaction, id_prefix
        )
        self.totals = VersionedTable(folder / "totals")

    def run(self, messages: DataFrame, trigger: Pace = HOURLY_TRIGGER) -> None:
        fields = ["createtime", "order_state", "amount"]
        changes = filter_keyed_changes(
            change_rows(messages, [ORDERS], fields=fields)
        ).select(
            KEY,
            *COMMIT_ORDER,
            (F.col("change_type") != DELETE).alias("is_live"),
            F.left(field("createtime"), F.lit(10)).alias("order_day"),
            field("order_state"),
            from_text(field("amount"), MONEY).alias("amount"),
        )
        run_foreach_batch(changes, self.folder, self._update, trigger)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _update(self, changes: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(self._last_changes(changes))
        if batch_id == 0:
            contributions = self._contributions(incoming_df, 1)
        else:
            existing_df = get_matched_rows(
                self.orders.read_near(incoming_df, batch_id - 1), incoming_df
            )
            before_df = materialize(self._last_changes(existing_df))
            after_df = self._last_changes(before_df.unionByName(incoming_df))
            contributions = (
                self.totals.read(batch_id - 1)
                .unionByName(self._contributions(before_df, -1))
                .unionByName(self._contributions(after_df, 1))
            )
        totals = contributions.groupBy("order_day", "order_state").agg(
            F.sum("order_count").alias("order_count"),
            F.sum("amount_sum").cast("decimal(28,2)").alias("amount_sum"),
        )
        self.totals.write(totals.filter(F.col("order_count") > 0), batch_id)
        self.orders.merge(incoming_df, batch_id)

    @staticmethod
    def _last_changes(changes: DataFrame) -> DataFrame:
        return last_per_key(changes, [KEY], COMMIT_ORDER)

    @staticmethod
    def _contributions(orders: DataFrame, sign: int) -> DataFrame:
        return orders.filter("is_live").select(
            "order_day",
            "order_state",
            F.lit(sign).alias("order_count"),
            (F.coalesce("amount", F.lit(0)) * sign).alias("amount_sum"),
        )


class PaymentMatches:
    """Joins new orders to payments committed between 0 and ``within`` after the order.

    Either side may arrive days late, and a stream-stream outer join can only bound its state by
    dropping late rows. Orders and payments are therefore stored in a table, bucketed by commit-time
    slots of length ``within``. Each batch looks up its order IDs in the same and adjacent slots.
    """

    def __init__(
        self,
        folder: Location,
        within: timedelta = timedelta(hours=1),
        compaction: Upkeep = Upkeep(),
    ):
        self.folder = folder
        self.within_ms = within // timedelta(milliseconds=1)
        event_keys = ["order_id", "payment_id", "commit_ms"]
        slot = self._slot("commit_ms")
        self.events = MergeOnReadTable(
            folder / "events", event_keys, DataFrame.distinct, compaction, slot
        )
        self.matches = MergeOnReadTable(
            folder / "matches",
            _ORDER_KEY_COLUMNS,
            self._settle,
            compaction,
            self._slot("ordered_ms"),
        )

    def run(self, messages: DataFrame, trigger: Pace = HOURLY_TRIGGER) -> None:
        is_payment = F.col("tbl_name") == PAYMENTS[1]
        events = (
            change_rows(messages, [ORDERS, PAYMENTS], [INSERT], ["order_id"])
            .dropna(subset=[KEY, "commit_ms"])
            .select(
                F.when(is_payment, field("order_id"))
                .otherwise(F.col(KEY))
                .alias("order_id"),
                F.when(is_payment, F.col(KEY)).alias("payment_id"),
                "commit_ms",
            )
            .dropna(subset="order_id")
        )
        run_foreach_batch(events, self.folder, self._match_batch, trigger)

    def read(self) -> DataFrame:
        """Read all matches so far, plus one row with null payment columns per unmatched order."""
        return self.matches.read().select(
            "order_id",
            from_millis(F.col("ordered_ms")).alias("ordered_at"),
            "payment_id",
            from_millis(F.col("paid_ms")).alias("paid_at"),
        )

    def _match_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df.distinct())
        if batch_id == 0:
            matched_df = self._match(incoming_df, incoming_df)
        else:
            lookup_times = F.array(
                *(F.col("commit_ms") + shift * self.within_ms for shift in (-1, 0, 1))
            )
            candidates_df = self.events.read_near(
                incoming_df.select(F.explode(lookup_times).alias("commit_ms")),
                batch_id - 1,
            )
            order_ids = materialize(incoming_df.select("order_id").distinct())
            existing_df = materialize(
                get_matched_rows(candidates_df, order_ids, "order_id")
            )
            matched_df = self._match(
                incoming_df, existing_df.unionByName(incoming_df)
            ).unionByName(self._match(existing_df, incoming_df))
        with_unpaid_df = matched_df.unionByName(
            self._orders(incoming_df), allowMissingColumns=True
        )
        self.matches.merge(self._settle(materialize(with_unpaid_df)), batch_id)
        self.events.merge(incoming_df, batch_id)

    @staticmethod
    def _settle(matches: DataFrame) -> DataFrame:
        """Deduplicate matches and drop an order's null-payment row once it has a payment."""
        paid_df = matches.filter(F.col("payment_id").isNotNull())
        unpaid_df = matches.join(
            paid_df.select(*_ORDER_KEY_COLUMNS).distinct(),
            _ORDER_KEY_COLUMNS,
            "left_anti",
        )
        return paid_df.unionByName(unpaid_df).distinct()

    def _slot(self, millis_col: str) -> Column:
        return F.floor(F.col(millis_col) / max(self.within_ms, 1))

    @staticmethod
    def _orders(events: DataFrame) -> DataFrame:
        orders = events.filter(F.col("payment_id").isNull())
        return orders.select("order_id", F.col("commit_ms").alias("ordered_ms"))

    def _match(
        self, order_source_df: DataFrame, payment_source_df: DataFrame
    ) -> DataFrame:
        # Include the time slot in the join key to avoid a join explosion on heavily reused order IDs.
        order_slot = self._slot("ordered_ms")
        orders = self._orders(order_source_df).withColumn(
            "slot", F.explode(F.array(order_slot, order_slot + 1))
        )
        payments = (
            payment_source_df.filter(F.col("payment_id").isNotNull())
            .withColumnRenamed("commit_ms", "paid_ms")
            .withColumn("slot", self._slot("paid_ms"))
        )
        return (
            orders.join(payments, ["order_id", "slot"])
            .filter((F.col("paid_ms") - F.col("ordered_ms")).between(0, self.within_ms))
            .drop("slot")
        )
