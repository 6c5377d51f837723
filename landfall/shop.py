"""The shop's source tables and order column types."""

from pyspark.sql.types import DecimalType, IntegerType, LongType, TimestampNTZType

from landfall.operators.merge import Identity

ORDERS = ("shop", "orders")
GOODS = ("shop", "goods")
MEMBERS = ("shop", "members")
PAYMENTS = ("shop", "payments")
COUPONS = ("shop_perks", "coupons")

# Source tables with a warehouse table in the data folder, and source tables that are merged.
STORED_TABLES = {ORDERS: "ods_orders", GOODS: "ods_goods", MEMBERS: "ods_members"}
MERGED_TABLES = {
    ORDERS: Identity(),
    GOODS: Identity(),
    COUPONS: Identity(version="utime"),
}

MONEY = DecimalType(12, 2)
ORDER_TYPES = {
    "id": LongType(),
    "member_id": LongType(),
    "goods_id": LongType(),
    "quantity": IntegerType(),
    "amount": MONEY,
    "createtime": TimestampNTZType(),
    "updatetime": TimestampNTZType(),
}
