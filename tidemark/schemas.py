"""Schemas of the event logs, as they are stored and as headerless text."""

from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("line", T.StringType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
])

LOGIN_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.LongType()),
])

ORDER_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("event_time", T.LongType()),
])

RECEIPT_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("event_time", T.LongType()),
])

APP_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "user_behavior": USER_BEHAVIOR,
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": SENSOR_LINES,
    "topic_records": TOPIC_RECORDS,
    "ad_click_log": AD_CLICK_LOG,
    "login_log": LOGIN_LOG,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "app_log": APP_LOG,
    "text_lines": TEXT_LINES,
}

#: Headerless text logs: their fields in line order, as the loaded table names them.
TEXT_LOGS = {
    "ad_click_log": "user_id long, ad_id long, province string, city string, event_time long",
    "login_log": "user_id long, ip string, event_type string, event_time long",
    "order_log": "order_id long, event_type string, tx_id string, event_time long",
    "receipt_log": "tx_id string, pay_channel string, event_time long",
    "user_behavior": "user_id long, item_id long, category_id int, behavior string, event_time long",
}
LOADED_LOG = ("log string, user_id long, item_id long, category_id int, behavior string, ad_id long, province string, "
              "city string, ip string, event_type string, order_id long, tx_id string, pay_channel string, event_time long")
