"""Explicit schemas of the logs the jobs read.  Nothing is inferred."""

from pyspark.sql import types as T

PAYMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("accountId", T.StringType()),
    T.StructField("cardNumber", T.LongType()),
    T.StructField("cardType", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
])

ACCOUNT_LOG = T.StructType([
    T.StructField("accountId", T.StringType()),
    T.StructField("surname", T.StringType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
])

PARENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("content", T.StringType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
])

CHILDREN = T.StructType([
    T.StructField("parent_id", T.StringType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("enqueued_time", T.TimestampType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
])

MESSAGES = T.StructType([
    T.StructField("message_key", T.BinaryType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("enqueued_time", T.TimestampType()),
])

LOGS = {
    "payments": PAYMENTS,
    "account_log": ACCOUNT_LOG,
    "parents": PARENTS,
    "children": CHILDREN,
    "messages": MESSAGES,
}

# Columns that identify one stored message; rows equal in them are copies
# of one message redelivered by the log.
POSITION = {
    "payments": ("partition_id", "log_offset"),
    "account_log": ("partition_id", "log_offset"),
    "parents": ("partition_id", "log_offset"),
    "children": ("partition_id", "log_offset"),
    "messages": ("topic", "partition_id", "log_offset"),
}

# Record payloads as the services define them.
PAYMENT_FIELDS = ("id", "accountId", "cardNumber", "cardType", "amount")
ACCOUNT_FIELDS = ("accountId", "surname", "lastname", "street", "city")
PARENT_FIELDS = ("id", "count", "date", "content")
CHILD_FIELDS = ("parent_id", "index", "value")
