"""Record layout and constants of the behaviour log."""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 positional fields of one log line, in order, with their types in the
# warehouse table. The table adds the load day ``dt`` as an 18th column.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("uid", T.LongType()),
    ("username", T.StringType()),
    ("gender", T.StringType()),
    ("user_level", T.IntegerType()),
    ("user_flag", T.IntegerType()),
    ("os", T.StringType()),
    ("channel", T.StringType()),
    ("network", T.StringType()),
    ("ip", T.StringType()),
    ("phone", T.StringType()),
    ("video_id", T.LongType()),
    ("video_length", T.LongType()),
    ("start_video_time", T.LongType()),
    ("end_video_time", T.LongType()),
    ("app_version", T.StringType()),
    ("event_key", T.StringType()),
    ("event_time", T.LongType()),
]
EVENT_COLUMNS: list[str] = [name for name, _ in EVENT_FIELDS]
FIELD_COUNT = len(EVENT_FIELDS)
BEHAVIOR_COLUMNS: list[str] = EVENT_COLUMNS + ["dt"]

EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
BEHAVIOR_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields) + [T.StructField("dt", T.StringType(), True)])

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("part_id", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("msg_time", T.TimestampType(), True),
    ]
)

# Zero-based positions of the fields the jobs read by position.
UID, USERNAME, IP, PHONE, EVENT_KEY, EVENT_TIME = 0, 1, 8, 9, 15, 16

# Event keys of the app journey, in journey order (step 1 to 8).
JOURNEY_KEYS: list[str] = [
    "registerAccount",
    "startApp",
    "startVideo",
    "endVideo",
    "startHomework",
    "completeHomework",
    "enterOrderPage",
    "completeOrder",
]

# Region name used when an address has no region.
UNKNOWN_REGION = "未知"

# Largest accepted event time: 9999-12-31 23:59:59 UTC in epoch seconds.
MAX_EVENT_TIME = 253402300799

# The stream topic the order jobs consume.
EVENT_TOPIC = "user-behavior"

# A key whose day began this many seconds ago or more is closed for updates.
OPEN_DAY_SECONDS = 172800
