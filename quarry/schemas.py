"""Declared schemas of every stored table and parsed record. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

QUERY_LOG = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("ts", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("click_order", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

CELL_MUTATIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

CELL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

WEATHER_CACHE = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("content", T.StringType()),
])

WEATHER_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("fetched_ms", T.LongType()),
    T.StructField("body", T.StringType()),
])

HOURLY_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("fetched_ms", T.LongType()),
    T.StructField("body", T.StringType()),
])

CITY_REMOVALS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("requested_ms", T.LongType()),
])

TABLES = {
    "query_log": QUERY_LOG,
    "log_lines": LOG_LINES,
    "text_lines": TEXT_LINES,
    "cell_mutations": CELL_MUTATIONS,
    "cell_requests": CELL_REQUESTS,
    "topic_messages": TOPIC_MESSAGES,
    "weather_cache": WEATHER_CACHE,
    "weather_fetches": WEATHER_FETCHES,
    "hourly_payloads": HOURLY_PAYLOADS,
    "city_removals": CITY_REMOVALS,
}

# The six positional fields of a raw click-log line.
LOG_FIELDS = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("click_order", T.IntegerType()),
    T.StructField("url", T.StringType()),
])

# Daily forecast payload: the fields the flattening reads. Leaf values are strings.
DAILY_PAYLOAD = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("error_code", T.LongType()),
    T.StructField("result", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("realtime", T.StructType([
            T.StructField("temperature", T.StringType()),
            T.StructField("humidity", T.StringType()),
            T.StructField("info", T.StringType()),
            T.StructField("wid", T.StringType()),
            T.StructField("direct", T.StringType()),
            T.StructField("power", T.StringType()),
            T.StructField("aqi", T.StringType()),
        ])),
        T.StructField("future", T.ArrayType(T.StructType([
            T.StructField("date", T.StringType()),
            T.StructField("temperature", T.StringType()),
            T.StructField("weather", T.StringType()),
            T.StructField("wid", T.StructType([
                T.StructField("day", T.StringType()),
                T.StructField("night", T.StringType()),
            ])),
            T.StructField("direct", T.StringType()),
        ]))),
    ])),
])

# Three-hourly forecast payload: the fields the flattening reads.
SLOT_PAYLOAD = T.StructType([
    T.StructField("cod", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("dt", T.LongType()),
        T.StructField("main", T.StructType([
            T.StructField("temp", T.DoubleType()),
            T.StructField("temp_min", T.DoubleType()),
            T.StructField("temp_max", T.DoubleType()),
            T.StructField("humidity", T.LongType()),
        ])),
        T.StructField("weather", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("main", T.StringType()),
            T.StructField("icon", T.StringType()),
        ]))),
        T.StructField("dt_txt", T.StringType()),
    ]))),
])
