"""Typed scans of the library tables.

Each table is stored as Parquet under one folder, one ``<name>.parquet`` per
table.  Reading with a declared schema keeps column types stable whatever the
writer inferred, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, FloatType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, D, T = StringType(), LongType(), IntegerType(), BooleanType(), DateType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "users": _schema(("user_id", L), ("name", S), ("email", S), ("role", S), ("tier", S),
                     ("is_public", B), ("allow_requests", B), ("show_activity", B), ("bio", S),
                     ("created_at", T)),
    "authors": _schema(("author_id", L), ("name", S), ("bio", S), ("nationality", S)),
    "books": _schema(("book_id", L), ("title", S), ("author", S), ("category", S), ("description", S),
                     ("total_copies", I), ("available_copies", I), ("cover_url", S), ("author_id", L),
                     ("series_id", L), ("series_order", I), ("created_at", T)),
    "issues": _schema(("issue_id", L), ("user_id", L), ("book_id", L), ("issue_date", D),
                      ("return_date", D), ("fine", I), ("fine_paid", B)),
    "reviews": _schema(("review_id", L), ("book_id", L), ("user_id", L), ("rating", I), ("comment", S),
                       ("created_at", T)),
    "book_requests": _schema(("request_id", L), ("user_id", L), ("book_id", L), ("request_date", D),
                             ("status", S)),
    "reservations": _schema(("reservation_id", L), ("user_id", L), ("book_id", L), ("reserved_at", T), ("status", S)),
    "catalog_uploads": _schema(("file_name", S), ("line_no", I), ("line", S)),
    "channels": _schema(("channel_id", L), ("guild_id", L), ("category_id", L), ("name", S), ("type", S),
                        ("position", I), ("is_private", B), ("created_by", L), ("created_at", T)),
    "dm_participants": _schema(("channel_id", L), ("user_id", L), ("role", S)),
    "chat_events": _schema(("event_id", L), ("ts", T), ("received_at", T), ("kind", S), ("user_id", L),
                           ("channel_id", L), ("message_id", L), ("content", S), ("is_anon", B),
                           ("attachment", _schema(("url", S))), ("reply_to_id", L)),
    "friend_requests": _schema(("id", L), ("sender_id", L), ("receiver_id", L), ("status", S),
                               ("created_at", T)),
    "provider_records": _schema(("record_id", L), ("source", S), ("lookup", S), ("book_id", L),
                                ("author_id", L), ("fetched_at", T), ("http_status", I), ("body", S)),
    "embeddings": _schema(("vec_id", L), ("embedding", ArrayType(FloatType(), True)), ("label", I)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one library table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the tables of one library folder: ``Tables(spark, path).issues``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
