"""Event feeds: socket presence and the notice outbox, in batch and stream form."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lendwise.functions.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy, loan_days
from lendwise.operators.loans import distinct_loans
from lendwise.plans.engagement import badge_matrix_df, badge_rules, points_by_day
from lendwise.plans.waitlist import waitlist_notices_df
from lendwise.session import checkpointed, spread
from lendwise.sources.tables import SCHEMAS, Tables
from lendwise.streaming.chat import stream_source

CONNECTION_SCHEMA = StructType([StructField("ts", TimestampType(), False), StructField("kind", StringType(), False),
                                StructField("socket_id", StringType(), False), StructField("user_id", LongType(), False)])

# ---------------------------------------------------------------- presence


def socket_states(log: DataFrame) -> DataFrame:
    """Per socket: its last event kind and its last heartbeat."""
    return log.groupBy("socket_id", "user_id").agg(
        F.max_by("kind", F.struct("ts", "kind")).alias("last_kind"),
        F.max(F.when(F.col("kind") == "heartbeat", F.col("ts"))).alias("last_heartbeat"))


def presence_df(log: DataFrame) -> DataFrame:
    """Users with at least one open connection and their last heartbeat; sessions never expire."""
    sockets = socket_states(spread(log, "socket_id", "user_id"))
    return (sockets.filter(F.col("last_kind") != "disconnect").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("open_sockets"), F.max("last_heartbeat").alias("last_heartbeat")))


def start_presence_stream(spark: SparkSession, log_path: str, out_dir: str, checkpoint_dir: str,
                          available_now: bool = True):
    """Per-socket state as a streaming aggregation (JVM state store), written per micro-batch."""
    log = stream_source(spark, log_path, CONNECTION_SCHEMA)
    sockets = socket_states(log)

    def sink(batch: DataFrame, batch_id: int):
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(
            f"{out_dir}/attempt={uuid.uuid4().hex[:12]}")
    writer = (sockets.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_presence(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/attempt=*")
    latest = rows.groupBy("socket_id", "user_id").agg(F.max_by(F.struct("last_kind", "last_heartbeat"), "batch_id")
                                                      .alias("_s")).select("socket_id", "user_id", "_s.*")
    return (latest.filter(F.col("last_kind") != "disconnect").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("open_sockets"), F.max("last_heartbeat").alias("last_heartbeat")))

# ---------------------------------------------------------------- notice outbox

NOTICE_COLUMNS = ["user_id", "kind", "ref_id", "message", "created_at"]


def loan_notices(loans: DataFrame, users: DataFrame, books: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """A notice for every issue (with its due date) and every return (with its stored fine)."""
    j = (loans.join(users.select("user_id", loan_days(F.col("tier"), policy).alias("_days")), "user_id", "left")
         .join(books.select("book_id", "title"), "book_id", "left"))
    title = F.coalesce(F.col("title"), F.lit("a book"))
    due = F.date_add("issue_date", F.coalesce("_days", F.lit(policy.default_tier[2])))
    issued = j.select("user_id", F.lit("issue").alias("kind"), F.col("issue_id").alias("ref_id"),
                      F.format_string("You borrowed '%s'; it is due on %s.", title, F.date_format(due, "yyyy-MM-dd"))
                      .alias("message"), F.col("issue_date").cast("timestamp").alias("created_at"))
    returned = j.filter(F.col("return_date").isNotNull()).select(
        "user_id", F.lit("return").alias("kind"), F.col("issue_id").alias("ref_id"),
        F.format_string("You returned '%s'; fine %d.", title, F.col("fine")).alias("message"),
        F.col("return_date").cast("timestamp").alias("created_at"))
    return issued.unionByName(returned)


def notice_outbox_df(issues: DataFrame, users: DataFrame, books: DataFrame, reviews: DataFrame, reservations: DataFrame,
                     as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Notices of loans, returns, waitlists, level-ups and badges, as one outbox.

    A member levels up on the day that all points, those of badges included, reach a new
    level, so the last notice names the member's present level.
    """
    loans = distinct_loans(issues).join(users.select("user_id"), "user_id", "left_semi")
    waiting = waitlist_notices_df(issues, reservations, users, books).select(
        "user_id", F.lit("waitlist").alias("kind"), F.col("issue_id").alias("ref_id"),
        F.format_string("'%s' is back on the shelf.", F.coalesce("title", F.lit("A book"))).alias("message"),
        F.col("return_date").cast("timestamp").alias("created_at"))
    matrix = checkpointed(badge_matrix_df(users, issues, reviews, books, as_of))
    rewards = badge_rules(issues.sparkSession)
    ups = (points_by_day(users, issues, matrix.join(rewards, ["rule_type", "rule_value"])).filter(F.col("level") > F.col("level_before"))
           .select("user_id", F.lit("level_up").alias("kind"), F.col("level").cast("long").alias("ref_id"),
                   F.format_string("You reached level %d.", "level").alias("message"), F.col("day").cast("timestamp").alias("created_at")))
    badges = (matrix.filter(F.col("is_unlocked") & F.col("earned_at").isNotNull())
              .select("user_id", F.lit("badge").alias("kind"), F.lit(None).cast("long").alias("ref_id"),
                      F.format_string("You earned a badge: %s.", F.col("badge")).alias("message"),
                      F.col("earned_at").alias("created_at")))
    return loan_notices(loans, users, books).unionByName(waiting).unionByName(ups).unionByName(badges)


def notice_outbox(spark: SparkSession, base: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The outbox of loan, return, waitlist, level-up and badge notices for every member."""
    t = Tables(spark, base)
    return notice_outbox_df(t.issues, t.users, t.books, t.reviews, t.reservations, as_of)


def start_loan_notice_stream(spark: SparkSession, issues_path: str, users: DataFrame, books: DataFrame,
                             out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Append-only outbox stream of issue and return notices from the loan table read as a stream.

    Loan rows repeat, so the stream drops repeated ids (state kept per id).  A loan that
    was read open passes once more when it is returned; :func:`read_outbox` gives its
    issue notice once.
    """
    loans = (stream_source(spark, issues_path, SCHEMAS["issues"]).withColumn("_returned", F.col("return_date").isNotNull())
             .dropDuplicates(["issue_id", "_returned"]))
    notices = loan_notices(loans, users, books)

    def sink(batch: DataFrame, batch_id: int):
        batch.write.mode("append").parquet(f"{out_dir}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}")
    writer = (notices.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_outbox(spark: SparkSession, out_dir: str) -> DataFrame:
    """The outbox written by the stream, each notice once even if a batch was replayed."""
    schema = StructType([StructField("user_id", LongType()), StructField("kind", StringType()),
                         StructField("ref_id", LongType()), StructField("message", StringType()),
                         StructField("created_at", TimestampType()), StructField("batch_id", LongType())])
    rows = spark.read.schema(schema).option("basePath", out_dir).parquet(f"{out_dir}/batch_id=*/attempt=*")
    return rows.dropDuplicates(["user_id", "kind", "ref_id"]).select(*NOTICE_COLUMNS)

