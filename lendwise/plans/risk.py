"""The chance that a loan comes back late, learned from earlier loans.

What a loan's risk is judged by was known on the day it was issued: the member's tier,
the book's category rate, and how many earlier loans of this member and of this book had
turned out late or in time by the day before.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.functions.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy, as_date, daily_rate, loan_days
from lendwise.operators.loans import distinct_loans
from lendwise.operators.timeline import totals_before
from lendwise.session import checkpointed, scratch_dir
from lendwise.sources.tables import Tables

DEFAULT_SPLIT = date(2025, 4, 1)
#: Earlier loans that count as much as a member's or book's own ones, so that few say little.
DOUBT = 5.0
FEATURES = ["short_loan", "long_loan", "rate", "user_late", "user_loans", "book_late", "book_loans"]


def late_by(day: date) -> Column:
    """Whether a loan was late as far as known on a day: NULL while it is out and not yet due."""
    seen = F.lit(as_date(day))
    known = F.when(F.col("return_date") < seen, F.col("return_date"))
    return F.when(F.coalesce(known, seen) > F.col("due_date"), True).when(known.isNotNull(), False)


def with_due_date(issues: DataFrame, users: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    days = users.select("user_id", loan_days(F.col("tier"), policy).alias("loan_days"))
    return (distinct_loans(issues.select("issue_id", "user_id", "book_id", "issue_date", "return_date")).join(days, "user_id", "left")
            .withColumn("loan_days", F.coalesce("loan_days", F.lit(policy.default_tier[2])))
            .withColumn("due_date", F.date_add("issue_date", F.col("loan_days"))))


def loan_features(loans: DataFrame, books: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``loans`` (from :func:`with_due_date`) with ``FEATURES``, each as known on the issue date.

    A loan turns out in time on its return, and late on the day after it was due, whether or
    not it is back by then.  Outcomes are added up per member or book and day.
    """
    in_time = F.col("return_date").isNotNull() & (F.col("return_date") <= F.col("due_date"))
    # Some returns are dated before the issue; a loan still never counts for its own risk.
    turned_out = F.when(in_time, F.greatest("return_date", "issue_date")).otherwise(F.date_add("due_date", 1))
    outcomes = loans.select("user_id", "book_id", turned_out.alias("issue_date"), (~in_time).cast("long").alias("late"), F.lit(1).cast("long").alias("known"))
    rows = loans
    for key, name in (("user_id", "user"), ("book_id", "book")):
        late, known = (F.coalesce(c, F.lit(0)) for c in ("late", "known"))
        rows = (totals_before(rows, outcomes, [key], "issue_date", ["late", "known"])
                .withColumn(f"{name}_late", (late + DOUBT / 2) / (known + DOUBT)).withColumn(f"{name}_loans", F.log1p(known)).drop("late", "known"))
    rates = books.select("book_id", daily_rate(F.col("category"), policy).cast("double").alias("rate"))
    return (rows.join(rates, "book_id", "left").withColumn("rate", F.coalesce("rate", F.lit(float(policy.default_rate))))
            .withColumn("short_loan", (F.col("loan_days") <= 7).cast("double")).withColumn("long_loan", (F.col("loan_days") >= 30).cast("double")))


def train_late_risk(loans: DataFrame, split: date, path: str) -> None:
    """Learn from ``loans`` (with features) that were due before ``split``, and save the model at ``path``.

    All of these had turned out by then, whereas of later ones only the late and the quickly
    returned would be known.  One made-up loan of each outcome lets the model fit any table.
    """
    known = loans.filter(F.col("due_date") < F.lit(as_date(split))).select(*FEATURES, late_by(split).cast("double").alias("label"))
    made_up = loans.sparkSession.range(2).select(*[F.lit(0.0).alias(c) for c in FEATURES], F.col("id").cast("double").alias("label"))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(maxIter=50, regParam=1e-4)]
    Pipeline(stages=steps).fit(known.unionByName(made_up)).save(path)


def score_late_risk(loans: DataFrame, path: str) -> DataFrame:
    """``loans`` (with features) and their ``risk`` under the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(loans)
    return scored.withColumn("risk", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def late_return_risk_df(issues: DataFrame, users: DataFrame, books: DataFrame, model: str, split: date = DEFAULT_SPLIT,
                        as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Train on the loans before ``split``, save the model at ``model`` and score the loans since."""
    loans = checkpointed(loan_features(with_due_date(issues, users), books))
    train_late_risk(loans, split, model)
    late = F.when(F.coalesce("return_date", F.lit(as_date(as_of))) > F.col("due_date"), True).when(F.col("return_date").isNotNull(), False)
    return (score_late_risk(loans.filter(F.col("issue_date") >= F.lit(as_date(split))), model)
            .select("issue_id", "user_id", "book_id", "due_date", late.alias("late"), "risk"))


def late_return_risk(spark: SparkSession, base: str, split: date = DEFAULT_SPLIT, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Chance that each loan since ``split`` comes back late, so that staff can remind the member in time."""
    t = Tables(spark, base)
    return late_return_risk_df(t.issues, t.users, t.books, scratch_dir(spark, "late-return-model"), split, as_of)
