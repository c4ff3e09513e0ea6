"""Catalog: the book list, search, autocomplete, facets, series, reading order,
ratings and the review feed.

Text matching ignores case and accents and is literal (``%`` and ``_`` are plain
characters).  Orders by title use the lower-cased title in code-point order with
the book id as the tie-break, so every order is total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendwise.functions.text import fold, literal_contains, norm_key, strip
from lendwise.operators.ranking import month_bucket, prefix_bucket, rank_within, top_k_per_key
from lendwise.sources.tables import Tables

_T = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def _title_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_title_key", F.lower(F.col("title")))


def _rank_by_title(df: DataFrame, rank_col: str = "rank") -> DataFrame:
    keyed = _title_key(df)
    ranked = rank_within(keyed, [], [F.asc("_title_key"), F.asc("book_id")], rank_col,
                         bucket=prefix_bucket(F.col("_title_key"), 2))
    return ranked.drop("_title_key")


# ---------------------------------------------------------------- catalog view


def catalog_view_df(books: DataFrame, authors: DataFrame) -> DataFrame:
    names = authors.select("author_id", F.col("name").alias("author_name"))
    rows = books.join(names, "author_id", "left")
    ranked = _rank_by_title(rows)
    return ranked.select("rank", "book_id", "title", "author_name", F.col("author").alias("legacy_author"),
                         "category", "total_copies", "available_copies", "series_id", "series_order")


def catalog_view(spark: SparkSession, base: str) -> DataFrame:
    """Every book with its author's name, copies and series, in title order."""
    t = Tables(spark, base)
    return catalog_view_df(t.books, t.authors)


CATALOG_VIEW_SQL = """
WITH a AS (SELECT author_id, min(name) AS name FROM authors GROUP BY author_id)
SELECT CAST(row_number() OVER (ORDER BY lower(b.title), b.book_id) AS INTEGER) AS rank, b.book_id, b.title,
       a.name AS author_name, b.author AS legacy_author, b.category, b.total_copies, b.available_copies,
       b.series_id, b.series_order
FROM books b LEFT JOIN a ON a.author_id = b.author_id
"""


def available_books_df(books: DataFrame) -> DataFrame:
    ranked = _rank_by_title(books.filter(F.col("available_copies") > 0))
    return ranked.select("rank", "book_id", "title", "author", "category", "available_copies")


def available_books(spark: SparkSession, base: str) -> DataFrame:
    """Books with at least one copy on the shelf, in title order."""
    return available_books_df(Tables(spark, base).books)


AVAILABLE_BOOKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lower(title), book_id) AS INTEGER) AS rank, book_id, title, author,
       category, available_copies
FROM books WHERE available_copies > 0
"""

# ---------------------------------------------------------------- search


def search_catalog_df(books: DataFrame, q: str = "mar", author_id: int | None = None,
                      category: str | None = None, page: int = 1, per_page: int = 12) -> DataFrame:
    needle = fold(F.lit(q))
    hit = (literal_contains(fold(F.col("title")), needle)
           | F.coalesce(literal_contains(fold(F.col("author")), needle), F.lit(False))
           | F.coalesce(literal_contains(fold(F.col("category")), needle), F.lit(False)))
    matches = books.filter(hit)
    if author_id is not None:
        matches = matches.filter(F.col("author_id") == F.lit(author_id))
    if category is not None:
        matches = matches.filter(F.lower(strip("category")) == F.lower(F.lit(category)))
    matches = matches.select("book_id", "title", "author", "category")
    ranked = _rank_by_title(matches, "position")
    lo, hi = (page - 1) * per_page, page * per_page
    page_rows = ranked.filter((F.col("position") > lo) & (F.col("position") <= hi))
    out = page_rows.withColumn("total", matches.agg(F.count(F.lit(1))).scalar())
    pages = F.when(F.col("total") == 0, F.lit(1)).otherwise(F.ceil(F.col("total") / F.lit(per_page)))
    return out.select("position", "book_id", "title", "author", "category", "total",
                      pages.cast("int").alias("total_pages"))


def search_catalog(spark: SparkSession, base: str, q: str = "mar", author_id: int | None = None,
                   category: str | None = None, page: int = 1, per_page: int = 12) -> DataFrame:
    """One page of catalog search results with the total and page count."""
    return search_catalog_df(Tables(spark, base).books, q, author_id, category, page, per_page)


SEARCH_CATALOG_SQL = """
WITH m AS (
  SELECT book_id, title, author, category FROM books
  WHERE contains(lower(strip_accents(title)), lower(strip_accents('mar')))
     OR coalesce(contains(lower(strip_accents(author)), lower(strip_accents('mar'))), false)
     OR coalesce(contains(lower(strip_accents(category)), lower(strip_accents('mar'))), false)),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY lower(title), book_id) AS INTEGER) AS position FROM m),
t AS (SELECT COUNT(*) AS total FROM m)
SELECT r.position, r.book_id, r.title, r.author, r.category, t.total,
       CAST(CASE WHEN t.total = 0 THEN 1 ELSE ceil(t.total / 12.0) END AS INTEGER) AS total_pages
FROM r, t WHERE r.position > 0 AND r.position <= 12
"""


def title_autocomplete_df(books: DataFrame, keywords: Sequence[str] = ("ka", "Él", "x", "%"),
                          k: int = 10) -> DataFrame:
    spark = books.sparkSession
    schema = StructType([StructField("keyword", StringType(), False)])
    kw = (spark.createDataFrame([(w,) for w in dict.fromkeys(keywords)], schema)
          .withColumn("_needle", fold(strip("keyword")))
          .filter(F.length(strip("keyword")) >= 2))
    titles = books.select("book_id", "title", F.coalesce("author", F.lit("Unknown")).alias("author"),
                          fold(F.col("title")).alias("_folded"), F.lower("title").alias("_title_key"))
    # the keyword list is a parameter, so it is the broadcast side of the containment join
    pairs = titles.join(F.broadcast(kw), literal_contains(F.col("_folded"), F.col("_needle")))
    top = top_k_per_key(pairs, ["keyword"], [F.asc("_title_key"), F.asc("book_id")], k)
    return top.select("keyword", "rank", "book_id", "title", "author")


def title_autocomplete(spark: SparkSession, base: str,
                       keywords: Sequence[str] = ("ka", "Él", "x", "%")) -> DataFrame:
    """For each typed keyword, the first ten books whose title contains it."""
    return title_autocomplete_df(Tables(spark, base).books, keywords)


TITLE_AUTOCOMPLETE_SQL = """
WITH kw AS (SELECT * FROM (VALUES ('ka'), ('Él'), ('x'), ('%')) v(keyword)
            WHERE length(regexp_replace(keyword, '^\\s+|\\s+$', '', 'g')) >= 2),
p AS (SELECT kw.keyword, b.book_id, b.title, coalesce(b.author, 'Unknown') AS author,
        row_number() OVER (PARTITION BY kw.keyword ORDER BY lower(b.title), b.book_id) AS rn
      FROM books b JOIN kw ON contains(lower(strip_accents(b.title)),
                                       lower(strip_accents(regexp_replace(kw.keyword, '^\\s+|\\s+$', '', 'g')))))
SELECT keyword, CAST(rn AS INTEGER) AS rank, book_id, title, author FROM p WHERE rn <= 10
"""

# ---------------------------------------------------------------- facets and series


def catalog_facets_df(books: DataFrame, authors: DataFrame) -> DataFrame:
    cats = books.select(F.lit("category").alias("facet"), norm_key("category").alias("value")).distinct()
    names = authors.select(F.lit("author").alias("facet"), strip("name").alias("value")).distinct()
    values = cats.unionByName(names)
    ranked = rank_within(values, ["facet"], [F.asc_nulls_last("value")], "position",
                         bucket=prefix_bucket(F.col("value"), 2), bucket_nulls_first=False)
    return ranked.select("facet", "position", "value")


def catalog_facets(spark: SparkSession, base: str) -> DataFrame:
    """Distinct book categories and distinct author names, sorted, for the catalog filters."""
    t = Tables(spark, base)
    return catalog_facets_df(t.books, t.authors)


CATALOG_FACETS_SQL = """
WITH v AS (
  SELECT DISTINCT 'category' AS facet, """ + _T.format(c="category") + """ AS value FROM books
  UNION
  SELECT DISTINCT 'author' AS facet, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS value FROM authors)
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY value ASC NULLS LAST) AS INTEGER) AS position, value
FROM v
"""


def series_summary_df(books: DataFrame) -> DataFrame:
    return books.filter(F.col("series_id").isNotNull()).groupBy("series_id").agg(
        F.count(F.lit(1)).alias("books"))


def series_summary(spark: SparkSession, base: str) -> DataFrame:
    """Number of catalog books in each series."""
    return series_summary_df(Tables(spark, base).books)


SERIES_SUMMARY_SQL = """
SELECT series_id, COUNT(*) AS books FROM books WHERE series_id IS NOT NULL GROUP BY series_id
"""


ORDER_SLICE = 1024
BOOK_SLICE = 65536


def _order_slice() -> Column:
    """Coarse slice of (series_order, book_id) in that order, unnumbered books first:
    a range of series numbers, or for unnumbered books a range of book ids."""
    return F.struct(F.floor(F.col("series_order") / ORDER_SLICE).alias("o"),
                    F.when(F.col("series_order").isNull(), F.floor(F.col("book_id") / BOOK_SLICE)).alias("b"))


def reading_order_df(books: DataFrame) -> DataFrame:
    """Positions are numbered per author and per series by slices of the order, so a
    prolific author or a long series is spread over many tasks."""
    by_author = rank_within(
        books.filter(F.col("author_id").isNotNull()).select(
            F.lit("author").alias("scope"), F.col("author_id").alias("scope_id"), "book_id", "series_id",
            "series_order"),
        ["scope", "scope_id"],
        [F.asc_nulls_first("series_id"), F.asc_nulls_first("series_order"), F.asc("book_id")], "position",
        bucket=F.struct(F.col("series_id").alias("s"), _order_slice().alias("r")))
    by_series = rank_within(
        books.filter(F.col("series_id").isNotNull()).select(
            F.lit("series").alias("scope"), F.col("series_id").alias("scope_id"), "book_id", "series_id",
            "series_order"),
        ["scope", "scope_id"], [F.asc_nulls_first("series_order"), F.asc("book_id")], "position",
        bucket=_order_slice())
    cols = ["scope", "scope_id", "position", "book_id", "series_order"]
    return by_author.select(*cols).unionByName(by_series.select(*cols))


def reading_order(spark: SparkSession, base: str) -> DataFrame:
    """Reading order of every author's books and of every series, unnumbered books first."""
    return reading_order_df(Tables(spark, base).books)


READING_ORDER_SQL = """
SELECT 'author' AS scope, author_id AS scope_id,
  CAST(row_number() OVER (PARTITION BY author_id ORDER BY series_id ASC NULLS FIRST, series_order ASC NULLS FIRST, book_id) AS INTEGER) AS position,
  book_id, series_order
FROM books WHERE author_id IS NOT NULL
UNION ALL
SELECT 'series', series_id,
  CAST(row_number() OVER (PARTITION BY series_id ORDER BY series_order ASC NULLS FIRST, book_id) AS INTEGER),
  book_id, series_order
FROM books WHERE series_id IS NOT NULL
"""

# ---------------------------------------------------------------- ratings and reviews


def rating_totals(reviews: DataFrame) -> DataFrame:
    """Per book: sum and count of non-NULL ratings and count of review rows."""
    return reviews.groupBy("book_id").agg(
        F.sum(F.col("rating").cast("long")).alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.count(F.lit(1)).alias("review_count"))


def half_even_tenths(total: F.Column, n: F.Column) -> F.Column:
    """round_half_even(10 * total / n) in exact integer arithmetic."""
    num = total * 10
    q = F.floor(num / n).cast("long")
    r = num - q * n
    up = (r * 2 > n) | ((r * 2 == n) & (q % 2 != 0))
    return F.when(up, q + 1).otherwise(q)


def book_ratings_df(books: DataFrame, reviews: DataFrame) -> DataFrame:
    t = rating_totals(reviews)
    j = books.select("book_id").join(t, "book_id", "left")
    rated = (F.col("rating_n") > 0) & (F.col("rating_sum") != 0)
    tenths = half_even_tenths(F.col("rating_sum"), F.col("rating_n"))
    return j.select(
        "book_id",
        F.when(rated, (tenths.cast("decimal(20,0)") / F.lit(10)).cast("decimal(3,1)"))
         .otherwise(F.lit(0).cast("decimal(3,1)")).alias("avg_rating"),
        F.when(rated, F.col("review_count")).otherwise(F.lit(0)).cast("long").alias("review_count"))


def book_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating to one decimal and number of reviews of every book, zero when unrated."""
    t = Tables(spark, base)
    return book_ratings_df(t.books, t.reviews)


BOOK_RATINGS_SQL = """
WITH t AS (SELECT book_id, SUM(rating) AS s, COUNT(rating) AS n, COUNT(*) AS c FROM reviews GROUP BY book_id),
q AS (SELECT b.book_id, t.s, t.n, t.c, CASE WHEN t.n > 0 THEN floor(t.s * 10 / t.n) END AS q FROM books b LEFT JOIN t ON t.book_id = b.book_id),
r AS (SELECT *, s * 10 - q * n AS rem FROM q)
SELECT book_id,
  CASE WHEN n > 0 AND s <> 0 THEN CAST((q + CASE WHEN rem * 2 > n OR (rem * 2 = n AND q % 2 <> 0) THEN 1 ELSE 0 END) / 10.0 AS DECIMAL(3,1))
       ELSE CAST(0 AS DECIMAL(3,1)) END AS avg_rating,
  CAST(CASE WHEN n > 0 AND s <> 0 THEN c ELSE 0 END AS BIGINT) AS review_count
FROM r
"""


def review_feed_df(reviews: DataFrame, users: DataFrame) -> DataFrame:
    rows = reviews.join(users.select("user_id", "name"), "user_id")
    ranked = rank_within(rows, ["book_id"], [F.desc("created_at"), F.desc("review_id")],
                         bucket=month_bucket("created_at"), bucket_desc=True)
    return ranked.select("review_id", "book_id", "user_id", "name", "rating", "comment", "created_at", "rank")


def review_feed(spark: SparkSession, base: str) -> DataFrame:
    """Each book's reviews with the reviewer's name, newest first."""
    t = Tables(spark, base)
    return review_feed_df(t.reviews, t.users)


REVIEW_FEED_SQL = """
SELECT r.review_id, r.book_id, r.user_id, u.name, r.rating, r.comment, r.created_at,
       CAST(row_number() OVER (PARTITION BY r.book_id ORDER BY r.created_at DESC, r.review_id DESC) AS INTEGER) AS rank
FROM reviews r JOIN users u ON u.user_id = r.user_id
"""
