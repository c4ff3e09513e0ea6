"""Catalog imports from uploaded CSV files.

The strict import validates every line and reports a reason for each rejected
one; the lenient import accepts header aliases and defaults copies to one.  Both
work on uploads held as raw lines (``file_name, line_no, line``) so thousands of
files are validated in one plan; :func:`lendwise.sources.csv_lines.read_csv_lines`
turns files on storage into that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lendwise.functions.text import strip
from lendwise.operators.ranking import prefix_bucket, rank_within
from lendwise.operators.reasons import first_failure
from lendwise.sources.csv_lines import ascii_digits, parsed_files
from lendwise.sources.tables import Tables

REQUIRED = ["title", "author", "category", "copies"]


def _field(fields: Column, pos: Column) -> Column:
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def import_catalog_df(uploads: DataFrame, authors: DataFrame) -> DataFrame:
    headers, data = parsed_files(uploads)
    names = F.transform(F.col("header"), lambda h: F.lower(strip(h)))
    headers = headers.select("file_name", F.size("header").alias("_width"),
                             *[F.array_position(names, n).alias(f"_{n}") for n in REQUIRED])
    j = data.join(headers, "file_name", "left")
    vals = {n: strip(_field(F.col("fields"), F.col(f"_{n}"))) for n in REQUIRED}
    copies_ok = vals["copies"].rlike(r"^[0-9]+(\.0+)?$")
    whole = F.regexp_extract(vals["copies"], r"^([0-9]+)", 1).try_cast("int")
    bad_header = F.lit(False)
    for n in REQUIRED:
        bad_header = bad_header | F.coalesce(F.col(f"_{n}") == 0, F.lit(True))
    reason = first_failure([
        (bad_header, "bad_header"),
        (F.size("fields") != F.col("_width"), "bad_row"),
        (F.coalesce(F.length(vals["title"]) == 0, F.lit(True)), "no_title"),
        (F.coalesce(F.length(vals["author"]) == 0, F.lit(True)), "no_author"),
        (~F.coalesce(copies_ok, F.lit(False)) | F.coalesce(whole < 1, F.lit(True)), "bad_copies"),
    ])
    lines = j.select("file_name", "line_no", reason.alias("reason"),
                     vals["title"].alias("_title"), vals["author"].alias("_author"),
                     F.when(F.length(vals["category"]) > 0, vals["category"]).alias("_category"),
                     whole.alias("_copies"))
    known = authors.groupBy(F.lower(strip("name")).alias("_k")).agg(F.min("author_id").alias("_aid"))
    lines = lines.withColumn("_k", F.lower(F.col("_author"))).join(known, "_k", "left")
    ok = F.col("reason").isNull()
    return lines.select(
        "file_name", "line_no", ok.alias("accepted"), "reason",
        F.when(ok, F.col("_title")).alias("title"), F.when(ok, F.col("_author")).alias("author"),
        F.when(ok, F.col("_category")).alias("category"), F.when(ok, F.col("_copies")).alias("copies"),
        F.when(ok, F.col("_aid")).alias("author_id"), F.when(ok, F.col("_aid").isNull()).alias("new_author"))


def import_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Strict import of uploaded catalog CSV files: every line accepted or rejected with a reason."""
    t = Tables(spark, base)
    return import_catalog_df(t.catalog_uploads, t.authors)


def apply_import(decisions: DataFrame, books: DataFrame, authors: DataFrame):
    """New books, new authors and rejects of a strict import.

    New author ids continue above the largest existing id, one per distinct unmatched
    name (case ignored, named as first spelled); new book ids continue above the
    largest book id, numbered in (file, line) order.  Existing ids never change.
    """
    accepted = decisions.filter("accepted")
    unmatched = (accepted.filter("new_author").groupBy(F.lower("author").alias("_k"))
                 .agg(F.min_by("author", F.struct("file_name", "line_no")).alias("name")))
    top_author = authors.agg(F.coalesce(F.max("author_id"), F.lit(0)).alias("_max")).scalar()
    numbered = rank_within(unmatched, [], [F.asc("_k")], "_n", bucket=prefix_bucket(F.col("_k"), 2))
    new_authors = (numbered.withColumn("_max", top_author)
                   .select((F.col("_max") + F.col("_n")).alias("author_id"), "name", "_k"))
    top_book = books.agg(F.coalesce(F.max("book_id"), F.lit(0)).alias("_bmax")).scalar()
    rows = rank_within(accepted, [], [F.asc("file_name"), F.asc("line_no")], "_n",
                       bucket=prefix_bucket(F.col("file_name"), 24))
    new_books = (rows.withColumn("_bmax", top_book)
                 .withColumn("_k", F.lower("author"))
                 .join(new_authors.select(F.col("author_id").alias("_new_id"), "_k"), "_k", "left")
                 .select((F.col("_bmax") + F.col("_n")).alias("book_id"), "title", "author", "category",
                         F.col("copies").alias("total_copies"), F.col("copies").alias("available_copies"),
                         F.coalesce("author_id", "_new_id").alias("author_id")))
    rejects = decisions.filter(~F.col("accepted")).select("file_name", "line_no", "reason")
    return new_books, new_authors.drop("_k"), rejects


def import_catalog_lenient_df(uploads: DataFrame) -> DataFrame:
    headers, data = parsed_files(uploads)
    h = F.col("header")
    aliases = {"title": ["Title", "title"], "author": ["Author", "author"], "category": ["Category", "category"],
               "copies": ["Total Copies", "copies"]}
    # header names are matched exactly (case kept), so each alias gets a numbered position column
    slots = {a: f"_pos{i}" for i, a in enumerate(a for names in aliases.values() for a in names)}
    headers = headers.select("file_name", *[F.array_position(h, a).alias(c) for a, c in slots.items()])

    def value(alias: str) -> Column:
        v = _field(F.col("fields"), F.col(slots[alias]))
        return F.when(F.length(v) > 0, v)

    j = data.join(headers, "file_name", "left")
    title = F.coalesce(*[value(a) for a in aliases["title"]])
    author = F.coalesce(*[value(a) for a in aliases["author"]])
    category = F.coalesce(*[value(a) for a in aliases["category"]])
    copies_text = F.coalesce(*[value(a) for a in aliases["copies"]], F.lit("1"))
    digits = ascii_digits(copies_text)
    is_int = digits.rlike(r"(?U)^\s*[+-]?[0-9]+\s*$")
    number = strip(digits).try_cast("int")
    status = (F.when(title.isNull() | author.isNull(), F.lit("skipped"))
              .when(is_int & number.isNotNull(), F.lit("imported")).otherwise(F.lit("error")))
    out = j.select("file_name", "line_no", status.alias("status"), title.alias("title"), author.alias("author"),
                   category.alias("category"), number.alias("_n"))
    return out.select("file_name", "line_no", "status", "title", "author", "category",
                      F.when(F.col("status") == "imported", F.col("_n")).cast("int").alias("copies"))


def import_catalog_lenient(spark: SparkSession, base: str) -> DataFrame:
    """The older lenient import: header aliases, copies default to one, incomplete lines skipped."""
    return import_catalog_lenient_df(Tables(spark, base).catalog_uploads)


def apply_lenient_import(decisions: DataFrame, books: DataFrame) -> DataFrame:
    """New books of a lenient import, ids above the largest book id, available = total copies."""
    imported = decisions.filter(F.col("status") == "imported")
    top = books.agg(F.coalesce(F.max("book_id"), F.lit(0)).alias("_bmax")).scalar()
    rows = rank_within(imported, [], [F.asc("file_name"), F.asc("line_no")], "_n",
                       bucket=prefix_bucket(F.col("file_name"), 24))
    return (rows.withColumn("_bmax", top)
            .select((F.col("_bmax") + F.col("_n")).alias("book_id"), "title", "author", "category",
                    F.col("copies").alias("total_copies"), F.col("copies").alias("available_copies")))


IMPORT_CATALOG_SQL = """
WITH u AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM catalog_uploads),
f AS (SELECT file_name, line_no,
        list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
          lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                    THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields FROM u),
h AS (SELECT file_name, len(fields) AS width,
        list_transform(fields, lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))) AS names FROM f WHERE line_no = 1),
d AS (SELECT f.file_name, f.line_no, f.fields, h.width,
        list_position(h.names, 'title') AS pt, list_position(h.names, 'author') AS pa,
        list_position(h.names, 'category') AS pc, list_position(h.names, 'copies') AS pn
      FROM f LEFT JOIN h ON h.file_name = f.file_name WHERE f.line_no > 1),
v AS (SELECT *, regexp_replace(fields[pt], '^\\s+|\\s+$', '', 'g') AS t, regexp_replace(fields[pa], '^\\s+|\\s+$', '', 'g') AS a,
        regexp_replace(fields[pc], '^\\s+|\\s+$', '', 'g') AS c, regexp_replace(fields[pn], '^\\s+|\\s+$', '', 'g') AS n FROM d),
r AS (SELECT *, CASE
        WHEN pt IS NULL OR pa IS NULL OR pc IS NULL OR pn IS NULL OR pt = 0 OR pa = 0 OR pc = 0 OR pn = 0 THEN 'bad_header'
        WHEN len(fields) <> width THEN 'bad_row'
        WHEN t IS NULL OR t = '' THEN 'no_title'
        WHEN a IS NULL OR a = '' THEN 'no_author'
        WHEN n IS NULL OR NOT regexp_full_match(n, '[0-9]+(\\.0+)?') OR TRY_CAST(regexp_extract(n, '^([0-9]+)', 1) AS BIGINT) < 1 THEN 'bad_copies'
      END AS reason FROM v),
k AS (SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS k, min(author_id) AS aid FROM authors GROUP BY 1)
SELECT r.file_name, r.line_no, r.reason IS NULL AS accepted, r.reason,
  CASE WHEN r.reason IS NULL THEN r.t END AS title, CASE WHEN r.reason IS NULL THEN r.a END AS author,
  CASE WHEN r.reason IS NULL AND r.c <> '' THEN r.c END AS category,
  CASE WHEN r.reason IS NULL THEN CAST(regexp_extract(r.n, '^([0-9]+)', 1) AS INTEGER) END AS copies,
  CASE WHEN r.reason IS NULL THEN k.aid END AS author_id, CASE WHEN r.reason IS NULL THEN k.aid IS NULL END AS new_author
FROM r LEFT JOIN k ON k.k = lower(r.a)
"""
