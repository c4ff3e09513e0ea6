"""Uploaded CSV files held as rows of raw lines (``file_name, line_no, line``).

Fields are split JVM-side with one regular expression: a field is either a
double-quoted run (a doubled quote inside stands for one quote, commas allowed)
or a run without commas.  Line 1 of each file is its header.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from lendwise.operators.ranking import rank_within

# one comma followed by one field; the line is read with a comma put in front of it, so every
# match consumes its separator and an empty first field is not skipped
# (possessive repeats keep the matcher's stack flat however long a field is)
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
LINE_SCHEMA = StructType([StructField("file_name", StringType(), False), StructField("line_no", IntegerType(), False),
                          StructField("line", StringType(), False)])


def split_fields(line: Column) -> Column:
    """The unquoted fields of one CSV line, as array<string> (an empty line is one empty field)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def parsed_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data lines): one header row per file and one row per data line, fields split."""
    once = lines.dropDuplicates(["file_name", "line_no"]).withColumn("fields", split_fields(F.col("line")))
    headers = once.filter(F.col("line_no") == 1).select("file_name", F.col("fields").alias("header"))
    data = once.filter(F.col("line_no") > 1).select("file_name", "line_no", "fields")
    return headers, data


def read_csv_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Raw lines of uploaded CSV files as ``file_name, line_no, line``.

    A large file is read as several blocks by several tasks.  Lines are numbered
    inside each (file, block) slice in read order, and a small table of per-block
    line counts gives each block its offset, so no task has to hold a whole file
    and the numbering does not depend on how blocks are packed into partitions.
    """
    text = (spark.read.text(paths)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line"))
            .withColumn("_pos", F.monotonically_increasing_id()))
    numbered = rank_within(text, ["file_name"], ["_block", "_pos"], rank_col="line_no", bucket=F.col("_block"))
    return numbered.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line")


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit, generated from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()


def ascii_digits(text: Column) -> Column:
    """Map every Unicode decimal digit to its ASCII digit (``'７'`` becomes ``'7'``)."""
    return F.translate(text, _DIGITS_FROM, _DIGITS_TO)
