"""CSV sinks for reports and catalog exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def _jvm_fs(spark, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark, path: str) -> bool:
    fs, hpath, _ = _jvm_fs(spark, path)
    return fs.exists(hpath)


def _rename_over(spark, source, target: str) -> str:
    """Give a finished file its final name, in place of an earlier file of that name."""
    _, path, jvm = _jvm_fs(spark, target)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), spark._jsc.hadoopConfiguration()).rename(source, path, options)
    return target


def csv_options(header: bool = True) -> dict:
    # RFC 4180 style: double-quote quoting, a quote inside a field is doubled, NULL is empty
    return {"header": str(header).lower(), "quote": '"', "escape": '"', "nullValue": "",
            "emptyValue": '""', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_small_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a small, bounded report (a top-k list) as exactly one named CSV file.

    The rows are written by one task into a fresh sub-folder made here, the single
    part file is renamed to ``folder/file_name``, in place of an earlier report of
    that name, and that sub-folder is removed.
    Only for bounded results: large tables go through :func:`write_large_csv`.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.options(**csv_options()).csv(staging)
    fs, staging_path, jvm = _jvm_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    target = f"{folder.rstrip('/')}/{file_name}"
    if parts:
        _rename_over(spark, parts[0], target)
    fs.delete(staging_path, True)
    return target


def write_large_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a table of any size as one CSV file with one header.

    Every task formats its own rows; their files are then joined behind the header as plain
    bytes, which takes constant memory.  The file gets its name once it is complete, in
    place of an earlier one of that name.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:12]}"
    df.write.options(**csv_options(header=False)).csv(f"{staging}/parts")
    heading = spark.createDataFrame([tuple(df.columns)], [f"c{i}" for i in range(len(df.columns))])
    heading.coalesce(1).write.options(**csv_options(header=False)).csv(f"{staging}/heading")
    fs, staging_path, jvm = _jvm_fs(spark, staging)
    whole = jvm.org.apache.hadoop.fs.Path(f"{staging}/whole")
    out = fs.create(whole)
    for part in ("heading", "parts"):
        files = fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/{part}"))
        for path in sorted((f.getPath() for f in files if f.getPath().getName().startswith("part-")), key=lambda p: p.getName()):
            rows = fs.open(path)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(rows, out, 1 << 20, False)
            rows.close()
    out.close()
    target = _rename_over(spark, whole, f"{folder}/{file_name}")
    fs.delete(staging_path, True)
    return target
