"""Load the lake's Parquet tables by name.

Each table lives at ``<tables_dir>/<name>.parquet``.  Reading stays lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan of whatever a job selects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeside.session import read_with

#: Most bytes of files that a task reads where it holds its rows in memory; they take many times this there.
SPLIT_BYTES = "16m"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the lake as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def in_small_splits(spark: SparkSession, read: Callable[[SparkSession], DataFrame]) -> DataFrame:
    """The table that ``read`` opens, in tasks of at most ``SPLIT_BYTES``.

    For jobs that sort or compare whole rows: well compressed files hold so many rows that a task of
    Spark's usual size needs gigabytes for them."""
    return read_with(spark, {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES}, read)


def load_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order lines, in small splits."""
    return in_small_splits(spark, lambda reader: load_table(reader, tables_dir, "order_lines"))


ORDER_LINE_COLUMNS = [
    "order_id", "line_no", "site_id", "order_date", "ship_mode", "sku", "quantity",
    "unit_price", "src_bucket", "src_key", "loaded_at", "note",
]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if there is a file or folder at ``path``; a storage error is raised, not hidden."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """Read a table as a file stream with the schema of its current files.

    A table stored as a folder is streamed as that folder (new files become new
    micro-batches); a table stored as one file is picked out of its parent folder with a
    file-name filter."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def partition_folders(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """``{value: folder}`` of the ``column=value`` sub-folders of ``path`` (a listing;
    no file is read).  Empty when the table is not partitioned that way."""
    from urllib.parse import unquote

    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{column}=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = {}
    for st in fs.globStatus(pattern) or []:
        if st.isDirectory():
            out[unquote(st.getPath().getName().split("=", 1)[1])] = st.getPath().toString()
    return out


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """(data files, bytes) under a folder, from a recursive listing; hidden files such
    as checksums and commit markers (names starting with '.' or '_') are not counted."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return 0, 0
    files = size = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        if not st.getPath().getName().startswith((".", "_")):
            files += 1
            size += int(st.getLen())
    return files, size
