"""Named Parquet tables: create, replace, append and register, with no transaction log.

A table is a Parquet folder registered in the session catalog.  Rewrites never
touch the folder a reader may be using: the new content goes to a fresh
version folder and the name is then pointed at it in one catalog step, so a
failed write leaves the old table intact and no query reads and writes the
same location at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_name(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return parts[-2], parts[-1]


def quote_name(table: str) -> str:
    return ".".join(f"`{p}`" for p in table.split("."))


def ensure_namespace(spark: SparkSession, table_or_db: str, is_table: bool = True) -> None:
    """Create the namespace of a table (or the namespace itself) if it is missing."""
    db = split_name(table_or_db)[0] if is_table else table_or_db
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def table_location(spark: SparkSession, table: str) -> str | None:
    if not table_exists(spark, table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def require_location(spark: SparkSession, table: str, path: str) -> None:
    """Raise when ``table`` exists but keeps its rows elsewhere than in ``path``."""
    def plain(location: str) -> str:
        return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location).toUri().getPath()

    location = table_location(spark, table)
    if location is not None and plain(location) != plain(path):
        raise ValueError(f"table {table} is kept in {location}, not in {path}")


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == [(f.name, f.dataType.simpleString()) for f in b.fields]


def column_list(schema: T.StructType) -> str:
    """The columns of ``schema`` as SQL declares them."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(spark: SparkSession, table: str, path: str, replace: bool = True, schema: T.StructType | None = None) -> None:
    """Point a catalog name at a Parquet folder.

    With ``replace`` an existing name is pointed at the new folder (the old files
    stay): in one catalog step where the columns are the same, else by
    defining the name anew.  Otherwise an existing name is left as it is.

    Partition folders are found by listing, not from the catalog, so filters
    prune them and one step replaces them all.
    """
    ensure_namespace(spark, table)
    columns = schema or spark.read.parquet(path).schema
    if table_exists(spark, table):
        if not replace:
            return
        in_catalog = any(c.isPartition for c in spark.catalog.listColumns(table))
        if not in_catalog and _same_columns(spark.read.table(table).schema, columns):
            spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {quote_name(table)}")
    spark.sql(f"CREATE TABLE {quote_name(table)} ({column_list(columns)}) USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def add_columns(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Add the columns of ``schema`` that ``table`` lacks; its earlier rows read NULL in them."""
    present = {c.lower() for c in spark.read.table(table).columns}
    new = T.StructType([f for f in schema.fields if f.name.lower() not in present])
    if new.fields:
        spark.sql(f"ALTER TABLE {quote_name(table)} ADD COLUMNS ({column_list(new)})")


def version_path(table_root: str) -> str:
    """A fresh version folder under a table's root folder."""
    return f"{table_root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def create_empty_table(spark: SparkSession, table: str, schema: T.StructType, table_root: str) -> str:
    """Create ``table`` empty with ``schema``, replacing any earlier table of that name."""
    path = version_path(table_root)
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    register_table(spark, table, path, replace=True, schema=schema)
    return path


def ctas(spark: SparkSession, table: str, df: DataFrame, table_root: str,
         partition_by: list[str] | None = None) -> str:
    """Materialize a query as a new table; raises if the name is already taken."""
    ensure_namespace(spark, table)
    if table_exists(spark, table):
        raise RuntimeError(f"table {table} already exists")
    path = version_path(table_root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    register_table(spark, table, path, replace=False)
    return path


def replace_table(spark: SparkSession, table: str, df: DataFrame, table_root: str,
                  partition_by: list[str] | None = None, writer_hook=None) -> str:
    """Replace the schema and rows of ``table`` atomically.

    The new rows are written to a fresh version folder first; only after the
    write succeeds is the name pointed at it.  ``df`` may read the table
    itself, since the old folder is not touched.
    """
    path = version_path(table_root)
    writer = (writer_hook(df) if writer_hook else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    register_table(spark, table, path)
    return path


def delete_rows(spark: SparkSession, table: str, doomed: Column, table_root: str) -> tuple[int, int]:
    """Delete the rows of ``table`` for which ``doomed`` is true; how many went and how many are left.

    The other rows are written to a fresh folder, which the table then shows in
    one step; without a row to delete nothing is written.  The old files stay
    for those who still read them.  Whoever made them removes them.
    """
    rows = spark.read.table(table)
    before = rows.count()
    if rows.filter(doomed).isEmpty():
        return 0, before
    replace_table(spark, table, rows.filter(~F.coalesce(doomed, F.lit(False))), table_root)
    left = spark.read.table(table).count()
    return before - left, left


def append_table(spark: SparkSession, table: str, df: DataFrame, table_root: str) -> str:
    """Append rows to ``table``, creating it (at ``table_root``) on first use."""
    location = table_location(spark, table)
    if location is None:
        location = table_root
        df.write.mode("append").parquet(location)
        register_table(spark, table, location, replace=True)
    else:
        df.write.mode("append").parquet(location)
        spark.catalog.refreshTable(table)
    return location


def adopt_files(spark: SparkSession, table: str, folder: str, schema: T.StructType, table_root: str) -> list[str]:
    """Append the Parquet files of ``folder`` to ``table`` by moving them into it; their new paths.

    The table is created at ``table_root`` on first use, and gains columns of
    ``schema`` that it lacks.  A call that stopped is repeated as it is: files
    already moved are in the table, the others are still in ``folder``.
    """
    location = table_location(spark, table)
    if location is None:
        location = create_empty_table(spark, table, schema, table_root)
    else:
        add_columns(spark, table, schema)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs, moved = file_system(spark, location), []
    for file, _ in data_files(spark, folder):
        target = path(location, path(file).getName())
        if not fs.rename(path(file), target):
            raise OSError(f"{file} could not be moved to {location}")
        moved.append(target.toString())
    spark.catalog.refreshTable(table)
    return moved


def replace_bucketed(spark: SparkSession, table: str, df: DataFrame, table_root: str, key: str, buckets: int) -> None:
    """Replace the rows of ``table``, kept in ``buckets`` by ``key``, so that joins on it need not move them."""
    ensure_namespace(spark, table)
    path, part = version_path(table_root), f"{table}_{uuid.uuid4().hex[:12]}"
    first = not table_exists(spark, table)
    df.write.option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(table if first else part)
    if not first:
        spark.sql(f"DROP TABLE {quote_name(part)}")  # the files stay
        spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``."""
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Parquet data files under ``path`` (recursively) with their sizes in bytes.

    Only the file list reaches the driver.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = file_system(spark, path)
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(".parquet"):
            continue
        out.append((st.getPath().toString(), int(st.getLen())))
    return out
