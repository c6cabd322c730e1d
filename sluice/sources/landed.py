"""The landing area as tables: landed lines, file listings, feed settings and ledgers.

A landing area is described by three kinds of data:

* line tables (``source_file``, ``line_no``, ``line``): each landed CSV or
  JSON file, one row per physical line, exactly as a text reader returns it;
* a file listing (``file_path``, ``feed``, ``byte_size``, ``modified_at``,
  ``arrival_wave``);
* a feed configuration, one row per feed, naming its landing folder, file
  pattern, declared schema, target table and reader options.

Selecting files, normalizing ledger paths and reading feed settings are
plain DataFrame operations, so a listing of millions of files is filtered
on the executors, not on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_TABLES = {
    "orders": "order_json_lines",
    "events": "event_csv_lines",
    "passengers": "passenger_csv_lines",
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feed:
    """Settings of one configured feed."""

    feed_name: str
    source_system: str | None
    landing_dir: str | None
    file_format: str
    file_pattern: str | None
    schema_ddl: str
    target_table: str
    pipeline_name: str
    reader_options: dict = field(default_factory=dict)

    def schema(self, spark: SparkSession) -> T.StructType:
        return ddl_schema(spark, self.schema_ddl)

    @property
    def date_format(self) -> str | None:
        return self.reader_options.get("dateFormat")

    @property
    def timestamp_format(self) -> str | None:
        return self.reader_options.get("timestampFormat")


def ddl_schema(spark: SparkSession, ddl: str) -> T.StructType:
    """StructType of a DDL column list such as ``a BIGINT, b STRING``."""
    schema = T.DataType.fromDDL(ddl)
    if not isinstance(schema, T.StructType):
        raise ValueError(f"not a column list: {ddl!r}")
    return schema


def load_feed(spark: SparkSession, feed_config: DataFrame, feed_name: str) -> Feed:
    """Settings of ``feed_name``; raises KeyError for an unknown feed.

    Only the one matching configuration row is brought to the driver.
    """
    rows = feed_config.filter(F.col("feed_name") == F.lit(feed_name)).limit(2).collect()
    if not rows:
        raise KeyError(f"unknown feed: {feed_name!r}")
    if len(rows) > 1:
        raise ValueError(f"feed {feed_name!r} is configured twice")
    r = rows[0].asDict()
    return Feed(
        feed_name=r["feed_name"], source_system=r.get("source_system"),
        landing_dir=r.get("landing_dir"), file_format=r["file_format"],
        file_pattern=r.get("file_pattern"), schema_ddl=r["schema_ddl"],
        target_table=r["target_table"], pipeline_name=r["pipeline_name"],
        reader_options=dict(r.get("reader_options") or {}),
    )


def relative_path(path: Column, landing_dir: Column | str) -> Column:
    """Path relative to the landing folder, NULL for files outside it."""
    root = F.regexp_replace(F.lit(landing_dir) if isinstance(landing_dir, str) else landing_dir,
                            "/+$", "")
    prefix = F.concat(root, F.lit("/"))
    return F.when(path.startswith(prefix), F.substring(path, F.length(prefix) + 1, 1 << 30))


def full_match(text: Column, pattern: Column | str) -> Column:
    """True when the regular expression matches the whole text (case-sensitive)."""
    if isinstance(pattern, str):
        return text.rlike(f"^(?:{pattern})$")
    return F.regexp(text, F.concat(F.lit("^(?:"), pattern, F.lit(")$")))


def select_files(listing: DataFrame, feed_config: DataFrame, recursive: bool = False,
                 feeds: list[str] | None = None) -> DataFrame:
    """Files each feed would load: under its landing folder and fully matching its pattern.

    Without ``recursive`` only files lying directly in the landing folder
    count.  Returns the listing columns plus ``feed_name``, ``relative_path``
    and ``in_subdir``.  Feeds without a landing folder select nothing.
    """
    cfg = feed_config.filter(F.col("landing_dir").isNotNull() & F.col("file_pattern").isNotNull())
    if feeds is not None:
        cfg = cfg.filter(F.col("feed_name").isin(feeds))
    cfg = cfg.select("feed_name", "landing_dir", "file_pattern")
    # The configuration has one row per feed, so it is broadcast to the listing.
    joined = listing.join(F.broadcast(cfg), listing["feed"] == cfg["feed_name"], "inner")
    rel = relative_path(F.col("file_path"), F.col("landing_dir"))
    out = (joined.withColumn("relative_path", rel)
           .filter(F.col("relative_path").isNotNull())
           .filter(full_match(F.col("relative_path"), F.col("file_pattern")))
           .withColumn("in_subdir", F.col("relative_path").contains("/")))
    if not recursive:
        out = out.filter(~F.col("in_subdir"))
    return out.drop("landing_dir", "file_pattern")


def normalize_uri(path: Column) -> Column:
    """Plain path of a file URI: a leading ``file://`` or ``file:`` is dropped."""
    return F.regexp_replace(path, r"^file:(//)?", "")


def lines_of(lines: DataFrame, files: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Landed lines of the given files (a semi join on the file path).

    The file list is small next to the lines and Spark broadcasts it when its
    measured size allows; otherwise both sides are shuffled on the path.
    """
    keys = files.select(F.col(file_col).alias("source_file")).distinct()
    return lines.join(keys, "source_file", "left_semi")
