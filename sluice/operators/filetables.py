"""Tables over landed CSV files: SQL names for files that stay where they are.

The files are read as one text column, so a line reaches the query exactly as
it was written, and large files are split among tasks.  A view over that table
cuts each line into columns by position.  Nothing is copied or loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.functions.csv import FIELD_PATTERN
from sluice.operators import tables

#: Beside the named columns of a table over files: the line's number of fields, its text and its file.
N_FIELDS, LINE, FILE = "_n_fields", "_line", "_file"

#: Stands in no line, so that the reader takes each line as a single field.
_NEVER = "\\u0001\\uFFFE\\u0001"

#: The fields of a text column ``record``: quotes removed, doubled quotes halved, empty text as NULL.
FIELDS_SQL = f"""transform(regexp_extract_all(concat(',', record), r'{FIELD_PATTERN}', 1), field -> nullif(
  if(length(field) >= 2 AND startswith(field, '"') AND endswith(field, '"'),
     replace(substring(field, 2, length(field) - 2), '""', '"'), field), ''))"""


def create_csv_table(spark: SparkSession, table: str, path: str, columns: list[str]) -> None:
    """Define ``table`` over all CSV files under ``path``, with ``columns`` as text, bound by position.

    Each file's first line is its header and gives no row, nor do blank lines.
    A line with fewer fields has NULL in the last columns; surplus fields show
    in ``_n_fields`` and ``_line`` alone.  An earlier table of that name is
    replaced; its files stay.
    """
    tables.ensure_namespace(spark, table)
    name, lines = tables.quote_name(table), tables.quote_name(f"{table}_lines")
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {lines}")
    spark.sql(f"CREATE TABLE {lines} (line STRING) USING csv OPTIONS (header 'true', sep '{_NEVER}', quote '', "
              f"lineSep '\\n', recursiveFileLookup 'true') LOCATION '{path}'")
    named = ", ".join(f"get(fields, {i}) AS `{c}`" for i, c in enumerate(columns))
    spark.sql(f"""CREATE VIEW {name} AS SELECT {named}, size(fields) AS {N_FIELDS}, record AS {LINE}, file AS {FILE} FROM (
      SELECT {FIELDS_SQL} AS fields, record, file FROM (
        SELECT regexp_replace(line, '\\\\r$', '') AS record, _metadata.file_path AS file FROM {lines}))""")


def read_csv_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the files that lie under the table's path now.

    In SQL, REFRESH TABLE on ``<table>_lines`` lists the files anew.
    """
    spark.sql(f"REFRESH TABLE {tables.quote_name(table + '_lines')}")
    return spark.read.table(table)
