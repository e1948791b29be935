"""DDL scripts, stored alongside the tables, that register them in any later Spark session.

Neither script requires this library or a service, and no statement copies or deletes data. Both
are idempotent; rerun one to pick up changes to a table.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinclock.functions.shapes import explode_variants
from twinclock.operators.joins import union_all
from twinclock.sources.files import Folder, to_sql_literal
from twinclock.sources.tables import Table

# Creates temporary views, which work in any session.
VIEWS_SCRIPT = "views.sql"
# Creates external tables in the current database, for use with a persistent catalog.
TABLES_SCRIPT = "tables.sql"

_STATEMENT_TERMINATOR = ";\n\n"


def _build_ddl_statements(table: Table, columns: Sequence[str]) -> dict[str, list[str]]:
    name = table.layout.name
    partition_columns = table.layout.levels
    column_types = {
        column: table.layout.schema[column].dataType.simpleString()
        for column in columns
    }
    column_types |= dict.fromkeys(partition_columns, "bigint")
    column_ddl = ",\n".join(
        f"    `{column}` {dtype.upper()}" for column, dtype in column_types.items()
    )
    definition = f"{name} (\n{column_ddl}\n) USING parquet"
    path = to_sql_literal(Folder(table.spark, table.path).qualified)
    partitioning = (
        f" PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    )
    return {
        VIEWS_SCRIPT: [
            f"CREATE OR REPLACE TEMPORARY VIEW {definition} OPTIONS (path {path})"
        ],
        TABLES_SCRIPT: [
            f"CREATE TABLE IF NOT EXISTS {definition}{partitioning} LOCATION {path}",
            (
                f"REPAIR TABLE {name} SYNC PARTITIONS"
                if partition_columns
                else f"REFRESH TABLE {name}"
            ),
        ],
    }


def write_scripts(folder: Folder, tables: Mapping[Table, Sequence[str]]) -> None:
    """Write both scripts for the given tables and their public columns, archiving outdated scripts."""
    table_ddls = [
        _build_ddl_statements(table, columns) for table, columns in tables.items()
    ]
    for script in (VIEWS_SCRIPT, TABLES_SCRIPT):
        text = "".join(
            statement + _STATEMENT_TERMINATOR
            for ddl in table_ddls
            for statement in ddl[script]
        )
        if folder.exists(script) and folder.read_text(script) != text:
            folder.move(script, f"_retired/{script}/{uuid.uuid4().hex}")
        if not folder.exists(script):
            folder.publish_text(script, text)


def run_script(spark: SparkSession, out_dir: str, script: str = VIEWS_SCRIPT) -> None:
    for statement in (
        Folder(spark, out_dir).read_text(script).split(_STATEMENT_TERMINATOR)[:-1]
    ):
        spark.sql(statement)


def build_data_dictionary(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return the data type, row count and null count of each table column except ``hour``."""

    def describe_table(name: str) -> DataFrame:
        df = spark.table(name).drop("hour")
        null_counts = [
            F.count_if(F.isnull(column)).alias(column) for column in df.columns
        ]
        entries = {
            column: {
                "data_type": F.lit(dtype),
                "row_count": F.col("_rows"),
                "null_count": F.col(column),
            }
            for column, dtype in df.dtypes
        }
        totals = df.agg(F.count("*").alias("_rows"), *null_counts)
        return totals.select(
            F.lit(name).alias("table_name"), explode_variants("column_name", entries)
        )

    return union_all(map(describe_table, table_names))
