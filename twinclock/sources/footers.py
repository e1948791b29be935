"""Schema validation and file statistics based on Parquet footers read on the executors."""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinclock.columns import RECEPTION, TIME
from twinclock.settings import Period
from twinclock.sources.files import DataFile, without_scheme
from twinclock.sources.schemas import validate_schema

_FOOTER_SCHEMA = (
    "path string, schema string, rows long, events array<long>, receptions array<long>"
)


class FileStats(NamedTuple):
    """A file's row count and its event and reception time ranges, if any."""

    rows: int
    events: Period | None
    receptions: Period | None


def read_with_schema(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files or directories with the given schema. With no paths, return no rows."""
    if not paths:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(*null_columns).limit(0)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def _read_footers(spark: SparkSession, paths: Sequence[str]) -> list[Row]:
    """Return a ``_FOOTER_SCHEMA`` row per file, with min/max times. Unknown values are null."""

    # These functions are nested so that they are serialized with the task.
    def get_min_max(footer: pq.FileMetaData, name: str) -> list[int] | None:
        column_names = [
            footer.schema.column(index).path for index in range(footer.num_columns)
        ]
        if (
            name not in column_names
            or footer.schema.column(column_names.index(name)).physical_type != "INT64"
        ):
            return None
        row_groups = map(footer.row_group, range(footer.num_row_groups))
        column_stats = [
            group.column(column_names.index(name)).statistics
            for group in row_groups
            if group.num_rows
        ]
        if not column_stats or not all(
            stats is not None and stats.has_min_max for stats in column_stats
        ):
            return None
        unit = getattr(footer.schema.to_arrow_schema().field(name).type, "unit", "us")
        bounds = min(stats.min_raw for stats in column_stats), max(
            stats.max_raw for stats in column_stats
        )
        return [bound * (1000 if unit == "ms" else 1) for bound in bounds]

    def read_footer(path: str) -> dict:
        try:
            footer = pq.read_metadata(quote(path, safe=":/"))
        except (OSError, pa.ArrowException):
            # Use the path as a unique schema key, so Spark's reader validates this file separately.
            return {"path": path, "schema": path}
        schema_text = footer.schema.to_arrow_schema().to_string(
            show_schema_metadata=False
        )
        return {
            "path": path,
            "schema": sha256(schema_text.encode()).hexdigest(),
            "rows": footer.num_rows,
            "events": get_min_max(footer, TIME),
            "receptions": get_min_max(footer, RECEPTION),
        }

    def read_footer_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [*map(read_footer, batch["path"].to_pylist())], arrow_schema
            )

    arrow_schema = to_arrow_schema(StructType.fromDDL(_FOOTER_SCHEMA))
    return (
        spark.createDataFrame(pa.table({"path": paths}))
        .mapInArrow(read_footer_batches, _FOOTER_SCHEMA)
        .collect()
    )


def _read_validated_footers(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> list[Row]:
    footers = _read_footers(spark, paths) if paths else []
    for path in sorted(
        {footer["schema"]: footer["path"] for footer in reversed(footers)}.values()
    ):
        validate_schema(spark.read.parquet(path).schema, schema, path)
    return footers


def validate_file_schemas(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type in any file.

    Otherwise, Spark would fill a missing column with nulls and fail mid-job on a type mismatch.
    """
    if len(paths) == 1:
        validate_schema(spark.read.parquet(*paths).schema, schema, *paths)
    else:
        _read_validated_footers(spark, paths, schema)


def _scanned(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> dict[str, Row]:
    """Compute row counts and time bounds by scanning files that lack usable footer statistics."""
    has_time_columns = TIME in schema.names
    time_columns = (
        {"events": F.unix_micros(TIME), "receptions": F.col(RECEPTION)}
        if has_time_columns
        else {}
    )
    min_max_exprs = [
        F.array(F.min(column), F.max(column)).alias(name)
        for name, column in time_columns.items()
    ]
    by_file = read_with_schema(spark, paths, schema).groupBy("_metadata.file_path")
    stats_rows = by_file.agg(F.count("*").alias("rows"), *min_max_exprs).collect()
    return {without_scheme(unquote(row[0])): row for row in stats_rows}


def collect_file_stats(
    spark: SparkSession, files: Sequence[DataFile], schema: StructType
) -> dict[DataFile, FileStats]:
    """Validate the files as ``validate_file_schemas`` does and return their statistics.

    Only footers are read, except for files without statistics, whose two time columns are scanned.
    """

    def has_complete_stats(footer: Row) -> bool:
        required_fields = (
            ["events", "receptions"]
            if footer["rows"] and TIME in schema.names
            else ["rows"]
        )
        return all(footer[name] is not None for name in required_fields)

    def to_file_stats(raw_stats: dict) -> FileStats:
        time_bounds = [
            raw_stats.get(name) or [None] for name in ("events", "receptions")
        ]
        periods = [
            None if bounds[0] is None else Period(bounds[0], bounds[1] + 1)
            for bounds in time_bounds
        ]
        return FileStats(raw_stats["rows"] or 0, *periods)

    footers = _read_validated_footers(spark, [file.path for file in files], schema)
    stats_by_path = {without_scheme(footer["path"]): footer for footer in footers}
    if paths_to_scan := [
        footer["path"] for footer in footers if not has_complete_stats(footer)
    ]:
        stats_by_path |= _scanned(spark, paths_to_scan, schema)
    return {
        file: to_file_stats(stats_by_path[without_scheme(file.path)].asDict())
        for file in files
    }
