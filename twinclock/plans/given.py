"""Load user-supplied derived tables that replace the stages that would compute them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinclock.columns import EXTRACTION, RECEPTION
from twinclock.counted import COPIES, collapse_duplicates
from twinclock.functions.time import floor_time
from twinclock.plans.matching import chunk_start
from twinclock.session import ESTIMATED_ROW_BYTES
from twinclock.settings import MINUTE, Settings
from twinclock.sources.files import Folder
from twinclock.sources.footers import validate_file_schemas
from twinclock.sources.schemas import validate_schema
from twinclock.sources.tables import TableLayout


def _open(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def given_size(spark: SparkSession, source: str) -> int:
    """Estimate the size in bytes of a user-supplied table from its row count."""
    return _open(spark, source).count() * ESTIMATED_ROW_BYTES


def read_external_table(
    spark: SparkSession,
    source: str,
    layout: TableLayout,
    required_columns: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Read a table from a Parquet path, or from the session catalog if ``source`` has no slash.

    Only ``required_columns``, the job's output columns, must be present. Internal columns are
    used if present and otherwise derived where possible. If a timing table has no extraction times
    or sequence numbers, ticks with the same reception time are ordered by lag and event time.
    """
    df, is_path = _open(spark, source), "/" in source
    selected_columns = {*required_columns, *df.columns} - {COPIES}
    expected_schema = StructType(
        [field for field in layout.schema if field.name in selected_columns]
    )
    validate_schema(df.schema, expected_schema, source)
    if is_path:
        validate_file_schemas(
            spark,
            [file.path for file in Folder(spark, source).files("")],
            expected_schema,
        )
    fallbacks = {
        "minute_bucket": floor_time(MINUTE),
        "chunk": chunk_start(settings),
        EXTRACTION: F.col(RECEPTION) + F.col("lag_micro"),
        "sequence": F.lit(None).cast("long"),
    }
    missing = [
        name
        for name in layout.schema.names
        if name in fallbacks.keys() - expected_schema.names
    ]
    df = df.select(
        *expected_schema.names, *[fallbacks[name].alias(name) for name in missing]
    )
    return collapse_duplicates(df) if layout.counted else df
