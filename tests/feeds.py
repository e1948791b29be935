"""Small test feeds. All symbols, prices and log lines are synthetic."""

import json
import math
import os
import random
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinclock.columns import (
    BINANCE,
    EXTRACTION,
    FEEDS,
    KUCOIN,
    RECEPTION,
    RESUMED,
    TIME,
)
from twinclock.settings import (
    DEFAULT_SETTINGS,
    EPOCH,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
)
from twinclock.sources.schemas import INPUT_SCHEMAS, TICK_SCHEMA

START = DEFAULT_SETTINGS.session.start


def tick(sequence: int, received: int, extracted: int | None, **columns) -> dict:
    """Build a KuCoin price tick. ``received`` and ``extracted`` are microseconds since session start."""
    return {
        TIME: START + received,
        "exchange": KUCOIN,
        "symbol": "AB-CD",
        "name": "mid_price",
        "value": 100.0,
        "sequence": sequence,
        RECEPTION: START + received,
        EXTRACTION: None if extracted is None else START + extracted,
        RESUMED: 0,
        **columns,
    }


def binance_tick(
    sequence: int, received: int, extracted: int | None, **columns
) -> dict:
    return tick(
        sequence,
        received,
        extracted,
        **{"exchange": BINANCE, "symbol": "ABCD", **columns},
    )


def make_delivery(delivery_id: int, minute: int, row: dict) -> dict:
    return {
        **row,
        "delivery_id": delivery_id,
        "delivered_at": START + HOUR + minute * MINUTE,
    }


def to_arrow_table(rows: Iterable[dict], schema: StructType = TICK_SCHEMA) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str = TICK_SCHEMA
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_feeds(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def hour_partition_dir(micros: int) -> str:
    return f"hour={EPOCH + timedelta(microseconds=micros):%Y%m%d%H}"


def append_hourly_ticks(data_dir: Path, feed: str, ticks: Iterable[dict]) -> None:
    """Append ticks to an archive, writing one new file to each affected hourly partition."""
    rows_by_partition = defaultdict(list)
    for rows in ticks:
        rows_by_partition[
            data_dir / f"{feed}.parquet" / hour_partition_dir(rows[TIME])
        ].append(rows)
    for partition_dir, rows in rows_by_partition.items():
        partition_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(rows),
            partition_dir / f"{len(list(partition_dir.iterdir()))}.parquet",
        )


def write_archive(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the input tables like ``write_feeds``, but partition each feed by hour."""
    for name, schema in INPUT_SCHEMAS.items():
        if name in FEEDS:
            (data_dir / f"{name}.parquet").mkdir(parents=True)
            append_hourly_ticks(data_dir, name, tables.get(name, []))
        else:
            pq.write_table(
                to_arrow_table(tables.get(name, []), schema),
                data_dir / f"{name}.parquet",
            )
    return str(data_dir)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that reads fail while sizes and modification times stay the same."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    assert originals

    def rewrite(transform: Callable[[bytes], bytes]) -> None:
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(transform(content))
            os.utime(file, ns=(mtime_ns, mtime_ns))

    rewrite(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        rewrite(bytes)


def read_arrow_table(data_dir: str, table: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table}.parquet")


_SYMBOLS = {
    BINANCE: ["ABCD", "ABCD", "ÉF𝔊", "ONLYB", "AB-CD", ""],
    KUCOIN: ["AB-CD", "A-B-CD", "ÉF-𝔊", "ONLY-K", "ab-cd ", "-"],
}
# Rule boundaries in seconds: session start, regime cutoff, holdout, end of matching and session end.
_BOUNDARIES = (0, 60, 1800, 2700, 3300, 3600)
_GAPS = (0, 0, 1, 1_000, 1_000, 5_000, 20_000, 250_000, SECOND, SECOND, 5 * SECOND)
_LAGS = (-500, 0, 100, 100, 101, 1_000, 1_024, 20_000, 100_000, SECOND, 30 * SECOND)
_EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)


def _generate_burst(
    rng: random.Random, exchange: str, symbol: str, boundary_second: int
) -> list[dict]:
    received = (boundary_second + rng.choice((-31, -3, -3, -1, -1, 0, 27))) * SECOND
    sequence = rng.choice((1, 1, 500, 2**40))
    lag = 100
    trend = 10
    ticks = []
    for _ in range(rng.choice((2, 10, 30))):
        sequence += rng.choice((1,) * 12 + (0, -1, 2, 7))
        trend = rng.choice((trend, trend, trend, -trend))
        lag = rng.choice(_LAGS) if rng.random() < 0.3 else lag + trend
        other_metrics = rng.sample(["spread", "book_imbalance"], rng.randrange(3))
        for name in ["mid_price", *other_metrics]:
            is_edge_case = rng.random() < 0.08
            columns = {
                "exchange": exchange if rng.random() > 0.02 else "EXCHANGE_UNSPECIFIED",
                "symbol": symbol,
                "name": name,
                "value": rng.choice(
                    _EDGE_CASE_VALUES
                    if is_edge_case
                    else (99.8, 100.0, 100.03, 100.1, 100.2)
                ),
                TIME: START
                + received
                + rng.choice((0,) * 20 + (-1, -70 * SECOND, 3 * SECOND)),
                RESUMED: rng.choice((0,) * 20 + (1, 1, 2)),
            }
            extracted = received + lag if rng.random() > 0.04 else None
            ticks.append(tick(sequence, received, extracted, **columns))
        received += rng.choice(_GAPS)
    return ticks


def _mutate_tick(rng: random.Random, original: dict) -> dict:
    mutations = (
        {},
        {EXTRACTION: original[RECEPTION] + rng.choice(_LAGS)},
        {EXTRACTION: None},
        {"value": rng.choice((*_EDGE_CASE_VALUES, 100.5))},
        {TIME: original[TIME] + rng.choice((-2 * HOUR, -45 * SECOND, MINUTE))},
    )
    return {**original, **rng.choice(mutations)}


def to_json_payload(row: dict) -> str:
    is_finite = row["value"] is not None and math.isfinite(row["value"])
    return json.dumps(
        {
            **row,
            TIME: row[TIME] // MILLISECOND,
            "value": row["value"] if is_finite else None,
        }
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate feeds clustered around each time boundary, with ties, duplicates, nulls and name collisions."""
    rng = random.Random(seed)
    tables = {"binance_ticks": [], "kucoin_ticks": []}
    for exchange_table, other_table, exchange in zip(
        tables, reversed(tables), _SYMBOLS, strict=True
    ):
        for symbol in _SYMBOLS[exchange]:
            for boundary_second in _BOUNDARIES:
                table = exchange_table if rng.random() > 0.1 else other_table
                tables[table] += _generate_burst(rng, exchange, symbol, boundary_second)
    for ticks in tables.values():
        ticks += [_mutate_tick(rng, original) for original in rng.sample(ticks, 60)]
        rng.shuffle(ticks)
    missing_ticks = [ticks.pop() for ticks in tables.values() for _ in range(15)]
    stored_ticks = tables["binance_ticks"] + tables["kucoin_ticks"]
    ticks_to_correct = rng.choices(missing_ticks + rng.sample(stored_ticks, 30), k=80)
    late_ticks = [
        make_delivery(delivery_id, rng.randrange(3), _mutate_tick(rng, original))
        for delivery_id, original in enumerate(ticks_to_correct)
    ]
    gaps = (None, 0.0, 25_000.0, 100_000.0, 1e6, 3e6, 3e6, 3e6)
    cadence = [
        {
            "symbol": symbol,
            "name": name,
            "regime": regime,
            "q_d_arrival_p50": rng.choice(gaps),
            "q_d_extraction_p50": rng.choice(gaps),
        }
        for symbol in _SYMBOLS[KUCOIN]
        for name in ("mid_price", "mid_price", "spread")
        for regime in ("calm", "high")
    ]
    lines = [
        {
            "line_id": line_id,
            "topic": rng.choice(("ticks.binance", "ticks.kucoin")),
            "logged_at": row[RECEPTION],
            # Deliberately truncate about one in five payloads.
            "payload": to_json_payload(row)[: rng.choice((None,) * 4 + (50,))],
        }
        for line_id, row in enumerate(rng.sample(stored_ticks, 100))
    ]
    return {
        **tables,
        "late_ticks": late_ticks + late_ticks[:5],
        "kucoin_cadence": cadence,
        "tick_lines": lines,
    }
