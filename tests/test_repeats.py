"""Heavy duplication multiplies row counts without multiplying the work."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_records, to_records
from tests.feeds import START, binance_tick, make_df, tick, write_feeds
from twinclock.columns import TIME
from twinclock.counted import COPIES, first_copies
from twinclock.operators.ordered import MAX_GROUP_ROWS
from twinclock.plans.analysis import Analysis
from twinclock.plans.catalog import CLOCK_COMPARISON
from twinclock.reports import jobs as reports
from twinclock.settings import Period
from twinclock.sources.schemas import BIGINT, TIMESTAMP, build_schema
from twinclock.sources.tables import TableLayout


def write_duplicate_heavy_feeds(
    folder, binance_copies: int, kucoin_copies: int
) -> tuple[str, dict[str, int]]:
    """Write feeds with two tick pairs; return the data directory and expected table row counts.

    Both ticks of the first pair are duplicated. The second pair has no duplicates, but on the
    extraction clock its Binance tick matches the duplicated KuCoin tick, producing a mismatch.
    """
    median_gaps = {"q_d_arrival_p50": 1e6, "q_d_extraction_p50": 1e6}
    data_dir = write_feeds(
        folder,
        binance_ticks=[
            *[binance_tick(1, 100, 170)] * binance_copies,
            binance_tick(2, 300, 310),
        ],
        kucoin_ticks=[
            tick(1, 0, 5),
            *[tick(2, 10, 30)] * kucoin_copies,
            tick(3, 200, 900, value=102.0),
        ],
        kucoin_cadence=[
            {"symbol": "AB-CD", "name": "mid_price", "regime": "calm", **median_gaps}
        ],
    )
    first_pair_count = binance_copies * kucoin_copies
    return data_dir, {
        "match_reception_rows": first_pair_count + 1,
        "match_extraction_rows": first_pair_count + kucoin_copies,
        "clock_comparison_rows": first_pair_count**2 + kucoin_copies,
        "relative_timing_rows": first_pair_count**3 + kucoin_copies,
        "dislocation_mismatch_rows": first_pair_count**5 + kucoin_copies**2,
        "mismatch_episodes_rows": first_pair_count**2 + kucoin_copies,
    }


def test_row_count_audit_counts_tables_too_large_to_materialize(spark, tmp_path):
    data_dir, expected_counts = write_duplicate_heavy_feeds(tmp_path, 200, 20)
    (row,) = to_records(reports.row_count_audit(spark, data_dir))
    assert {name: row[name] for name in expected_counts} == expected_counts


def test_mismatch_rates_are_weighted_by_copy_count(spark, tmp_path):
    data_dir, expected_counts = write_duplicate_heavy_feeds(tmp_path, 200, 20)
    rates = to_records(reports.mismatch_rates(spark, data_dir))
    assert len(rates) == 3
    for row in rates:
        assert row["pair_count"] == expected_counts["dislocation_mismatch_rows"]
        assert row["mismatch_rate"] * row["pair_count"] == pytest.approx(20**2)


def test_large_copy_counts_are_expanded_across_tasks_and_preserved_on_rewrite(
    spark, tmp_path
):
    counts = (1, 3, 2**15, 2**15 + 1, 1_000_000)
    rows = [{TIME: START + index, COPIES: count} for index, count in enumerate(counts)]
    schema = build_schema({TIME: TIMESTAMP, COPIES: BIGINT})
    table = TableLayout("storm", schema, cluster_by=(), counted=True).at(
        spark, str(tmp_path)
    )
    table.append(make_df(spark, rows[1:], schema))
    table.replace_period(Period(START, START + 1), make_df(spark, rows[:1], schema))
    stored_df = table.read()
    assert_same_records(to_records(first_copies(stored_df)), rows)
    assert_same_records(
        to_records(stored_df.groupBy(TIME).agg(F.count("*").alias(COPIES))), rows
    )
    rows_per_file = to_records(stored_df.groupBy("_metadata.file_name").count())
    assert max(file["count"] for file in rows_per_file) < sum(counts) / 4


def test_skewed_sequence_key_is_distributed_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 10_000)
    data_dir = write_feeds(
        tmp_path, binance_ticks=[binance_tick(7, ts, ts) for ts in range(300)]
    )
    pairs_df = Analysis(session, data_dir).rows(CLOCK_COMPARISON)
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 300 * 300
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
