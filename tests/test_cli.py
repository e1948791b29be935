import pyarrow.parquet as pq
import pytest

from tests.feeds import binance_tick, tick, write_feeds
from twinclock import cli
from twinclock.settings import SECOND


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_rejects_period_with_end_before_start(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["episodes", "data", "--session", "2026-03-03 15:00", "2026-03-03 14:00"]
        )
    assert "must end after it starts" in capsys.readouterr().err


def test_passes_flags_to_job_and_settings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_feeds(
        tmp_path / "data",
        kucoin_ticks=[tick(4, 0, None)],
        binance_ticks=[binance_tick(1, 100 * SECOND, None)],
    )
    cli.main(
        f"backfill_matches {data_dir} --out {tmp_path}/out --export {tmp_path}/result "
        "--period 2026-03-03T14:01 2026-03-03T14:02 --clock reception "
        "--chunk 60 --regime-cut 2026-03-03T14:01".split()
    )
    (row,) = pq.read_table(tmp_path / "result").to_pylist()
    assert (row["kucoinSequence"], row["regime"]) == (4, "high")
    assert (tmp_path / "out" / "match_reception").is_dir()
