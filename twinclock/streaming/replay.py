"""Replay recorded tables through a streaming job to simulate a live run."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.columns import RECEPTION
from twinclock.session import run_concurrently
from twinclock.sources.files import Folder
from twinclock.streaming.base import LiveJob

DEFAULT_BATCHES = 3


def _arrival_time(df: DataFrame) -> Column:
    return F.col(RECEPTION) if RECEPTION in df.columns else F.unix_micros("logged_at")


def _prepare_replay_batches(
    folder: Folder, name: str, df: DataFrame, num_batches: int
) -> str:
    """Cut a table into about equal batches by arrival, once; returns the folder that holds them."""
    pointer_file = f"replay/{name}.txt"
    if not folder.exists(pointer_file):
        quantiles = [index / num_batches for index in range(1, num_batches + 1)]
        bounds = df.select(_arrival_time(df).alias("at")).approxQuantile(
            "at", quantiles, 0.01
        )
        batch_id = sum(
            ((_arrival_time(df) > bound).cast("int") for bound in bounds[:-1]), F.lit(0)
        )
        staging_dir = f"replay/{name}-{uuid.uuid4().hex}"
        df.withColumn("batch", batch_id).write.parquet(
            f"{folder.path}/{staging_dir}", partitionBy="batch"
        )
        folder.make(f"landing/{name}")
        folder.publish_text(pointer_file, staging_dir)
    return folder.read_text(pointer_file)


def replay(job: LiveJob, num_batches: int = DEFAULT_BATCHES) -> DataFrame:
    """Feed the job its unmodified input tables in batches and return the final result.

    The query restarts from its checkpoint for every batch, so an interrupted replay resumes
    when called again with the same output folder.
    """
    if num_batches < 1:
        raise ValueError("a replay needs at least one batch")
    feeds = job.analysis.feeds
    folder = Folder(job.spark, job.folder)
    feeds.check(*job.inputs)
    staging_dirs = run_concurrently(
        job.spark,
        lambda name: _prepare_replay_batches(
            folder, name, feeds.table(name), num_batches
        ),
        job.inputs,
    )
    while True:
        for name, staging_dir in zip(job.inputs, staging_dirs, strict=True):
            for batch in folder.children(staging_dir)[:1]:
                folder.move(
                    f"{staging_dir}/{batch}",
                    f"landing/{name}/{batch.replace('=', '-')}",
                )
        job.start(f"{job.folder}/landing").awaitTermination()
        if not any(map(folder.children, staging_dirs)):
            return job.result()
