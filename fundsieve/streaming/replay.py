"""Input helpers for streaming jobs: read a directory as a stream and replay historical data in batches.

A replay restarts its job for each batch, so the job resumes from its checkpoint as it would after a shutdown.
"""

from collections.abc import Callable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundsieve.functions.literals import timestamp_ntz_lit
from fundsieve.schemas import FEEDS, LOAD_TIMESTAMP
from fundsieve.sources.backlog import deliver_backlog
from fundsieve.sources.landing import ANY_FILE_AGE
from fundsieve.sources.scratch import scratch_folder

REPLAY_BATCH_COUNT = 3


def read_transaction_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream raw transactions from the Parquet files arriving in a directory, regardless of file age."""
    return (
        spark.readStream.options(**ANY_FILE_AGE)
        .schema(FEEDS["raw_transactions"].schema)
        .parquet(input_dir)
    )


def replay_loads(
    raw_transactions: DataFrame,
    job: Callable[[DataFrame], None],
    num_batches: int = REPLAY_BATCH_COUNT,
) -> None:
    """Replay stored transactions through a streaming job in load order, batched into equal time intervals."""
    spark = raw_transactions.sparkSession
    load_ts = F.col(LOAD_TIMESTAMP)
    min_ts, max_ts = raw_transactions.agg(F.min(load_ts), F.max(load_ts)).first()
    boundaries = (
        [min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)]
        if min_ts
        else []
    )
    input_dir = scratch_folder(spark, "inbox")
    for start, end in pairwise([datetime.min, *boundaries, datetime.max]):
        batch_df = raw_transactions.filter(
            (load_ts >= timestamp_ntz_lit(start)) & (load_ts < timestamp_ntz_lit(end))
        )
        batch_df.write.mode("append").parquet(input_dir)
        job(read_transaction_stream(spark, input_dir))


def replay_files(
    landed_lines: DataFrame,
    job: Callable[[str], None],
    num_batches: int = REPLAY_BATCH_COUNT,
) -> None:
    """Write all backlog files to a landing directory in batches, running the job on it after each batch."""
    landing_dir = scratch_folder(landed_lines.sparkSession, "landing")
    file_batch_id = F.expr(f"width_bucket(crc32(file_path), 0, {2**32}, {num_batches})")
    for batch_id in range(1, num_batches + 1):
        deliver_backlog(landed_lines.filter(file_batch_id == batch_id), landing_dir)
        job(landing_dir)
