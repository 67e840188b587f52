"""Verdicts on spot prices, kept current while prices stream in.

A price can turn earlier ones of its key into conflicts, however late it comes.
Each batch is therefore added to a log of prices, and the verdicts of the
snapshot dates that it touches are made anew from the log. Both tables are
partitioned by date, so a batch reads and writes those dates alone. A batch that
is repeated after a stop replaces its own part of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens.operators.spot import spot_audit
from chainlens.sinks import write_partitioned
from chainlens.streaming.batches import dates_of, log_batch

PRICE_COLUMNS = ["price_id", "symbol", "expiry", "spot"]
VERDICT_SCHEMA = "price_id long, symbol string, status string, snapshot_date date"


class SpotAudit:
    """Keeps the verdicts below ``target`` current; its price log lies there too."""

    def __init__(self, target: str):
        self.log_path, self.verdict_path = f"{target.rstrip('/')}/prices", f"{target.rstrip('/')}/verdicts"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        log = log_batch(batch.select(*PRICE_COLUMNS, "snapshot_date"), batch_id, self.log_path)
        dates = dates_of(log.where(F.col("batch_id") == batch_id))
        if not dates:
            return
        prices = log.where(F.col("snapshot_date").isin(dates)).dropDuplicates(["price_id"])
        verdicts = spot_audit(prices).join(prices.select("price_id", "snapshot_date"), "price_id")
        write_partitioned(verdicts, self.verdict_path, ["snapshot_date"])

    def start(self, prices: DataFrame, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
        """Follow the stream ``prices``; with ``available_now``, process what is there and stop."""
        writer = prices.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_path)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    def verdicts(self, spark: SparkSession) -> DataFrame:
        """One row per price seen: price_id, clean symbol and status."""
        return spark.read.schema(VERDICT_SCHEMA).parquet(self.verdict_path).select("price_id", "symbol", "status")


def price_stream(spark: SparkSession, path: str, files_per_batch: int = 1, batch_bytes: int | None = None) -> DataFrame:
    """A stream of the spot prices in the Parquet file or folder at ``path``.

    A batch takes ``files_per_batch`` files or, with ``batch_bytes``, as
    many as hold that many bytes. Every batch rewrites the verdicts of
    the dates in it, so a backlog of small files is best taken by size."""
    schema = spark.read.parquet(path).schema
    # Spark follows a single file only if its path is a pattern.
    pattern = f"{path[:-1]}[{path[-1]}]"
    limit = ("maxBytesPerTrigger", batch_bytes) if batch_bytes else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(pattern)
