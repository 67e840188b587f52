"""Tables that cut lineage: written once to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainlens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared scratch folder and
    read it back, so that a lost executor costs no recomputation."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
