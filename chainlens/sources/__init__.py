"""Sources: Parquet tables of a landing run and raw landing folders."""

from chainlens.sources import tables

__all__ = [ "tables"]
