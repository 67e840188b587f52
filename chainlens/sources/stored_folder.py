"""Read a folder of stored chain CSV files.

Earlier runs left one file per symbol and snapshot date. Files of priced
chains carry measure and rank columns as well, so columns are taken by their
header names, file by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.text import cell_text, csv_cells, parse_number, parse_ymd_date, strip_space
from chainlens.schema import CHAIN_COLUMNS, MASTER_CHAIN_FILE


def read_stored_chains(spark: SparkSession, folder: str, master_file: str = MASTER_CHAIN_FILE) -> DataFrame:
    """Chain rows of every CSV file under ``folder``, in the chain layout.

    The master file repeats the other files' rows and is left out. A column
    that a file lacks is null, and so are empty cells. Symbols stay text,
    'NA' included. Files are small and each is read whole; like all of Spark's
    file sources, this skips names that start with '_' or '.'.
    """
    files = (
        spark.read.option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .where(~F.col("_metadata.file_path").endswith(f"/{master_file}"))
        .select(F.split("value", r"\r?\n").alias("lines"))
    )
    names = F.transform(csv_cells(F.get("lines", F.lit(0))), lambda cell: strip_space(cell_text(cell)))
    places = F.array(*[F.array_position("names", name) for name in CHAIN_COLUMNS])
    # The header is read before the lines are split up, so that no line carries its whole file along.
    headed = files.select("lines", names.alias("names")).select("lines", places.alias("places"))
    rows = (
        headed.select("places", F.explode(F.slice("lines", F.lit(2), F.size("lines"))).alias("line"))
        .where("line <> ''")
        .select("places", csv_cells("line").alias("cells"))
    )

    def value(name: str) -> Column:
        # Place 0 means that the name is missing; the cell before the first one is null.
        cell = F.get("cells", (F.col("places")[CHAIN_COLUMNS.index(name)] - 1).cast("int"))
        if name == "symbol":
            text = cell_text(cell)
            return F.when(text != "", text)
        return parse_ymd_date(cell_text(cell)) if name in ("snapshot_date", "expiry") else parse_number(cell)

    return rows.select(*[value(name).alias(name) for name in CHAIN_COLUMNS])
