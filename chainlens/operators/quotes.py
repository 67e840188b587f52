"""Bid and ask prices of landed quotes, and what they say about each chain."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.pricing import implied_volatility, years
from chainlens.functions.text import parse_cell
from chainlens.operators.scan import body_cells
from chainlens.operators.spot import with_spot
from chainlens.schema import CHAIN_KEY, PRICE_FIELDS, STRIKE_POSITION

# A bid this much above the hull counts; less is rounding.
HULL_MARGIN = 1e-6


def quoted_prices(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Bid and ask per strike line of the quotes file of each accepted pair,
    with the pair's chain key; junk cells are null."""
    files = accepted.select(*CHAIN_KEY, F.col("quotes_file_id").alias("file_id"))
    cell = lambda position: parse_cell(F.col("cells"), position, "number")
    return (
        body_cells(lines, files)
        .select(
            "file_id", "line_no", *CHAIN_KEY, cell(STRIKE_POSITION["quotes"]).alias("strike"),
            *[cell(position).alias(name) for name, position in PRICE_FIELDS.items()],
        )
        .where(F.col("strike").isNotNull())
    )


def quote_volatility(quotes: DataFrame, prices: DataFrame) -> DataFrame:
    """Each quote's mid prices and the volatilities that they imply with the
    chain's validated spot. A mid needs both bid and ask."""
    mids = quotes.select(
        "file_id", "line_no", *CHAIN_KEY, "strike",
        *[((F.col(f"{s}_bid") + F.col(f"{s}_ask")) / 2).alias(f"{s}_mid") for s in ("call", "put")],
    )
    time = years(F.col("snapshot_date"), F.col("expiry"))
    return with_spot(mids, prices).select(
        "file_id", "line_no", *CHAIN_KEY, "strike", "spot", "call_mid", "put_mid",
        *[
            implied_volatility(s, F.col(f"{s}_mid"), F.col("spot"), F.col("strike"), time).alias(f"{s}_iv")
            for s in ("call", "put")
        ],
    )


def lower_hull(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Corners of the lower convex hull of (x, y) points with rising x."""
    hull: list[tuple[float, float]] = []
    for x, y in points:
        while len(hull) > 1:
            (x0, y0), (x1, y1) = hull[-2:]
            if (y1 - y0) * (x - x0) < (y - y0) * (x1 - x0):
                break
            hull.pop()
        hull.append((x, y))
    return hull


def bids_above_hull(strikes: list[dict]) -> Iterator[tuple[float, float, float]]:
    """(strike, bid, hull price) of the bids above the hull of one chain's asks;
    ``strikes`` holds strike, bid and ask in rising order."""
    hull = lower_hull([(s["strike"], s["ask"]) for s in strikes if s["ask"] is not None])
    right = 0
    for s in strikes:
        strike, bid = s["strike"], s["bid"]
        while right < len(hull) and hull[right][0] < strike:
            right += 1
        if right == len(hull):
            return
        (x1, y1), (x0, y0) = hull[right], hull[max(right - 1, 0)]
        if bid is None or (right == 0 and x1 != strike):
            continue
        height = y1 if x1 == strike else y0 + (y1 - y0) * ((strike - x0) / (x1 - x0))
        if bid > height + HULL_MARGIN:
            yield strike, bid, height


def _check_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(i, *row) for i, strikes in enumerate(batch.column("strikes").to_pylist()) for row in bids_above_hull(strikes)]
        chain, *values = list(zip(*found)) or [()] * 4
        keys = batch.drop_columns(["strikes"]).take(pa.array(chain, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*keys.columns, *[pa.array(v, pa.float64()) for v in values]], [*keys.schema.names, "strike", "bid", "hull_price"]
        )


def convexity_breaks(quotes: DataFrame) -> DataFrame:
    """Bids above the lower convex hull of a chain's asks: whoever sells there
    and buys the neighbouring strikes cannot lose.

    Prices not above 0 are ignored; the highest bid and lowest ask of a strike
    count. A chain's strikes are gathered in one row: exchanges list some
    hundreds of them, however many lines repeat."""
    sides = F.inline(F.array(*[
        F.struct(F.lit(s).alias("side"), F.col(f"{s}_bid").alias("bid"), F.col(f"{s}_ask").alias("ask")) for s in ("call", "put")
    ]))
    offered = lambda name: F.when(F.col(name) > 0, F.col(name))
    strikes = quotes.select(*CHAIN_KEY, "strike", sides).groupBy(*CHAIN_KEY, "side", "strike").agg(
        F.max(offered("bid")).alias("bid"), F.min(offered("ask")).alias("ask")
    )
    chains = strikes.where("bid is not null or ask is not null").groupBy(*CHAIN_KEY, "side").agg(
        F.sort_array(F.collect_list(F.struct("strike", "bid", "ask"))).alias("strikes")
    )
    return chains.mapInArrow(
        _check_chains, "symbol string, snapshot_date date, expiry date, side string, strike double, bid double, hull_price double"
    )
