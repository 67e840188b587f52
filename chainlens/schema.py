"""Column layouts shared by every job.

The chain table is the central fact table: one row per chain key
(symbol, snapshot_date, expiry) and strike, calls and puts side by side.
"""

from __future__ import annotations

from pyspark.sql import types as T

CHAIN_KEY = ["symbol", "snapshot_date", "expiry"]
SNAPSHOT_KEY = ["symbol", "snapshot_date"]

# Unified chain layout: key, spot, strike, then the call side, the put side and
# the two vegas that the scoring step needs.
CHAIN_COLUMNS = [
    "symbol",
    "snapshot_date",
    "expiry",
    "spot",
    "strike",
    "call_delta",
    "call_gamma",
    "call_theta",
    "call_oi",
    "call_volume",
    "call_iv",
    "call_vanna",
    "put_delta",
    "put_gamma",
    "put_theta",
    "put_oi",
    "put_volume",
    "put_iv",
    "put_vanna",
    "call_vega",
    "put_vega",
]

CHAIN_DOUBLES = [c for c in CHAIN_COLUMNS if c not in ("symbol", "snapshot_date", "expiry")]

CHAIN_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("expiry", T.DateType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in CHAIN_DOUBLES]
)

# Inputs that the exposure measures treat as zero when missing.
ZERO_FILLED = ["delta", "gamma", "theta", "vanna", "oi", "iv"]

# The twenty exposure measures, in output order.
EXPOSURE_MEASURES = [
    "call_gex",
    "put_gex",
    "net_gex",
    "total_gex",
    "call_dex",
    "put_dex",
    "net_dex",
    "call_vex",
    "put_vex",
    "net_vex",
    "call_theta_exp",
    "put_theta_exp",
    "net_tex",
    "net_theta_exp",
    "call_ivxoi",
    "put_ivxoi",
    "ivxoi",
    "distance_to_spot",
    "rel_dist",
    "oi_imbalance",
]

# Ranked measure -> rank column. The theta rank orders the call + put sum.
RANKED_MEASURES = {
    "net_gex": "net_gex_rank",
    "net_dex": "net_dex_rank",
    "net_vex": "net_vex_rank",
    "net_theta_exp": "net_theta_rank",
    "ivxoi": "ivxoi_rank",
    "oi_imbalance": "oi_imbalance_rank",
}

EXPOSURE_COLUMNS = CHAIN_COLUMNS + EXPOSURE_MEASURES + list(RANKED_MEASURES.values())

# Stored chain rows carry their identity, source file and write time too.
STORED_CHAIN_COLUMNS = ["row_id", "stored_path"] + CHAIN_COLUMNS + ["written_at"]

# File written by earlier runs that repeats rows of the per-symbol files.
MASTER_CHAIN_FILE = "processing/options_unified_raw.csv"

# Expected vendor headers, lower-cased: quotes exports have 19 columns with the
# strike at position 9, Greeks exports 17 columns with the strike at position 8.
QUOTES_HEADER = [
    "type", "last", "bid", "ask", "change", "volume", "open int", "iv", "last trade",
    "strike",
    "type", "last", "bid", "ask", "change", "volume", "open int", "iv", "last trade",
]
GREEKS_HEADER = [
    "last", "theor.", "iv", "delta", "gamma", "theta", "vega", "last trade",
    "strike",
    "last", "theor.", "iv", "delta", "gamma", "theta", "vega", "last trade",
]
EXPECTED_HEADERS = {"quotes": QUOTES_HEADER, "greeks": GREEKS_HEADER}
EXPECTED_WIDTH = {"quotes": len(QUOTES_HEADER), "greeks": len(GREEKS_HEADER)}

# Parsed cells of each export, by 0-based position. "number" cells drop
# thousands separators; "percent" cells are IV text turned into fractions.
QUOTES_FIELDS = [
    ("strike", 9, "number"),
    ("call_volume", 5, "number"),
    ("call_oi", 6, "number"),
    ("call_iv", 7, "percent"),
    ("put_volume", 15, "number"),
    ("put_oi", 16, "number"),
    ("put_iv", 17, "percent"),
]
GREEKS_FIELDS = [
    ("strike", 8, "number"),
    ("call_iv", 2, "percent"),
    ("call_delta", 3, "number"),
    ("call_gamma", 4, "number"),
    ("call_theta", 5, "number"),
    ("call_vega", 6, "number"),
    ("put_iv", 11, "percent"),
    ("put_delta", 12, "number"),
    ("put_gamma", 13, "number"),
    ("put_theta", 14, "number"),
    ("put_vega", 15, "number"),
]
FIELDS = {"quotes": QUOTES_FIELDS, "greeks": GREEKS_FIELDS}
STRIKE_POSITION = {"quotes": 9, "greeks": 8}
# Prices in quotes exports, by 0-based position.
PRICE_FIELDS = {"call_bid": 2, "call_ask": 3, "put_bid": 12, "put_ask": 13}

# File-name shapes of the two vendor exports; matched against the whole name,
# ignoring case, quotes first.
QUOTES_NAME_PATTERN = (
    r"(.+)-options-exp-(\d{4}-\d{2}-\d{2})-.*-side-by-side-(\d{2}-\d{2}-\d{4})(-\d+)?\.csv"
)
GREEKS_NAME_PATTERN = (
    r"(.+)-volatility-greeks-exp-(\d{4}-\d{2}-\d{2})-.*-(\d{2}-\d{2}-\d{4})(-\d+)?\.csv"
)

# Score-sheet aliases in priority order: the first alias present wins.
SCORE_ALIASES = {
    "expiry": ["expiry", "Expiry"],
    "spot": ["spot", "Spot"],
    "strike": ["strike", "Strike"],
    "call_delta": ["call_delta"],
    "put_delta": ["put_delta", "puts_delta"],
    "call_gamma": ["call_gamma"],
    "put_gamma": ["put_gamma"],
    "call_oi": ["call_oi", "call_open_interest"],
    "put_oi": ["put_oi", "puts_open_interest", "put_open_interest"],
    "call_vega": ["call_vega"],
    "put_vega": ["put_vega"],
}
SCORE_REQUIRED = [c for c in SCORE_ALIASES if c != "expiry"]

SCORE_METRICS = ["dex", "gex", "gex_skew", "vol_shock"]
LABEL_FIELDS = ["meaning", "csp_action", "cc_action", "equity_action"]

# Per-contract multiplier of the exposure formulas.
CONTRACT_MULTIPLIER = 100
