"""chainlens: Spark-native analytics for stock option chains.

Pairs, validates and cleans vendor quote and Greeks exports into one chain
table, computes and ranks per-strike exposures, and scores signed dealer
exposures into z-scores, band labels and put/call flags. Every step is a
DataFrame transform over all symbols, dates and expiries at once.
"""

__version__ = "0.1.0"
