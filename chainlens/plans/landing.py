"""Landing run: vendor exports to the unified chain table, with its reports.

``LandingRun`` holds the two input relations (file listing and file lines)
and exposes every stage as a lazily built DataFrame, so the unify job, the
data-quality reports and the diagnosis share one definition of each step:

    listing -> catalog -> name keys -> newest version per key and kind
            -> pairs -> header / width verdicts -> accepted pairs
    lines   -> file profile (one aggregation)  -> verdicts
            -> strike lines of accepted files  -> strike join -> chain rows

Only two plans touch the line table: the profile aggregation and the scan
of accepted files feeding the strike join, which parses both kinds in one
pass. ``freeze`` stores both results for jobs that write several outputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.numeric import round_floats
from chainlens.functions.text import clean_symbol, parse_ymd_date
from chainlens.operators import catalog as cat
from chainlens.operators import files as fl
from chainlens.operators import pairing as pr
from chainlens.operators import scan as sc
from chainlens.schema import CHAIN_KEY

DEFAULT_LANDING_DIR = "/landing/"


class LandingRun:
    """All stages of one landing run over a file listing and its lines. The
    catalog stages need no lines."""

    def __init__(
        self,
        files: DataFrame,
        lines: DataFrame | None = None,
        landing_dir: str = DEFAULT_LANDING_DIR,
        synonyms: DataFrame | None = None,
    ):
        self.files = files
        self.lines = lines
        self.landing_dir = landing_dir
        self.synonyms = synonyms

    # -- catalog ---------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return cat.file_catalog(self.files, self.landing_dir)

    @cached_property
    def keys(self) -> DataFrame:
        return cat.file_keys(self.catalog)

    @cached_property
    def chosen(self) -> DataFrame:
        """Newest file per chain key and kind, from the file names alone."""
        return cat.chain_files(self.keys)

    @cached_property
    def newest(self) -> DataFrame:
        return cat.newest_files(self.chosen)

    @cached_property
    def pairs(self) -> DataFrame:
        return cat.pair_files(self.chosen)

    @cached_property
    def incomplete(self) -> DataFrame:
        return cat.incomplete_pairs(self.chosen)

    # -- file checks -----------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        return fl.file_profile(self.lines)

    @cached_property
    def facts(self) -> DataFrame:
        """Keyed files with every file-level verdict; with synonyms, the
        header verdict accepts them."""
        return self._verdicts(self.profile)

    def _verdicts(self, profile: DataFrame) -> DataFrame:
        facts = fl.file_facts(self.keys, profile)
        if self.synonyms is None:
            return facts
        synonym_headers = fl.header_with_synonyms(self.keys, self.lines, self.synonyms)
        return facts.drop("passes").join(synonym_headers.select("file_id", "passes"), "file_id")

    def freeze(self) -> None:
        """Store the verdicts on the newest files of each chain key and the parsed
        strike lines of accepted pairs in the shared checkpoint folder. Only what
        these verdicts need is parsed for them; cell counts are left to the reports.

        The strike join reads its two sides from the stored lines, so the
        line table is scanned and joined to its files once for the profile
        and once for the strike lines, not once per side and output; a lost
        executor recomputes from the stored stages, not from the raw lines.
        Call before using any later stage."""
        self.__dict__["chosen_checked"] = self.chosen_checked.checkpoint(eager=True)
        self.__dict__["strike_lines"] = self.strike_lines.checkpoint(eager=True)

    @cached_property
    def headers(self) -> DataFrame:
        """Header verdicts, read from the first line of each file alone."""
        return fl.header_contract(self._verdicts(fl.file_profile(self.lines.where(F.col("line_no") == 1))))

    @cached_property
    def ragged(self) -> DataFrame:
        return fl.ragged_files(self.facts)

    @cached_property
    def strikes_per_file(self) -> DataFrame:
        return fl.valid_strikes(self.facts)

    @cached_property
    def chosen_checked(self) -> DataFrame:
        """Newest file per chain key and kind with its verdicts, in one
        aggregation over the keyed files."""
        return cat.chain_files(self.facts, pr.VERDICT_COLUMNS)

    @cached_property
    def pair_verdicts(self) -> DataFrame:
        return pr.pair_verdicts(self.chosen_checked)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.pair_verdicts.where(F.col("accepted"))

    def invalid_cells(self) -> DataFrame:
        """Cell problems of both files of pairs whose headers pass."""
        header_ok = self.pair_verdicts.where(F.col("headers_pass"))
        members = pr.pair_members(header_ok).select("file_id")
        return fl.invalid_cells(members, self.facts)

    # -- strike join -----------------------------------------------------
    @cached_property
    def strike_lines(self) -> DataFrame:
        """Parsed strike lines of both files of every accepted pair."""
        return pr.accepted_strike_lines(self.lines, self.accepted)

    @cached_property
    def sides(self) -> tuple[DataFrame, DataFrame]:
        return pr.strike_sides(self.strike_lines)

    @cached_property
    def joined(self) -> DataFrame:
        quotes, greeks = self.sides
        return pr.join_strikes(quotes, greeks)

    @cached_property
    def projected(self) -> DataFrame:
        return pr.chain_projection(self.joined)

    @cached_property
    def chains(self) -> DataFrame:
        """The unified chain table, every double rounded to 3 places."""
        return round_floats(self.projected)

    @cached_property
    def processed_keys(self) -> DataFrame:
        return self.joined.select(*CHAIN_KEY).distinct()

    @cached_property
    def disjoint(self) -> DataFrame:
        return pr.disjoint_pairs(self.accepted, self.processed_keys)

    # -- reports ---------------------------------------------------------
    def summary(self) -> DataFrame:
        """One row of counts: files seen, matched, paired, accepted, processed."""
        pairs = self.pair_verdicts
        parts = [
            ("files_seen", self.catalog.agg(F.count(F.lit(1)))),
            ("matched_files", self.keys.agg(F.count(F.lit(1)))),
            ("complete_pairs", pairs.agg(F.count(F.lit(1)))),
            ("incomplete", self.incomplete.agg(F.count(F.lit(1)))),
            ("accepted_pairs", pairs.agg(F.count_if("accepted"))),
            ("processed_pairs", self.processed_keys.agg(F.count(F.lit(1)))),
            ("chain_rows", self.joined.agg(F.count(F.lit(1)))),
        ]
        counts = None
        for name, df in parts:
            one = df.toDF("n").select(F.lit(name).alias("metric"), "n")
            counts = one if counts is None else counts.unionByName(one)
        names = [n for n, _ in parts]
        return counts.groupBy().pivot("metric", names).agg(F.first("n")).select(
            *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
        )

    def pair_status(self, processed_keys: DataFrame | None = None) -> DataFrame:
        """Per complete pair: 'bad_header', 'ragged', 'disjoint' or 'loaded'.
        ``processed_keys`` (keys with chain rows) defaults to the keys of the
        strike join; a job that has written the chain table passes its keys."""
        keys = self.processed_keys if processed_keys is None else processed_keys
        processed = keys.select(*CHAIN_KEY, F.lit(True).alias("has_rows"))
        status = (
            F.when(~F.col("headers_pass"), F.lit("bad_header"))
            .when(F.col("any_ragged"), F.lit("ragged"))
            .when(F.col("has_rows").isNull(), F.lit("disjoint"))
            .otherwise(F.lit("loaded"))
        )
        return self.pair_verdicts.join(processed, CHAIN_KEY, "left").select(
            *CHAIN_KEY, "quotes_file_id", "greeks_file_id", status.alias("pair_status")
        )

    def _key_status(self) -> DataFrame:
        """Per chain key with files: chosen files and the key's status."""
        chosen = cat.with_pair_columns(self.chosen).select(*cat.PAIR_KEY, "quotes_file_id", "greeks_file_id")
        pair_state = self.pair_status().select(*CHAIN_KEY, "pair_status")
        status = F.when(
            F.col("quotes_file_id").isNull() | F.col("greeks_file_id").isNull(), F.lit("incomplete")
        ).otherwise(F.col("pair_status"))
        return chosen.join(pair_state, CHAIN_KEY, "left").select(
            *CHAIN_KEY, "quotes_file_id", "greeks_file_id", status.alias("key_status")
        )

    def quality_report(self) -> DataFrame:
        """One status per listed file explaining whether and why it loaded."""
        keys = self.keys.select("file_id", "symbol", "kind", "expiry", "snapshot_date")
        listed = self.catalog.select("file_id", F.lit(True).alias("is_listed"))
        df = (
            self.files.select("file_id")
            .join(listed, "file_id", "left")
            .join(keys, "file_id", "left")
            .join(self._key_status(), CHAIN_KEY, "left")
        )
        chosen_id = F.when(F.col("kind") == "quotes", F.col("quotes_file_id")).otherwise(F.col("greeks_file_id"))
        status = (
            F.when(F.col("is_listed").isNull(), F.lit("not_listed"))
            .when(F.col("kind").isNull(), F.lit("unknown_name"))
            .when(F.col("expiry").isNull() | F.col("snapshot_date").isNull(), F.lit("bad_date"))
            .when(F.coalesce(chosen_id != F.col("file_id"), F.lit(True)), F.lit("superseded"))
            .otherwise(F.col("key_status"))
        )
        return df.select("file_id", "symbol", status.alias("status"))

    def diagnose(self, requests: DataFrame) -> DataFrame:
        """Status of each requested chain key: not_found, incomplete, invalid,
        disjoint or ready, with the chosen files."""
        req = requests.select(
            "request_id",
            clean_symbol("ticker").alias("symbol"),
            parse_ymd_date("expiry").alias("expiry"),
            parse_ymd_date("run_date").alias("snapshot_date"),
        )
        df = req.join(self._key_status(), CHAIN_KEY, "left")
        status = (
            F.when(F.col("key_status").isNull(), F.lit("not_found"))
            .when(F.col("key_status").isin("bad_header", "ragged"), F.lit("invalid"))
            .when(F.col("key_status") == "loaded", F.lit("ready"))
            .otherwise(F.col("key_status"))
        )
        return df.select(
            "request_id",
            "symbol",
            "expiry",
            "snapshot_date",
            status.alias("status"),
            "quotes_file_id",
            "greeks_file_id",
        )


def landing_scan(run: LandingRun, kind: str) -> DataFrame:
    """Strike lines of every keyed file of one kind."""
    return sc.scan_kind(run.lines, run.keys, kind)
