"""Quality rules as a short-circuit cascade.

A sample of the documents tells what each rule costs and how much it rejects.
Rules then run in the order of rejections per cost, and a document that one
rule rejects skips the rest. The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.columns import bind, space_words
from chainlens.llm.storage import stored

WINDOW = 5
SAMPLE_ROWS = 1000


def _repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more.

    Windows are compared by 64-bit hashes. Their sorted starts are covered one
    after the other, so overlapping windows count a word once."""

    def window(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)])

    def starts(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda value, i: F.struct(value.alias("value"), i.alias("start"))))
        return bind(
            ordered,
            lambda rows: F.sort_array(
                F.transform(
                    F.filter(
                        rows,
                        lambda row, i: (row["value"] == F.get(rows, i + 1)["value"])
                        | ((i > 0) & (row["value"] == F.get(rows, F.greatest(i - 1, F.lit(0)))["value"])),
                    ),
                    lambda row: row["start"],
                )
            ),
        )

    def covered(windows: Column) -> Column:
        def step(state: Column, start: Column) -> Column:
            total = state["total"] + F.least(F.lit(WINDOW), start - state["last"])
            return F.struct(total.alias("total"), start.alias("last"))

        zero = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts(windows), zero, step, lambda state: state["total"])

    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))), window)
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _top_word(words: Column) -> Column:
    """Occurrences of the most frequent word with a letter, from the runs of the
    sorted words. Signs such as the borders of a table are no words here."""

    def step(state: Column, word: Column) -> Column:
        run = F.when(word == state["word"], state["run"] + 1).otherwise(1)
        return F.struct(word.alias("word"), run.alias("run"), F.greatest(state["top"], run).alias("top"))

    # Numbers sort and compare faster than texts.
    hashes = F.array_sort(F.transform(F.filter(words, lambda word: word.rlike(r"\p{L}")), lambda word: F.xxhash64(word)))
    zero = F.struct(F.lit(0).cast("long").alias("word"), F.lit(0).alias("run"), F.lit(0).alias("top"))
    return F.aggregate(hashes, zero, step, lambda state: state["top"])


# Measures of a text (not null) and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.array_join(words, "")),
    "n_chars": lambda text, words: F.length(text),
    "n_bytes": lambda text, words: F.octet_length(text),
    "n_symbols": lambda text, words: F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", "")),
    "n_lines": lambda text, words: F.size(F.split(text, "\n")),
    "n_dup_lines": lambda text, words: _duplicate_lines(text),
    "n_repeat_words": lambda text, words: _repeated_words(words),
    "n_numbers": lambda text, words: F.size(F.filter(words, lambda word: word.rlike(r"\p{N}") & ~word.rlike(r"\p{L}"))),
    "n_cut_lines": lambda text, words: F.size(F.regexp_extract_all(text, F.lit(r"((?:\.\.\.|…)[\x20\t\r]*(?:\n|$))"), 1)),
    "n_top_word": lambda text, words: _top_word(words),
}


def _has_spaces(m: Callable[[str], Column]) -> Column:
    """Whether a text is written with spaces between words. Chinese, Japanese,
    Thai and their like are not; their letters take three bytes each."""
    return 2 * m("n_bytes") < 5 * m("n_chars")


class Rule(NamedTuple):
    """A document is rejected where ``rejects`` holds; it gets the measure of a name."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


RULES = (
    Rule("few_words", lambda m: m("n_words") < 10),
    Rule("repeated_words", lambda m: 100 * m("n_repeat_words") > 20 * m("n_words")),
    Rule("symbols", lambda m: m("n_symbols") > m("n_words")),
    Rule("word_length", lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words")) & _has_spaces(m)),
    Rule("duplicate_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
    Rule("numbers", lambda m: 2 * m("n_numbers") > m("n_words")),
    Rule("cut_lines", lambda m: (m("n_lines") >= 3) & (10 * m("n_cut_lines") > 3 * m("n_lines"))),
    Rule("one_word", lambda m: 10 * m("n_top_word") > 3 * m("n_words")),
)


def _verdict(text: Column, rules: Sequence[Rule], report: Sequence[str]) -> Column:
    """Struct of the reported ``measures`` and of ``rejected_by``."""
    text = F.coalesce(text, F.lit(""))

    def judge(words: Column) -> Column:
        def cascade(measures: Column) -> Column:
            def value(name: str) -> Column:
                return measures[name] if name in report else MEASURES[name](text, words)

            case = reduce(lambda case, rule: case.when(rule.rejects(value), rule.name), rules, F.when(F.lit(False), ""))
            return F.struct(measures.alias("measures"), case.alias("rejected_by"))

        reported = [MEASURES[name](text, words).alias(name) for name in report]
        return bind(F.struct(*reported, F.lit(len(rules)).alias("n_rules")), cascade)

    # The words are bound to the expression: as a column, a later filter would split the text for each use.
    return bind(space_words(text), judge)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by falling rejections per second on ``sample_rows`` documents."""
    sample = stored(docs.select(text_column).limit(sample_rows), "rule-sample")

    def run(*tried: Rule) -> tuple[float, int]:
        rejected = _verdict(F.col(text_column), tried, ())["rejected_by"].isNotNull()
        start = time.perf_counter()
        count = sample.agg(F.count_if(rejected)).first()[0]
        return time.perf_counter() - start, count

    run()  # the first run compiles and opens files
    idle = run()[0]
    rate = {}
    for rule in rules:
        seconds, count = run(rule)
        rate[rule.name] = count / max(seconds - idle, 0.001)
    return sorted(rules, key=lambda rule: -rate[rule.name])


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text", report: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``rejected_by``, the first rule of the cascade that rejects
    the document, or null where none does. Columns of ``docs`` with the names of
    the result's own columns are replaced.

    ``report`` names measures to add as columns of the struct ``measures``;
    these are computed for every document, all others only as far as the
    cascade gets. A null text has no words; an empty table gives no rows.
    """
    verdict = _verdict(F.col(text_column), order_rules(docs, rules, text_column), report)
    added = ["measures"] * bool(report) + ["rejected_by"]
    kept = F.struct(*[c for c in docs.columns if c.lower() not in added])
    judged = docs.select(kept.alias("row"), verdict.alias("verdict"))
    return judged.select("row.*", *[F.col("verdict")[name].alias(name) for name in added])


def keep_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """The documents that no rule rejects."""
    judged = judge_quality(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_column).alias("text")), rules)
    return judged.where("rejected_by is null").select("row.*")
