"""Column expressions that clean vendor text.

Every helper returns a built-in Spark ``Column`` so the work stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CSV cell is a run of quoted segments or other characters up to the next
# comma outside quotes; a stray unmatched quote is taken literally. Applied to
# the line with one comma appended, so every cell ends in a comma.
# Possessive repeats keep the matcher's stack flat on cells of any length.
CSV_CELL_PATTERN = r'((?:"[^"]*+"|[^,"]++|")*+),'

# Number text after cleaning: optional sign, digits with an optional fraction
# (or a leading point) and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters of plain number text (lower-cased).
NUMBER_CHARS = "0123456789+-.e"

# White space removed from both ends of a cell: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def csv_cells(text: Column | str) -> Column:
    """Split one CSV line into its cells: commas inside double quotes do not
    split. Cells keep their quote characters; ``cell_text`` and the parsers
    remove them. Lines without quotes take a plain split on commas; only
    quoted lines need the regular expression."""
    text = col_of(text)
    quoted = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(CSV_CELL_PATTERN), 1)
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(quoted)


def cell_text(cell: Column) -> Column:
    """A cell's text with its double quotes removed."""
    return F.translate(cell, '"', "")


def _as_number(cleaned: Column) -> Column:
    """``cleaned`` as a double when it is plain number text, else null.

    Text made only of digits, signs, points and 'e' that also casts to a
    double is exactly the sign / digits / fraction / exponent form; the
    character check rejects what the cast alone would also accept ('NaN',
    'Infinity', '1d', '1f', hexadecimal)."""
    only_number_chars = F.translate(F.lower(cleaned), NUMBER_CHARS, "") == F.lit("")
    return F.when(only_number_chars, cleaned.try_cast("double"))


def parse_number(c: Column | str) -> Column:
    """Vendor number text: quotes, thousands separators and outer white space
    are dropped; anything that is not then a plain number becomes null."""
    return _as_number(strip_space(F.translate(col_of(c), ',"', "")))


def parse_percent(c: Column | str) -> Column:
    """Percent text as a fraction: quotes, every '%' and outer white space are
    dropped, commas are kept (so '1,234.5%' is null), and the number is
    divided by 100 even when no '%' was present."""
    return _as_number(strip_space(F.translate(col_of(c), '%"', ""))) / F.lit(100.0)


def parse_plain_number(c: Column | str) -> Column:
    """Uploaded sheet text: only outer white space is dropped, so '1,200',
    '50%', 'nan' and 'inf' are all null."""
    return _as_number(strip_space(c))


def parse_cell(cells: Column, position: int, form: str) -> Column:
    """Parse cell ``position`` of a cell array; an absent cell is null."""
    cell = F.get(cells, position)
    return parse_percent(cell) if form == "percent" else parse_number(cell)


def clean_symbol(c: Column | str) -> Column:
    """Trim and upper-case a ticker; any spelling of SPX (with any number of
    '$') becomes '$SPX'."""
    upper = F.upper(strip_space(c))
    return F.when(F.regexp_replace(upper, r"\$", "") == F.lit("SPX"), F.lit("$SPX")).otherwise(upper)


def parse_mdy_date(c: Column | str) -> Column:
    """'MM-dd-yyyy' text to a date; impossible dates and other shapes are null."""
    c = col_of(c)
    return F.when(c.rlike(r"^\d{2}-\d{2}-\d{4}$"), F.try_to_date(c, "MM-dd-yyyy"))


def parse_ymd_date(c: Column | str) -> Column:
    """'yyyy-MM-dd' text to a date; impossible dates and other shapes are null."""
    c = col_of(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
