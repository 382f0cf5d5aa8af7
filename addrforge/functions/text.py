"""Column expressions for text fields: stripping, blanks, numbers and codes.

All functions return ``Column`` objects built from Spark's built-in expressions, so they run
inside the JVM and whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: Unicode White_Space plus the four
# ASCII information separators (0x1c-0x1f).
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# A decimal number as written in source text: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The same, also accepting an exponent (used for coordinates inside WKT).
NUMBER_TOKEN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware); null stays null."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def clean(c: Column | str) -> Column:
    """Text as conform functions see it: null becomes '', then stripped."""
    return strip(F.coalesce(col_of(c).cast("string"), F.lit("")))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, with null for empty or blank values."""
    s = strip(col_of(c))
    return F.when(s != "", s)


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    return F.coalesce(strip(col_of(c)) == "", F.lit(True))


def parse_decimal(c: Column | str) -> Column:
    """Stripped decimal text to double; null when it is not a plain decimal number."""
    s = strip(col_of(c))
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def parse_decimal_comma(c: Column | str) -> Column:
    """Decimal-comma text ('-37,698737') to double; null when null or not a number."""
    return parse_decimal(F.translate(col_of(c), ",", "."))


def format_decimal_comma(c: Column | str, decimals: int = 6) -> Column:
    """A double as text with a fixed number of decimals and a comma separator; null stays null."""
    x = col_of(c)
    text = F.format_string(f"%.{decimals}f", x)
    return F.when(x.isNotNull(), F.translate(text, ".", ","))


def zero_pad(c: Column | str, width: int) -> Column:
    """Left-pad all-digit text with zeros to ``width``; longer or non-digit text is unchanged."""
    s = col_of(c)
    return F.when(s.rlike("^[0-9]+$") & (F.length(s) < width), F.lpad(s, width, "0")).otherwise(s)


def whole_number_text(x: Column | str) -> Column:
    """A number printed without a decimal part when it is whole (35.0 prints as '35')."""
    v = col_of(x)
    return F.when(v == F.floor(v), v.cast("long").cast("string")).otherwise(v.cast("string"))


def first_of_multivalue(c: Column | str, sep: str = "|") -> Column:
    """The text before the first separator, or the whole cell; null stays null."""
    return F.substring_index(col_of(c), sep, 1)


def null_if_in(c: Column | str, placeholders: list[str], case_insensitive: bool = True) -> Column:
    """Stripped value, with null for the placeholders (and for empty text)."""
    s = strip(col_of(c))
    probe = F.lower(s) if case_insensitive else s
    values = [p.lower() for p in placeholders] if case_insensitive else list(placeholders)
    return F.when((s != "") & ~probe.isin(values), s)


# ---------------------------------------------------------------- house numbers

def number_range(first: Column, last: Column, lot: Column | None = None) -> Column:
    """'first-last' (or 'first' alone), else 'LOT n' from a lot number, else null. Null means
    absent; the parts are used as given."""
    lot_text = F.concat(F.lit("LOT "), lot) if lot is not None else F.lit(None).cast("string")
    return F.trim(F.when(first.isNotNull(), F.when(last.isNotNull(), F.concat(first, F.lit("-"), last)).otherwise(first))
                  .otherwise(lot_text))


def number_from_to(start: Column, end: Column) -> Column:
    """'from-to' when both are non-empty, else 'from', else null."""
    s, e = blank_to_null(start), blank_to_null(end)
    return F.when(s.isNotNull() & e.isNotNull(), F.concat(s, F.lit("-"), e)).otherwise(s)


def conscription_number(conscription: Column, orientation: Column, letter: Column) -> Column:
    """'conscription/orientation' plus the orientation letter, or the conscription number
    alone when there is no orientation number; null without a conscription number."""
    c = blank_to_null(conscription)
    o = F.coalesce(strip(orientation), F.lit(""))
    return F.when(c.isNotNull(), F.when(o != "", F.concat(c, F.lit("/"), o, F.coalesce(strip(letter), F.lit(""))))
                  .otherwise(c))


def number_with_modifier(number: Column, modifier: Column) -> Column:
    """A stripped number, prefixed 'KM ' for kilometre addresses (modifier 'KM') or replaced by
    'S/N' for addresses without a number (modifier 'SN')."""
    n = strip(number)
    return F.when(modifier == "KM", F.concat(F.lit("KM "), n)).when(modifier == "SN", F.lit("S/N")).otherwise(n)


def number_with_suffix(number: Column, suffix: Column) -> Column:
    """A number followed by its suffix (a missing suffix adds nothing)."""
    return F.concat(number, F.coalesce(suffix, F.lit("")))


# ---------------------------------------------------------------- codes

def spaces_to_zeros(c: Column | str) -> Column:
    """Blanks inside a fixed-width code read as zeros ('35 0012' → '3500012')."""
    return F.translate(col_of(c), " ", "0")


def area_code(c: Column | str) -> Column:
    """A 7-digit area code: shorter codes are zero-filled to 7 characters, and an 8-character
    code with '00' in its third and fourth places loses them and gains a trailing '0'
    ('63000010' → '6300100'). Null stays null."""
    v = col_of(c)
    padded = F.lpad(v, F.greatest(F.length(v), F.lit(7)), "0")
    return F.when((F.length(padded) == 8) & (F.substring(padded, 3, 2) == "00"),
                  F.concat(F.substring(padded, 1, 2), F.substring(padded, 5, 4), F.lit("0"))).otherwise(padded)
