"""The conform function set as Spark column expressions.

A conform maps a source's raw fields onto the standard address attributes. Each named
function of the manifest language has a builder here. Every builder takes its inputs as
``Column`` objects, so the same code serves two callers: jobs that pass literal parameters
(and get constant-folded, code-generated plans) and the manifest-driven evaluator, which
passes parameters read per row from a broadcast table of conform specs.

Input values are always "cleaned" first (null becomes '', then stripped), and every function
returns '' rather than null, so a conformed attribute is never null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from addrforge.functions.text import DECIMAL_PATTERN, clean, strip

# Unit designators recognised by postfixed_unit: these whole words (any case), or '#',
# which may touch its value.
UNIT_DESIGNATORS = ["unit", "apartment", "apt", "suite", "ste", "building", "bldg", "lot"]
UNIT_PATTERN = r"(?isU)\s((?:" + "|".join(UNIT_DESIGNATORS) + r")\b.*|#.*)$"
LEADING_NUMBER = r"^([0-9]+)"
MPH_TO_KPH = 1.60934
#: An opening bracket inside a character class, with the class up to it: Python reads it as a
#: plain character, Java as a nested class.
CLASS_BRACKET = r"(?<!\\)(\[\^?\]?(?:\\.|[^\[\]\\])*)\["


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


# ---------------------------------------------------------------- Python regex dialect

def translate_pattern(pattern: str) -> str:
    """Rewrite a Python regular expression into Java syntax with Python's Unicode classes."""
    p = pattern.replace("(?P<", "(?<")
    p = re.sub(r"\(\?P=(\w+)\)", r"\\k<\1>", p)
    p = re.sub(r"\{,(\d+)\}", r"{0,\1}", p)
    p = p.replace(r"\Z", r"\z")
    while (escaped := re.sub(CLASS_BRACKET, r"\1\\[", p)) != p:
        p = escaped
    return "(?U)" + p


def translate_pattern_col(pattern: Column) -> Column:
    """Column form of :func:`translate_pattern`, for patterns held in data."""
    p = F.replace(pattern, F.lit("(?P<"), F.lit("(?<"))
    p = F.regexp_replace(p, r"\(\?P=(\w+)\)", r"\\k<$1>")
    p = F.regexp_replace(p, r"\{,(\d+)\}", "{0,$1}")
    p = F.replace(p, F.lit("\\Z"), F.lit("\\z"))
    brackets = F.sequence(F.lit(0), F.length(p) - F.length(F.replace(p, F.lit("["), F.lit(""))))
    p = F.aggregate(brackets, p, lambda done, _: F.regexp_replace(done, CLASS_BRACKET, r"$1\\["))
    return F.concat(F.lit("(?U)"), p)


def count_groups_col(pattern: Column) -> Column:
    """Number of capturing groups in a Python pattern held in data."""
    opener = r"(?<!\\)\((?!\?)|\(\?P?<(?![=!])"
    return F.size(F.regexp_extract_all(pattern, F.lit(opener), 0))


# ---------------------------------------------------------------- functions

def field(value: Column) -> Column:
    """A plain field reference: the cleaned value."""
    return clean(value)


def join(values: list[Column], separator: Column | str = " ") -> Column:
    """Join the non-empty cleaned values with a separator, so separators never double."""
    return F.call_function("array_join", F.filter(F.array(*[clean(v) for v in values]), lambda x: x != ""),
                           _lit(separator))


def join_array(values: Column, separator: Column | str = " ") -> Column:
    """:func:`join` over an array of already cleaned values."""
    return F.call_function("array_join", F.filter(values, lambda x: x != ""), _lit(separator))


def first_non_empty(values: list[Column]) -> Column:
    return F.coalesce(*[F.nullif(clean(v), F.lit("")) for v in values], F.lit(""))


def first_non_empty_array(values: Column) -> Column:
    return F.coalesce(F.get(F.filter(values, lambda x: x != ""), 0), F.lit(""))


def parse_format_template(template: str) -> tuple[list[tuple[str, int]], str]:
    """Split a '$n' template into (literal before, field number) pairs and a trailing literal."""
    pieces = [(m.group(1), int(m.group(2))) for m in re.finditer(r"(.*?)\$([0-9]+)", template, re.S)]
    trailing = re.sub(r"^(?s:.*\$[0-9]+)", "", template) if pieces else template
    return pieces, trailing


def format_fields(values: list[Column], template: str) -> Column:
    """Fill a 1-based '$n' template. An empty field drops itself and the literal before it;
    the text after the last placeholder is kept only when that last field is non-empty."""
    cleaned = [clean(v) for v in values]
    pieces, trailing = parse_format_template(template)
    parts = []
    for literal, n in pieces:
        v = cleaned[n - 1] if 0 < n <= len(cleaned) else F.lit("")
        parts.append(F.when(v != "", F.concat(F.lit(literal), v)).otherwise(""))
    if pieces and trailing:
        last = cleaned[pieces[-1][1] - 1] if 0 < pieces[-1][1] <= len(cleaned) else F.lit("")
        parts.append(F.when(last != "", F.lit(trailing)).otherwise(""))
    elif trailing:
        parts.append(F.lit(trailing))
    return strip(F.concat(*parts)) if parts else F.lit("")


def format_array(values: Column, template: Column) -> Column:
    """:func:`format_fields` with the template and cleaned values held in data."""
    lits = F.regexp_extract_all(template, F.lit(r"(?s)(.*?)\$([0-9]+)"), 1)
    nums = F.regexp_extract_all(template, F.lit(r"(?s)(.*?)\$([0-9]+)"), 2)
    trailing = F.regexp_extract(template, r"^(?s)(?:.*\$[0-9]+)?(.*)$", 1)
    pairs = F.arrays_zip(lits.alias("l"), nums.alias("n"))
    filled = F.transform(
        pairs,
        lambda p: F.when(
            F.coalesce(F.get(values, p["n"].cast("int") - 1), F.lit("")) != "",
            F.concat(p["l"], F.get(values, p["n"].cast("int") - 1)),
        ).otherwise(""),
    )
    last_n = F.get(nums, F.size(nums) - 1).cast("int")
    last_value = F.coalesce(F.get(values, last_n - 1), F.lit(""))
    tail = F.when(F.size(nums) == 0, trailing).when(last_value != "", trailing).otherwise("")
    return strip(F.concat(F.array_join(filled, ""), tail))


def street_after_number(v: Column, may_contain_units: Column | bool = False) -> Column:
    """postfixed_street on cleaned text."""
    street = strip(F.regexp_replace(v, LEADING_NUMBER, ""))
    unit = unit_suffix(v)
    return F.when(_lit(may_contain_units), _remove_postfix(street, unit)).otherwise(street)


def unit_suffix(v: Column) -> Column:
    """postfixed_unit on cleaned text."""
    return strip(F.regexp_extract(v, UNIT_PATTERN, 1))


def strip_prefix(v: Column, p: Column) -> Column:
    """remove_prefix on cleaned text."""
    return F.when((p != "") & F.startswith(v, p), strip(F.substr(v, F.length(p) + 1))).otherwise(v)


def strip_postfix(v: Column, p: Column) -> Column:
    """remove_postfix on cleaned text."""
    return _remove_postfix(v, p)


def regexp_compiled(v: Column, java_pattern: Column, groups: Column, replace: Column) -> Column:
    """regexp on cleaned text with a pattern already translated to Java syntax and its group
    count known; a null replacement means extraction."""
    numbers = F.when(groups == 0, F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.greatest(groups, F.lit(1))))
    extracted = F.array_join(F.transform(numbers, lambda g: F.call_function("regexp_extract", v, java_pattern, g)), "")
    return F.when(replace.isNull(), extracted).otherwise(F.regexp_replace(v, java_pattern, replace))


def prefixed_number(value: Column) -> Column:
    """The leading run of ASCII digits, else ''."""
    return F.regexp_extract(clean(value), LEADING_NUMBER, 1)


def postfixed_unit(value: Column) -> Column:
    """From the first unit designator that follows white space to the end, else ''."""
    return strip(F.regexp_extract(clean(value), UNIT_PATTERN, 1))


def remove_postfix(value: Column, postfix: Column) -> Column:
    """Drop ``postfix`` from the end of the value when it is there (literal), then strip."""
    return _remove_postfix(clean(value), clean(postfix))


def _remove_postfix(v: Column, p: Column) -> Column:
    return F.when((p != "") & F.endswith(v, p), strip(F.left(v, F.length(v) - F.length(p)))).otherwise(v)


def remove_prefix(value: Column, prefix: Column) -> Column:
    """Drop ``prefix`` from the start of the value when it is there (literal), then strip."""
    v, p = clean(value), clean(prefix)
    return F.when((p != "") & F.startswith(v, p), strip(F.substr(v, F.length(p) + 1))).otherwise(v)


def postfixed_street(value: Column, may_contain_units: Column | bool = False) -> Column:
    """The text after the leading number; optionally without a trailing unit."""
    v = clean(value)
    street = strip(F.regexp_replace(v, LEADING_NUMBER, ""))
    unit = strip(F.regexp_extract(v, UNIT_PATTERN, 1))
    without_unit = _remove_postfix(street, unit)
    flag = _lit(may_contain_units)
    return F.when(flag, without_unit).otherwise(street)


def regexp(value: Column, pattern: str, replace: str | None = None) -> Column:
    """Python-syntax regex search. Without a replacement: all capture groups of the first
    match concatenated ('' on no match). With one: every match rewritten ($n = group n)."""
    v = clean(value)
    java = translate_pattern(pattern)
    if replace is not None:
        return F.regexp_replace(v, java, replace)
    groups = re.compile(pattern).groups
    if groups == 0:
        return F.regexp_extract(v, java, 0)
    return F.concat(*[F.regexp_extract(v, java, g) for g in range(1, groups + 1)])


def get_element(values: Column, index: Column | int) -> Column:
    """0-based element of a list, '' when out of range."""
    return F.coalesce(clean(F.get(values, _lit(index))), F.lit(""))


def split_list(value: Column) -> Column:
    """A repeated field carried as text: a JSON array when it is one, else split on spaces."""
    v = clean(value)
    as_json = F.from_json(v, "array<string>")
    return F.when(v.startswith("["), as_json).otherwise(F.split(v, " "))


def constant(value: Column | str) -> Column:
    return _lit(value).cast("string")


def map_value(value: Column, mapping: Column, default: Column | str = "") -> Column:
    """Exact-key lookup in a map, with a default ('' when none is given)."""
    return F.coalesce(F.try_element_at(mapping, clean(value)), _lit(default), F.lit(""))


def mph_to_kph(value: Column) -> Column:
    """Speed text in mph to whole km/h text, halves rounded to even; '' when not a number."""
    v = clean(value)
    kph = F.bround(v.cast("double") * F.lit(MPH_TO_KPH), 0).cast("long").cast("string")
    return F.when(v.rlike(DECIMAL_PATTERN), kph).otherwise("")
