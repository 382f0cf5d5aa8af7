"""Row-level cleaning operators: field harmonisation, required fields, geometry validity,
coordinate scrubbing, placeholders, misplaced values, repeated fields, nested records and
designator lists. All are projections or filters: no shuffle."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from addrforge.functions.text import clean, is_blank, parse_decimal


def normalized_field_name(name: Column) -> Column:
    """A field name without anything but Unicode letters and digits, lower-cased."""
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))


def harmonize_names(fields: DataFrame, name: str, aliases: dict[str, str]) -> DataFrame:
    """Add ``normalized`` and ``standard`` (null when no alias) for a column of field names."""
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    norm = normalized_field_name(F.col(name))
    return fields.withColumn("normalized", norm).withColumn("standard", F.try_element_at(mapping, F.col("normalized")))


def require_fields(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Add ``kept`` (every listed value non-blank) and ``reason`` (the first failing name)."""
    reason = F.coalesce(*[F.when(is_blank(v), F.lit(n)) for n, v in values.items()])
    return df.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def scrub_pair(x_text: Column, y_text: Column, box: tuple[float, float, float, float]) -> tuple[Column, Column, Column]:
    """Coordinates kept only when both parse to finite numbers inside the inclusive box
    (x_min, y_min, x_max, y_max) and are not both whole numbers. Returns (x, y, blanked)."""
    x, y = parse_decimal(x_text), parse_decimal(y_text)
    x_min, y_min, x_max, y_max = box
    inside = x.between(x_min, x_max) & y.between(y_min, y_max)
    whole = (x == F.floor(x)) & (y == F.floor(y))
    ok = F.coalesce(x.isNotNull() & y.isNotNull() & inside & ~whole, F.lit(False))
    return F.when(ok, x), F.when(ok, y), ~ok


def swap_when_misplaced(a: Column, b: Column) -> tuple[Column, Column]:
    """Swap two cleaned values when both are non-empty, ``a`` does not start with an ASCII
    digit and ``b`` does."""
    ca, cb = clean(a), clean(b)
    swap = (ca != "") & (cb != "") & ~ca.rlike("^[0-9]") & cb.rlike("^[0-9]")
    return F.when(swap, cb).otherwise(ca), F.when(swap, ca).otherwise(cb)


def split_list_fields(df: DataFrame, col: str, width: int, prefix: str) -> DataFrame:
    """One column per element of a repeated field (1-based names), null beyond its length."""
    return df.select("*", *[F.get(F.col(col), i).alias(f"{prefix}{i + 1}") for i in range(width)])


def pivot_designators(df: DataFrame, col: str, names: dict[str, str]) -> DataFrame:
    """A list of (type, value) structs becomes one column per type; the last of each wins."""
    out = df
    for typ, name in names.items():
        last = F.try_element_at(F.filter(F.col(col), lambda p: p["type"] == typ), F.lit(-1))
        out = out.withColumn(name, last["value"])
    return out


def flatten_nested(df: DataFrame, language_markers: dict[str, str]) -> DataFrame:
    """Flatten struct columns into leaf columns named after the leaf. Leaves under a subtree
    whose name is a language marker get that language's prefix (the marker itself is dropped);
    other leaves keep their bare names. On a name collision the last leaf wins."""
    leaves: dict[str, Column] = {}

    def walk(field: T.StructField, path: Column, prefix: str) -> None:
        if isinstance(field.dataType, T.StructType):
            inner_prefix = language_markers.get(field.name, prefix)
            for sub in field.dataType.fields:
                walk(sub, path[sub.name], inner_prefix)
        else:
            leaves[prefix + field.name] = path

    for field in df.schema.fields:
        walk(field, F.col(f"`{field.name}`"), "")
    return df.select(*[c.alias(n) for n, c in leaves.items()])


# ---------------------------------------------------------------- comma-separated addresses

#: Words before the name of a settlement that mark an element of an address line as its city.
SETTLEMENT_MARKS = ("city of", "town of", "village of")


def split_comma_address(line: Column, marks: Sequence[str] = SETTLEMENT_MARKS) -> Column:
    """``struct<city, street, house>`` from the elements of a comma-separated address line.

    The city is the first element that starts with a settlement mark, in any case, and loses the
    mark. Elements that start with a digit are the house, joined by commas. The street is the
    first element of those left. What a line does not have is null, and so is a null line."""
    elements = F.filter(F.transform(F.split(line, ","), lambda e: F.trim(e)), lambda e: e != "")
    mark = "(?i)^(?:" + "|".join(re.escape(m) for m in marks) + r")\s+"
    named = F.filter(elements, lambda e: e.rlike(mark))
    numbers = F.filter(elements, lambda e: e.rlike("^[0-9]"))
    streets = F.filter(elements, lambda e: ~e.rlike(mark) & ~e.rlike("^[0-9]"))
    return F.when(line.isNotNull(), F.struct(
        F.regexp_replace(F.get(named, 0), mark, "").alias("city"), F.get(streets, 0).alias("street"),
        F.when(F.size(numbers) > 0, F.array_join(numbers, ", ")).alias("house")))


# ---------------------------------------------------------------- block and lot notes

#: Spanish words and usual abbreviations for superblock, block and lot.
PLOT_WORDS = ("supermanzana", "sm", "manzana", "mza", "mz", "lote", "lt")
#: Ways to write that a house has no number, without signs and spaces.
NO_NUMBER_MARKS = ("sn", "sinnumero")


def promote_block_lot(number: Column, notes: Column) -> tuple[Column, Column]:
    """(number, notes) after moving a note that only names a plot into the house number.

    Such a note alternates between a plot word and its value, which holds a digit or is one
    letter. It follows the number, or replaces a missing one or a "no number" mark, and the note
    becomes empty. Any other note stays, and so does its number."""
    words = F.filter(F.split(F.lower(notes), r"[\s.]+"), lambda w: w != "")
    fits = F.transform(words, lambda w, i: F.when(i % 2 == 0, w.isin(*PLOT_WORDS)).otherwise(w.rlike(r"\d|^\p{L}$")))
    plot = F.coalesce((F.size(words) > 0) & (F.size(words) % 2 == 0) & F.forall(fits, lambda ok: ok), F.lit(False))
    letters = F.lower(F.regexp_replace(F.coalesce(number, F.lit("")), r"[^\p{L}\d]", ""))
    missing = (letters == "") | letters.isin(*NO_NUMBER_MARKS)
    note = F.trim(notes)
    return (F.when(plot, F.when(missing, note).otherwise(F.concat_ws(" ", F.trim(number), note))).otherwise(number),
            F.when(plot, F.lit("")).otherwise(notes))
