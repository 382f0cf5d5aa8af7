"""Conform of whole layers whose source is one table: parcels, buildings and centerlines.

Here the conform is known when the plan is built, so each attribute becomes one column expression
with constant parameters. (Addresses of many sources go through :mod:`addrforge.operators.conform`,
where the conform is data.) Features keep their full geometry."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrforge.functions import conform as cf

#: The attributes of each layer's schema, and those that a conform must name.
LAYER_ATTRIBUTES = {
    "parcels": ("pid",),
    "buildings": ("id", "height"),
    "centerlines": ("id", "name", "classification", "oneway", "speed", "surface", "addr_from_left", "addr_to_left",
                    "addr_from_right", "addr_to_right", "zip_left", "zip_right"),
}
REQUIRED_ATTRIBUTES = {"parcels": ("pid",)}
#: Attributes that are numbers; all others are text.
NUMERIC_ATTRIBUTES = ("height",)


def conform_value(spec: str | list | dict, field: Callable[[str], Column] = F.col) -> Column:
    """One attribute's value by its conform: a field name, a list of names to join, or a function
    object of the manifest language. Text, stripped and never null."""
    if isinstance(spec, str):
        return cf.field(field(spec))
    if isinstance(spec, list):
        return cf.join([field(name) for name in spec])
    values = [field(name) for name in spec.get("fields") or [spec[k] for k in ("field",) if k in spec]]
    match spec["function"]:
        case "constant":
            return cf.constant(spec["value"])
        case "join":
            return cf.join(values, spec.get("separator", " "))
        case "format":
            return cf.format_fields(values, spec["format"])
        case "first_non_empty":
            return cf.first_non_empty(values)
        case "prefixed_number":
            return cf.prefixed_number(values[0])
        case "postfixed_street":
            return cf.postfixed_street(values[0], spec.get("may_contain_units", False))
        case "postfixed_unit":
            return cf.postfixed_unit(values[0])
        case "remove_prefix":
            return cf.remove_prefix(values[0], field(spec["field_to_remove"]))
        case "remove_postfix":
            return cf.remove_postfix(values[0], field(spec["field_to_remove"]))
        case "regexp":
            return cf.strip(cf.regexp(values[0], spec["pattern"], spec.get("replace")))
        case "get":
            return cf.get_element(cf.split_list(values[0]), spec["index"])
        case "map":
            mapping = F.create_map(*[F.lit(x) for pair in spec["mapping"].items() for x in pair])
            return cf.map_value(values[0], mapping, spec.get("else", ""))
        case "mph_to_kph":
            return cf.mph_to_kph(values[0])
    raise ValueError(f"unknown conform function {spec['function']!r}")


def conform_layer(features: DataFrame, layer: str, conform: dict, keep: tuple[str, ...] = ()) -> DataFrame:
    """``features`` in the standard schema of ``layer``: the columns ``keep``, the layer's attributes
    and ``geometry`` as given. Attributes that the conform leaves out are '' (null for numbers)."""
    missing = [a for a in REQUIRED_ATTRIBUTES.get(layer, ()) if not conform.get(a)]
    if missing:
        raise ValueError(f"a conform of {layer} must name {', '.join(missing)}")

    def value(attribute: str) -> Column:
        if attribute in NUMERIC_ATTRIBUTES:
            return (F.col(conform[attribute]) if attribute in conform else F.lit(None)).cast("double")
        return conform_value(conform[attribute]) if attribute in conform else F.lit("")

    return features.select(*keep, *[value(a).alias(a) for a in LAYER_ATTRIBUTES[layer]], "geometry")
