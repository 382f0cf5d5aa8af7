"""Operators over a table of source manifests.

A manifest is one JSON file per source: ``{schema, coverage, layers: {<layer>: [entry]}}``.
The manifest table holds one row per file and snapshot (``path``, ``snapshot``, ``body``).
Bodies are parsed once into Spark's ``VARIANT`` type, so validation, change detection and
catalog extraction are plain column expressions over a table that scales with the number of
files, and a malformed file never fails a job: it parses to null and is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAYERS = ("addresses", "parcels", "buildings", "centerlines")

# Properties an entry may carry; anything else is reported as 'additional'.
ENTRY_PROPERTIES = (
    "name", "data", "protocol", "conform", "compression", "request", "website", "email",
    "license", "contact", "attribution", "language", "note", "year", "skip", "test",
)
PROTOCOLS = ("http", "ftp", "ESRI")
COMPRESSIONS = ("zip",)
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s.]+$"
LANGUAGE_PATTERN = r"^[A-Za-z]{2,3}$"
SRS_PATTERN = r"^EPSG:[0-9]+$"


def _vget(v: Column, path: str, typ: str = "string") -> Column:
    return F.try_variant_get(v, path, typ)


def _vtype(v: Column) -> Column:
    """The variant's top-level type name (OBJECT, ARRAY, STRING, BIGINT, ...); null if absent."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def _pointer_token(name: Column) -> Column:
    return F.replace(F.replace(name, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def parse_manifests(manifests: DataFrame, snapshot: str | None = "current") -> DataFrame:
    """Manifest rows of one snapshot with the body parsed (``doc`` is null when unparseable)."""
    df = manifests
    if snapshot is not None:
        df = df.filter(F.col("snapshot") == snapshot)
    return df.select("path", "snapshot", F.try_parse_json("body").alias("doc"))


def explode_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry object in ``layers.<layer>`` with its 0-based index.

    Files whose ``layers`` is not an object of lists give no rows."""
    layers = _vget(F.col("doc"), "$.layers", "map<string,array<variant>>")
    return (
        parsed.filter(F.col("doc").isNotNull())
        .select("path", "doc", F.explode(layers).alias("layer", "entries"))
        .filter(F.col("layer").isin(*LAYERS))
        .select("path", "doc", "layer", F.posexplode("entries").alias("idx", "entry"))
        .filter(_vtype(F.col("entry")) == "OBJECT")
        .withColumn("pointer", F.concat(F.lit("/layers/"), F.col("layer"), F.lit("/"), F.col("idx").cast("string")))
    )


def catalog_columns(doc: Column, entry: Column) -> list[Column]:
    """The catalog attributes of one entry."""
    license_ = _vget(entry, "$.license", "variant")
    license_keys = F.map_keys(_vget(entry, "$.license", "map<string,variant>"))
    attribution_flag = _vget(license_, "$.attribution", "variant")
    attribution = (
        F.when(_vtype(attribution_flag) == "BOOLEAN", _vget(license_, "$.attribution", "boolean"))
        .otherwise(F.coalesce(
            F.exists(license_keys, lambda k: F.startswith(k, F.lit("attribution")) & (k != "attribution")),
            F.lit(False),
        ))
    )
    skip_v = _vget(entry, "$.skip", "variant")
    conform = _vget(entry, "$.conform", "variant")
    return [
        _vget(entry, "$.name").alias("layer_name"),
        _vget(doc, "$.coverage.country").alias("country"),
        _vget(doc, "$.coverage.state").alias("state"),
        _vget(entry, "$.protocol").alias("protocol"),
        _vget(entry, "$.data").alias("data"),
        _vget(conform, "$.format").alias("format"),
        F.coalesce(_vtype(conform) == "OBJECT", F.lit(False)).alias("has_conform"),
        F.when(_vtype(skip_v) == "BOOLEAN", _vget(entry, "$.skip", "boolean")).otherwise(F.lit(False)).alias("skip"),
        _vget(entry, "$.language").alias("language"),
        attribution.alias("attribution"),
        F.coalesce(_vget(entry, "$.frequency"), F.lit("weekly")).alias("frequency"),
        F.to_json(entry).alias("entry_json"),
    ]


def read_catalog(manifests: DataFrame, snapshot: str = "current") -> DataFrame:
    """One row per layer entry of the snapshot, with coverage, license and run flags."""
    entries = explode_entries(parse_manifests(manifests, snapshot))
    return entries.select("path", "layer", *catalog_columns(F.col("doc"), F.col("entry")))


def _violation(cond: Column, pointer: Column | str, keyword: str) -> Column:
    ptr = F.lit(pointer) if isinstance(pointer, str) else pointer
    return F.when(cond, F.struct(ptr.alias("pointer"), F.lit(keyword).alias("keyword")))


def _accuracy_map_ok(accuracy: Column) -> Column:
    """Whether an accuracy is a map from a field's values to whole numbers from 1 to 5."""
    mapping = _vget(accuracy, "$.mapping", "map<string,double>")
    whole = lambda v: v.isNotNull() & (v == F.floor(v)) & v.between(1, 5)
    return F.coalesce((_vget(accuracy, "$.function") == "map") & _vget(accuracy, "$.field").isNotNull()
                      & F.forall(F.map_values(mapping), whole) & whole(F.coalesce(_vget(accuracy, "$.else", "double"), F.lit(5.0))), F.lit(False))


def _entry_violations(entry: Column, pointer: Column, mapped_accuracy: bool = False) -> Column:
    def at(name: str) -> Column:
        return F.concat(pointer, F.lit("/" + name))

    def present(name: str) -> Column:
        return _vget(entry, f"$.{name}", "variant").isNotNull()

    protocol = _vget(entry, "$.protocol", "variant")
    email = _vget(entry, "$.email", "variant")
    compression = _vget(entry, "$.compression", "variant")
    language = _vget(entry, "$.language", "variant")
    conform = _vget(entry, "$.conform", "variant")
    accuracy = _vget(conform, "$.accuracy", "variant")
    srs = _vget(conform, "$.srs", "variant")

    def string_not_matching(v: Column, pattern: str) -> Column:
        return v.isNotNull() & ((_vtype(v) != "STRING") | ~F.coalesce(_vget(v, "$").rlike(pattern), F.lit(False)))

    def string_not_in(v: Column, allowed: tuple[str, ...]) -> Column:
        return v.isNotNull() & ((_vtype(v) != "STRING") | ~F.coalesce(_vget(v, "$").isin(*allowed), F.lit(False)))

    acc_type = _vtype(accuracy)
    acc_value = _vget(accuracy, "$", "double")
    bad_accuracy = accuracy.isNotNull() & (
        ~acc_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")
        | (acc_value != F.floor(acc_value)) | (acc_value < 1) | (acc_value > 5)
    )
    if mapped_accuracy:
        bad_accuracy = bad_accuracy & ~_accuracy_map_ok(accuracy)
    keys = F.map_keys(_vget(entry, "$", "map<string,variant>"))
    extra = F.filter(keys, lambda k: ~k.isin(*ENTRY_PROPERTIES))
    fixed = F.array(
        _violation(~(present("name") & present("data") & present("protocol")), pointer, "required"),
        _violation(string_not_in(protocol, PROTOCOLS), at("protocol"), "enum"),
        _violation(string_not_matching(email, EMAIL_PATTERN), at("email"), "format"),
        _violation(string_not_in(compression, COMPRESSIONS), at("compression"), "enum"),
        _violation(string_not_matching(language, LANGUAGE_PATTERN), at("language"), "pattern"),
        _violation(bad_accuracy, at("conform/accuracy"), "range"),
        _violation(string_not_matching(srs, SRS_PATTERN), at("conform/srs"), "pattern"),
    )
    additional = F.transform(
        extra,
        lambda k: F.struct(F.concat(pointer, F.lit("/"), _pointer_token(k)).alias("pointer"),
                           F.lit("additional").alias("keyword")),
    )
    return F.filter(F.concat(fixed, additional), lambda v: v.isNotNull())


def _file_violations(doc: Column) -> Column:
    schema_v = _vget(doc, "$.schema", "variant")
    schema_ok = _vtype(schema_v).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE") & (
        _vget(schema_v, "$", "double") == 2
    )
    coverage = _vget(doc, "$.coverage", "variant")
    coverage_ok = (_vtype(coverage) == "OBJECT") & _vget(coverage, "$.country", "variant").isNotNull()
    return F.filter(
        F.array(
            _violation(~F.coalesce(schema_ok, F.lit(False)), "/schema", "schema"),
            _violation(~F.coalesce(coverage_ok, F.lit(False)), "/coverage", "required"),
        ),
        lambda v: v.isNotNull(),
    )


def catalog_violations(manifests: DataFrame, snapshot: str = "current") -> DataFrame:
    """Every broken manifest rule as ``(path, pointer, keyword)``; unparseable files give one
    row with pointer '' and keyword 'parse'. A valid file gives no rows."""
    parsed = parse_manifests(manifests, snapshot)
    unparseable = parsed.filter(F.col("doc").isNull()).select(
        "path", F.lit("").alias("pointer"), F.lit("parse").alias("keyword"))
    file_level = parsed.filter(F.col("doc").isNotNull()).select(
        "path", F.inline(_file_violations(F.col("doc"))))
    entry_level = explode_entries(parsed).select(
        "path", F.inline(_entry_violations(F.col("entry"), F.col("pointer"))))
    return unparseable.unionByName(file_level).unionByName(entry_level).distinct()


def entry_status(manifests: DataFrame, snapshot: str = "current", mapped_accuracy: bool = False) -> DataFrame:
    """Catalog rows plus ``pointer``, the ``entry`` variant and ``failed``: whether the entry
    or its file breaks a rule. One pass: rules are evaluated on each exploded entry and its
    file's document, with no join back to a violations table.

    Unparseable files appear as one row with layer 'addresses', null name and failed true. With
    ``mapped_accuracy`` an accuracy may also be looked up row by row."""
    parsed = parse_manifests(manifests, snapshot)
    entries = explode_entries(parsed).select(
        "path", "layer", "pointer", *catalog_columns(F.col("doc"), F.col("entry")),
        F.col("entry"),
        ((F.size(_file_violations(F.col("doc"))) > 0)
         | (F.size(_entry_violations(F.col("entry"), F.col("pointer"), mapped_accuracy)) > 0)).alias("failed"),
    )
    broken = parsed.filter(F.col("doc").isNull()).select(
        "path", F.lit("addresses").alias("layer"), F.lit("").alias("pointer"),
        F.lit(None).cast("string").alias("layer_name"), F.lit(True).alias("failed"))
    return entries.unionByName(broken, allowMissingColumns=True)


def runnable_entries(manifests: DataFrame, layer: str = "addresses", mapped_accuracy: bool = False) -> DataFrame:
    """Current entries of a layer that parse, have a conform, are not skipped and break no
    rule: the entries a conform run processes."""
    return entry_status(manifests, mapped_accuracy=mapped_accuracy).filter(
        (F.col("layer") == layer) & F.col("has_conform") & ~F.col("skip") & ~F.col("failed")
    )


def changed_entries(manifests: DataFrame) -> DataFrame:
    """Current entries that are new, or differ as JSON values from the previous entry with the
    same (path, layer, name). Key order and layout do not matter; removals are not reported."""
    def snap(name: str) -> DataFrame:
        return explode_entries(parse_manifests(manifests, name)).select(
            "path", "layer", _vget(F.col("entry"), "$.name").alias("layer_name"),
            F.to_json("entry").alias("entry_json"))

    current = snap("current")
    previous = snap("previous")
    prev_ids = previous.select("path", "layer", "layer_name").distinct().withColumn("known", F.lit(True))
    same = previous.select("path", "layer", "layer_name", "entry_json").distinct().withColumn("same", F.lit(True))
    keys = ["path", "layer", "layer_name"]
    joined = (
        current.join(prev_ids, [current[k].eqNullSafe(prev_ids[k]) for k in keys], "left")
        .select(*[current[k] for k in keys], current["entry_json"], prev_ids["known"])
    )
    joined = joined.join(
        same, [joined[k].eqNullSafe(same[k]) for k in keys] + [joined["entry_json"] == same["entry_json"]], "left"
    ).select(*[joined[k] for k in keys], joined["entry_json"], joined["known"], same["same"])
    return (
        joined.filter(F.col("same").isNull())
        .select(*keys, F.when(F.col("known"), "changed").otherwise("new").alias("change"), "entry_json")
        .dropDuplicates(keys)
    )
