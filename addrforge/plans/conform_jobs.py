"""Conform jobs: the central address conform, its function-level variants, acceptance cases,
collections and the reports built on conformed addresses.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the register's Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from addrforge.functions import conform as cf
from addrforge.operators import catalog as cat
from addrforge.operators.conform import ADDRESS_ATTRIBUTES, conform_features, conform_specs
from addrforge.session import cut_lineage, scratch_dir
from addrforge.plans.catalog_jobs import run_status
from addrforge.sources import geojson
from addrforge.sources.geojson import read_geojson_points, write_geojson_points
from addrforge.tables import read_table

CONFORM_COLUMNS = ("source_path", "layer_name", "feature_id", "number", "street", "unit", "city",
                   "district", "region", "postcode", "id", "accuracy", "lon", "lat")


def conformed(manifests: DataFrame, features: DataFrame, mapped_accuracy: bool = False) -> DataFrame:
    """Conformed rows of the features of every runnable address entry (lazy; nothing is written)."""
    specs = cut_lineage(conform_specs(cat.runnable_entries(manifests, "addresses", mapped_accuracy)))
    return conform_features(features, specs)


def conformed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformed(read_table(spark, data_dir, "manifests"), read_table(spark, data_dir, "source_features"))


def written_by_entry(addresses: DataFrame) -> DataFrame:
    """Write conformed addresses as one GeoJSON feature per line, one folder per entry, and return the
    features as read back."""
    spark = addresses.sparkSession
    out = scratch_dir(spark, "conformed")
    write_geojson_points(addresses, out, ["source_path", "layer_name"])
    return read_geojson_points(spark, out).select(*CONFORM_COLUMNS)


def conform_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every valid address entry's raw features to the standard schema and write them."""
    return written_by_entry(conformed_addresses(spark, data_dir))


# ---------------------------------------------------------------- function-level jobs

def _with_key(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return read_table(spark, data_dir, "source_features").filter(F.map_contains_key("props", key))


def _prop(name: str):
    return F.col("props").getItem(name)


def split_full_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """House number, street and unit from one-line addresses (prefixed_number,
    postfixed_street with units, postfixed_unit)."""
    a = _prop("FULL_ADDR")
    return _with_key(spark, data_dir, "FULL_ADDR").select(
        "feature_id",
        cf.prefixed_number(a).alias("number"),
        cf.postfixed_street(a, True).alias("street"),
        cf.postfixed_unit(a).alias("unit"),
    ).dropDuplicates(["feature_id"])


def regexp_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and street extracted, and postcodes rewritten, with regexp conform functions."""
    return _with_key(spark, data_dir, "ADDRESS").select(
        "feature_id",
        cf.regexp(_prop("ADDRESS"), r"^([0-9]+)").alias("number"),
        cf.regexp(_prop("ADDRESS"), r"^(?:[0-9]+ )(.*)", "$1").alias("street"),
        cf.regexp(_prop("PLZ"), r"^([\d]{3})([\d]{2})$", "$1 $2").alias("postcode"),
    ).dropDuplicates(["feature_id"])


def format_join_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number from a '$1$2-$3' template, street by joining road and type, city as the first
    non-empty of locality and district."""
    return _with_key(spark, data_dir, "NUM").select(
        "feature_id",
        cf.format_fields([_prop("NUM"), _prop("SUFFIX"), _prop("SUB")], "$1$2-$3").alias("number"),
        cf.join([_prop("ROAD"), _prop("ROADTYPE")], " ").alias("street"),
        cf.first_non_empty([_prop("LOCALITY"), _prop("DISTRICT")]).alias("city"),
    ).dropDuplicates(["feature_id"])


def affix_chain_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street text by prefix removal, and by a chain of postfixed_street then remove_postfix."""
    a = _prop("FULL_ADDR")
    number = cf.prefixed_number(a)
    unit = cf.postfixed_unit(a)
    return _with_key(spark, data_dir, "FULL_ADDR").select(
        "feature_id",
        cf.remove_prefix(a, number).alias("after_number"),
        cf.remove_postfix(cf.postfixed_street(a, False), unit).alias("chained_street"),
    ).dropDuplicates(["feature_id"])


# Street-type abbreviations and the words they stand for.
STREET_TYPES = {
    "St": "Street", "Ave": "Avenue", "Rd": "Road", "Ln": "Lane", "Dr": "Drive", "Ct": "Court",
    "Blvd": "Boulevard", "Way": "Way", "Pl": "Place", "Trl": "Trail",
}


def map_street_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-type codes mapped to words, a per-row accuracy from the geometry kind, and a
    constant country."""
    mapping = F.create_map(*[F.lit(x) for kv in STREET_TYPES.items() for x in kv])
    wkt = F.upper(cf.clean(F.col("geom_wkt")))
    accuracy = (
        F.when(wkt.startswith("POINT (") & (wkt != "POINT EMPTY"), 1)
        .when(wkt.startswith("POLYGON"), 2)
        .otherwise(5)
    )
    return _with_key(spark, data_dir, "STTYPE").select(
        "feature_id",
        cf.map_value(_prop("STTYPE"), mapping, "").alias("street_type"),
        accuracy.cast("int").alias("accuracy"),
        cf.constant("xx").alias("country"),
    ).dropDuplicates(["feature_id"])


def get_address_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element 1 (0-based) of the full address split on single spaces, and the piece count."""
    pieces = F.split(cf.clean(_prop("FULL_ADDR")), " ", -1)
    return _with_key(spark, data_dir, "FULL_ADDR").select(
        "feature_id",
        F.coalesce(F.get(pieces, 1), F.lit("")).alias("token"),
        F.size(pieces).alias("pieces"),
    ).dropDuplicates(["feature_id"])


def mph_to_kph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed text in mph to whole km/h text (the NUM field stands in for a speed)."""
    return _with_key(spark, data_dir, "NUM").select(
        "feature_id", cf.mph_to_kph(_prop("NUM")).alias("kph")).dropDuplicates(["feature_id"])


# ---------------------------------------------------------------- acceptance cases

def acceptance_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each entry's inline acceptance cases through its own conform; one row per case and
    expected attribute with the actual value and whether it matches exactly."""
    results = acceptance_of(_named_entries(read_table(spark, data_dir, "manifests")))
    return results.drop("layer")


def _named_entries(manifests: DataFrame) -> DataFrame:
    return cat.explode_entries(cat.parse_manifests(manifests)).select(
        "path", F.try_variant_get("entry", "$.name", "string").alias("layer_name"), "entry", "idx", "layer")


def acceptance_of(entries: DataFrame) -> DataFrame:
    """The acceptance cases of ``entries``, run: one row per case and expected attribute."""
    test = F.try_variant_get("entry", "$.test", "variant")
    enabled = F.coalesce(F.try_variant_get(test, "$.enabled", "boolean"), F.lit(True))
    has_conform = F.try_variant_get("entry", "$.conform", "variant").isNotNull()
    tested = entries.filter(test.isNotNull() & enabled & has_conform)
    cases = tested.select(
        "path", "layer_name", "layer", "idx", "entry",
        F.posexplode(F.try_variant_get(test, "$['acceptance-tests']", "array<variant>")).alias("case_index", "case"),
    ).select(
        "path", "layer_name", "layer", "idx", "entry", F.col("case_index").cast("int"),
        F.try_variant_get("case", "$.inputs", "map<string,string>").alias("props"),
        F.try_variant_get("case", "$.expected", "map<string,string>").alias("expected"),
    ).withColumn("feature_id", F.xxhash64("path", "layer", "idx", "case_index"))
    # Each case is a one-feature input for its own entry: a spec per (entry, case) row.
    specs = conform_specs(
        cases.select(F.col("feature_id").cast("string").alias("path"), F.lit("case").alias("layer_name"), "entry"))
    feats = cases.select(
        "feature_id", F.col("feature_id").cast("string").alias("source_path"),
        F.lit("case").alias("layer_name"), "props",
        F.lit(None).cast("string").alias("geom_wkt"), F.lit(None).cast("string").alias("srs"))
    actual = conform_features(feats, specs, dedupe=False).select(
        "feature_id", F.create_map(*[x for a in ADDRESS_ATTRIBUTES for x in (F.lit(a), F.col(a))]).alias("actual"))
    return (
        cases.join(actual, "feature_id", "left")
        .select("path", "layer", "layer_name", "case_index", F.explode("expected").alias("attribute", "expected"), "actual")
        .select(
            "path", "layer", "layer_name", "case_index", "attribute", "expected",
            F.coalesce(F.try_element_at("actual", F.col("attribute")), F.lit("")).alias("actual"),
            F.col("actual").isNotNull().alias("ran"),
        )
        .withColumn("passed", F.coalesce(F.col("ran") & (F.col("expected") == F.col("actual")), F.lit(False)))
        .drop("ran")
    )


def changed_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a contribution: run only the entries that differ from the previous snapshot, write the
    features of those that succeed and report each one's result in words."""
    manifests = read_table(spark, data_dir, "manifests")
    keys = ["path", "layer", "layer_name"]
    # as one struct, keys with a null name match each other
    key = F.struct(*keys).alias("key")
    changed = cut_lineage(cat.changed_entries(manifests).select(key, "change"))

    cases = acceptance_of(_named_entries(manifests).withColumn("key", key).join(changed, "key", "left_semi"))
    broken = cases.filter(~F.col("passed")).select(key).distinct().withColumn("broken", F.lit(True))
    status = run_status(spark, data_dir).select(key, "features", "verdict").dropDuplicates(["key"])
    result = (
        F.when((F.col("verdict") == "failed") | F.col("broken"), "Failed")
        .when(F.col("verdict") == "no features", "No features")
        .when(F.col("verdict") == "skipped", "Skipped")
        .when(F.col("verdict") == "source problem", "Missing conform object")
        .otherwise(F.concat(F.format_number("features", 0), F.lit(" features")))
    )
    report = cut_lineage(changed.join(status, "key", "left").join(broken, "key", "left").select(
        "key.*", "change", "features", result.alias("result")))

    passed = report.filter(F.col("result").rlike("^[0-9]")).select(key)
    runnable = cat.runnable_entries(manifests).withColumn("key", key).join(passed, "key", "left_semi")
    rows = conform_features(read_table(spark, data_dir, "source_features"), cut_lineage(conform_specs(runnable)))
    write_geojson_points(rows, scratch_dir(spark, "changed"), ["source_path", "layer_name"])
    return report


# ---------------------------------------------------------------- collections and reports

def write_geojson_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed addresses as one FeatureCollection file per source, read back."""
    rows = conformed_addresses(spark, data_dir)
    out = scratch_dir(spark, "feature-collections")
    geojson.write_geojson_collections(rows, out, by="source_path", order="feature_id")
    properties = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("lon", "lat"))
    return geojson.read_geojson_collections(spark, out, properties).select(*CONFORM_COLUMNS)


#: The deepest zoom level of the map, and the latitude where its square world ends.
MAX_ZOOM = 14
MAP_LATITUDE = 85.05112878


def tile_counts(rows: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Rows and distinct sources per web-map tile at every zoom level up to ``max_zoom``.

    Rows are counted once, by source and deepest tile; a tile's parents follow from its number."""
    inside = rows.filter(F.col("lon").between(-180, 180) & F.col("lat").between(-MAP_LATITUDE, MAP_LATITUDE))
    size, lat = 2 ** max_zoom, F.radians("lat")
    across = (F.col("lon") + 180) / 360 * size
    down = (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2 * size

    def tile(position):
        return F.greatest(F.lit(0), F.least(F.lit(size - 1), F.floor(position))).cast("int")

    deepest = inside.groupBy(tile(across).alias("tx"), tile(down).alias("ty"), "source_path").agg(F.count("*").alias("n"))
    levels = deepest.withColumn("z", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = F.pow(F.lit(2), max_zoom - F.col("z"))
    per_source = levels.groupBy("z", F.floor(F.col("tx") / up).cast("int").alias("x"),
                                F.floor(F.col("ty") / up).cast("int").alias("y"), "source_path").agg(F.sum("n").alias("n"))
    return per_source.groupBy("z", "x", "y").agg(F.sum("n").alias("addresses"), F.count("*").alias("sources"))


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected addresses per web-map tile, the data behind the tiled world map."""
    return tile_counts(conformed_addresses(spark, data_dir).select("source_path", "lon", "lat"))


def _collection_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows tagged with their manifest's country and state. Only runnable entries
    (parsable, valid, with a conform, not skipped) produce conformed rows, so every entry that
    yields rows here is one whose run succeeded."""
    manifests = read_table(spark, data_dir, "manifests")
    regions = cat.parse_manifests(manifests).filter(F.col("doc").isNotNull()).select(
        F.col("path").alias("source_path"),
        F.try_variant_get("doc", "$.coverage.country", "string").alias("country"),
        F.try_variant_get("doc", "$.coverage.state", "string").alias("state"),
    ).dropDuplicates(["source_path"])
    rows = conformed_addresses(spark, data_dir).join(regions, ["source_path"], "left")
    return rows.select("country", "state", "source_path", "layer_name", "feature_id", "number", "street",
                       "unit", "city", "postcode", "accuracy", "lon", "lat")


def build_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows of successful entries, tagged with the manifest's country and state and
    written as one collection folder per (country, state). Entries left out (failed rules,
    skipped, or without a conform) are listed in a report folder beside the collections.
    Returns the collections as read back."""
    out = scratch_dir(spark, "collections")
    rows = _collection_rows(spark, data_dir)
    # rebalanced so that a region has as many files as its size asks for
    rows.hint("rebalance", "country", "state").write.mode("overwrite").partitionBy("country", "state").parquet(os.path.join(out, "collections"))
    status = cat.entry_status(read_table(spark, data_dir, "manifests"))
    left_out = status.filter(F.col("failed") | F.col("skip") | ~F.col("has_conform")).select(
        "path", "layer", "layer_name",
        F.when(F.col("failed"), "failed").when(F.col("skip"), "skipped").otherwise("source problem").alias("reason"))
    left_out.write.mode("overwrite").parquet(os.path.join(out, "left_out"))
    back = spark.read.schema(rows.schema).parquet(os.path.join(out, "collections"))
    return back.select("country", "state", "source_path", "layer_name", "feature_id", "number", "street",
                       "unit", "city", "postcode", "accuracy", "lon", "lat")


KNOWN_COUNTRIES = ("xa", "xb", "xc", "xd", "xe", "xf")


def split_by_region(spark: SparkSession, data_dir: str, known: tuple[str, ...] = KNOWN_COUNTRIES) -> DataFrame:
    """Write collection rows as one folder per known country; rows of other countries are
    dropped and counted. Returns one count row per country written, plus a null-country row
    for the dropped ones."""
    out = scratch_dir(spark, "by_country")
    rows = _collection_rows(spark, data_dir)
    is_known = F.coalesce(F.col("country").isin(*known), F.lit(False))
    # the dropped rows are counted while the known ones are written: one pass over the data
    dropped = Observation("dropped_regions")
    tagged = rows.withColumn("_known", is_known).observe(dropped, F.count_if(~F.col("_known")).alias("rows"))
    tagged.filter("_known").drop("_known").hint("rebalance", "country").write.mode("overwrite").partitionBy("country").parquet(out)
    written = spark.read.schema(rows.schema).parquet(out).groupBy("country").agg(F.count("*").alias("rows"))
    n_dropped = int(dropped.get["rows"] or 0)
    lost = spark.createDataFrame([(None, n_dropped)] if n_dropped else [], "country string, rows long")
    return written.unionByName(lost)


def conflate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among duplicate addresses (equal lower-cased number, street, unit, city, region and
    postcode, with number and street present) keep the most accurate: smallest accuracy, then
    source_path, id and feature_id. Reports group size and distinct sources."""
    rows = conformed_addresses(spark, data_dir).filter((F.col("number") != "") & (F.col("street") != ""))
    keys = [F.lower(F.col(c)).alias(f"_k_{c}") for c in ("number", "street", "unit", "city", "region", "postcode")]
    keyed = rows.select(*keys, "feature_id", "source_path", "accuracy", "id")
    kcols = [f"_k_{c}" for c in ("number", "street", "unit", "city", "region", "postcode")]
    order = F.struct("accuracy", "source_path", "id", "feature_id")
    return keyed.groupBy(*kcols).agg(
        F.min_by(F.struct("feature_id", "source_path"), order).alias("w"),
        F.count("*").alias("group_size"),
        F.count_distinct("source_path").alias("sources"),
    ).select(F.col("w.feature_id").alias("feature_id"), F.col("w.source_path").alias("source_path"),
             "group_size", "sources")


def sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed addresses written in (postcode, street, feature_id) order: range-partitioned,
    sorted within partitions, so files follow one another in key order. Each row's 1-based
    rank comes from its position inside its file plus the sizes of all earlier files, so no
    step ever gathers the rows into one partition."""
    order = ["postcode", "street", "feature_id"]
    rows = conformed_addresses(spark, data_dir).select("feature_id", "postcode", "street", "number")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    out = scratch_dir(spark, "sorted_export")
    ordered.withColumn("_pos", F.monotonically_increasing_id()).write.mode("overwrite").parquet(out)
    return ranked_by_position(spark.read.parquet(out)).select("rank", "feature_id", "postcode", "street", "number")


def ranked_by_position(df: DataFrame) -> DataFrame:
    """Turn a stored ``_pos`` (partition index in the high bits, row index in the low 33 bits,
    as ``monotonically_increasing_id`` assigns them) into a dense 1-based ``rank``."""
    from pyspark.sql import Window

    part = F.shiftright(F.col("_pos"), 33)
    idx = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    counts = df.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (
        df.withColumn("_part", part).withColumn("_idx", idx)
        .join(F.broadcast(offsets), "_part")
        .withColumn("rank", (F.col("_offset") + F.col("_idx") + 1).cast("long"))
        .drop("_part", "_idx", "_offset", "_pos")
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows, distinct features, conformed rows and how many of them have a number,
    a street and coordinates."""
    features = read_table(spark, data_dir, "source_features")
    raw = features.groupBy("source_path").agg(
        F.count("*").alias("rows"), F.count_distinct("feature_id").alias("features"))
    conf = conformed_addresses(spark, data_dir).groupBy("source_path").agg(
        F.count("*").alias("conformed"),
        F.count_if(F.col("number") != "").alias("with_number"),
        F.count_if(F.col("street") != "").alias("with_street"),
        F.count_if(F.col("lon").isNotNull() & F.col("lat").isNotNull()).alias("with_xy"),
    )
    out = raw.join(conf, "source_path", "left")
    z = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("conformed", "with_number", "with_street", "with_xy")]
    return out.select("source_path", F.col("rows").cast("long"), F.col("features").cast("long"), *z).withColumn(
        "pct_xy", F.when(F.col("conformed") > 0, F.col("with_xy") / F.col("conformed") * 100.0))
