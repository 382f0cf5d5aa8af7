"""Normalised address register jobs: versioned units, house numbers and bilingual streets.

The register is a snowflake: ``unit_versions`` (versioned in effective and registration time)
point to ``house_numbers``, which point to ``streets`` by a composite (municipality, street)
code. Jobs take ``(spark, data_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrforge.functions.geometry import degrees_to_dms, dms_to_degrees as dms_text_to_degrees
from addrforge.functions.geometry import lonlat_to_mercator, mercator_to_pixels, wkt_point
from addrforge.functions.projections import with_degrees
from addrforge.functions.text import null_if_in, strip
from addrforge.operators.cleaning import flatten_nested, pivot_designators
from addrforge.operators.hulls import convex_areas
from addrforge.operators.joins import snapshot_as_of
from addrforge.operators.windows import keep_first
from addrforge.session import scratch_dir
from addrforge.tables import read_table

SNAPSHOT_AT = "2024-01-01 00:00:00"
SAMPLE_UNITS = 1000
# Placeholder house numbers that mean "no number".
NUMBER_PLACEHOLDERS = ["0", "n/a"]


def _versions(spark, data_dir) -> DataFrame:
    """Unit versions with exact repeats removed ((unit_id, valid_from) identifies a version)."""
    return read_table(spark, data_dir, "unit_versions").dropDuplicates(["unit_id", "valid_from"])


def distinct_streets(streets: DataFrame) -> DataFrame:
    """Streets, one row per (municipality_code, street_code)."""
    return streets.dropDuplicates(["municipality_code", "street_code"])


def _streets(spark, data_dir) -> DataFrame:
    return distinct_streets(read_table(spark, data_dir, "streets"))


def house_number(c: Column | str) -> Column:
    """The house number with placeholders ('0', 'n/a', blank) as null."""
    return null_if_in(c if isinstance(c, Column) else F.col(c), NUMBER_PLACEHOLDERS)


def compose_unit(floor: Column, door: Column) -> Column:
    """Floor and door, stripped, the non-empty ones joined by a space; null when both empty."""
    parts = F.filter(F.array(strip(floor), strip(door)), lambda p: p.isNotNull() & (p != ""))
    return F.when(F.size(parts) > 0, F.array_join(parts, " "))


def snapshot_addresses_of(versions: DataFrame, houses: DataFrame, streets: DataFrame, at: str) -> DataFrame:
    """Flat addresses of the units active at ``at``: the as-of filter runs first, then the
    units are denormalised through houses and streets (missing links keep the row)."""
    active = snapshot_as_of(versions, at)
    latest = keep_first(active, ["unit_id"], [-F.unix_micros("valid_from")])
    pt = wkt_point(F.col("point_wkt"))
    house = houses.select(
        "house_id", house_number("number_text").alias("number"), "postcode", "place_name",
        "municipality_code", "street_code", pt["x"].alias("lon"), pt["y"].alias("lat"))
    street = streets.select("municipality_code", "street_code", F.col("name").alias("street"))
    joined = latest.select("unit_id", "house_id", "floor", "door").join(house, "house_id", "left")
    joined = joined.join(street, ["municipality_code", "street_code"], "left")
    return joined.select(
        "unit_id", "house_id", "number", "street", compose_unit(F.col("floor"), F.col("door")).alias("unit"),
        "postcode", "place_name", "lon", "lat")


def enrich_units(units: DataFrame, houses: DataFrame, streets: DataFrame) -> DataFrame:
    """Unit rows with their house number (placeholders as null) and street name; a missing
    house or street keeps the row with nulls. Works on streams too (stream-static joins)."""
    house = houses.select("house_id", house_number("number_text").alias("number"),
                          "municipality_code", "street_code")
    street = streets.select("municipality_code", "street_code", F.col("name").alias("street"))
    joined = units.select("unit_id", "house_id", "valid_from", "floor", "door").join(house, "house_id", "left")
    joined = joined.join(street, ["municipality_code", "street_code"], "left")
    return joined.select("unit_id", "house_id", "valid_from", "floor", "door", "number", "street")


def register_snapshot_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit register as flat addresses as of one instant, written as a table and returned
    as read back."""
    flat = snapshot_addresses_of(_versions(spark, data_dir), read_table(spark, data_dir, "house_numbers"),
                                 _streets(spark, data_dir), SNAPSHOT_AT)
    out = scratch_dir(spark, "snapshot_addresses")
    flat.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def register_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_UNITS) -> DataFrame:
    """A small consistent sample: the n smallest unit ids, then only the houses and streets
    they reach (semi joins hop by hop). The three tables are written; the entity list is
    returned."""
    versions = read_table(spark, data_dir, "unit_versions")
    units = versions.select("unit_id").distinct().orderBy("unit_id").limit(n)
    unit_rows = versions.join(F.broadcast(units), "unit_id", "left_semi")
    houses = read_table(spark, data_dir, "house_numbers").join(
        unit_rows.select("house_id").distinct(), "house_id", "left_semi")
    streets = read_table(spark, data_dir, "streets").join(
        houses.select("municipality_code", "street_code").distinct(), ["municipality_code", "street_code"], "left_semi")
    out = scratch_dir(spark, "register_sample")
    unit_rows.write.mode("overwrite").parquet(os.path.join(out, "unit_versions"))
    houses.write.mode("overwrite").parquet(os.path.join(out, "house_numbers"))
    streets.write.mode("overwrite").parquet(os.path.join(out, "streets"))
    u = spark.read.parquet(os.path.join(out, "unit_versions")).select(
        F.lit("unit").alias("kind"), F.col("unit_id").alias("entity_key"))
    h = spark.read.parquet(os.path.join(out, "house_numbers")).select(
        F.lit("house").alias("kind"), F.col("house_id").alias("entity_key"))
    s = spark.read.parquet(os.path.join(out, "streets")).select(
        F.lit("street").alias("kind"),
        F.concat_ws("/", "municipality_code", "street_code").alias("entity_key"))
    return u.unionByName(h).unionByName(s).distinct()


def latest_unit_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One version per unit: the one with the greatest valid_from."""
    v = read_table(spark, data_dir, "unit_versions").select(
        "unit_id", "house_id", "floor", "door", "status", "valid_from", "valid_to")
    return keep_first(v, ["unit_id"], [-F.unix_micros("valid_from")]).select(
        "unit_id", "house_id", "floor", "door", "status", "valid_from", "valid_to")


def enrich_house_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """House numbers with street name and type from the composite-code street lookup."""
    streets = _streets(spark, data_dir).select(
        "municipality_code", "street_code", F.col("name").alias("street_name"), "type_en")
    houses = read_table(spark, data_dir, "house_numbers").select("house_id", "municipality_code", "street_code")
    return houses.join(streets, ["municipality_code", "street_code"], "left").select(
        "house_id", "street_name", "type_en")


def assemble_register(houses: DataFrame, streets: DataFrame) -> DataFrame:
    """A flat address list from houses located in national grids: written as CSV with a header, and
    returned as read back. ``houses`` has ``srs``, ``easting`` and ``northing`` beside the register's
    columns; a house without them, or in an unknown grid, has no degrees but stays in the list."""
    spark = houses.sparkSession
    names = distinct_streets(streets).select("municipality_code", "street_code", F.col("name").alias("street"))
    flat = with_degrees(houses, F.col("srs"), F.col("easting"), F.col("northing")).join(
        names, ["municipality_code", "street_code"], "left").select(
        "house_id", house_number("number_text").alias("number"), "street", F.col("place_name").alias("city"), "postcode", "lon", "lat")
    out = scratch_dir(spark, "grid-register")
    flat.write.csv(out, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return spark.read.schema(flat.schema).csv(out, header=True, escape='"', multiLine=True)


def postcode_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The convex area of each postcode's address points, with the numbers of its addresses and points."""
    houses = read_table(spark, data_dir, "house_numbers").select("postcode", wkt_point("point_wkt").alias("p"))
    counts = houses.groupBy("postcode").agg(F.count("*").alias("addresses"), F.count("p").alias("located"))
    areas = convex_areas(houses.select("postcode", "p.x", "p.y"), "postcode").withColumnRenamed("postcode", "of")
    none = F.array().cast("array<struct<x:double,y:double>>")
    return counts.join(areas, F.col("postcode").eqNullSafe(F.col("of")), "left").select(
        "postcode", "addresses", "located", F.coalesce("corners", none).alias("corners"), F.coalesce("area", F.lit(0.0)).alias("area"))


def street_labels(streets: DataFrame) -> DataFrame:
    """English (name then type) and French (type then name) labels and the row's label."""
    english = F.concat_ws(" ", "name", "type_en")
    french = F.concat_ws(" ", F.col("type_fr"), F.coalesce("name_alt", "name"))
    labelled = streets.select("municipality_code", "street_code", "language",
                              english.alias("english"), french.alias("french"))
    label = (
        F.when(F.col("language") == "en", F.col("english"))
        .when(F.col("language") == "fr", F.col("french"))
        .when(F.col("language") == "both",
              F.when(F.col("english") == F.col("french"), F.col("english"))
              .otherwise(F.concat_ws(", ", "english", "french")))
    )
    return labelled.select("municipality_code", "street_code", "english", "french", label.alias("label"))


def bilingual_street_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street labels in English and French word order, and a bilingual label per street."""
    return street_labels(read_table(spark, data_dir, "streets"))


def merge_language_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The English and second-language editions of the street register merged by code."""
    streets = read_table(spark, data_dir, "streets")
    en = streets.select("municipality_code", "street_code", F.col("name").alias("name_en"))
    alt = streets.filter(F.col("name_alt").isNotNull()).select("municipality_code", "street_code", "name_alt")
    return en.join(alt, ["municipality_code", "street_code"], "full_outer").select(
        "municipality_code", "street_code", "name_en", "name_alt")


def house_number_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """House numbers with placeholder values turned into nulls."""
    return read_table(spark, data_dir, "house_numbers").select("house_id", house_number("number_text").alias("number"))


def parse_point_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """WKT point text to coordinates; anything but a point gives nulls."""
    pt = wkt_point(F.col("point_wkt"))
    return read_table(spark, data_dir, "house_numbers").select("house_id", pt["x"].alias("x"), pt["y"].alias("y"))


def register_sample_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct units effective (and registered) at each 1 January from 2019 to 2026, by
    status; empty combinations are omitted."""
    instants = [f"{y}-01-01 00:00:00" for y in range(2019, 2027)]
    v = read_table(spark, data_dir, "unit_versions").filter(F.col("registered_to").isNull())
    at = F.explode(F.array(*[F.lit(i).cast("timestamp") for i in instants])).alias("as_of")
    expanded = v.select("unit_id", "status", "valid_from", "valid_to", at)
    live = expanded.filter((F.col("valid_from") <= F.col("as_of"))
                           & (F.col("valid_to").isNull() | (F.col("as_of") < F.col("valid_to"))))
    return live.groupBy("as_of", "status").agg(F.count_distinct("unit_id").alias("units"))


def pivot_unit_designators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designator lists per unit version, (house, floor, door, door upper-cased), pivoted into
    house, floor and door columns where the last of each type wins."""
    versions = _versions(spark, data_dir).select("unit_id", "valid_from", "house_id", "floor", "door")
    houses = read_table(spark, data_dir, "house_numbers").select("house_id", "number_text")
    joined = versions.join(houses, "house_id", "left")
    pairs = F.array(
        F.struct(F.lit("house").alias("type"), F.col("number_text").alias("value")),
        F.struct(F.lit("floor").alias("type"), F.col("floor").alias("value")),
        F.struct(F.lit("door").alias("type"), F.col("door").alias("value")),
        F.struct(F.lit("door").alias("type"), F.upper("door").alias("value")),
    )
    listed = joined.select("unit_id", "valid_from", F.filter(pairs, lambda p: p["value"].isNotNull()).alias("designators"))
    return pivot_designators(listed, "designators", {"house": "house", "floor": "floor", "door": "door"}).select(
        "unit_id", "valid_from", "house", "floor", "door")


def split_by_gazetteer_of(texts: DataFrame, key: str, text: str, names: DataFrame) -> DataFrame:
    """Separate street and locality in combined text: the locality is the longest known name
    equal (case-insensitively) to a whole-word suffix that leaves a non-empty prefix.

    Each text is exploded into its word suffixes and equi-joined to the (broadcast, size
    checked) gazetteer, instead of matching one large alternation pattern per row."""
    words = F.split(F.col(text), " ")
    suffixes = texts.select(
        key, text,
        F.posexplode(F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))),
                                 lambda w, i: F.array_join(F.slice(words, i + 2, F.size(words)), " "))).alias("i", "suffix"),
    )
    gaz = names.select(F.lower("name").alias("_low"), F.col("name").alias("locality")).groupBy("_low").agg(
        F.min("locality").alias("locality"))
    hits = suffixes.withColumn("_low", F.lower("suffix")).join(gaz, ["_low"], "inner")
    best = hits.groupBy(key).agg(F.max_by(F.struct("i", "locality"), F.length("suffix")).alias("b"))
    out = texts.join(best, key, "left")
    prefix = F.array_join(F.slice(F.split(F.col(text), " "), 1, F.col("b.i") + 1), " ")
    return out.select(
        key,
        F.when(F.col("b").isNotNull(), strip(prefix)).otherwise(F.col(text)).alias("street"),
        F.col("b.locality").alias("locality"),
    )


def split_by_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street and locality separated in 'street name + place' text using known localities."""
    houses = read_table(spark, data_dir, "house_numbers")
    streets = _streets(spark, data_dir).select("municipality_code", "street_code", "name")
    texts = houses.join(streets, ["municipality_code", "street_code"], "inner").select(
        "house_id", F.concat_ws(" ", "name", "place_name").alias("text"))
    names = read_table(spark, data_dir, "localities").select("name").distinct()
    return split_by_gazetteer_of(texts, "house_id", "text", names)


def flatten_language_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets as nested bilingual records (codes, an English and a French subtree) flattened
    into leaf columns: leaves under a language subtree get that language's prefix, neutral
    leaves keep their names."""
    streets = read_table(spark, data_dir, "streets")
    nested = streets.select(
        F.struct("municipality_code", "street_code").alias("code"),
        F.struct(F.struct(F.col("name"), F.col("type_en").alias("type")).alias("street")).alias("english"),
        F.struct(F.struct(F.coalesce("name_alt", "name").alias("name"), F.col("type_fr").alias("type")).alias("street"))
        .alias("french"),
        "language",
    )
    return flatten_nested(nested, {"english": "en_", "french": "fr_"})


def web_mercator_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """House points in spherical web Mercator metres and world pixels at zoom 19."""
    pt = wkt_point(F.col("point_wkt"))
    pts = read_table(spark, data_dir, "house_numbers").select("house_id", pt["x"].alias("lon"), pt["y"].alias("lat")) \
        .filter(F.col("lon").isNotNull())
    mx, my = lonlat_to_mercator(F.col("lon"), F.col("lat"))
    staged = pts.select("house_id", mx.alias("mx"), my.alias("my"))
    px, py = mercator_to_pixels(F.col("mx"), F.col("my"), 19)
    return staged.select("house_id", "mx", "my", px.alias("px"), py.alias("py"))


def dms_to_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """House points written as degree-minute-second text (N/S, L/O hemispheres) and read back
    to signed decimal degrees."""
    pt = wkt_point(F.col("point_wkt"))
    pts = read_table(spark, data_dir, "house_numbers").select("house_id", pt["x"].alias("lon"), pt["y"].alias("lat")) \
        .filter(F.col("lon").isNotNull())
    texts = pts.select("house_id", degrees_to_dms(F.col("lon"), "L", "O").alias("lon_dms"),
                       degrees_to_dms(F.col("lat"), "N", "S").alias("lat_dms"))
    return texts.select("house_id", dms_text_to_degrees("lon_dms").alias("lon"), dms_text_to_degrees("lat_dms").alias("lat"))



# ---------------------------------------------------------------- reference SQL (DuckDB)

HOUSE_NUMBER_SENTINELS_SQL = """
WITH s AS (SELECT house_id, regexp_replace(number_text, '^\\s+|\\s+$', '', 'g') AS n FROM house_numbers)
SELECT house_id, CASE WHEN n = '' OR lower(n) IN ('0', 'n/a') THEN NULL ELSE n END AS number FROM s
"""

ENRICH_HOUSE_STREETS_SQL = """
WITH s AS (SELECT DISTINCT ON (municipality_code, street_code) * FROM streets)
SELECT h.house_id, s.name AS street_name, s.type_en
FROM house_numbers h LEFT JOIN s USING (municipality_code, street_code)
"""

BILINGUAL_STREET_LABELS_SQL = """
WITH l AS (
  SELECT municipality_code, street_code, language,
         concat_ws(' ', name, type_en) AS english,
         concat_ws(' ', type_fr, coalesce(name_alt, name)) AS french
  FROM streets
)
SELECT municipality_code, street_code, english, french,
       CASE language WHEN 'en' THEN english WHEN 'fr' THEN french
                     WHEN 'both' THEN CASE WHEN english = french THEN english ELSE english || ', ' || french END
       END AS label
FROM l
"""

MERGE_LANGUAGE_EDITIONS_SQL = """
SELECT coalesce(e.municipality_code, a.municipality_code) AS municipality_code,
       coalesce(e.street_code, a.street_code) AS street_code, e.name AS name_en, a.name_alt
FROM (SELECT municipality_code, street_code, name FROM streets) e
FULL OUTER JOIN (SELECT municipality_code, street_code, name_alt FROM streets WHERE name_alt IS NOT NULL) a
  ON e.municipality_code = a.municipality_code AND e.street_code = a.street_code
"""

LATEST_UNIT_VERSIONS_SQL = """
SELECT DISTINCT ON (unit_id) unit_id, house_id, floor, door, status, valid_from, valid_to
FROM unit_versions ORDER BY unit_id, valid_from DESC
"""

REGISTER_SAMPLE_BY_DATE_SQL = """
WITH t AS (SELECT make_timestamp(y, 1, 1, 0, 0, 0) AS as_of FROM range(2019, 2027) r(y))
SELECT t.as_of, v.status, count(DISTINCT v.unit_id) AS units
FROM t JOIN unit_versions v
  ON v.valid_from <= t.as_of AND (v.valid_to IS NULL OR t.as_of < v.valid_to) AND v.registered_to IS NULL
GROUP BY t.as_of, v.status
"""

PARSE_POINT_TEXT_SQL = """
WITH m AS (
  SELECT house_id, regexp_extract(point_wkt,
    '^\\s*[Pp][Oo][Ii][Nn][Tt]\\s*\\(\\s*([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s+([+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\s*\\)\\s*$',
    ['x', 'y']) AS p
  FROM house_numbers
)
SELECT house_id, CAST(nullif(p.x, '') AS DOUBLE) AS x, CAST(nullif(p.y, '') AS DOUBLE) AS y FROM m
"""

WEB_MERCATOR_POINTS_SQL = """
WITH p AS (""" + PARSE_POINT_TEXT_SQL + """), m AS (
  SELECT house_id, 6378137.0 * radians(x) AS mx, 6378137.0 * ln(tan(pi() / 4 + radians(y) / 2)) AS my
  FROM p WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT house_id, mx, my, (mx + pi() * 6378137.0) / (2 * pi() * 6378137.0) * 256 * 2 ^ 19 AS px,
       (pi() * 6378137.0 - my) / (2 * pi() * 6378137.0) * 256 * 2 ^ 19 AS py
FROM m
"""

PIVOT_UNIT_DESIGNATORS_SQL = """
WITH v AS (SELECT DISTINCT ON (unit_id, valid_from) * FROM unit_versions),
j AS (SELECT v.unit_id, v.valid_from, h.number_text, v.floor, v.door FROM v LEFT JOIN house_numbers h USING (house_id))
SELECT unit_id, valid_from, number_text AS house, floor, coalesce(upper(door), door) AS door FROM j
"""

COUNTY_NAME_MATCH_SQL = """
WITH g AS (SELECT DISTINCT region_code, county_name, county_fips FROM localities),
norm AS (
  SELECT region_code, county_fips,
         trim(replace(replace(replace(regexp_replace(lower(county_name), ' (county|parish|municipality)$', ''),
                                      'st.', 'saint'), '-', ' '), 'ñ', 'n')) AS n
  FROM g
), f AS (
  SELECT locality_code, region_code,
         trim(replace(replace(replace(regexp_replace(lower(upper(municipality_name) || ' COUNTY'), ' (county|parish|municipality)$', ''),
                                      'st.', 'saint'), '-', ' '), 'ñ', 'n')) AS n
  FROM localities
)
SELECT f.locality_code, min(norm.county_fips) AS fips, count(DISTINCT norm.county_fips) AS matches
FROM f LEFT JOIN norm ON f.region_code = norm.region_code AND f.n = norm.n
GROUP BY f.locality_code
"""
