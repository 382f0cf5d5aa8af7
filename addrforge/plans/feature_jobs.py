"""Jobs over raw delivered features (``source_features``): cleaning, validity checks, field
profiling, de-duplication, conform suggestion and reprojection.

``props`` holds each feature's raw attributes under the source's own field names. Copies of a
delivered page repeat rows exactly, so jobs that report per feature de-duplicate on
``feature_id`` after projecting to the narrow columns they need. Jobs take
``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrforge.functions.geometry import mercator_to_lonlat, wkt_geometry
from addrforge.functions.geometry import all_finite
from addrforge.functions.text import clean, conscription_number, number_range, strip, zero_pad
from addrforge.operators.cleaning import harmonize_names, normalized_field_name
from addrforge.operators.cleaning import require_fields as require_values
from addrforge.operators.cleaning import scrub_pair, swap_when_misplaced
from addrforge.operators.windows import keep_first
from addrforge.session import scratch_dir, spread
from addrforge.sources.csv_sink import read_csv, write_csv
from addrforge.tables import read_table

STATEWIDE_SOURCE = "sources/xa/r01/statewide.json"
# Inclusive (lon_min, lat_min, lon_max, lat_max) of the statewide source's area.
STATEWIDE_BOX = (-10.0, 40.0, -2.0, 48.0)


def _features(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "source_features")


def _with_key(spark, data_dir, key: str) -> DataFrame:
    return _features(spark, data_dir).filter(F.map_contains_key("props", key))


def _p(name: str) -> Column:
    return F.col("props").getItem(name)


def scrub_coordinates(spark: SparkSession, data_dir: str, source: str = STATEWIDE_SOURCE,
                      box: tuple[float, float, float, float] = STATEWIDE_BOX) -> DataFrame:
    """Statewide coordinates cleaned: rows with a blank X or Y are dropped; pairs outside the
    area, unparseable or both whole numbers are blanked; the rest are kept."""
    rows = _features(spark, data_dir).filter(F.col("source_path") == source).select(
        "feature_id", strip(_p("X")).alias("tx"), strip(_p("Y")).alias("ty"))
    present = rows.filter(F.coalesce(F.col("tx"), F.lit("")) != "").filter(F.coalesce(F.col("ty"), F.lit("")) != "")
    x, y, blanked = scrub_pair(F.col("tx"), F.col("ty"), box)
    return present.select("feature_id", x.alias("x"), y.alias("y"), blanked.alias("blanked")).dropDuplicates(["feature_id"])


def drop_invalid_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features whose WKT is a point or polygon with every coordinate finite, with the
    geometry kind and vertex count; missing, empty, unparseable and NaN geometry is dropped."""
    g = spread(_features(spark, data_dir)).select("feature_id", wkt_geometry(F.col("geom_wkt")).alias("g"))
    verts = F.flatten(F.flatten(F.col("g.parts")))
    return (g.filter(F.col("g").isNotNull())
            .select("feature_id", F.col("g.type").alias("geom_type"), verts.alias("v"))
            .filter(all_finite(F.col("v")))
            .select("feature_id", "geom_type", F.size("v").alias("vertices"))
            .dropDuplicates(["feature_id"]))


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with a house number and street name are kept; others get the first failing
    field as the reason."""
    rows = _with_key(spark, data_dir, "HOUSENUM").select("feature_id", "props")
    checked = require_values(rows, {"HOUSENUM": _p("HOUSENUM"), "STNAME": _p("STNAME")})
    return checked.select("feature_id", "kept", "reason").dropDuplicates(["feature_id"])


def swap_misplaced_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """House number and unit swapped where the number holds unit text and the unit a number."""
    number, unit = swap_when_misplaced(_p("HOUSENUM"), _p("UNIT"))
    return _with_key(spark, data_dir, "HOUSENUM").select(
        "feature_id", number.alias("number"), unit.alias("unit")).dropDuplicates(["feature_id"])


# Normalised raw field names and the standard attribute each one stands for.
FIELD_ALIASES = {
    "fulladdr": "address", "address": "address",
    "housenum": "number", "num": "number",
    "stname": "street", "road": "street",
    "town": "city", "city": "city", "muni": "city", "locality": "city",
    "zip": "postcode", "postcode": "postcode", "plz": "postcode",
    "rid": "id", "id": "id", "objectid": "id", "fid": "id",
    "x": "lon", "y": "lat",
}


def source_fields(features: DataFrame) -> DataFrame:
    """Distinct (source_path, field) over all props keys; pre-aggregated map side, so a source
    holding a third of the rows contributes only its few distinct keys to the shuffle."""
    return features.select("source_path", F.explode(F.map_keys("props")).alias("field")).distinct()


def harmonize_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source's raw field names mapped to standard attribute names through
    punctuation-free, lower-cased aliases."""
    fields = source_fields(_features(spark, data_dir))
    return harmonize_names(fields, "field", FIELD_ALIASES).select("source_path", "field", "normalized", "standard")


#: The fixed header of the spreadsheet export, after the feature's id and source.
EXPORT_FIELDS = ("address", "number", "street", "city", "postcode", "id", "lon", "lat")


def with_standard_fields(features: DataFrame) -> DataFrame:
    """``features`` with one column per standard name: the value of the raw field that stands for it,
    the smallest field name counting where several do; '' for a missing or null value."""
    aliases = F.create_map(*[F.lit(x) for pair in FIELD_ALIASES.items() for x in pair])
    named = F.transform(F.array_sort(F.map_keys("props")), lambda k: F.struct(
        F.try_element_at(aliases, normalized_field_name(k)).alias("standard"), k.alias("field")))
    rows = features.withColumn("_named", named)

    def value(name: str) -> Column:
        field = F.get(F.filter("_named", lambda n: n["standard"] == name), 0)["field"]
        return F.coalesce(F.try_element_at("props", field), F.lit("")).alias(name)

    return rows.select("feature_id", "source_path", *[value(name) for name in EXPORT_FIELDS])


def harmonized_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sources' raw fields under one header, as compressed CSV that spreadsheets open as UTF-8;
    returns the files as read back."""
    rows = with_standard_fields(_features(spark, data_dir)).dropDuplicates(["feature_id"])
    out = scratch_dir(spark, "harmonized-csv")
    write_csv(rows, out, bom=True, compression="gzip")
    back = read_csv(spark, out, rows.columns)
    return back.withColumn("feature_id", F.col("feature_id").cast("long"))


def national_number_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """House numbers as a range or lot ('12-18', 'LOT 7') and in the conscription style ('1024/7b')."""
    n, s, a = (clean(_p(k)) for k in ("NUM", "SUB", "SUFFIX"))
    first, last = F.nullif(n, F.lit("")), F.nullif(s, F.lit(""))
    return _with_key(spark, data_dir, "NUM").select(
        "feature_id",
        F.coalesce(number_range(first, last, lot=last), F.lit("")).alias("range_or_lot"),
        F.coalesce(conscription_number(n, s, a), F.lit("")).alias("conscription"),
    ).dropDuplicates(["feature_id"])


def compose_house_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """House numbers composed from main and sub numbers ('12-3', sub omitted when empty or all
    zeros) and from main number and letter suffix."""
    main, sub, letter = clean(_p("NUM")), clean(_p("SUB")), clean(_p("SUFFIX"))
    main_sub = F.when(main == "", "").when((sub == "") | sub.rlike("^0+$"), main).otherwise(F.concat(main, F.lit("-"), sub))
    with_letter = F.when(main == "", "").otherwise(F.concat(main, letter))
    return _with_key(spark, data_dir, "NUM").select(
        "feature_id", main_sub.alias("main_sub"), with_letter.alias("with_letter")).dropDuplicates(["feature_id"])


def normalize_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric postcodes left-padded with zeros to five digits; nothing is ever truncated."""
    return _with_key(spark, data_dir, "ZIP").select(
        "feature_id", zero_pad(clean(_p("ZIP")), 5).alias("postcode")).dropDuplicates(["feature_id"])


CITY_STATE_ZIP = r"^(.+) ([A-Z]{2})(?: ([0-9]{5}(?:-[0-9]{4})?))?$"


def split_city_state_zip_col(line: Column) -> tuple[Column, Column, Column]:
    """(city, state, zip) from a 'CITY ST ZIP' line after collapsing commas and spaces; all
    null when the line does not have that shape; zip null when absent."""
    collapsed = F.trim(F.regexp_replace(line, r"[, ]+", " "))
    ok = collapsed.rlike(CITY_STATE_ZIP)
    z = F.regexp_extract(collapsed, CITY_STATE_ZIP, 3)
    return (F.when(ok, F.regexp_extract(collapsed, CITY_STATE_ZIP, 1)),
            F.when(ok, F.regexp_extract(collapsed, CITY_STATE_ZIP, 2)),
            F.when(ok & (z != ""), z))


def split_city_state_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, two-letter state and optional ZIP or ZIP+4 split from 'TOWN, XA ZIP' lines."""
    line = F.concat(clean(_p("TOWN")), F.lit(", XA "), clean(_p("ZIP")))
    city, state, z = split_city_state_zip_col(line)
    return _with_key(spark, data_dir, "ZIP").select(
        "feature_id", city.alias("city"), state.alias("state"), z.alias("zip")).dropDuplicates(["feature_id"])


ID_FIELDS = ("RID", "ID", "OBJECTID", "FID")


def dedupe_source_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (source, record id): the most recently edited delivery, ties broken by the
    largest feature_id. Rows without a record id are dropped."""
    rid = strip(F.coalesce(*[F.try_element_at("props", F.lit(k)) for k in ID_FIELDS]))
    rows = _features(spark, data_dir).select("source_path", rid.alias("record_id"), "feature_id", "edited_at") \
        .filter(F.col("record_id").isNotNull() & (F.col("record_id") != ""))
    return keep_first(rows, ["source_path", "record_id"],
                      [-F.unix_micros("edited_at"), -F.col("feature_id")]).select(
        "source_path", "record_id", "feature_id", "edited_at")


def distinct_field_values(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Per source and raw field: the ``limit`` smallest distinct non-null values (binary string
    order) with their rank. The rank filter becomes a per-partition top-k before the shuffle,
    so a field with millions of distinct values never lands whole in one task."""
    values = _features(spark, data_dir).select("source_path", F.explode("props").alias("field", "value")) \
        .filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("source_path", "field").orderBy("value")
    return values.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit).select(
        "source_path", "field", F.col("rank").cast("int"), "value")


def sorted_props_json(props: Column) -> Column:
    """A map as compact JSON with its keys sorted."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(props))))


def field_preview(spark: SparkSession, data_dir: str, slots: int = 3) -> DataFrame:
    """Per source: feature count, sorted field list and the first fully filled features
    (smallest feature ids) as JSON; a source with none gets one slot-0 row."""
    feats = _features(spark, data_dir)
    rows = feats.select("source_path", "feature_id").distinct().groupBy("source_path").agg(
        F.count("*").alias("rows"))
    fields = source_fields(feats).groupBy("source_path").agg(F.array_sort(F.collect_list("field")).alias("fields"))
    full = ~F.exists(F.map_values("props"), lambda v: F.coalesce(strip(v), F.lit("")) == "")
    qualifying = feats.filter(full).select("source_path", "feature_id", sorted_props_json(F.col("props")).alias("props_json")) \
        .dropDuplicates(["source_path", "feature_id"])
    w = Window.partitionBy("source_path").orderBy("feature_id")
    first = qualifying.withColumn("slot", F.row_number().over(w)).filter(F.col("slot") <= slots)
    base = rows.join(fields, "source_path", "left")
    previews = base.join(first, "source_path", "left")
    return previews.select(
        "source_path", F.col("rows").cast("long"), "fields",
        F.coalesce(F.col("slot"), F.lit(0)).cast("int").alias("slot"), "feature_id", "props_json")


def suggest_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed conform per source, told by field names and values.

    A field's name gives its role through the same aliases that harmonize names; among several
    fields of one role, the one filled most often is taken. Where no name tells the postcode, a
    field of which nine tenths of the values are five digits is proposed."""
    filled = _features(spark, data_dir).select("source_path", F.explode("props").alias("field", "value")).filter(F.trim("value") != "")
    profile = filled.groupBy("source_path", "field").agg(
        F.count("*").alias("filled"), F.avg(F.col("value").rlike(r"^\s*[0-9]{5}\s*$").cast("int")).alias("five_digits"))
    named = harmonize_names(profile, "field", FIELD_ALIASES)
    by_value = F.when(F.col("five_digits") >= 0.9, "postcode")
    roles = named.withColumn("role", F.coalesce("standard", by_value)).filter(F.col("role").isin("address", "number", "street", "city", "postcode"))
    best = roles.groupBy("source_path").pivot("role", ["address", "number", "street", "city", "postcode"]).agg(
        F.max_by("field", F.struct(F.col("standard").isNotNull(), "filled", "field")))
    whole = lambda function: F.when(F.col("address").isNotNull(), F.struct(F.lit(function).alias("function"), F.col("address").alias("field")))
    # a one-line address is split by rule where number and street have no fields of their own
    conform = F.to_json(F.struct(
        F.lit("geojson").alias("format"), F.parse_json(F.coalesce(F.when(F.col("number").isNotNull(), F.to_json(F.array("number"))), F.to_json(whole("prefixed_number")))).alias("number"),
        F.parse_json(F.coalesce(F.when(F.col("street").isNotNull(), F.to_json(F.array("street"))), F.to_json(whole("postfixed_street")))).alias("street"),
        "city", "postcode"))
    return best.select("source_path", "number", "street", "city", "postcode", conform.alias("conform_json"))


def reproject_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web Mercator (EPSG:3857) point features converted to longitude and latitude;
    null where the point is empty or not numeric."""
    is_point = F.upper(F.ltrim("geom_wkt")).startswith("POINT")
    rows = _features(spark, data_dir).filter((F.col("srs") == "EPSG:3857") & is_point)
    pts = rows.select("feature_id", wkt_geometry(F.col("geom_wkt")).alias("g"))
    v = F.when(F.col("g.type") == "Point", F.get(F.get(F.get(F.col("g.parts"), 0), 0), 0))
    lon, lat = mercator_to_lonlat(v["x"], v["y"])
    return spread(pts).select("feature_id", lon.alias("lon"), lat.alias("lat")).dropDuplicates(["feature_id"])


def split_former_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Former town codes spread into one column per element, as many as the longest list."""
    loc = read_table(spark, data_dir, "localities")
    width = int(loc.agg(F.max(F.size("old_town_codes"))).first()[0] or 0)
    return loc.select("locality_code", *[F.get("old_town_codes", i).alias(f"old_code_{i + 1}") for i in range(width)])


def first_former_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first item of the pipe-joined former-code cell ('' for an empty cell)."""
    cell = F.array_join(F.coalesce("old_town_codes", F.array().cast("array<string>")), "|")
    return read_table(spark, data_dir, "localities").select("locality_code", F.substring_index(cell, "|", 1).alias("first"))



# ---------------------------------------------------------------- reference SQL (DuckDB)

FIRST_FORMER_CODE_SQL = """
SELECT locality_code, split_part(array_to_string(old_town_codes, '|'), '|', 1) AS first FROM localities
"""

SPLIT_FORMER_CODES_SQL = """
SELECT locality_code, old_town_codes[1] AS old_code_1, old_town_codes[2] AS old_code_2,
       old_town_codes[3] AS old_code_3, old_town_codes[4] AS old_code_4
FROM localities
"""

DEDUPE_SOURCE_RECORDS_SQL = """
WITH r AS (
  SELECT source_path,
         trim(coalesce(props['RID'], props['ID'], props['OBJECTID'], props['FID'])) AS record_id,
         feature_id, edited_at
  FROM source_features
)
SELECT DISTINCT ON (source_path, record_id) source_path, record_id, feature_id, edited_at
FROM r WHERE record_id IS NOT NULL AND record_id <> ''
ORDER BY source_path, record_id, edited_at DESC, feature_id DESC
"""

DISTINCT_FIELD_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT source_path, e.key AS field, e.value AS value
  FROM (SELECT source_path, unnest(map_entries(props)) AS e FROM source_features)
  WHERE e.value IS NOT NULL
), r AS (
  SELECT source_path, field, CAST(row_number() OVER (PARTITION BY source_path, field
         ORDER BY encode(value)) AS INTEGER) AS rank, value FROM v
)
SELECT * FROM r WHERE rank <= 100
"""

HARMONIZE_FIELD_NAMES_SQL = """
WITH f AS (SELECT DISTINCT source_path, unnest(map_keys(props)) AS field FROM source_features),
n AS (SELECT source_path, field, lower(regexp_replace(field, '[^\\p{L}\\p{N}]', '', 'g')) AS normalized FROM f)
SELECT source_path, field, normalized,
       CASE WHEN normalized IN ('fulladdr', 'address') THEN 'address'
            WHEN normalized IN ('housenum', 'num') THEN 'number'
            WHEN normalized IN ('stname', 'road') THEN 'street'
            WHEN normalized IN ('town', 'city', 'muni', 'locality') THEN 'city'
            WHEN normalized IN ('zip', 'postcode', 'plz') THEN 'postcode'
            WHEN normalized IN ('rid', 'id', 'objectid', 'fid') THEN 'id'
            WHEN normalized = 'x' THEN 'lon' WHEN normalized = 'y' THEN 'lat' END AS standard
FROM n
"""

# Python's str.strip() for the SQL below: white space, including the Unicode spaces.
_SQL_STRIP = "regexp_replace({v}, '^[\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{1c}}-\\x{{1f}}\\x0b]+|[\\s\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}\\x{{1c}}-\\x{{1f}}\\x0b]+$', '', 'g')"


def _sql_strip(v: str) -> str:
    return _SQL_STRIP.format(v=v)


SCRUB_COORDINATES_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, {_sql_strip("props['X']")} AS xs, {_sql_strip("props['Y']")} AS ys
  FROM source_features WHERE source_path = 'sources/xa/r01/statewide.json'
), p AS (
  SELECT feature_id,
         CASE WHEN regexp_full_match(xs, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(xs AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(ys, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(ys AS DOUBLE) END AS y
  FROM f WHERE xs IS NOT NULL AND xs <> '' AND ys IS NOT NULL AND ys <> ''
), k AS (
  SELECT feature_id, x, y,
         coalesce(x BETWEEN -10 AND -2 AND y BETWEEN 40 AND 48 AND NOT (x = floor(x) AND y = floor(y)), false) AS ok
  FROM p
)
SELECT feature_id, CASE WHEN ok THEN x END AS x, CASE WHEN ok THEN y END AS y, NOT ok AS blanked FROM k
"""

REQUIRE_FIELDS_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, coalesce({_sql_strip("props['HOUSENUM']")}, '') AS n,
         coalesce({_sql_strip("props['STNAME']")}, '') AS s
  FROM source_features WHERE map_contains(props, 'HOUSENUM')
)
SELECT feature_id, n <> '' AND s <> '' AS kept,
       CASE WHEN n = '' THEN 'HOUSENUM' WHEN s = '' THEN 'STNAME' END AS reason
FROM f
"""

SWAP_MISPLACED_UNIT_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, coalesce({_sql_strip("props['HOUSENUM']")}, '') AS n,
         coalesce({_sql_strip("props['UNIT']")}, '') AS u
  FROM source_features WHERE map_contains(props, 'HOUSENUM')
), s AS (
  SELECT *, n <> '' AND u <> '' AND NOT regexp_matches(n, '^[0-9]') AND regexp_matches(u, '^[0-9]') AS swap FROM f
)
SELECT feature_id, CASE WHEN swap THEN u ELSE n END AS number, CASE WHEN swap THEN n ELSE u END AS unit FROM s
"""

NORMALIZE_POSTCODE_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, coalesce({_sql_strip("props['ZIP']")}, '') AS z
  FROM source_features WHERE map_contains(props, 'ZIP')
)
SELECT feature_id, CASE WHEN regexp_full_match(z, '[0-9]+') AND length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS postcode
FROM f
"""

SPLIT_CITY_STATE_ZIP_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id,
         trim(regexp_replace(coalesce({_sql_strip("props['TOWN']")}, '') || ', XA ' || coalesce({_sql_strip("props['ZIP']")}, ''),
                             '[, ]+', ' ', 'g')) AS line
  FROM source_features WHERE map_contains(props, 'ZIP')
), m AS (
  SELECT feature_id, regexp_extract(line, '^(.*) ([A-Z]{{2}})(?: ([0-9]{{5}}(?:-[0-9]{{4}})?))?$', ['c', 's', 'z']) AS r,
         regexp_full_match(line, '(.*) ([A-Z]{{2}})(?: ([0-9]{{5}}(?:-[0-9]{{4}})?))?') AS ok
  FROM f
)
SELECT feature_id, CASE WHEN ok THEN r.c END AS city, CASE WHEN ok THEN r.s END AS state,
       CASE WHEN ok AND r.z <> '' THEN r.z END AS zip
FROM m
"""

COMPOSE_HOUSE_NUMBER_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, coalesce({_sql_strip("props['NUM']")}, '') AS m,
         coalesce({_sql_strip("props['SUB']")}, '') AS s, coalesce({_sql_strip("props['SUFFIX']")}, '') AS l
  FROM source_features WHERE map_contains(props, 'NUM')
)
SELECT feature_id,
       CASE WHEN m = '' THEN '' WHEN s = '' OR regexp_full_match(s, '0+') THEN m ELSE m || '-' || s END AS main_sub,
       CASE WHEN m = '' THEN '' ELSE m || l END AS with_letter
FROM f
"""

GET_ADDRESS_TOKEN_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, string_split(coalesce({_sql_strip("props['FULL_ADDR']")}, ''), ' ') AS parts
  FROM source_features WHERE map_contains(props, 'FULL_ADDR')
)
SELECT feature_id, coalesce(parts[2], '') AS token, CAST(len(parts) AS INTEGER) AS pieces FROM f
"""

MPH_TO_KPH_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, {_sql_strip("props['NUM']")} AS s
  FROM source_features WHERE map_contains(props, 'NUM')
)
SELECT feature_id,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(CAST(round_even(CAST(s AS DOUBLE) * 1.60934, 0) AS BIGINT) AS VARCHAR) ELSE '' END AS kph
FROM f
"""

FORMAT_JOIN_FIELDS_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id,
         coalesce({_sql_strip("props['NUM']")}, '') AS n, coalesce({_sql_strip("props['SUFFIX']")}, '') AS x,
         coalesce({_sql_strip("props['SUB']")}, '') AS s, coalesce({_sql_strip("props['ROAD']")}, '') AS r,
         coalesce({_sql_strip("props['ROADTYPE']")}, '') AS t, coalesce({_sql_strip("props['LOCALITY']")}, '') AS l,
         coalesce({_sql_strip("props['DISTRICT']")}, '') AS d
  FROM source_features WHERE map_contains(props, 'NUM')
)
SELECT feature_id, n || x || CASE WHEN s <> '' THEN '-' || s ELSE '' END AS number,
       concat_ws(' ', nullif(r, ''), nullif(t, '')) AS street,
       coalesce(nullif(l, ''), nullif(d, ''), '') AS city
FROM f
"""

FIELD_PREVIEW_SQL = f"""
WITH f AS (SELECT DISTINCT source_path, feature_id, props FROM source_features),
r AS (SELECT source_path, count(DISTINCT feature_id) AS n FROM f GROUP BY source_path),
k AS (SELECT source_path, list_sort(list(DISTINCT key)) AS fields
      FROM (SELECT source_path, unnest(map_keys(props)) AS key FROM f) GROUP BY source_path),
q AS (
  SELECT source_path, feature_id, props FROM f
  WHERE NOT coalesce(list_bool_or(list_transform(map_values(props), lambda v: coalesce({_sql_strip("v")}, '') = '')), false)
), d AS (SELECT DISTINCT ON (source_path, feature_id) * FROM q),
s AS (
  SELECT source_path, feature_id,
         CAST(to_json(map_from_entries(list_sort(map_entries(props)))) AS VARCHAR) AS props_json,
         row_number() OVER (PARTITION BY source_path ORDER BY feature_id) AS slot
  FROM d
)
SELECT r.source_path, r.n AS rows, k.fields, CAST(coalesce(s.slot, 0) AS INTEGER) AS slot, s.feature_id, s.props_json
FROM r JOIN k USING (source_path) LEFT JOIN (SELECT * FROM s WHERE slot <= 3) s USING (source_path)
"""

_UNIT_RE2 = "(?is)\\s((?:unit|apartment|apt|suite|ste|building|bldg|lot)\\b.*|#.*)$"

SPLIT_FULL_ADDRESS_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, coalesce({_sql_strip("props['FULL_ADDR']")}, '') AS a
  FROM source_features WHERE map_contains(props, 'FULL_ADDR')
), p AS (
  SELECT feature_id, regexp_extract(a, '^([0-9]+)', 1) AS number,
         {_sql_strip("regexp_replace(a, '^[0-9]+', '')")} AS s1,
         {_sql_strip(f"regexp_extract(a, '{_UNIT_RE2}', 1)")} AS unit
  FROM f
)
SELECT feature_id, number,
       CASE WHEN unit <> '' AND ends_with(s1, unit) THEN {_sql_strip("left(s1, length(s1) - length(unit))")} ELSE s1 END AS street,
       unit
FROM p
"""

AFFIX_CHAIN_STREET_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, coalesce({_sql_strip("props['FULL_ADDR']")}, '') AS a
  FROM source_features WHERE map_contains(props, 'FULL_ADDR')
), p AS (
  SELECT feature_id, a, regexp_extract(a, '^([0-9]+)', 1) AS number,
         {_sql_strip("regexp_replace(a, '^[0-9]+', '')")} AS s1,
         {_sql_strip(f"regexp_extract(a, '{_UNIT_RE2}', 1)")} AS unit
  FROM f
)
SELECT feature_id,
       CASE WHEN number <> '' AND starts_with(a, number) THEN {_sql_strip("substr(a, length(number) + 1)")} ELSE a END AS after_number,
       CASE WHEN unit <> '' AND ends_with(s1, unit) THEN {_sql_strip("left(s1, length(s1) - length(unit))")} ELSE s1 END AS chained_street
FROM p
"""

MAP_STREET_TYPES_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, coalesce({_sql_strip("props['STTYPE']")}, '') AS t,
         upper(coalesce({_sql_strip("geom_wkt")}, '')) AS g
  FROM source_features WHERE map_contains(props, 'STTYPE')
)
SELECT feature_id,
       coalesce(map {{'St': 'Street', 'Ave': 'Avenue', 'Rd': 'Road', 'Ln': 'Lane', 'Dr': 'Drive', 'Ct': 'Court',
                      'Blvd': 'Boulevard', 'Way': 'Way', 'Pl': 'Place', 'Trl': 'Trail'}}[t], '') AS street_type,
       CASE WHEN starts_with(g, 'POINT (') AND g <> 'POINT EMPTY' THEN 1 WHEN starts_with(g, 'POLYGON') THEN 2 ELSE 5 END AS accuracy,
       'xx' AS country
FROM f
"""

REGEXP_FIELDS_SQL = f"""
WITH f AS (
  SELECT DISTINCT feature_id, coalesce({_sql_strip("props['ADDRESS']")}, '') AS a,
         coalesce({_sql_strip("props['PLZ']")}, '') AS z
  FROM source_features WHERE map_contains(props, 'ADDRESS')
)
SELECT feature_id, regexp_extract(a, '^([0-9]+)', 1) AS number,
       regexp_replace(a, '^(?:[0-9]+ )(.*)', '\\1') AS street,
       regexp_replace(z, '^([\\p{{Nd}}]{{3}})([\\p{{Nd}}]{{2}})$', '\\1 \\2') AS postcode
FROM f
"""
