"""GeoJSON writers and readers round-trip conformed points, odd values included."""

import glob
import json
import os
import tempfile

from addrforge.sources import geojson


def test_collections_round_trip(spark):
    rows = [(1, "12", "Main St", None, "Town", None, "S", "01234", "a", 5, 1.5, 2.25),
            (2, "", "", "", "", "", "S", "", "", 1, None, None),
            (3, "7", 'Quote "St"\nline \\ 東', "#2", "Ville", "D", "R", "99999", "z", 3, -0.1234567, 45.0)]
    df = spark.createDataFrame(rows, "feature_id long, number string, street string, unit string, city string, "
                                     "district string, region string, postcode string, id string, accuracy int, "
                                     "lon double, lat double").repartition(2)
    out = os.path.join(tempfile.mkdtemp(prefix="geojson-test-"), "collections")
    geojson.write_geojson_collections(df, out, by="region", order="feature_id")
    files = [open(path, encoding="utf-8").read() for path in glob.glob(f"{out}/*/part-*")]
    assert sorted(len(json.loads(text)["features"]) for text in files) == [1, 2]
    back = geojson.read_geojson_collections(spark, out, ", ".join(
        f"{f.name}: {f.dataType.simpleString()}" for f in df.schema if f.name not in ("lon", "lat"))).select(*df.columns)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
