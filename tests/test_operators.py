"""Operators on small rows built here, odd rows included (nulls, blanks, repeats, degenerate
shapes)."""

from pyspark.sql import functions as F

from addrforge.functions.geometry import decode_delta_rings, rings_to_geometry, xy_rings
from addrforge.operators.cleaning import promote_block_lot, split_comma_address
from addrforge.sources.pages import with_labeled_fields


def test_split_comma_address(spark):
    rows = [("City of Tver, Lenin St, 12, 3",), ("Lenin St, 12",), ("town of  Ely ,, High Rd ",), ("12",), ("",), (None,)]
    got = [r[0] and tuple(r[0]) for r in spark.createDataFrame(rows, "line string").select(split_comma_address(F.col("line"))).collect()]
    assert got == [("Tver", "Lenin St", "12, 3"), (None, "Lenin St", "12"), ("Ely", "High Rd", None), (None, None, "12"), (None, None, None), None]


def test_promote_block_lot(spark):
    rows = [("12", "MZ 4 LT 7"), ("S/N", "Manzana 3 Lote 12"), ("s / n", "lote 5-B"), ("8", "frente a la escuela"),
            ("9", ""), (None, "mz. 2"), ("10", None), ("3", "LOTE 2 esquina"), ("4", "lote")]
    num, notes = promote_block_lot(F.col("n"), F.col("o"))
    got = [tuple(r) for r in spark.createDataFrame(rows, "n string, o string").select(num, notes).collect()]
    assert got == [("12 MZ 4 LT 7", ""), ("Manzana 3 Lote 12", ""), ("lote 5-B", ""), ("8", "frente a la escuela"),
                   ("9", ""), ("mz. 2", ""), ("10", None), ("3", "LOTE 2 esquina"), ("4", "lote")]


def test_labeled_fields(spark):
    # invented page fragments for the test
    page = ("<table><tr class=a><th>Parcel&nbsp;Number</th><td>12-3</td></tr><tr><td>Site Address</td><td>5 MAIN ST<br>  HAVANA IL <br/><br></td></tr>"
            "<tr><th>Owner</th><td>A</td></tr><tr><th>Owner</th><td><b>B</b></td></tr><tr><td>only one</td></tr></table>")
    got = [r["fields"] for r in with_labeled_fields(spark.createDataFrame([(page,), ("<p>None Found</p>",), (None,)], "html string")).collect()]
    assert got == [{"Parcel Number": "12-3", "Site Address": "5 MAIN ST\nHAVANA IL", "Owner": "B"}, None, None]


def test_decode_delta_rings(spark):
    base = 2 ** 26  # the middle of the zoom-19 pixel world: longitude 0, latitude 0
    one = f"<poly>#f00,1,{base},{base},100,0,0,100,-100,0</poly>"
    short = "<poly>#f00,1,5,5,1,1</poly>"
    df = spark.createDataFrame([(one,), (one + short + one,), (short,), ("",), (None,)], "t string")
    got = df.select(decode_delta_rings(F.col("t")).alias("g")).collect()
    g0 = got[0]["g"]
    assert g0["type"] == "Polygon" and len(g0["parts"][0][0]) == 5
    assert abs(g0["parts"][0][0][0]["x"]) < 1e-12 and abs(g0["parts"][0][0][0]["y"]) < 1e-12
    assert got[1]["g"]["type"] == "MultiPolygon" and len(got[1]["g"]["parts"]) == 2
    assert got[2]["g"] is None and got[3]["g"] is None and got[4]["g"] is None


def test_rings_to_geometry_by_winding(spark):
    def ring(*pts):
        return [[float(x), float(y)] for x, y in pts]
    shell_cw = ring((0, 0), (0, 10), (10, 10), (10, 0), (0, 0))
    hole_ccw = ring((2, 2), (4, 2), (4, 4), (2, 4), (2, 2))
    far_cw = ring((20, 0), (20, 5), (25, 5), (25, 0), (20, 0))
    df = spark.createDataFrame([([shell_cw, hole_ccw, far_cw],), ([hole_ccw],), (None,)],
                               "r array<array<array<double>>>")
    got = [r[0] for r in df.select(rings_to_geometry(xy_rings(F.col("r")), 4326)).collect()]
    assert got[0]["type"] == "MultiPolygon" and [len(p) for p in got[0]["parts"]] == [2, 1]
    assert got[1]["type"] == "Polygon" and len(got[1]["parts"]) == 1
    assert got[2] is None


def test_merge_intervals_and_gaps(spark):
    from addrforge.operators.windows import interval_gaps, merge_intervals

    rows = [(0.0, 2.0), (2.0, 3.0), (1.0, 1.5), (5.0, 6.0), (5.0, 5.5), (None, 1.0), (10.0, 10.0), (7.0, 9.0),
            (8.0, 8.5), (0.0, 0.5)]
    df = spark.createDataFrame(rows, "lo double, hi double")
    for buckets in (0, 2, 3, 50):
        merged = merge_intervals(df, "lo", "hi", buckets=buckets)
        got = sorted(tuple(r) for r in merged.collect())
        assert got == [(0, 0.0, 3.0), (1, 5.0, 6.0), (2, 7.0, 9.0), (3, 10.0, 10.0)]
        gaps = sorted(tuple(r) for r in interval_gaps(merged, "lo", "hi").collect())
        assert gaps == [(3.0, 5.0), (6.0, 7.0), (9.0, 10.0)]


def test_merge_intervals_brute_force(spark):
    import random

    from addrforge.operators.windows import merge_intervals

    rnd = random.Random(7)
    rows = []
    for _ in range(400):
        a = rnd.randint(0, 300) / 2
        rows.append((a, a + rnd.choice([0, 0.5, 1, 3])))
    rows += [(42.0, 42.5)] * 50  # one start held by many intervals
    want, cur = [], None
    for a, b in sorted(rows):
        if cur and a <= cur[1]:
            cur[1] = max(cur[1], b)
        else:
            cur = [a, b]
            want.append(cur)
    df = spark.createDataFrame(rows, "lo double, hi double")
    got = sorted(tuple(r) for r in merge_intervals(df, "lo", "hi", buckets=7).collect())
    assert got == [(i, a, b) for i, (a, b) in enumerate(want)]
