"""CSV parts carry their own header (and byte-order mark) and read back unchanged."""

import glob
import gzip
import os
import tempfile

from addrforge.sources.csv_sink import write_csv


def test_csv_with_bom_and_gzip_round_trip(spark):
    rows = [(1, "Main St, 12", 'He said "hi"', None, [1, 2]), (2, "", "plain", "x", None), (3, " padded ", "é", "y", [])]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d array<int>").repartition(2)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out")
    write_csv(df, out, bom=True, compression="gzip")
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    texts = [gzip.decompress(open(p, "rb").read()).decode("utf-8") for p in parts]
    texts = [t for t in texts if t]
    assert texts and all(t.startswith("\ufeffid,a,b,c,d\n") for t in texts)
    back = (spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(out))
    got = sorted((int(r[0].lstrip("\ufeff")), r[1] or "", r[2], r[3], r[4]) for r in back.collect())
    assert got == [(1, "Main St, 12", 'He said "hi"', None, "[1,2]"), (2, "", "plain", "x", None),
                   (3, " padded ", "é", "y", "[]")]
