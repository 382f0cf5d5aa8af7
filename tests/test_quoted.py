"""Quoted line breaks: files cut into splits of many sizes, against Python's own csv reader."""

import csv
import io

import pytest

from addrforge.sources.quoted import read_quoted

#: Made-up lines with breaks, separators and doubled quotes inside values.
TEXT = ('a preamble with one " in it\nid,note,street\n1,"first\nsecond, ""third""\n\nlast",Elm St\n2,plain,"Oak\r\nAve"\r\n'
        '3,,\n4,"' + "long line\n" * 12 + '",é\n5,"""",x\n6,"a\n",""\n7,end,"no\nbreak after"')


@pytest.fixture(params=[5, 16, 33, 1000])
def split_bytes(spark, request):
    keys = {"spark.sql.files.maxPartitionBytes": str(request.param), "spark.sql.files.openCostInBytes": "1"}
    old = {key: spark.conf.get(key) for key in keys}
    for key, value in keys.items():
        spark.conf.set(key, value)
    yield request.param
    for key, value in old.items():
        spark.conf.set(key, value)


def test_records_span_lines_and_splits(spark, tmp_path, split_bytes):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(TEXT.encode())
    found = read_quoted(spark, str(tmp_path), skiplines=1)
    header, *rows = csv.reader(io.StringIO(TEXT.split("\n", 1)[1], newline=""))
    assert found.columns == header
    assert sorted(map(list, found.collect())) == sorted(rows * 2)
