"""Delimited files with very wide headers."""

from addrforge.sources.delimited import read_delimited


def test_no_column_is_lost(spark, tmp_path):
    names = [f"c{i}" for i in range(1500)]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(1500))) + "\n")
    df = read_delimited(spark, str(tmp_path / "wide.csv"))
    assert df.columns == names
    assert [int(v) for v in df.first()] == list(range(1500))
