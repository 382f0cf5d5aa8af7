"""Conform functions on patterns and coordinate systems at the edge of the manifest language."""

from pyspark.sql import functions as F

from addrforge.functions.conform import count_groups_col, regexp_compiled, translate_pattern_col


def test_regexp_joins_all_groups_and_takes_python_classes(spark):
    rows = [("abcdefghijk", "(a)(b)(c)(d)(e)(f)(g)(h)(i)(j)(k)", "abcdefghijk"), ("12[x", "([^[]+)", "12"), ("a[b", "([a[]+)b", "a["),
            ("12 Main", "^[0-9]+ (.*)", "Main"), ("12 Main", "[0-9]+", "12"), ("x", "([0-9]+)", "")]
    p = F.col("p")
    found = regexp_compiled(F.col("v"), translate_pattern_col(p), count_groups_col(p), F.lit(None).cast("string"))
    got = [tuple(r) for r in spark.createDataFrame(rows, "v string, p string, want string").select(found, "want").collect()]
    assert [g for g, _ in got] == [w for _, w in got]
