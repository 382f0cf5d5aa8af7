"""Secrets in texts: exact rules for known forms, and a battery of randomness tests for the rest.

The rules find assignments to names such as ``password``, access keys with a known start and long
hexadecimal strings. Keys of other forms have one thing in common: they are drawn at random. Every
other unbroken string of key characters is tested against three explanations. Its characters repeat
as in writing (chi-squared statistic over the alphabet of its encoding), it changes between small
letters, capitals and digits as rarely as writing (runs), or its characters run through the alphabet
in sequence (serial correlation). Only a string that none of them explains is reported.

Short strings say little, and a large corpus has many of them. The rate of false discoveries is
therefore controlled among strings of similar length, over all documents together."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrforge.llm.storage import saved
from addrforge.tables import read_table

KINDS = ("assign", "access", "hex")
RANDOM = "random"
NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A string long enough to test; every access key and long hexadecimal string lies in one.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

DIGITS, SMALL, CAPITAL = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings by name, from the narrowest alphabet to the widest; a string is read by the first that has
#: all its characters.
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "HEX": DIGITS + "ABCDEF",
    "base32": CAPITAL + "234567",
    "base36": DIGITS + SMALL,
    "BASE36": DIGITS + CAPITAL,
    "base62": CAPITAL + SMALL + DIGITS,
    "base64": CAPITAL + SMALL + DIGITS + "+/",
    "base64url": CAPITAL + SMALL + DIGITS + "-_",
}
PLACES = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}
#: How likely two characters of ordinary writing are equal: among letters, and among digits (hexadecimal).
LETTERS_EQUAL, DIGITS_EQUAL = 0.066, 0.1
#: How often ordinary writing changes between small letters, capitals, digits and signs, at most.
CHANGES = 0.2
#: Correlation of neighbouring characters in a sequence, at least.
SEQUENCE = 0.8
#: Part of the reported strings that may be ordinary ones.
FALSE_DISCOVERIES = 0.01
#: Probabilities are kept as powers of ten in steps of a quarter, rounded towards 1, down to this one.
STEP, MOST_STEPS = 0.25, 160

Span = tuple[str, int, int]


def _below(z: float) -> float:
    """The part of a normal distribution below ``z``."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def _changes(string: str) -> int:
    """How often the kind of character changes; a capital and the small letters after it are one word."""
    kind = ["d" if c in DIGITS else "s" if c in SMALL else "c" if c in CAPITAL else "o" for c in string]
    return sum(a != b and (a, b) != ("c", "s") for a, b in zip(kind, kind[1:]))


def _repeats_as_writing(places: list[int], size: int) -> float:
    """A normal score, low for characters spread evenly over an alphabet of ``size``: the chi-squared
    statistic against its distribution for writing (noncentral, by its cube root)."""
    n = len(places)
    statistic = size / n * sum(c * c for c in Counter(places).values()) - n
    apart = n * (size * (DIGITS_EQUAL if size == 16 else LETTERS_EQUAL) - 1)
    mean, spread = size - 1 + apart, 2 * (size - 1 + 2 * apart)
    ninth = spread / (9 * mean * mean)
    return ((max(statistic, 0) / mean) ** (1 / 3) - (1 - ninth)) / math.sqrt(ninth)


def _changes_as_writing(changes: int, n: int) -> float:
    """A normal score, low for strings that change more often than writing."""
    return (CHANGES * (n - 1) - changes + 0.5) / math.sqrt((n - 1) * CHANGES * (1 - CHANGES))


def _in_sequence(places: list[int]) -> float:
    """A normal score, low for neighbours that don't follow each other in the alphabet."""
    a, b = places[:-1], places[1:]
    n = len(a)
    mean_a, mean_b = sum(a) / n, sum(b) / n
    both = sum((x - mean_a) * (y - mean_b) for x, y in zip(a, b))
    own = math.sqrt(sum((x - mean_a) ** 2 for x in a) * sum((y - mean_b) ** 2 for y in b))
    correlation = min(abs(both) / own, 0.999999) if own else 0.999999
    return (math.atanh(correlation) - math.atanh(SEQUENCE)) * math.sqrt(n - 2)


def ordinary(string: str) -> float | None:
    """How likely an ordinary string looks as random as this one, at most; None for strings that no
    encoding has or that are numbers. Uniformity and runs speak against the same explanation
    (writing), so their scores are added; a sequence is another one, and the likelier counts."""
    string = string.rstrip("=")
    if len(string) < 16 or string.isdigit():
        return None
    letters = set(string)
    name = next((name for name, places in PLACES.items() if letters <= places.keys()), None)
    if name is None:
        return None
    places = [PLACES[name][c] for c in string]
    writing = (_repeats_as_writing(places, len(ENCODINGS[name])) + _changes_as_writing(_changes(string), len(string))) / math.sqrt(2)
    return max(_below(writing), _below(_in_sequence(places)))


def length_class(length: int) -> int:
    """Strings of similar length: each class ends at half as much again as it starts."""
    return int(math.log(length / 16, 1.5))


def tested_strings(text: str) -> tuple[list[Span], list[tuple[int, int, int, int]]]:
    """What the rules find in a whole text (kind, start and end), and every string beside it that can be
    tested: start, end, length class, and the probability that it is ordinary as steps of powers of ten."""
    found: list[Span] = []
    lower = text.lower() if ":" in text or "=" in text else ""
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 8]
    ends = [end for _, _, end in found]
    starts = [start for _, start, _ in found]
    tested = []
    for string in STRING.finditer(text):
        start, end = string.span()
        inside = [("access", *m.span()) for m in ACCESS.finditer(text, start, end) if m.end() - m.start() >= 16]
        inside += [("hex", *m.span()) for m in HEX.finditer(text, start, end)]
        found += inside
        if inside or bisect_right(ends, start) < bisect_left(starts, end):  # a rule explains part of it
            continue
        p = ordinary(text[start:end])
        if p is not None:
            steps = MOST_STEPS if p <= 0 else min(MOST_STEPS, int(-math.log10(p) / STEP))
            tested.append((start, end, length_class(end - start), steps))
    return found, tested


def least_steps(tested: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``(length_class, steps)``: how improbable an ordinary string must be in each class, so that at
    most ``rate`` of what is reported there is expected to be ordinary (Benjamini and Hochberg).

    ``tested`` has one row per string with ``length_class`` and ``steps``. A class in which nothing can
    be reported has no row. Strings are counted by class and step before anything is sorted."""
    counts = tested.groupBy("length_class", "steps").agg(F.count("*").alias("n"))
    of_class = Window.partitionBy("length_class")
    reported = F.sum("n").over(of_class.orderBy(F.desc("steps")))
    expected = F.sum("n").over(of_class) * F.pow(F.lit(10.0), -STEP * F.col("steps"))
    return counts.select("length_class", "steps", (expected <= rate * reported).alias("enough")).filter("enough").groupBy(
        "length_class").agg(F.min("steps").alias("steps"))


SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets in every whole text of ``docs``: ``doc_id``, ``rule_spans`` and ``random_spans`` (kind,
    start and end in code points, end exclusive).

    A null text is empty; repeated rows give equal results, and a row without ``doc_id`` is searched
    like any other; an empty table gives an empty result; other columns are not read. Texts are read
    once; what they hold is kept in the shared folder while all strings are compared."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    string = pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "end", "length_class", "steps")]))

    def batches(parts):
        for part in parts:
            by_rule, tested = [], []
            for text in part.column(1):
                found, strings = tested_strings(text.as_py() or "")
                by_rule.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                tested.append([dict(zip(("start", "end", "length_class", "steps"), s)) for s in strings])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(by_rule, span), pa.array(tested, string)],
                                             names=["doc_id", "rule_spans", "tested"])

    read = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, f"doc_id long, rule_spans {SPAN_TYPE}, tested array<struct<start:int,end:int,length_class:int,steps:int>>"), "secrets")
    least = least_steps(read.select(F.inline("tested")), rate).collect()  # a row for each length class
    needed = F.create_map(*(F.lit(v) for row in least for v in row)) if least else F.lit(None).cast("map<int,int>")
    random = F.transform(F.filter("tested", lambda s: s["steps"] >= needed[s["length_class"]]),
                         lambda s: F.struct(F.lit(RANDOM).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return read.select("doc_id", "rule_spans", random.alias("random_spans"))


def _listed(spans: Column) -> Column:
    """Spans as text, by start and then kind."""
    order = F.array(*map(F.lit, (*KINDS, RANDOM)))
    return F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digests of the secrets in all ``documents``."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(F.col("rule_spans")), 256).alias("base_sha256"),
                        _listed(F.concat("rule_spans", "random_spans")).alias("spans"))
