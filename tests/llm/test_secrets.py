"""Secrets in small texts. All keys here are made up for the tests."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from addrforge.llm import secrets


def plain_rules(text):
    """The same rules as plain patterns over the whole text."""
    found = [("assign", *m.span()) for m in re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


PARTS = ["token", "TOKEN", "Api_Key", "apikey", "passwd", "pass", "toKen", "secret", "AKIA", "AKI", "0123456789abcdef", "deadbeef",
         "A1B2C3D4", "=", ":", " ", "'", '"', ".", "-", "é", "\n", "G", "/"]


@settings(max_examples=1500, deadline=None)
@given(parts=st.lists(st.sampled_from(PARTS), max_size=16))
def test_rules_equal_plain_patterns(parts):
    text = "".join(parts)
    assert sorted(secrets.tested_strings(text)[0]) == sorted(plain_rules(text))


def test_ordinary_strings_are_likely_ordinary():
    for string in ("internationalizationOfThings", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef0123456789abcdef",
                   "-" * 40, "a" * 5000, "getUserAccountInformationById", "2024-01-01T00-00-00Z", "thanonontioniner"):
        assert secrets.ordinary(string) > 0.001
    assert secrets.ordinary("12345678901234567890") is None
    r = random.Random(3)
    for name in ("HEX", "base36", "base62", "base64", "base64url"):
        keys = ["".join(r.choice(secrets.ENCODINGS[name]) for _ in range(48)) for _ in range(100)]
        assert sum(secrets.ordinary(key) < 0.001 for key in keys) >= 90


def test_thresholds_control_false_discoveries_in_each_class(spark):
    r = random.Random(4)
    rows = [(c, min(160, int(r.expovariate(0.6) + (r.random() < 0.1) * r.randrange(30)))) for c in range(4) for _ in range(50 * 4 ** c)] + [(9, 0)]
    expected = {}
    for c in range(4):
        steps = [s for k, s in rows if k == c]
        enough = [s for s in set(steps) if len(steps) * 10 ** (-0.25 * s) <= 0.05 * sum(x >= s for x in steps)]
        if enough:
            expected[c] = min(enough)
    found = secrets.least_steps(spark.createDataFrame(rows, "length_class int, steps int"), 0.05).collect()
    assert dict(found) == expected and expected


def test_random_keys_of_unknown_form_are_found_among_words(spark):
    r = random.Random(5)
    keys = ["".join(r.choice(secrets.ENCODINGS["base62"]) for _ in range(40)) for _ in range(20)]
    words = ["".join(r.choice(["tion", "en", "the", "ver", "keit", "ing", "and", "re"]) for _ in range(n)) for n in range(5, 20)]
    rows = [(i, f"é {words[i % 15]} ok {key}, {words[i % 7]}.", "x", 1) for i, key in enumerate(keys)]
    rows += [(100 + i, f"{word} and {word}", None, 2) for i, word in enumerate(words)]
    rows += [(200, None, None, None), (201, "", "y", 3), (None, "token=abcdefgh12", "z", 4), (0, rows[0][1], "x", 1),
             (202, "long " * 200_000 + keys[0], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rule_spans string, tested int")
    found = secrets.find_secrets(docs).collect()
    assert len(found) == len(rows)
    at = {r.doc_id: r for r in found}
    text = dict((i, t) for i, t, *_ in rows)
    for i, key in enumerate(keys):
        assert [text[i][s.start:s.end] for s in at[i].random_spans] == [key]
    assert all(not at[i].random_spans and not at[i].rule_spans for i in [*range(100, 115), 200, 201])
    assert [tuple(s) for s in at[None].rule_spans] == [("assign", 0, 16)]
    assert [tuple(s) for s in at[202].random_spans] == [("random", 1_000_000, 1_000_040)]
    assert secrets.find_secrets(docs.limit(0)).count() == 0
