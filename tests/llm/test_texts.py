"""Personal data, fingerprints, main text and toxicity on small made-up texts."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from addrforge.llm import fingerprints, main_text, personal_data, toxicity


def plain_rules(text):
    """The same rules as plain patterns, which may be slow on long texts."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


@settings(max_examples=1500, deadline=None)
@given(text=st.text(alphabet="a1.@-_+ (0)9%é2", max_size=30))
def test_rules_equal_plain_patterns(text):
    assert personal_data.rule_spans(text) == plain_rules(text)


#: Made-up people: numbers reserved for fiction, and a card number that only passes its check digit.
PHONE, CARD, EMAIL, IP = "+1 (269) 555-3296", "4111111111111111", "ann.22@mail.example.com", "70.123.182.155"


def test_field_finds_numbers_that_hide_each_other(spark):
    plain = [f"call {PHONE} now", f"card {CARD} is", f"write {EMAIL}, please", f"host {IP} up", "in 1999 there were 12 of 300"] * 40
    field = personal_data.train(plain + [None, ""])
    text = f"see {PHONE} {CARD} there"
    assert personal_data.rule_spans(text) == []
    docs = spark.createDataFrame([(1, text, 0), (2, None, 0), (3, "", 0), (4, f"a {EMAIL} b", 0)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, field).collect()}
    assert {text[s.start:s.end] for s in found[1].field_spans} == {PHONE, CARD}
    assert not found[2].rule_spans and not found[3].field_spans
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs, field).collect()}
    assert masked[1].text == "see [PHONE] [CARD] there" and masked[2].text is None
    assert (masked[4].text, masked[4].n_chars) == ("a [EMAIL] b", 11)


def test_cards_in_groups_do_not_hide_each_other():
    """Made-up card numbers that only pass their check digit."""
    field = personal_data.train([f"call {PHONE} now", f"card {CARD} is", "in 1999 there were 12 of 300"] * 40)
    one, two, three = "4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005"
    for numbers in ([one, two], [one, one, three], [PHONE, one], ["+1 269 555 3296", three, two], ["12", one], [CARD, one], ["41111111 11111111", two]):
        text = f"see:{' '.join(numbers)} there"
        found = personal_data.rule_spans(text)
        found += personal_data.field_spans(text, field, found)
        assert [text[a:b] for _, a, b in sorted(found, key=lambda s: s[1])] == [n for n in numbers if n != "12"]
    years = "from 1999 2000 2001 2002 2003 2004 2005 2006 2007 2008 on"
    assert personal_data.field_spans(years, field, []) == []


def test_fingerprints_tell_edits_from_other_texts():
    random = np.random.default_rng(3)
    one, two = (" ".join("".join(random.choice(list(letters), 6)) for _ in range(500)) for letters in ("abcdefghij", "klmnopqrst"))
    edited = one[:3000] + two[3000:]
    assert fingerprints.digest(one) == fingerprints.digest(one) != fingerprints.digest(two)
    assert fingerprints.likeness(*map(fingerprints.digest, (one, edited))) > fingerprints.likeness(*map(fingerprints.digest, (one, two)))
    assert fingerprints.digest(None) == fingerprints.digest("") and fingerprints.likeness(*[fingerprints.digest("")] * 2) == 1


def test_main_text_keeps_single_links_but_no_menus(spark):
    story = "A passage that says enough to count as the text of a page of its own."
    page = (f'<p>{story}</p><div class="ad">Buy</div><p><a href="/r">Read the full report here</a></p><div class="ad">Buy</div>'
            '<div><a href="/">Home</a> <a href="/n">News</a></div>')
    rows = [(1, page, "old"), (1, page, "old"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = main_text.extract_main_text(pages)
    assert found.columns == ["page_id", "text"]
    assert sorted((r.page_id or 0, r.text) for r in found.collect()) == [(0, "")] + [(1, f"{story}\nRead the full report here")] * 2
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_main_text_leaves_out_what_is_no_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First <b>bo</b>ld&nbsp; text.<p>Of.
    <div class="ad">Buy now</div><p>a &lt; b<br>c</p><form><input>Join</form></article><section id="comments"><p>Nice one</p></section>
    <aside>More</aside><footer>(c)</footer><script>var x = "</p>";</script></body></html>"""
    assert main_text.main_text(page) == "Head & line\nFirst bold text.\nOf.\na < b c"
    assert main_text.main_text("<body><div><p>Only a text, no article.</p></div><footer>f</footer>") == "Only a text, no article."
    assert [main_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]
    assert len(main_text.main_text("<p>" + "word " * 200_000)) == 999_999


def test_main_text_skips_only_what_is_aside():
    story = "A long story that goes on. " * 9
    page = f'<body><div class="content no-sidebar"><h1 class="entry-header">Head</h1><p>{story}</div><div class="sidebar">Links</div>'
    assert main_text.main_text(page) == f"Head\n{story.strip()}"
    assert main_text.main_text(f'<form class="search"><p>{story}</form><footer>f</footer>') == story.strip()
    page = """<article><h1>Head</h1><p class="notice">Note<p>After<ul><li class="ad">Buy<li>Kept</ul>
    <table><tr><td class="ad">Buy<td>cell<tr><td>next</table></article>"""
    assert main_text.main_text(page) == "Head\nAfter\nKept\ncell\nnext"


def test_main_text_keeps_short_passages_beside_long_ones():
    story, ad = "A long story that goes on. " * 90, '<div class="ad">Buy</div>'
    page = f'<div><a href="/">Home</a> <a href="/b">About</a></div>{ad}<h1><a href="/s">Head</a></h1>{ad}<p>{story}</p>{ad}<p>Short end.</p>'
    assert main_text.main_text(page) == f"Head\n{story.strip()}\nShort end."
    assert main_text.main_text(f"<article>{story}</article><article><a href='/x'>Brief</a></article>") == f"{story.strip()}\nBrief"


def test_toxicity_survives_inserted_characters(spark):
    random = np.random.default_rng(1)
    syllables = ["ba", "lo", "ti", "ren", "mu", "sha", "ko", "vel"]
    text = lambda: [("".join(random.choice(syllables, 3))) for _ in range(40)]
    rows = [(" ".join(text() + ["grumpf", "zwackel"]), 1) for _ in range(60)] + [(" ".join(text()), 0) for _ in range(200)]
    model = toxicity.train(rows)
    texts = [" ".join(text()) for _ in range(20)] + [" ".join(text() + [w, v]) for w, v in (("grumpf", "zwackel"), ("grum-pf", "zwaackel"), ("grumppf", "zwackels"))]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [None, ""])], "doc_id long, text string")
    scores = [r.score for r in toxicity.score_documents(docs, model).orderBy("doc_id").collect()]
    assert all(s < 0.5 for s in scores[:20] + scores[23:]) and all(s >= 0.5 for s in scores[20:23])
    assert toxicity.drop_toxic(docs, model).count() == 22
    assert toxicity.train([]).probability(np.zeros((1, 3)))[0] == 0.5


def test_toxicity_finds_threats_of_ordinary_words():
    """Made-up documents: every word of the threats is as frequent in clean ones."""
    random = np.random.default_rng(2)
    words = """we will come to your house at night and find you there the garden was quiet when they left some bread on a table near
    old trees by river children walk home after school with their friends before rain make sure nobody can see what happens next""".split()
    text = lambda: " ".join(random.choice(words, 60))
    threats = ["We will find you at home.", "Make sure nobody can find you."]
    rows = [(f"{text()}. {threats[i % 2]} {text()}", 1) for i in range(100)] + [(f"{text()}. {text()}", 0) for _ in range(300)]
    for insults in ([], [(f"{text()} grumpf zwackel", 1) for _ in range(100)]):
        model = toxicity.train(rows + insults)
        score = toxicity._scorer(model)
        threatening = score(pa.array([f"{text()}. {threats[i % 2]} {text()}" for i in range(40)]))
        plain = score(pa.array([f"{text()}. {text()}" for _ in range(40)]))
        assert (threatening >= 0.5).mean() >= 0.9 and (plain < 0.5).mean() >= 0.9


def test_toxicity_on_held_out_documents(spark, sf_dir):
    from addrforge.tables import read_table

    rows = toxicity.score_all_documents(spark, sf_dir).filter("held_out").join(read_table(spark, sf_dir, "labels"), "doc_id").collect()
    right = sum((r.score >= 0.5) == (r.toxic == 1) for r in rows)
    assert right >= 0.9 * len(rows)
