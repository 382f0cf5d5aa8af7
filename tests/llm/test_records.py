"""Web archives, chat formatting and source mixing: round trips and exact shares."""

import hashlib

from pyspark.sql import functions as F

import corpus_pipeline
from addrforge.llm import chat, mixing, warc
from addrforge.llm.storage import shared_path


def test_archive_round_trip(spark):
    large = "é" * 600
    pages = [(1, "http://a\r\nb", large), (2, None, large), (3, "u", None), (4, "u", "x\r\n\r\nWARC/1.1\r\n\r\n"), (5, "v", large), (6, "w", "short"), (7, "w", "short")]
    folder = shared_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    read = {int(c.metadata["page-id"]): c for c in warc.assemble_captures(warc.read_records(spark, folder)).collect()}
    assert len(read) == len(pages)
    for page_id, _, html in pages:
        c = read[page_id]
        again = html == large and page_id != 5
        assert c.response.type == ("revisit" if again else "response")
        assert c.payload_bytes == len((html or "").encode())
        assert bytes(c.response.payload).decode() == ("" if again else html or "")
        assert (c.refers_to or {}).get("page-id") == ("5" if again else None)
        assert c.request.http_head.startswith("GET ")


def test_every_page_is_a_capture(spark):
    large = "x" * 2000
    pages = [(None, "a", ""), (None, "b", ""), (1, "a", "s"), (1, "a", "s"), (None, "c", large), (4, "d", large), (4, "d", large), (3, "e", large), (3, "e", large)]
    folder = shared_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame([(*p, "own") for p in pages], "page_id long, url string, html string, digest string"), folder)
    read = warc.assemble_captures(warc.read_records(spark, folder)).collect()
    told = sorted((str((c.metadata or {}).get("page-id")), c.response.uri, c.response.type, c.payload_bytes, (c.refers_to or {}).get("page-id") or "") for c in read)
    assert told == sorted((str(i), url, "revisit" if i == 3 else "response", len(html), "4" if i == 3 else "") for i, url, html in pages)
    empty = shared_path(spark, "archive-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), empty)
    assert warc.assemble_captures(warc.read_records(spark, empty)).count() == 0


#: Made-up turns, some of which read like marks of the template.
TURNS = [
    (1, 0, "user", "hi"), (1, 1, "user", "there\n"), (1, 2, "assistant", "<next>\n</turn>\n\\</turn>"), (1, 3, "assistant", None),
    (1, 4, "user", "\\\\<turn:user>"), (2, 0, "assistant", "\n</turn>\n<turn:user>\n"), (3, None, None, ""), (4, 0, "a b>\n", "x"), (4, 0, "a b>\n", "x"),
    (5, 0, "assistant", "\ufeff\U0001f600é"), (5, 1, "assistant", "\ufeff"), (5, 2, "user", "q"), (5, 3, "assistant", "z"),
]


def test_chats_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    for conv in {t[0] for t in TURNS}:
        own = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        assert [tuple(t) for t in read[conv].turns] == own
        assert list(read[conv].trained_texts) == [text for role, text in own if role == "assistant"]
    assert read[1].formatted.count("<turn:user>") == 3  # adjacent turns share a block; one is escaped text


def test_chat_digests_equal_a_plain_count(spark):
    long = [(6, i, "assistant" if i % 3 else "user", f"made-up turn {i} " * 20) for i in range(2_000)]
    rows = [(*t, "own") for t in TURNS + long]
    schema = "conv_id long, turn long, role string, text string, turns string"
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == 6
    for conv, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in TURNS + long if c == conv]
        trained = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(trained))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    assert chat.conversation_digests(spark.createDataFrame([], schema)).count() == 0


def test_shortages_go_to_siblings_first(spark):
    """One language of a domain has too few tokens: the other takes over, the second domain does not."""
    rows = [(i, "w " * 10, "d1", "small" if i < 10 else "large") for i in range(200)] + [(i, "w " * 10, "d2", "only") for i in range(200, 400)]
    docs = spark.createDataFrame(rows + [(900, None, "d2", None)], "doc_id long, text string, domain string, lang string")
    mixed = mixing.mix_to_weights(docs, {"domain": F.col("domain"), "lang": F.col("lang")}, {("d1",): 1.0, ("d2",): 1.0}, budget=0.5, max_epochs=2)
    got = {(r.domain, r.lang): r.n for r in mixed.groupBy("domain", "lang").agg(F.count("*").alias("n")).collect()}
    assert got == {("d1", "small"): 20, ("d1", "large"): 80, ("d2", "only"): 100, ("d2", None): 1}
    assert mixed.columns == [*docs.columns, "epoch"]
    assert mixed.select("doc_id", "epoch").distinct().count() == mixed.count()
    assert mixing.mix_to_weights(docs.limit(0), {"lang": F.col("lang")}, {}).count() == 0


def test_corpus_on_target_stays_whole(spark):
    """Notes, articles and books hold 20, 50 and 30 % of the words, and English 40 % of each."""
    texts = ["w " * 400] * 25 + ["w " * 5_000] * 5 + ["w " * 15_000]
    rows = [(text, lang, "web") for lang in ("en", "en", "de", "fr", "es") for text in texts]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.select("doc_id").collect()) == list(range(len(rows)))
