"""Chat formatting: conversation turns to one training text each, with Spark expressions only.

A formatted conversation is a row of blocks, one for each run of turns by the same role::

    <turn:user>
    first text
    <next>
    second text
    </turn>

Marks stand at the start of a line. Where a text holds something that reads like a mark, a
backslash is put before it, and before any backslashes there; reading takes one away again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "<turn:", "\n<next>\n", "\n</turn>\n"
#: What reads like the start of a mark, with the backslashes before it.
MARK_LIKE = r"(\\*<(?:/?turn|next))"
TRAINED_ROLE = "assistant"
#: The byte order mark of UTF-32.
ORDER_MARK = bytearray((0, 0, 0xFE, 0xFF))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK_LIKE, r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\" + MARK_LIKE, "$1")


def format_conversations(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``):
    ``formatted``, and ``loss_spans``, the start and end (code points, end exclusive) of each
    text by ``trained_role``.

    Turns are sorted by ``turn``, then role and text, so ties and repeated rows have one order
    and all stay. A null text or role counts as empty; rows without ``conv_id`` form one
    conversation. Roles may hold any characters: they are written URL-encoded."""
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # adjacent turns of one role become one block of several texts, cut out where the role changes
    role = lambda i: F.get("turns", i)["role"]
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (role(i) != role(i - 1)))
    end = lambda k: F.coalesce(F.get("starts", k + 1), F.size("turns"))
    merged = F.transform("starts", lambda start, k: F.struct(role(start).alias("role"), F.transform(
        F.slice("turns", start + 1, end(k) - start), lambda t: escape(t["text"])).alias("texts")))
    # every text with the marks before it; the closing mark belongs to the next block's lead
    pieces = F.flatten(F.transform("blocks", lambda b, i: F.transform(b["texts"], lambda text, j: F.struct(
        F.when(j > 0, F.lit(NEXT)).otherwise(F.concat(
            F.when(i > 0, F.lit(CLOSE)).otherwise(""), F.lit(OPEN), F.url_encode(b["role"]), F.lit(">\n"))).alias("lead"),
        text.alias("text"), (b["role"] == trained_role).alias("trained")))))
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def measure(acc: Column, p: Column) -> Column:
        begin = acc["at"] + F.length(p["lead"])
        end = begin + F.length(p["text"])
        return F.struct(end.alias("at"), F.when(p["trained"], F.concat(acc["spans"], F.array(
            F.struct(begin.alias("start"), end.alias("end"))))).otherwise(acc["spans"]).alias("spans"))

    return (sorted_turns.select("conv_id", "turns", starts.alias("starts"))
            .select("conv_id", merged.alias("blocks"))
            .select("conv_id", pieces.alias("pieces"))
            .select("conv_id",
                    F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["text"])), ""),
                             F.lit(CLOSE)).alias("formatted"),
                    F.aggregate("pieces", zero, measure)["spans"].alias("loss_spans")))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns and trained texts back from what ``format_conversations`` wrote: ``conv_id``,
    ``turns`` (role and text of each), ``trained_texts`` and ``formatted``."""
    blocks = F.filter(F.split("formatted", CLOSE, -1), lambda b: b != "")
    head = lambda b: F.instr(b, F.lit(">\n"))
    turns = F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substr(b, head(b) + 2), NEXT, -1),
        lambda text: F.struct(F.url_decode(F.substr(b, F.lit(len(OPEN) + 1), head(b) - len(OPEN) - 1)).alias("role"),
                              unescape(text).alias("text")))))
    # text of four bytes a code point is cut at once wherever a span begins; an order mark is put
    # before each cut, as reading takes one away. The outer transform encodes the text only once
    cut = lambda points, s: F.substr(points, (4 * s["start"] + 1).cast("int"), (4 * (s["end"] - s["start"])).cast("int"))
    trained = F.transform(F.array(F.encode("formatted", "UTF-32")), lambda points: F.transform("loss_spans", lambda s: unescape(
        F.decode(F.concat(F.lit(ORDER_MARK), cut(points, s)), "UTF-32"))))[0]
    return formatted.select("conv_id", turns.alias("turns"), trained.alias("trained_texts"), "formatted")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and sum up what was read: the number of turns,
    a digest of roles and texts, and length and digest of the text that is trained on."""
    read = read_conversations(format_conversations(turns))
    loss = F.array_join("trained_texts", "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(said, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
                       F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
