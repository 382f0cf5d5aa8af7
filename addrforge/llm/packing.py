"""Packing tokenized documents into training sequences of one length, best fit decreasing."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from addrforge.tables import read_table

WINDOW = 2048
END_OF_TEXT = 1
#: Words whose ids one Python process remembers, before it starts anew.
REMEMBERED_WORDS = 500_000
#: Rests of documents that are packed together: at most so many, and so many bytes of ids.
BLOCK_PIECES, BLOCK_BYTES = 16_384, 24 << 20

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Odd(Exception):
    """A part that white space joins to its neighbours."""


class _Words(dict):
    """Token ids, as little-endian 32-bit bytes, of text parts that follow ``lead``."""

    def __init__(self, ids, lead: str):
        self.ids, self.lead = ids, lead

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise _Odd
        self[part] = ids = self.ids(self.lead + part)
        return ids


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, then those from U+0100 on for the other bytes in turn."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer file, remembering the ids of words.

    Such a tokenizer never joins a token across a single space between two other characters: the
    space starts the next token. A text can therefore be cut there, and each distinct part has to
    be encoded once only. Parts in Latin letters are merged by the vocabulary's ranks, which gives
    the same ids faster where token ids follow the order of merges and every token encodes to
    itself; all others, and parts with special tokens, go through the tokenizer itself."""

    #: A space that starts a token whatever stands around it.
    CUT = re.compile(r"(?<=\S) (?=\S)")
    #: Characters whose class no version of Unicode changes, without those that start special tokens.
    LATIN = re.compile(r"[\n -;=-~\u00a1-\u024f]*")
    #: How byte-level BPE cuts a text into pre-tokens.
    PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        byte = byte_alphabet()
        ranks = {bytes(map(byte.__getitem__, token)): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.merge = tiktoken.Encoding(tokenizer_file, pat_str=self.PRE_TOKENS, mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.first, self.later = _Words(self.ids, ""), _Words(self.ids, " ")

    def ids(self, text: str) -> bytes:
        if self.LATIN.fullmatch(text):
            return array("I", self.merge(text)).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit bytes."""
        if len(self.later) + len(self.first) > REMEMBERED_WORDS:
            self.later.clear()
            self.first.clear()
        try:
            head, *parts = text.split(" ")
            return self.first[head] + b"".join(map(self.later.__getitem__, parts))
        except _Odd:
            head, *parts = self.CUT.split(text)
            return self.ids(head) + b"".join([self.ids(" " + part) for part in parts])


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> Encoder:
    """One encoder for each Python process, kept from task to task."""
    return Encoder(tokenizer_file)


def best_fit_decreasing(lengths: list[int], window: int) -> tuple[list[int], list[int]]:
    """For each piece, the window that holds it and its offset there.

    Pieces are placed from the longest to the shortest (ties: the earlier first), each into the
    open window with the least room that still holds it, or a new one. A segment tree over the
    room left counts open windows, so that window is found in steps of the tree's height."""
    size = 1 << window.bit_length()
    count = [0] * (2 * size)
    open_at: list[list[int]] = [[] for _ in range(window + 1)]
    fill: list[int] = []
    place, offset = [0] * len(lengths), [0] * len(lengths)

    def change(room: int, by: int) -> None:
        at = room + size
        while at:
            count[at] += by
            at >>= 1

    def tightest(least: int) -> int | None:
        at = least + size
        while not count[at]:  # up until a subtree to the right has an open window
            while at & 1:
                at >>= 1
                if at <= 1:
                    return None
            at += 1
        while at < size:
            at = 2 * at if count[2 * at] else 2 * at + 1
        return at - size

    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[piece]
        room = tightest(length)
        if room is None:
            at, room = len(fill), window
            fill.append(0)
        else:
            at = open_at[room].pop()
            change(room, -1)
        place[piece], offset[piece] = at, fill[at]
        fill[at] += length
        if room > length:
            open_at[room - length].append(at)
            change(room - length, 1)
    return place, offset


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW,
                   end_id: int = END_OF_TEXT) -> DataFrame:
    """Cut and place the tokens of all ``docs`` into sequences of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence, gapless from 0. Every document ends with ``end_id``, so a null
    or empty text is one token. Longer documents are first cut into full windows; the rests are
    packed whole, best fit decreasing, in blocks of bounded size within the task that read
    them, so no token is shuffled. Repeated rows and rows without ``doc_id`` are packed like
    any other; other columns are not read."""
    path = tokenizer_file or default_tokenizer_file()

    def pack(parts):
        encode = encoder(path).encode
        end = end_id.to_bytes(4, "little")
        next_sequence = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 36
        rests: list[tuple] = []
        held = 0

        def table(rows):
            columns = list(zip(*rows)) or [()] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def packed():
            nonlocal next_sequence, held
            place, offset = best_fit_decreasing([r[2] for r in rests], window)
            out = [(*r, next_sequence + p, o) for r, p, o in zip(rests, place, offset)]
            next_sequence += max(place, default=-1) + 1
            rests.clear()
            held = 0
            return table(out)

        for part in parts:
            full = []
            for doc_id, text in zip(*part.columns):
                ids = encode(text.as_py() or "") + end
                tokens = len(ids) // 4
                cut = tokens - tokens % window
                for start in range(0, cut, window):
                    full.append((doc_id.as_py(), start, window, ids[4 * start:4 * (start + window)], tokens, next_sequence, 0))
                    next_sequence += 1
                if cut < tokens:
                    rests.append((doc_id.as_py(), cut, tokens - cut, ids[4 * cut:], tokens))
                    held += len(ids) - 4 * cut
                if len(full) >= 4096:
                    yield table(full)
                    full = []
                if len(rests) >= BLOCK_PIECES or held >= BLOCK_BYTES:
                    yield packed()
            yield table(full)
        yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packed_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of all ``documents`` in sequences of 2048 tokens."""
    return packed_pieces(pack_documents(read_table(spark, data_dir, "documents")))
