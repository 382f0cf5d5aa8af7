"""How the tokens of two tokenizers correspond, from all documents that both have cut.

Tokens of both kinds that share bytes of a text are linked. An index holds for every linked pair the
documents in which it occurs, as compressed bitmaps over blocks of documents: plane 0 has all its
documents, and the planes above hold the bits of how often each has it beyond once. Different blocks
hold different documents, so their bitmaps are merged by adding up their bits. The totals then go
back along the bitmaps to the documents, as their scores."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from addrforge.llm.packing import Encoder, byte_alphabet, default_tokenizer_file
from addrforge.llm.storage import saved
from addrforge.tables import read_table

#: Documents of one block, and links after which a block is full.
BLOCK_DOCUMENTS, BLOCK_LINKS = 1 << 16, 4_000_000
#: Parts of texts whose alignment a Python process remembers, and the longest of them.
REMEMBERED_PARTS, LONGEST_PART = 150_000, 40
#: Pairs are numbered by the first token's id times this, plus the second one's.
SECOND_IDS = 1 << 20


def default_piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class _Different(Exception):
    """The tokens don't spell the text."""


#: Links (64-bit pair numbers), groups as text, and the numbers of groups and tokens.
Alignment = tuple[bytes, str, int, int, int]


class Aligner:
    """Aligns texts, a part at a time, and remembers short parts that were met lately.

    Both tokenizers start a token at a single space between two other characters, so both end one
    before it, and no link crosses it. Each part is aligned as if it stood alone after a space."""

    def __init__(self, byte_file: str, piece_file: str):
        self.first = Encoder(byte_file)
        self.first.tokenizer.encode_special_tokens = True  # their strings are plain text here
        byte = byte_alphabet()
        self.first_bytes = {i: bytes(map(byte.__getitem__, token))
                            for token, i in self.first.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.second = SentencePieceProcessor(model_file=piece_file)
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.recent: dict[str, Alignment] = {}
        self.older: dict[str, Alignment] = {}

    def aligned(self, text: str, a: list[int], b: list[int]) -> Alignment:
        first, second = [self.first_bytes[i] for i in a], [self.second_bytes[i] for i in b]
        if not b"".join(first) == b"".join(second) == text.encode():
            raise _Different
        links, groups = array("q"), []
        i = j = start_a = start_b = 0
        ahead = len(first[0]) - len(second[0])  # bytes from the end of token j to that of token i
        while True:
            links.append(a[i] * SECOND_IDS + b[j])
            if ahead < 0:
                i += 1
                ahead += len(first[i])
            elif ahead:
                j += 1
                ahead -= len(second[j])
            else:
                groups.append(f"{a[i]}|{b[j]}" if i == start_a and j == start_b else
                              f"{','.join(map(str, a[start_a:i + 1]))}|{','.join(map(str, b[start_b:j + 1]))}")
                start_a, start_b = i, j = i + 1, j + 1
                if i == len(a):
                    return links.tobytes(), ";".join(groups), len(groups), i, j
                ahead = len(first[i]) - len(second[j])

    def _learn(self, parts: set[str]) -> None:
        new = []
        for part in parts:
            if part in self.older:
                self.recent[part] = self.older[part]
            else:
                new.append(part)
        for part, b in zip(new, self.second.encode(new, num_threads=1)):
            self.recent[part] = self.aligned(" " + part, array("I", self.first.ids(" " + part)).tolist(), b)

    def align(self, text: str) -> Alignment:
        """The alignment of a whole text, with a checksum in place of its groups; nothing for an empty
        text or one that the tokens don't spell."""
        if not text:
            return b"", "", 0, 0, 0
        if len(self.recent) >= REMEMBERED_PARTS:
            self.recent, self.older = {}, self.recent
        parts = Encoder.CUT.split(text)
        missing = {part for part in parts if part not in self.recent}
        try:
            self._learn(missing)
            links, groups, *numbers = zip(*map(self.recent.__getitem__, parts))
        except _Different:
            return b"", "", 0, 0, 0
        finally:
            for part in missing:
                if len(part) > LONGEST_PART:
                    self.recent.pop(part, None)
        return b"".join(links), sha256(";".join(groups).encode()).hexdigest(), *map(sum, numbers)


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    """One for each Python process, kept from task to task."""
    return Aligner(byte_file, piece_file)


INDEX = pa.schema([("block", pa.int64()), ("pair", pa.int64()), ("plane", pa.int32()), ("n_docs", pa.int64()), ("docs", pa.binary())])
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("place", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                      ("n_links", pa.int64()), ("groups_sha256", pa.string())])
BOTH = pa.schema([*INDEX, *DOCUMENT])


def _bitmaps(block: int, pairs: np.ndarray, places: np.ndarray, plane: int, documents: int):
    """Index rows for sorted pairs and the documents that have them. Each bitmap is written as the places
    of its bits (16 bits each) or in full, whichever is shorter."""
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    sizes = np.diff(starts, append=len(pairs))
    full = 2 * sizes > (documents + 7) // 8

    def rows(which, lengths, values):
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        docs = pa.BinaryArray.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
        n = len(lengths)
        return [pa.array(np.full(n, block)), pa.array(pairs[starts[which]]), pa.array(np.full(n, plane, dtype=np.int32)),
                pa.array(sizes[which].astype(np.int64)), docs]

    yield rows(~full, 2 * sizes[~full], np.ascontiguousarray(places[np.repeat(~full, sizes)].astype("<u2")))
    if full.any():
        bits = np.zeros((full.sum(), (documents + 7) // 8 * 8), dtype=bool)
        bits[np.repeat(np.arange(full.sum()), sizes[full]), places[np.repeat(full, sizes)]] = True
        packed = np.packbits(bits, axis=1, bitorder="little")
        yield rows(full, np.full(len(packed), packed.shape[1]), packed)


def _index_of(block: int, links: list[bytes]):
    """The index rows of one block, from the links of each of its documents."""
    keys = np.frombuffer(b"".join(links), dtype="<i8") << 16
    keys |= np.repeat(np.arange(len(links)), [len(some) // 8 for some in links])
    keys.sort()
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    more = np.diff(starts, append=len(keys)) - 1
    pairs, places = keys[starts] >> 16, keys[starts] & 0xFFFF
    yield from _bitmaps(block, pairs, places, 0, len(links))
    for k in range(int(more.max(initial=0)).bit_length()):
        bit = more >> k & 1 == 1
        yield from _bitmaps(block, pairs[bit], places[bit], k + 1, len(links))


def align_documents(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer in every whole text of ``docs``, and index
    the links. Two kinds of rows come back, written to the shared folder.

    With ``place``: a document, by ``block`` and its place there, with ``doc_id``, the numbers of tokens
    (``n_a``, ``n_b``), ``n_groups`` between places where tokens of both end, ``n_links`` and a checksum
    of the groups. Without: for a ``pair`` of token ids, a ``block`` and a ``plane``, the places of its
    documents (``docs``) and their number.

    A null text, an empty one, and one that its tokens don't spell have no tokens. Repeated rows and rows
    without ``doc_id`` are documents like any other; other columns are not read."""
    files = byte_file or default_tokenizer_file(), piece_file or default_piece_file()

    def batches(parts):
        align = _aligner(*files).align
        block = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        links: list[bytes] = []
        held = 0

        def index():
            for columns in _index_of(block, links):
                yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(columns[0]), f.type) for f in DOCUMENT)], schema=BOTH)

        for part in parts:
            for start in range(0, part.num_rows, 1024):  # a batch lies in one block
                some = part.slice(start, 1024)
                if held > BLOCK_LINKS or len(links) + some.num_rows > BLOCK_DOCUMENTS:
                    yield from index()
                    block, links, held = block + 1, [], 0
                own, *told = zip(*(align(text.as_py() or "") for text in some.column(1)))
                digests, groups, a, b = told
                n, first = len(own), len(links)
                links += own
                held += sum(map(len, own)) // 8
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, block)), *(pa.nulls(n, f.type) for f in [*INDEX][1:]), some.column(0),
                    pa.array(range(first, first + n), pa.int32()), *(pa.array(c, pa.int64()) for c in (a, b, groups, [len(x) // 8 for x in own])),
                    pa.array(digests)], schema=BOTH)
        yield from index()

    types = {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}
    return saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, ", ".join(f"{f.name} {types[f.type]}" for f in BOTH)), "aligned")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Every linked pair over all documents: ``pair``, token ids ``a`` and ``b``, ``documents`` that link
    them, ``links`` (how often they do), and whether no other ``b`` is linked in more documents (``best``)."""
    times = F.when(F.col("plane") == 0, 1).otherwise(F.pow(F.lit(2), F.col("plane") - 1).cast("long"))
    counts = aligned.filter("pair is not null").groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n_docs"))).alias("documents"), F.sum(F.col("n_docs") * times).alias("links"))
    a = F.floor(F.col("pair") / SECOND_IDS)
    most = F.max("documents").over(Window.partitionBy("a"))  # as many rows as the second vocabulary has at most
    return counts.withColumns({"a": a, "b": F.col("pair") % SECOND_IDS}).withColumn("best", F.col("documents") == most)


def _scores(parts):
    """For rows in order of block, pair and plane, each pair's total before its bitmaps: what every
    document's links add up to."""
    block, count, best = None, 0, 0
    total = np.zeros((2, BLOCK_DOCUMENTS))

    def result():
        at = np.flatnonzero(total[0])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(at), block, dtype=np.int64)), pa.array(at.astype(np.int32)),
                                           *(pa.array(t[at].astype(np.int64)) for t in total)], names=["block", "place", "count_sum", "n_best"])

    for part in parts:
        blocks, planes, numbers = (part.column(i).to_numpy() for i in range(3))
        # the total that stands before each row, or came with an earlier batch
        lead = np.maximum.accumulate(np.where(planes < 0, np.arange(len(planes)), -1))
        counts = np.where(lead < 0, count, numbers[lead])
        bests = np.where(lead < 0, best, planes[lead] == -2)
        count, best = counts[-1], bests[-1]
        times = np.where(planes > 0, 1 << np.maximum(planes - 1, 0).astype(np.int64), 1)
        weights = np.array([counts * times, bests * times], dtype=float)
        docs = part.column(3)
        lengths = np.diff(np.frombuffer(docs.buffers()[1], dtype=np.int32, count=docs.offset + len(docs) + 1)[docs.offset:])
        for start, end in zip(*_runs(blocks)):
            if blocks[start] != block:
                if block is not None:
                    yield result()
                block = blocks[start]
                total[:] = 0
            inside = np.arange(len(blocks)) - start
            inside = (inside >= 0) & (inside < end - start) & (planes >= 0)
            listed = inside & (lengths == 2 * numbers)
            values = b"".join(docs.filter(pa.array(listed)).to_pylist())
            places = np.frombuffer(values, dtype="<u2")
            for sums, weight in zip(total, weights):
                some = np.bincount(places, np.repeat(weight[listed], numbers[listed]))
                sums[:len(some)] += some
            for i in np.flatnonzero(inside & ~listed):
                places = np.flatnonzero(np.unpackbits(np.frombuffer(docs[i].as_py(), dtype=np.uint8), bitorder="little"))
                total[:, places] += weights[:, i, None]
    if block is not None:
        yield result()


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of equal neighbours."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return starts, np.append(starts[1:], len(values))


def score_documents(aligned: DataFrame) -> DataFrame:
    """How usual the links of each document are: its row of ``aligned`` with ``count_sum``, the sum over
    its links of the number of documents that have that pair, and ``n_best``, its links to the second
    token that most documents link to the first.

    Only numbers are joined by pair, so a pair that occurs everywhere stays small; each block's bitmaps
    are shuffled once, to the totals of their pairs."""
    index = aligned.filter("pair is not null")
    counts = count_pairs(aligned).select("pair", F.col("documents").alias("n_docs"), F.when(F.col("best"), -2).otherwise(-1).alias("plane"))
    totals = index.filter("plane = 0").select("block", "pair").join(counts, "pair").withColumn("docs", F.lit(None).cast("binary"))
    columns = ["block", "plane", "n_docs", "docs"]
    rows = index.select("pair", *columns).unionByName(totals).repartition("block").sortWithinPartitions("block", "pair", "plane").select(*columns)
    scores = rows.mapInArrow(_scores, "block long, place int, count_sum long, n_best long")
    documents = aligned.filter("place is not null").drop("pair", "plane", "n_docs", "docs")
    return documents.join(scores, ["block", "place"], "left").drop("block", "place").fillna(0, ["count_sum", "n_best"])


def align_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment and scores of all ``documents``."""
    return score_documents(align_documents(read_table(spark, data_dir, "documents"))).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
