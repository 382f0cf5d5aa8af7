"""Aligned tokens of two tokenizers against a plain count over all token pairs."""

import random
from collections import Counter
from hashlib import sha256

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from addrforge.llm import alignment
from addrforge.llm.packing import byte_alphabet, default_tokenizer_file


def tokens(text, byte_level, pieces):
    """Ids and byte ends of both tokenizers for a text after a space; None if they don't spell it."""
    byte = byte_alphabet()
    a = byte_level.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    first = [bytes(byte[c] for c in byte_level.id_to_token(i)) for i in a.ids]
    second = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, pieces.id_to_piece(i)) for i in b)]
    if not text or not b"".join(first) == b"".join(second) == (" " + text).encode():
        return None
    ends = [[sum(map(len, some[:i + 1])) for i in range(len(some))] for some in (first, second)]
    return a.ids, b, *ends


def plain(texts):
    byte_level, pieces = Tokenizer.from_file(default_tokenizer_file()), SentencePieceProcessor(model_file=alignment.default_piece_file())
    byte_level.encode_special_tokens = True
    links, rows = [], []
    for text in texts:
        cut = tokens(text or "", byte_level, pieces)
        if cut is None:
            links.append(Counter())
            rows.append((0, 0, 0, ""))
            continue
        a, b, ends_a, ends_b = cut
        links.append(Counter((x, y) for x, e in zip(a, ends_a) for y, f in zip(b, ends_b)
                             if min(e, f) > max(e - len_of(ends_a, e), f - len_of(ends_b, f))))
        groups, at = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(x) for x, e in zip(ids, ends) if at < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))))
            at = end
        rows.append((len(a), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest()))
    count = Counter(pair for some in links for pair in some)
    most = {}
    for (a, _), n in count.items():
        most[a] = max(most.get(a, 0), n)
    return [(n_a, n_b, n_groups, sum(some.values()), sum(n for p, n in some.items() if count[p] == most[p[0]]),
             sum(n * count[p] for p, n in some.items()), digest) for (n_a, n_b, n_groups, digest), some in zip(rows, links)]


def len_of(ends, end):
    """The length of the token that ends at ``end``."""
    return end - max([e for e in ends if e < end], default=0)


ODD = [None, "", " ", "a", " lead  two   three ", "x\n\n\ty <|endoftext|> </s> <0x0A>", "▁marked", "é 𝒳 ﬁ�", "no break space", "tail \n"]
COLUMNS = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"


def test_scores_equal_a_plain_count(spark, monkeypatch):
    r = random.Random(7)
    words = ["token", "Alignment", "straße", "is", "the", "internationally", "recognised", "1,234.5", "end.\nNew", "don't", "über"]
    texts = ODD + [" ".join(r.choice(words[:r.randrange(1, 12)]) for _ in range(r.randrange(1, 60))) for _ in range(150)] + ["the the the"] * 20
    rows = [(i, text, "x", 5) for i, text in enumerate(texts)] + [(None, "the the", "y", None), (3, "a", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, n_a int").repartition(3)
    expected = Counter((row[0], *told) for row, told in zip(rows, plain([row[1] for row in rows])))
    found = alignment.score_documents(alignment.align_documents(docs)).select(*COLUMNS).collect()
    assert Counter(map(tuple, found)) == expected
    assert alignment.score_documents(alignment.align_documents(docs.limit(0))).count() == 0


def test_blocks_and_full_bitmaps(monkeypatch):
    links = [[5] * (i % 9) + ([7, 7, 9] if i % 50 == 0 else []) for i in range(1000)]
    found = Counter()
    for block, pairs, planes, sizes, docs in alignment._index_of(3, [b"".join(x.to_bytes(8, "little") for x in some) for some in links]):
        for pair, plane, size, bits in zip(pairs.to_pylist(), planes.to_pylist(), sizes.to_pylist(), docs.to_pylist()):
            if len(bits) == 2 * size:
                places = [int.from_bytes(bits[i:i + 2], "little") for i in range(0, len(bits), 2)]
            else:
                places = [i for i in range(8 * len(bits)) if bits[i // 8] >> i % 8 & 1]
            assert len(places) == size
            for place in places:
                found[place, pair] += 1 if plane == 0 else 1 << (plane - 1)
    assert found == Counter((i, pair) for i, some in enumerate(links) for pair in some)
