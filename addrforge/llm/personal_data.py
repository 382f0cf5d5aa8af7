"""Personal data in texts: exact rules, and a skip-chain conditional random field beside them.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers where they stand
alone. Numbers that touch can hide each other (a phone number before a card number reads as one
overlong number), and a number seen once in full may come again in part. The random field labels
every token with a digit or an at sign. Neighbouring tokens share potentials, and so do distant
tokens with the same characters, so one clear occurrence settles the others; messages pass around
each document until they agree. Numbers written in groups, which no single token tells, are cut out
of runs of digits by their groups and check digit. What is found so is added to what the rules find."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrforge.llm.training import fitted
from addrforge.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Documents that the random field learns from at most; their labels come from the rules.
TRAINING_DOCUMENTS = 3_000
#: Characters of the longest text that it learns from.
TRAINING_LENGTH = 30_000
MESSAGE_ROUNDS = 12

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Digits in each group of a card number, as printed on cards.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3), (4, 4, 4, 1), (4, 4, 5)}
#: How the numbers of card issuers begin.
ISSUER = re.compile(r"[3-6]|2[2-7]")
GROUP = re.compile(r"[0-9]+")
#: A token with a digit or an at sign.
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
TRIMMED = ".,;:!?\"'<>[]{}"

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    return 13 <= len(d := _digits(text)) <= 19 and luhn(d)


def rule_spans(text: str) -> list[Span]:
    """What the rules find in a whole text, by kind and then start: leftmost matches that do not
    overlap within a kind; a match that fails its check is dropped."""
    found: list[Span] = []
    begin, at = 0, text.find("@")
    while at >= 0:
        local = text[begin:at]
        start = begin + len(local.rstrip(LOCAL_PART))
        begin = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            found.append(("email", start, begin := domain.end()))
        at = text.find("@", begin)
    found += [("ip", *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
    found += [("card", *m.span()) for m in CARD.finditer(text) if _is_card(m[0])]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def tokens(text: str) -> list[tuple[int, int]]:
    """Start and end of each token with a digit or an at sign, without punctuation around it."""
    out = []
    for m in TOKEN.finditer(text):
        word = m[0]
        start = m.start() + len(word) - len(word.lstrip(TRIMMED))
        end = m.end() - len(word) + len(word.rstrip(TRIMMED))
        if start < end:
            out.append((start, end))
    return out


def _features(word: str) -> list[float]:
    digits = _digits(word)
    n, plain = len(digits), not any(c.isalpha() for c in word)
    return [1.0, "@" in word[1:] and "." in word.rpartition("@")[2], plain and word.count(".") == 3 and IP.fullmatch(word) is not None
            and _is_ip(word), word[:1] == "+" and plain, plain and _is_card(word), plain and 13 <= n <= 19, plain and "-" in word and 6 <= n <= 12,
            word[:1] == "(" and word[-1:] == ")" and plain, not plain, n <= 2, plain and n == len(word), n > 19]


def _links(text: str, spans: list[tuple[int, int]]) -> tuple[list, list]:
    """Pairs of tokens that one character separates, and pairs of distant tokens with the same
    letters and digits (each with the next such token)."""
    near = [(i, i + 1) for i in range(len(spans) - 1) if spans[i + 1][0] - spans[i][1] == 1]
    seen: dict[str, int] = {}
    skip = []
    for i, (start, end) in enumerate(spans):
        key = "".join(c for c in text[start:end].lower() if c.isalnum())
        if len(key) >= 5:
            if key in seen and seen[key] != i - 1:
                skip.append((seen[key], i))
            seen[key] = i
    return near, skip


@dataclass
class TokenField:
    """Weights of the random field: of token features, of neighbours and of distant likes."""

    node: np.ndarray
    near: np.ndarray
    skip: np.ndarray

    def label(self, text: str, spans: list[tuple[int, int]]) -> np.ndarray:
        """The likeliest label of each token (0: none) after loopy message passing."""
        own = np.array([_features(text[a:b]) for a, b in spans], dtype=float) @ self.node
        near, skip = _links(text, spans)
        if not near and not skip:
            return own.argmax(1)
        pairs = np.array(near + skip)
        weight = np.concatenate([np.repeat(self.near[None], len(near), 0), np.repeat(self.skip[None], len(skip), 0)])
        source, target = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
        weight = np.concatenate([weight, weight.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(pairs), 2 * len(pairs)), np.arange(len(pairs))])
        message = np.zeros((len(source), own.shape[1]))
        belief = own
        for _ in range(MESSAGE_ROUNDS):
            told = (belief[source] - message[back])[:, :, None] + weight
            new = told.max(1)
            new -= new.max(1, keepdims=True)
            change = np.abs(new - message).max()
            message = 0.5 * (message + new)
            belief = own.copy()
            np.add.at(belief, target, message)
            if change < 1e-3:
                break
        return belief.argmax(1)


def train(texts: Iterable[str | None]) -> TokenField:
    """Fit each factor of the field on its own (piecewise), with the labels that the rules give.
    Tokens in a match that the rules dropped are left out, as it may hide something."""
    labels = len(KINDS) + 1
    x, y, near, skip = [], [], np.ones((labels, labels)), np.eye(labels) * 4 + 0.2
    for text in texts:
        spans = tokens(text or "")
        if not spans:
            continue
        found = rule_spans(text)
        dropped = [m.span() for rule in (IP, CARD, PHONE) for m in rule.finditer(text)
                   if len(_digits(m[0])) >= 9 and not any(a < m.end() and m.start() < b for _, a, b in found)]
        told = []
        for start, end in spans:
            kind = next((KINDS.index(k) + 1 for k, a, b in found if a <= start and end <= b), 0)
            told.append(-1 if not kind and any(a < end and start < b for a, b in dropped) else kind)
        for (start, end), kind in zip(spans, told):
            if kind >= 0:
                x.append(_features(text[start:end]))
                y.append(kind)
        for pairs, counts in zip(_links(text, spans), (near, skip)):
            for i, j in pairs:
                if told[i] >= 0 and told[j] >= 0:
                    counts[told[i], told[j]] += 1
    node = np.zeros((len(_features("0")), labels))
    if x:
        x, y = np.array(x, dtype=float), np.eye(labels)[y]
        for step in range(400):
            p = np.exp(x @ node - (x @ node).max(1, keepdims=True))
            node += 2.0 * (x.T @ (y - p / p.sum(1, keepdims=True)) / len(x) - 1e-4 * node)
    share = lambda c: np.log(c * c.sum() / np.outer(c.sum(1), c.sum(0)))
    return TokenField(node, share(near), share(skip))


def _cut(text: str, start: int, end: int, any_groups: bool = False) -> list[Span]:
    """Cards in a run of digits, and phone numbers beside them: those that together cover the most
    digits. Without a card there are none. Cards may have ``any_groups`` of three digits or more if
    the run then holds nothing else, as some numbers in a long table pass the check by chance."""
    groups = [m.span() for m in GROUP.finditer(text, start, end)]
    best: list[tuple[int, Span | None, int]] = [(0, None, 0)] * (len(groups) + 1)  # digits covered from a group on, first span, next group
    cards = False
    for i in range(len(groups) - 1, -1, -1):
        best[i] = (best[i + 1][0], None, i + 1)
        begin = groups[i][0]
        phone = begin > start and text[begin - 1] == "+"
        sizes: tuple[int, ...] = ()
        for j in range(i, len(groups)):
            a, b = groups[j]
            sizes += (b - a,)
            n = sum(sizes)
            if n > 19 or any_groups and b - a < 3 or j > i and "+" in text[groups[j - 1][1]:a]:
                break
            kind = None
            usual = j == i or (any_groups or sizes in CARD_GROUPS) and ISSUER.match(text, begin)
            if n >= 13 and usual and CARD.fullmatch(text, begin, b) and _is_card(text[begin:b]):
                kind, cards = "card", True
            elif phone and 9 <= n <= 15:
                kind = "phone"
            if kind and n + best[j + 1][0] > best[i][0]:
                best[i] = (n + best[j + 1][0], (kind, begin - (kind == "phone"), b), j + 1)
    out, i = [], 0
    while cards and i < len(groups):
        _, span, i = best[i]
        if span:
            out.append(span)
    whole = best[0][0] == sum(b - a for a, b in groups)
    if not whole and not any_groups and (loose := _cut(text, start, end, True)):
        return loose
    return out if any(kind == "card" for kind, _, _ in out) and (whole or not any_groups) else []


def grouped_spans(text: str, found: list[Span]) -> list[Span]:
    """Cards (and phone numbers beside them) in matches that the rules dropped, as they hold more
    than one number."""
    known = set(found)
    runs = [m.span() for m in CARD.finditer(text) if m.end() - m.start() > 13 and ("card", *m.span()) not in known]
    if not runs:
        return []
    runs += [m.span() for m in PHONE.finditer(text) if ("phone", *m.span()) not in known]
    out: list[Span] = []
    at = 0
    for start, end in sorted(runs, key=lambda r: (r[0], -r[1])):
        if start >= at:
            out += _cut(text, start, end)
            at = end
    return [(k, a, b) for k, a, b in out if not any(c < b and a < d for _, c, d in found)]


def field_spans(text: str, field: TokenField, found: list[Span]) -> list[Span]:
    """What the random field and the groups of numbers add to ``found``. Neighbouring phone tokens
    are one span. A span must be a valid address or card, or have the digits of a phone number or
    repeat part of one that the rules found."""
    spans = tokens(text)
    if not spans:
        return []
    labels = field.label(text, spans)
    runs: list[list[int]] = []
    for (start, end), label in zip(spans, labels):
        if runs and label == runs[-1][0] == KINDS.index("phone") + 1 and start - runs[-1][2] == 1 and text[start] != "+":
            runs[-1][2] = end
        elif label:
            runs.append([label, start, end])
    known = {_digits(text[a:b]) for k, a, b in found if k == "phone"}
    out = grouped_spans(text, found)
    taken = found + out
    for label, start, end in runs:
        kind, word = KINDS[label - 1], text[start:end]
        digits = _digits(word)
        if kind == "phone":
            right = word[0] == "+" and 9 <= len(digits) <= 15 or len(digits) >= 7 and any(digits in k for k in known)
        else:
            right = {"email": lambda: bool(rule_spans(word)), "ip": lambda: bool(IP.fullmatch(word)) and _is_ip(word),
                     "card": lambda: bool(CARD.fullmatch(word)) and _is_card(word)}[kind]()
        if right and not any(a < end and start < b for _, a, b in taken):
            out.append((kind, start, end))
    return out


def trained_field(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> TokenField:
    """The field fitted on at most ``most`` documents, chosen by a hash of their ids, without texts
    beyond ``TRAINING_LENGTH``."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()
    texts = docs.select("doc_id", "text").filter(F.length("text") <= TRAINING_LENGTH).join(F.broadcast(chosen), "doc_id")
    return fitted(texts.select("text").limit(most), lambda rows: train(text for text, in rows))


SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, field: TokenField) -> DataFrame:
    """Spans in every whole text of ``docs``: ``doc_id``, ``rule_spans`` and ``field_spans`` (kind,
    start and end in code points, end exclusive). A null text is empty; repeated rows give equal
    results; other columns are not read."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def batches(parts):
        for part in parts:
            by_rule, by_field = [], []
            for text in part.column(1):
                text = text.as_py() or ""
                found = rule_spans(text)
                by_rule.append(named(found))
                by_field.append(named(field_spans(text, field, found)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(by_rule, kind), pa.array(by_field, kind)],
                                             names=["doc_id", "rule_spans", "field_spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        batches, f"doc_id long, rule_spans {SPAN_TYPE}, field_spans {SPAN_TYPE}")


def masked(text: str, spans: list[Span]) -> str:
    """The text with ``[KIND]`` in place of every span; spans that overlap become one, named for
    the first of them."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, field: TokenField) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked, and ``n_chars`` (if there) counted anew.
    Null texts stay null; all rows and columns stay."""
    column = docs.columns.index("text")

    def batches(parts):
        for part in parts:
            texts = []
            for text in part.column(column):
                text = text.as_py()
                found = rule_spans(text or "")
                found += field_spans(text or "", field, found)
                texts.append(masked(text, found) if found else text)
            yield part.set_column(column, part.schema.field(column), pa.array(texts, part.schema.field(column).type))

    clean = docs.mapInArrow(batches, docs.schema)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def find_in_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digests of the personal data in all ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, trained_field(docs))
    order = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined(F.col("rule_spans")), 256).alias("base_sha256"),
                        joined(F.concat("rule_spans", "field_spans")).alias("spans"))
