"""Toxicity scores from a subsequence string kernel and a support vector machine.

Texts are read as fragments: words, letters written apart, and overlapping cuts of long strings.
Two fragments are as similar as the characters they share in order, gaps allowed, so an insult
with inserted, doubled or inflected characters stays near the plain one. The machine works on the
kernel's values at landmark fragments (Nyström). A document is judged by its most toxic fragments
and by how dense they stand, as one word in a long text may look like an insult by chance.
Training knows only which documents are toxic and finds their insults itself. Abuse made of
ordinary words, such as a threat, has no such fragment. If toxic documents are left that no single
fragment tells, a second machine learns from phrases of three words, and then reads all of them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrforge.llm.training import fitted
from addrforge.tables import read_table

#: Labelled documents that training reads at most, of each label.
TRAINING_DOCUMENTS = 2_000
#: Characters of the longest text that training reads.
TRAINING_LENGTH = 30_000
#: Landmark fragments at most, and clean fragments in one round of training.
LANDMARKS, CLEAN_FRAGMENTS = 160, 6_000
#: Subsequences of three characters; each character they span lowers their weight to this part.
ORDER, DECAY = 3, 0.6
#: Longest fragment; longer strings are cut every half of it.
LONGEST = 16
ROUNDS = 3
#: Cost of a training error.
COST = 20.0
#: How much more often than in clean documents a fragment occurs in toxic ones to tell them.
LEAST_TIMES = 20
#: Fragments whose scores one Python process remembers while it reads a part of the texts.
REMEMBERED = 400_000

#: Fragments of documents that are scored at once.
BATCH_FRAGMENTS = 500_000

#: The decision that stands in where there is no fragment.
NO_EVIDENCE = -1.5

#: Character classes: end marks, a to z, others by code, and everything that is no letter.
CLASSES = 48
#: Signs at the ends of words.
EDGES = re.compile(r"[^\w\s]+(?!\S)|(?<!\S)[^\w\s]+")
SPACED = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")
SENTENCE_END = re.compile(r"[.!?…]+(?=\s|\Z)|[\r\n]+")
#: Words in a phrase, and how much of each is read.
PHRASE_WORDS, WORD_START = 3, 5
#: Distinct phrases of clean documents that training compares, about.
CLEAN_PHRASES = 100_000


def fragments(text: str) -> Iterator[str]:
    """The fragments of a whole text, in lower case."""
    text = text.lower()
    for word in EDGES.sub(" ", text).split():
        if len(word) <= LONGEST:
            yield word
        else:
            for at in range(0, len(word) - LONGEST // 2, LONGEST // 2):
                yield word[at:at + LONGEST]
    for letters in SPACED.finditer(text):
        joined = "".join(letters[0].split())
        for at in range(0, max(1, len(joined) - LONGEST // 2), LONGEST // 2):
            yield joined[at:at + LONGEST]


def phrases(text: str) -> Iterator[str]:
    """The starts of every three words that follow each other in a sentence (or of its only two)."""
    for sentence in SENTENCE_END.split(text.lower()):
        words = [word[:WORD_START] for word in EDGES.sub(" ", sentence).split()]
        for at in range(max(len(words) - PHRASE_WORDS + 1, int(len(words) == 2))):
            yield " ".join(words[at:at + PHRASE_WORDS])


def _class_of() -> np.ndarray:
    """The class of each character below U+0250; all above take a class by their code."""
    table = np.full(0x250, CLASSES - 1, dtype=np.int32)
    for code in range(0x250):
        if "a" <= chr(code) <= "z":
            table[code] = code - 96
        elif code > 0x7F and chr(code).isalpha():
            table[code] = 27 + code % 20
    return table


CLASS_OF = _class_of()


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places in the list, and their character classes with
    a mark (class 0) at either end, one column per word."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        if length + 2 < ORDER:
            continue
        for some in np.array_split(at, len(at) // 4096 + 1):
            codes = np.array([words[i] for i in some], dtype=f"<U{length}").view("<u4").reshape(len(some), -1).T
            classes = np.where(codes < 0x250, CLASS_OF[np.minimum(codes, 0x24F)], 27 + (codes % 20).astype(np.int32))
            yield some, np.ascontiguousarray(np.pad(classes, ((1, 1), (0, 0))))


def subsequences(classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.float32]]:
    """The number of the subsequence at each choice of three places, for all words, and its weight."""
    length = len(classes)
    for i in range(length - 2):
        for j in range(i + 1, length - 1):
            pair = (classes[i] * CLASSES + classes[j]) * CLASSES
            for k in range(j + 1, length):
                yield pair + classes[k], np.float32(DECAY ** (k - i + 1))


def norms(classes: np.ndarray) -> np.ndarray:
    """The square root of each word's kernel value with itself, by dynamic programming over
    pairs of prefixes."""
    length, n = classes.shape
    decay = np.float32(DECAY)
    same = {(i, j): (classes[i] == classes[j]) * (decay * decay) for i in range(length) for j in range(length)}
    one, zero = np.ones(n, dtype=np.float32), np.zeros(n, dtype=np.float32)
    inner = {(i, j): one for i in range(length + 1) for j in range(length + 1)}
    for order in range(1, ORDER):
        longer = {(i, j): zero for i in range(length + 1) for j in range(length + 1)}
        for i in range(order - 1, length):
            run = zero
            for j in range(order - 1, length):
                run = run * decay + same[i, j] * inner[i, j]
                longer[i + 1, j + 1] = longer[i, j + 1] * decay + run
        inner = longer
    return np.sqrt(np.maximum(sum(same[at] * inner[at] for at in same), 1e-12))


@dataclass
class ToxicityModel:
    """The machine, folded into one weight for each subsequence."""

    weights: np.ndarray
    bias: float
    #: Weights of what ``evidence`` gives, and a constant.
    judge: np.ndarray
    #: The machine for phrases, if there is one.
    phrases: ToxicityModel | None = None

    def read(self, text: str) -> set[str]:
        """All that is judged of a text: fragments, and phrases (which have spaces) if they tell."""
        return {*fragments(text), *phrases(text)} if self.phrases else set(fragments(text))

    def decide_all(self, found: list[str]) -> dict[str, float]:
        """Decisions on fragments and phrases."""
        if not self.phrases:
            return dict(zip(found, self.decide(found).tolist()))
        single, several = [f for f in found if " " not in f], [f for f in found if " " in f]
        return dict(zip(single + several, self.decide(single).tolist() + self.phrases.decide(several).tolist()))

    def decide(self, words: list[str]) -> np.ndarray:
        """The distance of each fragment from the boundary; positive is toxic."""
        out = np.full(len(words), self.bias, dtype=np.float32)
        for at, classes in by_length(words):
            total = np.zeros(len(at), dtype=np.float32)
            for number, weight in subsequences(classes):
                total += self.weights[number] * weight
            out[at] += total / norms(classes)
        return out

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """How likely documents with such evidence (a row each) are toxic."""
        return 1 / (1 + np.exp(-np.clip(evidence @ self.judge[:-1] + self.judge[-1], -30, 30)))


def evidence(decisions: list[float]) -> tuple[float, float, float]:
    """What a document's fragments say: the two highest decisions, and the logarithm of the part
    of its distinct fragments that look toxic. Without fragments it is as clean as can be."""
    if not decisions:
        return NO_EVIDENCE, NO_EVIDENCE, -6.0
    told = np.array(decisions)
    first, second = np.sort(np.concatenate([told, [NO_EVIDENCE, NO_EVIDENCE]]))[:-3:-1]
    toxic = (1 / (1 + np.exp(-8 * told))).sum()
    return float(first), float(second), float(np.log((toxic + 0.05) / (len(told) + 20)))


def landmark_features(landmarks: list[str]) -> np.ndarray:
    """The normalized weight of every subsequence in each landmark (a column each)."""
    table = np.zeros((CLASSES ** ORDER, len(landmarks)), dtype=np.float32)
    for at, classes in by_length(landmarks):
        size = norms(classes)
        for number, weight in subsequences(classes):
            table[number, at] += weight / size
    return table


def kernel(words: list[str], table: np.ndarray) -> np.ndarray:
    """Normalized kernel values of all words with the landmarks of ``table``."""
    out = np.zeros((len(words), table.shape[1]), dtype=np.float32)
    for at, classes in by_length(words):
        total = np.zeros((len(at), table.shape[1]), dtype=np.float32)
        for number, weight in subsequences(classes):
            total += table[number] * weight
        out[at] = total / norms(classes)[:, None]
    return out


def _support_vector_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights (the last is the bias) that minimize squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        xs = x[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + xs.T @ x[inside], xs.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = 0.5 * (w + new) if _ > 15 else new
    return w


def _witnesses(toxic: list[set[str]], clean: Counter, n_clean: int, least: int = 0) -> dict[str, int]:
    """Fragments that tell toxic documents: found in at least ``LEAST_TIMES`` as large a part of
    them as of the clean ones. They are taken from the most frequent on, as long as a fifth of
    their documents are not explained yet, so that what copies of one text share counts once."""
    where: dict[str, list[int]] = {}
    for i, words in enumerate(toxic):
        for word in words:
            where.setdefault(word, []).append(i)
    least = least or (2 if len(toxic) > 20 else 1)
    telling = [w for w, docs in where.items() if len(w) > 2 and len(docs) >= least
               and len(docs) * n_clean >= LEAST_TIMES * len(toxic) * clean[w]]
    still_open, found = set(range(len(toxic))), {}
    for word in sorted(telling, key=lambda w: (-len(where[w]), w)):
        new = still_open.intersection(where[word])
        if 5 * len(new) >= len(where[word]) or 50 * len(where[word]) >= len(toxic):
            found[word] = len(where[word])
            still_open -= new
    return found


def _judge(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the evidence, by Newton steps. Its constant is then
    moved to the boundary with the fewest errors, as some labels are wrong."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.diag([0.05] * (x.shape[1] - 1) + [1e-4])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    told = x @ w
    order = np.argsort(-told)
    errors = toxic.sum() + np.concatenate([[0], np.cumsum(np.where(toxic[order], -1, 1))])
    best = np.flatnonzero(errors == errors.min())
    k = best[len(best) // 2]
    ends = np.concatenate([[told.max() + 1], told[order], [told.min() - 1]])
    w[-1] -= (ends[k] + ends[k + 1]) / 2
    return w


def _fit(found: dict[str, int], clean: Counter) -> tuple[ToxicityModel, list[str], np.ndarray]:
    """A machine that tells the fragments ``found`` from clean ones, and its decisions on all clean
    ones. After each round it also learns from the clean fragments that it finds most toxic."""
    known = sorted(clean.keys() - found.keys())
    random = np.random.default_rng(7)
    negatives = {known[i] for i in random.choice(len(known), min(CLEAN_FRAGMENTS // 2, len(known)), replace=False)}
    negatives |= {w for w, _ in clean.most_common(CLEAN_FRAGMENTS // 2)} - found.keys()
    positives = list(found)
    for turn in range(ROUNDS):
        plain = sorted(negatives)
        landmarks = positives[:LANDMARKS // 2]
        landmarks += [plain[i] for i in random.choice(len(plain), min(LANDMARKS - len(landmarks), len(plain)), replace=False)]
        table = landmark_features(landmarks)
        values, vectors = np.linalg.eigh(kernel(landmarks, table).astype(np.float64))
        keep = values > 1e-4 * values.max()
        root = vectors[:, keep] / np.sqrt(values[keep])
        y = np.repeat([1.0, -1.0], [len(positives), len(plain)])
        cost = np.where(y > 0, COST * max(1.0, len(plain) / 10 / len(positives)), COST)
        w = _support_vector_machine(kernel(positives + plain, table) @ root, y, cost)
        model = ToxicityModel((table @ (root @ w[:-1])).astype(np.float32), float(w[-1]), np.zeros(4))
        told = model.decide(known)
        if turn + 1 < ROUNDS:
            negatives |= {known[i] for i in np.argsort(-told)[:CLEAN_FRAGMENTS // 4]}
    return model, known, told


def _phrase_machine(toxic: list[str], clean: list[str]) -> ToxicityModel | None:
    """A machine for the phrases that tell ``toxic`` texts; None if there are none. A phrase must
    occur in texts that have little else in common, as copies of one text share all phrases."""
    if not toxic or not clean:
        return None
    met: dict[str, str] = {}
    own = [{met.setdefault(phrase, phrase) for phrase in phrases(text)} for text in toxic]
    least = max(3, len(toxic) // 50)
    times = Counter(phrase for some in own for phrase in some)
    often = {phrase for phrase, n in times.items() if n >= least}
    first: dict[str, set[str]] = {}
    apart = set()
    for some in own:
        for phrase in some & often - apart:
            other = first.setdefault(phrase, some)
            if other is not some and 2 * len(other & some) < min(len(other), len(some)):
                apart.add(phrase)
    if not apart:
        return None
    met.clear()
    step = sum(map(len, clean)) // (6 * CLEAN_PHRASES) + 1
    seen: Counter = Counter()
    for text in clean:
        seen.update(p for p in set(phrases(text)) if p in apart or crc32(p.encode("utf-8", "replace")) % step == 0)
    found = _witnesses([some & apart for some in own], seen, len(clean), least)
    return _fit(found, seen)[0] if found and seen.keys() - found.keys() else None


def train(rows: Iterable[tuple[str | None, int]]) -> ToxicityModel:
    """Fit the machine on documents with labels (1: toxic).

    It starts from fragments that tell toxic documents and some of the clean documents, then adds
    the clean fragments that it finds most toxic, and fits again. Toxic documents without such a
    fragment are searched for telling phrases. Without a document of either label every text scores
    as the labels go (one half if there are none)."""
    toxic, others = [], []
    texts: tuple[list[str], list[str]] = ([], [])
    met: dict[str, str] = {}  # one string for each fragment, however many documents hold it
    for text, label in rows:
        texts[0 if label else 1].append(text or "")
        (toxic if label else others).append({met.setdefault(word, word) for word in fragments(text or "")})
    clean = Counter(word for words in others for word in words)
    found = _witnesses(toxic, clean, len(others))
    by_phrase = _phrase_machine([text for text, words in zip(texts[0], toxic) if words.isdisjoint(found)], texts[1])
    flat = np.zeros(CLASSES ** ORDER, dtype=np.float32)
    if found and clean:
        model, known, told = _fit(found, clean)
    elif by_phrase:
        model = ToxicityModel(flat, NO_EVIDENCE, np.zeros(4))
    else:
        return ToxicityModel(flat, 0.0, np.array([0, 0, 0, np.log((len(toxic) + 0.5) / (len(others) + 0.5))]))
    is_toxic = np.arange(len(toxic) + len(others)) < len(toxic)
    if by_phrase:
        model.phrases = by_phrase
        del toxic, others, clean, met
        told = _reader(model)(texts[0] + texts[1])
    else:
        rest = sorted(set().union(*toxic) - set(known))
        score = dict(zip(known, told.tolist())) | dict(zip(rest, model.decide(rest).tolist()))
        told = np.array([evidence([score[word] for word in words]) for words in toxic + others])
    model.judge = _judge(told, is_toxic)
    return model


def _reader(model: ToxicityModel):
    """A function from texts to their evidence (a row each), which remembers fragments it has met."""
    known: dict[str, float] = {}

    def read(texts: Iterable[str | None]) -> np.ndarray:
        told, waiting, held = [], [], 0

        def judge() -> None:
            if len(known) > REMEMBERED:
                known.clear()
            known.update(model.decide_all(list(set().union(*waiting) - known.keys())))
            told.extend(evidence(list(map(known.__getitem__, words))) for words in waiting)
            waiting.clear()

        for text in texts:
            waiting.append(model.read(text or ""))
            held += len(waiting[-1])
            if held > BATCH_FRAGMENTS:
                judge()
                held = 0
        judge()
        return np.array(told).reshape(-1, 3)

    return read


def _scorer(model: ToxicityModel):
    """A function from a column of texts to their scores."""
    read = _reader(model)
    return lambda texts: model.probability(read(text.as_py() for text in texts))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``: the probability, from 0 to 1, that the whole text
    is toxic. A null or empty text has no fragment and scores as an empty one. Repeated rows score
    alike; other columns are not read."""

    def batches(parts):
        scores = _scorer(model)
        for part in parts:
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores(part.column(1)), pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(batches, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is not toxic (a score below one half)."""
    column = docs.columns.index("text")

    def batches(parts):
        scores = _scorer(model)
        for part in parts:
            yield part.filter(pa.array(scores(part.column(column)) < 0.5))

    return docs.mapInArrow(batches, docs.schema)


def training_sample(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Texts and labels of at most ``most`` toxic and as many clean documents, chosen by a hash of
    their ids; labels other than 0 and 1 and texts beyond ``TRAINING_LENGTH`` are left out."""
    chosen = [labels.filter(F.col("toxic") == label).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    short = docs.select("doc_id", "text").filter(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_LENGTH)
    return short.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic")


def held_out() -> Column:
    """Every fifth document by a checksum of its id: never trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def trained_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The machine fitted on those ``labels`` that are not held out."""
    return fitted(training_sample(docs, labels.filter(~held_out())), train)


def score_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, with ``labels`` of four fifths as training data."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return score_documents(docs, trained_model(docs, labels)).select("doc_id", held_out().alias("held_out"), "score",
                                               (F.col("score") >= 0.5).cast("int").alias("predicted"))
