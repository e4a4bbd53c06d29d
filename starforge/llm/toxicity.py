"""Toxic spans by a linear-chain conditional random field.

Only whole documents carry labels, so tokens are labelled first: a word beginning (or word) that
is found, or repeated, in toxic documents more often than chance allows marks its tokens as toxic.
A two-state chain is then trained on those tokens and learns how much each mark is worth, as clean
documents can hold it too.  Its forward-backward marginals give the offending spans and one score
per document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.texts import held_out, labelled_sample, read_table, slices

TOKEN = re.compile(r"\w+")
PREFIXES = (3, 4, 5, 6, 7)
TIMES = (1, 2, 4)        # how often a text repeats a feature, in a thousand words
COPY = 0.5               # share of common word pairs from which a text is a copy
MAX_TOXIC_TEXTS = 1_000
MAX_CLEAN_TEXTS = 3_000
CHAIN_TOKENS = 60_000
SPAN_MARGINAL = 0.5
LEAST_MARGINAL = 0.01
MEMO_WORDS = 400_000

RESULT = "score double, spans array<struct<start:int,end:int,marginal:double>>"


def features(word: str) -> list[str]:
    """Beginnings of the word (marked with a dash) and the word itself."""
    return [f"{word[:n]}-" for n in PREFIXES if len(word) >= n] + [word]


Mark = tuple[str, int]   # a feature, and how often a text has it at least


@dataclass
class ToxicityModel:
    """Weights of the toxic state against the clean one; ``transition[i][j]`` follows i with j."""

    weights: dict[Mark, float] = field(default_factory=dict)
    bias: float = -12.0
    transition: tuple = ((0.5, 0.5), (0.5, 0.5))


def repeats(count: int, n_words: int) -> int:
    """Occurrences in a thousand words, and at least 1; a shorter text counts as a thousand."""
    return max(1, count * 1_000 // max(1_000, n_words))


class Marker(dict):
    """Marked features by word; emptied when full, so that its memory stays bounded."""

    def __init__(self, marks: Iterable[Mark]):
        super().__init__()
        self.times: dict[str, list[int]] = {}
        for feature, least in sorted(marks):
            self.times.setdefault(feature, []).append(least)
        self.heads = {f[:PREFIXES[0]] for f in self.times}

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= MEMO_WORDS:
            self.clear()
        known = word[:PREFIXES[0]] in self.heads
        value = self[word] = tuple(f for f in features(word) if f in self.times) if known else ()
        return value

    def marks(self, words: list[str]) -> list[tuple[Mark, ...]] | None:
        """For each word of a text the highest mark that each of its features reaches, if any."""
        own = list(map(self.__getitem__, words))
        if not any(own):
            return None
        reached = {}
        for feature, count in Counter(f for found in own for f in found).items():
            often = repeats(count, len(words))
            if passed := [least for least in self.times[feature] if least <= often]:
                reached[feature] = (feature, passed[-1])
        return [tuple(reached[f] for f in found if f in reached) for found in own] \
            if reached else None


def _states(odds: np.ndarray, first: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Filtered state probabilities of consecutive chains, one row per token.

    The tokens are cut into lanes that advance side by side.  A first pass multiplies each lane's
    2x2 step matrices, the products carry the state from lane to lane, and a second pass fills in
    every token, so the result equals that of one long loop.
    """
    n = len(odds)
    width = max(1, math.isqrt(n))
    steps = -(-n // width)
    pad = steps * width - n
    toxic = np.concatenate([1 / (1 + np.exp(-odds)), np.full(pad, 0.5)]).reshape(width, steps).T
    reset = np.concatenate([first, np.zeros(pad, bool)]).reshape(width, steps).T
    emit = np.stack([1 - toxic, toxic], axis=-1)
    even = np.full((2, 2), 0.5)
    product = np.tile(np.eye(2), (width, 1, 1))
    for t in range(steps):
        move = np.where(reset[t][:, None, None], even, transition)
        product = (product @ move) * emit[t][:, None, :]
        product /= product.sum(axis=(1, 2), keepdims=True)
    carried = np.empty((width, 2))
    state = np.array([0.5, 0.5])
    for lane in range(width):
        carried[lane] = state
        state = state @ product[lane]
        state = state / state.sum()
    out = np.empty((steps, width, 2))
    state = carried
    for t in range(steps):
        moved = np.where(reset[t][:, None], 0.5, state @ transition)
        state = moved * emit[t]
        state /= state.sum(axis=1, keepdims=True)
        out[t] = state
    return out.transpose(1, 0, 2).reshape(-1, 2)[:n]


def chain_marginals(odds: np.ndarray, first: np.ndarray,
                    transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxic marginal of every token, and of every adjacent pair the expected transitions.

    ``first`` marks the first token of each document.  Backward messages are the same recursion
    over the reversed tokens.
    """
    forward = _states(odds, first, transition)
    last = np.append(first[1:], True)
    ahead = _states(odds[::-1], last[::-1], transition.T)[::-1]
    emit = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], axis=-1)
    both = forward * ahead / np.maximum(emit, 1e-300)
    toxic = both[:, 1] / both.sum(axis=1)
    joined = forward[:-1, :, None] * transition * ahead[1:, None, :]
    joined = joined[~first[1:]]
    joined /= joined.sum(axis=(1, 2), keepdims=True)
    return toxic, joined.sum(axis=0)


def without_copies(texts: list[str]) -> list[str]:
    """Drop texts that have COPY of their word pairs, or more, in common with an earlier text.

    Only texts that share one of 16 smallest hashes are compared; copies almost always do.
    """
    odds = np.random.default_rng(7).integers(1 << 31, 1 << 32, 16, np.uint64) | np.uint64(1)
    holders: dict[tuple[int, int], list[int]] = {}
    kept: list[str] = []
    pairs_of: list[set[int]] = []
    for text in texts:
        words = TOKEN.findall(text.lower())
        pairs = {zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])} or {
            zlib.crc32(text.encode())}
        hashes = np.fromiter(pairs, np.uint64, len(pairs))
        least = [(k, int((hashes * odd % np.uint64(2**61 - 1)).min())) for k, odd in enumerate(odds)]
        near = {i for key in least for i in holders.get(key, ())}
        if any(len(pairs & pairs_of[i]) >= COPY * len(pairs | pairs_of[i]) for i in near):
            continue
        for key in least:
            holders.setdefault(key, []).append(len(kept))
        kept.append(text)
        pairs_of.append(pairs)
    return kept


def _marks_held(text: str, heads: set[str] | None = None) -> list[Mark]:
    """Every mark that a text reaches, for words with one of ``heads``."""
    words = TOKEN.findall(text.lower())
    counts: Counter[str] = Counter()
    for word, count in Counter(words).items():
        if heads is None or word[:PREFIXES[0]] in heads:
            for feature in features(word):
                counts[feature] += count
    return [(f, least) for f, count in counts.items() for least in TIMES
            if least <= repeats(count, len(words))]


def toxic_marks(toxic: list[str], clean: list[str]) -> set[Mark]:
    """Marks that are found in toxic documents more often than chance allows.

    The toxic share of a mark's documents must lie so far above that of all documents that chance
    would lift any of the marks tried as far with a probability below 1 % (Chernoff's bound).
    A beginning gives way to a longer one with stronger evidence, which it only reflects.
    ``toxic`` must hold no copies, which would promote their ordinary words.
    """
    found = Counter(m for text in toxic for m in _marks_held(text))
    if not found or not clean:
        return set()
    base = len(toxic) / (len(toxic) + len(clean))
    needed = math.log(100 * len(found))
    # Even if no clean document has it, a rarer mark cannot reach the bound.
    tried = {m: n for m, n in found.items() if n * -math.log(base) >= needed}
    heads = {f[:PREFIXES[0]] for f, _ in tried}
    elsewhere = Counter(m for text in clean for m in _marks_held(text, heads) if m in tried)
    evidence: dict[Mark, float] = {}
    best: dict[str, float] = {}
    for mark, n in tried.items():
        share = n / (n + elsewhere[mark])
        if share > base:
            value = n * math.log(share / base)
            if elsewhere[mark]:
                value += elsewhere[mark] * math.log((1 - share) / (1 - base))
            if value >= needed:
                evidence[mark] = value
                best[mark[0]] = max(value, best.get(mark[0], 0.0))
    longer: dict[str, float] = {}
    for feature, value in best.items():
        for shorter in features(feature.rstrip("-"))[:-1]:
            if shorter != feature:
                longer[shorter] = max(value, longer.get(shorter, 0.0))
    return {m for m in evidence if longer.get(m[0], 0.0) <= best[m[0]]}


def _rare_marks_first(texts: list[str], marker: Marker) -> list[str]:
    """Order texts so that the chain soon sees every mark; those without any come last."""
    seen: Counter[Mark] = Counter()
    turns = []
    for text in texts:
        held = {m for own in marker.marks(TOKEN.findall(text.lower())) or () for m in own}
        turns.append(min((seen[m] for m in held), default=len(texts)))
        seen.update(held)
    return [texts[i] for i in sorted(range(len(texts)), key=turns.__getitem__)]


def fit_toxicity(toxic: list[str], clean: list[str], rounds: int = 25) -> ToxicityModel:
    """Train the chain on tokens labelled by ``toxic_marks``; without any, every score is low."""
    toxic = without_copies(toxic)
    names = sorted(toxic_marks(toxic, clean))
    if not names:
        return ToxicityModel()

    marker = Marker(names)
    toxic, hard = (_rare_marks_first(texts, marker) for texts in (toxic, clean))
    tokens: list[tuple[Mark, ...]] = []
    starts: list[int] = []
    labels: list[bool] = []
    for pair in zip(toxic, [*hard, *[""] * len(toxic)], strict=False):
        for text, label in zip(pair, (True, False), strict=True):
            if words := TOKEN.findall(text.lower()):
                starts.append(len(tokens))
                found = marker.marks(words) or [()] * len(words)
                tokens += found
                labels += [label and bool(marks) for marks in found]
        if len(tokens) > CHAIN_TOKENS:
            break
    first = np.zeros(len(tokens), bool)
    first[starts] = True
    # Tokens with the same marks are alike; those without any carry the bias alone.
    vocabulary = {marks: i for i, marks in enumerate(dict.fromkeys(tokens))}
    token = np.fromiter((vocabulary[marks] for marks in tokens), np.int64, len(tokens))
    column = {mark: i for i, mark in enumerate(names)}
    pairs = [(i, column[mark]) for marks, i in vocabulary.items() for mark in marks]
    rows, columns = np.array(pairs, np.int64).reshape(-1, 2).T
    share = np.bincount(rows, minlength=len(vocabulary))
    gold = np.array(labels, float)
    within = ~first[1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (gold[:-1][within].astype(int), gold[1:][within].astype(int)), 1)
    weights, bias, moves = np.full(len(names), 4.0), -6.0, np.zeros((2, 2))
    scale = max(1.0, gold.sum())
    for _ in range(rounds):
        odds = (np.bincount(rows, weights[columns] / share[rows], len(vocabulary)) + bias)[token]
        transition = np.exp(moves - moves.max())
        toxicity, expected = chain_marginals(odds, first, transition / transition.sum())
        off = gold - toxicity
        by_word = np.bincount(token, off, len(vocabulary))
        step = np.bincount(columns, by_word[rows] / share[rows], len(names))
        held = np.maximum(1.0, np.bincount(columns, np.bincount(token, gold, len(vocabulary))
                                           [rows], len(names)))
        weights += 4.0 * step / held - 0.002 * weights
        bias += 2.0 * off.sum() / scale
        moves += 0.5 * (seen - expected) / np.maximum(seen.sum(axis=1, keepdims=True), 1)
    transition = np.exp(moves - moves.max())
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), float(bias),
                         tuple(map(tuple, (transition / transition.sum()).tolist())))


def tag_texts(texts: list[str], model: ToxicityModel, marker: Marker | None = None) -> list[tuple]:
    """(score, spans) of each text; a span is (start, end, marginal) in characters.

    The score is the chance that any token is toxic, over tokens with a marginal of 0.01 or more.
    """
    marker = Marker(model.weights) if marker is None else marker
    weights = model.weights
    # Where no word speaks for toxicity every marginal is the same, and below the least one.
    asked, odds_of = [], []
    for i, text in enumerate(texts):
        if marks := marker.marks(TOKEN.findall(text.lower())):
            # Overlapping beginnings of one word share their weight.
            odds_of.append([model.bias + (sum(map(weights.__getitem__, own)) / len(own) if own
                                          else 0.0) for own in marks])
            asked.append(i)
    out: list[tuple] = [(0.0, [])] * len(texts)
    if not asked:
        return out
    odds = np.concatenate(odds_of)
    counts = np.array(list(map(len, odds_of)))
    ends = np.cumsum(counts)
    first = np.zeros(len(odds), bool)
    first[ends - counts] = True
    marginal, _ = chain_marginals(odds, first, np.array(model.transition))
    hits = np.flatnonzero(marginal >= LEAST_MARGINAL)
    owner = np.searchsorted(ends, hits, side="right")
    for doc in np.unique(owner):
        own = hits[owner == doc]
        score = 1 - math.exp(np.log1p(-np.minimum(marginal[own], 1 - 1e-12)).sum())
        chosen = {int(i - ends[doc] + counts[doc]): float(marginal[i])
                  for i in own if marginal[i] >= SPAN_MARGINAL}
        spans: list[list] = []
        if chosen:
            text = texts[asked[doc]].lower()
            # Lower-casing can change the length of a few letters; then spans index that form.
            previous = -2
            for k, match in enumerate(TOKEN.finditer(text)):
                if k in chosen:
                    if previous == k - 1:
                        spans[-1][1] = match.end()
                        spans[-1][2] = max(spans[-1][2], chosen[k])
                    else:
                        spans.append([match.start(), match.end(), chosen[k]])
                    previous = k
        out[asked[doc]] = (min(1.0, score), spans)
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   into: str = "toxicity") -> DataFrame:
    """Add the struct ``into`` (score, spans) to every row; other columns stay in the JVM.

    Null and empty texts score 0 without spans.  A column already named ``into`` is replaced.
    """
    @F.pandas_udf(RESULT)
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        marker = Marker(model.weights)
        for batch in batches:
            texts = batch.fillna("").tolist()
            rows: list[tuple] = []
            for start, end in slices([len(t) for t in texts]):
                rows += tag_texts(texts[start:end], model, marker)
            yield pd.DataFrame({
                "score": [r[0] for r in rows],
                "spans": [[{"start": a, "end": b, "marginal": m} for a, b, m in r[1]]
                          for r in rows]})

    return docs.withColumn(into, tag.asNondeterministic()(F.col(text)))


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most MAX_TOXIC_TEXTS and MAX_CLEAN_TEXTS labelled texts outside the held-out third."""
    sample = labelled_sample(docs, labels, "toxic", {1: MAX_TOXIC_TEXTS, 0: MAX_CLEAN_TEXTS},
                             lambda doc_id: ~held_out(doc_id, 3, 1))
    return fit_toxicity(sample[1], sample[0])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, verdict and offending spans of every document."""
    docs = read_table(spark, folder, "documents")
    model = fit_from_labels(docs, read_table(spark, folder, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.7).cast("int").alias("predicted"),
        F.col("toxicity.spans").alias("spans"))
