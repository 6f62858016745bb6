"""Language of texts by a linear-chain conditional random field over words.

Every word gets a score for each language from its beginning, its ending, its
byte trigrams and itself as a lexicon entry; learned transition weights tie
neighbouring words together.  Forward-backward gives each word's language
probabilities, so a text that switches between languages is labelled in parts.
A chain is a line, or at most ``CHAIN_WORDS`` words of a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from cdnpulse.llm.sampling import sample_per_label
from cdnpulse.llm.textarrays import LOWER, find_words, span_hashes, text_blocks

CHAIN_WORDS = 64
FEATURE_BITS = 17
TEXTS_PER_LANGUAGE = 150
TRAINING_STEPS = 30
BLOCK = 1 << 20


def _buckets(codes: np.ndarray, kind: int) -> np.ndarray:
    """Feature numbers of hashed values; each kind of feature has its own salt."""
    codes = (codes.astype(np.uint64) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (codes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of words, end to end, and where each word's features begin."""
    n_grams = np.maximum(end - start - 2, 0)
    begin = np.concatenate(([0], np.cumsum(n_grams + 5)))[:-1]
    out = np.empty(int((n_grams + 5).sum()), dtype=np.int64)
    out[begin] = _buckets(hashes, 1)
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint64)
    length = end - start
    for k, size in enumerate((2, 3)):
        head, tail = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
        for j in range(size):
            head = head * np.uint64(256) + wide[start + np.minimum(j, length - 1)]
            tail = tail * np.uint64(256) + wide[end - 1 - np.minimum(j, length - 1)]
        out[begin + 1 + k] = _buckets(head, 100 + k * (1 << 30))
        out[begin + 3 + k] = _buckets(tail, 200 + k * (1 << 31))
    if n_grams.any():
        within = np.arange(n_grams.sum()) - np.repeat(np.cumsum(n_grams) - n_grams, n_grams)
        at = np.repeat(start, n_grams) + within
        codes = (wide[at] * np.uint64(256) + wide[at + 1]) * np.uint64(256) + wide[at + 2]
        out[np.repeat(begin, n_grams) + 5 + within] = _buckets(codes, 300)
    return out, begin


def _times(rows: np.ndarray, square: np.ndarray) -> np.ndarray:
    """Matrix product with a tiny matrix, without starting threads for it."""
    return np.einsum("ni,ij->nj", rows, square)


class Chains:
    """The words of a block of texts, in chains, with features per distinct word."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        data = LOWER[data]
        words = find_words(data, at)
        self.text, self.n_texts, n = words.text, len(at) - 1, len(words.text)
        hashes, first, self.word = np.unique(
            span_hashes(data, words.start, words.end), return_index=True, return_inverse=True)
        self.features, self.begin = _word_features(data, words.start[first], words.end[first], hashes)
        line = np.concatenate(([0], np.cumsum(data == 10)))[words.start]
        new = np.ones(n, dtype=bool)
        new[1:] = (words.text[1:] != words.text[:-1]) | (line[1:] != line[:-1])
        run = np.flatnonzero(new)
        place = np.arange(n) - np.repeat(run, np.diff(np.append(run, n)))
        start = np.flatnonzero(place % CHAIN_WORDS == 0)
        length = np.diff(np.append(start, n))
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        # At step t: the words at place t of all chains that are long enough.
        self.steps = [start[:np.searchsorted(-length, -t, "left")] + t for t in range(int(length[0]) if n else 0)]
        self.inner = np.ones(n, dtype=bool)  # words followed by one of their chain
        self.inner[start + length - 1] = False

    def marginals(self, weights: np.ndarray, moves: np.ndarray, count_moves: bool = False
                  ) -> tuple[np.ndarray, np.ndarray | None]:
        """Each word's probability of every language and, if wanted, the
        expected number of moves between languages."""
        n, k = len(self.word), moves.shape[0]
        if not n:
            return np.zeros((0, k), np.float32), np.zeros((k, k))
        scores = np.add.reduceat(weights[self.features], self.begin, axis=0)
        fit = np.exp(scores - scores.max(axis=1, keepdims=True))[self.word] + np.float32(1e-12)
        step = np.exp(moves).astype(np.float32)
        ahead, back = np.empty_like(fit), np.ones_like(fit)
        for t, at in enumerate(self.steps):
            value = fit[at] if t == 0 else _times(ahead[at - 1], step) * fit[at]
            ahead[at] = value / value.sum(axis=1, keepdims=True)
        for at in reversed(self.steps[1:]):
            value = _times(fit[at] * back[at], step.T)
            back[at - 1] = value / value.sum(axis=1, keepdims=True)
        both = ahead * back
        both /= both.sum(axis=1, keepdims=True)
        if not count_moves:
            return both, None
        inner = np.flatnonzero(self.inner)
        left, right = ahead[inner], fit[inner + 1] * back[inner + 1]
        right /= (_times(left, step) * right).sum(axis=1, keepdims=True)
        return both, step * np.einsum("ni,nj->ij", left, right)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Expected share of every language among the words of each text."""
        out = [np.zeros((0, len(self.languages)), np.float32)]
        for _, data, at in text_blocks(texts, BLOCK):
            chains = Chains(data, at)
            both, _ = chains.marginals(self.weights, self.moves)
            total = np.column_stack([np.bincount(chains.text, weights=column, minlength=chains.n_texts)
                                     for column in both.T])
            out.append((total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9)).astype(np.float32))
        return np.concatenate(out)


def fit_languages(labelled: list[tuple[str, str]], steps: int = TRAINING_STEPS) -> LanguageModel | None:
    """Weights that maximise the likelihood of labelled texts, whose words all
    carry their text's label; None without labelled texts.  Every language
    counts the same, however many words it has."""
    languages = sorted({language for _, language in labelled})
    if not languages:
        return None
    number = {language: k for k, language in enumerate(languages)}
    data, at = next(((d, a) for _, d, a in text_blocks(pa.array([t for t, _ in labelled], pa.large_string()), 1 << 62)))
    chains, k = Chains(data, at), len(languages)
    label = np.array([number[language] for _, language in labelled])[chains.text]
    truth = np.eye(k, dtype=np.float32)[label]
    share = (1 / np.maximum(np.bincount(label, minlength=k), 1) / k).astype(np.float32)[label][:, None]
    inner = np.flatnonzero(chains.inner)
    seen = np.einsum("ni,nj->ij", truth[inner], truth[inner + 1])
    weights, moves = np.zeros((1 << FEATURE_BITS, k), np.float32), np.zeros((k, k))
    past, past_moves = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    owner = np.repeat(np.arange(len(chains.begin)), np.diff(np.append(chains.begin, len(chains.features))))
    for _ in range(steps if len(chains.word) else 0):
        both, expected = chains.marginals(weights, moves, count_moves=True)
        off = (truth - both) * share
        for j in range(k):
            per_word = np.bincount(chains.word, weights=off[:, j], minlength=len(chains.begin))
            slope = np.bincount(chains.features, weights=per_word[owner], minlength=len(weights)) - 1e-6 * weights[:, j]
            past[:, j] += slope ** 2
            weights[:, j] += 0.3 * slope / np.sqrt(past[:, j])
        slope = (seen - expected) / max(len(inner), 1) - 1e-3 * moves
        past_moves += slope ** 2
        moves += 0.2 * slope / np.sqrt(past_moves)
    return LanguageModel(languages, weights, moves)


def learn_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Model from a table ``key, text, label``, fitted to about ``per_language``
    whole texts of each label."""
    return fit_languages(sample_per_label(labelled, per_language))


def identify_language(text: Column, model: LanguageModel | None) -> Column:
    """``lang`` and ``score`` of a whole text: the language of most of its words
    and their share.  A text that is null or has no letter is ``und`` with score
    0, and so is every text without a model."""
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    @F.arrow_udf(ArrayType(FloatType()))
    def shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(model.shares(texts)), pa.list_(pa.float32()))

    share = shares(text)
    languages = F.array(*map(F.lit, model.languages))
    best = F.array_max(F.zip_with(share, languages, lambda s, l: F.struct(s.alias("score"), l.alias("lang"))))
    known = F.struct(best["lang"].alias("lang"), best["score"].cast("double").alias("score"))
    return F.when(text.rlike(r"\p{L}"), known).otherwise(unknown)
