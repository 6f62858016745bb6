"""Toxicity of whole texts by a weighted lexicon.

Texts are folded first: case, look-alike letters of other scripts and digits
written for letters.  An Aho-Corasick automaton then finds every lexicon entry
at the start of a word in one pass.  Entries inside an exception phrase do not
count.  The summed weights, also in proportion to the text's length, give the
score.  Lexicon, weights, exceptions and scale are learned from a bounded
number of labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cdnpulse.operators.lookups import sized_broadcast

MAX_TEXTS_PER_LABEL = 2000
SHORTEST_STEM, LONGEST_STEM = 4, 14
MIN_ODDS = 20.0
END = " "

# Letters of other scripts that look like Latin ones, and signs used for letters.
LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтвнαοερνικτ", "aeopcyxijsdhkmtbhaoepvikt"))
LEET = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_FOLD = str.maketrans(LOOKALIKES | LEET)
_WORD = re.compile(r"[^\W_]+")


def fold(text: str) -> str:
    return text.lower().translate(_FOLD)


@dataclass
class Lexicon:
    """Entries with weights (an entry ending in ``END`` is a whole word, any
    other a word's beginning), exception phrases, and the logistic scale."""

    weights: dict[str, float]
    exceptions: set[str]
    scale: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def __post_init__(self):
        self.automaton = ahocorasick.Automaton()
        for entry in [*self.weights, *self.exceptions]:
            self.automaton.add_word(entry.removesuffix(END), entry)
        self.automaton.make_automaton()

    def __getstate__(self):
        return self.weights, self.exceptions, self.scale

    def __setstate__(self, state):
        self.weights, self.exceptions, self.scale = state
        self.__post_init__()

    def hits(self, folded: str) -> list[tuple[int, str]]:
        """Start and entry of each match that begins a word, without those that
        an exception phrase covers."""
        if not self.weights:
            return []
        found = []
        for last, entry in self.automaton.iter(folded):
            start = last + 1 - len(entry.removesuffix(END))
            if start and folded[start - 1].isalnum():
                continue
            if entry.endswith(END) and folded[last + 1:last + 2].isalnum():
                continue
            found.append((start, entry))
        excused = {start for start, entry in found if entry in self.exceptions}
        return [(start, entry) for start, entry in found if start not in excused]

    def features(self, text: str | None) -> tuple[float, float]:
        """Summed weight, and the same for each hundred characters, on log scales."""
        folded = fold(text or "")
        total = sum(self.weights[entry] for _, entry in self.hits(folded))
        return math.log1p(total), math.log1p(100 * total / max(len(folded), 100))

    def score(self, text: str | None) -> float:
        total, dense = self.features(text)
        bias, a, b = self.scale
        return 1 / (1 + math.exp(-(bias + a * total + b * dense)))


def _stems(text: str) -> set[str]:
    out = set()
    for word in {w[:LONGEST_STEM + 1] for w in _WORD.findall(text)}:
        if len(word) >= SHORTEST_STEM:
            word += END
            out.update(word[:n] for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))
    return out


def _choose_entries(toxic: Counter, clean: Counter, texts: list[set[str]], n_clean: int) -> dict[str, float]:
    """Stems far more frequent in toxic texts, each of which explains toxic
    texts that earlier ones leave open.

    A stem gives way to a longer one found in nearly as many toxic texts.  Words
    that toxic texts share by chance, or as copies of each other, are left out
    because stronger entries explain those texts already."""
    least = max(2, 0.004 * len(texts))

    def odds(stem: str) -> float:
        return (toxic[stem] / len(texts)) / ((clean[stem] + 1) / n_clean)

    kept = {stem for stem, n in toxic.items() if n >= least and odds(stem) >= MIN_ODDS}
    longer: dict[str, int] = {}
    for stem in kept:
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), toxic[stem])
    kept = {stem for stem in kept if longer.get(stem, 0) < 0.95 * toxic[stem]}
    holders: dict[str, list[int]] = {stem: [] for stem in kept}
    for k, stems in enumerate(texts):
        for stem in stems & kept:
            holders[stem].append(k)
    found, chosen = [0] * len(texts), {}
    for stem in sorted(kept, key=lambda s: (-toxic[s] * math.log(odds(s)), s)):
        if any(stem.startswith(entry) or entry.startswith(stem) for entry in chosen):
            continue
        if sum(found[k] < 3 for k in holders[stem]) >= least:
            chosen[stem] = math.log(odds(stem))
            for k in holders[stem]:
                found[k] += 1
    return chosen


def _fit_scale(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression with classes of equal weight and a small ridge; the
    slopes stay nonnegative, so more hits never lower a score."""
    x = np.column_stack([np.ones(len(features)), features])
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    w = np.zeros(3)
    for _ in range(500):
        p = 1 / (1 + np.exp(-x @ w))
        w -= 2.0 * (x.T @ ((p - labels) * share) + 1e-3 * w)
        w[1:] = np.maximum(w[1:], 0)
    return tuple(w.tolist())


def learn_lexicon(labelled: Iterable[tuple[str | None, int]]) -> Lexicon:
    """Lexicon from texts labelled 1 (toxic) or 0.  Without texts of both kinds
    it is empty and every score is low."""
    rows = [(fold(text or ""), label) for text, label in labelled]
    counts, size = {0: Counter(), 1: Counter()}, Counter(label for _, label in rows)
    if not size[0] or not size[1]:
        return Lexicon({}, set())
    for text, label in rows:
        counts[label].update(_stems(text))
    toxic_texts = [_stems(text) for text, label in rows if label]
    lexicon = Lexicon(_choose_entries(counts[1], counts[0], toxic_texts, size[0]), set())
    phrases = {0: Counter(), 1: Counter()}
    for text, label in rows:
        phrases[label].update({" ".join(_WORD.findall(text[start:start + 60])[:2]) + END
                               for start, _ in lexicon.hits(text)})
    # An exception has two words; one alone would be the entry itself.
    exceptions = {phrase for phrase, n in phrases[0].items()
                  if " " in phrase.removesuffix(END) and n >= 3 and n >= 4 * phrases[1][phrase]}
    lexicon = Lexicon(lexicon.weights, exceptions)
    features = np.array([lexicon.features(text) for text, _ in rows])
    return Lexicon(lexicon.weights, exceptions, _fit_scale(features, np.array([label for _, label in rows])))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = MAX_TEXTS_PER_LABEL) -> list[tuple[str, int]]:
    """At most ``per_label`` texts of each label, chosen by a hash of the id.
    Rows without an id, a text or a label are passed over."""
    picked = None
    for label in (0, 1):
        some = (labels.where((F.col("toxic") == label) & F.col("doc_id").isNotNull())
                .select(F.col("doc_id").alias("label_id"), F.col("toxic").alias("label")).distinct()
                .orderBy(F.xxhash64("label_id"), "label_id").limit(per_label))
        picked = some if picked is None else picked.unionByName(some)
    rows = (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(sized_broadcast(picked, 2 * per_label), F.col("doc_id") == F.col("label_id"))
            .select("text", "label").limit(4 * per_label).collect())
    return sorted((r.text, r.label) for r in rows)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score of a whole text from 0 to 1; a null text scores like an empty one."""
    shared = lexicon

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shared.score(t.as_py()) for t in texts], pa.float64())

    return score(text)
