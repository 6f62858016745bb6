"""Quality of texts learned from good examples and unlabelled ones.

Good texts are easy to name, bad ones come in ever new kinds.  So the classifier
gets trusted positives and unlabelled texts only.  The share of good texts among
the unlabelled ones (the class prior) is estimated first.  With it, the risk on the
unseen bad texts is that on the unlabelled ones less that on the good ones among
them.  Training minimises this unbiased risk but keeps it from falling below zero,
where a flexible model would only fit noise.

A text is described by its words, their shapes and how soon they come again, each
hashed to a bucket.  Only bucket counts of a bounded sample reach Spark's driver,
never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cdnpulse.llm.textarrays import LOWER, find_words, mix, span_hashes, text_blocks
from cdnpulse.operators.lookups import sized_broadcast

BUCKET_BITS = 13
#: Texts that the model is fitted to, at most about so many of each kind.
POSITIVES, UNLABELLED = 1500, 3000
STEPS = 300
RIDGE = 1e-4
#: The prior is read off where at least this share of the positives lies.
PRIOR_SHARE = 0.2

# Kinds of bytes in a word's shape: lower case, upper case, digit, beyond ASCII, and each sign for itself.
_KIND = np.arange(256, dtype=np.uint64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 1, 2, 3, 4


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per block of texts: the bucket of every word, of its shape (first and last
    two bytes) and of the distance to its last occurrence in the text, in powers of
    two; the text each is in; and the number of texts."""
    for _, data, at in text_blocks(texts):
        words = find_words(data, at)
        kind = _KIND[data]
        shape = np.zeros(0, np.uint64)
        if len(words.start):
            second = np.where(words.end - words.start > 1, kind[words.end - 2], 0)
            shape = mix(kind[words.start] << np.uint64(16) | second << np.uint64(8) | kind[words.end - 1])
        word = span_hashes(LOWER[data], words.start, words.end)
        order = np.lexsort((word, words.text))  # equal words of a text stay in order
        again = (np.diff(words.text[order], prepend=-1) == 0) & (np.diff(word[order], prepend=np.uint64(0)) == 0)
        gap = np.zeros(len(word), np.uint64)
        gap[order] = np.where(again, 1 + np.log2(np.maximum(np.diff(order, prepend=-1), 1)).astype(np.int64), 0)
        hashes = np.concatenate([word, shape + np.uint64(1), gap + np.uint64(1 << 40)])
        yield (mix(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.tile(words.text, 3), len(at) - 1


@dataclass
class QualityModel:
    """Weight per bucket, averaged over a text's words; ``prior`` is the estimated
    share of good texts."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for bucket, text, n in text_features(texts):
            total = np.bincount(text, weights=self.weights[bucket], minlength=n)
            logit = total / np.maximum(np.bincount(text, minlength=n), 1) + self.bias
            out.append(1 / (1 + np.exp(-logit)))
        return np.concatenate(out)


@dataclass
class Sample:
    """Texts as rows of bucket shares: entries ``text, bucket, share``, and which
    texts are positives."""

    text: np.ndarray
    bucket: np.ndarray
    share: np.ndarray
    positive: np.ndarray

    def part(self, texts: np.ndarray) -> Sample:
        """The texts of a mask."""
        kept = texts[self.text]
        return Sample((np.cumsum(texts) - 1)[self.text[kept]], self.bucket[kept], self.share[kept], self.positive[texts])

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return np.bincount(self.text, weights=weights[self.bucket] * self.share, minlength=len(self.positive)) + bias


def _descend(sample: Sample, slopes, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Adaptive gradient steps; ``slopes`` gives each text's slope from the logits."""
    weights, bias = np.zeros(1 << BUCKET_BITS), 0.0
    past, past_bias = np.full_like(weights, 1e-8), 1e-8
    for _ in range(steps):
        slope = slopes(sample.logits(weights, bias))
        change = np.bincount(sample.bucket, weights=slope[sample.text] * sample.share, minlength=len(weights)) + RIDGE * weights / len(weights)
        past += change ** 2
        past_bias += slope.sum() ** 2
        weights -= change / np.sqrt(past)
        bias -= 0.1 * slope.sum() / np.sqrt(past_bias)
    return weights, bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def estimate_prior(sample: Sample) -> float:
    """Share of good texts among the unlabelled ones.

    A classifier of positives against unlabelled texts is fitted to half of the
    sample.  In the other half, the unlabelled texts that score above some level,
    over the positives that do, bound the prior from above.  The least bound over
    all levels is close to it if some good texts are unlike all bad ones."""
    half = np.arange(len(sample.positive)) % 2 == 0
    fit, test = sample.part(half), sample.part(~half)
    weight = np.where(fit.positive, 1 / max(fit.positive.sum(), 1), 1 / max((~fit.positive).sum(), 1))
    weights, bias = _descend(fit, lambda z: weight * (_sigmoid(z) - fit.positive))
    z = test.logits(weights, bias)
    good, other = np.sort(z[test.positive]), np.sort(z[~test.positive])
    if not len(good) or not len(other):
        return 0.5
    levels = good[:max(1, int(len(good) * (1 - PRIOR_SHARE)))]
    above = (len(other) - np.searchsorted(other, levels)) / len(other)
    bounds = above / ((len(good) - np.arange(len(levels))) / len(good))
    return float(np.clip(bounds.min(), 0.05, 0.98))


def fit_quality(sample: Sample) -> QualityModel:
    """Minimise the non-negative unbiased risk.  Without positives or without
    unlabelled texts every score is one half."""
    good, other = sample.positive, ~sample.positive
    if not good.any() or not other.any():
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0, 0.5)
    prior = estimate_prior(sample)

    def slopes(z: np.ndarray) -> np.ndarray:
        # A bad text costs its score, a good one what its score lacks to one.  As no
        # text costs more, a slightly wrong prior does little harm.
        cost = _sigmoid(z)
        slope = cost * (1 - cost)
        unseen = np.where(other, slope / other.sum(), -prior * slope / good.sum())
        if cost[other].mean() - prior * cost[good].mean() < 0:
            return -unseen  # the risk on bad texts is below zero: undo the fit to noise
        return unseen - np.where(good, prior * slope / good.sum(), 0)

    weights, bias = _descend(sample, slopes)
    return QualityModel(weights, bias, prior)


def sample_features(docs: DataFrame, positives: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Sample:
    """Bucket shares of about ``POSITIVES`` documents named in ``positives`` (one
    column ``doc_id``) and of ``UNLABELLED`` others of ``docs``, chosen by a hash of
    the id.  Rows without an id or a text are passed over."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).dropna()
    named = (positives.select(F.col("doc_id").alias("good_id")).dropna().distinct()
             .orderBy(F.xxhash64("good_id"), "good_id").limit(POSITIVES))
    good = rows.join(sized_broadcast(named, POSITIVES), F.col("doc_id") == F.col("good_id"), "left_semi").limit(2 * POSITIVES)
    # A hash spread over a million steps lies below this for the share wanted.
    below = int(1_000_000 * min(1.0, 1.1 * UNLABELLED / max(rows.count(), 1)))
    other = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("unlabelled")), F.lit(1_000_000)) < below).limit(2 * UNLABELLED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for bucket, owner, n in text_features(batch.column(2)):
                cells, found = np.unique(owner << BUCKET_BITS | bucket, return_counts=True)
                text_of = cells >> BUCKET_BITS
                share = (found / np.maximum(np.bincount(owner, minlength=n), 1)[text_of]).astype(np.float32)
                ends = pa.array(np.concatenate(([0], np.cumsum(np.bincount(text_of, minlength=n)))), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, n), batch.column(1).slice(row, n),
                    pa.ListArray.from_arrays(ends, pa.array((cells & (1 << BUCKET_BITS) - 1).astype(np.int16))),
                    pa.ListArray.from_arrays(ends, pa.array(share))], ["key", "positive", "bucket", "share"])
                row += n

    both = good.withColumn("positive", F.lit(True)).union(other.withColumn("positive", F.lit(False)))
    found = both.select(F.xxhash64("doc_id", "text").alias("key"), "positive", "text").mapInArrow(
        count, "key long, positive boolean, bucket array<short>, share array<float>").toArrow()
    found = found.sort_by([("positive", "ascending"), ("key", "ascending")]).combine_chunks()
    sizes = found["bucket"].combine_chunks().value_lengths().to_numpy()
    return Sample(np.repeat(np.arange(len(found)), sizes), found["bucket"].combine_chunks().flatten().to_numpy().astype(np.int64),
                  found["share"].combine_chunks().flatten().to_numpy().astype(np.float64),
                  found["positive"].combine_chunks().to_numpy(zero_copy_only=False))


def learn_quality(docs: DataFrame, positives: DataFrame) -> QualityModel:
    """Model from the documents ``docs`` and the ids of some good ones."""
    return fit_quality(sample_features(docs, positives))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score of a whole text from 0 to 1.  A null text scores like an empty one,
    which has no evidence but the overall share of good texts."""

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts), pa.float64())

    return score(text)
