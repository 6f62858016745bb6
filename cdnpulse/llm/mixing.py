"""Mix a corpus to target weights when documents belong to domains in part.

A classifier fitted to a labelled table predicts each document's probability of
every domain.  Projected gradient steps then look for document rates, none
negative, whose expected token totals per domain match the targets.  Rates start
at 1 and move only along the posteriors, so a document's rate depends on its
posterior and on the short list of steps taken; every step is one pass over a
compact table, and only one total per domain reaches Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cdnpulse.llm.lineage import checkpointed
from cdnpulse.llm.sampling import sample_per_label
from cdnpulse.llm.textarrays import LOWER, find_words, span_hashes, text_blocks

BUCKET_BITS = 16
TEXTS_PER_DOMAIN = 300
TRAINING_STEPS = 60
MAX_STEPS = 25
TOLERANCE = 1e-3


@dataclass
class DomainModel:
    """Softmax regression on the shares of hashed words in a text."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Domain probabilities and number of words of each text."""
        found, sizes = [np.zeros((0, len(self.domains)))], [np.zeros(0, np.int64)]
        for bucket, text, n_words in _hashed_words(texts):
            per_word = self.weights[bucket]
            total = np.column_stack([np.bincount(text, weights=c, minlength=len(n_words)) for c in per_word.T])
            found.append(_softmax(total / np.maximum(n_words, 1)[:, None] + self.bias))
            sizes.append(n_words)
        return np.concatenate(found), np.concatenate(sizes)


def _hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for _, data, at in text_blocks(texts):
        data = LOWER[data]
        words = find_words(data, at)
        hashes = span_hashes(data, words.start, words.end)
        yield (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), words.text, words.per_text


def _softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def fit_domains(labelled: list[tuple[str, str]], steps: int = TRAINING_STEPS) -> DomainModel:
    """Fit the classifier to labelled texts, every domain counting the same.
    Without labelled texts there is one domain, ``all``."""
    domains = sorted({domain for _, domain in labelled})
    if not domains:
        return DomainModel(["all"], np.zeros((1 << BUCKET_BITS, 1)), np.zeros(1))
    model = DomainModel(domains, np.zeros((1 << BUCKET_BITS, len(domains))), np.zeros(len(domains)))
    buckets, owners, sizes, n = [], [], [], 0
    for bucket, text, n_words in _hashed_words(pa.array([t for t, _ in labelled], pa.large_string())):
        buckets.append(bucket)
        owners.append(text + n)
        sizes.append(n_words)
        n += len(n_words)
    bucket, owner, size = map(np.concatenate, (buckets, owners, sizes))
    label = np.array([domains.index(domain) for _, domain in labelled])
    share = 1 / np.bincount(label)[label] / len(domains)
    per_word = 1 / np.maximum(size, 1)[owner]
    past = np.full_like(model.weights, 1e-10)
    for _ in range(steps):
        logits = np.column_stack([np.bincount(owner, weights=c[bucket] * per_word, minlength=n) for c in model.weights.T])
        off = (np.eye(len(domains))[label] - _softmax(logits + model.bias)) * share[:, None]
        for k in range(len(domains)):
            slope = np.bincount(bucket, weights=off[owner, k] * per_word, minlength=1 << BUCKET_BITS)
            past[:, k] += slope ** 2
            model.weights[:, k] += slope / np.sqrt(past[:, k])
    return model


def learn_domains(labelled: DataFrame, per_domain: int = TEXTS_PER_DOMAIN) -> DomainModel:
    """Model from a table ``key, text, label``, fitted to about ``per_domain``
    whole texts of each label."""
    return fit_domains(sample_per_label(labelled, per_domain))


def domain_posteriors(text: Column, model: DomainModel) -> Column:
    """``posterior`` (array in the order of the model's domains) and ``tokens``
    (words plus one end token) of a whole text.  A null or empty text gets the
    posterior of a text without evidence."""

    @F.arrow_udf(StructType([StructField("posterior", ArrayType(DoubleType())), StructField("tokens", LongType())]))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, sizes = model.posteriors(texts)
            yield pa.StructArray.from_arrays(
                [pa.array(list(found), pa.list_(pa.float64())), pa.array(sizes + 1)], ["posterior", "tokens"])

    return predict(text)


def rates_after(posterior: np.ndarray, steps: list[np.ndarray], max_rate: float | None) -> np.ndarray:
    """Rates of documents once the given steps have been taken from rate 1,
    each followed by projection onto the allowed rates."""
    rate = np.ones(len(posterior))
    for step in steps:
        rate = np.clip(rate - posterior @ step, 0, max_rate)
    return rate


def document_rate(posterior: Column, steps: list[np.ndarray], max_rate: float | None) -> Column:
    """``rates_after`` for a column of posteriors."""
    rate = F.lit(1.0)
    for step in steps:
        move = F.aggregate(F.zip_with(posterior, F.array(*map(F.lit, step.tolist())), lambda p, s: p * s),
                           F.lit(0.0), lambda a, b: a + b)
        rate = F.greatest(F.lit(0.0), rate - move)
        if max_rate is not None:
            rate = F.least(F.lit(float(max_rate)), rate)
    return rate


def fit_rates(posteriors: DataFrame, targets: np.ndarray, max_rate: float | None = None,
              max_steps: int = MAX_STEPS) -> list[np.ndarray]:
    """Steps that bring the expected token totals to ``targets``, from rows
    ``posterior, tokens``.

    The objective is the squared distance to the targets.  Steps are scaled by
    the inverse of the domains' overlap, so that without a bound in the way one
    step suffices.  If the targets cannot be met, the last step is as near as
    the bounds allow."""
    k = len(targets)

    def totals(steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Expected tokens per domain, and the overlap of documents free to move."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, overlap = np.zeros(k), np.zeros((k, k))
            for batch in batches:
                p = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, k)
                tokens = batch.column(1).to_numpy(zero_copy_only=False)
                rate = rates_after(p, steps, max_rate)
                total += np.einsum("nk,n->k", p, rate * tokens)
                free = (rate > 0) & (True if max_rate is None or not steps else rate < max_rate)
                overlap += np.einsum("ni,nj,n->ij", p, p, tokens * free)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(k * k + k)), pa.array(np.concatenate([total, overlap.ravel()]))], ["cell", "value"])

        sums = posteriors.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
        values = np.zeros(k * k + k)
        for cell, value in sums:
            values[cell] = value
        return values[:k], values[k:].reshape(k, k)

    steps: list[np.ndarray] = []
    best = np.inf
    for _ in range(max_steps):
        total, overlap = totals(steps)
        off = total - targets
        distance = np.abs(off).max() / max(targets.sum(), 1)
        if distance < TOLERANCE or (len(steps) > 2 and distance > 0.99 * best):
            break
        best = min(best, distance)
        ridge = 1e-3 * np.trace(overlap) / k + 1e-9
        steps.append(np.linalg.solve(overlap + ridge * np.eye(k), off))
    return steps


def reachable_targets(available: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The largest totals in proportion to ``weights`` that need no domain more
    often than once."""
    wanted = weights > 0
    return weights * np.min(available[wanted] / weights[wanted]) if wanted.any() else np.zeros(len(weights))


def smoothed_shares(available: np.ndarray, power: float) -> np.ndarray:
    """Domain weights between those of the corpus (power 1) and equal ones (0)."""
    raised = np.where(available > 0, available, 0) ** power * (available > 0)
    return raised / max(raised.sum(), 1e-12)


def mix_documents(docs: DataFrame, model: DomainModel, key: str = "doc_id", text: str = "text",
                  weights: dict[str, float] | None = None, power: float = 0.7,
                  max_rate: float | None = None) -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``posterior``, ``tokens``, ``rate``
    and ``copies``, the number of times to take it.

    ``weights`` gives each domain its share of tokens; without it the shares of
    the corpus are smoothed by ``power``.  With ``max_rate`` 1 no document is
    repeated and the total is the largest that the scarcest domain allows;
    otherwise the total stays that of the corpus.  ``copies`` rounds the rate up
    or down by a hash of key and text, so its expected value is the rate.  Null
    and empty texts count one token each; an empty table gives no rows."""
    posteriors = checkpointed(docs.select(domain_posteriors(F.col(text), model).alias("p")).select("p.*"))
    found = posteriors.select([F.sum(F.col("posterior")[k] * F.col("tokens")) for k in range(len(model.domains))]).first()
    available = np.array([value or 0.0 for value in found])
    if weights is None:
        shares = smoothed_shares(available, power)
    else:
        shares = np.array([weights.get(domain, 0.0) for domain in model.domains])
        shares = shares / max(shares.sum(), 1e-12)
    bounded = max_rate is not None and max_rate <= 1
    targets = reachable_targets(available, shares) * (max_rate if bounded else 1) if bounded else shares * available.sum()
    steps = fit_rates(posteriors, targets, max_rate) if available.sum() else []
    rows = docs.select(F.struct("*").alias("row"), domain_posteriors(F.col(text), model).alias("p"))
    rows = rows.select("row", "p.posterior", "p.tokens", document_rate(F.col("p.posterior"), steps, max_rate).alias("rate"))
    draw = F.pmod(F.xxhash64(F.lit("copies"), F.col(f"row.{key}"), F.col(f"row.{text}")), F.lit(1 << 30)) / (1 << 30)
    return rows.withColumn("copies", (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("long")).cast("long"))
