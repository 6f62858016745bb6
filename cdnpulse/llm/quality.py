"""Quality rules whose verdict also weighs the host a document comes from.

Each text is measured whole and held against two base rules.  Failures are
then counted per host, every host's failure rate is shrunk towards the rate of
all hosts by an empirical beta prior, and a host whose shrunk rate is too high
loses its remaining documents too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cdnpulse.llm.textarrays import find_spans, find_words, mix, span_hashes, sums, text_blocks, windows
from cdnpulse.operators.lookups import sized_broadcast

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
MAX_BROADCAST_HOSTS = 200_000

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _own(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes told apart by the text they occur in."""
    return mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))


def _measure_block(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    n = len(at) - 1
    words = find_words(data, at)
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    word_chars = sums(letters[words.end] - letters[words.start], words.text, n)
    symbols = np.concatenate(([0], np.cumsum(_IS_SYMBOL[data])))

    lines = find_spans(data != 10, at)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    text = lines.text[filled]
    keys = _own(span_hashes(data, lines.start[filled], lines.end[filled]), text)
    _, first = np.unique(keys, return_index=True)
    dup_lines = np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)

    keys, begin = windows(span_hashes(data, words.start, words.end), words.text, 3)
    _, kind, count = np.unique(_own(keys, words.text[begin]), return_inverse=True, return_counts=True)
    begin = begin[count[kind] > 1]
    repeated = np.zeros(len(words.text), dtype=bool)
    for k in range(3):
        repeated[begin + k] = True
    return [words.per_text, word_chars, symbols[at[1:]] - symbols[at[:-1]], dup_lines,
            sums(repeated, words.text, n)]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Counts over a whole text; a null or empty text has zeros.

    ``n_words`` and ``word_chars`` count words and the code points in them,
    ``n_symbols`` the characters of ``SYMBOLS``, ``n_dup_lines`` lines holding a
    word that repeat an earlier line exactly, ``n_repeat_words`` the words lying
    in a window of three words that the text has at least twice."""
    for texts in batches:
        blocks = [_measure_block(data, at) for _, data, at in text_blocks(texts)]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*blocks)] or [np.zeros(0, np.int64)] * len(MEASURES)
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], MEASURES)


def fails_base_rules(measures: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((measures["n_words"] < MIN_WORDS)
            | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"]))


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """``host, n_docs, n_failed, failure_rate`` from rows ``host, failed``.

    The rate is the mean of the host's posterior under a beta prior fitted to
    all hosts by moments: its mean is the overall rate, its weight the number of
    documents at which the spread between hosts equals the spread by chance.  A
    host with few documents therefore stays near the overall rate.  Rows
    without a host belong to none."""
    hosts = (judged.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")))
    rate = F.col("n_failed") / F.col("n_docs")
    n, failed, squares, k = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed"), F.sum(F.col("n_docs") * rate * rate), F.count("*")).first()
    mean = failed / n if n else 0.0
    chance = mean * (1 - mean)
    # Spread of host rates beyond what drawing n_docs documents each explains.
    spread = (squares / n - mean * mean) - chance * (k - 1) / n if n else 0.0
    weight = min(max(chance / spread - 1, 1.0), 1000.0) if spread > 0 else 1000.0
    return hosts.withColumn("failure_rate", (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight))


def judge_documents(docs: DataFrame, text: str = "text", host: str = "source",
                    max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Every row of ``docs`` as ``row`` with ``measures``, ``base_failed``,
    ``host_failure_rate`` (null without a host verdict against it) and ``kept``.

    Rows are judged one by one, so repeated rows get equal verdicts and other
    columns of any name pass through inside ``row``.  An empty or null text
    fails; a row without a host is judged by the base rules alone."""
    rows = docs.select(F.struct("*").alias("row"), text_measures(F.col(text)).alias("measures"))
    rows = rows.withColumn("base_failed", fails_base_rules(F.col("measures")))
    rates = host_failure_rates(docs.select(
        F.col(host).alias("host"), fails_base_rules(text_measures(F.col(text))).alias("failed")))
    rejected = rates.where(F.col("failure_rate") > max_host_failure_rate).select(
        "host", F.col("failure_rate").alias("host_failure_rate"))
    joined = rows.join(sized_broadcast(rejected, MAX_BROADCAST_HOSTS), F.col(f"row.{host}") == F.col("host"), "left")
    return joined.select("row", "measures", "base_failed", "host_failure_rate",
                         (~F.col("base_failed") & F.col("host_failure_rate").isNull()).alias("kept"))
