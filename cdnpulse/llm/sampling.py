"""Bounded samples of labelled texts, from which small models are fitted."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, per_label: int, max_labels: int = 1000) -> list[tuple[str, str]]:
    """About ``per_label`` rows of each label, and twice that at most overall,
    from a table ``key, text, label``; sorted, so that equal tables give equal
    models.

    Whole texts are taken, by a hash of the key, so copies under many keys are
    no likelier than other rows.  Rows with a null are passed over."""
    rows = rows.select("key", "text", "label").dropna()
    counts = rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_labels).collect()
    if not counts:
        return []
    # A hash spread over a million steps lies below this for the share wanted.
    below = {r["label"]: min(1_000_000, int(1_000_000 * 1.2 * per_label / r["count"]) + 1) for r in counts}
    bound = F.create_map(*map(F.lit, chain(*below.items())))
    picked = (rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < bound[F.col("label")])
              .select("text", "label").limit(2 * per_label * len(counts)))
    return sorted({(r["text"], r["label"]) for r in picked.collect()})
