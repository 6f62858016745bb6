"""The corpus operators applied to a folder of tables.

Each function reads ``documents`` (and what else it needs) from ``folder``,
applies one operator with its production settings to the whole table and
returns one row per document, piece or pair with compact digests of the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.llm import classlm, language, mixing, packing, puquality, quality, sharding, spotsigs, toxicity, whitening
from cdnpulse.llm.lineage import bound_batches

N_SHARDS = 24


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def ranks_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def added_tokens() -> dict[str, int]:
    """The tokens that this vocabulary has besides its merges."""
    return packing.read_added_tokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most."""
    digests = _documents(spark, folder).select(
        "doc_id", (F.octet_length(_bytes(F.col("text"))) + 8).cast("long").alias("size"),
        F.crc32(_bytes(F.col("text"))).alias("text_crc32"))
    sharded = sharding.assign_shards(digests, F.col("doc_id"), N_SHARDS)
    return sharded.select("row.*", F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether the rules keep it."""
    judged = quality.judge_documents(_documents(spark, folder))
    return judged.select("row.doc_id", "measures.*", "base_failed", "kept", "host_failure_rate")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of 2,048 tokens."""
    pieces = packing.pack(_documents(spark, folder), ranks_file(), added=added_tokens())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the ids set aside for tests."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = _documents(spark, folder)
    model = language.learn_languages(docs.where(~_held_out(3, 1)).select(
        F.col("doc_id").alias("key"), "text", F.col("lang").alias("label")))
    return docs.select("doc_id", _held_out(3, 1).alias("held_out"),
                       language.identify_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~_held_out(5, 0))
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(docs, labels))
    return (docs.select("doc_id", _held_out(5, 0).alias("held_out"), toxicity.toxicity(F.col("text"), lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def mix_languages(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that languages reach smoothed shares
    of the tokens; texts that mix languages count for each in part."""
    docs = _documents(spark, folder)
    model = mixing.learn_domains(docs.select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("label")))
    mixed = mixing.mix_documents(docs, model)
    names = F.array(*map(F.lit, model.domains))
    return mixed.select("row.doc_id", "tokens", F.map_from_arrays(names, "posterior").alias("domains"), "rate", "copies")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of the same text with its second half
    replaced from the next document, with the likeness to that edit and to the
    next document."""
    docs = _documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("signatures", spotsigs.signatures(F.col("text")))
    docs = spotsigs.with_next(docs, "doc_id", F.col("text"), ["text", "signatures"])
    docs = docs.withColumn("edited", spotsigs.halfway_edit(F.col("text"), F.col("next_text")))
    docs = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                       F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "signatures",
                       spotsigs.signatures(F.col("edited")).alias("edited_signatures"), "next_signatures")
    return docs.select(
        "doc_id", "n_chars", "edited_sha256", spotsigs.as_fingerprint(F.col("signatures")).alias("fingerprint"),
        spotsigs.as_fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        spotsigs.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        spotsigs.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a word-class bigram model learned
    from four fifths of them, beside that by word counts alone."""
    docs = _documents(spark, folder)
    scored = classlm.score_texts(docs, ~_held_out(5, 1))
    return scored.select("doc_id", _held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, on a grid of steps of
    1/64.  Vectors with a missing or non-finite entry are left out."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # not-a-number is above infinity
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where(finite).select("vec_id", grid.alias("grid"))
    return whitening.whiten(rows, "vec_id", "grid").withColumnRenamed("key", "vec_id")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of them, of which
    only some good ones are named."""
    docs = _documents(spark, folder)
    good = spark.read.parquet(f"{folder}/labels.parquet").where((F.col("quality") == 1) & ~_held_out(3, 1)).select("doc_id")
    model = puquality.learn_quality(docs.where(~_held_out(3, 1)), good)
    return (docs.select("doc_id", _held_out(3, 1).alias("held_out"), puquality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
