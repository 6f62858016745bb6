"""From raw documents to packed training sequences, in five stages.

Texts without a recognisable language go first, then texts that fail the quality
rules; one document of each near-duplicate group stays; the rest is mixed to
smoothed language shares and packed.  Every stage takes the documents its
predecessor kept.  ``run`` writes each stage's result as Parquet and reads it
again, so a lost executor never costs more than its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnpulse.llm import language, mixing, packing, quality, similarity
from cdnpulse.llm.lineage import bound_batches
from cdnpulse.llm.queries import added_tokens, ranks_file
from cdnpulse.session import new_work_dir


def _labelled(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("key"), "text", F.col("lang").alias("label"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language; null texts and texts without a letter go.
    If no document names its language, none can be judged and all stay."""
    bound_batches(spark)
    model = language.learn_languages(_labelled(docs))
    if model is None:
        return docs
    found = docs.select(F.struct("*").alias("row"), language.identify_language(F.col("text"), model).alias("found"))
    return found.where(F.col("found.lang") != "und").select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and come from a host that does."""
    bound_batches(spark)
    return quality.judge_documents(docs).where("kept").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    bound_batches(spark)
    return similarity.drop_near_duplicates(docs)


def mix_to_shares(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that languages reach smoothed shares of the tokens.
    The total stays that of the corpus, so documents of scarce languages repeat."""
    bound_batches(spark)
    mixed = mixing.mix_documents(docs, mixing.learn_domains(_labelled(docs)))
    copies = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
    return mixed.select("row", F.explode(copies)).select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids in sequences of 2,048."""
    bound_batches(spark)
    return packing.pack(docs, ranks_file(), added=added_tokens())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("mixing", mix_to_shares),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed pieces of the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
