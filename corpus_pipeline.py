"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote: documents of a known language, one of each group of
near copies, without passages that repeat elsewhere, with personal data masked, packed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensa.llm import jaccard_join, language_id, packing, passage_dedup, private_data
from propensa.llm.boundary_bpe import definition
from propensa.storage import cut_lineage


def with_text(docs: DataFrame, text: F.Column) -> DataFrame:
    """The same columns with a new text, and its length in `n_chars` if there is such a column."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language: those without letters, null and empty texts among them."""
    samples = language_id.labelled_samples(docs)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))

    @F.pandas_udf("boolean")
    def known(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # Built for each task and dropped with it: later stages need the memory, and run in the same workers.
        parser = language_id.CrossParser(samples)
        for texts in batches:
            found: list[bool] = []
            for part in language_id.short_lists(texts.fillna("").tolist()):
                found += [language != language_id.UNKNOWN for language, _ in parser.predict(part)]
            yield pd.Series(found, dtype=bool)

    return docs.where(known("text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; of repeated rows one stays."""
    groups = jaccard_join.near_copy_groups(docs)
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__first")).distinct()
    kept = docs.join(firsts, F.col("doc_id").eqNullSafe(F.col("__first")), "left_semi")
    return kept.withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"]).drop("__text")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that stand in several documents from all but one. Null and empty texts stay as they are."""
    return with_text(passage_dedup.without_repeated_passages(docs), F.col("text"))


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data by its kind. Null texts stay null."""
    weights = private_data.fit(private_data.training_texts(docs))
    return with_text(docs, private_data.mask(F.col("text"), weights))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of what is left into sequences of at most 1,024. An empty text is its closing id alone."""
    return packing.pack_documents(docs, definition(packing.BYTE_FILE))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`, each result written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
