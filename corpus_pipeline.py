"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns the packed pieces. ``run`` writes what
a stage returns before the next one reads it, so a lost executor never costs
more than the stage it ran.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.llm import jobs, ngram_join, personal_data, quality, repeats
from histload.llm.common import own_columns, stored


def set_aside(docs: DataFrame) -> DataFrame:
    """Keys and texts, and all else in one column, out of the way of the columns that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*own_columns(docs, "text")).alias("others"))


def with_text(docs: DataFrame, changed: DataFrame, text) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with another text, and its count of characters where ``docs`` have one."""
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return changed.select(*[new.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    return docs.where(quality.scorer(spark, model)(F.col("text")) >= jobs.KEEP_SCORE)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its 5-word shingles. Documents without a key stay."""
    others = ngram_join.near_copies(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(own_columns(docs))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document that is all repeats keeps an empty text."""
    return with_text(docs, repeats.without_repeats(set_aside(docs)), repeats.readable()(F.col("kept")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    known = personal_data.with_patterns(set_aside(docs), personal_data.learn(docs))
    return with_text(docs, known, personal_data.masked()("text", "trusted"))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, in pieces with their places in sequences of 1024."""
    return jobs.packed(spark, docs)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_near_copies),
    ("suffix-array dedup", without_repeated_passages),
    ("personal data", without_personal_data),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
