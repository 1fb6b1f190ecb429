"""The corpus operators as jobs over the tables of one folder.

Each job is ``job(spark, base_dir) -> DataFrame`` and covers every row and
every whole text of its table. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histload.llm import bpe, filter_audit, importance, licences, near_vectors, ngram_join, packing, quality, repeats, token_files, word_tokens
from histload.llm import personal_data as pii
from histload.llm.common import text_or_empty
from histload.session import run_dir

#: Tokens in a training sequence, and the token that ends a document.
SEQUENCE, END = 1024, 2
#: Documents that score lower are taken for junk.
KEEP_SCORE = 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenized_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens and the text decoded from them, as counts and digests."""
    vocabulary = bpe.read_vocabulary()
    docs = table(spark, base_dir, "documents").select("doc_id", text_or_empty("text").alias("text"))
    encoded = docs.select("doc_id", bpe.encoder(spark, vocabulary)(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", bpe.decoder(spark, vocabulary)(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The tokens of ``docs``, each document ended by one of its own, cut to fit training sequences."""
    encode = bpe.ranks_encoder(spark, bpe.read_vocabulary(name="byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256})
    end = F.lit(bytearray(END.to_bytes(4, "little")))
    tokens = docs.select("doc_id", F.concat(encode(text_or_empty("text")), end).alias("ids"))
    return packing.cut(tokens, "ids", SEQUENCE)


def packed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each piece of ``docs`` with its tokens (``piece_ids``) and its place in the training sequences."""
    return packing.pack(token_pieces(spark, docs), SEQUENCE)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens: the place of each piece and a checksum of its tokens."""
    pieces = token_pieces(spark, table(spark, base_dir, "documents"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("piece_ids").alias("ids_crc32")), SEQUENCE)


def held_out(key: str):
    """A fifth of the keys, never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    return quality.train(docs.where(~held_out("doc_id")), labels.where(~held_out("doc_id")))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's chance to be good text, learned without the held-out fifth."""
    docs = table(spark, base_dir, "documents")
    score = quality.scorer(spark, quality_model(docs, table(spark, base_dir, "labels")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped by 4-word shingle sets that share at least 85% of their union."""
    return ngram_join.near_copies(table(spark, base_dir, "documents"), words=4, percent=85)


def near_vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings of one label grouped by a cosine of at least 0.93."""
    return near_vectors.near_vectors(table(spark, base_dir, "embeddings"))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what its form gives away, and all places."""
    docs = table(spark, base_dir, "documents")
    found = pii.with_patterns(docs.select("doc_id", "text"), pii.learn(docs)).select("doc_id", pii.finder()("text", "trusted").alias("found"))
    formed = F.filter("found", lambda x: ~x["learned"])
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    kinds = F.transform(formed, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(written(formed).cast("binary"), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones, as counts and a digest."""
    cut = repeats.without_repeats(table(spark, base_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's licence notices, and the licence that is matched best."""
    docs = table(spark, base_dir, "documents")
    found = docs.select("doc_id", licences.scanner()(F.col("text")).alias("notices"))
    best = F.array_min(F.transform("notices", lambda n: F.struct((-n["dice"]).alias("least"), n["licence"].alias("licence"))))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), best["licence"].alias("licence"), (-best["least"]).alias("dice"), "notices")


def token_files_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the word tokens of all documents to compressed files and read them back: place, number and checksum of each document's tokens."""
    vocabulary = bpe.read_vocabulary(name="word_bpe_49k.json")
    folder = run_dir(spark, "token-files")
    encode = word_tokens.encoder(spark, vocabulary, end=1)
    token_files.write(table(spark, base_dir, "documents"), "doc_id", "text", encode, word_tokens.word_tokens(vocabulary).size, folder)
    return token_files.read(spark, folder).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents drawn by how much their wording is that of the benchmark: all weights, and the ranks of those drawn."""
    return importance.resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five common filters remove from each source of documents, in every order."""
    return filter_audit.audit(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"), filter_audit.web_filters())
