"""The operators applied to the tables of a folder, each ``(spark, folder) -> DataFrame``."""

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder

from .columns import read_tables, stored
from .decontamination import decontaminate
from .embedding_index import near_vectors
from .line_alignment import remove_repeated_passages
from .mixing import count_words, mix_sources
from .pii import pseudonymize
from .quality import fit_quality, held_out, score_quality
from .secret_scan import KINDS, find_secrets, listed_spans
from .shingle_join import near_duplicates
from .token_files import read_documents, write_token_files
from .toxicity import fit_toxicity, score_toxicity

# Session setting with the secret that pseudonyms are made with.
PSEUDONYM_KEY = "spark.cabflow.pseudonymKey"


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced.

    The key comes from the session; without one, this run draws its own, which nobody can undo.
    """
    (docs,) = read_tables(spark, folder, "documents")
    return pseudonymize(docs.select("doc_id", "text"), spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(16))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a 5 : 2 : 1 mix of the sources takes of every document."""
    (docs,) = read_tables(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "document-sizes")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    docs, items = read_tables(spark, folder, "documents", "benchmark")
    marked = decontaminate(docs.select("doc_id", "text"), items, keep_text=False)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    (docs,) = read_tables(spark, folder, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of the same label."""
    (vectors,) = read_tables(spark, folder, "embeddings")
    return near_vectors(vectors)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by labels of rows that are not held out."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    model = fit_quality(docs, labels.where(~held_out()))
    return score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), model, drop=("text",))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8 or more."""
    (docs,) = read_tables(spark, folder, "documents")
    return near_duplicates(docs)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs.select("doc_id", "text"), model, drop=("text",))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the known forms and all spans."""
    (docs,) = read_tables(spark, folder, "documents")
    found = find_secrets(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *(count(kind) for kind in KINDS[:3]), F.sha2(listed_spans(known), 256).alias("base_sha256"), listed_spans(F.col("secrets")).alias("spans")
    )


def document_token_places(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in files of token ids, and a checksum of the ids read back from there."""
    (docs,) = read_tables(spark, folder, "documents")
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")
    store = write_token_files(docs.select("doc_id", "text"), run_folder(spark, "token-ids"), tokenizer, end_id=1, words_apart=True)
    return read_documents(store, docs.select("doc_id")).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
