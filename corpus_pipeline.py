"""Prepare a document table for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, works on everything that the stage
before it kept, and returns the documents that stay, with their new texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.columns import read_tables, stored
from cabflow.llm.decontamination import decontaminate
from cabflow.llm.line_alignment import remove_repeated_passages
from cabflow.llm.mixing import mix_sources, mixed_texts
from cabflow.llm.quality import fit_quality, held_out, score_quality
from cabflow.llm.shingle_join import near_duplicates

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of documents, with ``n_chars`` as the text is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def _once(docs: DataFrame) -> DataFrame:
    """Rows of equal id and text only once; texts that no other row repeats are not shuffled."""
    marked = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    repeated = stored(marked.groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows")
    again = marked.join(repeated, "_row", "left_semi").dropDuplicates(["doc_id", "text"])
    return marked.join(repeated, "_row", "left_anti").unionByName(again).drop("_row")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    (labels,) = read_tables(spark, sf_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out()))
    return _documents(score_quality(docs, model).where("predicted = 1"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out that an earlier document has; documents of nothing else go."""
    cleaned = remove_repeated_passages(docs)
    return _documents(cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group; rows that were delivered twice count once."""
    groups = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return _documents(_once(docs.join(groups, "doc_id", "left_anti")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every passage of the benchmark out of the texts."""
    (items,) = read_tables(spark, sf_dir, "benchmark")
    return _documents(decontaminate(docs, items))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: the taken part of each document and how often it repeats."""
    return mixed_texts(mix_sources(docs))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("n-gram jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    (docs,) = read_tables(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
