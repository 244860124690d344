"""A bounded sample of labelled texts as sparse features, for fitting classifiers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import with_text_columns
from .tokens import Words, pieces

# Most labelled rows that a classifier is fitted on.
MAX_TRAINING_ROWS = 8000


def labelled_features(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    features: Callable[[Words], list[np.ndarray]],
    table: np.ndarray,
    max_rows: int = MAX_TRAINING_ROWS,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of at most ``max_rows`` labelled documents.

    Rows are taken by a hash of ``doc_id``, so reruns take the same ones. Null
    labels and ids are left out; of several labels of a document the
    smallest counts. The result is bounded by ``max_rows`` and goes to the driver.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "_label", "text")

    def extract(column: pa.Array) -> list[pa.Array]:
        found = [x for _, words in pieces(column, table) for x in features(words)]
        return [pa.array([x.astype(np.int32) for x in found], pa.list_(pa.int32()))]

    field = T.StructField("_features", T.ArrayType(T.IntegerType()))
    rows = with_text_columns(texts, extract, [field], drop=["text"]).toArrow().sort_by("doc_id")
    values = rows.column("_features").combine_chunks()
    flat = values.flatten().to_numpy().astype(np.int64)
    ends = np.cumsum(values.value_lengths().to_numpy()).astype(int)
    return np.split(flat, ends[:-1]) if len(ends) else [], rows.column("_label").to_numpy()
