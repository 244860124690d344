"""Helpers to run vectorized text functions over DataFrames."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder of the shared checkpoint storage and read it back.

    Cuts the lineage: later steps read files that no lost executor can take away.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``df`` without the columns whose names, in any letter case, are in ``names``."""
    taken = {name.lower() for name in names}
    return df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def with_text_columns(
    df: DataFrame,
    function: Callable[[pa.Array], Sequence[pa.Array]],
    fields: Sequence[T.StructField],
    text: str = "text",
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add columns that ``function`` computes from whole batches of texts.

    New columns replace those of the same name; ``drop`` names input columns
    that are not passed on.
    """
    kept = [f for f in df.schema.fields if f.name.lower() not in {g.name.lower() for g in fields} and f.name not in drop]
    places = [df.schema.fieldNames().index(f.name) for f in kept]
    place = df.schema.fieldNames().index(text)
    names = [f.name for f in [*kept, *fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in places), *function(batch.column(place))], names=names)

    return df.mapInArrow(run, T.StructType([*kept, *fields]))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Parquet tables of one folder."""
    return [spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in names]
