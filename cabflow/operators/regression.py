"""Regression forest of daily demand on weather and calendar features.

Built from Spark ML stages: a ``VectorAssembler`` that fails on a null
feature, and a ``RandomForestRegressor`` with a fixed seed. Forest training
samples rows per partition, so the training rows are hash-partitioned by day
and sorted before fitting: the same data then gives the same forest.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.schemas import MODEL_FEATURES, MODEL_LABEL


def assembler(features=MODEL_FEATURES, output: str = "features") -> VectorAssembler:
    """Pack ``features`` in order; a null feature fails the job instead of dropping the row."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def feature_vectors(df: DataFrame, features=MODEL_FEATURES, label: str = MODEL_LABEL) -> DataFrame:
    """``ID``, the ordered feature values as ``array<double>`` and the label."""
    packed = assembler(features, "features_vector").transform(df.select("ID", *features, label))
    return packed.select(
        "ID", vector_to_array("features_vector").alias("features"), F.col(label).cast("double").alias("label")
    )


def forest_pipeline(
    features=MODEL_FEATURES,
    label: str = MODEL_LABEL,
    trees: int = 20,
    depth: int = 5,
    bins: int = 32,
    seed: int = 42,
) -> Pipeline:
    """Assembler plus a regression forest: variance impurity, bootstrap, all features continuous."""
    forest = RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        numTrees=trees,
        maxDepth=depth,
        maxBins=bins,
        impurity="variance",
        bootstrap=True,
        featureSubsetStrategy="auto",
        seed=seed,
    )
    return Pipeline(stages=[assembler(features), forest])


def stable_layout(df: DataFrame, key: str, partitions: int = 4) -> DataFrame:
    """Rows in a layout fixed by the data alone: hashed by ``key``, sorted within."""
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_forest(train: DataFrame, pipeline: Pipeline, order_key: str = "ID", partitions: int = 4) -> PipelineModel:
    return pipeline.fit(stable_layout(train, order_key, partitions))


def importances(model: PipelineModel, features=MODEL_FEATURES):
    """Feature importances of the fitted forest, in feature order."""
    forest = model.stages[-1]
    return list(zip(features, [float(v) for v in forest.featureImportances.toArray()]))
