"""Helpers for training and persisting MLlib models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from kerbflow.sources.outputs import save_output


def fit_and_save(
    featurizer: Transformer,
    estimator: Estimator,
    examples: DataFrame,
    smoothing_labels: Sequence[float],
    output_dir: str | None,
    model_name: str,
) -> PipelineModel:
    """Fit a pipeline to the `label` column of `examples`, save it as `model_name`, and return the reloaded model.

    One synthetic example with all-zero features is added for each of `smoothing_labels`. Like Laplace smoothing,
    this keeps the fit defined on empty or single-class data, and has a negligible effect once there is more data.
    """
    examples = examples.select(*featurizer.getInputCols(), col("label").cast("double"))
    zero_features = (
        lit(0).cast(field.dataType).alias(field.name)
        for field in examples.drop("label").schema
    )
    smoothing_examples = examples.sparkSession.tvf.explode(
        lit(list(smoothing_labels))
    ).select(*zero_features, col("col").alias("label"))
    model = Pipeline(stages=[featurizer, estimator]).fit(
        examples.unionByName(smoothing_examples)
    )
    return PipelineModel.load(
        save_output(examples.sparkSession, output_dir, model_name, model.save)
    )


def positive_probability() -> Column:
    """Extract the probability of the positive class (label 1) from a classifier's output."""
    return vector_to_array("probability")[1].alias("probability")
