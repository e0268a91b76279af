"""Logistic regression on pre-aggregated examples, so iterations don't rescan the raw rows."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.plans.scratch import checkpoint

# Training stops when the loss changes by less than TOLERANCE. Failure to converge raises an error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 5000


def fit_logistic(
    examples: DataFrame,
    input_cols: Sequence[str],
    label_col: str,
    encoder: Transformer,
    penalty: float,
) -> PipelineModel:
    """Fit a model of the boolean ``label_col`` on ``input_cols``, vectorized by ``encoder``.

    Identical examples are aggregated into one weighted row. ``penalty`` is the precision of a
    Gaussian prior on the coefficients, so its effect decreases as the data grows. A pseudo-count of
    0.5 per class keeps the fit defined when a class is missing or the input is empty.
    """
    weighted_examples = examples.groupBy(
        *input_cols, F.col(label_col).cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("weight"))
    pseudo_counts = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight")
    )
    training_data = checkpoint(
        weighted_examples.unionByName(pseudo_counts, allowMissingColumns=True)
        .fillna(0.0)
        .hint("rebalance", *input_cols)
        .sortWithinPartitions(*input_cols, "label", "weight")
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty / training_data.agg(F.sum("weight")).first()[0],
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = Pipeline(stages=[encoder, regression]).fit(training_data)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The fit of {label_col} did not converge in {MAX_ITERATIONS} iterations"
        )
    return model


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(df).select(*df.columns, probability)
