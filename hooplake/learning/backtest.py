"""Train a probability model on earlier seasons, save it, and score the later ones with the saved model."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.session import materialize
from hooplake.sources.tables import as_read
from hooplake.sources.warehouse import AUDIT, GOLD, Warehouse

log = logging.getLogger(__name__)

# Clip probabilities away from 0 and 1 so that one confidently wrong prediction can't make the log loss infinite.
_PROBABILITY_EPSILON = 1e-6

# Just enough regularization to keep the coefficients finite under perfect separation.
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class ModelSpec:
    """Logistic regression specification: binary label, features and the columns to output with the probability.

    `inputs` are derived from each example and should have low cardinality, because training runs on their distinct
    combinations. `features` are numeric expressions that reference only the inputs; null features are treated as 0.
    """

    name: str
    label: str
    probability: str
    inputs: Mapping[str, Column]
    features: Sequence[Column]
    columns: Sequence[str]


@dataclass(frozen=True)
class Backtest:
    """Backtest results: the saved holdout predictions, a one-row metrics report and the model path."""

    predictions: DataFrame
    report: DataFrame
    model_path: str


def backtest(
    warehouse: Warehouse, spec: ModelSpec, examples: DataFrame, holdout_start: date
) -> Backtest:
    """Train on the examples dated before `holdout_start` and score the rest.

    Predictions are written to the gold table named after the model. The audit table `<name>_report` compares their
    log loss and mean squared error with a baseline that always predicts the training base rate.
    """
    input_cols = (expr.alias(name) for name, expr in spec.inputs.items())
    is_held_out = (F.col("game_date").cast("date") >= holdout_start).alias(
        "is_held_out"
    )
    examples = materialize(examples.select(*spec.columns, *input_cols, is_held_out))

    model_path = warehouse.new_model_folder(spec.name)
    base_rate = _train(spec, examples.filter(~F.col("is_held_out")), model_path)
    scored = _score(spec, examples.filter(F.col("is_held_out")), model_path)
    predictions = warehouse.save(GOLD, spec.name, scored, layout=as_read)

    metrics = predictions.agg(
        F.lit(model_path).alias("model_path"),
        F.count("*").alias("examples"),
        *_error_metrics(F.col(spec.label), F.col(spec.probability), prefix=""),
        *_error_metrics(F.col(spec.label), F.lit(base_rate), prefix="baseline_"),
    )
    report = warehouse.save(AUDIT, f"{spec.name}_report", metrics, layout=as_read)
    log.info("%s on held-out examples: %s", spec.name, report.first().asDict())
    return Backtest(predictions, report, model_path)


def _assemble_features(spec: ModelSpec) -> Column:
    return array_to_vector(
        F.array(*(F.zeroifnull(feature.cast("double")) for feature in spec.features))
    )


def _train(spec: ModelSpec, examples: DataFrame, model_path: str) -> float:
    """Fit the model on distinct input and label combinations weighted by count, save it and return the mean label."""
    # Add one positive and one negative pseudo-observation so that an empty training set still fits, predicting 0.5.
    pseudo_observations = examples.sparkSession.range(0, 2, numPartitions=1).toDF(
        spec.label
    )
    smoothed = examples.unionByName(pseudo_observations, allowMissingColumns=True)
    # Sort to fix the summation order, so the same examples produce identical coefficients.
    counts = (
        smoothed.groupBy(*spec.inputs, spec.label)
        .count()
        .sortWithinPartitions(*spec.inputs, spec.label)
    )
    training_data = materialize(counts.withColumn("features", _assemble_features(spec)))
    regression = LogisticRegression(
        labelCol=spec.label, weightCol="count", regParam=_L2_PENALTY, tol=1e-5
    )
    regression.fit(training_data).save(model_path)
    return training_data.agg(
        F.sum(F.col(spec.label) * F.col("count")) / F.sum("count")
    ).first()[0]


def _score(spec: ModelSpec, examples: DataFrame, model_path: str) -> DataFrame:
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(examples.withColumn("features", _assemble_features(spec)))
    probability = F.least(
        F.greatest(
            vector_to_array(F.col("probability"))[1], F.lit(_PROBABILITY_EPSILON)
        ),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return scored.select(*spec.columns, probability.alias(spec.probability))


def _error_metrics(
    label: Column, probability: Column, prefix: str
) -> tuple[Column, Column]:
    likelihood = F.when(label == 1, probability).otherwise(1 - probability)
    return (
        F.avg(-F.log(likelihood)).alias(f"{prefix}log_loss"),
        F.avg((probability - label) ** 2).alias(f"{prefix}squared_error"),
    )
