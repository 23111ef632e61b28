"""Random forest classifier that predicts a sensor's scenario from a single reading."""

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit, size

from airledger.functions.quality import failed_signals
from airledger.rules import PLAUSIBLE_RANGES
from airledger.session import materialize

SCENARIOS = ["NORMAL", "POLLUTION_SPIKE", "CO2_SPIKE", "SENSOR_DRIFT", "BROKEN_SENSOR"]


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return the ``actual_scenario`` of each message whose labels all agree on a known scenario."""
    return (
        labels.groupBy("message_id")
        .agg(
            expr(
                "IF(min(scenario) = max(scenario), min(scenario), NULL) AS actual_scenario"
            )
        )
        .filter(col("actual_scenario").isin(SCENARIOS))
    )


def train(examples: DataFrame) -> RandomForestClassificationModel | None:
    """Fit a class-balanced random forest to labelled readings, or return None if there are none.

    Sampling depends on partitioning and row order, so both are derived from the examples alone.
    Together with integer class weights, whose sums are exact, this makes training deterministic.
    """
    label = array_position(lit(SCENARIOS), col("actual_scenario")) - 1
    labelled = _with_features(examples).withColumn("label", label)
    examples = materialize(labelled.select("message_id", "features", "label"))
    class_counts = dict(examples.groupBy("label").count().collect())
    if not class_counts:
        return None
    class_weights = [
        round(max(class_counts.values()) / class_counts.get(i, 1))
        for i in range(len(SCENARIOS))
    ]
    # Partitions grow in both count and size: 20 for a million examples, 2,000 for ten billion.
    num_partitions = math.ceil(math.sqrt(sum(class_counts.values())) / 50)
    training_data = (
        examples.withColumn("weight", get(lit(class_weights), col("label").cast("int")))
        .repartition(num_partitions, "message_id")
        .sortWithinPartitions("message_id")
    )
    classifier = RandomForestClassifier(
        weightCol="weight", numTrees=16, maxDepth=6, minInstancesPerNode=3, seed=1
    )
    return classifier.fit(training_data)


def predict(
    readings: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Add ``predicted_scenario``, defaulting to ``NORMAL`` when there is no model."""
    if model is None:
        return readings.withColumn("predicted_scenario", lit(SCENARIOS[0]))
    scenario = get(lit(SCENARIOS), col("prediction").cast("int"))
    scored = model.transform(_with_features(readings))
    return scored.select(*readings.columns, scenario.alias("predicted_scenario"))


def recall_by_scenario(predictions: DataFrame) -> DataFrame:
    """Compute the labelled reading count and recall for each scenario."""
    return (
        predictions.filter("actual_scenario IS NOT NULL")
        .groupBy(expr("actual_scenario AS scenario"))
        .agg(
            expr("count(*) AS labelled"),
            expr("avg(int(predicted_scenario = actual_scenario)) AS recall"),
        )
    )


def _with_features(readings: DataFrame) -> DataFrame:
    """Add the ``features`` vector.

    Null and extreme signals are clamped to just outside their range so one split can isolate them.
    """
    feature_columns = {
        f"_{name}": expr(f"least(greatest({name}, {low - 1}D), {high + 1}D)")
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    }
    feature_columns["_failed"] = size(failed_signals())
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="features")
    return assembler.transform(readings.withColumns(feature_columns)).drop(
        *feature_columns
    )
