"""Random forest classifier that predicts transport mode from numeric features."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, desc, lit, xxhash64

from wayfold.session import spread
from wayfold.sources.scratch import materialize

MAX_EXAMPLES = 200_000


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], max_examples: int = MAX_EXAMPLES
) -> PipelineModel | None:
    """Fit a classifier for ``actual_mode``, or return None if there are no examples.

    The forest is trained on a deterministic sample of at most ``max_examples`` activities. Every
    mode in the sample becomes a class, and tree depth and bin count grow with the number of modes.
    """
    shuffled = examples.orderBy(xxhash64("activity_id")).select(
        *feature_cols, "actual_mode"
    )
    examples = materialize(shuffled.limit(max_examples))
    mode_counts = (
        examples.groupBy("actual_mode").count().orderBy(desc("count"), "actual_mode")
    )
    modes = [mode for mode, _ in mode_counts.collect()]
    if not modes:
        return None
    label = (array_position(lit(modes), col("actual_mode")) - 1).cast("double")
    # Setting the class count in the metadata avoids an extra pass over the training data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(modes), 2)}}
    labeled = examples.select(
        *feature_cols, label.alias("label", metadata=label_metadata)
    )
    # Bootstrap sampling depends on row position, so row order must be deterministic.
    ordered = spread(labeled, *feature_cols).sortWithinPartitions(
        *feature_cols, "label"
    )

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    forest = _build_random_forest(len(modes)).fit(assembler.transform(ordered))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_mode", labels=modes
    )
    # Copying drops the training summary. The summary references the session, which Spark can no
    # longer serialize for tasks once any job in it has used an Observation.
    return PipelineModel([assembler, forest.copy(), label_converter])


def save_and_reload(model: PipelineModel | None, path: str) -> PipelineModel | None:
    """Save and reload a model so that predictions come from the persisted version."""
    if model is None:
        return None
    model.save(path)
    return PipelineModel.load(path)


def with_predicted_mode(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_mode``, and its class probability as ``confidence``.

    Both are null if ``model`` is None.
    """
    if model is None:
        null_col = lit(None)
        return df.withColumns(
            {
                "predicted_mode": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(df).select(*df.columns, "predicted_mode", confidence)


def _build_random_forest(n_modes: int) -> RandomForestClassifier:
    # Entropy halves the classes at each split, whereas Gini impurity would isolate one at a time.
    return RandomForestClassifier(
        numTrees=24,
        impurity="entropy",
        maxDepth=max(7, n_modes.bit_length() + 2),
        maxBins=64 * max(1, n_modes.bit_length() - 4),
        minInstancesPerNode=2,
        seed=7,
    )
