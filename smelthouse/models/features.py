"""Feature engineering and scoring helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, greatest, lit, log1p

from smelthouse.storage.scratch import materialize, new_scratch_path


def log_scaled(measure: str) -> Column:
    """Apply ``log1p`` to a long-tailed measure, clipping negative values to 0."""
    return log1p(greatest(measure, lit(0)))


def as_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric columns into a Spark ML feature vector."""
    return array_to_vector(array(*features))


def with_probability(
    df: DataFrame, train_df: DataFrame, classifier: Estimator
) -> DataFrame:
    """Fit ``classifier`` on ``train_df`` and add the positive-class ``probability`` to ``df``.

    Both DataFrames need ``features``; ``train_df`` also needs a 0/1 ``label`` and a ``weight``. If
    it has fewer than two classes, fitting is skipped and every row gets the Laplace-smoothed
    positive rate.
    """
    train_df = materialize(train_df.select("features", "label", "weight"))
    class_weights = dict(train_df.groupBy("label").sum("weight").collect())
    if len(class_weights) < 2:
        positive_rate = (class_weights.get(1, 0) + 1) / (
            sum(class_weights.values()) + 2
        )
        return df.withColumn("probability", lit(positive_rate))
    scored = _strip_training_summary(
        df.sparkSession, classifier.fit(train_df)
    ).transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _strip_training_summary(spark: SparkSession, model: Model) -> Model:
    """Save and reload the model to drop its training summary.

    The summary references the session, which is not serializable once it has observed a query.
    """
    path = new_scratch_path(spark, "model")
    model.write().session(spark).save(path)
    return model.read().session(spark).load(path)
