"""Predict incident severity from manually labeled historical incidents.

The model is a logistic regression over hashed description tokens. It has a fixed size and no random
initialization, and its probabilities are calibrated well enough to serve as confidence scores.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import null_to_empty
from tallybook.operators.joins import union_all
from tallybook.vocabulary import SEVERITIES

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
NUM_FEATURES = 2**14
REG_PARAM = 0.005
MAX_ITERATIONS = 15


def valid_severity() -> Column:
    """Return the incident's severity if it is one of the four known values, otherwise null."""
    return F.when(F.col("severidad").isin(*SEVERITIES), F.col("severidad"))


def train_severity_model(incidents: DataFrame) -> LogisticRegressionModel:
    """Train the classifier on the incidents that have a valid severity."""
    label = F.array_position(F.lit(list(SEVERITIES)), F.col("severidad")) - 1
    labeled_incidents = incidents.where(valid_severity().isNotNull()).withColumn(
        "label", label
    )
    # Add one empty example per severity so the model always has all four classes.
    placeholders = incidents.sparkSession.range(len(SEVERITIES), numPartitions=1).toDF(
        "label"
    )
    # Descriptions often repeat, so train on deduplicated examples weighted by their count.
    training_df = (
        union_all([labeled_incidents, placeholders]).groupBy("label", _words()).count()
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=REG_PARAM,
        maxIter=MAX_ITERATIONS,
        standardization=False,
    )
    return estimator.fit(_hash_features(training_df))


def suggest_severity(incidents: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Return each incident's `actual` severity (if valid), `suggested` severity and `confidence`."""
    return model.transform(_hash_features(incidents.select("*", _words()))).select(
        "id_bitacora",
        valid_severity().alias("actual"),
        F.get(F.lit(list(SEVERITIES)), F.col("prediction").cast("int")).alias(
            "suggested"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labeled predictions and the fraction that are correct."""
    is_correct = F.col("suggested") == F.col("actual")
    return predictions.agg(
        F.count("actual").alias("judged"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )


def _words() -> Column:
    tokens = F.regexp_extract_all(
        F.lower(null_to_empty("descripcion_error")), F.lit(TOKEN_PATTERN), 0
    )
    return F.sort_array(F.array_distinct(tokens)).alias("words")


def _hash_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(df)
