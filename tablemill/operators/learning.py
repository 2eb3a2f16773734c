"""Predict a label from a bag of tokens, with no cap on the number of labels or tokens.

Input rows have `tokens` (array of strings), `actual` (the nullable label) and `is_training`. The
non-training rows are returned with a `predicted` column; their labels are never used.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import skew_aware_join
from tablemill.sources.scratch import materialize


def classify_naive_bayes(df: DataFrame) -> DataFrame:
    """Classify rows with naive Bayes on binary token features.

    The model is a table of counts by token and label. A row is scored only against labels that
    co-occur with one of its tokens, and falls back to the most frequent label if there are none.
    Predictions are null only when there are no training rows.
    """
    input_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    train_df = input_df.filter("is_training")
    test_df = input_df.filter("NOT is_training")
    token = F.explode(F.array_distinct("tokens")).alias("token")
    token_counts = materialize(
        train_df.select("actual", token).groupBy("token", "actual").count()
    )
    vocab_size = token_counts.select("token").distinct().count()
    label_stats = materialize(
        train_df.groupBy("actual")
        .agg(F.count("*").alias("examples"))
        .join(
            token_counts.groupBy("actual").agg(F.sum("count").alias("mass")),
            "actual",
            "left",
        )
    )
    majority_label = label_stats.orderBy(F.desc("examples"), "actual").first()

    # With add-one smoothing, each in-vocabulary token adds log1p(count) to a label's score, minus
    # a normalization term that depends only on the label.
    known_tokens = materialize(
        skew_aware_join(
            test_df.select("_row", token), token_counts, "token", "left_semi"
        )
    )
    evidence_df = (
        skew_aware_join(known_tokens, token_counts, "token", "inner")
        .groupBy("_row", "actual")
        .agg(F.sum(F.log1p("count")).alias("evidence"))
        .join(known_tokens.groupBy("_row").agg(F.count("*").alias("known")), "_row")
    )
    log_normalizer = F.col("known") * F.log(F.col("mass") + vocab_size)
    score = F.round(F.log("examples") + F.col("evidence") - log_normalizer, 9)
    predictions_df = (
        skew_aware_join(evidence_df, label_stats, "actual")
        .groupBy("_row")
        .agg(F.min(F.struct(-score, "actual"))["actual"].alias("predicted"))
    )
    predicted = F.coalesce("predicted", F.lit(majority_label and majority_label.actual))
    return (
        test_df.join(predictions_df, "_row", "left")
        .withColumn("predicted", predicted)
        .drop("_row")
    )


def regress_ridge(
    df: DataFrame, low: float, high: float, num_features: int = 2**16
) -> DataFrame:
    """Predict with ridge regression on binary token features.

    Labels and predictions are clipped to [`low`, `high`]. Tokens are hashed into `num_features`
    buckets, which bounds the model size. Without training rows, the prediction is the midpoint
    of the range.
    """
    input_df = materialize(df)
    train_df = input_df.filter("is_training")
    test_df = input_df.filter("NOT is_training")
    if train_df.isEmpty():
        return test_df.withColumn("predicted", F.lit((low + high) / 2))
    label, predicted = (
        F.least(F.greatest(column, F.lit(low)), F.lit(high))
        for column in ("actual", "prediction")
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    ridge = LinearRegression(regParam=0.05, solver="l-bfgs", tol=1e-4)
    model = ridge.fit(hashing_tf.transform(train_df.withColumn("label", label)))
    scored_df = model.transform(hashing_tf.transform(test_df))
    return scored_df.select(*test_df.columns, predicted.alias("predicted"))
