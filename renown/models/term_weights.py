"""Fitting term weights for the lexicon scorer with L2-regularized (ridge) logistic regression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_repeat, col, count, explode, lit

from renown.functions.text import words
from renown.models.tokenizer import MAX_VOCABULARY
from renown.sources.scratch import materialize
from renown.sources.tables import create_empty_df

WEIGHT_SCHEMA = "token string, review_count bigint, weight double"
DEFAULT_PENALTY = 0.005

_BALLAST_VALUE = 1e9
_TYPICAL_CURVATURE = 0.15


def fit_term_weights(
    examples: DataFrame, lexicon: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return a fitted ``weight`` and the ``review_count`` of each lexicon token in the examples.

    A text's score is the sum of its tokens' weights, without an intercept. The weights minimize
    the mean logistic loss plus ``penalty`` times the sum of their squares.
    """
    spark = examples.sparkSession
    tokenized = examples.select("label", words(col("text")).alias("words"))
    doc_freqs = (
        tokenized.select(explode(array_distinct("words")).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("review_count"))
        .join(lexicon, "token", "left_semi")
    )
    vocabulary = doc_freqs.limit(MAX_VOCABULARY + 1).toArrow().sort_by("token")
    if len(vocabulary) > MAX_VOCABULARY:
        raise ValueError(f"At most {MAX_VOCABULARY} tokens can be given weights")
    if len(vocabulary) == 0:
        return create_empty_df(spark, WEIGHT_SCHEMA)

    tokens = vocabulary["token"].to_pylist()
    vectorized = CountVectorizerModel.from_vocabulary(
        tokens, "words", "counts"
    ).transform(tokenized)
    # Clear the per-feature column metadata, which would otherwise be serialized with every task.
    counts = vectorized.select("label", "counts").withMetadata("counts", {})
    weights = _ridge_weights(materialize(counts, "counts"), len(tokens), penalty)
    return spark.createDataFrame(vocabulary.append_column("weight", pa.array(weights)))


def _ridge_weights(counts: DataFrame, size: int, penalty: float) -> np.ndarray:
    """Fit the regression with MLlib, which internally scales features by their standard deviation.

    That scaling forces the weight of a zero-variance token to 0 and inflates the penalty on rare
    tokens until the solver needs hundreds of iterations. Two synthetic rows put a lower bound on
    every feature's variance without changing the optimum: an all-zero row, whose loss is constant,
    and a row of very large values whose sample weight is too small to affect the loss or gradient.
    """
    num_rows = counts.count()
    min_variance = 2 * penalty / _TYPICAL_CURVATURE

    def make_synthetic_row(value: float, weight: float) -> DataFrame:
        vector = array_to_vector(array_repeat(lit(value), size))
        return counts.sparkSession.range(1, numPartitions=1).select(
            lit(1), vector, lit(weight)
        )

    weighted = (
        counts.withColumn("share", lit(1.0))
        .union(make_synthetic_row(0.0, 1.0))
        .union(
            make_synthetic_row(
                _BALLAST_VALUE, num_rows * min_variance / _BALLAST_VALUE**2
            )
        )
    )
    regression = LogisticRegression(
        featuresCol="counts",
        weightCol="share",
        family="binomial",
        fitIntercept=False,
        standardization=False,
        regParam=2 * penalty * num_rows / (num_rows + 1),
        maxIter=500,
        tol=1e-5,
    )
    return regression.fit(weighted).coefficients.toArray()
