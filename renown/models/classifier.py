"""Text classifiers fitted with MLlib, saved together with their tokenizer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, greatest, lit, log, when

from renown.functions.text import WORD_PATTERN, has_text
from renown.sources.versioned import VersionLog

HASHED_FEATURES = 1 << 18
# Rare words are not filtered out, so strong smoothing keeps them from outweighing frequent ones.
_SMOOTHING = 3.0
_MIN_PROBABILITY = 1e-15


def _build_hashing_tf(input_col: str, features: int) -> HashingTF:
    return HashingTF(
        inputCol=input_col, outputCol="_features", numFeatures=features, binary=True
    )


def _build_unigram_bayes_stages(features: int) -> list:
    return [_build_hashing_tf("_words", features), NaiveBayes(smoothing=_SMOOTHING)]


def _build_bigram_bayes_stages(features: int) -> list:
    return [
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(
            statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"
        ),
        _build_hashing_tf("_terms", features),
        NaiveBayes(smoothing=_SMOOTHING),
    ]


def _build_unigram_logistic_stages(features: int) -> list:
    regression = LogisticRegression(
        regParam=0.03, elasticNetParam=0.2, maxIter=15, tol=1e-4
    )
    return [_build_hashing_tf("_words", features), regression]


@dataclass(frozen=True)
class ClassifierSpec:
    """A classifier type, defined by the MLlib pipeline stages that follow tokenization."""

    description: str
    stages: Callable[[int], list]


CLASSIFIER_SPECS = {
    "bayes": ClassifierSpec(
        "naive Bayes on word presence", _build_unigram_bayes_stages
    ),
    "bayes-pairs": ClassifierSpec(
        "naive Bayes on words and neighbouring pairs", _build_bigram_bayes_stages
    ),
    "logistic": ClassifierSpec(
        "elastic-net logistic regression on word presence",
        _build_unigram_logistic_stages,
    ),
}
DEFAULT_CLASSIFIER = "bayes"


@dataclass(frozen=True)
class TextClassifier:
    """A fitted pipeline of tokenizer, feature hashing and binary classifier."""

    model: PipelineModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        spec_name: str = DEFAULT_CLASSIFIER,
        features: int = HASHED_FEATURES,
    ) -> TextClassifier:
        """Train to predict ``label`` from ``text``, hashing all words into ``features`` buckets.

        Class weights are balanced, as every word would otherwise favour the majority class. The
        default classifier tokenizes the examples only once.
        """
        tokenizer = RegexTokenizer(
            inputCol="_text", outputCol="_words", pattern=WORD_PATTERN, gaps=False
        )
        *feature_stages, estimator = CLASSIFIER_SPECS[spec_name].stages(features)
        estimator.setParams(
            featuresCol="_features",
            weightCol="_weight",
            rawPredictionCol="_raw",
            probabilityCol="_probabilities",
            predictionCol="_class",
        )
        spark = examples.sparkSession
        train_df = examples.selectExpr("text AS _text", "label").union(
            _build_placeholder_examples(spark)
        )
        positive_rate = train_df.agg(avg("label")).first()[0]
        weight = when(col("label") == 1, 0.5 / positive_rate).otherwise(
            0.5 / (1 - positive_rate)
        )
        pipeline = Pipeline(stages=[tokenizer, *feature_stages, estimator])
        return cls(pipeline.fit(train_df.withColumn("_weight", weight)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load the latest classifier version from ``path``."""
        versions = VersionLog(spark, path)
        return cls(PipelineModel.load(versions.folder("classifier", versions.latest())))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save and then commit a new version under ``path``, so jobs never load a partial model."""
        versions = VersionLog(spark, path)
        version = versions.new_name()
        self.model.save(versions.folder("classifier", version))
        versions.commit(version)

    def score(self, df: DataFrame) -> DataFrame:
        """Set ``probability`` of class 1 and ``sentiment``; both null for a null or blank text."""
        text = col("text")
        scored = self.model.transform(df.withColumn("_text", coalesce(text, lit(""))))
        probability = when(has_text(text), vector_to_array(col("_probabilities"))[1])
        passthrough_cols = [name for name in df.columns if name != "probability"]
        return scored.select(
            *passthrough_cols, probability.alias("probability")
        ).withColumn("sentiment", (col("probability") > 0.5).cast("int"))


def _build_placeholder_examples(spark: SparkSession) -> DataFrame:
    """Return the same text with each label, so even tiny inputs have two classes and a feature."""
    return spark.range(2, numPartitions=1).select(lit("0 0"), col("id").cast("int"))


def compute_split_metrics(scored: DataFrame) -> DataFrame:
    """Compute accuracy and mean cross-entropy for the training and held-out splits."""
    label = col("label")
    probability = col("probability")
    likelihood = when(label == 1, probability).otherwise(1 - probability)
    return scored.groupBy("held_out").agg(
        count("*").alias("review_count"),
        avg((col("sentiment") == label).cast("int")).alias("accuracy"),
        avg(-log(greatest(likelihood, lit(_MIN_PROBABILITY)))).alias("mean_loss"),
    )
