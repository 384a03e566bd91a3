"""Text classification with MLlib's naive Bayes on hashed unigrams and bigrams.

Training only counts hashed terms, so it needs no vocabulary and is deterministic. Naive Bayes is overconfident even
when wrong, so its probabilities are calibrated using the confusion matrix of the training set.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from operator import mul

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.text import words
from deskpulse.operators.rows import evaluate_once, create_literal_df
from deskpulse.sinks.tables import Table
from deskpulse.workspace import cached

NUM_HASH_FEATURES = 2**15
TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
ACCURACY_SCHEMA = "test_rows bigint, accuracy double, commonest_share double"

_VERSION_SCHEMA = "labels array<string>, weights string, outcomes array<array<double>>"
_MODEL_COLUMNS = {
    "featuresCol": "_features",
    "rawPredictionCol": "_evidence",
    "probabilityCol": "_chances",
    "predictionCol": "_class",
}


@dataclass(frozen=True)
class TextClassifier:
    """Classifies text into ``labels``. Without training data, ``model`` is None and all labels are equally likely.

    ``outcomes`` is the normalised confusion matrix: for each predicted class, the distribution of actual labels.
    """

    labels: list[str]
    model: NaiveBayesModel | None
    outcomes: list[list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, text_col: str, label: str, labels: Sequence[str]
    ) -> TextClassifier:
        """Train on the rows of ``df`` whose ``label`` is in ``labels``."""
        df = df.filter(F.col(label).isin(*labels))
        observed_labels = df.agg(F.collect_set(label)).first()[0]
        classes = [name for name in labels if name in observed_labels]
        if not classes:
            return cls(list(labels), None, [])

        label_idx = F.array_position(F.lit(classes), F.col(label)) - 1
        with cached(
            _with_features(df, text_col, NUM_HASH_FEATURES).select(
                "_features", label_idx.alias("label")
            )
        ) as train_df:
            model = NaiveBayes(smoothing=0.1, **_MODEL_COLUMNS).fit(train_df)
            confusion_counts = (
                model.transform(train_df).groupBy("_class", "label").count().collect()
            )
        # Add one correct prediction per class as a pseudocount, so never-predicted classes still have a distribution.
        counts = [Counter([name]) for name in classes]
        for predicted, actual, count in confusion_counts:
            counts[int(predicted)][classes[actual]] += count
        return cls(
            list(labels),
            model,
            [
                [counter[name] / counter.total() for name in labels]
                for counter in counts
            ],
        )

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``confidences`` (one per label, summing to 1) and ``predicted``. Ties resolve to the first label."""
        if self.model is None:
            scored_df = df.withColumn(
                "confidences", F.lit([1 / len(self.labels)] * len(self.labels))
            )
        else:
            scored_df = self.model.transform(
                _with_features(df, text_col, self.model.numFeatures)
            )
            class_probs = [F.col("_by_class")[i] for i in range(len(self.outcomes))]
            calibrated_probs = (
                F.least(sum(map(mul, class_probs, rates)), F.lit(1.0))
                for rates in zip(*self.outcomes)
            )
            scored_df = evaluate_once(scored_df, _by_class=vector_to_array("_chances"))
            scored_df = scored_df.withColumn("confidences", F.array(*calibrated_probs))
        argmax = F.array_position("confidences", F.array_max("confidences")).cast("int")
        return scored_df.select(
            *df.columns,
            "confidences",
            F.element_at(F.lit(self.labels), argmax).alias("predicted"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save this classifier as the latest version in ``path``, writing the weights before committing the version."""
        weights_dir = f"weights-{uuid.uuid4().hex}" if self.model else None
        if self.model:
            self.model.write().session(spark).save(f"{path}/{weights_dir}")
        metadata_df = create_literal_df(
            spark, [(self.labels, weights_dir, self.outcomes)], _VERSION_SCHEMA
        )
        Table(spark, path, _VERSION_SCHEMA).replace(metadata_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextClassifier:
        """Load the latest version saved in ``path``."""
        metadata = Table(spark, path, _VERSION_SCHEMA).read().first()
        if metadata is None:
            raise FileNotFoundError(f"No classifier is saved in {path}.")
        model = (
            NaiveBayesModel.read().session(spark).load(f"{path}/{metadata.weights}")
            if metadata.weights
            else None
        )
        return cls(metadata.labels, model, metadata.outcomes)


def split_by_time(is_labelled: Column, is_before_cutoff: Column) -> Column:
    """Assign train/test splits, holding out later labelled rows because a deployed model predicts on future data."""
    return F.when(
        is_labelled, F.when(is_before_cutoff, TRAIN).otherwise(TEST)
    ).otherwise(UNLABELLED)


def held_out_accuracy(
    predictions: DataFrame, label: str, prediction_col: str
) -> DataFrame:
    """Return one row with the test split's size, accuracy and majority-class baseline accuracy."""
    counts = F.count("*").alias("n"), F.count_if(
        F.col(label) == F.col(prediction_col)
    ).alias("hits")
    label_counts_df = (
        predictions.filter(F.col("split") == TEST).groupBy(label).agg(*counts)
    )
    return label_counts_df.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("test_rows"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("commonest_share"),
    )


def _with_features(df: DataFrame, text_col: str, num_features: int) -> DataFrame:
    df = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(
        df.withColumn("_words", words(text_col))
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("_terms", F.concat("_words", "_pairs")))
