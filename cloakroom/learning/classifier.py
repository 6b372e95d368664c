"""Naive Bayes classifiers over feature tokens, and the evaluation metric shared by all models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    log,
    max_by,
    size,
    struct,
    when,
)

from cloakroom.operators.skew import prevent_broadcast, skew_join
from cloakroom.schema import column
from cloakroom.sources.scratch import ScratchDir

_NUM_FEATURES = 2**13
_SMOOTHING = 0.05


def feature_tokens(**features: Column | tuple[Column, ...]) -> Column:
    """Build one token per named feature or feature cross. Null is treated as a regular category."""
    feature_cols = {
        name: value if isinstance(value, tuple) else (value,)
        for name, value in features.items()
    }
    string_cols = {
        name: [coalesce(col.cast("string"), lit("?")) for col in cols]
        for name, cols in feature_cols.items()
    }
    return array(
        *(concat_ws(":", lit(name), *cols) for name, cols in string_cols.items())
    )


def is_held_out(id_col: str) -> Column:
    """Flag 20% of rows as the holdout set, selected by ID so the split stays stable as the table grows."""
    return (F.col(id_col) % 5 == 0).alias("held_out")


def accuracy(label: Column, prediction: Column) -> Column:
    """Compute the fraction of correct predictions among rows with a non-null label."""
    return avg(when(label.isNotNull(), label.eqNullSafe(prediction).cast("int")))


def labels_by_frequency(df: DataFrame, label_col: str) -> DataFrame:
    """Return the distinct non-null labels, most frequent first."""
    return (
        df.dropna(subset=label_col)
        .groupBy(label_col)
        .count()
        .orderBy(desc("count"), label_col)
        .select(label_col)
    )


def predict_labels(
    train_df: DataFrame, input_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Train on ``tokens`` and ``label``, then predict a ``label`` for each distinct ``tokens`` in ``input_df``.

    Scales to any number of labels: counts stay in DataFrames, and each input is scored only against labels that
    co-occur with one of its tokens. Inputs with no known token are dropped. Scores are integers, so sums are exact.
    """

    def fixed_point_log(value: Column) -> Column:
        return F.round(1e6 * log(value)).cast("bigint")

    labelled_df = train_df.dropna(subset="label")
    label_stats_df = labelled_df.groupBy("label").agg(
        fixed_point_log(count("*")).alias("prior"),
        fixed_point_log(F.sum(size("tokens")) + _SMOOTHING * _NUM_FEATURES).alias(
            "cost"
        ),
    )
    by_label_token = labelled_df.select(
        "label", explode("tokens").alias("token")
    ).groupBy("label", "token")
    weights_df = scratch.keep(
        skew_join(
            by_label_token.agg(
                fixed_point_log(1 + count("*") / _SMOOTHING).alias("gain")
            ),
            label_stats_df,
            "label",
        )
    )

    tokens_df = prevent_broadcast(
        input_df.select("tokens").distinct().withColumn("token", explode("tokens"))
    )
    score = F.sum("gain") + F.max("prior") - size("tokens") * F.max("cost")
    scores_df = (
        skew_join(tokens_df, weights_df, "token")
        .groupBy("tokens", "label")
        .agg(score.alias("score"))
    )
    return scores_df.groupBy("tokens").agg(
        max_by("label", struct("score", "label")).alias("label")
    )


@dataclass(frozen=True)
class TokenClassifier:
    """Classifier for a small, known label set. The model is sent to every task and is independent of partitioning."""

    model: PipelineModel

    @classmethod
    def train(
        cls, df: DataFrame, features: Column, label_col: str, labels: list[str]
    ) -> TokenClassifier:
        """Train a classifier for ``labels``. If the list is empty, the model always predicts null."""
        if not labels:
            return cls(
                PipelineModel(
                    [
                        SQLTransformer(
                            statement="SELECT *, string(NULL) AS _predicted FROM __THIS__"
                        )
                    ]
                )
            )
        label_index = array_position(lit(labels), F.col(label_col)) - 1
        train_df = df.select(
            features.alias("_tokens"), label_index.cast("double").alias("_label")
        ).filter("_label >= 0")
        hashing_tf = HashingTF(
            inputCol="_tokens",
            outputCol="_features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        )
        naive_bayes = NaiveBayes(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_number",
            probabilityCol="",
            rawPredictionCol="",
            smoothing=_SMOOTHING,
        )
        label_decoder = IndexToString(
            inputCol="_number", outputCol="_predicted", labels=labels
        )
        return cls(
            PipelineModel(
                [
                    hashing_tf,
                    naive_bayes.fit(hashing_tf.transform(train_df)),
                    label_decoder,
                ]
            )
        )

    @classmethod
    def load(cls, folder: str) -> TokenClassifier:
        return cls(PipelineModel.load(folder))

    def save(self, folder: str) -> None:
        """Save the model to a new folder."""
        self.model.save(folder)

    def predict(self, df: DataFrame, features: Column, output_col: str) -> DataFrame:
        """Add the predicted label as ``output_col``. Scoring runs in the JVM and needs no shuffle."""
        scored_df = self.model.transform(df.withColumn("_tokens", features))
        return scored_df.select(
            *map(column, df.columns), F.col("_predicted").alias(output_col)
        )
