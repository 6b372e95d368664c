"""Queries that train and apply models. Holdout accuracy is logged and saved alongside the model."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cloakroom.learning import same_person, synthesis, value_kinds
from cloakroom.learning.attribute_inference import infer_segments
from cloakroom.learning.classifier import TokenClassifier, accuracy, is_held_out
from cloakroom.queries.dataset import Dataset
from cloakroom.sources.filesystem import FileSystem
from cloakroom.sources.scratch import ScratchDir

log = logging.getLogger(__name__)


def _write_report(spark: SparkSession, folder: str, **figures: float | None) -> None:
    FileSystem(spark, folder).write_json(f"{folder}/report.json", figures)
    log.info("held-out figures in %s/report.json: %s", folder, figures)


def _compute_holdout_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    return (
        predictions.filter("held_out")
        .agg(accuracy(col(label_col), col(prediction_col)))
        .first()[0]
    )


def learn_value_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a value-kind classifier, then reload it and classify all reviewed values."""
    dataset = Dataset(spark, data_dir)
    labeled_df = dataset.read("reviewed_values").select("*", is_held_out("value_id"))
    model_dir = f"{dataset.workspace}/model"
    value_kinds.train(labeled_df.filter(~col("held_out"))).save(model_dir)
    predictions = value_kinds.predict(labeled_df, TokenClassifier.load(model_dir))
    _write_report(
        spark,
        model_dir,
        accuracy=_compute_holdout_accuracy(predictions, "value_kind", "predicted_kind"),
    )
    return predictions.select("value_id", "held_out", "predicted_kind")


def classify_landing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which kind of fake value each landing column needs, based only on its values."""
    dataset = Dataset(spark, data_dir)
    return value_kinds.classify_columns(
        dataset.landing(), value_kinds.train(dataset.read("reviewed_values"))
    )


def learn_same_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a record linkage model, then reload it and score all candidate pairs."""
    dataset = Dataset(spark, data_dir)
    pairs = dataset.read_spread("reviewed_pairs").select("*", is_held_out("pair_id"))
    model_dir = f"{dataset.workspace}/model"
    features = ScratchDir(spark, "pairs").keep(
        same_person.compare_pairs(pairs, dataset.read("customer_records"))
    )
    same_person.train(features.filter(~col("held_out"))).save(model_dir)
    predictions = same_person.score(features, PipelineModel.load(model_dir))
    _write_report(
        spark,
        model_dir,
        accuracy=_compute_holdout_accuracy(
            predictions, "same_person", "predicted_same"
        ),
    )
    return predictions.select("pair_id", "held_out", "score", "predicted_same")


def learn_attribute_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's actual segment and the one predicted from gender, birth date, location and balance."""
    dataset = Dataset(spark, data_dir)
    inference = infer_segments(dataset.read("customer_records"))
    _write_report(
        spark,
        f"{dataset.workspace}/model",
        accuracy=inference.accuracy,
        baseline=inference.baseline,
    )
    return inference.predictions


def synthesize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic customers matching the count and joint attribute distribution of the real ones."""
    return synthesis.generate_customers(
        synthesis.fit_model(Dataset(spark, data_dir).read("customer_records"))
    )
