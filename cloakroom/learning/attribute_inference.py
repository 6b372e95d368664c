"""Measure how accurately an attacker could infer a withheld segment from columns that are not anonymized."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, log2, signum, year

from cloakroom.functions.generalize import decade, postcode_area
from cloakroom.learning.classifier import (
    accuracy,
    is_held_out,
    labels_by_frequency,
    predict_labels,
    feature_tokens,
)
from cloakroom.operators.skew import get_latest_records, skew_join
from cloakroom.sources.scratch import ScratchDir


@dataclass(frozen=True)
class InferenceResult:
    """Per-customer predictions, with the held-out accuracy of the model and of the majority-class baseline."""

    predictions: DataFrame
    accuracy: float | None
    baseline: float | None


def _build_features() -> Column:
    birth_date = F.col("birth_date")
    balance = F.col("balance")
    log_balance = signum(balance) * log2(F.abs(balance) + 1)
    return feature_tokens(
        gender=F.col("gender"),
        born=floor(year(birth_date) / 4),
        balance=floor(2 * log_balance),
        born_and_balance=(decade(birth_date), floor(log_balance / 1.5)),
        place=coalesce("city", postcode_area(F.col("postcode"))),
    )


def infer_segments(records_df: DataFrame) -> InferenceResult:
    """Train on the latest records of 80% of customers and predict the segment for every customer."""
    latest_df = get_latest_records(
        records_df, "gender", "birth_date", "city", "postcode", "balance", "segment"
    )
    features_df = latest_df.select(
        "id", is_held_out("id"), "segment", _build_features().alias("tokens")
    )
    scratch = ScratchDir(records_df.sparkSession, "inference")
    customers_df = scratch.keep(features_df)

    train_df = customers_df.filter(~F.col("held_out")).withColumnRenamed(
        "segment", "label"
    )
    (majority_label,) = labels_by_frequency(train_df, "label").first() or [None]
    labelled_df = skew_join(
        customers_df,
        scratch.keep(predict_labels(train_df, customers_df, scratch)),
        "tokens",
        "left",
    )
    predicted_segment = coalesce("label", lit(majority_label)).alias(
        "predicted_segment"
    )
    predictions_df = labelled_df.select("id", "held_out", "segment", predicted_segment)

    prediction_cols = (F.col("predicted_segment"), lit(majority_label))
    scores = (
        predictions_df.filter("held_out")
        .agg(*(accuracy(F.col("segment"), col) for col in prediction_cols))
        .first()
    )
    return InferenceResult(predictions_df, *scores)
