"""Classify values as names, email addresses, national ids, phone numbers or other, using only their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    length,
    lit,
    lower,
    min_by,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
    trim,
    when,
)

from cloakroom.learning.classifier import (
    TokenClassifier,
    labels_by_frequency,
    feature_tokens,
)
from cloakroom.operators.profiling import (
    join_column_metrics,
    detect_unprotected_pii_columns,
)
from cloakroom.sources.landing import LandingFiles

VALUE_KINDS = ("name", "email", "national_id", "phone", "other")


def _build_features(value: Column) -> Column:
    """Build feature tokens from the value's character pattern, leading digits and word suffixes."""
    text = lower(trim(value))
    shape = regexp_replace(regexp_replace(text, r"[\p{L}\p{M}]+", "a"), "[0-9]+", "9")
    digits = regexp_replace(text, "[^0-9]+", "")
    digit_count = least(length(digits), lit(20))
    word_count = length(shape) - length(replace(shape, lit("a")))
    return feature_tokens(
        shape=shape,
        sized_shape=(shape, digit_count),
        sizes=(digit_count, word_count),
        digits_begin=(digit_count, word_count, substring(digits, 1, 3)),
        has_at=text.contains("@"),
        first_word_ends=(word_count, substring(substring_index(text, " ", 1), -2, 2)),
        ends_1=(word_count, substring(text, -1, 1)),
        ends_2=(word_count, substring(text, -2, 2)),
        ends_3=substring(text, -3, 3),
    )


def train(training_df: DataFrame) -> TokenClassifier:
    """Train a classifier on ``cell_text``, using only rows whose ``value_kind`` is in `VALUE_KINDS`."""
    labeled = training_df.filter(col("value_kind").isin(*VALUE_KINDS))
    labels = [
        kind
        for (kind,) in labels_by_frequency(labeled, "value_kind").take(len(VALUE_KINDS))
    ]
    return TokenClassifier.train(
        labeled, _build_features(col("cell_text")), "value_kind", labels
    )


def predict(
    df: DataFrame, model: TokenClassifier, text_col: str = "cell_text"
) -> DataFrame:
    """Add a ``predicted_kind`` column. Null and empty values are classified as 'other'."""
    predictions = model.predict(df, _build_features(col(text_col)), "predicted_kind")
    kind = coalesce(when(col(text_col) != "", col("predicted_kind")), lit("other"))
    return predictions.withColumn("predicted_kind", kind)


def classify_columns(landing: LandingFiles, model: TokenClassifier) -> DataFrame:
    """Return the most frequently predicted kind for each column of each file. Headers are not used as features."""
    kind_counts = (
        predict(landing.cells(), model, "value")
        .groupBy("file_name", "column_no", "predicted_kind")
        .count()
    )
    most_frequent_kind = min_by(
        "predicted_kind", struct(-col("count"), "predicted_kind")
    )
    column_predictions = kind_counts.groupBy("file_name", "column_no").agg(
        F.sum("count").alias("filled_values"),
        most_frequent_kind.alias("predicted_kind"),
    )
    return join_column_metrics(landing, column_predictions).fillna(
        {"filled_values": 0, "predicted_kind": "other"}
    )


def personal_columns(landing: LandingFiles, model: TokenClassifier) -> list[str]:
    """Return the extra columns of `LandingFiles.records` flagged as PII in any file, by pattern or by the model."""
    pattern_flagged = (
        detect_unprotected_pii_columns(landing).filter("flagged").select("column_name")
    )
    model_flagged = (
        classify_columns(landing, model)
        .filter(col("predicted_kind") != "other")
        .select("column_name")
    )
    pii_columns = (
        pattern_flagged.union(model_flagged)
        .select(lower("column_name").alias("name"))
        .distinct()
    )
    extra_pii_columns = pii_columns.filter(
        col("name").isin(landing.further_names)
    ).collect()
    return sorted(landing.column_name(row.name) for row in extra_pii_columns)
