"""Record linkage model that predicts whether two customer records refer to the same person.

Each field comparison is reduced to a symmetric agreement level, and the levels are used as logistic
regression features. There are few distinct agreement patterns, so the regression iterates over their
counts and the pairs are scanned only once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    flatten,
    levenshtein,
    lit,
    nullif,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from cloakroom.functions.text import normalize_text, tokenize_name, null_if_empty
from cloakroom.operators.near_duplicates import PLACEHOLDER_BIRTH_DATE
from cloakroom.operators.skew import skew_join
from cloakroom.sources.scratch import ScratchDir

_SOURCE_COLUMNS = (
    "name_",
    "email",
    "tcnumber",
    "telnr",
    "birth_date",
    "gender",
    "postcode",
)
_MISSING, _EQUAL, _CLOSE, _DIFFERENT = range(4)


def _normalize_digits(text: Column) -> Column:
    """Strip non-digits and leading zeros. A single repeated digit is a placeholder and becomes null."""
    digits = regexp_replace(text, r"\A[^1-9]+|[^0-9]+", "")
    return when(~digits.rlike(r"\A(.)\1*+\z"), digits)


# Field name -> (extractor, maximum edit distance for a close match).
_FIELD_COMPARISONS: dict[str, tuple[Callable[[Column], Column], int]] = {
    "given_name": (
        lambda record: try_element_at(tokenize_name(record["name_"]), lit(1)),
        1,
    ),
    "surname": (
        lambda record: try_element_at(tokenize_name(record["name_"]), lit(-1)),
        2,
    ),
    "email": (
        lambda record: when(
            record["email"].contains("@"), normalize_text(record["email"])
        ),
        2,
    ),
    "national_id": (lambda record: _normalize_digits(record["tcnumber"]), 2),
    "phone": (lambda record: _normalize_digits(record["telnr"]), 2),
    "birth_date": (
        lambda record: nullif(record["birth_date"], lit(PLACEHOLDER_BIRTH_DATE)).cast(
            "string"
        ),
        1,
    ),
    "gender": (lambda record: record["gender"], 0),
    "postcode": (lambda record: regexp_replace(record["postcode"], r"\A0+", ""), 0),
}


def compare_pairs(pairs_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add a ``levels`` array of per-field agreement levels, dropping pairs where either record is missing."""
    joined_df = pairs_df
    for side in ("left", "right"):
        side_df = records_df.select(
            col("record_id").alias(f"{side}_record_id"),
            struct(*_SOURCE_COLUMNS).alias(side),
        )
        joined_df = skew_join(joined_df, side_df, f"{side}_record_id")

    def normalize_record(record: Column) -> Column:
        return struct(
            *(
                extract(record).alias(name)
                for name, (extract, _) in _FIELD_COMPARISONS.items()
            )
        )

    def compare_field(name: str, max_distance: int) -> Column:
        left = col("values")[0][name]
        right = col("values")[1][name]
        return (
            when(null_if_empty(left).isNull() | null_if_empty(right).isNull(), _MISSING)
            .when(left == right, _EQUAL)
            .when(levenshtein(left, right, max_distance) > 0, _CLOSE)
            .otherwise(_DIFFERENT)
        )

    levels = array(
        *(
            compare_field(name, max_distance)
            for name, (_, max_distance) in _FIELD_COMPARISONS.items()
        )
    )
    normalized_df = joined_df.withColumn(
        "values", transform(array("left", "right"), normalize_record)
    )
    return normalized_df.select(*pairs_df.columns, levels.alias("levels"))


def _with_features(comparisons_df: DataFrame) -> DataFrame:
    categories = (_EQUAL, _CLOSE, _DIFFERENT)
    one_hot = transform(
        "levels",
        lambda level: array(*((level == value).cast("double") for value in categories)),
    )
    return comparisons_df.withColumn("features", array_to_vector(flatten(one_hot)))


def train(comparisons_df: DataFrame) -> PipelineModel:
    """Train on `compare_pairs` rows that have a ``same_person`` label. Returns an empty model if there are none."""
    labelled_df = comparisons_df.filter(col("same_person").isNotNull())
    patterns_df = labelled_df.groupBy(
        "levels", col("same_person").cast("double").alias("label")
    ).count()
    with ScratchDir(comparisons_df.sparkSession, "patterns") as scratch:
        patterns_df, pattern_count = scratch.keep_measured(patterns_df, count("*"))
        regression = LogisticRegression(
            weightCol="count",
            regParam=0.001,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        )
        return PipelineModel(
            [regression.fit(_with_features(patterns_df))] if pattern_count else []
        )


def score(comparisons_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace ``levels`` with a ``score`` from 0 to 1 and a ``predicted_same`` flag.

    With an empty model, the score falls back to the fraction of fields that are equal or close.
    """
    if model.stages:
        scored_df = model.transform(_with_features(comparisons_df))
        match_score = vector_to_array("probability")[1]
    else:
        scored_df = comparisons_df
        match_score = size(
            F.filter("levels", lambda level: level.isin(_EQUAL, _CLOSE))
        ) / len(_FIELD_COMPARISONS)
    passthrough_cols = [name for name in comparisons_df.columns if name != "levels"]
    return scored_df.select(
        *passthrough_cols, F.round(match_score, 6).alias("score")
    ).withColumn("predicted_same", col("score") >= 0.5)
