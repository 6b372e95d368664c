"""Re-identification and disclosure risk metrics for the columns that anonymization leaves unchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    unix_date,
    when,
    year,
    zeroifnull,
)

from cloakroom.functions.generalize import decade, postcode_area, postcode_district
from cloakroom.operators.skew import get_latest_records, skew_join

QUASI_IDENTIFIERS = ("gender", "birth_date", "postcode")
GENERALIZED_IDENTIFIERS = ("gender", "birth_decade", "postcode_area")


def generalize_customers(records: DataFrame) -> DataFrame:
    """Return the gender, birth decade, postcode area and segment from each customer's latest record."""
    return get_latest_records(records, *QUASI_IDENTIFIERS, "segment").select(
        "gender",
        decade(col("birth_date")).alias("birth_decade"),
        postcode_area(col("postcode")).alias("postcode_area"),
        "segment",
    )


def assess_k_anonymity(records: DataFrame, k: int = 5) -> DataFrame:
    """Group by gender, birth year and postcode, and flag groups with fewer than ``k`` customers as at risk."""
    groups = records.filter(col("id").isNotNull()).groupBy(
        "gender", year("birth_date").alias("birth_year"), "postcode"
    )
    group_sizes = groups.agg(
        count("*").alias("row_count"), count_distinct("id").alias("id_count")
    )
    return group_sizes.withColumn("at_risk", col("id_count") < k)


def assess_attribute_disclosure(records: DataFrame) -> DataFrame:
    """Compute the l-diversity and t-closeness of ``segment`` for each generalized group.

    The total variation distance equals the sum of the positive differences between group and overall shares,
    so segments absent from a group can be omitted.
    """
    counts = (
        generalize_customers(records)
        .dropna(subset="segment")
        .groupBy(*GENERALIZED_IDENTIFIERS, "segment")
        .count()
    )
    total_customers = counts.agg(F.sum("count")).scalar()
    segment_sizes = counts.groupBy("segment").agg(F.sum("count").alias("segment_size"))
    group_sizes = counts.groupBy(*GENERALIZED_IDENTIFIERS).agg(
        F.sum("count").alias("id_count")
    )

    # Use a struct as the join key so that null quasi-identifiers still match.
    group_key = struct(*GENERALIZED_IDENTIFIERS).alias("group")
    joined = skew_join(
        counts.select(group_key, "segment", "count"),
        group_sizes.select(group_key, "id_count"),
        "group",
    )
    shares = skew_join(joined, segment_sizes, "segment").withColumns(
        {
            "share": col("count") / col("id_count"),
            "overall_share": col("segment_size") / total_customers,
        }
    )
    metrics = shares.groupBy("group", "id_count").agg(
        count("*").alias("segment_count"),
        F.max("share").alias("top_share"),
        F.sum(greatest(col("share") - col("overall_share"), lit(0.0))).alias(
            "distance"
        ),
    )
    return metrics.select("group.*", *metrics.columns[1:])


def assess_linkage_risk(identified: DataFrame, anonymized: DataFrame) -> DataFrame:
    """For each identified row, count the anonymized customers with the same gender, birth date and postcode."""
    profiles = anonymized.select("id", *QUASI_IDENTIFIERS).dropna().distinct()
    candidates = profiles.groupBy(*QUASI_IDENTIFIERS).agg(
        count("*").alias("candidates"), F.min("id").alias("candidate")
    )
    matched = skew_join(
        identified.select("record_id", "id", *QUASI_IDENTIFIERS),
        candidates,
        QUASI_IDENTIFIERS,
        "left",
    )
    singled_out = (col("candidates") == 1) & (col("candidate") == col("id"))
    return matched.select(
        "record_id",
        zeroifnull("candidates").alias("candidate_count"),
        singled_out.eqNullSafe(True).alias("singled_out"),
    )


def evaluate_generalization_levels(
    records: DataFrame, k: int = 5, max_suppressed_percent: int = 5
) -> DataFrame:
    """Count the customers in groups smaller than ``k`` for each generalization of birth date, postcode and gender.

    A generalization scheme is minimal if it meets the suppression limit and no finer scheme does. All 32 schemes
    are evaluated in one pass over the distinct value combinations rather than over the customers.
    """
    birth_date = col("birth_date")
    postcode = col("postcode")
    redacted = lit(None)
    hierarchies = {
        "birth_level": array(
            unix_date(birth_date), year(birth_date), decade(birth_date), redacted
        ),
        "postcode_level": array(
            postcode, postcode_district(postcode), postcode_area(postcode), redacted
        ),
        "gender_level": array(col("gender"), redacted),
    }
    # Add a zero-count row so that every scheme appears even when the input is empty.
    zero_count_row = records.sparkSession.range(1).select(col("id").alias("count"))
    counts = (
        get_latest_records(records, *QUASI_IDENTIFIERS)
        .groupBy(*QUASI_IDENTIFIERS)
        .count()
    )
    counts = counts.unionByName(zero_count_row, allowMissingColumns=True)
    for level, hierarchy in hierarchies.items():
        counts = counts.select(
            "*", posexplode(hierarchy).alias(level, f"{level}_value")
        )

    group_sizes = counts.groupBy(
        *hierarchies, *(f"{level}_value" for level in hierarchies)
    ).agg(F.sum("count").alias("size"))
    suppressed = zeroifnull(F.sum(when(col("size") < k, col("size"))))
    is_feasible = suppressed * 100 <= F.sum("size") * max_suppressed_percent
    schemes = group_sizes.groupBy(*hierarchies).agg(
        suppressed.alias("suppressed"), is_feasible.alias("feasible")
    )

    def is_feasible_and_at_least_as_fine(other: Column) -> Column:
        return other["feasible"] & least(
            *(other[level] <= col(level) for level in hierarchies)
        )

    with_all_schemes = schemes.agg(
        collect_list(struct(*schemes.columns)).alias("ways")
    ).select("ways", inline("ways"))
    is_minimal = col("feasible") & (
        size(F.filter("ways", is_feasible_and_at_least_as_fine)) == 1
    )
    return with_all_schemes.select(*schemes.columns, is_minimal.alias("minimal"))
