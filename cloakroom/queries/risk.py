"""Queries that measure re-identification risk and prepare data releases that limit it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cloakroom.operators import risk, sketches
from cloakroom.operators.partitioning import k_anonymous_ranges
from cloakroom.plans import publishing
from cloakroom.queries.dataset import Dataset


def measure_k_anonymity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group by gender, birth year and postcode, and flag groups with fewer than five customers as at risk."""
    return risk.assess_k_anonymity(Dataset(spark, data_dir).read("customer_records"))


def measure_attribute_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each generalized group discloses about its customers' segment."""
    return risk.assess_attribute_disclosure(
        Dataset(spark, data_dir).read("customer_records")
    )


def measure_linkage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether gender, birth date and postcode uniquely link each protected row to its own customer."""
    dataset = Dataset(spark, data_dir)
    return risk.assess_linkage_risk(
        dataset.read("protected_customers"), dataset.read("customer_records")
    )


def search_generalization_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate which generalizations of birth date, postcode and gender make at least 95% of customers 5-anonymous."""
    return risk.evaluate_generalization_levels(
        Dataset(spark, data_dir).read("customer_records")
    )


def release_generalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a generalized release, suppressing groups with fewer than five customers, and read it back."""
    dataset = Dataset(spark, data_dir)
    release_dir = f"{dataset.workspace}/release"
    publishing.release_generalized(dataset.read("customer_records"), release_dir)
    return spark.read.parquet(release_dir)


def partition_k_anonymous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adaptive birth date and balance ranges that each contain at least five customers."""
    return k_anonymous_ranges(Dataset(spark, data_dir).read("customer_records"))


def publish_noisy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer counts by birth decade and segment with Laplace noise, and read the release back."""
    dataset = Dataset(spark, data_dir)
    return publishing.publish_noisy_counts(
        dataset.read("customer_records"), dataset.table("noisy_counts")
    ).read()


def approx_distinct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct identifiers per source system and overall."""
    return sketches.estimate_distinct_counts(
        Dataset(spark, data_dir).read("customer_records")
    )


def approx_frequent_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashes of placeholder values common enough to be identified by frequency analysis."""
    return sketches.estimate_frequent_values(
        Dataset(spark, data_dir).read("customer_records")
    )
