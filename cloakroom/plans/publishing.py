"""Jobs that publish data releases for downstream consumers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from cloakroom.operators.release import compute_noisy_counts, with_group_sizes
from cloakroom.sources.filesystem import FileSystem
from cloakroom.sources.tables import Table

log = logging.getLogger(__name__)


def release_generalized(records_df: DataFrame, folder: str, k: int = 5) -> int:
    """Write generalized customers in groups of at least ``k`` (k-anonymity) to a new folder.

    Returns the number of suppressed customers, which is also recorded in the folder's ``_report.json``.
    """
    is_k_anonymous = col("group_size") >= k
    observation = Observation()
    customers_df = with_group_sizes(records_df).observe(
        observation, count_if(~is_k_anonymous).alias("suppressed")
    )
    customers_df.filter(is_k_anonymous).write.parquet(folder)
    suppressed_count = observation.get.get("suppressed", 0)
    FileSystem(records_df.sparkSession, folder).write_json(
        f"{folder}/_report.json", {"k": k, "suppressed": suppressed_count}
    )
    log.info("released customers to %s; %d were suppressed", folder, suppressed_count)
    return suppressed_count


def publish_noisy_counts(
    records_df: DataFrame, release: Table, epsilon: float = 1.0
) -> Table:
    """Write noisy counts unless the release already exists, since averaging repeated releases would cancel the noise."""
    return (
        release
        if release.recover().exists()
        else release.replace(compute_noisy_counts(records_df, epsilon))
    )
