"""Corpus table schemas and helpers shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cloakroom.operators.skew import skew_join
from cloakroom.schema import column, quoted, make_unique_column_name
from cloakroom.sources.formats import read_source
from cloakroom.sources.scratch import ScratchDir

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return read_source(
        spark,
        f"{str(data_dir).rstrip('/')}/{name}.parquet",
        "parquet",
        TABLE_SCHEMAS[name],
    )


def coalesce_empty(text_col: str) -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return coalesce(column(text_col), lit(""))


def apply_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, id_col: str
) -> DataFrame:
    """Filter ``docs`` to one row per retained id, using the per-row ``id`` and ``kept`` values in ``decisions``.

    Rows with a null id are always retained. The lookup table holds only dropped or duplicate ids, and only rows
    with a duplicate id go through deduplication.
    """
    id_stats = (
        decisions.dropna(subset="id")
        .groupBy("id")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
    )
    affected_ids = id_stats.filter(~col("kept") | (col("rows") > 1)).select(
        "id", "kept"
    )
    affected_ids = ScratchDir(docs.sparkSession, "decisions").keep_for_lookup(
        affected_ids, 24
    )

    join_key = make_unique_column_name("key", docs)
    keyed_docs = docs.withColumn(join_key, column(id_col).cast("bigint"))
    result = skew_join(
        keyed_docs,
        affected_ids.select(col("id").alias(join_key)),
        join_key,
        "left_anti",
    )
    duplicate_ids = affected_ids.filter("kept").select(col("id").alias(join_key))
    if not duplicate_ids.isEmpty():
        result = result.union(
            skew_join(keyed_docs, duplicate_ids, join_key, "left_semi").dropDuplicates(
                [join_key]
            )
        )
    return result.selectExpr(*map(quoted, docs.columns))
