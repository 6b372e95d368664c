"""Convert raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)``. Every stage except the last preserves its input columns,
including any extra ones. Empty input produces empty output at every stage.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cloakroom.errors import CloakroomError
from cloakroom.llm.boilerplate import drop_boilerplate
from cloakroom.llm.corpus import read_table
from cloakroom.llm.near_dedup import drop_near_duplicates
from cloakroom.llm.queries import MIXTURE, encode_and_verify, toxicity_model
from cloakroom.llm.toxicity import drop_toxic
from cloakroom.schema import make_unique_column_name
from cloakroom.sources.filesystem import FileSystem, escape_glob
from cloakroom.sources.scratch import ScratchDir


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines and update ``n_chars`` for changed documents. No rows are dropped."""
    count_col = make_unique_column_name("dropped", docs)
    n_chars = when(col(count_col) > 0, length("text")).otherwise(col("n_chars"))
    return (
        drop_boilerplate(docs, site="source", count_as=count_col)
        .withColumn("n_chars", n_chars)
        .drop(count_col)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words are never duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights.

    Upsampled copies keep their original id. A null source is treated as its own source.
    """
    return MIXTURE.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids and verify that they decode to the original text."""
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared scratch directory."""
    scratch = ScratchDir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs


def run_into(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run`, but persist results in ``folder`` so an interrupted run resumes after its last completed stage.

    The ``stages.json`` manifest in ``folder`` records the ``path`` and ``rows`` of each completed stage. Every
    attempt writes to a unique path, so partial output is never read. Raises `CloakroomError` if ``folder``
    contains results for a different corpus.
    """
    fs = FileSystem(spark, folder)
    manifest_path = f"{folder}/stages.json"
    corpus_path = FileSystem(spark, sf_dir).absolute(sf_dir)
    manifest = fs.read_json(manifest_path) or {"corpus": corpus_path, "stages": {}}
    if manifest["corpus"] != corpus_path:
        raise CloakroomError(f"{folder} holds the results for {manifest['corpus']}")

    docs = read_table(spark, sf_dir, "documents")
    completed_stages = manifest["stages"]
    for name, stage in STAGES:
        path = (
            completed_stages[name]["path"]
            if name in completed_stages
            else f"{name}-{uuid.uuid4().hex}"
        )
        if name not in completed_stages:
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{path}")
        docs = spark.read.parquet(escape_glob(f"{folder}/{path}"))
        completed_stages[name] = {"path": path, "rows": docs.count()}
        fs.write_json(manifest_path, manifest)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "results",
        help="the folder for the stages' results; name it again to go on after a stop",
    )
    args = parser.parse_args()
    with SparkSession.builder.appName("corpus-pipeline").getOrCreate() as spark:
        run_into(spark, args.corpus, args.results)


if __name__ == "__main__":
    main()
