"""Queries that take ``(spark, data_dir)`` and run each corpus operator on the full `corpus.TABLE_SCHEMAS` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    avg,
    col,
    crc32,
    greatest,
    lower,
    octet_length,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from cloakroom.llm import impact_search, pieces, toxicity
from cloakroom.llm.boilerplate import drop_boilerplate, url_host, visible_lines
from cloakroom.llm.corpus import coalesce_empty, read_table
from cloakroom.llm.exact_dedup import DigestIndex, text_digests
from cloakroom.llm.licenses import scan_licenses
from cloakroom.llm.minhash import MinHasher
from cloakroom.llm.mixing import Mixture
from cloakroom.llm.near_dedup import find_near_duplicates
from cloakroom.llm.piece_lattice import PieceModel
from cloakroom.llm.token_counts import TokenCounter
from cloakroom.llm.warc import Archive
from cloakroom.sources.scratch import ScratchDir

MIXTURE = Mixture(weights=(1, 2, 3))
CONTEXT_TOKENS = 2048


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors of every 50th embedding by integer inner product, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "vector", impact_search.quantize(col("embedding"))
    )
    index = ScratchDir(spark, "impact-index").keep(impact_search.build_index(vectors))
    neighbors = impact_search.search(
        index, vectors.filter(col("vec_id") % 50 == 0), k=5, skip_own_id=True
    )
    return neighbors.withColumnRenamed("match_id", "vec_id")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and flag the one retained from each cluster."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"), hasher=MinHasher(shingle_words=4)
    )
    return clusters.withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with `toxicity_model` and flag those held out from training."""
    score = toxicity_model(spark, data_dir).probability(spark, col("text"))
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes. The score is 1 for a name match, else the max containment."""
    positions = col("mentions.word").cast("array<bigint>")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        col("id").alias("doc_id"),
        "n_words",
        size(positions).cast("bigint").alias("n_base"),
        array_min(positions).alias("first_word"),
        array_max(positions).alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        greatest(
            (size(positions) > 0).cast("double"), array_max("matches.containment")
        ).alias("score"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and check whether the ids decode to the original text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), tokenizer_dir)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates.

    The corpus is loaded into a new index in two batches, higher ids first, so each group retains its largest id.
    """
    digests = text_digests(read_table(spark, data_dir, "documents"))
    index = DigestIndex(spark, ScratchDir(spark, "digest-index").folder)
    is_newer = col("id") > int(digests.agg(avg("id")).first()[0] or 0)
    index.add(digests.filter(is_newer))
    index.add(digests.filter(~is_newer))
    return index.resolve(digests).select(
        col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words `MIXTURE` samples from each document, with its source's size and target."""
    sampled_words = col("size") * col("copies")
    plan = MIXTURE.plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed `CONTEXT_TOKENS`."""
    docs = read_table(spark, data_dir, "documents")
    counter = TokenCounter.from_file(
        _tokenizer_file(tokenizer_dir, "word_bpe_49k.json")
    ).with_frequent(docs)
    counts = docs.select(
        "doc_id",
        octet_length(coalesce_empty("text")).cast("bigint").alias("n_bytes"),
        counter.count(spark, col("text")).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text, drop lines repeated across its host, and count the dropped lines."""
    host = url_host(col("url"))
    text = visible_lines(col("html"))
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", host.alias("host"), text.alias("text")
    )
    return drop_boilerplate(
        ScratchDir(spark, "page-texts").keep(pages),
        site="host",
        count_as="lines_dropped",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages to a WARC archive and return the records read back from it."""
    archive = Archive(spark, ScratchDir(spark, "archive").folder).write(
        read_table(spark, data_dir, "pages")
    )
    return archive.records().select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to_page_id").alias("refers_to"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% of the ids for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train_toxicity(
        toxicity.labelled_examples(docs, labels.filter(~_is_held_out()))
    )


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each row and return ``doc_id``, ``piece_ids``, ``n_pieces`` and a ``round_trip`` success flag.

    Null text yields null ids and 0 pieces. SentencePiece's whitespace marker (U+2581) decodes to a space.
    """
    model = PieceModel.from_file(_tokenizer_file(tokenizer_dir, "piece_bpe_32k.model"))
    encoded = pieces.encode(
        docs.select("doc_id", "text", xxhash64("text").alias("checksum")),
        model,
        read_back=True,
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        zeroifnull(array_size("piece_ids")).cast("bigint").alias("n_pieces"),
        (xxhash64("text") == col("checksum")).alias("round_trip"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
