"""Mix sources to target weights by upsampling or downsampling each source's documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted floor(rate) times,
plus once more with probability equal to the fractional part. Sampling uses a seeded hash of the document, so it is
deterministic across reruns and task retries. Texts are never grouped: only sizes are aggregated, and the rates are
joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    col,
    count_if,
    create_map,
    explode,
    floor,
    least,
    lit,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cloakroom.llm.corpus import coalesce_empty
from cloakroom.operators.skew import skew_join, with_running_total
from cloakroom.schema import column, quoted, make_unique_column_name
from cloakroom.sources.scratch import ScratchDir

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """Data mixture configuration. Sizes are word counts, split on ASCII whitespace; null text has size 0.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence that is cycled over
    the sources in code point order. Null is treated as a separate source and sorts last. The total target size is
    ``budget`` times the corpus size. Each source is capped at ``max_repeats`` times its own size, and the excess is
    redistributed to the others by weight. A source with no words has a target of 0.

    Sampling variance can leave a small source far from its target. Each source therefore tries ``draws`` seeds,
    starting at ``seed``, and uses the one with the smallest error.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    draws: int = 16

    def plan(
        self,
        docs: DataFrame,
        id: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ) -> DataFrame:
        """Return each row's ``id``, ``size``, its source's ``source_size`` and ``target``, and number of ``copies``.

        Duplicate rows are all counted and get the same sampling outcome. Ids may be null.
        """
        sizes, rates = self._measure(docs, id, text, source)
        with_rates = skew_join(sizes, rates, "source")
        copies = _copy_count(col("quota"), col("ticket"))
        return with_rates.select(
            "id", "size", "source_size", "target", copies.alias("copies")
        )

    def mix(
        self,
        docs: DataFrame,
        id: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ) -> DataFrame:
        """Return the documents, each repeated the number of times given by `plan`."""
        _, rates = self._measure(docs, id, text, source)
        key_col, quota_col, copy_col = (
            make_unique_column_name(name, docs) for name in ("key", "quota", "copy")
        )
        quotas = rates.select("source", "quota").toDF(key_col, quota_col)
        with_rates = skew_join(
            docs.withColumn(key_col, _source_key(source)), quotas, key_col
        )
        copies = array_repeat(
            lit(0), _copy_count(col(quota_col), _sampling_hash(id, text))
        )
        return with_rates.withColumn(copy_col, explode(copies)).selectExpr(
            *map(quoted, docs.columns)
        )

    def _measure(
        self, docs: DataFrame, id: str, text: str, source: str
    ) -> tuple[DataFrame, DataFrame]:
        """Compute each document's size, and each source's target and quota (sampling rate and seed)."""
        scratch = ScratchDir(docs.sparkSession, "mixture")
        word_count = regexp_count(coalesce_empty(text), lit(_WORD_PATTERN)).cast(
            "bigint"
        )
        sizes = docs.select(
            column(id), _source_key(source), word_count, _sampling_hash(id, text)
        )
        sizes = scratch.keep(sizes.toDF("id", "source", "size", "ticket"))
        sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = scratch.keep_for_lookup(
            self._weighted(sources, scratch), _estimate_row_bytes()
        )
        sources = sources.select(
            "source", "source_size", self._target(sources).alias("target")
        )

        rate = zeroifnull(try_divide("target", "source_size"))
        quotas = [
            struct(rate.alias("rate"), lit(self.seed + draw).alias("seed"))
            for draw in range(self.draws)
        ]
        errors = [
            F.abs(
                F.sum(col("size") * _copy_count(quota, col("ticket"))) - col("target")
            )
            for quota in quotas
        ]
        trials = array(
            *(
                struct(error.alias("miss"), quota.alias("quota"))
                for error, quota in zip(errors, quotas)
            )
        )
        by_source = skew_join(sizes, sources, "source").groupBy(*sources.columns)
        return sizes, scratch.keep_for_lookup(
            by_source.agg(array_min(trials)["quota"].alias("quota")),
            _estimate_row_bytes(),
        )

    def _weighted(self, sources: DataFrame, scratch: ScratchDir) -> DataFrame:
        if isinstance(self.weights, Mapping):
            map_args = [
                lit(item)
                for entry in self.weights.items()
                if entry[0] is not None
                for item in entry
            ]
            weight = create_map(*map_args).cast("map<string, double>")[
                col("source.name")
            ]
            weight = when(
                col("source.is_null"), float(self.weights.get(None, 0))
            ).otherwise(zeroifnull(weight))
            return sources.withColumn("weight", weight)
        ranked = with_running_total(
            sources.withColumn("all", lit(0)),
            "rank",
            lit(1),
            ["all"],
            ["source"],
            scratch,
        )
        weight = lit([float(weight) for weight in self.weights])[
            (col("rank") % len(self.weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    def _target(self, sources: DataFrame) -> Column:
        """Compute target sizes by water-filling: each pass caps over-allocated sources and redistributes the rest."""
        weight = col("weight")
        cap = (col("source_size") * self.max_repeats).cast("double")
        allocation, prev_capped_count = lit(0.0), -1
        while True:
            is_capped = allocation >= cap
            total_size, capped_count, capped_size, uncapped_weight = sources.agg(
                F.sum("source_size"),
                count_if(is_capped),
                zeroifnull(F.sum(when(is_capped, cap))),
                F.sum(when(~is_capped, weight)),
            ).first()
            if capped_count <= prev_capped_count or not uncapped_weight:
                return least(allocation, cap)
            allocation = (
                weight * (self.budget * total_size - capped_size) / uncapped_weight
            )
            prev_capped_count = capped_count


def _source_key(source: str) -> Column:
    """Build a null-safe join key for the source that sorts nulls last."""
    return struct(
        column(source).isNull().alias("is_null"),
        column(source).cast("string").alias("name"),
    )


def _estimate_row_bytes() -> Column:
    return zeroifnull(octet_length("source.name")) + 96


def _sampling_hash(id: str, text: str) -> Column:
    return xxhash64(column(id), column(text))


def _copy_count(quota: Column, doc_hash: Column) -> Column:
    base_copies = floor(quota["rate"])
    uniform = shiftrightunsigned(xxhash64(quota["seed"], doc_hash), 11) / 2.0**53
    return (base_copies + (uniform < quota["rate"] - base_copies).cast("int")).cast(
        "int"
    )
