"""Exact token counts for a ``tokenizers`` BPE vocabulary, using lookups to avoid retokenizing repeated words.

Texts are split into parts at pre-token boundaries, so the parts' token counts sum to the total. Each part is
looked up in a broadcast hash table of frequent pre-tokens, then in the worker's cache, and is only tokenized if
both miss. Each text is counted in the task that reads it, without a shuffle.
"""

from __future__ import annotations

import json
import math
import os
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from cloakroom.llm.tasks import (
    FingerprintTable,
    bounded_slices,
    fingerprints,
    map_texts,
    broadcast_model,
    to_objects,
)
from cloakroom.operators.skew import get_shuffle_partitions
from cloakroom.schema import column

_CACHE_SLOTS = 2**22
_ENCODE_BATCH_SIZE = 4096
_MAX_FREQUENT_PART_BYTES = 48
_SUMMARIES_PER_TASK = 32
_SUMMARY_SCHEMA = "parts array<string>, counts array<long>"
_PROBE_TEXT = "It's 12345 o'clock,  said Zoë...\r\n\n\tWe'll see: e.g. x=1;y!? ÉTÉ  日本 語 (ok).\n \nEnd.\nnext,word "


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens, matching ``Tokenizer.encode`` with no added special tokens, truncation or padding."""

    definition: str
    frequent: FingerprintTable

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> TokenCounter:
        """Load a ``tokenizer.json``, which is only needed on the driver. Reject tokenizers whose tokens span words."""
        counter = cls(Path(path).read_text("utf-8"), FingerprintTable(1, np.int32))
        probe = pa.array([_PROBE_TEXT])
        clone = replace(counter)
        if json.loads(counter.definition)["pre_tokenizer"] is None or clone.counts(
            probe
        ) != clone.lengths(probe):
            raise ValueError(
                f"{path} does not tokenize the words of a text independently"
            )
        return counter

    def with_frequent(
        self, docs: DataFrame, text_col: str = "text", capacity: int = 2**16
    ) -> TokenCounter:
        """Return a copy with precomputed token counts for roughly the top ``capacity`` pre-tokens in ``docs``.

        The lookup table only affects speed, never results, so it can be reused across corpora. Each task reduces
        its texts to one row of at most ``capacity`` frequencies, and a tree aggregation merges these rows.
        """
        counter_bc = broadcast_model(docs.sparkSession, self)

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = (texts for batch in batches for texts in bounded_slices(batch[0]))
            yield _most_frequent_parts(
                map(counter_bc.value.repeated_parts, slices), capacity
            )

        def merge_summaries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _most_frequent_parts(
                (
                    (batch[0].flatten(), batch[1].flatten().to_numpy())
                    for batch in batches
                ),
                capacity,
            )

        summaries = docs.select(make_valid_utf8(column(text_col))).mapInArrow(
            summarize_partition, _SUMMARY_SCHEMA
        )
        num_partitions = max(2, get_shuffle_partitions(docs))
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / _SUMMARIES_PER_TASK)
            summaries = summaries.repartition(num_partitions).mapInArrow(
                merge_summaries, _SUMMARY_SCHEMA
            )
        parts = summaries.toArrow()["parts"].combine_chunks().flatten()
        table = FingerprintTable(4 * capacity, np.int32)
        table.put(fingerprints(parts), replace(self).lengths(parts))
        return replace(self, frequent=table)

    def count(self, spark: SparkSession, text: Column) -> Column:
        """Return the total token count of each text, or 0 if the text is null or empty."""
        counter_bc = broadcast_model(spark, self)
        return map_texts(
            text, lambda texts: pa.array(counter_bc.value.counts(texts)), "bigint"
        )

    def counts(self, texts: pa.Array) -> np.ndarray:
        parts, row_offsets = self._cut(texts)
        keys = fingerprints(parts.dictionary)
        lengths, misses = self.frequent.get(keys)
        rare_parts = parts.dictionary.take(misses)
        lengths[misses] = self._cache.get_or_compute(
            keys[misses], lambda idx: self.lengths(rare_parts.take(idx))
        )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(lengths[parts.indices.to_numpy()], dtype=np.int64)]
        )
        return np.diff(prefix_sums[row_offsets])

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Count tokens by running the tokenizer directly, bypassing the lookup tables."""
        lengths = np.zeros(len(texts), np.int32)
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = to_objects(texts.slice(start, _ENCODE_BATCH_SIZE)).tolist()
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            lengths[start : start + len(batch)] = list(map(len, encoded))
        return lengths

    def repeated_parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        parts, _ = self._cut(texts)
        counts = np.bincount(parts.indices.to_numpy(), minlength=len(parts.dictionary))
        is_candidate = (counts > 1) & (
            pc.binary_length(parts.dictionary).to_numpy() <= _MAX_FREQUENT_PART_BYTES
        )
        return parts.dictionary.filter(is_candidate), counts[is_candidate]

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts using new offsets into the same buffer. Return the parts and each text's first part index."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[offsets - offsets[0]] = True
        boundaries = np.flatnonzero(is_boundary)
        parts = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return parts.dictionary_encode(), np.searchsorted(
            boundaries, offsets - offsets[0]
        )

    @cached_property
    def _cuts(self) -> np.ndarray:
        """A lookup table marking the byte pairs that are guaranteed to straddle a pre-token boundary."""
        is_boundary = np.zeros((256, 256), bool)
        whitespace = list(b" \t\r\n")
        drops_whitespace = not self._tokenizer.encode(
            " \t\r\n", add_special_tokens=False
        ).ids
        is_boundary[
            np.ix_(range(0x21, 0x100 if drops_whitespace else 0x7F), whitespace)
        ] = True
        is_boundary[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for prev_byte, next_byte in pairwise(token.content.encode()):
                is_boundary[prev_byte, next_byte] = is_boundary[
                    bytes([prev_byte]).swapcase()[0], next_byte
                ] = False
            if token.rstrip:
                is_boundary[token.content.encode()[-1], whitespace] = False
        return is_boundary.ravel()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each Spark task has one core, but by default tokenizers starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> FingerprintTable:
        return FingerprintTable(_CACHE_SLOTS, np.int32)


def _most_frequent_parts(
    partial_counts: Iterable[tuple[pa.Array, np.ndarray]], capacity: int
) -> pa.RecordBatch:
    """Sum part frequencies in bounded memory and return the top ``capacity`` as one row, most frequent first."""
    frequencies: Counter[str] = Counter()
    for parts, counts in partial_counts:
        for part, count in zip(to_objects(parts), counts.tolist()):
            frequencies[part] += count
        if len(frequencies) > 4 * capacity:
            frequencies = Counter(dict(frequencies.most_common(capacity)))
    top_parts = frequencies.most_common(capacity)
    return pa.record_batch(
        {
            "parts": pa.array([[part for part, _ in top_parts]], pa.list_(pa.string())),
            "counts": pa.array(
                [[count for _, count in top_parts]], pa.list_(pa.int64())
            ),
        }
    )
