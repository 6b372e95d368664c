"""License detection using an exact set-containment join of text blocks and license templates, without Python UDFs.

Blocks are sliding windows two strides long that advance one stride at a time. The stride is the word count of the
longest template, so every notice fits entirely in some block regardless of wrapping, indentation or punctuation.

The join follows PPJoin (Xiao et al., 2008). Tokens are ordered by corpus frequency, rarest first. Only template
prefixes are indexed, length and positional filters prune most candidates, and the rest are verified. Words outside
the template vocabulary cannot contribute to an overlap, so they are dropped during the single pass over the texts.
The size of all broadcast and collected data is bounded by the templates.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from cloakroom.llm.corpus import coalesce_empty
from cloakroom.llm.license_templates import LICENSE_NAMES, LICENSE_TEMPLATES
from cloakroom.schema import column
from cloakroom.sources.scratch import ScratchDir

CONTAINMENT_THRESHOLD = 0.9

# Tokenization lowercases A-Z and splits on any non-alphanumeric ASCII character.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_NORMALIZATION_TABLE = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)


def scan_licenses(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    *,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    names: Mapping[str, str] = LICENSE_NAMES,
    containment: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``id``, ``n_words`` and three sorted arrays for every row, including duplicates and rows with a null id.

    - ``mentions``: the ``word`` offset and ``label`` of each occurrence of a phrase in ``names``.
    - ``matches``: the starting ``word`` offset, ``template`` index, ``label`` and ``containment`` of each block that
      contains at least the fraction ``containment`` of a template's distinct words.
    - ``labels``: the labels from both arrays. A template is superseded by any matching template whose words are a
      strict superset of its own, e.g. CC BY by CC BY-NC.

    Word offsets are zero-based. Null or empty text yields zero words and empty arrays.
    """
    template_words = [tokenize(template) for template in templates]
    if not template_words or not all(template_words) or not 0 < containment <= 1:
        raise ValueError(
            "a scan needs templates that have words, and a containment above 0 and up to 1"
        )
    sets = [set(tokens) for tokens in template_words]
    stride = max(map(len, template_words))
    vocabulary = sorted(set().union(*sets))

    words = col("words")
    tokenized = docs.select(
        column(id),
        array_remove(
            split(translate(coalesce_empty(text), *_NORMALIZATION_TABLE), " "), ""
        ),
    )
    tokenized = tokenized.toDF("id", "words").select(
        monotonically_increasing_id().alias("row"),
        "id",
        F.size(words).cast("bigint").alias("n_words"),
        _find_mentions(words, names).alias("mentions"),
        _tokens_per_stride(words, stride, vocabulary).alias("strides"),
    )
    tokenized = ScratchDir(docs.sparkSession, "licenses").keep(tokenized)

    block_matches = _containment_join(
        _build_blocks(tokenized, stride),
        sets,
        _order_by_rarity(tokenized, vocabulary),
        containment,
    )
    label = lit(list(templates.values()))[col("template")]
    match = struct("word", "template", label.alias("label"), "containment")
    row_matches = block_matches.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    result = tokenized.join(row_matches, "row", "left").withColumn(
        "matches", coalesce("matches", array())
    )

    subsets = array(
        *(
            lit([i for i, other in enumerate(sets) if other < tokens]).cast(
                "array<int>"
            )
            for tokens in sets
        )
    )
    superseded = flatten(
        transform(array_distinct("matches.template"), lambda i: subsets[i])
    )
    retained = array_except("matches.template", superseded)
    labels = array_union(
        "mentions.label",
        transform(retained, lambda i: lit(list(templates.values()))[i]),
    )
    return result.select(
        "id", "n_words", "mentions", "matches", sort_array(labels).alias("labels")
    )


def tokenize(text: str) -> list[str]:
    """Split a license template or name into words, using the same rules as for document text."""
    return [
        word
        for word in text.translate(str.maketrans(*_NORMALIZATION_TABLE)).split(" ")
        if word
    ]


def _find_mentions(words: Column, names: Mapping[str, str]) -> Column:
    def find_phrase(phrase: Sequence[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                (
                    get(words, start + offset) == word
                    for offset, word in enumerate(phrase)
                ),
            )

        starts = F.filter(sequence(lit(0), F.size(words) - 1), matches_at)
        mentions = transform(
            starts, lambda start: struct(start.alias("word"), lit(label).alias("label"))
        )
        return when(array_contains(words, phrase[-1]), mentions).otherwise(array())

    empty = array().cast("array<struct<word int, label string>>")
    return sort_array(
        concat(
            empty,
            *(find_phrase(tokenize(name), label) for name, label in names.items()),
        )
    )


def _tokens_per_stride(words: Column, stride: int, vocabulary: Sequence[str]) -> Column:
    """Return the distinct in-vocabulary words of each stride."""

    def extract_tokens(start: Column) -> Column:
        stride_words = transform(
            lit(list(range(stride))), lambda offset: get(words, start + offset)
        )
        return array_distinct(
            F.filter(stride_words, lambda word: word.isin(*vocabulary))
        )

    return transform(
        sequence(lit(0), greatest(F.size(words) - 1, lit(0)), lit(stride)),
        extract_tokens,
    )


def _build_blocks(tokenized: DataFrame, stride: int) -> DataFrame:
    strides = col("strides")
    starts = sequence(lit(0), greatest(F.size(strides) - 2, lit(0)))
    blocks = transform(
        starts,
        lambda i: array_union(strides[i], coalesce(get(strides, i + 1), array())),
    )
    exploded = tokenized.select("row", posexplode(blocks).alias("number", "tokens"))
    return exploded.select("row", (col("number") * stride).alias("word"), "tokens")


def _order_by_rarity(tokenized: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """Sort the vocabulary by the number of strides in the corpus that contain each token, rarest first."""
    counts = dict(
        tokenized.select(explode(flatten("strides")).alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))


def _containment_join(
    blocks: DataFrame,
    sets: Sequence[set[str]],
    token_order: list[str],
    containment: float,
) -> DataFrame:
    """Return ``row``, ``word``, ``template`` and ``containment`` for each block-template pair meeting the threshold."""
    templates = [
        [token for token in token_order if token in token_set] for token_set in sets
    ]
    min_overlaps = [
        math.ceil(Fraction(str(containment)) * len(token_set)) for token_set in sets
    ]
    prefixes = [
        {
            "token": token,
            "template": template_idx,
            "need": min_overlap,
            "template_left": len(tokens) - position - 1,
        }
        for template_idx, (tokens, min_overlap) in enumerate(
            zip(templates, min_overlaps)
        )
        for position, token in enumerate(tokens[: len(tokens) - min_overlap + 1])
    ]
    index = blocks.sparkSession.createDataFrame(
        pa.Table.from_pylist(prefixes),
        "token string, template int, need int, template_left int",
    )

    size = F.size("tokens")
    min_overlap = col("need")
    has_indexed_token = exists(
        "tokens", lambda token: token.isin(*{prefix["token"] for prefix in prefixes})
    )
    ordered = blocks.filter(has_indexed_token).withColumn(
        "tokens", array_intersect(lit(token_order), "tokens")
    )
    hits = ordered.select("*", posexplode("tokens").alias("place", "token")).join(
        broadcast(index), "token"
    )
    length_filter = size >= min_overlap
    prefix_filter = col("place") <= size - min_overlap
    # Positional filter: after the last shared prefix token, the overlap grows by at most the shorter suffix's length.
    max_overlap = count("*") + F.min(least("template_left", size - col("place") - 1))
    candidates = (
        hits.filter(length_filter & prefix_filter)
        .groupBy("row", "word", "tokens", "template", "need")
        .agg(max_overlap.alias("reachable"))
        .filter(col("reachable") >= min_overlap)
    )
    template = array(*map(lit, templates))[col("template")]
    overlap = F.size(array_intersect(template, "tokens"))
    score = overlap / F.size(template)
    return candidates.filter(overlap >= min_overlap).select(
        "row", "word", "template", score.alias("containment")
    )
