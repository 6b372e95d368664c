"""A Bloom filter of email addresses, stored as a table so that both building and probing it are distributed.

The filter is split into blocks of eight 64-bit words. The first 15 hex digits of a normalized address's SHA-256
select a block, and the next 15, six bits at a time, select one bit in each word. With 32 addresses
per block, the false positive rate is about 0.1%. The filter stores no addresses,
but like any blocklist it reveals whether a guessed address is a member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    bit_or,
    col,
    concat,
    conv,
    expr,
    least,
    lit,
    lpad,
    replace,
    substring,
    unbase64,
    unhex,
)

from cloakroom.functions.digests import pseudonym
from cloakroom.operators.requests import email_match_key
from cloakroom.operators.skew import skew_join

_WORDS_PER_BLOCK = 8
_ADDRESSES_PER_BLOCK = 32
_SPARE_BLOCKS = 4
_SCHEMA = "block bigint, blocks bigint, bits string"


def _with_bit_positions(df: DataFrame, address: Column, num_blocks: int) -> DataFrame:
    """Add the address's block index as ``_block``, and its packed six-bit position in each word as ``_places``."""
    block_hash, bit_hash = (
        conv(substring("_digest", start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    )
    hashed = df.withColumn("_digest", pseudonym(address))
    return hashed.withColumns(
        {"_block": block_hash % num_blocks, "_places": bit_hash}
    ).drop("_digest")


def _bit_mask(word: int) -> Column:
    return expr(f"shiftleft(1L, int(shiftright(_places, {6 * word}) % 64))")


def build_filter(addresses: DataFrame) -> DataFrame:
    """Build the filter's blocks, with base64-encoded bits, from distinct normalized ``address`` values."""
    num_blocks = addresses.count() // _ADDRESSES_PER_BLOCK + _SPARE_BLOCKS
    words = [
        lpad(F.hex(bit_or(_bit_mask(word))), 16, "0")
        for word in range(_WORDS_PER_BLOCK)
    ]
    return (
        _with_bit_positions(addresses, col("address"), num_blocks)
        .groupBy(
            col("_block").alias("block"), lit(num_blocks).cast("bigint").alias("blocks")
        )
        .agg(replace(base64(unhex(concat(*words))), lit("\r\n")).alias("bits"))
    )


def write_filter(address_filter: DataFrame, path: str) -> None:
    """Write a filter as plain CSV, which takes a little over three bytes per address."""
    address_filter.write.csv(path)


def read_filter(spark: SparkSession, path: str) -> DataFrame:
    """Read a filter written by `write_filter`."""
    return spark.read.csv(path, _SCHEMA, mode="FAILFAST")


def flag_blocked_emails(df: DataFrame, address_filter: DataFrame) -> DataFrame:
    """Add a ``blocked`` column that is true for every ``email`` in the filter and false for a null or empty one."""
    first_row = address_filter.select("blocks").first()
    bits = F.hex(unbase64("bits"))
    words = [
        conv(substring(bits, 16 * word + 1, 16), 16, -10).cast("bigint")
        for word in range(_WORDS_PER_BLOCK)
    ]
    blocks = address_filter.select(
        col("block").alias("_block"), array(*words).alias("_words")
    )

    hashed = _with_bit_positions(
        df, email_match_key(col("email")), first_row.blocks if first_row else 1
    )
    all_set = least(
        *(
            col("_words")[word].bitwiseAND(_bit_mask(word)) != 0
            for word in range(_WORDS_PER_BLOCK)
        )
    )
    flagged = skew_join(hashed, blocks, "_block", "left").withColumn(
        "blocked", all_set.eqNullSafe(True)
    )
    return flagged.drop("_block", "_places", "_words")
