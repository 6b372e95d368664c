"""Generate synthetic test customers from the distribution of real customer data.

The model is a small Bayesian network stored as a frequency table. Gender, segment, birth decade and
balance band are sampled jointly, followed by birth year conditioned on decade and segment, and postcode
conditioned on segment. The day of birth and the amount within the band are sampled uniformly, so no real
date or balance is copied and no row represents a real customer. The counts are exact: the output is test
data and is not differentially private.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    date_add,
    dayofyear,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    make_date,
    pmod,
    sequence,
    signum,
    struct,
    to_json,
    when,
    xxhash64,
    year,
)

from cloakroom.functions.generalize import decade
from cloakroom.operators.skew import (
    get_latest_records,
    prevent_broadcast,
    skew_join,
    with_running_total,
)
from cloakroom.sources.scratch import ScratchDir

# Pairs of (jointly sampled attributes, parent attributes), in sampling order.
_FACTORS = (
    (("gender", "segment", "decade", "sign", "band"), ()),
    (("year",), ("decade", "segment")),
    (("postcode",), ("segment",)),
)
_ATTRIBUTES = [name for sampled_cols, _ in _FACTORS for name in sampled_cols]

# Balance band boundaries double every two bands and are anchored at 500.00.
_BAND_EDGE_CENTS = 50_000
_LARGEST_CENTS = 10**12 - 1
_TICKETS_PER_BUCKET = 64


def _context_key(factor: int) -> Column:
    """Serialize the factor index and its parent values into a null-safe join key."""
    return to_json(struct(lit(factor).alias("factor"), *_FACTORS[factor][1])).alias(
        "context"
    )


def fit_model(records: DataFrame) -> DataFrame:
    """Build the frequency table from the latest record of each customer.

    For each outcome in a ``context``, ``tickets`` is its customer count and ``first_ticket`` its cumulative offset.
    """
    balance = col("balance")
    customers = get_latest_records(
        records, "gender", "birth_date", "postcode", "segment", "balance"
    ).withColumns(
        {
            "year": year("birth_date"),
            "decade": decade(col("birth_date")),
            "sign": signum(balance).cast("int"),
            "band": ceil(2 * log2(F.abs(balance) * 100 / _BAND_EDGE_CENTS)),
        }
    )
    outcomes = [
        struct(
            _context_key(factor),
            *(
                when(lit(name in sampled_cols), col(name)).alias(name)
                for name in _ATTRIBUTES
            ),
        )
        for factor, (sampled_cols, _) in enumerate(_FACTORS)
    ]
    observations = customers.select(inline(array(*outcomes)))
    counts = observations.groupBy("context", *_ATTRIBUTES).agg(
        F.count("*").alias("tickets")
    )
    scratch = ScratchDir(records.sparkSession, "synthesis")
    return scratch.keep(
        with_running_total(
            counts, "first_ticket", col("tickets"), ["context"], _ATTRIBUTES, scratch
        )
    )


def generate_customers(
    model: DataFrame, count: int | None = None, seed: int | None = None
) -> DataFrame:
    """Sample ``count`` synthetic customers, defaulting to the size of the training set.

    For each factor, a row gets a random index (``ticket``) and is joined to the outcome whose cumulative count
    range contains it. The range join uses fixed-width buckets (``page``), so it stays balanced even when outcome
    frequencies are skewed. Random values are hashes of the seed and row id, which makes task retries deterministic.
    """
    seed = secrets.randbits(63) if seed is None else seed
    totals = model.groupBy("context").agg(F.sum("tickets").alias("total"))
    if count is None:
        count = (model.agg(F.sum("tickets")).first()[0] or 0) // len(_FACTORS)

    def random_int(upper_bound: Column, salt: str) -> Column:
        return pmod(xxhash64(lit(seed), lit(salt), "synthetic_id"), upper_bound)

    def to_bucket(sample_index: Column) -> Column:
        return call_function("div", sample_index, lit(_TICKETS_PER_BUCKET))

    range_start = col("first_ticket")
    range_end = col("first_ticket") + col("tickets") - 1
    bucketed_model = model.withColumn(
        "page", explode(sequence(to_bucket(range_start), to_bucket(range_end)))
    )
    customers = model.sparkSession.range(1, count + 1).toDF("synthetic_id")
    for factor, (sampled_cols, _) in enumerate(_FACTORS):
        with_totals = skew_join(
            customers.select("*", _context_key(factor)), totals, "context"
        )
        samples = with_totals.withColumn(
            "ticket", random_int(col("total"), sampled_cols[0])
        )
        samples = samples.withColumn("page", to_bucket(col("ticket")))
        outcomes = bucketed_model.select(
            "context", "page", "first_ticket", "tickets", *sampled_cols
        )
        matched = skew_join(
            samples, prevent_broadcast(outcomes), ["context", "page"]
        ).filter(col("ticket").between(range_start, range_end))
        customers = matched.select(*customers.columns, *sampled_cols)

    year_start = make_date("year", lit(1), lit(1))
    days_in_year = dayofyear(make_date("year", lit(12), lit(31)))
    low, high = (
        floor(_BAND_EDGE_CENTS * F.pow(2.0, (col("band") - offset) / 2))
        for offset in (1, 0)
    )
    cents = least(
        low + 1 + random_int(greatest(high - low, lit(1)), "cents"), lit(_LARGEST_CENTS)
    )
    return customers.select(
        "synthetic_id",
        "gender",
        date_add(year_start, random_int(days_in_year, "day").cast("int")).alias(
            "birth_date"
        ),
        "postcode",
        "segment",
        ((col("sign") * cents).cast("decimal(14,0)") / 100)
        .cast("decimal(12,2)")
        .alias("balance"),
    )
