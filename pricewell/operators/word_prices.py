"""Words of listing descriptions and the prices that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell import config, storage
from pricewell.operators import listings
from pricewell.operators.joins import broadcast_if_small, join_null_safe

# Runs of letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def word_prices(raw: DataFrame) -> DataFrame:
    """Per word: listings that use it, their mean label, and the mean label of their cities and types.

    A word goes with higher prices if its mean label is above the expected one.
    A listing counts once per word; rows that repeat another count once.
    """
    market = ["region", "type"]
    rows = listings.with_price_label(listings.distinct_rows(raw, [*market, "sold_price", "summary"]),
                                     config.ENRICHED.label_offset)
    words = F.array_distinct(F.regexp_extract_all(F.lower("summary"), F.lit(WORD), F.lit(0)))
    folder = storage.scratch_folder(raw.sparkSession, "word_prices")
    rows = storage.stage(rows.select(*market, "label", words.alias("words")), f"{folder}/rows")
    expected = rows.groupBy(*market).agg(F.avg("label").alias("expected"))
    return (join_null_safe(rows, broadcast_if_small(expected), market)
            .select(F.explode("words").alias("word"), "label", "expected").groupBy("word")
            .agg(F.count("*").alias("listings"), F.avg("label").alias("mean_label"),
                 F.avg("expected").alias("expected_label")))
