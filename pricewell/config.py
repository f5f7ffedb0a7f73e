"""Column roles of the scraped listings table and the two price-model job settings.

The house-price constants (label range, lot-size bounds, split dates, feature
lists) live only here; every operator takes them as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Money columns, read with the money rule.
MONEY_COLUMNS = ("sold_price", "listed_price", "tax_assessed_value", "annual_tax_amount")
ALL_MONEY_COLUMNS = MONEY_COLUMNS + ("last_sold_price",)
# Area text columns and the names of their square-foot values.
AREA_COLUMNS = {"total_interior_livable_area": "livable_area_sqft", "lot_size": "lot_size_sqft"}
# Count-like text columns read as digits only.
COUNT_COLUMNS = ("year_built", "bedrooms", "bathrooms")
# ISO date text columns other than the sale date.
ISO_DATE_COLUMNS = ("listed_on", "last_sold_on")

# Label: log10(price + offset) must lie in this closed range.
LABEL_RANGE = (4.0, 8.0)
# Lot sizes outside this closed range (square feet) are outliers.
LOT_RANGE = (10.0, 10000.0)
# A raw column is dropped when its null count is strictly above this share of rows.
SPARSE_NULL_SHARE = 0.3


@dataclass(frozen=True)
class PriceJob:
    """Settings of one end-to-end price-model job."""

    name: str
    label_offset: float
    train_start: date | None
    test_start: date
    test_end: date
    prune_sparse: bool
    drop_lot_outliers: bool
    # Raw input columns the model reads (cleaned by the job's own rules).
    inputs: tuple[str, ...]
    # Raw columns kept by the job's selection step (inputs plus the label column).
    selected: tuple[str, ...]


BASELINE = PriceJob(
    name="baseline",
    label_offset=1.0,
    train_start=date(2021, 1, 1),
    test_start=date(2021, 2, 15),
    test_end=date(2021, 3, 1),
    prune_sparse=False,
    drop_lot_outliers=False,
    inputs=("sold_on", "type", "year_built", "bedrooms", "bathrooms"),
    selected=("sold_price", "sold_on", "type", "year_built", "bedrooms", "bathrooms"),
)

ENRICHED = PriceJob(
    name="enriched",
    label_offset=0.0,
    train_start=date(2020, 6, 1),
    test_start=date(2021, 2, 15),
    test_end=date(2021, 3, 1),
    prune_sparse=True,
    drop_lot_outliers=True,
    inputs=("listed_price", "annual_tax_amount", "total_interior_livable_area", "lot_size",
            "sold_on", "type", "year_built", "bedrooms", "bathrooms"),
    selected=("sold_price", "listed_price", "annual_tax_amount", "sold_on", "type", "year_built",
              "bedrooms", "bathrooms", "total_interior_livable_area", "lot_size"),
)

JOBS = {job.name: job for job in (BASELINE, ENRICHED)}
