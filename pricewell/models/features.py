"""Automatic feature preparation for raw text tables.

`infer_kinds` profiles the raw input columns of the training rows in one
aggregation and decides, per column, whether it holds dates, money, areas,
plain numbers or categories. `prepare` turns raw columns into typed feature
columns with the cleaning rules, and `feature_stages` builds the MLlib stages
(median imputation, a slot for each category and word, vector assembly) that are fitted on
training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pricewell import config
from pricewell.functions import calendar, text

# Share of present values a rule must read for a column to get that kind.
KIND_SHARE = 0.5
# Values with more words than this on average are free text, whatever the number of rows.
TEXT_WORDS = 2.5
# Words and word pairs of a text column that have a slot of their own: its most frequent ones.
WORDS = 1 << 18
MISSING = "__missing__"


@dataclass
class FeatureSpec:
    """Kinds of the raw input columns: by the role of a known column, else learned on training rows."""

    kinds: dict[str, str]

    def numeric_columns(self) -> list[str]:
        out = []
        for c, k in self.kinds.items():
            if k in ("money", "area"):
                out.append(f"f_{c}_log10")
            elif k == "number":
                out.append(f"f_{c}")
            elif k == "date":
                out += [f"f_{c}_days", f"f_{c}_month", f"f_{c}_weekday"]
        return out

    def category_columns(self) -> list[str]:
        return [f"c_{c}" for c, k in self.kinds.items() if k == "category"]

    def text_columns(self) -> list[str]:
        return [f"t_{c}" for c, k in self.kinds.items() if k == "text"]

    def columns_of(self, raw: str) -> list[str]:
        """The typed columns made of one raw column."""
        one = FeatureSpec({c: k for c, k in self.kinds.items() if c == raw})
        return one.numeric_columns() + one.category_columns() + one.text_columns()

    def to_json(self) -> dict:
        return {"kinds": self.kinds}

    @classmethod
    def from_json(cls, d: dict) -> "FeatureSpec":
        return cls(dict(d["kinds"]))


def _long(train: DataFrame, inputs: list[str]) -> DataFrame:
    """(column_name, v) pairs: every input cell as text, so each rule is compiled once."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("v")) for c in inputs]
    return train.select(F.inline(F.array(*cells)))


def infer_kinds(train: DataFrame, inputs: list[str]) -> DataFrame:
    """One row per input column with its counts of values each rule can read.

    Columns: column_name, present, dates, money, areas, numbers, distinct_estimate, kind.
    Kinds: date, money, area, number, category, text (values of several words)
    and drop (empty or constant).
    """
    x = F.col("v")
    prof = _long(train, inputs).groupBy("column_name").agg(
        F.count(x).alias("present"),
        F.count(text.sale_date(x)).alias("dates"),
        F.count_if(x.startswith("$") & text.money(x).isNotNull()).alias("money"),
        F.count_if((x.contains(" sqft") | x.contains(" Acres")) & text.area_sqft(x).isNotNull()).alias("areas"),
        F.count(text.plain_number(x)).alias("numbers"),
        F.avg(F.size(F.split(F.trim(x), r"\s+"))).alias("words"),
        F.approx_count_distinct(x, 0.01).cast("bigint").alias("distinct_estimate"))
    share = F.lit(KIND_SHARE) * F.col("present")
    kind = (F.when((F.col("present") == 0) | (F.col("distinct_estimate") <= 1), F.lit("drop"))
             .when(F.col("dates") > share, F.lit("date"))
             .when(F.col("money") > share, F.lit("money"))
             .when(F.col("areas") > share, F.lit("area"))
             .when(F.col("numbers") > share, F.lit("number"))
             .when(F.col("words") > TEXT_WORDS, F.lit("text"))
             .otherwise(F.lit("category")))
    return prof.withColumn("kind", kind).drop("words")


def known_kind(column: str) -> str | None:
    """Kind of a listings column whose cleaning rule is settled."""
    if column in config.ALL_MONEY_COLUMNS:
        return "money"
    if column in config.AREA_COLUMNS:
        return "area"
    if column == "sold_on" or column in config.ISO_DATE_COLUMNS:
        return "date"
    return "number" if column in config.COUNT_COLUMNS else "category" if column == "type" else None


def _is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NumericType)


def learn_spec(train: DataFrame, inputs: list[str]) -> FeatureSpec:
    """Kinds of the inputs: the settled ones of known columns, and those `infer_kinds` finds for other text.

    Other numeric columns are numbers, unless they are empty or constant.
    """
    kinds = {c: known_kind(c) for c in inputs}
    numeric = [c for c, k in kinds.items() if k is None and _is_numeric(train, c)]
    if numeric:
        varied = train.agg(*[(F.min(f"`{c}`") < F.max(f"`{c}`")).alias(c) for c in numeric]).first()
        kinds |= {c: "number" if varied[c] else "drop" for c in numeric}
    unknown = [c for c, k in kinds.items() if k is None]
    if unknown:
        kinds |= {r.column_name: r.kind for r in infer_kinds(train, unknown).collect()}
    return FeatureSpec({c: k for c, k in kinds.items() if k not in (None, "drop")})


def prepare(df: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """Typed feature columns from raw columns, plus the `keep` columns unchanged."""
    cols = [F.col(f"`{k}`") for k in keep]
    for c, kind in spec.kinds.items():
        x = F.col(f"`{c}`").cast("string") if c in df.columns else F.lit(None).cast("string")
        if kind == "money":
            cols.append(F.log10(text.money(x)).alias(f"f_{c}_log10"))
        elif kind == "area":
            cols.append(F.log10(text.area_sqft(x)).alias(f"f_{c}_log10"))
        elif kind == "number":
            typed = c in df.columns and known_kind(c) is None and _is_numeric(df, c)
            cols.append((F.col(f"`{c}`").cast("double") if typed else text.plain_number(x)).alias(f"f_{c}"))
        elif kind == "date":
            d = text.sale_date(x)
            cols += [calendar.days_since_epoch(d).cast("double").alias(f"f_{c}_days"),
                     F.month(d).cast("double").alias(f"f_{c}_month"),
                     calendar.iso_weekday(d).cast("double").alias(f"f_{c}_weekday")]
        elif kind == "category":
            cols.append(F.coalesce(x, F.lit(MISSING)).alias(f"c_{c}"))
        elif kind == "text":
            words = F.split(F.lower(F.coalesce(x, F.lit(""))), r"[^\p{L}\p{N}]+")
            pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
            cols.append(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())).alias(f"t_{c}"))
    return df.select(*cols)


def feature_stages(spec: FeatureSpec, relative_error: float = 0.001) -> Pipeline:
    """Median imputation, a slot for each category and word, and assembly into `features`.

    Categories not seen in training share one slot of their own. Words and word
    pairs are weighted by how few rows have them.
    """
    num = spec.numeric_columns()
    cat = spec.category_columns()
    stages = []
    assembled = []
    if num:
        stages.append(Imputer(inputCols=num, outputCols=[f"{c}_imp" for c in num], strategy="median",
                              relativeError=relative_error))
        assembled += [f"{c}_imp" for c in num]
    if cat:
        stages.append(StringIndexer(inputCols=cat, outputCols=[f"{c}_level" for c in cat], handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=[f"{c}_level" for c in cat], outputCols=[f"{c}_slots" for c in cat], dropLast=False))
        assembled += [f"{c}_slots" for c in cat]
    for c in spec.text_columns():
        stages.append(CountVectorizer(inputCol=c, outputCol=f"{c}_words", vocabSize=WORDS, binary=True))
        stages.append(IDF(inputCol=f"{c}_words", outputCol=f"{c}_weights"))
        assembled.append(f"{c}_weights")
    stages.append(VectorAssembler(inputCols=assembled, outputCol="features", handleInvalid="keep"))
    return Pipeline(stages=stages)
