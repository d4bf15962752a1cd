"""Catalog cleaning: fill missing values, drop bad prices, one row per product.

Fill values are computed over the distinct products, including those the
price rule later drops. Medians are exact by default, also for catalogs whose
distinct values would not fit one task; the approximate option bounds the rank
error instead and reads the catalog once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import medians

NUMERIC_FILL = ("price", "rating", "popularity", "discount_pct")
TEXT_FILL = ("category",)


@dataclass(frozen=True)
class FillValues:
    """Values that replace missing catalog fields."""

    medians: dict[str, float | None]
    category: str

    def as_rows(self) -> list[tuple[str, float | None, str | None]]:
        rows = [(c, self.medians[c], None) for c in NUMERIC_FILL]
        rows.append(("category", None, self.category))
        return rows


def distinct_products(products: DataFrame) -> DataFrame:
    """One row per product id: rows equal in product_id are exact copies."""
    return products.dropDuplicates(["product_id"])


def fit_fill_values(products: DataFrame, approx: bool = False, rank_error: float = 0.001) -> FillValues:
    """Exact medians of the four numeric columns and the mode of category.

    The mode compares text exactly and breaks ties by the smallest value;
    an all-null category gives 'unknown'.
    """
    df = distinct_products(products)
    mode = F.mode("category", True).alias("category")
    if approx:
        acc = max(10_000, int(round(1.0 / rank_error)) * 10)
        row = df.agg(mode, *[F.percentile_approx(F.col(c).cast("double"), 0.5, acc).alias(c) for c in NUMERIC_FILL]).first()
        found = {c: None if row[c] is None else float(row[c]) for c in NUMERIC_FILL}
    elif products.count() > medians.ONE_TASK_ROWS:
        row, found = df.agg(mode).first(), medians.by_counting(df, NUMERIC_FILL)
    else:
        row = df.agg(mode, *[F.median(F.col(c).cast("double")).alias(c) for c in NUMERIC_FILL]).first()
        found = {c: row[c] for c in NUMERIC_FILL}
    cat = row["category"] if row["category"] is not None else "unknown"
    return FillValues(found, cat)


def fill_values_table(products: DataFrame, approx: bool = False, rank_error: float = 0.001) -> DataFrame:
    fv = fit_fill_values(products, approx, rank_error)
    spark = products.sparkSession
    return spark.createDataFrame(fv.as_rows(), "column_name string, numeric_fill double, text_fill string")


def apply_fills(products: DataFrame, fv: FillValues) -> DataFrame:
    """Distinct products with nulls filled; popularity becomes double."""
    df = distinct_products(products)
    out = []
    for c in df.columns:
        if c in NUMERIC_FILL:
            v = fv.medians[c]
            col = F.col(c).cast("double")
            out.append((F.coalesce(col, F.lit(v)) if v is not None else col).alias(c))
        elif c == "category":
            out.append(F.coalesce(F.col(c), F.lit(fv.category)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def clean_products(products: DataFrame, fv: FillValues | None = None) -> DataFrame:
    """Fill, then drop products with price <= 0. Text is kept exactly."""
    fv = fv or fit_fill_values(products)
    return apply_fills(products, fv).filter(F.col("price") > 0)


def null_count_report(products: DataFrame, fv: FillValues | None = None) -> DataFrame:
    """Missing values per cleaned column before and after filling, and the
    products removed by the price rule, over distinct products."""
    fv = fv or fit_fill_values(products)
    df = distinct_products(products)
    filled = apply_fills(products, fv)
    before = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NUMERIC_FILL + TEXT_FILL]).first()
    after = filled.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in NUMERIC_FILL + TEXT_FILL],
        F.count_if(~(F.col("price") > 0) | F.col("price").isNull()).alias("_dropped"),
    ).first()
    rows = [(c, int(before[c]), int(after[c]), int(after["_dropped"])) for c in NUMERIC_FILL + TEXT_FILL]
    return products.sparkSession.createDataFrame(
        rows, "column_name string, nulls_before bigint, nulls_after bigint, rows_dropped bigint")
