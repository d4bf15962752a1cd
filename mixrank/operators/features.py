"""Derived product features and the fitted feature encoder.

The encoder is a small immutable object (means, scales, level lists and the
price range behind normalized_price). It is fitted once on the clean catalog
with aggregate queries and applied to any rows as literal expressions, so
encoding never leaves the JVM.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EPS, FeatureConfig
from ..sources.tables import current_version, write_table


def price_bucket(price: Column, bins, labels) -> Column:
    """Label of the left-closed bin holding price; at or above the last edge
    (or below the first) the bucket is the text 'nan'."""
    expr = None
    for lo, hi, lab in zip(bins[:-1], bins[1:], labels):
        cond = (price >= F.lit(float(lo))) & (price < F.lit(float(hi)))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr.otherwise(F.lit("nan"))


def price_range(clean: DataFrame) -> tuple[float, float]:
    r = clean.agg(F.min("price").alias("lo"), F.max("price").alias("hi")).first()
    return float(r["lo"]), float(r["hi"])


def derive_features(clean: DataFrame, cfg: FeatureConfig = FeatureConfig(),
                    prange: tuple[float, float] | None = None) -> DataFrame:
    """Add value_score, popularity_weighted_rating, price_bucket and normalized_price."""
    lo, hi = prange or price_range(clean)
    return clean.withColumns({
        "value_score": F.col("rating") / (F.col("price") + F.lit(EPS)),
        "popularity_weighted_rating": F.col("rating") * F.log1p(F.col("popularity")),
        "price_bucket": price_bucket(F.col("price"), cfg.price_bins, cfg.price_labels),
        "normalized_price": (F.col("price") - F.lit(lo)) / F.lit(hi - lo + EPS),
    })


@dataclass(frozen=True)
class Encoder:
    """Fitted standardisation and one-hot layout."""

    numeric: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    categorical: tuple[str, ...]
    levels: tuple[tuple[str, ...], ...]
    price_min: float
    price_max: float
    price_bins: tuple[float, ...]
    price_labels: tuple[str, ...]

    @property
    def dim(self) -> int:
        return len(self.numeric) + sum(len(lv) for lv in self.levels)

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "Encoder":
        d = json.loads(text)
        return Encoder(
            numeric=tuple(d["numeric"]), means=tuple(d["means"]), scales=tuple(d["scales"]),
            categorical=tuple(d["categorical"]), levels=tuple(tuple(x) for x in d["levels"]),
            price_min=d["price_min"], price_max=d["price_max"],
            price_bins=tuple(d["price_bins"]), price_labels=tuple(d["price_labels"]),
        )

    def config(self) -> FeatureConfig:
        return FeatureConfig(numeric=self.numeric, categorical=self.categorical,
                             price_bins=self.price_bins, price_labels=self.price_labels)

    def scaler_table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i, m, s) for i, (f, m, s) in enumerate(zip(self.numeric, self.means, self.scales))]
        return spark.createDataFrame(rows, "feature string, position int, mean double, scale double")

    def levels_table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, lv, i) for f, lvs in zip(self.categorical, self.levels) for i, lv in enumerate(lvs)]
        return spark.createDataFrame(rows, "feature string, level string, position int")

    def save(self, spark: SparkSession, path: str) -> str:
        """Write a one-row JSON table holding the encoder; returns the folder of this version."""
        return write_table(spark.createDataFrame([(self.to_json(),)], "encoder string").coalesce(1), path, "json")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Encoder":
        return Encoder.from_json(spark.read.schema("encoder string").json(current_version(spark, path)).first()["encoder"])


def fit_encoder(derived: DataFrame, cfg: FeatureConfig = FeatureConfig(),
                prange: tuple[float, float] | None = None) -> Encoder:
    """Means and population deviations of the numerics (a zero deviation
    gives scale 1) and the sorted distinct levels of each categorical, in
    one aggregate. Every level becomes a position of the feature vector, so
    the levels are few beside the rows. A configured feature that is no column
    is an error before any work."""
    absent = [c for c in (*cfg.numeric, *cfg.categorical) if c not in derived.columns]
    if absent:
        raise ValueError(f"no such feature columns: {absent}")
    aggs = []
    for c in cfg.numeric:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    for c in cfg.categorical:
        aggs.append(F.collect_set(c).alias(f"l_{c}"))
    row = derived.agg(*aggs).first()
    levels = []
    for c in cfg.categorical:
        vals = [v for v in row[f"l_{c}"] if v is not None]
        # Code-point order of the exact text.
        levels.append(tuple(sorted(vals)))
    means = tuple(float(row[f"m_{c}"]) for c in cfg.numeric)
    scales = tuple(1.0 if (row[f"s_{c}"] is None or row[f"s_{c}"] == 0.0) else float(row[f"s_{c}"])
                   for c in cfg.numeric)
    lo, hi = prange or price_range(derived)
    return Encoder(cfg.numeric, means, scales, cfg.categorical, tuple(levels), lo, hi,
                   tuple(cfg.price_bins), tuple(cfg.price_labels))


def feature_columns(enc: Encoder) -> list[Column]:
    """The z-scored numerics then one indicator per level, block by block.
    A value outside the levels gives zeros in its block."""
    cols = [(F.col(c) - F.lit(m)) / F.lit(s) for c, m, s in zip(enc.numeric, enc.means, enc.scales)]
    for c, lvs in zip(enc.categorical, enc.levels):
        cols += [F.when(F.col(c) == F.lit(lv), 1.0).otherwise(0.0) for lv in lvs]
    return cols


def encode(df: DataFrame, enc: Encoder, out: str = "features") -> DataFrame:
    return df.withColumn(out, F.array(*feature_columns(enc)))


def preprocess(clean: DataFrame, cfg: FeatureConfig = FeatureConfig(),
               prange: tuple[float, float] | None = None) -> tuple[DataFrame, Encoder]:
    """Derive features, fit the encoder and encode: the engineered catalog."""
    prange = prange or price_range(clean)
    derived = derive_features(clean, cfg, prange)
    enc = fit_encoder(derived, cfg, prange)
    return encode(derived, enc), enc
