"""The clean, encoded and scored catalog shared by the jobs.

Built once per job: fill values, encoder, mixture posteriors and catalog
scores are fitted with aggregate queries (small driver-side objects), and
the catalog is persisted because the scorers read it several times.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FeatureConfig
from ..operators import cleaning, features, mixture, scoring
from ..session import cache, ensure_utc, release
from ..sources.tables import read_table


@dataclass
class CatalogContext:
    products: DataFrame
    fills: cleaning.FillValues
    clean: DataFrame
    encoder: features.Encoder
    engineered: DataFrame
    model: mixture.MixtureModel
    catalog: DataFrame
    scales: scoring.CatalogScales

    @property
    def k(self) -> int:
        return self.model.k


def stand_in_model(engineered: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> mixture.MixtureModel:
    """Price-bucket labels, one diagonal M-step on the numeric z-scores, which
    lead every feature vector."""
    n = len(cfg.numeric)
    return mixture.diag_mstep_from_labels(engineered, F.slice("features", 1, n), mixture.bucket_labels(cfg.price_labels),
                                          len(cfg.price_labels), n)


def posteriors(engineered: DataFrame, model: mixture.MixtureModel, enc: features.Encoder) -> DataFrame:
    """Engineered rows with posteriors of a model on whole feature vectors or on the numeric z-scores."""
    if model.d == enc.dim:
        return mixture.assign(engineered, model, keep=tuple(engineered.columns), with_ll=True)
    x = F.slice("features", 1, model.d)
    return mixture.assign_expr(engineered.withColumn("_x", x), model, F.col("_x"), with_ll=True).drop("_x")


def build_catalog(products: DataFrame, cfg: FeatureConfig = FeatureConfig(),
                  model: mixture.MixtureModel | None = None, persist: bool = True) -> CatalogContext:
    """Clean, engineer and encode the catalog, attach posteriors (of the given
    model, else the stand-in) and the catalog scores."""
    # A new catalog replaces the caches of the previous job in this session.
    release("catalog", "requests")
    fills = cleaning.fit_fill_values(products, cfg.approx_median, cfg.median_rank_error)
    clean = cleaning.clean_products(products, fills)
    if persist:
        clean = cache(clean, "catalog")
    scales, prange = scoring.fit_catalog_scales(clean, with_price=True)
    engineered, enc = features.preprocess(clean, cfg, prange)
    if model is None:
        model = stand_in_model(engineered, cfg)
    cat = scoring.with_components(posteriors(engineered, model, enc), scales).withColumn("category_lc", F.lower("category"))
    if persist:
        cat = cache(cat, "catalog")
    return CatalogContext(products, fills, clean, enc, engineered, model, cat, scales)


def load_catalog(spark: SparkSession, data_dir: str, cfg: FeatureConfig = FeatureConfig()) -> CatalogContext:
    ensure_utc(spark)
    return build_catalog(read_table(spark, data_dir, "products"), cfg)


# Reference SQL (DuckDB) for the clean, encoded and scored catalog under the
# stand-in model, as common table expressions other reference queries build on:
# pd (distinct products), clean, derived, z (z-scores and bucket label),
# post (posteriors p0..p4, primary, primary_prob, ll) and cat (post plus the
# catalog scores).
STAND_IN_CATALOG_CTES = r"""
WITH pd AS (
  SELECT product_id, any_value(product_name) AS product_name, any_value(category) AS category,
    any_value(CASE WHEN isnan(price) THEN NULL ELSE price END) AS price,
    any_value(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS rating,
    any_value(CAST(popularity AS DOUBLE)) AS popularity,
    any_value(CASE WHEN isnan(discount_pct) THEN NULL ELSE discount_pct END) AS discount_pct,
    any_value(created_at) AS created_at, any_value(brand) AS brand
  FROM products GROUP BY product_id),
fills AS (SELECT median(price) AS fp, median(rating) AS fr, median(popularity) AS fpop,
                 median(discount_pct) AS fd FROM pd),
fillcat AS (SELECT coalesce((SELECT category FROM pd WHERE category IS NOT NULL GROUP BY category
                             ORDER BY count(*) DESC, category ASC LIMIT 1), 'unknown') AS fc),
clean AS (
  SELECT product_id, product_name, coalesce(category, fc) AS category, coalesce(price, fp) AS price,
    coalesce(rating, fr) AS rating, coalesce(popularity, fpop) AS popularity,
    coalesce(discount_pct, fd) AS discount_pct, created_at, brand
  FROM pd, fills, fillcat WHERE coalesce(price, fp) > 0),
prange AS (SELECT min(price) AS pmin, max(price) AS pmax FROM clean),
derived AS (
  SELECT clean.*, rating / (price + 1e-9) AS value_score, rating * ln(1 + popularity) AS popularity_weighted_rating,
    CASE WHEN price >= 0 AND price < 50 THEN 'budget' WHEN price >= 50 AND price < 150 THEN 'economy'
         WHEN price >= 150 AND price < 300 THEN 'mid' WHEN price >= 300 AND price < 500 THEN 'premium'
         WHEN price >= 500 AND price < 99999 THEN 'luxury' ELSE 'nan' END AS price_bucket,
    (price - pmin) / (pmax - pmin + 1e-9) AS normalized_price
  FROM clean, prange),
scaler AS (
  SELECT avg(price) AS m0, avg(rating) AS m1, avg(popularity) AS m2, avg(discount_pct) AS m3,
    avg(value_score) AS m4, avg(popularity_weighted_rating) AS m5, avg(normalized_price) AS m6,
    CASE WHEN stddev_pop(price) = 0 THEN 1 ELSE stddev_pop(price) END AS s0,
    CASE WHEN stddev_pop(rating) = 0 THEN 1 ELSE stddev_pop(rating) END AS s1,
    CASE WHEN stddev_pop(popularity) = 0 THEN 1 ELSE stddev_pop(popularity) END AS s2,
    CASE WHEN stddev_pop(discount_pct) = 0 THEN 1 ELSE stddev_pop(discount_pct) END AS s3,
    CASE WHEN stddev_pop(value_score) = 0 THEN 1 ELSE stddev_pop(value_score) END AS s4,
    CASE WHEN stddev_pop(popularity_weighted_rating) = 0 THEN 1 ELSE stddev_pop(popularity_weighted_rating) END AS s5,
    CASE WHEN stddev_pop(normalized_price) = 0 THEN 1 ELSE stddev_pop(normalized_price) END AS s6
  FROM derived),
z AS (
  SELECT derived.*, (price - m0) / s0 AS z0, (rating - m1) / s1 AS z1, (popularity - m2) / s2 AS z2,
    (discount_pct - m3) / s3 AS z3, (value_score - m4) / s4 AS z4, (popularity_weighted_rating - m5) / s5 AS z5,
    (normalized_price - m6) / s6 AS z6,
    CASE price_bucket WHEN 'budget' THEN 0 WHEN 'economy' THEN 1 WHEN 'mid' THEN 2 WHEN 'premium' THEN 3
         ELSE 4 END AS lab
  FROM derived, scaler),
params AS (
  SELECT lab, count(*) / (SELECT count(*) FROM z) AS w,
    avg(z0) AS u0, avg(z1) AS u1, avg(z2) AS u2, avg(z3) AS u3, avg(z4) AS u4, avg(z5) AS u5, avg(z6) AS u6,
    var_pop(z0) + 1e-6 AS v0, var_pop(z1) + 1e-6 AS v1, var_pop(z2) + 1e-6 AS v2, var_pop(z3) + 1e-6 AS v3,
    var_pop(z4) + 1e-6 AS v4, var_pop(z5) + 1e-6 AS v5, var_pop(z6) + 1e-6 AS v6
  FROM z GROUP BY lab),
ll AS (
  SELECT z.product_id, p.lab,
    ln(p.w) - 0.5 * (ln(2 * pi() * v0) + ln(2 * pi() * v1) + ln(2 * pi() * v2) + ln(2 * pi() * v3)
                     + ln(2 * pi() * v4) + ln(2 * pi() * v5) + ln(2 * pi() * v6))
    - 0.5 * ((z0 - u0) * (z0 - u0) / v0 + (z1 - u1) * (z1 - u1) / v1 + (z2 - u2) * (z2 - u2) / v2
             + (z3 - u3) * (z3 - u3) / v3 + (z4 - u4) * (z4 - u4) / v4 + (z5 - u5) * (z5 - u5) / v5
             + (z6 - u6) * (z6 - u6) / v6) AS l
  FROM z, params p),
lmax AS (SELECT product_id, max(l) AS mx FROM ll GROUP BY product_id),
lse AS (SELECT ll.product_id, any_value(mx) + ln(sum(exp(l - mx))) AS lse FROM ll JOIN lmax USING (product_id)
        GROUP BY ll.product_id),
pw AS (
  SELECT ll.product_id, any_value(lse) AS ll_row,
    sum(CASE WHEN lab = 0 THEN exp(l - lse) ELSE 0 END) AS p0, sum(CASE WHEN lab = 1 THEN exp(l - lse) ELSE 0 END) AS p1,
    sum(CASE WHEN lab = 2 THEN exp(l - lse) ELSE 0 END) AS p2, sum(CASE WHEN lab = 3 THEN exp(l - lse) ELSE 0 END) AS p3,
    sum(CASE WHEN lab = 4 THEN exp(l - lse) ELSE 0 END) AS p4
  FROM ll JOIN lse USING (product_id) GROUP BY ll.product_id),
post AS (
  SELECT pw.*, greatest(p0, p1, p2, p3, p4) AS primary_prob,
    CASE WHEN p0 = greatest(p0, p1, p2, p3, p4) THEN 0 WHEN p1 = greatest(p0, p1, p2, p3, p4) THEN 1
         WHEN p2 = greatest(p0, p1, p2, p3, p4) THEN 2 WHEN p3 = greatest(p0, p1, p2, p3, p4) THEN 3 ELSE 4 END
      AS primary_cluster
  FROM pw),
ts AS (
  SELECT product_id,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
           THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ')
         WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(created_at, '%Y-%m-%d')
    END AS created_ts
  FROM clean),
bounds AS (
  SELECT min(popularity) AS pl, max(popularity) AS ph, min(rating) AS rl, max(rating) AS rh,
    min(discount_pct) AS dl, max(discount_pct) AS dh,
    (SELECT min(epoch_us(created_ts)) FROM ts) AS tl, (SELECT max(epoch_us(created_ts)) FROM ts) AS th
  FROM clean),
cat AS (
  SELECT z.*, post.p0, post.p1, post.p2, post.p3, post.p4, post.primary_cluster, post.primary_prob, post.ll_row,
    ts.created_ts,
    CASE WHEN ph = pl THEN 1.0 ELSE (popularity - pl) / (ph - pl) END AS popularity_score,
    CASE WHEN rh = rl THEN 1.0 ELSE (rating - rl) / (rh - rl) END AS rating_score,
    CASE WHEN dh = dl THEN 1.0 ELSE (discount_pct - dl) / (dh - dl) END AS discount_score,
    CASE WHEN tl IS NULL OR th = tl THEN 1.0
         ELSE CAST(coalesce(epoch_us(ts.created_ts), tl) - tl AS DOUBLE) / (th - tl) END AS newness_score
  FROM z JOIN post USING (product_id) JOIN ts USING (product_id), bounds)
"""

# Per-user profiles on top of the catalog expressions: prof (u0..u4, known
# count, cold) and price (priced line count, mean, sigma) over distinct users.
USER_PROFILE_CTES = r""",
known AS (SELECT DISTINCT user_id, product_id FROM invoices WHERE product_id IN (SELECT product_id FROM clean)),
km AS (SELECT user_id, count(*) AS nk, avg(p0) AS m0, avg(p1) AS m1, avg(p2) AS m2, avg(p3) AS m3, avg(p4) AS m4
       FROM known JOIN post USING (product_id) GROUP BY user_id),
du AS (SELECT DISTINCT user_id FROM users),
prof AS (
  SELECT du.user_id, coalesce(nk, 0) AS n_known_products, km.user_id IS NULL AS cold,
    CASE WHEN km.user_id IS NULL THEN 0.2 ELSE m0 / (m0 + m1 + m2 + m3 + m4 + 1e-9) END AS u0,
    CASE WHEN km.user_id IS NULL THEN 0.2 ELSE m1 / (m0 + m1 + m2 + m3 + m4 + 1e-9) END AS u1,
    CASE WHEN km.user_id IS NULL THEN 0.2 ELSE m2 / (m0 + m1 + m2 + m3 + m4 + 1e-9) END AS u2,
    CASE WHEN km.user_id IS NULL THEN 0.2 ELSE m3 / (m0 + m1 + m2 + m3 + m4 + 1e-9) END AS u3,
    CASE WHEN km.user_id IS NULL THEN 0.2 ELSE m4 / (m0 + m1 + m2 + m3 + m4 + 1e-9) END AS u4
  FROM du LEFT JOIN km USING (user_id)),
pl AS (SELECT user_id, count(*) AS n, avg(price) AS mu, stddev_samp(price) AS sd FROM invoices
       WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY user_id),
price AS (SELECT du.user_id, coalesce(n, 0) AS n_priced_lines, mu AS price_mean,
                 CASE WHEN n IS NULL THEN NULL WHEN n = 1 THEN 1.0 ELSE greatest(sd, 1.0) END AS price_sigma
          FROM du LEFT JOIN pl USING (user_id))
"""
