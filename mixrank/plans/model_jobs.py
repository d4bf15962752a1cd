"""Jobs that fit, select, apply and export mixture models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FeatureConfig, MixtureConfig
from ..operators import cleaning, features, mixture
from ..session import cache, ensure_utc, scratch_path
from ..sources.bundle import save_bundle
from ..sources.tables import read_table, read_written, write_table
from .catalog_jobs import ENGINEERED_COLUMNS
from .context import STAND_IN_CATALOG_CTES, build_catalog, load_catalog


def bucket_seeded_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posteriors of the stand-in model: price-bucket start, one diagonal M-step."""
    ctx = load_catalog(spark, data_dir)
    return ctx.catalog.select("product_id", "probs", "primary_cluster", "primary_prob")


def _bucket_start(eng: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> tuple[DataFrame, int]:
    """Bucket labels with empty buckets omitted and the rest renumbered in bin order."""
    lab = mixture.bucket_labels(cfg.price_labels)
    present = sorted(r[0] for r in eng.select(lab.alias("l")).distinct().collect())
    remap = F.create_map(*[x for new, old in enumerate(present) for x in (F.lit(old), F.lit(new))])
    return eng.withColumn("label", F.element_at(remap, lab).cast("int")), len(present)


def fit_from_buckets(spark: SparkSession, data_dir: str, cov_type: str,
                     cfg: MixtureConfig = MixtureConfig()) -> DataFrame:
    """EM on the full feature vectors from the price-bucket start, to convergence."""
    ensure_utc(spark)
    ctx = build_catalog(read_table(spark, data_dir, "products"))
    return _fit_buckets(ctx.engineered, ctx.encoder, cov_type, cfg).drop("features")


def _fit_buckets(engineered: DataFrame, enc: features.Encoder, cov_type: str, cfg: MixtureConfig) -> DataFrame:
    eng, k = _bucket_start(engineered, enc.config())
    data = mixture.prepare_features(eng, cols=("features", "label"))
    st = mixture.fit_from_labels(data, k, enc.dim, cov_type, cfg)
    if st.failed:
        raise RuntimeError(f"{cov_type} fit failed: {st.error}")
    return mixture.assign(engineered, st.model(), keep=("product_id", "features")).withColumns(
        {"converged": F.lit(bool(st.converged)), "n_iter": F.lit(int(st.n_iter))})


#: A shorter feature list than the default: four numbers and the category.
SHORT_FEATURES = FeatureConfig(numeric=("price", "rating", "discount_pct", "value_score"), categorical=("category",))


def cluster_custom_features(spark: SparkSession, data_dir: str, feature_cfg: FeatureConfig = SHORT_FEATURES,
                            out_dir: str | None = None) -> DataFrame:
    """Encode the catalog on a configured feature list and fit a diagonal mixture on it.

    The fit starts from the price buckets, whether or not they are a feature. A
    listed name that is no column fails the job before the fit. The encoder is saved.
    """
    ensure_utc(spark)
    products = read_table(spark, data_dir, "products")
    clean = cache(cleaning.clean_products(products, cleaning.fit_fill_values(products)), "catalog")
    eng, enc = features.preprocess(clean, feature_cfg)
    enc.save(spark, f"{out_dir or scratch_path(spark, 'custom-features')}/encoder")
    return _fit_buckets(eng, enc, "diag", MixtureConfig()).select(
        "product_id", "features", "probs", "primary_cluster", "primary_prob", "converged", "n_iter")


def fit_gmm_diag(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_from_buckets(spark, data_dir, "diag")


def fit_gmm_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_from_buckets(spark, data_dir, "full")


def fit_gmm_tied(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_from_buckets(spark, data_dir, "tied")


def fit_gmm_spherical(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_from_buckets(spark, data_dir, "spherical")


def _features_data(spark, data_dir):
    ensure_utc(spark)
    ctx = build_catalog(read_table(spark, data_dir, "products"))
    return ctx, mixture.prepare_features(ctx.engineered), ctx.encoder.dim


def gmm_restarts_best(spark: SparkSession, data_dir: str, k: int = 5, cov_type: str = "diag",
                      n_init: int = 10, seed: int = 42) -> DataFrame:
    """One candidate from seeded k-means restarts; the best restart is chosen."""
    cfg = MixtureConfig(n_init=n_init, seed=seed)
    _, data, d = _features_data(spark, data_dir)
    runs = mixture.fit_candidates(data, d, [(cov_type, k)], cfg)[0]
    best = mixture.best_restart(runs)
    rows = [(r.run_key[-1], None if r.failed else float(r.lower_bound), int(r.n_iter), bool(r.converged),
             r is best) for r in runs]
    return spark.createDataFrame(rows, "restart int, mean_log_likelihood double, n_iter int, "
                                       "converged boolean, chosen boolean")


def gmm_model_search(spark: SparkSession, data_dir: str, metric: str = "bic",
                     out_dir: str | None = None) -> DataFrame:
    """Search covariance types x k with restarts; write and return the log."""
    cfg = MixtureConfig(metric=metric)
    _, data, d = _features_data(spark, data_dir)
    log, _, _ = mixture.search_log(spark, data, d, cfg)
    out = out_dir or scratch_path(spark, "search")
    write_table(log, f"{out}/search_log")
    return read_written(spark, f"{out}/search_log")


def gmm_model_search_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    return gmm_model_search(spark, data_dir, metric="aic")


def selected_model_posteriors(spark: SparkSession, data_dir: str, cfg: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Every product's posteriors under the model that the search selects, with that run's criteria."""
    ctx, data, d = _features_data(spark, data_dir)
    log, best, _ = mixture.search_log(spark, data, d, cfg)
    run = log.filter("selected").first()
    about = ("run", "covariance_type", "n_components", "log_likelihood", "bic", "converged")
    return mixture.assign(ctx.engineered, best).select(
        "product_id", "probs", "primary_cluster", "primary_prob",
        *[F.lit(run[c]).cast(log.schema[c].dataType).alias(c) for c in about])


def wide_columns(probs: str, k: int) -> list:
    return [F.col(probs)[i].alias(f"cluster_{i}_prob") for i in range(k)]


def train_model(spark: SparkSession, data_dir: str, cfg: MixtureConfig = MixtureConfig(),
                out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Search, select by cfg.metric, assign and save.

    Returns the posteriors and the output folder. The folder is also a bundle:
    `load_bundle` reads it, and requests are answered from it without products.
    """
    _, data, d = _features_data(spark, data_dir)
    log, best, _ = mixture.search_log(spark, data, d, cfg)
    out = out_dir or scratch_path(spark, "model")
    write_table(log, f"{out}/search_log")
    write_table(best.parameters_table(spark), f"{out}/model_parameters")
    save_bundle(build_catalog(read_table(spark, data_dir, "products"), model=best), out)
    post = read_written(spark, f"{out}/catalog").select(
        "product_id", "probs", "primary_cluster", "primary_prob",
        F.lit(best.k).alias("n_components"), F.lit(best.covariance_type).alias("covariance_type"))
    write_table(post, f"{out}/posteriors")
    write_table(post.select("product_id", *wide_columns("probs", best.k)), f"{out}/posteriors_wide")
    return read_written(spark, f"{out}/posteriors"), out


def train_cluster_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return train_model(spark, data_dir, out_dir=out_dir)[0]


def clustered_products_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The engineered catalog with primary cluster and probability attached."""
    ctx = load_catalog(spark, data_dir)
    cols = [c for c in ENGINEERED_COLUMNS if c != "features"]
    df = ctx.catalog.select(*cols, F.col("primary_cluster").cast("int").alias("cluster_id"),
                            F.col("primary_prob").alias("cluster_prob"))
    out = out_dir or scratch_path(spark, "clustered")
    write_table(df, f"{out}/clustered_products")
    return read_written(spark, f"{out}/clustered_products")


def wide_posterior_export(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = load_catalog(spark, data_dir)
    return ctx.catalog.select("product_id", *wide_columns("probs", ctx.k))


def assign_clusters_saved_model(spark: SparkSession, data_dir: str, bundle_dir: str | None = None) -> DataFrame:
    """Save the encoder and stand-in model, reload them, and assign every
    distinct product after fills (price-dropped ones too) without refitting."""
    ctx = load_catalog(spark, data_dir)
    path = bundle_dir or scratch_path(spark, "saved-model")
    ctx.encoder.save(spark, f"{path}/encoder")
    ctx.model.save(spark, f"{path}/model")
    enc = features.Encoder.load(spark, f"{path}/encoder")
    model = mixture.MixtureModel.load(spark, f"{path}/model")
    filled = cleaning.apply_fills(ctx.products, ctx.fills)
    derived = features.derive_features(filled, enc.config(), (enc.price_min, enc.price_max))
    eng = features.encode(derived, enc)
    x = F.slice("features", 1, model.d)
    post = mixture.assign_expr(eng.withColumn("_x", x), model, F.col("_x"))
    return post.select("product_id", "probs", "primary_cluster")


# Reference SQL (DuckDB): posteriors of the stand-in model.
BUCKET_SEEDED_POSTERIORS_SQL = STAND_IN_CATALOG_CTES + r"""
SELECT product_id, [p0, p1, p2, p3, p4] AS probs, CAST(primary_cluster AS INTEGER) AS primary_cluster, primary_prob
FROM post
"""
