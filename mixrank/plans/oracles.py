"""Reference SQL (DuckDB dialect) of the queries whose result SQL can state,
keyed by query name; tests compare each query with its SQL."""

from . import catalog_jobs as cj
from . import model_jobs as mj
from . import user_jobs as uj

ORACLES: dict[str, str] = {
    "cleaning_fill_values": cj.CLEANING_FILL_VALUES_SQL,
    "clean_products": cj.CLEAN_PRODUCTS_SQL,
    "derive_product_features": cj.DERIVE_PRODUCT_FEATURES_SQL,
    "fit_feature_scaler": cj.FIT_FEATURE_SCALER_SQL,
    "null_count_report": cj.NULL_COUNT_REPORT_SQL,
    "bucket_seeded_posteriors": mj.BUCKET_SEEDED_POSTERIORS_SQL,
    "user_known_purchases": uj.USER_KNOWN_PURCHASES_SQL,
    "user_purchased_sets": uj.USER_PURCHASED_SETS_SQL,
    "user_cluster_profiles": uj.USER_CLUSTER_PROFILES_SQL,
    "user_price_profiles": uj.USER_PRICE_PROFILES_SQL,
    "cold_start_users": uj.COLD_START_USERS_SQL,
    "catalog_score_components": uj.CATALOG_SCORE_COMPONENTS_SQL,
}
