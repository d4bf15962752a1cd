"""Options of every job, as frozen dataclasses whose defaults are the
documented behaviour."""

from __future__ import annotations

from dataclasses import dataclass, field

# Score component names, in the order they are weighted and reported.
COMPONENTS = (
    "cluster_probability_score",
    "price_similarity_score",
    "popularity_score",
    "rating_score",
    "discount_score",
    "diversity_score",
)

# Request scorer presets: weights of the six components above.
REQUEST_PRESETS: dict[str, tuple[float, ...]] = {
    "balanced": (0.30, 0.15, 0.20, 0.20, 0.10, 0.05),
    "popular": (0.20, 0.10, 0.35, 0.25, 0.05, 0.05),
    "value": (0.20, 0.20, 0.10, 0.15, 0.30, 0.05),
    "new": (0.20, 0.15, 0.10, 0.15, 0.10, 0.30),
    "diverse": (0.15, 0.10, 0.10, 0.15, 0.10, 0.40),
}

# All-users scorer presets: cluster, price, popularity, rating, discount
# (no diversity component). The diverse weights sum to 0.60 on purpose.
ALL_USERS_PRESETS: dict[str, tuple[float, ...]] = {
    "balanced": (0.30, 0.15, 0.20, 0.20, 0.15),
    "popular": (0.20, 0.10, 0.35, 0.25, 0.10),
    "value": (0.20, 0.20, 0.10, 0.15, 0.35),
    "diverse": (0.15, 0.10, 0.10, 0.15, 0.10),
}

EPS = 1e-9


@dataclass(frozen=True)
class FeatureConfig:
    """Catalog columns, price bins and encoder layout."""

    numeric: tuple[str, ...] = (
        "price",
        "rating",
        "popularity",
        "discount_pct",
        "value_score",
        "popularity_weighted_rating",
        "normalized_price",
    )
    categorical: tuple[str, ...] = ("category", "price_bucket")
    # Left-closed bins [edge_i, edge_i+1); a price at or above the last edge
    # gets the text "nan" as its bucket.
    price_bins: tuple[float, ...] = (0, 50, 150, 300, 500, 99999)
    price_labels: tuple[str, ...] = ("budget", "economy", "mid", "premium", "luxury")
    approx_median: bool = False
    # Relative rank error bound used when approx_median is set.
    median_rank_error: float = 0.001

    def __post_init__(self) -> None:
        if len(self.price_bins) != len(self.price_labels) + 1:
            raise ValueError(
                f"price_bins has {len(self.price_bins)} edges but price_labels has "
                f"{len(self.price_labels)} labels; edges must be labels + 1"
            )
        if list(self.price_bins) != sorted(self.price_bins):
            raise ValueError("price_bins must be ascending")


@dataclass(frozen=True)
class MixtureConfig:
    """Gaussian mixture search options."""

    covariance_types: tuple[str, ...] = ("full", "tied", "diag", "spherical")
    n_components: tuple[int, ...] = (3, 4, 5, 6, 7)
    n_init: int = 10
    max_iter: int = 300
    tol: float = 1e-3
    reg_covar: float = 1e-6
    seed: int = 42
    metric: str = "bic"
    kmeans_max_iter: int = 100

    def __post_init__(self) -> None:
        if self.metric not in ("bic", "aic"):
            raise ValueError(f"unknown selection metric {self.metric!r}; use 'bic' or 'aic'")
        for t in self.covariance_types:
            if t not in ("full", "tied", "diag", "spherical"):
                raise ValueError(f"unknown covariance type {t!r}")


@dataclass(frozen=True)
class ReasonThresholds:
    """Strict lower bounds on unrounded component scores for request reasons."""

    highly_rated: float = 0.70
    price_match: float = 0.70
    preferred_cluster: float = 0.60
    top_seller: float = 0.75
    great_discount: float = 0.70
    new_arrival: float = 0.60
    # Not configurable: the discount bound of "Best value for money".
    best_value: float = 0.5


@dataclass(frozen=True)
class RequestConfig:
    """Request scoring options."""

    thresholds: ReasonThresholds = field(default_factory=ReasonThresholds)
    max_top_n: int = 50
    presets: tuple[tuple[str, tuple[float, ...]], ...] = tuple(REQUEST_PRESETS.items())

    def preset_map(self) -> dict[str, tuple[float, ...]]:
        return dict(self.presets)


@dataclass(frozen=True)
class ScorerLayout:
    """Block and shard sizes of the blocked scorer.

    A task scores one block of requests against one shard of the catalog,
    so its memory is bounded by these sizes whatever the table sizes are.
    """

    shard_products: int = 100_000
    block_requests: int = 20_000
    # Requests of one user beyond this many are spread over extra blocks.
    salt_requests: int = 2_000
    # Cells of the request x product score matrix held at once in a task.
    chunk_cells: int = 2_000_000
