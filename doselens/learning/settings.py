"""Classifier hyperparameters and their search spaces."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

# Hard limit on tree depth, regardless of ``max_depth``.
DEPTH_LIMIT = 30

# Default number of quantile bins per feature (the ``bins`` setting). Trees split only at bin edges.
DEFAULT_BINS = 32
MAX_BINS = 256


def _validate_bins(bins: int) -> None:
    if not 2 <= bins <= MAX_BINS:
        raise ValueError(f"bins must lie between 2 and {MAX_BINS}")


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Each node samples about sqrt(n_features); ``max_depth=None`` is unlimited."""

    n_trees: int = 100
    max_depth: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    bootstrap: bool = True
    bins: int = DEFAULT_BINS

    def __post_init__(self):
        _validate_bins(self.bins)

    def family(self) -> "Forest":
        """Return a grouping key for forests obtainable from one trained forest by dropping or pruning trees."""
        return replace(self, n_trees=0, max_depth=None, min_split=0)

    def covering(self, members: Sequence["Forest"]) -> "Forest":
        """Return the smallest forest in this family from which all ``members`` can be derived."""
        return replace(
            self,
            n_trees=max(member.n_trees for member in members),
            max_depth=max(get_effective_depth(member) for member in members),
            min_split=min(member.min_split for member in members),
        )


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with logistic loss.

    Attributes:
        subsample: Fraction of rows sampled per round.
        tree_features: Fraction of features sampled per tree.
        level_features: Fraction of a tree's features sampled per level.
        max_leaves: If set, a tree keeps its highest-gain splits rather than whole levels.
        min_leaf: Approximate minimum number of samples per leaf.
        min_weight: Minimum sum of Hessians per leaf.
        min_gain: Gain that a split must exceed.
        l2: L2 regularization on leaf values.
        tolerance: If set, stop early once the mean training loss improves by less than this over ten rounds.
        bins: Number of quantile bins per feature.
    """

    max_rounds: int = 100
    learning_rate: float = 0.3
    max_depth: int | None = 6
    subsample: float = 1.0
    tree_features: float = 1.0
    level_features: float = 1.0
    max_leaves: int | None = None
    min_leaf: int = 0
    min_weight: float = 1.0
    min_gain: float = 0.0
    l2: float = 1.0
    tolerance: float = 0.0
    bins: int = DEFAULT_BINS

    def __post_init__(self):
        _validate_bins(self.bins)

    def family(self) -> "Boosting":
        """Return a grouping key for models that differ only in their number of boosting rounds."""
        return replace(self, max_rounds=0)

    def covering(self, members: Sequence["Boosting"]) -> "Boosting":
        """Return the model in this family with the fewest rounds from which all ``members`` can be derived."""
        return replace(self, max_rounds=max(member.max_rounds for member in members))


Settings = Forest | Boosting

# Default hyperparameters per classifier: random forest, depth-wise boosting and leaf-wise boosting.
CLASSIFIERS: dict[str, Settings] = {
    "rf": Forest(),
    "gdb": Boosting(),
    "lgbm": Boosting(
        learning_rate=0.1,
        max_depth=None,
        max_leaves=31,
        min_leaf=20,
        min_weight=1e-3,
        l2=0.0,
    ),
}

# Parameter grids for exhaustive search.
FOREST_SPACE = {
    "bootstrap": (True, False),
    "max_depth": (10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, None),
    "min_leaf": (1, 2, 4),
    "min_split": (2, 5, 10),
    "n_trees": (100, 150, 200, 250, 500, 750, 1000),
}
BOOSTING_SPACE = {
    "learning_rate": (0.1, 0.3),
    "max_depth": (3, 6, 10),
    "subsample": (0.5, 0.7, 0.9),
    "max_rounds": (500, 1000, 2000),
}

# A much larger boosting search space, intended for random search only.
WIDE_BOOSTING_SPACE = {
    "max_depth": FOREST_SPACE["max_depth"],
    "learning_rate": (0.001, 0.01, 0.1, 0.2, 0.3),
    "subsample": (0.5, 0.6, 0.7, 0.8, 0.9, 1.0),
    "tree_features": (0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0),
    "level_features": (0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0),
    "min_weight": (0.5, 1.0, 3.0, 5.0, 7.0, 10.0),
    "min_gain": (0.0, 0.25, 0.5, 1.0),
    "l2": (0.1, 1.0, 5.0, 10.0, 50.0, 100.0),
    "max_rounds": FOREST_SPACE["n_trees"],
}


def get_effective_depth(settings: Settings) -> int:
    """Return the maximum tree depth, capped at ``DEPTH_LIMIT``."""
    return min(settings.max_depth or DEPTH_LIMIT, DEPTH_LIMIT)
