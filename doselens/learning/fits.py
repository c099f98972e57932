"""Plan the ensembles needed for a problem's candidate settings, and partition those of small problems across tasks.

A bundle is the set of trees that one task trains from one copy of a small problem's rows.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from doselens.learning.scoring import ScoringSpec
from doselens.learning.settings import Forest, Settings

# Minimum work per bundle (trees x rows) that justifies the overhead of a task.
_MIN_BUNDLE_WORK = 150_000
_BUNDLES_PER_CORE = 8

# Maps a fit id to a range of tree ids.
Bundle = dict[int, range]


@dataclass(frozen=True)
class Problem:
    """A training set, described by its key column values, its size and whether it fits in a single block."""

    name: tuple
    n_train: int
    width: int
    is_small: bool


@dataclass(frozen=True)
class Fit:
    """An ensemble to train, from which one or more of a problem's candidates are scored."""

    problem: Problem
    grown: Settings
    readout: ScoringSpec


def plan_fits(
    problem: Problem, candidates: Sequence[Settings], seed: int, out_of_bag: bool
) -> list[Fit]:
    """Return one fit per candidate family, seeded independently of other problems."""
    problem_seed = int.from_bytes(
        hashlib.blake2b(repr((seed, problem.name)).encode(), digest_size=7).digest()
    )
    families: dict[Settings, dict[int, Settings]] = {}
    for candidate_id, candidate in enumerate(candidates):
        families.setdefault(candidate.family(), {})[candidate_id] = candidate
    return [
        Fit(
            problem,
            family.covering(list(members.values())),
            ScoringSpec(members, problem_seed, out_of_bag),
        )
        for family, members in families.items()
    ]


def plan_bundles(fits: Mapping[int, Fit], n_cores: int) -> list[Bundle]:
    """Partition each problem's forests into balanced bundles. Boosting is sequential, so each booster is one bundle.

    The number of bundles, and therefore of data copies, scales with the core count rather than the row count.
    """
    bundles, forests = [], {}
    for fit_id, fit in fits.items():
        if isinstance(fit.grown, Forest):
            forests.setdefault(fit.problem, {})[fit_id] = fit.grown.n_trees
        else:
            bundles.append({fit_id: range(fit.grown.max_rounds)})
    total_work = sum(
        problem.n_train * sum(tree_counts.values())
        for problem, tree_counts in forests.items()
    )
    work_per_bundle = max(total_work / (_BUNDLES_PER_CORE * n_cores), _MIN_BUNDLE_WORK)
    for problem, tree_counts in forests.items():
        # Wide rows cost more to copy, so their bundles get more trees.
        bundles += _divided(
            tree_counts,
            max(work_per_bundle / problem.n_train, 3 * math.isqrt(problem.width)),
        )
    return bundles


def _divided(tree_counts: Mapping[int, int], max_trees: float) -> Iterator[Bundle]:
    """Concatenate the forests' tree ranges and split them into evenly sized bundles."""
    total_trees = sum(tree_counts.values())
    n_bundles = math.ceil(total_trees / max_trees)
    for i in range(n_bundles):
        bundle = {}
        start = total_trees * i // n_bundles
        end = total_trees * (i + 1) // n_bundles
        for fit_id, n_trees in tree_counts.items():
            if trees := range(max(start, 0), min(end, n_trees)):
                bundle[fit_id] = trees
            start, end = start - n_trees, end - n_trees
        yield bundle
