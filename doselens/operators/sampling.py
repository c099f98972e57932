"""Splitting and resampling of cohorts (drug, lab_id, label).

Every random draw is a hash of the seed and the row's key columns. Results are therefore independent
of row order, partitioning and other drugs, and are deterministic across task retries.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doselens.operators.expression import Panel
from doselens.operators.frames import stage, cross_join_catalogue
from doselens.operators.groups import Groups
from doselens.operators.ordering import (
    with_row_position,
    with_running_totals,
    top_per_group,
)

SEED = 42
FOLDS = 5
TEST_FRACTION = 0.25
HOLD_OUT = "hold_out"


def seeded_hash(seed: int, salt: str, *columns: str) -> Column:
    """Return a uniformly distributed 64-bit hash per row. Different salts give independent values."""
    return F.expr(f"xxhash64({seed}L, '{salt}', {', '.join(columns)})")


def with_class_positions(
    samples: DataFrame, keys: Sequence[str] = ("drug",), ticket: Column | None = None
) -> DataFrame:
    """Number each group's samples, ordered by the optional sort key ``ticket`` and then by lab_id.

    Adds zero-based ``position`` and ``class_position``, plus ``class_size``, ``n_low`` and ``n_high``.
    """
    order_by = ["lab_id"] if ticket is None else [ticket, "lab_id"]
    return with_running_totals(
        Groups.of(samples, keys), order_by, {"low": "1 - label", "high": "label"}
    ).selectExpr(
        *samples.columns,
        "cum_low + cum_high - 1 AS position",
        "if(label = 0, cum_low, cum_high) - 1 AS class_position",
        "if(label = 0, total_low, total_high) AS class_size",
        "total_low AS n_low",
        "total_high AS n_high",
    )


def assign_ordered_folds(samples: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold`` by splitting each class, in lab_id order, into contiguous folds of near-equal size, larger first."""
    base_size = f"(class_size div {folds})"
    remainder = f"(class_size % {folds})"
    fold_expr = f"""if(
        class_position < {remainder} * ({base_size} + 1),
        class_position div ({base_size} + 1),
        (class_position - {remainder}) div greatest({base_size}, 1)
    )"""
    return with_class_positions(samples).selectExpr(
        *samples.columns, f"int({fold_expr}) AS fold"
    )


def assign_shuffled_folds(
    samples: DataFrame, keys: Sequence[str], folds: int, seed: int
) -> DataFrame:
    """Add a stratified ``fold``, assigned round-robin in random order so a class's fold sizes differ by at most one."""
    shuffled = with_class_positions(
        samples, keys, seeded_hash(seed, "fold", *keys, "lab_id")
    )
    return shuffled.selectExpr(
        *samples.columns, f"int((class_position + label * n_low) % {folds}) AS fold"
    )


def assign_test_set(
    samples: DataFrame, keys: Sequence[str], share: float, seed: int
) -> DataFrame:
    """Add ``is_test``, true for a uniformly sampled fraction ``share`` of each group, rounded up."""
    test_fraction = Fraction(share).limit_denominator(1_000_000)
    shuffled = with_row_position(
        samples, keys, [seeded_hash(seed, "test", *keys, "lab_id"), "lab_id"]
    )
    return shuffled.selectExpr(
        *samples.columns,
        f"position * {test_fraction.denominator} < group_size * {test_fraction.numerator} AS is_test",
    )


def holdout_then_folds(
    cohorts: DataFrame,
    share: float = TEST_FRACTION,
    folds: int = FOLDS,
    seed: int = SEED,
    keys: Sequence[str] = ("drug",),
) -> DataFrame:
    """Add ``split_name``: 'hold_out' for a random fraction ``share``, and a stratified fold number for the rest."""
    with_folds = assign_shuffled_folds(
        stage(assign_test_set(cohorts, keys, share, seed)),
        [*keys, "is_test"],
        folds,
        seed,
    )
    return with_folds.selectExpr(
        *cohorts.columns, f"if(is_test, '{HOLD_OUT}', string(fold)) AS split_name"
    )


def build_repeated_holdout_splits(
    cohorts: DataFrame,
    iterations: Sequence[int],
    share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per sample and ``iteration``, with ``is_test`` sampled independently in each iteration."""
    repeated = cohorts.selectExpr(
        "*", f"explode(array({', '.join(map(str, iterations))})) AS iteration"
    )
    return assign_test_set(repeated, ["drug", "iteration"], share, seed)


def build_leave_one_out_splits(cohorts: DataFrame) -> DataFrame:
    """Return one split per held-out sample, with the class sizes of its training set."""
    return with_class_positions(cohorts).selectExpr(
        "drug",
        "position AS split_no",
        "lab_id",
        "label",
        "n_low - (1 - label) AS n_train_low",
        "n_high - label AS n_train_high",
    )


def balance(cohorts: DataFrame, seed: int = SEED) -> DataFrame:
    """Flag rows for undersampling: ``n_kept`` is the minority class size, and ``kept`` is true for that many per class."""
    shuffled = with_class_positions(
        cohorts, ticket=seeded_hash(seed, "balance", "drug", "lab_id")
    )
    return shuffled.selectExpr(
        *cohorts.columns,
        "least(n_low, n_high) AS n_kept",
        "class_position < least(n_low, n_high) AS kept",
    )


def oversample(
    cohorts: DataFrame, target_size: int | None = None, seed: int = SEED
) -> DataFrame:
    """Oversample each two-class cohort with replacement to ``target_size``, by default 1.5 times its size.

    Returns drug, sample_id, label, source_lab_id and is_copy. Copies are split evenly between the classes, with
    any remainder going to label 0. Draws are spread across the original rows so no single task generates them all.
    """
    originals = stage(with_class_positions(cohorts).filter("n_low > 0 AND n_high > 0"))
    if target_size is not None:
        oversized_row = originals.filter(f"n_low + n_high > {target_size}").first()
        if oversized_row:
            cohort_size = oversized_row.n_low + oversized_row.n_high
            raise ValueError(
                f"target size {target_size} is below the {cohort_size} samples of {oversized_row.drug!r}"
            )
    n_copies_expr = (
        "(n_low + n_high + 1) div 2"
        if target_size is None
        else f"{target_size} - n_low - n_high"
    )
    draws = (
        originals.selectExpr(
            "*",
            f"{n_copies_expr} AS surplus",
            "(surplus + 1 - label) div 2 AS class_copies",
        )
        .filter("class_position < class_copies")
        .selectExpr(
            "*",
            "explode(sequence(class_position, class_copies - 1, class_size)) AS draw",
        )
        .selectExpr(
            "drug",
            "label",
            "class_size",
            "draw + label * (surplus - class_copies) AS copy_no",
        )
        .withColumn(
            "class_position",
            F.pmod(seeded_hash(seed, "copy", "drug", "copy_no"), "class_size"),
        )
    )
    copies = draws.join(originals, ["drug", "label", "class_position"]).selectExpr(
        "drug",
        "concat('simulated_sample_', copy_no) AS sample_id",
        "label",
        "lab_id",
        "true AS is_copy",
    )
    original_samples = originals.selectExpr(
        "drug", "lab_id AS sample_id", "label", "lab_id", "false AS is_copy"
    )
    return original_samples.unionByName(copies).withColumnRenamed(
        "lab_id", "source_lab_id"
    )


def sample_random_genes(
    groups: DataFrame, panel: Panel, n_genes: int, seed: int = SEED
) -> DataFrame:
    """Sample ``n_genes`` genes uniformly without replacement for each row of ``groups``, adding ``gene_rank``."""
    keys = groups.columns
    candidates = cross_join_catalogue(
        panel.table.select("gene"), stage(groups), "gene lists"
    )
    return top_per_group(
        candidates,
        keys,
        [seeded_hash(seed, "gene", *keys, "gene"), "gene"],
        n_genes,
        "gene_rank",
    )
