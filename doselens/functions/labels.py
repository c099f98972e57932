"""Class label encodings. A label is 0 (low), 1 (high) or -1 (unknown)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A low area under the dose-response curve means the drug is effective, so label 0 is the default positive class.
POSITIVE_LABEL = 0
THRESHOLD = 0.5


def quartile_label(value: str, q1: str, q3: str) -> Column:
    """Return 1 at or above the upper quartile, else 0 at or below the lower quartile, else null."""
    return F.expr(f"CASE WHEN {value} >= {q3} THEN 1 WHEN {value} <= {q1} THEN 0 END")


def parse_clinical_label(cohort: str, raw_label: str) -> Column:
    """Parse a raw value from a cohort's label file into a numeric label."""
    return F.expr(f"""
        CASE {cohort}
            WHEN 'vital' THEN CASE WHEN {raw_label} = 'Alive' THEN 1 ELSE 0 END
            WHEN 'treatment' THEN
                CASE WHEN {raw_label} IN ('Group 1', '1') THEN 0 WHEN {raw_label} IN ('Group 2', '2') THEN 1 ELSE -1 END
            ELSE CASE
                WHEN {raw_label} IN ('0', 'low', 'Negative') THEN 0
                WHEN {raw_label} IN ('1', 'high', 'Positive') THEN 1
                ELSE -1
            END
        END""")


def is_positive(label: str) -> Column:
    """Convert the label to a boolean, or null if unknown."""
    return F.expr(f"CASE {label} WHEN 0 THEN false WHEN 1 THEN true END")


def label_to_outcome(label: str) -> Column:
    """Map the label to 'Negative' or 'Positive', or null if unknown."""
    return F.expr(f"CASE {label} WHEN 0 THEN 'Negative' WHEN 1 THEN 'Positive' END")


def label_to_group_name(label: str) -> Column:
    """Map the label to its treatment group name."""
    return F.expr(
        f"CASE {label} WHEN 0 THEN 'Group 1' WHEN 1 THEN 'Group 2' ELSE 'Unknown' END"
    )


def to_training_label(label: str, positive_label: int = POSITIVE_LABEL) -> Column:
    """Encode the training target: 1 for ``positive_label``, 0 for the other class and -1 if unknown."""
    return F.expr(
        f"CASE {label} WHEN {positive_label} THEN 1 WHEN {1 - positive_label} THEN 0 ELSE -1 END"
    )


def predicted_class(probability: str, threshold: float = THRESHOLD) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0."""
    return F.expr(f"cast({probability} > {threshold}D AS int)")
