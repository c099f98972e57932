"""Column expressions that normalise names and parse numbers from strings. Arguments are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a decimal number with an optional sign, decimal point and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Matches an RPKM column name and captures the sample id.
RPKM_COLUMN_PATTERN = r"COHORT-[0-9][0-9]-(...*)-[0-9][0-9]A-[0-9][0-9]R"


def is_finite(value: str) -> Column:
    """Return false for NaN and infinities. Uses a range predicate so it can be pushed down to a Parquet scan."""
    return F.expr(f"{value} > double('-inf') AND {value} < double('inf')")


def finite_or_null(value: str) -> Column:
    """Return the value if it is finite, else null."""
    return F.expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")


def non_negative_or_null(value: str) -> Column:
    """Return the value if it is finite and non-negative, else null."""
    return F.expr(
        f"CASE WHEN {value} >= 0 AND {value} < double('inf') THEN {value} END"
    )


def parse_decimal_sql(field: str) -> str:
    """Build SQL that parses a field as a finite double. Invalid values such as 'NA', '1,5' and ' 1' become null."""
    cast_sql = f"try_cast({field} AS double)"
    return rf"CASE WHEN {field} RLIKE r'\A{DECIMAL_PATTERN}\z' AND abs({cast_sql}) < double('inf') THEN {cast_sql} END"


def parse_number_list(field: str) -> Column:
    """Parse a stringified list such as ``[0. 1, 2e-3]``. Return null if it is empty or has non-numeric items."""
    stripped_sql = rf"replace(replace(replace(replace({field}, '['), ']'), ','), '\n')"
    numbers_pattern = rf"\A *+(?:{DECIMAL_PATTERN}(?: ++|\z))++\z"
    array_sql = f"cast(array_remove(split({stripped_sql}, ' '), '') AS array<double>)"
    return F.expr(
        f"CASE WHEN {stripped_sql} RLIKE r'{numbers_pattern}' THEN {array_sql} END"
    )


def parse_name_list(field: str) -> Column:
    """Extract the single-quoted items before the first closing bracket of a stringified list."""
    return F.regexp_extract_all(F.substring_index(field, "]", 1), F.lit("'([^']*)'"), 1)


def extract_drug_name(inhibitor: str) -> Column:
    """Extract the drug name, which is the inhibitor name up to its first space."""
    return F.substring_index(inhibitor, " ", 1)


def to_design_sample_id(lab_id: str) -> Column:
    """Convert a lab id to the sample id format of design tables: prefix it with X and replace each dash with X."""
    return F.expr(f"concat('X', replace({lab_id}, '-', 'X'))")
