"""Column expressions shared by the operators.

Each helper returns a ``pyspark.sql.Column`` built from built-in functions, so
it stays inside whole-stage code generation.
"""

from cropflow.functions.expressions import (
    as_double,
    col_of,
    guarded_ratio,
    interaction,
    is_present,
    nan_to_null,
    parse_flag,
    round2,
    row_average,
    text_flag_true_false,
)

__all__ = [
    "as_double",
    "col_of",
    "guarded_ratio",
    "interaction",
    "is_present",
    "nan_to_null",
    "parse_flag",
    "round2",
    "row_average",
    "text_flag_true_false",
]
