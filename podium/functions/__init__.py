"""Column expressions shared by the operators."""

from podium.functions.expressions import (
    bmi,
    is_missing,
    nan_to_null,
    round_half_even,
    row_total,
)
