"""Column expressions used across the jobs; all are built-in Spark functions."""

from cohortlift.functions.channels import alias_network, normalize_channel
from cohortlift.functions.curves import equation_text, format_decimal, gompertz_value
from cohortlift.functions.numeric import dollars, percent, round_half_even, safe_divide
from cohortlift.functions.segments import segment_label

__all__ = [
    "alias_network",
    "dollars",
    "percent",
    "equation_text",
    "format_decimal",
    "gompertz_value",
    "normalize_channel",
    "round_half_even",
    "safe_divide",
    "segment_label",
]
