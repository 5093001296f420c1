"""Column expressions shared by all operators."""

from revloom.functions.parse import (
    parse_amount,
    parse_flag,
    parse_optional_number,
    parse_time,
    parse_tristate_flag,
    currency_code,
)
from revloom.functions.numeric import (
    merged_money,
    money_parts,
    money_sum,
    money_total,
    round_half_even,
    ratio_percent,
    elapsed_days,
    floor_days,
)

__all__ = [
    "parse_amount",
    "parse_flag",
    "parse_optional_number",
    "parse_time",
    "parse_tristate_flag",
    "currency_code",
    "merged_money",
    "money_parts",
    "money_sum",
    "money_total",
    "round_half_even",
    "ratio_percent",
    "elapsed_days",
    "floor_days",
]
