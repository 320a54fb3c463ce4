"""Column expressions: calendar parts, names, id guards and exact money arithmetic."""

from lodestar.functions.columns import (
    date_key,
    date_key_of,
    div_round_half_away,
    elapsed_days,
    falsy_to_null,
    from_units,
    full_name,
    id_or_null,
    iso_day_of_week,
    line_subtotal,
    money_times_qty,
    ratio_round4,
    to_units,
)

__all__ = [
    "date_key",
    "date_key_of",
    "div_round_half_away",
    "elapsed_days",
    "falsy_to_null",
    "from_units",
    "full_name",
    "id_or_null",
    "iso_day_of_week",
    "line_subtotal",
    "money_times_qty",
    "ratio_round4",
    "to_units",
]
