"""Column expressions: strict casts, day counts, address cleanup, exact rounding."""

from souk.functions.columns import (
    clean_city,
    clean_state,
    clean_zip,
    haversine_km,
    map_address,
    month_key,
    padded_name,
    percent,
    round_div,
    run_instant,
    run_local,
    strict_decimal,
    strict_int,
    strict_timestamp,
    whole_days,
)

__all__ = [
    "clean_city", "clean_state", "clean_zip", "haversine_km", "map_address",
    "month_key", "padded_name", "percent", "round_div", "run_instant",
    "run_local", "strict_decimal", "strict_int", "strict_timestamp", "whole_days",
]
