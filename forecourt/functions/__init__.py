"""Column expressions used across operators.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from forecourt.functions.calendar import (
    date_parts, day_window, demand_factor, is_weekend, ntz, season_term,
)
from forecourt.functions.draws import pick, uniform, uniform_int
from forecourt.functions.text import clean_code, strip_spaces
from forecourt.functions.tiers import revenue_tier

__all__ = [
    "clean_code", "date_parts", "day_window", "demand_factor", "is_weekend",
    "ntz", "pick", "revenue_tier", "season_term", "strip_spaces", "uniform", "uniform_int",
]
