"""Column expressions shared by the operators: date texts, money, JSON envelopes and record kinds."""

from unfurl.functions.dates import date_form_class, parse_day_first
from unfurl.functions.money import to_cents, sum_cents
from unfurl.functions.records import is_active

__all__ = [
    "date_form_class", "parse_day_first",
    "to_cents", "sum_cents", "is_active",
]
