"""Column expressions: text cleaning, ISO dates, money and track JSON."""

from tejido.functions.catalog import (
    BODY_SCHEMA,
    DEFAULT_GENRES,
    DEFAULT_LIMIT,
    DEFAULT_MARKET,
    ITEM_SCHEMA,
    PAGE_SIZE,
    is_json_object,
    join_artist_names,
)
from tejido.functions.dates import iso_date, month_bucket, year_text
from tejido.functions.money import exact_money, money, round_half_up, safe_ratio
from tejido.functions.text import (
    DEFAULT_NULL_TOKENS,
    LATIN1_WHITESPACE,
    READER_WHITESPACE,
    drop_final_cr,
    latin1_text,
    null_if_token,
    reader_trim,
    safe_key_name,
    strip_latin1,
)

__all__ = [
    "BODY_SCHEMA",
    "DEFAULT_GENRES",
    "DEFAULT_LIMIT",
    "DEFAULT_MARKET",
    "DEFAULT_NULL_TOKENS",
    "ITEM_SCHEMA",
    "LATIN1_WHITESPACE",
    "PAGE_SIZE",
    "READER_WHITESPACE",
    "drop_final_cr",
    "exact_money",
    "is_json_object",
    "iso_date",
    "join_artist_names",
    "latin1_text",
    "money",
    "month_bucket",
    "null_if_token",
    "reader_trim",
    "round_half_up",
    "safe_key_name",
    "safe_ratio",
    "strip_latin1",
    "year_text",
]
