"""JSON expressions over landed track-search responses.

A response body is ``{"tracks": {"total": n, "items": [...]}}``. Items are kept
as JSON text so that an absent key can be told apart from an explicit null:
``from_json`` maps both to null, while ``json_object_keys`` lists only keys
that are present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tejido.functions.columns import as_col

# The part of a response body that is read; items stay JSON text.
BODY_SCHEMA = "tracks struct<total bigint, items array<string>>"

# The fields of one track item that are read; album stays JSON text so that
# its own keys can be inspected.
ITEM_SCHEMA = (
    "name string, artists array<struct<name string>>, album string, "
    "popularity bigint, duration_ms bigint"
)

# The search genres used when a caller names none.
DEFAULT_GENRES = (
    "pop", "rock", "latin", "reggaeton", "salsa", "cumbia", "vallenato",
    "hip-hop", "r-n-b", "electronic", "jazz", "classical", "country",
    "metal", "indie", "folk", "blues", "soul", "trap", "bachata",
)
DEFAULT_MARKET = "CO"
DEFAULT_LIMIT = 50
PAGE_SIZE = 10


def is_json_object(body: Column | str) -> Column:
    """True when the text parses as a JSON object, false otherwise (never null).
    Only the top-level keys are read, not the values."""
    return F.json_object_keys(as_col(body)).isNotNull()


def has_key(keys: Column, key: str) -> Column:
    """True when a ``json_object_keys`` array holds ``key``; false when the array is null."""
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


def join_artist_names(artists: Column | str) -> Column:
    """Non-null, non-empty artist names in array order joined with ``", "``;
    ``""`` when none remain or the array is absent or null."""
    names = F.filter(as_col(artists).getField("name"), lambda n: n != "")
    return F.coalesce(F.concat_ws(", ", names), F.lit(""))
