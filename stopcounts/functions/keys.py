"""Deterministic keys: dataset IDs and release record IDs.

Both are the first 16 hexadecimal digits, upper-case, of a SHA-1 digest over
UTF-8 bytes.  A record key hashes a JSON array of its parts, so nulls and
separators inside the parts can never make two different records collide the
way a delimiter-joined string can.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_DIGITS = 16


def hex_key(text: Column) -> Column:
    """First 16 upper-case hex digits of SHA-1 over the UTF-8 bytes of ``text``."""
    return F.upper(F.substring(F.sha1(F.encode(text, "UTF-8")), 1, KEY_DIGITS))


def dataset_id(name: Column) -> Column:
    """Key of a dataset, from its name exactly as stored."""
    return hex_key(name)


def json_array(*parts: Column) -> Column:
    """Compact JSON array text of the parts, each rendered as a string or null.

    Dates render as ``YYYY-MM-DD``; strings keep non-ASCII characters literally.
    """
    return F.to_json(F.array(*[p.cast("string") for p in parts]))


def record_id(*parts: Column) -> Column:
    """Unique, repeatable key of a release record from its identifying parts."""
    return hex_key(json_array(*parts))
