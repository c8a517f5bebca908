"""Masking functions for personally identifiable information (PII).

A mask reveals just enough for staff to distinguish records, and only if some letters or digits
remain hidden. It contains no hash and does not leak the value's length, so it cannot be
reversed. Masking is deterministic; nulls and empty strings pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadledger.functions.basics import ColumnOrName, as_column

MASK_PLACEHOLDER = "***"

# \X matches one grapheme cluster, which may span several code points: a decomposed
# Hangul syllable, a letter with combining accents, or an emoji sequence.
_ALPHANUMERIC = r"[\p{L}\p{Nd}]"
_INITIAL = rf"(?s)^((?={_ALPHANUMERIC})\X)(?=.*{_ALPHANUMERIC})"
_LAST_FOUR = rf"(?s)^(?>\X*?(?={_ALPHANUMERIC})\X){{3}}.*([0-9A-Za-z]{{4}})\s*\z"
_MAIL_DOMAIN = rf"^(?>[^@]*?{_ALPHANUMERIC})[^@]*(@[0-9A-Za-z.-]+)\z"


def _mask(value: Column, *parts: Column) -> Column:
    return F.when(value == "", value).otherwise(F.concat(*parts))


def mask_name(name: ColumnOrName) -> Column:
    """Mask all but the first character, or the whole name if no letter or digit follows it."""
    name = as_column(name)
    return _mask(name, F.regexp_extract(name, _INITIAL, 1), F.lit(MASK_PLACEHOLDER))


def mask_number(number: ColumnOrName) -> Column:
    """Show the last four characters of a phone, plate or VIN, if three or more stay hidden."""
    number = as_column(number)
    return _mask(
        number, F.lit(MASK_PLACEHOLDER), F.regexp_extract(number, _LAST_FOUR, 1)
    )


def mask_email(address: ColumnOrName) -> Column:
    """Mask the local part like a name; keep the domain if the local part has a letter or digit."""
    address = as_column(address)
    initial = F.regexp_extract(F.substring_index(address, "@", 1), _INITIAL, 1)
    return _mask(
        address,
        initial,
        F.lit(MASK_PLACEHOLDER),
        F.regexp_extract(address, _MAIL_DOMAIN, 1),
    )


MASKS = {"name": mask_name, "number": mask_number, "email": mask_email}
