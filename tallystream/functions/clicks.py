"""Column expressions for click lines: validation, typed fields, batches and labels.

A click line is ``epoch_millis area city userid adid`` with single spaces.  Fields after
the fifth are ignored.  All expressions here are built-in Spark functions, so parsing
stays inside whole-stage code generation.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and of 9999-12-31T23:59:59.999Z, the
# range of timestamps a click may carry.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

BATCH_MS = 3000


@functools.lru_cache(maxsize=1)
def decimal_digit_translation() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and the ASCII digit of the same value.

    Built from the Unicode database: a timestamp written in full-width or other
    decimal digits is still a number, as the line format allows.
    """
    source, target = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division that is exact for negative values too."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def batch_of(ts: Column, interval_ms: int = BATCH_MS) -> Column:
    """Batch number of an arrival time: floor(epoch millis / interval)."""
    return floor_div(F.unix_millis(ts), interval_ms)


def click_parts(value: Column) -> Column:
    """The first five space-separated fields plus the unsplit remainder (at most six)."""
    return F.split(value, " ", 6)


def has_five_fields(parts: Column) -> Column:
    """True when the line has at least five fields once trailing empty fields are dropped.

    The fifth field counts when it is not empty, or when the remainder after it holds a
    non-space character (then some later field is not empty).
    """
    fifth = F.get(parts, 4)
    rest = F.get(parts, 5)
    return (F.size(parts) >= 5) & (
        (fifth != "") | (rest.isNotNull() & rest.rlike("[^ ]"))
    )


def epoch_millis_field(field: Column) -> Column:
    """The field as a 64-bit integer of epoch milliseconds in years 1 to 9999, else null.

    Accepts an optional sign and decimal digits of any script; anything else (tabs,
    spaces, decimals, exponents, letters) is rejected before casting, because the cast
    alone would trim whitespace.
    """
    source, target = decimal_digit_translation()
    ascii_form = r"^[+-]?[0-9]+\z"
    # Nearly every line is plain ASCII; only other lines pay for the digit translation.
    ascii_digits = F.when(field.rlike(ascii_form), field).otherwise(
        F.translate(field, source, target)
    )
    number = ascii_digits.try_cast("long")
    valid = ascii_digits.rlike(ascii_form) & number.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
    return F.when(valid, number)


def day_label(epoch_ms: Column) -> Column:
    """``yyyy-MM-dd`` of epoch milliseconds in the session time zone (UTC for the jobs)."""
    return F.date_format(F.timestamp_millis(epoch_ms), "yyyy-MM-dd")


def minute_label(epoch_ms: Column) -> Column:
    """``HH:mm`` of epoch milliseconds in the session time zone (UTC for the jobs)."""
    return F.date_format(F.timestamp_millis(epoch_ms), "HH:mm")


def md5_bucket(text: Column, modulus: int | Column) -> Column:
    """The first 8 hex digits of MD5(text) as an unsigned integer, modulo ``modulus``.

    Depends only on the text, never on partitioning or order, so samples and random
    assignments are reproducible.
    """
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    mod = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(head, mod)
