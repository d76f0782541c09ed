"""Payload digests in the format used by web archives."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsift.functions.base import column_function

# Translation table from the base-32 digits that `conv` outputs to the RFC 4648 alphabet.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@column_function
def sha1_base32(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest, converted in 40-bit chunks (10 hex digits to 8 Base32 digits)."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(base32_chunks, ""), _CONV_DIGITS, _BASE32_DIGITS)
