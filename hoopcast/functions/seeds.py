"""Parsing of seed codes: a region letter, a two-digit seed, and `a` or `b` for play-in teams."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring

from hoopcast.functions.common import parse_unsigned_int

SEED_CODE_PATTERN = r"\A[WXYZ][0-9]{2}[ab]?\z"


def seed_number(code: Column | str) -> Column:
    """Parse the second and third characters as an integer: 16 for `X16a`, 10 for `W101`."""
    return parse_unsigned_int(substring(code, 2, 2), "int")


def first_number(code: Column | str) -> Column:
    """Extract the first integer at any position: 16 for `X16a`, 101 for `W101`."""
    return regexp_extract(code, "[0-9]+", 0).try_cast("int")
