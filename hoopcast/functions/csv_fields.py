"""Column expressions for parsing raw CSV lines into fields.

`from_csv` silently pads short lines, closes unterminated quotes, and accepts signs and non-ASCII
digits in numbers. Input with these errors must be rejected, so lines are parsed with regexes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

# Strings that represent a missing value.
NULL_TOKENS = ["", "NA", "nan"]

# Matches a double-quoted field, or one that doesn't start with a quote. Possessive quantifiers
# prevent backtracking, so matching takes linear time on very long lines.
STRICT_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'
# Same as above, but allows spaces around the quotes.
PADDED_FIELD_PATTERN = r' *+"[^"]*+(?:""[^"]*+)*+" *+|(?! *")[^,]*+'


def split_fields(line: Column, field: str = PADDED_FIELD_PATTERN) -> Column:
    """Split a line into raw fields. Return null if the line is null or has malformed quoting."""
    terminated_line = concat(regexp_replace(line, r"\r\z", ""), lit(","))
    return when(
        terminated_line.rlike(rf"\A(?:(?:{field}),)++\z"),
        regexp_extract_all(terminated_line, lit(f"({field}),"), 1),
    )


def field_text(field: Column) -> Column:
    """Unquote and trim a field, converting `NULL_TOKENS` to null."""
    text = trim(_unquote(trim(field)))
    return when(~text.isin(NULL_TOKENS), text)


def parse_untrimmed_field(field: Column) -> Column:
    """Unquote a field without trimming it, converting `NULL_TOKENS` to null."""
    text = _unquote(field)
    return when(~text.isin(NULL_TOKENS), text)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
