"""String cleaning and concatenation helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnull, lit, nullif, regexp_replace

# Unicode whitespace, plus the zero-width no-break space (BOM) found in spreadsheet exports.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\uFEFF]"
# The lookbehind keeps matching linear-time on text with long runs of internal whitespace.
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes plain spaces only."""
    return regexp_replace(text, _TRIM_PATTERN, "")


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null or empty."""
    return isnull(null_if_empty(text))


def concat_non_empty(separator: str, *parts: Column | str) -> Column:
    """Concatenate ``parts`` with ``separator``, skipping null and empty values."""
    return concat_ws(separator, *map(null_if_empty, parts))
