"""String cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACES = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def trim_spaces(column: str) -> Column:
    """Trim leading and trailing Unicode space separators."""
    return expr(_trim_sql(column))


def trimmed_or_null(column: str) -> Column:
    """Trim a string, returning null if the result is empty."""
    return expr(trimmed_or_null_sql(column))


def trimmed_or_null_sql(column: str) -> str:
    """Build the SQL expression for `trimmed_or_null`."""
    return f"nullif({_trim_sql(column)}, '')"


def without_carriage_return(line: str) -> Column:
    """Strip the trailing CR left when a CRLF-terminated line is split on LF."""
    return expr(
        rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def decode_file_uri(uri: str) -> Column:
    """Percent-decode a file URI, preserving plus signs."""
    return expr(f"url_decode(replace({uri}, '+', '%2B'))")


def _trim_sql(column: str) -> str:
    # Fast path: ASCII's only space separator is U+0020, which `trim` removes several times faster.
    is_ascii = f"length({column}) = octet_length({column})"
    return f"IF({is_ascii}, trim({column}), btrim({column}, '{SPACES}'))"
