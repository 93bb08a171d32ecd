"""SQL expressions for cleaning and parsing manually entered text cells."""

from dayzero.functions.expressions import Sql

# The characters that have the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Sql) -> Sql:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only plain spaces."""
    return f"btrim({text}, '{WHITE_SPACE}')"


def non_blank(text: Sql) -> Sql:
    """Return the trimmed text, or null if it is blank."""
    return f"nullif({trim_whitespace(text)}, '')"


def leading_integer(text: Sql) -> Sql:
    """Parse the leading integer, returning null if it is missing or overflows BIGINT."""
    return f"try_cast(regexp_substr({text}, '^[+-]?[0-9]+') AS BIGINT)"


def whole_amount(cell: Sql) -> Sql:
    """Parse an amount, truncated to an integer: '$1,234.56' is 1234 and invalid input is 0."""
    cleaned = trim_whitespace(f"translate({cell}, '$,', '')")
    return f"coalesce({leading_integer(cleaned)}, 0)"


def decimal_amount(cell: Sql) -> Sql:
    """Parse an amount as a double: '9 200.5 MXN' is 9200.5 and invalid input is 0."""
    cleaned = f"translate({cell}, '$,{WHITE_SPACE}', '')"
    number = f"regexp_substr({cleaned}, '^[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)')"
    return f"coalesce(try_cast({number} AS DOUBLE), 0)"


def iso_date(text: Sql) -> Sql:
    """Parse a strict yyyy-MM-dd date, returning null for invalid input, including year 0000."""
    is_well_formed = (
        f"length({text}) = 10 AND {text} RLIKE '^(?!0000)[0-9]{{4}}(-[0-9]{{2}}){{2}}'"
    )
    return f"IF({is_well_formed}, try_cast({text} AS DATE), NULL)"


def csv_fields(line: Sql) -> Sql:
    """Split a CSV line into trimmed fields. Every double quote toggles quoting and is dropped.

    Spark's CSV reader honours a quote only at the start of a field, but planners put them
    anywhere. Splitting on quotes leaves the unquoted segments at even indexes. The split removes
    every quote, so the quote character can safely replace the delimiting commas.
    """
    segments = f"""split({line}, '"')"""
    delimited = (
        f"""transform({segments}, (s, i) -> IF(i % 2 = 0, replace(s, ',', '"'), s))"""
    )
    return f"""transform(split(array_join({delimited}, ''), '"'), f -> {trim_whitespace("f")})"""
