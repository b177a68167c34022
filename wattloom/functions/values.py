"""SQL expression builders for missing values and strict number and date parsing.

Spark's built-in casts are too lenient for raw market data: they parse the plant code '104F' as a
double and '2010' as a date, and NaN propagates through sums.
"""

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def present(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def or_zero(value: str) -> str:
    """Replace null and NaN with 0."""
    return f"nanvl(coalesce({value}, 0D), 0D)"


def decimal_value(text: str) -> str:
    """Parse a decimal string as a double; null for any other string."""
    return rf"CASE WHEN {text} RLIKE r'\A(?>{DECIMAL_PATTERN})\z' THEN CAST({text} AS double) END"


def to_exact_int(number: str) -> str:
    """Cast a double to an int; null if it has a fractional part or overflows."""
    return f"CASE WHEN {number} = rint({number}) THEN try_cast({number} AS int) END"


def parse_iso_date(text: str) -> str:
    """Parse a yyyy-MM-dd string as a date; null for any other string."""
    return rf"CASE WHEN {text} RLIKE r'\A{ISO_DATE_PATTERN}\z' THEN try_cast({text} AS date) END"


def format_iso_date(date: str) -> str:
    """Format a date as yyyy-MM-dd without any time zone conversion."""
    return f"CAST({date} AS string)"


def start_of_day(date: str) -> str:
    """Convert a date to a midnight timestamp without a time zone."""
    return f"CAST({date} AS timestamp_ntz)"


def start_of_month(date_or_timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({date_or_timestamp} AS date), 'month')"


def to_period_key(date: str, period: str) -> str:
    """Truncate a date to its 'month', 'week' or 'day' as a yyyyMMdd integer; 0 for null."""
    if period not in ("month", "week", "day"):
        raise ValueError(f"a period is 'month', 'week' or 'day', not {period!r}")
    start = date if period == "day" else f"trunc({date}, '{period}')"
    return f"coalesce(year({start}) * 10000 + month({start}) * 100 + day({start}), 0)"


def format_decimal(number: str, places: int) -> str:
    """Format a number with fixed decimal places and no thousands separator; null stays null."""
    return f"CASE WHEN {number} IS NOT NULL THEN format_string('%.{places}f', {number}) END"
