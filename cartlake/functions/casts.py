"""SQL expressions that safely cast source strings. Invalid values become null instead of failing.

Spark's built-in casts accept formats that are invalid in the sources (`1d`, `NaN`, `0x1p3`, a
bare year), so source strings are validated against a regex first.
"""

_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d(?:\.\d++)?"
_UTC_OFFSET = r"Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?"

NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
TIMESTAMP_PATTERN = rf"^ *+{_DATE}(?:[ T]{_TIME_OF_DAY}(?:{_UTC_OFFSET})?)? *+\z"
DATE_PATTERN = rf"^{_DATE}\z"


def _matches(column: str, pattern: str) -> str:
    return f"`{column}` RLIKE r'{pattern}'"


def as_number(column: str) -> str:
    """Cast a decimal string with optional sign, decimal point and exponent to a finite double."""
    value = f"try_cast(`{column}` AS DOUBLE)"
    is_valid = (
        f"{_matches(column, NUMBER_PATTERN)} AND abs({value}) < double('Infinity')"
    )
    return f"CASE WHEN {is_valid} THEN {value} END"


def as_whole(column: str) -> str:
    """Cast a numeric string to the nearest 32-bit integer, rounding half away from zero."""
    # Most values are a single digit, which parses several times faster without regex or rounding.
    is_digit = (
        f"octet_length(`{column}`) = 1 AND `{column}` >= '0' AND `{column}` <= '9'"
    )
    rounded = f"try_cast(round(try_cast(`{column}` AS DOUBLE)) AS INT)"
    return f"""CASE WHEN {is_digit} THEN try_cast(`{column}` AS INT)
                    WHEN {_matches(column, NUMBER_PATTERN)} THEN {rounded} END"""


def as_stamp(column: str) -> str:
    """Cast a trusted ISO ingestion timestamp without validation, dropping its UTC offset."""
    # The cast drops any offset, but stripping the usual `+00:00` is faster than parsing it.
    return f"try_cast(substring_index(`{column}`, '+', 1) AS TIMESTAMP_NTZ)"


def as_time(column: str) -> str:
    """Cast a valid date with an optional time of day to TIMESTAMP_NTZ, dropping any UTC offset."""
    value = f"try_cast(`{column}` AS TIMESTAMP_NTZ)"
    return f"CASE WHEN {_matches(column, TIMESTAMP_PATTERN)} THEN {value} END"


def as_day(column: str) -> str:
    """Cast a valid date in strict `yyyy-MM-dd` format, as used in daily folder names."""
    return f"CASE WHEN {_matches(column, DATE_PATTERN)} THEN try_cast(`{column}` AS DATE) END"
