"""DuckDB expression builders shared across domains. Each takes and returns a SQL string."""


def finite_or_null(expr: str) -> str:
    """Return a double unchanged, or null if it is NaN or infinite."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def is_decimal_number(expr: str) -> str:
    """Check whether a string is a decimal number, ignoring leading and trailing spaces."""
    return rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def decimal_number(expr: str) -> str:
    """Parse a string as a finite double, returning null on failure."""
    return f"CASE WHEN {is_decimal_number(expr)} THEN {finite_or_null(f'try_cast({expr} AS DOUBLE)')} END"


def exact_bigint(expr: str) -> str:
    """Cast a double to bigint, returning null if it has a fractional part or is out of range."""
    return f"CASE WHEN {expr} = floor({expr}) THEN try_cast({expr} AS BIGINT) END"


def whole_number(expr: str) -> str:
    """Parse a string as a bigint, returning null unless it is a whole number."""
    return exact_bigint(decimal_number(expr))


def remove_whitespace(expr: str) -> str:
    """Remove all Unicode whitespace from a string."""
    return rf"regexp_replace({expr}, '[\p{{Z}}\t-\r\x{{85}}]', '', 'g')"


def json_number(expr: str) -> str:
    """Cast a JSON number to double, returning null for other JSON types."""
    is_number = f"json_type({expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN ({expr})::DOUBLE END"


def json_or_null(expr: str) -> str:
    """Parse a string as JSON, returning null if it is malformed."""
    return f"try_cast({expr} AS JSON)"


def json_elements(expr: str) -> str:
    """Return the elements of a JSON array as a list, or null for other JSON types."""
    return (
        f"CASE WHEN json_type({expr}) = 'ARRAY' THEN json_extract({expr}, '$[*]') END"
    )


def json_objects(expr: str) -> str:
    """Return the objects in a JSON array as a list, or null if the value is not an array."""
    return (
        f"list_filter({json_elements(expr)}, lambda item: json_type(item) = 'OBJECT')"
    )
