"""DuckDB SQL equivalents of the number, text and list functions, for the ``*_sql`` modules."""

ASCII_WHITESPACE_PATTERN = r"[\t-\r ]*"
DECIMAL_PATTERN = f"{ASCII_WHITESPACE_PATTERN}[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?{ASCII_WHITESPACE_PATTERN}"
WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"

# Missing-value markers written by spreadsheet tools and recognised by pandas.
MISSING_MARKERS = """(
    '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)"""


def parse_number(text: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or null if invalid."""
    value = f"TRY_CAST({text} AS DOUBLE)"
    is_number = f"regexp_full_match({text}, '{DECIMAL_PATTERN}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def truncate_to_int(value: str) -> str:
    """Return SQL that truncates toward zero as a double, or null on 32-bit integer overflow."""
    return f"TRY_CAST(trunc({value}) AS INTEGER)::DOUBLE"


def unknown_if_missing(packed: str) -> str:
    """Return SQL that replaces a null or '[]' list string with 'Unknown'."""
    return f"coalesce(nullif({packed}, '[]'), 'Unknown')"


def names(packed: str) -> str:
    """Return SQL that splits a slash-delimited string into its non-empty elements."""
    return f"regexp_extract_all({packed}, '[^/]+')"


def split_words(text: str) -> str:
    """Return SQL that splits text into words on whitespace."""
    return f"regexp_extract_all({text}, '[^{WHITESPACE_CHARS}]+')"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def _scaled_sum(value: str) -> str:
    return f"sum(round({value} * 1e9)::HUGEINT)"


def exact_mean(value: str) -> str:
    """Return SQL for a fixed-point mean that preserves ties for inputs with up to nine decimals."""
    return f"(({_scaled_sum(value)} * 1000000 // count(*))::DOUBLE / 1e15)"


def rounded_mean(value: str, half_even: bool = False) -> str:
    """Return SQL for the exact mean to two decimals, rounding half away from zero or to even."""
    total = _scaled_sum(value)
    divisor = "(count(*)::HUGEINT * 10000000)"
    quotient = f"abs({total}) // {divisor}"
    twice_remainder = f"2 * (abs({total}) % {divisor})"
    tie_rounds_up = f"({quotient}) % 2 = 1" if half_even else "true"
    rounds_up = f"{twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {tie_rounds_up})"
    return f"(sign({total}) * ({quotient} + ({rounds_up})::INTEGER) / 100)"
