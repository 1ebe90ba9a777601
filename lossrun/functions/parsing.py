"""Parsers for manually entered values. Malformed input returns null instead of raising an error.

The parsers take and return Spark SQL expression strings. They are applied to dozens of columns at
once, and building a nested ``Column`` would cost one JVM call per subexpression.
"""

from collections.abc import Iterable, Mapping

# Values treated as null on an exact match, before trimming.
MISSING_TOKENS = ("", "N/A", "NA", "NULL", "null", "NaN", "nan", "None")
# Values treated as null after trimming.
PLACEHOLDERS = ("", "nan", "None", "Unknown")

INTEGER_PATTERN = r"\A[+-]?\d+\z"
NUMERAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Accepted date formats: yyyy-M-d, yyyy-MM-dd HH:mm:ss and M/d/yyyy. Year 0 is rejected.
_YEAR_FIRST = (
    r"\A(?!0000)\d{4}-(\d\d?-\d\d?|\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\z"
)
_MONTH_FIRST = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"

# With (?U), \s matches every character that has Unicode's White_Space property.
_PADDING = r"(?U)\A\s+|(?<!\s)\s++\z"


def quote_literals(*values: str) -> str:
    """Format values as comma-separated, escaped SQL string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def missing_to_null(expr: str, null_values: Iterable[str] = MISSING_TOKENS) -> str:
    """Replace any of ``null_values`` with null, leaving other values unchanged."""
    return f"if({expr} IN ({quote_literals(*null_values)}), NULL, {expr})"


def trim(expr: str) -> str:
    """Strip all Unicode whitespace from both ends; Spark's built-in ``trim`` strips only spaces.

    Nearly all values start and end with a visible ASCII character, so a fast path skips the regex.
    """
    is_trimmed = "text BETWEEN '!' AND '~' AND substring(binary(text), -1) BETWEEN X'21' AND X'7E'"
    return _bind_text(
        expr, f"if({is_trimmed}, text, regexp_replace(text, r'{_PADDING}', ''))"
    )


def clean_text(expr: str) -> str:
    """Trim whitespace and convert missing-value tokens and placeholders to null."""
    return _bind_text(
        trim(missing_to_null(expr)), missing_to_null("text", PLACEHOLDERS)
    )


def parse_number(expr: str, data_type: str = "double") -> str:
    """Trim and parse a numeric string. ``NaN``, ``inf`` and ``1d`` return null."""
    cast_expr = f"try_cast(text AS {data_type})"
    if data_type != "double":
        # An exact cast computes 10^exponent however large it is, so check the magnitude first.
        cast_expr = f"""CASE
            WHEN abs(try_cast(text AS double)) < 1e-40 THEN cast(0 AS {data_type})
            WHEN abs(try_cast(text AS double)) < 1e40 THEN {cast_expr}
        END"""
    return _bind_text(
        trim(expr), f"if(text RLIKE r'{NUMERAL_PATTERN}', {cast_expr}, NULL)"
    )


def parse_currency(expr: str, data_type: str = "decimal(18,4)") -> str:
    """Parse an amount, ignoring dollar signs and commas. Decimals are rounded half up."""
    return parse_number(f"replace(replace({expr}, '$'), ',')", data_type)


def parse_date(expr: str) -> str:
    """Trim and parse a date in one of the accepted formats. Invalid dates return null."""
    year_first = f"""CASE
        WHEN text RLIKE r'{_YEAR_FIRST}' THEN text
        WHEN text RLIKE r'{_MONTH_FIRST}' THEN regexp_replace(text, r'{_MONTH_FIRST}', '$3-$1-$2')
    END"""
    return f"try_cast({_bind_text(trim(expr), year_first)} AS date)"


def recode(
    expr: str, aliases_by_label: Mapping[str, Iterable[str]], default: str
) -> str:
    """Map the trimmed value to its canonical label, or to ``default`` if no alias matches."""
    cases = " ".join(
        f"WHEN text IN ({quote_literals(*aliases)}) THEN {quote_literals(label)}"
        for label, aliases in aliases_by_label.items()
    )
    return _bind_text(trim(expr), f"CASE {cases} ELSE {quote_literals(default)} END")


def _bind_text(expr: str, body: str) -> str:
    """Bind ``expr`` to the variable ``text`` in ``body``, so that it is evaluated only once.

    The lambda also stops Spark's codegen from compiling the parsers of all columns into one method.
    That method would be too large for the JVM to optimise, and would run at half the speed.
    """
    return f"transform(array({expr}), text -> {body})[0]"
