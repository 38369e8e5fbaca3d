"""Strict parsing of strings into typed values.

Spark's casts accept padding, signs, exponents and partial dates, which would let malformed
fields through. These functions build SQL strings rather than `Column` objects because they are
applied to every field of very wide tables, where one parsed expression is much faster to build.
"""

import sys
from decimal import Decimal

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _digits_below_pattern(limit: int) -> str:
    """Build a regex for unsigned integers below `limit`: shorter, or smaller at some digit."""
    digits = str(limit)
    alternatives = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"(?:[0-9]{{1,{len(digits) - 1}}}+|0*(?:{'|'.join(alternatives)}))"


def _signed_integer_pattern(bits: int) -> str:
    limit = 2 ** (bits - 1)
    return f"(?:-?{_digits_below_pattern(limit)}|-0*{limit})"


# Regex for each type's format in the exports, including its valid range.
TYPE_PATTERNS = {
    "int": _signed_integer_pattern(32),
    "bigint": _signed_integer_pattern(64),
    "double": f"-?{_digits_below_pattern(int(Decimal(repr(sys.float_info.max))))}(?:[.][0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?",
}
NUMBER_TYPES = ("int", "bigint", "double")


def build_parse_sql(expr: str, data_type: str) -> str:
    """Build SQL that parses `expr` as `data_type`, yielding null if malformed or out of range."""
    if data_type == "string":
        return expr
    return rf"if({expr} RLIKE r'\A{TYPE_PATTERNS[data_type]}\z', try_cast({expr} AS {data_type}), NULL)"
