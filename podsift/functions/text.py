"""Expressions for cleaning manually entered text."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from podsift.functions.sql import literal

# The code points with Unicode's White_Space property.
_SPACES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _SPACES))
UNKNOWN_LABEL = "Unknown"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def upper_case(text: str) -> str:
    """Convert to uppercase. ASCII text bypasses ``upper``, whose first call takes seconds to build Unicode tables."""
    ascii_upper = f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"IF(octet_length({text}) > length({text}), upper({text}), {ascii_upper})"


def replace_values(text: str, replacements: Mapping[str, str | None]) -> str:
    """Replace values that exactly match a key in ``replacements``, leaving other values unchanged."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in replacements.items()
    )
    return f"CASE {text} {cases} ELSE {text} END" if cases else text


def display_label(label: str) -> str:
    """Return the label, or ``UNKNOWN_LABEL`` if it is null."""
    return f"coalesce({label}, {literal(UNKNOWN_LABEL)})"


def extract_number(text: str) -> str:
    """Keep only ASCII digits, decimal points and minus signs, then cast to double. Return null if the cast fails.

    ``0.81 cm`` gives 0.81. Exponents and decimal commas are not supported: ``1e5`` gives 15 and ``0,98`` gives 98.
    """
    return f"try_cast(regexp_replace({text}, '[^0-9.-]+', '') AS double)"
