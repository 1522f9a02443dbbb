"""Safe arithmetic expressions that never raise and treat undefined results as missing."""


def finite(value: str) -> str:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def clamp(value: str, low: str, high: str) -> str:
    """Clamp the value to a range. Null values stay null, and null bounds are ignored."""
    return f"nvl2({value}, least(greatest({value}, {low}), {high}), NULL)"


def share(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
