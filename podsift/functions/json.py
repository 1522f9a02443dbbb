"""Expressions for strict JSON parsing that preserve the original formatting of numbers.

On its own, ``from_json`` ignores trailing content after the first value and reformats numbers in values returned as
strings (``1e-05`` becomes ``1.0E-5``). Numbers are therefore quoted before parsing, and a trailing sentinel verifies
that the entire input was consumed.
"""

from podsift.functions.sql import literal

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:Infinity|(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"0-9I-]++|{_STRING})*+)({_NUMBER})(?!\s*:)'
_TAG = "\N{OBJECT REPLACEMENT CHARACTER}"
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def quote_numbers(text: str, prefix: str = "") -> str:
    """Convert every numeric literal in the JSON text to a string, preserving its formatting."""
    return (
        f"""regexp_replace({text}, {literal(_UP_TO_NEXT_NUMBER)}, '$1"{prefix}$2"')"""
    )


def parse_json_object(text: str) -> str:
    """Parse a JSON object into a map of keys to JSON values. Return null unless the text is exactly one object.

    An unquoted ``Infinity`` is accepted and converted to null. For duplicate keys, the last value is kept.
    """
    wrapped = f"""concat('[', {quote_numbers(text, _TAG)}, ', {{"{_TAG}": null}}]')"""
    parsed = f"from_json({wrapped}, 'array<map<string, string>>', {_STRICT})"
    is_last = "NOT array_contains(slice(map_keys(parts[0]), index + 2, size(parts[0])), member.key)"
    members = (
        f"map_from_entries(filter(map_entries(parts[0]), (member, index) -> {is_last}))"
    )
    untagged = f"""regexp_replace(regexp_replace(tagged, '"{_TAG}-?Infinity"', 'null'), '"{_TAG}([^"]*)"', '$1')"""
    is_single_object = f"size(parts) = 2 AND map_contains_key(get(parts, 1), '{_TAG}')"
    result = f"IF({is_single_object}, transform_values({members}, (name, tagged) -> {untagged}), NULL)"
    return f"transform(array({parsed}), parts -> {result})[0]"
