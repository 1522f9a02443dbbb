"""Street address patterns, and IPv6 address normalization and formatting."""

import re
from ipaddress import IPv6Address

from podsift.llm.pii.names import CAPITALIZED

# Street types are not identifying, so surrogates preserve them.
ENGLISH_STREETS = "Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|St"
FRENCH_STREETS = "allée|avenue|boulevard|chemin|impasse|quai|rue"
SPANISH_STREETS = "Avenida|Calle|Paseo|Plaza"
GERMAN_STREET_ENDINGS = "allee|gasse|strasse|straße|weg"

_NAME = rf"{CAPITALIZED}(?:[ ]{CAPITALIZED}){{0,2}}"
_PARTICLES = r"(?:(?:de|del|des|du|la|las|los)[ ]){0,2}"
_GERMAN_NAME = rf"[A-ZÄÖÜ][^\W\d_]{{2,40}}(?={GERMAN_STREET_ENDINGS})"

STREET_ADDRESS = re.compile(
    rf"""(?<![\w.,-]) (?P<street>
          [1-9][0-9]{{0,4}} [ ] {_NAME} [ ] (?:{ENGLISH_STREETS})
        | [1-9][0-9]{{0,3}} ,?[ ] (?:{FRENCH_STREETS}) [ ] {_PARTICLES} {_NAME}
        | (?:{SPANISH_STREETS}) [ ] {_PARTICLES} {_NAME} ,?[ ] [1-9][0-9]{{0,2}}
        | {_GERMAN_NAME} (?:{GERMAN_STREET_ENDINGS}) [ ] [1-9][0-9]{{0,2}}
    ) (?!\w)""",
    re.VERBOSE,
)
# Matches the house number and each word of the street name within a street address.
IDENTIFYING_PART = re.compile(
    rf"[0-9]+|{_GERMAN_NAME}|\b(?!(?:{ENGLISH_STREETS})$|^(?:{SPANISH_STREETS})){CAPITALIZED}"
)


def normalize_ipv6(mention: str) -> str | None:
    """Expand to eight lowercase groups without leading zeros. Return ``None`` if invalid, unspecified or loopback."""
    try:
        address = IPv6Address(mention)
    except ValueError:
        return None
    if address.is_unspecified or address.is_loopback:
        return None
    return ":".join(
        f"{int(address) >> shift & 0xFFFF:x}" for shift in range(112, -1, -16)
    )


def format_ipv6(normalized: str, mention: str) -> str:
    """Format a :func:`normalize_ipv6` address with the mention's zero padding and ``::`` compression."""

    def pad_groups(groups: list[str], original_groups: list[str]) -> str:
        return ":".join(
            group.zfill(len(original))
            for group, original in zip(groups, original_groups)
        )

    head, sep, tail = mention.partition("::")
    groups = normalized.split(":")
    trailing = tail.split(":") if tail else []
    return (
        pad_groups(groups, head.split(":"))
        + sep
        + pad_groups(groups[len(groups) - len(trailing) :], trailing)
    )
