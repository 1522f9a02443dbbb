"""Detect PII and credentials in a text using regular expressions, checksums and a list of given names."""

import re
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

from podsift.llm.pii.addresses import STREET_ADDRESS, normalize_ipv6
from podsift.llm.pii.names import CAPITALIZED, GENDER_OF_GIVEN_NAME, TITLES

# Entity kinds identified by their alphanumeric characters; spaces and other separators are only formatting.
SEPARATED_KINDS = ("card", "iban", "mac", "phone", "ssn")
MAX_SURNAMES = 2

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9A-Fa-f]"
_PII_PATTERN = re.compile(
    rf"""
      (?<![\w.%+-]) (?P<email> [\w.%+-]{{1,64}} @ (?:[\w-]{{1,63}}\.){{1,8}} [^\W\d_]{{2,24}} )
    | (?a: (?<![A-Za-z0-9]) (?:
          (?: AKIA | ASIA ) (?P<key_id> [A-Z0-9]{{16}} ) (?![A-Za-z0-9])
        | (?: gh[oprsu]_ | sk- | sk_live_ | xox[abps]- ) (?P<api_key> [\w-]{{20,}} )
        | eyJ (?P<jwt> [\w-]{{8,2048}}+ \. [\w-]{{8,}}+ \. [\w-]{{8,}} )
        | (?i: api_?key | passw(?:or)?d | secret | token ) ["']? (?: \ ?=\ ? | :\ ?(?=["']|\S{{0,64}}\d) ) ["']?
          (?P<secret> [^\s"']{{5,}}\w )
        | (?P<iban> [A-Z]{{2}}\d\d (?:\ ?[A-Z0-9]{{4}}){{2,7}} (?:\ ?\d{{1,3}})? ) (?!\w)
        | (?<!\d\.) (?P<ipv4> (?:{_OCTET}\.){{3}} {_OCTET} ) (?!\.?\d)
        | (?P<ipv6> (?:{_HEX}{{1,4}}:){{7}} {_HEX}{{1,4}}
            | (?: [23]{_HEX} | [Ff][C-Ec-e] ) {_HEX}{{2}} (?: ::?{_HEX}{{1,4}} ){{1,6}} ) (?![\w:])
        | (?<!{_HEX}{_HEX}-) (?P<mac> (?: (?:{_HEX}{{2}}:){{5}} | (?:{_HEX}{{2}}-){{5}} ) {_HEX}{{2}} ) (?![:-]?\w)
        | (?P<card> [2-6]\d{{3}} (?: \d{{9,15}} | (?:[ -]\d{{4}}){{3}} | [ -]\d{{6}}[ -]\d{{5}} ) ) (?!\d)
        | (?P<ssn> \d{{3}}-\d\d-\d{{4}} ) (?!\d)
        | (?: \+\d{{1,3}}[ .-] | \+\d | (?= \(\d{{3}}\)\ ?\d{{3}}[ .-]\d{{4}} | \d{{3}}[.-]\d{{3}}[.-]\d{{4}} ) )
          (?P<phone> \(?\d{{3}}\)? [ .-]? \d{{3}} [ .-]? \d{{4}} | \(?\d (?:[ .)-]{{0,2}}\d){{6,11}} ) (?!\d)
    ) )
    """,
    re.VERBOSE,
)
# Every format contains one of these characters, so lines without any can be skipped.
_CANDIDATE_CHAR_PATTERN = re.compile(r"[0-9@=:_-]")
_KEY_PREFIXES = ("AKIA", "ASIA")

_CAPITALIZED_RUN = re.compile(rf"{CAPITALIZED}(?:\.? {CAPITALIZED})+")
_LETTERS = re.compile(r"[^\W\d_]+")
_TITLES = frozenset(TITLES.lower().split())


class Mention(NamedTuple):
    """An entity occurrence spanning ``start`` to ``end`` (exclusive), with its canonical ``value``."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return non-overlapping mentions in text order, resolving overlaps by earliest start, then longest span."""
    mentions, last_end = [], 0
    for mention in sorted(
        [*_find_pattern_mentions(text), *_find_name_mentions(text)],
        key=lambda m: (m.start, -m.end),
    ):
        if mention.start >= last_end:
            mentions.append(mention)
            last_end = mention.end
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for start, end in _find_candidate_lines(text):
        for match in chain(
            _PII_PATTERN.finditer(text, start, end),
            STREET_ADDRESS.finditer(text, start, end),
        ):
            kind = match.lastgroup
            if value := _canonicalize(kind, match[kind]):
                yield Mention(*match.span(kind), kind, value)


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical value shared by all mentions of an entity, or ``None`` if validation fails."""
    value = (
        "".join(filter(str.isalnum, raw_value))
        if kind in SEPARATED_KINDS
        else raw_value
    )
    if (
        kind == "card"
        and luhn_remainder(value) != 0
        or kind == "iban"
        and iban_remainder(value) != 1
    ):
        return None
    if kind == "ipv6":
        return normalize_ipv6(value)
    return value.lower() if kind in ("email", "mac") else value


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    if any(prefix in text for prefix in _KEY_PREFIXES):
        yield 0, len(text)
        return
    end = 0
    while match := _CANDIDATE_CHAR_PATTERN.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect names introduced by a known given name or title, then yield each capitalized occurrence of their parts."""
    kind_by_name = {}
    for run in _CAPITALIZED_RUN.findall(text):
        n_expected = 0
        for word, next_word in pairwise(run.lower().split()):
            name = next_word.rstrip(".")
            if word in GENDER_OF_GIVEN_NAME or word.rstrip(".") in _TITLES:
                n_expected = MAX_SURNAMES
            elif word.endswith("."):
                n_expected = 0
            if n_expected and name not in _TITLES:
                kind_by_name[name] = (
                    "given_name" if name in GENDER_OF_GIVEN_NAME else "surname"
                )
                n_expected -= 1
                if word in GENDER_OF_GIVEN_NAME:
                    kind_by_name[word] = "given_name"
    for match in _LETTERS.finditer(text) if kind_by_name else ():
        if match[0][0].isupper() and (name := match[0].lower()) in kind_by_name:
            yield Mention(*match.span(), kind_by_name[name], name)
