"""Generate surrogates that preserve kind, gender, script and format, and are unpredictable without the key."""

import hmac
import string
from random import Random

from podsift.llm.pii.addresses import IDENTIFYING_PART, format_ipv6
from podsift.llm.pii.detection import SEPARATED_KINDS, iban_remainder, luhn_remainder
from podsift.llm.pii.names import (
    GENDER_OF_GIVEN_NAME,
    NEUTRAL,
    Script,
    gender_of_surname,
    detect_script,
)

# Domains reserved for documentation, so a surrogate never points to a real mailbox.
MAIL_DOMAINS = ("example.com", "example.net", "example.org")
# After this many attempts, assume values in the original format are exhausted and allow longer surrogates.
STRICT_ATTEMPTS = 8


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic surrogate in canonical form. Each ``attempt`` samples a new candidate."""
    rng = Random(hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256"))
    extra_len = (attempt // STRICT_ATTEMPTS).bit_length()
    match kind:
        case "given_name":
            script = detect_script(value)
            gender = GENDER_OF_GIVEN_NAME.get(value, NEUTRAL)
            if extra_len or gender not in script.given_names:
                return _generate_name(
                    rng, script, script.given_endings[gender], max(extra_len, 1)
                )
            return rng.choice(script.given_names[gender].split())
        case "surname":
            script = detect_script(value)
            return _generate_name(
                rng,
                script,
                script.surname_endings[gender_of_surname(value)],
                2 + extra_len,
            )
        case "email":
            mailbox, _, domain = value.rpartition("@")
            hosts = [
                _randomize_characters(rng, host) for host in domain.split(".")[:-2]
            ]
            return (
                _randomize_characters(rng, mailbox + "0" * extra_len)
                + "@"
                + ".".join([*hosts, rng.choice(MAIL_DOMAINS)])
            )
        case "card":
            payload = value[0] + _randomize_characters(rng, value[1:-1])
            return payload + str(-luhn_remainder(payload + "0") % 10)
        case "iban":
            country = value[:2]
            account = _randomize_characters(rng, value[4:])
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "phone":
            return (
                "0" if value[0] == "0" else rng.choice("23456789")
            ) + _randomize_characters(rng, value[1:])
        case "ssn":
            return f"{rng.randint(1, 665):03}{rng.randint(1, 99):02}{rng.randint(1, 9999):04}"
        case "ipv4":
            bounds_by_width = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
            ranges = (
                (1, 254) if extra_len else bounds_by_width[len(octet)]
                for octet in value.split(".")
            )
            return ".".join(str(rng.randint(*bounds)) for bounds in ranges)
        case "ipv6":
            # Preserve zero groups, which a mention may omit, and the leading digits, which determine the scope.
            first, *groups = value.split(":")
            rest = (
                (
                    group
                    if group == "0"
                    else _hex_group(rng, 4 if extra_len else len(group))
                )
                for group in groups
            )
            return ":".join(
                [
                    (
                        first[:2] + _hexadecimal(rng, 2)
                        if len(first) == 4
                        else _hex_group(rng, 3)
                    ),
                    *rest,
                ]
            )
        case "mac":
            return _hexadecimal(rng, len(value))
        case "street":
            return IDENTIFYING_PART.sub(
                lambda part: _generate_address_part(rng, part[0], 1 + extra_len), value
            )
        case "secret" if (
            set(value) <= set(string.hexdigits.lower()) and not value.isdigit()
        ):
            return _hexadecimal(rng, len(value) + extra_len)
        case _:
            return _randomize_characters(rng, value + "0" * extra_len)


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format a surrogate to match the mention's separators and letter case."""
    if kind in SEPARATED_KINDS:
        surrogate_chars = iter(surrogate)
        formatted = "".join(
            next(surrogate_chars) if char.isalnum() else char for char in mention
        )
        return formatted.upper() if mention.isupper() else formatted
    if kind == "ipv6":
        surrogate = format_ipv6(surrogate, mention)
    if (
        kind in ("given_name", "surname", "email", "ipv6")
        and mention != mention.lower()
    ):
        return surrogate.upper() if mention.isupper() else surrogate.capitalize()
    return surrogate


def _generate_name(rng: Random, script: Script, endings: str, n_syllables: int) -> str:
    consonants = script.consonants.split()
    vowels = script.vowels.split()
    ending = rng.choice(endings.split())
    syllables = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(n_syllables)
    )
    return (
        syllables + ("" if ending[0] in consonants else rng.choice(consonants)) + ending
    )


def _generate_address_part(rng: Random, part: str, n_syllables: int) -> str:
    if part.isdigit():
        return str(rng.randrange(10 ** (len(part) - 1), 10 ** len(part)))
    script = detect_script(part)
    return _generate_name(
        rng, script, script.surname_endings[NEUTRAL], n_syllables
    ).capitalize()


def _randomize_characters(rng: Random, value: str) -> str:
    """Replace each digit with a random digit, and each letter with a random letter of the same script and case."""

    def randomize_char(char: str) -> str:
        if char.isalpha():
            script = detect_script(char)
            letter = rng.choice(f"{script.consonants} {script.vowels}".split())
            return letter.upper() if char.isupper() else letter
        return rng.choice(string.digits) if char.isalnum() else char

    return "".join(map(randomize_char, value))


def _hex_group(rng: Random, n_digits: int) -> str:
    return f"{rng.randrange(16 ** (n_digits - 1), 16**n_digits):x}"


def _hexadecimal(rng: Random, n_digits: int) -> str:
    return f"{rng.getrandbits(4 * n_digits):0{n_digits}x}"
