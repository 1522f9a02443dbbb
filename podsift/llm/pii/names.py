"""Reference data for personal names by script: common given names, titles, and letters and suffixes for new names."""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

FEMALE = "female"
MALE = "male"
NEUTRAL = "neutral"
CAPITALIZED = r"[A-ZÀ-ÖØ-ÞΆ-ΫЀ-Я][^\W\d_]{1,40}+"


@dataclass(frozen=True)
class Script:
    """Space-separated word lists for one writing system. Gendered surname suffixes are keyed by gender."""

    given_names: Mapping[str, str]
    consonants: str
    vowels: str
    given_endings: Mapping[str, str]
    surname_endings: Mapping[str, str]


SCRIPTS = {
    "LATIN": Script(
        given_names={
            FEMALE: (
                "alice amanda anna barbara camille carmen chloé claire elena elizabeth emily emma fatima greta hannah"
                " isabel jane jennifer jessica julia karen katharina laura linda lisa lucía maria maría marie mary"
                " monika nancy nathalie olivia patricia priya sabine sarah sofía sophie susan ursula"
            ),
            MALE: (
                "ahmed alejandro andreas andrew antoine antonio carlos charles daniel david diego françois george hans"
                " jacques james javier john josé joseph juan jürgen klaus louis luis manuel matthew michael miguel"
                " mohammed nicolas paul peter pierre richard robert stefan thomas william wolfgang"
            ),
        },
        consonants="b d f g k l m n p r s t v",
        vowels="a e i o u",
        given_endings={
            FEMALE: "lia na ra ssa",
            MALE: "bert las mon rik",
            NEUTRAL: "len ris",
        },
        surname_endings={NEUTRAL: "berg ford ley man ner son ton"},
    ),
    "CYRILLIC": Script(
        given_names={
            FEMALE: "анастасия анна екатерина елена ирина мария наталья ольга светлана татьяна",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        },
        consonants="б в г д з к л м н п р с т",
        vowels="а е и о у",
        given_endings={
            FEMALE: "лина мила на слава",
            MALE: "дан мир слав",
            NEUTRAL: "ня ша",
        },
        surname_endings={
            FEMALE: "ева ина ова ская",
            MALE: "ев ин ов ский",
            NEUTRAL: "ленко чук",
        },
    ),
    "GREEK": Script(
        given_names={
            FEMALE: "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία",
            MALE: "γεώργιος γιάννης γιώργος δημήτρης κώστας νίκος",
        },
        consonants="β γ δ θ κ λ μ ν π ρ τ",
        vowels="α ε ι ο",
        given_endings={
            FEMALE: "λία νίκη ρίνα",
            MALE: "κλής νίκος ρίων",
            NEUTRAL: "λί ρί",
        },
        surname_endings={
            FEMALE: "άκη ίδου ούλου",
            MALE: "άκης ίδης όπουλος",
            NEUTRAL: "νόγλου",
        },
    ),
}

# Honorifics. A capitalized word that follows one is treated as a name.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra господин госпожа κυρία κύριος"

GENDER_OF_GIVEN_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}


def detect_script(name: str) -> Script:
    """Return the script of the name's first letter, falling back to Latin for unsupported scripts."""
    return SCRIPTS.get(unicodedata.name(name[0], "LATIN").split()[0], SCRIPTS["LATIN"])


def gender_of_surname(surname: str) -> str:
    """Infer gender from a lowercase surname's suffix, defaulting to ``NEUTRAL``."""
    endings = detect_script(surname).surname_endings
    return next(
        (
            gender
            for gender, suffixes in endings.items()
            if surname.endswith(tuple(suffixes.split()))
        ),
        NEUTRAL,
    )
