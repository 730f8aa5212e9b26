"""PII candidate detection and three weak labeling functions: regex, gazetteer and context.

Each labeling function votes 1 for PII, -1 for non-PII, or 0 to abstain.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Gazetteers: common given and family names, email providers, street types, and prefixes of card numbers,
# calling codes, bank accounts and access keys.
GIVEN_NAMES = frozenset(
    "ahmed alice ana andreas anna anne antonio barbara carlos carmen charles claire daniel david elena elizabeth emma"
    " fatima hans james jane jean jennifer john jose joseph juan julia klaus laura linda luis maria marie mary michael"
    " michel mohammed patricia paul peter petra pierre priya richard robert sarah sophie stefan susan thomas wei"
    " william".split()
)
FAMILY_NAMES = frozenset(
    "ali anderson becker bernard brown chen davis doe dubois durand fernandez fischer garcia gonzalez johnson jones"
    " khan kim lee lopez martin martinez meyer miller moreau nguyen patel perez petit rodriguez sanchez schmidt"
    " schneider singh smith taylor wagner wang weber williams wilson".split()
)
MAIL_PROVIDERS = frozenset(
    "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo".split()
)
STREET_TYPES = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)
CARD_PREFIXES = (
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "65",
)
CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+41",
    "+43",
    "+44",
    "+49",
    "+52",
    "+55",
    "+61",
    "+81",
    "+86",
    "+91",
)
IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "ES",
    "FR",
    "GB",
    "IE",
    "IT",
    "NL",
    "PL",
    "PT",
    "SE",
)
KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
LOCAL_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")

# Context words suggesting that the value after them is a false positive.
NON_PII_CUES = frozenset(
    "build checksum commit hash invoice isbn order published release section serial sku version".split()
)

CONTEXT_CHARS = 40
CONTEXT_WORDS = 3


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _extract_words(value: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", value.lower())


def _to_vote(condition: bool) -> int:
    return 1 if condition else -1


def _is_ip(value: str) -> bool:
    return all(
        len(octet := digits.lstrip("0")) < 4 and int(octet or 0) <= 255
        for digits in value.split(".")
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _looks_random(value: str) -> bool:
    return 10 * len(re.findall("[0-9][A-Za-z]|[a-z][A-Z]", value)) >= len(value)


def _name_gazetteer_vote(value: str) -> int:
    given_name, family_name = _extract_words(value)
    return (given_name in GIVEN_NAMES) + (family_name in FAMILY_NAMES) - 1


def _has_known_provider(value: str) -> bool:
    return not MAIL_PROVIDERS.isdisjoint(_extract_words(value))


def _abstain(_: str) -> int:
    return 0


class Detector(NamedTuple):
    """A PII rule whose candidates are group 1 of `pattern`, in texts that pass the cheaper `trigger` prefilter.

    `regex` validates a candidate's format and checksum, `gazetteer` looks it up, and `cues` lists the context
    words that signal it. If `certain` is set, a candidate that passes `regex` is PII regardless of other votes.
    """

    kind: str
    trigger: str
    pattern: str
    regex: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: str
    certain: bool = False


MAIL_CUES = "contact correo courriel email mail mailto write"
PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"

# To avoid quadratic matching time, patterns either consume non-matching runs or use a lookbehind.
DETECTORS = (
    Detector(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]++",
        lambda _: 1,
        _has_known_provider,
        MAIL_CUES,
        certain=True,
    ),
    Detector(
        "ip",
        "[0-9]",
        r"([0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3})",
        lambda value: _to_vote(_is_ip(value)),
        lambda value: -value.startswith(LOCAL_NETWORKS),
        "address client host ip login server",
        certain=True,
    ),
    Detector(
        "card",
        "[0-9]",
        r"([0-9](?:[ -]?[0-9]){12,}+)",
        lambda value: _to_vote(_is_card(value)),
        lambda value: _to_vote(value.startswith(CARD_PREFIXES)),
        "amex card carte credit debit karte mastercard tarjeta visa",
        certain=True,
    ),
    Detector(
        "phone",
        "[0-9]",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda value: _to_vote(10 <= len(_extract_digits(value)) <= 15),
        lambda value: value.startswith(CALLING_CODES),
        PHONE_CUES,
        certain=True,
    ),
    Detector(
        "phone",
        "[0-9]",
        r"(?<![\w.-])((?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![\w-])",
        lambda value: value.startswith("("),
        _abstain,
        PHONE_CUES,
    ),
    Detector(
        "email",
        r"[\[(]at[\])]",
        r"(?<![\w.])([\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++)",
        lambda _: 1,
        _has_known_provider,
        MAIL_CUES,
    ),
    Detector(
        "ssn",
        "[0-9]",
        r"(?<![\w-])([0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])",
        lambda value: _to_vote(not re.search("^(000|666|9)|-00-|-0000", value)),
        _abstain,
        "security social ssn",
    ),
    Detector(
        "iban",
        "[0-9]",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        lambda value: _to_vote(_is_iban(value)),
        lambda value: _to_vote(value.startswith(IBAN_COUNTRIES)),
        "account bank compte cuenta iban konto",
    ),
    Detector(
        "secret",
        "[0-9]",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])([A-Za-z0-9_-]{20,}+)",
        lambda value: _looks_random(value) - 1,
        lambda value: value.startswith(KEY_PREFIXES),
        "apikey bearer key password secret token",
    ),
    Detector(
        "birthdate",
        "[0-9]",
        r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        lambda value: bool(re.search("(19|20)[0-9]{2}", value)) - 1,
        _abstain,
        "birth birthday born dob geboren nacimiento naissance",
    ),
    Detector(
        "address",
        "[0-9]",
        r"\b([0-9]{1,5}(?: [A-Z][a-z]++){2,3})\b",
        _abstain,
        lambda value: _to_vote(not STREET_TYPES.isdisjoint(_extract_words(value)[1:])),
        "address live lived lives ship",
    ),
    Detector(
        "name",
        "[A-Z][a-z]+ [A-Z][a-z]",
        r"\b(?=([A-Z][a-z]++ [A-Z][a-z]++)\b)",
        lambda value: len(set(_extract_words(value))) - 2,
        _name_gazetteer_vote,
        "dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
    ),
)
KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))


class Candidate(NamedTuple):
    """A candidate span in code points, with its regex, gazetteer and context votes and coarse format features."""

    start: int
    end: int
    detector: int
    votes: tuple[int, int, int]
    traits: tuple[int, int, int]

    @property
    def is_certain(self) -> bool:
        return DETECTORS[self.detector].certain and self.votes[0] > 0


# Cardinality of each feature in `Candidate.traits`: length bucket, character class bitmask (digits, uppercase,
# lowercase), and whether the span follows a colon or equals sign.
TRAIT_CARDINALITIES = (8, 8, 2)


def find_candidates(text: str, detector_index: int) -> Iterator[Candidate]:
    """Yield the PII candidates that `DETECTORS[detector_index]` finds in `text`."""
    detector = DETECTORS[detector_index]
    for match in re.finditer(detector.pattern, text):
        if value := match[1]:
            context = text[max(match.start(1) - CONTEXT_CHARS, 0) : match.start(1)]
            votes = (
                int(detector.regex(value)),
                int(detector.gazetteer(value)),
                _context_vote(context, detector.cues),
            )
            char_mask = sum(
                bool(re.search(chars, value)) << bit
                for bit, chars in enumerate(["[0-9]", "[A-Z]", "[a-z]"])
            )
            features = (
                min(len(value).bit_length(), 7),
                char_mask,
                int(context.rstrip(" \"'").endswith((":", "="))),
            )
            yield Candidate(*match.span(1), detector_index, votes, features)


def _context_vote(context: str, cues: str) -> int:
    """Vote using the nearest PII or non-PII cue word before the span, or abstain if there is none."""
    votes = (
        (word in cues.split()) - (word in NON_PII_CUES)
        for word in reversed(_extract_words(context)[-CONTEXT_WORDS:])
    )
    return next(filter(None, votes), 0)
