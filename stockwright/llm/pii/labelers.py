"""Noisy labeling functions that vote on a span: 1 for PII, -1 for not PII, or 0 to abstain."""

import ipaddress
import re
from typing import NamedTuple

from stockwright.llm.pii.spans import Span, extract_digits

CONTEXT_CHARACTERS = 48


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Common given and family names in English, French, German and Spanish.
GIVEN_NAMES = _word_set(
    """alice andreas anna antonio barbara carlos carmen catherine charles claire daniel david
    elena elizabeth emma françois hans isabel jacques james jane javier jean jennifer john josé
    juan julia jürgen karen klaus laura linda lucía luis manuel maria marie maría mary michael
    michel monika nathalie olivia patricia paul peter petra philippe pierre richard robert sabine
    sarah sophie stefan susan thomas ursula william wolfgang"""
)
FAMILY_NAMES = _word_set(
    """anderson becker bernard brown davis dubois durand fernández fischer garcia garcía gonzález
    hoffmann jackson johnson jones laurent lee lefebvre leroy lópez martin martínez meyer miller
    moore moreau müller petit pérez rodríguez schmidt schneider schulz smith sánchez taylor
    thompson wagner weber white williams wilson"""
)
# Capitalised words indicating that a name refers to a thing or place rather than a person.
NON_PERSON_WORDS = _word_set(
    """airport avenue bank church city college company county das der die el foundation hotel inc
    la le les license los ltd new north park public river road school south street the this united
    university version west"""
)
STREET_TYPES = _word_set(
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
# Prefixes of common access keys and of card numbers from the major networks.
KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk_live_", "xoxb-")
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
IBAN_COUNTRIES = _word_set("AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE")
TOP_LEVEL_DOMAINS = _word_set(
    "at ch com de edu es eu fr gov info io it net nl org uk us"
)

# Context keywords that indicate each kind of PII, and keywords that indicate a non-PII number.
_MAIL_CUES = _word_set("contact correo courriel email mail mailto write")
_PHONE_CUES = _word_set(
    "call cell fax mobile móvil phone tel telefon teléfono téléphone"
)
_HOST_CUES = _word_set("address client host ip ipv login server")
CUES = {
    "email": _MAIL_CUES,
    "masked_email": _MAIL_CUES,
    "phone": _PHONE_CUES,
    "local_phone": _PHONE_CUES,
    "ip": _HOST_CUES,
    "ipv6": _HOST_CUES,
    "card": _word_set("card carte karte mastercard tarjeta visa"),
    "ssn": _word_set("security social ssn taxpayer"),
    "birth_date": _word_set(
        "birth birthday born dob geboren geburtsdatum nacimiento naissance née"
    ),
    "iban": _word_set("account compte cuenta iban konto"),
    "address": _word_set("address deliver lives resides ship"),
    "secret": _word_set(
        "apikey contraseña key passwd password passwort pwd secret token"
    ),
    "name": _word_set(
        "dear dr frau herr madame mme monsieur mr mrs ms name prof señor señora signed"
    ),
}
NON_PII_CUES = _word_set(
    """build checksum commit doi invoice isbn item md model order part published released serial
    sha sku updated version"""
)


class Mention(NamedTuple):
    """A span's text with the lowercased words immediately before and after it."""

    kind: str
    text: str
    before: list[str]
    after: list[str]


def extract_mention(text: str, span: Span) -> Mention:
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARACTERS]
    span_text = text[span.start : span.end]
    return Mention(
        span.kind,
        span_text,
        _extract_lowercase_words(before)[-3:],
        _extract_lowercase_words(after)[:2],
    )


def by_pattern(mention: Mention) -> int:
    """Vote on whether the span matches the strict format of its kind, including check digits."""
    text = mention.text
    match mention.kind:
        case "ssn":
            return _to_vote(
                re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text)
            )
        case "local_phone":
            return int(
                bool(
                    re.fullmatch(r"(\([2-9]\d\d\) |[2-9]\d\d[.-])\d{3}[.-]\d{4}", text)
                )
            )
        case "iban":
            compact = text.replace(" ", "")
            number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
            return _to_vote(int(number) % 97 == 1)
        case "ipv6":
            return _to_vote(_is_ipv6(text))
        case "birth_date":
            return -(not re.search(r"(19|20)\d\d", text))
        case "secret":
            return -(len(set(text)) < 5 or text.startswith("/"))
        case "address" | "name":
            return 0
    return 1


def by_gazetteer(mention: Mention) -> int:
    """Vote by looking up the span's parts in the lists of names, streets, issuers and domains."""
    words = _extract_lowercase_words(mention.text)
    match mention.kind:
        case "name":
            if NON_PERSON_WORDS.intersection(words) or words[0] in CUES["name"]:
                return -1
            return int(words[0] in GIVEN_NAMES and words[-1] in FAMILY_NAMES)
        case "address":
            return _to_vote(STREET_TYPES.intersection(words[1:]))
        case "email" | "masked_email":
            return int(bool(TOP_LEVEL_DOMAINS.intersection(words[-1:])))
        case "card":
            return _to_vote(extract_digits(mention.text).startswith(CARD_PREFIXES))
        case "iban":
            return -(mention.text[:2] not in IBAN_COUNTRIES)
        case "secret":
            return int(mention.text.startswith(KEY_PREFIXES))
    return 0


def by_context(mention: Mention) -> int:
    """Vote based on the nearest context keyword before the span."""
    window_size = 1 if mention.kind in ("name", "secret") else 3
    for word in reversed(mention.before[-window_size:]):
        if word in CUES[mention.kind] or word in NON_PII_CUES:
            return _to_vote(word in CUES[mention.kind])
    return 0


LABELERS = (by_pattern, by_gazetteer, by_context)


def votes_on(mention: Mention) -> list[int]:
    return [labeler(mention) for labeler in LABELERS]


def _to_vote(is_pii: object) -> int:
    return 1 if is_pii else -1


def _extract_lowercase_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True
