"""Candidate span generation and feature extraction for the PII classifier.

All patterns run in linear time on any input.
"""

import ipaddress
import re
import string
from collections.abc import Iterator

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban")
CONTEXT_CHARS = 48

Span = tuple[int, int, str]

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_FOUR_NUMBERS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A text that does not match has no candidates. The pattern is compatible with Arrow's regex engine.
PREFILTER_PATTERN = (
    r"[0-9@]|(?i:\bdot\b|[\[({] ?at ?[\])}]| at [^ .]+\.[^ .])|:[A-Fa-f]{0,4}:"
)

_OBFUSCATED_AT = re.compile(r" ?[\[({] ?at ?[\])}] ?| at | ?@ ?", re.IGNORECASE)
_OBFUSCATED_DOT = r"(?:\.| ?[\[({] ?dot ?[\])}] ?| dot )"
_MAILBOX = re.compile(rf"[\w%+-]++(?:{_OBFUSCATED_DOT}[\w%+-]++)*+\Z", re.IGNORECASE)
_DOMAIN = re.compile(
    rf"[\w-]{{1,63}}+(?:{_OBFUSCATED_DOT}[\w-]{{1,63}}+){{1,8}}", re.IGNORECASE
)
_NUMBER = re.compile(r"[+(0-9]\(?[0-9]*+(?:(?:[ ./-]|\) ?|[ -]?\()[0-9]++)*+")
_COLON_GROUPS = re.compile(r":[0-9A-Fa-f]{0,4}+:[0-9A-Fa-f:]{0,34}+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_NUMBER_KINDS = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 12),
}

# Common formats for a date, a North American phone number, a social security number and an amount.
_SHAPES = tuple(
    map(
        re.compile,
        (
            r"(?:(?:19|20)\d\d[-./]\d\d?[-./]\d\d?|\d\d?[-./]\d\d?[-./](?:19|20)\d\d)(?: .*)?",
            r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
            r"\d{3}-\d\d-\d{4}",
            r"[1-9]\d{0,2}(?:[ .]\d{3})+|\d+\.\d+",
        ),
    )
)
# Context keywords for a phone number, a card, a national ID, an email or IP address, and non-PII.
_CUES = tuple(
    frozenset(words.split())
    for words in (
        "call cell dial fax handy llame mobile móvil phone portable tel telefon telephone teléfono"
        " tél téléphone whatsapp",
        "amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        "dni insurance passport security social ssn steuer tax taxpayer",
        "address contact correo courriel email host ip mail write",
        "build code commit invoice isbn item order part price ref release serial sku ticket time"
        " timestamp total tracking version",
    )
)


def base_spans(text: str) -> Iterator[Span]:
    """Yield spans identified by format alone: the leftmost non-overlapping matches of each kind."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(_MAILBOX_CHARS))
        min_start = match.start() + 1
        if start < match.start():
            min_start = match.end()
            yield start, match.end(), "email"
    for match in _FOUR_NUMBERS.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield *match.span(), "ip"
    for match in _DIGIT_GROUPS.finditer(text):
        if 14 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield *match.span(), "card"
    for match in _PLUS_NUMBER.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield *match.span(), "phone"


def candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Spans may overlap, and one may appear under several kinds."""
    for at_sign in _OBFUSCATED_AT.finditer(text):
        domain = _DOMAIN.match(text, at_sign.end())
        if domain and (
            mailbox := _MAILBOX.search(
                text, max(0, at_sign.start() - 64), at_sign.start()
            )
        ):
            yield mailbox.start(), domain.end(), "email"
    for match in _NUMBER.finditer(text):
        num_digits = len(extract_digits(match[0]))
        yield from (
            (*match.span(), kind)
            for kind, lengths in _NUMBER_KINDS.items()
            if num_digits in lengths
        )
    for match in _COLON_GROUPS.finditer(text):
        before = text[max(0, match.start() - 4) : match.start()]
        yield match.start() - len(before) + len(
            before.rstrip(string.hexdigits)
        ), match.end(), "ip"
    for match in _IBAN.finditer(text):
        yield *match.span(), "iban"


def extract_features(text: str, span: Span) -> list[float]:
    """Return features for a candidate's kind, format, checksums and nearby words and symbols."""
    start, end, kind = span
    value = text[start:end]
    digits = extract_digits(text[start:end])
    before = text[max(0, start - CONTEXT_CHARS) : start]
    after = text[end : end + 2]
    group_lengths = [len(group) for group in re.findall(r"[0-9]+", value)] or [0]
    nearest_words = re.findall(r"[^\W\d_]+", before.lower())[::-1]
    return [
        *(kind == known_kind for known_kind in KINDS),
        *(len(value), len(digits), len(set(digits)), sum(map(str.isalpha, value))),
        *(
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        *(value.count(char) for char in " -./:(+@"),
        *(value.lstrip("(").startswith("0"), "3" <= digits[:1] <= "6"),
        *(passes_luhn(digits), _passes_mod_97(value), _is_ip_address(value)),
        *(
            bool(re.search(pattern, value.lower()))
            for pattern in (r"\bdot\b", r"[\[({] ?at", " at ")
        ),
        bool(re.search(r"\W[A-Za-z]{2,6}\Z", value)),
        *(bool(pattern.fullmatch(value)) for pattern in _SHAPES),
        bool(
            re.search(r"(?:\w[-./]?|[#$€£])\Z", before[-2:])
            or re.match(r"[-./:,]?\w", after)
        ),
        *(
            next(
                (
                    distance
                    for distance, word in enumerate(nearest_words)
                    if word in keywords
                ),
                9,
            )
            for keywords in _CUES
        ),
    ]


def extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _passes_mod_97(value: str) -> bool:
    return bool(_IBAN.fullmatch(value)) and mod_97(value.replace(" ", "")) == 1


def _is_ip_address(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False
