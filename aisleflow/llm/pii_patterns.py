"""Rule-based PII detection using regexes and validation checks.

Each regex ends in an optional capture group. An incomplete match is therefore consumed in one pass
instead of being retried from every character, which keeps matching linear in the text length.
"""

import re

Span = tuple[str, int, int]

_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)?"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])?"),
}
_DIGIT = re.compile("[0-9]")


def passes_luhn(text: str) -> bool:
    """Return whether the digits in ``text`` pass the Luhn checksum used for card numbers."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_ipv4(text: str) -> bool:
    """Return whether ``text`` is an IPv4 address: four dot-separated octets from 0 to 255."""
    return bool(
        re.fullmatch(r"(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){4}", f"{text}.")
    )


def _is_valid_match(kind: str, text: str) -> bool:
    if kind == "ip":
        return is_ipv4(text)
    if kind == "card":
        return 16 <= len(_DIGIT.findall(text)) <= 19 and passes_luhn(text)
    return kind == "email" or 8 <= len(_DIGIT.findall(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Return email, IPv4, card number and international phone number spans, in that order.

    Matches are leftmost and non-overlapping within a kind. A match that fails validation is
    dropped entirely.
    """
    kinds = ["email"] * ("@" in text) + ["ip", "card", "phone"] * bool(
        _DIGIT.search(text)
    )
    return [
        (kind, *match.span())
        for kind in kinds
        for match in _PATTERNS[kind].finditer(text)
        if match[1] and _is_valid_match(kind, match[0])
    ]
