"""Regex patterns, validators and context words for each kind of PII.

The patterns use possessive quantifiers and never restart inside a run that already failed to
match, so they take linear time and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` finds candidate spans in texts that match the ``needs`` prefilter, and ``confirm``
    validates them. The base ``score`` is raised by ``supporting`` context words and lowered by
    ``opposing`` ones. If ``always`` is set, spans are reported regardless of their score.
    """

    kind: str
    pattern: str
    score: float
    supporting: str
    opposing: str = "example|sample|dummy"
    confirm: Callable[[Column], Column] | None = None
    always: bool = False
    needs: str = "[0-9]"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 7064 checksum of an IBAN, mapping letters to the values 10 to 35."""
    compact = F.translate(account, " ", "")
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def _is_card(match: Column) -> Column:
    digits = _extract_digits(match)
    return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(
        False
    )


def _is_ip(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_ipv6(match: Column) -> Column:
    n_groups = F.regexp_count(match, F.lit("[^:]+"))
    n_gaps = F.regexp_count(match, F.lit("::"))
    is_complete = F.when(n_gaps == 0, n_groups == 8).otherwise(
        (n_gaps == 1) & n_groups.between(2, 7)
    )
    return is_complete & ~match.rlike(":::|^:[^:]|[^:]:$")


def _is_ssn(match: Column) -> Column:
    """Check that the area, group and serial numbers are in the issued ranges."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _is_key_like(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


# Countries whose IBAN ends in a full group of four, so the next word could be matched as part of it.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
}
_IBAN_PATTERN = "|".join(
    [
        *(
            f"(?:{c})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n}}}"
            for n, c in _IBAN_GROUPS.items()
        ),
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ]
)
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_CARD_CONTEXT_WORDS = (
    "card|visa|mastercard|amex|credit|debit|cvv|expiry|karte|kreditkarte|carte|tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)
_SERIAL_CONTEXT_WORDS = "order|invoice|serial|isbn|sku|tracking"

RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        supporting="e-?mail|mail|contact|kontakt|courriel|correo",
        always=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        supporting="ip|host|server|client|address",
        opposing="version|release|build|section",
        confirm=_is_ip,
        always=True,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9]){13,}+",
        score=0.7,
        supporting=_CARD_CONTEXT_WORDS,
        opposing=_SERIAL_CONTEXT_WORDS,
        confirm=_is_card,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        supporting=_PHONE_CONTEXT_WORDS,
        confirm=_is_phone,
        always=True,
    ),
    Recognizer(
        "iban",
        rf"\b(?:{_IBAN_PATTERN})\b",
        score=0.9,
        supporting="iban|account|bank|konto|compte|cuenta",
        confirm=passes_mod_97,
    ),
    # A card number followed by other digits, such as its expiry date.
    Recognizer(
        "embedded_card",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        score=0.3,
        supporting=_CARD_CONTEXT_WORDS,
        opposing=_SERIAL_CONTEXT_WORDS,
        confirm=_is_card,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[1-9](?:[ ./-]?[0-9]){7,10})(?![\w-])",
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.5,
        supporting="ssn|social security",
        opposing=_SERIAL_CONTEXT_WORDS,
        confirm=_is_ssn,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
        score=0.6,
        supporting="ip|ipv6|host|server|client|address",
        confirm=_is_ipv6,
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+={0,2}",
        score=0.2,
        supporting="token|secret|password|passwd|key|apikey|bearer|credentials?",
        opposing="commit|checksum|sha1|sha256|md5|public",
        confirm=_is_key_like,
    ),
)
