"""Definitions of the supported PII kinds and the labelers that vote on their candidate spans.

Patterns are Java regular expressions written to run in linear time on any input: quantifiers are possessive or
bounded, and a run of characters is only matched from its start. SQL conditions refer to the candidate as ``found``,
and to the lowercased text before and after it as ``lead`` and ``trail``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from caseload.functions.sql import text

# Gazetteers: space-separated lists of common values for each kind.
_TOP_LEVEL_DOMAINS = "at au be br ca ch cn com de edu es eu fr gov in info io it jp net nl org pl ru se uk us"
_CARD_ISSUERS = "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65"
_CALLING_CODES = "1 7 20 27 31 32 33 34 39 41 43 44 45 46 47 48 49 52 55 61 81 82 86 90 91 351 352 353"
_BANK_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
_KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ glpat- sk- sk_live_ xoxb- xoxp-"
_STREET_WORDS = "Ave Avenida Avenue Blvd Boulevard Calle Drive Lane Place Rd Road Rue Square St Street"
_GIVEN_NAMES = """Ahmed Alice Ana Anna Antonio Carlos Carmen Claire Daniel David Elizabeth Emma Fatima Hans Isabelle
    James Jan Jane Jean Jennifer John José Juan Julia Klaus Laura Linda Lucas Maria Marie Mary Michael Mohamed
    Nathalie Paul Peter Pierre Robert Sarah Sophie Stefan Susan Thomas Ursula William"""
# Terms that mark a value as a placeholder or a non-person name, and cue words that precede a non-PII number.
_PLACEHOLDER_VALUES = r"""0\.0\.0\.0 127\.0\.0\.1 255\.255\.255 000-00 xxxx changeme dummy placeholder redacted
    association company foundation institute licen[cs]e software university"""
_NON_PII_CUES = "build chapter checksum commit doi invoice isbn md5 order release section serial sha256 version"

_DIGITS_SQL = "regexp_replace(found, '[^0-9]', '')"
_LUHN_SUM_SQL = f"""aggregate(transform(split(reverse({_DIGITS_SQL}), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, value) -> total + IF(value > 9, value - 9, value))"""
_IBAN_REMAINDER_SQL = """aggregate(split(replace(substr(found, 5) || left(found, 4), ' '), ''), 0,
    (rest, sign) -> int(rest || conv(sign, 36, 10)) % 97)"""


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _rlike_sql(expr: str, pattern: str) -> str:
    return f"{expr} RLIKE {text(pattern)}"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost matches of ``pattern``. Only texts that match the ``sign`` prefilter are searched; it
    defaults to any digit, and ``None`` disables it.

    The other fields configure the labelers: ``usual_form`` is a regex for the typical format, ``valid`` is a SQL
    validation condition, ``gazetteer`` is a regex built from known values, and ``cues`` lists words that often precede
    a match. If ``certain`` is set, a valid candidate is treated as PII regardless of the votes.
    """

    name: str
    pattern: str
    cues: str
    sign: str | None = "[0-9]"
    usual_form: str | None = None
    valid: str | None = None
    gazetteer: str | None = None
    certain: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact correo courriel email mail write",
        sign="@",
        usual_form=r"^[A-Za-z][^@]*+@.*\.[A-Za-z]{2,}+$",
        valid="true",
        gazetteer=rf"(?i)\.{_regex_alternation(_TOP_LEVEL_DOMAINS)}$",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address client host ip login server",
        usual_form=r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$",
        valid="forall(split(found, '[.]'), part -> double(part) <= 255)",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        cues="amex card carte karte mastercard tarjeta visa",
        usual_form=r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})$",
        valid=f"length({_DIGITS_SQL}) BETWEEN 14 AND 19 AND {_LUHN_SUM_SQL} % 10 = 0",
        gazetteer=rf"^{_regex_alternation(_CARD_ISSUERS)}.{{12,22}}$",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        cues="call fax gsm mobile phone tel telefon teléfono téléphone",
        usual_form=r"^\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{1,4}+\)?){3,6}$",
        valid=f"length({_DIGITS_SQL}) BETWEEN 10 AND 15",
        gazetteer=rf"^\+{_regex_alternation(_CALLING_CODES)}.{{7,20}}$",
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+])(?:\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{1,3}(?:[ ./][0-9]{2,3}){3,4})\b",
        cues="call fax gsm mobile phone tel telefon teléfono téléphone",
        usual_form=r"^(?:\([0-9]{3}\) [0-9]{3}-|[0-9]{3}-[0-9]{3}-|0[1-9])",
    ),
    PiiKind(
        "national_id",
        r"\b(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{2}-[0-9]{3}\.[0-9]{2})\b",
        cues="id national rijksregisternummer security ssn",
        usual_form=r"^(?:(?!000|666|9)...-(?!00)..-(?!0000)|..\.[01].\.[0-3])",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        cues="account compte cuenta iban konto rekening",
        valid=f"{_IBAN_REMAINDER_SQL} = 1",
        gazetteer=f"^{_regex_alternation(_BANK_COUNTRIES)}",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        cues="api_key apikey bearer key passwd password pwd secret token",
        gazetteer=f"^{_regex_alternation(_KEY_PREFIXES)}",
    ),
    PiiKind(
        "address",
        r"\b[0-9]{1,5},?(?: \p{Lu}\p{Ll}{1,20}+){2,4}",
        cues="address adresse dirección lives living wohnt",
        gazetteer=rf" {_regex_alternation(_STREET_WORDS)}\b",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)(?<!\b(?=(?:Dear|Herr|Frau|Dr|Mr|Mrs|Ms|Mme) ).)\p{Ll}{1,20}+ \p{Lu}\p{Ll}{1,20}+",
        cues="dear dr frau herr mme mr mrs ms name named señor señora signed",
        sign=None,
        gazetteer=f"^{_regex_alternation(_GIVEN_NAMES)} ",
    ),
)


def _vote_on_format(kind: PiiKind) -> str:
    return (
        f"IF({_rlike_sql('found', kind.usual_form)}, 1, -1)" if kind.usual_form else "0"
    )


def _vote_on_validity(kind: PiiKind) -> str:
    return f"IF({kind.valid}, 1, -1)" if kind.valid else "0"


def _listed(kind: PiiKind) -> str:
    return f"int({_rlike_sql('found', kind.gazetteer)})" if kind.gazetteer else "0"


def _vote_on_placeholder(_kind: PiiKind) -> str:
    return f"-int({_rlike_sql('found', rf'(?i)(?<![0-9]){_regex_alternation(_PLACEHOLDER_VALUES)}')})"


def _vote_on_cue(kind: PiiKind) -> str:
    return f"int({_follows_cue_sql(kind.cues)})"


def _vote_on_non_pii_cue(_kind: PiiKind) -> str:
    return f"-int({_follows_cue_sql(_NON_PII_CUES)})"


def _vote_on_embedded_match(_kind: PiiKind) -> str:
    return f"-int({_rlike_sql('lead', r'(?:[\w/]|[0-9][.,-])\z')} OR {_rlike_sql('trail', r'^(?:[\w/@]|[.,-][0-9])')})"


def _follows_cue_sql(cues: str) -> str:
    return _rlike_sql(
        "lead",
        rf"(?<![\p{{L}}0-9]){_regex_alternation(cues)}(?: (?:at|is|me|no|number|on|to|us)){{0,2}}\W{{1,5}}\z",
    )


# Each labeler returns a SQL expression for its vote on a candidate: 1 for PII, -1 for non-PII, 0 to abstain.
LABELERS: dict[str, Callable[[PiiKind], str]] = {
    "regex_form": _vote_on_format,
    "regex_validity": _vote_on_validity,
    "gazetteer": _listed,
    "gazetteer_of_stand_ins": _vote_on_placeholder,
    "context_cue": _vote_on_cue,
    "context_impersonal": _vote_on_non_pii_cue,
    "context_embedded": _vote_on_embedded_match,
}
