"""PII type definitions: the candidate span pattern and three labeling functions for each type.

Conditions are SQL expressions over a candidate's ``value`` and the lower-cased text just ``before`` it. Patterns use
possessive quantifiers and look-behind anchors to avoid backtracking or recursion on long runs of digits or letters.
"""

from __future__ import annotations

from dataclasses import dataclass

from riskframe.functions.expressions import text

# Prior accuracy of each labeling function, before it is re-estimated from the votes.
LABELERS = {"regex": 0.8, "gazetteer": 0.85, "context": 0.9}

# Gazetteers: common values for each category, in alphabetical order.
GIVEN_NAMES = """ahmed alice ana andreas anna anne antonio barbara bob carlos carmen charles claire daniel david
elizabeth emily emma fatima hans james jane jean jennifer john jose joseph juan julia karen klaus laura linda lisa
luis maria marie mary michael mohammed olivia patricia paul peter pierre priya richard robert sarah sophie stefan
susan thomas ursula wei william"""
SURNAMES = """anderson becker bernard brown chen davis doe dubois dupont fernandez fischer garcia gonzalez jackson
johnson jones khan kim kumar lee lopez martin martinez meyer miller moore moreau müller nguyen patel perez petit
rodriguez sanchez schmidt schneider singh smith taylor thompson wagner wang weber williams wilson zhang"""
# Surname suffixes from many languages, and words that appear in capitalised names of non-person entities.
SURNAME_ENDINGS = "aka berg enko escu evich ini mann moto mura oglu opoulos ova ovic ska ski sky sson stein wicz"
NON_PERSON_WORDS = """act agreement bank center city college commons company corporation county customer department east
foundation group inc institute island kingdom lake license ltd national new north office page park policy reserved
river sales school service services software south states support team terms united university version west"""
MAIL_HOSTS = "aol gmail gmx hotmail icloud mail outlook proton yahoo"
TOP_LEVEL_DOMAINS = "com de edu es fr gov info io net org uk"
IBAN_COUNTRIES = """ad ae al at az ba be bg bh br by ch cr cy cz de dk do ee eg es fi fo fr gb ge gi gl gr gt hr hu ie
il iq is it jo kw kz lb li lt lu lv mc md me mk mt mu nl no pk pl pt qa ro rs sa se si sk sm tn tr ua xk"""
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road St Street Way"
KEY_PREFIXES = "AIza AKIA ASIA gho_ ghp_ glpat- hf_ sk- sk_live_ xoxb- xoxp-"
PLACEHOLDERS = "changeme dummy placeholder xxxx your"
# Capitalised words that come before a name without being part of it.
NAME_OPENERS = "Ask Call Contact Dear Dr Email Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Thanks The"

# Context keywords that indicate a PII type or mark a number as non-PII.
MAIL_CUES = "contact correo courriel email mail reach write"
NAME_CUES = r"ask call contact dear dr frau herr madame monsieur mr mrs ms name name\sis prof sincerely"
PHONE_CUES = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)
HOST_CUES = "addr address client host ip ipv6 server"
OTHER_NUMBER_CUES = "build invoice isbn order part release serial sku tracking version"
DIGEST_CUES = "checksum commit digest hash md5 revision sha sha1 sha256"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _matches(pattern: str) -> str:
    return f"value RLIKE {text(pattern)}"


def _preceded_by(words: str, max_words_between: int = 2) -> str:
    pattern = rf"(?<!\p{{L}}){_any_of(words)}(?:[^\p{{L}}\n]++\p{{L}}++){{0,{max_words_between}}}[^\p{{L}}\p{{N}}\n]*+\z"
    return f"before RLIKE {text(pattern)}"


def _vote(positive_condition: str, negative_condition: str = "false") -> str:
    return f"CASE WHEN {negative_condition} THEN -1 WHEN {positive_condition} THEN 1 ELSE 0 END"


def _binary_vote(condition: str) -> str:
    return f"IF({condition}, 1, -1)"


@dataclass(frozen=True)
class PiiKind:
    """A PII type whose candidates are matches of ``pattern`` in any text ``body`` that passes the ``needs`` prefilter.

    ``regex``, ``gazetteer`` and ``context`` are the labeling functions' vote expressions. A kind with a ``rule`` is a
    base kind: its candidates are accepted if and only if they satisfy the rule. Other kinds use the trained classifier.
    """

    name: str
    pattern: str
    regex: str
    gazetteer: str
    context: str
    needs: str = "has_digit"
    rule: str | None = None


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_TERMS = f"""transform(split(reverse({_DIGITS}), ''),
    (digit, nth) -> IF(nth % 2 = 0, INT(digit), 2 * INT(digit) - IF(digit > '4', 9, 0)))"""
_PASSES_LUHN = f"aggregate({_LUHN_TERMS}, 0, (sum, one) -> sum + one) % 10 = 0"
_IS_CARD = f"IF(length({_DIGITS}) BETWEEN 12 AND 19, {_PASSES_LUHN}, false)"
_IS_IP = "forall(split(value, '[.]'), octet -> octet RLIKE '^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$')"
_IS_PHONE = f"length({_DIGITS}) BETWEEN 9 AND 15"
_IS_IBAN = """aggregate(split(replace(substring(value, 5) || left(value, 4), ' ', ''), ''), 0,
    (rest, sign) -> (rest * IF(sign > '9', 100, 10) + INT(conv(sign, 36, 10))) % 97) = 1"""

_KNOWN_DOMAIN = _matches(
    rf"(?i)\b{_any_of(MAIL_HOSTS)}\b|\b{_any_of(TOP_LEVEL_DOMAINS)}$"
)
_KNOWN_GIVEN_NAME = _matches(f"(?iu)^{_any_of(GIVEN_NAMES)} ")
_KNOWN_SURNAME = _matches(f"(?iu) {_any_of(SURNAMES)}$")
_NOT_PERSONAL = _preceded_by(OTHER_NUMBER_CUES, 1)
_SPELLED_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"

KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex=_binary_vote(_matches(r"\.[A-Za-z]{2,24}$")),
        gazetteer=_vote(_KNOWN_DOMAIN),
        context=_vote(_preceded_by(MAIL_CUES)),
        needs="contains(body, '@')",
        rule="true",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        regex=_binary_vote(_IS_IP),
        gazetteer=_vote("false", _matches(r"^(?:0|127|255)\.")),
        context=_vote(_preceded_by(HOST_CUES), _NOT_PERSONAL),
        rule=_IS_IP,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        regex=_binary_vote(_IS_CARD),
        gazetteer=_vote(_matches("^(?:3[47]|4[0-9]|5[1-5]|6[05]).{11}")),
        context=_vote(
            _preceded_by("amex card carte karte mastercard tarjeta visa"), _NOT_PERSONAL
        ),
        rule=_IS_CARD,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        regex=_binary_vote(_IS_PHONE),
        gazetteer=_vote(
            _matches(r"^\+(?:1|3[1349]|4[1349]|5[25]|61|7|8[16]|91)"), _matches(r"^\+0")
        ),
        context=_vote(_preceded_by(PHONE_CUES), _NOT_PERSONAL),
        needs="has_digit AND contains(body, '+')",
        rule=_IS_PHONE,
    ),
    PiiKind(
        "spelled_email",
        rf"(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:{_SPELLED_DOT}[A-Za-z0-9-]++)++",
        regex=_vote(_matches(r"\bdot\b")),
        gazetteer=_vote(_KNOWN_DOMAIN),
        context=_vote(_preceded_by(MAIL_CUES)),
        needs="contains(body, '[at]') OR contains(body, '(at)')",
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![\w-])",
        regex=_vote(_matches(r"^\(|^[2-9][0-9]{2}([.-])[0-9]{3}\1")),
        gazetteer=_vote("false", _matches(r"^\(?8(?:00|55|66|77|88)\b")),
        context=_vote(_preceded_by(PHONE_CUES), _NOT_PERSONAL),
    ),
    PiiKind(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){3,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        regex=_binary_vote(_matches("::|^(?:[^:]++:){7}")),
        gazetteer=_vote(_matches("(?i)^(?:2[0-9a-f]{3}|fd[0-9a-f]{2}|fe80):")),
        context=_vote(_preceded_by(HOST_CUES)),
        needs="has_digit AND contains(body, ':')",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        regex=_binary_vote(_IS_IBAN),
        gazetteer=_vote("false", _matches(f"(?i)^(?!{_any_of(IBAN_COUNTRIES)})")),
        context=_vote(_preceded_by("account compte cuenta iban konto"), _NOT_PERSONAL),
    ),
    PiiKind(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        regex=_vote("true", _matches("^(?:000|666|9)|-00-|-0000")),
        gazetteer=_vote("false", "value IN ('111-11-1111', '123-45-6789')"),
        context=_vote(_preceded_by("security ssn taxpayer"), _NOT_PERSONAL),
    ),
    PiiKind(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{20})[A-Za-z_+/-]*+[0-9][\w+/-]*+={0,2}",
        regex=_vote(
            "before RLIKE '[=:] ?[\"\\']$'",
            _matches("[a-z]{3}[_/-][a-z]{3,}+[_/-][a-z]{3}"),
        ),
        gazetteer=_vote(
            _matches(f"^{_any_of(KEY_PREFIXES)}"),
            _matches(f"(?i){_any_of(PLACEHOLDERS)}"),
        ),
        context=_vote(
            _preceded_by("apikey bearer key passwd password secret token", 1),
            _preceded_by(DIGEST_CUES, 1),
        ),
    ),
    PiiKind(
        "street_address",
        rf"[0-9](?<![\w.,-].)[0-9]{{0,4}}+ (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_any_of(STREET_TYPES)}\b",
        regex=_vote(_matches(r"^[1-9][0-9]* \S+ \S+$")),
        gazetteer=_vote(_matches("(?:Avenue|Boulevard|Road|Street)$")),
        context=_vote(_preceded_by("address deliver live lives resides ship")),
    ),
    PiiKind(
        "person",
        r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++ (?=\p{Lu})"
        rf"(?<!\b{_any_of(NAME_OPENERS)} )"
        r"(?:\p{Lu}\. )?\p{Lu}\p{Ll}++",
        regex=_vote(
            _matches(rf"\. |\p{{L}}{{3}}{_any_of(SURNAME_ENDINGS)}$"),
            _matches(r"^(\S+) \1$"),
        ),
        gazetteer=_vote(
            f"{_KNOWN_GIVEN_NAME} OR {_KNOWN_SURNAME}",
            _matches(rf"(?i)\b{_any_of(NON_PERSON_WORDS)}\b"),
        ),
        context=_vote(_preceded_by(NAME_CUES, 0), _preceded_by("a an our the", 0)),
        needs="true",
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.rule)

# Candidate features passed to the classifier in addition to the votes.
SPAN_FEATURES = {
    "long": "length(value) > 24",
    "mixed_case": "value != lower(value) AND value != upper(value)",
    "labelled": "before RLIKE '[=:].?.?$'",
    "opens_sentence": "before RLIKE '(?:^|[.!?] |\\n)\\\\z'",
}
