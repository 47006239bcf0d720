"""Weak supervision labelers that vote on candidate PII spans. No single labeler is authoritative."""

from dataclasses import dataclass

from pyspark.sql import Column

from airloom.llm.pii_candidates import BASE_KINDS

FOR, AGAINST = True, False

# Common given names in English, Spanish, French and German.
_GIVEN_NAMES = """
    alice amanda andrea andrew anna anthony antonio barbara brian camille carlos carmen charles
    christopher claire daniel david elena elizabeth emily emma george hans helen isabel jacques
    james jane javier jean jennifer jessica john josé joseph juan julia jürgen karen kevin klaus
    laura linda lisa lucía luis manuel margaret maria marie mary matthew michael michelle monika
    nancy nicolas olivia patricia paul peter pierre richard robert sandra sarah sophie stefan
    steven susan thomas ursula william wolfgang
"""
# Common family names in the same languages.
_FAMILY_NAMES = """
    anderson becker bernard brown clark davis doe dubois durand fernández fischer garcia garcía
    gonzález harris hernández hoffmann jackson johnson jones laurent lefebvre lewis lópez martin
    martínez meyer miller moore moreau müller pérez robinson rodríguez sánchez schmidt schneider
    smith taylor thompson wagner walker weber williams wilson wright
"""
# Words indicating that a capitalised phrase is a place or an institution.
_PLACE_WORDS = """
    airport avenue bank bay church city college company county hospital hotel inc institute island
    lake library license ltd mount museum new park river road saint san santa school square station
    street university valley
"""
_STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton protonmail yahoo"
_CARD_ISSUERS = "amex discover maestro mastercard visa"


@dataclass(frozen=True)
class Labeler:
    """Votes on spans of the given ``kinds`` when ``pattern`` matches ``field``; otherwise abstains.

    ``field`` is the span's ``text`` or the context immediately ``before`` or ``after`` it. Patterns
    are Java regular expressions.
    """

    name: str
    kinds: str
    vote: bool
    field: str
    pattern: str

    def fires(self, span: Column) -> Column:
        return span["kind"].isin(self.kinds.split()) & span[self.field].rlike(
            self.pattern
        )


def _build_keyword_pattern(keywords: str) -> str:
    return rf"(?iU)(?<!\p{{L}})(?:{'|'.join(keywords.split())})(?!\p{{L}})"


def shape(name: str, kinds: str, vote: bool, pattern: str) -> Labeler:
    """Build a regex labeler anchored at the start of the span."""
    return Labeler(name, kinds, vote, "text", f"^(?:{pattern})")


def gazetteer(
    name: str, kinds: str, vote: bool, keywords: str, template: str = "{}"
) -> Labeler:
    """Build a labeler that matches keywords in the span; ``template`` can anchor the match."""
    return Labeler(
        name, kinds, vote, "text", template.format(_build_keyword_pattern(keywords))
    )


def context(
    name: str, kinds: str, vote: bool, keywords: str, max_distance: int = 24
) -> Labeler:
    """Build a labeler that matches a keyword up to ``max_distance`` characters before the span."""
    return Labeler(
        name,
        kinds,
        vote,
        "before",
        rf"{_build_keyword_pattern(keywords)}[^\n0-9]{{0,{max_distance}}}\z",
    )


_NUMERIC_KINDS = "card account phone telephone identity"

LABELERS = (
    shape("checked pattern", " ".join(BASE_KINDS), FOR, ""),
    shape("bracketed at", "contact", FOR, r"(?i).*[\[(]at[\])]"),
    shape("IPv6 layout", "host", FOR, r"(?=.*\d)(?:.*::|(?:\w+:){7})"),
    shape(
        "card layout", "account", FOR, r"(?:\d{4}[ -]?){4}$|3\d{3}[ -]?\d{6}[ -]?\d{5}$"
    ),
    shape("IBAN layout", "account", FOR, r"[A-Z]{2}\d{2}"),
    shape(
        "dialling layout",
        "telephone",
        FOR,
        r"\(|\d{3}([ .-])\d{3}\1\d{4}$|0\d+[ /.-].{7,}",
    ),
    shape("social security layout", "identity", FOR, r"\d{3}-\d{2}-\d{4}$"),
    shape("key prefix", "secret", FOR, r"AKIA|AIza|eyJ|gh[opsu]_|[ps]k[-_]|xox[abp]-"),
    shape("one digit repeated", _NUMERIC_KINDS, AGAINST, r"\D*+(\d)(?:\D*+\1)++$"),
    shape(
        "placeholder", "secret", AGAINST, r"[$<{*/]|(?i:x{4}|your)|\p{L}\p{Ll}*+\W*+$"
    ),
    gazetteer("given name", "name", FOR, _GIVEN_NAMES, "^{}"),
    gazetteer("family name", "name", FOR, _FAMILY_NAMES, "{}$"),
    gazetteer("place word", "name", AGAINST, _PLACE_WORDS),
    gazetteer("street word", "address", FOR, _STREET_WORDS),
    gazetteer("mail provider", "email contact", FOR, _MAIL_PROVIDERS),
    gazetteer(
        "top-level domain", "email contact", FOR, "com de edu es fr net org uk", "{}$"
    ),
    context(
        "title",
        "name",
        FOR,
        "dr frau herr madame mme monsieur mr mrs ms prof sr sra",
        2,
    ),
    context(
        "introduction",
        "name",
        FOR,
        "dear name named patient regards signed sincerely",
        4,
    ),
    context(
        "mail cue",
        "email contact",
        FOR,
        "contact correo courriel email mail reach write",
    ),
    context("network cue", "ip host", FOR, "client host ip ipv6 login server"),
    context(
        "payment cue",
        "card account",
        FOR,
        "account card carte iban karte konto tarjeta",
    ),
    context("card issuer", "card account", FOR, _CARD_ISSUERS),
    context(
        "phone cue",
        "phone telephone",
        FOR,
        "call cell fax mobile phone tel telefon teléfono",
    ),
    context(
        "identity cue",
        "identity",
        FOR,
        "dni insurance licence license passport security ssn",
    ),
    context(
        "birth cue",
        "birthdate",
        FOR,
        "birth birthday born dob geboren nacida nacido né née",
    ),
    context(
        "secret cue",
        "secret",
        FOR,
        "apikey bearer key passwd password pwd secret token",
        5,
    ),
    context(
        "address cue",
        "address",
        FOR,
        "address adresse dirección live lives resides ship",
    ),
    context(
        "article cue",
        f"ip {_NUMERIC_KINDS}",
        AGAINST,
        "invoice isbn order serial sku version",
        12,
    ),
    context(
        "digest cue", "secret", AGAINST, "checksum commit digest hash revision", 12
    ),
    Labeler(
        "unit",
        _NUMERIC_KINDS,
        AGAINST,
        "after",
        r"^ ?(?:[%€]\W|(?:bytes|eur|kg|km|ms|usd)\b)",
    ),
)
