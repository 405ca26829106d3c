"""Format and context features of a candidate span, encoded as small integers for the tree model."""

from fareloom.functions.columns import array_sql, text_sql
from fareloom.llm.frames import let
from fareloom.llm.pii.candidates import CANDIDATE_GENERATORS, LUHN, OCTETS

# Context words that typically precede PII, a credential or a non-PII number, in English, German,
# French and Spanish.
PII_CUES = tuple(
    "account call card carte compte contact correo cuenta fax iban ip karte konto mail mastercard "
    "mobile phone ssn tarjeta tel telefon visa".split()
)
SECRET_CUES = tuple(
    "api_key bearer clave jeton key password passwort secret token".split()
)
NON_PII_CUES = tuple(
    "bestellung build checksum commande commit factura facture invoice isbn order pedido rechnung "
    "section serial sku timestamp total tracking version".split()
)


def _matches_sql(field: str, pattern: str) -> str:
    return f"span.{field} RLIKE {text_sql(pattern)}"


def _match_count_sql(pattern: str) -> str:
    return f"regexp_count(span.value, {text_sql(pattern)})"


def _follows_cue_sql(cues: tuple[str, ...]) -> str:
    return _matches_sql(
        "before", rf"(?i)(?<![a-z])(?:{'|'.join(cues)})\W+(?:\w+\W+)?\z"
    )


FEATURES = {
    **{
        f"generator_{n}": f"span.generator = {n}"
        for n in range(len(CANDIDATE_GENERATORS))
    },
    "n_chars": "length(value)",
    "n_digits": "length(digits)",
    "n_letters": _match_count_sql("[A-Za-z]"),
    "n_digit_groups": _match_count_sql("[0-9]+"),
    "n_dashes": _match_count_sql("-"),
    "n_spaces": _match_count_sql(" "),
    "n_dots": _match_count_sql("[.]"),
    "first_group": "length(regexp_extract(value, '[0-9]+', 0))",
    "last_group": "length(regexp_extract(reverse(value), '[0-9]+', 0))",
    "different_digits": "size(array_distinct(split(digits, '')))",
    "has_brackets": _matches_sql("value", r"[\[(]"),
    "passes_luhn": f"length(digits) BETWEEN 13 AND 19 AND {LUHN}",
    "all_octets": OCTETS,
    "like_a_date": _matches_sql(
        "value", r"^(?:[0-3]?\d[./-][01]?\d[./-])?(?:19|20)\d\d\b"
    ),
    "inside_a_word": _matches_sql("before", r"\w\z")
    + " OR "
    + _matches_sql("after", r"^\w"),
    "inside_a_number": _matches_sql("before", r"\d[.,/-]\z")
    + " OR "
    + _matches_sql("after", r"^[.,/:-]\d"),
    "assigned": _matches_sql("before", r"[=:] *['\x22]?\z"),
    "personal_cue": _follows_cue_sql(PII_CUES),
    "secret_cue": _follows_cue_sql(SECRET_CUES),
    "harmless_cue": _follows_cue_sql(NON_PII_CUES),
}


def features_sql() -> str:
    """Return the SQL expression for the feature array of the candidate named ``span``."""
    features = array_sql(f"int({feature})" for feature in FEATURES.values())
    return let("value", "span.value", let("digits", "span.digits", features))
