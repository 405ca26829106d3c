"""Synthetic labeled sentences for training a PII detector when no hand-labeled data is available.

Every value is generated at random from a template, so the examples contain no real personal data.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.columns import array_sql, text_sql
from fareloom.llm.frames import literal_table
from fareloom.llm.pii.features import NON_PII_CUES, PII_CUES, SECRET_CUES

# Maps each template placeholder to the characters that can replace it.
ALPHABETS = {
    "#": "0123456789",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "%": "0123456789abcdef",
    "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
NEUTRAL_WORDS = ("", "and", "avec", "de", "is", "los", "mit", "see", "the", "with")
CUE_SEPARATORS = (" ", " ", " ", ": ", "=", ' = "', " is ", "\n")
ENDINGS = ("", " and so on", ".", ", then", '" next', "\n", "!")


@dataclass(frozen=True)
class ExampleFamily:
    """Value templates (``shapes``) and preceding ``cues`` for a PII ``kind`` (None for non-PII)."""

    kind: str | None
    cues: tuple[str, ...]
    shapes: tuple[str, ...]


# A card or phone number counts as PII even if mistyped, unless it follows a non-PII cue.
CARDS = (
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "3### ###### #####",
)
PHONES = (
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0# ## ## ## ##",
    "0## #### ####",
)
LOOSE_PHONES = ("###-####", "0###/######", "### ### ###", "### ### ####")
SPELLED_EMAILS = ("~~~~ [at] ~~~~ [dot] ~~~", "~~~(at)~~~~~.~~", "~~~ AT ~~~~ DOT ~~")
SSNS = ("###-##-####",)
TOKENS = (
    "%" * 32,
    "%" * 40,
    "%" * 64,
    "*" * 23 + "#",
    "~~_" + "*" * 35 + "#",
    "^" * 16 + "#^#^",
)
GENERIC_CUES = (*NEUTRAL_WORDS, *NEUTRAL_WORDS, *PII_CUES)

EXAMPLE_FAMILIES = (
    ExampleFamily(
        "email",
        GENERIC_CUES,
        ("~~~~.##@~~~~~.~~~", "~~~~~@~~~#.~~~~~.~~", *SPELLED_EMAILS),
    ),
    ExampleFamily(
        "ip", GENERIC_CUES, ("1##.##.1##.#", "2%%%:%%%::%%:%%%%", "2%%%" + ":%%%%" * 7)
    ),
    ExampleFamily("card", GENERIC_CUES, CARDS),
    ExampleFamily(
        "phone", GENERIC_CUES, ("+# (###) ###-####", "+## ## #### ####", *PHONES)
    ),
    ExampleFamily("phone", PII_CUES, LOOSE_PHONES),
    ExampleFamily("ssn", GENERIC_CUES, SSNS),
    ExampleFamily(
        "iban", GENERIC_CUES, ("^^## #### #### #### #### ##", "^^##^^^^##############")
    ),
    ExampleFamily("secret", SECRET_CUES, TOKENS),
    ExampleFamily(None, NON_PII_CUES, (*CARDS, *PHONES, *SSNS)),
    ExampleFamily(
        None, (*NEUTRAL_WORDS, *NON_PII_CUES), (*TOKENS, *LOOSE_PHONES, "~~~~ @ #.##")
    ),
    ExampleFamily(
        None,
        (*NEUTRAL_WORDS, *NEUTRAL_WORDS, *NON_PII_CUES),
        (
            "20##-0#-1#",
            "20##-0#-1# 1#:3#:2#",
            "1#.0#.20##",
            "19##-20##",
            "20##0#1#1#3#2#",
            "1############",
            "#" * 18,
            "#" * 24,
            "#." + "#" * 16,
            "#" * 16 + ".##",
            "##.######",
            "### ###",
            "## ### ### ###",
            "## ## ##",
            "# # # # # # # # # # # # # # # #",
            "978-#-###-#####-#",
            "#000000000000000",
            "#.#.3###.##",
            "+#.##",
            "+## ###",
            "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
            "~~~~~~_~~~~~~~~_~~~~~~#",
            "~" * 24 + "#",
        ),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, examples_per_template: int = 120
) -> DataFrame:
    """Generate short, deterministic examples, each with a ``text`` and its PII ``spans``."""

    def choice_sql(options: str, salt: str) -> str:
        return f"{options}[pmod(xxhash64(shape, kind, draw, {salt}), size({options}))]"

    def string_array_sql(values: tuple[str, ...] | str) -> str:
        return array_sql(map(text_sql, values))

    when_clauses = " ".join(
        f"WHEN {text_sql(placeholder)} THEN {choice_sql(string_array_sql(alphabet), 'n')}"
        for placeholder, alphabet in ALPHABETS.items()
    )
    char_sql = f"CASE mark {when_clauses} ELSE mark END"
    value_sql = f"array_join(transform(split(shape, ''), (mark, n) -> {char_sql}), '')"
    prefix_sql = f"concat({choice_sql('cues', '-1')}, {choice_sql(string_array_sql(CUE_SEPARATORS), '-2')})"
    span_sql = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead) + length(value))"
    schema = "kind: string, cues: array<string>, shapes: array<string>"
    return (
        literal_table(spark, [asdict(family) for family in EXAMPLE_FAMILIES], schema)
        .selectExpr("*", "explode(shapes) AS shape")
        .selectExpr("*", f"explode(sequence(1, {examples_per_template:d})) AS draw")
        .selectExpr("*", f"{prefix_sql} AS lead", f"{value_sql} AS value")
        .selectExpr(
            f"concat(lead, value, {choice_sql(string_array_sql(ENDINGS), '-3')}) AS text",
            f"if(kind IS NULL, array(), array({span_sql})) AS spans",
        )
    )
