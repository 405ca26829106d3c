"""Generate candidate PII spans with regular expressions.

The patterns use possessive quantifiers and match only at the start of a character run. They find
the same matches as their backtracking forms, but in linear time and without recursing on long runs.
"""

from dataclasses import dataclass

from fareloom.functions.columns import text_sql
from fareloom.llm.frames import let, prefix_scan_sql

PII_TYPES = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CHARS_BEFORE, CHARS_AFTER = 32, 12

# SQL predicates that validate a matched ``value`` and its ``digits``.
LUHN = """
    aggregate(
        transform(split(reverse(digits), ''), (digit, n) -> int(digit) * (1 + n % 2)),
        0, (total, term) -> total + if(term > 9, term - 9, term)) % 10 = 0
"""
OCTETS = "forall(split(value, '[.]'), part -> nvl(try_cast(part AS int) <= 255, false))"

AREA_CODE = r"(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])"
AT = r"(?: ?[\[(](?i:at)[\])] ?| @ | AT )"
DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates spans of type ``kind`` from the leftmost non-overlapping matches of ``pattern``.

    ``trace`` is a cheap prefilter pattern found in every match, so most texts skip the full search.
    A match that satisfies the SQL predicate ``certain`` is redacted regardless of the model score.
    """

    kind: str
    trace: str
    pattern: str
    certain: str = "false"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    CandidateGenerator("ip", r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", OCTETS),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        f"length(digits) BETWEEN 13 AND 19 AND {LUHN}",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "length(digits) BETWEEN 9 AND 15",
    ),
    CandidateGenerator(
        "email",
        r"[\[(@]|AT",
        rf"(?<![\w.%+-])[\w.%+-]++{AT}[\w-]++(?:{DOT}[A-Za-z]++)++",
    ),
    CandidateGenerator(
        "ip",
        ":[0-9A-Fa-f:]",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}\b",
    ),
    CandidateGenerator(
        "card", "[0-9]{4}", r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        "[0-9]{2}",
        rf"(?<![\w+]){AREA_CODE}(?:\d{{2,4}}[ .-]){{0,3}}\d{{2,8}}\b",
    ),
    CandidateGenerator("ssn", "-[0-9]", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    CandidateGenerator(
        "iban",
        "[A-Z][0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "secret", "[0-9]", r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])[\w-]++"
    ),
)


def candidates_sql(text_expr: str) -> str:
    """Build SQL for the array of all candidate spans in a non-null text.

    Each has its ``generator``, ``kind``, ``start`` and ``end`` in code points, ``value``,
    ``digits``, the context ``before`` and ``after`` it, and a ``certain`` flag.
    """
    candidates = ", ".join(
        _generator_candidates_sql(text_expr, index)
        for index in range(len(CANDIDATE_GENERATORS))
    )
    return f"concat({candidates})"


def _generator_candidates_sql(text_expr: str, index: int) -> str:
    """Build SQL for one generator's candidate spans.

    Spark does not return match offsets, so they are computed from cumulative match and gap lengths.
    """
    generator = CANDIDATE_GENERATORS[index]
    pattern = text_sql(generator.pattern)
    candidate_struct = f"""
        named_struct(
            'generator', {index}, 'kind', '{generator.kind}',
            'start', ends[n + 1] - length(value), 'end', ends[n + 1],
            'value', value, 'digits', digits,
            'before', right(gaps[n], {CHARS_BEFORE}), 'after', left(gaps[n + 1], {CHARS_AFTER}),
            'certain', {generator.certain})
    """
    candidate = let("digits", "regexp_replace(value, '[^0-9]+', '')", candidate_struct)
    offset_deltas = "transform(matches, (value, n) -> length(gaps[n]) + length(value))"
    end_offsets = prefix_scan_sql(offset_deltas, "{} + {}".format)
    with_offsets = let(
        "ends", end_offsets, f"transform(matches, (value, n) -> {candidate})"
    )
    with_gaps = let("gaps", f"split({text_expr}, {pattern})", with_offsets)
    with_empty_check = f"if(size(matches) = 0, array(), {with_gaps})"
    candidates = let(
        "matches", f"regexp_extract_all({text_expr}, {pattern}, 0)", with_empty_check
    )
    return f"if({text_expr} RLIKE {text_sql(generator.trace)}, {candidates}, array())"
