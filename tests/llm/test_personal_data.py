"""Tests for PII detection and redaction. All addresses, numbers and tokens are synthetic."""

import hashlib
import random
import re

import pytest

from fareloom.llm import queries
from fareloom.llm.pii.detector import detect_pii, fit_detector
from fareloom.llm.pii.examples import generate_synthetic_examples
from tests.compare import to_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    stored,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTION_CASES = {
    "🚕 write to ada.1@mail.example.com.": "🚕 write to [EMAIL].",
    "or to ada [at] example [dot] org today": "or to [EMAIL] today",
    "hosts 192.0.2.17 and 2001:db8::8a2e:370": "hosts [IP] and [IP]",
    "paid by 4111 1111 1111 1111!": "paid by [CARD]!",
    "mistyped 4929173655018347 5307289164450923 twice": "mistyped [CARD] [CARD] twice",
    "ring +1 (202) 555-0143 or (202) 555-0178": "ring [PHONE] or [PHONE]",
    "SSN: 987-65-4321": "SSN: [SSN]",
    "into XX12 3456 7890 1234 5678 90 soon": "into [IBAN] soon",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"': 'token = "[SECRET]"',
    "nested x@192.0.2.1 too": "nested [EMAIL] too",
}
NON_PII_TEXTS = [
    "Licensed under CC BY-NC 4.0, version 3.",
    "on 2024-05-17 at 12:30:45, or 17.05.2024, in 1990-2005",
    "pi is 3.1415926535897932 and the sum 1 250 000",
    "invoice 4929173655018347, commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567",
]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_query_detects_reference_and_additional_spans_without_flagging_prose(
    spark, medium_data
):
    by_id = {
        row.doc_id: row for row in queries.personal_data(spark, medium_data).collect()
    }
    for doc_id, text in stored(medium_data, "documents", "doc_id", "text"):
        row, reference_spans = by_id.pop(doc_id), reference_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in reference_spans]
        kinds = [kind for kind, _, _ in reference_spans]
        assert all(row[f"n_{kind}"] == kinds.count(kind) for kind in REFERENCE_PATTERNS)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        card_spans = [
            "card:%d:%d" % match.span() for match in re.finditer(r"\b\d{16}\b", text)
        ]
        assert set(serialized_spans + card_spans) <= set(row.spans.split(","))
        assert re.search(r"@|\d\d", text) or not row.spans
    assert not by_id


def test_spans_marked_certain_match_reference_patterns(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"0011259..-- @@a+(_é🚕\n",
        "4111111111111111",
        "1.2.3",
        "256",
        "0000000000007",
        "x.y",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(1000)]
    rows += [(-1, "a@b.c_d@e.f+g@h.i"), (-2, "1.2.3.4.5.6.7.8 999.1.1.1.1")]
    result_df = detect_pii(make_documents_df(spark, rows), detector)
    for text, spans in to_tuples(result_df.select("text", "spans")):
        certain_spans = [tuple(span.values())[:3] for span in spans if span["certain"]]
        assert certain_spans == reference_pii_spans(text)


def test_redaction_depends_on_format_and_context(spark, detector):
    expected = REDACTION_CASES | {text: text for text in NON_PII_TEXTS}
    result_df = detect_pii(
        make_documents_df(spark, list(enumerate(expected))), detector
    )
    assert dict(to_tuples(result_df.select("text", "redacted"))) == expected


def test_handles_edge_case_rows_and_long_repetitive_texts(spark, detector):
    long_texts = ["a" * 200_000 + " @ 1.5", "1 " * 100_000, "7" * 100_000 + ".1"]
    rows = [
        *make_edge_case_rows(),
        *enumerate(long_texts),
        (5, "é a@b.c " * 5000),
        (6, "x@" + "y." * 50_000 + "z"),
    ]
    actual = detect_pii(
        with_conflicting_columns(make_documents_df(spark, rows)), detector
    ).collect()
    assert len(actual) == len(rows)
    redacted_by_id = {
        row.doc_id: row.redacted for row in actual if row.redacted != (row.text or "")
    }
    assert redacted_by_id == {5: "é [EMAIL] " * 5000, 6: "[EMAIL]"}


def test_detection_uses_no_shuffles_or_python_udfs(spark, small_data, detector):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(detect_pii(docs_df, detector))
    )


def test_handles_empty_input_and_empty_training_set(spark, detector):
    assert detect_pii(make_documents_df(spark, []), detector).collect() == []
    untrained_detector = fit_detector(generate_synthetic_examples(spark).limit(0))
    result_df = detect_pii(
        make_documents_df(spark, [(1, "a@b.c 987-65-4321")]), untrained_detector
    )
    assert result_df.first().redacted == "[EMAIL] 987-65-4321"
