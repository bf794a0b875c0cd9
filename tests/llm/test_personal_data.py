"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from copydesk.llm.personal_data import find_personal_data, redact
from copydesk.llm.queries import personal_data_report
from copydesk.llm.span_candidates import generate_candidate_spans
from copydesk.llm.span_model import SpanModel, fit_span_model
from copydesk.session import create_small_dataframe
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents,
    generate_prose,
    with_clashing_columns,
)

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, spans array<struct<start: long, end: long>>"
CARD_NUMBER = "4111111111111111"
# (prefix, value template, is_personal). In a template, 9 is a decimal digit and x is a hexadecimal digit.
VALUE_TEMPLATES = [
    ("call ", "(999) 555-9999", True),
    ("", "999-99-9999", True),
    ("password=", "xxxxxxxxxxxxxxx9a", True),
    ("token: ", "xxxxxxxxxxxxxxx9a", True),
    ("commit=", "xxxxxxxxxxxxxxx9a", False),
    ("color: ", "xxxxxxxxxxxxxxx9a", False),
    ("", "2019-09-19", False),
    ("order ", "9999999999", False),
    ("phone ", "9999999999", True),
]


def generate_labelled_rows(doc_ids):
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        prefix, template, is_personal = rng.choice(VALUE_TEMPLATES)
        value = "".join(
            rng.choice({"9": "0123456789", "x": "0123456789abcdef"}.get(char, char))
            for char in template
        )
        left_context = f"{generate_prose(doc_id, 3)} {prefix}"
        span = {"start": len(left_context), "end": len(left_context + value)}
        yield doc_id, f"{left_context}{value} {generate_prose(-doc_id, 3)}", [
            span
        ] * is_personal


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(
        create_small_dataframe(
            spark, generate_labelled_rows(range(900)), LABELLED_SCHEMA
        ),
        sample_rows=700,
        n_trees=4,
    )


def find_baseline_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        weighted = [
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(value)))
        ]
        return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_detected_spans(documents, model):
    rows_by_id = collect_by_doc_id(find_personal_data(documents, model))
    return [
        [
            (span["kind"], span["start"], span["end"])
            for span in rows_by_id[doc_id]["spans"]
        ]
        for doc_id in sorted(rows_by_id)
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(7)
    parts = [
        *"@.+- _%(😀\n",
        "a",
        "b.c",
        "a@b.c",
        "1",
        "0255",
        "256",
        "1.2.",
        "9.8.7.6",
        "+49 30",
        "5551234",
        CARD_NUMBER,
        "٣",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(3000)],
    ]
    assert collect_detected_spans(create_documents(spark, texts), None) == [
        find_baseline_spans(text or "") for text in texts
    ]


def test_long_non_matching_runs_take_linear_time(spark):
    runs = [
        "x" * 400_000,
        "7" * 400_000,
        "a=" * 200_000,
        "1-" * 200_000,
        "a." * 200_000,
        "ab:" * 100_000,
    ]
    detected = collect_detected_spans(
        create_documents(spark, [f"{run} ann@example.com 192.0.2.1" for run in runs]),
        None,
    )
    assert [[kind for kind, _, _ in spans] for spans in detected] == [
        ["email", "ip"]
    ] * len(runs)


def test_generates_overlapping_candidate_spans(spark):
    text = f"+1 (202) 555-0143 {CARD_NUMBER}, ann [at] example [dot] com, DE89370400440532013000 2001:db8::7 key='abc123'"
    candidates = {
        value
        for (value,) in collect_sorted_rows(
            generate_candidate_spans(create_documents(spark, [text])).where(
                "NOT is_base"
            ),
            "value",
        )
    }
    assert candidates >= {
        "+1 (202) 555-0143",
        "(202) 555-0143",
        f"555-0143 {CARD_NUMBER}",
        CARD_NUMBER,
        "abc123",
    }
    assert candidates >= {
        "ann [at] example [dot] com",
        "DE89370400440532013000",
        "2001:db8::7",
    }


def test_model_classifies_unseen_values_by_format_and_context(spark, model):
    holdout_rows = list(generate_labelled_rows(range(1000, 1400)))
    detected = collect_detected_spans(
        create_small_dataframe(spark, holdout_rows, LABELLED_SCHEMA), model
    )
    labels = [
        [(span["start"], span["end"]) for span in spans] for _, _, spans in holdout_rows
    ]
    is_correct = [
        [span[1:] for span in spans] == expected
        for spans, expected in zip(detected, labels)
    ]
    assert sum(is_correct) >= 0.98 * len(holdout_rows)
    assert model.thresholds.keys() == {"number", "secret"}


def test_redaction_with_reloaded_model_preserves_rows_and_columns(
    spark, model, tmp_path
):
    model.save(spark, str(tmp_path))
    expected_redactions = {
        "😀 ann@example.com, call (202) 555-0143 or 192.0.2.1": "😀 [EMAIL], call [NUMBER] or [IP]",
        "root@192.0.2.1 overlaps": "[EMAIL] overlaps",
        "password=0123456789abcde9a": "password=[SECRET]",
        "Nothing since 2019-09-19.": "Nothing since 2019-09-19.",
        "": "",
        None: None,
    }
    documents = with_clashing_columns(
        create_small_dataframe(
            spark, [(None, text) for text in expected_redactions] * 2, DOCUMENT_SCHEMA
        )
    )
    result = redact(documents, SpanModel.load(spark, str(tmp_path)))
    assert result.columns == documents.columns
    assert_rows(
        result.select("text", "spans"),
        [(text, "spans") for text in expected_redactions.values()] * 2,
    )


def test_report_without_labels_uses_base_spans_and_deduplicates_rows(spark):
    rows = [
        (1, f"+49 30 1234567, {CARD_NUMBER} b@example.com a@example.com"),
        (2, None),
    ]
    serialized_spans = "email:33:46,email:47:60,card:16:32,phone:0:14"
    assert_rows(
        personal_data_report(
            create_small_dataframe(spark, rows * 2, DOCUMENT_SCHEMA),
            create_small_dataframe(spark, [], LABELLED_SCHEMA),
        ),
        [
            (
                1,
                2,
                0,
                1,
                1,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            ),
            (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
        ],
    )
