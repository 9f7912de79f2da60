"""PII detection and redaction tests. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from riskframe.llm import jobs
from riskframe.llm.patterns import LabelModel
from riskframe.llm.pii import PiiModel
from riskframe.llm.pii_kinds import BASE_KINDS
from tests.llm.builders import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.plans import get_query_plan


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


# Reference regex and validator for each base PII kind.
REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

PII_CASES = {
    "Please call (415) 555-0134 today.": "Please call [LOCAL_PHONE] today.",
    "Write to jo.doe [at] gmail [dot] com now": "Write to [SPELLED_EMAIL] now",
    "The client 2001:db8:85a3::8a2e:370:7334 left.": "The client [IPV6] left.",
    "IBAN: DE89 3704 0044 0532 0130 00, thanks": "IBAN: [IBAN], thanks",
    "My SSN is 536-22-8145.": "My SSN is [SSN].",
    'api token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"': 'api token = "[SECRET]"',
    "I live at 42 Baker Street now.": "I live at [STREET_ADDRESS] now.",
    "Contact Maria Garcia or Mr. John Q. Public.": "Contact [PERSON] or Mr. [PERSON].",
    "😀 Ring +1 (415) 555-0134 or a@b.org": "😀 Ring [PHONE] or [EMAIL]",
    "4111 1111 1111 1111@pay.example.com": "[CARD]",
    "Yuki Tanaka met John Kowalski. Contact Chinedu Okafor": "[PERSON] met [PERSON]. Contact [PERSON]",
}
NON_PII_TEXTS = [
    "Order 415-555-0134 has shipped.",
    "Fixed in commit 9b0b3c6a43eb78aa99cbd7049c572391524f37a8.",
    "Licensed under the Apache License, Version 2.0 in New York.",
    "Number 4111 1111 1111 1112 at 12:30:45:10 on 300.1.1.1, code DE00 3704 0044 0532 0130 00",
]


def find_base_spans(text):
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(documents(spark, [*PII_CASES, *NON_PII_TEXTS] * 5))


def test_base_spans_match_reference_rules(spark, model):
    rng = random.Random(0)
    parts = [
        "a",
        "b.c",
        "@",
        "@x.y",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        "é😀",
        "1",
        "00",
        "255",
        "256",
        "1.2.3",
        "5550134",
    ]
    texts = [
        "".join(rng.choices([*parts, "4111111111111111", "\n"], k=rng.randint(0, 30)))
        for _ in range(3000)
    ]
    actual = model.find(documents(spark, [*texts, "a@b.c_d@e.f", None])).collect()
    for row in actual:
        assert [
            tuple(span)[:3] for span in row.spans if span.kind in BASE_KINDS
        ] == find_base_spans(row.text), row.text
    assert {span.kind for row in actual for span in row.spans} >= set(BASE_KINDS)


def test_label_model_redacts_additional_kinds_without_false_positives(spark, model):
    texts = [*PII_CASES, *NON_PII_TEXTS, None, "", "", generate_text(0, 500)]
    docs_df = add_conflicting_columns(documents(spark, texts))
    redacted_df = model.redact(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row.text for row in redacted_df.collect()] == [
        PII_CASES.get(text, text) for text in texts
    ]
    assert [span.kind for span in collect_by_id(model.find(docs_df))[8].spans] == [
        "phone",
        "email",
    ]


def test_long_runs_and_many_spans_take_linear_time(spark, model):
    texts = [
        "1" * 500_000,
        "a" * 500_000 + "@ 1",
        "1." * 200_000 + "x@y" + ".z" * 100_000,
        "é a@b.c " * 50_000,
    ]
    actual = (
        model.find(documents(spark, texts))
        .selectExpr("size(spans)", "array_max(spans.end)")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (0, None),
        (0, None),
        (50_001, len(texts[2])),
        (50_000, len(texts[3]) - 1),
    ]
    assert (
        model.redact(documents(spark, texts[3:])).first().text == "é [EMAIL] " * 50_000
    )


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.65])
    y_true = np.where(rng.random(50_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((50_000, 3)) < accuracies, y_true, -y_true)
    model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), assumed=[0.7] * 3
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert np.mean((model.posterior(votes) > 0.5) == (y_true[:, 0] > 0)) > np.mean(
        votes.sum(axis=1) * y_true[:, 0] > 0
    )


def test_fit_downweights_unreliable_labeler(spark):
    # The preceding-article labeler always disagrees with the other two here, so one vote outweighs it after fitting.
    corpus_df = documents(spark, ["the John Kowalski"] * 300)
    test_df = documents(spark, ["the Yuki Tanaka"])
    fitted_text, untrained_text = (
        PiiModel.fit(df).redact(test_df).first().text
        for df in (corpus_df, corpus_df.limit(0))
    )
    assert (fitted_text, untrained_text) == ("the [PERSON]", "the Yuki Tanaka")


def test_model_fitted_on_empty_input_redacts_unambiguous_pii(spark):
    untrained = PiiModel.fit(documents(spark, []))
    assert untrained.find(documents(spark, [])).collect() == []
    assert (
        untrained.redact(documents(spark, ["My SSN is 536-22-8145."])).first().text
        == "My SSN is [SSN]."
    )


def test_detection_plan_has_no_python_udf_or_shuffle(spark, model, data_dir):
    plan = get_query_plan(
        model.find(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_report_counts_and_hashes_base_spans(spark, data_dir):
    report = collect_by_id(jobs.personal_data_report(spark, data_dir))
    for doc_id, row in collect_by_id(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).items():
        spans = [":".join(map(str, span)) for span in find_base_spans(row.text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        assert list(report[doc_id][:6]) == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        ]
        assert set(spans) <= set(report[doc_id].spans.split(","))
