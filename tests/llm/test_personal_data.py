"""All addresses, numbers and keys in this module are synthetic test data."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_texts
from touchline.llm import queries
from touchline.llm.personal_data import mask_personal_data, detect_pii_spans


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text):
    candidates = (
        (kind, match)
        for kind, (pattern, _) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in candidates
        if REFERENCE_RULES[kind][1](match[0])
    ]


def collect_spans(texts):
    spans_df = documents(enumerate(texts)).select(
        "doc_id", detect_pii_spans(F.col("text"))
    )
    return [spans for _, spans in sorted(spans_df.collect())]


def test_query_matches_reference_regexes(spark, sample):
    texts = read_texts(sample)
    rows = queries.pii_scan(spark, sample).collect()
    assert len(rows) == len(texts) and any(row.n_card for row in rows)
    for row in rows:
        expected = reference_spans(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)


def test_fuzzed_near_misses_match_reference_regexes():
    rng = random.Random(3)
    fragments = [*"0149..  --+@@()_aé🥅\n", "255", "256", "0001", "1.2.3", "a@b.c"]
    fragments += ["+44 20", "4111 1111", "4111111111111111"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in collect_spans(texts)
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_RULES)


def test_checksums_and_context_determine_detection_and_score():
    cases = {
        "IBAN GB82 WEST 1234 5698 7654 32 BIC": [("iban", 1.0)],
        "GB82 WEST 1234 5698 7654 33": [],
        "card 4111-1111-1111-1111": [("card", 1.0)],
        "4111-1111-1111-1111": [("card", 0.8)],
        "order 4111-1111-1111-1111": [("card", 0.6)],
        "card 4111-1111-1111-1112": [],
        "SSN: 123-45-6789": [("ssn", 0.65)],
        "part 123-45-6789": [],
        "ssn 000-45-6789": [],
        "call (202) 555-0143": [("local_phone", 0.65)],
        "call +1 (202) 555-0143": [("phone", 1.0)],
        "202-555-0143": [],
        'api_key = "0a1b2c3d4e5f0a1b2c3d4e5f"': [("secret", 0.65)],
        "commit 0a1b2c3d4e5f0a1b2c3d4e5f": [],
        "AKIA" + "X" * 16: [("access_key", 0.8)],
    }
    assert [
        [(span.kind, span.score) for span in spans] for spans in collect_spans(cases)
    ] == list(cases.values())


def test_context_window_extends_past_adjacent_candidates():
    # The numbers and the key are synthetic test data.
    cases = {
        "SSN: 123-45-6789, 234-56-7890": "SSN: <SSN>, <SSN>",
        "SSN: 000-45-6789, 234-56-7890": "SSN: 000-45-6789, <SSN>",
        "123-45-6789, 234-56-7890 (SSN)": "<SSN>, <SSN> (SSN)",
        "call (202) 555-0143 or (202) 555-0144": "call <LOCAL_PHONE> or <LOCAL_PHONE>",
        "aws_secret_access_key = 0a1b2c3d4e5f0a1b2c3d4e5f": "aws_secret_access_key = <SECRET>",
    }
    assert [
        row.text for row in mask_personal_data(documents(enumerate(cases))).collect()
    ] == list(cases.values())


def test_context_window_ends_40_code_points_from_span():
    # The number is synthetic test data.
    gaps = [filler * width for filler in " é🥅\ufeff" for width in (37, 38)]
    texts = [
        text
        for gap in gaps
        for text in (f"ssn{gap}123-45-6789", f"123-45-6789{gap}ssn")
    ]
    assert [len(spans) for spans in collect_spans(texts)] == [1, 1, 0, 0] * 4


def test_masking_replaces_overlapping_spans_once_and_preserves_other_data():
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        "🥅 a@b.example﻿ at 10.0.0.1.": "🥅 <EMAIL>﻿ at <IP>.",
        "x@10.0.0.1.example +1 202 555 0143": "<EMAIL> <PHONE>",
        "é a@b.example," * 20_000: "é <EMAIL>," * 20_000,
        "a" * 300_000 + "@" + "1 " * 300_000: "a" * 300_000 + "@" + "1 " * 300_000,
    }
    docs_df = documents([(None, text) for text in cases] * 2)
    masked_df = mask_personal_data(docs_df)
    rows = masked_df.collect()
    assert [row.text for row in rows] == list(cases.values()) * 2
    assert masked_df.columns == docs_df.columns and {row.spans for row in rows} == {
        "extra"
    }
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert not re.search("Exchange|Python", get_physical_plan(masked_df))


@pytest.mark.parametrize(
    "operator",
    [mask_personal_data, lambda df: df.select(detect_pii_spans(F.col("text")))],
)
def test_empty_input(operator):
    assert operator(documents([])).collect() == []
