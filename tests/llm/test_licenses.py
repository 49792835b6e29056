import random
import re
from fractions import Fraction
from itertools import pairwise, product

from tests.builders import frame
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_texts
from touchline.llm import queries
from touchline.llm.license_notices import PHRASES
from touchline.llm.licenses import find_matching_blocks, scan_licenses


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_phrase_positions(text):
    words = tokenize(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    candidates = product(range(len(words)), phrases)
    return [
        (pos, label)
        for pos, (phrase, label) in candidates
        if words[pos : pos + len(phrase)] == phrase
    ]


def test_query_matches_brute_force_scan(spark, sample):
    texts = read_texts(sample)
    rows = queries.license_scan(spark, sample).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        starts = [pos for pos, _ in reference_phrase_positions(text)]
        labels = {label for _, label in reference_phrase_positions(text)}
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(tokenize(text)),
            len(starts),
            *start_bounds,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert ("mit" in row.labels) == (
            "under the mit license" in " ".join(tokenize(text))
        )


def test_candidate_filters_have_no_false_negatives():
    rng, threshold = random.Random(5), Fraction(2, 3)

    def generate_sentence(max_words):
        return " ".join(
            rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randint(0, max_words))
        )

    templates = sorted({generate_sentence(14) for _ in range(30)})
    blocks = [[generate_sentence(25) + " end" for _ in range(3)] for _ in range(100)]
    expected = []
    for doc_id, paragraphs in enumerate(blocks):
        for block_index, paragraph in enumerate(paragraphs):
            for template in templates:
                template_bigrams = set(pairwise(template.split()))
                shared_bigrams = template_bigrams & set(pairwise(paragraph.split()))
                if template_bigrams and len(shared_bigrams) >= threshold * len(
                    template_bigrams
                ):
                    expected.append(
                        (
                            doc_id,
                            block_index,
                            template,
                            len(shared_bigrams) / len(template_bigrams),
                        )
                    )

    docs = documents(enumerate("\n\n".join(paragraphs) for paragraphs in blocks))
    templates_df = frame(
        [{"label": "x", "template": template} for template in templates],
        "label string, template string",
    )
    matches_df = find_matching_blocks(docs, templates_df, threshold).select(
        "row.doc_id", "block", "template", "containment"
    )
    assert len(expected) > 100 and sorted(matches_df.collect()) == expected


def test_handles_edge_cases_and_reworded_multiline_notice():
    notice = (
        "Title.\nPermission is hereby granted, free of charge, to anybody\n"
        "obtaining a copy of this software and\nassociated documentation files."
    )
    long_text = f"{generate_text(1, 100_000)} CC-BY cc by"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, notice),
        (None, notice),
        (None, "nothing here"),
        (1, long_text),
    ]
    expected_notices = {notice: [(0, "mit", 16 / 19)]}
    actual = [
        (row.doc_id, row.n_words, row.phrases, row.notices)
        for row in scan_licenses(documents(rows)).collect()
    ]
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        actual.remove(
            (
                doc_id,
                len(tokenize(text)),
                reference_phrase_positions(text),
                expected_notices.get(text, []),
            )
        )


def test_splits_blocks_only_on_blank_lines():
    # Synthetic license notice.
    sentences = [
        "You may copy this work freely.",
        "Its authors give no warranty whatsoever.",
    ]
    templates_df = frame(
        [{"label": "x", "template": " ".join(sentences)}],
        "label string, template string",
    )
    line_endings = ["\n", "\r\n"]
    blank_lines = ["\n\n", "\r\n\r\n", "\n \t\n"]
    docs = documents(
        enumerate(
            f"Title.\n\n{separator.join(sentences)}"
            for separator in line_endings + blank_lines
        )
    )
    actual = [
        row.notices for row in sorted(scan_licenses(docs, templates_df).collect())
    ]
    assert actual == [[(1, "x", 1.0)]] * len(line_endings) + [[]] * len(blank_lines)


def test_empty_input():
    assert scan_licenses(documents([])).collect() == []
