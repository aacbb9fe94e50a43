"""Test per-section token counts against a reference built on the tokenizer library's offsets."""

import os
import random
from collections import Counter

import pytest

from crustline.llm.token_counts import (
    ALLOCATION_RULES,
    count_section_tokens,
    concat_fields,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    library_tokenizer,
    generate_text,
)
from tests.support import assert_same_rows, create_df, physical_plan

SPAN_DOCUMENT_SCHEMA = "doc_id bigint, text string, spans array<struct<name: string, start: int, end: int>>"


def reference_token_attribution(
    doc_id, text, spans, rule, tokenizer_file
) -> list[tuple]:
    token_counts = Counter()
    crossing_counts = Counter()
    encoding = library_tokenizer(tokenizer_file).encode(text, add_special_tokens=False)
    for token_start, token_end in encoding.offsets:
        overlaps = {
            n: min(token_end, end) - max(token_start, start)
            for n, (_, start, end) in enumerate(spans)
        }
        overlapping_spans = [n for n, n_chars in overlaps.items() if n_chars > 0]
        priority_key = {
            "most": overlaps.get,
            "first": lambda n: -n,
            "last": lambda n: n,
        }[rule]
        assigned_span = max(overlapping_spans, key=priority_key, default=None)
        token_counts[assigned_span] += 1
        crossing_counts[assigned_span] += len(overlapping_spans) > 1
    rows = [
        (doc_id, n, *span, token_counts[n], crossing_counts[n])
        for n, span in enumerate(spans)
    ]
    if token_counts[None] or not spans:
        rows.append((doc_id, None, None, None, None, token_counts[None], 0))
    return rows


@pytest.mark.parametrize(
    ("rule", "tokenizer"),
    [*((rule, "byte_bpe_50k") for rule in ALLOCATION_RULES), ("most", "word_bpe_49k")],
)
def test_counts_match_reference_on_random_sections(spark, rule, tokenizer):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], f"{tokenizer}.json")
    rng, rows = random.Random(0), []
    for doc_id in range(40):
        text = f"{generate_text(doc_id, 6)} 🍕辛 internationalization"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=doc_id))
        spans = [
            (f"s{a}", a, b)
            for a, b in zip(boundaries, boundaries[1:])
            if rng.random() < 0.8
        ]
        rows.append((doc_id, text, spans))
    counts_df = count_section_tokens(
        create_df(spark, SPAN_DOCUMENT_SCHEMA, rows), "spans", rule, tokenizer_file
    )
    assert_same_rows(
        counts_df,
        [
            section
            for row in rows
            for section in reference_token_attribution(*row, rule, tokenizer_file)
        ],
    )


@pytest.mark.parametrize(("rule", "counts"), [("most", [1, 1]), ("first", [2, 0])])
def test_token_spanning_two_fields_follows_allocation_rule(spark, rule, counts):
    record_df = create_df(
        spark, "doc_id int, a string, b string, c string", [(1, "Hi ", "world", None)]
    )
    counts_df = count_section_tokens(
        concat_fields(record_df, "abc", separator=""), "sections", rule
    )
    assert_same_rows(counts_df.select("name", "n_tokens"), zip("abc", [*counts, 0]))


def test_handles_unordered_overlapping_and_malformed_spans(spark):
    spans = [("b", 2, 99), None, ("open", 1, None), (None, -5, 3)]
    docs_df = create_df(
        spark, SPAN_DOCUMENT_SCHEMA, [(1, "one two three", spans), (2, "four", None)]
    )
    assert_same_rows(
        count_section_tokens(docs_df, "spans"),
        [
            (1, 0, None, 0, 3, 1, 0),
            (1, 1, "b", 3, 13, 2, 0),
            (2, None, None, None, None, 1, 0),
        ],
    )


def test_paragraph_counts_sum_to_document_totals_without_shuffle(spark):
    counts_df = count_section_tokens(
        create_documents_df(spark, EDGE_CASE_ROWS, "counts", "section", "name")
    )
    assert "Exchange" not in physical_plan(counts_df)
    actual = Counter()
    expected = Counter()
    rows = counts_df.collect()
    for row in rows:
        actual[row.doc_id] += row.n_tokens
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(reference_token_ids(text))
    assert dict(actual) == dict(expected)
    assert [row.name for row in rows if row.doc_id == -7] == [
        "lead",
        "paragraph",
        "paragraph",
    ]


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    assert count_section_tokens(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(create_documents_df(spark, []), rule="split")
