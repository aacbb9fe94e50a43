"""Count tokens per document field or section from a single tokenisation of the full text.

Tokenising sections separately would change the tokens at their boundaries, so the counts would not
sum to the model's input length. Instead, each token's character span is joined to the sections it
overlaps. A token that overlaps one section is assigned to it. A token that overlaps several is
assigned to exactly one, according to the allocation rule:

``most``   the section containing most of its characters, with ties going to the earliest;
``first``  the earliest overlapping section;
``last``   the latest overlapping section.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    inline,
    length,
    lit,
    struct,
)

from crustline.llm.tokens import Encoder, broadcast_encoder
from crustline.llm.words import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from crustline.llm.workers import make_text_udf

ALLOCATION_RULES = ("most", "first", "last")
# The first non-empty line is the lead and later ones are paragraphs, including trailing newlines.
LEAD_AND_PARAGRAPHS_PATTERN = re.compile(
    r"(?P<lead>\A\n*[^\n]+\n*)|(?P<paragraph>[^\n]+\n*)"
)

SECTION_COUNTS_TYPE = pa.struct(
    {
        "section": pa.int32(),
        "name": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "n_tokens": pa.int64(),
        "n_crossing": pa.int64(),
    }
)

Section = tuple[str | None, int, int]


def count_section_tokens(
    docs_df: DataFrame,
    sections: str | re.Pattern = LEAD_AND_PARAGRAPHS_PATTERN,
    rule: str = "most",
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Count the tokens in each section of each document without a shuffle.

    ``sections`` is either a compiled regex whose matches define the sections and whose named groups
    label them, or the name of an array column of ``(name, start, end)`` structs with zero-based,
    end-exclusive character offsets.

    Returns ``doc_id``, ``section`` (zero-based index by position), ``name``, ``start``, ``end``,
    ``n_tokens``, and ``n_crossing`` (the section's tokens that also overlap another section).
    Tokens outside all sections are counted in a row with a null ``section``, so a document's rows
    sum to its total token count. A document with no sections, such as a null or empty text,
    produces only that row.

    Spans are clipped to the text, and spans with a null bound are ignored. Where spans overlap, the
    earlier one keeps the shared characters. Each input row is counted independently, regardless of
    its id. Other columns are dropped, and empty input returns no rows.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")
    encoder = broadcast_encoder(docs_df.sparkSession, tokenizer_file)

    def attribute_tokens(
        texts: list[bytes], span_lists: pa.Array | None = None
    ) -> pa.Array:
        if span_lists is None:
            sections_by_doc = [
                _find_sections(sections, text.decode()) for text in texts
            ]
        else:
            pairs = zip(span_lists.to_pylist(), texts)
            sections_by_doc = [
                list(_iter_disjoint_sections(spans or (), len(text.decode())))
                for spans, text in pairs
            ]
        return _count_tokens_by_section(encoder(), texts, sections_by_doc, rule)

    input_cols = ["text", sections] if isinstance(sections, str) else ["text"]
    counts = make_text_udf(
        docs_df.sparkSession, attribute_tokens, pa.list_(SECTION_COUNTS_TYPE)
    )(*input_cols)
    return docs_df.select("doc_id", counts.alias("counts")).select(
        "doc_id", inline("counts")
    )


def concat_fields(
    records_df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate text columns into ``text`` and record each field's span in ``sections``.

    Null fields are treated as empty. Separators are not included in any span.
    """
    values = [coalesce(field, lit("")) for field in fields]
    start, spans = lit(0), []
    for field, value in zip(fields, values):
        end = start + length(value)
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = concat_ws(separator, *values)
    return records_df.withColumns({"text": text, "sections": array(*spans)})


def _find_sections(pattern: re.Pattern, text: str) -> list[Section]:
    return [(match.lastgroup, *match.span()) for match in pattern.finditer(text)]


def _iter_disjoint_sections(
    spans: Iterable[dict | None], text_length: int
) -> Iterator[Section]:
    valid_spans = [
        span for span in spans if span and None not in (span["start"], span["end"])
    ]
    end = 0
    for span in sorted(valid_spans, key=lambda span: span["start"]):
        start = min(max(span["start"], end), text_length)
        end = min(max(span["end"], start), text_length)
        yield span["name"], start, end


def _count_tokens_by_section(
    encoder: Encoder,
    texts: list[bytes],
    sections_by_doc: list[list[Section]],
    rule: str,
) -> pa.Array:
    """Return a list of token counts per text, with one row per section.

    A remainder row is appended if the text has tokens outside all sections or has no sections.
    """
    token_starts, token_ends, token_offsets = encoder.spans(texts)
    flat_sections = [
        section
        for doc_sections in sections_by_doc
        for section in (*doc_sections, (None, 0, 0))
    ]
    section_offsets = lengths_to_offsets(
        [len(doc_sections) + 1 for doc_sections in sections_by_doc]
    )
    doc_indices = offsets_to_parent_indices(section_offsets)
    remainder_indices = section_offsets[1:] - 1
    names, starts, ends = zip(*flat_sections)
    starts, ends = np.array(starts), np.array(ends)

    # Shift each text into a disjoint offset range so one interval join covers the whole batch.
    doc_offsets = lengths_to_offsets([len(text) + 1 for text in texts])[:-1]
    token_shifts = np.repeat(doc_offsets, np.diff(token_offsets))
    nonempty_indices = np.flatnonzero(ends > starts)
    assigned_sections, is_crossing = _allocate_tokens(
        (token_starts + token_shifts, token_ends + token_shifts),
        (
            (starts + doc_offsets[doc_indices])[nonempty_indices],
            (ends + doc_offsets[doc_indices])[nonempty_indices],
        ),
        rule,
    )
    n_tokens, n_crossing = np.zeros((2, len(flat_sections)), np.int64)
    n_tokens[nonempty_indices] = np.bincount(
        assigned_sections, minlength=len(nonempty_indices)
    )
    n_crossing[nonempty_indices] = np.bincount(
        assigned_sections[is_crossing], minlength=len(nonempty_indices)
    )
    n_tokens[remainder_indices] = np.diff(token_offsets) - np.add.reduceat(
        n_tokens, section_offsets[:-1]
    )

    section_numbers = np.arange(len(flat_sections)) - section_offsets[doc_indices]
    is_remainder = np.arange(len(flat_sections)) == remainder_indices[doc_indices]
    columns = [
        pa.array(section_numbers, pa.int32(), mask=is_remainder),
        pa.array(names, pa.string()),
        pa.array(starts, mask=is_remainder),
        pa.array(ends, mask=is_remainder),
        pa.array(n_tokens),
        pa.array(n_crossing),
    ]
    output_mask = ~is_remainder | (n_tokens > 0) | (section_numbers == 0)
    rows = pa.StructArray.from_arrays(columns, fields=SECTION_COUNTS_TYPE).filter(
        output_mask
    )
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(output_mask)[section_offsets], pa.int32()), rows
    )


def _allocate_tokens(
    token_spans: tuple[np.ndarray, np.ndarray],
    section_spans: tuple[np.ndarray, np.ndarray],
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """For each token overlapping a section, return its assigned section and if it overlaps others."""
    (token_starts, token_ends), (starts, ends) = token_spans, section_spans
    assigned_sections = np.searchsorted(ends, token_starts, "right")
    n_overlaps = np.searchsorted(starts, token_ends, "left") - assigned_sections
    crossing_tokens = np.flatnonzero(n_overlaps > 1)
    if rule == "last":
        assigned_sections[crossing_tokens] += n_overlaps[crossing_tokens] - 1
    elif rule == "most":
        token_indices = np.repeat(crossing_tokens, n_overlaps[crossing_tokens])
        section_indices = concat_ranges(
            assigned_sections[crossing_tokens], n_overlaps[crossing_tokens]
        )
        overlap_ends = np.minimum(token_ends[token_indices], ends[section_indices])
        overlap_lengths = overlap_ends - np.maximum(
            token_starts[token_indices], starts[section_indices]
        )
        sort_order = np.lexsort((-overlap_lengths, token_indices))
        assigned_sections[crossing_tokens] = section_indices[sort_order][
            lengths_to_offsets(n_overlaps[crossing_tokens])[:-1]
        ]
    return assigned_sections[n_overlaps > 0], (n_overlaps > 1)[n_overlaps > 0]
