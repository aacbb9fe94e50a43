"""Test benchmark decontamination against a brute-force n-gram search, using synthetic items."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from crustline.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from crustline.llm.suffix_automaton import SuffixAutomaton
from crustline.llm.workers import prepare_workers
from crustline.operators import joins
from crustline.sources import files, scratch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PYTHON_OPERATOR_PATTERN,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, create_df, physical_plan

ITEM_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[0-9a-z\x80-\U0010ffff]+"
QUESTION = "Which of the nine lamps in the old tower burns longest at night"
SYMBOL_SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def build_ngrams(sequence, width: int) -> list[tuple]:
    return [tuple(sequence[n : n + width]) for n in range(len(sequence) - width + 1)]


def brute_force_contamination(text, items, thresholds: MatchThresholds) -> tuple:
    words = words_of(text, WORD_PATTERN)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        width = thresholds.window(len(words_of(item_text, WORD_PATTERN)))
        item_ngrams = set(build_ngrams(words_of(item_text, WORD_PATTERN), width))
        for start, ngram in enumerate(build_ngrams(words, width)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_item_ids - {None}))


@given(st.lists(SYMBOL_SEQUENCES, max_size=4), st.lists(st.integers(0, 3), max_size=30))
@settings(deadline=None, max_examples=300)
def test_automaton_tracks_longest_match(sequences, stream):
    automaton = SuffixAutomaton(
        [(n, sequence, 1) for n, sequence in enumerate(sequences)]
    )
    substrings = {
        s for seq in sequences for width in range(13) for s in build_ngrams(seq, width)
    } | {()}
    expected = [
        max(n for n in range(end + 1) if tuple(stream[end - n : end]) in substrings)
        for end in range(1, len(stream) + 1)
    ]
    assert [
        match_length for match_length, _ in automaton.longest_matches(stream)
    ] == expected
    assert len(automaton.moves) <= 1 + 2 * sum(map(len, sequences))


@pytest.mark.parametrize(
    ("limits", "automaton_bytes"),
    [
        (MatchThresholds(), 10**6),
        (MatchThresholds(6, 75), 10**6),
        (MatchThresholds(), 400),
    ],
    ids=["length", "coverage", "several passes"],
)
def test_matches_brute_force_on_small_vocabulary(spark, limits, automaton_bytes):
    rng = random.Random(0)

    def random_text(num_words: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "b_", "É\n"], k=num_words))

    items = [(n % 25, random_text(rng.randint(4, 30))) for n in range(30)]
    items += [(None, "Größe"), (40, None), (41, "?!"), (42, "z" * 20), items[0]]
    rows = [*EDGE_CASE_ROWS, *((n, random_text(n)) for n in range(80))]
    docs_df = create_documents_df(spark, rows, "overlap")
    benchmark_df = create_df(spark, ITEM_SCHEMA, items)
    result_df = find_contamination(docs_df, benchmark_df, limits, automaton_bytes)
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        [
            (doc_id, *brute_force_contamination(text, items, limits))
            for doc_id, text in rows
        ],
    )


def test_locates_match_without_crossing_document_boundaries(spark):
    rows = [
        (1, f"Née: {QUESTION.upper()}? Yes."),
        (2, QUESTION[:30]),
        (3, QUESTION[30:]),
    ]
    docs_df = create_documents_df(spark, rows).coalesce(1)
    result_df = find_contamination(
        docs_df, create_df(spark, ITEM_SCHEMA, [(7, QUESTION)])
    )
    assert "Exchange" not in physical_plan(result_df)
    assert [tuple(row) for row in result_df.filter("n_hit > 0").collect()] == [
        (1, 15, 13, 13, ["7"], [(1, 14)], "Née: ? Yes.")
    ]


@pytest.mark.parametrize(
    ("automaton_bytes", "broadcast_rows"),
    [(10**6, 10**6), (50, 10**6), (50, 0)],
    ids=["one pass", "broadcast hits", "shuffled hits"],
)
def test_removes_matched_spans_and_drops_unrecoverable_documents(
    spark, monkeypatch, automaton_bytes, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    other_item = "one two three four five six seven eight nine ten"
    rows = [
        (1, f"{generate_text(1)}\n{QUESTION}?\n{generate_text(2)}"),
        (2, f"{QUESTION}? The third."),
        (3, f"{generate_text(3)} {other_item.replace('six', f'{QUESTION} six')}"),
    ]
    docs_df = create_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS], "overlap"
    ).withColumn("n_chars", lit(0))
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, QUESTION), (2, other_item)])
    clean_df = decontaminate(docs_df, benchmark_df, automaton_bytes=automaton_bytes)
    cleaned_text = f"{generate_text(1)}\n?\n{generate_text(2)}"
    assert clean_df.dtypes == docs_df.dtypes
    unchanged_rows = [(*row, "overlap", 0) for row in EDGE_CASE_ROWS]
    assert_same_rows(
        clean_df, [(1, cleaned_text, "overlap", len(cleaned_text)), *unchanged_rows]
    )


def test_span_removal_and_recheck_use_one_python_operator(spark):
    docs_df = create_documents_df(spark, [(1, f"{generate_text(1)} {QUESTION}")])
    clean_df = decontaminate(docs_df, create_df(spark, ITEM_SCHEMA, [(1, QUESTION)]))
    assert PYTHON_OPERATOR_PATTERN.findall(physical_plan(clean_df)) == ["Python"]
    assert_same_rows(clean_df, [(1, f"{generate_text(1)} ")])


@pytest.mark.parametrize(
    "automaton_bytes", [10**6, 200], ids=["one pass", "several passes"]
)
def test_match_created_by_span_removal_is_detected_in_any_automaton(
    spark, automaton_bytes
):
    items = [(n, generate_text(n, 10)) for n in range(8)]
    rows = [
        (n, f"{generate_text(100)} {outer.replace(' ', f' {inner} ', 1)}")
        for n, outer in items
        for inner_id, inner in items
        if inner_id != n
    ]
    docs_df = create_documents_df(
        spark, [*rows, *((n, f"{generate_text(100)} {text}") for n, text in items)]
    )
    clean_df = decontaminate(
        docs_df, create_df(spark, ITEM_SCHEMA, items), automaton_bytes=automaton_bytes
    )
    assert_same_rows(clean_df, [(n, f"{generate_text(100)} .") for n, _ in items])


def test_additional_automata_materialize_hits_without_text(spark, monkeypatch):
    writes = []

    def recording_writer(df, mode, writer=files.parquet_writer):
        writes.append((df.columns, df.count()))
        return writer(df, mode)

    monkeypatch.setattr(files, "parquet_writer", recording_writer)
    items = [(n, generate_text(n, 12)) for n in range(8)]
    rows = [
        (0, " ".join(text for _, text in items)),
        *((n, generate_text(n)) for n in range(100, 120)),
    ]
    benchmark_df = create_df(spark, ITEM_SCHEMA, items)
    result_df = find_contamination(
        create_documents_df(spark, rows), benchmark_df, automaton_bytes=300
    )
    assert_same_rows(
        result_df.filter("n_hit > 0").select("n_hit", size("item_ids")), [(96, 8)]
    )
    assert len(writes) > 1
    assert all(
        write == (["key", "spans", "item_ids", "longest_match"], 1) for write in writes
    )


@pytest.mark.parametrize("store", ["mounted", "only for Spark"])
def test_automata_are_built_and_loaded_on_executors(
    spark, monkeypatch, tmp_path, store
):
    def fail_on_driver(*_):
        raise AssertionError("an automaton was built outside a task")

    # Tasks run in separate worker processes, so this patch only affects the driver.
    monkeypatch.setattr(SuffixAutomaton, "__init__", fail_on_driver)
    prepare_workers(spark)
    shared_dir = f"{tmp_path}/shared folder"
    if store == "only for Spark":
        mount_key = "fs.viewfs.mounttable.automata.link./shared"
        spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
        shared_dir = "viewfs://automata/shared"
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "crustline.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: shared_dir)
    items = [(n, generate_text(n, 12)) for n in range(8)]
    docs_df = create_documents_df(spark, items)
    benchmark_df = create_df(spark, ITEM_SCHEMA, items)
    result_df = find_contamination(docs_df, benchmark_df, automaton_bytes=300)
    assert_same_rows(
        result_df.select("doc_id", "item_ids"), [(n, [str(n)]) for n in range(8)]
    )
    assert len(list(tmp_path.rglob("automata-*/*.parquet"))) > 1


def test_handles_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, QUESTION)])
    assert_same_rows(
        decontaminate(docs_df, create_df(spark, ITEM_SCHEMA, [])), [(1, QUESTION)]
    )
    assert_same_rows(
        decontaminate(
            create_documents_df(spark, []),
            create_df(spark, ITEM_SCHEMA, [(1, QUESTION)]),
        ),
        [],
    )
