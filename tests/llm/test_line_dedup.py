"""Tests for line deduplication against a brute-force reference, and for the sorted runs backing its index."""

import random
from collections import Counter

import pytest

from hooplake.llm import queries
from hooplake.llm.line_dedup import LineIndex, drop_frequent_lines
from hooplake.session import scoped_settings
from hooplake.statements import load_statement
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    sort_rows,
    make_corpus,
    lower_ascii,
    make_edge_case_rows,
    get_physical_plan,
    prose,
)

REPORT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def brute_force_line_dedup(rows, min_documents, min_chars=1):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    doc_freq = Counter(
        k
        for _, text in set(rows)
        for k in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < min_chars
            or doc_freq[normalize(line)] < min_documents
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def make_boilerplate_rows(rng, count):
    lines = [
        "Accept cookies",
        " ACCEPT COOKIES\r",
        "\vaccept cookies\f",
        "É A",
        "é a",
        "É a",
        "",
        "  ",
        "x",
    ]
    lines += [f"footer {n}" for n in range(25)]
    return [
        (i, "\n".join(rng.choices([*lines, prose(rng, 1)], k=rng.randint(1, 5))))
        for i in range(count)
    ]


@pytest.mark.parametrize("min_documents, min_chars, batches", [(4, 1, 3), (2, 2, 1)])
def test_matches_brute_force_with_edge_cases(spark, min_documents, min_chars, batches):
    rng = random.Random(1)
    rows = (
        make_boilerplate_rows(rng, 50)
        + make_edge_case_rows(rng)
        + [(77, "accept cookies\nown\n" * 40_000)]
    )
    result = drop_frequent_lines(
        make_corpus(spark, rows), min_documents, min_chars, batches
    )
    assert sort_rows(result.select(REPORT_COLUMNS).collect()) == sort_rows(
        brute_force_line_dedup(rows, min_documents, min_chars)
    )
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Pandas", "Arrow")
    )


def test_reopened_index_resumes_counting_and_ignores_uncommitted_runs(spark, tmp_path):
    rows = make_boilerplate_rows(random.Random(2), 40)
    levels = []
    for batch in range(4):
        index = LineIndex(spark, str(tmp_path), min_documents=3, fanout=3)
        index.add(index.lines_of(make_corpus(spark, rows[batch::4])))
        index.levels.write(index.levels.runs[0].rows)
        levels.append([run.batches for run in index.levels.runs])
    assert levels == [[1], [1, 1], [3], [3, 1]]
    documents = make_corpus(spark, rows)
    assert sort_rows(
        index.strip(documents, index.lines_of(documents))
        .select(REPORT_COLUMNS)
        .collect()
    ) == sort_rows(brute_force_line_dedup(rows, 3))


def test_frequent_lines_are_not_reindexed_and_runs_merge_without_shuffle(
    spark, tmp_path
):
    index = LineIndex(spark, str(tmp_path), min_documents=2, fanout=4)
    for ids in ([1, 2], [3, 4]):
        index.add(
            index.lines_of(make_corpus(spark, [(i, f"menu\nbody {i}") for i in ids]))
        )
    first_run, second_run = (run.rows for run in index.levels.runs)
    assert (first_run.count(), second_run.count()) == (3, 2)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_physical_plan(
            second_run.join(first_run, ["high", "low"], "left_anti")
        )


def test_empty_input_and_empty_index(spark, tmp_path):
    assert drop_frequent_lines(make_corpus(spark, []), batches=2).count() == 0
    index = LineIndex(spark, str(tmp_path))
    documents = make_corpus(spark, [(1, "a\nb")])
    assert sort_rows(
        index.strip(documents, index.lines_of(documents))
        .select(REPORT_COLUMNS)
        .collect()
    ) == [(1, "a\nb", 2, 0)]


def test_query_matches_reference_sql(spark, medium_feeds):
    assert_matches_sql(
        queries.line_dedup(spark, medium_feeds),
        load_statement("line_dedup"),
        medium_feeds,
    )
