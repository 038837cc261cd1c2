"""Test line deduplication against reference SQL and hand-computed results."""

from kerbside.llm import plans
from kerbside.llm.repeated_lines import drop_repeated_lines, find_repeated_lines
from tests.compare import assert_same_rows, collect_records, run_sql
from tests.llm.corpus import (
    make_document,
    make_documents_df,
    make_documents,
    make_edge_case_documents,
    write_corpus,
)

FOOTER = "Subscribe to our newsletter for more café news"


def test_plan_matches_reference_sql(spark, data_dir):
    expected = run_sql(plans.LINE_DEDUPLICATION_SQL, data_dir)
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(plans.line_deduplication(spark, data_dir), expected)


def test_edge_cases_and_near_matches_with_saturated_filters(
    spark, tmp_path, saturated_filters
):
    variants = [
        FOOTER,
        f" \t{FOOTER}\r",
        FOOTER.replace("S", "s"),
        FOOTER.upper(),
        f"\xa0{FOOTER}",
    ]
    texts = [
        f"own {n}\n{variants[n % 5]}\n\n{'é' * 39}\n{'🙂' * 40}\n" for n in range(21)
    ]
    texts += [f"{'four documents only ' * 3}\n" * 3] * 4
    rows = (
        make_documents(texts)
        + make_edge_case_documents()
        + [make_document(None, FOOTER), make_document(3, texts[3])]
    )
    corpus_dir = write_corpus(tmp_path, rows)
    expected = run_sql(plans.LINE_DEDUPLICATION_SQL, corpus_dir)
    assert_same_rows(plans.line_deduplication(spark, corpus_dir), expected)


def test_first_document_keeps_all_occurrences_of_repeated_line(spark):
    docs_df = make_documents_df(
        spark,
        make_documents([f"{FOOTER}\na\n{FOOTER}", f"b\n{FOOTER}\nc\n{FOOTER}", FOOTER]),
    )
    actual = sorted(
        collect_records(find_repeated_lines(docs_df, min_documents=3)),
        key=lambda r: r["doc_id"],
    )
    assert [(row["n_lines"], row["dropped"], row["text"]) for row in actual] == [
        (3, [], f"{FOOTER}\na\n{FOOTER}"),
        (4, [1, 3], "b\nc"),
        (1, [0], ""),
    ]


def test_only_modifies_texts_with_dropped_lines(spark):
    unchanged_rows = make_edge_case_documents() + [make_document(0, f"a\n{FOOTER}")]
    docs_df = make_documents_df(
        spark, unchanged_rows + [make_document(1, f"b\n{FOOTER}")] * 2
    )
    assert_same_rows(
        drop_repeated_lines(docs_df, min_documents=2),
        unchanged_rows + [make_document(1, "b")] * 2,
    )


def test_empty_input(spark):
    assert find_repeated_lines(make_documents_df(spark, [])).count() == 0
