"""End-to-end pipeline tests: every stage must take effect and clean documents must be retained."""

import random
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tests.compare import assert_same_rows, collect_records, write_table
from tests.llm.corpus import (
    DOCUMENTS,
    make_document,
    replace_random_words,
    make_edge_case_documents,
    random_text,
    write_corpus,
)
from tests.llm.test_toxicity import make_toxic_text

LABEL_SCHEMA = pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32())])
BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])


def test_stages_drop_expected_documents_and_handle_edge_cases(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 25)
    clean_texts = [random_text(rng, 120) for _ in range(200)]
    texts = [make_toxic_text(rng, 120) for _ in range(40)]
    texts += [
        clean_texts[0],
        replace_random_words(rng, clean_texts[1], 1),
        f"{random_text(rng, 900)} {benchmark_text}",
        *clean_texts,
    ]
    rows = [
        make_document(n, text, f"source {n % 3}") for n, text in enumerate(texts)
    ] + make_edge_case_documents()
    write_corpus(tmp_path, rows)
    labels = [{"doc_id": n, "toxic": int(n < 40)} for n in range(10, len(texts))]
    write_table(tmp_path, "labels", labels, LABEL_SCHEMA)
    write_table(
        tmp_path,
        "benchmark",
        [{"item_id": 1, "text": benchmark_text}],
        BENCHMARK_SCHEMA,
    )
    monkeypatch.setattr(
        corpus_pipeline, "new_workspace", lambda _: f"{tmp_path}/stages"
    )

    result = collect_records(corpus_pipeline.run(spark, str(tmp_path)))

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_rows = [
        rows,
        *(
            collect_records(spark.read.parquet(f"{tmp_path}/stages/{name}"))
            for name in stage_names
        ),
    ]
    id_counts = [Counter(row["doc_id"] for row in stage) for stage in stage_rows]
    assert id_counts[0] - id_counts[1] == Counter(range(40))
    assert id_counts[1] - id_counts[2] == Counter([40, 41, 1001, 1007, None, None])
    assert id_counts[2] - id_counts[3] == Counter([42])
    assert all(id_counts[4][n] == 3 for n in range(43, len(texts)))
    assert all(
        row in before
        for before, after in zip(stage_rows, stage_rows[1:])
        for row in after
    )
    assert_same_rows(result, stage_rows[-1])
    assert len({row["shard"] for row in result}) > 100


def test_empty_tables(spark, tmp_path):
    write_table(tmp_path, "labels", [], LABEL_SCHEMA)
    write_table(tmp_path, "benchmark", [], BENCHMARK_SCHEMA)
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (result_df.columns, result_df.count()) == ([*DOCUMENTS.names, "shard"], 0)
