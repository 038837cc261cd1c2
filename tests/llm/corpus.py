"""Small synthetic test corpora generated from random syllables."""

import random
import re
from collections import Counter

import pyarrow as pa

from tests.compare import write_table

# Extra columns whose names collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "row group rank node hash size score kept version key count copies slot scan words leaks "
    "weight lines dropped start ticket graded _bloom_hash"
).split()
DOCUMENTS = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    + [(name, pa.string()) for name in [*COLLIDING_COLUMNS, "odd name.1"]]
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu çe ña".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_shingles(text: str | None, width: int = 5) -> Counter:
    words = reference_words(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return Counter(tuple(words[start : start + width]) for start in starts)


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "web"
) -> dict:
    extra_columns = {name: f"own {name}" for name in DOCUMENTS.names[3:]}
    return (
        {"doc_id": doc_id, "text": text, "source": source}
        | extra_columns
        | {"size": None}
    )


def make_documents(texts) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with null fields, empty and very long texts, and duplicate rows and IDs."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 30)
    null_id_text = random_text(rng, 30)
    return [
        make_document(1001, None),
        make_document(1002, "", None),
        make_document(1003, " \n\t ", ""),
        make_document(1004, "?!"),
        make_document(1005, "\n".join(random_text(rng, 50) for _ in range(2400))),
        make_document(1006, "z" * 600_000),
        make_document(1007, duplicate_text),
        make_document(1007, duplicate_text),
        make_document(1008, random_text(rng, 30), None),
        make_document(1008, random_text(rng, 30)),
        make_document(None, null_id_text),
        make_document(None, null_id_text),
        make_document(None, None, None),
        make_document(-(2**63), "Ünïcödé — 文字 🙂"),
    ]


def make_documents_df(spark, rows: list[dict], num_partitions: int = 3):
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS)).repartition(
        num_partitions
    )


def write_corpus(data_dir, rows: list[dict]) -> str:
    write_table(data_dir, "documents", rows, DOCUMENTS)
    return str(data_dir)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
