"""Test every built-in query on synthetic tables with edge-case rows, extra columns or no rows."""

from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from macroloom.llm import queries
from macroloom.session import run_concurrently
from tests.llm.corpus import random_text
from tests.support import rows

PER_DOCUMENT_QUERIES = [
    queries.cross_site_lines,
    queries.importance_sample,
    queries.balanced_shards,
    queries.benchmark_leaks,
    queries.near_duplicate_groups,
    queries.token_sequences,
    queries.adaptive_quality,
    queries.personal_data,
]
QUERIES = [
    corpus_pipeline.run,
    queries.source_mixture,
    queries.main_text,
    *PER_DOCUMENT_QUERIES,
]

QUESTION = random_text("question", 30)
TEXTS = [
    *(random_text(seed, 80) for seed in range(60)),
    *[random_text("copied", 80)] * 6,
    *[None, "", " \t\r\n", "\n\n", "word", "\0", "😀   \x85 İß", "x" * 300_000],
    random_text("long", 60_000),
    f"{random_text('host', 60)} {QUESTION}",
]
DOCUMENTS = [
    *((i, text, "en", f"src{i % 7}", len(text or "")) for i, text in enumerate(TEXTS)),
    *[(500, random_text("repeated", 80), "de", "src1", 1)] * 3,
    (501, random_text("one", 80), None, "src1", None),
    (501, random_text("other", 80), "fr", None, 0),
    (None, random_text("nameless", 80), "", "", 0),
    *[(None, None, None, None, None)] * 2,
    (-(2**63), random_text("least", 80), "en", "a/b", -1),
    (2**63 - 1, random_text("greatest", 80), "en", "src1", 0),
]
LONG, TEXT = pa.int64(), pa.string()
TABLES = {
    "documents": (
        dict(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
        DOCUMENTS,
    ),
    "benchmark": (
        dict(item_id=LONG, text=TEXT),
        [(1, QUESTION), (1, QUESTION), (None, QUESTION), (2, None), (3, "")],
    ),
    "labels": (
        dict(doc_id=LONG, quality=LONG, toxic=LONG),
        [
            (1, 1, 0),
            (1, 1, 0),
            (1, 0, 1),
            (2, None, None),
            (None, 1, 0),
            (500, 1, 0),
            (999, 1, 0),
        ],
    ),
    "pages": (
        dict(page_id=LONG, url=TEXT, html=TEXT),
        [
            *[(1, "a", f"<p>{QUESTION}")] * 2,
            (None, None, None),
            (2, "", ""),
            (3, "b", "<"),
        ],
    ),
}
# Names of the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "key _key __key group _group size shard slot range _range path _path epoch _epoch count n kept "
    "rank line lines _lines site salt _salt n_tokens n_words n_shingles component_id start end "
    "spans edits n_items contaminated blocks weight value kind budget text_hash text_crc32 a.b"
).split()


def run_queries(spark, data_dir, n_rows=None, extra=()):
    for name, (columns, table_rows) in TABLES.items():
        table = pa.table(list(map(list, zip(*table_rows))), pa.schema(columns))
        for column in extra:
            table = table.append_column(column, pa.array(["mine"] * len(table_rows)))
        pq.write_table(table.slice(0, n_rows), data_dir / f"{name}.parquet")

    def run_query(query):
        return query(spark, str(data_dir)).toArrow()

    return dict(
        zip(
            QUERIES,
            run_concurrently(spark, *(partial(run_query, query) for query in QUERIES)),
        )
    )


@pytest.fixture(scope="module")
def plain(spark, tmp_path_factory):
    return run_queries(spark, tmp_path_factory.mktemp("corpus"))


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_input_row(plain, query):
    doc_ids = plain[query]["doc_id"].to_pylist()
    assert sorted(doc_ids, key=str) == sorted((row[0] for row in DOCUMENTS), key=str)


def test_extra_columns_do_not_affect_results(spark, tmp_path, plain):
    for query, actual in run_queries(spark, tmp_path, extra=COLLIDING_COLUMNS).items():
        assert rows(actual, *plain[query].column_names) == rows(
            plain[query]
        ), query.__name__


def test_empty_input_returns_same_columns_and_no_rows(spark, tmp_path, plain):
    for query, actual in run_queries(spark, tmp_path, n_rows=0).items():
        assert actual.num_rows == 0, query.__name__
        assert actual.column_names == plain[query].column_names, query.__name__
