"""Small test corpora. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "group",
    "_group",
    "path",
    "_path",
    "range",
    "_lines",
    "n",
    "a.b",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words=80):
    """Generate seeded random text with ten words per line."""
    rng = random.Random(seed)
    letters = "abcdefghilmnoprstuéß"
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + 10]) + "." for i in range(0, n_words, 10))


def edge_case_rows():
    """Return rows covering nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "en", "a"),
        (9002, "", "en", "a"),
        (9003, " \t\n\x0b\x0c\r ", None, None),
        (None, random_text("no id"), "en", "a"),
        (None, None, None, None),
        (9004, random_text("twice"), "en", None),
        (9004, random_text("twice"), "en", None),
        (9005, random_text("same id 1"), None, "b"),
        (9005, random_text("same id 2"), "de", "b"),
        (-(2**62), "İstanbul ǅ 😀 a b é \x00 ΟΔΟΣ <|endoftext|> it's 42.", "tr", "b"),
        (2**62, random_text("long", 130_000), "en", "a"),
        (9006, "x" * 100_000, "en", "a"),
    ]


def make_documents(spark, rows, clashing=False):
    """Build a DataFrame from `(doc_id, text)` or `(doc_id, text, lang, source)` tuples."""
    row_dicts = [
        dict(zip(SCHEMA.names, (*row, "en", "a") if len(row) == 2 else row))
        for row in rows
    ]
    table = pa.Table.from_pylist(row_dicts, SCHEMA)
    for name in COLLIDING_COLUMNS if clashing else ():
        table = table.append_column(
            name, pa.array(["mine"] * len(row_dicts), pa.string())
        )
    return spark.createDataFrame(table).repartition(3, "text")


def records(df):
    return df.toArrow().to_pylist()


def preserves_extra_columns(rows):
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def assert_matches_reference_sql(result, sql, data_dir):
    """Assert that the result matches the reference SQL and its last column has a nonzero value."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = sorted(connection.sql(sql).fetchall())
    assert any(row[-1] for row in expected)
    assert sorted(map(tuple, result.collect())) == expected
