from collections import Counter

from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from macroloom.llm import definitions, queries
from macroloom.llm.line_dedup import remove_cross_site_lines, find_cross_site_lines
from tests.llm.corpus import (
    assert_matches_reference_sql,
    make_documents,
    edge_case_rows,
    preserves_extra_columns,
    records,
)


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    rows = [
        (1, "own one\nnotice\n\nalmost", "en", "a"),
        (2, "  notice\r\n\nalmost\nnotice", "en", "b"),
        (3, "notice", "en", None),
        (4, "\n", "en", "c"),
        *[(10 + n, "almost\nsite footer", "en", "a") for n in range(20)],
    ]
    docs = make_documents(spark, rows + edge_case_rows(), clashing=True)
    result = records(remove_cross_site_lines(docs, min_sites=3))
    changed = {
        row["doc_id"]: (row["text"], row["n_removed"])
        for row in result
        if row["n_removed"]
    }
    assert changed == {1: ("own one\n\nalmost", 1), 2: ("\nalmost", 2), 3: ("", 1)}
    unchanged = Counter(
        (row["doc_id"], row["text"]) for row in result if not row["n_removed"]
    )
    assert unchanged == Counter(row[:2] for row in rows[3:] + edge_case_rows())
    assert {row["n_lines"] for row in result if row["text"] is None} == {0}
    assert preserves_extra_columns(result)


def test_low_precision_sketches_classify_exactly_near_threshold(spark):
    lines = spark.range(1, 600).select(col("id").alias("line"))
    sites = lines.withColumn("n", explode(sequence(lit(1), "line")))
    occurrences = sites.select("line", xxhash64("line", "n").alias("site"))
    result = records(
        find_cross_site_lines(
            occurrences.union(occurrences), min_sites=200, precision=6
        )
    )
    assert sorted(row["line"] for row in result) == list(range(200, 600))
    assert all(row["n_sites"] == row["line"] for row in result if row["is_exact"])
    assert any(row["n_sites"] != row["line"] for row in result if not row["is_exact"])


def test_empty_input(spark):
    assert remove_cross_site_lines(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.cross_site_lines(spark, sample_dir)
    assert_matches_reference_sql(result, definitions.CROSS_SITE_LINES_SQL, sample_dir)
