import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from macroloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_extra_columns,
    random_text,
    records,
)


def validate_and_size_shards(sharded_rows, input_rows):
    """Assert rows are preserved with correct sizes and contiguous slots; return bytes per shard."""
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        x[:2] for x in input_rows
    )
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in sharded_rows:
        assert row["size"] == len((row["text"] or "").encode()) + 1
        slots_by_shard[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_splits_skewed_groups_and_colocates_small_groups(spark):
    rng = random.Random(5)
    rows = [(n, random_text(n % 2000, 5 + n % 2000 % 40)) for n in range(4000)]
    rows += [(10_000 + n, random_text("copies", 25)) for n in range(3000)]
    rows += [(None, random_text("repeats", 25))] * 3000
    rng.shuffle(rows)
    actual = records(assign_shards(make_documents(spark, rows), 8, range_bytes=20_000))
    sizes = validate_and_size_shards(actual, rows)
    target_size = sizes.total() / 8
    assert sorted(sizes) == list(range(8))
    assert all(abs(size - target_size) < 0.04 * target_size for size in sizes.values())
    assignments = {
        (row["text"], row["shard"])
        for row in actual
        if (row["doc_id"] or 10_000) < 4000
    }
    assert len(assignments) == 2000


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents(spark, edge_case_rows(), clashing=True), 16
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = pq.read_table(tmp_path / "shards").to_pylist()
    assert set(validate_and_size_shards(actual, edge_case_rows())) <= set(
        range(16)
    ) and preserves_extra_columns(actual)
    for file in (tmp_path / "shards").glob("shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_assignment_is_independent_of_input_partitioning(spark):
    docs = make_documents(spark, [(n, random_text(n % 300, 20)) for n in range(500)])
    original, repartitioned = (
        assign_shards(df, 4).collect() for df in (docs, docs.repartition(7, "doc_id"))
    )
    assert sorted(original) == sorted(repartitioned)


def test_empty_input(spark):
    assert assign_shards(make_documents(spark, [])).isEmpty()
