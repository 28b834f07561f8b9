"""Corpus pipeline tests. All documents and benchmark items are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_extra_columns,
    random_text,
    records,
)


def write_data_dir(spark, data_dir, rows):
    make_documents(spark, rows, clashing=True).write.parquet(
        str(data_dir / "documents.parquet")
    )
    benchmark_df = spark.createDataFrame(
        [(1, random_text("item", 30))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    rows = [
        (n, random_text(n, 200), "en" if n % 4 else "de", f"src{n % 12}")
        for n in range(120)
    ]
    rows_to_drop = [
        (200, random_text(200).replace(" ", "### ")),
        (201, random_text(1, 200)),
        (202, random_text(2, 200) + " and more"),
        (203, f"{random_text(203)} {random_text('item', 30)}"),
    ]
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(
                (docs.columns, Counter(row["doc_id"] for row in records(docs)))
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    data_dir = write_data_dir(spark, tmp_path, rows + rows_to_drop + edge_case_rows())
    sharded = records(corpus_pipeline.run(spark, data_dir))

    columns, (raw, filtered, deduplicated, decontaminated, mixed) = zip(*stage_inputs)
    assert all(names == columns[0] for names in columns)
    assert set(raw - filtered) == {200, 9001, 9002, 9003, 9006, None, -(2**62)}
    assert filtered - deduplicated == Counter([201, 202, 9004])
    assert deduplicated - decontaminated == Counter([203])
    assert set(mixed) <= set(decontaminated) and mixed != decontaminated
    assert Counter(
        row["doc_id"] for row in sharded
    ) == mixed and preserves_extra_columns(sharded)
    assert len({(row["shard"], row["slot"]) for row in sharded}) == len(sharded)


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()
