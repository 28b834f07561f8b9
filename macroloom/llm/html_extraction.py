"""Extract the main text of web pages by minimum-cut labelling of their blocks.

1. Parse the pages once into a materialized table of blocks.
2. Fit a naive Bayes classifier on block features across all pages, using weak labels: blocks in
   a page's core count as content, and blocks in the `furniture` zone as boilerplate.
3. Use each block's log odds, from its zone and features, as its capacity to the content or
   boilerplate terminal. Connect adjacent blocks and DOM siblings with smoothness edges.
4. Solve a maximum flow per page to get the minimum-cost labelling. This keeps short lines and
   links inside an article, and drops long sentences surrounded by menus.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    size,
)

from macroloom.llm.html_blocks import Block, extract_blocks
from macroloom.llm.min_cut import solve_min_cut
from macroloom.llm.rows import build_output_schema, sanitize_text
from macroloom.llm.words import iter_text_chunks
from macroloom.storage import materialize

# Prior log odds that a block is content, by zone.
ZONE_LOG_ODDS = {
    "core": 4.0,
    "near": -2.0,
    "loose": -3.5,
    "outside": -6.0,
    "furniture": -16.0,
}
# Penalties for labelling a block differently from the previous block (decays with DOM distance)
# and from the previous block with the same tag in the same container.
ADJACENT_COST, SIBLING_COST = 0.5, 1.5
_CAPACITY_SCALE = 1000

_BLOCKS_SCHEMA = (
    "blocks array<struct<text string, n_linked int, zone string, gap int, sibling int>>"
)


@dataclass(frozen=True)
class Feature:
    """A categorical feature, defined by SQL that maps a block `b` to a zero-based category.

    `content` and `boilerplate` are prior distributions over the categories, updated from the
    corpus. Its log odds contribution is clipped to +/- `limit`, as features are not independent.
    """

    sql: str
    content: Sequence[float]
    boilerplate: Sequence[float]
    limit: float


FEATURES = {
    "length": Feature(
        "width_bucket(log2(length(b.text)), 4, 8, 4)",
        (0.04, 0.06, 0.12, 0.18, 0.25, 0.35),
        (0.50, 0.20, 0.15, 0.09, 0.04, 0.02),
        limit=2.0,
    ),
    "links": Feature(
        "width_bucket(b.n_linked / length(b.text), 0.4, 0.8, 1)",
        (0.97, 0.025, 0.005),
        (0.45, 0.05, 0.50),
        limit=5.0,
    ),
    "ends_sentence": Feature(
        "int(contains('.!?。！？\"”»', right(b.text, 1)))",
        (0.20, 0.80),
        (0.75, 0.25),
        limit=0.5,
    ),
}
# Pseudo-count of the prior and maximum total weight of a single page, both in blocks.
_PRIOR_BLOCKS, _PAGE_BLOCKS = 500, 50


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text`, `n_chars`, `n_blocks` and `n_kept` for each page.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. `<br>` ends a block. Pages with null or empty `html`, or with only boilerplate,
    produce empty text. IDs and URLs are passed through even if they are null or duplicated. A
    block is dropped if both labels have the same cost.
    """
    parsed = materialize(parse_pages(pages), "blocks")
    labelled = label_blocks(parsed, fit_block_model(parsed))
    content_texts = F.filter("blocks.text", lambda _, i: get("is_content", i))
    return (
        labelled.withColumn("kept", content_texts)
        .withColumn("text", array_join("kept", "\n"))
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("long").alias("n_chars"),
            array_size("blocks").alias("n_blocks"),
            array_size("kept").alias("n_kept"),
        )
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's HTML and return its `page_id`, `url` and array of `blocks`."""
    field_types = pa.string(), pa.int32(), pa.string(), pa.int32(), pa.int32()
    arrow_type = pa.list_(pa.struct(zip(Block._fields, field_types)))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            blocks = [extract_blocks(html) for html in chunk["text"].to_pylist()]
            yield chunk.drop_columns("text").append_column(
                "blocks", pa.array(blocks, arrow_type)
            )

    source = pages.select("page_id", "url", sanitize_text("html").alias("text"))
    return source.mapInArrow(parse_batches, build_output_schema(source, _BLOCKS_SCHEMA))


def fit_block_model(parsed: DataFrame) -> dict[str, list[float]]:
    """Fit a clipped content-to-boilerplate log-likelihood ratio for each feature category."""
    weight = (_PAGE_BLOCKS / greatest(size("blocks"), lit(_PAGE_BLOCKS))).alias(
        "weight"
    )
    blocks = parsed.select(weight, "blocks").select(
        "weight", explode("blocks").alias("b")
    )
    labelled = blocks.filter("b.zone IN ('core', 'furniture')")
    feature_cols = [expr(feature.sql).alias(name) for name, feature in FEATURES.items()]
    counts, totals = Counter(), Counter()
    for row in (
        labelled.groupBy("b.zone", *feature_cols)
        .agg(F.sum("weight").alias("n"))
        .collect()
    ):
        totals[row.zone] += row.n
        counts.update({(row.zone, name, row[name]): row.n for name in FEATURES})

    def log_prob(zone: str, name: str, value: int, prior: float) -> float:
        smoothed_count = counts[zone, name, value] + _PRIOR_BLOCKS * prior
        return math.log(smoothed_count / (totals[zone] + _PRIOR_BLOCKS))

    model = {}
    for name, feature in FEATURES.items():
        log_ratios = (
            log_prob("core", name, value, content)
            - log_prob("furniture", name, value, boilerplate)
            for value, (content, boilerplate) in enumerate(
                zip(feature.content, feature.boilerplate)
            )
        )
        model[name] = [
            max(-feature.limit, min(ratio, feature.limit)) for ratio in log_ratios
        ]
    return model


def label_blocks(parsed: DataFrame, model: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add an `is_content` array column by solving a minimum cut on each page's block graph."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("graph").append_column(
                "is_content", _solve_min_cuts(batch["graph"])
            )

    schema = build_output_schema(parsed, "is_content array<boolean>")
    return parsed.withColumn("graph", _build_capacities(model)).mapInArrow(
        label_batches, schema
    )


def _build_capacities(model: Mapping[str, Sequence[float]]) -> Column:
    zone_entries = ", ".join(
        f"'{zone}', {log_odds}D" for zone, log_odds in ZONE_LOG_ODDS.items()
    )
    terms = [f"map({zone_entries})[b.zone]"] + [
        f"array({', '.join(f'{log_odds}D' for log_odds in model[name])})[int({feature.sql})]"
        for name, feature in FEATURES.items()
    ]
    terminal = f"int({_CAPACITY_SCALE} * ({' + '.join(terms)})) AS terminal"
    adjacent = (
        f"int({2 * _CAPACITY_SCALE * ADJACENT_COST}D / greatest(b.gap, 2)) AS adjacent"
    )
    return expr(
        f"transform(blocks, b -> struct({terminal}, {adjacent}, b.sibling AS sibling))"
    )


def _solve_min_cuts(graphs: pa.ListArray) -> pa.ListArray:
    columns = [column.to_numpy() for column in graphs.values.flatten()]
    offsets, labels = graphs.offsets.to_pylist(), []
    sibling_cost = int(SIBLING_COST * _CAPACITY_SCALE)
    for start, stop in zip(offsets, offsets[1:]):
        terminals, adjacent, siblings = (
            column[start:stop].tolist() for column in columns
        )
        edges = [(i - 1, i, adjacent[i]) for i in range(1, len(terminals))]
        edges += [
            (i - distance, i, sibling_cost)
            for i, distance in enumerate(siblings)
            if distance
        ]
        labels.append(solve_min_cut(terminals, edges))
    return pa.array(labels, pa.list_(pa.bool_()))
