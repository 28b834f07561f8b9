"""Decontamination tests using synthetic, deliberately corrupted benchmark items."""

import random

import numpy as np

from macroloom.llm import decontamination
from macroloom.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_contamination,
    flag_contamination,
)
from macroloom.llm.qgrams import PassageIndex, normalize_texts
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    preserves_extra_columns,
    random_text,
    records,
)

ITEM = random_text("item", 40)
OTHER_ITEM = random_text("other item", 12)


def make_benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def min_edit_distance(passage, text):
    """Return the minimum edit distance to any substring of `text`, using the full DP matrix."""
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(
            next_costs[1:], costs[:-1] + (text_chars != character)
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def apply_random_edits(rng, text, n_edits):
    characters = list(text)
    edit_types = rng.choice(["i", "d", "s", "ids"])
    for _ in range(n_edits):
        pos = rng.randrange(len(characters))
        edit_type = rng.choice(edit_types)
        characters[pos : pos + (edit_type != "i")] = (
            "" if edit_type == "d" else rng.choice("abcd")
        )
    return "".join(characters)


def test_qgram_search_matches_brute_force_edit_distance():
    rng = random.Random(4)

    def random_string(length):
        return "".join(rng.choices("abcd", k=length))

    passages = [random_string(rng.randint(20, 60)) for _ in range(8)] + ["ab" * 20]
    texts = [
        random_string(rng.choice([0, 3, 50]))
        + apply_random_edits(rng, rng.choice(passages), rng.randint(0, 9))
        + random_string(rng.choice([0, 50]))
        for _ in range(300)
    ]
    index = PassageIndex(passages, error_rate=0.15, q=4)
    normalized, positions, starts = normalize_texts(texts, gap=2 * index.band)
    actual = {}
    for batch in index.search(normalized):
        for passage_idx, edits, end in zip(*batch):
            midpoint = positions[end - 1 - index.lengths[passage_idx] // 2]
            pair = starts.searchsorted(midpoint, side="right") - 1, passage_idx
            actual[pair] = min(edits, actual.get(pair, edits))
    expected = {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_edit_distance(passage, text)) <= index.budgets[passage_idx]
    }
    assert actual == expected and 100 < len(expected) < 300


def test_detects_exact_edited_reformatted_and_partial_matches(spark):
    rows = [
        (1, f"Intro 😀 {ITEM} outro"),
        (
            2,
            random_text(2)
            + apply_random_edits(random.Random(1), ITEM, 12)
            + random_text(3),
        ),
        (3, ITEM.upper().replace("SS", "ß").replace(" ", "!! ")),
        (4, random_text(4) + ITEM[60:170]),
        (5, random_text("long", 130_000) + OTHER_ITEM + ITEM),
        (None, OTHER_ITEM),
        (None, OTHER_ITEM),
        (6, random_text(6) + ITEM[:40] + " yes it is"),
    ]
    benchmark = make_benchmark(
        spark, (7, ITEM), (8, OTHER_ITEM), (9, None), (10, "Yes, it is."), (7, ITEM)
    )
    docs = make_documents(spark, rows + edge_case_rows(), clashing=True)
    result = records(flag_contamination(docs, benchmark, MatchConfig(block_length=400)))
    assert len(result) == len(rows + edge_case_rows()) and preserves_extra_columns(
        result
    )
    flagged = [
        (x["doc_id"], x["n_items"], x["closest_item"])
        for x in result
        if x["contaminated"]
    ]
    expected = [
        (1, 1, 7),
        (2, 1, 7),
        (3, 1, 7),
        (4, 1, 7),
        (5, 2, 7),
        (None, 1, 8),
        (None, 1, 8),
    ]
    assert sorted(flagged, key=str) == expected

    (match,) = find_contamination(docs.filter("doc_id = 1"), benchmark).collect()
    assert (
        match.edits == 0
        and abs(match.start - 8) <= 6
        and abs(match.end - 8 - len(ITEM)) <= 6
    )


def test_empty_tables(spark):
    docs = make_documents(spark, [(1, ITEM)])
    assert decontaminate(docs, make_benchmark(spark)).count() == 1
    assert decontaminate(
        make_documents(spark, []), make_benchmark(spark, (1, ITEM))
    ).isEmpty()


def test_multiple_blocks_share_scans_and_match_single_block_results(spark, monkeypatch):
    items = [(i, random_text(f"item {i}", 6 + 3 * i)) for i in range(12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    contaminated_rows = [(i, f"{random_text(i, 30)} {text}") for i, text in items]
    docs = spark.createDataFrame(contaminated_rows, "doc_id long, text string")
    single_block_matches = sorted(find_contamination(docs, benchmark).collect())
    assert [(match.key.doc_id, match.item_id) for match in single_block_matches] == [
        (n, n) for n in range(12)
    ]

    scan_calls = []
    original_scan = decontamination._scan
    monkeypatch.setattr(
        decontamination,
        "_scan",
        lambda *args: scan_calls.append(1) or original_scan(*args),
    )
    n_passages = decontamination.extract_benchmark_passages(
        benchmark, MatchConfig()
    ).count()
    eight_block_config = MatchConfig(block_length=8 * n_passages, blocks_per_scan=4)
    result = find_contamination(docs, benchmark, eight_block_config)
    assert (sorted(result.collect()), len(scan_calls)) == (single_block_matches, 2)
