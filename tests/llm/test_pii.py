"""PII detection tests. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re
from collections import Counter

from macroloom.llm import queries
from macroloom.llm.pii import detect_pii
from macroloom.llm.pii_mentions import find_mentions
from tests.llm.corpus import make_documents, edge_case_rows, random_text, records


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def random_pii_text(rng):
    fragments = [
        *"@@..-+ _()\né😀a0",
        "b.c",
        "255",
        "256",
        "007.",
        "1.2.",
        "+49 30",
        "4111 ",
    ]
    return "".join(
        rng.choices([*fragments, "1111", "4111111111111111"], k=rng.randint(0, 40))
    )


def test_base_spans_match_reference_regexes():
    rng, kind_counts = random.Random(7), Counter()
    for text in (random_pii_text(rng) for _ in range(20_000)):
        assert [tuple(x[:3]) for x in find_mentions(text) if x.kind] == reference_spans(
            text
        )
        kind_counts.update(kind for kind, *_ in reference_spans(text))
    assert all(kind_counts[kind] > 100 for kind in RULES)


def test_patterns_learned_from_seeds_detect_unseen_identifiers(spark):
    local_numbers = [f"(030) 555-01{n:02d}" for n in range(12)]
    texts = [
        f"{random_text(n, 5)} Call me on +49 30 5550{n:04d} {random_text(-n, 5)}"
        for n in range(60)
    ]
    texts += [
        f"{random_text(number, 5)} call me on {number}" for number in local_numbers
    ]
    # No seed occurs after "fax", so that pattern can only be learned from discovered numbers.
    texts += [f"fax {number}" for number in [*local_numbers, "555-7777"]]
    texts += [f"badge E{n:05d}" for n in range(10)]
    texts += [
        "elsewhere 555 7777 too",
        "order 123456 costs 99.95",
        *["copy +49 30 55500001"] * 30,
    ]
    secrets = [hashlib.sha256(bytes(n)).hexdigest() for n in range(9)] + ["hunter22"]
    texts += [
        "copy 20240131",
        f"commit {secrets[0][::-1]}",
        *(f'key = "{secret}"' for secret in secrets),
    ]
    seeds = spark.createDataFrame(
        [("staff", f"e-{n:05d}") for n in range(9)], ["kind", "value"]
    )
    pii_df = detect_pii(make_documents(spark, list(enumerate(texts))), seeds)
    learned_matches = Counter(
        (span["kind"], texts[row["doc_id"]][span["start"] : span["end"]])
        for row in records(pii_df)
        for span in row["spans"]
        if not span["is_base"]
    )
    phones = [
        ("phone", number)
        for number in [*local_numbers, *local_numbers, "555-7777", "555 7777"]
    ]
    staff_ids = [("staff", f"E{n:05d}") for n in range(10)]
    assert learned_matches == Counter(
        phones + staff_ids + [("secret", secret) for secret in secrets]
    )


def test_query_hashes_base_spans_of_edge_case_rows(spark, tmp_path):
    rng = random.Random(9)
    rows = (
        [(n, random_pii_text(rng)) for n in range(300)]
        + edge_case_rows()
        + [(5, "1" * 9000 + ".1.1.1")]
    )
    make_documents(spark, rows, clashing=True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = records(queries.personal_data(spark, str(tmp_path)))
    expected, spans_by_digest = Counter(), {}
    for doc_id, text, *_ in rows:
        spans = [":".join(map(str, span)) for span in reference_spans(text)]
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected[
            doc_id, *(sum(x.startswith(kind) for x in spans) for kind in RULES), digest
        ] += 1
        spans_by_digest[digest] = set(spans)
    assert Counter(tuple(row.values())[:6] for row in actual) == expected
    assert all(
        spans_by_digest[row["base_sha256"]] <= set(row["spans"].split(","))
        for row in actual
    )


def test_empty_input(spark):
    assert detect_pii(make_documents(spark, [])).isEmpty()
