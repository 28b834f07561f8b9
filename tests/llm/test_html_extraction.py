"""Main text extraction tests using synthetic HTML pages."""

import random
import re
from html import unescape
from itertools import product

import pyarrow.parquet as pq
import pytest

from macroloom.llm import queries
from macroloom.llm.html_extraction import extract_main_text
from macroloom.llm.min_cut import solve_min_cut
from tests.llm.corpus import random_text, records

A, B, C, ASIDE = (random_text(seed, 50).replace("\n", " ") for seed in "abcd")
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport", "Shop")
)
ARTICLE = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p>"
MAIN_TEXT = f"Title\n{A}\nShort.\n{B}"

PAGES = {
    "semantic": (
        f"<html><head><title>x</title><style>p{{}}</style><script>a='</p><p>no'</script></head>"
        f"<body><header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><main><article>{ARTICLE}"
        f"</article><section id='comments'><article><p>{C}</p><p>{ASIDE}</p><p>{C}</p></article>"
        f"</section></main><aside><p>{ASIDE}</p></aside><footer>{ASIDE}</footer></body></html>",
        MAIN_TEXT,
    ),
    "classes": (
        f"<body class='has-sidebar'><div class='cookieBanner'>{ASIDE}</div><div id=top-menu>{MENU}"
        f"</div><div class='post-body'>{ARTICLE}</div><div class='user_comments'><p>{C}</p>"
        f"<p>{C}</p><p>{C}</p></div>",
        MAIN_TEXT,
    ),
    "no cues": (
        f"<div><div><ul>{MENU}</ul></div><div>We use cookies on this site. Please accept.</div>"
        f"<div>{ARTICLE}</div><div><div><b>Kim</b><p>Nice one, thanks a lot.</p></div></div>"
        f"<div>(c) Example</div></div>",
        MAIN_TEXT,
    ),
    "short article amid long unmarked text": (
        f"<div class=x1>{ASIDE}</div><div class=x2>{MENU}</div><div class=x3><h1>Title</h1>"
        f"<p>{A}</p><div><a href=/buy>Buy it now</a></div><p>Short.</p></div><div class=x4>"
        f"<div><a href=/kim>Kim</a></div><p>{B}</p><p>{C}</p></div><div class=x5>{MENU}</div>",
        f"Title\n{A}\nShort.",
    ),
    "table layout": (
        f"<table><tr><td><a href=a>One</a><br><a href=b>Two</a><td>{A}<br>Short.<br>{B}"
        f"<tr><td>Imprint</table>",
        f"{A}\nShort.\n{B}",
    ),
    "furniture inside": (
        f"<article><header><h1>Title</h1><p class=byline>By Sam</p></header><p>{A}</p>"
        f"<div class='ad'>{ASIDE}</div><p>Short.</p><p hidden>{C}</p><form><label>Mail</label>"
        f"<input><button>Go</button></form><p>{B}</p><ul>{MENU}</ul><footer>Tags</footer>"
        f"</article>",
        MAIN_TEXT,
    ),
    "wrapped in a form": (
        f"<form><nav>{MENU}</nav><div>{ARTICLE}</div></form>",
        MAIN_TEXT,
    ),
    "link between paragraphs": (
        f"<article><p>{A}</p><p><a href='/x'>The whole study</a></p><p>{B}</p></article>",
        f"{A}\nThe whole study\n{B}",
    ),
    "headline outside the body": (
        f"<div><h1>Title</h1></div><div class=part><p>{A}</p><p>Short.</p></div>"
        f"<div class=promo>{C}</div><div class=part><p>{B}</p></div>",
        MAIN_TEXT,
    ),
    "markup": (
        "<ARTICLE><P title='a>b'>1 &lt; 2 &amp;amp; <B>bo</B>ld\n\t caf&#233; <!-- <p>no --> 3 < 4"
        "<p>😀 <span class=share>it</span></i><ul><li>one<li>two</ul><script>never closed",
        "1 < 2 &amp; bold café 3 < 4\n😀 it\none\ntwo",
    ),
    "anchors of headings": (
        f"<article><h1 id=legal-notice>Title</h1><p>{A}</p><h2 id=side-effects>Short.</h2>"
        f"<p>{B}</p></article>",
        MAIN_TEXT,
    ),
    "headers of sections and tables": (
        f"<article><h1>Title</h1><section><header><h2>One</h2></header><p>{A}</p></section>"
        f"<h2 class=section-header>Two</h2><table><tr class=header><th>Year<tr><td>1999</table>"
        f"<p>{B}</p></article>",
        f"Title\nOne\n{A}\nTwo\nYear\n1999\n{B}",
    ),
    "highlighted code": (
        f"<article><p>{A}</p><pre><code><span class=comment># sum</span> a + b</code></pre>"
        f"</article>",
        f"{A}\n# sum a + b",
    ),
    "nested inline advert": (
        f"<article>{ARTICLE}<span class=ad><span>Ad:</span> {ASIDE}</span></article>",
        MAIN_TEXT,
    ),
    "hidden in a sentence": (
        f"<article><p>{A} <span hidden>no <span>no</span> no</span>{B}</p><p>Short.<i hidden>no"
        f"<p>{C}</p></article>",
        f"{A} {B}\nShort.\n{C}",
    ),
    "fallback of a player": (
        f"<article>{ARTICLE}<video src=a><p>Your browser cannot play this.</p></video></article>",
        MAIN_TEXT,
    ),
    "furniture known by its heading": (
        f"<article>{ARTICLE}<div><small>Advertisement</small><p>{ASIDE}</p></div><div>"
        f"<h3>2 Comments</h3><div><p>{C}</p><p>{C}</p></div><div><p>{ASIDE}</p></div></div>"
        f"</article>",
        MAIN_TEXT,
    ),
    "article about comments": (
        f"<div>{MENU}</div><div><h1>Comments</h1><p>{A}</p><h2>Comments</h2><p>{B}</p></div>",
        f"Comments\n{A}\nComments\n{B}",
    ),
    "lead beside the body": (
        f"<div>{MENU}</div><div><h1>Title</h1><p>In brief</p><div><p>{A}</p><p>{B}</p></div>"
        f"<ul><li>Last point</ul></div><div>{ASIDE}</div>",
        f"Title\nIn brief\n{A}\n{B}\nLast point",
    ),
    "chapters without classes": (
        f"<div>{MENU}</div><div><h1>Title</h1><div><h2>One</h2><p>{A}</p><p>{B}</p></div><div>"
        f"<h2>Two</h2><p>{C}</p></div></div><div><h2>Weather</h2><p>{ASIDE}</p></div>",
        f"Title\nOne\n{A}\n{B}\nTwo\n{C}",
    ),
    "body that opens with an advert": (
        f"<article><h1>Title</h1><div><div>Advertisement</div><p>{A}</p><p>Short.</p><p>{B}</p>"
        f"</div></article>",
        MAIN_TEXT,
    ),
    "only furniture": (f"<nav>{MENU}</nav><article></article><footer>{A}</footer>", ""),
    "plain text": (A, A),
    "empty": ("", ""),
    "null": (None, ""),
    "deep numbers": (
        "<article>" + "<div>" * 5000 + "1 " * 200_000,
        " ".join("1" * 200_000),
    ),
    "long and deep": (
        "<div>" * 20_000 + "<p>Line.</p>" * 20_000,
        "\n".join(["Line."] * 20_000),
    ),
}
SCHEMA = "page_id long, url string, html string, text string, blocks string"


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(7, name, html, "mine", "mine") for name, (html, _) in PAGES.items()]
    rows += [(None, None, A, None, None)] * 2
    return records(extract_main_text(spark.createDataFrame(rows, SCHEMA)))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(extracted, name):
    (page,) = (row for row in extracted if row["url"] == name)
    assert (page["text"], page["n_chars"]) == (PAGES[name][1], len(PAGES[name][1]))


def test_preserves_duplicate_pages_with_null_ids(extracted):
    assert [row["text"] for row in extracted if row["page_id"] is None] == [A, A]


def test_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_min_cut_matches_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        terminals = [rng.randint(-6, 6) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(terminals)), 2), rng.randint(0, 5))
            for _ in range(10)
        ]

        def compute_cost(labels):
            terminal_cost = sum(
                abs(t) for t, label in zip(terminals, labels) if label != (t > 0)
            )
            return terminal_cost + sum(
                c for a, b, c in edges if labels[a] != labels[b]
            ), sum(labels)

        min_cost = min(map(compute_cost, product([False, True], repeat=len(terminals))))
        assert compute_cost(solve_min_cut(terminals, edges)) == min_cost


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            unescape(x).split() for x in re.split("<[^>]*>", article.replace("<b>", ""))
        )
        expected[page["page_id"]] = "\n".join(
            " ".join(block) for block in blocks if block
        )
    result = records(queries.main_text(spark, sample_dir))
    assert {row["page_id"]: row["text"] for row in result} == expected
