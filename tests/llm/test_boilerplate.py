"""Tests for main text extraction from synthetic web pages."""

import re
from collections import Counter
from html.parser import HTMLParser
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import boilerplate
from tallyhouse.llm.boilerplate import MainTextExtractor
from tallyhouse.llm.markup import Zone, extract_text_blocks
from tests.llm.corpus import generate_text, table
from tests.support.tables import bag, to_tuples

PAGE_FIELDS = dict.fromkeys(["url", "html", "host", "shard", "text"], pa.string())
RICH_PAGE = """<!DOCTYPE html><title>Tab</title><style>p{}</style><script>var p = "</p>";</script>
<body class="has-sidebar"><header>Site</header><nav><a>Home</a></nav><!-- note -->
<div id="cookieNotice">We use cookies</div><div>Stray</div>
<form><main><article class="post comments-open"><header><h1>Fish &amp; chips</h1></header>
<p>One <b>bo</b>ld
   word&nbsp;&#233;&lt;p&gt;<br>Second<p><b>Third<div class="ad">Buy</div>
<ul><li>A<li>B</ul><p hidden>Never</p><form><label>Mail</label></form>
<section id="comments"><article>First!</article></section></article></main></form>
<aside><article>Teaser</article></aside><footer>Imprint</footer>"""
RICH_TEXT = "Fish & chips\nOne bold word é<p>\nSecond\nThird\nA\nB"


def pages(spark, rows):
    return table(spark, {"page_id": pa.int64(), **PAGE_FIELDS}, rows)


def make_non_semantic_page(page_number, article):
    """Build a page with no semantic tags or classes, one of five ads, and a numbered footer."""
    paragraphs = "".join(f"<p>{line}</p>" for line in article.split("\n"))
    return (
        f"<ul><li>Home<li>News<li>About</ul><div class=a>{generate_text(f'advert {page_number % 5}', 12)}</div>"
        f"<div class=b>{paragraphs}<p>Tell all your friends about us</p></div>"
        f"<div class=c>All of this belongs to the owners of this site, page {page_number}</div>"
    )


@pytest.mark.parametrize("shard_pages", [400, 50])
def test_removes_template_by_frequency_and_keeps_duplicate_articles(spark, shard_pages):
    articles = [generate_text(n) for n in range(150)]
    articles[1:4] = [articles[0], articles[0] + "\nAn update.", articles[0]]
    articles[10:40] = [
        f"A line that many articles quote\n{text}" for text in articles[10:40]
    ]
    rows = [
        (n, f"https://A.example:8/{n}", make_non_semantic_page(n, a))
        for n, a in enumerate(articles)
    ]
    rows.append((150, "http://b.example/", "<p>Tell all your friends about us</p>"))
    extractor = MainTextExtractor(use_markup=False, shard_pages=shard_pages)
    actual = sorted(to_tuples(extractor.extract(pages(spark, rows)), "page_id", "text"))
    assert actual == list(enumerate([*articles, "Tell all your friends about us"]))


@pytest.mark.parametrize("shard_pages", [400, 20])
def test_removes_ads_shared_by_two_pages_regardless_of_sharding(spark, shard_pages):
    articles = [" ".join(generate_text(n).split()) for n in range(200)]
    template = "<div class=a>{}</div><div class=b>{}</div>"
    bodies = [
        template.format(generate_text(f"advert {n // 2}", 8), text)
        for n, text in enumerate(articles)
    ]
    # Every page has an exact duplicate, which must not make its article count as boilerplate.
    rows = [(n, f"//a.example/{n}", body) for n, body in enumerate(2 * bodies)]
    extractor = MainTextExtractor(use_markup=False, shard_pages=shard_pages)
    actual = sorted(to_tuples(extractor.extract(pages(spark, rows)), "page_id", "text"))
    assert actual == list(enumerate(2 * articles))


@pytest.mark.parametrize("shard_pages", [1000, 400, 1])
def test_detects_partially_repeated_blocks_regardless_of_shard_size(spark, shard_pages):
    articles = [" ".join(generate_text(n).split()) for n in range(402)]
    template = "<div class=a>{} {}</div><div class=b>{}</div>"
    bodies = [
        template.format(generate_text(f"ad {n % 201}", 8), n, text)
        for n, text in enumerate(articles)
    ]
    rows = [(n, f"//a.example/{n}", body) for n, body in enumerate(bodies)]
    rows.append((402, "//b.example/", bodies[0]))
    extractor = MainTextExtractor(use_markup=False, shard_pages=shard_pages)
    actual = sorted(
        to_tuples(extractor.extract(pages(spark, rows).coalesce(1)), "page_id", "text")
    )
    assert actual == list(
        enumerate([*articles, f"{generate_text('ad 0', 8)} 0\n{articles[0]}"])
    )


def test_removes_line_repeated_across_host_articles(spark):
    rows = [
        (
            n,
            f"//{host}/{n}",
            f"<article><p>Text {n}<p>Follow us for more like this</article>",
        )
        for host, page_ids in (
            ("many.example", range(12)),
            ("few.example", range(12, 15)),
        )
        for n in page_ids
    ]
    actual = dict(
        to_tuples(MainTextExtractor().extract(pages(spark, rows)), "page_id", "text")
    )
    assert (actual[0], actual[12]) == (
        "Text 0",
        "Text 12\nFollow us for more like this",
    )


def test_duplicate_pages_do_not_mask_repeated_line(spark):
    template = "<article><p>Text {}<p>Follow us for more like this</article>"
    article_ids = [*range(30), *[0] * 3970]
    rows = [
        (n, f"//a.example/{n}", template.format(article_id))
        for n, article_id in enumerate(article_ids)
    ]
    actual = sorted(
        to_tuples(MainTextExtractor().extract(pages(spark, rows)), "page_id", "text")
    )
    assert actual == [
        (n, f"Text {article_id}") for n, article_id in enumerate(article_ids)
    ]


def test_frequency_thresholds_apply_per_host_across_shards(spark):
    line = "Follow us for more like this"
    cases = {
        ("article", 80): True,
        ("article", 79): False,
        ("div", 50): True,
        ("div", 49): False,
    }
    rows, expected = [], {}
    for (tag, pages_with_line), is_removed in cases.items():
        for n in range(100):
            url = f"//{tag}{pages_with_line}.example/{n}"
            lines = [
                " ".join(generate_text(n).split()),
                *[line] * (n < pages_with_line),
            ]
            rows.append((n, url, f"<{tag}><p>{'<p>'.join(lines)}</{tag}>"))
            expected[url] = lines[0] if is_removed else "\n".join(lines)
    result_df = MainTextExtractor(shard_pages=20).extract(pages(spark, rows))
    assert dict(to_tuples(result_df, "url", "text")) == expected


@pytest.mark.parametrize("use_markup", [True, False])
def test_keeps_articles_recrawled_with_different_footer(spark, use_markup):
    def make_crawl_row(host, tag, page_id, crawl_index):
        body = "".join(f"<p>{line}" for line in generate_text(page_id).split("\n"))
        footer = f"<footer>Served in {7 * page_id + crawl_index} ms</footer>"
        return (
            page_id,
            f"//{host}/{page_id}",
            f"<{tag} class=content>{body}</{tag}>{footer}",
        )

    rows = [
        make_crawl_row("twice.example", "div", n, crawl_index)
        for n in range(20)
        for crawl_index in range(2)
    ]
    rows += [
        make_crawl_row("often.example", "article", 20, crawl_index)
        for crawl_index in range(12)
    ]
    result_df = MainTextExtractor(use_markup=use_markup).extract(pages(spark, rows))
    articles = [
        (n, text.split("\nServed in")[0])
        for n, text in to_tuples(result_df, "page_id", "text")
    ]
    assert sorted(articles) == [(n, generate_text(n)) for n, *_ in rows]


def test_keeps_articles_recrawled_after_edit(spark):
    texts = [f"{' '.join(generate_text(n // 2).split())} Edit {n}" for n in range(40)]
    rows = [
        (n, f"//a.example/{n // 2}", f"<div>{text}</div>")
        for n, text in enumerate(texts)
    ]
    result_df = MainTextExtractor().extract(pages(spark, rows))
    assert sorted(to_tuples(result_df, "page_id", "text")) == list(enumerate(texts))


def test_ambiguous_markup_is_not_misclassified(spark):
    body, teaser = (" ".join(generate_text(size, size).split()) for size in (80, 20))
    cases = {
        f'<div class="post comments-open">{body}</div><div class="comment-list">No</div>': body,
        f"<div>{body}</div><div class=sidebar><article>{teaser}</article></div>": body,
        f"<article>{body}</article><div id=rightSidebar><article>{teaser}</article></div>": body,
        f"<main>{body}</main><article class=card>{teaser}</article>": body,
        f"<form><article>{teaser}</article></form>": teaser,
        "<article><section id=related-work>A</section><h2 id=social>B</h2></article>": "A\nB",
        "<p>rose to <span class=share>12 dollars</span> today": "rose to 12 dollars today",
    }
    rows = [(n, f"//host{n}.example/", html) for n, html in enumerate(cases)]
    result_df = MainTextExtractor().extract(pages(spark, rows))
    assert sorted(to_tuples(result_df, "page_id", "text")) == list(
        enumerate(cases.values())
    )


def test_suffix_array_ngram_page_counts_match_brute_force():
    rng = np.random.default_rng(1)
    texts = [list(rng.choice(list("abc"), rng.integers(1, 40))) for _ in range(60)]
    hosts = sorted(rng.integers(0, 3, 60))
    count_mask = rng.random(60) < 0.8
    columns = {
        "page_id": range(60),
        "url": [""] * 60,
        "host": hosts,
        "html": map(" ".join, texts),
    }
    serialized = boilerplate._serialize_shard(
        pa.record_batch({name: list(values) for name, values in columns.items()})
    )
    ((_, shard),) = boilerplate._deserialize_shards([serialized])
    index = boilerplate._build_ngram_index(shard, count_mask, 5)

    token_streams = [["<", *words, ">"] for words in texts]
    page_ngrams = [
        [(h, *s[n : n + 5]) for n in range(len(s) - 4)]
        for h, s in zip(hosts, token_streams)
    ]
    page_counts = Counter(
        ngram
        for ngrams, included in zip(page_ngrams, count_mask)
        if included
        for ngram in set(ngrams)
    )
    counts_in_page_order = index.counts[index.numbers[np.argsort(index.places)]]
    assert counts_in_page_order.tolist() == [
        page_counts[ngram] for ngrams in page_ngrams for ngram in ngrams
    ]


def test_handles_rich_markup_and_edge_case_pages(spark):
    long_text = " ".join(generate_text("long", 100_000).split())
    duplicate_text = "the very same page again"
    cases = [
        (1, "http://one.example/", RICH_PAGE, RICH_TEXT),
        (2, None, None, ""),
        (3, "not a url", "", ""),
        (None, None, "bare <i>text", "bare text"),
        (4, "http://long.example/", "<div>" * 5000 + long_text, long_text),
        *[(5, "http://copy.example/", f"<p>{duplicate_text}</p>", duplicate_text)] * 12,
    ]
    result_df = MainTextExtractor().extract(pages(spark, [case[:3] for case in cases]))
    expected_df = pages(
        spark, [(page_id, url, text) for page_id, url, _, text in cases]
    )
    assert bag(result_df, "page_id", "url", "text") == bag(
        expected_df, "page_id", "url", "html"
    )


def test_empty_input_returns_no_rows(spark):
    assert MainTextExtractor().extract(pages(spark, [])).count() == 0


@pytest.mark.parametrize("times", [1, 100_000])
@pytest.mark.parametrize("rest", ["<a ", '<a href="x', "</di", "<!-- note <b>x</b>"])
def test_drops_truncated_markup_at_end_of_page(rest, times):
    assert [block.text for block in extract_text_blocks("<p>kept" + rest * times)] == [
        "kept"
    ]


@pytest.mark.parametrize("text", ["1 < 2", "less <", "AT&T", "<3"])
def test_keeps_trailing_text(text):
    assert [block.text for block in extract_text_blocks(f"<p>{text}")] == [text]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;!-[]?\"'= \nxp9", "<p>", "<script>", "&#xD800;", "<![a"]
        )
    )
)
def test_malformed_markup_yields_normalized_blocks(parts):
    for block in extract_text_blocks("".join(parts)):
        assert block.text.encode() and block.text == " ".join(block.text.split())
        assert block.zone != Zone.HIDDEN


def test_plain_tags_bypass_general_parser():
    page = '<nav><a href="/a?b>c">Home</a></nav><article class="post"><p>A &amp; <b>B</b></article>'
    with patch.multiple(HTMLParser, parse_starttag=None, parse_endtag=None):
        blocks = [(block.text, block.zone) for block in extract_text_blocks(page)]
    assert blocks == [("Home", Zone.ASIDE), ("A & B", Zone.ARTICLE)]


MARKUP_PARTS = [
    *'<>/&;"= x',
    *"<p> </p> <P> <li> <br> </a> </div> <article> <script> </script> <title> <!-- -->".split(),
    "&amp",
    '<a href="x>y">',
    '<a hidden="">',
    '<a style="display&#58;none">',
    '<div class="text" class="ad">',
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_PARTS), min_size=5))
def test_plain_tag_fast_path_matches_general_parser(parts):
    page = "".join(parts)
    with patch("tallyhouse.llm.markup.PLAIN_TAG", re.compile("(?!)")):
        expected = extract_text_blocks(page)
    assert extract_text_blocks(page) == expected
