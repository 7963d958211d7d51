"""Test main-text extraction on synthetic sites with known article text."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import regexp_replace

from meterflow.llm.dom import parse_page
from meterflow.llm.style_tree import extract_main_text
from tests.llm.corpora import generate_words

SEMANTIC_TEMPLATE = """<html><head><title>{title}</title><script>var t = "</p><p>no";</script></head><body>
<header><h1>The Site</h1></header><nav><a href="/">{noise}</a></nav><div class="ad">{noise}</div>
<div class="has-sidebar"><main><article><header><h1>{title}</h1></header><p>{first}<p>{second}
<div class="share">Share this</div><form><label>Mail</label><button>Go</button></form></article>
<section id="comments"><article><p>{noise}</p></article></section></main>
<aside>{noise}</aside></div><footer>{noise}</footer>"""
# No semantic markup, so boilerplate can only be detected by its repetition across the site.
PLAIN_DIV_TEMPLATE = """<body><div><p>Welcome to the best site of all, with news every day</p></div>
<div><div><a href="/1">{noise}</a> <a href="/2">more</a></div>
<div><h1>{title}</h1><p>{first}</p><div>We use small files to count our visitors.</div>
<p>{second}</p><p class="k3">All rights are reserved by the publisher.</p></div></div>
<div>Written and hosted somewhere far away, since a long time ago.</div>"""
SPLIT_CONTENT_TEMPLATE = """<body><div class="a1"><h1>Daily news</h1></div><div class="b">
<div class="c"><h1>{title}</h1></div><div class="d">{first}<br>{second}</div>
<div class="e"><div class="f">{noise}</div><div class="f">{noise} too</div></div></div>"""
MISLEADING_CLASS_TEMPLATE = """<form><div class="menu">{noise}</div><div class="post comments-open"><h1>{title}</h1>
<p>{first}<p>{second}<div class="comments"><p>{noise}</div></div></form>"""
TABLE_LAYOUT_TEMPLATE = """<table><tr><td>Site of the year<td><h1>{title}</h1><p>{first}<p>{second}
<tr><td colspan=2>Best viewed with any browser</table>"""
HTML_FRAGMENTS = (
    '<p> </p> <div> </div> <b> </b> <a> </a> <li> <td> <h1> < > " x'.split()
)


def extracted(table, pages):
    rows = [(n, url, html) for n, (url, html) in enumerate(pages)]
    result_df = extract_main_text(table("page_id long, url string, html string", *rows))
    return [row.text for row in result_df.orderBy("page_id").collect()]


def site(host, template, num_pages):
    rng = random.Random(host)
    for page_number in range(num_pages):
        title, first, second, noise = (
            " ".join(generate_words(rng, n)) for n in (4, 50, 30, 12)
        )
        html = template.format(title=title, first=first, second=second, noise=noise)
        yield (f"https://{host}/{page_number}", html), f"{title} {first} {second}"


def test_removes_boilerplate_with_and_without_semantic_markup(table):
    pages, articles = zip(
        *site("many.example", SEMANTIC_TEMPLATE, 12),
        *site("single.example", SEMANTIC_TEMPLATE, 1),
        *site("nameless.example", PLAIN_DIV_TEMPLATE, 6),
        *site("split.example", SPLIT_CONTENT_TEMPLATE, 6),
        *site("lone-split.example", SPLIT_CONTENT_TEMPLATE, 1),
        *site("misnamed.example", MISLEADING_CLASS_TEMPLATE, 2),
        *site("tables.example", TABLE_LAYOUT_TEMPLATE, 3),
    )
    assert extracted(table, pages) == list(articles)


def test_detects_boilerplate_per_host(table):
    pages = [
        page
        for n in range(4)
        for page, _ in site(f"host{n}.example", PLAIN_DIV_TEMPLATE, 1)
    ]
    assert all("small files" in text for text in extracted(table, pages))


def test_extracts_sample_articles_when_semantic_tags_are_replaced_with_divs(
    spark, data_root
):
    pages_df = spark.read.parquet(str(data_root / "sf0.1/pages.parquet"))
    plain_div_html = regexp_replace(
        "html", "<(/?)(article|nav|footer|div)[^>]*>", "<$1div>"
    )
    with_hints, without_hints = (
        dict(extract_main_text(df).select("page_id", "text").collect())
        for df in (pages_df, pages_df.withColumn("html", plain_div_html))
    )
    assert len(with_hints.items() & without_hints.items()) > 0.98 * len(with_hints)


def test_preserves_article_when_all_pages_are_duplicates(table):
    [(page, article)] = site("copies.example", SEMANTIC_TEMPLATE, 1)
    assert extracted(table, [page] * 5) == [article] * 5


def test_decodes_html_entities_and_handles_edge_case_pages(table):
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        "<p>a &amp;amp; b&#33; &lt;p&gt;": "a &amp; b! <p>",
        "\n <b>c</b>d<!-- <p>no</p> -->\t 1 < 2": "cd 1 < 2",
        "<article><p title='a>b'>one<p hidden>no<p>two <a href=x>link</a>.": "one two link.",
        "<p>seen<script>never closed": "seen",
        "<div>" * 5_000 + "deep": "deep",
        "<p>" + "long " * 200_000: ("long " * 200_000).strip(),
    }
    pages = [
        (None if n % 2 else f"http://odd{n}.example", html)
        for n, html in enumerate(cases)
    ]
    assert extracted(table, pages) == list(cases.values())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_markup_into_valid_tree(fragments):
    page = parse_page("".join(fragments), "site")
    assert all(node.parent < index for index, node in enumerate(page.nodes))
