"""Tests for HTML text extraction. All pages and sites are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from airledger.llm.html_extraction import extract_main_text, extract_site_articles
from airledger.llm.markup import parse_page
from airledger.llm.queries import page_texts
from airledger.llm.wrappers import align, expression, get_wrapper_node
from tests.compare import values
from tests.llm.corpus import generate_text, read_rows, table

LAYOUTS = {
    "semantic": """<header><h1>The site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="ad-slot">{noise}</div></article>
        <section id="comments"><article><p>{chatter}</p></article></section></main>
        <aside>{noise}</aside><form><label>Mail</label><input></form><footer>{noise}</footer>""",
    "named": """<div class="page has-sidebar"><div id="topMenu">{menu}</div>
        <div class="post"><h1>{title}</h1><div class="entry">{body}</div></div>
        <div class="sidebar"><p>{noise}</p></div><div class=comment-list><p>{chatter}</div></div>
        <div style="display: none">{chatter}</div>""",
    "unnamed": """<div>{menu}</div><div><span>We ask you to accept these terms, which are long, and
        which say the same on each and every page of this site, over and over again.</span></div>
        <div><h2>{title}</h2>{body}</div><div><b>{noise}</b></div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}
        <tr><td>All rights reserved</table>""",
    "inserts": """<article><h1>{title} <span style="display:none">{noise}</span></h1>{body}
        <span class=ad><span>{noise}</span> {noise}</span><video>{noise}</video>
        <div role=alert>{noise}</div><form action=/join/><p>{noise}</p></form></article>""",
    "described": """<div class="layout with-sidebar"><article class="tag-social comments-open">
        <header><h2>{title}</h2></header>{body}</article><div class=sidebar>{noise}</div></div>""",
    "unnamed comments": """<div><h1>{title}</h1>{body}</div>
        <div><h3>2 Comments</h3><div><p>{chatter}</div><div><p>{noise}</div></div>""",
    "flat": """{menu}<h1>{title}</h1>{body}<div><a href=1>{noise}</a> | <a href=2>Up</a></div>
        <h2>Kommentare (1)</h2><p>{chatter}""",
    "unclosed link": """<nav><a href="/">{noise}</nav><div><h1>{title}</h1>{body}</div>""",
}


def generate_page(layout, seed):
    rng = random.Random(seed)
    blocks = [generate_text(f"{seed} {i}", 25) for i in range(rng.randint(2, 7))]
    links = "".join(
        f'<li><a href="/">{generate_text(rng.random(), 2)}</a>'
        for _ in range(3 + seed % 4)
    )
    page = LAYOUTS[layout].format(
        menu=f"<ul>{links}</ul>",
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        noise=generate_text(rng.random(), 8),
        chatter=generate_text(rng.random(), 300),
    )
    return f"<html><head><title>Site</title></head><body>{page}", " ".join(blocks)


def infer_wrapper_expression(*sources):
    wrapper, *other_roots = (parse_page(source)[0] for source in sources)
    for root in other_roots:
        align(wrapper, root)
    return expression(wrapper).removeprefix("<html>").removesuffix("</html>")


def test_alignment_generalizes_mismatches_to_slots_optionals_and_repeats():
    assert (
        infer_wrapper_expression("<h1>a</h1><p>same", "<h1>b</h1><p>same")
        == "<h1>#slot</h1><p>same</p>"
    )
    for pages in (["<h1>a</h1><p>b", "<p>b"], ["<p>b", "<h1>a</h1><p>b"]):
        assert infer_wrapper_expression(*pages) == "(<h1>a</h1>)?<p>b</p>"
    short = "<dt>Name<dd>a"
    long = "<dt>Name<dd>b<dt>Name<dd>c<dt>Name<dd>d"
    assert (
        infer_wrapper_expression(short, long)
        == infer_wrapper_expression(long, short)
        == "(<dt>Name</dt><dd>#slot</dd>)+"
    )
    assert (
        infer_wrapper_expression("<ul><li>a", "<ul><li>b<li>c", "<ul>")
        == "<ul>(<li>#slot</li>)*</ul>"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<div> </div> <p> </p> <h2> <li> <article> a b < &".split())
        ),
        min_size=1,
        max_size=6,
    )
)
def test_every_block_of_malformed_html_maps_to_a_wrapper_node(token_lists):
    sources = ["".join(tokens) for tokens in token_lists]
    roots, pages = zip(*map(parse_page, sources))
    for root in roots[1:]:
        align(roots[0], root)
    nodes = [roots[0]]
    for node in nodes:
        nodes += node.children
    assert all(get_wrapper_node(block) in nodes for blocks in pages for block in blocks)
    assert len(extract_site_articles(sources)) == len(sources)


@pytest.mark.parametrize("n_pages", [1, 2, 12])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_each_layout(layout, n_pages):
    sources, articles = zip(*(generate_page(layout, seed) for seed in range(n_pages)))
    assert extract_site_articles(sources) == list(articles)


def test_removes_in_article_boilerplate_seen_on_three_pages():
    sources, articles = zip(*(generate_page("semantic", seed) for seed in range(3)))
    sources = [
        page.replace("</article>", "<p class=plea>Tell all!</article>")
        for page in sources
    ]
    assert extract_site_articles(sources) == list(articles)
    assert extract_site_articles(sources[:2]) == [
        f"{article} Tell all!" for article in articles[:2]
    ]


@pytest.mark.parametrize("group_pages", [2, 15, 256])
def test_counts_boilerplate_across_all_page_groups_of_a_host(spark, group_pages):
    rows = []
    for page_id in range(60):
        text = generate_text(page_id, 40)
        page = f"<article><p>{text}</p>"
        if page_id % 20 == 0:
            page += "<div class=plea>Tell all!</div>"
        if page_id % 30 == 1:
            page = f"{page}<div class=rare>Twice</div>"
            text = f"{text} Twice"
        if page_id % 15 == 2:
            heading = "Outlook" if page_id == 2 else "Summary"
            page = f"{page}<h2>{heading}</h2>"
            text = f"{text} {heading}"
        rows.append((page_id, f"https://big.example/{page_id}", page, text))
    rows += [(60 + i, f"https://big.example/copy{i}", *rows[1][2:]) for i in range(5)]
    result_df = extract_main_text(table(spark, "pages", rows), group_pages=group_pages)
    assert values(result_df, "page_id", "text") == [(row[0], row[3]) for row in rows]


def test_keeps_both_parts_of_article_split_by_ad():
    first = generate_text(1, 30)
    second = generate_text(2, 90)
    page = f"<div><h1>Title</h1><p>{first}</div><div class=ad>Buy</div><div id=more><p>{second}"
    assert extract_site_articles([page]) == [f"Title {first} {second}"]


def test_comment_section_ends_at_next_heading_of_same_level():
    page = (
        "<article><p>one<h2>Comments</h2><h3>A reader</h3><p>Hi<h2>Appendix</h2><p>two"
    )
    assert extract_site_articles([page]) == ["one Appendix two"]


def test_keeps_inline_links_and_code_comments_but_drops_inline_ads():
    page = """<article><h1>Comments</h1><p>one <span class=ad>Buy</span> two <b class=ad>Buy
        <p><a href=1>three</a> <a href=2>four</a><ul><li>five and <a href=3>six</a>
        <li><a href=4>seven</a></ul><pre><span class=comment># eight</span></pre>"""
    assert extract_site_articles([page]) == [
        "Comments one two three four five and six seven # eight"
    ]


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = """<script>a = "<p>x</p>"</script><!-- <p>y --><article title="a > b"><p>one&amp;two
        &lt;b&gt; <i>it</i>alic&#33;<br>1 < 2 <p><b>open<style>p {}</style><li>last &eacute;"""
    assert extract_site_articles([page]) == ["one&two <b> italic! 1 < 2 open last é"]
    assert extract_site_articles(["<div>" * 5_000 + "deep"] * 2) == ["deep"] * 2


def test_extracts_exact_article_text_from_sample_crawl(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert (
        values(page_texts(spark, sample_dir), "page_id", "url", "text", "n_chars")
        == expected
    )


def test_handles_large_host_edge_case_rows_and_duplicates(spark):
    generated_pages = [generate_page("unnamed", seed) for seed in range(60)]
    long_text = generate_text(0, 200_000)
    rows = [
        (i, f"https://Big.example:80/{i}", *page)
        for i, page in enumerate(generated_pages)
    ]
    rows += [(70, "http://copies.example/", *generate_page("named", 0))] * 5
    rows += [
        (None, None, None, ""),
        (71, "no url", "", ""),
        (72, "", f"<p>{long_text}", long_text),
    ]
    pages = table(spark, "pages", rows).withColumns(
        {"host": lit(1), "text": lit("old")}
    )
    actual = values(extract_main_text(pages, group_pages=15), "page_id", "url", "text")
    assert sorted(actual, key=str) == sorted(
        ((*row[:2], row[3]) for row in rows), key=str
    )
