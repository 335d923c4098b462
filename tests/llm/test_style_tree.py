"""Tests for HTML parsing and boilerplate removal. All sites and pages are synthetic."""

import math
import random

import pytest

from skyledger.llm.page_tree import PageTree
from skyledger.llm.style_tree import extract_main_text, build_site_style_trees
from tests.compare import values
from tests.llm.corpus import generate_text, create_df, add_conflicting_columns

COLUMNS = "page_id long, url string, html string"

TEXT_BLOCK_CASES = {
    "<p>a &amp;amp; b&nbsp;&#x1F642;\n c<p>1 < 2 &lt;b&gt;": [
        "a &amp; b 🙂 c",
        "1 < 2 <b>",
    ],
    "<P>un<B>clo</i>sed<BR>line</div></p>tail": ["unclosed line", "tail"],
    '<script>x = "</p>"</script ><!-- <p>no</p> --><p title="a > b">yes<style>p{}': [
        "yes"
    ],
    "<ul><li>one<li>two<ul><li>deep</ul></ul><svg/>then<hr>end": "one two deep then end".split(),
    "<p>a <span class=ad>b <span>c</span> d</span>e<img hidden>f <i hidden>g<p>h": [
        "a ef",
        "h",
    ],
    "<div>" * 20_000 + "deep": ["deep"],
    "<!DOCTYPE html><title>name</title>cut <a href='off": ["cut"],
}

MARKUP_CASES = {
    "<header><h1>Site</h1></header><nav>Home</nav><div class='cookieNotice'>We bake</div>"
    "<main><article class='tag-social'><header><h1>Title</h1></header><p>Body <a href=x>link</a>"
    "<div class='ad-300'>Buy</div><p hidden>Secret</p><p>End</p><footer>Tags</footer></article>"
    "<section id=comments><article>First!</article></section>More</main><footer>Legal": (
        "Title\n\nBody link\n\nEnd"
    ),
    "<form><div class='has-sidebar'><h1>Title</h1><p>A page inside one form.</div>"
    "<div><a href=a>One</a> | <a href=b>Two</a></div></form><form>Your name</form>": (
        "Title\n\nA page inside one form."
    ),
    "<main><div><h1>Title</h1></div><article>Body</article></main>": "Title\n\nBody",
    "<div class=a>Offer of the day</div><div class=b><h1>Title</h1><p>The longer first part</div>"
    "<div class=c><p>The rest</div><div class=d><div><p>Nice post</div></div>": (
        "Title\n\nThe longer first part\n\nThe rest"
    ),
    "<nav>Only</nav><aside>furniture</aside>": "",
}


def extract_page_texts(spark, pages):
    rows = [(page_id, url, html) for page_id, (url, html) in enumerate(pages)]
    extracted_df = extract_main_text(create_df(spark, rows, COLUMNS))
    return [text for _, text in values(extracted_df, "page_id", "text")]


@pytest.mark.parametrize("html", TEXT_BLOCK_CASES, ids=range(len(TEXT_BLOCK_CASES)))
def test_parses_text_blocks_from_malformed_html(html):
    assert [text for _, text in PageTree(html).blocks] == TEXT_BLOCK_CASES[html]


def test_node_importance_is_layout_and_text_entropy(spark):
    bodies = ["<p>same</p>", "<p>same</p>", "<p>else</p>", "<h2>more</h2>"]
    htmls = [f"<div>{body}</div><div>Day {n}</div>" for n, body in enumerate(bodies)]
    rows = [(n, "//a.example", html) for n, html in enumerate(htmls)]
    tree = build_site_style_trees(create_df(spark, rows, COLUMNS)).collect()
    assert len({node.site for node in tree}) == 1
    nodes = {
        node.node: (node.layouts, node.presentation, node.content) for node in tree
    }
    _, varying_stats, static_stats = (
        nodes[node.key] for node in PageTree(rows[0][2]).nodes
    )
    assert varying_stats == pytest.approx(
        (2, -0.75 * math.log(0.75, 4) - 0.25 * math.log(0.25, 4), 0.75)
    )
    assert static_stats == (1, 0, 0)


def test_style_tree_removes_boilerplate_without_semantic_markup(spark):
    rng = random.Random(16)
    header, sidebar, inset, footer = (generate_text(rng, 30) for _ in range(4))
    articles = [
        [
            generate_text(rng, 5),
            generate_text(rng, 60),
            "Size",
            generate_text(rng, 2),
            "End.",
        ]
        for _ in range(12)
    ]
    articles += articles[:3]
    htmls = [
        f"<div>{header}</div><div><div class=q7><p>{sidebar}</div><div><h1>{title}</h1><p>{body}</p>"
        f"<div class=z>{inset}</div><table><tr><th>{heading}<tr><td>{cell}</table><p>{end}</div></div>"
        f"<div>{footer} {page_id}</div>"
        for page_id, (title, body, heading, cell, end) in enumerate(articles)
    ]
    pages = [(f"https://me@A.example:80/{n}?x=1", html) for n, html in enumerate(htmls)]
    *texts, single_page_text = extract_page_texts(
        spark, [*pages, ("https://b.example/", htmls[0])]
    )
    assert texts == ["\n\n".join(article) for article in articles]
    assert sidebar in single_page_text and inset in single_page_text


def test_removes_rare_templates_within_large_host(spark):
    rng = random.Random(17)
    sections = ["news"] * 3000 + ["recipes"] * 12 + ["letters"] * 2
    boilerplate = {
        section: generate_text(rng, 30) for section in dict.fromkeys(sections)
    }
    articles = [(generate_text(rng, 5), generate_text(rng, 60)) for _ in sections]
    htmls = [
        f"<div class={section}><h1>{title}</h1><p>{body}</p><div>{boilerplate[section]}</div></div>"
        for section, (title, body) in zip(sections, articles)
    ]
    texts = extract_page_texts(spark, [("https://a.example/", html) for html in htmls])
    assert texts == ["\n\n".join(article) for article in articles]


def test_page_is_scored_against_highest_scoring_text_of_its_host(spark):
    html = "<div class=a><h1>Title</h1><p>The text of the article</p><div>Blurb</div></div>"
    pages = [("//a.example", html)] * 2 + [("//b.example", html)] * 2
    pages += [("//a.example", f"<div class=b>{text}</div>") for text in ("One", "Two")]
    article = "Title\n\nThe text of the article"
    assert extract_page_texts(spark, pages) == [article] * 2 + [
        f"{article}\n\nBlurb"
    ] * 2 + ["One", "Two"]


def test_falls_back_to_markup_without_style_tree(spark):
    assert extract_page_texts(spark, [(None, html) for html in MARKUP_CASES]) == list(
        MARKUP_CASES.values()
    )


def test_duplicate_pages_retain_article_text(spark):
    duplicates = [("http://a.example/", "<div><p>Same</p></div><div>page</div>")] * 2
    near_duplicates = [
        ("http://b.example/", f"<aside>{ad}</aside><article>Same</article>")
        for ad in "xy"
    ]
    assert (
        extract_page_texts(spark, duplicates + near_duplicates)
        == ["Same\n\npage"] * 2 + ["Same"] * 2
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "", "<p>🙂"),
        (1, "http://a.example", None),
        (2, "http://a.example", ""),
    ]
    rows += [(3, "not a url", "<p>word" * 100_000)]
    pages_df = add_conflicting_columns(
        create_df(spark, rows, COLUMNS), "site", "nodes", "text", "page"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [*pages_df.drop("text").columns, "text", "n_chars"]
    assert values(extracted_df, "page_id", "n_chars") == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 599_998),
    ]
    assert extract_page_texts(spark, []) == []
