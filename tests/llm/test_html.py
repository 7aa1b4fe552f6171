"""Round-trip tests for main text extraction, using synthetic articles rendered into page templates."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskfuse.llm import queries
from riskfuse.llm.documents import read_corpus_table
from riskfuse.llm.html.extraction import extract_main_text, induce_wrappers
from riskfuse.llm.html.trees import parse_page
from riskfuse.llm.html.wrappers import (
    Slot,
    extract_article_blocks,
    induce_wrapper,
    match_trees,
)
from tests.llm.corpora import make_df, generate_prose
from tests.support import assert_rows_equal, collect_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# Only the first template uses semantic markup. The others require comparing pages from the same host.
TEMPLATES = {
    "named.example": """<body class=has-sidebar><header><h1>The Site</h1></header><div id=cookieNotice>{a}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{b}</div>
        <section class=comments>{comments}</section></article><aside>{a}</aside></main>
        <form><label>{b}<input></label></form><footer>{b}</footer>""",
    "opaque.example": """<div class=k1><div class=k2>Welcome to the site, where all is new every day.</div>
        <ul class=q>{links}</ul></div><div class=w><div class=x><h1>{title}</h1><div class=y>{body}
        <p>Sign up and never miss a story.</p><div class=z>{stock}</div></div><div class=v>{comments}</div></div>
        <div class=u><p>{a}</p><ul>{links}</ul></div></div><div class=f>All rights reserved.</div>""",
    "numbered.example": """<div class=c1><a href=/>Home</a> | <a href=/a>{a}</a></div><div class=c2><h1>{title}</h1>
        {body}<div class=c3><h3>What others say</h3>{comments}</div></div><div class=c4><p>{b}</p></div>""",
    "tables.example": """<table><tr><td>{links}<td><h1>{title}</h1>{body}<td><p>{a}</table>
        <p>These terms are long and stand on every page of the site, below whatever else is on it.""",
}


def generate_page(rng: random.Random, template: str) -> tuple[str, str]:
    title, *paragraphs = generate_prose(rng, 5), *(
        generate_prose(rng, 40) for _ in range(rng.randint(2, 6))
    )
    comments = [
        f"<div class=c><b>{i}</b><p>{generate_prose(rng, 30)}</div>"
        for i in range(rng.randrange(9))
    ]
    template_fields = {
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "links": "".join(
            f"<li><a href=/>{generate_prose(rng, 4)}</a></li>" for _ in range(5)
        ),
        "comments": "".join(comments),
        "stock": rng.choice(["Buy one.", "Buy two."]),
    }
    page = template.format(
        title=title,
        a=generate_prose(rng, 9),
        b=generate_prose(rng, 9),
        **template_fields,
    )
    return page, "\n\n".join([title, *paragraphs])


def test_extracts_articles_from_every_template(spark):
    rng = random.Random(16)
    samples = [
        (host, *generate_page(rng, template))
        for host, template in TEMPLATES.items()
        for _ in range(60)
    ]
    pages_df = make_df(
        spark,
        [(i, f"https://{host}/{i}", page) for i, (host, page, _) in enumerate(samples)],
        PAGES_SCHEMA,
    )
    expected = [(i, article, len(article)) for i, (_, _, article) in enumerate(samples)]
    assert_rows_equal(extract_main_text(pages_df).drop("url"), expected)
    assert_rows_equal(
        extract_main_text(
            pages_df, induce_wrappers(pages_df.filter("page_id % 5 = 0"))
        ).drop("url"),
        expected,
    )


def test_learns_rare_layouts_of_large_host(spark):
    rng = random.Random(21)
    common_template = TEMPLATES["numbered.example"]
    rare_templates = [
        TEMPLATES["opaque.example"]
        .replace("class=", f"class={prefix}")
        .replace("story", prefix * 3)
        for prefix in "efg"
    ]
    samples = [
        generate_page(rng, template)
        for template in [common_template] * 1200 + rare_templates * 12
    ]
    rows = [
        (i, f"https://large.example/{i}", page) for i, (page, _) in enumerate(samples)
    ]
    result_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows_equal(
        result_df, [(i, article) for i, (_, article) in enumerate(samples)]
    )


def test_wrapper_induction_counts_each_distinct_page_once(spark):
    rng = random.Random(22)
    pages = [generate_page(rng, TEMPLATES["opaque.example"])[0] for _ in range(100)]
    pages += pages[:30] + [f"{page}<!-- again -->" for page in pages[:30]]
    pages_df = make_df(
        spark,
        [(i, "https://a.example", page) for i, page in enumerate(pages)],
        PAGES_SCHEMA,
    )
    [(_, wrapper_json)] = collect_rows(induce_wrappers(pages_df))
    assert Slot.from_json(wrapper_json).pages == 100


def test_page_texts_returns_article_blocks(spark, medium_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = collect_rows(read_corpus_table(spark, medium_data, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(queries.page_texts(spark, medium_data), expected)


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>caf&eacute; &#38;amp;\n <b>bo</b>ld<br>next<p>1 &lt; 2",
            ["café &amp; bold next", "1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><![x]>plain",
            ["plain"],
        ),
        (
            "<article><p>one<span hidden>no</span> <span class=ad>no</span>two<ul><li>a<li>b</ul>",
            ["one two", "a", "b"],
        ),
        (
            "<form><nav>menu</nav><div class=with-sidebar><h1>title</h1><p>all</div></form>",
            ["title", "all"],
        ),
        (
            "<article><p>see <a href=x>this</a></p><ul><li><a href=y>more</a></ul></article>",
            ["see this"],
        ),
        (
            "<h2 id=related-work>Related</h2><pre>x <span class=comment># why</span></pre>",
            ["Related", "x # why"],
        ),
        ("<nav>menu</nav><footer>end</footer>", []),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_extracts_blocks_without_wrapper(page, blocks):
    assert extract_article_blocks(parse_page(page), None) == blocks


def test_tree_matching_preserves_sibling_order():
    wrapper = induce_wrapper([parse_page("<h2>a</h2><ul><li>b</ul><p>c")])
    matches = match_trees(wrapper, parse_page("<p>c</p><h2>a</h2><ul><li>b</ul>").root)
    assert [node.tag for node, _ in matches] == ["body", "h2", "ul", "li"]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <td> <tr> <a href> <nav> <svg> <h1> < <![ <!-- & x".split(
                " "
            )
        )
    )
)
def test_handles_malformed_markup(fragments):
    pages = [parse_page(" ".join(fragments[start:])) for start in range(3)]
    assert all(
        block == block.strip() != ""
        for block in extract_article_blocks(pages[0], induce_wrapper(pages))
    )


def test_handles_edge_case_rows(spark):
    paragraphs = ["word " * 50 + str(i) for i in range(20_000)]
    duplicate_page = "<h1>Same</h1><p>The same story."
    rows = [
        (1, "http://a.example", None),
        (2, "http://a.example", ""),
        (None, None, duplicate_page),
        (3, "no url", duplicate_page),
    ]
    rows += [(4, "http://b.example", duplicate_page)] * 2
    rows += [
        (5, "http://B.example:80/", f"{duplicate_page}<!--{i}-->") for i in range(4)
    ]
    rows.append(
        (
            6,
            "http://c.example",
            "".join(f"<div class=n{text[-3:]}x><p>{text}</div>" for text in paragraphs),
        )
    )
    expected = [(1, ""), (2, ""), (6, "\n\n".join(paragraphs))]
    expected += [
        (page_id, "Same\n\nThe same story.") for page_id in (None, 3, 4, 4, 5, 5, 5, 5)
    ]
    assert_rows_equal(
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).select("page_id", "text"),
        expected,
    )
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()
