"""Tests for main-text extraction on synthetic sites."""

import html as entities
import math
import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from roadledger.llm import queries
from roadledger.llm.dom import PageParser
from roadledger.llm.style_tree import (
    extract_main_text,
    extract_page_text,
    build_site_style_tree,
)
from roadledger.operators import joins
from tests.llm.building import sort_rows, generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"


def generate_non_semantic_pages(host: str, n_pages: int) -> list[tuple]:
    """Generate pages with their expected main text. The markup does not distinguish boilerplate from content."""
    rng, rows = random.Random(host), []
    menu = generate_text(rng, 6)
    notice = generate_text(rng, 70)
    adverts = [generate_text(rng, 9) for _ in range(3)]
    for i in range(n_pages):
        title, paragraphs = generate_text(rng, 5), [
            generate_text(rng, rng.randint(10, 60)) for _ in range(rng.randint(1, 4))
        ] + ["Thanks."]
        article = f"<h2>{title}</h2>" + "".join(f"<p>{text}" for text in paragraphs)
        html = f"<html><body><div>{menu}</div><div><div>{article}</div><div>{adverts[i % 3]}</div></div>"
        html += f"<div><p>{notice}</p><h6>No. {i}</h6></div>"
        rows.append((i, f"https://{host}/{i}", html, "\n".join([title, *paragraphs])))
    return rows


def test_style_tree_removes_boilerplate_without_semantic_markup(spark, as_on_a_cluster):
    rows = generate_non_semantic_pages("a.example", 60) + generate_non_semantic_pages(
        "b.example", 25
    )
    pages_df = table(spark, rows, f"{PAGE_SCHEMA}, expected string")
    assert all(
        row.text == row.expected
        for row in extract_main_text(pages_df, use_markup=False).collect()
    )
    tree = build_site_style_tree(pages_df).collect()
    assert all(
        -1e-9 <= value <= 1 + 1e-9
        for row in tree
        for value in (row.presentation, row.content, row.importance)
    )
    assert {(row.host, row.host_pages) for row in tree} == {
        ("a.example", 60),
        ("b.example", 25),
    }


@pytest.mark.parametrize("use_markup", [False, True])
def test_removes_boilerplate_from_small_section_of_large_host(
    spark, as_on_a_cluster, monkeypatch, use_markup
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 30)
    rows = generate_non_semantic_pages("a.example", 60)
    rows += [
        (i, f"https://a.example/{i}", f"<section>Item {i}</section>", f"Item {i}")
        for i in range(60, 6200)
    ]
    pages_df = table(spark, rows, f"{PAGE_SCHEMA}, expected string")
    texts = (
        extract_main_text(pages_df, use_markup=use_markup)
        .select("page_id", "text")
        .collect()
    )
    assert sorted(texts) == [(page_id, expected) for page_id, _, _, expected in rows]


def test_handles_duplicate_pages_and_edge_case_rows(spark):
    duplicate_html = "<div>One</div><div>Two</div>"
    rows = [(1, "http://c.example/", duplicate_html)] * 9 + [
        (None, None, duplicate_html),
        (2, "no url", None),
        (3, "//C.example:80", ""),
    ]
    rows.append((4, "http://d.example", "<div>" * 5000 + "deep" + "<p>x" * 50_000))
    pages_df = table(
        spark,
        [(*row, "h", "t") for row in rows],
        f"{PAGE_SCHEMA}, host string, text string",
    )
    expected = [(1, "h", "One\nTwo")] * 9 + [
        (None, "h", "One\nTwo"),
        (2, "h", ""),
        (3, "h", ""),
        (4, "h", "deep" + "\nx" * 50_000),
    ]
    assert sort_rows(extract_main_text(pages_df).drop("url").collect()) == sort_rows(
        expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&#233;\n\t d&nbsp;e<br>1 < 2",
            "a &amp; bcé d e\n1 < 2",
        ),
        (
            "<head><title>t</title><script>x='</p>'</script><style>p{}</style><body><!-- <p>no --><p title='a>b'>yes",
            "yes",
        ),
        (
            "<header>site</header><nav>menu</nav><div class='x'><h1>T</h1><p>body</div><aside>more</aside><footer>end",
            "T\nbody",
        ),
        (
            "<article><header><h1>T</h1></header><p>body"
            "<div id=userComments><article><p>a long rant</article></div></article>more",
            "T\nbody",
        ),
        (
            "<main><h1>T</h1><article><p>body <span class=ad>buy</span></article><div>unlabelled</div></main>",
            "T\nbody",
        ),
        (
            "<form><div class='with-sidebar'><h1>T</h1><p>the body</div></form><form>find<button>go</button></form>",
            "T\nthe body",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></div><p hidden>e<p>f<svg/>g<div role=navigation>h",
            "a\nb\nc\nd\nfg",
        ),
        (
            "<article><h2 id=social-impact>H</h2><section id=related-work><p>work</section>"
            "<ul class=related-reading><li><a href=x>other page</a></ul></article>",
            "H\nwork",
        ),
        (
            "<p>at <span class=share-price>9</span>.<pre>x <span class=hljs-comment># y</span> <span class=comment>z",
            "at 9.\nx # y z",
        ),
        (
            "<div><h1>T</h1><p>the long body<p>goes on</div><article><h2>Next</h2><p>teaser</article>",
            "T\nthe long body\ngoes on",
        ),
        (
            "<div><h1>T</h1><p>the long body</div><article><h1>U</h1><p>rival</article>",
            "T\nthe long body\nU\nrival",
        ),
        (
            "<article class='post tag-social'><p>body</article><div class=comments>"
            + "<p>a rant" * 50,
            "body",
        ),
        (
            "<div class='post social'><h1>T</h1><p>body</div><div class=comments>"
            + "<p>a rant" * 50,
            "T\nbody",
        ),
        (
            "<div><div><header><h1>Site</h1></header><div><header><h1>T</h1></header><p>the body</div>",
            "T\nthe body",
        ),
    ],
)
def test_extracts_single_page_text_using_markup(html, text):
    assert (
        extract_page_text(
            PageParser().read("lone.example", html), set(), use_markup=True
        )
        == text
    )


@pytest.mark.parametrize(
    "html",
    [
        "<p>body</p><footer>end</footer>",
        "<nav>menu</nav><p>body</p><div class=ad>buy</div><div id=comments><p>rant</div>",
        "<div>unlabelled</div><article><p>body</article>",
    ],
)
def test_markup_rules_apply_inside_60_unclosed_divs(html):
    page = PageParser().read("deep.example", "<div>" * 60 + html)
    assert extract_page_text(page, set(), use_markup=True) == "body"


def test_style_tree_removes_boilerplate_inside_60_unclosed_divs(spark):
    rng = random.Random(1)
    menu = generate_text(rng, 6)
    notice = generate_text(rng, 20)
    articles = [generate_text(rng, 40) for _ in range(8)]
    layout = "<div>" * 60 + "<div>{}</div><div><p>{}<p>Thanks.</div><div><p>{}</div>"
    rows = [
        (i, f"https://deep.example/{i}", layout.format(menu, text, notice))
        for i, text in enumerate(articles)
    ]
    texts = (
        extract_main_text(table(spark, rows, PAGE_SCHEMA), use_markup=False)
        .select("page_id", "text")
        .collect()
    )
    assert sorted(texts) == [(i, f"{text}\nThanks.") for i, text in enumerate(articles)]


@pytest.mark.parametrize("depth", [0, 70])
def test_importance_scores_match_reference_style_tree_at_any_depth(spark, depth):
    site_pages = generate_non_semantic_pages("a.example", 9)
    rows = [
        (page_id, url, html.replace("<body>", "<body>" + "<div>" * depth))
        for page_id, url, html, _ in site_pages
    ]
    style_counts = defaultdict(Counter)
    text_counts = defaultdict(Counter)
    subtree_nodes = defaultdict(set)
    for page in (PageParser().read("a.example", html) for *_, html in rows):
        for node, style in {
            element.node: tuple(element.children) for element in page.elements
        }.items():
            style_counts[node][style] += 1
        for (node, text), element in {
            (element.node, text): element for element, text in page.blocks
        }.items():
            text_counts[node][text] += 1
            while element:
                subtree_nodes[element.node].add(node)
                element = element.parent

    def entropy(counts, n_pages):
        return -sum(
            n / sum(counts) * math.log(n / sum(counts), n_pages) for n in counts
        )

    tree = build_site_style_tree(table(spark, rows, PAGE_SCHEMA)).collect()
    assert {row.node for row in tree} == set(subtree_nodes)
    for row in tree:
        subtree_texts = (
            (node, text, n)
            for node in subtree_nodes[row.node]
            for text, n in text_counts[node].items()
        )
        text_stats = [
            (n * len(text), n, style_counts[node].total())
            for node, text, n in subtree_texts
        ]
        content = sum(
            n_chars * (1 - entropy([1] * n, n_pages))
            for n_chars, n, n_pages in text_stats
        ) / sum(stats[0] for stats in text_stats)
        presentation = entropy(style_counts[row.node].values(), row.pages)
        content_weight = 0.9 ** len(style_counts[row.node])
        assert row[-3:] == pytest.approx(
            (
                presentation,
                content,
                (1 - content_weight) * presentation + content_weight * content,
            ),
            abs=1e-9,
        )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            r"</?(?:p|h\d|br|li|ul|div)>",
            re.search("(?s)<article>(.*)</article>", page["html"])[1],
        )
        blocks = (
            " ".join(entities.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sort_rows(queries.page_texts(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_style_tree_alone_removes_varying_menus_and_footers_from_sample_pages(
    spark, sample_dir
):
    def extract_blocks(tag: str, html: str) -> list[str]:
        fragments = re.findall(f"(?s)<{tag}>(.*?)</{tag.split()[0]}>", html)
        return [
            text
            for fragment in fragments
            for _, text in PageParser().read("", fragment).blocks
        ]

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    tag_pattern = r"<(/?)(?:nav|footer|article|aside|header|main|div)\b[^>]*>"
    rows = [
        (page["page_id"], page["url"], re.sub(tag_pattern, r"<\1div>", page["html"]))
        for page in pages
    ]
    texts = dict(
        extract_main_text(table(spark, rows, PAGE_SCHEMA), use_markup=False)
        .select("page_id", "text")
        .collect()
    )
    pages_per_host = Counter(urlsplit(page["url"]).hostname for page in pages)
    for page in pages:
        html, lines = page["html"], texts[page["page_id"]].split("\n")
        assert "\n".join(extract_blocks("article", html)) in texts[page["page_id"]]
        if pages_per_host[urlsplit(page["url"]).hostname] >= 6:
            assert set(lines) <= {
                *extract_blocks("article", html),
                *extract_blocks('div class="ad"', html),
            }
    assert sum(count for count in pages_per_host.values() if count >= 6) > 50


@pytest.mark.parametrize("container", ["div", "article"])
def test_keeps_links_and_common_prefix_lines_adjacent_to_body(spark, container):
    rng, rows = random.Random(2), []
    for i in range(12):
        title = generate_text(rng, 4)
        lead = f"In short: {generate_text(rng, 5)}"
        body = generate_text(rng, 60)
        source = generate_text(rng, 3)
        article = f"<{container}><div>{lead}</div><p>{body}<ul><li><a href=x>{source}</a></ul></{container}>"
        html = f"<div><a href=y>{generate_text(rng, 3)}</a></div><h1><a href=z>{title}</a></h1>{article}<div>Posted on {i} May"
        rows.append(
            (i, f"https://a.example/{i}", html, "\n".join([title, lead, body, source]))
        )
    results = extract_main_text(
        table(spark, rows, f"{PAGE_SCHEMA}, expected string")
    ).collect()
    assert [row.text for row in results] == [row.expected for row in results]


def test_preserves_column_with_dot_in_name(spark):
    pages_df = table(spark, [(1, None, "<p>text", "x")], f"{PAGE_SCHEMA}, `a.b` string")
    assert extract_main_text(pages_df).first().asDict() == {
        "page_id": 1,
        "url": None,
        "a.b": "x",
        "text": "text",
    }
