"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree whose nodes are element paths. A node's *styles* are
its child sequences across pages, and its *content* is the text it contains. A subtree with low
entropy in both is part of the site template and is removed from every page. The merge is an
aggregation by node, so no task has to hold all of a host's pages in memory.

Menus and footers often vary between pages. Outside a page's main body, link text therefore does not
count as content, and short lines are matched by their leading words, such as "Last updated".

Entropy cannot detect user comments, which vary as much as articles, or boilerplate on hosts with few
pages. To cover these cases, elements that the markup identifies as boilerplate get zero importance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from roadledger.llm.arrays import split_batches
from roadledger.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Page,
    PageParser,
    fingerprint,
)
from roadledger.llm.frames import content_key, unique_column_name, with_batch_columns
from roadledger.operators.frames import union_all
from roadledger.operators.joins import join_on_key, materialize_totals
from roadledger.sources.workspace import freeing_shuffles, materialize

_ATTENUATION = 0.9
_TEMPLATE_TEXT_WEIGHT = 0.1
_ROOT_TAGS = ("", "html", "body")
_PROSE_CHARS = 80
_LINE_CHARS, _OPENING_WORDS = 240, 2
_OUTLINE_ARROW_SCHEMA = pa.schema(
    {
        "page": pa.binary(),
        "host": pa.string(),
        "digest": pa.int64(),
        "nodes": pa.list_(
            pa.struct(dict.fromkeys(("node", "parent", "depth", "style"), pa.int64()))
        ),
        "texts": pa.list_(
            pa.struct(dict.fromkeys(("node", "text", "chars", "linked"), pa.int64()))
        ),
        "undecided": pa.list_(pa.int64()),
    }
)
_OUTLINE_SCHEMA = (
    "page binary, host string, digest long, nodes array<struct<node: long, parent: long, depth: long, style: long>>, "
    "texts array<struct<node: long, text: long, chars: long, linked: long>>, undecided array<long>"
)


def extract_host(url_col: str) -> Column:
    """Return the lowercase host of a URL, or an empty string if the URL is null or has no host."""
    authority = F.regexp_extract(
        url_col, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.coalesce(F.lower(authority), F.lit(""))


def build_site_style_tree(pages: DataFrame) -> DataFrame:
    """Return one row per `host` and `node` whose subtree has text, with `pages`, `host_pages` and scores in [0, 1].

    `presentation` is the entropy of the node's styles, with its page count as the log base. `content` is
    one minus the entropy of a text across pages, averaged over all characters in the subtree. Outside a
    page's main body, links score 0 and short lines with the same leading words are treated as equal.
    `importance` is a weighted average of the two that favors presentation as the number of styles grows.
    A host's pages with identical text are deduplicated so that copies are not mistaken for a template.
    """
    return _merge_outlines(_materialize_outlines(pages, use_markup=False))


def _page_key() -> Column:
    return content_key(extract_host("url"), "html")


def _materialize_outlines(pages: DataFrame, use_markup: bool) -> DataFrame:
    """Materialize the nodes and texts of each row that has a host. Exact duplicates share a `page` key.

    `undecided` lists the nodes enclosing the text left after markup filtering. Only these can affect the main text.
    """
    pages_with_host = pages.select(
        _page_key().alias("page"), extract_host("url").alias("host"), "html"
    ).filter("host != ''")
    return materialize(
        pages_with_host.mapInArrow(
            lambda batches: _extract_outlines(batches, use_markup), _OUTLINE_SCHEMA
        )
    )


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    outlines = outlines.drop("page", "undecided").dropDuplicates(["host", "digest"])

    node_keys = ["host", "node", "parent", "depth"]
    observation = Observation()
    styles = (
        outlines.select("host", F.inline("nodes")).groupBy(*node_keys, "style").count()
    )
    nodes = styles.groupBy(*node_keys).agg(
        F.sum("count").alias("pages"),
        F.count("*").alias("styles"),
        F.sum(F.col("count") * F.log("count")).alias("sameness"),
    )
    nodes = materialize(nodes.observe(observation, F.max("depth").alias("deepest")))

    def entropy(log_sum_col: str, weight_col: str) -> Column:
        return 1 - F.coalesce(
            F.try_divide(F.col(log_sum_col), F.col(weight_col) * F.log("pages")),
            F.lit(0.0),
        )

    char_sums = [F.sum(name).alias(name) for name in ("chars", "linked")]
    texts = outlines.select(F.inline("texts")).groupBy("node", "text")
    texts = texts.agg(F.count("*").alias("n"), *char_sums)
    node_stats = texts.groupBy("node").agg(
        *char_sums, F.sum(F.col("chars") * F.log("n")).alias("repetition")
    )
    weighted_chars = (
        (F.col("chars") - F.col("linked")) * entropy("repetition", "chars")
    ).alias("varied")
    node_stats = nodes.join(node_stats, "node", "left").select(
        "node", F.col("parent").alias("above"), "chars", weighted_chars
    )
    subtrees = _aggregate_subtrees(
        node_stats, observation.get.get("deepest") or 0
    ).filter("chars > 0")
    subtrees = subtrees.select(
        "node", (F.col("varied") / F.col("chars")).alias("content")
    )

    hosts = nodes.filter("depth = 0").select("host", F.col("pages").alias("host_pages"))
    tree = (
        nodes.join(subtrees, "node")
        .join(hosts, "host")
        .withColumn("presentation", entropy("sameness", "pages"))
    )
    content_weight = F.pow(F.lit(_ATTENUATION), "styles")
    importance = (1 - content_weight) * F.col("presentation") + content_weight * F.col(
        "content"
    )
    return tree.select(
        "host",
        "node",
        "pages",
        "host_pages",
        "presentation",
        "content",
        importance.alias("importance"),
    )


def _aggregate_subtrees(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Sum `chars` and `varied` over the subtree of each `node`, given its parent in `above`.

    Uses pointer jumping: each iteration doubles both the levels summed and the distance to the ancestor in `above`.
    """
    for _ in range(max_depth.bit_length()):
        nodes = materialize(nodes)
        sums = [F.sum(name).alias(name) for name in ("chars", "varied")]
        edges = nodes.dropna(subset="above")
        next_ancestors = edges.select("node", "above").join(
            edges.selectExpr("node AS above", "above AS next"), "above"
        )
        parts = [
            nodes.drop("above"),
            edges.selectExpr("above AS node", "chars", "varied"),
            next_ancestors.drop("above"),
        ]
        nodes = (
            union_all(parts).groupBy("node").agg(F.max("next").alias("above"), *sums)
        )
    return nodes


def _extract_outlines(
    batches: Iterator[pa.RecordBatch], use_markup: bool
) -> Iterator[pa.RecordBatch]:
    parser = PageParser()
    for batch in split_batches(batches, "html"):
        rows = []
        for key, host, markup in zip(
            *(batch[column].to_pylist() for column in ("page", "host", "html"))
        ):
            page = parser.read(host, markup or "")
            nodes = {
                element.node: (
                    element.parent and element.parent.node,
                    element.depth,
                    hash(tuple(element.children)),
                )
                for element in page.elements
            }
            texts = {
                (element.node, fingerprint(text)): (element, text)
                for element, text in page.blocks
            }
            digest = hash((*sorted(texts), *(style for *_, style in nodes.values())))
            blocks = _filter_boilerplate(page) if use_markup else page.blocks
            candidate_nodes = {
                element.node
                for element in _with_ancestors(element for element, _ in blocks)
            }
            features = _extract_content_features(
                texts, _count_chars_outside_body(page, use_markup)
            )
            row = (
                key,
                host,
                digest,
                [(node, *rest) for node, rest in nodes.items()],
                features,
                list(candidate_nodes),
            )
            rows.append(dict(zip(_OUTLINE_ARROW_SCHEMA.names, row)))
        yield pa.RecordBatch.from_pylist(rows, _OUTLINE_ARROW_SCHEMA)


def _count_chars_outside_body(page: Page, use_markup: bool) -> dict[Element, int]:
    """Count characters per element outside the page's articles and the container of its longest text.

    Headings are never counted, because titles often precede that container and link to their own page.
    """
    element_chars, node_chars = Counter(), Counter()
    for element, text in page.blocks:
        element_chars[element] += len(text)
        node_chars[element.node] += len(text)
    body = max(
        element_chars,
        key=lambda element: node_chars[element.node],
        default=page.elements[0],
    )
    articles = (
        element for element in page.elements if use_markup and element.kind.article
    )
    in_body = _with_descendants(page, [body.parent or body, *articles])
    return {
        element: n
        for element, n in element_chars.items()
        if element not in in_body and element.tag not in HEADING_TAGS
    }


def _extract_content_features(
    texts: Mapping[tuple[int, int], tuple[Element, str]],
    non_body_chars: Mapping[Element, int],
) -> list[tuple[int, int, int, int]]:
    """Return (node, feature, character count, link character count) tuples for a page's distinct texts."""
    chars, link_chars = Counter(), Counter()
    for (node, feature), (element, text) in texts.items():
        if element in non_body_chars:
            if non_body_chars[element] <= _LINE_CHARS and element.tag not in PROSE_TAGS:
                feature = fingerprint(" ".join(text.split()[:_OPENING_WORDS]))
            link_chars[node, feature] += (
                len(text)
                * min(element.linked, non_body_chars[element])
                // non_body_chars[element]
            )
        chars[node, feature] += len(text)
    return [(*key, count, link_chars[key]) for key, count in chars.items()]


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    min_pages: int = 4,
    use_markup: bool = True,
) -> DataFrame:
    """Replace each row's `html` with its main `text`, using the style tree of the host in its `url`.

    A subtree is removed if it appears on at least `min_pages` distinct pages, regardless of host size,
    and both its importance and content scores are below `threshold`. A page's longest body of text is
    always kept, with ties going to the first. `use_markup=False` disables the markup heuristics and
    uses only the tree. Pages are parsed in full regardless of length or depth.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines. Null or textless `html` produces an empty string, and rows without a host have no tree.
    Each input row, including duplicates, produces one output row with its other columns preserved. An
    existing `text` column is overwritten. Empty input produces an empty result.
    """
    key_col, host_col, template_col = (
        unique_column_name(pages, name) for name in ("page", "host", "template")
    )
    with freeing_shuffles(pages.sparkSession):
        templates = _find_template_nodes(
            _materialize_outlines(pages, use_markup), threshold, min_pages
        ).toDF(key_col, template_col)
    parser = PageParser()

    def extract_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = zip(
            *(batch[column].to_pylist() for column in (host_col, "html", template_col))
        )
        texts = [
            extract_page_text(
                parser.read(host, markup or ""), set(nodes or ()), use_markup
            )
            for host, markup, nodes in rows
        ]
        return [pa.array(texts, pa.string())]

    joined = (
        pages.withColumn(key_col, _page_key())
        .join(templates, key_col, "left")
        .drop(key_col)
        .withColumn(host_col, extract_host("url"))
    )
    return with_batch_columns(
        joined, "html", extract_batch, "text string", ["html", host_col, template_col]
    )


def _find_template_nodes(
    outlines: DataFrame, threshold: float, min_pages: int
) -> DataFrame:
    """Collect the low-importance `undecided` nodes per `page`, which bounds each list by the size of its page."""
    noise_nodes = _merge_outlines(outlines).filter(
        (F.col("pages") >= min_pages)
        & (F.greatest("importance", "content") < threshold)
    )
    noise_nodes, hot_keys = materialize_totals(
        noise_nodes.select("host", "node", F.col("pages").alias("n_rows")),
        ["host", "node"],
    )
    page_nodes = outlines.select("page", "host", F.explode("undecided").alias("node"))
    matched = join_on_key(
        page_nodes, noise_nodes.drop("n_rows"), ["host", "node"], left_hot=hot_keys
    )
    # Materialize so Spark knows the size: it broadcasts a small result, and otherwise splits skewed page keys.
    return materialize(matched.groupBy("page").agg(F.collect_set("node")))


def extract_page_text(page: Page, template_nodes: set[int], use_markup: bool) -> str:
    """Join the page's text blocks, excluding boilerplate and the subtrees of the site's `template_nodes`."""
    blocks = _filter_boilerplate(page) if use_markup else page.blocks
    if not (blocks and template_nodes):
        return "\n".join(text for _, text in blocks)
    weights = Counter()
    for element, text in blocks:
        weights[element.node] += len(text) * (
            _TEMPLATE_TEXT_WEIGHT if element.node in template_nodes else 1
        )
    body = max(
        (element for element, _ in blocks), key=lambda element: weights[element.node]
    )
    noise_nodes = template_nodes.difference(
        element.node for element in _with_ancestors([body])
    )
    removed = _with_descendants(
        page, (element for element in page.elements if element.node in noise_nodes)
    )
    container = (
        body.parent.node if body.parent and body.parent.tag not in _ROOT_TAGS else None
    )
    in_container = _with_descendants(
        page, (element for element in page.elements if element.node == container)
    )

    def belongs_to_body(element: Element) -> bool:
        """Treat headings and plain paragraphs in the body's container as content, even if they recur across pages."""
        if element not in in_container:
            return False
        return element.tag in HEADING_TAGS or (
            element.parent.node == container and element.kind.label in PROSE_TAGS
        )

    return "\n".join(
        text
        for element, text in blocks
        if element not in removed or belongs_to_body(element)
    )


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    result = set()
    for element in elements:
        while element and element not in result:
            result.add(element)
            element = element.parent
    return result


def _with_descendants(page: Page, elements: Iterable[Element]) -> set[Element]:
    result = set(elements)
    for element in page.elements:
        if element.parent in result:
            result.add(element)
    return result


def _filter_boilerplate(page: Page) -> list[tuple[Element, str]]:
    """Return the non-boilerplate blocks, limited to the article and title if the markup declares an article.

    An `article` or `main` element is trusted if it contains the title or at least half of the prose.
    Otherwise it is treated as a teaser, and dropped if the title and most of the prose share another container.
    """
    boilerplate = _with_descendants(page, _find_boilerplate(page))
    article_level = {None: 0}
    for element in page.elements:
        article_level[element] = max(
            article_level[element.parent],
            element.kind.article * (1 + (element.tag == "article")),
        )
    blocks = [
        (element, text) for element, text in page.blocks if element not in boilerplate
    ]
    prose_chars = Counter()
    for element, text in blocks:
        if element.tag not in HEADING_TAGS and (
            element.tag in PROSE_TAGS or len(text) >= _PROSE_CHARS
        ):
            prose_chars[element] += len(text)

    for level in (1, 2):
        candidates = {element for element, _ in blocks}
        in_article = {
            element for element in candidates if article_level[element] >= level
        }
        titles, outside_article = {
            element for element in candidates if element.tag == "h1"
        }, candidates - in_article
        if not in_article:
            break
        chars_inside, chars_outside = (
            sum(prose_chars[element] for element in group)
            for group in (in_article, outside_article)
        )
        if chars_inside >= chars_outside or (titles and titles <= in_article):
            candidates = in_article if titles & in_article else in_article | titles
        elif titles and titles <= outside_article:
            longest = max(
                (element for element in prose_chars if element in outside_article),
                key=prose_chars.get,
            )
            common_ancestors = _with_ancestors(titles) & _with_ancestors([longest])
            candidates = outside_article | _with_descendants(
                page, [max(common_ancestors, key=lambda element: element.depth)]
            )
        blocks = [(element, text) for element, text in blocks if element in candidates]
    return blocks


def _find_boilerplate(page: Page) -> Iterator[Element]:
    """Yield elements that the markup identifies as boilerplate. Weak name hints also require a high link density."""
    chars = Counter()
    link_chars = Counter()
    content_chars = Counter()
    for element, text in page.blocks:
        chars[element] += len(text)
    content_chars.update(chars)
    for element in reversed(page.elements[1:]):
        link_chars[element] += element.linked
        link_chars[element.parent] += link_chars[element]
        chars[element.parent] += chars[element]
        if not (element.kind.furniture or element.kind.named_furniture):
            content_chars[element.parent] += content_chars[element]

    titles = [element for element in page.elements if element.tag == "h1"]
    with_title_or_main = _with_ancestors(
        element for element in page.elements if element.tag in ("h1", "main")
    )
    with_headings = _with_ancestors(
        element for element, _ in page.blocks if element.tag in HEADING_TAGS
    )
    with_paragraphs = {
        element.parent for element, _ in page.blocks if element.tag == "p"
    }
    in_article = _with_descendants(
        page, (element for element in page.elements if element.kind.article)
    )
    root_content_chars = content_chars[page.elements[0]]
    for element in page.elements[1:]:
        kind = element.kind
        parent = element.parent
        is_link_dense = 2 * link_chars[element] > chars[element]
        # Text in other boilerplate, such as comments, is ignored when deciding whether an element wraps the page.
        wraps_page = content_chars[element] > root_content_chars and (
            element in with_title_or_main or (kind.article and not root_content_chars)
        )
        is_content_header = element in with_headings and (
            parent in with_paragraphs
            or (element in with_title_or_main and len(titles) == 1)
        )
        is_site_header = parent not in in_article and (
            is_link_dense or parent.tag in _ROOT_TAGS or not is_content_header
        )
        has_main_content = (
            element in with_title_or_main
            and 2 * content_chars[element] > root_content_chars
        )
        if (
            kind.furniture
            or (kind.named_furniture and not wraps_page)
            or (
                kind.hints_at_furniture
                and is_link_dense
                and element not in with_title_or_main
            )
            or (kind.heads_something and is_site_header and not has_main_content)
        ):
            yield element
