"""Extract the main text of web pages using site style trees (Yi, Liu and Li, KDD 2003).

A host's page trees are merged by element path. Nodes whose layout and text vary between pages have
high entropy and therefore high importance. Nodes that repeat belong to the site template, and
low-importance subtrees are pruned from each page. The merge is two aggregations over hashes, and
each page looks up only its own nodes, so even a very large host is distributed across all tasks.

Entropy cannot detect boilerplate that varies, such as comments and rotating ads, and gives no
signal for a single-page host. Link text, elements marked up as boilerplate, and text outside the
element containing the article or its headline are therefore assigned zero importance.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import rebatch
from skyledger.llm.frames import to_valid_utf8, join_group_aggregates
from skyledger.llm.page_tree import EMBEDDED_TAGS, Node, PageTree, stable_hash
from skyledger.storage.scratch import materialize

# Tags, and tokens in class names, ids and roles, that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
COMMENT_WORDS = frozenset(
    "comment comments disqus reply replies respond teaser".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs complementary consent"
    " contentinfo cookie cookies copyright dialog footer gdpr header hidden masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo recommended related share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())

# The more layouts a node has, the more weight its layout entropy gets relative to its content.
_ATTENUATION = 0.9
_BATCH_BYTES = 2 << 20
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_DIGITS = b"0123456789"
# How strongly each tag indicates that the element contains the article.
_CONTENT_TAG_PRIORITY = {"main": 1, "article": 2}

# Maps node key to (presentation weight, presentation importance, content importance).
SiteTree = dict[int, tuple[float, float, float]]


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Return one row per ``site`` (host hash) and ``node`` found on at least two of its pages.

    ``presentation`` is the entropy of a node's layouts. ``content`` is one minus the mean entropy
    of its texts' distribution across pages. Both use the node's page count as the logarithm base.
    ``best_content`` is the site's maximum ``content``. A node found on only one page is not part
    of a template and is treated as fully important.
    """
    schema = "site long, node long, feature long, chars long, pages long"
    features = _key_by_site(pages).drop("digest").mapInArrow(_count_features, schema)
    features = features.groupBy("site", "node", "feature", "chars").agg(
        F.sum("pages").alias("n")
    )

    is_layout, n = F.col("chars") == 0, F.col("n")
    pages_with_node = F.sum(F.when(is_layout, n))

    def compute_importance(weight: Column) -> Column:
        mean_entropy = F.try_divide(
            F.sum(weight * F.log(n)), F.sum(weight) * F.log(pages_with_node)
        )
        return F.round(1 - mean_entropy, 9)

    nodes = features.groupBy("site", "node").agg(
        pages_with_node.alias("pages"),
        F.count_if(is_layout).alias("layouts"),
        compute_importance(F.when(is_layout, n)).alias("presentation"),
        compute_importance(n * F.col("chars")).alias("content"),
    )
    nodes = materialize(nodes.filter("pages > 1"))
    site_maxima = nodes.groupBy("site").agg(F.max("content").alias("best_content"))
    return materialize(join_group_aggregates(nodes, site_maxima, "site", scratch=None))


def extract_main_text(
    pages: DataFrame, trees: DataFrame | None = None, min_importance: float = 0.5
) -> DataFrame:
    """Add the main ``text`` and its ``n_chars`` to ``pages`` (``url``, ``html``).

    ``trees`` is built from ``pages`` by default. Character references are decoded, whitespace
    within a block is collapsed, and blocks are separated by a blank line. Pages are not truncated.
    Null HTML or a boilerplate-only page yields empty text. A page with no host, or whose host has
    only duplicates of it, is scored on markup alone. Ties for the main node go to the first node.
    All rows and columns are preserved, except that existing ``text`` and ``n_chars`` are replaced.
    """
    trees = build_site_style_trees(pages) if trees is None else trees

    @F.arrow_udf("string")
    def main_text_udf(htmls: pa.Array, nodes: pa.Array) -> pa.Array:
        texts = []
        for html, page_nodes in zip(htmls, nodes):
            site_tree = _build_site_tree(page_nodes.as_py() or [])
            texts.append(
                _select_main_text(PageTree(html.as_py()), site_tree, min_importance)
            )
        return pa.array(texts, pa.string())

    # Force a sort-merge join: the lists compress well, so file size understates broadcast size.
    nodes = materialize(_get_nodes_by_page(pages, trees)).hint("merge")
    keyed_pages = pages.drop("text", "n_chars").select(
        _site_hash(), _html_digest(), F.struct("*").alias("page")
    )
    text = main_text_udf(to_valid_utf8("page.html"), "nodes").alias("text")
    extracted = keyed_pages.join(nodes, ["site", "digest"], "left").select("page", text)
    return extracted.select(
        "page.*", "text", F.length("text").cast("long").alias("n_chars")
    )


def _site_hash() -> Column:
    host = F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1)
    return F.when(host != "", F.xxhash64(host)).alias("site")


def _html_digest() -> Column:
    return F.xxhash64(to_valid_utf8("html")).alias("digest")


def _key_by_site(pages: DataFrame) -> DataFrame:
    keyed_pages = pages.dropna(subset="html").select(
        _site_hash(), _html_digest(), to_valid_utf8("html")
    )
    return keyed_pages.dropna(subset="site")


def _get_nodes_by_page(pages: DataFrame, trees: DataFrame) -> DataFrame:
    """Collect the style tree ``nodes`` on each page, keyed by ``site`` and HTML ``digest``.

    Content importance is normalized by the site maximum, since duplicate pages lower it. Pages with
    colliding digests share the union of their nodes, but each still looks up only its own.
    """
    keys = _key_by_site(pages).mapInArrow(
        _list_nodes, "site long, digest long, node long"
    )
    # A site's root is on every page, skewing the join key. Both sides are shuffled, so AQE splits it.
    matched_nodes = keys.join(trees.filter("best_content > 0"), ["site", "node"])
    content = F.try_divide("content", "best_content").alias("content")
    node = F.struct("node", "layouts", "presentation", content)
    return matched_nodes.groupBy("site", "digest").agg(
        F.collect_set(node).alias("nodes")
    )


def _list_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the node keys of each page, deduplicating pages within a batch."""
    for batch in rebatch(batches, "html", _BATCH_BYTES):
        pages = dict.fromkeys(zip(*batch.to_pydict().values()))
        keys = [
            (*page_key, node.key)
            for *page_key, html in pages
            for node in PageTree(html).nodes
        ]
        columns = [pa.array(column, pa.int64()) for column in zip(*keys)]
        yield pa.record_batch(columns, names=["site", "digest", "node"])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pages per node and feature, where a feature is a layout (``chars`` = 0) or a text.

    Digits are stripped so that a changing date or counter does not make boilerplate look unique.
    """
    for batch in rebatch(batches, "html", _BATCH_BYTES):
        page_counts = Counter()
        for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
            page = PageTree(html)
            features = {
                (site, node.key, stable_hash(" ".join(node.layout)), 0)
                for node in page.nodes
            }
            for node, text in page.blocks:
                normalized = text.encode().translate(None, _DIGITS).decode()
                features.add(
                    (site, node.key, stable_hash(normalized), len(normalized) + 1)
                )
            page_counts.update(features)
        columns = [
            pa.array(column, pa.int64())
            for column in (*zip(*page_counts), page_counts.values())
        ]
        yield pa.record_batch(
            columns, names=["site", "node", "feature", "chars", "pages"]
        )


def _build_site_tree(nodes: list[dict]) -> SiteTree:
    return {
        node["node"]: (
            1 - _ATTENUATION ** node["layouts"],
            node["presentation"],
            1 if node["content"] is None else node["content"],
        )
        for node in nodes
    }


def _select_main_text(
    page: PageTree, site_tree: SiteTree, min_importance: float
) -> str:
    eligible = _find_eligible_nodes(page)
    chars, weighted_chars, scores, selected = Counter(), Counter(), {}, set()
    for node in reversed(page.nodes):
        weight, presentation, content = site_tree.get(node.key, (0, 1, 1))
        non_link_chars = node.chars - node.link_chars if node in eligible else 0
        chars[node] += node.chars
        weighted_chars[node] += non_link_chars * content
        importance = weight * presentation + (1 - weight) * weighted_chars[node] / max(
            chars[node], 1
        )
        chars[node.parent] += chars[node]
        weighted_chars[node.parent] += chars[node] * importance
        if node in eligible:
            scores[node] = (non_link_chars + 1) * max(content, 0.1)
            if max(importance, content * non_link_chars / node.chars) >= min_importance:
                selected.add(node)

    # Treat the top-scoring node, with its tables and figures, as the article even if it repeats.
    main_node = max(reversed(scores), key=scores.get, default=None)
    if main_node and (
        main_node in selected
        or eligible[main_node]
        or _has_majority_of_text(main_node, chars[page.nodes[0]])
    ):
        article_nodes = {main_node}
        for node in page.nodes:
            if node.parent in article_nodes and node.tag in EMBEDDED_TAGS:
                article_nodes.add(node)
        selected |= article_nodes & eligible.keys()
        if not eligible[main_node]:
            selected &= _expand_to_headline(page, main_node, selected)
    return "\n\n".join(text for node, text in page.blocks if node in selected)


def _expand_to_headline(
    page: PageTree, main_node: Node, selected: set[Node]
) -> set[Node]:
    """Return the smallest subtree with the main node and a headline, plus siblings with paragraphs."""
    has_headline = set()
    for node in reversed(page.nodes):
        if node in has_headline or node in selected and node.has_headline:
            has_headline.update((node, node.parent))
    subtree_root = main_node
    while subtree_root.parent and subtree_root not in has_headline:
        subtree_root = subtree_root.parent
    included = {subtree_root}
    for node in page.nodes:
        if (
            node.parent in included
            or node.parent is subtree_root.parent
            and "p" in node.layout
        ):
            included.add(node)
    return included


def _has_majority_of_text(node: Node, page_chars: int) -> bool:
    return 2 * (node.chars - node.link_chars) > page_chars


def _find_eligible_nodes(page: PageTree) -> dict[Node, int]:
    """Map each node that has text and passes the markup filters to its content tag priority."""
    non_link_chars = Counter()
    has_headline = set()
    has_main = set()
    for node in reversed(page.nodes):
        non_link_chars[node] += node.chars - node.link_chars
        non_link_chars[node.parent] += non_link_chars[node]
        if node.has_headline or node in has_headline:
            has_headline.update((node, node.parent))
        if node.tag == "main" or node in has_main:
            has_main.update((node, node.parent))

    root = page.nodes[0]
    priorities = {root: 0}
    for node in page.nodes:
        if node.parent not in priorities:
            continue
        priority = max(priorities[node.parent], _CONTENT_TAG_PRIORITY.get(node.tag, 0))
        excluded_words = COMMENT_WORDS if node.tag == "article" else BOILERPLATE_WORDS
        markers = excluded_words.intersection(
            node.names
        ) | BOILERPLATE_TAGS.intersection([node.tag])
        is_article_header = markers == {"header"} and (
            priority or _ARTICLE_WORDS.intersection(node.names)
        )
        is_article_wrapper = 2 * non_link_chars[node] > non_link_chars[
            root
        ] and markers != {"header"}
        is_exempt = (
            node in has_main
            or node in has_headline
            and (is_article_header or is_article_wrapper)
        )
        if is_exempt or not markers:
            priorities[node] = priority

    max_priority = max(
        (priority for node, priority in priorities.items() if node.chars), default=0
    )
    lacks_headline = not any(
        node.has_headline for node in priorities if priorities[node] == max_priority
    )
    return {
        node: priority
        for node, priority in priorities.items()
        if node.chars
        and (priority == max_priority or lacks_headline and node.has_headline)
    }
