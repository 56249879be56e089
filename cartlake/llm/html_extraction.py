"""Main text extraction from web pages using site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). All
pages of a host are merged into one tree. A node's importance measures how much its text (content)
and the arrangement of its children (presentation) vary across pages. Low-importance subtrees are
pruned from every page as boilerplate.

The tree is stored only as aggregated rows, one per node, so hosts of any size can be distributed
across the cluster. It is pruned once per distinct page layout, and only hashes are shuffled to
build it.
"""

from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    expr,
    inline,
    length,
    lit,
    log1p,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cartlake.llm.batches import map_texts
from cartlake.llm.page_tree import (
    ARTICLE,
    FRAME,
    HEADLINE,
    PLAIN,
    PROSE,
    Page,
    hash_text,
)
from cartlake.operators.joins import skew_join
from cartlake.storage.scratch import materialize, temporary_folder

HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"

# Presentation is weighted by 1 - ATTENUATION ** styles, so nodes with more styles weight it higher.
ATTENUATION = 0.9
MAX_LINK_DENSITY = 0.5

_OUTLINE_SCHEMA = """struct<
    layout: long,
    nodes: array<struct<path: long, parent: int, look: long, role: int, style: long>>,
    features: array<struct<path: long, feature: long, chars: long, linked: long>>>"""
_BLOCKS_SCHEMA = "struct<layout: long, blocks: array<struct<node: int, text: string>>>"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(regexp_extract(lower(url), HOST_PATTERN, 1), lit(""))


def _site_key() -> Column:
    """Hash the host, falling back to the HTML so that a page without a host is its own site."""
    return xxhash64(coalesce(extract_host("url"), "html")).alias("site")


def _parse_outline(html: str) -> tuple:
    """Parse a page into its layout, nodes and features, omitting the text.

    A feature is the hash of a text block with digits (such as those in dates) removed.
    """
    page, features = Page(html), {}
    for node_idx, text, link_chars in page.blocks:
        node = page.nodes[node_idx]
        feature = xxh64_intdigest(text.encode().translate(None, b"0123456789")) >> 1
        features[node.path, feature] = (
            len(text),
            0 if node.role == HEADLINE else link_chars,
        )
    nodes = [
        (
            node.path,
            node.parent,
            hash_text(node.look),
            node.role,
            hash_text(",".join(node.children)),
        )
        for node in page.nodes
    ]
    return (
        page.layout,
        nodes,
        [(*key, *char_counts) for key, char_counts in features.items()],
    )


def _parse_blocks(html: str) -> tuple:
    page = Page(html)
    return page.layout, [block[:2] for block in page.blocks]


def _build_style_trees(outlines: DataFrame) -> DataFrame:
    """Compute `content` and `presentation` importance for each `site` and `path`.

    Entropies use the site's page count plus one as the log base, so text repeated on both pages of
    a two-page site is weaker evidence than text repeated on every page of a large site. Link text
    is treated as navigation and does not contribute to content importance.
    """
    styles = (
        outlines.select("site", inline("nodes"))
        .groupBy("site", "path", "style")
        .count()
    )
    style_stats = styles.groupBy("site", "path").agg(
        count("*").alias("styles"),
        expr("ln(sum(count)) - sum(count * ln(count)) / sum(count) AS style_entropy"),
        F.sum("count").alias("pages"),
    )
    features = outlines.select("site", inline("features")).groupBy(
        "site", "path", "feature"
    )
    features = features.agg(
        count("*").alias("count"),
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
    )
    text_stats = features.groupBy("site", "path").agg(
        expr("sum(chars / count * ln(count)) / sum(chars / count) AS feature_entropy"),
        expr("sum(linked) / sum(chars) AS link_share"),
        F.sum("chars").alias("chars"),
    )
    site_stats = outlines.groupBy("site").agg(log1p(count("*")).alias("base"))
    nodes = skew_join(
        style_stats.join(text_stats, ["site", "path"], "left"), site_stats, "site"
    )
    return nodes.selectExpr(
        "site",
        "path",
        "pages",
        "styles",
        "style_entropy / base AS presentation",
        "coalesce((1 - feature_entropy / base) * (1 - link_share), 0) AS content",
        "coalesce(link_share, 0) AS link_share",
        "coalesce(chars / pages, 0) AS chars",
    )


def _score_subtrees(nodes: list[SimpleNamespace]) -> None:
    """Set each node's `importance` to the score of its subtree, in place.

    The score is the mean importance of the subtree's text, boosted by variation in presentation.
    Text marked up as boilerplate (`FRAME`) gets zero weight: comments differ on every page, so
    entropy alone would misclassify them as content.
    """
    for node in nodes:
        parent = nodes[node.parent] if node.parent >= 0 else None
        node.framed = node.role == FRAME or bool(parent and parent.framed)
        node.marked = node.role == ARTICLE or bool(parent and parent.marked)
        node.size = 0.0 if node.framed else node.chars
        node.worth, node.links = node.size * node.content, node.size * node.link_share
    for node in reversed(nodes):
        content_score = node.worth / node.size if node.size else 0.0
        presentation_score = (1 - ATTENUATION**node.styles) * node.presentation
        node.importance = content_score + (1 - content_score) * presentation_score
        if node.parent >= 0:
            parent = nodes[node.parent]
            parent.size += node.size
            parent.links += node.links
            parent.worth += node.size * node.importance


def _path_to_root(nodes: list[SimpleNamespace], node_idx: int) -> Iterator[int]:
    while node_idx >= 0:
        yield node_idx
        node_idx = nodes[node_idx].parent


def _find_article(
    nodes: list[SimpleNamespace], min_score: float
) -> tuple[set[int], int, int] | None:
    """Locate the article in a layout, or return None if no text node qualifies.

    Returns the indices of the nodes on the paths from the root to the main text and headline, the
    index of the main text's container, and the index of the article.

    The main text is the node with the most important text. The article is the enclosing element
    marked up as an article, or else the smallest one that also contains the headline.
    """
    candidates = [
        node_idx
        for node_idx, node in enumerate(nodes)
        if node.chars and not node.framed and (node.marked or node.content >= min_score)
    ]
    if not candidates:
        return None
    main_idx = max(
        candidates, key=lambda i: (nodes[i].marked, nodes[i].content * nodes[i].chars)
    )
    main_path = list(_path_to_root(nodes, main_idx))
    container_idx = next(i for i in main_path if nodes[i].role not in (PROSE, HEADLINE))
    headline_idx = max(
        (i for i in candidates if nodes[i].role == HEADLINE and i < main_idx),
        default=-1,
    )
    headline_path = set(_path_to_root(nodes, headline_idx))
    article_idx = next((i for i in main_path if nodes[i].role == ARTICLE), None)
    return (
        {*main_path, *headline_path},
        container_idx,
        article_idx or next((i for i in main_path if i in headline_path), 0),
    )


def _prune(layout: list[dict], threshold: float, trust_markup: bool) -> list[bool]:
    """Prune a layout top-down and return a mask of the nodes to keep.

    Plain prose next to the main text is kept even if it repeats across the site. Siblings with the
    same signature (`look`) as the article are treated as continuations of it.
    """
    nodes = [SimpleNamespace(**node) for node in layout]
    for node in nodes:
        node.role = (
            node.role if trust_markup or node.role not in (FRAME, ARTICLE) else PLAIN
        )
    _score_subtrees(nodes)
    min_score = threshold * nodes[0].site_content
    if not (article_match := _find_article(nodes, min_score)):
        return [False] * len(nodes)
    path_indices, container_idx, article_idx = article_match
    article_key = (nodes[article_idx].parent, nodes[article_idx].look)
    for node_idx, node in enumerate(nodes):
        parent = nodes[max(node.parent, 0)]
        node.inside = (
            (node.parent, node.look) == article_key or node_idx > 0 and parent.inside
        )
        is_sibling_prose = node.parent == container_idx and node.role in (
            PROSE,
            HEADLINE,
        )
        is_menu = node.links > MAX_LINK_DENSITY * node.size
        node.prose = is_sibling_prose and not is_menu or node_idx > 0 and parent.prose
        is_content = (
            node.inside
            and not node.framed
            and (node.prose or node.importance >= min_score)
        )
        node.alive = node_idx in path_indices or parent.alive and is_content
    return [node.alive and (node.inside or node.role == HEADLINE) for node in nodes]


def _prune_layouts(
    outlines: DataFrame, trees: DataFrame, threshold: float, trust_markup: bool
) -> DataFrame:
    """Compute the `kept` node mask for each distinct `layout` of each site."""
    prune = partial(_prune, threshold=threshold, trust_markup=trust_markup)

    @arrow_udf("array<boolean>")
    def compute_keep_masks(layouts: pa.Array) -> pa.Array:
        return pa.array(
            [prune(layout.as_py()) for layout in layouts], pa.list_(pa.bool_())
        )

    site_scores = trees.groupBy("site").agg(
        expr("max(struct(content * chars * pages, content)).content AS site_content")
    )
    node_scores = skew_join(trees, site_scores, "site").withColumn(
        "node", xxhash64("site", "path")
    )
    layouts = outlines.select("site", "layout", "nodes").dropDuplicates(
        ["site", "layout"]
    )
    nodes = layouts.select("*", posexplode("nodes").alias("number", "member")).select(
        xxhash64("site", "layout").alias("layout"),
        xxhash64("site", "member.path").alias("node"),
        "number",
        *(f"member.{name}" for name in ("parent", "look", "role")),
    )
    nodes = skew_join(nodes, node_scores.drop("site", "path", "pages"), "node").drop(
        "node"
    )
    node_struct = struct(*nodes.drop("layout").columns)
    scored_layouts = nodes.groupBy("layout").agg(
        sort_array(collect_list(node_struct)).alias("nodes")
    )
    return scored_layouts.select("layout", compute_keep_masks("nodes").alias("kept"))


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, trust_markup: bool = True
) -> DataFrame:
    """Extract the main `text` and its length `n_chars` for each (`page_id`, `url`, `html`) row.

    A subtree is pruned if its importance is below `threshold` times that of the site's main text.
    With `trust_markup`, tags and class names such as "nav" or "comments" are also used as signals.
    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are separated by a blank line.

    Null, empty or textless HTML yields an empty string. Malformed markup is parsed on a best-effort
    basis, regardless of length or depth. Duplicate rows are preserved. Other columns are ignored.
    """
    with temporary_folder(pages.sparkSession, "style-trees") as temp_dir:
        parsed = pages.select(
            _site_key(),
            map_texts("html", _OUTLINE_SCHEMA, _parse_outline).alias("outline"),
        )
        outlines = materialize(parsed.select("site", "outline.*"), temp_dir)
        trees = materialize(_build_style_trees(outlines), temp_dir)
        layouts = materialize(_prune_layouts(outlines, trees, threshold, trust_markup))
    page = map_texts("html", _BLOCKS_SCHEMA, _parse_blocks).alias("page")
    page_blocks = pages.select("page_id", "url", _site_key(), page).select(
        "page_id", "url", xxhash64("site", "page.layout").alias("layout"), "page.blocks"
    )
    text = array_join(expr("filter(blocks, block -> kept[block.node]).text"), "\n\n")
    extracted = skew_join(page_blocks, layouts, "layout").select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
