"""Extract the main text of web pages by comparing pages from the same host."""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from itertools import dropwhile

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower, regexp_extract, xxhash64
from pyspark.sql.types import StringType

from airledger.llm.markup import HEADINGS, AD_NAMES, Node, parse_page
from airledger.llm.texts import Columns, table_builder, sanitize_text
from airledger.llm.wrappers import align, get_wrapper_node
from airledger.session import materialize

# Tags, and keywords in class names, IDs and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "video".split()
)
_BOILERPLATE_NAMES = AD_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup related replies reply search sidebar signup social "
    "subscribe toolbar widget".split()
)
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
    r"(?: \(\d+\))?|\d+ responses?|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_MENU_CONTAINER_TAGS = frozenset("center div ol section td ul".split())
_SUBHEADINGS = HEADINGS - {"h1"}
_LANDMARK_TAGS = frozenset(["article", "main"])

_MAIN_CONTENT_RATIO = 0.6
_INTRO_CONTENT_RATIO = 0.15
_MENU_LINK_DENSITY = 0.6
_MIN_TEMPLATE_PAGES = 3
_MAX_BROADCAST_HOSTS = 1_000_000
_TEMPLATE_CANDIDATE_SCHEMA = (
    "host long, part long, path long, text long, articles array<long>, doubted boolean, "
    "raises_doubt boolean"
)
_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"


def extract_main_text(
    pages: DataFrame, *, group_pages: int = 256, group_bytes: int = 2**24
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Each host's pages are aligned to induce a wrapper that separates template text from content
    slots. The article is the element with most of that content, excluding boilerplate such as menus,
    notices, forms and comments. Its blocks are decoded and joined by single spaces in page order.

    Large hosts are hash-partitioned into groups of about ``group_pages`` pages and at most about
    ``group_bytes`` bytes, each with its own wrapper. Every page is aligned within one group, sorted
    by ID and HTML, so the result is independent of input partitioning. Static text is treated as
    template once it appears in three distinct articles on the host, counted across all groups.

    Null pages and pages without an article produce empty text. Pages without a host are grouped as
    one host. Rows with null or duplicate IDs are processed normally, and duplicating a page does not
    turn its text into template. Empty input produces empty output, and other columns are ignored.
    """
    host = xxhash64(regexp_extract(lower(sanitize_text("url")), _HOST_PATTERN, 1))
    df = pages.select("page_id", "url", sanitize_text("html"), host.alias("host"))
    n_groups_expr = (
        f"greatest(count(*) / {group_pages}, sum(octet_length(html)) / {group_bytes})"
    )
    large_hosts = materialize(
        df.groupBy("host")
        .agg(expr(f"ceil({n_groups_expr}) AS n_groups"))
        .filter("n_groups > 1")
    )
    join_strategy = (
        "broadcast" if large_hosts.count() <= _MAX_BROADCAST_HOSTS else "merge"
    )

    build_table = table_builder(_TEMPLATE_CANDIDATE_SCHEMA)

    def find_candidates(group: pa.Table) -> pa.Table:
        static_texts = _find_static_texts(
            _align_pages(_sort_pages(group)["html"].to_pylist())[1]
        )
        keys = {
            name: [group[name][0].as_py()] * len(static_texts)
            for name in ("host", "part")
        }
        return build_table(keys | _build_template_candidates(static_texts))

    def extract_articles(group: pa.Table, template: pa.Table) -> pa.Table:
        group = _sort_pages(group)
        texts = extract_site_articles(
            group["html"].to_pylist(), set(template["text"].to_pylist())
        )
        return group.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    # Both passes use the same grouping in one query plan, so the HTML is shuffled only once.
    groups = (
        df.join(large_hosts.hint(join_strategy), "host", "left")
        .withColumn("part", expr("pmod(xxhash64(page_id, url), coalesce(n_groups, 1))"))
        .groupBy("host", "part")
    )
    templates = _infer_host_templates(
        groups.applyInArrow(find_candidates, _TEMPLATE_CANDIDATE_SCHEMA)
    )
    return groups.cogroup(templates.groupBy("site", "site_part")).applyInArrow(
        extract_articles, df.select("page_id", "url").schema.add("text", StringType())
    )


def extract_site_articles(
    html_docs: Sequence[str], template: Collection[int] | None = None
) -> list[str]:
    """Induce a wrapper from pages of the same site and use it to extract each page's article.

    ``template`` holds the site's static text hashes. If omitted, it is inferred from these pages.
    """
    roots, pages = _align_pages(html_docs)
    scores = _score_wrapper_nodes(pages)
    if template is None:
        candidates = _find_static_texts(pages).items()
        template = {
            text
            for (_, text), articles in candidates
            if len(articles) >= _MIN_TEMPLATE_PAGES
        }

    texts = []
    for root, blocks in zip(roots, pages):
        content = [
            b
            for b in blocks
            if not (_is_static_text(b) and _hash_block(b)[1] in template)
        ]
        texts.append(
            " ".join(
                block.text for block in _select_article_blocks(root, content, scores)
            )
        )
    return texts


def _sort_pages(group: pa.Table) -> pa.Table:
    return group.sort_by([("page_id", "ascending"), ("html", "ascending")])


def _align_pages(html_docs: Sequence[str]) -> tuple[Sequence[Node], list[list[Node]]]:
    """Parse pages, align them with the first, and return their roots and non-boilerplate blocks."""
    roots, pages = zip(*map(parse_page, html_docs))
    for root in roots[1:]:
        align(roots[0], root)
    return roots, [_remove_boilerplate(blocks) for blocks in pages]


def _build_template_candidates(
    static_texts: dict[tuple[int, int], set[int]],
) -> Columns:
    """Build columns from a group's static texts. A single-article text makes its path ambiguous."""
    ambiguous = {
        path: text
        for (path, text), articles in static_texts.items()
        if len(articles) == 1
    }
    return {
        "path": [path for path, _ in static_texts],
        "text": [text for _, text in static_texts],
        # Truncate at the threshold, since more articles from one group cannot change the result.
        "articles": [
            sorted(articles)[:_MIN_TEMPLATE_PAGES] for articles in static_texts.values()
        ],
        "doubted": [path in ambiguous for path, _ in static_texts],
        "raises_doubt": [ambiguous.get(path) == text for path, text in static_texts],
    }


def _infer_host_templates(candidates: DataFrame) -> DataFrame:
    """Return each ``text`` that is static in enough of a host's articles, once per group with it.

    A group with only one article at a path cannot distinguish a slot from static text. A text is
    therefore static only if every group in which its path is ambiguous observed that same text.
    """
    stats = candidates.groupBy("host", "path", "text").agg(
        expr("size(array_distinct(flatten(collect_list(articles)))) AS n_articles"),
        expr("count_if(doubted) AS n_answered"),
        expr("count_if(raises_doubt) AS n_raised"),
        expr("collect_list(part) AS parts"),
    )
    return (
        stats.withColumn(
            "n_doubts", F.sum("n_raised").over(Window.partitionBy("host", "path"))
        )
        .filter(f"n_articles >= {_MIN_TEMPLATE_PAGES} AND n_answered = n_doubts")
        .selectExpr("host AS site", "explode(parts) AS site_part", "text")
    )


def _ancestors(node: Node) -> list[Node]:
    ancestors = []
    while (node := node.parent) is not None:
        ancestors.append(node)
    return ancestors


def _is_title(block: Node) -> bool:
    return block.parent.label[0] == "h1"


def _has_boilerplate_label(node: Node) -> bool:
    return node.label[0] in _BOILERPLATE_TAGS or not _BOILERPLATE_NAMES.isdisjoint(
        node.label[1:]
    )


def _find_menus(blocks: list[Node], ancestor_paths: list[list[Node]]) -> set[Node]:
    """Find containers and lists with multiple links and no paragraphs, titles or other text."""
    n_links: Counter[Node] = Counter()
    content_nodes = set()
    for block, ancestors in zip(blocks, ancestor_paths):
        is_link_dense = block.link_chars >= _MENU_LINK_DENSITY * len(block.text)
        if is_link_dense and block.parent.label[0] not in ("p", "h1"):
            n_links.update(dict.fromkeys(ancestors, block.n_links))
        else:
            content_nodes.update(ancestors)
    candidates = (node for node in n_links.keys() - content_nodes if n_links[node] > 1)
    return {node for node in candidates if node.label[0] in _MENU_CONTAINER_TAGS}


def _find_comment_sections(blocks: list[Node]) -> set[Node]:
    """Find comment subheadings and their siblings up to the next same- or higher-level heading."""
    headings = {
        block.parent
        for block in blocks
        if block.parent.label[0] in _SUBHEADINGS
        and _COMMENTS_HEADING.fullmatch(block.text)
    }
    comment_nodes = set()
    for parent in {heading.parent for heading in headings}:
        level = None
        for node in parent.children:
            if node.label[0] in HEADINGS and (level is None or node.label[0] <= level):
                level = node.label[0] if node in headings else None
            if level:
                comment_nodes.add(node)
    return comment_nodes


def _remove_boilerplate(blocks: list[Node]) -> list[Node]:
    """Drop blocks inside elements identified as boilerplate by their tag, name or content.

    A form, or an element with a name like ``has-sidebar``, may wrap the whole article. Such labels
    are ignored on containers that enclose the page's ``main`` element, or that have a title and more
    non-boilerplate text than any other such element or the unflagged remainder of the page.
    """
    ancestor_paths = [_ancestors(block) for block in blocks]
    boilerplate = set(filter(_has_boilerplate_label, set().union(*ancestor_paths)))
    text_lengths: Counter[Node | None] = Counter()
    title_ancestors, content_ancestors = set(), set()
    for block, ancestors in zip(blocks, ancestor_paths):
        content_ancestors.update(
            dropwhile(lambda node: node.label[0] != "main", ancestors)
        )
        if _is_title(block):
            title_ancestors.update(ancestors[1:])
        else:
            nearest = next((node for node in ancestors if node in boilerplate), None)
            text_lengths[nearest] += len(block.text) - block.link_chars
    candidates = (
        node for node in +text_lengths if node is None or node in title_ancestors
    )
    if best := max(candidates, key=text_lengths.get, default=None):
        content_ancestors.update([best, *_ancestors(best)])
    boilerplate -= {
        node for node in content_ancestors if node.label[0] in _CONTAINER_TAGS
    }
    boilerplate |= _find_menus(blocks, ancestor_paths) | _find_comment_sections(blocks)
    # An article's title may be inside its own header element.
    non_header_boilerplate = {
        node for node in boilerplate if "header" not in node.label
    }
    return [
        block
        for block, ancestors in zip(blocks, ancestor_paths)
        if (
            non_header_boilerplate if _is_article_heading(block) else boilerplate
        ).isdisjoint(ancestors)
    ]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass")) - 2**63


def _hash_block(block: Node) -> tuple[int, int]:
    """Return a hash of the block's DOM path and a hash of that path combined with its text."""
    path = repr([node.label for node in _ancestors(block)])
    return _hash(path), _hash(path + block.text)


def _deduplicate_pages(pages: list[list[Node]]) -> dict[int, list[Node]]:
    """Deduplicate pages by their longest block so duplicates are not mistaken for static text."""
    return {
        _hash(max((block.text for block in page), key=len)): page
        for page in pages
        if page
    }


def _is_static_text(block: Node) -> bool:
    wrapper_node = get_wrapper_node(block)
    return not wrapper_node.is_slot and not _is_article_title(wrapper_node)


def _find_static_texts(pages: list[list[Node]]) -> dict[tuple[int, int], set[int]]:
    """Map each static block's (path hash, text hash) to the articles that contain it."""
    articles_by_block = defaultdict(set)
    for article_hash, blocks in _deduplicate_pages(pages).items():
        for block in filter(_is_static_text, blocks):
            articles_by_block[_hash_block(block)].add(article_hash)
    return articles_by_block


def _score_wrapper_nodes(pages: list[list[Node]]) -> dict[Node, float]:
    """Score each wrapper node by its mean non-link text length, counting repeated text once."""
    blocks_by_node = defaultdict(list)
    for blocks in _deduplicate_pages(pages).values():
        for block in blocks:
            blocks_by_node[get_wrapper_node(block)].append(block)

    scores = {}
    for wrapper_node, blocks in blocks_by_node.items():
        non_link_lengths = {
            block.text: len(block.text) - block.link_chars for block in blocks
        }
        scores[wrapper_node] = sum(non_link_lengths.values()) / len(blocks)
    return scores


def _is_article_title(block: Node) -> bool:
    return _is_title(block) and any(
        node.label[0] in _LANDMARK_TAGS for node in _ancestors(block)
    )


def _is_article_heading(block: Node) -> bool:
    in_article = any(node.label[0] == "article" for node in _ancestors(block))
    return block.parent.label[0] in HEADINGS and (
        in_article or _is_article_title(block)
    )


def _select_article_blocks(
    root: Node, blocks: list[Node], scores: dict[Node, float]
) -> list[Node]:
    """Return the title and blocks of the innermost container that holds most of the content.

    Blocks are weighted by their slot's mean text length across pages, so short articles resolve to
    the same container as long ones.
    """
    weights: Counter[Node] = Counter()
    node_blocks = defaultdict(list)
    for block in blocks:
        weight = scores.get(get_wrapper_node(block), len(block.text) - block.link_chars)
        for node in _ancestors(block):
            weights[node] += weight
            node_blocks[node].append(block)

    landmarks = (
        node
        for node in weights
        if node.label[0] in _LANDMARK_TAGS or "main" in node.label
    )
    container = max(landmarks, key=weights.get, default=root)
    while container.label[0] != "article":
        children = [node for node in weights if node.parent is container]
        articles = [node for node in children if node.label[0] == "article"]
        best = max(articles or children, key=weights.get, default=None)
        if best is None:
            break
        has_intro = any(
            _is_article_intro(c, node_blocks[c], weights)
            for c in set(children) - {best}
        )
        if not articles and (
            has_intro or not _is_article_container(best, children, weights)
        ):
            break
        container = best
    if not weights[container]:
        return []

    body = node_blocks[container]
    preceding = blocks[: blocks.index(body[0])]
    titles = [block for block in preceding if _is_title(block) and not block.link_chars]
    return body if any(map(_is_title, body)) else titles[-1:] + body


def _is_article_intro(node: Node, blocks: list[Node], weights: Counter[Node]) -> bool:
    """Check whether an element has a title and too much paragraph text to be a site banner."""
    if not any(map(_is_title, blocks)):
        return False
    paragraphs = {block.parent for block in blocks if block.parent.label[0] == "p"}
    return (
        sum(weights[p] for p in paragraphs)
        > _INTRO_CONTENT_RATIO * weights[node.parent]
    )


def _is_article_container(
    node: Node, siblings: list[Node], weights: Counter[Node]
) -> bool:
    """Check whether an element contains the whole article rather than one of its sections."""
    has_content_siblings = any(
        sibling.label[0] == "h1" for sibling in siblings
    ) and any(sibling.label == ("p",) for sibling in siblings)
    return (
        node.label[0] in _CONTAINER_TAGS
        and not get_wrapper_node(node).repeated
        and not has_content_siblings
        and weights[node] >= _MAIN_CONTENT_RATIO * weights[node.parent]
    )
