"""Extract the main text of web pages by removing site templates (Gibson et al., 2005)."""

import re
from collections.abc import Container
from functools import partial
from itertools import accumulate

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotide.llm.markup import Element, Outline
from thermotide.llm.rows import map_rows, as_text
from thermotide.operators.joins import hashed_chunk, join_lookup
from thermotide.scratch import materialize

MIN_PAGES = 3
MIN_SHARE = 0.2
SUFFICIENT_PAGES = 8

_SITEWIDE_MIN_PAGES = 8
_SITEWIDE_MIN_SHARE = 0.8
_NEAR_DUPLICATE_SHARE = 0.8
_WHOLE_PAGE_DIGEST = -1

# Boilerplate is identified by tag name and by keywords in class, id or role attributes.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe toolbar widget""".split()
)
_CONTAINER_TAGS = ("div", "section")
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Comment section headings in English, French, German and Spanish.
_COMMENTS = "(?:comments?|commentaires?|kommentare?|comentarios?)"
_COMMENTS_HEADING = re.compile(
    rf"(?:(?P<bare>{_COMMENTS})|\d+ {_COMMENTS}|{_COMMENTS} \(\d+\)|readers?['’]? comments"
    r"|\d+ repl(?:y|ies)|\d+ (?:thoughts? on|responses? to) [\"“].*|leave a (?:comment|reply)):?",
    re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
    enough_pages: int = SUFFICIENT_PAGES,
) -> DataFrame:
    """Extract the main text from `html`, returning `page_id`, `url`, `text` and `n_chars` per row.

    Subtrees identified by `find_site_templates` are removed; `n_template_blocks` counts their
    lines. For dynamic boilerplate and sites too small for template detection, markup heuristics
    remove navigation, forms, ads, notices, link lists, comments (including those identified only by
    a heading), and anything outside the marked article or, as a fallback, the title's container.
    The remaining blocks are joined with newlines after decoding character references and
    collapsing whitespace.

    Null or empty HTML yields empty text. Pages with a null URL or no host have no template.
    Duplicate rows get the same result.
    """
    page_key = F.struct("page_id", F.xxhash64("url", "html").alias("page_hash"))
    pages = pages.select("page_id", "url", as_text("html").alias("html")).withColumn(
        "key", page_key
    )
    subtrees_df = _explode_subtrees(pages, ["key"])
    templates_df = _templates(subtrees_df, min_pages, min_share, enough_pages)
    # The number of templates per host is unbounded, so collect only those present on each page.
    page_templates_df = (
        join_lookup(subtrees_df, templates_df, ["host", "subtree"], hashed_chunk("key"))
        .groupBy("key", "host_pages")
        .agg(F.collect_set(F.struct("position", "pages")).alias("held"))
        .selectExpr(
            "key", "held.position AS positions", "held.pages AS counts", "host_pages"
        )
    )
    texts_df = map_rows(
        join_lookup(pages, page_templates_df, ["key"], None, "left"),
        ["page_id", "url"],
        ["html", "positions", "counts", "host_pages"],
        "text string, n_template_blocks long",
        partial(_extract_page_text, min_share=min_share),
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_template_blocks")


def find_site_templates(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
    enough_pages: int = SUFFICIENT_PAGES,
) -> DataFrame:
    """Return `subtree` hashes found on at least `min_pages` and `min_share` of a `host`'s pages.

    `min_share` is ignored for subtrees on at least `enough_pages` pages, so each section of a large
    host can have its own template. Pages with the same article count once, so duplicate articles
    are not classified as templates.
    """
    templates_df = _templates(
        _explode_subtrees(pages, []), min_pages, min_share, enough_pages
    )
    return templates_df.selectExpr(
        "host", "subtree", "pages", "pages / host_pages AS share"
    )


def extract_host(url_col: str) -> Column:
    """Return the lowercase `host` of a URL column, or null if there is none."""
    host = F.lower(F.regexp_extract(F.col(url_col).cast("string"), _HOST, 1))
    return F.nullif(host, F.lit("")).alias("host")


def _explode_subtrees(pages: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Explode each page into one row per digest from `_get_subtree_digests`, with its `position`."""
    hashed_df = map_rows(
        pages.select(*passthrough_cols, extract_host("url"), "html").filter(
            "host IS NOT NULL"
        ),
        [*passthrough_cols, "host"],
        [as_text("html")],
        "article long, subtrees array<long>",
        _hash_page,
    )
    exploded_cols = F.posexplode("subtrees").alias("position", "subtree")
    return materialize(hashed_df, "subtrees").select(
        *passthrough_cols, "host", "article", exploded_cols
    )


def _templates(
    subtrees_df: DataFrame, min_pages: int, min_share: float, enough_pages: int
) -> DataFrame:
    counts_df = (
        subtrees_df.groupBy("host", "subtree")
        .agg(F.count_distinct("article").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    counts_df = materialize(counts_df, "subtree-counts")
    is_whole_page = F.col("subtree") == _WHOLE_PAGE_DIGEST
    host_counts_df = counts_df.filter(is_whole_page).selectExpr(
        "host", "pages AS host_pages"
    )
    is_template = (F.col("pages") >= enough_pages) | (
        F.expr("pages / host_pages") >= min_share
    )
    joined_df = join_lookup(
        counts_df.filter(~is_whole_page),
        host_counts_df,
        ["host"],
        hashed_chunk("subtree"),
    )
    return joined_df.filter(is_template)


def _get_subtree_digests(outline: Outline) -> list[int]:
    return [
        _WHOLE_PAGE_DIGEST,
        *dict.fromkeys(element.digest for element in outline.elements),
    ]


def _hash_page(page: str) -> tuple[int, list[int]]:
    outline = Outline(page)
    text = "\n".join(
        outline.blocks[block].text for block in _select_labelled_content(outline)[0]
    )
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1, _get_subtree_digests(outline)


def _extract_page_text(
    page: str,
    positions: list[int] | None,
    counts: list[int] | None,
    host_pages: int | None,
    min_share: float,
) -> tuple[str, int]:
    outline = Outline(page)
    content, has_article_markup = _select_labelled_content(outline)
    digests = _get_subtree_digests(outline)
    page_counts = {
        digests[position]: count
        for position, count in zip(positions or (), counts or ())
    }
    host_digests = {
        digest
        for digest, count in page_counts.items()
        if count / host_pages >= min_share
    }
    recurring = [el for el in outline.elements if el.digest in page_counts]
    template_blocks = _get_contained_blocks(outline, recurring)
    if has_article_markup:
        sitewide = [
            el
            for el in recurring
            if _is_sitewide_template(el.tag, page_counts[el.digest], host_pages)
        ]
        sitewide = _get_contained_blocks(outline, sitewide)
        # Sitewide blocks that make up most of the article indicate near duplicates, not a template.
        if 2 * _total_text_length(
            outline, sitewide.intersection(content)
        ) > _total_text_length(outline, content):
            sitewide = set()
        template_blocks = template_blocks.difference(content) | sitewide
    elif len(host_digests) < len(page_counts):
        host_template_blocks = _get_contained_blocks(
            outline, [el for el in recurring if el.digest in host_digests]
        )
        template_blocks -= _find_near_duplicate_blocks(
            outline, set(content) - host_template_blocks, page_counts
        )
    content = [block for block in content if block not in template_blocks]
    removed_digests = {el.digest for el in recurring if el.start in template_blocks}
    content = _remove_comment_blocks(outline, content, host_digests | removed_digests)
    if not has_article_markup:
        content = _select_title_container_blocks(outline, content)
    return "\n".join(outline.blocks[block].text for block in content), len(
        template_blocks
    )


def _is_sitewide_template(tag: str, pages: int, host_pages: int) -> bool:
    """Return whether a subtree is frequent enough to be a template even inside an article.

    Articles can share passages or be duplicated, so the subtree must appear on nearly all of the
    host's pages. Non-container elements also need a minimum page count to rule out chance matches.
    """
    return pages / host_pages >= _SITEWIDE_MIN_SHARE and (
        tag in _CONTAINER_TAGS or pages >= _SITEWIDE_MIN_PAGES
    )


def _find_near_duplicate_blocks(
    outline: Outline, content: set[int], pages: dict[int, int]
) -> set[int]:
    """Find blocks that recur only because the host has near duplicates of the page.

    Applies to pages without article markup. A near duplicate shares either the title and most of
    the text, or nearly all text outside recurring containers. Blocks that appear on more than twice
    as many pages as the bulk of that text are still treated as template blocks.
    """
    recurring = [el for el in outline.elements if el.digest in pages]
    headings = [
        el for el in outline.elements if el.tag in _HEADING_TAGS and el.start in content
    ]
    has_shared_title = (
        bool(headings) and min(headings, key=lambda el: el.tag).digest in pages
    )
    if not has_shared_title:
        content = content - _get_contained_blocks(
            outline, [el for el in recurring if el.tag in _CONTAINER_TAGS]
        )

    def get_blocks_above_frequency(threshold: int) -> set[int]:
        frequent_elements = [el for el in recurring if pages[el.digest] > threshold]
        return content & _get_contained_blocks(outline, frequent_elements)

    shared_blocks = get_blocks_above_frequency(0)
    content_length = _total_text_length(outline, content)
    if (
        _total_text_length(outline, shared_blocks)
        <= (0.5 if has_shared_title else _NEAR_DUPLICATE_SHARE) * content_length
    ):
        return set()
    counts = sorted(set(pages.values()))
    n_copies = next(
        n
        for n in counts
        if 2 * _total_text_length(outline, get_blocks_above_frequency(n))
        <= content_length
    )
    return shared_blocks - get_blocks_above_frequency(2 * n_copies)


def _remove_comment_blocks(
    outline: Outline, content: list[int], template_digests: Container[int]
) -> list[int]:
    """Remove blocks in comment sections identified by their headings.

    A section extends to the end of the heading's container or the next heading of equal or higher
    rank. Headings that precede all body text or contain a link only refer to comments, so they are
    ignored. A bare "Comments" heading may be a section of the article, so it only counts when it is
    part of the host's template.
    """
    heading_blocks = _get_contained_blocks(
        outline, [el for el in outline.elements if el.tag in _HEADING_TAGS]
    )
    first_body_block = next(
        (block for block in content if block not in heading_blocks), len(outline.blocks)
    )

    def is_comments_heading(heading: Element) -> bool:
        text, link_length = outline.blocks[heading.start]
        match = (
            heading.start > first_body_block
            and not link_length
            and _COMMENTS_HEADING.fullmatch(text)
        )
        return bool(match) and (not match["bare"] or heading.digest in template_digests)

    comment_blocks: set[int] = set()
    active_heading = None
    for el in outline.elements:
        if (
            active_heading
            and el.start <= active_heading.start
            and active_heading.end < el.end
        ):
            comment_blocks.update(range(active_heading.start, el.end))
            active_heading = None
        elif el.tag in _HEADING_TAGS and (
            not active_heading or el.tag <= active_heading.tag
        ):
            comment_blocks.update(range((active_heading or el).start, el.start))
            active_heading = el if is_comments_heading(el) else None
    end = active_heading.start if active_heading else len(outline.blocks)
    return [block for block in content if block < end and block not in comment_blocks]


def _select_title_container_blocks(outline: Outline, content: list[int]) -> list[int]:
    """Select the blocks in the smallest element containing the title and most of the content."""
    content_set = set(content)
    title = next(
        (el for el in outline.elements if el.tag == "h1" and el.start in content_set),
        None,
    )
    if title is None:
        return content
    lengths = (
        len(block.text) * (index in content_set)
        for index, block in enumerate(outline.blocks)
    )
    text_cumsum = [0, *accumulate(lengths)]
    for el in outline.elements:
        contains_title = el.start <= title.start and title.end < el.end
        if (
            contains_title
            and 2 * (text_cumsum[el.end] - text_cumsum[el.start]) > text_cumsum[-1]
        ):
            return [block for block in content if el.start <= block < el.end]
    return content


def _select_labelled_content(outline: Outline) -> tuple[list[int], bool]:
    """Return content blocks selected by markup, and whether they are marked as article or main."""
    labels = [(el, _classify_element(el)) for el in outline.elements]
    boilerplate = [el for el, label in labels if label == "chrome"]
    headers = [el for el, label in labels if label == "header"]
    content_elements = [el for el, label in labels if label in ("article", "main")]

    # Do not discard the title or main content because of a boilerplate label on its wrapper,
    # such as a "has-sidebar" class or a form enclosing the whole page.
    text_cumsum = [0, *accumulate(len(block.text) for block in outline.blocks)]
    landmarks = [
        el for el, label in labels if label == "main" or el.tag == "h1"
    ] or content_elements[:1]
    boilerplate = [
        el
        for el in boilerplate
        if 2 * (text_cumsum[el.end] - text_cumsum[el.start]) <= text_cumsum[-1]
        or not any(
            el.start <= landmark.start < el.end
            for landmark in landmarks[:1] + landmarks[-1:]
        )
    ]
    boilerplate_blocks = _get_contained_blocks(outline, boilerplate)
    heading_blocks = _get_contained_blocks(
        outline, [el for el in outline.elements if el.tag in _HEADING_TAGS]
    )
    header_blocks = _get_contained_blocks(outline, headers)
    for content_label in ("article", "main"):
        labelled_blocks = _get_contained_blocks(
            outline, [el for el, label in labels if label == content_label]
        )
        if (
            content := labelled_blocks
            - boilerplate_blocks
            - (header_blocks - heading_blocks)
        ):
            return sorted(content), True

    link_cumsum = [0, *accumulate(block.linked for block in outline.blocks)]
    menus = [
        el
        for el in outline.elements
        if el.tag not in _HEADING_TAGS
        and all(
            block.linked
            for block in (outline.blocks[el.start], outline.blocks[el.end - 1])
        )
        and link_cumsum[el.end] - link_cumsum[el.start]
        > 0.7 * (text_cumsum[el.end] - text_cumsum[el.start])
    ]
    menu_blocks = {
        block
        for block in _get_contained_blocks(outline, menus)
        if outline.blocks[block].linked
    }
    return (
        sorted(
            set(range(len(outline.blocks)))
            - boilerplate_blocks
            - header_blocks
            - menu_blocks
        ),
        False,
    )


def _classify_element(element: Element) -> str | None:
    """Classify an element by its markup as `article`, `main`, `header`, `chrome` or None."""
    keywords = {element.tag}
    for name, value in _ATTRIBUTE.findall(element.attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            return "chrome"
        if name == "role" and value.strip("\"'") in ("article", "main"):
            return value.strip("\"'")
        # Ignore heading IDs, which are usually generated from the heading text.
        if name in ("class", "role") or (
            name == "id" and element.tag not in _HEADING_TAGS
        ):
            keywords.update(word.lower() for word in _WORD.findall(value))
    if element.tag in ("article", "main", "body") and "comment" not in keywords:
        return element.tag
    if (
        boilerplate_matches := keywords & _BOILERPLATE_KEYWORDS
        | {element.tag} & _BOILERPLATE_TAGS
    ):
        return "header" if boilerplate_matches == {"header"} else "chrome"
    return None


def _get_contained_blocks(outline: Outline, elements: list[Element]) -> set[int]:
    """Return the block indices of elements given in post-order, visiting nested blocks once."""
    blocks: set[int] = set()
    min_start = len(outline.blocks)
    for element in reversed(elements):
        blocks.update(range(element.start, min(element.end, min_start)))
        min_start = min(min_start, element.start)
    return blocks


def _total_text_length(outline: Outline, blocks: set[int] | list[int]) -> int:
    return sum(len(outline.blocks[block].text) for block in blocks)
