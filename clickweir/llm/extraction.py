"""Main-text extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density", SIGIR 2011. Article content has many
characters per tag and few links, so it is located in the element with the highest sum of child densities.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from clickweir.llm.batches import apply_batch_udf
from clickweir.llm.dom import MENU_MIN_LINKS, Element, Page
from clickweir.llm.frames import text_or_empty

# Another dense block is included in the article if its density sum is at least this fraction of the best block's.
SIDE_BLOCK_RATIO = 0.25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the article extracted from the full `html` without markup or boilerplate. Requires no shuffle.

    Character references are decoded, and whitespace runs and block boundaries become a single space. Null and empty
    pages, and pages without an article, yield an empty string. Invalid UTF-8 bytes become U+FFFD. Density ties go to
    the first element. All rows are kept, including duplicates, and an existing `text` column is replaced.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        raw_pages = batch.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [extract_page_text(html.decode(errors="replace")) for html in raw_pages],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        apply_batch_udf(
            pages.sparkSession, extract_batch, text_or_empty("html"), "string"
        ),
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = Page.parse(html)
    return page.text_of(_find_content_blocks(page))


def composite_density(element: Element, body: Element) -> float:
    """Return characters per tag, weighted up for a low proportion of link text and tags, and down for a high one."""
    if not element.chars:
        return 0.0
    tags = max(element.tags, 1)
    links = max(element.links, 1)
    link_chars = max(element.link_chars, 1)
    plain_chars = max(element.chars - element.link_chars, 1)
    link_penalty = (
        element.chars / plain_chars * link_chars
        + body.link_chars / body.chars * element.chars
    )
    return (
        element.chars
        / tags
        * math.log(
            element.chars / link_chars * tags / links, math.log(link_penalty + math.e)
        )
    )


def _find_content_blocks(page: Page) -> list[Element]:
    """Return the subtree with the highest density sum, plus comparable subtrees that pass the density threshold.

    The threshold is the minimum density on the path from the best subtree to the body.
    """
    body = page.body
    elements = [element for element in page.elements if not element.is_furniture]
    density = {element: composite_density(element, body) for element in elements}
    density_sums = {
        element: sum(density.get(child, 0.0) for child in element.children)
        for element in elements
    }
    densest: dict[Element, Element] = {}
    for element in reversed(elements):
        candidates = [densest[child] for child in element.children if child in densest]
        if element.is_container and density_sums[element] > 0:
            candidates.append(element)
        if candidates:
            densest[element] = max(candidates, key=density_sums.get)
    if body not in densest:
        return []

    best = densest[body]
    threshold = min(density[element] for element in best.path_to_body())
    blocks, queue = {best}, [body]
    for element in queue:
        if density_sums[densest[element]] >= SIDE_BLOCK_RATIO * density_sums[best]:
            blocks.add(densest[element])
        queue += [
            child
            for child in element.children
            if child in densest and density[child] >= threshold
        ]
    # If an <article> element encloses the best block, use all of it, including its title and short sections.
    article = next(
        (element for element in best.path_to_body() if element.tag == "article"), None
    )
    if article:
        return [article]
    blocks.update(_find_sibling_sections(best))
    return [
        *_find_title_and_lead(min(blocks, key=lambda block: block.first_piece)),
        *blocks,
    ]


def _find_sibling_sections(block: Element) -> list[Element]:
    """If `block` is or is inside a section of an article, return all of that article's sections, however short."""
    section = next(
        (element for element in block.path_to_body() if element.tag == "section"), None
    )
    if section is None or section.holds_title or section.parent.tag == "body":
        return []
    return [sibling for sibling in section.parent.children if sibling.tag == "section"]


def _find_title_and_lead(block: Element) -> list[Element]:
    """Return the title preceding an article's first `block`, and the lead between the two.

    A heading that is a link, or is separated from the block by navigation, is treated as the site name and ignored.
    """
    preceding = []
    for element in block.path_to_body():
        if element.holds_title or element.parent is None:
            break
        siblings = element.parent.children
        for sibling in reversed(siblings[: siblings.index(element)]):
            if sibling.tag == "nav" or (
                sibling.links >= MENU_MIN_LINKS
                and 2 * sibling.link_chars > sibling.chars
            ):
                return []
            preceding.append(sibling)
            if sibling.holds_title:
                return (
                    []
                    if sibling.is_furniture or sibling.link_chars == sibling.chars
                    else preceding
                )
    return []
