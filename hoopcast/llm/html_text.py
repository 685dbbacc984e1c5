"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalized by its share of links. The main content is
the element with the highest sum of child densities. The minimum density on its path to the body is
the page's threshold: other subtrees that meet it may be included, and link lists below it are
pruned. Elements marked up as boilerplate, such as menus and ads, are excluded first. If the markup
declares an article, the search is restricted to it and the whole article is selected.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from hoopcast.llm import dom

# Boilerplate indicators: tag names, ARIA roles, and tokens in the class and id attributes.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
LIST_TAGS = frozenset("div ol section table ul".split())
# Tags that can contain an entire article. Paragraphs, lists and similar tags only hold fragments.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())

# Include an additional subtree if its density sum is at least this fraction of the maximum.
RUNNER_UP_RATIO = 0.5
# Minimum link count and minimum fraction of link characters for an element to be a link list.
LISTED_LINKS, LISTED_SHARE = 3, 0.8


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the main `text` of the full `html` and its `n_chars` for each row.

    Blocks are trimmed, whitespace-normalized and separated by a blank line. Null or empty HTML and
    pages without content produce an empty string. Density ties go to the first subtree in document
    order. Duplicate rows are preserved, and null ids and URLs are passed through.
    """

    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            [html_to_main_text(page.as_py() or "") for page in html], pa.string()
        )

    text = arrow_udf(extract, "string")(col("html").cast("string"))
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def html_to_main_text(html: str) -> str:
    elements, texts = dom.parse_html(html)
    densities = TextDensities(elements, texts, _flag_boilerplate(elements, texts))
    is_content = densities.content()
    blocks = groupby(
        (text for text in texts if is_content[text.element]), lambda text: text.block
    )
    lines = (
        " ".join("".join(text.characters for text in block).split())
        for _, block in blocks
    )
    return "\n\n".join(filter(None, lines))


class TextDensities:
    """Character and tag counts, composite `density` and `density_sum` of non-boilerplate elements."""

    def __init__(
        self,
        elements: list[dom.Element],
        texts: list[dom.TextNode],
        is_boilerplate: list[bool],
    ):
        self.elements = elements
        self.set_aside = is_boilerplate
        self.chars = [0] * len(elements)
        self.link_chars = [0] * len(elements)
        self.tags = [0] * len(elements)
        self.link_tags = [0] * len(elements)
        run_lengths = Counter()
        for index, block, characters in texts:
            if not is_boilerplate[index]:
                length = len(characters.strip())
                run_lengths[index, block] += length
                self.chars[index] += length
                self.link_chars[index] += length * elements[index].in_link
        for index in range(len(elements) - 1, 0, -1):
            tag, _, parent, in_link = elements[index]
            if not is_boilerplate[index]:
                self.chars[parent] += self.chars[index]
                self.link_chars[parent] += self.link_chars[index]
                self.tags[parent] += self.tags[index] + 1
                self.link_tags[parent] += self.link_tags[index] + (
                    in_link and tag == "a"
                )

        counts = self.chars, self.link_chars, self.tags, self.link_tags
        self.density = list(map(self._composite, *counts))
        self.density_sum = [0.0] * len(elements)
        for index in range(1, len(elements)):
            self.density_sum[elements[index].parent] += self.density[index]
        # Treat each run of text directly inside an element as a separate child.
        for (index, _), length in run_lengths.items():
            self.density_sum[index] += self._composite(
                length, length * elements[index].in_link, 0, 0
            )

    def content(self) -> list[bool]:
        """Return a mask of the elements whose direct text is part of the main content."""
        best_in_subtree = self._best_of_subtrees()
        semantic_roots = self._articles() or self._declared("main")
        densest = self._densest(
            [best_in_subtree[index] for index in semantic_roots or [0]]
        )
        path = list(self._path(densest))
        threshold = min(self.density[index] for index in path)

        if semantic_roots:
            roots = {min(set(semantic_roots).intersection(path))}
        else:
            roots = self._with_rivals(densest, best_in_subtree, threshold) | {
                self._container(densest)
            }
            roots |= self._headline_of(densest, path)
        is_content = [0 in roots]
        for index, element in enumerate(self.elements[1:], start=1):
            inherits = is_content[element.parent] and not self._is_link_list(
                index, threshold
            )
            is_content.append(
                (index in roots or inherits) and not self.set_aside[index]
            )
        return is_content

    def _composite(
        self, chars: int, link_chars: int, tags: int, link_tags: int
    ) -> float:
        """Compute composite density, using 1 for counts that would make a ratio 0 or undefined."""
        if not chars:
            return 0.0
        non_link_chars = max(chars - link_chars, 1)
        link_chars = link_chars or 1
        tags = tags or 1
        link_tags = link_tags or 1
        page_link_ratio = (self.link_chars[0] or 1) / self.chars[0]
        base = math.log(
            chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
        )
        return chars / tags * math.log(chars / link_chars * tags / link_tags, base)

    def _best_of_subtrees(self) -> list[int]:
        """Return the index of the highest density sum in each element's subtree, root included."""
        best_in_subtree = list(range(len(self.elements)))
        for index in range(len(best_in_subtree) - 1, 0, -1):
            parent = self.elements[index].parent
            best_in_subtree[parent] = self._densest(
                [best_in_subtree[parent], best_in_subtree[index]]
            )
        return best_in_subtree

    def _densest(self, indices: list[int]) -> int:
        return max(sorted(indices), key=self.density_sum.__getitem__)

    def _path(self, index: int) -> Iterator[int]:
        """Yield the element and its ancestors, up to the body."""
        yield index
        while index:
            index = self.elements[index].parent
            yield index

    def _container(self, index: int) -> int:
        """Return the nearest container, as heavy inline markup can make a paragraph outscore it."""
        containers = (
            ancestor
            for ancestor in self._path(index)
            if self.elements[ancestor].tag in CONTAINER_TAGS
        )
        return next(containers)

    def _articles(self) -> list[int]:
        """Return the articles, unless they are teasers: several, none containing the headline."""
        articles = self._declared("article")
        headlines = self._declared("h1")
        if (
            len(articles) > 1
            and headlines
            and set(articles).isdisjoint(self._path(headlines[-1]))
        ):
            return []
        return articles

    def _declared(self, tag_or_role: str) -> list[int]:
        return [
            index
            for index, element in enumerate(self.elements)
            if tag_or_role in (element.tag, element.attributes.get("role"))
            and self.chars[index]
        ]

    def _with_rivals(
        self, densest: int, best_in_subtree: list[int], threshold: float
    ) -> set[int]:
        """Return `densest` plus runner-up subtrees reachable from the body via dense elements."""
        reachable = [True]
        roots = {densest}
        min_density_sum = RUNNER_UP_RATIO * self.density_sum[densest]
        for index, element in enumerate(self.elements[1:], start=1):
            reachable.append(
                reachable[element.parent] and self.density[index] >= threshold
            )
            if (
                reachable[-1]
                and self.density_sum[best_in_subtree[index]] >= min_density_sum
            ):
                roots.add(best_in_subtree[index])
        return roots

    def _headline_of(self, densest: int, path: list[int]) -> set[int]:
        """Find the last `h1` before the content, since headlines are too short to count as dense."""
        preceding_headlines = (
            index for index in range(densest, 0, -1) if self.elements[index].tag == "h1"
        )
        headline = next(preceding_headlines, densest)
        is_eligible = (
            self.elements[headline].parent in path and not self.set_aside[headline]
        )
        return {headline} if is_eligible else set()

    def _is_link_list(self, index: int, threshold: float) -> bool:
        return (
            self.elements[index].tag in LIST_TAGS
            and self.density[index] < threshold
            and self.link_tags[index] >= LISTED_LINKS
            and self.link_chars[index] >= LISTED_SHARE * self.chars[index]
        )


def _flag_boilerplate(
    elements: list[dom.Element], texts: list[dom.TextNode]
) -> list[bool]:
    """Return a mask of the elements marked up as boilerplate, including their descendants.

    A form or a misleading class may wrap the whole page, so an element is exempt if it contains the
    `main` element, or both an `h1` and most of the page's text.
    """
    chars = [0] * len(elements)
    for text in texts:
        chars[text.element] += len(text.characters.strip())
    has_main = [element.tag == "main" for element in elements]
    has_headline = [element.tag == "h1" for element in elements]
    for index in range(len(elements) - 1, 0, -1):
        parent = elements[index].parent
        chars[parent] += chars[index]
        has_main[parent] |= has_main[index]
        has_headline[parent] |= has_headline[index]

    is_boilerplate, in_article = [False], [False]
    for index, (tag, attributes, parent, _) in enumerate(elements[1:], start=1):
        wraps_page = (
            has_main[index] or has_headline[index] and 2 * chars[index] > chars[0]
        )
        is_exempt = wraps_page and tag != "header"
        is_flagged = not is_exempt and _has_boilerplate_markup(
            tag, attributes, in_article[parent]
        )
        is_boilerplate.append(is_boilerplate[parent] or is_flagged)
        in_article.append(in_article[parent] or tag in ("article", "main"))
    return is_boilerplate


def _has_boilerplate_markup(
    tag: str, attributes: dict[str, str | None], in_article: bool
) -> bool:
    if not attributes:
        return tag in BOILERPLATE_TAGS or tag == "header" and not in_article
    class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    # Skip inline elements, where these tokens describe content, such as comments in a code listing.
    tokens = (
        set(map(str.lower, NAME_TOKEN_PATTERN.findall(class_and_id)))
        if tag in dom.BLOCK_TAGS
        else set()
    )
    return (
        tag in BOILERPLATE_TAGS
        or ("header" in tokens | {tag} and not in_article)
        or attributes.get("role") in BOILERPLATE_ROLES
        or not tokens.isdisjoint(BOILERPLATE_WORDS)
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
