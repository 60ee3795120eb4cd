"""Main-text extraction from HTML using per-host consensus.

Pages from the same host share templates, so their articles have the same path of tags and classes. Each page votes for
the path of its best container, Spark aggregates the votes by host, and each page is then reparsed and extracted at a
consensus path. This corrects pages where a comment thread or a notice outscores a short article.
"""

from collections import defaultdict

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.batches import as_strings, per_text
from tickwright.llm.corpus import with_fields
from tickwright.llm.html_layout import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    Layout,
)
from tickwright.operators.joins import broadcast_if_small, join_skewed
from tickwright.sources.scratch import materialize

# The fraction of a container's score that its parent container inherits, and score multipliers for semantic tags.
SCORE_INHERITANCE_FACTOR = 0.75
TAG_BONUS = {"article": 1.5, "main": 1.2}
LINK_DISCOUNT = 0.9
MENU_LINKS, MENU_LINK_SHARE = 3, 0.7
MIN_VOTES = 2
# Limits each host to at most ten consensus paths.
MIN_VOTE_SHARE = 0.1
RUNNER_UP_VOTE = 0.25


class Page:
    """A parsed page whose containers are scored by their amount of text outside boilerplate and links."""

    def __init__(self, html: str):
        layout = Layout(html)
        self._blocks = layout.blocks
        self._body = layout.elements[0]
        self._furniture, self._headings, self._container = (
            set(),
            set(),
            {self._body: self._body},
        )
        self._classify(layout.elements[1:])
        self.scores: dict[Element, float] = defaultdict(float)
        for block in self._kept(self._body):
            self.scores[self._container[block.element]] += (
                len(block.text) - LINK_DISCOUNT * block.link_chars
            )
        for element in reversed(layout.elements[1:]):
            if element in self.scores:
                self.scores[self._container[element.parent]] += (
                    SCORE_INHERITANCE_FACTOR * self.scores[element]
                )
                self.scores[element] *= TAG_BONUS.get(element.tag, 1)

    def _classify(self, elements: list[Element]) -> None:
        """Map each element to its container and flag boilerplate. In an article's header, only headings are kept."""
        in_article, in_header = set(), set()
        for element in elements:
            parent = element.parent
            self._container[element] = (
                element if element.tag in CONTAINER_TAGS else self._container[parent]
            )
            if parent in in_article or element.tag in TAG_BONUS:
                in_article.add(element)
            if parent in self._headings or element.tag in HEADING_TAGS:
                self._headings.add(element)
            is_article_header = (
                parent in in_article
                and element.is_furniture
                and "header" in element.step
            )
            if parent in self._furniture:
                self._furniture.add(element)
            elif parent in in_header or (
                is_article_header and (element.has_landmark or element.tag == "header")
            ):
                in_header.add(element)
            elif self._is_furniture(element):
                self._furniture.add(element)
        self._furniture |= in_header - self._headings

    def _is_furniture(self, element: Element) -> bool:
        if element.is_furniture:
            # A form or a class such as "content-and-sidebar" may wrap the whole page.
            may_wrap = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
            return not (
                may_wrap
                and element.has_landmark
                and 2 * element.chars > self._body.chars
            )
        is_link_list = (
            element.tag != "p"
            and element.links >= MENU_LINKS
            and not element.has_landmark
        )
        return is_link_list and element.link_chars > MENU_LINK_SHARE * element.chars

    def _kept(self, container: Element) -> list[Block]:
        blocks = self._blocks[container.first : container.stop]
        return [block for block in blocks if block.element not in self._furniture]

    def _with_headline(self, container: Element) -> Element:
        """Expand a container to its enclosing article, or to its parent container if that adds only headings."""
        for element in container.ancestry():
            if element.tag == "article":
                return element
        if container.parent:
            outer = self._container[container.parent]
            added = [
                self._blocks[outer.first : container.first],
                self._blocks[container.stop : outer.stop],
            ]
            before, after = (
                [block for block in side if block.element not in self._furniture]
                for side in added
            )
            if (
                before
                and not after
                and outer.parent
                and all(block.element in self._headings for block in before)
            ):
                return outer
        return container

    def best(self, besides: Element | None = None) -> Element | None:
        """Return the top-scoring container, expanded to its headline. Candidates overlapping `besides` are skipped."""
        candidates = [
            el
            for el in self.scores
            if not besides or el.stop <= besides.first or el.first >= besides.stop
        ]
        return (
            self._with_headline(max(candidates, key=self.scores.get))
            if candidates
            else None
        )

    def at(self, paths: list[int]) -> Element | None:
        """Return the best container at the first of `paths` that has any text on this page."""
        for path in paths:
            if candidates := [
                container for container in self.scores if container.path == path
            ]:
                return max(
                    candidates,
                    key=lambda container: (
                        container.has_landmark,
                        self.scores[container],
                    ),
                )
        return None

    def text(self, container: Element) -> str:
        """Return the text of a container's non-boilerplate blocks, one per line."""
        return "\n".join(block.text for block in self._kept(container))

    def _sections(self, container: Element) -> list[Element]:
        """Return a container and others with its path under the same parent container or the page's best container."""
        candidates = [el for el in self.scores if el.path == container.path]
        # An article that contains the headline is complete, so its siblings are separate stories.
        if len(candidates) == 1 or (
            container.tag == "article" and container.has_landmark
        ):
            return [container]
        best_container = self.best()
        scope = (
            best_container
            if best_container in container.parent.ancestry()
            else self._container[container.parent]
        )
        return [el for el in candidates if scope.first <= el.first < scope.stop]

    def joined_text(self, container: Element) -> str:
        """Join all matching sections in document order, including the headings and standalone blocks between them."""
        sections = self._sections(container)
        indices = {
            idx for section in sections for idx in range(section.first, section.stop)
        }
        ancestors = {element for section in sections for element in section.ancestry()}
        return "\n".join(
            block.text
            for idx, block in enumerate(
                self._blocks[min(indices) : max(indices) + 1], min(indices)
            )
            if block.element not in self._furniture
            and (
                idx in indices
                or block.element in self._headings
                or self._container[block.element] in ancestors
            )
        )


def _compute_path_votes(html: str) -> tuple[list[tuple[int, int, float]]]:
    """Return (path, content hash, weight) votes for the page's best container and the runner-up."""
    page = Page(html)
    best = page.best()
    candidates = [(best, 1.0), (best and page.best(besides=best), RUNNER_UP_VOTE)]
    return (
        [
            (el.path, xxhash.xxh3_64_intdigest(page.text(el)) >> 1, weight)
            for el, weight in candidates
            if el
        ],
    )


def _extract(html: str, paths: list[int] | None) -> tuple[str, str | None, bool]:
    page = Page(html)
    consensus_container = page.at(paths or [])
    if not (container := consensus_container or page.best()):
        return "", None, False
    steps = [
        element.step
        for element in reversed(container.ancestry())
        if element.tag in BLOCK_TAGS
    ]
    text = (
        page.joined_text(consensus_container)
        if consensus_container
        else page.text(container)
    )
    return text, "/".join(["body", *steps]), consensus_container is not None


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def find_consensus_paths(pages: DataFrame) -> DataFrame:
    """Return each `host` that reaches consensus, with the hashes of its consensus `paths` in descending vote order.

    Votes are deduplicated by path and content, so neither duplicate pages nor a site-wide notice can win.
    """
    schema = "votes array<struct<path long, content long, weight double>>"
    votes_col = per_text(
        lambda htmls: list(map(_compute_path_votes, as_strings(htmls))), schema, "html"
    )
    page_votes = pages.select(extract_host(F.col("url")).alias("host"), "html").filter(
        F.col("host").isNotNull()
    )
    page_votes = page_votes.select("host", F.inline_outer(votes_col["votes"])).filter(
        F.col("path").isNotNull()
    )
    unique_votes = page_votes.groupBy("host", "path", "content").agg(
        F.max("weight").alias("weight")
    )
    path_votes = materialize(
        unique_votes.groupBy("host", "path").agg(F.sum("weight").alias("votes"))
    )
    host_totals = path_votes.groupBy("host").agg(F.sum("votes").alias("total"))
    threshold = F.greatest(F.col("total") * MIN_VOTE_SHARE, F.lit(MIN_VOTES))
    consensus = join_skewed(path_votes, host_totals, "host").filter(
        F.col("votes") >= threshold
    )
    ranked = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)
    return consensus.groupBy("host").agg(ranked["path"].alias("paths"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main `text` extracted from each full `html` page, its source `path`, and a `by_consensus` flag.

    The text is the article's blocks in document order, one per line, with character references decoded and whitespace
    collapsed. A line break ends a block. Pages with no host, or with none of their host's consensus paths, fall back
    to their own best container, with ties going to the first. The consensus table is counted and broadcast if small,
    which avoids shuffling pages. Articles split across several sections at the consensus path are concatenated.

    All rows are returned, including duplicates. Null or boilerplate-only pages get an empty text and a null path.
    Other columns pass through unread, and any that share an output name are replaced.
    """
    consensus = materialize(find_consensus_paths(pages))
    joined = pages.join(
        broadcast_if_small(consensus, consensus.count()),
        extract_host(pages["url"]) == consensus["host"],
        "left",
    )

    def extract_batch(htmls: pa.Array, paths: pa.Array) -> list[tuple]:
        return list(map(_extract, as_strings(htmls), paths.to_pylist()))

    extracted = per_text(
        extract_batch,
        "text string, path string, by_consensus boolean",
        "html",
        consensus["paths"],
    )
    return with_fields(joined, extracted).drop(consensus["host"], consensus["paths"])
