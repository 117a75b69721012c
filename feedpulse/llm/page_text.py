"""Main text of web pages, found where most pages of a host keep theirs.

Each page names the container that holds most of its running text, widened to
the containers around it that add text such as a title or a lead.  These
votes are counted in Spark for every host and generalised container path (tags
and class names without digits).  A second
pass takes the text of the best-supported path that a page has, so a page with
an odd layout or a long comment section follows its host.

Defined cases: a null or empty page has an empty text; a page without any of
its host's paths uses its own best container; pages without a host vote
together.  White space is what ``str.split`` takes for it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.storage import free_name

# Elements that never hold article text.
NOISE_TAGS = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea iframe svg canvas "
    "object audio video menu dialog".split()
)
# Parts of class, id and role names that mark the same things.
NOISE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner sidebar comment "
    "comments disqus reply replies respond notice notices notification cookie cookies consent gdpr alert newsletter subscribe "
    "subscription signup login share sharing social related recommended menu nav navbar navigation breadcrumb breadcrumbs "
    "footer header masthead widget popup modal overlay pagination pager complementary contentinfo search".split()
)
CONTAINERS = frozenset("body main article section div td center blockquote".split())
BLOCKS = CONTAINERS | frozenset(
    "html p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre table thead tbody tfoot tr caption hr figure address fieldset details summary figcaption".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAMED_FREELY = HEADINGS | {"body", "figcaption", "caption"}  # a name such as "section-header" says nothing here
IN_HEAD = frozenset("title meta link base script style noscript template".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class PageReader(HTMLParser):
    """Splits a page into text blocks that know the containers around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, noise, container number
        self.paths = [""]
        self.parents = [0]
        self.blocks: list[tuple[int, str]] = []
        self.headings: list[bool] = []  # whether each block is one
        self.in_heading = False
        self.text: list[str] = []
        self.links = [0]  # characters inside links, by container
        self.in_link = False

    def end_block(self) -> None:
        words = " ".join("".join(self.text).split())
        self.text = []
        if words:
            self.blocks.append((self.open[-1][2] if self.open else 0, words))
            self.headings.append(self.in_heading)

    def close(self) -> None:
        super().close()
        self.end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in ("td", "th"):
            self.text.append(" ")
        # End tags that may be left out: of the head, and of a table cell before the next one.
        if self.open and (self.open[-1][0] == "head" and tag not in IN_HEAD or self.open[-1][0] == "td" and tag in ("td", "th", "tr")):
            self.open.pop()
        if tag in BLOCKS and tag not in ("td", "th"):
            self.end_block()
            self.in_heading = tag in HEADINGS
            if self.open and self.open[-1][0] in ("p", "li", "dt", "dd") and (tag == self.open[-1][0] or self.open[-1][0] == "p"):
                self.open.pop()  # an end tag that may be left out
        if tag in VOID:
            return
        self.in_link = self.in_link or tag == "a"
        named = dict(attrs)
        names = " ".join(filter(None, (named.get("class"), named.get("id"), named.get("role")))).lower()
        inside = bool(self.open) and self.open[-1][1]
        noise = inside or tag in NOISE_TAGS or (tag not in NAMED_FREELY and not NOISE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)))
        container = self.open[-1][2] if self.open else 0
        if tag in CONTAINERS and not noise:
            classes = sorted(set(re.sub(r"\d+", "", named.get("class") or "").lower().split()))
            self.paths.append(f"{self.paths[container]}/{'.'.join([tag, *classes])}")
            self.parents.append(container)
            self.links.append(0)
            container = len(self.paths) - 1
        if tag in CONTAINERS or noise != inside:
            self.open.append((tag, noise, container))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS and tag not in ("td", "th"):
            self.end_block()
            self.in_heading = False
        if tag == "a":
            self.in_link = False
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if self.open[k][0] in CONTAINERS and tag not in BLOCKS and tag not in NOISE_TAGS:
                break  # an inline end tag closes nothing outside its container

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.text.append(data)
        if self.in_link:
            self.links[self.open[-1][2] if self.open else 0] += len(data)

    def best_container(self) -> tuple[int, int]:
        """The container with most of the page's running text, and how much that is.

        From the innermost one it climbs to the outermost that adds more text
        than links, but not out of an article or, without one, a main element.
        Without either, it climbs only past a heading and what follows that
        before the text, since a page's slogan and legal lines lie around it too.
        """
        size, text, links = [-2 * n for n in self.links], [0] * len(self.links), list(self.links)
        for c, words in self.blocks:
            size[c] += len(words)
            text[c] += len(words)
        size = [max(0, n) for n in size]
        for c in range(len(size) - 1, 0, -1):
            for sums in (size, text, links):
                sums[self.parents[c]] += sums[c]
        best = max((c for c in range(len(size)) if size[c] > 0.6 * size[0]), default=0, key=lambda c: self.paths[c].count("/"))
        around = [best]
        while around[-1]:
            around.append(self.parents[around[-1]])
        tags = [re.split(r"[/.]", self.paths[c].rpartition("/")[2])[0] for c in around]
        tag = next((t for t in ("article", "main") if t in tags), None)
        if tag:
            around = around[: len(tags) - tags[::-1].index(tag)]
        for c in around[1:]:
            added = text[c] - text[best]
            if not tag and added and not self.titled(c, best):
                break
            if (added or tag) and 2 * (links[c] - links[best]) <= added:
                best = c
        return best, size[best]

    def inside(self, container: int) -> set[int]:
        found = {container}
        for c in range(container + 1, len(self.paths)):
            if self.parents[c] in found:
                found.add(c)
        return found

    def titled(self, outer: int, inner: int) -> bool:
        """Whether all that ``outer`` adds to ``inner`` comes before it and starts with a heading."""
        around, within = self.inside(outer), self.inside(inner)
        places = [k for k, (c, _) in enumerate(self.blocks) if c in around]
        text = [k for k in places if self.blocks[k][0] in within]
        return self.headings[places[0]] and places[-1] == text[-1] and places[-len(text) :] == text

    def text_of(self, container: int) -> str:
        inside = self.inside(container)
        return "\n".join(words for c, words in self.blocks if c in inside)

    def text_at(self, paths: list[str]) -> str:
        """Text of all containers at the first of ``paths`` that has any, else of the best one."""
        for path in paths:
            found = [c for c, p in enumerate(self.paths) if p == path]
            if any(found) and (text := "\n".join(filter(None, map(self.text_of, found)))):
                return text
        return self.text_of(self.best_container()[0])


def read_page(html: str | None) -> PageReader:
    page = PageReader()
    page.feed(html or "")
    page.close()
    return page


def container_votes(pages: DataFrame, host: str, html: str) -> DataFrame:
    """(host, path, votes): how many pages of a host keep their running text at a path."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sizes = [], []
            for x in batch.column(1):
                page = read_page(x.as_py())
                best, size = page.best_container()
                paths.append(page.paths[best])
                sizes.append(size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string()), pa.array(sizes, pa.int64())], ["host", "path", "size"])

    votes = pages.select(host, html).mapInArrow(run, "host string, path string, size long")
    return votes.groupBy("host", "path").agg(F.count_if(F.col("size") > 0).alias("votes"))


def main_text(pages: DataFrame, url: str = "url", html: str = "html", text: str = "text", least_share: float = 0.05) -> DataFrame:
    """``pages`` without the html column, plus the main text of each page.

    A path counts for its host from ``least_share`` of the votes on, which
    leaves at most 1/least_share paths for each host.
    """
    host, paths, text = free_name(pages, "host"), free_name(pages, "paths"), free_name(pages, text)
    pages = pages.withColumn(host, F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)))
    votes = container_votes(pages, host, html).withColumn("all", F.sum("votes").over(Window.partitionBy("host")))
    best = votes.where(F.col("votes") >= least_share * F.col("all")).groupBy(F.col("host").alias(host))
    best = best.agg(F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)["path"].alias(paths))
    joined = pages.join(best, host, "left")
    kept = [c for c in pages.columns if c not in (host, html)]
    schema = joined.select(*kept, F.lit("").alias(text)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(batch.column(len(kept)), batch.column(len(kept) + 1))
            texts = [read_page(x.as_py()).text_at(p.as_py() or []) for x, p in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], schema.names)

    return joined.select(*kept, html, paths).mapInArrow(run, schema)
