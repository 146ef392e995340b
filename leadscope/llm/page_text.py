"""Find the main text of web pages by the density of text in their tags.

Every node gets a composite density: its characters per tag, adjusted for how
much of it is link text.  The subtree whose children have the largest sum of
densities is the article.  Neighbours on its path up to the body are taken too
if they are as dense as the least dense node on that path, since long articles
may be split over several containers.

Names and tags are hints.  A container named like side matter is left out of the
search, but within the article it is dropped only if its text is thin as well.  One
whose whole name says that it holds comments, a notice or an advert is always dropped.
An ``article`` element around the densest subtree is taken whole, with its
headings, and one beside it needs no more than text that isn't thin.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.chunks import text_chunks

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that flow within a line of text; all others start and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr q ruby rb rp rt"
    " s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never show text of the page.
UNSEEN = set("head script style noscript template iframe object svg canvas math audio video datalist".split())
# Elements that hold controls, navigation or side matter.
ASIDE = set("nav footer aside form button select textarea menu dialog header".split())
# Words in class, id and role attributes that mark side matter.
ASIDE_NAMES = set(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion sidebar nav navbar"
    " navigation menu breadcrumb breadcrumbs cookie cookies consent gdpr notice banner popup modal overlay comment"
    " comments commentlist disqus reply replies respond footer header masthead share sharing social related"
    " recommended newsletter subscribe subscription signup login widget pagination pager toolbar complementary"
    " contentinfo search".split()
)
# Those of them that name comments, notices and adverts.
NEVER_TEXT = set(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion cookie cookies consent"
    " gdpr notice comment comments commentlist disqus reply replies respond".split()
)
# Words that only say what kind of box an element is.
BOX_WORDS = set(
    "area bar block body bottom box card container content div form group holder inner item list outer panel section"
    " slot space thread top unit wrap wrapper".split()
)
# Elements of running text, which their names say nothing about: ids of headings are often made from their words.
TEXT = INLINE | set("h1 h2 h3 h4 h5 h6 p li dt dd pre blockquote figcaption".split())
# Text is thin if its density is below this part of the article's.
THIN = 0.1
# Words beside one of these that only say what else a container has, as in "with-sidebar".
ABOUT_OTHERS = {"has", "with", "no", "without"}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# What an open element of the same kind ends before.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}
HOLDERS = set("ul ol dl table tbody thead tfoot select article section div main body".split())


class Page(HTMLParser):
    """A page's nodes in document order, and its text cut into blocks.

    ``parent``, ``last`` and ``tag`` describe node n, whose subtree is n to
    last[n].  ``pieces`` holds (node, block, text).  With ``whole`` only unseen
    elements are left out, otherwise side matter too.  ``named`` marks containers
    that only their names make side matter, and ``never`` those of them that hold
    comments, notices or adverts.
    """

    def __init__(self, html: str, whole: bool = False):
        super().__init__(convert_charrefs=True)
        self.whole = whole
        self.tag, self.parent, self.last, self.skipped = ["#page"], [-1], [0], [False]
        self.named, self.never, self.inside = [False], [False], [False]
        self.pieces: list[tuple[int, int, str]] = []
        self.links: list[str] = []
        self.title: list[str] = []
        self.open, self.open_tags, self.block = [0], Counter(["#page"]), 0
        self.feed(html)
        self.close()
        while len(self.open) > 0:
            self._pop()

    def _pop(self) -> None:
        node = self.open.pop()
        self.last[node] = len(self.tag) - 1
        self.open_tags[self.tag[node]] -= 1

    def _end_open(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` comes first."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tag[self.open[depth]]
            if tag in tags:
                while len(self.open) > depth:
                    self._pop()
                return
            if tag in within:
                return

    def _skips(self, tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> bool:
        if tag in UNSEEN:
            return True
        if self.whole or tag in ("html", "body", "article", "main"):
            return False
        if tag in ASIDE and not (tag == "header" and inside):
            return True
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and re.search(r"display\s*:\s*none", value or ""):
                return True
        return False

    def _named_aside(self, tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> tuple[bool, bool]:
        """Whether a container's class, id or role has a word for side matter, and whether it says nothing else.

        "comments-area" says nothing but that it holds comments, "notice-periods" may be a topic.
        """
        if self.whole or tag in TEXT or tag in ("html", "body", "main"):
            return False, False
        aside = never = False
        for name, value in attrs:
            if name in ("class", "id", "role"):
                for part in (value or "").split():
                    words = {word.lower() for word in NAME.findall(part)}
                    if words & ABOUT_OTHERS:
                        continue
                    aside |= bool((words - {"header", "banner"} if inside else words) & ASIDE_NAMES)
                    never |= bool(words & NEVER_TEXT) and words <= ASIDE_NAMES | BOX_WORDS
        return never or aside and tag != "article", never

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._end_open({"head"}, set())
        if tag not in INLINE and tag not in UNSEEN:
            self.block += 1
            self._end_open({"p"}, HOLDERS)
            if tag in ENDS_BEFORE:
                self._end_open(ENDS_BEFORE[tag], HOLDERS)
        if tag == "a" and (href := dict(attrs).get("href")):
            self.links.append(href)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        parent = self.open[-1]
        self.tag.append(tag)
        self.parent.append(parent)
        self.last.append(0)
        inside = self.inside[parent] or self.tag[parent] in ("article", "main")
        named, never = self._named_aside(tag, attrs, inside)
        self.inside.append(inside)
        self.skipped.append(self.skipped[parent] or self._skips(tag, attrs, inside))
        self.named.append(named)
        self.never.append(never)
        self.open.append(len(self.tag) - 1)
        self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in UNSEEN:
            self.block += 1
        if tag not in VOID:
            self._end_open({tag}, HOLDERS - {tag} if tag in INLINE or tag == "p" else set())

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if self.tag[node] == "title":
            self.title.append(data)
        if not self.skipped[node]:
            self.pieces.append((node, self.block, data))

    def text(self, nodes: list[int] | None = None, dropped: list[bool] | None = None) -> str:
        """The blocks below ``nodes`` (all by default) but for ``dropped`` ones, one a line, white space made single spaces."""
        blocks: dict[int, list[str]] = {}
        for node, block, data in self.pieces:
            if (nodes is None or any(n <= node <= self.last[n] for n in nodes)) and not (dropped and dropped[node]):
                blocks.setdefault(block, []).append(data)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)

    def densities(self) -> tuple[list[float], list[float]]:
        """Each node's composite density, and the sum of its children's.

        Named containers have a density, but don't count for what is around them.
        """
        size = len(self.tag)
        chars, tags, link_chars, link_tags = [0] * size, [1] * size, [0] * size, [0] * size
        in_link = [False] * size
        for node in range(1, size):
            in_link[node] = self.tag[node] == "a" or in_link[self.parent[node]]
            link_tags[node] = int(self.tag[node] == "a")
            if self.skipped[node]:
                tags[node] = link_tags[node] = 0
        for node, _, data in self.pieces:
            length = len(data) - data.count(" ") if data.isspace() else len(data)
            chars[node] += length
            link_chars[node] += length * in_link[node]
        for node in range(size - 1, 0, -1):
            if not self.named[node]:
                for counts in (chars, tags, link_chars, link_tags):
                    counts[self.parent[node]] += counts[node]
        links_of_page = link_chars[0] / max(1, chars[0])
        density, sums = [0.0] * size, [0.0] * size
        for node in range(size - 1, -1, -1):
            c, t, lc, lt = chars[node], max(1, tags[node]), link_chars[node], link_tags[node]
            density[node] = c / t
            if c and links_of_page:
                base = math.log(c / max(1, c - lc) * lc + links_of_page * c + math.e)
                density[node] *= max(0.0, math.log(c / max(1, lc) * t / max(1, lt))) / math.log(base)
            if node and not self.named[node]:
                sums[self.parent[node]] += density[node]
        return density, sums

    def main_text(self) -> str:
        """The text of the densest subtree and of the neighbours that pass its path's threshold."""
        density, sums = self.densities()
        aside = self._below(self.named)
        # A node without dense children stands for itself.
        best = max(
            (n for n in range(len(sums)) if not aside[n]),
            key=lambda n: (max(sums[n], density[n]) if self.tag[n] not in INLINE else 0, -n),
        )
        path = [best]
        while self.parent[path[-1]] >= 0 and self.tag[path[-1]] != "body":
            path.append(self.parent[path[-1]])
        around = max((at for at, node in enumerate(path) if self.tag[node] == "article"), default=0)
        path = path[around:]
        main, least, along = path[0], min(density[node] for node in path), set(path)
        if not density[main]:
            return ""
        chosen = [main]
        for node in range(1, len(self.tag)):
            if self.parent[node] in along - {main} and node not in along and not aside[node]:
                enough = density[main] * THIN if self.tag[node] == "article" else least
                if density[node] >= enough > 0:
                    chosen.append(node)
        dropped = [
            never or named and density[node] < density[main] * THIN
            for node, (named, never) in enumerate(zip(self.named, self.never))
        ]
        return self.text(chosen, self._below(dropped))

    def _below(self, marks: list[bool]) -> list[bool]:
        """Whether each node or one that it lies in is marked."""
        found = list(marks)
        for node in range(1, len(found)):
            found[node] = found[node] or found[self.parent[node]]
        return found


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every ``page_id, url, html``, without menus, notices, adverts, forms and comments.

    Within the article, containers of comments, notices and adverts are told by their
    class, id or role; without such a name they stay if they are about as dense as it.

    Returns ``page_id, url, text``.  Blocks are joined in page order by a
    newline.  Null and empty html, and pages without an article, give an empty
    text.  Broken markup is read as far as it goes; repeated rows are answered
    once each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "html"):
            texts = [Page(html or "").main_text() for html in chunk.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("page_id"), chunk.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"],
            )

    columns = (F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return pages.select(*columns).mapInArrow(extract, "page_id long, url string, text string")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages`` with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
