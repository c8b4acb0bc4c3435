"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, adjusted for the share of them in
links. The element whose children have the largest sum of densities lies at the heart of
the text. If it is in an <article>, that is the text. Otherwise the selection widens along the
path to <body> wherever an element adds text about as dense as that path's outermost element
has on average. Parts of a page that are never its text (menus, forms, comments and so on) are
left out before.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.sources.tables import read_table

# A comment, a declaration, or a tag with its attributes; a quoted value may hold ">".
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)

RAW = frozenset("script style textarea title noscript template iframe svg object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
LEFT_OUT = RAW | frozenset("head nav header footer aside form button select dialog menu".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr math mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup".split())
# Class names and ids of parts that are not the text, alone or before "-" or "_".
NOISE = re.compile(r"""(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|login|masthead|menu|modal|"""
                   r"""nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|widget)(?:[-_][\w-]*)?(?=\s|$)""", re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# An element that ends when one of these starts.
ENDED_BY = {"li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "tr": frozenset(["tr"]),
            "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "option": frozenset(["option"])}

MIN_ADDED = 0.5
"""Least density of text that widens the selection, as a share of the path's."""


class Page:
    """Elements in page order, and the text between them."""

    def __init__(self, source: str):
        self.tags, self.parents, self.ends = ["#root"], [0], [0]
        self.pieces: list[tuple[int, str | None]] = []  # (element, text); None where a block starts or ends
        self._open, self._left_out = [0], 0
        self._read(source)
        while len(self._open) > 1:
            self._close()
        self.ends[0] = len(self.tags)

    def _read(self, source: str) -> None:
        at = 0
        while True:
            found = MARKUP.search(source, at)
            text = source[at : found.start() if found else len(source)]
            if text and not self._left_out:
                self.pieces.append((self._open[-1], html.unescape(text)))
            if not found:
                return
            at = found.end()
            if found[2]:
                tag = found[2].lower()
                if found[1]:
                    self._end(tag)
                else:
                    self._start(tag, found[3])
                    if tag in RAW and not found[3].endswith("/"):
                        closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                        at = closing.end() if closing else len(source)
                        self._end(tag)

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._end_implied(tag)
        element = len(self.tags)
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.ends.append(element + 1)
        if tag not in INLINE:
            self.pieces.append((element, None))
        elif tag == "br":
            self.pieces.append((element, " "))
        if tag in VOID:
            return
        self._open.append(element)
        names = " ".join(x for m in NAMES.findall(attributes) for x in m) if attributes else ""
        if self._left_out or tag in LEFT_OUT or names and tag not in ("html", "body", "main", "article") and NOISE.search(names):
            self._left_out += 1

    def _inside_paragraph(self) -> bool:
        for element in reversed(self._open):
            if self.tags[element] == "p":
                return True
            if self.tags[element] not in INLINE:
                return False
        return False

    def _end_implied(self, tag: str) -> None:
        if self._inside_paragraph():
            self._end("p")
        if tag in ENDED_BY.get(self.tags[self._open[-1]], ()):
            self._close()

    def _end(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[depth]]
            if name == tag:
                while len(self._open) > depth:
                    self._close()
                return
            if tag in INLINE and name not in INLINE:
                return

    def _close(self) -> None:
        element = self._open.pop()
        self.ends[element] = len(self.tags)
        if self._left_out:
            self._left_out -= 1
        if self.tags[element] not in INLINE:
            self.pieces.append((self.parents[element], None))

    def densities(self) -> list[float]:
        """Composite text density of each element."""
        n = len(self.tags)
        chars, linked, tags, links = [0] * n, [0] * n, [1] * n, [0] * n
        in_link = [False] * n
        for i in range(1, n):
            in_link[i] = in_link[self.parents[i]] or self.tags[i] == "a"
            links[i] = int(in_link[i])
        for element, text in self.pieces:
            if text:
                size = len(text.strip())
                chars[element] += size
                linked[element] += size * in_link[element]
        for i in range(n - 1, 0, -1):
            for values in (chars, linked, tags, links):
                values[self.parents[i]] += values[i]
        self.chars = chars
        share = linked[0] / max(chars[0], 1)
        out = []
        for c, lc, t, lt in zip(chars, linked, tags, links):
            base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
            ratio = c / max(lc, 1) * t / max(lt, 1)
            out.append(c / t * math.log(max(ratio, 1.0)) / math.log(max(base, 1.0) + math.e - 1) if c else 0.0)
        return out

    def main_element(self) -> int:
        density = self.densities()
        sums = [0.0] * len(density)
        for i in range(1, len(density)):
            sums[self.parents[i]] += density[i]
        chosen = max(range(len(sums)), key=sums.__getitem__)
        while self.tags[chosen] in INLINE:
            chosen = self.parents[chosen]
        body = self.tags.index("body") if "body" in self.tags else 0
        path = [chosen]
        while path[-1] and path[-1] != body:
            path.append(self.parents[path[-1]])
        if path[-1] != body or len(path) == 1:
            return chosen
        articles = [element for element in path if self.tags[element] == "article"]
        if articles:
            return articles[-1]
        holders = [0] * len(density)  # elements with text of their own
        for element in {element for element, text in self.pieces if text and text.strip()}:
            holders[element] = 1
        for i in range(len(density) - 1, 0, -1):
            holders[self.parents[i]] += holders[i]
        least = MIN_ADDED * self.chars[path[-2]] / max(holders[path[-2]], 1)
        for element in path[1:]:
            more = holders[element] - holders[chosen]
            if more and self.chars[element] - self.chars[chosen] >= least * more:
                chosen = element
        return chosen

    def text(self) -> str:
        """The blocks of the main element, one to a line."""
        top = self.main_element()
        end, blocks, words = self.ends[top], [], []
        for element, piece in self.pieces:
            if not top <= element < end:
                continue
            if piece is not None:
                words.append(piece)
                continue
            blocks.append(words)
            words = []
        lines = (" ".join("".join(x).split()) for x in [*blocks, words])
        return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(source or "").text() for source in batch["html"].to_pylist()]
        yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                              ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) per row of `pages`; a null, empty or textless page has
    an empty text."""
    return (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(_extract, "page_id bigint, url string, text string, n_chars bigint"))


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every row of `pages`."""
    return extract_text(read_table(spark, folder, "pages"))
