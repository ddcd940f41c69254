"""The main text of web pages, found by how much text each line has for its tags.

Parser events cut a page into lines at its block elements.  Text in elements that
never hold an article (menus, footers, forms, scripts) is left out.  Each line left
has a ratio of characters to tags: high in prose, low in lists of links.  The ratios
are smoothed over neighbouring lines, and lines above their standard deviation count
as content.  Content lines select regions: an ``article`` or ``main`` element, or else
the smallest element around several lines.  A selected region is kept whole, so
that a one-word paragraph between long ones stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements inside a line of text; every other element starts a new line.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that may lack an end tag, and the start tags that then end them; a "p" ends at any new line.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
# Elements, roles and class or id words of text beside the article.
ASIDE_ELEMENTS = set("aside button dialog footer form head header iframe menu nav noscript object script select style svg template textarea title".split())
ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login menu "
    "modal nav navbar navigation newsletter notice notices pagination popup promo promoted related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN_ELEMENTS = {"article", "main"}
SMOOTHING = np.exp(-0.5 * np.arange(-3, 4) ** 2)  # a Gaussian over neighbouring lines, deviation 1


def _stands_aside(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element is known not to belong to an article."""
    if tag in ASIDE_ELEMENTS:
        return True
    if tag in ("html", "body"):
        return False
    for name, value in attributes:
        if name == "hidden" or (name == "role" and (value or "").lower() in ASIDE_ROLES):
            return True
        if name in ("class", "id"):
            for one in (value or "").lower().split():
                words = re.split(r"[^a-z]+", one)
                if words[0] not in ("has", "no", "with") and not ASIDE_WORDS.isdisjoint(words):
                    return True
    return False


class PageLines(HTMLParser):
    """Collects a page's lines outside of aside elements, and the elements around them.

    ``lines`` holds (text, tags, element).  Elements are numbered as they open;
    ``parents`` and ``mains`` hold each one's parent and nearest article.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parents, self.mains = [-1], [-1]
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, whether it stands aside
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1]))
        self.text, self.tags = [], 0

    def handle_starttag(self, tag, attrs) -> None:
        aside = _stands_aside(tag, attrs)
        if tag not in INLINE:
            self.end_line()
            self._close_implied(tag)
        self.tags += 1
        if tag in EMPTY or (tag in INLINE and not aside):
            return
        above, element = self.open[-1][1:], len(self.parents)
        self.parents.append(above[0])
        self.mains.append(element if tag in MAIN_ELEMENTS else self.mains[above[0]])
        self.open.append((tag, element, aside or above[1]))

    def handle_startendtag(self, tag, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY and tag not in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data) -> None:
        if not self.open[-1][2]:
            self.text.append(data)

    def _close_implied(self, tag: str) -> None:
        """Close what a page may leave open before this start tag."""
        while self.open[-1][0] == "p" or tag in ENDED_BY.get(self.open[-1][0], ()):
            self.open.pop()
        if tag in MAIN_ELEMENTS or tag == "body":  # a head, menu or page header ends here at the latest
            while self.open[-1][0] in ("head", "title", "nav", "header"):
                self.open.pop()

    def close(self) -> None:
        super().close()
        self.end_line()


def content_lines(lengths: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Whether each line's smoothed ratio of characters to tags reaches the ratios' standard deviation."""
    ratios = lengths / np.maximum(tags, 1)
    smooth = lambda x: np.convolve(x, SMOOTHING)[len(SMOOTHING) // 2 :][: len(x)]
    ratios = smooth(ratios) / smooth(np.ones(len(ratios)))
    return ratios >= ratios.std()


def main_text(html: str | None) -> str:
    """The lines of a page's content regions, joined by spaces; empty for a page without text."""
    html = html or ""
    last = html.rfind("<")
    if last >= 0 and re.match(r"[a-zA-Z/!?][^>]*$", html[last + 1 :]):
        html = html[:last]  # the page breaks off inside a tag
    page = PageLines()
    page.feed(html)
    page.close()
    if not page.lines:
        return ""
    lengths = np.array([len(text) for text, _, _ in page.lines])
    content = content_lines(lengths, np.array([tags for _, tags, _ in page.lines]))

    # An element's region is its article, or else itself or the nearest element around that holds several lines.
    held = np.bincount([element for _, _, element in page.lines], minlength=len(page.parents))
    for element in range(len(held) - 1, 0, -1):
        held[page.parents[element]] += held[element]
    regions = [0] * len(held)
    for element in range(1, len(held)):
        alone = page.mains[element] if page.mains[element] > 0 else element
        regions[element] = alone if page.mains[element] > 0 or held[element] > 1 else regions[page.parents[element]]
    region = np.array([regions[element] for _, _, element in page.lines])

    in_article = np.array([page.mains[element] > 0 for _, _, element in page.lines])
    eligible = in_article if in_article.any() else np.ones(len(region), bool)
    size = np.bincount(region, lengths * eligible)
    good = np.bincount(region, lengths * (content & eligible))
    chosen = (2 * good >= size) & (size > 0)
    chosen[np.lexsort((size, good))[-1]] = True
    return " ".join(line[0] for line, keep in zip(page.lines, chosen[region] & eligible) if keep)


@F.pandas_udf(StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(main_text)


def extract_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns, ``text`` (each page's main text) and ``n_chars``, its number of code points.

    One row per page, whatever its id; a page that is null, empty or without text
    gets an empty text.  Broken markup is read as far as browsers would: elements
    left open end with their parent.  No other column is read, and an empty table
    gives an empty table.
    """
    found = pages.select(*[F.col(f"`{c}`") for c in keep], _main_texts(F.col(f"`{html}`")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
