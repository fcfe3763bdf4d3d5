"""Main text of web pages by tag-path ratios.

Text blocks with the same root-to-leaf tag path play the same part in a page. For each
path the text length and punctuation per block are summed up, smoothed over nearby paths
and fused; paths that reach a share of the page's best score hold the article. Elements
whose tag names page furniture never count. A form, or a class, id or role that names
furniture, rules an element out only if it does not hold most of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: A path belongs to the article from this share of the page's best path score.
CONTENT_SHARE = 0.05

_FURNITURE_TAGS = frozenset(
    "head title script style noscript template nav header footer aside button select textarea "
    "iframe object svg canvas dialog menu".split())
#: Parts of class, id and role names that mark page furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split())
_ARTICLE_TAGS = frozenset(("article", "main"))
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
_EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these tags (its end tag may be left out).
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
         "th": ("td", "th"), "option": ("option",)}
#: Elements that may stand in a page's head; any other one ends it.
_HEAD_TAGS = frozenset("head title meta link base script style noscript template".split())
#: Elements that hold text itself: in an article, a name does not make them furniture.
_TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th caption blockquote pre figcaption".split())
_PUNCTUATION = re.compile(r"[.,;:!?…。，、]")
_NAME_PARTS = re.compile(r"[^a-z]+")


class _Blocks(HTMLParser):
    """Text blocks of a page with their place in the element tree, link share and article.

    Elements and tag paths are numbered in the order they open, so a parent has a smaller
    number than its children, and sums over subtrees take one pass from the last to the first.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether it or a parent is furniture, number
        self.opened = Counter()
        self.parent, self.path = [0], [0]  # of each element; number 0 is the page
        self.paths: dict[tuple[int, str], int] = {}
        self.path_parent, self.in_article = [0], [False]
        self.doubtful: set[int] = set()  # elements that only a name or a form marks as furniture
        self.articles: dict[int, str] = {}
        self.links = 0
        self.text: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[int, str, int]] = []  # innermost element, text, characters in links

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1][2] if self.open else 0, text, self.linked))
        self.text, self.linked = [], 0

    def _close(self, position: int) -> None:
        self.opened.subtract(tag for tag, *_ in self.open[position:])
        del self.open[position:]

    def handle_starttag(self, tag, attrs):
        if tag in _INLINE_TAGS:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            # A name says little about a few words inside a sentence.
            if tag in _EMPTY_TAGS or any(t.strip() for t in self.text) or not self._named_furniture(tag, attrs):
                return
        self.end_block()
        if tag in _EMPTY_TAGS:
            return
        if self.opened["head"] and tag not in _HEAD_TAGS:
            self._close(next(k for k, (name, *_) in enumerate(self.open) if name == "head"))
        ends = _ENDS.get(tag, ("p",))
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in ends:
                self._close(k)
                break
            if self.open[k][0] not in ("td", "th", "p") or "p" in ends:
                break
        self.links = 0 if tag != "a" else self.links
        above = self.open[-1] if self.open else ("", False, 0)
        number = len(self.parent)
        step = (self.path[above[2]], tag)
        if step not in self.paths:
            self.paths[step] = len(self.path_parent)
            self.path_parent.append(step[0])
            self.in_article.append(self.in_article[step[0]] or tag in _ARTICLE_TAGS)
        self.parent.append(above[2])
        self.path.append(self.paths[step])
        if tag in _ARTICLE_TAGS:
            self.articles[number] = tag
        elif not (tag in _TEXT_TAGS and self.in_article[self.path[number]]) and self._named_furniture(tag, attrs):
            self.doubtful.add(number)
        self.opened[tag] += 1
        self.open.append((tag, above[1] or tag in _FURNITURE_TAGS, number))

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(self.links - 1, 0)
        if self.opened[tag] > 0:
            self.end_block()
            self._close(next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag))
        elif tag not in _INLINE_TAGS:
            self.end_block()

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.text.append(data)
            self.linked += len(data) if self.links else 0

    def content(self) -> list[tuple[int, str, int]]:
        """(tag path, text, characters in links) of blocks outside doubtful elements, apart from those that hold most of the article.

        The article is the largest ``article`` element, else ``main``, with a tenth of the
        page's text at least; without one it is the whole page.
        """
        own = Counter()
        for element, text, _ in self.blocks:
            own[element] += len(text)
        size = self._subtrees(own)
        large = [number for number in self.articles if 10 * size[number] >= size[0]]
        article = max(large, key=lambda number: (self.articles[number] == "article", size[number]), default=0)
        within = [not article]
        for number, above in enumerate(self.parent[1:], 1):
            within.append(within[above] or number == article)
        held = self._subtrees({number: n for number, n in own.items() if within[number]})
        out = [False]
        for number, above in enumerate(self.parent[1:], 1):
            out.append(out[above] or (number in self.doubtful and 2 * held[number] <= size[article]))
        return [(self.path[element], text, linked) for element, text, linked in self.blocks if not out[element]]

    def _subtrees(self, own) -> list[int]:
        total = [own.get(number, 0) for number in range(len(self.parent))]
        for number in range(len(total) - 1, 0, -1):
            total[self.parent[number]] += total[number]
        return total

    @staticmethod
    def _named_furniture(tag, attrs) -> bool:
        if tag == "form" or tag in _FURNITURE_TAGS:
            return True
        for name, value in attrs:
            if name in ("class", "id", "role") and value and tag not in ("html", "body"):
                for word in value.lower().split():
                    if word == "header" or not _FURNITURE_NAMES.isdisjoint(_NAME_PARTS.split(word)):
                        return True
        return False


def smoothed(ratio: dict[int, float], page: _Blocks) -> dict[int, float]:
    """Mean ratio of all paths, each weighted by half for every step in the tree that leads to it.

    Below an article all paths count as its children, so none is more than two steps from
    another. One pass up the tree and one down give all means in time proportional to its size.
    """
    parent = list(page.path_parent)
    for path in range(1, len(parent)):  # parents come first, so theirs are settled
        if page.in_article[parent[path]] and page.in_article[parent[parent[path]]]:
            parent[path] = parent[parent[path]]
    sums = [[ratio.get(path, 0.0), float(path in ratio)] for path in range(len(parent))]
    for path in range(len(parent) - 1, 0, -1):
        for k in range(2):
            sums[parent[path]][k] += sums[path][k] / 2
    for path in range(1, len(parent)):
        for k in range(2):
            sums[path][k] += (sums[parent[path]][k] - sums[path][k] / 2) / 2
    return {path: sums[path][0] / sums[path][1] for path in ratio}


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if the page is null or has none.

    Character references are decoded and white space inside a block becomes one space.
    """
    if not isinstance(html, str) or not html:
        return ""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = page.content()
    totals: dict[int, list[int]] = {}
    for path, text, linked in blocks:
        total = totals.setdefault(path, [0, 0, 0, 0])
        total[0] += 1
        total[1] += max(len(text) - linked, 0)
        total[2] += len(_PUNCTUATION.findall(text)) if linked < len(text) else 0
        total[3] += len(text)
    ratio = {path: chars / n * (1 + punctuation / n) ** 0.5 for path, (n, chars, punctuation, _) in totals.items()}
    score = smoothed(ratio, page)
    for path in score:
        if not page.in_article[path]:  # lists of links stand beside an article, not in it
            score[path] *= (totals[path][1] / totals[path][3]) ** 2
    least = CONTENT_SHARE * max(score.values(), default=0.0)
    return "\n".join(text for path, text, _ in blocks if score[path] > 0 and score[path] >= least)


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def main_text_of(html: Column) -> Column:
    """``main_text`` as a column; every page is handled whole and by itself."""
    return _main_texts(html)
