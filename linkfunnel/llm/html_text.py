"""Main text of web pages by tree scoring.

Every block of text passes points for its length and commas to the elements around it, fewer the
further up they are, and fewer the more of it is link text. The element with the most points holds
the article; headings beside it and siblings with few links belong to it too, unless the page itself marks
where its article ends. Elements that are never part of an article (menus, adverts, forms, comments and so
on) are left out from the start.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.llm.text import map_rows

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var".split())
#: Elements without article text.
DROPPED = frozenset(
    "aside button canvas datalist dialog footer head iframe menu nav noscript object optgroup option script "
    "select style svg template textarea title".split())
#: Names of a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad adbox ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies disqus donate footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice notification outbrain overlay pager pagination "
    "paywall popup promo promotion recommended related replies respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe subscription taboola toolbar topbar widget widgets".split())
#: Words that such a name may have besides ("comment-list"). Any other word makes it a name of something else:
#: "has-sidebar" tells of the layout, "related-work" is a chapter.
FRAMES = frozenset(
    "area articles bar block bottom box button buttons container entry form google group header heading icons info inner "
    "items label links list main now outer page panel post posts reader section site slot space text title tools top "
    "unit us user wrap wrapper zone".split())
#: Names of a class or role that mark surroundings whatever other words they have ("cookie-law-info"), but for words
#: that tell of the page as a whole ("with-comments").
MARKERS = frozenset(
    "adbox ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs comments commentlist cookie cookies "
    "disqus gdpr newsletter outbrain paywall sponsored taboola".split())
STATES = frozenset("closed disabled enabled has is no not open with without".split())
#: What an open element of the kind ends when another one starts, up to the named parents.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
        "th": ({"td", "th"}, {"tr", "table"})}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that stay whatever their names.
NEVER_NAMED = HEADINGS | {"html", "body", "main", "article"}
HEADER = frozenset(("header",))
#: Elements whose text counts for the element around them.
HOLDERLESS = HEADINGS | {"p", "li", "pre", "td", "tr"}
#: Characters below which text beside the article may have no link.
SHORT = 80
_WORD = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+")


def _named(attrs: dict, tag: str, names: frozenset) -> bool:
    """Whether a class, id or role is one of ``names`` or made of them and FRAMES, or a class has one of MARKERS."""
    for kind in ("class", "role") if tag in INLINE else ("class", "id", "role"):  # an inline id is a link's target
        for name in (attrs.get(kind) or "").split():
            words = {w.lower() for w in _WORD.findall(name)}
            if not words & names:
                continue
            if words <= names | FRAMES or kind == "class" and words & MARKERS and not words & STATES:
                return True
    return False


class Element:
    __slots__ = ("tag", "parent", "dropped", "article", "score", "passed", "chars", "linked", "kept")

    def __init__(self, tag: str, parent: "Element | None", attrs: dict) -> None:
        self.tag, self.parent = tag, parent
        self.score = self.passed = self.chars = self.linked = 0
        self.kept = False
        self.article = tag in ("article", "main") or attrs.get("itemprop") == "articleBody" \
            or bool(parent and parent.article)
        hidden = "hidden" in attrs or "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        named = bool(attrs) and tag not in NEVER_NAMED
        marked = named and _named(attrs, tag, SURROUNDINGS)
        top = not self.article and (tag == "header" or named and _named(attrs, tag, HEADER))
        self.dropped = tag in DROPPED or hidden or marked or top or bool(parent and parent.dropped)


class PageTree(HTMLParser):
    """Blocks of text of a page, each with the element around it and its number of link characters."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.here = self.root = Element("", None, {})
        self.elements = [self.root]
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[str, Element, int]] = []
        self.text: list[str] = []
        self.linked, self.link = 0, None

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text and not self.here.dropped:
                self.blocks.append((text, self.here, min(self.linked, len(text))))
            self.text, self.linked = [], 0

    def leave(self, to: Element) -> None:
        """End the open elements below ``to``."""
        self.end_block()
        while self.here is not to:
            self.open[self.here.tag] -= 1
            self.here = self.here.parent
        self.link = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.text.append(" ")
            if tag == "hr":
                self.end_block()
            return
        attrs = dict(attrs)
        if tag in INLINE:
            if tag == "a":
                self.link = self.here
            if not (attrs and Element(tag, self.here, attrs).dropped) or self.here.dropped:
                return
        elif tag in ("td", "th") and self.here.tag != "p":
            self.text.append(" ")
            return
        self.end_block()
        if tag == "body":
            self.leave(self.root)
        if self.here.tag == "p" and tag not in INLINE:
            self.leave(self.here.parent)
        ended, within = ENDS.get(tag, ((), ()))
        at = self.here if any(self.open[t] for t in ended) else self.root
        while at is not self.root and at.tag not in within:
            if at.tag in ended:
                self.leave(at.parent)
                break
            at = at.parent
        self.here = Element(tag, self.here, attrs)
        self.elements.append(self.here)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if tag in ("td", "th"):
            self.text.append(" ")
            return
        at = self.here if self.open[tag] else self.root
        while at is not self.root and at.tag != tag:
            if tag in INLINE:
                return
            at = at.parent
        if at is not self.root:
            self.leave(at.parent)
        elif tag not in INLINE:
            self.end_block()

    def handle_data(self, data: str) -> None:
        self.text.append(data)
        if self.link:
            self.linked += len(data)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order with an empty line between; '' if none."""
    tree = PageTree()
    html = html or ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match(r"<[a-zA-Z/!]", html[cut:cut + 2]) and "<!--" not in html[cut:]:
        html = html[:cut]  # a page that ends within a tag
    tree.feed(html)
    tree.close()
    tree.end_block()
    total = sum(len(text) for text, _, _ in tree.blocks)
    for text, element, linked in tree.blocks:
        element.chars += len(text)
        element.linked += linked
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        holder = element.parent if element.tag in HOLDERLESS else element
        if holder:
            holder.score += points
    # Elements are listed before those within them: sums go up in reverse order, marks go down in order.
    for e in reversed(tree.elements[1:]):
        up = e.parent
        up.chars += e.chars
        up.linked += e.linked
        up.passed += e.score / 2 + e.passed * 2 / 3
        e.score += e.passed
    tree.root.score += tree.root.passed
    for e in tree.elements:
        e.dropped = e.tag == "form" and e.chars <= total / 2 or bool(e.parent and e.parent.dropped)
    blocks = [b for b in tree.blocks if not b[1].dropped]
    if not blocks:
        return ""
    for _, e, _ in blocks:
        while e and not e.kept:
            e.kept, e = True, e.parent
    around = [e for e in reversed(tree.elements) if e.kept]
    worth = lambda e: e.score * (1 - e.linked / max(e.chars, 1))
    best = article = max(around, key=worth)
    while article and article.tag not in ("article", "main"):
        article = article.parent
    best = article or best
    least = max(0.2 * worth(best), 2)
    chosen = {best} | {
        e for e in around if e.parent is best.parent and e is not best
        and (e.tag in HEADINGS or _is_prose(e) and (not article or e.article or worth(e) >= least))}
    for e in tree.elements:
        e.kept = e in chosen or bool(e.parent and e.parent.kept)
    return "\n\n".join(text for text, e, _ in blocks if e.kept)


def _is_prose(element: Element) -> bool:
    """Whether an element beside the article belongs to it by its own text: few links, none if it is short."""
    return element.linked < element.chars / 3 and (element.chars >= SHORT or not element.linked)


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html): page_id, url, text, n_chars.

    A page without an article, an empty page and a NULL one have the text ''. Repeated rows stay.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")

    def make():
        return lambda page_id, url, html: [(page_id, url, main_text(html))]

    found = map_rows(rows, make, pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
