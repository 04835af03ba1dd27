"""Extract the main text of web pages: boosted trees over DOM nodes, decoded from the top down.

Every block-level element of a page is described by its tag, the words in its ``class``, ``id`` and
``role``, its depth and place among its siblings, and its subtree: text length, share of link text,
number of paragraphs and of inner blocks. Boosted trees give the probability that the element holds
main text. Decoding starts at the root: an element is kept only if its parent was, and a rejected
element takes its whole subtree along, so an advert inside an article goes and a paragraph inside a
sidebar cannot come back.

The trees are trained on ``TRAINING_PAGES`` pages made up by :func:`training_page`, whose main text is
known. They vary the tags and names of all parts, also without any telling name.

Blocks of text are joined by an empty line; white space inside a block becomes one space; character
references are decoded. Titles, scripts, styles and the like never count as text. As in browsers, a head
ends at the first text or element that cannot stand in it, and marked sections are comments. A button or
select that was never closed ends at the next block or with the block around it. A page that ends inside a
tag loses that tag only. Null and empty pages give an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchdown.llm.boosting import Trees, fit_trees, predict_trees

TRAINING_PAGES = 700

#: Elements that never hold readable text.
SILENT = frozenset("head title script style noscript template svg iframe object select textarea button".split())
#: Elements that may stand in a head; any other one ends it.
IN_HEAD = frozenset("html head title base basefont bgsound link meta style script noscript noframes template".split())
#: Silent elements that hold no blocks but ``div``.
CONTROLS = ("button", "select")
BLOCKS = frozenset(
    "html body main article section div header footer nav aside form fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address details summary dialog".split())

#: Parts of names that tell what an element is for; those of one line count as one feature.
NAMES = tuple(re.compile(words) for words in (
    r"article|content|post(?!er)|story|entry|body|main|text",
    r"nav|menu|breadcrumb|tabs|pagination|pager",
    r"header|masthead|banner|logo|top-?bar",
    r"footer|copyright|colophon|bottom",
    r"side-?bar|aside|widget|related|recommend|popular|teaser|more-",
    r"\bads?\b|advert|sponsor|promo|\bad[-_]|[-_]ad\b",
    r"cookie|consent|notice|alert|popup|modal|overlay|newsletter|subscribe|paywall",
    r"comment|disqus|repl(?:y|ies)|respond|discussion",
    r"share|social|follow|form|login|search|signup",
))
TAGS = ("article main", "nav menu", "header", "footer", "aside", "form fieldset dialog", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "div section")
_TAG_NUMBER = {tag: k for k, tags in enumerate(TAGS) for tag in tags.split()}


class Element:
    """A block-level element, its inner blocks, and the text that stands directly in it."""
    __slots__ = ("tag", "names", "parent", "children", "place", "depth", "size", "linked", "paragraphs", "blocks")

    def __init__(self, tag: str, names: str, parent: Element | None):
        self.tag, self.names, self.parent, self.children = tag, names, parent, []
        self.depth = parent.depth + 1 if parent else 0
        self.place = len(parent.children) if parent else 0
        self.size = self.linked = self.paragraphs = self.blocks = 0
        if parent:
            parent.children.append(self)


class PageParser(HTMLParser):
    """Builds the tree of blocks and the list of texts, each with the element it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Element("html", "", None)
        self.elements, self.texts = [self.root], []
        self.parts: list[str] = []
        self.silent: list[str] = []
        self.links = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            self.texts.append((self.here, text))
            self.here.size += len(text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent == ["head"] and tag not in IN_HEAD:
            self.silent = []                     # a head that was never closed
        if self.silent and self.silent[0] in CONTROLS and tag in BLOCKS:
            if tag == "div":
                self.silent.append(tag)
            else:
                self.silent = []
        if self.silent or tag in SILENT:
            if tag in SILENT:
                self.silent.append(tag)
            return
        if tag == "a":
            self.links = 1
        elif tag in ("br", "hr", "img"):
            self.parts.append(" ")
        if tag not in BLOCKS or tag == "html":
            return
        self.flush()
        self.links = 0
        closes = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}.get(tag, ())
        while self.here.tag == "p" or self.here.tag in closes:
            self.here = self.here.parent
        names = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        self.here = Element(tag, names, self.here)
        self.elements.append(self.here)

    def handle_endtag(self, tag: str) -> None:
        if self.silent and self.silent[0] in CONTROLS and tag in BLOCKS and tag not in self.silent:
            self.silent = []
        if self.silent:
            if tag in self.silent:
                places = [k for k, name in enumerate(self.silent) if name == tag]
                del self.silent[places[-1 if tag == "div" else 0]:]
            return
        if tag == "a":
            self.links = 0
        if tag not in BLOCKS or tag == "html":
            return
        self.flush()
        at = self.here
        while at is not None and at.tag != tag:
            at = at.parent
        if at is not None and at.parent is not None:
            self.here = at.parent

    def handle_data(self, data: str) -> None:
        if self.silent == ["head"] and data.strip():
            self.silent = []
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.here.linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a marked section: CDATA to its own end, any other to the next ``>``."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def unknown_decl(self, data: str) -> None:
        """Marked sections are no text."""


def parse_page(html: str | None) -> PageParser:
    html = html or ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match(r"<[A-Za-z/!?]", html[cut:]):
        html = html[:cut]
    page = PageParser()
    page.feed(html)
    page.close()
    page.flush()
    for element in reversed(page.elements):
        parent = element.parent
        if parent:
            parent.size += element.size
            parent.linked += element.linked
            parent.paragraphs += element.paragraphs + (element.tag == "p")
            parent.blocks += element.blocks + 1
    return page


def features(page: PageParser) -> np.ndarray:
    """One row per element."""
    whole = max(1, page.root.size)
    rows, signs = [], {None: (0.0, 0.0)}
    for e in page.elements:
        named = [float(bool(e.names and p.search(e.names))) for p in NAMES]
        signs[e] = (float(e.tag in ("article", "main") or named[0] > 0), float(e.tag in ("nav", "menu", "header", "footer", "aside", "form") or any(named[1:])))
        siblings = len(e.parent.children) if e.parent else 1
        tag = _TAG_NUMBER.get(e.tag, -1)
        rows.append((
            *[float(tag == k) for k in range(len(TAGS))], *named, *signs[e.parent],
            e.depth, e.place / siblings, siblings, np.log1p(e.size), e.size / whole, e.linked / max(1, e.size), e.paragraphs, e.blocks,
            e.size / (e.blocks + 1), e.parent.size / whole if e.parent else 1.0, e.parent.linked / max(1, e.parent.size) if e.parent else 0.0))
    return np.array(rows, float)


def main_text(page: PageParser, likely: np.ndarray) -> str:
    """Texts whose element and all elements around it are likely to hold main text."""
    kept = {None}
    for element, p in zip(page.elements, likely):
        if element.parent in kept and (p >= 0.5 or element is page.root):
            kept.add(element)
    return "\n\n".join(text for element, text in page.texts if element in kept)


def training_page(rng: np.random.Generator) -> str:
    """A made-up page. Main text consists of words that begin with ``m``, everything else of words with ``x``."""
    def words(letter: str, low: int, high: int) -> str:
        return " ".join(letter + "a" * int(k) for k in rng.integers(1, 9, int(rng.integers(low, high))))

    def pick(*options: str) -> str:
        return options[int(rng.integers(len(options)))]

    def wrap(kinds: tuple[str, ...], inner: str) -> str:
        tag, _, name = pick(*kinds).partition(".")
        attribute = f' {pick("class", "id")}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def links(low: int, high: int) -> str:
        items = [f'<a href="/">{words("x", 1, 4)}</a>' for _ in range(int(rng.integers(low, high)))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7 else " ".join(items)

    extras = (
        lambda: wrap(("div.ad", "div.advert", "aside.sponsored", "div.ad-box", "section.promo"), words("x", 3, 30)),
        lambda: wrap(("aside", "div.sidebar", "aside.related", "div.widget", "section.recommended"), f"<h3>{words('x', 1, 4)}</h3>" + pick(links(2, 8), f"<p>{words('x', 5, 40)}</p>")),
        lambda: wrap(("div.cookie-notice", "div.notice", "div.newsletter", "section.consent", "dialog", "div.alert"), f"<p>{words('x', 5, 40)}</p>"),
        lambda: wrap(("form", "form.search", "form.login", "div.signup-form"), f"<label>{words('x', 1, 6)}</label><input name='q'>" + (f"<p>{words('x', 3, 12)}</p>" if rng.random() < 0.5 else "")),
        lambda: wrap(("section.comments", "div.comments", "div.comment-list", "ol.comments"), "".join(
            wrap(("div.comment", "li", "article.comment", "div.reply"), f"<p>{words('x', 3, 60)}</p>") for _ in range(int(rng.integers(1, 7))))),
        lambda: wrap(("div.share", "ul.social", "div.share-buttons"), links(2, 5)),
    )

    def some(chance: float) -> str:
        return "".join(extra() for extra in extras if rng.random() < chance)

    def block() -> str:
        text = words("m", 1, int(rng.choice((6, 40, 200))))
        kind = rng.random()
        if kind < 0.75:
            return f"<p>{text}</p>" if rng.random() < 0.9 else f"<p><b>{text}<br>"
        if kind < 0.85:
            return f"<h2>{words('m', 1, 9)}</h2>"
        if kind < 0.93:
            return "<ul>" + "".join(f"<li>{words('m', 2, 20)}</li>" for _ in range(int(rng.integers(2, 6)))) + "</ul>"
        return f"<blockquote>{text}</blockquote>"

    inside = f"<h1>{words('m', 1, 14)}</h1>" if rng.random() < 0.85 else ""
    for _ in range(int(rng.choice((0 if inside else 1, 1, 2, 4, 8, 14)))):
        inside += block() + (some(0.05) if rng.random() < 0.3 else "")
    inside += some(0.1)
    main = wrap(("article", "article", "main", "div.content", "div.post", "section.story", "div#main", "div", "div.entry-content"), inside)
    if rng.random() < 0.3:
        main = wrap(("main", "div.wrapper", "div.container", "div"), some(0.2) + main + some(0.2))
    top = wrap(("nav", "div.menu", "ul.nav", "nav.breadcrumb"), links(2, 9)) if rng.random() < 0.9 else ""
    if rng.random() < 0.5:
        top = wrap(("header", "div.header", "div.masthead"), pick("", f"<h1>{words('x', 1, 4)}</h1>", f"<p>{words('x', 1, 9)}</p>") + top)
    end = wrap(("footer", "footer", "div.footer", "div.copyright"), words("x", 2, 30) + pick("", links(2, 8))) if rng.random() < 0.9 else ""
    return f"<html><head><title>{words('x', 1, 9)}</title></head><body>{top}{some(0.25)}{main}{some(0.15)}{end}</body></html>"


def fit_main_text(pages: int = TRAINING_PAGES, seed: int = 11) -> Trees:
    """Train on made-up pages; an element is a positive example if any main text is in it."""
    rng = np.random.default_rng(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = parse_page(training_page(rng))
        holding = set()
        for element, text in page.texts:
            while text[0] == "m" and element is not None and element not in holding:
                holding.add(element)
                element = element.parent
        rows.append(features(page))
        labels.extend(float(e in holding) for e in page.elements)
    return fit_trees(np.concatenate(rows), np.array(labels), rounds=40, depth=4)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text", model: Trees | None = None) -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, the main text of each page."""
    model = model or fit_main_text()
    at = pages.columns.index(html)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for begin in range(0, batch.num_rows, 200):
                parsed = [parse_page(h) for h in batch.column(at).slice(begin, 200).to_pylist()]
                described = [features(page) for page in parsed]
                likely = np.split(predict_trees(model, np.concatenate(described)), np.cumsum([len(d) for d in described])[:-1])
                texts.extend(main_text(page, p) for page, p in zip(parsed, likely))
            yield batch.set_column(at, text, pa.array(texts, pa.string()))

    fields = ", ".join(f"`{text}` string" if f.name == html else f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(run, fields)
