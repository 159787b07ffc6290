"""Main text of web pages: flat text blocks, classified by a small decision tree.

A page is cut at its block-level tags into blocks of text.  Each block is
described by its word count and link density, those of its two neighbours, and
whether it stands inside an element that pages use for their article or for
what surrounds it.  A decision tree fitted to a small labelled table keeps or
drops each block ("Boilerplate Detection using Shallow Text Features",
Kohlschuetter, Fankhauser and Nejdl, 2010).
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_surroundings")
TREE_DEPTH = 6

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select|object|canvas|annotation)(?=[\s>/]).*?(?:</(?P=raw)[^>]*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr math semantics mfenced mfrac mi mn mo mover mroot mrow ms mspace msqrt "
                   "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same name when the next one begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
SURROUNDING_TAGS = frozenset("nav footer aside menu dialog button fieldset head".split())
ARTICLE_TAGS = frozenset("article main".split())
PAGE_TAGS = frozenset("html body article main".split())

#: Words in class, id and role by which pages name what surrounds their article.
SURROUNDING_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert alerts banner breadcrumb breadcrumbs byline cookie cookies consent "
    "disclaimer dialog footer gdpr header legal login masthead menu menubar modal nav navbar navigation newsletter notice notices "
    "notification pager pagination paywall popup popular promo promoted promotion recommended related search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription tags toolbar topbar widget complementary contentinfo".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus replies reply respond responses discussion".split())
#: Words that also name an article's own sections and subjects.
SUBJECT_WORDS = frozenset(
    "alert alerts disclaimer discussion legal newsletter notice notices notification popular promotion related replies reply respond "
    "response responses search sharing social subscription tags".split())
#: Words that go with those above in names of surroundings, as in related-posts or share-buttons.
PART_WORDS = frozenset(
    "area bar block box button buttons container content entry form icons inner item items link links list main outer panel post posts "
    "section stories story thread top bottom left right wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())


#: A level of wrappers holds the page's article if it has this part of the words of the fullest level.
LEVEL_SHARE = 0.25


class Place(NamedTuple):
    """Where a piece of text stands in the page."""

    in_article: bool = False
    #: Inside something that never holds the page's article: a menu, a footer, reader comments, hidden parts.
    apart: bool = False
    #: Forms and elements named like surroundings around it; a page may wrap its article in such elements too.
    wrappers: int = 0
    #: Those of them around the innermost article or main element.
    outer: int = 0


def _names_surroundings(words: set[str], of_subject: bool) -> bool:
    """Whether a name inside an article means something around it rather than a part of it, such as its related-work section.

    ``of_subject``: the name may well tell what the text is about, as ids of sections and classes of single words do.
    """
    return words <= SURROUNDING_WORDS | COMMENT_WORDS | PART_WORDS and not (of_subject and words <= SUBJECT_WORDS)


def _marks(name: str, attributes: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether an element begins an article, something that never holds one, and something that may wrap one."""
    article, apart, wrapper = name in ARTICLE_TAGS, name in SURROUNDING_TAGS or (name == "header" and not in_article), name == "form"
    for m in _ATTRIBUTE.finditer(attributes) if attributes else ():
        key, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and re.search(r"display\s*:\s*none", value)):
            apart = True
        elif key in ("class", "id", "role") and name not in HEADINGS:
            names = re.sub(r"\b(?:has|with|no)-[a-z-]+", "", re.sub(r"([a-z])([A-Z])", r"\1-\2", m[2] or m[3] or m[4] or "").lower()).split()
            named = [set(re.findall(r"[a-z]+", n)) for n in names]
            if in_article:
                named = [words for words in named if _names_surroundings(words, key == "id" or name in INLINE)]
            words = set().union(*named)
            article |= bool(words & ARTICLE_WORDS)
            apart |= bool(words & COMMENT_WORDS)
            wrapper |= name not in PAGE_TAGS and bool(words & SURROUNDING_WORDS) and not (in_article and name in ("header", "h1", "h2"))
    return article, apart, wrapper


def _in_surroundings(blocks: list[tuple[str, int, float, Place]]) -> list[bool]:
    """Whether each block surrounds the page's article.

    Wrappers around an article or main element do not count where the page's
    article lies: at the outermost level that holds a fair part of the text.
    Articles in more wrappers than that are teasers in a sidebar or the like.
    """
    levels: Counter[int] = Counter()
    for _, words, share, place in blocks:
        if not place.apart and place.wrappers == place.outer:
            levels[place.outer] += words * (1 - share)
    level = min((k for k, words in levels.items() if words >= LEVEL_SHARE * max(levels.values())), default=0)
    return [p.apart or p.wrappers > (level if p.outer == level else 0) for *_, p in blocks]


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """Blocks of a page in order: text, words, share of words in links, in an article, in its surroundings."""
    blocks, parts, linked = [], [], []
    stack: list[tuple[str, Place]] = [("", Place())]
    open_names: Counter[str] = Counter()
    links = 0

    def flush() -> None:
        if parts:
            words = html.unescape("".join(parts)).split()
            if words:
                share = min(1.0, len(html.unescape(" ".join(linked)).split()) / len(words)) if linked else 0.0
                blocks.append((" ".join(words), len(words), share, stack[-1][1]))
            parts.clear()
            linked.clear()

    def close(name: str) -> None:
        while open_names[name]:
            top = stack.pop()[0]
            open_names[top] -= 1
            if top == name:
                break

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if links:
                linked.append(text)

    at = 0
    for m in _TOKEN.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        if m["name"] is None:
            if m["raw"]:
                add(" ")
            continue
        name = m["name"].lower()
        if name == "a":
            links = 0 if m["close"] else 1
        if m["close"]:
            if name not in INLINE or stack[-1][0] == name:
                marked = stack[-1][1] != stack[-2][1] if len(stack) > 1 else False
                if name not in INLINE or marked:
                    flush()
                close(name)
            continue
        if name == "br":
            parts.append(" ")
        if name in VOID:
            if name not in INLINE:
                flush()
            continue
        article, apart, wrapper = _marks(name, m["attributes"], stack[-1][1].in_article)
        if name == "form" and not blocks and not "".join(parts).strip():
            wrapper = False  # a form before all text is the frame of the whole page
        if name not in INLINE or apart or wrapper:
            flush()
            if name in SELF_CLOSING and stack[-1][0] in INLINE | {name}:
                while len(stack) > 1 and stack[-1][0] in INLINE:
                    open_names[stack.pop()[0]] -= 1
                if stack[-1][0] == name:
                    close(name)
        place = stack[-1][1]
        wrappers = place.wrappers + wrapper
        stack.append((name, Place(place.in_article or article, place.apart or apart, wrappers, wrappers if name in ARTICLE_TAGS else place.outer)))
        open_names[name] += 1
    add(page[at:])
    flush()
    return [(*block, place.in_article, around) for (*block, place), around in zip(blocks, _in_surroundings(blocks), strict=True)]


def block_features(blocks: list[tuple[str, int, float, bool, bool]]) -> np.ndarray:
    own = np.array([(b[1], b[2]) for b in blocks], float).reshape(-1, 2)
    around = np.vstack((np.zeros((1, 2)), own, np.zeros((1, 2))))
    return np.hstack((own, around[:-2], around[2:], np.array([(b[3], b[4]) for b in blocks], float).reshape(-1, 2)))


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """The bundled labelled table: features of blocks, and 1 for those of the main text."""
    lines = resources.files(__package__).joinpath("labelled_blocks.csv").read_text("utf-8").splitlines()
    table = np.array([line.split(",") for line in lines[1:]], float)
    return table[:, :-1], table[:, -1]


def fit_tree(features: np.ndarray, labels: np.ndarray, depth: int = TREE_DEPTH) -> tuple | float:
    """A decision tree by Gini impurity: ``(feature, limit, at most, above)``, or the majority label at a leaf."""
    if depth == 0 or labels.min() == labels.max():
        return float(labels.mean() >= 0.5)
    best = None
    for f in range(features.shape[1]):
        values = np.unique(features[:, f])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, f] <= limit
            impurity = sum(len(y) * y.mean() * (1 - y.mean()) for y in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, limit, low)
    if best is None:
        return float(labels.mean() >= 0.5)
    _, f, limit, low = best
    return f, float(limit), fit_tree(features[low], labels[low], depth - 1), fit_tree(features[~low], labels[~low], depth - 1)


def decide(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree > 0.5


def main_text(page: str | None, tree: tuple | float) -> str:
    blocks = text_blocks(page or "")
    return "\n\n".join(b[0] for b, row in zip(blocks, block_features(blocks), strict=True) if decide(tree, row))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The article of every page as plain text: ``(page_id, url, text)``.

    Menus, page headers and footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments are left out, but a form or sidebar
    layout around the article itself does no harm.  Character references
    are decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line.  A null or empty page, or one without an article,
    has an empty text.  Repeated rows are returned each; ids and addresses
    pass through, null included.
    """
    tree = fit_tree(*labelled_blocks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    chosen = pages.select(pages[id_column].alias("page_id"), pages[url_column].cast("string").alias("url"), pages[html_column].alias("html"))
    return chosen.mapInArrow(run, f"page_id {chosen.schema['page_id'].dataType.simpleString()}, url string, text string")
