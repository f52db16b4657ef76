"""Main text of web pages, found with a style tree of each site.

The pages of a host are merged into one tree of styles: a node is a path of
tags with their classes. A branch that says the same on every page is
furniture, one whose content or make-up varies is what the pages are about;
the entropy over the site's different pages measures it (after Yi, Liu & Li,
2003). Branches of low importance are cut from each page, and so are those
whose markup names them: menus, headers, footers, sidebars, notices, adverts,
forms and reader comments. A name alone never cuts the article. One that may
mean something else, as in "has-sidebar", doesn't cut the headline or most of
the page either; such branches are left to the style tree.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskade.llm.schemas import extended

# Branches below this share of the highest possible entropy are cut.
LEAST_IMPORTANCE = 0.2
# A branch on fewer different pages must also be on half of the site's, and the pages must differ in more than details.
LEAST_PAGES = 8
# A larger list of branches to cut is joined by a shuffle instead of being sent to every executor.
_BROADCAST_ROWS = 100_000

_INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd mark q s samp small span strike strong "
                    "sub sup time tt u var wbr br img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are text or hold the article itself, so that repeated articles are no reason to cut them.
_TEXT = frozenset("html body main article p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_FURNITURE = frozenset("head nav footer aside button select dialog menu iframe object svg canvas".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "disclaimer footer header menu modal nav navbar navigation newsletter notice notices popup promo related search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
# How surely markup names an element as furniture: a header can be the article's own, a loose name can mean another thing.
_HEADER, _LOOSE, _PLAIN = 1, 2, 3
_NAMED_TAGS = {"header": _HEADER, "form": _LOOSE, **dict.fromkeys(_FURNITURE, _PLAIN)}
# An opening tag ends an open element of the same list.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}

# Comments, elements whose content is no markup, tags, declarations, and a tag that the page's end cuts off.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*)>|<[/!?a-z][^>]*(?:>|\Z)""", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[^a-z]+")


def _named(value: str, role: bool) -> int:
    """How surely a class, id or role names furniture; 0 if it doesn't."""
    words = set(_WORDS.split(value)) - {""}
    found = words & (_FURNITURE_ROLES if role else _FURNITURE_NAMES)
    if not found:
        return 0
    if found == {"banner" if role else "header"}:
        return _HEADER
    return _LOOSE if value == "form" or (found != words and not value.startswith("comment")) else _PLAIN


def _style(tag: str, attributes: str) -> tuple[str, int, bool]:
    """(step, named, comment): the tag with its classes, how surely it is named as furniture, and if as a reader's comment."""
    named, classes, comment = _NAMED_TAGS.get(tag, 0), "", False
    if attributes and "=" in attributes:
        for name, *values in _NAMES.findall(attributes):
            value = "".join(values).lower().split()
            if name.lower() == "class":
                classes = "." + ".".join(sorted(value))
            named = max([named, *(_named(part, name.lower() == "role") for part in value)])
            comment = comment or any(part.startswith("comment") for part in value)
    return tag + classes, 0 if tag in ("html", "body", "main") else named, comment


def _path(parent: int, step: str) -> int:
    """The number of a path of the style tree, from that of its parent; the page itself is 0."""
    return int.from_bytes(hashlib.blake2b(f"{parent}/{step}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class _Elements:
    """The elements of a page in order, each with its parent's place; the first stands for the page."""

    def __init__(self) -> None:
        self.parent, self.tag, self.path, self.named, self.main, self.articles = [0], [""], [0], [0], [False], []

    def open(self, parent: int, tag: str, attributes: str) -> int:
        step, named, comment = _style(tag, attributes)
        article = tag == "main" or (tag == "article" and not comment)
        if article:
            self.articles.append(len(self.tag))
        self.parent.append(parent)
        self.tag.append(tag)
        self.path.append(_path(self.path[parent], step))
        self.named.append(0 if named == _HEADER and self.main[parent] else named)
        self.main.append(article or self.main[parent])
        return len(self.tag) - 1

    def _around(self, places: list[int]) -> set[int]:
        """These elements and all that hold them."""
        found = {0}
        for k in places:
            while k not in found:
                found.add(k)
                k = self.parent[k]
        return found

    def furniture(self, chars: list[int]) -> list[bool]:
        """Whether its name cuts each element, given the characters of text right in each."""
        n, whole, plain = len(self.tag), list(chars), [False] * len(chars)
        for k in range(1, n):
            plain[k] = plain[self.parent[k]] or self.named[k] == _PLAIN
        rest = [0 if p else c for p, c in zip(plain, chars, strict=True)]  # text that no plain name claims
        for k in range(n - 1, 0, -1):
            whole[self.parent[k]] += whole[k]
            rest[self.parent[k]] += rest[k]
        # The article is the longest one; inside plain furniture it may be a teaser, unless the page has little else.
        articles = [k for k in self.articles if self.tag[k] == "article" and (not plain[k] or whole[k] >= rest[0])]
        holds = self._around([k for k in self.articles if self.tag[k] == "main"]
                             + sorted(articles, key=lambda k: (plain[k], -whole[k]))[:1])
        headed = self._around([k for k in range(n) if self.tag[k] == "h1"])
        return [self.named[k] > 0 and k not in holds
                and (self.named[k] == _PLAIN or (k not in headed and 2 * rest[k] < rest[0])) for k in range(n)]


def _parsed(page: str) -> tuple[_Elements, list[tuple[int, str]]]:
    """The elements of a page, and each block with text as (element, text), in page order."""
    blocks: list[tuple[int, str]] = []
    elements, stack = _Elements(), [0]
    opened: Counter[str] = Counter()
    pieces: list[str] = []

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((stack[-1], text))
        pieces.clear()

    def close(tags: set[str], inside: frozenset[str] = frozenset()) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for k in range(len(stack) - 1, 0, -1):
            if elements.tag[stack[k]] in tags:
                opened.subtract(elements.tag[e] for e in stack[k:])
                del stack[k:]
                return
            if elements.tag[stack[k]] in inside:
                return

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag in ("br", "img"):
                pieces.append(" ")
            continue
        close_block()
        if found[2]:
            close({tag})
        elif tag not in _VOID:
            if tag in _ENDS:
                close(_ENDS[tag], frozenset(("ul", "ol", "dl", "table", "select")))
            elif elements.tag[stack[-1]] == "p":  # a block ends an open paragraph
                opened["p"] -= 1
                stack.pop()
            stack.append(elements.open(stack[-1], tag, found[4]))
            opened[tag] += 1
    pieces.append(page[at:])
    close_block()
    return elements, blocks


def _kept(elements: _Elements, blocks: list[tuple[int, str]], cut: frozenset[int] = frozenset()) -> list[bool]:
    """Whether each element lies outside of furniture and of the paths in ``cut``."""
    chars = [0] * len(elements.tag)
    for k, text in blocks:
        chars[k] += len(text)
    kept = [True] * len(chars)
    for k, furniture in enumerate(elements.furniture(chars)):
        kept[k] = kept[elements.parent[k]] and not furniture and elements.path[k] not in cut
    return kept


def main_text(page: str, cut: frozenset[int] = frozenset()) -> str:
    """The kept blocks of the article, one per line.

    Article and main elements are the article if they hold at least half of
    the kept text; a headline before them belongs to it, with what stands
    between. Otherwise all kept text of the page is the article.
    """
    elements, found = _parsed(page)
    kept = _kept(elements, found, cut)
    blocks = [(elements.main[k], elements.tag[k] == "h1", text) for k, text in found if kept[k]]
    inside = sum(len(text) for main, _, text in blocks if main)
    if inside and 2 * inside >= sum(len(text) for *_, text in blocks):
        first = next(i for i, (main, *_) in enumerate(blocks) if main)
        own = any(main and head for main, head, _ in blocks)
        head = first if own else next((i for i, (_, head, _) in enumerate(blocks[:first]) if head), first)
        blocks = blocks[head:first] + [block for block in blocks if block[0]]
    return "\n".join(text for *_, text in blocks)


def host_of(url: Column) -> Column:
    """The host in lower case, or an empty string."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))


def _page_branches(page: str) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """(path, page, content, make_up, beside, most) of the page (path 0) and of its branches of undecided importance.

    Elements of one path are one branch. Checksums are added up from the
    leaves, each branch to its parent once, so deep pages cost no more than
    flat ones.
    """
    elements, blocks = _parsed(page)
    kept, whole = _kept(elements, blocks), 0
    place = {path: i for i, path in enumerate(dict.fromkeys(elements.path))}  # parents come first
    n = len(place)
    up, plain_text = [0] * n, [True] * n
    for k, path in enumerate(elements.path):
        up[place[path]], plain_text[place[path]] = place[elements.path[elements.parent[k]]], elements.tag[k] in _TEXT or not k
    content, make_up, chars = [0] * n, [0] * n, [0] * n
    # The two longest blocks right in each branch or in different branches below it, as (length, checksum, where).
    longest: list[list[tuple[int, int, int]]] = [[] for _ in range(n)]
    for k, text in blocks:
        mark = text.encode("utf-8", "replace")
        whole = zlib.crc32(mark, whole)
        if kept[k]:
            i = place[elements.path[k]]
            content[i] += zlib.crc32(mark, 1) * (1 + len(mark))
            make_up[i], chars[i] = make_up[i] + 1, chars[i] + len(text)
            longest[i] = sorted([*longest[i], (len(text), zlib.crc32(mark), -1)], reverse=True)[:2]
    paths = list(place)
    for i in range(n - 1, 0, -1):
        if chars[i]:
            content[up[i]] += content[i]
            make_up[up[i]] += zlib.crc32(b"%d %d" % (paths[i], make_up[i]))
            chars[up[i]] += chars[i]
            longest[up[i]] = sorted([*longest[up[i]], (*longest[i][0][:2], i)], reverse=True)[:2]
    yield 0, whole, whole, 0, 0, True
    beside = [(0, 0)] * n
    for i in range(1, n):
        beside[i] = max([beside[up[i]], *((length, mark) for length, mark, where in longest[up[i]] if where != i)])
        if chars[i] and not plain_text[i]:
            yield paths[i], whole, content[i] % (1 << 62), make_up[i] % (1 << 62), beside[i][1], 2 * chars[i] >= chars[0]


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and branch of undecided importance: checksums of the page, of the branch's text and of its make-up.

    ``beside`` is a checksum of the longest block outside the branch, ``most``
    whether the branch holds half of the page's text. The path of the whole
    page is 0.
    """
    for batch in batches:
        out = [(host, *branch) for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
               for branch in _page_branches(page or "")]
        columns = zip(*out, strict=True) if out else [()] * 7
        kinds = (pa.string(), *[pa.int64()] * 5, pa.bool_())
        yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)],
                                         ["host", "path", "page", "content", "make_up", "beside", "most"])


def site_style_tree(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, path, pages, importance, telling) of each branch that its markup doesn't settle, and of whole pages (path 0).

    ``pages`` counts different pages, so copies of a page weigh once.
    Importance is the larger entropy of the branch's text and of its make-up
    over these pages, from 0 (always alike) to 1 (always different). A branch
    is ``telling`` if it is less than half of each page and the longest text
    beside it varies: near copies of one page are alike in their article too.
    """
    seen = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html")).mapInArrow(
        _branches, "host string, path long, page long, content long, make_up long, beside long, most boolean").distinct()
    measured = None
    for part in ("content", "make_up"):
        counts = seen.groupBy("host", "path", part).agg(
            F.count(F.lit(1)).alias("n"), F.min("beside").alias("low"), F.max("beside").alias("high"), F.max("most").alias("most"))
        n = F.sum("n")
        bits = F.log(n) - F.sum(F.col("n") * F.log("n")) / n
        entropy = counts.groupBy("host", "path").agg(
            n.alias("pages"), F.when(n > 1, bits / F.log(n)).otherwise(1.0).alias(part),
            ((F.min("low") < F.max("high")) & ~F.max("most")).alias("telling"))
        measured = entropy if measured is None else measured.join(entropy.drop("pages", "telling"), ["host", "path"])
    return measured.select("host", "path", "pages", F.greatest("content", "make_up").alias("importance"), "telling")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` with ``text``, the main text of each, instead of the page source; null and empty pages have an empty one.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are lines in page order.
    """
    page, many = F.col("path") == 0, F.col("pages") >= least_pages
    alike = (F.col("importance") < least_importance) & (many | F.col("telling"))
    cut = (site_style_tree(pages, url_col, html_col).filter(page | alike)
           .groupBy(F.col("host").alias("_host"))
           .agg(F.max(F.when(page, F.col("pages"))).alias("all"),
                F.collect_list(F.when(~page, F.struct("path", "pages"))).alias("alike"))
           .select("_host", F.transform(F.filter("alike", lambda b: (b.pages >= least_pages) | (2 * b.pages >= F.col("all"))),
                                        lambda b: b.path).alias("_cut"))
           .filter(F.size("_cut") > 0)).persist()
    rest = [c for c in pages.columns if c not in (html_col, "text")]
    schema = extended(pages.select(*rest), "text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", frozenset(paths or ())) for page, paths in zip(
                batch.column(len(rest)).to_pylist(), batch.column(len(rest) + 1).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(rest)], pa.array(texts, pa.string())], names=schema.names)

    few = cut.agg(F.sum(F.size("_cut"))).first()[0] or 0
    cut = F.broadcast(cut) if few <= _BROADCAST_ROWS else cut
    return (pages.withColumn("_host", host_of(F.col(url_col))).join(cut, "_host", "left")
            .select(*rest, html_col, "_cut").mapInArrow(run, schema))
