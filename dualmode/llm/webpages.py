"""Main text of web pages, with the template of each host deduced from its own pages.

Elements and text blocks of a page are its tokens. Tokens of one host that occur
equally often on the same pages form an equivalence class; occurrence vectors are
compared by an order-free hash, so that a host's pages are counted in any number
of tasks. A text in the class of an element around it comes with that element
wherever it stands: it belongs to the template, not to the page. What fills the
other slots is the page's own text, less the parts that HTML marks as something
other than the article.

The deduced template of a host holds the tokens found on at least half of its
pages, which are at most twice as many as a page has on average.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dualmode.llm.stored import stored

#: Fewer pages than this tell nothing about a host's template.
LEAST_PAGES = 8
#: Outside an article, a slot with at least this share of linked text is a menu.
LINKED = 0.8
#: The token that stands for the page itself.
PAGE = 0

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav noscript ol option p pre section "
    "select summary table tbody td template tfoot th thead tr ul".split()
)
#: Elements without content, and those that end where a like one starts.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
NO_NESTING = frozenset("dd dt li option p td th tr".split())
#: Elements that are never article text, whatever they hold.
APART = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe math menu nav noscript object select svg template video".split()
)
#: Elements that hold a whole page; their classes describe what else is on it.
WHOLE = frozenset(("html", "body", "main"))
#: Words in a class, id or role that set an element apart from the article.
APART_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo promotion related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split()
)

_TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>script|style|textarea|title)\b[^>]*(?:>.*?(?:</(?P=raw)\b[^>]*(?:>|\Z)|\Z)|\Z)"
    r"|[!?][^>]*(?:>|\Z)"
    r"|(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?>[^>\"']*(?:\"[^\"]*\"[^>\"']*|'[^']*'[^>\"']*)*)(?=>|\Z)|[^>]*)(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_NAMING = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _hash(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\x00".join(map(str, parts)).encode("utf-8", "surrogatepass")) >> 1 or 1


def _set_apart(names: list[str]) -> bool:
    """Whether class, id and role names mark something other than the article (``no-sidebar`` does not)."""
    for name in names:
        words = [w.lower() for w in _WORDS.findall(name)]
        if words and words[0] not in ("no", "has", "with", "without") and not APART_WORDS.isdisjoint(words):
            return True
    return False


class Element(NamedTuple):
    """An open element: its path as a token, and what it means for the text inside."""

    name: str
    path: int
    apart: bool
    region: str


@lru_cache(maxsize=1 << 14)
def _element(name: str, attributes: str, outer: Element) -> Element:
    """The element that a start tag opens inside ``outer``. Numbers in its names are left open."""
    named = [m[2] or m[3] or m[4] or "" for m in _NAMING.finditer(attributes)] if "=" in attributes else []
    names = " ".join(named).split()
    region, apart = outer.region, outer.apart or name in APART or name not in WHOLE and _set_apart(names)
    if name == "header" and not region:
        apart = True
    if name == "article" or name == "main" and not region:
        region = name
    path = _hash(outer.path, name, re.sub(r"\d+", "#", " ".join(names)))
    return Element(name, path, apart, region)


@dataclass
class Block:
    """A block of text in the element ``path``."""

    text: str
    path: int
    apart: bool
    region: str
    linked: int

    @property
    def token(self) -> int:
        return _hash(self.path, self.text)


@dataclass
class Page:
    """The tokens of one page: how often each element path occurs, the path around each, and the blocks of text in order."""

    elements: Counter[int] = field(default_factory=Counter)
    outer: dict[int, int] = field(default_factory=dict)
    blocks: list[Block] = field(default_factory=list)

    def around(self, block: Block) -> Iterator[int]:
        """The elements around a block, innermost first, and the page."""
        path = block.path
        while path != PAGE:
            yield path
            path = self.outer[path]
        yield PAGE


def read_page(html: str) -> Page:
    """Cut a page into blocks. Tags may be unclosed, misplaced or cut off; text inside scripts, styles and titles is none."""
    page, stack, opened, parts, linked, in_link, at = Page(), [Element("", PAGE, False, "")], Counter(), [], 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            page.blocks.append(Block(text, stack[-1].path, stack[-1].apart, stack[-1].region, linked))
        parts.clear()
        linked = 0

    def add_text(text: str) -> None:
        nonlocal linked
        if text and (not stack[-1].apart or stack[-1].name in BLOCKS):
            parts.append(text)
            linked += len(text) * in_link

    for tag in _TAG.finditer(html):
        add_text(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name == "a":
            in_link = not tag["end"]
        if tag["end"]:
            if opened[name]:
                if name in BLOCKS:
                    end_block()
                closed = None
                while closed != name:
                    closed = stack.pop().name
                    opened[closed] -= 1
            continue
        if name in BLOCKS:
            end_block()
            if stack[-1].name == "p" or stack[-1].name == name and name in NO_NESTING:
                opened[stack.pop().name] -= 1
        elif "=" not in tag["attributes"] and (stack[-1].name in BLOCKS or len(stack) == 1):
            continue
        element = _element(name, tag["attributes"], stack[-1])
        if name in BLOCKS:
            page.elements[element.path] += 1
            page.outer[element.path] = stack[-1].path
        elif not element.apart:
            continue
        if name not in EMPTY:
            page.outer[element.path] = stack[-1].path
            stack.append(element)
            opened[name] += 1
    add_text(html[at:])
    end_block()
    return page


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token: hash of the occurrence vector, pages, and for slots their characters and linked ones."""
    names = ["host", "token", "vector", "pages", "chars", "linked"]
    for batch in batches:
        seen: dict[tuple[int, int], list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for host, page_key, html in zip(batch["host"].to_pylist(), batch["page_key"].to_pylist(), batch["html"]):
            page = read_page(html.as_py())
            counts = page.elements + Counter(block.token for block in page.blocks)
            counts[PAGE] = 1
            for block in page.blocks:
                slot = seen[host, block.path]
                slot[2] += len(block.text)
                slot[3] += min(block.linked, len(block.text))
            for token, n in counts.items():
                row = seen[host, token]
                row[0] ^= _hash(page_key, n)
                row[1] += 1
        rows = [(*key, *values) for key, values in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 6)], names)


def host_of(url: str) -> F.Column:
    """A hash of the host that a URL names, in lower case; null without one."""
    host = F.regexp_extract(F.lower(F.col(url).cast("string")), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(host != "", F.xxhash64(host))


def host_templates(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``host, template``: each host's frequent tokens with their occurrence vectors, for hosts of enough pages.

    ``template`` is an array of ``token, vector, menu``; ``menu`` tells that a
    slot holds mostly links. Rare tokens are left out before a host's tokens are
    brought together. The result is written to the checkpoint folder, so that its
    size is known to those who join it.
    """
    known = pages.select(host_of(url).alias("host"), F.col(html).cast("string").alias("html")).where("host IS NOT NULL AND html IS NOT NULL")
    counted = (
        known.select("host", F.xxhash64("html").alias("page_key"), "html")
        .mapInArrow(_count_tokens, "host long, token long, vector long, pages long, chars long, linked long")
        .groupBy("host", "token")
        .agg(F.bit_xor("vector").alias("vector"), *(F.sum(c).alias(c) for c in ("pages", "chars", "linked")))
        .where(F.col("pages") >= LEAST_PAGES)
    )
    repeated = stored(counted, "page-tokens")
    # The token of the page itself has the number of pages of its host.
    hosts = repeated.where(F.col("token") == PAGE).select("host", F.col("pages").alias("all_pages"))
    menu = (F.col("chars") > 0) & (F.col("linked") >= LINKED * F.col("chars"))
    frequent = repeated.join(hosts, "host").where(F.col("pages") * 2 >= F.col("all_pages"))
    templates = frequent.groupBy("host").agg(F.collect_list(F.struct("token", "vector", menu.alias("menu"))).alias("template"))
    return stored(templates, "host-templates")


def main_text(html: str, vectors: dict[int, int], menus: frozenset[int] | set[int] = frozenset()) -> str:
    """The article of a page, one line for each block, under the template of its host."""
    page = read_page(html)
    blocks = [b for b in page.blocks if not b.apart]
    for region in ("article", "main"):
        if any(b.region == region for b in blocks):
            blocks = [b for b in blocks if b.region == region]
            break
    else:
        blocks = [b for b in blocks if b.path not in menus]
    own = [b for b in blocks if not vectors or b.token not in vectors or vectors[b.token] not in map(vectors.get, page.around(b))]
    return "\n".join(b.text for b in own or blocks)


def with_main_text(pages: DataFrame, html: str = "html", url: str = "url", text: str = "text") -> DataFrame:
    """``pages`` with the article of each in column ``text``, which replaces one of that name.

    Blocks stand in page order, one line each, with white space inside them
    turned into single blanks. A null or empty page, or one without an article,
    has an empty text. Pages without a host, and those of hosts with few pages,
    are judged by their own markup alone. If all of an article were template (a
    host that repeats one article), it is kept.
    """

    def extract(html: pa.Array, host: pa.Array, template: pa.Array) -> pa.Array:
        last, vectors, menus, texts = None, {}, set(), []
        for page, of, found in zip(html, host.to_pylist(), template):
            if of != last or of is None:
                last, known = of, found.as_py() or []
                vectors = {t["token"]: t["vector"] for t in known}
                menus = {t["token"] for t in known if t["menu"]}
            texts.append(main_text(page.as_py() or "", vectors, menus))
        return pa.array(texts, pa.string())

    extract.__annotations__ = {"html": pa.Array, "host": pa.Array, "template": pa.Array, "return": pa.Array}
    own = pages.select(F.struct("*").alias("page"), host_of(url).alias("host"))
    joined = own.join(host_templates(pages, html, url), "host", "left")
    article = F.arrow_udf(extract, "string")(F.col("page")[html].cast("string"), F.col("host"), F.col("template"))
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c != text]
    return joined.select(*kept, article.alias(text))
