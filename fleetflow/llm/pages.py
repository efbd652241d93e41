"""Extract the main text of web pages by deducing the template that a host's pages share.

1. Every page is cut into tokens: its elements, named by their path from the root, and its
   blocks of text.  A token's occurrence vector says how often each page of the host has it.
   Vectors are kept as one hash per token, added up page by page, so a host of any size is a
   plain aggregate.
2. Tokens of a host with equal vectors form an equivalence class.  A class is valid if it has
   several tokens, is on most of the host's pages and nests: the element around each member
   belongs to a valid class too.  Valid classes make up the template.  Text among them is
   boilerplate; the rest fills the template's slots.
3. The main text is the page's article, with what it shares with other pages, or, where pages
   name none, what fills the slots of the innermost template element that holds most of the
   host's slot text.  Menus, headers, footers, sidebars, notices, adverts, forms and comments
   are left out by element or class name.

A null or empty page has an empty text.  A null address, or one without ``://``, belongs to
the host with the empty name.  Hosts with fewer than ``LEAST_PAGES`` pages have no template
text.  Equal pages do not make each other's articles boilerplate: a page whose whole text
would be template keeps it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetflow.llm.reputation import host_of
from fleetflow.llm.text import save, slices

LEAST_PAGES = 8
ON_PAGES = 0.8  # of a host's pages have the tokens of its template
MOST_TEXT = 0.6  # of a host's slot text is in its main element

_TOKEN = re.compile(r"""(?isx)
    <!--.*?(?:-->|\Z) | <[!?][^>]*> |
    <(?P<raw>script|style|noscript|template|svg|iframe|textarea|title|object|select|button|math)\b[^>]*> .*? (?:</(?P=raw)\s*>|\Z) |
    <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^'">]++|"[^"]*"|'[^']*')*+|[^>]*)>""")
_ATTRIBUTE = re.compile(r"""(?is)\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# elements that hold blocks, and elements that are blocks of text themselves
_HOLDERS = frozenset("""html body main article section div nav header footer aside form menu ul ol dl table thead tbody tfoot tr
figure details dialog fieldset center address hgroup search""".split())
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption blockquote pre figcaption summary legend hr title option".split())
_ASIDE = frozenset("nav footer aside form menu dialog search fieldset head".split())
# first or last words of class names and ids, and roles, that mark what is not the article
_MARKS = frozenset("""ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner nav navbar
navigation menu sidebar aside footer masthead breadcrumb breadcrumbs cookie cookies consent notice notices alert popup modal overlay
newsletter subscribe signup login search share sharing social related recommended recommendations trending comment comments
commentlist disqus reply replies respond reactions discussion pagination pager widget toolbar skip copyright disclaimer gdpr
complementary contentinfo dialog""".split())
_WRAPPERS = frozenset(("with", "has", "no", "without"))  # as in "with-sidebar", which names the element around both
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


def _hash(*parts) -> int:
    return xxhash.xxh64_intdigest("\0".join(map(str, parts)).encode(errors="surrogatepass")) - (1 << 63)


@dataclass
class Element:
    name: str
    token: int
    depth: int
    aside: bool = False
    main: bool = False
    header: bool = False
    around: tuple[int, ...] = ()


@dataclass
class Block:
    text: str
    element: Element
    aside: bool
    token: int = field(init=False)

    def __post_init__(self):
        self.token = _hash(self.element.token, self.text)


def _marked(attributes: dict[str, str]) -> bool:
    for name in (attributes.get("class", "") + " " + attributes.get("id", "") + " " + attributes.get("role", "")).lower().split():
        words = re.split(r"[-_]+", name)
        if (words[0] in _MARKS or words[-1] in _MARKS) and _WRAPPERS.isdisjoint(words):
            return True
    return "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", "")


def parse(page: str) -> tuple[list[Block], list[Element]]:
    """The blocks of text of a page in order, and all elements that can hold blocks."""
    root = Element("", _hash("root"), 0)
    stack, elements, blocks, held = [root], [root], [], []
    leaf, leaf_aside = "", False

    def close():
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            inside = stack[-1]
            blocks.append(Block(text, inside, inside.aside or leaf_aside or inside.header and not (inside.main and leaf in _HEADINGS)))

    at = 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            held.append(html.unescape(page[at:found.start()]))
        at = found.end()
        name = (found["name"] or "").lower()
        if name == "br":
            held.append(" ")
        if name not in _HOLDERS and name not in _BLOCKS:
            continue
        close()
        leaf, leaf_aside = "", False
        if found["end"]:
            if name in _HOLDERS:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k].name == name:
                        del stack[k:]
                        break
            continue
        attributes = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in _ATTRIBUTE.finditer(found["rest"])} if found["rest"] else {}
        if name in _BLOCKS:
            leaf, leaf_aside = name, _marked(attributes)
            continue
        above = stack[-1]
        kind = re.sub(r"\d+", "#", (attributes.get("class") or attributes.get("id") or "").lower())
        frame = name in ("html", "body")
        element = Element(
            name, _hash(above.token, name, kind), above.depth + 1, above.aside or name in _ASIDE or not frame and _marked(attributes),
            above.main or name in ("main", "article") or attributes.get("role", "").lower() in ("main", "article"),
            above.header or name == "header", (*above.around, above.token))
        stack.append(element)
        elements.append(element)
    held.append(html.unescape(page[at:]))
    close()
    return blocks, elements


def _tokens(page: str, key: int) -> list[tuple[int, int, int, int, int, bool]]:
    """Rows for the host's aggregate: token, element around it, hash of (page, count), depth, characters in slots, text."""
    blocks, elements = parse(page)
    counts = Counter(e.token for e in elements) + Counter(b.token for b in blocks)
    chars: Counter = Counter()
    for block in blocks:
        if not block.aside:
            for token in (*block.element.around, block.element.token):
                chars[token] += len(block.text)
    rows = {e.token: (e.around[-1] if e.around else e.token, e.depth, False) for e in elements}
    rows |= {b.token: (b.element.token, b.element.depth, True) for b in blocks}
    return [(token, around, _hash(key, counts[token]), depth, chars[token], text) for token, (around, depth, text) in rows.items()]


def templates(pages: DataFrame) -> DataFrame:
    """Per host of ``pages`` (``key``, ``host``, ``html``): ``main``, its main element, and ``texts``, its template's text tokens."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, "html"):
                rows = [(host, *row) for key, host, page in zip(*(part.column(i).to_pylist() for i in range(3))) for row in _tokens(page or "", key)]
                kinds = [pa.string(), *[pa.int64()] * 3, pa.int32(), pa.int64(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["host", "token", "around", "seen", "depth", "chars", "is_text"])

    seen = pages.mapInArrow(run, "host string, token long, around long, seen long, depth int, chars long, is_text boolean")
    tokens = save(seen.groupBy("host", "token").agg(
        F.bit_xor("seen").alias("vector"), F.count(F.lit(1)).alias("pages"), F.min("around").alias("around"), F.min("depth").alias("depth"),
        F.sum("chars").alias("chars"), F.max("is_text").alias("is_text")).where(F.col("pages") > 1), "tokens")
    hosts = tokens.where(F.col("depth") == 0).where(~F.col("is_text")).select("host", F.col("pages").alias("all"), F.col("chars").alias("total"))
    common = tokens.join(hosts, "host").where(F.col("pages") >= ON_PAGES * F.col("all"))
    classes = (common.groupBy("host", "vector").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    valid = save(common.join(classes, ["host", "vector"]), "classes")
    elements = valid.where(~F.col("is_text"))
    nested = valid.where("is_text").where(F.col("all") >= LEAST_PAGES).join(
        elements.select("host", F.col("token").alias("around")), ["host", "around"], "left_semi")
    main = (elements.where(F.col("chars") >= MOST_TEXT * F.col("total")).groupBy("host").agg(F.max_by("token", "depth").alias("main")))
    texts = nested.groupBy("host").agg(F.collect_set("token").alias("texts"))
    return save(main.join(texts, "host", "full"), "templates")


def main_text(page: str | None, main: int | None = None, texts=()) -> str:
    """A page's article: its blocks in order, one per line; without template text if the page doesn't name its article."""
    blocks, elements = parse(page or "")
    kept = [b for b in blocks if not b.aside]
    if any(e.main and not e.aside for e in elements):
        return "\n".join(b.text for b in kept if b.element.main)
    if any(e.token == main for e in elements):
        kept = [b for b in kept if main in (*b.element.around, b.element.token)]
    known = set(texts or ())
    slots = [b for b in kept if b.token not in known]
    return "\n".join(b.text for b in slots or kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    held = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    known = templates(held.select(F.xxhash64("page_id", "url", "html").alias("key"), "host", "html"))
    # the templates are measured when written: few are sent to every task, many are joined by host, large hosts split over tasks
    joined = held.join(known, "host", "left").select("page_id", "url", "html", "main", "texts")

    def run(batches):
        for batch in batches:
            for part in slices(batch, "html"):
                out = [main_text(*row) for row in zip(*(part.column(i).to_pylist() for i in (2, 3, 4)))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(out, pa.string()), pa.array([len(t) for t in out], pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return joined.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
