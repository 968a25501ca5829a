"""Main text of web pages, cleaned with a style tree of each site.

Pages of one host are merged into a tree of style nodes: element paths with their classes.
A node whose content and layout hardly differ between the site's pages (low entropy) is a
template part, and its branch is removed from every page.  Elements that name themselves as
something other than the article -- navigation, adverts, forms -- lose their importance too,
unless they wrap the article or most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.llm.batches import cut, map_slices, text_column

TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)(?:>|$)", re.DOTALL)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements whose content is never shown as text of the page.
HIDDEN = {"script", "style", "template", "noscript", "iframe", "object", "svg", "math", "head", "title", "textarea", "select", "canvas", "audio", "video"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
APART = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "fieldset"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words in a class, id or role that name a page part outside the article.
OUTSIDE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus "
    "footer login masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup promo promoted related "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
MAIN = {"article", "main"}
# Pages' worth of doubt about a style node: so many are taken to differ in it by the share of
# the page's text that it holds.  Few pages thus condemn small parts only.
DOUBT = 2


def read_blocks(page: str) -> list[tuple[str, str]]:
    """(style path, text) of each shown block in page order.

    Only the article is read where the page marks one.  Markup may be broken: open
    elements end with their parent, stray end tags are ignored.
    """
    # Path, text, characters outside links, and the elements around it: those named as
    # something else than the article, and those that mark one.
    blocks: list[tuple[str, str, int, tuple[int, ...], tuple[int, ...]]] = []
    # Open elements: name, path, hidden, named and marking elements from the root down to here.
    stack: list[tuple[str, str, bool, tuple[int, ...], tuple[int, ...]]] = [("", "", False, (), ())]
    # Named elements around each element that marks an article.
    around: dict[int, tuple[int, ...]] = {}
    mains: list[int] = []
    pieces: list[str] = []
    at, end, opened, linked, link = 0, len(page), 0, 0, False

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            _, path, hidden, named, marking = stack[-1]
            if text and not hidden:
                blocks.append((path, text, max(0, len(text) - linked), named, marking))
            pieces.clear()
        linked = 0

    while at < end:
        tag = TAG.search(page, at)
        if tag is None:
            pieces.append(page[at:])
            break
        if tag.start() > at:
            pieces.append(page[at:tag.start()])
            linked += link * (tag.start() - at)
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name == "a":
            link = not tag[1] and "href" in tag[3].lower()
        if name in INLINE and not (name != "br" and OUTSIDE & _marks(tag[3])):
            if name == "br":
                pieces.append(" ")
            elif tag[1] and any(e[0] == name for e in stack):
                flush()
                _close(stack, name)
            continue
        flush()
        if tag[1]:
            _close(stack, name)
            continue
        if name in RAW:
            close = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = end if close is None else close.start()
        if name in VOID:
            continue
        last = stack[-1][0]
        if last in CLOSED_BY and (CLOSED_BY[last] is None or name in CLOSED_BY[last]):
            stack.pop()
        _, path, hidden, named, marking = stack[-1]
        marks = _marks(tag[3])
        opened += 1
        if name in MAIN:
            around[opened] = named
            marking = (*marking, opened)
            if name == "main":
                mains.append(opened)
        elif name in APART or (name == "header" and not marking) or (marks & OUTSIDE and name not in ("html", "body")):
            named = (*named, opened)
        style = ".".join([name, *sorted(m for m in marks if m.isalpha())])
        stack.append((name, f"{path}/{style}", hidden or name in HIDDEN, named, marking))
    flush()
    wrappers = _wrappers(blocks, around, mains)
    shown = [(path, text, marking) for path, text, _, named, marking in blocks if wrappers.issuperset(named)]
    marked = any(marking for _, _, marking in shown)
    return [(path, text) for path, text, marking in shown if marking or not marked]


def _wrappers(blocks: list, around: dict[int, tuple[int, ...]], mains: list[int]) -> set[int]:
    """Named elements that hold a main element, the longest article or most of the text.

    Text in links does not count, so a long menu is no wrapper.
    """
    sizes: dict[int, int] = defaultdict(int)
    for _, _, size, named, marking in blocks:
        for element in (*named, *marking):
            sizes[element] += size
    half = sum(size for _, _, size, _, _ in blocks) / 2
    longest = max((e for e in around if e not in mains), key=lambda e: sizes[e], default=None)
    found = {e for e in sizes if sizes[e] > half}
    return found.union(*(around[e] for e in mains), around.get(longest, ()))


def _marks(attributes: str) -> set[str]:
    if not attributes or "=" not in attributes:
        return set()
    return {w for m in MARKS.finditer(attributes) for w in re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", m[1] or m[2] or m[3] or "").lower()) if w}


def _close(stack: list, name: str) -> None:
    for k in range(len(stack) - 1, 0, -1):
        if stack[k][0] == name:
            del stack[k:]
            return


def style_nodes(blocks: list[tuple[str, str]]) -> dict[str, tuple[int, int, float]]:
    """Layout and content hashes of every style node above or at a block, and its share of the text."""
    texts, layouts = defaultdict(list), defaultdict(list)
    for path, text in blocks:
        parts = path.split("/")
        for depth in range(2, len(parts) + 1):
            node = "/".join(parts[:depth])
            texts[node].append(text)
            layouts[node].append("/".join(parts[depth:]))
    total = sum(len(text) for _, text in blocks)
    return {node: (_hash("\n".join(layouts[node])), _hash("\n".join(held)), sum(map(len, held)) / total) for node, held in texts.items()}


def _hash(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))
    return value - 2**64 if value >> 63 else value


def site_templates(pages: DataFrame, threshold: float) -> DataFrame:
    """``host`` and ``removed``: the style nodes of little importance on each site.

    A node's importance is the larger of its content and layout entropies over the site's
    different pages, scaled to 0..1 and smoothed for small counts: two pages are enough to
    tell a short notice, a part that holds much of the text takes more.  Identical pages
    count once.  Whole documents and articles, and main headings, are never template parts.
    """
    def make():
        def apply(hosts, texts):
            rows = []
            for host, text in zip(hosts, texts, strict=True):
                blocks = read_blocks(text)
                page = _hash("\n".join(t for _, t in blocks))
                for node, (layout, content, share) in style_nodes(blocks).items():
                    if node.rpartition("/")[2].split(".")[0] not in ("html", "body", "article", "main", "h1"):
                        rows.append((host, node, page, layout, content, share))
            return [list(c) for c in zip(*rows, strict=True)] or [[]] * 6

        return apply

    nodes = map_slices(pages.select("host", "html"), make, "host string, node string, page long, layout long, content long, share double").distinct()
    scores = None
    for kind in ("layout", "content"):
        counted = nodes.groupBy("host", "node", kind).agg(F.count("*").alias("count"), F.sum("share").alias("share"))
        spread = counted.groupBy("host", "node").agg(
            F.sum("count").alias("pages"), F.sum(F.col("count") * F.log("count")).alias("weight"), F.sum("share").alias("share")
        )
        entropy = (F.log("pages") - F.col("weight") / F.col("pages")) / F.log("pages")
        smoothed = (F.col("pages") * entropy + DOUBT * F.col("share") / F.col("pages")) / (F.col("pages") + DOUBT)
        part = spread.where("pages > 1").select("host", "node", smoothed.alias(kind))
        scores = part if scores is None else scores.join(part, ["host", "node"])
    low = scores.where(F.greatest("layout", "content") < threshold)
    return low.groupBy("host").agg(F.collect_set("node").alias("removed"))


def main_text(page: str, removed) -> str:
    """The page's blocks, joined by line ends, without the removed style branches."""
    blocks = read_blocks(page)
    if removed:
        gone = tuple(removed)
        blocks = [(p, t) for p, t in blocks if not any(p == g or p.startswith(g + "/") for g in gone)]
    return "\n".join(t for _, t in blocks)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  threshold: float = 0.2, broadcast_hosts: int = 50_000) -> DataFrame:
    """page_id, url, text and n_chars: the main text of every page.

    Character references are decoded, white space within a block becomes one space, blocks
    are joined by one line end.  Null pages are empty and give an empty text; pages without
    a host form one site; repeated rows give repeated results; other columns are not read.
    The list of site templates is broadcast up to ``broadcast_hosts`` sites and joined beyond.
    """
    host = F.lower(F.regexp_extract(F.coalesce(pages[url_col], F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(pages[id_col].alias("page_id"), pages[url_col].cast("string").alias("url"), host.alias("host"), text_column(pages, html_col).alias("html"))
    templates = cut(site_templates(rows, threshold))
    if templates.count() <= broadcast_hosts:
        templates = F.broadcast(templates)

    def apply(ids, urls, removed, texts):
        found = [main_text(t, r) for t, r in zip(texts, removed, strict=True)]
        return ids, urls, found, [len(t) for t in found]

    id_type = rows.schema["page_id"].dataType.simpleString()
    joined = rows.join(templates, "host", "left").select("page_id", "url", "removed", "html")
    return map_slices(joined, lambda: apply, f"page_id {id_type}, url string, text string, n_chars long")
