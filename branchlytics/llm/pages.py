"""Extract the main text of web pages with a style tree per site.

The pages of one host are merged into a tree: each node is a path of elements
with their classes, and keeps how often each text stands there.  A node whose
texts recur from article to article has a low entropy and is decoration of the
site; one whose texts are always new is content.

The article of a page is the branch with most of its new text.  Recurring text
beside it is removed, within it only whole branches that recur: a subheading that
many articles share stays.  Names in the markup, such as a class ``sidebar``, only
lower the weight of a branch, so one that holds the article is never lost to them.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from branchlytics.llm.common import saved

LEAST_PAGES = 10  # below this, a site says too little about its nodes
LEAST_IMPORTANCE = 0.7
NAMED_WEIGHT = 0.1  # of text in a branch whose names say that it is no content
SMALL = 200  # characters of a single block that its name alone can remove
MOST = 0.8  # share of the new text that the article's branch holds

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "select", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr", "br", "td", "th"}
SPACED = {"br", "td", "th"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXTS = HEADINGS | {"p", "li", "dt", "dd", "tr", "pre", "blockquote", "caption", "figcaption", "address"}
LISTS = {"ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "figure"}
# Elements that are never part of an article, and words in classes, ids and roles that hint at it.
# A paragraph of an article or a part of a sentence goes only if it says that it is an advert.
APART = {"nav", "footer", "aside", "button", "dialog", "menu", "head"}
APART_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner", "cookie",
               "cookies", "consent", "notice", "notices", "alert", "newsletter", "subscribe", "subscription", "signup", "login",
               "sidebar", "side", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "pagination", "pager",
               "footer", "header", "masthead", "comment", "comments", "respond", "reply", "replies", "disqus", "discussion",
               "related", "recommended", "share", "sharing", "social", "popup", "modal", "overlay", "widget", "toolbar", "search",
               "contentinfo", "complementary", "form"}
ADVERT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored"}
LAYOUT = re.compile(r"(?<![\w-])(?:has|with|without|no)[-_][\w-]+")  # says what stands beside an element, not what it is
# An opening element that ends an open one of the same group, up to the next container.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
          "th": ({"td", "th"}, {"tr", "table"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "option": ({"option"}, {"select"})}


def parse(page: str) -> tuple[list[tuple], list[tuple[int, int, str]]]:
    """Elements of a page and its text blocks.

    An element is (parent, tag, path, apart, named, article): whether it is never part
    of an article, whether its own names hint at that, and the outermost article around
    it (0: none).  A block is (innermost element, element that it fills, text).
    """
    elements: list[tuple] = [(0, "", "", False, False, 0)]
    stack = [0]
    out: list[tuple[int, int, str]] = []
    words: list[str] = []
    at = hidden = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            out.append((stack[-1], next(s for s in reversed(stack) if elements[s][1] not in INLINE), text))

    while found := MARKUP.search(page, at):
        words.append(page[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag in SPACED:
            words.append(" ")
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]][1] == tag), 0)
            # an inline end tag doesn't close the block around it
            if depth and not (tag in INLINE and any(elements[s][1] not in INLINE for s in stack[depth + 1:])):
                if tag in INLINE and elements[stack[depth]][4]:
                    del words[hidden:]
                del stack[depth:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID or found[3].endswith("/") and tag not in INLINE:
            continue
        if tag in CLOSES:
            same, fence = CLOSES[tag]
            inner = len(stack) - next((i for i, s in enumerate(reversed(stack)) if elements[s][1] in fence), len(stack) - 1)
            del stack[next((i for i in range(inner, len(stack)) if elements[stack[i]][1] in same), len(stack)):]
        if tag not in INLINE:  # a new block ends an open paragraph and what is left open in it
            depth = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]][1] == "p"), 0)
            if depth and all(elements[s][1] in INLINE for s in stack[depth + 1:]):
                del stack[depth:]
        given = [m[1] for m in NAMES.finditer(found[3])] if found[3] else []
        names = sorted({w.lower() for g in given for w in re.findall(r"[A-Za-z]+", g)})
        _, _, path, apart, _, article = elements[stack[-1]]
        hints = ADVERT_NAMES if tag in INLINE or article and tag in TEXTS else APART_NAMES
        named = tag == "form" or tag not in ("html", "body", "main") and not hints.isdisjoint(names) and not hints.isdisjoint(
            w.lower() for g in given for w in re.findall(r"[A-Za-z]+", LAYOUT.sub("", g)))
        if named and tag in INLINE:
            hidden = len(words)  # dropped when the element ends, without breaking the block around it
        if not article and (tag in ("article", "main") or "main" in names):
            article = len(elements)
        elements.append((stack[-1], tag, path if tag in INLINE and not names else f"{path}/{'.'.join([tag, *names])}",
                         apart or tag in APART or tag == "header" and not article, named, article))
        stack.append(len(elements) - 1)
    words.append(page[at:])
    flush()
    return elements, [b for b in out if not elements[b[0]][3]]


def _named(elements: list[tuple]) -> list[int]:
    """For each element the innermost one around it, or itself, whose names hint at no content (0: none)."""
    mark = [0] * len(elements)
    for i in range(1, len(elements)):
        mark[i] = i if elements[i][4] else mark[elements[i][0]]
    return mark


def _sums(elements: list[tuple], found: list[tuple[int, int, str]], values: list[int]) -> list[int]:
    """For each element the sum of the values of all blocks in it."""
    total = [0] * len(elements)
    for (inner, _, _), value in zip(found, values):
        total[inner] += value
    for i in range(len(elements) - 1, 0, -1):
        total[elements[i][0]] += total[i]
    return total


def article(page: str, low: set[str]) -> list[str]:
    """Text blocks of a page's article; ``low`` has the paths whose text recurs on the site."""
    elements, found = parse(page)
    new = lambda blocks: [0 if elements[owner][2] in low else len(text) for _, owner, text in blocks]

    # a named branch stays if it holds most of the page's new text and little stands elsewhere
    mark = _named(elements)
    if any(mark[inner] for inner, _, _ in found):
        sizes = new(found)
        total, count = _sums(elements, found, sizes), _sums(elements, found, [1] * len(found))
        titles = _sums(elements, found, [elements[owner][1] == "h1" for _, owner, _ in found])
        direct = [0] * len(elements)
        for (inner, _, _), size in zip(found, sizes):
            direct[mark[inner]] += size
        plain, stays = direct[0], {0}
        for i in range(1, len(elements)):
            if (mark[i] == i and mark[elements[i][0]] in stays and 2 * total[i] > total[0] and (count[i] > 1 or total[i] > SMALL)
                    and total[i] * (1 if titles[i] else NAMED_WEIGHT) > plain):
                stays.add(i)
                plain += direct[i]
        found = [b for b in found if mark[b[0]] in stays]

    # what stands beside an article isn't part of it, unless the articles are mere teasers of other pages:
    # little text in several of them, or in one while the page's title stands elsewhere
    parts: dict[int, int] = {}
    titled = {elements[inner][5] for inner, owner, _ in found if elements[owner][1] == "h1"}
    for (inner, _, _), size in zip(found, new(found)):
        parts[elements[inner][5]] = parts.get(elements[inner][5], 0) + size
    beside = parts.pop(0, 0)
    if parts:
        teasers = beside > 2 * max(parts.values()) and (titled == {0} or len(parts) > 1 and not titled)
        found = [b for b in found if (elements[b[0]][5] == 0) == teasers]
    if not low:
        return [text for _, _, text in found]

    sizes = new(found)
    total = _sums(elements, found, sizes)
    other = _sums(elements, found, [elements[owner][1] not in HEADINGS for _, owner, _ in found])
    headed = {elements[owner][0] for (_, owner, _), size in zip(found, sizes)
              if elements[owner][1] in HEADINGS and (size or elements[owner][1] != "h1")}
    root = 0
    for i, (_, tag, *_, around) in enumerate(elements):
        if total[i] >= MOST * total[0] and tag not in TEXTS and tag not in LISTS and tag not in INLINE:
            root = i
            if i in headed or around == i > 0:
                break
    inside, gone = [False] * len(elements), [False] * len(elements)
    for i, (parent, tag, *_, around) in enumerate(elements):
        inside[i] = i == root or around > 0 or i > 0 and inside[parent]
        gone[i] = i > 0 and gone[parent] or not total[i] and other[i] > 0 and tag not in TEXTS and tag not in INLINE
    return [text for (inner, owner, text), size in zip(found, sizes) if size or inside[inner] and not gone[inner]]


def _nodes(batches):
    """For each node of each page, a fingerprint and the weight of all that the page has there."""
    for batch in batches:
        rows = []
        for row, page in enumerate(batch.column(1).to_pylist()):
            elements, found = parse(page)
            mark = _named(elements)
            texts: dict[str, list[str]] = {}
            weight: dict[str, float] = {}
            for inner, owner, text in found:
                path = elements[owner][2]
                texts.setdefault(path, []).append(text)
                weight[path] = weight.get(path, 0) + len(text) * (NAMED_WEIGHT if mark[inner] else 1)
            rows += [(row, path, int.from_bytes(blake2b("\n".join(t).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True),
                      weight[path]) for path, t in texts.items()]
        row, path, content, weight = zip(*rows) if rows else ((), (), (), ())
        taken = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(taken), batch.column(2).take(taken), pa.array(path, pa.string()),
                                          pa.array(content, pa.int64()), pa.array(weight, pa.float64())],
                                         names=["host", "page", "path", "content", "weight"])


def _extract(batches):
    for batch in batches:
        out = ["\n\n".join(article(page, set(low or ()))) for page, low in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, pa.string())], names=["id", "url", "text"])


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page: ``id_column``, ``url_column`` and ``text``.

    Blocks are joined by an empty line, with character references decoded and white
    space made single.  Null pages and pages without main text give an empty text;
    a page without markup is all text.  Pages without a host form one site; sites
    of fewer than ``LEAST_PAGES`` different articles are judged by markup alone.
    Repeated rows are extracted each; other columns are ignored.
    """
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                          F.lower(F.coalesce(F.regexp_extract(F.col(url_column).cast("string"), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1), F.lit(""))).alias("host"),
                          F.coalesce(F.col(html_column), F.lit("")).alias("html"))
    nodes = saved(source.select("host", "html", F.xxhash64("html").alias("page"))
                  .mapInArrow(_nodes, "host string, page long, path string, content long, weight double").distinct(), "page-nodes")
    # an article is known by the page's text at the node where the site has most different text; its copies count once
    variety = (nodes.groupBy("host", "path", "content").agg(F.max("weight").alias("weight"))
               .groupBy("host", "path").agg(F.sum("weight").alias("variety")))
    articles = (nodes.join(saved(variety, "node-variety"), ["host", "path"])
                .groupBy("host", "page").agg(F.max_by("content", F.struct("variety", "path")).alias("article")))
    counts = (nodes.join(articles, ["host", "page"]).groupBy("host", "path", "article").agg(F.min("content").alias("content"))
              .groupBy("host", "path", "content").agg(F.count("*").alias("n")))
    nodes = counts.groupBy("host", "path").agg(F.sum("n").alias("total"), F.sum(F.col("n") * F.log("n")).alias("weighted"))
    importance = 1 - F.col("weighted") / (F.col("total") * F.log("total"))  # entropy over its largest value
    low = (nodes.where((F.col("total") >= LEAST_PAGES) & (importance < LEAST_IMPORTANCE))
           .groupBy("host").agg(F.collect_list("path").alias("low")))
    kind = {f.name: f.dataType.simpleString() for f in source.schema}
    found = source.join(saved(low, "site-decoration"), "host", "left").select("id", "url", "html", "low")
    return (found.mapInArrow(_extract, f"id {kind['id']}, url {kind['url']}, text string")
            .withColumnsRenamed({"id": id_column, "url": url_column}))
