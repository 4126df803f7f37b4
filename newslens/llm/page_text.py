"""Main text of web pages, by wrappers inferred from each host's own pages.

Pages of one host come from few templates.  A template is inferred as a regular
expression without unions: fixed blocks in order, and between them slots for text, which
may be optional or repeated.  It starts as one page, all of it fixed.  Each further page is
aligned with it, and wherever the two differ, what stood there becomes part of a slot.  A
block is known by its text and its element path.  Elements are alike if they share their
tag and those classes that are common on the host; ids and other classes may differ from
page to page.  So a wrapper is never longer than the shortest page.

The article is what a page has in its article element.  A page without one has its text in
the slots: neither page furniture (menus, adverts, comments and the like) nor fixed blocks
count.  Wrappers are inferred in every task from the pages it reads and merged host by host,
so all pages count and no host is gathered.  Work grows with a page's length, not with its
square, however deeply its elements are nested.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.session import stored


TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<(?=[a-zA-Z/!])[^>]*\Z|([^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# The same for classes only, as Spark reads it.
CLASSES = r"""(?i)(?<![\w-])class\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)"""
# Elements whose content is not text of the page.
HIDDEN = {"script", "style", "noscript", "template", "svg", "math", "head", "title", "textarea", "select", "iframe",
          "object", "canvas", "audio", "video"}
RAW = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements within a block; all others start a new one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements that end an open element of the same set.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
# Words in class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|aside|footer|cookies?|"
    r"consent|notice|notification|alert|popup|modal|overlay|comments?|respond|replies|disqus|share|sharing|social|related|"
    r"recommended|newsletter|subscribe|signup|login|search|pagination|pager|toolbar|widget|masthead|site-header|page-header|"
    r"complementary|contentinfo)(?:$|[\s_-])", re.I)
MAIN = re.compile(r"(?:^|[\s_-])(?:main|article|article-body|post-content|entry-content|article-content)(?:$|\s)", re.I)
# A block on every page is only taken for a part of the template if there are so many different pages.
DIFFERENT_PAGES = 5


def element_label(tag: str, attributes: str, common: set[str]) -> tuple[str, bool, bool]:
    """(the tag with those classes that are in ``common``, whether class, id or role tell of
    page furniture, whether they tell of the main text)."""
    found = [(name.lower(), a or b or c) for name, a, b, c in ATTRIBUTE.findall(attributes)] if attributes else []
    if not found:
        return tag, False, False
    names = " ".join(value for _, value in found)
    classes = {c for name, value in found if name == "class" for c in value.split()} & common
    return " ".join([tag, *sorted(classes)]), bool(FURNITURE.search(names)), bool(MAIN.search(names))


def digest(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\n".join(map(str, parts))) >> 1


def blocks(page: str, common: set[str]) -> list[tuple[int, bool, str]]:
    """(key, inside, text) of each block of text in page order, without page furniture.

    ``key`` is a hash of the text, the path of ``element_label`` from the outermost element,
    and how often both came before.  ``inside`` tells blocks of the article element."""
    out: list[tuple[int, bool, str]] = []
    # Tag, hash of the path, whether its text is left out, whether it belongs to the article.
    path: list[tuple[str, int, bool, bool]] = []
    opened: Counter[str] = Counter()
    seen: Counter[int] = Counter()
    held: list[str] = []

    def flush() -> None:
        _, place, dropped, inside = path[-1] if path else ("", 0, False, False)
        text = "" if dropped else " ".join("".join(held).split())
        if text:
            key = digest(place, text)
            seen[key] += 1
            out.append((key if seen[key] == 1 else digest(key, seen[key]), inside, text))
        held.clear()

    def close(depth: int) -> None:
        opened.subtract(x[0] for x in path[depth:])
        del path[depth:]

    at, length = 0, len(page)
    while at < length:
        m = TOKEN.match(page, at)
        if m is None:
            break
        at = m.end()
        end, tag, attributes, text = m[1], m[2], m[3], m[4]
        if text is not None:
            held.append(html.unescape(text))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        if tag in VOID:
            held.append(" ")
            if tag == "hr":
                flush()
            continue
        flush()
        if end:
            if opened[tag] > 0:
                close(next(k for k in range(len(path) - 1, -1, -1) if path[k][0] == tag))
            continue
        if tag in RAW:
            stop = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(page, at)
            at = stop.end() if stop else length
            continue
        if tag == "body":
            close(0)
        closes = CLOSES.get(tag, {"p"})
        while path and path[-1][0] in closes:
            close(len(path) - 1)
        label, furniture, main = element_label(tag, attributes, common)
        _, place, dropped, inside = path[-1] if path else ("", 0, False, False)
        dropped = (dropped or tag in HIDDEN or tag in FURNITURE_TAGS or (tag == "header" and not inside)
                   or (furniture and tag not in ("body", "html", "article", "main")))
        path.append((tag, digest(place, label), dropped, inside or main or tag in ("article", "main")))
        opened[tag] += 1
    flush()
    return out


# A wrapper: hashes of different pages it was inferred from (the least DIFFERENT_PAGES), the
# keys of its fixed blocks in order, and the least and the most blocks that pages have in each
# slot.  There is a slot before every fixed block and one after the last.  A slot is optional if
# its least is 0, and repeated if its most is over 1.
Wrapper = tuple[list[int], list[int], list[int], list[int]]
WRAPPER = "host string, pages array<long>, fixed array<long>, least array<long>, most array<long>"


def page_wrapper(page: str, common: set[str]) -> Wrapper | None:
    """The wrapper of a single page; one without text has none."""
    fixed = [key for key, _, _ in blocks(page, common)]
    empty = [0] * (len(fixed) + 1)
    return ([digest(page)], fixed, empty, empty) if fixed else None


def in_common_order(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places in ``a`` and ``b`` of the longest sequence of keys that both have in order.
    No key is repeated within a list, so this is a longest increasing sequence of places."""
    place = {key: i for i, key in enumerate(a)}
    pairs = [(place[key], j) for j, key in enumerate(b) if key in place]
    lowest: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (i, _) in enumerate(pairs):
        n = bisect_left(lowest, i)
        before.append(last[n - 1] if n else -1)
        lowest[n:n + 1], last[n:n + 1] = [i], [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def widened(slots: list[int], kept: list[int]) -> list[int]:
    """Blocks per slot once only the fixed blocks at ``kept`` stay fixed."""
    ends = [-1, *kept, len(slots) - 1]
    return [sum(slots[i + 1:j + 1]) + j - i - 1 for i, j in zip(ends, ends[1:])]


def aligned(a: Wrapper | None, b: Wrapper | None) -> Wrapper | None:
    """The most specific wrapper found for the pages of both ``a`` and ``b``."""
    if a is None or b is None:
        return a or b
    pairs = in_common_order(a[1], b[1])
    of_a, of_b = [i for i, _ in pairs], [j for _, j in pairs]
    return (sorted({*a[0], *b[0]})[:DIFFERENT_PAGES], [a[1][i] for i in of_a],
            list(map(min, widened(a[2], of_a), widened(b[2], of_b))),
            list(map(max, widened(a[3], of_a), widened(b[3], of_b))))


def main_text(page: str, common: set[str], fixed: set[int]) -> str:
    """The page's blocks in its article element, or else those in the wrapper's slots, or
    else all: a page may be equal to its template."""
    found = blocks(page, common)
    choices = ([t for _, inside, t in found if inside], [t for key, _, t in found if key not in fixed],
               [t for _, _, t in found])
    return "\n\n".join(next(filter(None, choices), []))


def common_classes(pages: DataFrame, one_in: int = 10) -> DataFrame:
    """(host, common) for every host: the classes on at least two of its pages and one page
    ``one_in``."""
    found = F.translate(F.array_join(F.regexp_extract_all("html", F.lit(CLASSES), F.lit(1)), " "), "\"'", "")
    # The empty name counts the pages.
    names = F.array_union(F.array(F.lit("")), F.split(found, r"\s+"))
    counts = stored(pages.select("host", F.explode(names).alias("name")).groupBy("host", "name").agg(
        F.count(F.lit(1)).alias("n")), "page-classes")
    hosts = counts.where("name = ''").select("host", F.col("n").alias("pages"))
    common = counts.where("name != '' and n > 1").join(hosts, "host").where(F.col("n") * one_in >= F.col("pages")).groupBy(
        "host").agg(F.collect_list("name").alias("common"))
    return hosts.join(common, "host", "left").select("host", F.coalesce("common", F.array().cast("array<string>")).alias("common"))


def wrapper_rows(wrappers: dict[str, Wrapper]) -> pa.Table:
    lists = [pa.array([w[k] for w in wrappers.values()], pa.list_(pa.int64())) for k in range(4)]
    return pa.table([pa.array(wrappers, pa.string()), *lists], ["host", "pages", "fixed", "least", "most"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, common, pages, fixed, least, most): each host's ``Wrapper``, null if its pages
    have no text, and the classes common on the host.  ``pages`` has (host, html)."""
    common = stored(common_classes(pages), "common-classes")

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Wrapper] = {}
        for batch in batches:
            for host, page, classes in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                found = aligned(wrappers.get(host), page_wrapper(page.as_py(), set(classes.as_py())))
                if found:
                    wrappers[host] = found
        yield from wrapper_rows(wrappers).to_batches()

    def merge(table: pa.Table) -> pa.Table:
        whole = None
        for one in sorted(zip(*(table[c].to_pylist() for c in ("pages", "fixed", "least", "most")))):
            whole = aligned(whole, one)
        return wrapper_rows({table["host"][0].as_py(): whole})

    parts = pages.join(common, "host").select("host", "html", "common").mapInArrow(local, WRAPPER).withColumn(
        "part", F.spark_partition_id() % 64)
    # Two steps, so that no task merges the wrappers of all partitions at once.
    whole = parts.groupBy("host", "part").applyInArrow(lambda t: merge(t), WRAPPER).groupBy("host").applyInArrow(
        lambda t: merge(t), WRAPPER)
    return common.join(whole, "host", "left")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every row of ``pages``
    (page_id, url, html).

    Blocks are separated by an empty line; white space within one is a single space.
    Null and empty html give an empty text, and pages without a host share one wrapper.
    Repeated rows get equal texts; an empty table gives an empty result."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    slim = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    template = F.when(F.size("pages") >= DIFFERENT_PAGES, F.col("fixed"))
    wrappers = stored(infer_wrappers(slim).select(
        "host", "common", F.coalesce(template, F.array().cast("array<long>")).alias("fixed")), "page-wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), *(set(c.as_py()) for c in chosen)) for h, *chosen in zip(*batch.columns[2:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(
                map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    id_type = slim.schema["page_id"].dataType.simpleString()
    return slim.join(wrappers, "host").select("page_id", "url", "html", "common", "fixed").mapInArrow(
        run, f"page_id {id_type}, url string, text string, n_chars long")
