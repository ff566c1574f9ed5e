"""Main text of web pages: site templates removed, then everything around the article.

An element subtree (its tags and its text) that recurs on many pages of one
site is part of the site's template.  Subtrees are hashed on the executors and
counted per site by Spark; the few that pass the limit go back to the pages.
Inside an ``article`` or ``main`` element, where quotations recur too, a subtree
must be on most of the site's different pages, and never goes if it holds most of the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.tables import stored

#: A subtree on at least so many pages, and on a larger share of its site's pages, belongs to the template.
MIN_PAGES, MAX_SHARE = 5, 0.05
#: The same for subtrees inside articles, counting equal pages once.
MIN_ARTICLES, MAX_ARTICLE_SHARE = 3, 0.5

# No pattern reads beyond the next "<" or quote without using up what it read, so broken pages take linear time.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements that never hold the article's text.
_AROUND = frozenset("aside button datalist dialog footer head header input label menu nav select".split())
#: These may also be wrapped around a whole page.
_FORMS = frozenset(["form", "fieldset"])
#: Words in class, id or role that mark what surrounds an article.
_AROUND_WORDS = (
    r"(?:ad|ads|advert|adverts|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|"
    r"disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|search|"
    r"share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)")
_AROUND_NAMES = re.compile(rf"(?:^|[\s_-]){_AROUND_WORDS}(?:$|[\s_-])", re.I)
#: A whole name is surer than a part of one: has-sidebar is often the page's own wrapper.
_WHOLE_NAMES = re.compile(rf"(?:^|\s){_AROUND_WORDS}(?:$|\s)", re.I)
#: Readers' comments are often articles themselves, but not the page's.
_COMMENTS = re.compile(r"(?:^|\s)(?:comments|replies|disqus)(?:$|\s)", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: An opening tag of these ends an open element of the same kind, as browsers read it.
_CLOSES = {"p": _BLOCKS, "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}),
           "tr": frozenset({"tr"}), "td": frozenset({"td", "th", "tr"}), "th": frozenset({"td", "th", "tr"}), "option": frozenset({"option"})}


class Element:
    """An element with its children in order: elements, or runs of text still with character references."""

    __slots__ = ("children", "hidden", "holds_article", "id", "name", "names", "size")

    def __init__(self, name: str, names: str = "", id: str = "", hidden: bool = False):
        self.name, self.names, self.id, self.hidden = name, names, id, hidden
        self.children, self.holds_article, self.size = [], False, 0


def parse(page: str) -> Element:
    """The page's element tree.  End tags without a start are ignored; open elements end with the page."""
    root = Element("")
    stack, at = [root], 0
    opened: Counter[str] = Counter()

    def close(depth: int) -> None:
        opened.subtract(e.name for e in stack[depth:])
        del stack[depth:]

    for match in _MARKUP.finditer(page):
        if match.start() > at:
            stack[-1].children.append(page[at:match.start()])
        at = match.end()
        name = match[3]
        if name is None:
            continue
        name = name.lower()
        if match[2]:
            # Formatting left open in a block ends with it; an end tag doesn't reach beyond the article.
            for depth in range(len(stack) - 1, 0, -1) if opened[name] else ():
                if stack[depth].name == name:
                    close(depth)
                    break
                if stack[depth].name in _BLOCKS and name not in _BLOCKS:
                    break
            continue
        if (name in _BLOCKS or name in _CLOSES) and any(opened[n] for n, ends in _CLOSES.items() if name in ends):
            for depth in range(len(stack) - 1, 0, -1):
                open_name = stack[depth].name
                if open_name in _CLOSES and name in _CLOSES[open_name]:
                    close(depth)
                    break
                if open_name in _BLOCKS:
                    break
        tag = match[4]
        named = [(kind.lower(), a or b or c) for kind, a, b, c in _NAMES.findall(tag)] if "=" in tag else []
        element = Element(name, " ".join(v for kind, v in named if kind != "id"), " ".join(v for kind, v in named if kind == "id"),
                          bool(tag and _HIDDEN.search(tag)))
        stack[-1].children.append(element)
        if name in ("article", "main"):
            for holder in reversed(stack):
                if holder.holds_article:
                    break
                holder.holds_article = True
        if name not in _VOID and not tag.endswith("/"):
            stack.append(element)
            opened[name] += 1
    if at < len(page):
        stack[-1].children.append(page[at:])
    return root


def _walk(root: Element) -> list[tuple[Element, bool]]:
    """Elements, parents first, each with whether it lies in an article or main element."""
    found, rest = [], [(root, False)]
    while rest:
        element, inside = rest.pop()
        found.append((element, inside))
        inside = inside or element.name in ("article", "main")
        rest += [(c, inside) for c in reversed(element.children) if isinstance(c, Element)]
    return found


def measured(root: Element) -> list[tuple[Element, bool]]:
    """The walk over the page, after which each element's ``size`` is the number of visible characters in it."""
    elements = _walk(root)
    for element, _ in reversed(elements):
        element.size = sum(len("".join(c.split())) if isinstance(c, str) else c.size for c in element.children)
    return elements


def subtree_hashes(elements: list[tuple[Element, bool]]) -> tuple[dict[int, int], dict[int, int]]:
    """Hashes of subtrees by the element's ``id()``: those outside articles, and those inside one.

    Subtrees without text, with an article, or with most of their article's text are left out.
    """
    hashes: dict[int, int] = {}
    found: tuple[dict[int, int], dict[int, int]] = {}, {}
    article = max((e.size for e, inside in elements if not inside and e.name in ("article", "main")), default=0)
    for element, inside in reversed(elements):
        if element.holds_article or element.name in ("article", "main", "html", "body", "") or not element.size:
            continue
        parts = [element.name]
        for child in element.children:
            if isinstance(child, str):
                parts.append(" ".join(child.split()))
            elif id(child) in hashes:
                parts.append(str(hashes[id(child)]))
        digest = blake2b("\x1f".join(parts).encode("utf-8", "replace"), digest_size=8).digest()
        hashes[id(element)] = int.from_bytes(digest, "little", signed=True)
        if not inside or 2 * element.size < article:
            found[inside][id(element)] = hashes[id(element)]
    return found


def _surrounds(element: Element, inside: bool, page_size: int) -> bool:
    """Whether tag or names tell that the element only surrounds an article; ``inside`` one, fewer names do."""
    if element.name in ("html", "body", "article", "main"):
        return False
    if element.holds_article:
        return bool(_COMMENTS.search(element.names) or _COMMENTS.search(element.id))
    if element.name in _AROUND and not (element.name == "header" and inside) or element.hidden:
        return True
    if inside:  # ids are often made from headings there, such as "search" or "navigation"
        return element.name in _FORMS or element.name not in _HEADINGS and bool(_WHOLE_NAMES.search(element.names))
    names = f"{element.names} {element.id}"
    return bool(_WHOLE_NAMES.search(names)) or (2 * element.size <= page_size and (element.name in _FORMS or bool(_AROUND_NAMES.search(names))))


def main_text(page: str, template: frozenset[int] | set[int] = frozenset(), repeated: frozenset[int] | set[int] = frozenset()) -> str:
    """Text blocks of the page's articles, or of its body where it has none, one per line.

    ``template`` and ``repeated`` are hashes of subtrees to leave out, outside and inside articles.
    """
    root = parse(page)
    elements = measured(root)
    around, within = subtree_hashes(elements) if template or repeated else ({}, {})
    dropped = {e for e, h in around.items() if h in template} | {e for e, h in within.items() if h in repeated}
    articles = any(e.name in ("article", "main") for e, _ in elements)
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(line).split())
        if text:
            blocks.append(text)
        line.clear()

    # An explicit stack, as broken pages nest deeply; None ends a block.
    rest: list[tuple[Element | str | None, bool]] = [(root, False)]
    while rest:
        node, inside = rest.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            if inside or not articles:
                line.append(html.unescape(node))
        elif id(node) in dropped or _surrounds(node, inside, root.size):
            continue
        else:
            inside = inside or node.name in ("article", "main")
            if node.name in _BLOCKS:
                end_block()
                rest.append((None, inside))
            elif node.name == "br":
                line.append(" ")
            rest += [(child, inside) for child in reversed(node.children)]
    end_block()
    return "\n".join(blocks)


def site_of(url):
    """Host of a URL column in lower case; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [subtree_hashes(measured(parse(page.as_py() or ""))) for page in batch.column(1)]
        lists = [pa.array([sorted(set(part[k].values())) for part in found], pa.list_(pa.int64())) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *lists, batch.column(2)], names=["site", "around", "inside", "page"])


def site_templates(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``site, template, repeated``: hashes of the subtrees that recur on many pages of the site, outside and inside articles."""
    found = stored(pages.select(site_of(F.col(url)).alias("site"), F.col(page).alias("page"), F.xxhash64(page).alias("digest"))
                   .mapInArrow(_subtrees, "site string, around array<long>, inside array<long>, page long"))

    def recurring(rows: DataFrame, column: str, least: int, share: float) -> DataFrame:
        totals = rows.groupBy("site").agg(F.count("*").alias("site_pages"))
        counts = (rows.select("site", F.explode(column).alias("subtree")).groupBy("site", "subtree").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least))
        return (counts.join(totals, "site").where(F.col("n") > share * F.col("site_pages"))
                .groupBy("site").agg(F.collect_list("subtree").alias(column)))

    around = recurring(found, "around", MIN_PAGES, MAX_SHARE)
    inside = recurring(found.dropDuplicates(["site", "page"]), "inside", MIN_ARTICLES, MAX_ARTICLE_SHARE)
    return around.join(inside, "site", "full").select("site", F.col("around").alias("template"), F.col("inside").alias("repeated"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "", set(template.as_py() or ()), set(repeated.as_py() or ()))
                 for page, template, repeated in zip(batch.column(2), batch.column(3), batch.column(4))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every page row.

    ``text`` has one line per text block, white space inside a block as one
    space, character references decoded; it is empty for null or empty pages
    and pages without an article's text.  Pages without a URL form one site.
    Repeated rows are returned as often as they come; other columns are left out.
    """
    templates = stored(site_templates(pages, url, page))
    plain = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("page"), site_of(F.col(url)).alias("site"))
    return (plain.join(templates, "site", "left").select("page_id", "url", "page", "template", "repeated")
            .mapInArrow(_texts, f"page_id {dict(plain.dtypes)['page_id']}, url string, text string, n_chars long"))
