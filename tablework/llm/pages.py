"""Main text of web pages, without the parts that a site repeats on its pages.

Each page is parsed into elements, and every structural element gets a hash of what it
holds.  Spark counts the hashes per host.  An element whose content recurs beside
many different articles of its host belongs to the site's template and is deleted,
as are elements that say themselves that they are no part of the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.storage import written
from tablework.sources.tables import read_table

LEAST_PAGES = 5
LEAST_SHARE = 0.01

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|</[^a-zA-Z][^>]*>
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements by their part in a page, after the HTML standard.
RAW = {"script", "style", "title", "textarea", "xmp", "iframe", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
STRUCTURE = {"aside", "details", "dialog", "div", "dl", "fieldset", "figure", "footer", "form", "header", "menu", "nav",
             "ol", "search", "section", "table", "ul"}
PROSE = {"address", "blockquote", "center", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "hgroup",
         "legend", "li", "p", "pre", "summary", "tbody", "td", "tfoot", "th", "thead", "tr"}
ARTICLE = {"article", "main"}
BLOCK = STRUCTURE | PROSE | ARTICLE | {"body", "br", "head", "hr", "html", "option"}
APART = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "noscript", "object", "search", "select",
         "svg", "template"}
# Words in class, id or role that name a part of the page outside the article, if the name holds no other words than these and the plain ones.
APART_WORDS = set("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer form menu nav navbar navigation newsletter notice
    notices notification popup promo promotion related replies responses search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split())
PLAIN_WORDS = set("area bar block body bottom box container content global inner item items left links list main outer page panel right section site top "
                  "wrap wrapper".split())
# Stands between blocks; two blanks, to tell it from a text.
EDGE = "  "
# Open elements of the second set end where the first one starts.
_CLOSES = {**dict.fromkeys(BLOCK - {"br", "body", "html", "head", "option"}, {"p"}), "li": {"li", "p"}, "dd": {"dd", "dt", "p"},
           "dt": {"dd", "dt", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}}


def names_part_apart(attributes: str) -> bool:
    """Whether a class, id or role is a name like ``comments`` or ``site-footer``, but not ``with-sidebar`` or ``market-share``."""
    for value in _ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").split():
            words = set(re.sub("([a-z])([A-Z])", r"\1 \2", name).lower().replace("-", " ").replace("_", " ").split())
            if words & APART_WORDS and words <= APART_WORDS | PLAIN_WORDS:
                return True
    return False


class Page:
    """The elements of a page in order of their start, with the texts between them.

    ``parents``, ``tags``, ``apart`` and ``digests`` have an entry per element; the parent comes first.
    ``texts`` are ``(element, text)``; ``EDGE`` stands at each edge of a block.  ``named`` tells which elements only their name sets apart.
    """

    def __init__(self, source: str | None):
        self.parents, self.tags, self.apart, self.named, self.digests = [-1], [""], [False], [False], [None]
        self.texts: list[tuple[int, str]] = []
        self._open, self._inside, self._where = [0], [[]], {}
        self._read(source or "")
        while self._open:
            self._close()
        self._keep_wrappers()

    def _keep_wrappers(self) -> None:
        """A form or an element with a telling name is no part apart if it holds the page's article, or without one most of its text."""
        size, holds, inside = [0] * len(self.tags), [False] * len(self.tags), [False] * len(self.tags)
        for number, text in self.texts:
            size[number] += len(text.strip())
        article = [tag in ARTICLE and not named for tag, named in zip(self.tags, self.named)]
        if not any(article):
            article = [tag in ARTICLE for tag in self.tags]
            self.named = [named and not own for named, own in zip(self.named, article)]
        for number in range(1, len(self.tags)):
            inside[number] = inside[self.parents[number]] or article[self.parents[number]]
        for number in range(len(self.tags) - 1, 0, -1):
            size[self.parents[number]] += size[number]
            holds[self.parents[number]] |= holds[number] or article[number]
        for number in range(1, len(self.tags)):
            wraps = not inside[number] and (holds[number] if any(article) else 2 * size[number] > size[0])
            self.apart[number] |= self.named[number]
            if wraps and (self.named[number] and self.tags[number] not in APART or self.tags[number] == "form"):
                self.apart[number] = False

    def _read(self, source: str) -> None:
        at = 0
        while found := _TAG.search(source, at):
            self._text(source[at:found.start()])
            at, name = found.end(), (found[2] or "").lower()
            if found[1]:
                self._end(name)
            elif name in RAW:
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(source, at)
                at = end.start() if end else len(source)
            elif name:
                self._start(name, found[3])
        rest = source[at:]
        cut = re.search(r"<[/a-zA-Z!?]", rest)
        self._text(rest[:cut.start()] if cut else rest)

    def _text(self, text: str) -> None:
        if text:
            text = html.unescape(text)
            self.texts.append((self._open[-1], text))
            if not text.isspace():
                self._inside[-1].append(text.strip())

    def _edge(self, name: str) -> None:
        if name in BLOCK:
            self.texts.append((self._open[-1], EDGE))

    def _start(self, name: str, rest: str) -> None:
        ends = _CLOSES.get(name, ())
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in ends:
                while len(self._open) > depth:
                    self._close()
            elif tag in BLOCK:
                break
        self._edge(name)
        if name in VOID:
            return
        number = len(self.tags)
        self.parents.append(self._open[-1])
        self.tags.append(name)
        self.apart.append(name in APART)
        self.named.append(name in BLOCK and name not in {"body", "html"} and "=" in rest and names_part_apart(rest))
        self.digests.append(None)
        self._open.append(number)
        self._inside.append([])
        self._where[name] = self._where.get(name, 0) + 1

    def _end(self, name: str) -> None:
        if self._where.get(name):
            while self.tags[self._open[-1]] != name:
                self._close()
            self._close()

    def _close(self) -> None:
        number, inside = self._open.pop(), self._inside.pop()
        name = self.tags[number]
        digest = xxhash.xxh3_64_intdigest("\0".join([name, *inside]).encode("utf-8", "surrogatepass")) - (1 << 63)
        self.digests[number] = digest
        if self._open:
            self._inside[-1].append(f"<{digest}>")
            self._where[name] -= 1
            self._edge(name)

    def structure(self) -> set[int]:
        """Hashes of the structural elements that hold no article."""
        holds = [tag in ARTICLE for tag in self.tags]
        for number in range(len(holds) - 1, 0, -1):
            holds[self.parents[number]] |= holds[number]
        return {d for d, tag, article in zip(self.digests, self.tags, holds) if tag in STRUCTURE and not article}

    def _kept(self, template: set[int]) -> list[bool]:
        """For each element whether its own text belongs to the article, without the elements ``template`` and those set apart."""
        kept, inside = [True], [False]
        for number in range(1, len(self.tags)):
            parent, tag = self.parents[number], self.tags[number]
            page_header = tag == "header" and not inside[parent]
            kept.append(kept[parent] and not (self.apart[number] or page_header or number in template))
            inside.append(inside[parent] or kept[number] and tag in ARTICLE)
        return [k and i for k, i in zip(kept, inside)] if any(inside) else kept

    def _main(self, kept: list[bool]) -> list[int]:
        """The elements that hold more than half of the kept text, from the outermost to the innermost."""
        size = [0] * len(kept)
        for number, text in self.texts:
            if kept[number]:
                size[number] += len(text.strip())
        for number in range(len(size) - 1, 0, -1):
            size[self.parents[number]] += size[number]
        return [number for number, own in enumerate(size) if 2 * own > size[0]]

    def main_text(self) -> str:
        """The text of the innermost element that holds most of the article; the same on pages that differ around it."""
        kept = self._kept(set())
        main = self._main(kept)
        within = [not main or main[-1] == 0]
        for number in range(1, len(kept)):
            within.append(within[self.parents[number]] or number == main[-1])
        return self._joined([k and w for k, w in zip(kept, within)])

    def article(self, repeated: set[int]) -> str:
        """The text without ``repeated`` elements and those set apart; of the article only, if the page marks one.

        A repeated element that holds most of the article stays with all that is in it, which recurs with it.
        """
        template = {n for n, (tag, digest) in enumerate(zip(self.tags, self.digests)) if tag in STRUCTURE and digest in repeated}
        kept = self._kept(set())
        if template:
            stays = template.intersection(self._main(kept))
            for number in range(min(stays, default=len(kept)), len(kept)):
                if self.parents[number] in stays:
                    stays.add(number)
            kept = self._kept(template - stays)
        return self._joined(kept)

    def _joined(self, kept: list[bool]) -> str:
        """The texts of the kept elements.  Blocks stay apart, also where what parts them is left out."""
        return " ".join("".join(text for number, text in self.texts if kept[number] or text == EDGE).split())


def host(url):
    """Column: the host of a URL in lower case, without port; null if there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def extract_articles(pages: DataFrame, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``.

    The text has its character references decoded and every run of white space, also between blocks, made
    one space.  An element is deleted as part of the template if it stands on pages with at least ``least_pages``
    different articles of one host, and with ``LEAST_SHARE`` of all its articles, so that lists and tables that recur
    by chance on a large host stay.  An element that holds most of a page's article always stays.  Paragraphs and
    headings are only deleted with an element of the template.
    Null and empty pages have an empty text; pages without a host count as one host's.  Repeated rows
    and repeated ids stay, and other columns are left out.
    """
    pages = pages.select("page_id", "url", "html").withColumn("page", F.xxhash64("url", "html"))

    def structure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for h, p, s in zip(batch["host"], batch["page"], batch["html"]):
                page = Page(s)
                content = xxhash.xxh3_64_intdigest(page.main_text().encode("utf-8", "surrogatepass")) - (1 << 63)
                found += [(h, p, content, d) for d in [None, *page.structure()]]  # None counts the host's articles
            yield pd.DataFrame({name: pd.Series([row[k] for row in found], dtype=object if name in ("host", "element") else "int64")
                                for k, name in enumerate(["host", "page", "content", "element"])})

    elements = written(
        pages.select(F.coalesce(host("url"), F.lit("")).alias("host"), "page", "html")
        .mapInPandas(structure, "host string, page long, content long, element long"), "page-elements")
    counts = elements.select("host", "element", "content").distinct().groupBy("host", "element").count()
    articles = counts.where("element is null").select("host", F.col("count").alias("articles"))
    template = (counts.where(F.col("element").isNotNull() & (F.col("count") >= least_pages)).join(articles, "host")
                .where(F.col("count") >= LEAST_SHARE * F.col("articles")).select("host", "element"))
    repeated = (elements.select("host", "element", "page").join(template, ["host", "element"])
                .groupBy("page").agg(F.collect_set("element").alias("repeated")))

    @F.pandas_udf("string")
    def article(sources: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([Page(s).article(set() if r is None else set(r)) for s, r in zip(sources, repeated)], dtype=object)

    return pages.join(repeated, "page", "left").select("page_id", "url", article("html", "repeated").alias("text"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, and its length."""
    return extract_articles(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
