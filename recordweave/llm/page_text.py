"""Main text of web pages, without what their site puts around every article.

A site builds its pages from a template, so menus, notices and footers recur as equal
subtrees of markup. Every element's subtree is hashed, Spark counts on how many
pages of a host each hash stands, and the subtrees found on most of them are deleted.
Pages that share a title count once, so copies of one article do not make a template
of it. Paragraphs and headings inside an ``article`` or ``main`` element are
never taken for template, since articles do quote the same passages.

A menu of a small site may recur too seldom. What the markup itself names as menu,
footer, advert, form or comments therefore goes in any case, and if a page has an
``article`` or ``main`` element, only the text inside it is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordweave.session import job_dir, materialize

LEAST_TITLES = 5
TEMPLATE_SHARE = 0.5

# Elements that hold no text of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text stands in line with the text around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup td th time tt u var".split()
)
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd tr figcaption".split())
# Elements that are never part of an article's text.
FURNITURE = frozenset(
    "audio aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in the class or id of an element that is not part of an article's text.
NAMES = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "recommended related replies share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
# What readers wrote may stand in articles of its own.
READERS = frozenset("comment comments disqus replies".split())
# An opening tag ends these elements if they are still open.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"tr", "tbody", "thead"}, "tfoot": {"tr", "tbody", "thead"}, "option": {"option"},
}
HOLDERS = frozenset("ul ol dl table select article main section div".split())


# One tag; a quoted value may hold ">". Without a match no tag ends before the end of the page.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_COMMENT_END = re.compile(r"--!?>")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe")}


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Text, opening tags and closing tags as ``kind, tag or text, attributes``, in time linear in the page.

    What an unfinished tag, comment or script at the end of the page holds is left out, as browsers do.
    """
    place, raw = 0, None
    while place < len(html):
        if raw:
            end = _RAW_END[raw].search(html, place)
            yield "text", html[place : end.start() if end else len(html)], ""
            if not end:
                return
            place, raw = end.start(), None
        start = html.find("<", place)
        if start != place:
            yield "text", html[place : start if start >= 0 else len(html)], ""
        if start < 0:
            return
        after = html[start + 1 : start + 3]
        if after[:1].isascii() and after[:1].isalpha() or after[:1] == "/" and after[1:].isascii() and after[1:].isalpha():
            found = _TAG.match(html, start)
            if not found:
                return
            tag, place = found[2].lower(), found.end()
            yield "close" if found[1] else "open", tag, found[3]
            raw = tag if tag in _RAW_END and not found[1] else None
        elif html.startswith("<!--", start):
            end = _COMMENT_END.search(html, start + 2)
            if not end:
                return
            place = end.end()
        elif after[:1] in ("!", "?", "/"):
            place = html.find(">", start) + 1
            if not place:
                return
        else:
            yield "text", "<", ""
            place = start + 1


class _Element:
    __slots__ = ("tag", "parent", "region", "furniture", "named", "holds_region", "content", "mark", "kept")

    def __init__(self, tag: str, parent: _Element | None, attributes: str):
        found = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
        role, label = found.get("role", "").lower(), f"{found.get('class', '')} {found.get('id', '')}"
        outer = parent.region if parent else None
        self.tag, self.parent, self.holds_region, self.mark, self.kept = tag, parent, False, None, True
        self.region = "article" if tag == "article" or outer == "article" else "main" if tag == "main" or role == "main" else outer
        self.furniture = tag in FURNITURE or role in ROLES or "hidden" in found or (tag == "header" and not outer) or (tag == "article" and outer == "article")
        self.named = label != " " and not (READERS if tag == "article" else NAMES).isdisjoint(re.split("[^a-z0-9]+", label.lower()))
        self.content = [f"<{tag} {label}>"]


class Page:
    """Blocks of text of one page, each with the innermost element around it."""

    def __init__(self, html: str):
        self.title = ""
        self.blocks: list[tuple[str, _Element]] = []
        self._text: list[str] = []
        self._here = _Element("", None, "")
        # Every element stands after the one around it.
        self.elements, self._open = [self._here], Counter()
        for kind, value, attributes in _tokens(html):
            if kind == "text":
                if self._here.tag == "title":
                    self.title = self.title or " ".join(unescape(value).split())
                elif self._here.tag not in ("script", "style"):
                    self._text.append(value)
            elif kind == "open":
                self._begin(value, attributes)
            else:
                self._close_up_to({value})
        self._end_block()
        while self._here.parent:
            self._close_element()

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._text)).split())
        self._text = []
        if text:
            self.blocks.append((text, self._here))
            self._here.content.append(text)

    def _close_element(self) -> None:
        done = self._here
        if done.tag not in INLINE or done.furniture or done.named:
            self._end_block()
        self._here = done.parent
        self._open[done.tag] -= 1
        if not self._open[done.tag]:
            del self._open[done.tag]
        if len(done.content) > 1:
            done.mark = xxhash.xxh64_intdigest("\n".join(done.content)) - (1 << 63)
            done.parent.content.append(str(done.mark))

    def _close_up_to(self, tags: Set[str], barriers: Set[str] = frozenset()) -> None:
        """Close the innermost open element with one of ``tags`` and all inside it, unless a barrier stands between."""
        if tags.isdisjoint(self._open):
            return
        element = self._here
        while element.parent and element.tag not in tags:
            if element.tag in barriers:
                return
            element = element.parent
        while element.parent and self._here is not element.parent:
            self._close_element()

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in ("br", "td", "th"):
            self._text.append(" ")
        elif tag not in INLINE and tag != "img":
            self._end_block()
            self._close_up_to({"p"}, HOLDERS)
        if tag in ENDS:
            self._close_up_to(ENDS[tag], HOLDERS)
        if tag in VOID:
            return
        started = _Element(tag, self._here, attributes)
        if started.furniture or started.named:
            self._end_block()
        self._here = started
        self._open[tag] += 1
        self.elements.append(started)
        around = started.parent if started.region and not started.parent.region else None
        while around and not around.holds_region:
            around.holds_region, around = True, around.parent

    def _may_recur(self, element: _Element) -> bool:
        if element.tag in INLINE or element.tag in ("html", "body", "article", "main") or element.holds_region:
            return False
        return not (element.region and element.tag in PROSE)

    def repeatable(self) -> set[int]:
        """Hashes of the subtrees that may belong to the site's template."""
        return {x.mark for x in self.elements if x.mark is not None and self._may_recur(x)}

    def main_text(self, template: Set[int]) -> str:
        """Blocks of the article, or of the page if it marks none, without template subtrees and furniture."""
        for x in self.elements[1:]:
            named = x.named and not x.holds_region and x.tag not in ("html", "body", "main")
            x.kept = x.parent.kept and not (x.furniture or named or (x.mark in template and self._may_recur(x)))
        kept = [(text, x.region) for text, x in self.blocks if x.kept]
        regions = {region for _, region in kept}
        chosen = next((region for region in ("article", "main") if region in regions), None)
        return "\n\n".join(text for text, region in kept if region == chosen)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 256):
            yield batch.slice(i, 256)


def site_templates(pages: DataFrame, least_titles: int = LEAST_TITLES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """``host, template``: per host the hashes of subtrees that stand under ``share`` of its titles or more.

    Hosts with fewer than ``least_titles`` titles have no row. Since each listed subtree stands on a given
    share of the pages, a list is never longer than the subtrees of an average page divided by that share.
    """

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            parsed = [Page(html or "") for html in batch.column(1).to_pylist()]
            titles = [xxhash.xxh64_intdigest(page.title or "\n".join(text for text, _ in page.blocks)) - (1 << 63) for page in parsed]
            marks = [[None, *page.repeatable()] for page in parsed]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(titles, pa.int64()), pa.array(marks, pa.list_(pa.int64()))], names=["host", "title", "marks"])

    spark = pages.sparkSession
    found = pages.where("host is not null").select("host", "html").mapInArrow(subtrees, "host string, title bigint, marks array<bigint>")
    # The mark null stands for the page as a whole, so its titles are those of the host.
    found = found.select("host", "title", F.explode("marks").alias("mark")).distinct().groupBy("host", "mark").agg(F.count("*").alias("titles"))
    found = materialize(found, job_dir(spark, "page_subtrees"))
    hosts = found.where(f"mark is null and titles >= {least_titles}").select("host", F.col("titles").alias("all_titles"))
    common = found.where("mark is not null").join(hosts, "host").where(F.col("titles") >= share * F.col("all_titles"))
    return materialize(common.groupBy("host").agg(F.collect_list("mark").alias("template")), job_dir(spark, "site_templates"))


def page_texts(pages: DataFrame, least_titles: int = LEAST_TITLES, share: float = TEMPLATE_SHARE) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``page_id, url, html``.

    Each block of the main text has its white space turned into single spaces; blocks
    are joined by an empty line. A null or empty page has an empty text. A page whose
    url is null or names no host is judged by its own markup alone. Null and
    repeated ids keep their rows.
    """
    host = F.lower(F.regexp_extract("url", r"^(?:[^:/?#]+:)?//([^/?#]+)", 1))
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.when(host != "", host).alias("host"))
    rows = rows.join(site_templates(rows, least_titles, share), "host", "left").select("page_id", "url", "html", "template")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            texts = [Page(html or "").main_text(set(template or ())) for html, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return rows.mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")
