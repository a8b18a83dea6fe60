"""The main text of web pages, without menus, notices, adverts and other page furniture.

A page is cut into blocks of text. Parts that their tag, class, id or role names as furniture are
left out. The other blocks are judged in two passes. The first decides clear cases: long blocks
with many stop words are text, blocks made of links are not. In the second, each block still open
takes the label of the nearest decided block, looked for in its own part of the page first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyspark.llm.corpus import in_slices

LEAST_LENGTH = 70  # of a block that is decided by its stop words
LEAST_STOP_WORDS = 0.25
MOST_LINKED = 0.5  # share of a block's characters

# Frequent words of English, French, German and Spanish, which running text is full of and
# labels, menus and buttons are not.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by for from had has have he her his in is it its not of on or she
    that the their there they this to was were which who will with you
    au aux avec ce dans des du elle et il la le les mais ne nous par pas pour que qui sont sur un une vous
    aber als am auch auf aus bei das dem den der die durch ein eine einen er für ich im ist mit nach nicht oder
    sich sie sind und vom von war wie wir zu zum
    al como con del el es está la las lo los más muy no para pero por se sin su sus y ya
""".split())

UNSEEN = frozenset("button canvas iframe math noscript object option script select style svg template textarea title".split())
FURNITURE = frozenset("aside dialog footer form menu nav".split())
# Words in a class, id or role that name furniture.
FURNITURE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disclaimer footer form login menu modal nav navbar navigation newsletter notice
    popup promo promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget
""".split())
WRAPPER_WORDS = frozenset(["has", "no", "with", "without"])  # as in "with-sidebar", which isn't one
WHOLE_PAGE = frozenset(["html", "body", "main"])
MAIN_PARTS = frozenset(["article", "main"])
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""
    a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var
""".split())
ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
CUT_OFF_TAG = re.compile(r"</?[A-Za-z][^<>]*\Z")


@dataclass
class Part:
    """An open element."""

    tag: str
    unseen: bool
    in_article: bool
    first_block: int = 0


@dataclass
class Block:
    text: str
    linked: int  # characters in links
    tag: str
    in_article: bool


@dataclass
class Page:
    blocks: list[Block] = field(default_factory=list)
    parts: list[tuple[int, int, int]] = field(default_factory=list)  # depth, first block, end


def names_furniture(attributes: list[tuple[str, str | None]]) -> bool:
    names = " ".join(value for key, value in attributes if value and key in ("class", "id", "role"))
    words = {word.lower() for word in NAME_PARTS.findall(names)} if names else frozenset()
    return not words.isdisjoint(FURNITURE_WORDS) and words.isdisjoint(WRAPPER_WORDS)


class PageReader(HTMLParser):
    """Cuts a page into blocks. Tags that are missing, crossed or cut off don't stop it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.open = [Part("", False, False)]
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            inner = next((p for p in reversed(self.open) if p.tag not in INLINE))
            self.page.blocks.append(Block(text, self.linked, inner.tag, inner.in_article))
        self.text, self.linked = [], 0

    def close_from(self, place: int) -> None:
        """End the element at ``place`` of the open ones and all within it."""
        for depth in range(len(self.open) - 1, place - 1, -1):
            part = self.open.pop()
            if part.tag not in INLINE and part.first_block < len(self.page.blocks):
                self.page.parts.append((depth, part.first_block, len(self.page.blocks)))

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in EMPTY:
            self.text.append(" ")
            if tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            # An open paragraph ends where a block begins, an open list item or cell at the next.
            ended = {"p"} | ENDS_ITSELF.get(tag, set())
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place].tag in ended:
                    self.close_from(place)
                    break
                if self.open[place].tag not in INLINE:
                    break
        outer = self.open[-1]
        unseen = (outer.unseen or tag in UNSEEN or tag in FURNITURE or tag == "header" and not outer.in_article
                  or tag not in WHOLE_PAGE and names_furniture(attributes))
        in_article = outer.in_article or not unseen and (tag in MAIN_PARTS or ("role", "main") in attributes)
        self.open.append(Part(tag, unseen, in_article, len(self.page.blocks)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                self.close_from(place)
                return
            if tag in INLINE and self.open[place].tag not in INLINE:
                return  # it was closed with the block it began in

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.text.append(data)
            if any(part.tag == "a" for part in self.open[-1:-4:-1]):
                self.linked += len(data.strip())

    def finish(self) -> Page:
        self.close()
        self.end_block()
        self.close_from(0)
        return self.page


def clear_label(block: Block) -> bool | None:
    """Whether the block is text, as far as its own words and links tell."""
    if block.linked > MOST_LINKED * len(block.text):
        # Inside an article, sentences may be links; lists of links are menus there too.
        return None if block.in_article and block.tag not in ("li", "td") else False
    if len(block.text) >= LEAST_LENGTH:
        words = [word.strip(".,;:!?\"'()").lower() for word in block.text.split()]
        if sum(word in STOP_WORDS for word in words) >= LEAST_STOP_WORDS * len(words):
            return True
    return None


def labels(page: Page) -> list[bool]:
    """Which blocks are text. Without any decided block around, a block is."""
    clear = [clear_label(block) for block in page.blocks]
    found = list(clear)
    for _, start, end in sorted(page.parts, key=lambda part: -part[0]):
        decided = [i for i in range(start, end) if clear[i] is not None]
        if not decided or None not in found[start:end]:
            continue
        after = 0
        for i in range(start, end):
            while after < len(decided) and decided[after] < i:
                after += 1
            if found[i] is None:
                near = decided[max(after - 1, 0):after + 1]
                found[i] = clear[min(near, key=lambda j: (abs(j - i), not clear[j]))]
    return [label is not False for label in found]


def main_text(html: str) -> str:
    """The text blocks of a page in order, an empty line between them. If the page marks an article,
    only blocks inside it count."""
    reader = PageReader()
    reader.feed(CUT_OFF_TAG.sub("", html))
    page = reader.finish()
    marked = any(block.in_article for block in page.blocks)
    return "\n\n".join(block.text for block, is_text in zip(page.blocks, labels(page))
                       if is_text and (block.in_article or not marked))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    A null, empty or textless page has an empty text. Rows are read one by one, so repeated rows and
    null ids stay; only ``page_id``, ``url`` and ``html`` are read.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text=2):
            texts = [main_text(html or "") for html in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        extract_batches, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
