"""Main text of web pages by deducing each site's template.

Pages of one host are filled from one template. A token of a page is an element, told by its path of
tags, classes and ids, or a block of text in its element. Tokens with equal occurrence vectors over the
host's pages form an equivalence class; the vector is kept as a sum of page hashes, so any number of pages
merges in one aggregate. The class of what every page has once is the template's root; classes of what only
some pages have, such as an insert, nest in it by the paths of their elements. Classes need an element.

The template's sectioning elements cut a page into slots. The article is

- the ``article`` element, or else the ``main`` one, where a page marks it,
- else the slot that holds most of the host's different text, with everything from the page's headline on.
  Side columns and readers' comments are slots of their own and stay out, whatever their names.

Within that, elements whose tag, role or class tells of menus, adverts and the like go, and so does text
that belongs to the template itself.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Set
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commitlake.llm.tables import stored

MIN_PAGES = 10
# Template tokens that are broadcast, 8 bytes each; more are joined by host in a shuffle.
BROADCAST_TOKENS = 200_000

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CHROME_TAGS = frozenset("aside button dialog footer form head header iframe menu nav noscript object select svg".split())
CHROME_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer header menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
    "responses share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# What a class such as "has-sidebar" begins with: it tells of the page around, not of the element.
STATES = frozenset("has is no not with without".split())
# What follows the name in a class such as "comments-section" and only tells of its box.
BOXES = frozenset("area bar block bottom box container content inner item left link links list main panel right section slot top unit wrap wrapper".split())
# A "post-header" is the head of the article itself.
ARTICLE_NAMES = frozenset("article entry post story".split())
# Elements that hold a part of the page, whatever its text.
SECTION_TAGS = frozenset("article body center div main section table".split())
CHROME_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Every alternative that can begin also ends, at the latest with the page, so malformed pages are passed over
# once as well. A quote without a partner is an ordinary character of its tag.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>])*+)(?:>|\Z)|</?\Z""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _is_chrome(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in CHROME_TAGS:
        return not (in_article and tag == "header")
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes:
        return False
    for kind, *values in _NAMES.findall(attributes):
        words = "".join(values).lower().split()
        if kind.lower() == "role":
            if CHROME_ROLES.intersection(words):
                return True
        elif any(_names_chrome(w, in_article) for w in words):
            return True
    return False


def _names_chrome(name: str, in_article: bool) -> bool:
    """Whether the last part of a class or id that isn't a mere box names a menu, an advert or the like."""
    parts = re.split("[-_]+", name)
    if parts[0] in STATES:
        return False
    while len(parts) > 1 and (parts[-1] in BOXES or parts[-1].isdigit()):
        parts.pop()
    return parts[-1] in CHROME_NAMES and not (parts[-1] == "header" and (in_article or parts[0] in ARTICLE_NAMES))


class Block(NamedTuple):
    """A block of text: whether it stands in an ``article``, a ``main`` element or neither (``""``), its token,
    its slot (the template's innermost element around it) and whether it's a first-level heading."""

    place: str
    text: str
    token: int
    slot: int
    headline: bool


class Template(NamedTuple):
    """A host's template: texts of valid classes, texts of the root, sectioning elements, and the article's slot."""

    texts: Set[int] = frozenset()
    fixed: Set[int] = frozenset()
    sections: Set[int] = frozenset()
    slot: int | None = None


def _token(parent: int, name: str) -> int:
    return xxhash.xxh64_intdigest(name, parent & ((1 << 64) - 1)) - (1 << 63)


def parse(page: str, sections: Set[int] = frozenset()) -> tuple[list[Block], list[tuple[int, bool]]]:
    """The blocks of text outside menus, adverts and the like, and the elements around them, each with
    whether it can hold a part of the page.

    A ``main`` element is never skipped. Articles inside menus and the like are teasers or comments, unless
    they hold more text than all that is left of the page: then what surrounds them is its wrapper. Malformed
    tags end where the next ``>`` or the page does; pages of any length are read once, from start to end.
    """
    blocks, elements = _parse(page, sections)
    if "<article" in page.lower() and not any(b.place for b in blocks):
        inside = [b for b in _parse(page, sections, wrapped=True)[0] if b.place]
        if sum(len(b.text) for b in inside) > sum(len(b.text) for b in blocks):
            return inside, elements
    return blocks, elements


def _parse(page: str, sections: Set[int], wrapped: bool = False) -> tuple[list[Block], list[tuple[int, bool]]]:
    """``parse`` without regard to wrappers, or with all articles that aren't comments themselves."""
    blocks, elements, held = [], [], []
    place, inner, skip, depth, at = "", 0, "", 0, 0
    # Open sections with their path and slot, and the text element within the last of them.
    around, is_open, leaf, leaf_tag = [("", 0, 0)], Counter(), 0, ""

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            blocks.append(Block(place, text, _token(leaf or around[-1][1], text), around[-1][2], leaf_tag == "h1"))
        held.clear()

    for found in _TOKEN.finditer(page):
        if not skip and found.start() > at:
            held.append(page[at : found.start()])
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag, ends = tag.lower(), found[2] == "/"
        if tag == "svg" and not ends and found[4].endswith("/"):
            continue
        if skip:
            if tag == skip:
                depth += -1 if ends else 1
            stays = not ends and (tag == "main" or (tag == "article" and (wrapped or skip in ("nav", "header", "head")) and not _is_chrome(tag, found[4], False)))
            if depth and not stays:
                continue
            skip, depth = "", 0
            if ends:
                continue
        if not ends and tag not in VOID_TAGS and _is_chrome(tag, found[4], place == "article"):
            close()
            skip, depth = tag, 1
            continue
        if tag in BLOCK_TAGS or tag in SECTION_TAGS:
            close()
            if tag in ("article", "main"):
                if not ends:
                    place, inner = ("article" if "article" in (tag, place) else "main"), inner + 1
                else:
                    inner = max(0, inner - 1)
                    place = place if inner else ""
            leaf, leaf_tag = 0, ""
            if ends:
                while is_open[tag] and tag in SECTION_TAGS:
                    last = around.pop()[0]
                    is_open[last] -= 1
                    if last == tag:
                        break
                continue
            # Numbers in names, as in "post-17", tell pages apart and not places.
            names = re.sub(r"\d+", "0", " ".join("".join(m[1:]) for m in _NAMES.findall(found[4]))) if found[4] else ""
            path = _token(around[-1][1], f"<{tag} {names}")
            elements.append((path, tag in SECTION_TAGS))
            if tag in SECTION_TAGS:
                around.append((tag, path, path if path in sections else around[-1][2]))
                is_open[tag] += 1
            else:
                leaf, leaf_tag = path, tag
        elif tag == "br":
            held.append(" ")
    if not skip:
        held.append(page[at:])
    close()
    return blocks, elements


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    return pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))


_TEXT, _LEAF, _SECTION, _ROOT = range(4)


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host`` with the tokens of its template: ``texts``, ``fixed`` and ``sections`` (see ``Template``).

    The root is known from two different pages on. Other classes need ``min_pages`` occurrences, and so does
    text that is to be removed from articles: what a few pages share may be a quotation. Pages with equal
    text count once, so copies of an article don't make it part of the template.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages_, found, kinds = [], [], []
            for page in batch.column(1).to_pylist():
                blocks, elements = parse(page)
                pages_.append(_token(0, "\n".join(b.text for b in blocks)))
                found.append([0, *(b.token for b in blocks), *(e for e, _ in elements)] if blocks else [])
                kinds.append([_ROOT, *[_TEXT] * len(blocks), *(_SECTION if s else _LEAF for _, s in elements)] if blocks else [])
            columns = [batch.column(0), pa.array(pages_, pa.int64()), pa.array(found, pa.list_(pa.int64())), pa.array(kinds, pa.list_(pa.int8()))]
            yield pa.record_batch(columns, names=["host", "page", "tokens", "kinds"])

    known = pages.where("host is not null").select("host", "html")
    rows = known.mapInArrow(tokens, "host string, page long, tokens array<long>, kinds array<tinyint>").dropDuplicates(["host", "page"])
    each = rows.select("host", "page", F.explode(F.arrays_zip("tokens", "kinds")).alias("t"))
    place = F.xxhash64("page").cast("decimal(38,0)")
    vectors = each.groupBy("host", F.col("t.tokens").alias("token"), F.col("t.kinds").alias("kind")).agg(F.sum(place).alias("vector"), F.count("*").alias("times"))

    def those(kind: int) -> Column:
        return F.collect_set(F.when(F.col("kind") == kind, F.col("token")))

    classes = vectors.where("times >= 2").groupBy("host", "vector", "times").agg(
        those(_TEXT).alias("texts"), those(_SECTION).alias("sections"), (F.max("kind") == _ROOT).alias("root"), (F.max("kind") > _TEXT).alias("valid")
    )
    none = F.array().cast("array<long>")
    valid = classes.where(F.col("valid") & (F.col("root") | (F.col("times") >= min_pages))).select(
        "host", F.when(F.col("times") >= min_pages, F.col("texts")).otherwise(none).alias("texts"), F.when(F.col("root"), F.col("texts")).otherwise(none).alias("fixed"), "sections"
    )
    return valid.groupBy("host").agg(*(F.flatten(F.collect_list(k)).alias(k) for k in ("texts", "fixed", "sections")))


def article_slots(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """``host`` and ``slot``, the one with most different text on the host's pages that don't mark their article."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page, fixed, sections in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows += [(host, b.slot, b.token, len(b.text)) for b in parse(page, set(sections))[0] if b.token not in fixed]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()), strict=True)], names=["host", "slot", "token", "size"])

    plain = pages.where(~F.col("html").rlike(r"(?i)<(?:article|main)\b")).join(templates, "host").select("host", "html", "fixed", "sections")
    different = plain.mapInArrow(texts, "host string, slot long, token long, size long").groupBy("host", "slot", "token").agg(F.max("size").alias("size"))
    sizes = different.groupBy("host", "slot").agg(F.sum("size").alias("size"))
    return sizes.groupBy("host").agg(F.max_by("slot", F.struct("size", "slot")).alias("slot"))


def main_text(blocks: list[Block], template: Template = Template()) -> str:
    """The article's text. Without a template and a marked article that is all the page has left."""
    places = {b.place for b in blocks}
    wanted = next((p for p in ("article", "main") if p in places), "")
    own = [b for b in blocks if b.place == wanted]
    if not wanted and template.sections and own:
        sizes = Counter()
        for b in own:
            sizes[b.slot] += len(b.text) * (b.token not in template.fixed)
        slot = template.slot if sizes[template.slot] else max(sizes, key=sizes.get)
        first = next(k for k, b in enumerate(own) if b.slot == slot)
        start = max((k for k, b in enumerate(own[:first]) if b.headline and b.token not in template.fixed), default=first)
        own = own[start:first] + [b for b in own[first:] if b.slot == slot]
    return "\n".join(b.text for b in own if b.token not in template.texts)


def extract(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the page's main text, for every row.

    Character references are decoded, white space inside a block becomes one space and blocks are
    joined by a line feed. Null and empty pages have an empty text. Pages without a readable host, and the
    only page of a host, use no template. Repeated rows are extracted again.
    """
    rows = _with_host(pages)
    templates = stored(site_templates(rows, min_pages), "templates")
    templates = stored(templates.join(article_slots(rows, templates), "host", "left"), "templates")
    count = F.size("texts") + F.size("fixed") + F.size("sections")
    small = templates.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0] <= BROADCAST_TOKENS
    joined = rows.join(F.broadcast(templates) if small else templates, "host", "left")

    def text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page, texts, fixed, sections, slot in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                template = Template(set(texts or ()), set(fixed or ()), set(sections or ()), slot)
                found.append(main_text(parse(page, template.sections)[0], template))
            yield pa.record_batch({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(found, pa.string())})

    rows = joined.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", "texts", "fixed", "sections", "slot")
    return rows.mapInArrow(text, "page_id long, url string, text string")
