"""Main text of web pages, found by deducing the templates of their hosts.

A text block and the element that holds it are told apart by their path, the names
of the enclosing elements, so the same words in two places of a page are two tokens.
Tokens that occur equally often on every page form an equivalence class; sums of
page hashes, weighted by the counts, tell equal occurrence vectors apart without
gathering a host's pages anywhere. Pages of equal content count once, since copies
of one page say nothing about what its host's pages share.

A class is valid if it covers most pages and holds an element. Its texts nest in the
template where their element holds next to nothing else on all pages: captions,
notices, imprints. An element whose texts differ is a slot, and paragraphs that many
articles share stay in it. Classes are sought among a host's pages, among those of each
of its designs (told by the layout elements and their names), and among all pages of
a design, so that a host of one page has a template too. Text that the page itself marks
as its article stays, since copies of one article may fill a host.

Slots inside elements that their tag, class or id names as navigation, advert, form and
the like are dropped, and the others are the page's main text. A form or named element
around the article itself is a wrapper and stays.

White space within a block becomes one space and blocks are joined by an empty
line. A null or empty page has an empty text. Unclosed and stray tags are
tolerated. Repeated rows are extracted once each. A null url is a host of its own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import map_rows, texts_of
from kiln.sources.tables import read_table

TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
#: What may stand between a tag's name and its end, quoted values whole.
ATTRIBUTES = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+")
#: Elements that hold no markup or none to be shown, with their ends.
UNSHOWN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "textarea", "svg")}
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section table tbody td tfoot th thead "
                   "title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An element of these kinds ends at the next one, if not before.
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())
SIDE_TAGS = frozenset("head nav footer aside form button select dialog iframe object".split())
MAIN_TAGS = ("article", "main")
#: Elements that hold the page or its article, whatever their names say of the layout.
NEVER_ASIDE = frozenset(("html", "body", *MAIN_TAGS))
_SIDE = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|masthead|menu|modal|nav\w*|"
         r"newsletter|notice|pager|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|"
         r"widgets?|search|complementary|contentinfo)")
_PLACE = (r"(?:\d+|left|right|top|bottom|site|page|main|primary|secondary|global|box|bar|block|container|wrapper|wrap|inner|"
          r"outer|area|section|slot|unit|list|links?|items?|form|text|message|icons?|buttons?|posts?|articles?|stories)")
#: Whole names made of what lies aside and where: site-footer, but not has-comments.
SIDE_NAMES = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_SIDE}(?:[_-]+(?:{_SIDE}|{_PLACE}))*(?!\S)", re.I)

#: Copies of each template, so that the pages of a large host spread over as many tasks; adaptive
#: execution splits what is still too large.
SALTS = 16
#: Share of the pages that a template class covers, and the fewest pages to tell it from chance.
COVERED, FEWEST = 0.6, 3
#: Share of an element's texts that belong to the template where the element does.
NESTED = 0.9

#: Stands for the page's outermost element, which every page has once.
PAGE = 0

PARSED = ("page_id bigint, url string, blocks array<struct<text:string,token:bigint>>, "
          "tokens array<struct<token:bigint,path:bigint,n:int>>, content bigint, design bigint")
LAYOUT = frozenset("body main div section article nav aside header footer".split())
DIGITS = re.compile(r"\d+")


def pieces(page: str) -> Iterator[tuple[str | None, str, str]]:
    """The page's texts as (None, "", text) and its tags as (name, "/" if closing, attributes), in one pass.

    A quote without a partner does not hide the end of its tag, and signs after the
    last tag's end are text.
    """
    at, last, unpaired = 0, page.rfind(">"), 0
    while at < len(page):
        opened = page.find("<", at)
        if opened < 0:
            yield None, "", page[at:]
            return
        if opened > at:
            yield None, "", page[at:opened]
        if page.startswith("<!--", opened):
            closed = page.find("-->", opened + 4)
            if closed < 0:
                return
            at = closed + 3
            continue
        if opened > last:
            # No tag ends from here on; only a comment may still begin.
            comment = page.find("<!--", opened)
            yield None, "", page[opened:] if comment < 0 else page[opened:comment]
            return
        tag = TAG.match(page, opened)
        if not tag:
            if page[opened + 1] in "!?":
                at = page.find(">", opened) + 1
            else:
                yield None, "", "<"
                at = opened + 1
            continue
        end = -1
        if tag.end() >= unpaired:
            end = ATTRIBUTES.match(page, tag.end()).end()
            if not page.startswith(">", end):
                unpaired, end = end, -1
        if end < 0:
            end = page.find(">", tag.end())
        name, at = tag[2].lower(), end + 1
        if name in UNSHOWN and not tag[1]:
            closing = UNSHOWN[name].search(page, at)
            if not closing:
                return
            at = closing.end()
            continue
        yield name, tag[1], page[tag.end():end]


class Page:
    """What one page holds: its blocks outside side elements, its tokens and its hashes."""

    def __init__(self, page: str):
        #: Text, side element, side element of its article, and path of each block.
        self._blocks: list[tuple[str, int, int | None, int]] = []
        # Open elements: name, the side element they lie in (0: none), the one that their article lies in, path.
        self._stack: list[tuple[str, int, int | None, int]] = []
        self._open: Counter = Counter()
        self._text: list[str] = []
        sides: list[tuple[int, bool, bool]] = [(0, True, False)]  # parent, may be a wrapper, is a form
        titled: set[int] = set()
        layout: set[str] = set()
        for name, closing, attributes in pieces(page):
            if name is None:
                self._text.append(attributes)
                continue
            if name in BLOCKS:
                self._flush()
            elif name == "br":
                self._text.append(" ")
            if closing:
                self._close(name)
                continue
            if name in VOID:
                continue
            names = " ".join("".join(found) for found in NAMED.findall(attributes)) if attributes else ""
            if name in BLOCKS and self._stack and (self._stack[-1][0] == name or self._open["p"]):
                self._close_implied(name)
            _, side, main, path = self._stack[-1] if self._stack else ("", 0, None, PAGE)
            if name in BLOCKS:
                role = f"<{name} {DIGITS.sub('', names)}>" if names else f"<{name} >"
                path = crc32(role.encode("utf-8", "replace"), path)
                if name in LAYOUT:
                    layout.add(role)
            named = bool(names and name not in NEVER_ASIDE and SIDE_NAMES.search(names))
            if name in SIDE_TAGS or named or (name == "header" and main is None):
                self._flush()
                sides.append((side, name == "form" or (name not in SIDE_TAGS and name != "header"), name == "form"))
                side = len(sides) - 1
            if name in MAIN_TAGS:
                main = side
            elif name == "h1":
                titled.add(side)
            if not attributes.endswith("/"):
                self._stack.append((name, side, main, path))
                self._open[name] += 1
        self._flush()
        kept = _around_article([block[:3] for block in self._blocks], sides, titled)
        #: Each block with the token that a template may hold; None in what the page marks as its article.
        self.blocks = [(text, None if main is not None else _hash(f"{path} {text}"))
                       for text, side, main, path in self._blocks if side in kept]
        texts = Counter((token, path) for (_, token), path in zip(
            self.blocks, (path for _, side, _, path in self._blocks if side in kept), strict=True) if token is not None)
        held: Counter = Counter()
        for (_, path), n in texts.items():
            held[path] += n
        #: Token, path and count of the page itself, of its open texts and of the elements that hold them.
        self.tokens = [(PAGE, None, 1), *((_hash(f"{path}"), None, n) for path, n in held.items()),
                       *((token, _hash(f"{path}"), n) for (token, path), n in texts.items())]
        self.content = _hash("\n".join(block[0] for block in self._blocks))
        self.design = _hash("".join(sorted(layout)))

    def _flush(self) -> None:
        """End the block that the texts since the last one make up."""
        if not self._text:
            return
        block = " ".join(html.unescape("".join(self._text)).split())
        self._text.clear()
        if block:
            self._blocks.append((block, *(self._stack[-1][1:] if self._stack else (0, None, PAGE))))

    def _cut(self, at: int) -> None:
        for opened in self._stack[at:]:
            self._open[opened[0]] -= 1
        del self._stack[at:]

    def _close(self, name: str) -> None:
        if not self._open[name]:
            return
        at = next(at for at in range(len(self._stack) - 1, -1, -1) if self._stack[at][0] == name)
        if self._stack[-1][1] != (self._stack[at - 1][1] if at else 0):
            self._flush()
        self._cut(at)

    def _close_implied(self, name: str) -> None:
        """Close a paragraph before any block, and an item before the next of its kind."""
        for at in range(len(self._stack) - 1, -1, -1):
            opened = self._stack[at][0]
            if opened == "p" or (opened == name and name in CLOSED_BY_NEXT):
                self._cut(at)
                return
            if opened in BLOCKS:
                return


def _hash(value: str) -> int:
    return int.from_bytes(blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _around_article(blocks: list[tuple[str, int, int | None]], sides: list[tuple[int, bool, bool]],
                    titled: set[int]) -> set[int]:
    """0 and the side elements that wrap the page's article.

    Where all articles lie aside, it is the longest of them. Without any, it is a
    form or titled element with more text than lies outside.
    """
    own, marked = Counter(), Counter()
    for block, side, main in blocks:
        own[side] += len(block)
        if side == main:
            marked[side] += len(block)
    kept = {0}
    if marked[0]:
        return kept
    wrappers = {0}
    for side, (parent, may_wrap, _) in enumerate(sides):
        if may_wrap and parent in wrappers:
            wrappers.add(side)
    held = {side: marked[side] for side in wrappers if marked[side]} or {
        side: own[side] for side in wrappers if own[side] > own[0] and (sides[side][2] or side in titled)}
    side = max(held, key=held.get, default=0)
    while side:
        kept.add(side)
        side = sides[side][0]
    return kept


def host_of(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1)), F.lit(""))


def template_texts(parsed: DataFrame) -> DataFrame:
    """For each host and design the text tokens of their templates."""
    every = F.lit(None)
    distinct = parsed.groupBy("host", "design", "content").agg(F.first("tokens").alias("tokens")).checkpoint()
    tokens = (distinct.select("host", "design", "content", F.inline("tokens"))
              .select("content", "token", "path", "n", F.explode(F.array(
                  F.struct(F.col("host"), every.cast("bigint").alias("design")), F.struct("host", "design"),
                  F.struct(every.cast("string").alias("host"), F.col("design")))).alias("group")))
    vectors = (tokens.groupBy("group", "token", "path")
               .agg(F.count(F.lit(1)).alias("pages"), F.sum("n").alias("n"),
                    F.sum(F.col("n") * F.pmod("content", F.lit(2147483647))).alias("vector"))
               .where(F.col("pages") >= FEWEST))
    elements = vectors.where(F.col("path").isNull())
    all_pages = elements.where(F.col("token") == PAGE).select("group", F.col("pages").alias("all_pages"))
    # A class with an element in it, covering most pages, is valid; its texts then have to fill their element.
    classes = (elements.select("group", "pages", "vector").distinct().join(all_pages, "group")
               .where(F.col("pages") >= COVERED * F.col("all_pages")).drop("all_pages"))
    texts = vectors.where(F.col("path").isNotNull()).join(classes, ["group", "pages", "vector"])
    holders = elements.select("group", F.col("token").alias("path"), F.col("n").alias("held"))
    nested = (texts.groupBy("group", "path").agg(F.sum("n").alias("n"), F.collect_set("token").alias("texts"))
              .join(holders, ["group", "path"]).where(F.col("n") >= NESTED * F.col("held"))
              .groupBy("group").agg(F.flatten(F.collect_list("texts")).alias("texts")).select("group.*", "texts"))

    def of_group(host: bool, design: bool, name: str) -> DataFrame:
        keys = [key for key, given in (("host", host), ("design", design)) if given]
        return (nested.where((F.col("host").isNotNull() == host) & (F.col("design").isNotNull() == design))
                .select(*keys, F.col("texts").alias(name)))

    none = F.array().cast("array<bigint>")
    return (distinct.select("host", "design").distinct()
            .join(of_group(True, False, "by_host"), "host", "left")
            .join(of_group(True, True, "by_both"), ["host", "design"], "left")
            .join(of_group(False, True, "by_design"), "design", "left")
            .select("host", "design", F.array_distinct(F.concat(*(
                F.coalesce(name, none) for name in ("by_host", "by_both", "by_design")))).alias("template"))
            .where(F.size("template") > 0))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and the main ``text`` of each page (page_id, url, html)."""
    def parsed_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [Page(page) for page in texts_of(batch, "html")]
        block = pa.struct([("text", pa.string()), ("token", pa.int64())])
        token = pa.struct([("token", pa.int64()), ("path", pa.int64()), ("n", pa.int32())])
        return pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"),
             pa.array([page.blocks for page in found], pa.list_(block)),
             pa.array([page.tokens for page in found], pa.list_(token)),
             pa.array([page.content for page in found], pa.int64()), pa.array([page.design for page in found], pa.int64())],
            names=["page_id", "url", "blocks", "tokens", "content", "design"])

    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    parsed = map_rows(rows, parsed_batch, PARSED).withColumn("host", host_of("url"))
    salt = F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int")
    templates = template_texts(parsed).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    slots = F.filter("blocks", lambda block: block["token"].isNull() | ~F.array_contains("template", block["token"]))
    return (parsed.select("page_id", "url", "blocks", "host", "design", salt.alias("salt"))
            .join(templates, ["host", "design", "salt"], "left")
            .select("page_id", "url", F.array_join(
                F.when(F.col("template").isNull(), F.col("blocks")).otherwise(slots)["text"], "\n\n").alias("text")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
