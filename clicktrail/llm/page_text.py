"""The main text of web pages, found through the template that the pages of a host share.

1. Each page becomes its markup tokens: elements, told apart by the path of
   element and class names that leads to them.
2. Tokens of a host that occur equally often on each of its pages form an
   equivalence class. Occurrence vectors are compared by sums of hashes over the
   pages, so no host is ever gathered, however large it is.
3. A class is valid if most pages have it and its tokens always come in the same
   order. The valid classes, nested by their paths, are the host's template.
4. What the template leaves open are its slots. The text lies in the slots of
   the template's article, or of its innermost element that holds most of the
   characters. Slots of menus, adverts, comments and the like don't count.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clicktrail.llm.tables import written
from clicktrail.llm.text import slices

#: The share of a host's pages that have a template's tokens.
SUPPORT = 0.5

#: The share of a host's characters that the innermost element around the text holds, where no element is named for it.
MOST_TEXT = 0.7

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose content is no markup, up to their end tag.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())

#: Elements that never hold main text.
SIDE_ELEMENTS = RAW | frozenset("head nav aside footer form menu dialog button select option svg".split())

#: Words in the class, id or role of elements that never hold main text.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo nav navigation navbar menu breadcrumb breadcrumbs "
    "footer sidebar notice notices cookie cookies consent banner popup modal newsletter subscribe form search "
    "share social related comment comments reply replies disqus".split()
)

#: Elements that stand for the text as a whole, best first; they are side matter only as comments.
TEXT_ELEMENTS = ("article", "main")
FRAMES = frozenset(("html", "body", *TEXT_ELEMENTS))

#: Elements inside a block; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)

#: Elements that an element of the same group ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_NO_END_BEYOND = frozenset("ul ol dl table div section article main body".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""", re.DOTALL
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+").findall

ROOT = 0


@lru_cache(maxsize=100_000)
def _token(parent: int, name: str) -> int:
    """The token of an element: a number for the path to it."""
    return int.from_bytes(blake2b(f"{parent}/{name}".encode(), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=100_000)
def _label(name: str, attributes: str) -> tuple[str, bool]:
    """An element's name with its classes, without numbers, and whether it is side matter."""
    named = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if attributes else ""
    words = set(_WORDS(named))
    side = bool(words & {"comment", "comments"}) if name in FRAMES else name in SIDE_ELEMENTS or bool(words & SIDE_WORDS)
    return f"{name} {' '.join(sorted(words))}", side


class Page:
    """A parsed page: its elements in order, each with parent, token, name and ``side``, and its runs of text.

    Faulty markup is read as browsers do where it matters: unclosed paragraphs and
    list items end with the next one, stray end tags are ignored.
    """

    def __init__(self, source: str):
        self.parents, self.tokens, self.names, self.side = [-1], [ROOT], [""], [False]
        self.runs: list[tuple[int, int, str]] = []  # element, block, text
        self.block = 0
        stack, at = [0], 0
        while True:
            tag = _TAG.search(source, at)
            if tag is None or tag.start() > at:
                text = source[at : tag.start() if tag else len(source)]
                self.runs.append((stack[-1], self.block, text))
            if tag is None:
                return
            at, name = tag.end(), (tag.group(2) or "").lower()
            if not name:
                continue
            if name not in INLINE:
                self.block += 1
            elif name == "br":
                self.runs.append((stack[-1], self.block, " "))
            if tag.group(1):
                self._end(stack, {name}, frozenset())
            elif name not in VOID:
                if name not in INLINE:
                    self._end(stack, {"p"}, _NO_END_BEYOND)
                if name in _ENDS:
                    self._end(stack, _ENDS[name], _NO_END_BEYOND)
                label, side = _label(name, tag.group(3))
                parent = stack[-1]
                # A page's header is side matter, that of an article isn't.
                side = side or self.side[parent] or ("header" in label.split() and "article" not in map(self.names.__getitem__, stack))
                stack.append(len(self.parents))
                self.parents.append(parent)
                self.tokens.append(_token(self.tokens[parent], label))
                self.names.append(name)
                self.side.append(side)
                if name in RAW:
                    end = re.compile(rf"</{name}\b", re.IGNORECASE).search(source, at)
                    at = end.start() if end else len(source)

    def _end(self, stack: list[int], names: set[str], barrier: frozenset) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            name = self.names[stack[depth]]
            if name in names:
                del stack[depth:]
                return
            if name in barrier:
                return

    def figures(self) -> list[tuple[int, int, int, int]]:
        """For each token in order: how often it occurs, the characters of text in it, and its rank as a text element."""
        chars = [0] * len(self.parents)
        for element, _, text in self.runs:
            if not self.side[element]:
                chars[element] += len(text)
        counts: dict[int, list[int]] = {}
        for i in range(len(self.parents) - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
        for i in range(1, len(self.parents)):
            own = counts.setdefault(self.tokens[i], [0, 0, TEXT_ELEMENTS.index(self.names[i]) if self.names[i] in TEXT_ELEMENTS and not self.side[i] else 9])
            own[0] += 1
            own[1] += chars[i]
        return [(token, *own) for token, own in counts.items()]

    def text(self, main: int | None) -> str:
        """The blocks of the elements with token ``main``, or of the page's own text elements if it has none such."""
        wanted = [t == main for t in self.tokens]
        for name in (*TEXT_ELEMENTS, "body", ""):
            if any(wanted):
                break
            wanted = [n == name and not s for n, s in zip(self.names, self.side)]
        for i in range(1, len(wanted)):
            wanted[i] = wanted[i] or wanted[self.parents[i]]
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.runs:
            if wanted[element] and not self.side[element]:
                blocks.setdefault(block, []).append(text)
        cleaned = (" ".join(html.unescape("".join(runs)).split()) for runs in blocks.values())
        return "\n\n".join(filter(None, cleaned))


def host(url: Column | str) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _page_tokens(pages: DataFrame) -> DataFrame:
    kind = pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int32()), ("chars", pa.int64()), ("rank", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            found = [
                [dict(zip(("token", "times", "chars", "rank"), row)) for row in Page(source or "").figures()]
                for source in part.column("html").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([part.column("page"), part.column("host"), pa.array(found, kind)], ["page", "host", "tokens"])

    schema = "page bigint, host string, tokens array<struct<token: bigint, times: int, chars: bigint, rank: int>>"
    return pages.select(F.xxhash64("page_id", "url", "html").alias("page"), "host", "html").mapInArrow(run, schema)


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host: ``tokens`` of its valid classes, and ``main``, the one that holds the text.

    Takes page_id, url, html and host. A template is at most a few times as large
    as the host's average page, since most pages have all of its tokens.
    """
    parsed = written(_page_tokens(pages), "page-tokens")
    sizes = parsed.groupBy("host").agg(F.count("*").alias("host_pages"))
    seen = parsed.select("page", "host", F.posexplode("tokens").alias("place", "own")).select("page", "host", "place", "own.*")
    # Equal sums of page hashes stand for equal occurrence vectors.
    hashed = F.xxhash64("page", "times")
    vector = [F.sum(F.shiftrightunsigned(hashed, 32)).alias("high"), F.sum(hashed.bitwiseAND(F.lit(2**32 - 1))).alias("low")]
    tokens = seen.groupBy("host", "token").agg(
        *vector,
        F.count("*").alias("pages"),
        F.max("times").alias("times"),
        F.sum("chars").alias("chars"),
        F.min("rank").alias("rank"),
        F.avg("place").alias("place"),
    )
    tokens = tokens.join(sizes, "host").where(F.col("pages") >= SUPPORT * F.col("host_pages"))
    ordered = F.sort_array(F.collect_list(F.struct("place", "token", "times", "chars", "rank")))
    classes = written(tokens.groupBy("host", "high", "low").agg(ordered.alias("members")), "page-classes")

    in_class = F.transform("members", lambda m: m["token"])
    sequence = F.filter(F.transform("tokens", lambda t: t["token"]), lambda t: F.array_contains("class_tokens", t))
    checked = parsed.join(classes.select("host", "high", "low", in_class.alias("class_tokens")), "host").select("host", "high", "low", "class_tokens", sequence.alias("found"))
    valid = checked.groupBy("host", "high", "low").agg(F.bool_and((F.size("found") == 0) | (F.col("found") == F.col("class_tokens"))).alias("valid"))

    slots = classes.join(valid.where("valid"), ["host", "high", "low"]).select("host", F.inline("members"))
    once = slots.withColumn("most", F.max("chars").over(Window.partitionBy("host"))).where("times = 1")
    named = F.when(F.col("rank") < 9, F.struct(-F.col("rank"), F.col("chars"), F.col("token").alias("token")))
    inner = F.when((F.col("chars") > 0) & (F.col("chars") >= MOST_TEXT * F.col("most")), F.struct(F.col("place"), F.col("token").alias("token")))
    return once.groupBy("host").agg(
        F.sort_array(F.collect_list("token")).alias("tokens"),
        F.coalesce(F.max(named)["token"], F.max(inner)["token"]).alias("main"),
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page, without menus, adverts, forms, comments, scripts and markup.

    Takes page_id, url and html and ignores other columns. Character references
    are decoded, white space inside a block becomes one space, and blocks are
    joined by an empty line. A null html counts as empty, and so does its text.
    Pages without a host share one template; a page that lacks its host's text
    element is read by its own. Repeated rows are pages of their own.

    Returns page_id, url and text.
    """
    pages = pages.select("page_id", "url", "html", host("url").alias("host"))
    known = written(templates(pages).select("host", "main"), "page-templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [Page(source or "").text(main) for source, main in zip(part.column("html").to_pylist(), part.column("main").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = pages.join(known, "host", "left").select("page_id", "url", "html", "main")
    return found.mapInArrow(run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
