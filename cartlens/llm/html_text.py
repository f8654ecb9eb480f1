"""Extract the main text of web pages with wrappers learnt from pages of the same host.

A page is read as a stream of text blocks, each with the elements around it. Runs of
blocks in equal places fold into repeated groups. The streams of a host's pages are
then aligned one after another: what only some pages have becomes an optional group,
and where texts differ there is a text slot. What results is a regular expression
without alternatives, the wrapper of the host.

Each page is matched against the wrapper of its host, and each slot is judged by what all
pages have there. Text that is the same on every page belongs to the template. Names of
elements and classes are hints: they tell an article from what surrounds it, but a hint
that would exclude most of a page's own text is not believed.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.llm.batches import slices
from cartlens.session import scratch_dir

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>"
    r"|<[!?/][^>]*+>", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.I)

#: Kinds of page, or wrappers, of one host that a task aligns.
GROUP_KINDS = 200
#: Kinds of page that a task judges at a time.
JUDGED_KINDS = 2000
#: Elements within a line of text; others begin a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the first kind ends open ones of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head", "title"}}
CONTENT = frozenset("article main".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
#: Elements, and words of class names and ids, that never hold an article, however much is in them.
NEVER = frozenset("aside dialog footer head menu nav title".split())
NEVER_WORDS = frozenset("comment comments discussion disqus replies reply respond".split())
#: Elements and words that surround an article unless they hold most of the page's own text.
AROUND = frozenset(["form"])
AROUND_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies footer hidden login menu "
    "modal nav navbar navigation newsletter notice notification pager pagination popup promo promotion recommended related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: These surround an article only from outside it.
OUTSIDE = frozenset("header masthead".split())


def _label(name: str, attributes: str) -> str:
    """An element's name with the words of its class, id and role."""
    if _HIDDEN.search(attributes):
        return f"{name}.hidden"
    words = re.findall(r"[a-z]+", " ".join(filter(None, (x for m in _ATTRIBUTE.findall(attributes) for x in m))).lower())
    return ".".join([name, *words])


def blocks(page: str) -> Iterator[tuple[str, str, int]]:
    """The text blocks of a page: where each stands, its text, and how much of it is in links."""
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    at, links, in_link = 0, 0, False

    def block() -> Iterator[tuple[str, str, int]]:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield "/".join(label for _, label in stack), text, min(links, len(text))
        parts.clear()
        links = 0

    for tag in _TAG.finditer(page):
        piece = page[at:tag.start()]
        parts.append(piece)
        links += len(piece) * in_link
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE:
            continue
        yield from block()
        if tag[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID:
            while stack and (stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(name, ())):
                stack.pop()
            stack.append((name, _label(name, tag[4])))
    parts.append(page[at:])
    yield from block()


def folded(places: list[str]) -> tuple[list[str], list[int]]:
    """A stream of places with each run of repeats folded into one, written ``(a b)+``, and the item that each place is in."""
    out: list[str] = []
    sizes: list[int] = []
    for place in places:
        out.append(place)
        sizes.append(1)
        shrunk = True
        while shrunk:
            shrunk = False
            for n in range(1, min(6, len(out)) + 1):
                group = out[-n:]
                folded_group = f"({' '.join(group)})+"
                if len(out) > n and out[-n - 1] == folded_group:
                    merged, left = n + 1, out[-n - 1]
                elif len(out) >= 2 * n and out[-2 * n:-n] == group and not (n == 1 and group[0].endswith(")+")):
                    merged, left = 2 * n, folded_group
                elif n == 1 and len(out) > 1 and out[-1] == out[-2]:
                    merged, left = 2, out[-2]
                else:
                    continue
                out[-merged:], sizes[-merged:] = [left], [sum(sizes[-merged:])]
                shrunk = True
                break
    return out, [k for k, n in enumerate(sizes) for _ in range(n)]


def _single(item: str) -> str:
    return item.removeprefix("(").removesuffix(")+")


def aligned(wrapper: list[str], stream: list[str]) -> list[str]:
    """The wrapper widened to match another stream: groups that only one of them has become optional."""
    plain = [x.removesuffix("?") for x in wrapper]
    out: list[str] = []
    optional = lambda items: [x if x.endswith("?") else f"{x}?" for x in items]
    for kind, a, b, c, d in SequenceMatcher(None, plain, stream, autojunk=False).get_opcodes():
        if kind == "equal":
            out += wrapper[a:b]
        elif b - a == d - c == 1 and _single(plain[a]) == _single(stream[c]):  # once here, repeated there
            out.append(f"({_single(plain[a])})+" + "?" * wrapper[a].endswith("?"))
        else:
            out += optional(wrapper[a:b]) + optional(stream[c:d])
    return out


def matched(wrapper: list[str], stream: list[str]) -> list[int]:
    """The slot of the wrapper that each item of a stream falls into; -1 for one that has none."""
    plain, slots = [_single(x.removesuffix("?")) for x in wrapper], [-1] * len(stream)
    for a, c, n in SequenceMatcher(None, plain, list(map(_single, stream)), autojunk=False).get_matching_blocks():
        slots[c:c + n] = range(a, a + n)
    return slots


def _items(stream: str) -> list[str]:
    return stream.split("\n") if stream else []


class Slot(NamedTuple):
    """One place of a kind of page: its text there, and what all pages of the host have in the same slot of the wrapper."""

    code: int
    place: str
    chars: int
    links: int
    texts: int
    all_chars: int
    all_links: int
    constant: bool


def main_slots(slots: list[Slot]) -> list[int]:
    """The codes of the places with main text in one kind of page."""
    paths = [s.place.split("/") for s in slots]
    named = lambda label, names, words: label.split(".")[0] in names or not words.isdisjoint(label.split(".")[1:])
    held, articles = Counter(), set()
    for slot, path in zip(slots, paths):
        if not slot.constant and not any(named(label, NEVER, NEVER_WORDS) for label in path):
            for k in range(len(path) + 1):
                held["/".join(path[:k])] += slot.chars - slot.links
                if k and path[k - 1].split(".")[0] in CONTENT and not named(path[k - 1], AROUND, AROUND_WORDS):
                    articles.add("/".join(path[:k]))

    def kind(path: list[str]) -> str:
        inside = ""
        for k, label in enumerate(path):
            here = "/".join(path[:k + 1])
            if named(label, NEVER, NEVER_WORDS):
                return "around"
            if named(label, AROUND, AROUND_WORDS) or (not inside and named(label, OUTSIDE, OUTSIDE)):
                elsewhere = not inside and any(not f"{a}/".startswith(f"{here}/") for a in articles)
                if elsewhere or 2 * held[here] <= held[inside]:
                    return "around"
            if named(label, CONTENT, CONTENT_WORDS if not label.startswith("body") else frozenset()):
                inside = here
        return "article" if inside else "open"

    kinds = [kind(path) for path in paths]
    if "article" in kinds:
        return [s.code for s, k in zip(slots, kinds) if k == "article"]
    free = [(s, path) for s, path, k in zip(slots, paths, kinds) if k == "open" and not s.constant]
    heading = lambda path: any(re.match(r"h[1-6](\.|$)", label) for label in path)
    likely = [s.code for s, path in free if 2 * s.all_links <= s.all_chars and (s.all_chars >= 40 * s.texts or heading(path))]
    return likely or [s.code for s, _ in free]


def _host() -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))


def parsed(pages: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Each page's own columns as ``row``, its ``host``, ``kind`` and folded ``stream``, and its text blocks.

    A block has its text, the part of that in links, its place, its item in the stream
    and a ``code``, which numbers the different pairs of item and place of a page.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in drop] or [F.lit(0).alias("none")])
    rows = pages.select(row.alias("row"), _host().alias("host"), "html")
    parts = ("code", "int"), ("item", "int"), ("place", "string"), ("links", "int"), ("text", "string")
    schema = T.StructType([rows.schema["row"], rows.schema["host"], T.StructField("kind", T.LongType()), T.StructField("stream", T.StringType()),
                           *(T.StructField(name, T.ArrayType(T.StringType() if kind == "string" else T.IntegerType())) for name, kind in parts)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "html", 8 << 20)):
            found: dict[str, list] = defaultdict(list)
            for page in part["html"].to_pylist():
                held = list(blocks(page or ""))
                stream, items = folded([place for place, _, _ in held])
                codes: dict[tuple, int] = {}
                found["stream"].append("\n".join(stream))
                found["kind"].append(xxhash.xxh64_intdigest(found["stream"][-1]) - (1 << 63))
                found["code"].append([codes.setdefault((k, place), len(codes)) for k, (place, _, _) in zip(items, held)])
                found["item"].append(items)
                for name, k in (("place", 0), ("text", 1), ("links", 2)):
                    found[name].append([block[k] for block in held])
            kinds = {"kind": pa.int64(), "stream": pa.string()} | {n: pa.list_(pa.string() if k == "string" else pa.int32()) for n, k in parts}
            yield pa.RecordBatch.from_arrays([part["row"], part["host"], *(pa.array(found[n], k) for n, k in kinds.items())], ["row", "host", *kinds])

    return rows.mapInArrow(read, schema)


def wrappers(kinds: DataFrame) -> DataFrame:
    """The wrapper of each host (``host``, ``wrapper``), from its kinds of page (``host``, ``stream``, ``pages``).

    The streams of a host are aligned in groups of about ``GROUP_KINDS``, the most common
    first, then the wrappers of these groups in the same way, until each host has one. So
    a host with any number of kinds is spread over tasks.
    """
    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        streams = [_items(s) for s in rows.sort_values(["pages", "stream"], ascending=[False, True])["stream"]]
        whole = streams[0]
        for stream in streams[1:]:
            whole = aligned(whole, [x.removesuffix("?") for x in stream])
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "stream": ["\n".join(whole)], "pages": [rows["pages"].sum()]})

    most = kinds.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    parts = -(-most // GROUP_KINDS)
    while True:
        dealt = F.pmod(F.xxhash64("stream"), F.lit(max(parts, 1))).alias("part")
        kinds = kinds.groupBy("host", dealt).applyInPandas(learn, "host string, stream string, pages long")
        if parts <= 1:
            return kinds.select("host", F.col("stream").alias("wrapper"))
        parts = -(-parts // GROUP_KINDS)


def main_text_of_kinds(pages: DataFrame, path: str) -> DataFrame:
    """For each kind of page of each host (``host``, ``kind``) the codes of the blocks with ``main`` text."""
    spark = pages.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    kinds = stored(pages.groupBy("host", "kind").agg(F.any_value("stream").alias("stream"), F.count(F.lit(1)).alias("pages")), "kinds")
    block = F.inline(F.arrays_zip("code", "item", "place", "links", "text"))
    mark, size = F.crc32("text"), F.length("text")
    total = [F.sum(c).alias(c) for c in ("texts", "chars", "links")] + [F.min("low").alias("low"), F.max("high").alias("high")]
    held = stored(pages.select("host", "kind", block).groupBy("host", "kind", "code", "item", "place").agg(
        F.count(F.lit(1)).alias("texts"), F.sum(size).alias("chars"), F.sum("links").alias("links"), F.min(mark).alias("low"), F.max(mark).alias("high")), "held")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            slots = matched(_items(row["wrapper"]), _items(row["stream"]))
            yield pa.RecordBatch.from_pydict({"host": pa.array([row["host"]] * len(slots), pa.string()), "kind": pa.array([row["kind"]] * len(slots), pa.int64()),
                                              "item": pa.array(range(len(slots)), pa.int32()), "slot": pa.array(slots, pa.int32())})

    matches = kinds.join(stored(wrappers(kinds), "wrappers"), "host").mapInArrow(match, "host string, kind long, item int, slot int")
    placed = stored(held.join(matches, ["host", "kind", "item"]), "placed")
    shared = placed.groupBy("host", "slot", "place").agg(*total).select(
        "host", "slot", "place", "texts", F.col("chars").alias("all_chars"), F.col("links").alias("all_links"),
        ((F.col("texts") > 2) & (F.col("low") == F.col("high"))).alias("constant"))

    def judge(table: pa.Table) -> pa.Table:
        found: dict[tuple, list[Slot]] = defaultdict(list)
        for r in table.to_pylist():
            found[r["host"], r["kind"]].append(Slot(*(r[name] for name in Slot._fields)))
        return pa.table({"host": pa.array([h for h, _ in found], pa.string()), "kind": pa.array([k for _, k in found], pa.int64()),
                         "main": pa.array([main_slots(sorted(s)) for s in found.values()], pa.list_(pa.int32()))})

    parts = F.pmod(F.xxhash64("host", "kind"), F.lit(1 + kinds.count() // JUDGED_KINDS))
    return (placed.select("host", "kind", "slot", "code", "place", "chars", "links").join(shared, ["host", "slot", "place"])
            .groupBy(parts.alias("part")).applyInArrow(judge, "host string, kind long, main array<int>"))


def extract_text(pages: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add the main ``text`` of each page (``url``, ``html``) and its length ``n_chars``.

    Own columns of these names are replaced, others keep their names and values, but for
    those in ``drop``. Blocks are joined by an empty line. A page that is null or empty
    has no text. Pages without a host are taken as one host. Repeated rows stay. A page is
    handled in one piece, which takes some 10 times its size in memory.
    """
    spark, path = pages.sparkSession, scratch_dir(pages.sparkSession, "wrappers")
    parsed(pages, drop=(*drop, "text", "n_chars")).write.option("compression", "zstd").parquet(f"{path}/parsed")
    rows = spark.read.parquet(f"{path}/parsed")
    main_text_of_kinds(rows, path).write.parquet(f"{path}/main")
    chosen = F.filter(F.arrays_zip("code", "text"), lambda x: F.array_contains("main", x["code"]))
    text = F.coalesce(F.array_join(F.transform(chosen, lambda x: x["text"]), "\n\n"), F.lit(""))
    joined = rows.select("row", "host", "kind", "code", "text").join(spark.read.parquet(f"{path}/main"), ["host", "kind"], "left")
    kept = [F.col(f"row.`{c}`") for c in pages.columns if c not in (*drop, "text", "n_chars")]
    return joined.select(*kept, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of each page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, drop=("html",))
