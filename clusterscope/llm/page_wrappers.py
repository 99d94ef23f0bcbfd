"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a stream of text blocks, each with the path of elements that holds it.  The streams of a
host are aligned one after the other into one wrapper, a regular expression without alternatives: an element
that some pages lack becomes optional, one that recurs a repeated group (of optional members, if the order
changes), and text that differs a slot.  Text that never differs belongs to the template.  The wrapper then
tells which elements hold the article.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch, read_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no text of the page.
HIDDEN = {"script", "style", "head", "title", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "math", "canvas"}
# Elements that never have content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that do not break a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Elements that end when the like of them starts, up to the element that holds them all.
CLOSED_BY_NEXT = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
FURNITURE = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
# Words in class, id or role that mark menus, notices, adverts, comments and the like.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "masthead", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "pager", "pagination", "popup", "promo", "recommended", "related", "replies",
    "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th", "pre", "blockquote", "dd", "dt", "figcaption", "#"}
FEW_PAGES = 3  # so many different pages must agree before their common text counts as template
MARK = "!"  # ends the name of an element that looks like page furniture


def element_name(tag: str, attributes: str) -> str:
    """The element's name in a wrapper: its tag, its first class without digits, and ``MARK`` if it looks like furniture."""
    found = {key.lower(): value.strip("\"'") for key, value in ATTRIBUTE.findall(attributes)} if attributes else {}
    words = {word.lower() for value in found.values() for word in WORD.findall(value)}
    first = re.sub(r"[^a-zA-Z_-]", "", found.get("class", "").split(" ")[0])
    role = "main" if found.get("role", "").lower() == "main" else tag
    furniture = tag in FURNITURE or (tag not in ("html", "body", "main") and not words.isdisjoint(FURNITURE_WORDS))
    return role + ("." + first if first else "") + (MARK if furniture else "")


def page_blocks(html: str | None) -> list[tuple[str, str, int]]:
    """(path, text, letters inside links) of every text block of a page, in order.

    Character references are decoded and white space is single.  Elements left open end where their parent does.
    """
    html = html or ""
    blocks: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str]] = [("", "")]  # (tag, path)
    pieces: list[str] = []
    linked, in_link, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((stack[-1][1], text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(tags: set[str], limits: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in tags:
                end_block()
                del stack[i:]
                return
            if stack[i][0] in limits:
                return

    while match := TOKEN.match(html, at):
        at = match.end()
        tag = match[2]
        if tag is None:
            text = match[0]
            if text[0] != "<" or text == "<":
                text = unescape(text) if "&" in text else text
                pieces.append(text)
                linked += len(text) * (in_link > 0)
            continue
        tag = tag.lower()
        if match[1]:
            if tag == "a":
                in_link = max(0, in_link - 1)
            if tag == "p" or tag not in INLINE:
                close({tag}, {"td", "th", "table"} if tag not in ("td", "th", "tr", "table") else {"table"} if tag != "table" else set())
            elif any(held == tag for held, _ in stack[1:]):
                close({tag}, set())  # an inline element that was told apart as furniture
            continue
        if tag in HIDDEN:
            if tag != "head" and not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(html, at)
                at = end.start() if end else len(html)
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                pieces.append(" ")
            continue
        if tag == "a":
            in_link += 1
        name = element_name(tag, match[3])
        if tag in INLINE and not name.endswith(MARK):
            continue
        if tag not in INLINE:
            close({"p"}, {"td", "th", "table", "li", "blockquote"})
            in_link = in_link if tag == "a" else 0
        if tag in CLOSED_BY_NEXT:
            close(*CLOSED_BY_NEXT[tag])
        end_block()
        stack.append((tag, f"{stack[-1][1]}/{name}"))
    end_block()
    return blocks


def page_wrapper(blocks: list[tuple[str, str, int]]) -> dict:
    """The wrapper of a single page: its elements, with those that recur folded."""
    page = zlib.crc32("\n".join(text for _, text, _ in blocks).encode("utf-8", "replace"))

    def fold(rows: list[tuple[list[str], str, int]], depth: int) -> dict:
        node: dict = {"pages": 1, "many": False, "letters": 0, "links": 0, "order": [], "parts": {}}
        runs: list[tuple[str, list]] = []
        for row in rows:
            name = row[0][depth] if len(row[0]) > depth else "#"
            if not runs or runs[-1][0] != name:
                runs.append((name, []))
            runs[-1][1].append(row)
        together: dict[str, list] = {}
        for name, own in runs:
            node["order"] = align(node["order"], [[name]]) if name in together else [*node["order"], [name]]
            together.setdefault(name, []).extend(own)
        for name, own in together.items():
            if name == "#":
                texts = zlib.crc32("\n".join(text for _, text, _ in own).encode("utf-8", "replace"))
                letters = sum(len(text) for _, text, _ in own)
                part = {"pages": 1, "many": len(own) > 1, "letters": letters, "links": sum(n for _, _, n in own), "text": texts}
            else:
                part = fold(own, depth + 1)
            node["parts"][name] = part
            node["letters"] += part["letters"]
            node["links"] += part["links"]
        return node

    whole = fold([(path.split("/")[1:], text, n) for path, text, n in blocks], 0)
    return whole | {"variants": [page]}


def align(order: list[list[str]], other: list[list[str]]) -> list[list[str]]:
    """Two sequences of groups as one; groups that one of them passes again or in another order become one group."""
    order, at = [list(group) for group in order], -1
    for group in other:
        known = [i for i, own in enumerate(order) if not set(own).isdisjoint(group)]
        if not known:
            at += 1
            order.insert(at, list(group))
            continue
        low, high = known[0], max(known[-1], at)
        merged = list(dict.fromkeys([name for own in order[low : high + 1] for name in own] + group))
        order[low : high + 1] = [merged]
        at = low
    return order


def merge_wrappers(one: dict, other: dict) -> dict:
    """The wrapper of all pages of both: text that differs becomes a slot (``text`` None)."""
    merged = {
        "pages": one["pages"] + other["pages"], "many": one["many"] or other["many"],
        "letters": one["letters"] + other["letters"], "links": one["links"] + other["links"],
    }
    if "text" in one:
        return merged | {"text": one["text"] if one["text"] == other["text"] else None}
    parts = dict(one["parts"])
    for name, part in other["parts"].items():
        parts[name] = merge_wrappers(parts[name], part) if name in parts else part
    merged |= {"order": one["order"] if one["order"] == other["order"] else align(one["order"], other["order"]), "parts": parts}
    if "variants" in one:
        merged["variants"] = sorted({*one["variants"], *other["variants"]})[:FEW_PAGES]
    return merged


def expression(wrapper: dict) -> str:
    """The wrapper as text: ``#`` a slot, ``=`` fixed text, ``?`` optional and ``+`` repeated parts."""

    def part(name: str, node: dict, pages: int) -> str:
        inner = ("#" if node["text"] is None else "=") if name == "#" else f"<{name}>{content(node)}</>"
        return inner + ("?" if node["pages"] < pages else "")

    def content(node: dict) -> str:
        groups = []
        for group in node["order"]:
            inner = "".join(part(name, node["parts"][name], node["pages"] if len(group) == 1 else 1 << 62) for name in group)
            several = len(group) > 1 or node["parts"][group[0]]["many"]
            groups.append(f"({inner})+" if several else inner)
        return "".join(groups)

    return content(wrapper)


def article_regions(wrapper: dict) -> list[list[str]]:
    """Paths of the blocks that hold the article, as regions in order of preference; a page uses the first it has."""
    landmarks: dict[str, list[str]] = {"article": [], "main": []}

    def holds_landmark(node: dict) -> bool:
        return any(name.split(".")[0] in landmarks and not name.endswith(MARK) or "parts" in part and holds_landmark(part)
                   for name, part in node.get("parts", {}).items())

    def furniture(name: str, node: dict, inside: bool) -> bool:
        if name.endswith(MARK):
            return inside or not holds_landmark(node)
        return not inside and name.split(".")[0] == "header" and not holds_landmark(node)

    def paths(node: dict, path: str, inside: bool, wanted=lambda slot: True) -> list[str]:
        found = []
        for name, part in node["parts"].items():
            if name == "#":
                found += [path] if wanted(part) else []
            elif not furniture(name, part, inside):
                found += paths(part, f"{path}/{name}", inside, wanted)
        return found

    def search(node: dict, path: str) -> None:
        for name, part in node["parts"].items():
            if name == "#" or furniture(name, part, False):
                continue
            kind = name.split(".")[0]
            if kind in landmarks:
                landmarks[kind] += paths(part, f"{path}/{name}", True)
            if kind != "article":
                search(part, f"{path}/{name}")

    search(wrapper, "")
    known = len(wrapper["variants"]) >= FEW_PAGES

    def is_data(slot: dict) -> bool:
        template = known and slot["text"] is not None and slot["pages"] * 2 > wrapper["pages"]
        return not template and slot["links"] * 2 <= slot["letters"]

    def data_letters(name: str, node: dict) -> int:
        if name == "#":
            return node["letters"] if is_data(node) else 0
        return 0 if furniture(name, node, False) else sum(data_letters(*part) for part in node["parts"].items())

    node, path = wrapper, ""
    while True:  # down to the element that holds nearly all text that is neither template nor links
        sizes = {name: data_letters(name, part) for name, part in node["parts"].items()}
        name = max(sizes, key=sizes.get, default="#")
        if name.split(".")[0] in TEXT_BLOCKS or sizes[name] * 10 < sum(sizes.values()) * 9:
            break
        node, path = node["parts"][name], f"{path}/{name}"
    regions = [landmarks["article"], landmarks["main"], paths(node, path, False, is_data), paths(wrapper, "", False)]
    return [region for region in regions if region]


@lru_cache(4_096)
def _regions(text: str | None) -> list[frozenset[str]]:
    return [frozenset(region) for region in json.loads(text or "[]")]


def article_text(html: str | None, regions: list[frozenset[str]]) -> str:
    """The blocks of a page that lie in the first region it has, joined by spaces."""
    blocks = page_blocks(html)
    for region in regions:
        if chosen := [text for path, text, _ in blocks if path in region]:
            return " ".join(chosen)
    return ""


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    return pages.select("page_id", "url", F.coalesce(host, F.lit("")).alias("host"), "html")


def infer_wrappers(pages: DataFrame, most_hosts: int = 2_000) -> DataFrame:
    """(host, pages, wrapper, regions): one wrapper per host of ``pages`` (url, html).

    ``wrapper`` is the inferred expression as text, ``regions`` the paths of article blocks as JSON.  Pages
    without a host share one wrapper; pages without text add nothing.  Each task merges its own pages first,
    so a host with very many pages sends one wrapper per task.  A task hands its wrappers on when it holds
    those of ``most_hosts`` hosts.
    """

    def batch(wrappers: dict[str, dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array([json.dumps(w) for w in wrappers.values()], pa.string())],
                                          ["host", "wrapper"])

    def own_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, dict] = {}
        for rows in batches:
            for host, html in zip(rows["host"].to_pylist(), rows["html"], strict=True):
                if blocks := page_blocks(html.as_py()):
                    page = page_wrapper(blocks)
                    held[host] = merge_wrappers(held[host], page) if host in held else page
                if len(held) >= most_hosts:
                    yield batch(held)
                    held = {}
        if held:
            yield batch(held)

    def all_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, merged = None, {}

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"host": last, "pages": merged["pages"], "wrapper": expression(merged),
                                                "regions": json.dumps(article_regions(merged))}])

        for rows in batches:
            for host, text in zip(rows["host"].to_pylist(), rows["wrapper"], strict=True):
                part = json.loads(text.as_py())
                if last is not None and host != last:
                    yield finished()
                merged = merge_wrappers(merged, part) if host == last else part
                last = host
        if last is not None:
            yield finished()

    parts = _with_host(pages.withColumn("page_id", F.lit(0))).select("host", "html").mapInArrow(own_pages, "host string, wrapper string")
    return parts.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(
        all_parts, "host string, pages long, wrapper string, regions string")


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of every page, from its whole html.

    The article is what stands in ``article`` elements, else in ``main``, else in the element that holds nearly
    all text that differs from page to page.  Menus, headers, footers, sidebars, notices, adverts, forms and
    reader comments are left out.  Blocks are joined by one space; nothing is shortened.  Pages with null or
    empty html have an empty text.  Every row gives a row, repeats included; other columns are ignored.
    """
    wrappers = Scratch(pages.sparkSession, "page-wrappers").write(infer_wrappers(pages).select("host", "regions"))
    kind = dict(pages.dtypes)["page_id"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [article_text(html.as_py(), _regions(regions.as_py())) for html, regions in zip(rows["html"], rows["regions"], strict=True)]
            yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    placed = _with_host(pages).join(wrappers, "host", "left").select("page_id", "url", "html", "regions")
    return placed.mapInArrow(extract, f"page_id {kind}, url string, text string")


def page_articles(spark, tables_dir: str) -> DataFrame:
    """Main text and its length of every row of ``pages``."""
    return extract_articles(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
