"""Main text of web pages with wrappers inferred from pages of the same host.

Pages of one host come from few templates. Their element streams are aligned one
after the other: neighbouring elements of one kind become a repeated group, elements
that only some pages have become optional, and text that differs becomes a slot. The
result is a regular expression without unions, the wrapper. A page's main text is read
in its branch with the article or, without one, from all of the page but the furniture.
"""

from __future__ import annotations

import functools
import html
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.tables import if_small, written
from plantpulse.llm.url_rules import url_parts

HOSTS_AT_ONCE = 1000  # wrappers that a task holds before it passes them on

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|select|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
CLOSED_BY_BLOCK = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6"))
CHROME = frozenset("nav footer aside form menu dialog head".split())
# Words in class, id or role that name what is not the article.
CHROME_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
                         "masthead menu nav navbar navigation newsletter notice pagination popup promo related share sharing "
                         "sidebar social sponsor sponsored subscribe toolbar widget".split())

BY_TAG, BY_LABEL = 1, 2


@dataclass
class Node:
    """An element of a page or of a wrapper. ``text`` is its own text; in a wrapper None marks a slot."""

    name: str
    chrome: bool = False
    text: str | None = ""
    children: list[Node] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    slot_size: int = 0


def events(source: str) -> Iterator[tuple[str, str, bool]]:
    """(kind, value, chrome): ``open`` and ``close`` of block elements, by name, and ``text``.

    A word in a label makes no furniture of what holds the page's largest article or
    main element or, in a page without either, four fifths of its text.
    """
    found = list(marked_events(source))
    spared = main_elements(found) if any(chrome == BY_LABEL for *_, chrome in found) else ()
    for i, (kind, value, chrome) in enumerate(found):
        yield kind, value, chrome == BY_TAG or chrome == BY_LABEL and i not in spared


def main_elements(found: list[tuple[str, str, int]]) -> set[int]:
    """Places in ``found`` where the elements around the main text open."""
    total, hidden, stack, held, named = 0, 0, [], {}, []
    for i, (kind, value, chrome) in enumerate(found):
        if kind == "text":
            total += 0 if hidden else len(value.strip())
        elif kind == "open":
            hidden += bool(hidden or chrome == BY_TAG)
            stack.append((i, total))
        else:
            at, before = stack[-1]
            held[at] = total - before
            if value in ("article", "main") and total > before:
                named.append((value == "article", total - before, [at for at, _ in stack]))
            stack.pop()
            hidden = max(0, hidden - 1)
    return set(max(named)[2]) if named else {at for at, n in held.items() if n and n >= 0.8 * total}


def marked_events(source: str) -> Iterator[tuple[str, str, int]]:
    """The events of a page, with what makes an element furniture: ``BY_TAG``, ``BY_LABEL`` or 0."""
    at, stack = 0, []
    for m in TOKEN.finditer(source):
        if m.start() > at:
            yield "text", source[at:m.start()], 0
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "br":
            yield "text", " ", 0
        if tag not in BLOCKS:
            continue
        if m["end"]:
            if tag in stack:
                while (top := stack.pop()) != tag:
                    yield "close", top, 0
                yield "close", tag, 0
            continue
        while stack and (stack[-1] in CLOSED_BY_BLOCK or stack[-1] == tag in ("li", "td", "th", "tr", "dt", "dd")):
            yield "close", stack.pop(), 0
        words = {w for v in LABEL.findall(m["rest"] or "") for w in re.split(r"[^a-z]+", "".join(v).lower())}
        chrome = BY_TAG if tag in CHROME or tag == "header" and not {"article", "main"} & set(stack) else 0
        # An article inside another one can be a comment; others are text whatever their labels say.
        if not chrome and words & CHROME_WORDS and (tag not in ("html", "body", "main", "article") or tag == "article" and tag in stack):
            chrome = BY_LABEL
        if tag == "hr":
            yield "open", tag, chrome
            yield "close", tag, 0
            continue
        stack.append(tag)
        yield "open", tag, chrome
    if at < len(source):
        yield "text", source[at:], 0
    while stack:
        yield "close", stack.pop(), 0


def page_tree(source: str) -> Node:
    """A page as a tree with neighbouring elements of one kind merged into repeated groups."""
    root = Node("")
    path = [root]
    for kind, value, chrome in events(source):
        if kind == "open":
            path.append(Node(value, chrome))
        elif kind == "close":
            node = path.pop()
            brothers = path[-1].children
            if brothers and (brothers[-1].name, brothers[-1].chrome) == (node.name, node.chrome):
                brothers[-1] = merged(brothers[-1], node)
                brothers[-1].repeated = True
            else:
                brothers.append(node)
        else:
            path[-1].text += value
            path[-1].slot_size += len(value.strip())
    return root


def merged(a: Node, b: Node) -> Node:
    """The wrapper of two elements of one kind: unequal text is a slot, children that one of them lacks are optional."""
    out = Node(a.name, a.chrome, a.text if a.text == b.text else None, [], a.optional or b.optional, a.repeated or b.repeated,
               a.slot_size + b.slot_size)
    names = [[(c.name, c.chrome) for c in n.children] for n in (a, b)]
    same = [("equal", 0, len(names[0]), 0, len(names[1]))]
    for step, i, j, k, m in same if names[0] == names[1] else SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if step == "equal":
            out.children += [merged(x, y) for x, y in zip(a.children[i:j], b.children[k:m])]
        else:
            for c in [*a.children[i:j], *b.children[k:m]]:
                c.optional = True
                out.children.append(c)
    return out


def expression(node: Node) -> str:
    """The wrapper as a regular expression over elements, with ``#`` for text slots."""
    inner = ("#" if node.text is None else "") + "".join(map(expression, node.children))
    return f"<{node.name}>{inner}</{node.name}>" if not (node.repeated or node.optional) else (
        f"(<{node.name}>{inner}</{node.name}>)" + ("*" if node.repeated and node.optional else "+" if node.repeated else "?"))


def main_branch(wrapper: Node) -> str:
    """Path of the elements that hold the main text: the largest article or else main element; empty without either.

    Elements on one path count together, so the order in which pages were merged does not matter.
    """
    found: Counter[tuple[bool, str]] = Counter()

    def size(node: Node) -> int:
        return 0 if node.chrome else node.slot_size + sum(map(size, node.children))

    def visit(node: Node, path: str) -> None:
        for c in node.children:
            if not c.chrome:
                own = f"{path}/{c.name}"
                if c.name in ("article", "main"):
                    found[c.name == "article", own] += size(c)
                visit(c, own)

    visit(wrapper, "")
    return max(((article, n, path) for (article, path), n in found.items()), default=(False, 0, ""))[2]


def read_text(source: str, branch: str) -> str:
    """Text blocks of a page below ``branch``, without page furniture; of the whole page if it has no such branch."""
    blocks: dict[bool, list[str]] = {True: [], False: []}
    path, own, hidden, inside = [""], [], 0, 0

    def close_block() -> None:
        if own and (text := " ".join(html.unescape("".join(own)).split())):
            blocks[False].append(text)
            if inside:
                blocks[True].append(text)
        own.clear()

    seen = False
    for kind, value, chrome in events(source):
        if kind == "text":
            if not hidden:
                own.append(value)
            continue
        close_block()
        if kind == "open":
            path.append(f"{path[-1]}/{value}")
            if hidden or chrome:
                hidden += 1
            if inside or path[-1] == branch:
                inside += 1
                seen = True
        else:
            path.pop()
            hidden, inside = max(0, hidden - 1), max(0, inside - 1)
    close_block()
    return "\n".join(blocks[seen])


def partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, part): pickled wrappers of the pages (host, html) of one task, one or a few for each host."""
    found: dict[str | None, Node] = {}

    def packed() -> pa.RecordBatch:
        parts = pa.array(map(pickle.dumps, found.values()), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), parts], ["host", "part"])

    for batch in batches:
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            tree = page_tree(source)
            found[host] = merged(found[host], tree) if host in found else tree
            if len(found) >= HOSTS_AT_ONCE:
                yield packed()
                found.clear()
    yield packed()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host of (host, html): branch with the main text, and the wrapper's expression, from all its pages.

    Each task merges its own pages of a host first, so a host's pages never meet in one task.
    """
    def infer(key, rows):
        import pandas as pd
        wrapper = functools.reduce(merged, map(pickle.loads, rows["part"].sort_values()))
        return pd.DataFrame({"host": [key[0]], "branch": [main_branch(wrapper)], "wrapper": [expression(wrapper)]})

    parts = pages.where("html is not null").select("host", "html").mapInArrow(partial_wrappers, "host string, part binary")
    return parts.groupBy("host").applyInPandas(infer, "host string, branch string, wrapper string")


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of each page of (page_id, url, html): page_id, url, text and n_chars.

    Blocks follow in page order on lines of their own, with white space inside them as
    one space and character references decoded. A null or empty page has an empty
    text. Repeated pages are read one by one; pages without a host share a wrapper.
    """
    pages = pages.select("page_id", "url", "html", url_parts(F.col("url"))[0].alias("host"))
    wrappers = written(infer_wrappers(pages.select("host", "html")), "page_wrappers").select("host", "branch")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read_text(h or "", b or "") for h, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return (pages.join(if_small(wrappers), "host", "left").select("page_id", "url", "html", "branch")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long"))
