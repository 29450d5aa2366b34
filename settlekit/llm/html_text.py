"""Main text of web pages: a probability tree over the elements tells content from the rest."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)(?:>|\Z)", re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Elements whose content is no markup; what they hold is never text of the page.
UNSEEN = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "object", "select"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# A new element of the group ends an open one, unless an element named last stands between.
ENDS = {
    **{t: ({"li"}, {"ul", "ol", "menu"}) for t in ("li",)},
    **{t: ({"dt", "dd"}, {"dl"}) for t in ("dt", "dd")},
    **{t: ({"td", "th"}, {"tr", "table"}) for t in ("td", "th")},
    "tr": ({"tr"}, {"table"}),
}
STATES = ("other", "content", "mixed")
# What names of elements usually mean, as that many observations beside the learned ones.
HINT_WEIGHT = 200.0
HINTS = {
    "other": (
        "nav aside footer form menu button dialog fieldset navigation navbar breadcrumb breadcrumbs sidebar header masthead "
        "banner ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent notice alert newsletter subscribe "
        "subscription share sharing social related recommended comment comments reply replies respond disqus pagination "
        "pager popup modal overlay login signup search widget copyright complementary contentinfo"),
    "content": "article main post entry story content text",
    "mixed": "root html body page wrapper container",
}
# Paragraphs, lists and long texts stand in articles and in comments alike, so they only tip the scales.
GENERAL_WEIGHT = 0.02


class Page(NamedTuple):
    """The block elements of a page in order, each with its parent's number, its names and its own text."""

    parent: list[int]
    names: list[list[str]]
    text: list[list[tuple[int, str]]]  # (place in the page, text)


def read_page(html: str) -> Page:
    """Block elements of ``html``; inline ones add their text to the block around them.

    Missing and stray end tags are tolerated, as browsers do for paragraphs, lists and tables.
    """
    page = Page([-1], [["root"]], [[]])
    stack = [("root", 0)]  # open elements: tag, and number of the block that takes their text
    at, place = 0, 0

    def say(text: str) -> None:
        nonlocal place
        if text:
            place += 1
            page.text[stack[-1][1]].append((place, text))

    while token := TOKEN.search(html, at):
        closing, tag, attributes = token.groups()
        tag = tag and tag.lower()
        say(html[at:token.start()])
        at = token.end()
        if not tag:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth and (tag not in INLINE or all(t in INLINE for t, _ in stack[depth:])):
                del stack[depth:]
        elif tag == "svg" and attributes.endswith("/"):
            continue
        elif tag in UNSEEN:
            close = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
            at = close.end() if close else len(html)
        elif tag in EMPTY:
            if tag in ("br", "hr"):
                say(" ")
        elif tag in INLINE:
            stack.append((tag, stack[-1][1]))
        else:
            ends, within = ENDS.get(tag, ({"p"}, {"table", "button"}))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] in within or stack[i][0] not in INLINE and "p" in ends:
                    break
            found = NAMES.findall(attributes)
            words = {w.lower() for value in found for w in WORD.findall("".join(value))}
            page.parent.append(stack[-1][1])
            page.names.append([f"<{tag}>", *sorted(words)])
            page.text.append([])
            stack.append((tag, len(page.parent) - 1))
    say(html[at:])
    return page


def block_text(parts: list[tuple[int, str]]) -> str:
    return " ".join(unescape("".join(t for _, t in parts)).split())


def features(page: Page) -> list[list[str]]:
    """Per block its tag, the words of its class, id and role, and how much text it holds itself."""
    sizes = (sum(len(t) for _, t in text) for text in page.text)
    return [[*names, f"size {min(size, 1000).bit_length() // 2}"] for names, size in zip(page.names, sizes)]


def true_states(page: Page, article: str) -> list[int]:
    """Label each block by whether its text is in the known ``article``; blocks around both kinds are mixed."""
    done = 0
    holds = np.zeros((len(page.parent), 2), bool)
    for i, text in enumerate(map(block_text, page.text)):
        if text:
            follows = article.startswith(text, done)
            known = follows or len(text) >= 20 and text in article
            done += (len(text) + 1) * follows
            holds[i, int(known)] = True
    for i in range(len(page.parent) - 1, 0, -1):
        holds[page.parent[i]] |= holds[i]
    return [2 if other and content else int(content) for other, content in holds]


class PageModel(NamedTuple):
    names: dict[str, int]
    scores: np.ndarray  # how much every name (rows; the last is for unknown ones) speaks for each state
    links: np.ndarray  # log-probability of a state (columns) below a parent's state (rows)


def learn(labelled: DataFrame) -> PageModel:
    """Count names and parent-child states over ``labelled`` pages (html, article), spread over the cluster.

    Common meanings of element names are added as observations, so pages with elements that the
    labelled ones lack are still told apart.
    """
    def counts(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[str, int], int] = {}
        for batch in found:
            for html, article in zip(batch.column("html").to_pylist(), batch.column("article").to_pylist()):
                page = read_page(html)
                states = true_states(page, " ".join(article.split()))
                for state, parent, names in zip(states, page.parent, features(page)):
                    above = [f"below {STATES[states[parent]]}"] if parent >= 0 else []
                    for name in names + above:
                        total[name, state] = total.get((name, state), 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in total], pa.string()), pa.array([s for _, s in total], pa.int64()), pa.array(list(total.values()), pa.int64())],
            ["name", "state", "n"])

    known = labelled.where("html is not null and article is not null").select("html", "article")
    seen = known.mapInArrow(counts, "name string, state long, n long").groupBy("name", "state").agg(F.sum("n").alias("n")).collect()
    total: dict[str, np.ndarray] = {}
    for name, state, n in seen:
        total.setdefault(name, np.zeros(3))[state] += n
    links = np.array([total.pop(f"below {s}", np.zeros(3)) for s in STATES]) + [[500, 1, 1], [5, 50, 5], [5, 5, 5]]
    for state, words in HINTS.items():
        for word in words.split():
            for name in (word, f"<{word}>"):
                total.setdefault(name, np.zeros(3))[STATES.index(state)] += HINT_WEIGHT
    table = np.array([*total.values(), np.zeros(3)])
    scores = np.log(table + 0.002 * table.sum(1, keepdims=True) + 0.5)
    scores -= scores.mean(1, keepdims=True)
    telling = {f"<{word}>" for words in HINTS.values() for word in words.split()}
    general = [name[0] == "<" and name not in telling or name.startswith("size ") for name in total]
    scores[:-1][general] *= GENERAL_WEIGHT
    return PageModel({name: i for i, name in enumerate(total)}, scores, np.log(links / links.sum(1, keepdims=True)))


def marginals(parent: np.ndarray, own: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Probability of every state for every node of a forest, by passing messages up and then down.

    ``parent`` is -1 for roots and otherwise smaller than the node's own number. All nodes of one depth
    are treated at once.
    """
    depth = np.zeros(len(parent), np.int64)
    above = parent.copy()
    while (going := above >= 0).any():
        depth += going
        above = np.where(going, parent[above], -1)
    levels = [np.flatnonzero(depth == d) for d in range(1, depth.max(initial=0) + 1)]
    belief = own.copy()
    sent = np.zeros_like(own)
    for nodes in reversed(levels):
        sent[nodes] = np.logaddexp.reduce(links[None] + belief[nodes][:, None], axis=2)
        np.add.at(belief, parent[nodes], sent[nodes])
    for nodes in levels:
        rest = belief[parent[nodes]] - sent[nodes]
        rest -= np.logaddexp.reduce(rest, axis=1, keepdims=True)
        belief[nodes] += np.logaddexp.reduce(rest[:, :, None] + links[None], axis=1)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def main_texts(pages: list[str], model: PageModel) -> list[str]:
    read = [read_page(p) for p in pages]
    sizes = np.array([len(p.parent) for p in read])
    first = np.cumsum(sizes) - sizes
    parent = np.concatenate([np.where((a := np.array(p.parent)) < 0, -1, a + f) for p, f in zip(read, first)])
    names = [[model.names.get(n, len(model.names)) for n in block] for p in read for block in features(p)]
    starts = np.cumsum([0, *map(len, names)])[:-1]
    own = np.add.reduceat(model.scores[[n for block in names for n in block]], starts)
    other = marginals(parent, own, model.links)[:, 0]
    texts = []
    for page, at in zip(read, first):
        kept = [text for i, text in enumerate(page.text) if text and other[at + i] < 0.5]
        # A block's text may go on after an element inside it, so parts are put in page order.
        runs: list[list[tuple[int, str]]] = []
        for part, block in sorted((part, i) for i, text in enumerate(kept) for part in text):
            if runs and runs[-1][0][0] == block:
                runs[-1].append((block, part[1]))
            else:
                runs.append([(block, part[1])])
        texts.append(" ".join(filter(None, map(block_text, runs))))
    return texts


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """Columns page_id, url, text and n_chars: the main text of every page of ``pages`` (page_id, url, html).

    A block is kept if it is content or holds content with likelihood over one half, given its own names,
    its parents and its children. References are decoded, white space in a block becomes one space, and
    blocks are joined by one. A null or empty page has an empty text. Repeated rows stay, and other columns
    are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)  # one row for each element name of the sample

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = main_texts([h or "" for h in part.column("html").to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(batches, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, data_dir: str, sample_pages: int = 2000) -> DataFrame:
    """Main text of every page, learned from about ``sample_pages`` pages whose document is known.

    A page's path ends with the number of the document it shows.
    """
    pages = read_table(spark, data_dir, "pages")
    share = min(1.0, sample_pages / max(1, pages.count()))
    number = F.regexp_extract("url", r"^[^?#]*/([0-9]{1,18})[^0-9/?#]*/?(?:[?#].*)?$", 1).try_cast("bigint")
    sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000).select("html", number.alias("doc_id"))
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.col("text").alias("article"))
    return extract_text(pages, learn(sample.join(documents, "doc_id")))
