"""The main text of web pages, by a tree-structured graphical model.

Every block element of a page is a variable, article or not, and so is an inline element with a class, id or role. Its own
features give it a potential, and so does each pair of parent and child. Messages passed up and down the tree (the sum-product
algorithm, exact on trees) give the probability that an element belongs to the article. All potentials are learned together from
labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.labelled_pages import labelled_pages
from ledgerflow.sources.tables import table_path

# Attributes are read without going back, so a tag that is never closed costs no more than its length.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+|[^<>]*+)>""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LABEL = re.compile(r"data-main=([01])")
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An opening tag ends these open elements, up to the nearest element that can hold them.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_HOLDS = frozenset("ul ol dl table tbody thead select body div section article".split())
_SECTIONS = frozenset("article main section nav header footer aside form menu dialog address fieldset button".split())
_INSIDE_P = frozenset("li td th tr".split())


class Element:
    """An element of a page: its parent's number, features, label (0 but in labelled pages), and how much of its text is in links."""

    __slots__ = ("parent", "tag", "names", "label", "chars", "linked")

    def __init__(self, parent: int, tag: str, attributes: str, label: int):
        self.parent, self.tag, self.label, self.chars, self.linked = parent, tag, label, 0, 0
        self.names = [w for m in _ATTRIBUTE.findall(attributes) for w in re.split(r"[^a-z]+", "".join(m).lower()) if w] if "=" in attributes else []

    def features(self) -> list[str]:
        """What speaks for or against an element itself; plain ones such as paragraphs follow what surrounds them."""
        own = [f"<{self.tag}>"] if self.tag in _SECTIONS else []
        return own + self.names + (["links"] if self.chars and 10 * self.linked >= 9 * self.chars else [])


def read_page(page: str) -> tuple[list[Element], list[list[tuple[int, str]]]]:
    """The elements of a page, parents first, and its lines, each as pieces of text with the number of their element.

    Block elements begin and end lines. Inline elements count as elements if they have a class, id or role. Scripts, styles,
    comments and markup are left out. Elements that pages leave open are closed as browsers do.
    """
    elements, lines = [Element(-1, "root", "", 0)], []
    # Tag and number of the open elements, and the place of the block element around each: its own, if it is one itself.
    stack: list[tuple[str, int, int]] = [("root", 0, 0)]
    # How many are open by tag, and by the block element around for inline ones; so a stray closing tag needs no search.
    opened: Counter[tuple[str, int]] = Counter()
    links, at, pending = False, 0, []

    def read(piece: str) -> None:
        if piece:
            pending.append((stack[-1][1], html.unescape(piece) if "&" in piece else piece))
            block, n = elements[stack[stack[-1][2]][1]], len(piece.strip())
            block.chars += n
            block.linked += n if links else 0

    def flush() -> None:
        if pending:
            lines.append(pending[:])
            pending.clear()

    def start(tag: str, attributes: str, around: int) -> None:
        label, parent = _LABEL.search(attributes) if "data-main" in attributes else None, stack[-1][1]
        elements.append(Element(parent, tag, attributes, int(label[1]) if label else elements[parent].label))
        enter(tag, len(elements) - 1, around)

    def enter(tag: str, number: int, around: int) -> None:
        opened[tag, around if around < len(stack) else -1] += 1
        stack.append((tag, number, around))

    def close(place: int) -> None:
        for i in range(place, len(stack)):
            tag, _, around = stack[i]
            opened[tag, around if around < i else -1] -= 1
        del stack[place:]

    def innermost(tag: str) -> int:
        return next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag)

    for token in _TOKEN.finditer(page):
        read(page[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag, around = token[3].lower(), stack[-1][2]
        if tag in _INLINE:
            if tag == "a":
                links = not token[2]
            elif tag == "br":
                pending.append((stack[-1][1], " "))
            if token[2]:
                if opened[tag, around]:
                    close(innermost(tag))
            elif tag not in _EMPTY:
                if _ATTRIBUTE.search(token[4]):
                    start(tag, token[4], around)
                elif around < len(stack) - 1:
                    enter(tag, stack[-1][1], around)
        elif token[2]:
            if opened[tag, -1]:
                flush()
                close(innermost(tag))
                links = False
        else:
            flush()
            if stack[around][0] == "p" and tag not in _INSIDE_P:
                close(around)
            for i in range(len(stack) - 1, 0, -1) if tag in _ENDS else ():
                if stack[i][0] in _ENDS[tag]:
                    close(i)
                elif stack[i][0] in _HOLDS:
                    break
            if tag not in _EMPTY:
                start(tag, token[4], len(stack))
    read(page[at:])
    flush()
    return elements, lines


def _odds(log_odds: float) -> float:
    return math.exp(max(-50.0, min(50.0, log_odds)))


class PageModel:
    """Potentials: ``own`` by feature, as log odds of article over not; ``pair`` by the states of parent and child."""

    def __init__(self, own: dict[str, float], pair: list[list[float]]):
        self.own, self.pair = own, pair

    def _pass_messages(self, elements: list[Element]) -> tuple[list[float], list[float], list[float]]:
        """Log odds of each element: from itself and what it holds, as told to its parent, and from the whole page."""
        n = len(elements)
        (p00, p01), (p10, p11) = self.pair
        below, up = [sum(self.own.get(f, 0.0) for f in e.features()) for e in elements], [0.0] * n
        for i in range(n - 1, 0, -1):
            odds = _odds(below[i])
            up[i] = math.log((p10 + p11 * odds) / (p00 + p01 * odds))
            below[elements[i].parent] += up[i]
        total = below[:]
        for i in range(1, n):
            odds = _odds(total[elements[i].parent] - up[i])
            total[i] += math.log((p01 + p11 * odds) / (p00 + p10 * odds))
        return below, up, total

    def marginals(self, elements: list[Element]) -> list[float]:
        """The probability of each element to belong to the article."""
        return [_odds(t) / (1 + _odds(t)) for t in self._pass_messages(elements)[2]]

    def learn(self, elements: list[Element], rate: float) -> None:
        """Make the labels of a page likelier: all potentials move by what is there less what the model expects."""
        below, up, total = self._pass_messages(elements)
        (p00, p01), (p10, p11) = self.pair
        missing = [[0.0, 0.0], [0.0, 0.0]]
        for i, e in enumerate(elements):
            for f in e.features():
                self.own[f] = (1 - 1e-4) * self.own.get(f, 0.0) + rate * (e.label - _odds(total[i]) / (1 + _odds(total[i])))
            if i:
                parent, child = _odds(total[e.parent] - up[i]), _odds(below[i])
                expected = [[p00, p01 * child], [p10 * parent, p11 * parent * child]]
                whole = sum(map(sum, expected))
                missing[elements[e.parent].label][e.label] += 1
                for s, t in product((0, 1), repeat=2):
                    missing[s][t] -= expected[s][t] / whole
        self.pair = [[self.pair[s][t] * math.exp(rate * missing[s][t] / len(elements)) for t in (0, 1)] for s in (0, 1)]


def train_pages(pages: Iterable[str], rounds: int = 12, rate: float = 0.5) -> PageModel:
    """Learn all potentials together, by gradient steps on the likelihood of the labels of whole pages."""
    model, read = PageModel({}, [[1.0, 1.0], [1.0, 1.0]]), [read_page(page)[0] for page in pages]
    for k in range(rounds):
        for elements in read:
            model.learn(elements, rate / (1 + k / 4))
    return model


@cache
def default_model() -> PageModel:
    return train_pages(labelled_pages())


def main_text(page: str | None, model: PageModel) -> str:
    """The article of one page: its blocks in page order, one a line, white space inside a block made single spaces."""
    if not page:
        return ""
    elements, lines = read_page(page)
    likely = model.marginals(elements)
    chosen = (" ".join("".join(piece for number, piece in line if likely[number] > 0.5).split()) for line in lines)
    return "\n".join(filter(None, chosen))


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, from its whole ``html``.

    ``text`` is empty for a page that is null, empty or without an article. Rows may repeat. Broken markup is read as far as
    it goes: an unclosed script or comment ends with the page.
    """
    model = model or default_model()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [main_text(page, model) for page in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=text, n_chars=[len(t) for t in text])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of each row of the ``pages`` table under ``path``."""
    return extract_main_text(spark.read.parquet(table_path(path, "pages")))
