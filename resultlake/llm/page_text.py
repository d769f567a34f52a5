"""Main text of web pages by a tree-structured graphical model.

A page becomes a tree of block elements with text blocks as leaves.  Every
element is in one of three states: everything in it is main text, nothing is, or
both occur.  Potentials tie a node's state to its parent's, and its tag, names
and text to its own.  Sum-product messages up and down the tree give each text
block its probability of being main text, in time linear in the page.

A paragraph inside a mixed element is mostly main text and a list mostly is not,
so a tag's potential depends on both states.  The potentials are counts over
labelled pages: a page and its main text, one block per line.

Defined cases: a null or empty page has the empty text; unclosed elements end
with their parent; scripts, styles, comments and form fields never give text;
formulas do.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import prod

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultlake.session import ship_package

# Weight of evidence that siblings repeat (tags and the form of text), beside that of names: lists of like nodes are not independent.
REPEATED = 0.5
NONE, ALL, SOME = 0, 1, 2
STATES = (NONE, ALL, SOME)
# Elements whose content is never text of the page: those that hold no tags, so that an unclosed one takes the rest of the page, and others.
RAW = "script|style|noscript|textarea|title|iframe"
UNSEEN = frozenset({*RAW.split("|"), "template", "svg", "select", "option", "button", "object", "canvas", "annotation", "annotation-xml"})
# Parts of formulas.  They stay in the line, with a space between them.
FORMULA = frozenset(
    "math mrow mi mn mo ms mtext mspace mstyle mpadded mphantom merror mfrac msqrt mroot msub msup msubsup munder mover "
    "munderover mmultiscripts mprescripts mtable mtr mtd maction menclose mfenced semantics".split()
)
# Elements that do not break a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter nobr output "
    "progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr link meta source track area col embed param".split()
) | FORMULA
VOID = frozenset({"hr", "base", "basefont", "frame", "keygen"})
# A new element of the first kind ends an open one of the second, up to the nearest of the third.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])[^<>]*+(?<!/)>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_UNSEEN = re.compile(rf"<(?:{'|'.join(sorted(UNSEEN))})(?=[\s/>])", re.I)
# A quote that is never closed ends with its tag.  Nothing is tried twice, so broken pages take no longer.
_TAG = re.compile(r"""<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?/][^<>]*+>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_WORD = re.compile(r"[a-z]+")
# In a name such as "layout-with-sidebar", what follows these words is something that the element has, not what it is.
HAVING = frozenset({"with", "has", "no", "without"})


def _seen(source: str) -> str:
    """The page without elements that give no text; an unclosed one ends at the next tag that breaks the line."""
    page = _HIDDEN.sub(" ", source)
    if not _UNSEEN.search(page):
        return page
    cuts: list[tuple[int, int]] = []
    open_tags: list[tuple[str, int]] = []
    is_open: Counter[str] = Counter()
    breaks: dict[int, int] = {}  # start of an unseen element -> next tag that breaks the line
    last = None

    def close(at: int) -> None:
        cuts.extend((start, breaks.get(start, len(page))) for name, start in open_tags[at:] if name in UNSEEN)
        is_open.subtract(name for name, _ in open_tags[at:])
        del open_tags[at:]

    for tag in _TAG.finditer(page):
        name = (tag[2] or "").lower()
        if not name or name in INLINE or name in VOID:
            continue
        if last is not None:
            breaks[last] = tag.start()
            last = None
        if tag[1]:
            if is_open[name]:
                at = next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name)
                if name in UNSEEN:
                    breaks[open_tags[at][1]] = tag.end()
                close(at)
        elif not tag[3].endswith("/"):
            open_tags.append((name, tag.start()))
            is_open[name] += 1
            last = tag.start() if name in UNSEEN else None
        elif name in UNSEEN:
            cuts.append(tag.span())
    close(0)
    parts, done = [], 0
    for start, end in sorted(cuts):
        if start >= done:
            parts += [page[done:start], " "]
        done = max(done, end)
    return "".join([*parts, page[done:]])


class Page:
    """Nodes in page order: parent positions, features, and the text of the leaves (null for elements)."""

    def __init__(self, source: str | None):
        self.parents, self.features, self.texts = [-1], [("root",)], [None]
        lengths: dict[int, tuple[int, int]] = {}  # text block -> its length and how much of it is links
        open_nodes, open_tags = [0], ["#page"]
        is_open: Counter[str] = Counter()
        text: list[str] = []
        linked, in_link = 0, False

        def end_block() -> None:
            nonlocal linked
            words = html.unescape("".join(text)).split()
            if words:
                whole = " ".join(words)
                lengths[len(self.parents)] = len(whole) + 1, linked
                self.parents.append(open_nodes[-1])
                self.features.append((f"{min(len(words), 64).bit_length()} long", _links(len(whole) + 1, linked), _ending(whole)))
                self.texts.append(whole)
            text.clear()
            linked = 0

        def close(at: int) -> None:
            is_open.subtract(open_tags[at:])
            del open_nodes[at:], open_tags[at:]

        page, at = _seen(source or ""), 0
        for tag in _TAG.finditer(page):
            if tag.start() > at:
                text.append(page[at : tag.start()])
                linked += in_link and tag.start() - at
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if name in INLINE:
                if name == "a":
                    in_link = not tag[1]
                elif name == "br" or name in FORMULA and not tag[1]:
                    text.append(" ")
                continue
            end_block()
            in_link = False
            if tag[1]:
                if is_open[name]:
                    close(next(i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i] == name))
                continue
            if open_tags[-1] == "p":  # a block ends an open paragraph
                close(len(open_tags) - 1)
            ended, within = _ENDS.get(name, ((), ()))
            for i in range(len(open_tags) - 1, 0, -1) if any(is_open[e] for e in ended) else ():
                if open_tags[i] in within:
                    break
                if open_tags[i] in ended:
                    close(i)
                    break
            self.parents.append(open_nodes[-1])
            self.features.append(_element_features(name, tag[3]))
            self.texts.append(None)
            if name not in VOID:
                open_nodes.append(len(self.parents) - 1)
                open_tags.append(name)
                is_open[name] += 1
        text.append(page[at:])
        end_block()
        within = [lengths.get(i, (0, 0)) for i in range(len(self.parents))]
        for i in range(len(within) - 1, 0, -1):  # children come after their parents
            up = self.parents[i]
            within[up] = within[up][0] + within[i][0], within[up][1] + within[i][1]
            if self.texts[i] is None:
                self.features[i] += (f"{_links(*within[i])} inside",)


def _element_features(name: str, attributes: str) -> tuple[str, ...]:
    names = set()
    for value in _NAMES.findall(attributes) if attributes else ():
        for part in "".join(value).lower().split():
            having = False
            for word in _WORD.findall(part):
                having = having or word in HAVING
                names.add(f"with {word}" if having else word)
    return (f"<{name}>", *sorted(names))


def _links(length: int, linked: int) -> str:
    return "linked" if 2 * linked > length else "some links" if linked else "no links"


def _ending(text: str) -> str:
    return "sentence" if text[-1] in ".!?…:\"'”»)" else "phrase"


def label(page: Page, main_text: str | None) -> list[int]:
    """State of every node, given the page's main text with a block per line."""
    lines = {" ".join(line.split()) for line in (main_text or "").split("\n")}
    states: list[int | None] = [None if t is None else (ALL if t in lines else NONE) for t in page.texts]
    for i in range(len(states) - 1, -1, -1):  # children come after their parents
        if states[i] is None:
            states[i] = NONE
        elif i:
            up = page.parents[i]
            states[up] = states[i] if states[up] in (None, states[i]) else SOME
    return states


class Model:
    """Potentials from counts of (kind, what, state), and inference with them."""

    def __init__(self, counts: dict[tuple[str, str, int], int]):
        self.counts = counts
        self.sums: dict[tuple[str, int], int] = {}
        for (kind, _, state), n in counts.items():
            self.sums[kind, state] = self.sums.get((kind, state), 0) + n
        self.known = {(kind, what) for kind, what, _ in counts}
        self.evidence = lru_cache(maxsize=50_000)(self._evidence)
        self.moves = lru_cache(maxsize=10_000)(self._moves)

    def _moves(self, tag: str) -> list[list[float]]:
        """Potential of a node with this tag per state of its parent and its own; text blocks have the tag ""."""
        seen = [[self.counts.get((f"under {up}", tag, down), 0) + 0.02 for down in STATES] for up in STATES]
        table = [[n / sum(row) for n in row] for row in seen]
        if not tag:
            for row in table:
                row[SOME] = 0.0
        return table

    def _evidence(self, features: tuple[str, ...], leaf: bool) -> list[float]:
        kind = "text has" if leaf else "element has"
        weights = [1.0 if not leaf and i else REPEATED for i in range(len(features))]
        known = [(f, w) for f, w in zip(features, weights) if (kind, f) in self.known]
        values = [prod(((self.counts.get((kind, f, s), 0) + 0.5) / (self.sums.get((kind, s), 0) + 50)) ** w for f, w in known) for s in STATES]
        top = max(values)
        return [v / top for v in values]

    def marginals(self, page: Page) -> list[float]:
        """Probability of being main text per node."""
        n = len(page.parents)
        own = [self.evidence(f, t is not None) for f, t in zip(page.features, page.texts)]
        moves = [self.moves(f[0] if t is None else "") for f, t in zip(page.features, page.texts)]
        below = [list(e) for e in own]  # evidence of a node and everything under it
        sent: list[list[float]] = [[1.0] * 3] * n
        for i in range(n - 1, 0, -1):
            b = below[i]
            message = [m[0] * b[0] + m[1] * b[1] + m[2] * b[2] for m in moves[i]]
            top = max(message)
            sent[i] = message = [x / top for x in message]
            up = below[page.parents[i]]
            for s in STATES:
                up[s] *= message[s]
            top = max(up)
            if top < 1e-100:
                up[:] = [x / top for x in up]
        above = [[1.0] * 3] * n
        result = [0.0] * n
        for i in range(n):
            if i:
                up, message = page.parents[i], sent[i]
                rest = [above[up][s] * below[up][s] / message[s] for s in STATES]
                above[i] = [sum(rest[s] * moves[i][s][d] for s in STATES) for d in STATES]
                top = max(above[i])
                above[i] = [x / top for x in above[i]]
            belief = [a * b for a, b in zip(above[i], below[i])]
            result[i] = belief[ALL] / sum(belief)
        return result

    def main_text(self, source: str | None) -> str:
        page = Page(source)
        return "\n".join(t for t, p in zip(page.texts, self.marginals(page)) if t is not None and p > 0.5)


def fit(labelled: DataFrame, page: str = "html", main_text: str = "main_text") -> Model:
    """Train on labelled pages.  Only counts reach the driver, as many as the pages have distinct tags and names."""
    ship_package()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for source, text in zip(batch["page"], batch["text"]):
                tree = Page(source)
                states = label(tree, text)
                for i, (features, state) in enumerate(zip(tree.features, states)):
                    kind = "element" if tree.texts[i] is None else "text"
                    rows += [(f"{kind} has", f, state) for f in features]
                    if i:
                        rows.append((f"under {states[tree.parents[i]]}", features[0] if kind == "element" else "", state))
        yield pd.DataFrame(rows, columns=["kind", "what", "state"])

    seen = labelled.select(F.col(page).alias("page"), F.col(main_text).alias("text")).mapInPandas(count, "kind string, what string, state int")
    counted = seen.groupBy("kind", "what", "state").agg(F.count("*").alias("n"))
    return Model({(r["kind"], r["what"], r["state"]): r["n"] for r in counted.collect()})


def extract(pages: DataFrame, model: Model, page: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text in column ``name``, in place of ``page``."""
    ship_package()
    counts = model.counts

    @F.pandas_udf("string")
    def main_text(sources: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = Model(counts)
        for batch in sources:
            yield pd.Series([own.main_text(s) for s in batch], dtype=object)

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (page, name)]
    return pages.select(*others, main_text(F.col(page)).alias(name))
