"""Extract a page's main text by a minimum cut between content and boilerplate.

A page is cut into text blocks. Each block gets two costs from its evidence
(the elements around it, class and id words, link share, length, punctuation):
what it costs to call it boilerplate, and what it costs to call it content.
These are the capacities of its edges to the two terminals. Blocks that follow
one another, and blocks that share a parent element, are tied by smoothness
edges, stronger the closer they stand in the document tree. The cheapest cut
keeps related blocks together: a short line inside an article stays, a long
sentence inside a menu goes.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import map_batches

# Elements whose content is never text for a reader.
_RAW = r"script|style|title|noscript|template|svg|iframe|textarea|select|object"
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
    rf"|<({_RAW})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)""",
    re.I | re.S,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first kind ends an open element of the second.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_P_ENDERS = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
# Evidence of an element for content (positive) or boilerplate (negative); the innermost with any evidence decides.
_ELEMENT_EVIDENCE = {"article": 5.0, "main": 4.0, "nav": -8.0, "menu": -8.0, "footer": -8.0, "aside": -8.0, "header": -7.0, "form": -8.0, "button": -8.0, "dialog": -8.0}
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted related reply replies respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Some of these words also name the layout of a whole page. These never do.
_NEVER_LAYOUT = frozenset("ad ads adv advert adverts advertisement comment comments consent cookie cookies disqus gdpr newsletter notice related replies reply respond subscribe".split())
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLASS_EVIDENCE = -6.0
_BOILERPLATE = -4.0  # evidence below this is inherited by all that lies inside
_LIST_ITEMS = frozenset("li dt dd".split())
_SCALE = 100


@dataclass
class Block:
    """One run of text: its pieces, characters inside links, evidence from the tree, and its place there.

    ``depth`` counts the open elements around it, and ``shared`` those that the block before it lies in too.
    ``wrapper`` is the innermost element around it whose class words speak of boilerplate.
    """

    evidence: float
    parent: int
    depth: int
    shared: int
    wrapper: int
    listed: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _element_evidence(name: str, attributes: str, around: float, excused: bool) -> tuple[float, bool]:
    """An element's evidence, and whether its class words could instead name the layout of the page."""
    values = " ".join(re.sub("(?<=[a-z])(?=[A-Z])", "-", m[1] or m[2] or m[3] or "").lower() for m in _ATTRIBUTE.finditer(attributes))
    # "has-sidebar" tells of the page's layout, not of this element
    labels = [set(re.findall("[a-z]+", label)) for label in values.split() if not label.startswith(("has-", "with-", "no-"))]
    words = set().union(*labels)
    if name == "header" and around > 0:  # the head of an article holds its title
        return around, False
    if words & _BOILERPLATE_WORDS and name not in ("body", "html") and not excused and not any(label and label <= _CONTENT_WORDS for label in labels):
        return min(around, _CLASS_EVIDENCE), not words & _NEVER_LAYOUT
    if around < _BOILERPLATE:
        return around, False
    return _ELEMENT_EVIDENCE.get(name, 3.0 if words & _CONTENT_WORDS and around < 3 else around), False


def text_blocks(page: str) -> list[Block]:
    """Blocks with text, in page order; markup errors are read as browsers do, as far as blocks need it.

    An element with class words like "sidebar" that holds most of the page's
    text, and its articles or headings if there are any, is the page's layout. Its class words then count for nothing.
    """
    blocks, wrappers, heads = _read(page, frozenset())
    held = Counter()
    for b in blocks:
        held[b.wrapper] += len(b.text)
    total, n_heads = sum(held.values()), sum(heads.values())
    for wrapper in sorted(wrappers, reverse=True):
        around = wrappers[wrapper]
        held[around] += held[wrapper]
        heads[around] += heads[wrapper]
    layout = frozenset(w for w in wrappers if 2 * held[w] > total and (heads[w] or not n_heads))
    return _read(page, layout)[0] if layout else blocks


def _read(page: str, layout: frozenset[int]) -> tuple[list[Block], dict[int, int], Counter[int]]:
    """The blocks, the elements that could be layout with the next one around each, and the articles and headings in each."""
    blocks: list[Block] = []
    open_: list[tuple[str, int, float, int]] = [("", 0, 0.0, 0)]
    wrappers: dict[int, int] = {}
    heads: Counter[int] = Counter()
    names: Counter[str] = Counter()
    links = at = serial = shared = 0
    block = None

    def add(raw: str) -> None:
        nonlocal block, shared
        if raw:
            if block is None:
                listed = open_[-1][0] in _LIST_ITEMS
                block = Block(open_[-1][2], open_[-3 if listed else -2 :][0][1], len(open_), shared, open_[-1][3], listed)
                blocks.append(block)
                shared = len(open_)
            block.pieces.append(raw)
            block.linked += len(raw) * (links > 0)

    for m in _TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name == "a":
            links = 0 if m[2] else 1
        if name == "br":
            add(" ")
        if not name or name in _INLINE or name == "br":
            continue
        block = None
        if m[2]:
            while names[name]:
                closed = open_.pop()[0]
                names[closed] -= 1
                if closed == name:
                    break
            shared = min(shared, len(open_))
        elif name not in _VOID:
            ends = _ENDS.get(name, {"p"} if name in _P_ENDERS else ())
            while open_[-1][0] in ends:
                names[open_.pop()[0]] -= 1
            shared = min(shared, len(open_))
            serial += 1
            names[name] += 1
            evidence, wraps = _element_evidence(name, m[4] or "", open_[-1][2], serial in layout)
            if wraps:
                wrappers[serial] = open_[-1][3]
            open_.append((name, serial, evidence, serial if wraps else open_[-1][3]))
            heads[open_[-1][3]] += name in ("article", "main", "h1")
            links = 0
    add(page[at:])
    kept: list[Block] = []
    shared = 0
    for i, b in enumerate(blocks):
        b.text = " ".join(html.unescape("".join(b.pieces)).split())
        shared = min(shared, b.shared) if i else b.shared
        if b.text:
            b.shared = shared
            kept.append(b)
            shared = b.depth
    return kept, wrappers, heads


def _score(block: Block) -> float:
    """Evidence for content above 0, for boilerplate below."""
    n_words = block.text.count(" ") + 1
    text = min(3.0, 0.25 * n_words - 1.5) + 0.5 * (block.text[-1] in ".!?…:\"”")
    # List items are short wherever they stand, so their length says nothing and the blocks around them decide.
    return block.evidence + max(0.0 if block.listed else -1.5, text) - 4.0 * min(1.0, block.linked / len(block.text)) * (block.evidence < 4)


def _smoothness(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between neighbours in reading order and between neighbours under the same parent."""
    edges, last_under = [], {}
    for i, block in enumerate(blocks):
        if i:
            apart = blocks[i - 1].depth + block.depth - 2 * block.shared
            edges.append((i - 1, i, 1.5 / (1 + apart)))
        before = last_under.get(block.parent)
        if before is not None and before < i:
            edges.append((before, i, 1.0))
        last_under[block.parent] = i
    return edges


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for every node on the source side of the cheapest cut.

    Positive scores are capacities from the source, negative ones to the sink;
    edges carry flow both ways. Flow is pushed along shortest paths, level by
    level, until none is left.
    """
    n = len(scores)
    excess = [round(_SCALE * s) for s in scores]  # what the source can still send, or the sink still take
    around: list[list[int]] = [[] for _ in range(n)]
    to, room = [], []
    for a, b, capacity in edges:
        around[a].append(len(to))
        around[b].append(len(to) + 1)
        to += [b, a]
        room += [round(_SCALE * capacity)] * 2
    while True:
        level = [-1] * n
        queue = deque(i for i in range(n) if excess[i] > 0)
        for i in queue:
            level[i] = 0
        reached = False
        while queue:
            i = queue.popleft()
            reached = reached or excess[i] < 0
            for e in around[i]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    queue.append(to[e])
        if not reached:
            return [x >= 0 for x in level]
        unused = [iter(edges_) for edges_ in around]
        for source in [i for i in range(n) if excess[i] > 0]:
            path: list[int] = []
            node = source
            while excess[source] > 0:
                if excess[node] < 0:
                    flow = min(excess[source], -excess[node], *(room[e] for e in path))
                    excess[source] -= flow
                    excess[node] += flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, node = [], source
                    unused[source] = iter(around[source])
                    continue
                edge = next((e for e in unused[node] if room[e] and level[to[e]] == level[node] + 1), None)
                if edge is not None:
                    path.append(edge)
                    node = to[edge]
                elif path:
                    node = to[path.pop() ^ 1]
                else:
                    break


def _without_content(blocks: list[Block], scores: list[float]) -> list[float]:
    """Scores of a page on which no block looks like content: its largest group outside boilerplate then does."""
    groups = Counter()
    for b in blocks:
        if b.evidence >= _BOILERPLATE and 2 * b.linked < len(b.text):
            groups[b.parent] += len(b.text)
    if not groups:
        return scores
    largest = groups.most_common(1)[0][0]
    return [2.0 if b.parent == largest and b.evidence >= _BOILERPLATE and 2 * b.linked < len(b.text) else s for b, s in zip(blocks, scores)]


def main_text(page: str) -> str:
    """The content blocks of a page, joined by one space."""
    blocks = text_blocks(page)
    scores = [_score(b) for b in blocks]
    if not any(score > 0 for score in scores):
        scores = _without_content(blocks, scores)
    content = minimum_cut(scores, _smoothness(blocks))
    return " ".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The id, the URL, ``text`` and ``n_chars`` (code points) of every page.

    One row comes back per input row, repeated rows included. A null or empty
    page, and one without content, has an empty text. Other columns are
    ignored, whatever their names.
    """
    rows = pages.select(F.col(id_col).cast("bigint"), F.col(url_col).cast("string"), F.col(html_col).cast("string"))

    def extract(ids, urls, sources):
        texts = [main_text(source or "") for source in sources]
        return ids, urls, texts, [len(t) for t in texts]

    return map_batches(rows, extract, {id_col: "bigint", url_col: "string", "text": "string", "n_chars": "bigint"})
