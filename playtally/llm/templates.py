"""Align DOM trees into a shared template using simple tree matching (Yang, 1991)."""

from collections import Counter
from itertools import groupby

from playtally.llm.dom import GENERIC_TAGS, Node

# Initial band width around the diagonal when aligning two long lists of children.
_BAND = 32


class TemplateNode:
    """A template node (slot), with statistics from the pages aligned to it.

    ``pages`` counts the pages containing the slot, ``texts`` the pages per text block, and ``wins``
    the pages that voted it their main content. ``chars`` and ``linked`` count total and link characters.
    """

    def __init__(self, label: str):
        self.label = label
        self.children = []
        self.texts = Counter()
        self.pages = self.wins = self.chars = self.linked = 0


class Shape:
    """The structure of a subtree, with consecutive repeated siblings (e.g. list items) collapsed."""

    def __init__(self, label: str, children: tuple["Shape", ...]):
        self.label, self.children = label, children
        self.size = 1 + sum(child.size for child in children)


class Template:
    """The union of all DOM trees aligned so far."""

    def __init__(self):
        self.root = TemplateNode("body")
        self._shapes: dict[tuple, Shape] = {}
        self._layouts: dict[Shape, tuple] = {}

    def align(self, page: Node) -> dict[Node, TemplateNode]:
        """Map each node of ``page`` to a template slot, creating slots for unmatched nodes."""
        runs, shapes = {}, {}
        for node in reversed(list(page.walk())):
            grouped = groupby(
                node.children, lambda child: _run_key(child, shapes[child])
            )
            runs[node] = [list(run) for _, run in grouped]
            key = node.label, tuple(shapes[run[0]] for run in runs[node])
            shapes[node] = self._shapes.get(key) or self._shapes.setdefault(
                key, Shape(*key)
            )
        if shapes[page] not in self._layouts:
            self._layouts[shapes[page]] = _merge_into_template(
                self.root, shapes[page], {}
            )

        slots = {}
        stack = [(page, self._layouts[shapes[page]])]
        while stack:
            node, (slot, layouts) = stack.pop()
            slots[node] = slot
            for run, layout in zip(runs[node], layouts):
                stack += [(child, layout) for child in run]
        return slots


def _run_key(node: Node, shape: Shape) -> Node | Shape:
    """Return the key for grouping consecutive siblings. Generic containers are never grouped."""
    return node if node.label in GENERIC_TAGS else shape


def match_trees(
    slot: TemplateNode, shape: Shape, memo: dict
) -> tuple[int, dict[int, int]]:
    """Find the maximum node matching that preserves labels, parents and sibling order.

    Return its size and a mapping from each matched shape child index to its slot child index.
    ``memo`` caches the results for subtrees.
    """
    if slot.label != shape.label:
        return 0, {}
    if not slot.children or not shape.children:
        return 1, {}
    if (slot, shape) not in memo:
        sizes = sorted((child.size for child in shape.children), reverse=True)
        band = _BAND
        while True:
            score, pairs = _match_children(slot.children, shape.children, band, memo)
            # An alignment outside the band must skip more than `band` children in both lists.
            max_pairs = max(min(len(slot.children), len(sizes)) - band - 1, 0)
            if score >= sum(sizes[:max_pairs]):
                break
            band *= 2
        memo[slot, shape] = score + 1, pairs
    return memo[slot, shape]


def _match_children(
    slots: list[TemplateNode], shapes: tuple[Shape, ...], band: int, memo: dict
) -> tuple[int, dict[int, int]]:
    """Find the best alignment with offsets limited to ``band`` plus the length difference."""
    length_diff = len(slots) - len(shapes)
    lower_band = band + max(-length_diff, 0)
    upper_band = band + max(length_diff, 0)
    # Each DP cell holds the best score for two prefixes, and its matched pairs as a linked list.
    cells = [(0, None)] * (len(slots) + 1)
    last_filled = 0
    for row, child in enumerate(shapes):
        start = max(row - lower_band, 0)
        end = min(row + upper_band + 1, len(slots))
        cells[last_filled + 1 : end + 1], last_filled = [cells[last_filled]] * (
            end - last_filled
        ), end
        diagonal = cells[start]
        for column in range(start, end):
            above = cells[column + 1]
            match_score = match_trees(slots[column], child, memo)[0]
            best = above if above[0] > cells[column][0] else cells[column]
            if diagonal[0] + match_score > best[0]:
                best = diagonal[0] + match_score, (row, column, diagonal[1])
            cells[column + 1], diagonal = best, above
    (score, backpointer), pairs = cells[last_filled], {}
    while backpointer:
        row, pairs[row], backpointer = backpointer
    return score, pairs


def _merge_into_template(slot: TemplateNode, shape: Shape, memo: dict) -> tuple:
    """Add unmatched children of ``shape`` to ``slot`` and return a slot tree mirroring ``shape``."""
    pairs = match_trees(slot, shape, memo)[1]
    children, layouts, cursor = [], [], 0
    for index, child in enumerate(shape.children):
        if index in pairs:
            children += slot.children[cursor : pairs[index] + 1]
            cursor = pairs[index] + 1
        else:
            children.append(TemplateNode(child.label))
        layouts.append(_merge_into_template(children[-1], child, memo))
    slot.children = children + slot.children[cursor:]
    return slot, layouts
