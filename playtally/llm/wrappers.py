"""Separate a site's main content from its template, given a sample of its pages.

Text that appears in the same slot on most pages is boilerplate, as is a container that rotates
through a few texts. Content varies between pages, but so do menus, adverts and comments. Markup
identifies much of that as boilerplate (``Node.furniture``). Among the remaining slots, each page
votes for the one with the most non-constant text, and the winner is treated as the article.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import takewhile

from playtally.llm.dom import CONTAINER_TAGS, GENERIC_TAGS, TEXT_TAG, Node, parse_page
from playtally.llm.templates import TemplateNode, Template

# Minimum fraction of a slot's pages that must contain a text for it to count as constant.
_CONSTANT_TEXT_THRESHOLD = 0.8
# Minimum pages required to drop a container or a paragraph inside the article as boilerplate.
_PAGES_FOR_A_BOX, _PAGES_FOR_A_PARAGRAPH = 3, 5
# Link density above which a slot is treated as a menu.
_MENU_THRESHOLD = 0.7
# Per-character vote weights for constant text and for text inside <article> or <main>.
_CONSTANT_WEIGHT, _DECLARED_WEIGHT = 0.01, 20


def extract_articles(sources: Sequence[str]) -> list[str]:
    """Extract the article text from each page of a single site, one line per text block."""
    template = Template()
    pages = [_Page(source, template) for source in sources]
    # Deduplicate pages so that copies do not make an article look like constant text.
    unique_pages = {page.prose: page for page in pages}.values()
    for page in unique_pages:
        page.count_texts()
    for page in unique_pages:
        page.vote()
    slots = {slot for page in unique_pages for slot in page.slots.values()}
    repeat_ratios = Counter({slot: _repeated_text_ratio(slot) for slot in slots})
    return ["\n".join(page.article(repeat_ratios)) for page in pages]


def _is_constant(slot: TemplateNode, text: str, min_pages: int = 2) -> bool:
    return slot.texts[text] >= max(min_pages, _CONSTANT_TEXT_THRESHOLD * slot.pages)


def _repeated_text_ratio(slot: TemplateNode) -> float:
    """Return the fraction of a slot's characters in text blocks that appear on multiple pages."""
    return sum(len(text) * n for text, n in slot.texts.items() if n > 1) / max(
        slot.chars, 1
    )


def _count_chars(run: Node) -> int:
    return sum(map(len, run.blocks))


def _iter_text_runs(node: Node) -> Iterator[Node]:
    """Yield the text runs under ``node`` in document order, skipping boilerplate subtrees."""
    stack = [node]
    while stack:
        node = stack.pop()
        if node.tag == TEXT_TAG:
            yield node
        elif not node.furniture:
            stack += node.children[::-1]


def _refine_boilerplate_flags(root: Node) -> None:
    """Adjust the tag-based boilerplate flags using each element's position in the DOM."""
    nodes, chars = list(root.walk()), Counter()
    for node in reversed(nodes):
        chars[node] += _count_chars(node)
        chars[node.parent] += chars[node]
    for node in nodes:
        if node.tag not in ("article", "h1", "main"):
            continue
        lineage = list(node.lineage())
        outer_articles = [
            ancestor for ancestor in lineage[1:] if ancestor.tag == "article"
        ]
        if node.tag == "article":
            # Treat a nested <article> as a comment on the enclosing one.
            node.furniture |= (
                bool(outer_articles) and chars[node] < chars[outer_articles[0]]
            )
            continue
        if outer_articles and chars[outer_articles[0]] > chars[node]:
            outer_articles[0].furniture &= len(outer_articles) > 1
        # A main content wrapper is not boilerplate, even if it is a form or named "with-sidebar".
        for ancestor in lineage:
            covers_most_text = (
                ancestor.tag != "header"
                and chars[ancestor] > 0.6 * chars[root] + chars[node]
            )
            ancestor.furniture &= not (node.tag == "main" or covers_most_text)


def _nearest_container(node: Node) -> Node:
    return next(
        ancestor for ancestor in node.lineage() if ancestor.tag in CONTAINER_TAGS
    )


def _find_text_container(run: Node) -> Node:
    """Return the nearest container, treating single-block sibling containers as paragraphs."""
    container = _nearest_container(run)
    parent = container.parent
    if container.tag in ("div", "td") and _is_single_block(container):
        sibling_sample = parent.children[:3] + parent.children[-3:]
        is_layout = parent.parent is None and len(parent.children) <= len(
            sibling_sample
        )
        if not is_layout and all(
            node.furniture or _is_single_block(node) for node in sibling_sample
        ):
            return _nearest_container(parent)
    return container


def _is_single_block(node: Node) -> bool:
    return (
        node.tag == TEXT_TAG
        or len(node.children) == 1
        and len(node.children[0].blocks) == 1
    )


def _collect_article_nodes(main_node: Node) -> list[Node]:
    """Return ``main_node``, its same-label siblings, and loose text if the parent wraps the article."""
    if main_node.parent is None:
        return [main_node]
    siblings = main_node.parent.children
    selected = {
        node
        for node in siblings
        if node.label == main_node.label and main_node.label not in GENERIC_TAGS
    }
    parent_is_wrapper = len(selected) > 1 or any(node.tag == "h1" for node in siblings)
    if parent_is_wrapper and main_node.parent.parent:
        selected.update(node for node in siblings if node.tag not in CONTAINER_TAGS)
    return list(selected | {main_node})


class _Page:
    """A parsed page, aligned with its site's template."""

    def __init__(self, source: str, template: Template):
        root = parse_page(source)
        _refine_boilerplate_flags(root)
        self.slots = template.align(root)
        self.containers = {
            run: _find_text_container(run) for run in _iter_text_runs(root)
        }
        self.prose = tuple(
            tuple(run.blocks)
            for run in self.containers
            if run.linked < _count_chars(run)
        )
        # Keep <h1> text: the title may be inside a header, which is otherwise boilerplate.
        runs = (node for node in root.walk() if node.tag == TEXT_TAG)
        self.runs = [
            run for run in runs if run in self.containers or run.parent.tag == "h1"
        ]

    def count_texts(self) -> None:
        for slot in set(self.slots.values()):
            slot.pages += 1
        for run in self.runs:
            self.slots[run].chars += _count_chars(run)
            self.slots[run].linked += run.linked
        for slot, text in {
            (self.slots[run], text) for run in self.runs for text in run.blocks
        }:
            slot.texts[text] += 1

    def vote(self) -> None:
        if weights := self._weights():
            self.slots[max(weights, key=weights.get)].wins += 1

    def article(self, repeat_ratios: dict[TemplateNode, float]) -> Iterator[str]:
        """Yield the text blocks in and around the container with the highest vote share."""
        weights = self._weights()
        if not weights:
            return

        def score_container(container: Node) -> tuple[float, float]:
            return (
                self.slots[container].wins / (self.slots[container].pages + 2),
                weights[container],
            )

        main_node = max(weights, key=score_container)
        longest_run = max(
            (
                run
                for run, container in self.containers.items()
                if container is main_node
            ),
            key=_count_chars,
        )
        # If the articles themselves repeat across pages, repetition does not indicate boilerplate.
        articles_repeat = repeat_ratios[self.slots[longest_run]] > 0.5
        for run in self._around(main_node):
            slot, container = self.slots[run], _nearest_container(run)
            if run.parent is not main_node and run.parent.tag != "h1":
                is_removable = (
                    container is not main_node
                    and container.tag != "td"
                    and slot.pages >= _PAGES_FOR_A_BOX
                )
                is_rotating = (
                    is_removable
                    and repeat_ratios[slot] >= _CONSTANT_TEXT_THRESHOLD
                    and not articles_repeat
                )
                if is_rotating or slot.linked > _MENU_THRESHOLD * slot.chars:
                    continue
            for text in run.blocks:
                if articles_repeat or not _is_constant(
                    slot, text, _PAGES_FOR_A_PARAGRAPH
                ):
                    yield text

    def _weights(self) -> Counter:
        """Weight containers by their non-link text, discounting constant text. Omit zero weights."""
        weights = Counter()
        for run, container in self.containers.items():
            slot = self.slots[run]
            constant_chars = sum(
                len(text) for text in run.blocks if _is_constant(slot, text)
            )
            weight = _count_chars(run) - constant_chars * (1 - _CONSTANT_WEIGHT)
            if any(node.tag in ("article", "main") for node in container.lineage()):
                weight *= _DECLARED_WEIGHT
            weights[container] += weight * (1 - run.linked / _count_chars(run))
        return +weights

    def _around(self, main_node: Node) -> list[Node]:
        """Return the text runs of the article containing ``main_node``, including its title."""
        article_node = next(
            (node for node in main_node.lineage() if node.tag == "article"), None
        )
        selected = {
            run
            for part in (
                [article_node] if article_node else _collect_article_nodes(main_node)
            )
            for run in _iter_text_runs(part)
        }
        if not any(run.parent.tag == "h1" for run in selected):
            preceding = takewhile(lambda run: run not in selected, self.runs)
            selected.update(
                [run for run in preceding if self._is_title(run, article_node)][-1:]
            )
        return [run for run in self.runs if run in selected]

    def _is_title(self, run: Node, article_node: Node | None) -> bool:
        """Check that ``run`` is the page title, not the site name. Site header text must vary by page."""
        slot = self.slots[run]
        if run.parent.tag != "h1" or article_node in run.lineage():
            return run.parent.tag == "h1"
        return not _is_constant(slot, run.blocks[0]) and (
            run in self.containers or slot.pages > 1
        )
