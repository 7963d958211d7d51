"""Prune boilerplate subtrees from a page layout using site-wide importance scores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from meterflow.llm.dom import ARTICLE, FURNITURE, HEADER, MAIN, PROSE, TITLE

# Each additional style reduces the weight of a node's descendants in its importance score.
ATTENUATION = 0.9
MAX_LINK_DENSITY = 0.6
# Allows text length alone to determine the main block on sites where all content is repeated.
MIN_WEIGHT = 0.05
# Below this importance a main block is mostly duplicated, so repetition in it does not imply noise.
INFORMATIVE_IMPORTANCE = 0.5
# The main block's own paragraphs and headings are pruned only if nearly constant across pages.
PROSE_LENIENCY = 0.2
# A container with the same label as a titled main block counts as another section only if it has
# at least this fraction of the main block's importance-weighted text.
MIN_SECTION_RATIO = 0.2


class TreeNode(NamedTuple):
    """A layout node with site-wide statistics. Sizes are averaged over its pages."""

    place: int
    parent: int
    label: int
    role: int
    styles: int
    elements: float
    chars: float
    linked_chars: float
    presentation: float
    content: float


def classify_content_nodes(nodes: Sequence[TreeNode], threshold: float) -> list[bool]:
    """Flag the nodes whose text belongs to the article. Parents must precede their children."""
    boilerplate = _flag_boilerplate(nodes)
    containers = _find_containers(nodes)
    main_block, main_importance = _find_main_block(nodes, containers, boilerplate)
    main_path = _path_to_root(nodes, main_block)
    min_importance = threshold * main_importance
    root, title = _find_article_root(nodes, main_path, boilerplate, min_importance)
    in_root = _match_self_or_ancestor(nodes, lambda node: node.place == root)
    in_main_block = _match_self_or_ancestor(
        nodes, lambda node: node.place == main_block
    )
    importance, chars, linked_chars = _composite_importance(nodes, boilerplate)
    main_path_set = set(main_path)
    has_title = title is not None and in_main_block[title]
    min_section_weight = (
        MIN_SECTION_RATIO * importance[main_block] * chars[main_block] * has_title
    )

    def is_noise(node: TreeNode) -> bool:
        if node.place in main_path_set:
            return False
        is_main_prose = (
            node.role in (PROSE, TITLE) and containers[node.place] == main_block
        )
        is_side_branch = (
            node.role != PROSE
            and node.parent in main_path_set
            and node.parent != main_block
        )
        is_large = importance[node.place] * chars[node.place] >= min_section_weight
        is_section = node.label == nodes[main_block].label and is_large
        if is_side_branch and nodes[root].role != ARTICLE and not is_section:
            return True
        is_paragraph = is_main_prose and node.parent == main_block and node.chars > 0
        if (
            linked_chars[node.place] > MAX_LINK_DENSITY * chars[node.place]
            and not is_paragraph
        ):
            return True
        if in_main_block[node.place] and main_importance < INFORMATIVE_IMPORTANCE:
            return False
        return importance[node.place] < min_importance * (
            PROSE_LENIENCY if is_main_prose else 1
        )

    noise = _match_self_or_ancestor(nodes, is_noise)
    content_mask = [
        inside and not (a or b) for inside, a, b in zip(in_root, boilerplate, noise)
    ]
    for index in main_path[1:]:
        content_mask[index] &= nodes[index].content >= min_importance
    if title is not None:
        content_mask[title] = True
    return content_mask


def _match_self_or_ancestor(
    nodes: Sequence[TreeNode], predicate: Callable[[TreeNode], bool]
) -> list[bool]:
    """Return whether each node or any of its ancestors satisfies ``predicate``."""
    matches: list[bool] = []
    for node in nodes:
        matches.append((node.parent >= 0 and matches[node.parent]) or predicate(node))
    return matches


def _path_to_root(nodes: Sequence[TreeNode], index: int) -> list[int]:
    """Return the indices of a node and its ancestors, ending at the root."""
    path = []
    while index >= 0:
        path.append(index)
        index = nodes[index].parent
    return path


def _find_containers(nodes: Sequence[TreeNode]) -> list[int]:
    """Return each node's nearest ancestor-or-self that is neither prose nor a title."""
    containers: list[int] = []
    for node in nodes:
        containers.append(
            containers[node.parent] if node.role in (PROSE, TITLE) else node.place
        )
    return containers


def _flag_boilerplate(nodes: Sequence[TreeNode]) -> list[bool]:
    """Flag subtrees marked up as boilerplate, unless they wrap the main content.

    A wrapper, such as ``has-sidebar`` or a page-level form, contains either the marked-up article
    or, failing that, a title and most of the page's importance-weighted text.
    """
    in_article = _match_self_or_ancestor(
        nodes, lambda node: node.role in (ARTICLE, MAIN)
    )
    titles = [
        node.place for node in nodes if node.role == TITLE and in_article[node.place]
    ]
    main_nodes = [node.place for node in nodes if node.role == MAIN]
    wrappers = {
        ancestor
        for index in titles[:1] + main_nodes[:1]
        for ancestor in _path_to_root(nodes, index)
    }
    weighted_chars = [
        max(node.chars - node.linked_chars, 0) * node.content for node in nodes
    ]
    has_title = [False] * len(nodes)
    for node in reversed(nodes[1:]):
        weighted_chars[node.parent] += weighted_chars[node.place] * (node.role != TITLE)
        has_title[node.parent] |= has_title[node.place] or node.role == TITLE

    def is_boilerplate(node: TreeNode) -> bool:
        has_main_content = (
            has_title[node.place] and weighted_chars[node.place] > weighted_chars[0] / 2
        )
        is_wrapper = node.place in wrappers if wrappers else has_main_content
        return node.role in (HEADER, FURNITURE) and not is_wrapper

    return _match_self_or_ancestor(nodes, is_boilerplate)


def _find_main_block(
    nodes: Sequence[TreeNode], containers: list[int], boilerplate: list[bool]
) -> tuple[int, float]:
    """Return the container with the most weighted text per element, and its mean importance."""
    chars = [0.0] * len(nodes)
    weighted_chars = [0.0] * len(nodes)
    for node in nodes:
        if not boilerplate[node.place]:
            unlinked_chars = max(node.chars - node.linked_chars, 0)
            chars[containers[node.place]] += unlinked_chars
            weighted_chars[containers[node.place]] += unlinked_chars * node.content
    # Article elements that repeat within a page are teasers or comments, so they get no priority.
    in_article = _match_self_or_ancestor(
        nodes, lambda node: node.role in (ARTICLE, MAIN) and node.elements < 2
    )

    def score_node(node: TreeNode) -> tuple[bool, float]:
        weight = (
            weighted_chars[node.place] + MIN_WEIGHT * chars[node.place]
        ) / node.elements
        return in_article[node.place] and weight > 0, weight

    main_block = max(nodes, key=score_node).place
    return main_block, (
        weighted_chars[main_block] / chars[main_block] if chars[main_block] else 0.0
    )


def _find_article_root(
    nodes: Sequence[TreeNode],
    main_path: list[int],
    boilerplate: list[bool],
    min_importance: float,
) -> tuple[int, int | None]:
    """Return the indices of the article's root node and of its title, if any."""
    root_candidates = (
        index for index in main_path if nodes[index].role in (ARTICLE, MAIN)
    )
    root = next(root_candidates, 0)
    in_root = _match_self_or_ancestor(nodes, lambda node: node.place == root)
    titles = (
        node.place
        for node in nodes
        if node.role == TITLE and in_root[node.place] and not boilerplate[node.place]
        if root or node.parent == main_path[0] or node.content >= min_importance
    )
    # Prefer the title that shares the deepest common ancestor with the main block.
    main_path_set = set(main_path)
    common_ancestors = []
    for node in nodes:
        common_ancestors.append(
            node.place if node.place in main_path_set else common_ancestors[node.parent]
        )
    return root, max(titles, key=common_ancestors.__getitem__, default=None)


def _composite_importance(
    nodes: Sequence[TreeNode], boilerplate: list[bool]
) -> tuple[list[float], list[float], list[float]]:
    """Compute each subtree's importance, character count and link character count, bottom-up."""
    chars = [node.chars for node in nodes]
    linked_chars = [node.linked_chars for node in nodes]
    weighted_chars = [node.chars * node.content for node in nodes]
    importance = [0.0] * len(nodes)
    is_leaf = [True] * len(nodes)
    for node in reversed(nodes):
        index, parent = node.place, node.parent
        subtree_importance = (
            weighted_chars[index] / chars[index] if chars[index] else 0.0
        )
        subtree_weight = 1.0 if is_leaf[index] else ATTENUATION**node.styles
        importance[index] = (
            1 - subtree_weight
        ) * node.presentation + subtree_weight * subtree_importance
        if parent >= 0 and not boilerplate[index]:
            is_leaf[parent] = False
            chars[parent] += chars[index]
            linked_chars[parent] += linked_chars[index]
            weighted_chars[parent] += chars[index] * importance[index]
    # Propagate the maximum upward: a subtree is noise only if none of its nodes is important.
    for node in reversed(nodes[1:]):
        if not boilerplate[node.place]:
            importance[node.parent] = max(
                importance[node.parent], importance[node.place]
            )
    return importance, chars, linked_chars
