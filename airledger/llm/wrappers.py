"""Wrapper induction: infer the template of a set of pages as a union-free regular expression.

The first page is the initial wrapper. Each subsequent page is aligned with it, and every mismatch
generalises it (Crescenzi, Mecca and Merialdo, "RoadRunner", 2001): a repeat of the nodes just matched
becomes a repeated group, any other node present on only one side becomes optional, and text that
differs becomes a slot.
"""

from airledger.llm.markup import TEXT, Node

_GROUP_LABEL = ("#group",)
_MAX_GROUP_SIZE = 4
# These tags say nothing about their content, so matching also checks the leading child.
_GENERIC_CONTAINERS = frozenset([("div",), ("section",), ("table",), ("td",), ("tr",)])


def align(wrapper: Node, other: Node) -> None:
    """Generalise a wrapper in place to match another tree, merging or inserting that tree's nodes."""
    other.merged_into = wrapper
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    if wrapper.label[0] == TEXT:
        wrapper.is_slot |= other.is_slot or wrapper.text != other.text
    else:
        _align_siblings(wrapper.children, other.children)


def get_wrapper_node(node: Node) -> Node:
    """Return the wrapper node that corresponds to a node of an aligned page."""
    while node.merged_into is not None:
        node = node.merged_into
    return node


def expression(node: Node) -> str:
    """Render a wrapper as a string, such as ``<ul>(<li>#slot</li>)+</ul>``."""
    tag = node.label[0]
    inner = "".join(map(expression, node.children))
    if tag == TEXT:
        inner = "#slot" if node.is_slot else node.text
    elif node.label != _GROUP_LABEL:
        inner = f"<{' '.join(node.label)}>{inner}</{tag}>"
    quantifier = ("", "?", "+", "*")[node.optional + 2 * node.repeated]
    return f"({inner}){quantifier}" if quantifier else inner


def _align_siblings(items: list[Node], nodes: list[Node]) -> None:
    index = start = 0
    while start < len(nodes):
        if (
            index
            and items[index - 1].repeated
            and (n_consumed := _merge_occurrence(items[index - 1], nodes, start))
        ):
            start += n_consumed
        elif (match := _find_match(items, index, nodes, start)) is not None:
            index = _skip_unmatched_items(items, index, match) + 1
            start += _merge_occurrence(items[index - 1], nodes, start)
        else:
            index, start = _resolve_mismatch(items, index, nodes, start)
    _skip_unmatched_items(items, index, len(items))


def _skip_unmatched_items(items: list[Node], index: int, end: int) -> int:
    """Resolve wrapper items missing from the other tree, and return the next item's new index."""
    unmatched, start = items[index:end], 0
    del items[index:end]
    while start < len(unmatched):
        index, start = _resolve_mismatch(items, index, unmatched, start)
    return index


def _resolve_mismatch(
    items: list[Node], index: int, nodes: list[Node], start: int
) -> tuple[int, int]:
    """Add unmatched nodes as repeated or optional items, and return the next index on each side."""
    if width := _tandem_repeat_width(items, index, nodes, start):
        index = _collapse_repeats(items, index, width)
    if (
        index
        and items[index - 1].repeated
        and (n_consumed := _merge_occurrence(items[index - 1], nodes, start))
    ):
        return index, start + n_consumed
    nodes[start].optional = True
    items.insert(index, nodes[start])
    return index + 1, start + 1


def _nodes_match(one: Node, other: Node) -> bool:
    if one.label != other.label:
        return False
    if one.label == _GROUP_LABEL:
        return _unit_matches_at(one.children, other.children, 0)
    if one.label in _GENERIC_CONTAINERS and one.children and other.children:
        return any(
            _first_label(child) == _first_label(other.children[0])
            for child in one.children
        )
    return True


def _first_label(node: Node) -> tuple[str, ...]:
    return _first_label(node.children[0]) if node.label == _GROUP_LABEL else node.label


def _unit_matches_at(unit: list[Node], nodes: list[Node], start: int) -> bool:
    """Return whether ``unit`` matches the nodes beginning at ``start``."""
    candidate = nodes[start : start + len(unit)] if start >= 0 else []
    return len(candidate) == len(unit) and all(map(_nodes_match, unit, candidate))


def _get_merge_targets(item: Node, nodes: list[Node], start: int) -> list[Node]:
    """Return the merge targets for the nodes at ``start``: the item, its children or an empty list."""
    if _nodes_match(item, nodes[start]):
        return [item]
    return (
        item.children
        if item.label == _GROUP_LABEL and _unit_matches_at(item.children, nodes, start)
        else []
    )


def _merge_occurrence(item: Node, nodes: list[Node], start: int) -> int:
    """Align an item with its occurrence at ``start``, if any, and return the number of nodes consumed."""
    unit = _get_merge_targets(item, nodes, start)
    for offset, member in enumerate(unit):
        align(member, nodes[start + offset])
    return len(unit)


def _find_match(
    items: list[Node], first_index: int, nodes: list[Node], start: int
) -> int | None:
    for index in range(first_index, len(items)):
        if _get_merge_targets(items[index], nodes, start):
            return index
    return None


def _tandem_repeat_width(
    items: list[Node], end: int, nodes: list[Node], start: int
) -> int:
    """Return the number of items just before ``end`` that repeat in ``nodes`` at ``start``, or 0."""
    widths = range(1, min(end, _MAX_GROUP_SIZE) + 1)
    return next(
        (
            width
            for width in widths
            if _unit_matches_at(items[end - width : end], nodes, start)
        ),
        0,
    )


def _collapse_repeats(items: list[Node], end: int, width: int) -> int:
    """Collapse the ``width`` items before ``end`` and their preceding repeats into one repeated item."""
    start = end - width
    unit = items[start:end]
    while _unit_matches_at(unit, items, start - width):
        start -= width
        for offset, member in enumerate(unit):
            align(member, items[start + offset])
    collapsed = unit[0]
    if width > 1:
        collapsed = Node(_GROUP_LABEL)
        collapsed.children = unit
    collapsed.repeated = True
    items[start:end] = [collapsed]
    return start + 1
