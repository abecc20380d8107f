"""Page layout trees: tree alignment and detection of regions that may contain an article."""

from marketlake.llm.dom import HEADINGS

UNMATCHED = -1

_CONTAINER_TAGS = frozenset(
    {"body", "main", "article", "section", "div", "td", "center", "form"}
)
_PROSE_TAGS = HEADINGS | {"p"}
# Weight for text under a headline, so that longer user comments do not outscore the article.
_UNDER_A_HEADLINE = 3


class Layout:
    """A tree parsed from a serialized layout. Nodes are numbered in document order; the root is 0.

    Each node belongs to the region of one container: its enclosing article if any, otherwise the
    nearest container. Sibling containers that are clearly parts of the same text (sections, leaves
    or containers with the same name) share the first sibling's region. ``promise`` holds the weight
    of each node's text in its region's score.
    """

    def __init__(self, lines: str) -> None:
        self.labels = []
        self.tags = []
        self.parents = []
        self.children = []
        path = []
        for node, line in enumerate(lines.split("\n")):
            depth, label = line.split(" ", 1)
            path[int(depth) :] = [node]
            self.labels.append(label)
            self.tags.append(label.partition(" ")[0])
            self.parents.append(path[-2] if node else UNMATCHED)
            self.children.append([])
            if node:
                self.children[path[-2]].append(node)
        self.regions = self._find_regions()
        tag_region_pairs = list(zip(self.tags, self.regions))
        headline_regions = {
            region for tag, region in tag_region_pairs if tag in ("h1", "article")
        }
        self.promise = [
            (
                _UNDER_A_HEADLINE
                if region in headline_regions and tag not in HEADINGS
                else 1
            )
            for tag, region in tag_region_pairs
        ]

    def align(self, other: "Layout") -> list[int]:
        """Map each node to its matching node in ``other``, or to ``UNMATCHED``.

        Uses simple tree matching (Yang, "Identifying Syntactic Differences Between Two Programs",
        1991): the maximum matching of equal tags that preserves parent-child relationships and
        sibling order. A pair scores double if the full labels are equal.
        """
        alignment = [UNMATCHED] * len(self.labels)
        for node, other_node in self._match(0, other, 0)[1]:
            alignment[node] = other_node
        return alignment

    def slots(self, other: "Layout") -> list[int]:
        """Map each node to the region of ``other`` that its own region aligns with."""
        region_mapping = {}
        for region, other_node in zip(self.regions, self.align(other)):
            if other_node != UNMATCHED:
                region_mapping.setdefault(region, other.regions[other_node])
        return [region_mapping.get(region, UNMATCHED) for region in self.regions]

    def content(self, region: int) -> set[int]:
        """Return the nodes of a region and its nested regions.

        Sibling paragraphs and headings are included unless the region is an article. If the region
        has no ``h1``, the nearest preceding one is included too.
        """
        nodes = set()
        for node in range(region, len(self.labels)):
            if self.regions[node] == region or self.parents[node] in nodes:
                nodes.add(node)
        if region and self.tags[region] != "article":
            nodes.update(
                n
                for n in self.children[self.parents[region]]
                if self.tags[n] in _PROSE_TAGS
            )
        if all(self.tags[node] != "h1" for node in nodes):
            nodes.update(
                [node for node in range(region) if self.tags[node] == "h1"][-1:]
            )
        return nodes

    def _find_regions(self) -> list[int]:
        regions, first_sibling = [0], {}
        for node in range(1, len(self.tags)):
            tag = self.tags[node]
            label = self.labels[node]
            parent = self.parents[node]
            if tag not in _CONTAINER_TAGS or self.tags[regions[parent]] == "article":
                regions.append(regions[parent])
            elif tag != "article" and (
                tag == "section" or label != tag or not self.children[node]
            ):
                regions.append(first_sibling.setdefault((parent, label), node))
            else:
                regions.append(node)
        return regions

    def _match(self, node: int, other: "Layout", other_node: int) -> tuple[int, list]:
        other_children = other.children[other_node]
        # DP row: the best (score, linked list of matched pairs) for each prefix of other_children.
        row = [(0, None)] * (len(other_children) + 1)
        for child in self.children[node]:
            prev_row, row = row, [(0, None)]
            for j, candidate in enumerate(other_children):
                best = prev_row[j + 1] if prev_row[j + 1][0] >= row[j][0] else row[j]
                if self.tags[child] == other.tags[candidate]:
                    score, pairs = self._match(child, other, candidate)
                    if prev_row[j][0] + score > best[0]:
                        best = (prev_row[j][0] + score, (pairs, prev_row[j][1]))
                row.append(best)
        (score, backtrace), pairs = row[-1], [(node, other_node)]
        while backtrace:
            pairs += backtrace[0]
            backtrace = backtrace[1]
        return score + 1 + (self.labels[node] == other.labels[other_node]), pairs
