"""A segment tree of character and token counts over the pre-tokens of one text."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from almanark.session import register_module_by_value

register_module_by_value(__name__)

Encode = Callable[[str], Sequence[int]]

# Target leaf size in characters. A leaf always holds whole pre-tokens.
LEAF_CHARS = 128

# Pre-token boundaries that don't depend on wider context: before whitespace that follows non-whitespace, and
# before punctuation that follows a letter or digit. The text on each side can be encoded independently.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[,.;!?，。、]")


@dataclass
class TokenTree:
    """An array-backed segment tree of character and token counts.

    Node 1 is the root and node i has children 2i and 2i + 1. The leaves occupy the second half of each list.
    """

    text: str
    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, text: str, encode: Encode) -> "TokenTree":
        return cls(
            text, *_build_sum_trees(list(_iter_leaves(text, LEAF_CHARS, encode)))
        )

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def replace(self, start: int, end: int, replacement: str, encode: Encode) -> int:
        """Replace ``text[start:end]`` and return the number of re-encoded characters.

        Only the leaves from the character before the edit to the one after it are re-encoded. Their outer
        boundaries lie between unchanged characters, so they remain valid.
        """
        first_leaf, first_start = self._leaf_at(start - 1)
        last_leaf, last_start = self._leaf_at(end)
        region = (
            self.text[first_start:start]
            + replacement
            + self.text[end : last_start + self.chars[last_leaf]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        n_slots = last_leaf - first_leaf + 1
        leaf_size = min(max(-(-len(region) // n_slots), LEAF_CHARS), 4 * LEAF_CHARS)
        leaves = list(_iter_leaves(region, leaf_size, encode))
        if len(leaves) <= n_slots:
            self._overwrite(first_leaf, leaves + [(0, 0)] * (n_slots - len(leaves)))
        else:
            nodes = list(zip(self.chars, self.tokens))
            spliced = (
                nodes[len(nodes) // 2 : first_leaf] + leaves + nodes[last_leaf + 1 :]
            )
            self.chars, self.tokens = _build_sum_trees(
                [leaf for leaf in spliced if leaf[0]]
            )
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text."""
        position = max(min(position, len(self.text) - 1), 0)
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                node, offset = node + 1, offset + self.chars[node]
        return node, offset

    def _overwrite(self, first_leaf: int, leaves: list[tuple[int, int]]) -> None:
        for sums, values in zip((self.chars, self.tokens), zip(*leaves)):
            low, high = first_leaf, first_leaf + len(values) - 1
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                sums[low : high + 1] = [
                    sums[2 * node] + sums[2 * node + 1] for node in range(low, high + 1)
                ]


def _iter_leaves(
    text: str, min_chars: int, encode: Encode
) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + min_chars)
        end = boundary.start() if boundary else len(text)
        yield end - start, len(encode(text[start:end]))
        start = end


def _build_sum_trees(leaves: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    chars, tokens = map(
        list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
    )
    for node in range(width - 1, 0, -1):
        chars[node] = chars[2 * node] + chars[2 * node + 1]
        tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
    return chars, tokens
