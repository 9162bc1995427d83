"""An invertible Bloom lookup table of paragraph digests (Goodrich and Mitzenmacher, 2011)."""

import base64
import struct
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import xxhash

from almanark.session import register_module_by_value

register_module_by_value(__name__)

# Number of equal-sized subtables. Each digest is inserted into one cell per subtable.
_LANES = 3
_CELL_LAYOUT = "<iqI"


def paragraph_digests(text: bytes) -> list[int]:
    """Return a signed 64-bit digest of each non-blank line, ignoring leading and trailing whitespace.

    Each line is hashed with XXH64, seeded with its number of previous occurrences so duplicates don't cancel out.
    """
    occurrences, digests = Counter(), []
    for paragraph in filter(None, map(bytes.strip, text.split(b"\n"))):
        digests.append(
            int.from_bytes(
                xxhash.xxh64_digest(paragraph, occurrences[paragraph]), signed=True
            )
        )
        occurrences[paragraph] += 1
    return digests


@dataclass
class Sketch:
    """Invertible sketch in which each cell stores a count, an XOR of digests and an XOR of their checksums."""

    counts: list[int]
    digests: list[int]
    checks: list[int]

    @classmethod
    def of(cls, digests: Iterable[int], n_cells: int) -> "Sketch":
        if n_cells < _LANES:
            raise ValueError(f"a sketch needs at least {_LANES} cells")
        sketch = cls([0] * n_cells, [0] * n_cells, [0] * n_cells)
        for digest in digests:
            sketch._add(digest, 1, *sketch._locate(digest))
        return sketch

    @classmethod
    def from_text(cls, fingerprint: str) -> "Sketch":
        return cls(
            *map(
                list,
                zip(*struct.iter_unpack(_CELL_LAYOUT, base64.b64decode(fingerprint))),
            )
        )

    def to_text(self) -> str:
        cells = (
            struct.pack(_CELL_LAYOUT, *cell)
            for cell in zip(self.counts, self.digests, self.checks)
        )
        return base64.b64encode(b"".join(cells)).decode()

    def size(self) -> int:
        """Return the number of digests in the sketch."""
        return sum(self.counts) // _LANES

    def __sub__(self, other: "Sketch") -> "Sketch":
        return Sketch(
            [
                left - right
                for left, right in zip(self.counts, other.counts, strict=True)
            ],
            [left ^ right for left, right in zip(self.digests, other.digests)],
            [left ^ right for left, right in zip(self.checks, other.checks)],
        )

    def peel(self) -> tuple[list[int], list[int]] | None:
        """Destructively decode ``a - b`` into the digests only in a and only in b. Return None if it is overloaded."""
        digests_by_sign = {1: [], -1: []}
        pending = list(range(len(self.counts)))
        while pending:
            cell = pending.pop()
            sign = self.counts[cell]
            digest = self.digests[cell]
            if sign not in digests_by_sign:
                continue
            cells, checksum = self._locate(digest)
            if checksum == self.checks[cell] and cell in cells:
                digests_by_sign[sign].append(digest)
                self._add(digest, -sign, cells, checksum)
                pending += cells
        if any(self.counts) or any(self.digests) or any(self.checks):
            return None
        return sorted(digests_by_sign[1]), sorted(digests_by_sign[-1])

    def _locate(self, digest: int) -> tuple[list[int], int]:
        width = len(self.counts) // _LANES
        *hashes, checksum = struct.unpack(
            "<4I", xxhash.xxh3_128_digest(digest.to_bytes(8, signed=True), width)
        )
        return [
            lane * width + hash_value % width for lane, hash_value in enumerate(hashes)
        ], checksum

    def _add(self, digest: int, sign: int, cells: list[int], checksum: int) -> None:
        for cell in cells:
            self.counts[cell] += sign
            self.digests[cell] ^= digest
            self.checks[cell] ^= checksum
