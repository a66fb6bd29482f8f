"""A batch of texts stored as one flat array for vectorized NumPy operations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crashworks.llm.arrays import (
    binary_array,
    covered,
    lengths_to_offsets,
    lengths_to_segment_ids,
)


class Spans(NamedTuple):
    """Sorted half-open spans in a batch. The spans of text ``i`` are at indices ``bounds[i] : bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each span."""
        return self.ends - self.starts

    @property
    def per_text(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return lengths_to_segment_ids(self.per_text)


class Texts:
    """Concatenated texts, where text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @classmethod
    def from_arrow(cls, values: pa.Array) -> "Texts":
        """Create a batch from the bytes of an Arrow string or binary array. Nulls become empty texts."""
        filled = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        return binary_array(self.data, self.offsets)

    def code_points(self) -> "Texts":
        """Decode UTF-8 into code points. Invalid sequences become the replacement character."""
        decoded = [
            text.decode(errors="replace") for text in self.to_arrow().to_pylist()
        ]
        data = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        return Texts(data, lengths_to_offsets([len(text) for text in decoded]))

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data | ((self.data - ord("A") < 26).view(np.uint8) << 5), self.offsets
        )

    def visible(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & (self.data - ord("\t") > 4)

    def runs(self, labels: np.ndarray) -> Spans:
        """Return the maximal runs of equal non-zero labels within each text, given one label per position."""
        is_boundary = np.ones(len(labels) + 1, bool)
        is_boundary[1:-1] = labels[1:] != labels[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(labels[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        return Spans(
            starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, self.offsets)
        )

    def words(self, word_mask: np.ndarray) -> tuple[Spans, pa.Array]:
        """Return the spans and contents of the runs where ``word_mask`` is true."""
        spans = self.runs(word_mask)
        return spans, binary_array(
            self.data[word_mask], lengths_to_offsets(spans.lengths)
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the positions in each text where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``width`` stays within its text."""
        ends = self.offsets[1:]
        return ~covered(
            len(self.data), np.maximum(self.offsets[:-1], ends - width + 1), ends
        )

    def without(self, mask: np.ndarray) -> "Texts":
        """Return the texts without the positions where ``mask`` is true."""
        return Texts(
            self.data[~mask], lengths_to_offsets(self.lengths - self.count(mask))
        )
