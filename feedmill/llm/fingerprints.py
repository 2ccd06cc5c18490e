"""Document fingerprints for finding the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Subtracting two such sketches cancels any number of shared paragraphs, and the
remaining digests are recovered by peeling pure cells (those holding a single digest). If too many
paragraphs differ, decoding fails and the comparison is retried with sketches of twice the size.

A paragraph is a non-blank line with normalised whitespace. Duplicate paragraphs are counted
separately, and paragraph order is ignored. Nothing in this module triggers a shuffle.
"""

import base64
import struct
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from feedmill.llm.blocks import split_text_batches
from feedmill.llm.corpus import whole_text

# A sketch has three subtables of equal width, and each digest maps to one cell per subtable.
_NUM_SUBTABLES = 3
# Enough to recover about a dozen digests.
DEFAULT_SKETCH_WIDTH = 8
# Serialised cell layout: entry count, XOR of digests, XOR of checksums.
_CELL_FORMAT = ">iQI"

_COMPARISON_TYPE = pa.struct(
    {
        "likeness": pa.float64(),
        "removed": pa.list_(pa.string()),
        "added": pa.list_(pa.string()),
        "cells": pa.int32(),
    }
)


class _SketchEntry(NamedTuple):
    """A digest packed with its checksum (``value``) and the hashes that select its cells."""

    value: int
    draws: list[int]


class Sketch(NamedTuple):
    """An invertible Bloom lookup table."""

    counts: list[int]
    values: list[int]

    @classmethod
    def of(cls, entries: Iterable[_SketchEntry], width: int) -> "Sketch":
        """Build a sketch from ``entries``, with ``width`` cells per subtable."""
        sketch = cls([0] * (_NUM_SUBTABLES * width), [0] * (_NUM_SUBTABLES * width))
        for entry in entries:
            sketch.enter(entry, 1)
        return sketch

    @classmethod
    def parse(cls, fingerprint: str) -> "Sketch":
        """Deserialise a Base64 fingerprint produced by ``spelled``."""
        cells = list(struct.iter_unpack(_CELL_FORMAT, base64.b64decode(fingerprint)))
        return cls(
            [cell[0] for cell in cells], [cell[1] << 32 | cell[2] for cell in cells]
        )

    def spelled(self) -> str:
        """Serialise the cells as a Base64 string."""
        cells = (
            struct.pack(_CELL_FORMAT, count, *divmod(value, 2**32))
            for count, value in zip(*self)
        )
        return base64.b64encode(b"".join(cells)).decode()

    def enter(self, entry: _SketchEntry, sign: int) -> list[int]:
        """Insert (``sign=1``) or delete (``sign=-1``) an entry and return its cell indices."""
        width = len(self.counts) // _NUM_SUBTABLES
        cells = [
            subtable * width + cell_hash % width
            for subtable, cell_hash in enumerate(entry.draws)
        ]
        for cell in cells:
            self.counts[cell] += sign
            self.values[cell] ^= entry.value
        return cells

    def compare(self, newer: "Sketch") -> dict | None:
        """Return the diff from this sketch to ``newer``, or None if it cannot be decoded."""
        difference = Sketch(
            [old - new for old, new in zip(self.counts, newer.counts, strict=True)],
            [old ^ new for old, new in zip(self.values, newer.values)],
        )
        peeled = {1: set(), -1: set()}
        pending_cells = list(range(len(self.counts)))
        while pending_cells:
            cell = pending_cells.pop()
            sign, value = difference.counts[cell], difference.values[cell]
            if (
                sign in peeled
                and (entry := _make_sketch_entry(value >> 32)).value == value
            ):
                if value in peeled[sign]:
                    return None
                peeled[sign].add(value)
                pending_cells += difference.enter(entry, -sign)
        if any(difference.counts) or any(difference.values):
            return None
        removed, added = (
            sorted(f"{value >> 32:016x}" for value in peeled[s]) for s in (1, -1)
        )
        size = sum(self.counts) // _NUM_SUBTABLES
        similarity = (
            (size - len(removed)) / (size + len(added)) if size or added else 1.0
        )
        return {
            "likeness": similarity,
            "removed": removed,
            "added": added,
            "cells": len(self.counts),
        }


def paragraph_digests(text: bytes) -> list[int]:
    """Return a 64-bit digest per paragraph, in order. Duplicate paragraphs get distinct digests."""
    occurrences, digests = Counter(), []
    for line in text.splitlines():
        if paragraph := b" ".join(line.split()):
            digests.append(xxh3_64_intdigest(paragraph, seed=occurrences[paragraph]))
            occurrences[paragraph] += 1
    return digests


def compute_fingerprints(
    text: str, *version_cols: str, width: int = DEFAULT_SKETCH_WIDTH
) -> Column:
    """Fingerprint a text column and compare it with the versions in ``version_cols``.

    Returns a struct with the ``fingerprint`` and a ``versions`` list. Each version has its own
    ``fingerprint``, the digests of the ``removed`` and ``added`` paragraphs, the number of
    ``cells`` needed to recover them, and ``likeness``, the Jaccard similarity of the paragraphs.
    Null, empty and blank texts all produce an empty sketch and have similarity 1 to each other.
    Rows are processed independently, so duplicate rows get equal results and other columns have
    no effect.
    """
    version_type = pa.struct([("fingerprint", pa.string()), *_COMPARISON_TYPE])
    result_type = pa.struct(
        {"fingerprint": pa.string(), "versions": pa.list_(version_type)}
    )

    def fingerprint_row(old_text: bytes, *new_texts: bytes) -> dict:
        old = _SketchCache(old_text)
        comparisons = [
            _compare_with_resizing(old, _SketchCache(new_text), width)
            for new_text in new_texts
        ]
        return {"fingerprint": old[width].spelled(), "versions": comparisons}

    @arrow_udf(from_arrow_type(result_type))
    def fingerprint_batch(*texts: pa.Array) -> pa.Array:
        names = ["text", *map(str, range(len(version_cols)))]
        batch = pa.record_batch(
            [column.cast(pa.binary()) for column in texts], names=names
        )
        results = [
            pa.array(map(fingerprint_row, *block.to_pydict().values()), result_type)
            for block in split_text_batches([batch], 2**20)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    return fingerprint_batch(*map(whole_text, (text, *version_cols)))


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Compare two stored fingerprints of the same width, without the original texts.

    Returns a struct of ``likeness``, ``removed``, ``added`` and ``cells``. The result is null if
    either input is null, or if too many paragraphs differ to decode at this width.
    """

    def compare_pair(old_value: str | None, new_value: str | None) -> dict | None:
        return (
            Sketch.parse(old_value).compare(Sketch.parse(new_value))
            if old_value and new_value
            else None
        )

    @arrow_udf(from_arrow_type(_COMPARISON_TYPE))
    def compare_batch(old_values: pa.Array, new_values: pa.Array) -> pa.Array:
        return pa.array(
            map(compare_pair, old_values.to_pylist(), new_values.to_pylist()),
            _COMPARISON_TYPE,
        )

    return compare_batch(old, new)


def _make_sketch_entry(digest: int) -> _SketchEntry:
    checksum, *cell_hashes = struct.unpack(
        ">4I", xxh3_128_digest(digest.to_bytes(8, "big"))
    )
    return _SketchEntry(digest << 32 | checksum, cell_hashes)


class _SketchCache(dict):
    """Lazily built sketches of one text, keyed by width."""

    def __init__(self, text: bytes) -> None:
        self._entries = [
            _make_sketch_entry(digest) for digest in set(paragraph_digests(text))
        ]

    def __missing__(self, width: int) -> Sketch:
        return self.setdefault(width, Sketch.of(self._entries, width))


def _compare_with_resizing(old: _SketchCache, new: _SketchCache, width: int) -> dict:
    fingerprint = new[width].spelled()
    while (comparison := old[width].compare(new[width])) is None:
        width *= 2
    return {"fingerprint": fingerprint, **comparison}
