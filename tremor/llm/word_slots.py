"""Words as numbers below a fixed bound, for models whose size must not grow with the corpus."""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLOTS = 8192
REMEMBERED = 300_000
BYTES_AT_ONCE = 4 << 20  # of texts that are taken apart together, which bounds the memory for it
# Runs of letters, of digits, and of one symbol repeated, such as "***".
_UNITS = re.compile(r"[^\W\d_]+|\d+|([^\w\s]|_)\1*")


class WordSlots(dict):
    """The slot of a unit of text. Short words have slots by themselves; a longer one shares
    that of its case and ending, so new words resemble known ones. Slots are found once and
    remembered, up to ``REMEMBERED`` of them."""

    def __missing__(self, unit: str) -> int:
        case = "A" if unit.isupper() else "a"
        long = len(unit) > 5 and unit.isalpha()
        slot = zlib.crc32((f"{case}~{unit[-3:]}" if long else f"{case}{unit}").lower().encode()
                          + case.encode()) % SLOTS
        if len(self) < REMEMBERED:
            self[unit] = slot
        return slot

    def of(self, text: str | None) -> np.ndarray:
        units = [m.group() for m in _UNITS.finditer(text or "")]
        return np.array([self[u] for u in units], np.int64)

    def of_each(self, texts: pa.Array | pd.Series) -> Iterator[np.ndarray]:
        """What :meth:`of` gives for each text, in order. Most pieces between white space occur again and again: those
        of many texts are numbered together, and each different one is taken apart once."""
        column = (texts.cast(pa.string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.string(), from_pandas=True)).fill_null("")
        stretch = np.cumsum(pc.binary_length(column).to_numpy()) // BYTES_AT_ONCE
        edges = np.flatnonzero(np.diff(stretch, prepend=-1, append=-1))
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            pieces = pc.ascii_split_whitespace(column.slice(begin, end - begin))
            numbered = pieces.values.dictionary_encode()
            flat, edge = array("i"), array("i", [0])  # plain numbers: a list for each piece would take many times the memory
            for piece in map(pa.StringScalar.as_py, numbered.dictionary):
                known = self.get(piece)  # many pieces are one unit, met before
                flat.extend([self[m.group()] for m in _UNITS.finditer(piece)] if known is None else (known,))
                edge.append(len(flat))
            slots = pa.ListArray.from_arrays(np.frombuffer(edge, np.int32), np.frombuffer(flat, np.int32)).take(numbered.indices)
            found, ends = slots.values.to_numpy(), slots.offsets.to_numpy()[pieces.offsets.to_numpy()]
            for first, last in zip(ends[:-1], ends[1:], strict=True):
                yield found[first:last]
