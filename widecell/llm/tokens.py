"""Token ids of whole texts through the tokenizers library, encoding every distinct word once.

The tokenizer splits a text at white space and between letters and punctuation
before it merges anything, so ids of a text are the ids of its pieces in a
row.  Pieces repeat heavily; each worker process keeps the ids of those it has
met and asks the library only for new ones.
"""

from __future__ import annotations

import os

import numpy as np

from widecell.llm.words import LOWER, SPACE, span_hashes

KNOWN_PIECES = 2_000_000

# Piece borders: 0 white space, 1 ASCII letter, 2 ASCII punctuation but the apostrophe, 3 everything else.
_KIND = np.full(256, 3, np.uint8)
_KIND[SPACE] = 0
_KIND[[*b"abcdefghijklmnopqrstuvwxyz"]] = 1
_KIND[[*b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"]] = 2
_CUT = np.zeros((4, 4), dtype=bool)
_CUT[1, 2] = _CUT[2, 1] = True
_CUT[0, 1:] = _CUT[1:, 0] = True

_encoders: dict[int, "TextEncoder"] = {}


def encoder(definition: str) -> TextEncoder:
    """This process's encoder for a tokenizer given as its JSON definition."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._places = np.zeros((0, 2), np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts laid end to end in ``data``, and the n + 1 positions where each text's ids begin and end."""
        folded = LOWER[data]
        kind = _KIND[folded]
        begins = np.ones(len(data), dtype=bool)
        begins[1:] = _CUT[kind[:-1], kind[1:]]
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        edges = np.append(np.flatnonzero(begins), len(data))
        filled = kind[edges[:-1]] > 0 if len(data) else np.zeros(0, dtype=bool)
        starts, ends = edges[:-1][filled], edges[1:][filled]
        hashes, first, inverse = np.unique(span_hashes(folded, starts, ends), return_index=True, return_inverse=True)
        places = self._lookup(folded, hashes, starts[first], ends[first])[inverse]
        lengths = places[:, 1]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(places[:, 0] - sums[:-1], lengths) + np.arange(sums[-1])]
        cuts = sums[np.searchsorted(starts, bounds)]
        lowered = folded.tobytes() if self.special else b""
        if any(s in lowered for s in self.special):
            return self._with_special(data.tobytes(), lowered, bounds, ids, cuts)
        return ids, cuts

    def _lookup(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Place and number of the ids of each distinct piece, asking the library for new pieces."""
        if len(self._hashes) > KNOWN_PIECES:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        known = at < len(self._hashes)
        known[known] = self._hashes[at[known]] == hashes[known]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            places = np.stack([len(self._ids) + np.cumsum(lengths) - lengths, lengths], axis=1)
            self._ids = np.concatenate([self._ids, np.fromiter((i for f in found for i in f), np.uint32)])
            self._hashes = np.insert(self._hashes, at[new], hashes[new])
            self._places = np.insert(self._places, at[new], places, axis=0)
            at = np.searchsorted(self._hashes, hashes)
        return self._places[at]

    def _with_special(
        self, raw: bytes, lowered: bytes, bounds: np.ndarray, ids: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that spell out a special token as a whole: the library reads these strings across pieces."""
        parts = []
        for i in range(len(bounds) - 1):
            if any(s in lowered[bounds[i] : bounds[i + 1]] for s in self.special):
                text = raw[bounds[i] : bounds[i + 1]]
                parts.append(np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32))
            else:
                parts.append(ids[cuts[i] : cuts[i + 1]])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


def with_end(ids: np.ndarray, cuts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of every text."""
    return np.insert(ids, cuts[1:], end_id).astype(np.uint32), cuts + np.arange(len(cuts))
