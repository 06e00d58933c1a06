"""Token ids of texts by way of their words, which repeat far more often than texts do.

Neither byte-level BPE nor a piece vocabulary without inner spaces ever merges
across a single space between two printed characters.  A text is cut there,
and each unit, taken with the space before it, has the same ids wherever it
stands.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np

#: Units that are joined into one text for the tokenizer.
JOINED = 64


def plain(part: str) -> bool:
    """Whether a part of a text begins and ends with a printed character."""
    return part != "" and part.strip() == part


def units(text: str) -> list[str]:
    """The text cut at single spaces between printed characters; joined by spaces, the units are the text."""
    out: list[str] = []
    held = False
    for part in text.split(" "):
        if out and (held or not part or part[0].isspace()):
            out[-1] += " " + part
        else:
            out.append(part)
        held = not part or part[-1].isspace()
    return out


class Numbered:
    """Numbers for units in the order in which they are first seen."""

    def __init__(self) -> None:
        self.words: dict[str, int] = {}
        self.others: dict[str, int] = {}

    def __len__(self) -> int:
        return len(self.words) + len(self.others)

    def _add(self, found: dict[str, int], unit: str, new: list[str]) -> int:
        if unit not in found:
            found[unit] = len(self)
            new.append(unit)
        return found[unit]

    def __call__(self, texts: Iterable[str]) -> tuple[list[list[int]], list[str]]:
        """The units' numbers for each text, none for an empty one, and the units that are new, in the order of their numbers."""
        out, new = [], []
        for text in texts:
            parts = text.split(" ") if text else []
            numbers = [*map(self.words.get, parts)]
            unknown = dict.fromkeys([part for part, n in zip(parts, numbers) if n is None]) if None in numbers else {}
            if unknown and all(map(plain, unknown)):
                self.words.update(zip(unknown, range(len(self), len(self) + len(unknown))))
                new += unknown
                numbers = [*map(self.words.__getitem__, parts)]
            elif unknown:
                # white space next to a space: only units without any at their edges are words, as a split at every space finds them
                numbers = [self._add(self.words if plain(unit) and " " not in unit else self.others, unit, new) for unit in units(text)]
            out.append(numbers)
        return out, new


def unit_ids(found: Sequence[str], encode: Callable[[list[str]], Iterable[Sequence[int]]], opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all units in a row, and how many each has.

    ``encode`` gives the ids of texts that follow a space, and ``opens`` is
    true for the ids of tokens that begin with one.  Words are encoded
    together and told apart by these; units holding a space are encoded alone.
    """
    words = [i for i, unit in enumerate(found) if " " not in unit]
    alone = [i for i, unit in enumerate(found) if " " in unit]
    batches = [words[at:at + JOINED] for at in range(0, len(words), JOINED)]
    places, ids, sizes = [], [], []
    for batch, got in zip(batches, encode([" ".join([found[i] for i in batch]) for batch in batches])):
        got = np.asarray(got, dtype=np.int32)
        starts = np.flatnonzero(opens[got])
        if len(starts) == len(batch):
            places.append(batch)
            ids.append(got)
            sizes.append(np.diff(starts, append=len(got)))
        else:
            alone += batch
    for i, got in zip(alone, encode([found[i] for i in alone])):
        places.append([i])
        ids.append(np.asarray(got, dtype=np.int32))
        sizes.append([len(got)])
    if not ids:
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
    order, flat, lengths = np.argsort(np.concatenate(places)), np.concatenate(ids), np.concatenate(sizes).astype(np.int64)
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    return flat[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(len(flat))], lengths


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary.

    Such a vocabulary writes printable Latin-1 characters as themselves and
    the other 68 bytes, in order, as the characters from 256 on.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printed]
    code = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
    by_id = {i: token for token, i in tokenizer.get_vocab().items()}
    return [bytes(code.get(c, 63) for c in by_id.get(i, "")) for i in range(max(by_id) + 1)]


def piece_tokens(pieces) -> list[bytes]:
    """The bytes of every id of a piece vocabulary: U+2581 is a space, and <0xHH> one byte."""
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    return [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
