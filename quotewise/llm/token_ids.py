"""Token ids of whole texts, from a `tokenizers` vocabulary file.

The pre-tokenizer of a byte-level vocabulary always starts a new piece at a
space that is followed by something other than white space.  Cut there, a text
falls into units that are encoded independently of each other, and most units
of a corpus repeat.  `TextEncoder` has Arrow number the units of many texts at
once, looks each distinct one up in a bounded store, and gathers the ids of
all texts from there.  New units are cut into the vocabulary's pieces, which
repeat across units, and the library merges the pieces that are new as well.
The ids of a text are the same as the library gives for the whole text,
special tokens included.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotewise.llm.batches import text_slices

#: Entries of a store; when it is full, those that were asked for once only go.
KEPT = 400_000
#: Bytes of text that are cut into units at a time.
TEXT_BYTES = 3_000_000
#: Letters and digits that every Unicode version classes alike, and characters that need the library's own classes.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
DIGITS = "0-9²³¹¼-¾"
OTHERS = re.compile(r"[^\t-\r -\x7e\xa1-ɏ]")
#: The split pattern of the byte-level vocabularies, for the remaining characters.
PIECES = re.compile(
    rf" ?[{LETTERS}]+| ?[{DIGITS}]+|'(?:[stmd]|re|ve|ll)| ?[^\s{LETTERS}{DIGITS}]+|\s+(?!\S)|\s+")


def _byte_alphabet() -> dict[int, str]:
    """Printable stand-ins of the 256 byte values; byte 0 marks a border here and becomes a blank."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    table = {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}
    return table | {0: " "}


BYTE_ALPHABET = _byte_alphabet()


def _slots(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for `length` slots of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


class IdStore(dict):
    """Numbers strings and keeps the token ids of each; `encode` gives those of new strings."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._reset()

    def _reset(self):
        self.clear()
        self._new: list[str] = []
        self._starts, self._lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._again = np.zeros(0, bool)
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0

    def __missing__(self, text: str) -> int:
        self._new.append(text)
        number = self[text] = len(self)
        return number

    def _append(self, ids: np.ndarray, lengths: np.ndarray):
        end = self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.concatenate([self._ids[:self._used], np.zeros(end, np.uint32)])
        self._ids[self._used:end] = ids
        self._starts = np.append(self._starts, self._used + np.cumsum(lengths) - lengths)
        self._lengths = np.append(self._lengths, lengths)
        self._again = np.append(self._again, np.zeros(len(lengths), bool))
        self._used = end

    def make_room(self):
        """Forget what was asked for once only, or everything if that leaves too much; ends all numbers given."""
        if len(self) <= KEPT:
            return
        kept = [text for text, again in zip(self, self._again.tolist()) if again]
        numbers = np.flatnonzero(self._again)
        ids, lengths = self.ids_of(numbers)
        self._reset()
        if len(kept) <= KEPT // 2:
            self.update(zip(kept, range(len(kept))))
            self._append(ids, lengths)

    def numbers_of(self, texts: list[str]) -> np.ndarray:
        known = len(self)
        numbers = np.array(list(map(self.__getitem__, texts)), np.int64)
        self._again[numbers[numbers < known]] = True
        if self._new:
            new, self._new = self._new, []
            self._append(*self._encode(new))
        return numbers

    def ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered strings, one after the other, and how many each has."""
        lengths = self._lengths[numbers]
        return self._ids[_slots(self._starts[numbers], lengths)], lengths


class TextEncoder:
    """Encodes texts with one vocabulary file."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        from tokenizers import Tokenizer, pre_tokenizers

        self._library = Tokenizer.from_file(vocabulary)
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._borders = re.compile("|".join(f"({re.escape(t)})" for t in self._special) or r"(?!)")
        self._merges = Tokenizer.from_file(vocabulary)
        self._merges.encode_special_tokens = True
        self._merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        size = self._library.get_vocab_size()
        # In a byte-level vocabulary every character of a token stands for one byte.
        self._n_bytes = np.array([len(self._library.id_to_token(i) or "") for i in range(size)])
        self._pieces = IdStore(self._encode_pieces)
        self._units = IdStore(self._encode_units)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; a null text counts as empty."""
        for part in text_slices(texts, TEXT_BYTES):
            yield from self._encode_together(part)

    def _encode_together(self, texts: pa.Array) -> list[np.ndarray]:
        self._units.make_room()
        split = pc.split_pattern(texts, " ")
        starts = split.offsets.to_numpy().astype(np.int64)
        words = split.flatten().dictionary_encode()
        starts -= starts[0]
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = words.indices.to_numpy()
        numbers = self._units.numbers_of([" " + word for word in distinct])[codes]
        # The first word of a text has no space before it.
        first = codes[starts[:-1]]
        numbers[starts[:-1]] = self._units.numbers_of([distinct[c] for c in first.tolist()])
        # A space before white space, or at the end, is no border; special tokens are found before all others.
        blank = np.array([not word or word[0].isspace() for word in distinct], bool)[codes]
        blank[starts[:-1]] = False
        odd = np.add.reduceat(blank, starts[:-1], dtype=np.int64) > 0
        for token in self._special:
            odd |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        parts = [numbers[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
        for i in np.flatnonzero(odd).tolist():
            parts[i] = self._units.numbers_of(self._cut(texts[i].as_py()))
        ids, lengths = self._units.ids_of(np.concatenate(parts))
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum([len(p) for p in parts]))].tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def _cut(self, text: str) -> list[str]:
        """The units of any text, special tokens being units of their own."""
        return [u for part in self._borders.split(text) if part
                for u in ([part] if part in self._special else units(part))]

    def _encode_units(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        self._pieces.make_room()
        pieces = [[u] if u in self._special or OTHERS.search(u) else PIECES.findall(u) for u in new]
        ids, lengths = self._pieces.ids_of(self._pieces.numbers_of([p for ps in pieces for p in ps]))
        ends = np.append(0, np.cumsum(lengths))[np.cumsum([len(ps) for ps in pieces])]
        return ids, np.diff(ends, prepend=0)

    def _encode_pieces(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece.

        Pieces are handed to the merge rules together, in their byte alphabet
        and with blanks as the only borders; those with characters of other
        classes, and special tokens, go through the whole library.
        """
        whole = np.array([p in self._special or OTHERS.search(p) is not None for p in new], bool)
        lengths, ids = np.zeros(len(new), np.int64), [np.zeros(0, np.uint32)] * len(new)
        plain = np.flatnonzero(~whole)
        found = []
        for i in range(0, len(plain), 5000):
            group = [new[n] for n in plain[i:i + 5000].tolist()]
            text = "\0".join(group).encode("utf-8").decode("latin-1")
            merged = self._merges.encode_batch_fast([text.translate(BYTE_ALPHABET)], add_special_tokens=False)
            found.append(np.array(merged[0].ids, np.uint32))
            ends = np.cumsum([len(p) for p in text.split("\0")])
            cuts = np.searchsorted(np.cumsum(self._n_bytes[found[-1]]), ends) + 1
            lengths[plain[i:i + 5000]] = np.diff(cuts, prepend=0)
        flat = np.concatenate(found) if found else np.zeros(0, np.uint32)
        if not whole.any():
            return flat, lengths
        ends = np.cumsum(lengths[plain])
        for n, a, b in zip(plain.tolist(), (ends - lengths[plain]).tolist(), ends.tolist()):
            ids[n] = flat[a:b]
        rest = np.flatnonzero(whole).tolist()
        for n, e in zip(rest, self._library.encode_batch_fast([new[n] for n in rest], add_special_tokens=False)):
            ids[n] = np.array(e.ids, np.uint32)
            lengths[n] = len(e.ids)
        return np.concatenate(ids), lengths


#: A space that white space or nothing follows: no border there.
BLANK_RUN = re.compile(r" (?:\s|\Z)")


def units(text: str) -> list[str]:
    """The text cut before every space that something other than white space follows."""
    parts = text.split(" ")
    if not BLANK_RUN.search(text):
        return ([parts[0]] if parts[0] else []) + [" " + p for p in parts[1:]]
    out, held = [], parts[0]
    for p in parts[1:]:
        if p and not p[0].isspace():
            if held:
                out.append(held)
            held = " " + p
        else:
            held += " " + p
    return out + [held] if held else out


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """One encoder per worker process and vocabulary file."""
    return TextEncoder(vocabulary)


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
