"""Encoding of whole texts with a byte-pair tokenizer, memoised by word.

Training text repeats its words. A tokenizer that starts a new word at every space followed
by another character gives a text the ids of its words in turn, so each distinct word is
encoded once per worker and looked up afterwards. Texts that hold a special token's string,
and tokenizers that split in another way, go to the tokenizer whole.
"""

from __future__ import annotations

import json
import re
import string
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from parcelflow.llm.memos import worker_memo

_WORD_START = re.compile(r" (?=\S)")
# A space that begins no word; texts without one can be split at every space.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
_MARK = " \x01"
# Letters and digits followed by nothing but other ASCII characters: tokenizers part a word there.
# Not after a dotted capital I, whose lower-case form ends in a mark that goes with what follows.
_ENDING = re.compile(r"([^\W_\u0130]+)([!-/:-@\[-`{-~][!-@\[-`{-~]*)\Z")
# Texts are encoded in groups of about this size; a longer text is a group of its own.
_GROUP_CHARACTERS = 500_000


def splits_at_spaces(spec: dict) -> bool:
    """Whether a word's ids depend on nothing before its leading space.

    True for byte-level tokenizers with the usual word pattern, either built in or spelled
    out as a split that drops white space.
    """
    pre = spec.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    kinds = [s.get("type") for s in steps]
    normalizer = spec.get("normalizer") or {}
    local = {"NFC", "Lowercase", "Replace"}
    plain = all(n.get("type") in local for n in normalizer.get("normalizers", [normalizer]) if n)
    if spec.get("truncation") or spec.get("padding") or not plain or steps[-1].get("add_prefix_space"):
        return False
    if kinds == ["ByteLevel"]:
        return bool(steps[0].get("use_regex")) and not normalizer
    return kinds == ["Split", "ByteLevel"] and "\\s" in str(steps[0].get("pattern")) and bool(steps[0].get("invert"))


class WordMemoEncoder:
    """Ids of whole texts as packed little-endian unsigned integers.

    ``max_words`` bounds the memo. When half of that is reached the words become the older half,
    from which words that are met again return, and the half that was older is dropped.
    """

    def __init__(self, definition: bytes, dtype: str = "<u4", max_words: int = 900_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.by_word = splits_at_spaces(spec)
        self.dtype = np.dtype(dtype)
        self.code = self.dtype.char
        self.max_words = max_words
        # Byte-level vocabularies without a normalizer write a leading space as this letter.
        self.after_space = None
        if self.by_word and not spec.get("normalizer"):
            vocabulary = self.tokenizer.get_vocab()
            self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
            self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        # Tokenizers that drop spaces give this control character, set between words, one id of its own.
        mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.mark = mark[0] if self.by_word and self.after_space is None and len(mark) == 1 else None
        # Most of them drop line breaks as well, so that a word after one is like a word after a space.
        self.drops_breaks = self.mark is not None and all(
            self._ids(f"{a}\n{b}") == self._ids(a) + self._ids(b) for a in ("a", "a.", "1", " ") for b in ("a", ".", "1", "\n", " a")
        )
        self.model = self.tokenizer.model
        self.letters = self._letters() if self.by_word else None
        self.memo: dict[str, bytes] = {}  # of words that follow a space
        self.older: dict[str, bytes] = {}
        self.endings: dict[str, bytes] = {}  # of what follows the letters of such words

    def _letters(self) -> Callable[[str], str] | None:
        """What the tokenizer hands to its model for a word of ASCII letters after a space, if that is one piece."""
        letters = string.ascii_letters
        normalizer = self.tokenizer.normalizer
        text = normalizer.normalize_str(f" {letters}") if normalizer else f" {letters}"
        pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        for change in (str, str.lower):
            if len(pieces) == 1 and pieces[0].endswith(change(letters)):
                before = pieces[0].removesuffix(change(letters))
                return lambda word: before + change(word)
        return None

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes() if sys.byteorder == "little" else np.array(ids, self.dtype).tobytes()

    def _encode_words(self, words: set[str]) -> Iterator[bytes]:
        """Packed ids of each word after a space, from one call for all words where their ends can be told."""
        between = " " if self.mark is None else f"{_MARK} "
        joined = " " + between.join(words)
        if self.mark is not None or (self.after_space is not None and joined.count(" ") == len(words)):
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int64)
            if self.mark is None:
                starts = np.flatnonzero(self.after_space[ids])
                ends = [*starts[1:].tolist(), len(ids)]
            else:
                ends = [*np.flatnonzero(ids == self.mark).tolist(), len(ids)]
                starts = np.array([0, *(end + 1 for end in ends[:-1])])
            if len(ends) == len(words):
                data, size = ids.astype(self.dtype).tobytes(), self.dtype.itemsize
                return (data[a * size : b * size] for a, b in zip(starts.tolist(), ends))
        found = self.tokenizer.encode_batch_fast([" " + w for w in words], add_special_tokens=False)
        return (self._pack(encoding.ids) for encoding in found)

    def _split(self, text: str) -> list[str] | None:
        """A text's words, or none if it must be encoded whole."""
        if not self.by_word or any(s in text for s in self.special):
            return None
        if self.drops_breaks:
            return text.replace("\n", " ").split(" ")  # words may be empty
        return _WORD_START.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Packed ids of each text; null counts as empty.

        Texts are taken in groups, so that the tokenizer gets the new words of many texts in one call.
        """
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= _GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _learn(self, words: set[str]) -> None:
        """Add words to the memo. Words that differ only in their ending share the ids before it."""
        again = words & self.older.keys()
        self.memo.update((word, self.older[word]) for word in again)
        words = words - again
        cut = {word: match.groups() for word in words if (match := _ENDING.match(word))}
        endings = list({ending for _, ending in cut.values()}.difference(self.endings))
        found = self.tokenizer.encode_batch_fast(endings, add_special_tokens=False)
        self.endings.update((ending, self._pack(encoding.ids)) for ending, encoding in zip(endings, found))
        plain = {cut[word][0] if word in cut else word for word in words}.difference(self.memo)
        if self.letters:
            # Their pieces are known, so the model can have them without the steps before it.
            simple = {word for word in plain if word.isascii() and word.isalpha()}
            self.memo.update((word, self._pack([t.id for t in self.model.tokenize(self.letters(word))])) for word in simple)
            plain -= simple
        if plain:
            self.memo.update(zip(plain, self._encode_words(plain)))
        self.memo.update((word, self.memo[start] + self.endings[ending]) for word, (start, ending) in cut.items())

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.memo) + len(self.endings) > self.max_words // 2:
            self.memo, self.older = {}, self.memo
            self.endings.clear()
        split = [self._split(text) for text in texts]
        unknown = set().union(*(words[1:] for words in split if words)).difference(self.memo)
        if unknown:
            self._learn(unknown)
        for text, words in zip(texts, split):
            # What is left to the tokenizer itself: texts that cannot be split, and first words.
            head = text if words is None else words[0]
            first = self._pack(self._ids(head)) if head else b""
            yield first + b"".join(map(self.memo.__getitem__, words[1:])) if words else first


def worker_encoder(definition: bytes, dtype: str) -> WordMemoEncoder:
    """The encoder of this worker process, kept for later tasks."""

    def build() -> WordMemoEncoder:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return WordMemoEncoder(definition, dtype)

    return worker_memo((hash(definition), dtype), build)


def read_definition(path: str) -> bytes:
    """Bytes of a tokenizer's JSON definition (a few MB at most), for a broadcast to the workers."""
    with open(path, "rb") as f:
        return f.read()
