"""Token ids of whole texts by saved tokenizers, with each distinct word encoded once.

Both kinds of tokenizer treat text between single spaces on its own, so the ids of a text are those of its words in
order. Words are remembered between texts, up to a fixed number. A tokenizer whose tokens can cross spaces encodes
whole texts instead.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re

import numpy as np

#: Words that one worker remembers for a vocabulary unless told otherwise.
KNOWN_WORDS = 250_000
#: A space between two visible characters. U+180E is white space in older character tables only.
_BORDER = re.compile(r"(?<=[^\s᠎]) (?=[^\s᠎])")
_IRREGULAR = re.compile(r"\A\s|\s\s|\s\Z|᠎")
#: A word that has no white space at its ends, so that a space next to it is a border. New ones are encoded so many at once.
_PLAIN, JOINED_WORDS = re.compile(r"[^\s᠎](?:.*[^\s᠎])?", re.DOTALL), 200


def words(text: str) -> list[str]:
    """The text cut at its single spaces; other white space stays inside the words."""
    return _BORDER.split(text) if _IRREGULAR.search(text) else text.split(" ")


class Vocabulary:
    """Encodes texts to unsigned 32-bit ids.

    ``token_bytes`` holds the bytes of each token, by id. ``encode(text)`` takes a leading space as part of the
    text if ``spaced``, which makes ids of both kinds of tokenizer cover the same bytes.
    """

    _joins = True

    def __init__(self, token_bytes: list[bytes], encode_batch, by_word: bool, spaced: bool, known_words: int):
        self.token_bytes = token_bytes
        self.sizes = np.array([len(t) for t in token_bytes], dtype=np.int64)
        self._joined, self._starts = np.frombuffer(b"".join(token_bytes), np.uint8), np.cumsum(self.sizes) - self.sizes
        self._encode_batch, self._by_word, self._spaced, self._room = encode_batch, by_word, spaced, known_words
        self._first: dict[str, bytes] = {}
        self._later: dict[str, bytes] = self._first if spaced else {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian ids of each text."""
        if not self._by_word:
            return self._packed([" " + t if self._spaced else t for t in texts])
        cut = [words(t) for t in texts]
        new = self._learn(self._later, {w for text in cut for w in text[not self._spaced:]}, " ")
        if self._spaced:
            out = [b"".join(map(self._later.__getitem__, text)) for text in cut]
        else:
            first = self._learn(self._first, {text[0] for text in cut}, "")
            out = [self._first[text[0]] + b"".join(map(self._later.__getitem__, text[1:])) for text in cut]
            self._forget(self._first, first)
        self._forget(self._later, new)
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens in a row."""
        sizes = self.sizes[ids]
        shift = self._starts[ids] - (np.cumsum(sizes) - sizes)
        return self._joined[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()

    def _packed(self, texts: list[str]) -> list[bytes]:
        coded = self._encode_batch(texts)
        ends = [*itertools.accumulate(map(len, coded), initial=0)]
        every = np.fromiter(itertools.chain.from_iterable(coded), "<u4", ends[-1]).tobytes()
        return [every[4 * start:4 * end] for start, end in itertools.pairwise(ends)]

    def _learn(self, known: dict[str, bytes], seen: set[str], prefix: str) -> list[str]:
        new = list(seen - known.keys())
        joined = [w for w in new if _PLAIN.fullmatch(w)] if prefix and self._joins else []
        known.update(zip(joined, self._packed_words(joined)))
        alone = [w for w in new if w not in known] if len(joined) < len(new) else []
        known.update(zip(alone, self._packed([prefix + w for w in alone])))
        return new

    def _packed_words(self, plain: list[str]) -> list[bytes]:
        """Ids of words, each with a space before it. A few long texts take the tokenizer less time than many short ones."""
        if plain:
            texts = [" " + " ".join(group) for group in itertools.batched(plain, JOINED_WORDS)]
            ids = np.frombuffer(b"".join(self._packed(texts)), "<u4")
            ends, wanted = np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) + 1 for w in plain])
            if len(ends) and ends[-1] == wanted[-1]:
                last = np.searchsorted(ends, wanted)
                if (ends[last] == wanted).all():
                    every = ids.tobytes()
                    return [every[start:end] for start, end in itertools.pairwise([0, *(4 * last + 4).tolist()])]
        return self._packed([" " + w for w in plain])  # also where tokens don't give back all bytes or cross spaces

    def _forget(self, known: dict[str, bytes], new: list[str]) -> None:
        if len(known) > self._room:
            for word in new:
                del known[word]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes themselves, others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)  # a worker keeps its words from task to task
def byte_level(saved: str, spaced: bool = False, known_words: int = KNOWN_WORDS) -> Vocabulary:
    """A byte-level BPE tokenizer from the text of its JSON file; special tokens in texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread for each Spark task
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(saved)
    tokenizer.encode_special_tokens = True
    letters, size = _byte_letters(), tokenizer.get_vocab_size()
    names = [tokenizer.id_to_token(i) or "" for i in range(size)]
    token_bytes = [bytes(letters[x] for x in n) if all(x in letters for x in n) else n.encode() for n in names]
    parts = json.loads(saved)
    split = parts.get("pre_tokenizer") or {}
    by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
               and parts.get("normalizer") is None)
    batch = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return Vocabulary(token_bytes, batch, by_word, spaced, known_words)


@functools.lru_cache(maxsize=2)
def word_pieces(saved: bytes, known_words: int = KNOWN_WORDS) -> Vocabulary:
    """A sentencepiece model, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=saved)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    token_bytes = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode()
                   for i, n in enumerate(names)]
    by_word = model.encode("a", out_type=str)[0].startswith("▁") and not any("▁" in n.lstrip("▁") for n in names)
    return _Pieces(token_bytes, lambda texts: model.encode(texts, num_threads=1), by_word, True, known_words)


class _Pieces(Vocabulary):
    """The model adds the space that starts each word."""

    _joins = False  # long texts take these models as long as short ones

    def _packed(self, texts: list[str]) -> list[bytes]:
        return super()._packed([t[1:] for t in texts])
