"""Token ids of whole texts as the tokenizers library gives them, in less time.

The work goes to a byte-pair encoder that needs only the rank of each token. It knows
neither special tokens nor rules for case and white space, so texts in which those matter go
to the library itself. Tokenizers that keep white space get whole texts. For those that
drop it, texts are cut at white space and the ids of each distinct chunk are kept, because
most words of a corpus have been seen before.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

from pitchlake.llm.bpe import MARKS, WORD_END, chunks, rank_encoder

# How byte-level tokenizers split a text; no part of it is tried in two ways.
_PARTS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# The rank encoder gives up on very long white space.
_LONG_SPACE = re.compile(r"\s{5000}")
# Letters that no tokenizer changes or splits at.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def open_tokenizer(path: str) -> Tokenizer:
    """The library's tokenizer, for whole texts and one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def own_ranks(tokenizer: Tokenizer, pattern: str) -> tiktoken.Encoding:
    """An encoder with the tokens of ``tokenizer``, special ones left out."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    ids = {token: number for token, number in tokenizer.get_vocab().items() if token not in special}
    return rank_encoder(ids, getattr(tokenizer.model, "end_of_word_suffix", None), pattern)


class TextEncoder:
    """Ids of a text as unsigned 32-bit integers, by a byte-level tokenizer that keeps white space."""

    def __init__(self, path: str):
        self.tokenizer = open_tokenizer(path)
        self.ranks = own_ranks(self.tokenizer, _PARTS)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special) or len(text) >= 5000 and _LONG_SPACE.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.ranks.encode_ordinary(text)).tobytes()


class ChunkEncoder:
    """Ids of a text as unsigned 32-bit integers, by a tokenizer that drops white space.

    Punctuation after a word is split from it by the tokenizer, so both are looked up
    alone. A tokenizer that ignores case gets texts in lower case, unless that could
    make or break one of its special tokens.
    Up to twice ``max_chunks`` chunks are kept in memory; those not seen for long go first.
    """

    def __init__(self, path: str, max_chunks: int = 400_000):
        self.tokenizer = open_tokenizer(path)
        self.ranks = own_ranks(self.tokenizer, r"[^\x00]+\x00")
        normalizer = self.tokenizer.normalizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = self.tokenizer.model.end_of_word_suffix
        self.word_ends = {n for token, n in self.tokenizer.get_vocab().items() if token.endswith(suffix)}
        self.max_chunks = max_chunks
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, chunks: set[bytes]) -> None:
        older = self.older
        self.known.update((c, older[c]) for c in chunks if c in older)
        new = chunks.difference(self.known)
        self._learn_words(new)
        new = list(new.difference(self.known))
        found = self.tokenizer.encode_batch_fast([c.decode("utf-8", "surrogatepass") for c in new], add_special_tokens=False)
        self.known.update(zip(new, (array("I", e.ids).tobytes() for e in found)))

    def _learn_words(self, chunks: set[bytes]) -> None:
        """Encode chunks that are plain words in one go, and cut the ids after each that ends a word."""
        texts = {c: c.decode("utf-8", "surrogatepass") for c in chunks}
        if self.ignores_case:
            texts = {c: t.lower() for c, t in texts.items()}
        words = {c: t for c, t in texts.items() if _PLAIN_WORD.fullmatch(t)}
        ids = self.ranks.encode_ordinary("".join(t + WORD_END for t in words.values()))
        ends = [4 * n for n, i in enumerate(ids, 1) if i in self.word_ends]
        raw = array("I", ids).tobytes()
        self.known.update((word, raw[a:b]) for word, a, b in zip(words, [0, *ends], ends, strict=False))

    def encode(self, text: str) -> bytes:
        found = chunks(text, self.special, self.ignores_case)
        new = set(found).difference(self.known)
        if new:
            if len(self.known) + 2 * len(new) > self.max_chunks:
                self.known, self.older = {}, self.known
                new = set(found)
            words = {c: word for c in new if (word := c.rstrip(MARKS)) != c and word[-1:].isalpha()}
            marks = {c: c[len(word) :] for c, word in words.items()}
            self._learn(new.difference(words).union(words.values(), marks.values()))
            self.known.update((c, self.known[word] + self.known[marks[c]]) for c, word in words.items())
        return b"".join(map(self.known.__getitem__, found))


@functools.lru_cache(maxsize=2)
def encoder(path: str, keeps_spaces: bool) -> TextEncoder | ChunkEncoder:
    """The encoder of this worker process; it lives on from task to task."""
    return TextEncoder(path) if keeps_spaces else ChunkEncoder(path)
