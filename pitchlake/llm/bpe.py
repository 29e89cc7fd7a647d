"""Byte-pair encoding and decoding by speculation and verification.

A byte-pair tokenizer applies its merges in order of rank, which is slow word by word.
Here each new word is first cut greedily into its longest known tokens. The cut equals
the exact result if every token encodes to itself and every two neighbours stay apart,
that is, no merge across their border comes before the merges that build them. The
neighbours of all new words of a batch are tested together with array operations. Only
words that fail are merged exactly, by an encoder that goes by the rank of each token.
What was encoded is remembered, since most words have been seen before.

The tokenizer file is one for the tokenizers library whose model has an end-of-word
suffix and which drops white space: the text is brought to Unicode's composed form and
to lower case, then cut into words by the file's pattern. The results equal that
library's.

Defined results: a null text counts as empty and has no tokens; an empty table gives no
rows; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, compress

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlake.llm.tables import documents, slices, tokenizer_path

_NEVER = np.iinfo(np.int64).max
# Stands for the end of a word among the bytes of its token.
WORD_END = "\0"
# Added to a word's last letter, so that only tokens that end a word match it.
_LAST = 512
# Marks that are never part of the word before them. Special tokens end in none of these.
MARKS = b",.!?:;#$%&*"


def _byte_letters() -> dict[int, str]:
    """The visible character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def byte_letters(word: str, letters: dict[int, str] = _byte_letters()) -> str:
    """A word with each of its UTF-8 bytes as a visible character."""
    return word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(letters)


def byte_values(token: str, values: dict[str, int] = {c: b for b, c in _byte_letters().items()}) -> bytes:
    """The bytes that a token's visible characters stand for."""
    return bytes(map(values.__getitem__, token))


def rank_encoder(ids: dict[str, int], suffix: str | None, pattern: str) -> tiktoken.Encoding:
    """An exact encoder for tokens whose ids follow the order of their merges."""
    ranks = {}
    for token, number in ids.items():
        ends = bool(suffix) and token.endswith(suffix)
        ranks[byte_values(token.removesuffix(suffix) if ends else token) + WORD_END.encode() * ends] = number
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


_BYTE_OF_LETTER = {ord(letter): byte for byte, letter in _byte_letters().items()}
_END_LETTER = byte_letters(WORD_END)


class Vocabulary:
    """Tokens, merges and word pattern of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.special_pattern = regex.compile("(" + ("|".join(map(regex.escape, self.special)) or "(?!)") + ")")
        self.word_pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.longest = max(map(len, self.ids))

        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        size = self.size = max(self.ids.values()) + 1
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.born = np.full(size, -1)  # the rank of the merge that makes a token; -1 for single letters
        # For each pair of neighbours (a * size + b) the merge's rank and token (rank * size + token).
        self.merges: dict[int, int] = {}
        for rank, (a, b) in enumerate(merges):
            a, b, token = self.ids[a], self.ids[b], self.ids[a + b]
            self.left[token], self.right[token], self.born[token] = a, b, rank
            self.merges[a * size + b] = rank * size + token
        self.merge_keys = np.array(sorted(self.merges), np.int64)
        self.merge_ranks = np.array([self.merges[k] // size for k in self.merge_keys.tolist()], np.int64)

    def merge_exactly(self, symbols: list[int]) -> list[int]:
        """Apply merges in order of rank, leftmost first."""
        if len(symbols) > 100:
            return self._merge_long(symbols)
        size, find = self.size, self.merges.get
        options = [find(a * size + b, _NEVER) for a, b in zip(symbols, symbols[1:])]
        while options and (best := min(options)) != _NEVER:
            at = options.index(best)
            token = symbols[at] = best % size
            del symbols[at + 1], options[at]
            if at:
                options[at - 1] = find(symbols[at - 1] * size + token, _NEVER)
            if at < len(options):
                options[at] = find(token * size + symbols[at + 1], _NEVER)
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same with a heap of possible merges, for words that are too long to search for each merge."""
        size, find, count = self.size, self.merges.get, len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        options = [find(a * size + b, _NEVER) for a, b in zip(symbols, symbols[1:])] + [_NEVER]
        heap = [(option, at) for at, option in enumerate(options) if option != _NEVER]
        heapq.heapify(heap)
        while heap:
            option, at = heapq.heappop(heap)
            if options[at] != option:  # one of the two has been merged with another
                continue
            gone, symbols[at] = after[at], option % size
            options[gone], after[at] = _NEVER, after[gone]
            if after[at] < count:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    options[left] = find(symbols[left] * size + symbols[right], _NEVER) if right < count else _NEVER
                    if options[left] != _NEVER:
                        heapq.heappush(heap, (options[left], left))
        kept, at = [], 0
        while at < count:
            kept.append(symbols[at])
            at = after[at]
        return kept

    def symbols(self, word: str) -> list[int]:
        return [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.suffix]]

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a and b, side by side, keep their border.

        Undo the merges that built the two tokens from the last to the first. At each
        point the pieces next to the border exist together until one of them is merged
        away from it; a merge of the two that comes earlier would have removed the border.
        """
        apart = np.ones(len(a), bool)
        a, b, rows = a.copy(), b.copy(), np.arange(len(a))
        a_until, b_until = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(rows):
            keys = a * self.size + b
            at = np.minimum(np.searchsorted(self.merge_keys, keys), len(self.merge_keys) - 1)
            rank = np.where(self.merge_keys[at] == keys, self.merge_ranks[at], _NEVER)
            # Equal ranks merge from left to right: the left token's own merge comes first, the right one's last.
            crossed = (rank < a_until) & (rank <= b_until) & (rank < _NEVER)
            apart[rows[crossed]] = False
            undo_a = self.born[a] > self.born[b]
            a_until = np.where(undo_a, self.born[a], a_until)
            b_until = np.where(undo_a, b_until, self.born[b])
            going = ~crossed & (np.maximum(self.born[a], self.born[b]) >= 0)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            rows, a, b, a_until, b_until = (x[going] for x in (rows, a, b, a_until, b_until))
        return apart


def chunks(text: str, special: list[bytes], ignores_case: bool = True) -> list[bytes]:
    """The parts of a text between white space, A-Z in lower case if the tokenizer ignores case.

    Texts in which that could make or break a special token stay as they are. So do texts
    with accents as characters of their own: some join a small letter but not its capital.
    """
    raw = text.encode("utf-8", "replace")
    if ignores_case and b"\xcc" not in raw:
        low = raw.lower()
        raw = raw if any(token in low for token in special) else low
    return raw.split()


class SpeculativeEncoder:
    """Encodes texts, remembering the ids and tokens of white-space separated chunks as text.

    Up to twice ``max_known`` chunks are kept in memory; those not seen for long go first.
    """

    def __init__(self, path: str, max_known: int = 300_000):
        self.vocabulary = v = Vocabulary(path)
        self.max_known = max_known
        self.special = [token.lower().encode() for token in v.special]
        self.ids: dict[bytes, str] = {}
        self.shown: dict[bytes, str] = {}
        self.older: tuple[dict[bytes, str], dict[bytes, str]] = {}, {}
        self.own: dict[int, bool] = {}

        plain = {token: number for token, number in v.ids.items() if token not in v.special}
        self.exact = rank_encoder(plain, v.suffix, rf"[^{WORD_END}]+{WORD_END}")
        self.matcher = ahocorasick.Automaton()
        # Each token as text; a line ends where a word does.
        self.id_text, self.token_text = [""] * v.size, [""] * v.size
        for token, number in plain.items():
            ends = token.endswith(v.suffix)
            self.id_text[number], self.token_text[number] = (f"{x} " + "\n" * ends for x in (number, token))
            letters = token.removesuffix(v.suffix) if ends else token
            self.matcher.add_word(letters[:-1] + chr(ord(letters[-1]) + _LAST) if ends else letters, number)
        self.matcher.make_automaton()

    def words(self, chunk: str) -> list[str]:
        """The words of a chunk in byte letters; special tokens as they are."""
        found = []
        for n, part in enumerate(self.vocabulary.special_pattern.split(chunk)):
            if n % 2:
                found.append(part)
            else:
                # Letters are lowered one by one: a final capital sigma becomes a plain one.
                lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found.extend(map(byte_letters, self.vocabulary.word_pattern.findall(lowered)))
        return found

    def guess(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match of all words in one pass: the tokens, and the number of each token's word."""
        letters = np.frombuffer("\n".join([*words, ""]).encode("utf-16-le"), "<u2").copy()
        ends = np.flatnonzero(letters == ord("\n"))
        letters[ends - 1] += _LAST
        text = np.delete(letters, ends).tobytes().decode("utf-16-le")
        found = np.fromiter(chain.from_iterable(self.matcher.iter_long(text)), np.int64).reshape(-1, 2)
        return found[:, 1], np.searchsorted(ends - np.arange(1, len(words) + 1), found[:, 0])

    def encodes_itself(self, token: int) -> bool:
        if token not in self.own:
            v, text = self.vocabulary, self.vocabulary.tokens[token]
            whole = text.endswith(v.suffix) and len(text) > len(v.suffix)
            symbols = v.symbols(text[: -len(v.suffix)]) if whole else [v.ids[c] for c in text]
            self.own[token] = v.merge_exactly(symbols) == [token]
        return self.own[token]

    def encode_words(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The words in a new order, and the tokens of all of them in that order."""
        tokens, word = self.guess(words)
        fails = np.zeros(len(words), bool)
        strange = [t for t in np.unique(tokens).tolist() if not self.encodes_itself(t)]
        fails[word[np.isin(tokens, strange)]] = True
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(tokens[inside] * self.vocabulary.size + tokens[inside + 1], return_inverse=True)
        apart = self.vocabulary.stay_apart(pairs // self.vocabulary.size, pairs % self.vocabulary.size)
        fails[word[inside[~apart[which]]]] = True

        failed = list(compress(words, fails))
        letters = "".join([w + _END_LETTER for w in failed]).translate(_BYTE_OF_LETTER)
        exact = self.exact.encode_ordinary(letters.encode("latin-1").decode("utf-8"))
        return [*compress(words, ~fails), *failed], np.concatenate([tokens[~fails[word]], np.array(exact, np.int64)])

    def _learn_single(self, new: set[bytes]) -> None:
        """Encode chunks, all at once."""
        plain = [c for c in new if c.isalpha() and c.islower()]
        plain_words = b" ".join(plain).decode().split()
        others = {c: self.words(c.decode("utf-8")) for c in new.difference(plain)}
        special = self.vocabulary.special
        words, tokens = self.encode_words(list(set(plain_words).union(*others.values()).difference(special)))
        tokens = tokens.tolist()
        for known, text, own in (
            (self.ids, self.id_text, {t: f"{n} " for t, n in special.items()}),
            (self.shown, self.token_text, {t: f"{t} " for t in special}),
        ):
            of_word = dict(zip(words, "".join(map(text.__getitem__, tokens)).split("\n"))) | own
            known.update(zip(plain, map(of_word.__getitem__, plain_words)))
            known.update((c, "".join(map(of_word.__getitem__, found))) for c, found in others.items())

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encode the chunks that are not known yet. Marks after a word are a word of their own."""
        new = set().union(*texts).difference(self.ids)
        if len(self.ids) + 2 * len(new) > self.max_known:
            self.older, self.ids, self.shown = (self.ids, self.shown), {}, {}
            new = set().union(*texts)
        marked = {c: word for c in new if (word := c.rstrip(MARKS)) != c and word[-1:].isalpha()}
        single = new.difference(marked).union(marked.values(), (c[len(word) :] for c, word in marked.items()))
        again = [c for c in single if c in self.older[0]]
        for known, older in zip((self.ids, self.shown), self.older):
            known.update(zip(again, map(older.__getitem__, again)))
        if single := single.difference(self.ids):
            self._learn_single(single)
        for known in (self.ids, self.shown):
            known.update((c, known[word] + known[c[len(word) :]]) for c, word in marked.items())

    def encode(self, texts: list[str | None]) -> Iterator[tuple[str, str]]:
        """Ids as decimal text and the decoded text, for each text."""
        parts = [chunks(t or "", self.special) for t in texts]
        self.learn(parts)
        for found in parts:
            yield tuple("".join(map(known.__getitem__, found))[:-1] for known in (self.ids, self.shown))


@functools.lru_cache(maxsize=1)
def speculative_encoder(path: str) -> SpeculativeEncoder:
    """The encoder of this worker process; it lives on from task to task."""
    return SpeculativeEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, with_ids: bool = False) -> DataFrame:
    """Per document the number of tokens and checksums of its ids and of the decoded text.

    With ``with_ids`` the ids themselves and the decoded text follow.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = speculative_encoder(tokenizer)
        for batch in slices(batches, 512):
            rows = []
            for ids, decoded in encoder.encode(batch.column(1).to_pylist()):
                sums = (hashlib.sha256(x.encode()).hexdigest() for x in (ids, decoded))
                row = (ids.count(" ") + 1 if ids else 0, *sums)
                rows.append((*row, [int(i) for i in ids.split()], decoded) if with_ids else row)
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *names])

    kinds, names = [pa.int64(), pa.string(), pa.string()], ["n_tokens", "ids_sha256", "decoded_sha256"]
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    if with_ids:
        kinds, names = [*kinds, pa.list_(pa.int32()), pa.string()], [*names, "ids", "decoded"]
        schema += ", ids array<int>, decoded string"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text of the documents table."""
    return encode_documents(documents(spark, tables_dir), tokenizer_path("word_bpe_49k.json"))
