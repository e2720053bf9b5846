"""Encoding and decoding text with a byte-pair vocabulary: speculate, verify, merge what fails.

Byte-pair encoding joins the neighbours with the oldest rule again and again. Most words need none of
that work. Each new word is first cut greedily into the longest tokens (*speculate*). Such a cut is the
true encoding exactly when no rule would ever have joined characters across any of its borders, which
depends on the two tokens beside a border alone. All borders of a batch are tested together
(*verify*), and only words with a border that fails are merged rule by rule.

The vocabulary is a file of the ``tokenizers`` library. It is read once by the caller and sent to the
tasks, so executors need no copy of the file; its size doesn't depend on the corpus.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

NEVER = int(np.iinfo(np.int64).max)
#: Letters of a word up to which merging in a plain list is quicker than with a heap.
SHORT = 100
#: Different words whose encodings a task remembers. The half that wasn't used for longest makes room.
REMEMBERED = 150_000
#: Texts in work at a time: a task holds the words of no more of them, and hands their tokens on at once.
TEXTS = 200


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it prints, else the next from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = _byte_letters()


class Vocabulary:
    """Tokens and merge rules of a word-level BPE with word ends, byte letters and no decoder."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, library = spec["model"], Tokenizer.from_str(definition)
        self.end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.end or spec["decoder"] or spec["post_processor"]:
            raise ValueError("needs a BPE vocabulary with word ends, without decoder and post-processor")
        self.normalize = library.normalizer.normalize_str
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(splitter.replace(r"\s", r"\p{White_Space}")).findall
        self.library_words = lambda text: [text[a:b] for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)]
        self.settled: set[str] = set()
        self.lowered: set[str] = set()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")

        ids = model["vocab"]
        size = max([*ids.values(), *special.values()]) + 1
        left, right = (np.array([ids[pair[side]] for pair in model["merges"]]) for side in (0, 1))
        made = np.array([ids[a + b] for a, b in model["merges"]])
        ranks = np.arange(len(made))
        self.left, self.right, self.born = (np.full(size, -1) for _ in range(3))
        self.left[made], self.right[made], self.born[made] = left, right, ranks
        if len(set(made.tolist())) < len(made) or (np.maximum(self.born[left], self.born[right]) >= ranks).any():
            raise ValueError("every token must have one merge rule, later than those of its parts")
        keys = left * size + right
        order = np.argsort(keys)
        self.size, self.keys, self.ranks = size, np.r_[keys[order], NEVER], np.r_[ranks[order], NEVER]
        self.rules, self.made = dict(zip(keys.tolist(), ranks.tolist())), made.tolist()

        # Tokens that merging never arrives at can't be proposed.
        reached = {*ids.values()} - set(made[~self.apart(left, right, ranks)].tolist())
        for token, a, b in zip(made.tolist(), left.tolist(), right.tolist()):
            if a not in reached or b not in reached:
                reached.discard(token)
        usable = [(text, i) for text, i in ids.items() if i in reached]
        self.inner = {text: i for text, i in usable if not text.endswith(self.end)}
        self.last = {text.removesuffix(self.end): i for text, i in usable if text.endswith(self.end)}
        self.longest: dict[str, int] = {}  # length of the longest token by its first three letters
        for text in sorted([*self.inner, *self.last], key=len):
            if len(text) > 2:
                self.longest[text[:3]] = len(text)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their joint text is merged.

        Merging is run backwards for all pairs at once. At each step the younger of the two pieces at the
        border falls into its parts; a rule for the pieces at the border that comes before either of them
        was used up would have joined them. Of equal rules the left one is applied first.
        """
        fine, live = np.ones(len(a), bool), np.arange(len(a))
        until_a = until_b = np.broadcast_to(until, a.shape)
        while len(live):
            key = a * self.size + b
            at = np.searchsorted(self.keys, key)
            rank = np.where(self.keys[at] == key, self.ranks[at], NEVER)
            joined = (rank < until_a) & (rank <= until_b)
            fine[live[joined]] = False
            born_a, born_b = self.born[a], self.born[b]
            undo = born_a > born_b
            until_a, until_b = np.where(undo, born_a, until_a), np.where(undo, until_b, born_b)
            a, b = np.where(undo, self.right[a], a), np.where(undo, b, self.left[b])
            more = ~joined & (np.maximum(born_a, born_b) >= 0)
            live, a, b, until_a, until_b = (x[more] for x in (live, a, b, until_a, until_b))
        return fine

    def propose(self, word: str) -> list[int]:
        """Greedy cut into the longest tokens."""
        found, at, size = [], 0, len(word)
        while at < size:
            end = at + self.longest.get(word[at:at + 3], 2)
            token = self.last.get(word[at:]) if end >= size else None
            if token is not None:
                end = size
            else:
                end = min(size - 1, end)
                while (token := self.inner.get(word[at:end])) is None:
                    end -= 1
            found.append(token)
            at = end
        return found

    def merge(self, word: str) -> list[int]:
        """Apply the oldest rule, at its leftmost place, until none applies."""
        ids = [self.inner[c] for c in word[:-1]] + [self.last[word[-1]]]
        return self._merge_list(ids) if len(ids) <= SHORT else self._merge_heap(ids)

    def _rank(self, a: int, b: int) -> int:
        return self.rules.get(a * self.size + b, NEVER)

    def _merge_list(self, ids: list[int]) -> list[int]:
        """For short words, where looking through all ranks again is quickest."""
        ranks = [self._rank(a, b) for a, b in pairwise(ids)]
        while ranks and (best := min(ranks)) != NEVER:
            i = ranks.index(best)
            ids[i:i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = self._rank(ids[i - 1], ids[i])
            if i < len(ranks):
                ranks[i] = self._rank(ids[i], ids[i + 1])
        return ids

    def _merge_heap(self, ids: list[int | None]) -> list[int]:
        """For runs of any length: places wait in a heap, and each letter knows its neighbours."""
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(self._rank(a, b), i, a, b) for i, (a, b) in enumerate(pairwise(ids))]
        heapq.heapify(waiting)
        while waiting:
            rank, i, a, b = heapq.heappop(waiting)
            if rank == NEVER:
                break
            j = after[i]
            if ids[i] != a or j == size or ids[j] != b:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = self.made[rank], None, after[j]
            if after[i] < size:
                before[after[i]] = i
            for start in (before[i], i):
                if start >= 0 and after[start] < size:
                    a, b = ids[start], ids[after[start]]
                    heapq.heappush(waiting, (self._rank(a, b), start, a, b))
        return [i for i in ids if i is not None]

    def learn(self, words: list[str]) -> None:
        """Encode new words into ``known``."""
        spelled = [word.encode().decode("latin-1").translate(BYTE_LETTERS) for word in words]
        cuts = [self.propose(word) for word in spelled]
        sizes = np.fromiter(map(len, cuts), np.int64, len(cuts))
        tokens = np.fromiter((t for cut in cuts for t in cut), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(cuts)), sizes)
        border = np.flatnonzero(owner[1:] == owner[:-1])
        failed = border[~self.apart(tokens[border], tokens[border + 1])]
        for i in set(owner[failed].tolist()):
            cuts[i] = self.merge(spelled[i])
        ids = np.fromiter(chain.from_iterable(cuts), "<u4").tobytes()
        ends = np.cumsum([0, *map(len, cuts)]) * 4
        self.known.update((word, ids[a:b]) for word, (a, b) in zip(words, pairwise(ends.tolist())))

    def lower(self, text: str) -> str:
        """Normalised text, but for the kind of white space.

        Python's own small letters are far quicker. They serve where the library has the same for every character;
        a capital sigma depends on its neighbours in Python alone.
        """
        for char in set(text) - self.lowered:
            if char == "Σ" or unicodedata.category(char) == "Cn" or self.words(char.lower()) != self.words(self.normalize(char)):
                return self.normalize(text)
            self.lowered.add(char)
        return text.lower() if unicodedata.is_normalized("NFC", text) else self.normalize(text)

    def split(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        if text.isascii():
            return self.words(text.lower())
        text = self.lower(text)
        # Young characters may be letters to one library and not to the other; then the slower one decides.
        for char in set(text) - self.settled:
            probe = f"a{char}{char}1"
            if self.words(probe) != self.library_words(probe):
                return self.library_words(text)
            self.settled.add(char)
        return self.words(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        pieces = [[p if p in self.special else self.split(p) for p in self.specials.split(text)]
                  if self.specials.search(text) else [self.split(text)] for text in texts]
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        new = set(chain.from_iterable(p for parts in pieces for p in parts if isinstance(p, list))) - self.known.keys()
        again = new & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        self.learn(list(new - again))
        return [b"".join(self.special[p] if isinstance(p, str) else b"".join(map(self.known.__getitem__, p))
                         for p in parts) for parts in pieces]


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(maxsize=2)
def _contents(definition: str) -> np.ndarray:
    """Text of every token at the place of its id."""
    spec = json.loads(definition)
    texts = {i: text for text, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    contents = np.full(max(texts) + 1, None, object)
    contents[list(texts)] = list(texts.values())
    return contents


def _parts(batches: Iterator[pa.Array]) -> Iterator[list]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            yield batch.slice(at, TEXTS).to_pylist()


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file where the job is started and send it to all tasks."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column | str, vocabulary: Broadcast) -> Column:
    """Token ids of whole texts, as binary: little-endian 32-bit numbers, four bytes a token.

    Special tokens written out in a text become their own id; none are added. Null and empty texts,
    and those of white space alone, have no tokens.
    """
    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _vocabulary(vocabulary.value)
        for texts in _parts(batches):
            yield pa.array(known.encode(texts), pa.binary())

    return run(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")))


def decode(ids: Column | str, vocabulary: Broadcast) -> Column:
    """The text of token ids as ``encode`` gives them: the tokens' contents with spaces between; null for null."""
    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        contents = _contents(vocabulary.value)
        for part in _parts(batches):
            yield pa.array([None if i is None else " ".join(contents[np.frombuffer(i, "<u4")]) for i in part], pa.string())

    return run(ids)
