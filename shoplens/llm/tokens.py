"""Token ids of whole texts, with each distinct word encoded once.

Both supported kinds of tokenizer treat a run of text between spaces the same
wherever it stands, so a document's ids are its words' ids one after another.
Words repeat, and encoding is what costs time. The encoder therefore keeps the
ids of words it has met, up to a fixed number, and sends only new ones to the
tokenizers library, many at a time. When that number is reached, words that
never came back make room. Texts laid out in a way that would break the rule
are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words kept at most: some 170 bytes of memory each.
KEPT_WORDS = 500_000
# Words encoded in one go: a long line costs more for each word.
TOGETHER = 100


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON text, read where the job is built and sent to the tasks (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_path(name: str) -> str:
    """A tokenizer file of the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word with a byte-level BPE tokenizer or one that drops white space."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        splits = json.dumps(json.loads(definition)["pre_tokenizer"])
        # Byte-level tokens carry the space before them, so words keep theirs and a line feed divides them.
        self._spaced = '"use_regex": true' in splits
        self._mark, self._between = ("\r", "\r") if self._spaced else ("~", " ~ ")
        self._mark_id = self._one(self._mark)[0]
        # Words of Western letters, with a full stop or comma or without, need no preparation but lower case: they go to the model itself.
        self._lead = self._tokenizer.pre_tokenizer.pre_tokenize_str(" ")[0][0] if self._spaced else ""
        self._model, self._lower = self._tokenizer.model, self._one("A") == self._one("a")
        self._stops = {"": [], **{c: self._one(f"a{c}")[len(self._one("a")):] for c in ".,"}}
        reserved = any(t.content.isalpha() for t in self._tokenizer.get_added_tokens_decoder().values())
        self._plain = not reserved and all(
            self._letters(w) == self._one((" " if self._spaced else "") + w) for w in ("a", "Plain.", "WORDS,", "unlikelyword"))
        self._breaks = re.compile(r" (?:\s|$)")
        # Western letters as the model sees them, for words of these.
        accented = [c for c in map(chr, range(128, 256)) if c.isalpha()]
        self._accents = {ord(c): self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in accented}
        self._accented = re.compile(f"[A-Za-z{''.join(accented)}]+[.,]?")
        if self._letters("Être.") != self._one((" " if self._spaced else "") + "Être."):
            self._accented = re.compile("(?!)")
        # Without white space and capitals, stops can be words of their own, unless another mark stands before them.
        self._special = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._joined_stop = re.compile(r"[.,](?<=[\W_][.,]) ")
        self._apart = self._lower and not self._spaced and self._one("Été. No,\nx1. ") == self._one("été . no , x1 .")
        self._known: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 16, np.int64)
        self._again = np.zeros(1 << 16, bool)  # words that came back since they were learnt or since room was last made

    def _make_room(self) -> None:
        """Forget the words that haven't come back; all of them if that leaves too little room."""
        stay = np.flatnonzero(self._again[:len(self._known)])
        if len(stay) > KEPT_WORDS // 2:
            stay = stay[:0]
        words = list(self._known)
        starts, lengths = self._ends[stay], self._ends[stay + 1] - self._ends[stay]
        ends = np.cumsum(lengths)
        total = int(lengths.sum())
        self._ids[:total] = self._ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
        self._ends[1:len(stay) + 1] = ends
        self._known = {words[i]: at for at, i in enumerate(stay.tolist())}
        self._again[:] = False

    def _one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        """The ids of a word of Western letters, which may end in a full stop or comma."""
        stop = word[-1] if word[-1] in ".," else ""
        letters = word.lower() if self._lower else word
        if not letters.isascii():
            letters = letters.translate(self._accents)
        return [token.id for token in self._model.tokenize(self._lead + letters.rstrip(".,"))] + self._stops[stop]

    def _prepared(self, text: str) -> str:
        """The text with its words between spaces, and as few different ones as can be had cheaply; the ids stay the same."""
        if self._apart:
            try:
                text.encode("latin-1")  # beyond these characters, capitals and accents can depend on each other
            except UnicodeEncodeError:
                return text
            lower = text.lower().replace("\n", " ")
            if not self._joined_stop.search(lower) and not any(t in lower for t in self._special):
                return lower.replace(". ", " . ").replace(", ", " , ")
        return text

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words one after another, and how many each has; none holds the dividing mark."""
        lead = " " if self._spaced else ""
        lines = [self._between.join([lead + w for w in words[k:k + TOGETHER]]) for k in range(0, len(words), TOGETHER)]
        parts = []
        for k in range(0, len(lines), 50):
            for line in self._tokenizer.encode_batch_fast(lines[k:k + 50], add_special_tokens=False):
                parts += [line.ids, [self._mark_id]]
        ids = np.fromiter(chain.from_iterable(parts), np.uint32)
        marks = ids == self._mark_id
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words, those with the dividing mark encoded one by one."""
        letters, rest = [], [] if self._plain else words
        for w in words if self._plain else ():
            plain = w.isalpha() or w[:-1].isalpha() and w[-1] in ".," if w.isascii() else self._accented.fullmatch(w)
            (letters if plain else rest).append(w)
        odd = [w for w in rest if self._mark in w]
        joined = [w for w in rest if self._mark not in w] if odd else rest
        ids, lengths = self._encode_words(joined) if joined else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        single = [self._one((" " if self._spaced else "") + w) for w in odd] + [self._letters(w) for w in letters]
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(single), np.uint32)])
        lengths = np.concatenate([lengths, np.array([len(x) for x in single], np.int64)])
        at, end = len(self._known), int(self._ends[len(self._known)])
        if end + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(len(self._ids), len(ids)), np.uint32)])
        if at + len(words) >= len(self._ends):
            self._ends = np.concatenate([self._ends, np.zeros(max(len(self._ends), len(words)), np.int64)])
            self._again = np.concatenate([self._again, np.zeros(len(self._ends) - len(self._again), bool)])
        self._ids[end:end + len(ids)] = ids
        self._ends[at + 1:at + 1 + len(words)] = end + np.cumsum(lengths)
        self._known.update(zip(chain(joined, odd, letters), range(at, at + len(words))))

    def _places(self, words: list[str]) -> np.ndarray:
        """The number under which each word is kept; new ones are learnt."""
        places = np.fromiter(map(self._known.get, words, repeat(-1)), np.int64, len(words))
        new = list(dict.fromkeys(words[i] for i in np.flatnonzero(places < 0).tolist()))
        self._again[places[places >= 0]] = True
        if self._known and len(self._known) + len(new) > KEPT_WORDS:
            self._make_room()
            if len(self._known) + len(new) > KEPT_WORDS:
                self._known = {}
            return self._places(words)
        if new:
            self._learn(new)
            missing = np.flatnonzero(places < 0)
            places[missing] = np.fromiter((self._known[words[i]] for i in missing.tolist()), np.int64, len(missing))
        return places

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text the ids that the tokenizer gives for it as a whole, as unsigned 32-bit integers.

        New words of all the texts are encoded together: pass some hundreds of texts at a time.
        """
        whole, heads, bodies = [], [], []
        for text in texts:
            whole.append(self._spaced and self._breaks.search(text) is not None)
            head, gap, body = ("", "", None) if whole[-1] else text.partition(" ") if self._spaced else ("", " ", self._prepared(text))
            heads.append(head)
            bodies.append(body if gap else None)
        words = pc.split_pattern(pa.array(bodies, pa.large_string()), " ")
        counts = pc.fill_null(pc.list_value_length(words), 0).to_numpy()
        words = words.flatten().dictionary_encode()
        places = self._places(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy()]
        starts, lengths = self._ends[places], self._ends[places + 1] - self._ends[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])].tolist()
        for i, text in enumerate(texts):
            own = ids[bounds[i]:bounds[i + 1]]
            if whole[i] or heads[i]:
                own = np.concatenate([np.array(self._one(text if whole[i] else heads[i]), np.uint32), own])
            yield own


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """The process's encoder for a tokenizer file's JSON text; its known words serve later tasks as well."""
    return WordEncoder(definition)
