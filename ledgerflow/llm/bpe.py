"""Byte-pair encoding by an automaton whose states are tokens.

A sequence of tokens is what the merges make of a text exactly if every two neighbours may stand
together. The automaton starts with every arc between single symbols. Merge number r, (a, b) -> ab,
removes the arc a -> b; its new token ab takes over the arcs into a and the arcs out of b, as they
stand at that moment. ``MergeAutomaton.follows`` answers for any arc by walking these steps back
and keeps the answer in a table, so only arcs that texts use are built. Reading a word then needs no
merge queue: each prefix of a word has one last token, found among the tokens that end there.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, types as T

from ledgerflow.llm.rows import map_texts

WORD_END = "</w>"
# Entries after which a task forgets the words it has seen, to bound its memory.
REMEMBERED = 400_000
# Longer words, such as whole texts without blanks, are not remembered; their pieces are.
LONGEST = 40
ENCODED = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])


def byte_symbols() -> dict[int, str]:
    """A printable character for every byte: itself where Latin-1 shows one, else the next from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class MergeAutomaton:
    """Encode words (strings of byte symbols) with merges whose last symbol carries the word-end mark."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.made: dict[int, tuple[int, int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        self.arcs: dict[tuple[int, int], bool] = {}
        self.ids = {token: i for token, i in vocabulary.items() if len(token.removesuffix(WORD_END)) == 1}
        for rank, (a, b) in enumerate(merges):
            left, right, token = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if token in self.made:
                raise ValueError(f"two merges make {a + b!r}; the automaton needs one each")
            # A merge whose arc is gone by the time it comes makes no token in any text.
            if a in self.ids and b in self.ids and self._stands(left, right, rank):
                self.ids[a + b] = token
            self.made[token] = (rank, left, right)
            self.rank[left, right] = rank
        # For every beginning of a token the longest token that it begins with, and for every token
        # the next shorter one: (id, length).
        self.longest: dict[str, tuple[int, int]] = {}
        self.shorter: dict[int, tuple[int, int] | None] = {}
        for token in sorted((t for t in self.ids if not t.endswith(WORD_END)), key=len):
            self.shorter[self.ids[token]] = next((self.longest[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)
            self.longest[token] = (self.ids[token], len(token))
        for token in list(self.longest):
            for n in range(2, len(token)):
                if token[:n] not in self.longest:
                    self.longest[token[:n]] = self.longest[token[: n - 1]]

    def _stands(self, u: int, v: int, before: int) -> bool:
        """Whether the arc u -> v is there after the merges numbered under ``before``."""
        while True:
            if self.rank.get((u, v), before) < before:
                return False
            made_u, made_v = self.made.get(u), self.made.get(v)
            if made_v and (not made_u or made_v[0] >= made_u[0]):
                # Of equal merges the left one comes first, so the step that made v counts as well.
                before, v = made_v[0] + 1, made_v[1]
            elif made_u:
                before, u = made_u[0], made_u[2]
            else:
                return True

    def follows(self, u: int, v: int) -> bool:
        """Whether token ``v`` may stand after token ``u`` when all merges are done."""
        known = self.arcs.get((u, v))
        if known is None:
            known = self.arcs[u, v] = self._stands(u, v, len(self.rank))
        return known

    def encode(self, word: str) -> list[int]:
        """Token ids of ``word``, in order: the only path of the automaton that spells it.

        The longest token is tried first; where a path ends, it goes back and takes a shorter one. A place
        proved to lead nowhere is not tried again.
        """
        longest, shorter, end = self.longest, self.shorter, len(word)
        arcs, stands = self.arcs, self.follows
        out: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()
        at, choice, arrived = 0, None, True
        while True:
            if arrived:
                final = self.ids.get(word[at:] + WORD_END)
                if final is not None and (not out or stands(out[-1], final)):
                    out.append(final)
                    return out
                stop = at + 1
                here = longest.get(word[at:stop])
                while here is not None and stop <= end:
                    choice = here
                    stop += 1
                    here = longest.get(word[at:stop])
            while choice is not None:
                token, length = choice
                stop = at + length
                if stop < end and stop not in dead:
                    if not out:
                        break
                    pair = (out[-1], token)
                    if arcs[pair] if pair in arcs else stands(*pair):
                        break
                choice = shorter[token]
            arrived = choice is not None
            if arrived:
                out.append(token)
                starts.append(at)
                at, choice = stop, None
            elif out:  # nothing fits here: take back the last token and try a shorter one
                dead.add(at)
                at, choice = starts.pop(), shorter[out.pop()]
            else:
                raise ValueError(f"the vocabulary lacks a symbol of {word!r}")


class Remembered(dict):
    """Results of ``compute`` by key; ``forget`` keeps those used since the time before last."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= LONGEST:
            self[key] = value
        return value

    def forget(self) -> None:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()


class Tokenizer:
    """A lower-casing word BPE tokenizer from its JSON definition (a string).

    Supported is what the definition of this kind holds: NFC, white-space and lower-case
    normalization, a split pattern, byte symbols, merges with a word-end mark and special tokens.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("not a lower-casing word BPE tokenizer")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.labels = {i: token for token, i in (model["vocab"] | self.special).items()}
        self.symbols = byte_symbols()
        self.parts = Remembered(self._part)
        self.words = Remembered(lambda word: b"".join(map(self.parts.__getitem__, self.pieces.findall(word))))

    def _part(self, piece: str) -> bytes:
        word = "".join(map(self.symbols.__getitem__, piece.encode()))
        return array("I", self.automaton.encode(word)).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        parts = self.specials.split(text) if self.specials else [text]
        out = []
        for part in parts:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
                continue
            plain = unicodedata.normalize("NFC", part)
            # Character by character where the whole text's lower case would depend on context.
            plain = plain.lower() if "\u03a3" not in plain else "".join(map(str.lower, plain))
            # No piece spans a blank, so each word between blanks is looked up as a whole.
            out += map(self.words.__getitem__, plain.replace("\n", " ").split(" "))
        self.words.forget()
        self.parts.forget()
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The labels of ``ids``, separated by blanks."""
        return " ".join(map(self.labels.__getitem__, array("I", ids)))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def tokenize(docs: DataFrame, definition_file: str, column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` instead of ``column``.

    ``definition_file`` is read by the driver alone and sent to the tasks; its size is that of a
    vocabulary. NULL is encoded as empty text, which has no ids.
    """
    with open(definition_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def make():
        tokenizer = _tokenizer(definition.value)

        def run(texts: list) -> list[list]:
            ids = [tokenizer.encode(text or "") for text in texts]
            return [ids, [tokenizer.decode(i) for i in ids]]

        return run

    return map_texts(docs, column, ENCODED, make)
