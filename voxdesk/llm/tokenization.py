"""Byte-pair encoding with a deterministic automaton compiled from the merges.

The automaton reads tokens: its states are the tokens themselves, and an arc
y leaves state x when y may follow x in the encoding of a word.  It starts as
the automaton of single symbols, where any symbol may follow any other, and
takes in the merges one after another.  The gadget for the merge of u and v
into w closes the arc v out of state u and adds the state w, entered wherever
u could be entered and left wherever v could be left at that moment.  Each
gadget is one table entry that refers to the states it was made from, so the
automaton of 50,000 merges stays a few tables of that length.

A word has exactly one path through the automaton, and the labels of its arcs
are its tokens.  (After Berglund et al., "Constructing a BPE Tokenization
DFA", 2024.)
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import unicodedata
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Encoded words and open arcs that one worker process remembers.
REMEMBERED = 250_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it prints, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def word_pattern(code_points: int) -> re.Pattern:
    """The words of lower-case text whose characters lie below `code_points`:
    runs of letters, single numbers, endings after an apostrophe, other runs."""
    ranges: dict[str, list[list[int]]] = {"L": [], "N": []}
    for code in range(code_points):
        kind = unicodedata.category(chr(code))[0]
        if kind in ranges:
            if ranges[kind] and ranges[kind][-1][1] == code - 1:
                ranges[kind][-1][1] = code
            else:
                ranges[kind].append([code, code])
    letters, numbers = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges[kind]) for kind in "LN")
    return re.compile(f"[{letters}]+|[{numbers}]|'(?:[stmd]|re|ve|ll)|[^{WHITE_SPACE}{letters}{numbers}]+")




class MergeAutomaton:
    """The automaton of one tokenizer file (BPE with word ends over bytes)."""

    def __init__(self, path_or_text: str):
        text = path_or_text
        if not text.lstrip().startswith("{"):
            with open(path_or_text, encoding="utf-8") as f:
                text = f.read()
        spec = json.loads(text)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end: str = model.get("end_of_word_suffix") or ""
        self.labels = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: t for t, i in self.special.items()}
        self.symbols = byte_symbols()
        self.made: dict[int, int] = {}
        self.entered_as: dict[int, int] = {}
        self.left_as: dict[int, int] = {}
        self.closed: dict[tuple[int, int], int] = {}
        for time, merge in enumerate(model["merges"]):
            self._add_gadget(time, *(merge.split(" ") if isinstance(merge, str) else merge))
        self.arcs: dict[tuple[int, int], bool] = {}
        self.longest = max(map(len, self.ids)) if self.ids else 0
        # Ranges beyond the basic plane slow every match down, so they are in a pattern of their own.
        self.words, self.rare_words = word_pattern(0x10000), word_pattern(sys.maxunicode + 1)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _add_gadget(self, time: int, left: str, right: str) -> None:
        u, v, w = self.ids[left], self.ids[right], self.ids[left + right]
        if w in self.made:
            raise ValueError(f"two merges make the token {left + right!r}")
        self.made[w], self.entered_as[w], self.left_as[w] = time, u, v
        self.closed[u, v] = time

    def follows(self, x: int, y: int) -> bool:
        """Whether the finished automaton has an arc y out of state x."""
        known = self.arcs.get((x, y))
        if known is None:
            if len(self.arcs) >= REMEMBERED:
                self.arcs.clear()
            known = self.arcs[x, y] = self._resolve(x, y)
        return known

    def _resolve(self, x: int, y: int) -> bool:
        """Follow the states back to what they were made from.  An arc is there
        if its origin was open at the time the younger state was made."""
        until = sys.maxsize
        while self.closed.get((x, y), until) >= until:
            made_x, made_y = self.made.get(x, -1), self.made.get(y, -1)
            if made_x == made_y == -1:
                return True
            if made_y >= made_x:
                # The merge itself takes its leftmost pair first, so an arc that it closes is closed here.
                until, y = made_y + 1, self.entered_as[y]
            else:
                until, x = made_x, self.left_as[x]
        return False

    def encode_word(self, word: str) -> list[int]:
        """The tokens of one pre-split word: the labels on its path.

        Takes the longest arc first and steps back from places that lead
        nowhere; a place is reached by one path only, so it is tried once."""
        text = "".join(map(self.symbols.__getitem__, word.encode("utf-8")))
        n, get, end, longest, arcs = len(text), self.ids.get, self.end, self.longest, self.arcs
        path: list[int] = []
        places = [0]
        dead = set()
        while (at := places[-1]) < n:
            before = path[-1] if path else None
            stop = min(n, at + longest)
            token = get(text[at:] + end) if stop == n else get(text[at:stop])
            while stop > at:
                if token is not None and stop not in dead:
                    if before is None or (arcs[before, token] if (before, token) in arcs else self.follows(before, token)):
                        path.append(token)
                        places.append(stop)
                        break
                stop -= 1
                token = get(text[at:stop])
            else:
                if not path:
                    raise ValueError(f"no tokens for {word!r}")
                dead.add(places.pop())
                path.pop()
        return path

    def split(self, text: str) -> Iterator[str | int]:
        """Words of a text in order, and the ids of special tokens it spells out."""
        parts = self.specials.split(text) if self.specials and "<" in text else [text]
        for part in parts:
            if part in self.special:
                yield self.special[part]
            elif part:
                words = self.words
                if not part.isascii():
                    # Lower case goes letter by letter: a capital sigma has one form.
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
                    if len(part.encode("utf-16-le")) > 2 * len(part):
                        words = self.rare_words
                yield from words.findall(part.lower())

    def encode(self, text: str) -> list[int]:
        return [i for w in self.split(text) for i in ([w] if isinstance(w, int) else self.encode_word(w))]

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, joined by spaces."""
        return " ".join(self.labels[i] for i in ids if i in self.labels)


class WordMemory(dict):
    """What `make` gives for each word or special id, remembered within a bound."""

    def __init__(self, encode, make):
        super().__init__()
        self.encode, self.make = encode, make

    def __missing__(self, word: str | int):
        made = self.make([word] if isinstance(word, int) else self.encode(word))
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = made
        return made


_kept: dict[tuple[str, str], object] = {}


def kept_in_worker(spec: str, kind: str, make):
    """What `make` builds from a tokenizer file, once per worker process."""
    key = hashlib.sha256(spec.encode("utf-8")).hexdigest(), kind
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def read_spec(tokenizer_file: str) -> str:
    """The tokenizer file's text, which tasks get with their code (about 2 MB)."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def token_digests(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again; return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded text).  A null text counts as
    empty, which has no tokens.  Repeated rows give repeated results, an empty
    table an empty one; other columns are ignored."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))
    id_type = docs.schema[doc_id].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept_in_worker(spec.value, "automaton", lambda: MergeAutomaton(spec.value))
        labels = automaton.labels
        memory = kept_in_worker(spec.value, "spelled words", lambda: WordMemory(automaton.encode_word, lambda ids: (
            len(ids), " ".join(map(str, ids)), " ".join(map(labels.__getitem__, ids)))))
        for batch in batches:
            out = []
            for body in batch.column(1):
                pieces = [memory[w] for w in automaton.split(body.as_py() or "")]
                counts, ids, spelled = zip(*pieces) if pieces else ((), (), ())
                out.append((sum(counts), hashlib.sha256(" ".join(ids).encode()).hexdigest(),
                            hashlib.sha256(" ".join(spelled).encode("utf-8")).hexdigest()))
            columns = list(zip(*out)) if out else [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        digests, f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def library_words(spec: str, symbols: dict[int, str]):
    """A function giving the ids of one pre-split word by the tokenizers library.

    The library is several times quicker on a word it has not seen than the
    automaton, which matters to a job that needs ids and nothing else."""
    model = Tokenizer.from_str(spec).model
    return lambda word: [t.id for t in model.tokenize("".join(map(symbols.__getitem__, word.encode("utf-8"))))]


def token_pieces(docs: DataFrame, tokenizer_file: str, piece_tokens: int, separator: int = 0,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, end it with the id `separator`, and cut it into
    pieces of `piece_tokens` ids (the last may be shorter).

    Columns: row (unique), doc_id, piece (from 0), start, length, ids_crc32 (of
    the ids as little-endian unsigned 32-bit numbers) and ids (those bytes)."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))
    id_type = docs.schema[doc_id].dataType.simpleString()
    last = separator.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept_in_worker(spec.value, "automaton", lambda: MergeAutomaton(spec.value))
        memory = kept_in_worker(spec.value, "packed words", lambda: WordMemory(
            library_words(spec.value, automaton.symbols), lambda ids: b"".join(i.to_bytes(4, "little") for i in ids)))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, owners = [], []
            for n, body in enumerate(batch.column(1)):
                ids = b"".join([memory[w] for w in automaton.split(body.as_py() or "")]) + last
                for piece, at in enumerate(range(0, len(ids), 4 * piece_tokens)):
                    part = ids[at : at + 4 * piece_tokens]
                    owners.append(n)
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part), part))
                    row += 1
            columns = list(zip(*rows)) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), batch.column(0).take(pa.array(owners, pa.int64())), pa.array(columns[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[2:5]), pa.array(columns[5], pa.binary())],
                names=["row", "doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        pieces, f"row bigint, doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary")
