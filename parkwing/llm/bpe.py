"""Byte-pair encoding by a tokenization automaton.

Arcs of the automaton are tokens; it accepts exactly the token sequences that
the merge rules produce.  It starts as one state that loops on every base
symbol.  Each merge (a, b) adds one gadget: arcs of ``a`` now lead to a copy of
their target without the arc ``b``, and every state with an arc ``a`` gets an
arc ``ab`` that leads where ``b`` led.  A copy stores only what it lacks, so the
whole vocabulary takes one small table.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers.normalizers import NFC

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE = r"\t-\r \x85\p{Z}"
_CACHED_WORDS = 800_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte value."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class Automaton:
    """The compiled merges of a vocabulary whose words end in ``end``.

    A state is named by the token that leads to it and a time (a number of
    merges): gadgets of later merges change what a token leads to."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.ids, self.end = vocab, end
        self.longest = max(map(len, vocab), default=1)
        self.made: dict[str, tuple[int, str, str]] = {}  # merged token: (time, left part, right part)
        self.gadgets: dict[tuple[str, str], int] = {}    # (token, arc its target lost): time
        self.follows: dict[tuple[str, str], bool] = {}   # transitions of the finished automaton, filled as used
        self.last = len(merges)
        for time, (a, b) in enumerate(merges):
            if a + b not in self.made and self.has_arc(a, time, b):
                self.gadgets[a, b] = time
                self.made[a + b] = time, a, b

    def has_arc(self, token: str, time: int, arc: str) -> bool:
        """Whether ``arc`` leaves the state that ``token`` leads to after ``time`` merges."""
        while self.gadgets.get((token, arc), time) >= time:
            born, _, right = self.made.get(token, (-1, "", ""))
            added, left, _ = self.made.get(arc, (-1, "", ""))
            if born < 0 and added < 0:
                return True
            if born == added:
                token, arc, time = right, left, born
            elif added > born:
                arc, time = left, added + 1   # added where its left part was left after this gadget
            else:
                token, time = right, born     # copied from where its right part led before
        return False

    def encode_word(self, word: str) -> list[str]:
        """The tokens of one pre-split word (in byte letters)."""
        size, path, at, dead = len(word), [], 0, set()
        ids, follows, end = self.ids, self.follows, self.end
        stop = min(size, self.longest)
        last = ""
        while at < size:
            # The longest arc first; a position from which no path goes on is not tried again.
            while stop > at:
                token = word[at:stop] if stop < size else word[at:] + end
                if token in ids and stop not in dead:
                    if not at or (fits := follows.get((last, token))):
                        break
                    if fits is None:
                        fits = follows[last, token] = self.has_arc(last, self.last, token)
                        if fits:
                            break
                stop -= 1
            if stop > at:
                path.append((last, at))
                last, at = token, stop
                stop = min(size, at + self.longest)
            else:
                dead.add(at)
                stop = at - 1
                last, at = path.pop()
        if len(follows) > 2_000_000:
            follows.clear()
        return [token for token, _ in path[1:]] + [last] if size else []


class Tokenizer:
    """Encodes and decodes whole texts with the vocabulary of one tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.labels = {i: t for t, i in model["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else r"(?!)")
        self.any_words = regex.compile(_WORDS.replace(r"\s", _SPACE))
        # The same pattern for texts of Latin letters only, which the plain engine matches faster.
        kinds = {k: "".join(re.escape(chr(c)) for c in range(0x250) if regex.match(p, chr(c)))
                 for k, p in (("L", r"\p{L}"), ("N", r"\p{N}"), ("s", f"[{_SPACE}]"))}
        self.latin_words = re.compile(_WORDS.replace(r"\s", kinds["s"]).replace(r"\p{L}", kinds["L"]).replace(r"\p{N}", kinds["N"]))
        # Some Latin capitals, such as Ə, have small letters beyond the pattern's.
        rising = "".join(chr(c) for c in range(0x250) if max(chr(c).lower()) > "ɏ")
        self.beyond_latin = re.compile(f"[^\x00-ɏ]|[{rising}]")
        self.packed = _PackedWords(self)
        self.nfc = NFC()

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def words(self, text: str) -> list[str]:
        """Normalized, pre-split words of a text without special tokens."""
        if self.beyond_latin.search(text):
            # One character at a time: no special form for a sigma that ends a word.
            return self.any_words.findall(self.nfc.normalize_str(text).replace("Σ", "σ").lower())
        return self.latin_words.findall(text.lower())

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text; special tokens written in it keep their ids."""
        out = []
        for part in self.split_special.split(text) if "<|" in text else [text]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
            elif part:
                out += map(self.packed.__getitem__, self.words(part))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs, joined by a space."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


class _PackedWords(dict):
    """The token ids of words as int32 bytes, worked out when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.automaton = tokenizer.automaton
        self.letters = dict(enumerate(_byte_letters()))

    def __missing__(self, word: str) -> bytes:
        letters = word.encode().decode("latin-1").translate(self.letters)
        ids = np.array([self.automaton.ids[t] for t in self.automaton.encode_word(letters)], np.int32).tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


def tokenizer_file(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """``path``, or else the named file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


_compiled: dict[str, Tokenizer] = {}


def _on_workers(spark: SparkSession, path: str | None) -> Callable[[], Tokenizer]:
    """A function for tasks that gives the tokenizer, compiled once per worker process."""
    with open(tokenizer_file(path), encoding="utf-8") as f:
        content = f.read()
    key, sent = hashlib.sha256(content.encode()).hexdigest(), spark.sparkContext.broadcast(content)

    def get() -> Tokenizer:
        if key not in _compiled:
            _compiled[key] = Tokenizer(json.loads(sent.value))
        return _compiled[key]
    return get


def _int_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *arrays])))


def encode_documents(docs: DataFrame, path: str | None = None, text_col: str = "text",
                     decoded: bool = False) -> DataFrame:
    """Replace the text column by ``tokens`` array<int>, the token ids of the whole text.

    ``path`` names a tokenizer file on the machine that plans the job (default:
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names); its content, a
    vocabulary of fixed size, is sent to the workers.  With ``decoded`` the text
    decoded from these ids is added as ``decoded``.  Other columns stay, but a
    column named like an output is replaced.  A null or empty text gives an empty
    list and an empty decoded text; repeated rows are kept."""
    tokenizer = _on_workers(docs.sparkSession, path)
    kept = [c for c in docs.columns if c not in (text_col, "tokens", "decoded")]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("tokens", T.ArrayType(T.IntegerType()))]
                          + [T.StructField("decoded", T.StringType())] * decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                ids = [tokenizer().encode(t or "") for t in part.column(len(kept)).to_pylist()]
                texts = [pa.array([tokenizer().decode(i) for i in ids], pa.string())] if decoded else []
                yield pa.record_batch([*part.columns[:-1], _int_lists(ids), *texts], schema.names)
    return docs.select(*kept, text_col).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, path: str | None = None, tokens_col: str = "tokens") -> DataFrame:
    """Replace a column of token ids by ``text``; a null list gives an empty text."""
    tokenizer = _on_workers(encoded.sparkSession, path)
    kept = [c for c in encoded.columns if c not in (tokens_col, "text")]
    schema = T.StructType([encoded.schema[c] for c in kept] + [T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [tokenizer().decode(np.array(t or [], int)) for t in batch.column(len(kept)).to_pylist()]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string())], schema.names)
    return encoded.select(*kept, tokens_col).mapInArrow(run, schema)
