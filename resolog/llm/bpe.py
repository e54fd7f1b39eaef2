"""Byte-pair encoding by a deterministic automaton over tokens.

The merges of a byte-level BPE tokenizer are compiled, one after another, into
an automaton that starts as a single state with a loop for every byte. A merge
``a b -> c`` applies a gadget: wherever an arc ``a`` could be followed by
``b``, that pair is taken out and an arc ``c`` with the same source and the
same continuation is put in. Afterwards the automaton accepts exactly one
token sequence for every byte string: the one that the merges produce.

Encoding reads a pre-split word from left to right. For each prefix exactly one
token can end it, the one whose arc leaves the state reached where the token
starts, so the table alone decides and no merge is replayed. Decoding writes
out the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from resolog.llm.batches import extended_batch, extended_schema, text_slices

#: How byte-level tokenizers split text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words that a task remembers before it starts afresh.
MEMO_WORDS = 800_000


@dataclass
class TokenAutomaton:
    """Transition table, token labels and special tokens of one tokenizer.

    ``table`` holds one row of bits per state, one bit per class of arcs. Token t
    leads to the state whose row begins at byte ``leads[t]``, and may be entered
    from a state if ``bit[t]`` is set in byte ``place[t]`` of that state's row.
    ``endings`` has every byte string that some token ends with: the token's id
    if it is one itself, else -1.
    """

    endings: dict[bytes, int]
    labels: list[bytes]
    leads: list[int]
    place: list[int]
    bit: list[int]
    table: bytes
    specials: dict[str, int]

    def encode_word(self, word: bytes) -> list[int]:
        endings, leads, place, bit, table = self.endings, self.leads, self.place, self.bit, self.table
        size = len(word)
        reached, last, came = [0] * (size + 1), [0] * (size + 1), [0] * (size + 1)
        for end in range(1, size + 1):
            for start in range(end - 1, -1, -1):
                token = endings.get(word[start:end])
                if token is None:  # no token ends with this, nor with anything longer
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                if token >= 0 and table[reached[start] + place[token]] & bit[token]:
                    reached[end], last[end], came[end] = leads[token], token, start
                    break
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end = came[end]
        return out[::-1]

    def decode(self, token_ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, token_ids)).decode("utf-8", errors="replace")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def compile_merges(vocab: dict[str, int], merges: list[tuple[str, str]], specials: dict[str, int]) -> TokenAutomaton:
    """Build the automaton by one gadget per merge, in merge order.

    Tokens share a state, or an arc class, until a merge tells them apart, so
    the table has far fewer rows and columns than there are tokens.
    """
    symbols = byte_symbols()
    spelled = {t: bytes(symbols[c] for c in t) for t in vocab if all(c in symbols for c in t)}
    size = max([*vocab.values(), *specials.values()]) + 1
    state, arc = [-1] * size, [-1] * size
    single = [vocab[t] for t, b in spelled.items() if len(b) == 1]
    for t in single:
        state[t] = arc[t] = 0
    # Row 0 is also the start state; the extra user keeps merges from changing it.
    row_users, col_users = [len(single) + 1], [len(single)]
    # One row of bits per state, packed by eights: the whole table is needed at once.
    table = np.full((1, 1), 0x80, dtype=np.uint8)

    def grown(need_rows: int, need_cols: int) -> np.ndarray:
        width = -(-need_cols // 8)
        if need_rows <= table.shape[0] and width <= table.shape[1]:
            return table
        grow_rows, grow_width = need_rows > table.shape[0], width > table.shape[1]
        larger = np.zeros((need_rows * 5 // 4 if grow_rows else table.shape[0], width * 5 // 4 if grow_width else table.shape[1]), dtype=np.uint8)
        larger[: table.shape[0], : table.shape[1]] = table
        return larger

    for left, right in merges:
        a, b, c = vocab[left], vocab[right], vocab[left + right]
        if state[a] < 0 or arc[b] < 0 or not table[state[a], arc[b] >> 3] & 128 >> (arc[b] & 7):
            continue  # an earlier merge already rules this pair out
        state[c] = state[b]
        row_users[state[b]] += 1
        table = grown(len(row_users) + 1, len(col_users) + 1)
        if row_users[state[a]] > 1:
            row_users[state[a]] -= 1
            table[len(row_users)] = table[state[a]]
            state[a] = len(row_users)
            row_users.append(1)
        if col_users[arc[b]] > 1:
            col_users[arc[b]] -= 1
            new = len(col_users)
            allowed = table[:, arc[b] >> 3] & (128 >> (arc[b] & 7)) != 0
            table[allowed, new >> 3] |= 128 >> (new & 7)
            arc[b] = new
            col_users.append(1)
        table[state[a], arc[b] >> 3] &= 255 - (128 >> (arc[b] & 7))
        arc[c] = arc[a]
        col_users[arc[a]] += 1
    packed = table[: len(row_users), : -(-len(col_users) // 8)]
    labels = [b""] * size
    for t, i in vocab.items():
        labels[i] = spelled.get(t, t.encode())
    for t, i in specials.items():
        labels[i] = t.encode()
    endings = {b[k:]: -1 for b in spelled.values() for k in range(len(b))}
    endings |= {b: vocab[t] for t, b in spelled.items()}
    leads = [max(0, s) * packed.shape[1] for s in state]
    place = [max(0, a) >> 3 for a in arc]
    bit = [0 if a < 0 else 128 >> (a & 7) for a in arc]  # tokens that no merge can make have no arc
    return TokenAutomaton(endings, labels, leads, place, bit, packed.tobytes(), specials)


def read_automaton(path: str) -> TokenAutomaton:
    """Compile the tokenizer description (``.json``) at ``path``."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    return compile_merges(spec["model"]["vocab"], merges, specials)


class Encoder:
    """Encodes whole texts, remembering the words it has seen.

    A space before a visible character always starts a word, so texts are first
    cut there, and only new pieces go through the word pattern and the automaton.
    """

    def __init__(self, automaton: TokenAutomaton):
        self.automaton = automaton
        self.words = regex.compile(WORD_PATTERN)
        self.blank_runs = re.compile(r" \s")
        self.cuts = regex.compile(r" (?=\S)")
        specials = sorted(automaton.specials, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        self.memo: dict[str, list[int]] = {}
        self.pieces: dict[str, list[int]] = {}

    def _piece(self, piece: str) -> list[int]:
        out: list[int] = []
        # A letters-only piece, with or without its space, is one word already.
        words = [piece] if piece.removeprefix(" ").isalpha() else self.words.findall(piece)
        for word in words:
            found = self.pieces.get(word)
            if found is None:
                found = self.pieces[word] = self.automaton.encode_word(word.encode())
            out += found
        return out

    def _plain(self, text: str, out: list[int]) -> None:
        memo = self.memo
        first, *rest = self.cuts.split(text) if self.blank_runs.search(text) else text.split(" ")
        if first:
            out += self._piece(first)
        for piece in rest:
            found = memo.get(piece)
            if found is None:
                found = memo[piece] = self._piece(" " + piece)
            out += found
        if len(memo) > MEMO_WORDS:
            memo.clear()
            self.pieces.clear()

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        if self.special is None or not any(s in text for s in self.automaton.specials):
            self._plain(text, out)
            return out
        for part in self.special.split(text):
            if part in self.automaton.specials:
                out.append(self.automaton.specials[part])
            else:
                self._plain(part, out)
        return out


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded_text`` to every row of ``docs``.

    The whole text is encoded. A null or empty text has no tokens and decodes to
    the empty string; repeated rows stay repeated; strings of special tokens
    inside a text become those tokens. Input columns called ``token_ids`` or
    ``decoded_text`` are replaced. ``tokenizer_path`` names a byte-level BPE
    ``.json`` file and defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared = docs.sparkSession.sparkContext.broadcast(read_automaton(path))
    added = [StructField("token_ids", ArrayType(IntegerType(), False)), StructField("decoded_text", StringType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        decode = shared.value.decode
        for batch in text_slices(batches, text_col, 1 << 20):
            flat, ends, decoded = [], [0], []
            for text in batch[text_col].to_pylist():
                ids = encoder.encode(text or "")
                decoded.append(decode(ids))
                flat.append(np.array(ids, dtype=np.int32))
                ends.append(ends[-1] + len(ids))
            values = pa.array(np.concatenate(flat))
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
            yield extended_batch(batch, {"token_ids": tokens, "decoded_text": pa.array(decoded, pa.string())})

    return docs.mapInArrow(run, extended_schema(docs.schema, added))
