"""Language identification by a linear-chain conditional random field over words.

Every word gets a score per language from its affixes, its character n-grams and
its full form (the lexicon), and learned transitions tie neighbouring words
together, so text that switches language is labelled word by word. The marginal
probabilities of all words, found by forward-backward, add up to the language of
the document.

All words of a batch form one long chain whose first word in each document
forgets what came before. The chain is cut into equal blocks that are worked on
side by side: first each block's transfer matrix, then the vectors at the block
borders, then the words inside.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from resolog.llm.batches import extended_batch, extended_schema, text_slices

UNKNOWN = "und"
#: Hashed feature weights: rows of the table, a power of two.
FEATURE_ROWS = 1 << 17
#: Words of one language in a row, at most, when training text is spliced.
SPLICE_WORDS = 30


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (FEATURE_ROWS, languages), float32
    start: np.ndarray  # log scores of a document's first word
    transitions: np.ndarray  # log scores from row to column language


@dataclass
class Words:
    """Words of some texts with their hashed features, in text order."""

    text: np.ndarray  # the text each word belongs to
    char_rows: np.ndarray  # (characters, 2): rows of the bigram and trigram around each letter
    char_starts: np.ndarray  # first character of each word
    word_rows: np.ndarray  # (words, 5): rows of two prefixes, two suffixes and the full form


@cache
def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _rows(keys: np.ndarray, salt: int) -> np.ndarray:
    mixed = (keys + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(40)).astype(np.int32) & (FEATURE_ROWS - 1)


def read_words(texts: list[str | None]) -> Words:
    """Split texts into runs of letters, lower-cased, and hash their features."""
    lowered = [(t or "").lower() for t in texts]
    sizes = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered))
    points = np.frombuffer("\n".join(lowered).encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = letter_table()[points]
    edge = np.diff(letter.astype(np.int8), prepend=0, append=0)
    begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    text = np.searchsorted(np.cumsum(sizes + 1), begins, side="right")
    # Letters and one blank on each side; what is no letter counts as the blank.
    padded = np.zeros(len(points) + 8, dtype=np.uint64)
    padded[4 : 4 + len(points)] = np.where(letter, points, 0)
    at = np.flatnonzero(letter) + 4
    step = np.uint64(0x1FFFFF)
    pair = padded[at] * step + padded[at + 1]
    char_rows = np.stack([_rows(pair, 1), _rows(padded[at - 1] * step * step + pair, 2)], axis=1)
    lengths = ends - begins
    char_starts = np.cumsum(lengths) - lengths

    def affix(first: np.ndarray, count: int, inside: np.ndarray) -> np.ndarray:
        key = np.zeros(len(first), dtype=np.uint64)
        for k in range(count):
            key = key * step + np.where(inside > k, padded[np.clip(first + k, 0, len(padded) - 1)], 0)
        return key

    b, e = begins + 4, ends + 4
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, 0x100000001B3, dtype=np.uint64))
    offset = np.arange(len(at)) - np.repeat(char_starts, lengths)
    spelled = np.add.reduceat(padded[at] * powers[offset], char_starts) if len(at) else np.zeros(0, np.uint64)
    word_rows = np.stack(
        [
            _rows(affix(b, 2, lengths), 3),
            _rows(affix(b, 3, lengths), 4),
            _rows(affix(e - 2, 2, lengths), 5),
            _rows(affix(e - 3, 3, lengths), 6),
            _rows(spelled, 7),
        ],
        axis=1,
    )
    return Words(text, char_rows, char_starts, word_rows)


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Log score of each word in each language."""
    by_char = weights[words.char_rows[:, 0]] + weights[words.char_rows[:, 1]]
    return (np.add.reduceat(by_char, words.char_starts, axis=0) + weights[words.word_rows].sum(axis=1)).astype(float)


def _chain(first: np.ndarray, step: np.ndarray, emit: np.ndarray, resets: np.ndarray) -> np.ndarray:
    """Normalised forward vectors of a chain that starts anew at every reset."""
    total, k = emit.shape
    length = max(1, int(np.sqrt(total / 2)))
    blocks = -(-total // length)
    pad = blocks * length - total
    emit = np.concatenate([emit, np.ones((pad, k))]).reshape(blocks, length, k)
    resets = np.concatenate([resets, np.zeros(pad, bool)]).reshape(blocks, length)
    anew = np.broadcast_to(first, (k, k))

    transfer = np.broadcast_to(np.eye(k), (blocks, k, k))
    for t in range(length):
        onward = transfer @ step
        fresh = resets[:, t]
        if fresh.any():
            # Whatever the vector was, only its sum goes on, spread like ``first``.
            onward[fresh] = transfer[fresh].sum(axis=2, keepdims=True) * anew
        onward *= emit[:, t, None, :]
        transfer = onward / onward.sum(axis=(1, 2), keepdims=True)

    entry = np.empty((blocks, k))
    vector = np.full(k, 1 / k)
    for b in range(blocks):
        entry[b] = vector
        vector = vector @ transfer[b]
        vector = vector / vector.sum()

    out = np.empty((blocks, length, k))
    vector = entry
    for t in range(length):
        vector = np.where(resets[:, t, None], first, vector @ step) * emit[:, t]
        vector = vector / vector.sum(axis=1, keepdims=True)
        out[:, t] = vector
    return out.reshape(-1, k)[:total]


def marginals(model: LanguageModel, scores: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward: each word's language probabilities, and expected transitions and starts."""
    emit = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
    step, start = np.exp(model.transitions), np.exp(model.start)
    new = np.diff(text, prepend=-1) != 0
    forward = _chain(start, step, emit, new)
    last = np.append(new[1:], True)
    # Backwards, a vector holds the word's own emission too; a text's last word starts from ones.
    backward = _chain(np.ones(len(start)), step.T, emit[::-1], last[::-1])[::-1]
    word = forward * backward / emit
    word /= word.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(~new)
    pairs = forward[inner - 1][:, :, None] * step * backward[inner][:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return word, pairs.sum(axis=0), word[new].sum(axis=0)


def spliced(texts: list[str], labels: np.ndarray, rng: np.random.Generator) -> tuple[list[str], list[np.ndarray]]:
    """Cut labelled texts into runs of words and join runs of different texts.

    The result switches language inside a text, with known labels per word.
    """
    runs = []
    for text, label in zip(texts, labels, strict=True):
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        at = 0
        while at < len(words):
            size = int(rng.integers(3, SPLICE_WORDS + 1))
            runs.append((words[at : at + size], label))
            at += size
    order = rng.permutation(len(runs))
    out, marks = [], []
    for at in range(0, len(order), 8):
        chosen = [runs[i] for i in order[at : at + 8]]
        out.append(" ".join(w for run, _ in chosen for w in run))
        marks.append(np.concatenate([np.full(len(run), label) for run, label in chosen]))
    return out, marks


def fit(texts: list[str], labels: list[str], rounds: int = 20, seed: int = 7) -> LanguageModel:
    """Maximum-likelihood training by adaptive gradient steps over spliced text."""
    languages = sorted(set(labels))
    k = len(languages)
    model = LanguageModel(languages, np.zeros((FEATURE_ROWS, k), np.float32), np.zeros(k), np.zeros((k, k)))
    index = np.array([languages.index(x) for x in labels], dtype=np.int64)
    mixed, marks = spliced(texts, index, np.random.default_rng(seed))
    if not mixed:
        return model
    words = read_words(mixed)
    truth = np.concatenate(marks)
    n = len(truth)
    new = np.diff(words.text, prepend=-1) != 0
    inner = np.flatnonzero(~new)
    seen_pairs = np.zeros((k, k))
    np.add.at(seen_pairs, (truth[inner - 1], truth[inner]), 1)
    seen_start = np.bincount(truth[new], minlength=k)
    word_of_char = np.repeat(np.arange(n), np.diff(np.append(words.char_starts, len(words.char_rows))))
    rows = np.concatenate([words.char_rows.T.ravel(), words.word_rows.T.ravel()])
    owners = np.concatenate([word_of_char, word_of_char, *[np.arange(n)] * words.word_rows.shape[1]])
    past = np.full((FEATURE_ROWS, k), 1e-6)
    for _ in range(rounds):
        word, pairs, starts = marginals(model, word_scores(words, model.weights), words.text)
        miss = -word
        miss[np.arange(n), truth] += 1
        slope = np.stack([np.bincount(rows, miss[owners, j], FEATURE_ROWS) for j in range(k)], axis=1) / n
        slope -= 1e-7 * model.weights
        past += slope**2
        model.weights += (0.3 * slope / np.sqrt(past)).astype(np.float32)
        model.transitions += 2.0 * (seen_pairs - pairs) / n
        model.start += 2.0 * (seen_start - starts) / max(1, new.sum())
    return model


def training_rows(docs: DataFrame, per_language: int, longest: int, text_col: str, lang_col: str, id_col: str) -> list:
    """About ``per_language`` labelled texts of each language, chosen by a hash of their id."""
    usable = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) <= longest) & (F.length(text_col) > 0))
    sizes = usable.groupBy(lang_col).count().orderBy(lang_col).collect()
    share = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col(lang_col) == row[0], min(1.0, per_language / row[1])).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit("language sample"), id_col), F.lit(1_000_000)) / 1_000_000
    chosen = usable.where(draw < share).select(id_col, text_col, lang_col)
    return chosen.orderBy(F.xxhash64(id_col), id_col).limit(2 * per_language * max(1, len(sizes))).collect()


def identify_languages(
    docs: DataFrame,
    train_on: Column,
    per_language: int = 120,
    longest: int = 20_000,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``.

    The model is fitted on a bounded sample: about ``per_language`` texts, of at
    most ``longest`` characters, for each language among the rows where
    ``train_on`` holds and ``lang_col`` is not null. Predictions read the whole
    text and nothing else. A text that is null or has no letter gets ``und`` and
    score 0, as does every row when no labelled text exists. Ties go to the
    language that sorts first. Repeated rows get equal answers.
    """
    sample = training_rows(docs.where(train_on), per_language, longest, text_col, lang_col, id_col)
    model = fit([r[1] for r in sample], [r[2] for r in sample])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col, 1 << 20):
            names, scores = predict(shared.value, batch[text_col].to_pylist())
            yield extended_batch(batch, {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    return docs.mapInArrow(run, extended_schema(docs.schema, added))


def predict(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """Most probable language of each text, and its mean share over the text's words."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    words = read_words(texts)
    if len(words.text) and model.languages:
        word, _, _ = marginals(model, word_scores(words, model.weights), words.text)
        present, at = np.unique(words.text, return_index=True)
        shares = np.add.reduceat(word, at, axis=0)
        shares /= shares.sum(axis=1, keepdims=True)
        for text, share in zip(present, shares, strict=True):
            best = int(share.argmax())
            names[text], scores[text] = model.languages[best], min(1.0, share[best])
    return names, scores
