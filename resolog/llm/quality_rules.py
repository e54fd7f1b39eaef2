"""Document quality by weak supervision.

Simple rules look at each document and vote that it is good, vote that it is
poor, or abstain. Nobody says how far to trust a rule: expectation-maximisation
over all documents estimates how often each rule votes either way on good and on
poor ones, and every document gets the probability that it is good. One doubtful
measure thus no longer throws a document out, as an all-must-pass filter would.

Everything runs as column expressions. Rules see a document only through its
votes, so the estimation works on the counts of vote patterns, a table that does
not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resolog.llm.storage import saved

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
#: Bounds of the hard base filter.
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30

#: How often a good and a poor document are expected to pass a rule that votes.
PASSED = (0.995, 0.85)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _covered_words(windows: Column) -> Column:
    """Length of the union of all windows whose hash occurs twice or more."""
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(rows: Column) -> Column:
        last = F.size(rows) - 1
        twin = lambda s, k: ((k > 0) & (F.get(rows, k - 1)["h"] == s["h"])) | ((k < last) & (F.get(rows, k + 1)["h"] == s["h"]))
        return F.array_sort(F.transform(F.filter(rows, twin), lambda s: s["i"]))

    # Each window adds what lies beyond the end of the one before it.
    begin = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    add = lambda acc, i: F.struct(
        (acc["words"] + i + WINDOW_WORDS - F.greatest(acc["end"], i)).alias("words"), (i + WINDOW_WORDS).alias("end")
    )
    return F.aggregate(_once(ranked, repeated), begin, add, lambda acc: acc["words"])


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in a text."""
    starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW_WORDS - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW_WORDS)))
    any_twice = lambda w: F.size(F.array_distinct(w)) < F.size(w)
    return F.when(F.size(hashes) <= WINDOW_WORDS, F.lit(0)).otherwise(
        _once(windows, lambda w: F.when(any_twice(w), _covered_words(w)).otherwise(F.lit(0)))
    )


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda w: w != "")
    about_words = _once(
        words,
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct_words"),
            _once(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("bigint").alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("bigint")
    return {
        "_words": about_words,
        "word_chars": F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "n_dup_lines": _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_capitals": count(r"\p{Lu}"),
        "n_stops": count(r"[.!?]+"),
        "n_punctuation": count(r"[^\p{L}\p{N}\s]"),
        # Marks that are doubled or stand alone, as in ornaments and tables.
        "n_ornaments": count(r"([^\p{L}\p{N}\s])\1+|(?<!\S)[^\p{L}\p{N}\s](?!\S)"),
    }


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 for good, -1 for poor, 0 to abstain."""

    def vote(ratio: Column, good_upto: float, poor_from: float) -> Column:
        return F.when(ratio <= good_upto, 1).when(ratio >= poor_from, -1).otherwise(0)

    words = F.greatest(F.col("n_words"), F.lit(1))
    length = F.col("word_chars") / words
    return {
        "symbols": vote(F.col("n_symbols") / words, 0.02, 0.1),
        "punctuation": vote(F.col("n_punctuation") / F.greatest(F.col("word_chars"), F.lit(1)), 0.05, 0.08),
        "ornaments": vote(F.col("n_ornaments") / words, 0.02, 0.1),
        "repeats": vote(F.col("n_repeat_words") / words, 0.02, 0.15),
        "variety": vote(1 - F.col("n_distinct_words") / words, 0.5, 0.75),
        "capitals": vote(F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)), 0.1, 0.25),
        "stops": vote(F.col("n_stops") / words, 0.25, 0.4),
        "lines": F.when(F.col("n_dup_lines") > 2, -1).when(F.col("n_dup_lines") == 0, 1).otherwise(0),
        "word_length": F.when(length.between(3, 10), 1).when(length.between(2, 14), 0).otherwise(-1),
    }


@dataclass
class RuleModel:
    """Share of good documents and, per rule, how often its votes say good on good and on poor ones."""

    good: float
    passes: dict[str, tuple[float, float]]

    def evidence(self, rule: str, vote: int) -> float:
        """Log odds for a good document that one vote adds; abstaining adds none."""
        on_good, on_poor = self.passes[rule]
        return 0.0 if vote == 0 else log(on_good / on_poor) if vote == 1 else log((1 - on_good) / (1 - on_poor))

    def posterior(self) -> Column:
        """Probability that a document with the votes in the rules' columns is good."""
        odds = F.lit(log(self.good / (1 - self.good)))
        for rule in self.passes:
            odds = odds + F.when(F.col(rule) == 1, self.evidence(rule, 1)).when(F.col(rule) == -1, self.evidence(rule, -1)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate_rules(patterns: list[tuple[dict[str, int], int]], rules: list[str], most_rounds: int = 200, tolerance: float = 1e-6) -> RuleModel:
    """Expectation-maximisation over vote patterns and the number of documents with each.

    ``PASSED`` states what to expect of a rule: good documents pass nearly all
    rules, poor ones fail some. It counts like votes of a tenth of the documents,
    which ties the two classes to good and poor and not to some other difference.
    """
    model = RuleModel(0.8, {r: PASSED for r in rules})
    belief = 0.1 * sum(n for _, n in patterns) + 1
    for _ in range(most_rounds):
        prior = log(model.good / (1 - model.good))
        shares = [1 / (1 + exp(-prior - sum(model.evidence(r, votes[r]) for r in rules))) for votes, _ in patterns]
        good = sum(n * p for (_, n), p in zip(patterns, shares, strict=True))
        passes = {}
        for r in rules:
            rates = []
            for expected, side in zip(PASSED, (lambda p: p, lambda p: 1 - p), strict=True):
                cast = [(votes[r], n * side(p)) for (votes, n), p in zip(patterns, shares, strict=True) if votes[r]]
                rates.append((sum(w for v, w in cast if v == 1) + belief * expected) / (sum(w for _, w in cast) + belief))
            passes[r] = (rates[0], rates[1])
        new = RuleModel((good + 1) / (sum(n for _, n in patterns) + 2), passes)
        moved = abs(new.good - model.good) + sum(abs(a - b) for r in rules for a, b in zip(new.passes[r], model.passes[r], strict=True))
        model = new
        if moved < tolerance:
            break
    return model


def judge_quality(docs: DataFrame, least_probability: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return one row per row of ``docs`` with its measures, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words
    in repeated eight-word windows; they are never kept and do not take part in
    the estimation. Others are kept if their probability of being good reaches
    ``least_probability``. Null and empty texts have no words and fail. Repeated
    rows get equal answers; other columns are not read.
    """
    names = measures(F.col("_text"))
    measured = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
        .select("doc_id", *(c.alias(n) for n, c in names.items()))
        .select("doc_id", "_words.*", *(n for n in names if n != "_words"))
    )
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    votes = rule_votes()
    rules = [f"vote_{r}" for r in votes]
    judged = (
        measured.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | repeated)
        .withColumns({f"vote_{r}": v for r, v in votes.items()})
        .transform(saved)
    )
    # At most three to the power of the number of rules, however large the corpus.
    counts = judged.where(~F.col("base_failed")).groupBy(*rules).count().orderBy(*rules).collect()
    model = estimate_rules([(row.asDict(), row["count"]) for row in counts], rules)
    return judged.withColumn("quality", model.posterior()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least_probability)
    )
