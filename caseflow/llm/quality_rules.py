"""Quality filtering by weak supervision.

Several rules look at each text and vote good, bad, or abstain. No rule is
trusted as it stands: expectation-maximisation estimates, from how the rules
agree over the whole corpus, how often each of them is right, and every text
gets the posterior probability of being good. One bad vote therefore doesn't
reject a text that the other rules vouch for.

Votes are first counted per combination (at most 3 ** number of rules rows,
whatever the corpus size); only these counts reach the driver. The posterior is
a weighted sum of votes, so scoring is a plain column expression.

Defined cases: a NULL or empty text has no words, every rule abstains or votes
bad on it and the base test rejects it; repeated rows are scored alike; an
empty table gives an empty result; input columns pass through unchanged, and a
result whose name is taken replaces the input column in ``score_documents``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from caseflow.llm import words as w
from caseflow.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals", "n_letters", "n_shouts", "n_stops")

_IS_SYMBOL = w.byte_set(*SYMBOLS)
_IS_CAPITAL = w.byte_set(*range(65, 91))
_IS_LETTER = w.byte_set(*range(65, 91), *range(97, 123))
_IS_STOP = w.byte_set(*b".,;:?")
_CONTINUES = w.byte_set(*range(0x80, 0xC0))
_LINE_SPACE = bytes(w.SPACE_BYTES).decode()


def count_lines(text: str) -> tuple[int, int]:
    """Lines with a word, and how many of them repeat an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(_LINE_SPACE)]
    return len(lines), len(lines) - len(set(lines))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measure_texts(texts: pa.Array) -> pa.Array:
    """Counts of one text: words, symbols, repeated lines, words in repeated windows, capitals."""
    parts: list[dict[str, np.ndarray]] = []
    for data, bounds in w.text_pieces(texts):
        found = w.find_words(data, bounds, w.SPACED_WORD)
        spaces_or_tails = ~w.SPACED_WORD[data] | _CONTINUES[data]
        keys = w.hash_windows(w.hash_ranges(data, found.start, found.end), REPEAT_WINDOW)
        whole = np.flatnonzero(w.within_text(found, REPEAT_WINDOW))
        keys = keys[whole] ^ w.mix(found.text[whole].astype(np.uint64))
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = whole[counts[which] > 1]
        depth = np.zeros(len(found.start) + 1, dtype=np.int64)
        depth[repeated] += 1
        depth[repeated + REPEAT_WINDOW] -= 1
        parts.append({
            "n_words": np.diff(found.first),
            "word_chars": w.sums_by_text(~spaces_or_tails, bounds),
            "n_symbols": w.sums_by_text(_IS_SYMBOL[data], bounds),
            "n_repeat_words": w.sums_by_text(np.cumsum(depth[:-1]) > 0, found.first),
            "n_capitals": w.sums_by_text(_IS_CAPITAL[data], bounds),
            "n_letters": w.sums_by_text(_IS_LETTER[data], bounds),
            "n_shouts": w.sums_by_text(data == ord("!"), bounds),
            "n_stops": w.sums_by_text(_IS_STOP[data], bounds),
        })
    columns = {name: np.concatenate([p[name] for p in parts]) if parts else np.zeros(0, np.int64)
               for name in MEASURES if name not in ("n_dup_lines", "n_lines")}
    lines = np.array([count_lines(text.as_py() or "") for text in texts], dtype=np.int64).reshape(-1, 2)
    columns["n_lines"], columns["n_dup_lines"] = lines[:, 0], lines[:, 1]
    return pa.StructArray.from_arrays([pa.array(columns[name], pa.int64()) for name in MEASURES], list(MEASURES))


class Rule(NamedTuple):
    """A text is voted bad where ``bad`` holds, else good where ``good`` holds; else the rule abstains."""

    name: str
    bad: str
    good: str


#: Shares are written as products, so that texts without words or lines divide nothing.
#: Most rules know one defect and abstain where they don't see it: that says nothing about other defects.
RULES = (
    Rule("word_length", "word_chars > 15 * n_words or word_chars < 2 * n_words", "false"),
    Rule("symbols_per_word", "5 * n_symbols > n_words", "false"),
    Rule("symbols_per_character", "25 * n_symbols > word_chars", "false"),
    Rule("repeated_passages", "5 * n_repeat_words > n_words", "n_repeat_words = 0 and n_words >= 100"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines", "false"),
    Rule("capitals", "2 * n_capitals > n_letters and n_words >= 10", "false"),
    Rule("shouting", "5 * n_shouts > n_words", "false"),
    Rule("sentences", "n_stops = 0 and n_words >= 50", "25 * n_stops >= n_words and 2 * n_stops <= n_words and 50 * n_symbols <= n_words"),
)


class RuleModel(NamedTuple):
    """Log-odds of a good text before the rules speak; per rule, what each outcome adds and how often its votes are right."""

    prior_odds: float
    weights: tuple[dict[int, float], ...]
    accuracy: tuple[float, ...]


def votes(measures: str) -> list[Column]:
    """One column per rule over the fields of the struct column ``measures``: 1 good, -1 bad, 0 abstains."""
    def over(condition: str) -> Column:
        for name in MEASURES:
            condition = " ".join(f"`{measures}`.{name}" if word == name else word for word in condition.split(" "))
        return F.expr(condition)
    return [F.when(over(rule.bad), -1).when(over(rule.good), 1).otherwise(0).alias(rule.name) for rule in RULES]


def fit_rules(measured: DataFrame, measures: str, tolerance: float = 1e-6) -> RuleModel:
    """Estimate how far each rule can be trusted from vote counts over all rows of ``measured``.

    The unknown is which texts are good. Starting from rules that are all equally
    right, the steps alternate: texts get a probability from the votes, and rules
    get new weights from how often they vote good, vote bad or abstain on good and
    on bad texts. Without any rows the weights stay as they start.
    """
    table = measured.select(*votes(measures)).groupBy(*[r.name for r in RULES]).count().toPandas()
    counts = table["count"].to_numpy(dtype=float)
    cast = table[[r.name for r in RULES]].to_numpy()
    model = RuleModel(math.log(9), ({1: math.log(9), 0: 0.0, -1: -2 * math.log(9)},) * len(RULES), (0.9,) * len(RULES))
    moved = math.inf if counts.sum() else 0.0
    while moved > tolerance:
        odds = model.prior_odds + sum((cast[:, i] == vote) * weight
                                      for i, weights in enumerate(model.weights) for vote, weight in weights.items())
        good = counts / (1 + np.exp(-np.clip(odds, -500, 500)))
        bad = counts - good

        def weight(vote: int, good: np.ndarray = good, bad: np.ndarray = bad) -> np.ndarray:
            seen = cast == vote
            return np.log((good @ seen + 0.5) / (good.sum() + 1.5)) - np.log((bad @ seen + 0.5) / (bad.sum() + 1.5))

        by_vote = {vote: weight(vote) for vote in (1, 0, -1)}
        right = (good @ (cast == 1) + bad @ (cast == -1) + 0.5) / (counts @ (cast != 0) + 1)
        fitted = RuleModel(math.log((good.sum() + 1) / (bad.sum() + 1)),
                           tuple({vote: float(x[i]) for vote, x in by_vote.items()} for i in range(len(RULES))),
                           tuple(right.tolist()))
        moved = max(abs(a - b) for a, b in zip((fitted.prior_odds, *fitted.accuracy), (model.prior_odds, *model.accuracy), strict=True))
        model = fitted
    return model


def good_probability(model: RuleModel, measures: str) -> Column:
    odds = F.lit(model.prior_odds)
    for vote, weights in zip(votes(measures), model.weights, strict=True):
        odds = odds + F.when(vote == 1, weights[1]).when(vote == -1, weights[-1]).otherwise(weights[0])
    return 1 / (1 + F.exp(-odds))


def base_failed(measures: str) -> Column:
    """Too short, or too much of the text stands in repeated five-word windows."""
    n_words, repeated = F.col(f"`{measures}`.n_words"), F.col(f"`{measures}`.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)


def score_documents(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every row with its counts, ``base_failed``, ``good_probability`` and ``kept``; the text column is dropped."""
    documents = w.in_small_batches(documents)
    results = {*MEASURES, "base_failed", "good_probability", "kept", "text"}
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in results]
    measures = w.free_name(documents, "measures")
    measured = w.stored(documents.select(*rest, measure_texts("text").alias(measures)), "text-measures")
    model = fit_rules(measured, measures)
    return (measured
            .withColumns({"base_failed": base_failed(measures), "good_probability": good_probability(model, measures)})
            .select(*rest, f"`{measures}`.*", "base_failed", "good_probability",
                    (~F.col("base_failed") & (F.col("good_probability") >= threshold)).alias("kept")))


def keep_good_documents(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that pass the base test and are good with at least ``threshold`` probability."""
    documents = w.in_small_batches(documents)
    measures = w.free_name(documents, "measures")
    measured = documents.withColumn(measures, measure_texts("text"))
    model = fit_rules(documents.select(measure_texts("text").alias(measures)), measures)
    return (measured.where(~base_failed(measures) & (good_probability(model, measures) >= threshold))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return score_documents(read_table(spark, root, "documents").select("doc_id", "text"))
