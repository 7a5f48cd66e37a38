"""Toxicity scores that see through disguised spelling.

Insults are often written so that word lists miss them: ``1d10t``, ``i d i o t``,
``stuuupid``. A noisy-channel decoder reads such strings as a lattice of the
letters that each written sign may stand for and finds the likeliest letters
under a character language model of the corpus (Viterbi search). The restored
text, not the written one, is then scored.

The score rests on terms, whole words and word beginnings, that are much more
frequent in documents marked toxic than in others. A logistic regression turns
a few sums over a document's terms into a probability. Its training rows are
summed without their own contribution to the term counts, so that it learns
how terms behave on unseen documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Signs and the letters that they are written for.
SIGNS = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
WORD = re.compile(r"[^\W\d_]+")
# A sign before a letter, or a letter three times in a row.
DISGUISED = re.compile(rf"[{re.escape(''.join(SIGNS))}][^\W\d_]|([^\W\d_])\1\1")
STRETCHED = re.compile(r"(.)\1\1")  # all that can look disguised in a string of letters only
DOTTED = re.compile(r"\S(?:([._-])\S)(?:\1\S){2,}")  # i.d.i.o.t
LONGEST = 30  # letters of the longest disguised word that is decoded
PREFIXES = range(3, 9)

MAX_LABELLED = 100_000  # labelled documents that are learnt from, at most
MAX_GRAMS = 200_000  # letter triples of the language model, most frequent first
MAX_TERMS = 50_000  # terms that are weighed, at most
LEAST_WEIGHT = 1.5  # log ratio from which a term counts as a sign of toxicity


@dataclass
class LetterModel:
    """Letter triples with their counts; ``^`` stands before a word and ``$`` after it."""

    grams: dict[str, int]
    pairs: dict[str, int] = field(init=False)

    def __post_init__(self):
        self.pairs = Counter()
        for gram, count in self.grams.items():
            self.pairs[gram[:2]] += count

    def cost(self, gram: str) -> float:
        return -math.log((self.grams.get(gram, 0) + 0.05) / (self.pairs.get(gram[:2], 0) + 2.5))

    def restore(self, written: str) -> str:
        """The likeliest letters behind ``written``: each sign becomes one of its letters,
        and a letter that repeats may be written once."""
        best = {"^^": (0.0, "")}
        for sign in written:
            letters, reached = SIGNS.get(sign, sign), {}
            for last, (cost, word) in best.items():
                steps = [(last[1] + x, cost + self.cost(last + x), word + x) for x in letters]
                if last[1] in letters:
                    steps.append((last, cost + 1.0, word))
                for state, total, longer in steps:
                    if state not in reached or total < reached[state][0]:
                        reached[state] = (total, longer)
            best = reached
        return min((cost + self.cost(last + "$"), word) for last, (cost, word) in best.items())[1]


def letter_model(documents: DataFrame, text_column: str = "text", max_grams: int = MAX_GRAMS) -> LetterModel:
    """Letter triples of all words of all documents, counted by Spark."""
    words = (documents.select(F.explode(F.split(F.lower(F.col(text_column)), r"[\s.,!?;:]+")).alias("word"))
             .groupBy("word").count().where(r"word rlike '^\\p{L}{2,25}$'"))
    marked = words.select(F.concat(F.lit("^^"), "word", F.lit("$")).alias("word"), "count")
    grams = marked.select(
        F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 2),
                              lambda i: F.substring(F.col("word"), i, F.lit(3)))).alias("gram"), "count")
    frequent = grams.groupBy("gram").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "gram").limit(max_grams)
    return LetterModel({r.gram: r.n for r in frequent.collect()})


def tokens_of(text: str | None) -> Counter:
    """Lower-case strings between white space with their counts; a word written with
    blanks between its letters is added with dots in their place."""
    tokens = (text or "").lower().split()
    found = Counter(tokens)
    short = "".join(["x" if len(t) == 1 else " " for t in tokens])
    found.update(".".join(tokens[m.start():m.end()]) for m in re.finditer("x{4,}", short))
    return found


def words_of(token: str, letters: LetterModel) -> list[str]:
    """The words written in a token and, where it looks disguised, the one it is read as."""
    written = token.strip(".,;:?!\"'()")
    if written.isalpha() and not STRETCHED.search(written):
        return [written]
    words = WORD.findall(token)
    if len(written) <= 2 * LONGEST and DOTTED.fullmatch(written):
        written = written[::2]
    elif not DISGUISED.search(written):
        return words
    if len(written) <= LONGEST and all(x.isalpha() or x in SIGNS for x in written):
        words.append(letters.restore(written))
    return words


def _weight(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    """Log ratio of the shares of toxic and clean documents that hold a term; one
    document is added to the toxic ones, and as large a share to the others."""
    return math.log((toxic + 1) / (n_toxic + 1)) - math.log((clean + n_clean / (n_toxic + 1)) / (n_clean + 1) + 1e-12)


def _summary(text: str | None, value) -> list[float]:
    """What the regression sees of a document: sums over its tokens' weights, as ``value`` gives them."""
    found = tokens_of(text)
    hits = sorted(((w, n) for w, n in zip(map(value, found), found.values()) if w), reverse=True)
    times, total = sum(n for _, n in hits), 1 + found.total()
    return [1.0, hits[0][0] if hits else 0.0, sum(w for w, _ in hits[:5]), math.log1p(len(hits)),
            math.log1p(times), 10 * times / math.sqrt(total), math.log(total)]


def _regression(rows: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method. Two made rows, one toxic and one clean
    without any term, keep it defined where a class is missing."""
    width = 7
    rows = np.vstack([rows.reshape(-1, width), [1, 6, 12, 1, 1, 5, 5], [1, 0, 0, 0, 0, 0, 5]])
    labels = np.append(labels, [1.0, 0.0])
    weights, penalty = np.zeros(width), np.diag([1e-3] + [ridge] * (width - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - labels) + penalty @ weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, slope)
        weights -= np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    letters: LetterModel
    counts: dict[str, tuple[int, int]]  # of toxic and clean documents that hold a term
    n_toxic: int
    n_clean: int
    weights: np.ndarray | None = None

    def valuer(self, own: int | None = None):
        """A function from a token to the weight of its strongest term, or 0. ``own`` is the
        label of a training document, whose own share of the term counts is taken off.
        It remembers every token until its ``cache_clear`` is called."""
        minus_toxic, minus_clean = own == 1, own == 0
        n_toxic, n_clean = self.n_toxic - minus_toxic, self.n_clean - minus_clean
        weights = {t: _weight(a - minus_toxic, max(0, b - minus_clean), n_toxic, n_clean) for t, (a, b) in self.counts.items()}
        heads = defaultdict(set)  # first letters of terms, with the lengths of beginnings; 0 is a whole word
        for term in self.counts:
            heads[term.rstrip("*")[:3]].add(len(term) - 1 if term.endswith("*") else 0)

        @lru_cache(None)
        def value(token: str) -> float:
            best = 0.0
            for word in words_of(token, self.letters):
                for n in heads.get(word[:3], ()):
                    best = max(best, weights.get(word[:n] + "*" if n else word, 0.0))
            return best if best > LEAST_WEIGHT else 0.0

        return value

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is toxic. Null counts as empty."""
        model = self

        @F.pandas_udf("double")
        def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            value = model.valuer()
            for batch in texts:
                rows = np.array([_summary(t, value) for t in batch]).reshape(len(batch), -1)
                value.cache_clear()
                yield pd.Series(1 / (1 + np.exp(-np.clip(rows @ model.weights, -30, 30))) if len(rows) else [], dtype="float64")

        return of(text)


def _terms_held(texts: pd.Series, letters: LetterModel, wanted: frozenset[str] | None) -> pd.DataFrame:
    """``term`` and the number ``n`` of ``texts`` that hold it, for the texts of one batch.

    The terms of a word are the word and its beginnings, which a star marks. Words and terms
    are numbered, so that the terms of a word are looked up once for all texts.
    """
    words = defaultdict(count().__next__)

    @lru_cache(None)
    def numbers(token: str) -> tuple[int, ...]:
        return tuple([words[w] for w in words_of(token, letters)])

    held = [np.fromiter(chain.from_iterable(map(numbers, tokens_of(text))), "int32") for text in texts]
    terms = defaultdict(count().__next__) if wanted is None else dict(zip(wanted, count()))
    number = terms.__getitem__ if wanted is None else lambda term: terms.get(term, -1)
    # Where a word is too short for a beginning, the word itself stands again.
    columns = [[number(w[:n] + "*" if len(w) >= n else w) for w in words] for n in PREFIXES]
    of_word = np.array([[number(w) for w in words], *columns], dtype="int32").T.copy()
    n = np.zeros(len(terms) + 1, dtype="int64")  # the last one counts unwanted terms
    for places in held:
        n[of_word[places]] += 1  # once a text, however often a term stands in it
    return pd.DataFrame({"term": pd.Series(list(terms), dtype=str), "n": n[:-1]}).query("n > 0")


def _term_counts(texts: DataFrame, letters: LetterModel, wanted: frozenset[str] | None = None) -> DataFrame:
    """``term`` and the number ``n`` of ``texts`` that hold it; of ``wanted`` terms only, if given."""
    def count_held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _terms_held(batch["text"], letters, wanted)

    return texts.select("text").mapInPandas(count_held, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, max_terms: int = MAX_TERMS,
        id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with 1 (toxic) or 0.

    The language model counts all documents. At most ``max_labelled`` labelled rows,
    chosen by a hash of their id, are learnt from; this bounds what is broadcast.
    Rows without an id or a label teach nothing. An id labelled twice counts as
    toxic if one label says so. Without labelled documents every score is low.
    """
    letters = letter_model(documents, text_column)
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    marks = (marks.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    known = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(marks), "id")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    often = (_term_counts(known.where("toxic = 1"), letters).where(F.col("n") >= max(3, n_toxic // 2000))
             .orderBy(F.desc("n"), "term").limit(4 * max_terms))
    toxic = {r.term: r.n for r in often.collect()}
    clean = {r.term: r.n for r in _term_counts(known.where("toxic = 0"), letters, frozenset(toxic)).collect()}
    weighed = sorted(((_weight(n, clean.get(t, 0), n_toxic, n_clean), t) for t, n in toxic.items()), reverse=True)
    counts = {t: (toxic[t], clean.get(t, 0)) for w, t in weighed[:max_terms] if w > LEAST_WEIGHT}
    model = ToxicityModel(letters, counts, n_toxic, n_clean)

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = model.valuer(0), model.valuer(1)
        for batch in batches:
            rows = [_summary(text, values[own]) for text, own in zip(batch["text"], batch["toxic"])]
            yield pd.DataFrame({"row": rows, "toxic": batch["toxic"].to_list()})
            for value in values:
                value.cache_clear()

    seen = known.select("text", "toxic").mapInPandas(summaries, "row array<double>, toxic int").toPandas()
    rows = np.array(seen["row"].to_list(), dtype=float).reshape(len(seen), 7)
    model.weights = _regression(rows, seen["toxic"].to_numpy(dtype=float))
    return model


def reject_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more."""
    return documents.where(fit(documents, labels).score(F.col("text")) < threshold)
