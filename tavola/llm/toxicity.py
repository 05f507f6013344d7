"""Toxicity scores from a classifier that is fair to mentions of groups.

A logistic model over words and word beginnings is fitted on a bounded sample of
labelled texts. Each sampled text that names a group of people also gets a
counterfactual: the same text with the terms swapped for another group's. The fit
penalises any change of score between the two, so a term that merely occurs often
in toxic texts can't make a neutral mention of the group look toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavola.llm.benchmark_overlap import IS_WORD
from tavola.llm.text_bytes import LOWER, Rolling, Texts, mixed, slices, words

# Terms for groups of people in English, German, French and Spanish. Any of them may
# stand where another of its language does.
IDENTITY_TERMS = [
    terms.split()
    for terms in (
        "women men girls boys gay lesbian straight bisexual transgender black white asian latino african european american "
        "muslim muslims christian christians jewish jews hindu hindus buddhist atheist immigrants refugees disabled deaf blind elderly young",
        "frauen männer schwule lesben schwarze weiße asiaten afrikaner europäer amerikaner muslime christen juden buddhisten atheisten "
        "einwanderer flüchtlinge behinderte gehörlose blinde senioren jugendliche",
        "femmes hommes gays lesbiennes noirs blancs asiatiques africains européens américains musulmans chrétiens juifs hindous bouddhistes "
        "athées immigrés réfugiés handicapés sourds aveugles retraités",
        "mujeres hombres gais lesbianas negros blancos asiáticos africanos europeos americanos musulmanes cristianos judíos hindúes budistas "
        "ateos inmigrantes refugiados discapacitados sordos ciegos ancianos jóvenes",
    )
]
# Bytes of a word's beginning that count as features of their own, besides the
# whole word: inflected and compound forms share them.
BEGINNINGS = (4, 5, 6)
FILTER_BITS = 20


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature hash for each word and word beginning."""
    found = words(texts, IS_WORD)
    rolling = Rolling(LOWER[texts.data])
    text = np.repeat(np.arange(len(texts)), np.diff(found.word_bounds))
    hashes, owners = [found.hashes], [text]
    for n in BEGINNINGS:
        longer = np.flatnonzero(found.ends - found.starts >= n)
        starts = found.starts[longer]
        hashes.append(mixed(rolling.spans(starts, starts + n) ^ np.uint64(n)))
        owners.append(text[longer])
    return np.concatenate(owners), np.concatenate(hashes)


@dataclass
class ToxicityModel:
    """Feature hashes in rising order, their weights, and the intercept."""

    hashes: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    def present(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Text number and feature number of the known features, each once a text."""
        owners, hashes = features(texts)
        maybe = self.seen[hashes >> np.uint64(64 - FILTER_BITS)]
        owners, hashes = owners[maybe], hashes[maybe]
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        pairs = np.unique(owners[known] * len(self.hashes) + at[known]) if len(self.hashes) else np.zeros(0, np.int64)
        return pairs // max(1, len(self.hashes)), pairs % max(1, len(self.hashes))

    def score(self, texts: Texts) -> np.ndarray:
        owners, at = self.present(texts)
        return 1 / (1 + np.exp(-self.intercept - np.bincount(owners, self.weights[at], len(texts))))


def sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Text and label of at most ``max_rows`` labelled documents, chosen by a hash."""
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # Broadcast: max_rows bounds this side.
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def vocabulary(rows: DataFrame, size: int, min_texts: int) -> np.ndarray:
    """The ``size`` features that tell toxic texts from others best.

    Texts are counted once for each feature they hold; features are ranked by their
    share in the class that has them more, times the log of the ratio of shares.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            # Longer runs give fewer rows, but a worker needs 50 to 100 times their size in memory.
            for texts in slices(batch.column(0), 1 << 19):
                owners, hashes = features(texts)
                order = np.lexsort((owners, hashes))
                owners, hashes = owners[order], hashes[order]
                first = np.ones(len(hashes), bool)
                first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
                owners, hashes = owners[first], hashes[first]
                unique, begin = np.unique(hashes, return_index=True)
                if len(unique):
                    ends = np.diff(np.append(begin, len(hashes)))
                    hit = np.add.reduceat(toxic[texts.first + owners].astype(np.int64), begin)
                    yield pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(ends), pa.array(hit)], ["feature", "n", "toxic"])

    total = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    bad, good = max(1, total[1]), max(1, total[0] - total[1])
    in_bad, in_good = F.col("toxic") / bad, (F.col("n") - F.col("toxic")) / good
    ratio = F.log((in_bad + 0.5 / bad) / (in_good + 0.5 / good))
    ranked = (
        rows.mapInArrow(count, "feature long, n long, toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where(F.col("n") >= min_texts).orderBy(F.desc(F.greatest(in_bad, in_good) * F.abs(ratio)), "feature").limit(size)
    )
    return np.sort(np.array([r.feature for r in ranked.select("feature").collect()], np.int64).view(np.uint64))


def _swapped(text: str | None, terms: dict[str, str]) -> str | None:
    """The text with each identity term exchanged; None if it has none."""
    parts, changed = (text or "").split(" "), False
    for k, word in enumerate(parts):
        plain = word.strip(".,;:!?\"'()").lower()
        if plain in terms:
            parts[k], changed = word.lower().replace(plain, terms[plain]), True
    return " ".join(parts) if changed else None


def design(rows: DataFrame, known: ToxicityModel, terms: list[list[str]]) -> list[tuple[int, list[int], list[int] | None]]:
    """Label, known features, and those of the counterfactual, for each text."""
    other = {a: b for own in terms for a, b in zip(own, own[1:] + own[:1], strict=True)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def held(column: pa.Array) -> list[np.ndarray]:
            out = []
            for texts in slices(column):
                owners, at = known.present(texts)
                out += np.split(at, np.searchsorted(owners, np.arange(1, len(texts))))
            return out

        for batch in batches:
            swapped = [_swapped(x.as_py(), other) for x in batch.column(0)]
            twins = [None if s is None else x for s, x in zip(swapped, held(pa.array(swapped, pa.string())), strict=True)]
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(1).cast(pa.int32()), pa.array(held(batch.column(0)), kind), pa.array(twins, kind)], ["toxic", "own", "twin"])

    return [tuple(r) for r in rows.mapInArrow(encode, "toxic int, own array<int>, twin array<int>").toLocalIterator()]


def fit(rows: list[tuple], hashes: np.ndarray, ridge: float, fairness: float, steps: int = 400) -> ToxicityModel:
    """Weights that minimise log loss + ``ridge`` x squared weights + ``fairness`` x
    squared score changes under the swap, by accelerated gradient steps."""
    n, m = max(1, len(rows)), len(hashes)
    label = np.array([r[0] for r in rows], float)
    text = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
    at = np.fromiter((k for r in rows for k in r[1]), np.int64, len(text))
    twins = [(r[1], r[2]) for r in rows if r[2] is not None and set(r[1]) != set(r[2])]
    pair = np.repeat(np.arange(len(twins)), [len(a) + len(b) for a, b in twins])
    moved = np.fromiter((k for a, b in twins for k in (*a, *b)), np.int64, len(pair))
    sign = np.fromiter((x for a, b in twins for x in (*[1.0] * len(a), *[-1.0] * len(b))), float, len(pair))
    weights, bias = np.zeros(m), float(np.log((label.sum() + 1) / (len(rows) - label.sum() + 1)))
    # A diagonal scale bounds the curvature of each weight.
    longest = np.maximum(1.0, np.bincount(text, minlength=len(rows))) if len(rows) else np.ones(0)
    curve = 0.25 * np.bincount(at, longest[text], m) / n + 2 * ridge
    if len(twins):
        spread = np.bincount(pair, minlength=len(twins))
        curve += 2 * fairness * np.bincount(moved, spread[pair].astype(float), m) / len(twins)
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-ahead_bias - np.bincount(text, ahead[at], len(rows)))) - label
        slope = np.bincount(at, error[text], m) / n + 2 * ridge * ahead
        if len(twins):
            change = np.bincount(pair, sign * ahead[moved], len(twins))
            slope += 2 * fairness * np.bincount(moved, sign * change[pair], m) / len(twins)
        new, new_bias = ahead - slope / curve, ahead_bias - error.sum() / n
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, ahead_bias = new + (pace - 1) / next_pace * (new - weights), new_bias + (pace - 1) / next_pace * (new_bias - bias)
        weights, bias, pace = new, new_bias, next_pace
    return ToxicityModel(hashes, weights, bias)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_features: int = 4096,
    min_texts: int = 5,
    ridge: float = 1e-5,
    fairness: float = 1.0,
    terms: list[list[str]] | None = None,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``,
    ``toxic`` 0 or 1).

    At most ``max_rows`` labelled texts are used, so that the fit stays small however
    large the corpus is. ``terms`` lists names of groups that may replace each other, one
    list for each language. Rows with a null id, label or text take no part; without any
    labelled text, every score is one half.
    """
    terms = IDENTITY_TERMS if terms is None else terms
    rows = sample(docs, labels, max_rows)
    own = features(next(slices(pa.array([" ".join(term for own in terms for term in own)]))))[1]
    hashes = np.union1d(vocabulary(rows, max_features, min_texts), own)
    return fit(design(rows, ToxicityModel(hashes, np.zeros(len(hashes)), 0.0), terms), hashes, ridge, fairness)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text. Null and empty texts
    score as texts without any known feature; repeated rows each give a row."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.value.score(texts) for texts in slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found or [np.zeros(0)]))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores above ``threshold``; a model that saw no
    labels removes nothing. Each row is judged where it is read, so nothing is shuffled,
    and rows without an id are judged too."""
    known, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(at)):
                yield batch.slice(texts.first, len(texts)).filter(pa.array(known.value.score(texts) <= threshold))

    return docs.mapInArrow(keep, docs.schema)
