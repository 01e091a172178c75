"""Language identification with error-correcting output codes.

Every language has a codeword. One binary classifier per bit, over hashed byte
trigrams, tells the languages with a 1 from those with a 0. A text gets the
language whose codeword loses least against the classifiers' answers, each
weighted by how well it separates its two sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.storage import read_table
from sensorlake.llm.text import text_bytes, text_slices

BUCKETS = 1 << 14
#: Added to every trigram count, so unseen trigrams stay possible.
SMOOTHING = 0.5
UNDETERMINED = "und"
AMBIGUOUS_MARGIN = 0.2
HELD_OUT_FOLDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams of a column's texts, and the offsets of each text's.

    Two blanks before a text and one after it keep its neighbours out of its
    trigrams, and give every text some.
    """
    data, offsets = text_bytes(texts)
    starts = offsets + 3 * np.arange(len(offsets))
    padded = np.full(starts[-1] + 2, 32, np.uint8)
    inside = np.ones(len(padded), bool)
    inside[starts] = inside[starts + 1] = inside[starts[1:] - 1] = False
    padded[inside] = _LOWER[data]
    wide = padded.astype(np.uint32)
    grams = (wide[:-2] * 65_599 + wide[1:-1] * 257 + wide[2:]) * np.uint32(2_654_435_761) >> np.uint32(18)
    return grams, starts


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language.

    Few languages get every split into two sides. More get random splits, the
    draw with the largest least distance between two rows.
    """
    if languages <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=max(0, languages - 1)) if -1 in rest]
        return np.array(splits or [(1,)], float).T
    random = np.random.default_rng(0)
    draws = [random.choice((-1.0, 1.0), (languages, 8 * int(np.ceil(np.log2(languages))))) for _ in range(200)]
    return max(draws, key=lambda m: -(m @ m.T - np.eye(languages) * 1e9).max() - 1e6 * (abs(m.sum(0)) == languages).any())


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  #: bucket x bit: log odds of a trigram
    trust: np.ndarray  #: of each bit's classifier; sums to 1

    def decode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the best language's index, its probability, and its lead over the second."""
        grams, starts = _trigrams(texts)
        counts = np.diff(starts)
        answers = np.empty((len(texts), self.weights.shape[1]))
        for bit in range(answers.shape[1]):
            answers[:, bit] = np.add.reduceat(self.weights[:, bit][grams], starts[:-1]) / counts
        loss = np.log1p(np.exp(-4 * answers[:, None, :] * self.codes[None])) @ self.trust
        odds = np.exp(-8 * (loss - loss.min(1, keepdims=True)))
        odds /= odds.sum(1, keepdims=True)
        ranked = np.sort(odds, 1)
        lead = ranked[:, -1] - (ranked[:, -2] if odds.shape[1] > 1 else 0)
        return odds.argmax(1), ranked[:, -1], lead


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of the non-null values of ``lang_col``, from all rows and whole texts.

    Trigrams are counted per language in each task and summed; the driver gets
    one table of counts per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column(1).unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column(1), lang)).column(0)
                for texts in text_slices(own):
                    totals[lang] = totals.get(lang, 0) + np.bincount(_trigrams(texts)[0], minlength=BUCKETS)
        for lang, seen in totals.items():
            buckets = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(buckets)), pa.array(buckets), pa.array(seen[buckets])], ["lang", "bucket", "n"])

    texts = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counted = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).mapInArrow(count, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(table["lang"]))
    seen = np.full((len(languages), BUCKETS), SMOOTHING)
    np.add.at(seen, ([languages.index(x) for x in table["lang"]], table["bucket"]), table["n"])
    share = seen / seen.sum(1, keepdims=True)
    codes = codewords(len(languages))
    weights, trust = np.zeros((BUCKETS, codes.shape[1])), np.ones(codes.shape[1])
    for bit, code in enumerate(codes.T if len(languages) > 1 else []):
        one, zero = share[code > 0].mean(0), share[code < 0].mean(0)
        odds = np.log(one / zero)
        # Scaled so that a typical text of either side answers 1 or -1.
        trust[bit] = apart = ((one - zero) * odds).sum() / 2
        weights[:, bit] = odds / apart
    return LanguageModel(languages, codes, weights.astype(np.float32), trust / trust.sum())


def has_letters(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")


def identified_language(model: LanguageModel, text: Column) -> Column:
    """A struct of lang (``und`` for texts without a letter), score and ambiguous."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def identify(texts: pa.Array) -> pa.Array:
        best, score, lead = [np.zeros(0, int)], [np.zeros(0)], [np.zeros(0)]
        for part in text_slices(texts):
            for out, values in zip((best, score, lead), shared.value.decode(part)):
                out.append(values)
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(np.concatenate(best)))
        flags = pa.array(np.concatenate(lead) < AMBIGUOUS_MARGIN)
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score)), flags], ["lang", "score", "ambiguous"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return unknown
    return F.when(has_letters(text), identify(F.coalesce(text, F.lit("")))).otherwise(unknown)


def held_out(doc_id: Column) -> Column:
    """True for the fold of documents that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with columns held_out, lang_pred, score and ambiguous.

    The model learns from the rows that are not held out and have a text and a
    language; languages it never saw can't be predicted. Null texts, texts
    without a letter, and all texts when nothing was labelled get ``und`` with
    score 0. Repeated rows get equal answers.
    """
    model = fit_languages(docs.where(~held_out(F.col(id_col))), text_col, lang_col)
    found = docs.withColumn("__found", identified_language(model, F.col(text_col)))
    return found.withColumns(
        {
            "held_out": held_out(F.col(id_col)),
            "lang_pred": F.col("__found.lang"),
            "score": F.col("__found.score"),
            "ambiguous": F.col("__found.ambiguous"),
        }
    ).drop("__found")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
