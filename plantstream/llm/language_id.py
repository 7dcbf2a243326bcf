"""Language identification by words first, character n-grams second.

A word seen in training counts by its log frequency in each language.  An
unseen word backs off to its character n-grams: the longest length of which
any n-gram is known scores it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import free_name, quoted, read_table

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
# The classifier is fitted on about this many labelled texts of each language, drawn by a hash.
TRAINING_DOCUMENTS = 5_000
# Entries of the model: words and n-grams, of which each language has an equal share, but LEAST_EACH at least.
MODEL_WORDS, MODEL_GRAMS, LEAST_EACH = 200_000, 200_000, 5_000
# Hashes are compared with shares in steps of this size.
FINE = 1 << 40
GRAM_LENGTHS = (4, 3, 2, 1)
# Words a prediction task remembers the scores of.
REMEMBERED = 400_000


def grams(word: str, n: int) -> list[str]:
    padded = f"^{word}$" if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies by language of words and of n-grams, one matrix row each."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def backoff(self, word: str) -> np.ndarray:
        for n in GRAM_LENGTHS:
            known = [self.grams[g] for g in grams(word, n) if g in self.grams]
            if known:
                return self.gram_scores[known].mean(axis=0)
        return np.zeros(len(self.languages), dtype=np.float32)

    def predict(self, texts: Iterator[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language and its probability, for each text."""
        rows, table, used = dict(self.words), self.word_scores, len(self.words)
        for text in texts:
            words = LETTERS.findall(text.lower()) if text else []
            if not words or not self.languages:
                yield UNKNOWN, 0.0
                continue
            found = list(map(rows.get, words))
            if None in found:
                if used > len(self.words) + REMEMBERED:
                    rows, used = dict(self.words), len(self.words)
                    found = list(map(rows.get, words))
                for i, row in enumerate(found):
                    if row is None:
                        row = rows.get(words[i])
                        if row is None:
                            if used == len(table):
                                table = np.concatenate([table, np.zeros((max(1024, used // 4), table.shape[1]), np.float32)])
                            table[used] = self.backoff(words[i])
                            row = rows[words[i]] = used
                            used += 1
                        found[i] = row
            total = table[found].sum(axis=0, dtype=np.float64)
            chance = np.exp(total - total.max())
            best = int(chance.argmax())
            yield self.languages[best], float(chance[best] / chance.sum())


def _log_frequencies(counts: pd.DataFrame, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    table = counts.pivot_table(index="item", columns="lang", values="n", aggfunc="sum", fill_value=0)
    table = table.reindex(columns=languages, fill_value=0)
    seen = table.to_numpy(dtype=np.float64)
    totals = np.maximum(seen.sum(axis=0), 1)
    # Unseen items weigh the same in all languages, however few texts one has.
    return {w: i for i, w in enumerate(table.index)}, np.log(seen / totals + 0.5 / totals.max(initial=1)).astype(np.float32)


def _drawn(item: Column, share: Column) -> Column:
    return F.pmod(F.xxhash64(item), F.lit(FINE)) < share * FINE


def _most_frequent(counts: DataFrame, each: int) -> pd.DataFrame:
    """About ``each`` items of every language, those it has most often; a hash draws among the least frequent of them."""
    before = Window.partitionBy("lang").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (counts.groupBy("lang", "n").agg(F.count("*").alias("items"))
              .withColumn("share", (each - F.coalesce(F.sum("items").over(before), F.lit(0))) / F.col("items"))
              .where("share > 0").select("lang", "n", "share"))
    return (counts.join(F.broadcast(levels), ["lang", "n"]).where(_drawn(F.col("item"), F.col("share")))
            .select("lang", "item", "n").toArrow().to_pandas())


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
          documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit a model on rows whose text and language are not null.

    Every language with a labelled text that has letters is learned.  Beyond
    ``documents`` different texts of a language, a share of them that is drawn
    by a hash is used; repeated texts count once.  The model's size is bounded
    by ``MODEL_WORDS`` and ``MODEL_GRAMS``, the items most frequent in each
    language.
    """
    rows = docs.select(quoted(text_col).alias("text"), quoted(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    # The margin makes up for the error of the count, so that languages with fewer texts are used whole.
    shares = rows.groupBy("lang").agg((1.2 * documents / F.approx_count_distinct(F.xxhash64("text"))).alias("share"))
    rows = rows.join(F.broadcast(shares), "lang").where(_drawn(F.col("text"), F.col("share"))).select("text", "lang").distinct()

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for lang, texts in part.groupby("lang")["text"]:
                seen: Counter[str] = Counter()
                for text in texts:
                    seen.update(LETTERS.findall(text.lower()))
                yield pd.DataFrame({"lang": lang, "item": list(seen), "n": list(seen.values())})

    def split(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            seen: Counter[tuple[str, str]] = Counter()
            for lang, word, n in zip(part["lang"], part["item"], part["n"]):
                for length in GRAM_LENGTHS:
                    for gram in grams(word, length):
                        seen[lang, gram] += n
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["lang", "item", "n"])

    kind = "lang string, item string, n long"
    total = lambda df: df.groupBy("lang", "item").agg(F.sum("n").alias("n"))
    words = total(rows.mapInPandas(count, kind)).persist()
    languages = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    each = lambda size: max(LEAST_EACH, size // max(1, len(languages)))
    pieces = total(words.mapInPandas(split, kind)).persist()
    # One table after the other, so that the driver never holds both as rows.
    known = _log_frequencies(_most_frequent(words, each(MODEL_WORDS)), languages)
    parts = _log_frequencies(_most_frequent(pieces, each(MODEL_GRAMS)), languages)
    words.unpersist()
    pieces.unpersist()
    return LanguageModel(languages, *known, *parts)


def predicted(model: LanguageModel, text: Column) -> Column:
    """A struct (lang, score) for each text; ``und`` and 0 where there is no letter or no text."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(shared.value.predict(batch), columns=["lang", "score"])

    return predict(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, min_score: float = 0.4,
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language the model can tell, columns unchanged.

    Rows without any letter, and rows for which no language reaches
    ``min_score``, go.  Repeated rows are judged alike, each for itself.
    """
    found = free_name(docs, "language")
    return (docs.withColumn(found, predicted(model, quoted(text_col)))
            .where((quoted(found)["lang"] != UNKNOWN) & (quoted(found)["score"] >= min_score))
            .select(*[quoted(c) for c in docs.columns]))


def keep_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a letter."""
    return docs.where(quoted(text_col).rlike(r"\p{L}"))


def held_out(doc_id: Column) -> Column:
    """True for the third of the ids that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of the documents not held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
