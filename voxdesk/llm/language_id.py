"""Language of text by a linear-chain conditional random field over words.

Each word gets a probability for every language, from its spelling (itself,
its first and last letters, and every three bytes in a row) and from its
neighbours' languages.  Texts that switch between languages are thus labelled
word by word; a document takes the language with the largest share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from voxdesk.llm.chains import ChainField, Features, fit_field, fit_on_sample, hashed
from voxdesk.llm.words import Words, beginning_keys, ending_keys, inner_keys, portions, split_words

UNDETERMINED = "und"
# Texts to learn from: so many of each language, none longer than this.
TEXTS_PER_LANGUAGE, LONGEST = 1_200, 20_000


def spelling(words: Words) -> Features:
    return Features.joined([hashed(w.keys, ending_keys(w, 2), ending_keys(w, 3), beginning_keys(w, 2), beginning_keys(w, 3),
                                   more=inner_keys(w, 3)) for w in words.parts()])


def learn(sample: pd.DataFrame) -> tuple[list[str], ChainField]:
    """The languages by name, and the field that tells them apart."""
    names = sorted(sample["label"].unique())
    words = split_words(pa.array(sample["text"], pa.string()), at_marks=True)
    labels = np.repeat(np.searchsorted(names, sample["label"]) if names else np.zeros(0, int), words.counts)
    return names, fit_field(spelling(words), labels, words.bounds, max(1, len(names)))


def identify_languages(docs: DataFrame, learn_from: str, language: str = "lang", doc_id: str = "doc_id",
                       text: str = "text", per_word: bool = False, whole_rows: bool = False) -> DataFrame:
    """Predict the language of every whole text.

    Learns from the `language` of a bounded sample of the rows where
    `learn_from` holds (TEXTS_PER_LANGUAGE texts of each language).  Returns
    doc_id, learn_from, lang_pred and score: the mean probability of that
    language over the words.  With `per_word`, also word_langs, the likeliest
    language of each word (punctuation separates words; in scripts without
    spaces each character is one); with `whole_rows`, also document, the row itself.

    A text that is null or has no letter gets `und` and score 0, and so does
    every text where there is nothing to learn from.  Ties go to the language
    that comes first by name.  Repeated rows are judged each on its own; an
    empty table gives an empty result, and other columns are ignored."""
    rows = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"), F.col(learn_from).alias(learn_from),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letters"),
                       *([F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")] if whole_rows else []))
    names, field = fit_on_sample(docs.where(F.col(learn_from)).select(F.col(text).alias("text"), F.col(language).alias("label")),
                                 TEXTS_PER_LANGUAGE, LONGEST, learn)
    field = docs.sparkSession.sparkContext.broadcast(field)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = split_words(batch.column(0), at_marks=True)
            found = field.value.posteriors(spelling(words), words.bounds)
            texts = len(batch)
            shares = np.stack([np.bincount(words.owners, p, texts) for p in found.T], 1) / np.maximum(words.counts, 1)[:, None]
            best = shares.argmax(1)
            judged = np.asarray(batch.column(3)) & bool(names)
            columns = [batch.column(1), batch.column(2),
                       pa.array([names[b] if j else UNDETERMINED for b, j in zip(best, judged)], pa.string()),
                       pa.array(np.where(judged, shares.max(1).clip(0, 1), 0.0).astype(np.float64))]
            if per_word:
                each = pa.array([names[i] for i in found.argmax(1)] if names else [UNDETERMINED] * len(found), pa.string())
                columns.append(pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), each))
            yield pa.RecordBatch.from_arrays(columns + batch.columns[4:], names=names_out)

    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType), StructField(learn_from, BooleanType()),
                         StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    if per_word:
        schema.add("word_langs", ArrayType(StringType()))
    schema = StructType(schema.fields + rows.schema.fields[4:])
    names_out = schema.names
    return rows.mapInArrow(predict, schema)
