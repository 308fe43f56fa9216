"""Language identification by compression.

Each language has a raw-content zstandard dictionary made of labelled texts. A text is compressed
once with every dictionary; the language whose dictionary makes it smallest wins, because its words
are in there to be referred to. If two languages come out nearly alike, the text is rejected.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from handloom.llm.tables import in_slices

UNDETERMINED = "und"
LEVEL = 6
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> bytes:
    """Lower-cased words of letters, each between spaces; empty if there is no letter."""
    plain = " " + _NOT_LETTERS.sub(" ", text.lower()).strip() + " "
    return plain.encode() if any(map(str.isalpha, plain)) else b""


@dataclass(frozen=True)
class LanguageModel:
    """A dictionary per language, the language with most labelled documents first."""

    dictionaries: dict[str, bytes]

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """Compressed bytes, a row for each text and a column for each language."""
        columns = []
        for content in self.dictionaries.values():
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)
            columns.append([len(packer.compress(t)) for t in texts])
        return np.array(columns, np.float64).reshape(len(columns), len(texts)).T


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    documents: int = 256, characters: int = 1000, dictionary_bytes: int = 32768) -> LanguageModel:
    """Make the dictionaries from a bounded sample: up to ``documents`` labelled rows per language.

    The rows with the smallest hashes of their ids are taken, ``characters`` from each, so the sample
    does not depend on row order. Rows without a text or language are left out.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col)).alias("draw"),
                           F.substring(F.col(text_col), 1, characters).alias("text")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    first = Window.partitionBy("lang").orderBy("draw", "text")
    sample = rows.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= documents).collect()
    texts: dict[str, list[bytes]] = {lang: [] for lang in sorted(counts, key=lambda x: (-counts[x], x))}
    for row in sorted(sample, key=lambda r: r["n"]):
        texts[row["lang"]].append(_letters(row["text"]))
    joined = {lang: b"".join(found)[:dictionary_bytes] for lang, found in texts.items()}
    return LanguageModel({lang: content for lang, content in joined.items() if len(content) >= 8})


def lead(sizes: np.ndarray) -> np.ndarray:
    """The share of each row's smallest size against the next, if every byte more halves a chance."""
    first = np.sort(sizes, axis=1)[:, :2]
    return 1 / np.exp2(first[:, :1] - first).sum(axis=1)


def language_of(text: Column, model: LanguageModel, min_score: float = 0.6) -> Column:
    """A struct of ``lang``, ``score`` and ``accepted`` for each text.

    The score compares the winner with the runner-up, whose chance every byte that it takes more
    halves: 1/2 for a tie, 2/3 for a lead of one byte, however many languages there are. ``accepted``
    is false below ``min_score``, by default for ties only. Ties go to the language with most labelled documents. NULL and texts without a letter are
    ``und`` with score 0, and rejected; so is every text if no language was learned.
    """
    names = np.array([*model.dictionaries, UNDETERMINED], dtype=object)

    def judge(texts: pa.Array) -> pa.Array:
        plain = [_letters(t or "") for t in texts.to_pylist()]
        best, score = np.full(len(plain), len(names) - 1), np.zeros(len(plain))
        told = np.flatnonzero([bool(t) for t in plain])
        if len(told) and len(names) > 1:
            sizes = model.sizes([plain[i] for i in told])
            best[told] = sizes.argmin(axis=1)
            score[told] = lead(sizes)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score),
                                           pa.array(score >= min_score)], names=["lang", "score", "accepted"])

    @F.arrow_udf("lang string, score double, accepted boolean")
    def classify(texts: pa.Array) -> pa.Array:
        return in_slices(judge, texts)
    return classify(text)
