"""From raw documents to token ids, in stages that each read what the stage before them kept.

``run(spark, data_dir)`` applies ``STAGES`` to the ``documents`` table. Each stage is a function of
``(spark, docs, data_dir)``; its result is written as Parquet under ``spark.checkpoint.dir`` and read
again as the next one's ``docs``, so a lost executor never costs more than the stage at hand. All
stages but the last return the columns of ``docs``, and drop rows whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm.common import stored
from segmint.llm.contamination import find_contamination
from segmint.llm.exact_copies import mark_exact_copies
from segmint.llm.language import UNDETERMINED, identify_languages
from segmint.llm.pieces import encode_pieces, model_path
from segmint.llm.simhash import keep_one_of_near_duplicates
from segmint.sources import read_table

LETTER = r"\p{L}"


def keep(docs: DataFrame, needed: tuple[str, ...], operator: Callable[[DataFrame], DataFrame], told: Column | str | None = None) -> DataFrame:
    """Rows of ``docs`` that ``operator`` returns and for which ``told`` holds, unchanged. The operator sees columns
    that it does not need under other names, so none can clash with those that it adds."""
    names = {c: c if c in needed else f"_column_{i}" for i, c in enumerate(docs.columns)}
    found = operator(docs.withColumnsRenamed(names))
    return (found if told is None else found.where(told)).select(*[F.col(new).alias(old) for old, new in names.items()])


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without a letter. Where no
    document is labelled, no language has a name, and all texts with a letter stay. Repeated rows stay."""
    told = (F.col("lang_pred") != UNDETERMINED) | F.col("text").rlike(LETTER)
    return keep(docs, ("doc_id", "text", "lang"), identify_languages, told)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts that are equal but for white space keep the one with the smallest ``doc_id``. Null and empty
    texts are equal to each other; of repeated rows one stays."""
    return keep(docs, ("doc_id", "text"), mark_exact_copies, "kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest ``doc_id``. Texts without words are
    near duplicates of each other; of repeated rows one stays."""
    return keep(docs, ("doc_id", "text"), keep_one_of_near_duplicates)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. Null and empty texts hold none; repeated rows stay."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return keep(docs, ("doc_id", "text"), lambda rows: find_contamination(rows, benchmark), "n_hit = 0")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every remaining document; a null or empty text has none. Repeated rows stay."""
    return encode_pieces(docs.select("doc_id", "text"), model_path("piece_bpe_32k.model")).select("doc_id", "ids")


STAGES = [
    ("language identification", keep_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
