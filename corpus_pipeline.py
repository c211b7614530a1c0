"""From crawled documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns the pieces of the documents
with their token ids and their places in the training sequences. Every stage's
result is written to the shared folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.llm import language_id, line_dedup, packing, simhash, source_mixing
from spendwise.llm.inputs import read_corpus_table, stored

#: Least share of a document's letters that its language must have.
MIN_LANGUAGE_SHARE = 0.5
#: Share of the tokens that the mix is made of. The rest gives room to reach the weights.
MIX_SHARE = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a clear language, which ``lang`` holds from here on.

    Texts without letters and texts that no language has half of are rejected.
    """
    found = language_id.identify_languages(docs, language_id.learn_model(docs))
    clear = (F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SHARE)
    return found.where(clear).select(
        *(F.col("lang_pred").alias("lang") if c == "lang" else F.col("row")[c].alias(c)
          for c in docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that at least three of them share."""
    changed = {"text": F.col("kept"), "n_chars": F.length("kept")}
    return line_dedup.indexed(docs).clean(docs).select(
        *(changed[c].cast(kind).alias(c) if c in changed else F.col("row")[c].alias(c)
          for c, kind in docs.dtypes))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen so that domains, languages and feeds come near their target weights."""
    return source_mixing.mix_sources(docs, source_mixing.corpus_levels(), MIX_SHARE).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of at most 2,048 token ids with their places in the training sequences."""
    return packing.packed_documents(docs, packing.word_tokenizer(), keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
