"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), works on all that the one before kept and
returns a DataFrame. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barvault.llm.mixing import taken, word_count
from barvault.llm.near_duplicates import without_near_duplicates
from barvault.llm.packing import packed, token_pieces
from barvault.llm.pii import redacted
from barvault.llm.storage import saved, table
from barvault.llm.tokens import vocabulary_folder
from barvault.llm.toxicity import fit_labelled, score, with_evidence


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models, fitted on the labelled ones, don't reject. Null texts stay."""
    model, evidence = fit_labelled(spark, docs, folder), "_evidence"
    while evidence in docs.columns:
        evidence += "_"
    return with_evidence(docs, model, into=evidence).filter(score(model, evidence) < 0.5).drop(evidence)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind and ``n_chars`` brought up to date."""
    masked = redacted(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), F.col("n_chars")))
    return masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, none to three times, in mixed order."""
    return taken(docs, word_count("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token pieces of all documents and their places in training sequences."""
    return packed(token_pieces(docs, vocabulary_folder()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``; each stage's result is written before the next one reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
