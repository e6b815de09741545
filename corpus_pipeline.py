"""Turn a raw corpus into training sequences: filter, deduplicate documents and passages, and pack.

Every stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve the input columns, regardless of their names, including nulls.
Every stage handles text of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm import toxicity
from lakemarts.llm.jaccard import drop_near_duplicates
from lakemarts.llm.packing import pack_by_retrieval
from lakemarts.llm.passages import remove_repeated_passages
from lakemarts.llm.queries import BYTE_TOKENIZER, END_OF_DOCUMENT, read_table
from lakemarts.llm.runtime import materialize
from lakemarts.llm.vocabulary import tokenizer_file


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any scoring 0.5 or higher.

    Rows with null or empty text or a null id are scored normally, and duplicate rows are kept or
    dropped together. Null labels are ignored; if there are no labels, all documents are kept.
    """
    examples = toxicity.labelled_examples(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.train_toxicity_model(examples))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    One row per group is kept even with duplicate rows, ties or null ids. Rows with null or empty
    text are always kept.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, and update ``n_chars``.

    A document is dropped only if all of its text is removed. Rows with null or empty text or a
    null id are unchanged, and rows with the same id are never deduplicated against each other.
    """
    nested = docs.select("doc_id", "text", F.struct("*").alias("row"))
    is_modified = F.col("removed_words") > 0
    updated = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated = updated.withField("n_chars", n_chars)
    deduped = remove_repeated_passages(nested).filter(
        ~is_modified | (F.col("text") != "")
    )
    return deduped.withColumn(
        "row", F.when(is_modified, updated).otherwise(F.col("row"))
    ).select("row.*")


def packed_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and those with a null id, into 2048-token sequences.

    Null or empty text yields only the end-of-document token. Only the id and text columns are read.
    """
    packed = pack_by_retrieval(docs, tokenizer_file(BYTE_TOKENIZER), END_OF_DOCUMENT)
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("ngram_jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result to shared Parquet files."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
