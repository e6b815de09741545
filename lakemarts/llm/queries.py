"""Predefined corpus jobs. Each takes a session and a directory of ``<table>.parquet`` inputs."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm import toxicity, warc
from lakemarts.llm.bpe_stream import with_round_trip
from lakemarts.llm.embeddings import with_cosine_components
from lakemarts.llm.jaccard import with_jaccard_components
from lakemarts.llm.packing import pack_by_retrieval
from lakemarts.llm.passages import remove_repeated_passages
from lakemarts.llm.token_counts import with_token_count
from lakemarts.llm.vocabulary import tokenizer_file
from lakemarts.session import create_scratch_dir

# Tokenizer files in the directory set by the TOKENIZER_DIR environment variable.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def sql_definition(job_name: str) -> str:
    """Return the equivalent DuckDB reference query for a job. It is not designed to scale."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    documents_df = read_table(spark, data_dir, "documents")
    pieces_df = pack_by_retrieval(
        documents_df, tokenizer_file(BYTE_TOKENIZER), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than 512 tokens."""
    documents_df = read_table(spark, data_dir, "documents")
    return with_token_count(documents_df, tokenizer_file(BYTE_TOKENIZER)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back and list the response and revisit records."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_warc(
        warc.build_page_records(read_table(spark, data_dir, "pages")), archive_dir
    )

    def read_records(
        record_type: str, extra_fields: str, size: Column, digest: Column
    ) -> DataFrame:
        schema = (
            f"record_type string, page_id long, refers_to_page_id long, {extra_fields}"
        )
        type_filter = F.col("record_type") == record_type
        return warc.read_warc(
            spark, archive_dir, schema, type_filter, partitionBytes=16 << 20
        ).select(
            "page_id",
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            F.col("refers_to_page_id").alias("refers_to"),
        )

    responses_df = read_records(
        "response", "payload binary", F.octet_length("payload"), F.sha2("payload", 256)
    )
    revisits_df = read_records(
        "revisit",
        "payload_digest string, http_headers map<string, string>",
        F.col("http_headers")["content-length"],
        F.substring_index("payload_digest", ":", -1),
    )
    return responses_df.unionByName(revisits_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with one fifth of the documents held out, then score all of them."""
    documents_df = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out)
    model = toxicity.train_toxicity_model(
        toxicity.labelled_examples(documents_df, train_labels_df)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.with_toxicity_score(documents_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    documents_df = read_table(spark, data_dir, "documents")
    ids_string = F.array_join(F.col("round_trip.ids").cast("array<string>"), " ")
    return with_round_trip(documents_df, tokenizer_file(WORD_TOKENIZER)).select(
        "doc_id",
        F.size("round_trip.ids").cast("long").alias("n_tokens"),
        F.sha2(ids_string, 256).alias("ids_sha256"),
        F.sha2("round_trip.decoded", 256).alias("decoded_sha256"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vectors within each label at cosine similarity >= 0.93."""
    components_df = with_cosine_components(read_table(spark, data_dir, "embeddings"))
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate text in an earlier document."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "removed_words", "removed_spans")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at Jaccard similarity >= 0.75 on 5-word shingles."""
    components_df = with_jaccard_components(read_table(spark, data_dir, "documents"))
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")
