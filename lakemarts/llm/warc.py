"""Read and write WARC web archives, with payload deduplication for archived pages."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.folders import Location
from lakemarts.llm.runtime import prepare_workers, materialize
from lakemarts.llm.warc_source import SCHEMA, WarcDataSource
from lakemarts.operators.joins import broadcast_if_small

MIN_REVISIT_BYTES = 100

# The standard WARC profile for revisit records with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read records from a WARC file or all archives under a directory; see :mod:`.warc_source`.

    Predicates on header columns in ``where`` are pushed down and evaluated before a record's block
    is read. Spark does not push column pruning to Python data sources, so omit the block columns
    from ``schema`` to read headers only. Missing headers are null, an empty directory gives no
    rows, and a corrupt file raises an error that names the file.
    """
    _register_data_source(spark)
    uri = Location(spark, path).full_uri()
    records = spark.read.load(uri, WarcDataSource.name(), schema, **options).filter(
        where
    )
    # Spark 4.1 reuses one query's pushed filters for all queries on the same Python data source,
    # which would drop rows. observe() is a pushdown barrier, so Spark applies later filters itself.
    return records.observe(
        f"warc-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("records")
    )


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append one record per row under ``path``: ``block`` as content, other columns as headers."""
    spark = records.sparkSession
    _register_data_source(spark)
    records.write.save(
        Location(spark, path).full_uri(), WarcDataSource.name(), "append", **options
    )


def build_page_records(
    pages: DataFrame,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build a record for :func:`write_warc` from each row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    becomes a response record, and the others become revisit records that reference it and contain
    only the HTTP headers. Null html is treated as an empty payload, and payloads are never
    truncated. A null id or URL omits the corresponding header. Duplicate rows each get a record;
    rows that tie for the smallest id or have a null id are all responses. Extra columns are
    ignored, and empty input gives empty output.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "record_id", _uuid_urn(F.to_json(F.struct("page_id", "url", "digest")))
        )
    )
    ids = F.struct(
        F.col("page_id").alias("first_page"), F.col("record_id").alias("first_record")
    )
    originals = materialize(
        hashed_pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.when(F.col("page_id").isNotNull(), ids)).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .select("digest", "first.*")
    )
    is_revisit = F.col("page_id") > F.col("first_page")
    http_headers = F.format_string(_HTTP_HEAD, F.octet_length("payload")).cast("binary")
    return hashed_pages.join(broadcast_if_small(originals), "digest", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(fetched_at or datetime.now(UTC).replace(microsecond=0)).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.when(is_revisit, F.col("first_record")).alias("refers_to"),
        "page_id",
        F.when(is_revisit, F.col("first_page")).alias("refers_to_page_id"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.when(is_revisit, http_headers)
        .otherwise(F.concat(http_headers, "payload"))
        .alias("block"),
    )


def _register_data_source(spark: SparkSession) -> None:
    prepare_workers(spark)
    spark.dataSource.register(WarcDataSource)


def _uuid_urn(name: Column) -> Column:
    """Build a deterministic, name-based UUID URN so task retries produce the same record ids."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
