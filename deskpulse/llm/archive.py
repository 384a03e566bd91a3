"""A content-addressed web archive that deduplicates payloads and reconstructs WARC records with a join.

    <folder>/payloads/   Parquet: ``digest`` (SHA-256) and ``payload``, bucketed to avoid shuffling payloads in joins
    <folder>/buckets     the number of buckets
    <folder>/heads/      Parquet: each record's exact ``head`` and its payload's ``digest``; written last

Digests are checked on write to detect hash collisions, and on read to detect corrupted payloads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import folders
from deskpulse.functions.ids import stable_uuid
from deskpulse.llm.corpus import null_to_empty, shuffle_cleanup, written
from deskpulse.llm.warc import header_field
from deskpulse.operators.joins import lookup_join
from deskpulse.operators.skew import hot_keys
from deskpulse.workspace import scratch_scope

# Below this payload size, a revisit record's extra header fields cancel out most of the space it saves.
MIN_REVISIT_BYTES = 1_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_records(records: DataFrame, folder: str) -> None:
    """Write WARC ``records``, including duplicates, to a new archive in ``folder``. Null payloads count as empty."""
    payload = F.coalesce("payload", F.lit(b""))
    _store_payloads(records.select(payload.alias("payload")), folder)
    written(
        records.select("head", _address(payload).alias("digest")), f"{folder}/heads"
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per page to a new archive in ``folder``, with ``html`` as the payload (empty if null).

    When pages share a payload of at least ``min_revisit_bytes``, the one with the largest ``page_id`` (nulls sort
    lowest) becomes the response record and the rest become revisit records. Rows are deduplicated on ``page_id``,
    ``url`` and ``html``. Whitespace in a URL is percent-encoded, and a missing URL defaults to ``urn:page:<page_id>``.
    """
    pages = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    _store_payloads(pages.select("payload"), folder)
    with scratch_scope(pages.sparkSession):
        page_metadata = written(_extract_page_metadata(pages))
        responses = (
            page_metadata.filter(F.col("size") >= max(min_revisit_bytes, 1))
            .groupBy("digest")
            .agg(F.max(_page_struct()).alias("response"), F.count("*").alias("pages"))
            .filter("pages > 1")
        )
        records = lookup_join(page_metadata, responses, ["digest"], spread_by="page_id")
        records = records.withColumn(
            "response", F.nullif(F.col("response"), _page_struct())
        )
        stored_digest = F.when(F.isnull("response"), F.col("digest")).alias("digest")
        written(
            records.select(
                _head(captured_at).cast("binary").alias("head"), stored_digest
            ),
            f"{folder}/heads",
        )


def restore_records(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the archived records byte for byte. Evaluation fails if a payload is missing or corrupted."""
    heads = spark.read.parquet(f"{folder}/heads")
    payloads = _read_payloads(spark, folder)
    hot_key_hashes = list(hot_keys(heads, ["digest"]))
    is_hot_key = F.xxhash64("digest").isin(hot_key_hashes)
    joined = heads.filter(~is_hot_key).join(payloads, "digest", "left")
    if hot_key_hashes:
        joined = joined.unionByName(
            lookup_join(
                heads.filter(is_hot_key),
                payloads.filter(is_hot_key),
                ["digest"],
                "head",
            )
        )
    payload = F.coalesce("payload", F.lit(b""))
    integrity_error = F.raise_error(
        F.concat(F.lit("The archive has lost the payload "), F.hex("digest"))
    )
    verified_payload = F.when(
        _address(payload).eqNullSafe(F.col("digest")), payload
    ).otherwise(integrity_error)
    return joined.select("head", verified_payload.alias("payload"))


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index with one row per WARC record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Size and SHA-1 are computed from the payload bytes; revisit records use the payload of the referenced response.
    """
    entries = written(
        records.select(
            header_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("response_id"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = entries.filter(~is_revisit).selectExpr(
        "record_id AS response_id", "page_id AS refers_to", *payload_cols
    )
    revisits = lookup_join(
        entries.filter(is_revisit).drop(*payload_cols),
        responses,
        ["response_id"],
        spread_by="record_id",
    )
    page_index = entries.filter(~is_revisit).unionByName(
        revisits, allowMissingColumns=True
    )
    return page_index.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _address(payload: Column) -> Column:
    """Return the SHA-256 digest used as the storage key, or null for an empty payload, which is not stored."""
    return F.when(F.octet_length(payload) > 0, F.unhex(F.sha2(payload, 256)))


def _store_payloads(payloads: DataFrame, folder: str) -> None:
    spark = payloads.sparkSession
    collision_error = F.raise_error(
        F.concat(F.lit("Different payloads have the digest "), F.hex("digest"))
    )
    deduplicated = (
        payloads.filter(F.octet_length("payload") > 0)
        .withColumn("digest", _address(F.col("payload")))
        .groupBy("digest")
        .agg(F.collect_set("payload").alias("different"))
        .select(
            "digest",
            F.when(F.size("different") == 1, F.get("different", 0))
            .otherwise(collision_error)
            .alias("payload"),
        )
    )
    # Use one bucket per shuffle partition so that each bucket is written by a single task.
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with _temporary_table_name(spark) as name, shuffle_cleanup(spark):
        location = folders.qualify_path(spark, f"{folder}/payloads")
        deduplicated.write.bucketBy(num_buckets, "digest").saveAsTable(
            name, "parquet", path=location, compression="zstd"
        )
    folders.write_text(spark, f"{folder}/buckets", str(num_buckets))


def _read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    bucket_spec = f"CLUSTERED BY (digest) INTO {int(folders.read_text(spark, f'{folder}/buckets'))} BUCKETS"
    with _temporary_table_name(spark) as name:
        ddl = f"CREATE TABLE {name} (digest binary, payload binary) USING parquet {bucket_spec} LOCATION :location"
        spark.sql(ddl, {"location": folders.qualify_path(spark, f"{folder}/payloads")})
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, leaving its data files in place.

    The table is needed because Spark reads bucketing metadata only from the catalog.
    """
    name = f"payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _extract_page_metadata(pages: DataFrame) -> DataFrame:
    uri = F.coalesce(
        F.nullif(F.col("url"), F.lit("")),
        F.concat_ws(":", F.lit("urn:page"), "page_id"),
    )
    for char in " \t\r\n":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return pages.select(
        "page_id",
        uri.alias("uri"),
        F.octet_length("payload").alias("size"),
        F.sha1("payload").alias("sha1"),
        _address(F.col("payload")).alias("digest"),
    ).distinct()


def _page_struct() -> Column:
    return F.struct("page_id", "uri")


def _record_id(page: Column) -> Column:
    record_key = F.concat_ws(" ", page.page_id, page.uri, F.hex("digest"))
    return F.concat(
        F.lit("<urn:uuid:"), stable_uuid("warc-record", record_key), F.lit(">")
    )


def _head(captured_at: str) -> Column:
    """Build the WARC and HTTP headers for a page. Rows with a non-null ``response`` become revisit records."""
    response = F.col("response")
    is_revisit = F.isnotnull("response")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(_page_struct()),
        "WARC-Date": captured_at,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(response)),
        "WARC-Refers-To-Target-URI": response.uri,
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_format_header("WARC/1.1", warc_fields), http_header)


def _format_header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))
