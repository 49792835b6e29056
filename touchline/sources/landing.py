"""Landing zone for raw API responses, with one directory per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.times import from_epoch_micros
from touchline.operators.keyed import union_all
from touchline.sources.feeds import FEEDS, RESPONSE_SCHEMA, Feed
from touchline.sources.files import Folder

_TIMESTAMP_WRITE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

# A body may be malformed, but we write the enclosing JSON line ourselves, so fail fast if that is corrupt.
JSON_LINES_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS]['Z']",
}
_REQUIRED_COLUMNS = ("payload_id", "competition_code", "fetched_at")


def land_responses(responses: DataFrame, landing: str) -> None:
    """Append ``responses`` to ``landing`` as JSON Lines, partitioned by ``entity``.

    Each line stores the body as a string alongside its payload ID. This lets many documents share a file
    without a truncated or multi-line body corrupting adjacent records.
    """
    responses.write.mode("append").partitionBy("entity").option(
        "timestampNTZFormat", _TIMESTAMP_WRITE_FORMAT
    ).json(landing)


def read_landed_responses(spark: SparkSession, landing: str) -> DataFrame:
    """Read the responses written by :func:`land_responses`. Filtering on ``entity`` prunes partitions."""
    return require_poll_metadata(
        spark.read.schema(RESPONSE_SCHEMA).options(**JSON_LINES_OPTIONS).json(landing)
    )


def require_poll_metadata(responses: DataFrame) -> DataFrame:
    """Add checks that fail the query if a response lacks the poll metadata needed to order it."""
    return responses.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"A landed response has no {name}."))
            for name in _REQUIRED_COLUMNS
        }
    )


def read_document_files(spark: SparkSession, landing: str) -> DataFrame:
    """Read raw documents, one per file under ``matches``, ``standings`` and ``scorers``, as responses.

    The fetch time is the file's modification time, and the payload ID is a hash of its path and that time.
    The requested competition code is unknown and left empty.
    """
    available_feeds = [
        feed for feed in FEEDS if Folder(spark, f"{landing}/{feed.entity}").exists()
    ]
    if not available_feeds:
        raise FileNotFoundError(f"{landing} has no folder named after a feed.")
    return union_all(
        [
            _read_documents(spark, f"{landing}/{feed.entity}", feed)
            for feed in available_feeds
        ]
    )


def _read_documents(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    mtime_micros = F.unix_micros("_metadata.file_modification_time")
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path", mtime_micros).alias("payload_id"),
        F.lit(feed.entity).alias("entity"),
        F.lit("").alias("competition_code"),
        from_epoch_micros(mtime_micros).alias("fetched_at"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("body"),
    )
