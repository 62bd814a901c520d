"""Landed capture files to RAW: read, validate, deduplicate, log.

A landed file is one row with its path, arrival time, run id, capture time,
source and body. Everything here is a row-wise transformation or a hash
aggregate on the run id, so thousands of files are handled in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surtidor.functions.payload import clean_document, document_list_size, strip_bom
from surtidor.schemas import LIST_KEY

RAW_COLUMNS = ["ingestion_id", "ingestion_ts", "record_count", "payload", "source_url"]


def capture_time():
    """Capture time of a landed file: its capture timestamp, else its arrival."""
    return F.coalesce(F.col("captured_at"), F.col("landed_at"))


def read_captures(landed: DataFrame) -> DataFrame:
    """RAW-shaped rows, one per landed file, before any validation.

    The payload is the body with one leading byte-order mark removed and is
    otherwise untouched. Columns: path, ingestion_id, ingestion_ts, payload,
    source_url, and landed_at for ordering copies of one capture.
    """
    return landed.select(
        "path",
        F.col("run_id").alias("ingestion_id"),
        capture_time().alias("ingestion_ts"),
        strip_bom("body").alias("payload"),
        "source_url",
        "landed_at",
    )


def validate_captures(landed: DataFrame, list_key: str = LIST_KEY) -> DataFrame:
    """Accept or reject every landed file, with its station count or reason.

    The document is the body without one leading byte-order mark and outer
    white space. Reasons: 'no_id' (no run id), 'bad_json' (not one JSON
    object; duplicate keys included), 'no_list' (the list key is missing or
    not an array). Columns: path, run_id, accepted, record_count, reason,
    plus landed_at, ingestion_ts, source_url and document for the next steps.
    """
    doc = clean_document("body")
    staged = landed.withColumn("document", doc)
    _, size, doc_reason = document_list_size("document", list_key)
    reason = F.when(F.col("run_id").isNull(), F.lit("no_id")).otherwise(doc_reason)
    return staged.select(
        "path",
        "run_id",
        reason.isNull().alias("accepted"),
        F.when(reason.isNull(), size).alias("record_count"),
        reason.alias("reason"),
        "landed_at",
        capture_time().alias("ingestion_ts"),
        "source_url",
        "document",
        "body",
    )


def first_per_id(files: DataFrame, id_col: str = "run_id") -> DataFrame:
    """Keep the earliest file per id by (landed_at, path).

    A ``min`` over a struct is a sorted aggregate with a partial step, so a
    capture landed many times is reduced inside each task before the shuffle.
    """
    rest = [c for c in files.columns if c not in (id_col, "landed_at", "path")]
    first = F.min(F.struct("landed_at", "path", *rest)).alias("_first")
    return files.groupBy(id_col).agg(first).select(id_col, "_first.*")


def first_files(accepted: DataFrame) -> DataFrame:
    """The earliest accepted file of every run id: ingestion_id, landed_at, path. Documents are not read."""
    return first_per_id(accepted.select(F.col("run_id").alias("ingestion_id"), "landed_at", "path"), "ingestion_id")


def captures_of(accepted: DataFrame, files: DataFrame) -> DataFrame:
    """The RAW columns of the given files (see :func:`first_files`), with landed_at and path.

    Only these files' documents are moved, when ``files`` is a written table small enough to broadcast.
    """
    rows = accepted.select(
        F.col("run_id").alias("ingestion_id"), "ingestion_ts", "record_count", F.col("document").alias("payload"), "source_url", "landed_at", "path"
    )
    chosen = rows.join(files.select("ingestion_id", "path"), ["ingestion_id", "path"], "left_semi")
    return first_per_id(chosen, "ingestion_id").select(*RAW_COLUMNS, "landed_at", "path")


def append_captures(raw: DataFrame, incoming: DataFrame) -> DataFrame:
    """Captures of ``incoming`` whose id RAW does not hold, earliest per id.

    ``incoming`` has the RAW columns plus landed_at and path; rows without an
    id are ignored. Returns the rows to append.
    """
    cand = incoming.filter(F.col("ingestion_id").isNotNull())
    first = first_per_id(cand, "ingestion_id")
    return first.join(raw.select("ingestion_id"), "ingestion_id", "left_anti").select(*RAW_COLUMNS)


def ingestion_log(validated: DataFrame, raw: DataFrame) -> DataFrame:
    """One outcome per landed file: SUCCESS, DUPLICATE or ERROR.

    DUPLICATE marks an accepted file whose id RAW already holds or that an
    earlier accepted file (by landed_at, path) carries. Columns: path,
    ingestion_ts, status, record_count, error_message.
    """
    accepted = validated.filter("accepted")
    first = first_per_id(accepted.select("run_id", "landed_at", "path")).select("run_id", F.col("path").alias("_first_path"))
    known = raw.select(F.col("ingestion_id").alias("run_id")).distinct().withColumn("_known", F.lit(True))
    marked = validated.join(first, "run_id", "left").join(known, "run_id", "left")
    status = (
        F.when(~F.col("accepted"), F.lit("ERROR"))
        .when(F.coalesce(F.col("_known"), F.lit(False)) | (F.col("path") != F.col("_first_path")), F.lit("DUPLICATE"))
        .otherwise(F.lit("SUCCESS"))
    )
    message = F.when(~F.col("accepted"), F.concat(F.lit("rejected: "), F.col("reason")))
    return marked.select("path", "ingestion_ts", status.alias("status"), "record_count", message.alias("error_message"))


def unseen_valid_files(validated: DataFrame, raw: DataFrame) -> DataFrame:
    """Accepted files whose run id RAW does not hold (every such file, not one per id)."""
    return validated.filter("accepted").join(
        raw.select(F.col("ingestion_id").alias("run_id")), "run_id", "left_anti"
    )
