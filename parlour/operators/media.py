"""Image files: upload rules over a file listing, and files freed by changes.

Files are described by a listing (seq, original_name, mime_type,
size_bytes), for example from ``spark.read.format('binaryFile')`` with only
path and length selected; contents are never read. The type is the
declared MIME type, not sniffed from the bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlour.functions.plan import small
from parlour.functions.text import blank, empty_to_null
from parlour.operators.intake import first_failure, only_accepted

# Accepted declared types: catalog images, and memorial photos (no GIF).
CATALOG_TYPES = ["image/jpeg", "image/jpg", "image/png", "image/webp", "image/gif"]
MEMORIAL_TYPES = ["image/jpeg", "image/jpg", "image/png", "image/webp"]
MAX_UPLOAD_BYTES = 5 * 1024 * 1024

URL_PREFIX = {"catalog": "/uploads/caskets/", "memorial": "/uploads/memorials/"}
NAME_PREFIX = {"catalog": "casket_", "memorial": "mem_"}


def extension(name: F.Column) -> F.Column:
    """Lower-cased extension of a file name with its dot ('.jpg' if none).

    The extension is the text from the last dot of the base name; a name
    whose only dot is its first character has none.
    """
    base = F.regexp_extract(name, r"([^/\\]*)$", 1)
    ext = F.regexp_extract(base, r"^.+(\.[^.]*)$", 1)
    return F.when(F.coalesce(ext, F.lit("")) == "", F.lit(".jpg")).otherwise(F.lower(ext))


def media_manifest(files: DataFrame, kind: str = "catalog") -> DataFrame:
    """Accept or refuse uploads; accepted files get a stored name and URL.
    Other columns of ``files`` are kept.

    The stored name is derived from the upload's key (seq), so re-running
    the job names a file the same way.
    """
    allowed = CATALOG_TYPES if kind == "catalog" else MEMORIAL_TYPES
    rules = [
        (F.coalesce(~F.col("mime_type").isin(*allowed), F.lit(True)), "bad_type"),
        (F.coalesce(F.col("size_bytes") > MAX_UPLOAD_BYTES, F.lit(True)), "too_large"),
    ]
    judged = files.withColumn("reject_reason", first_failure(rules))
    stored = F.concat(F.lit(NAME_PREFIX[kind]), F.col("seq").cast("string"),
                      extension(F.col("original_name")))
    ok = F.col("reject_reason").isNull()
    return judged.select(
        *files.columns, "reject_reason",
        F.when(ok, stored).alias("stored_name"),
        F.when(ok, F.concat(F.lit(URL_PREFIX[kind]), stored)).alias("url"))


def released_media(deleted_caskets: DataFrame | None = None,
                   replaced_images: DataFrame | None = None,
                   deleted_photos: DataFrame | None = None,
                   deleted_tributes: DataFrame | None = None) -> DataFrame:
    """Image URLs freed by a change set, one row per freed reference.

    ``deleted_caskets`` (id, image_url): deleted items; ``replaced_images``
    (id, image_url): items whose image was replaced or cleared (the old
    URL); ``deleted_photos`` (id, photo_url) and ``deleted_tributes`` (id,
    photo_url): photos and tribute photos of deleted memorials or photos.
    Empty URLs free nothing. Nothing is deleted here.
    """
    parts = []
    for frame, column, table in ((deleted_caskets, "image_url", "caskets"),
                                 (replaced_images, "image_url", "caskets"),
                                 (deleted_photos, "photo_url", "memorial_photos"),
                                 (deleted_tributes, "photo_url", "memorial_tributes")):
        if frame is None:
            continue
        parts.append(frame.filter(F.col(column).isNotNull() & (F.col(column) != "")).select(
            F.col(column).alias("url"), F.lit(table).alias("source_table"),
            F.col("id").alias("source_id")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def photo_intake(uploads: DataFrame, memorials: DataFrame) -> DataFrame:
    """Memorial photo uploads (seq, memorial_id, original_name, mime_type,
    size_bytes, caption, uploader_name): the file must pass the upload rules
    and the memorial must exist. Uploader defaults to 'Anonymous'; a blank
    caption is null."""
    files = media_manifest(uploads, kind="memorial") \
        .withColumnRenamed("reject_reason", "_file_reason")
    pages = memorials.select(F.col("id").alias("memorial_id"), F.lit(True).alias("_exists"))
    rows = files.join(small(pages), "memorial_id", "left")
    reason = F.coalesce(F.col("_file_reason"),
                        F.when(F.col("_exists").isNull(), F.lit("unknown_memorial")))
    judged = rows.withColumn("reject_reason", reason)
    return judged.select(
        "seq", "reject_reason",
        only_accepted(F.col("memorial_id")).alias("memorial_id"),
        only_accepted(F.col("url")).alias("photo_url"),
        only_accepted(empty_to_null(F.col("caption"))).alias("caption"),
        only_accepted(F.when(blank("uploader_name"), F.lit("Anonymous"))
                      .otherwise(F.col("uploader_name"))).alias("uploaded_by"),
    )
