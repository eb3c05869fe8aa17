"""Deliveries: parsing, validation, receipts, and the three stores.

A delivery is one landed line, named by (entity, source, seq); a line read
twice is the same delivery. Each delivery is parsed once, stamped with its
arrival time, and judged by each store:

- the table accepts an object whose kept fields convert to the column types;
- the archive accepts an object whose id field is a string, number or boolean;
- the document table accepts any object.

A receipt says 200 when any store accepted the delivery, 500 otherwise, with
the id each accepting store returned; every rejection is a dead letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptally.entities import SPECS, by_entity, helper_columns, with_field_columns
from snaptally.functions.payload import field, json_type, payload_fields, stamped_payload
from snaptally.functions.time import local_day, processing_day, truncate_ms
from snaptally.schemas import DELIVERY_KEY
from snaptally.sinks import stores
from snaptally.sources.tables import read_intake, read_resources, read_users

STORE_ERROR = "Unable to store data."


def distinct_deliveries(intake: DataFrame) -> DataFrame:
    """One row per (entity, source, seq); lines read twice are identical."""
    return intake.dropDuplicates(DELIVERY_KEY)


def document_id(entity="entity", source="source", seq="seq"):
    """Generated document id: a hash of the delivery's name, so it is unique per
    delivery and the same when the delivery is replayed or the job rerun."""
    return F.sha2(F.concat_ws(":", F.col(entity), F.col(source), F.col(seq).cast("string")), 256)


def validate(deliveries: DataFrame) -> DataFrame:
    """Adds the parsed fields and each store's verdict to every delivery.

    Columns added: fields (map<string,variant>), stamp, is_object, stamped
    (the stamped payload as JSON text), record_id, table_ok, archive_ok,
    document_ok, rejected_fields, and per-field helper columns.
    """
    entity = F.col("entity")
    parsed = (
        deliveries.withColumn("fields", payload_fields("payload"))
        .withColumn("stamp", truncate_ms("createdAt"))
        .withColumn("is_object", F.col("fields").isNotNull())
    )
    typed = with_field_columns(parsed)
    record_id = by_entity(entity, lambda spec: spec.record_id())
    m = F.col("fields")
    return typed.select(
        "*",
        F.when(m.isNotNull(), stamped_payload(m, F.col("stamp"))).alias("stamped"),
        F.when(m.isNotNull(), record_id).alias("record_id"),
        F.coalesce(by_entity(entity, lambda spec: spec.table_ok()), F.lit(False)).alias("table_ok"),
        (m.isNotNull() & record_id.isNotNull()).alias("archive_ok"),
        m.isNotNull().alias("document_ok"),
        by_entity(entity, lambda spec: spec.rejected_fields()).alias("rejected_fields"),
    )


def slim(validated: DataFrame) -> DataFrame:
    """The validated deliveries without the parsed map and per-field helpers:
    what the stores, receipts and dead letters read. This is the form worth
    caching, as variant columns make cached batches very large."""
    return validated.drop("fields", *helper_columns())


def receipts(
    validated: DataFrame, table_written=True, archive_written=True, document_written=True, extra: tuple = ()
) -> DataFrame:
    """One receipt per delivery. ``*_written`` say whether the store's write job
    succeeded; a record counts as stored only if it passed and was written.
    ``extra`` columns follow."""
    table = F.col("table_ok") & F.lit(table_written)
    archive = F.col("archive_ok") & F.lit(archive_written)
    document = F.col("document_ok") & F.lit(document_written)
    status = F.when(table | archive | document, 200).otherwise(500)
    return validated.select(
        "entity",
        "source",
        "seq",
        status.cast("int").alias("status"),
        (status == 200).alias("ok"),
        F.when(table, F.col("record_id")).alias("id"),
        F.when(archive, F.col("record_id")).alias("resp"),
        F.when(document, document_id()).alias("externalId"),
        F.when(status == 500, F.lit(STORE_ERROR)).alias("error"),
        *extra,
    )


def dead_letter_rows(validated: DataFrame, table_error=None, archive_error=None, document_error=None) -> DataFrame:
    """One row per (delivery, store) that rejected it or whose write failed."""
    not_object = F.lit("payload is not a JSON object")

    def reason(ok_col: str, own: F.Column, write_error):
        text = F.when(~F.col("is_object"), not_object).when(~F.col(ok_col), own)
        if write_error is not None:
            text = F.coalesce(text, F.lit(f"write failed: {write_error}"))
        return text

    table_reason = F.concat(
        F.lit("fields of the wrong type: "), F.array_join(F.col("rejected_fields"), ", ")
    )
    archive_reason = F.lit("missing, null or non-scalar record id")
    letters = F.array(
        F.struct(F.lit("table").alias("sink"), reason("table_ok", table_reason, table_error).alias("error")),
        F.struct(F.lit("archive").alias("sink"), reason("archive_ok", archive_reason, archive_error).alias("error")),
        F.struct(F.lit("document").alias("sink"), reason("document_ok", not_object, document_error).alias("error")),
    )
    failed = F.filter(letters, lambda x: x["error"].isNotNull())
    return validated.select("entity", "source", "seq", "payload", F.explode(failed).alias("_l")).select(
        "entity", "source", "seq", F.col("_l.sink").alias("sink"), F.col("_l.error").alias("error"), "payload"
    )


def table_rows(validated: DataFrame, entity: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the entity's table, for deliveries the table accepts,
    after (source, seq) and before any ``extra`` delivery columns."""
    spec = SPECS[entity]
    row = F.struct("source", "seq", *spec.row(F.col("createdAt")), *extra)
    # One row or none for each delivery. A filter on the verdicts would parse the
    # payload anew for every field they check, as Spark moves filters below the parsing.
    return validated.where(F.col("entity") == entity).select(F.inline(F.when(spec.table_ok(), F.array(row))))


def archive_rows(validated: DataFrame, tz: str = "UTC") -> DataFrame:
    """Stamped payloads the archive accepts, located by entity, local day and id."""
    accepted = validated.where(F.col("archive_ok"))
    return accepted.select(
        "entity",
        local_day("createdAt", tz).alias("day"),
        F.col("record_id").alias("id"),
        F.col("stamped").alias("payload"),
        "createdAt",
        "source",
        "seq",
    )


def document_rows(validated: DataFrame) -> DataFrame:
    accepted = validated.where(F.col("document_ok"))
    return accepted.select(
        document_id().alias("externalId"),
        "entity",
        "source",
        "seq",
        F.col("stamped").alias("doc"),
        F.col("record_id").alias("id"),
        "createdAt",
    )


def latest_versions(archive: DataFrame) -> DataFrame:
    """Per (entity, day, id) the version written last: greatest createdAt, then
    source, then seq."""
    order = F.struct("createdAt", "source", "seq")
    winner = archive.groupBy("entity", "day", "id").agg(
        F.max_by(F.struct("payload", "createdAt", "source", "seq"), order).alias("_w")
    )
    return winner.select(
        "entity", "day", "id", "_w.payload", "_w.createdAt", "_w.source", "_w.seq"
    )


# --- jobs over the stored intake -------------------------------------------


DEAD_LETTER_SCHEMA = "source string, seq long, sink string, error string, payload string, entity string"
ARCHIVE_SCHEMA = (
    "id string, payload string, createdAt timestamp_ntz, source string, seq long, entity string, day date"
)
DOCUMENT_SCHEMA = (
    "externalId string, source string, seq long, doc string, id string, createdAt timestamp_ntz, entity string"
)


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return validate(distinct_deliveries(read_intake(spark, root)))


def parse_intake_records(spark: SparkSession, root: str) -> DataFrame:
    v = _validated(spark, root)
    return v.select(
        *DELIVERY_KEY,
        "createdAt",
        "is_object",
        F.when(F.col("is_object"), F.size("fields")).cast("int").alias("field_count"),
        "record_id",
    )


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    v = _validated(spark, root)
    stored = F.col("table_ok") | F.col("archive_ok") | F.col("document_ok")
    return v.select(
        *DELIVERY_KEY,
        "table_ok",
        "archive_ok",
        "document_ok",
        F.when(stored, 200).otherwise(500).cast("int").alias("status"),
        stored.alias("ok"),
        F.when(F.col("table_ok"), F.col("record_id")).alias("id"),
    )


def dead_letters(spark: SparkSession, root: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Compute the dead letters, append them to their own table, and return the
    table as read back. Rerunning with the same ``batch_id`` replaces them."""
    from snaptally.config import work_dir

    target = out_dir or work_dir(spark, "dead_letters")
    stores.write_dead_letters(dead_letter_rows(_validated(spark, root)), target, batch_id)
    return stores.read_store(spark, target, stores.DEAD_LETTERS, DEAD_LETTER_SCHEMA).select(
        *DELIVERY_KEY, "sink", "error", "payload"
    )


def stamp_payloads(spark: SparkSession, root: str) -> DataFrame:
    v = _validated(spark, root).where(F.col("is_object"))
    return v.select(*DELIVERY_KEY, F.col("stamp"), F.col("stamped").alias("payload"))


def project_event_rows(spark: SparkSession, root: str) -> DataFrame:
    return table_rows(_validated(spark, root), "events")


def project_resource_rows(spark: SparkSession, root: str) -> DataFrame:
    return table_rows(_validated(spark, root), "resources")


def project_user_rows(spark: SparkSession, root: str) -> DataFrame:
    return table_rows(_validated(spark, root), "users")


ARCHIVE_COLUMNS = ["entity", "day", "id", "payload", "createdAt", "source", "seq"]


def archive_raw_payloads(
    spark: SparkSession, root: str, tz: str = "UTC", out_dir: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Write the archive as JSON lines split by entity and local day; return it
    as read back. A rerun with the same ``batch_id`` adds no rows."""
    from snaptally.config import work_dir

    target = out_dir or work_dir(spark, "archive")
    stores.write_archive(archive_rows(_validated(spark, root), tz), target, batch_id)
    return stores.read_store(spark, target, stores.ARCHIVE, ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)


def latest_archive_versions(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    return latest_versions(archive_rows(_validated(spark, root), tz))


def document_records(
    spark: SparkSession, root: str, out_dir: str | None = None, batch_id: int = 0
) -> DataFrame:
    """Append the documents to a per-entity document table and return them."""
    from snaptally.config import work_dir

    target = out_dir or work_dir(spark, "documents")
    stores.write_documents(document_rows(_validated(spark, root)), target, batch_id)
    return stores.read_store(spark, target, stores.DOCUMENTS, DOCUMENT_SCHEMA).select(
        "externalId", *DELIVERY_KEY, "doc"
    )


def profile_payload_fields(spark: SparkSession, root: str) -> DataFrame:
    v = _validated(spark, root).where(F.col("is_object"))
    fields = v.select("entity", F.explode("fields").alias("field", "value"))
    return fields.groupBy("entity", "field", json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("deliveries")
    )


def resent_records(spark: SparkSession, root: str) -> DataFrame:
    v = _validated(spark, root).where(F.col("archive_ok"))
    return (
        v.groupBy("entity", F.col("record_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("payload").alias("versions"),
            F.min("createdAt").alias("first_arrival"),
            F.max("createdAt").alias("last_arrival"),
            F.count_distinct(processing_day("createdAt")).alias("arrival_days"),
        )
        .where(F.col("deliveries") >= 2)
    )


def event_type_mix(spark: SparkSession, root: str) -> DataFrame:
    v = _validated(spark, root).where((F.col("entity") == "events") & F.col("is_object"))
    value = field(F.col("fields"), "eventType")
    event_type = F.when(json_type(value) == "string", value.cast("string"))
    return v.groupBy(processing_day("createdAt").alias("day"), event_type.alias("event_type")).agg(
        F.count(F.lit(1)).alias("deliveries")
    )


# --- merging deliveries into the current tables -------------------------------

RESOURCE_COLUMNS = ["resourceId", "resourceName", "categoryId", "providerId", "promotion", "createdAt"]
USER_COLUMNS = ["userId", "name", "email", "age"]


def merged_resources(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Latest version per resourceId over stored rows and delivered rows.

    Order: stamp, then deliveries before stored rows on equal stamps, then
    source and seq, then the values. ``candidates`` counts every candidate row of the id.
    """
    stored_c = stored.select(
        *RESOURCE_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("long").alias("seq"),
    )
    delivered_c = delivered.select(*RESOURCE_COLUMNS, F.lit(1).alias("_src"), "source", "seq")
    both = stored_c.unionByName(delivered_c).where(F.col("resourceId").isNotNull())
    order = F.struct("createdAt", "_src", "source", "seq", *RESOURCE_COLUMNS[1:-1])
    winner = both.groupBy("resourceId").agg(
        F.max_by(F.struct(*RESOURCE_COLUMNS[1:]), order).alias("_w"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return winner.select("resourceId", *[F.col(f"_w.{c}").alias(c) for c in RESOURCE_COLUMNS[1:]], "candidates")


def merged_users(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Current profile per userId: the last delivery if any (updated = true),
    else one of the stored rows (which one is open when they differ)."""
    stored_c = stored.select(
        *USER_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("createdAt"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("long").alias("seq"),
    )
    delivered_c = delivered.select(*USER_COLUMNS, F.lit(1).alias("_src"), "createdAt", "source", "seq")
    both = stored_c.unionByName(delivered_c).where(F.col("userId").isNotNull())
    order = F.struct("_src", "createdAt", "source", "seq", "name", "email", "age")
    winner = both.groupBy("userId").agg(F.max_by(F.struct(*USER_COLUMNS[1:], "_src"), order).alias("_w"))
    return winner.select(
        "userId", *[F.col(f"_w.{c}").alias(c) for c in USER_COLUMNS[1:]], (F.col("_w._src") == 1).alias("updated")
    )


def _write_snapshot_table(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Replace the table at ``out_dir`` with ``df`` and return it as read back.

    The merge reads only the stored tables and the deliveries, never the
    previous snapshot, so overwriting it in place is safe and a rerun on the
    same inputs writes the same table.
    """
    from snaptally.config import work_dir

    target = out_dir or work_dir(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def upsert_resource_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    v = _validated(spark, root)
    delivered = table_rows(v, "resources")
    merged = merged_resources(read_resources(spark, root), delivered)
    return _write_snapshot_table(spark, merged, "resource_snapshot", out_dir)


def upsert_user_profiles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    v = _validated(spark, root)
    delivered = table_rows(v, "users", extra=("createdAt",))
    merged = merged_users(read_users(spark, root), delivered)
    return _write_snapshot_table(spark, merged, "user_profiles", out_dir)
