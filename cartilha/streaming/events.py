"""Ingest streamed assessment events into bronze, then deduplicate and validate them into silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cartilha.concurrency import run_concurrently
from cartilha.functions import all_not_null
from cartilha.operators.dedup import first_per_key
from cartilha.operators.joins import lookup
from cartilha.operators.layout import replace_nan_with_null
from cartilha.plans.register import CODE, deduplicate_by_code
from cartilha.plans.students import SCORE, STUDENT_KEY, is_on_scale, is_present
from cartilha.scratch import materialize, new_scratch_path
from cartilha.sinks.parquet import replace_partition
from cartilha.sinks.upsert import UpsertTable
from cartilha.sources.parquet import read_table
from cartilha.sources.tables import EVENTS, MUNICIPALITIES
from cartilha.storage import join_path
from cartilha.streaming.documents import with_ingestion_metadata
from cartilha.streaming.replay import BATCH, backfill, for_each_batch

ACCEPTED = "accepted"
SEEN_EVENTS_DIR = "_seen"


def validate_events(events_df: DataFrame, municipalities_df: DataFrame) -> DataFrame:
    """Add each event's state (``sigla_uf``) and ``outcome``: the first applicable rejection reason, or ``accepted``."""
    state_lookup_df = (
        deduplicate_by_code(municipalities_df, "sg_uf")
        .toDF(CODE, "sigla_uf")
        .withColumn("is_known", lit(True))
    )
    outcome = (
        when(~all_not_null(*STUDENT_KEY, CODE), "missing_key")
        .when(col("is_known").isNull(), "unknown_code")
        .when(is_present(), when(is_on_scale(), ACCEPTED).otherwise("bad_score"))
        .otherwise("not_present")
    )
    return lookup(replace_nan_with_null(events_df), state_lookup_df, CODE).select(
        *events_df.columns, "sigla_uf", outcome.alias("outcome")
    )


def deduplicate_events(batch_df: DataFrame, seen_ids_df: DataFrame) -> DataFrame:
    """Return the earliest delivery of each event in ``batch_df`` whose ID is not in ``seen_ids_df``.

    The seen IDs are first semi-joined to the batch's IDs, so a typical batch avoids shuffling the full history.
    """
    duplicate_ids_df = lookup(
        seen_ids_df, batch_df.select("id_evento").distinct(), "id_evento", "left_semi"
    ).distinct()
    first_deliveries_df = first_per_key(batch_df, ["id_evento"], ["id_entrega"])
    # Spark would push an anti join below the aggregation, shuffling every copy of a heavily duplicated event.
    flagged_df = first_deliveries_df.join(
        duplicate_ids_df.withColumn("seen", lit(True)), "id_evento", "left"
    )
    return flagged_df.filter(isnull("seen")).select(*batch_df.columns)


def events_to_silver(
    events_df: DataFrame,
    municipalities_df: DataFrame,
    bronze_path: str,
    silver_path: str,
    rejected_path: str,
) -> DataStreamWriter:
    """Append every delivery to bronze, and route each event's first delivery to silver or, with a reason, to rejected.

    Seen event IDs are kept in a sorted table inside bronze, and each batch reads only the key ranges around its own
    IDs. Duplicates are therefore detected however late they arrive, without unbounded streaming state.
    """
    seen_table = UpsertTable(
        events_df.sparkSession,
        join_path(bronze_path, SEEN_EVENTS_DIR),
        ["id_evento"],
        [BATCH],
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if seen_table.versions.has_applied(BATCH, batch_id):
            return
        replace_partition(batch_df, bronze_path, BATCH, batch_id)
        bronze_df = spark.read.schema(batch_df.schema).parquet(
            join_path(bronze_path, f"{BATCH}={batch_id}")
        )
        seen_df = (
            seen_table.rows_around(bronze_df)
            if seen_table.versions.exists()
            else bronze_df.limit(0)
        )
        new_events_df = deduplicate_events(bronze_df, seen_df.select("id_evento"))
        validated_df = materialize(
            with_ingestion_metadata(validate_events(new_events_df, municipalities_df)),
            "events",
        )
        is_accepted = col("outcome") == ACCEPTED
        routes = [
            (validated_df.filter(is_accepted), silver_path),
            (validated_df.filter(~is_accepted), rejected_path),
        ]
        run_concurrently(
            spark, lambda route: replace_partition(*route, BATCH, batch_id), routes
        )
        seen_table.merge(
            validated_df.select("id_evento", lit(batch_id).cast("long").alias(BATCH)),
            batch=batch_id,
        )

    return for_each_batch(events_df, route_batch, bronze_path)


def stream_events_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into bronze and silver, and return one row per event, whether accepted or rejected."""
    municipalities_df = MUNICIPALITIES.read(spark, data_dir)
    bronze_path, silver_path, rejected_path = (
        new_scratch_path(spark, name) for name in ("bronze", "silver", "rejected")
    )
    deliveries_df = EVENTS.read(spark, data_dir)
    backfill(
        deliveries_df,
        lambda events_df: events_to_silver(
            events_df, municipalities_df, bronze_path, silver_path, rejected_path
        ),
    )
    accepted_df = read_table(spark, silver_path)
    return accepted_df.unionByName(
        read_table(spark, rejected_path, accepted_df.schema)
    ).select(
        "id_evento",
        "id_entrega",
        "id_aluno",
        "ano",
        CODE,
        "sigla_uf",
        SCORE,
        "outcome",
        "tipo_ingestao",
    )
