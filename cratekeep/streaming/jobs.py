"""Streaming jobs that ingest new input files and incrementally update the tables in ``out_dir``.

Each call processes all available data and returns the current result; schedule it at the desired refresh interval.
Duplicate and arbitrarily late rows are counted exactly once, so no watermarks are used.
"""

from pyspark.sql import DataFrame, SparkSession

from cratekeep.conventions import DEFAULT_CONVENTIONS, Conventions
from cratekeep.operators import audits, bursts, decisions, events
from cratekeep.operators.edits import IS_VALUE_EDIT
from cratekeep.operators.library import Library
from cratekeep.operators.skew import skew_join
from cratekeep.sources.snapshots import Draft
from cratekeep.sources.tables import InputTables
from cratekeep.sources.workspace import materialize
from cratekeep.streaming.history import cluster_by_bucket, build_bucket_filter
from cratekeep.streaming.runner import run_available_now, append_new_events


def stream_listing_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge file watcher events into the ``listing`` table, routing unknown ops to ``quarantine``.

    The latest event per path is kept in streaming state, so an out-of-order put cannot restore a deleted file.
    """
    tables = InputTables(spark, data_dir)
    # Give each event with an unknown op its own grouping key, so it neither supersedes nor is superseded by others.
    events_df = tables.stream("library_events", files_per_batch).selectExpr(
        "*", f"if({events.IS_KNOWN_OP}, NULL, event_id) AS stray"
    )

    def init_tables(out: Draft) -> None:
        out.save(
            "listing",
            tables["library_files"].selectExpr("*", "bigint(NULL) AS event_id"),
        )

    def merge_batch(out: Draft, batch_df: DataFrame) -> None:
        latest_df = batch_df.where("stray IS NULL")
        out.upsert(
            "listing",
            events.get_put_entries(latest_df),
            ["path"],
            remove=latest_df.where("op = 'delete'"),
        )
        out.upsert(
            "quarantine",
            batch_df.where("stray IS NOT NULL").drop("stray"),
            ["event_id"],
        )

    snapshot = run_available_now(
        events.get_latest_events(events_df, key=("path", "stray")),
        out_dir,
        init_tables,
        merge_batch,
    )
    return snapshot["listing"].select(
        "path", "is_dir", "is_hidden", "size_bytes", "modified", "event_id"
    )


def stream_tag_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Audit tracks as they are added or retagged, appending a row to ``findings`` for each rule violation."""
    tables = InputTables(spark, data_dir)
    album_lookup_df = events.build_album_audit_lookup(Library(tables, conventions))
    puts_df = events.get_tagged_puts(
        tables.stream("library_events", files_per_batch), conventions
    )

    def init_tables(out: Draft) -> None:
        out.declare(
            "findings",
            "event_id bigint, rule string, path string, album_path string, tag_value string",
        )

    def merge_batch(out: Draft, batch_df: DataFrame) -> None:
        out.append(
            "findings",
            events.get_tag_findings(
                append_new_events(out, batch_df), album_lookup_df, conventions
            ),
        )

    return run_available_now(puts_df, out_dir, init_tables, merge_batch)["findings"]


def stream_rescan_triggers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize events per folder into ``bursts``, a queue for rescanning each folder once it becomes inactive.

    Only the bursts affected by a micro-batch are recomputed; a late event may merge two bursts into one.
    """
    events_df = (
        InputTables(spark, data_dir)
        .stream("library_events", files_per_batch)
        .where(events.IS_KNOWN_OP)
    )

    def init_tables(out: Draft) -> None:
        time_cols_ddl = "first_time timestamp, last_time timestamp"
        out.declare(
            "bursts",
            f"parent string, {time_cols_ddl}, puts bigint, deletes bigint, paths bigint",
        )

    def merge_batch(out: Draft, batch_df: DataFrame) -> None:
        spans_df = materialize(
            bursts.find_affected_spans(out["bursts"], append_new_events(out, batch_df))
        )
        recomputed_df = bursts.recompute_bursts(spans_df, out["events"])
        out.upsert(
            "bursts",
            recomputed_df,
            bursts.BURST_KEY,
            remove=spans_df.where("NOT is_new"),
        )

    return run_available_now(
        events_df.select("event_id", "event_time", "op", "parent", "path"),
        out_dir,
        init_tables,
        merge_batch,
    )["bursts"]


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain counts of changes, failed reads and late events in ``days``; late events update their event date."""
    events_df = InputTables(spark, data_dir).stream("library_events", files_per_batch)

    def init_tables(out: Draft) -> None:
        out.declare(
            "days",
            "day date, kind string, "
            + ", ".join(f"{name} bigint" for name in events.ACTIVITY_COUNTS),
        )

    def merge_batch(out: Draft, batch_df: DataFrame) -> None:
        out.save(
            "days",
            events.aggregate_daily_activity(
                out["days"], append_new_events(out, batch_df)
            ),
        )

    return run_available_now(
        events.extract_activity_facts(events_df, conventions),
        out_dir,
        init_tables,
        merge_batch,
    )["days"]


def stream_artist_tallies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each artist's audio file count and total bytes in ``tallies``, with deltas from the initial listing.

    Each micro-batch retracts the previous contribution of its paths and adds the new one, so only the affected
    artists are written.
    """
    tables = InputTables(spark, data_dir)
    events_df = tables.stream("library_events", files_per_batch).where(
        events.IS_KNOWN_OP
    )

    def init_tables(out: Draft) -> None:
        out.save(
            "audio",
            cluster_by_bucket(
                events.get_artist_audio(tables["library_files"], conventions),
                "path",
                by="path",
            ),
        )
        out.save("tallies", events.compute_initial_artist_totals(out["audio"]))

    def merge_batch(out: Draft, latest_df: DataFrame) -> None:
        added_df = events.get_artist_audio(
            events.get_put_entries(latest_df), conventions
        )
        retracted_df = (
            out["audio"]
            .where(build_bucket_filter(latest_df, "path"))
            .join(latest_df, "path", "left_semi")
        )
        totals_df = materialize(
            events.adjusted_tallies(out["tallies"], added_df, retracted_df)
        )
        # Drop artists that were added and later removed: they are in neither the initial nor the current listing.
        out.upsert(
            "tallies",
            totals_df.where("audio_files > 0 OR file_change < 0"),
            ["artist"],
            remove=totals_df,
        )
        out.upsert(
            "audio",
            cluster_by_bucket(added_df, "path", by="path"),
            ["bucket", "path"],
            remove=retracted_df,
        )

    return run_available_now(
        events.get_latest_events(events_df), out_dir, init_tables, merge_batch
    )["tallies"]


def stream_edit_confirmations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Use file watcher events to check that each queued tag edit was applied to its file within an hour.

    Maintains ``confirmations``, plus ``retries`` for unseen and contradicted edits. Late events update both tables.
    """
    tables = InputTables(spark, data_dir)
    edits_df = tables.stream("tag_edits", files_per_batch).where(
        f"path IS NOT NULL AND {IS_VALUE_EDIT}"
    )
    readable_puts_df = tables.stream("library_events", files_per_batch).where(
        "op = 'put' AND error IS NULL"
    )
    puts_df = readable_puts_df.select("event_id", "event_time", "path", "tags")

    def init_tables(out: Draft) -> None:
        out.declare(
            "confirmations",
            f"{edits_df.schema.toDDL()}, event_id bigint, status string, bucket int",
        )

    def merge_batch(out: Draft, batch_df: DataFrame) -> None:
        new_puts_df = (
            batch_df.where("event_id IS NOT NULL")
            .select(puts_df.columns)
            .dropDuplicates(["event_id"])
        )
        out.append("puts", cluster_by_bucket(new_puts_df, "path", by="event_id"))
        affected_paths_df = batch_df.select("path").distinct()
        bucket_filter = build_bucket_filter(batch_df, "path")
        previous_edits_df = skew_join(
            out["confirmations"].where(bucket_filter),
            affected_paths_df,
            "path",
            "left_semi",
            by="seq",
        )
        new_edits_df = batch_df.where("seq IS NOT NULL").select(edits_df.columns)
        affected_edits_df = materialize(
            new_edits_df.union(previous_edits_df.select(edits_df.columns)).distinct()
        )
        recent_puts_df = events.filter_events_since_earliest(
            out["puts"].where(bucket_filter), affected_edits_df, "queued_at"
        )
        candidate_puts_df = skew_join(
            recent_puts_df, affected_paths_df, "path", "left_semi", by="event_id"
        )
        confirmations_df = materialize(
            events.confirm_edits(affected_edits_df, candidate_puts_df)
        )
        out.upsert(
            "confirmations",
            cluster_by_bucket(confirmations_df, "path", by="seq"),
            ["bucket", "seq"],
        )
        out.upsert(
            "retries",
            confirmations_df.where("status <> 'confirmed'"),
            ["seq"],
            remove=confirmations_df,
        )

    snapshot = run_available_now(
        edits_df.unionByName(puts_df, allowMissingColumns=True),
        out_dir,
        init_tables,
        merge_batch,
    )
    return snapshot["confirmations"].select(
        "seq", "path", "tag_key", "event_id", "status"
    )


def stream_review_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the ``states`` table of reviewed findings, routing invalid decisions to ``quarantine``.

    Findings are computed once, on the first run. When a finding receives a new decision, its state is recomputed
    from its full decision history, so a late-arriving skip invalidates the decisions made after it.
    """
    tables = InputTables(spark, data_dir)

    def init_tables(out: Draft) -> None:
        findings_df = audits.get_album_findings(
            Library(tables, conventions), audits.REVIEW_RULES
        )
        out.save(
            "findings",
            cluster_by_bucket(
                findings_df.select(*decisions.FINDING_KEY),
                *decisions.FINDING_KEY,
                by="album_path",
            ),
        )
        out.declare("states", decisions.STATE_SCHEMA)

    def merge_batch(out: Draft, batch_df: DataFrame) -> None:
        valid_df = cluster_by_bucket(
            batch_df.where(decisions.IS_VALID), *decisions.FINDING_KEY, by="seq"
        )
        out.append_all(
            decisions=valid_df, quarantine=batch_df.where(f"NOT {decisions.IS_VALID}")
        )
        affected_keys_df = batch_df.select(*decisions.FINDING_KEY).distinct()
        bucket_filter = build_bucket_filter(batch_df, *decisions.FINDING_KEY)
        history_df = skew_join(
            out["decisions"].where(bucket_filter),
            affected_keys_df,
            decisions.FINDING_KEY,
            "left_semi",
            by="seq",
        )
        classified_df = decisions.classify_decisions(
            history_df.distinct(), out["findings"].where(bucket_filter).drop("bucket")
        )
        out.upsert(
            "states",
            decisions.compute_finding_states(classified_df),
            decisions.FINDING_KEY,
        )

    return run_available_now(
        tables.stream("review_decisions", files_per_batch),
        out_dir,
        init_tables,
        merge_batch,
    )["states"]
