"""Apply queued or planned changes to the tags table and the file listing.

Edits are reduced to one effect per path and materialized before the join with the large table. Spark then knows
their size and can broadcast them to avoid shuffling the large table. If they are too large to broadcast, a Bloom
filter still keeps unedited tag rows and their pictures out of the shuffle. Duplicate rows count once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratekeep.functions import paths
from cratekeep.functions.sql import columns
from cratekeep.functions.tags import PICTURE_KEY
from cratekeep.operators.bloom import (
    Rewrite,
    bloom_semi_join,
    build_delete_rewrite,
    apply_rewrites,
)
from cratekeep.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_window_columns,
)
from cratekeep.operators.routing import ROUTING_COLUMNS, FolderRouting
from cratekeep.operators.skew import HotKeys, skew_join
from cratekeep.sources.schemas import LISTING_COLUMNS
from cratekeep.sources.storage import is_broadcast_by_spark
from cratekeep.sources.workspace import materialize

IS_VALUE_EDIT = (
    "tag_key IS NOT NULL AND (op = 'delete' OR op = 'set' AND new_value IS NOT NULL)"
)
_WELL_FORMED_TAG_EDIT = f"({IS_VALUE_EDIT}) OR tag_key IS NOT NULL AND op = 'drop_raw'"


def compute_tag_effects(tag_edits: DataFrame) -> DataFrame:
    """Count the well-formed ``edits`` per ``edited_path`` and compute their net effect (last write wins per tag).

    The effect consists of the ``dropped`` raw keys, the tag keys whose values are ``replaced``, and the new values
    ``assigned`` to some of those keys. Array sizes are bounded by a file's number of keys, not its number of edits.
    """
    effects_by_key = (
        tag_edits.where(_WELL_FORMED_TAG_EDIT)
        .select("seq", "path", "tag_key", "op", "new_value")
        .distinct()
        .groupBy("path", "tag_key")
        .agg(
            *columns(
                "count(*) AS edits",
                "bool_or(op = 'drop_raw') AS dropped",
                "bool_or(op <> 'drop_raw') AS replaced",
                "max_by(if(op = 'set', new_value, NULL), seq) FILTER (WHERE op <> 'drop_raw') AS value",
            )
        )
    )
    effects_by_path = effects_by_key.groupBy(*columns("path AS edited_path")).agg(
        *columns(
            "sum(edits) AS edits",
            "collect_list(tag_key) FILTER (WHERE dropped) AS dropped",
            "collect_list(tag_key) FILTER (WHERE replaced) AS replaced",
            "collect_list(struct(tag_key, array(value))) FILTER (WHERE value IS NOT NULL) AS assigned",
        )
    )
    return materialize(effects_by_path)


def apply_tag_effects(raw_tags: DataFrame, effects: DataFrame) -> DataFrame:
    """Apply the output of ``compute_tag_effects`` to ``raw_tags``. Unreadable files are left unchanged."""
    return apply_rewrites(raw_tags, build_tag_rewrite(effects))


def build_tag_rewrite(effects: DataFrame) -> Rewrite:
    """Build the rewrite used by ``apply_tag_effects``, so it can share one pass over the tags with other rewrites."""
    return Rewrite(
        effects.withColumnRenamed("edited_path", "path"), _apply_joined_effects
    )


def get_edited_tag_rows(raw_tags: DataFrame, effects: DataFrame) -> DataFrame:
    """Return the output of ``apply_tag_effects`` for only the paths in ``effects``."""
    changes, apply_changes = build_tag_rewrite(effects)
    return apply_changes(
        bloom_semi_join(raw_tags, changes, "path").join(changes, "path", "left")
    ).select(raw_tags.columns)


def _apply_joined_effects(with_effects: DataFrame) -> DataFrame:
    retained_tags = (
        "map_filter(tags, (key, value) -> NOT array_contains(replaced, key))"
    )
    updates = {
        "tags": f"""CASE WHEN edits IS NULL THEN tags
                         WHEN size(assigned) = 0 THEN {retained_tags}
                         ELSE map_concat(coalesce({retained_tags}, map()), map_from_entries(sort_array(assigned))) END""",
        "raw_keys": "if(size(dropped) > 0, filter(raw_keys, k -> array_contains(dropped, k) IS NOT TRUE), raw_keys)",
        "picture": f"if(array_contains(dropped, '{PICTURE_KEY}'), NULL, picture)",
    }
    return with_effects.withColumns(
        {
            name: F.expr(f"if(error IS NULL, {expr}, {name})")
            for name, expr in updates.items()
        }
    )


def format_tags_as_text(edited_tags: DataFrame, effects: DataFrame) -> DataFrame:
    """Flatten the output of ``apply_tag_effects`` to readable, diffable text, with each file's valid ``edits`` count."""
    entry = "concat(tag.key, '=', coalesce(array_join(tag.value, '|'), ''))"
    formatted = edited_tags.selectExpr(
        "path",
        "error",
        f"coalesce(array_join(transform(sort_array(map_entries(tags)), tag -> {entry}), ';'), '') AS tags_text",
        "coalesce(array_join(raw_keys, '|'), '') AS raw_keys_text",
        "picture IS NOT NULL AS has_picture",
    )
    return _with_tag_effects(formatted, effects).selectExpr(
        "path", "coalesce(edits, 0) AS edits", *formatted.columns[2:]
    )


def find_rejected_tag_edits(raw_tags: DataFrame, tag_edits: DataFrame) -> DataFrame:
    """Return the tag edits that cannot be applied, with the rejection reason."""
    files = raw_tags.selectExpr("path", "error IS NULL AS readable")
    reason = f"""CASE WHEN ({_WELL_FORMED_TAG_EDIT}) IS NOT TRUE THEN 'malformed'
                      WHEN readable IS NULL THEN 'unknown_path'
                      WHEN NOT readable THEN 'unreadable' END"""
    joined = HotKeys.of(tag_edits, "path").join(
        tag_edits.distinct(), files, "path", "left", by="seq"
    )
    return joined.selectExpr(*tag_edits.columns, f"{reason} AS reason").where(
        "reason IS NOT NULL"
    )


def find_tag_edit_conflicts(raw_tags: DataFrame, tag_edits: DataFrame) -> DataFrame:
    """Return each valid set or delete with the tag's prior value, flagging stale, no-op and overridden edits."""
    value_edits = tag_edits.where(IS_VALUE_EDIT).selectExpr(
        "seq",
        "path",
        "tag_key",
        "old_value",
        "if(op = 'set', new_value, NULL) AS leaves",
    )
    readable_files = raw_tags.where("error IS NULL").select("path", "tags")
    valid_edits = HotKeys.of(value_edits, "path").join(
        value_edits.distinct(), readable_files, "path", by="seq"
    )
    windowed = with_window_columns(
        valid_edits.selectExpr(*value_edits.columns, "get(tags[tag_key], 0) AS stored"),
        ["path", "tag_key"],
        ["seq"],
        earlier=previous_non_null("struct(leaves)"),
        later=next_non_null("seq"),
    )
    return windowed.selectExpr(
        "seq",
        "path",
        "tag_key",
        "if(earlier IS NULL, stored, earlier.leaves) AS value_before",
        "old_value IS DISTINCT FROM value_before AS outdated",
        "leaves <=> value_before AS no_effect",
        "later IS NOT NULL AS overridden",
    )


def compute_file_effects(files: DataFrame, file_edits: DataFrame) -> DataFrame:
    """Compute the net effect on each edited path of applying deletes, then creates, then unhides.

    ``deleted`` and ``unhidden`` refer to the existing listing entry. ``created`` holds the ``seq``, ``size`` and
    ``sha256`` of the latest valid create, or null if there is none.
    """
    create_struct = (
        "struct(seq, bigint(length(content)) AS size, sha2(content, 256) AS sha256)"
    )
    requests = (
        file_edits.where("path IS NOT NULL AND op IN ('delete', 'create', 'unhide')")
        .groupBy("path")
        .agg(
            *columns(
                "bool_or(op = 'delete') AS to_delete",
                "bool_or(op = 'unhide') AS to_unhide",
                f"max({create_struct}) FILTER (WHERE op = 'create' AND length(content) > 0) AS to_create",
            )
        )
        .selectExpr("*", f"{paths.path_dirname('path')} AS parent")
    )
    folders = files.where("is_dir").selectExpr("path AS parent", "true AS in_folder")
    return materialize(
        skew_join(requests, folders, "parent", "left", by="path")
        .join(
            bloom_semi_join(
                files.select("path", "is_dir", "is_hidden"), requests, "path"
            ),
            "path",
            "left",
        )
        .selectExpr(
            "path",
            "(to_delete AND NOT is_dir) IS TRUE AS deleted",
            "(to_unhide AND is_hidden AND NOT deleted) IS TRUE AS unhidden",
            "if(in_folder AND NOT endswith(path, '/') AND (deleted OR is_dir IS NULL), to_create, NULL) AS created",
        )
        .where("deleted OR unhidden OR created IS NOT NULL")
    )


def get_created_files(file_edits: DataFrame, effects: DataFrame) -> DataFrame:
    """Return the ``path`` and ``content`` of the creates that take effect."""
    applied_keys = effects.selectExpr("path", "created.seq AS seq")
    creates = (
        file_edits.where("op = 'create'").select("path", "seq", "content").distinct()
    )
    return creates.join(applied_keys, ["path", "seq"]).drop("seq")


def apply_file_effects(files: DataFrame, effects: DataFrame) -> DataFrame:
    """Apply ``compute_file_effects`` output to the listing; ``status`` is ``kept``, ``unhidden`` or ``created``.

    A created file has a ``content_sha256`` but no modification time yet, so the next incremental scan picks it up.
    """

    def delete_and_unhide(entries: DataFrame) -> DataFrame:
        updates = {
            "is_hidden": "is_hidden AND unhidden IS NOT TRUE",
            "status": "if(unhidden, 'unhidden', status)",
        }
        return entries.where("deleted IS NOT TRUE").withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        )

    remaining = apply_rewrites(
        files.selectExpr(*LISTING_COLUMNS, "'kept' AS status"),
        Rewrite(effects, delete_and_unhide),
    )
    created = effects.where("created IS NOT NULL").selectExpr(
        "path",
        f"{paths.path_dirname('path')} AS parent",
        f"{paths.path_basename('path')} AS name",
        f"{paths.path_depth('path')} AS depth",
        "false AS is_dir",
        "false AS is_hidden",
        "created.size AS size_bytes",
        "'created' AS status",
        "created.sha256 AS content_sha256",
    )
    return remaining.unionByName(created, allowMissingColumns=True)


def find_rejected_file_edits(file_edits: DataFrame, effects: DataFrame) -> DataFrame:
    """Return the file edits that had no effect, excluding renames, with the rejection reason."""
    non_rename_edits = file_edits.where("op IS DISTINCT FROM 'rename'").selectExpr(
        "seq", "path", "op", "length(content) > 0 AS has_content"
    )
    reason = """CASE op WHEN 'delete' THEN if(deleted, NULL, 'no_such_file')
                        WHEN 'unhide' THEN if(unhidden, NULL, 'nothing_hidden')
                        WHEN 'create' THEN CASE WHEN has_content IS NOT TRUE THEN 'no_content'
                                                WHEN created IS NULL THEN 'path_unavailable'
                                                WHEN seq < created.seq THEN 'overridden' END
                        ELSE 'unknown_op' END"""
    joined = HotKeys.of(non_rename_edits, "path").join(
        non_rename_edits.distinct(), effects, "path", "left", by="seq"
    )
    return joined.selectExpr("seq", "path", "op", f"{reason} AS reason").where(
        "reason IS NOT NULL"
    )


def build_orphan_tag_rewrite(
    raw_tags: DataFrame, listing: DataFrame, routing: FolderRouting | None = None
) -> Rewrite:
    """Build a rewrite that deletes the tag rows of files not retained by ``apply_file_effects``.

    Only paths are shuffled to find the orphaned rows. Pass the library's pre-edit ``routing``, which has already
    counted all these paths, to avoid counting them again.
    """
    tagged_paths = raw_tags.select("path")
    retained_paths = listing.where("status <> 'created'").selectExpr(
        "path", "true AS kept"
    )
    if is_broadcast_by_spark(retained_paths):
        return build_delete_rewrite(
            materialize(tagged_paths.join(retained_paths, "path", "left_anti"))
        )
    route = (routing or FolderRouting.of(tagged_paths, retained_paths)).deal
    orphans = (
        route(tagged_paths)
        .join(route(retained_paths), [*ROUTING_COLUMNS, "path"], "left")
        .where("kept IS NULL")
    )
    return build_delete_rewrite(materialize(orphans.select("path")))


def _with_tag_effects(raw_tags: DataFrame, effects: DataFrame) -> DataFrame:
    return raw_tags.join(
        effects, F.expr("path = edited_path AND error IS NULL"), "left"
    )
