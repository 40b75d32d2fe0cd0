"""Apply disc number decisions, which target either all tracks of an album or a selection by position."""

from pyspark.sql import DataFrame

from cratekeep.functions.sql import columns
from cratekeep.operators.decisions import to_rejects
from cratekeep.operators.library import Catalog
from cratekeep.operators.worklists import number_album_tracks
from cratekeep.sources.workspace import materialize


def _parse_number(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, r'\A *([0-9]{{1,9}}) *\z', 1) AS BIGINT)"


def _span_struct(first: str, last: str) -> str:
    return f"named_struct('first', {first}, 'last', {last})"


def _parse_disc_requests(accepted: DataFrame) -> DataFrame:
    """Parse each disc decision into a ``disc``, ``spans`` of track positions, and a ``problem`` if it is invalid."""
    bounds = "split(selection, '-', 2)"
    spans = f"""CASE WHEN action <> 'set_disc_selected' THEN array({_span_struct("1L", "tracks")})
                     WHEN contains(selection, '-')
                         THEN array({_span_struct(_parse_number(f"get({bounds}, 0)"), _parse_number(f"get({bounds}, 1)"))})
                     ELSE transform(split(selection, ','), item -> {_span_struct(_parse_number("item"), _parse_number("item"))})
                END"""
    is_valid_selection = "forall(spans, span -> span.first BETWEEN 1 AND tracks AND span.last >= span.first)"
    return (
        accepted.where("action IN ('set_disc', 'set_disc_selected', 'drop_disc')")
        .selectExpr(
            "*",
            f"{spans} AS spans",
            f"""CASE WHEN action = 'drop_disc' THEN NULL
                     WHEN action = 'set_disc' AND value IS NULL THEN 1
                     ELSE {_parse_number("value")} END AS disc""",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN action <> 'drop_disc' AND disc IS NULL THEN 'bad_value'
                     WHEN {is_valid_selection} IS NOT TRUE THEN 'bad_selection' END AS problem""",
        )
    )


def find_malformed_requests(accepted: DataFrame) -> DataFrame:
    """Return the disc decisions with an invalid value or selection, as rejects."""
    return to_rejects(
        _parse_disc_requests(accepted).where("problem IS NOT NULL"), "problem"
    )


def compute_disc_tag_changes(catalog: Catalog, accepted: DataFrame) -> DataFrame:
    """Compute disc number tag changes, using the latest decision that selects each track.

    A range join of spans to an album's tracks would be quadratic. Instead, spans are split into aligned
    power-of-two blocks, and each track is equi-joined to the one block of each size that contains it.
    """
    blocks = materialize(
        _get_latest_request_per_block(
            _parse_disc_requests(accepted).where("problem IS NULL")
        )
    )
    album_levels = blocks.groupBy("album_path").agg(
        *columns("collect_set(level) AS levels")
    )
    track_blocks = (
        number_album_tracks(catalog, album_levels, "discnum", "levels")
        .selectExpr("*", "explode(levels) AS level")
        .selectExpr(
            "path",
            "album_path",
            "discnum",
            "level",
            "shiftright(position - 1, level) AS block",
        )
    )
    return (
        track_blocks.join(blocks, ["album_path", "level", "block"])
        .groupBy("path", "album_path", "discnum")
        .agg(
            *columns(
                "max(seq) AS seq", "CAST(max_by(disc, seq) AS STRING) AS new_value"
            )
        )
        .where("discnum IS DISTINCT FROM new_value")
        .selectExpr(
            "path",
            "'discnumber' AS tag_key",
            "album_path",
            "discnum AS old_value",
            "new_value",
            "seq",
        )
    )


def _get_latest_request_per_block(requests: DataFrame) -> DataFrame:
    """Return the latest request for each ``block`` of 2^``level`` positions.

    A span needs at most two blocks per level. A span that reaches the last track is padded to a power of two,
    so a whole album maps to a single block.
    """
    stop = "if(last < tracks, last, shiftleft(1L, length(bin(tracks))))"
    return (
        requests.selectExpr("album_path", "seq", "disc", "tracks", "inline(spans)")
        .selectExpr(
            "album_path",
            "seq",
            "disc",
            "tracks",
            "first - 1 AS start",
            f"{stop} AS stop",
        )
        .selectExpr("*", "explode(sequence(0, length(bin(stop - start)) - 1)) AS level")
        .selectExpr(
            "*",
            "shiftright(start - 1, level) + 1 AS low",
            "shiftright(stop, level) - 1 AS high",
        )
        # Emit a boundary block only if it cannot merge with its sibling into a block at the next level.
        .selectExpr(
            "*",
            "explode(array(if(low % 2 = 1, low, NULL), if(high % 2 = 0, high, NULL))) AS block",
        )
        .where("low <= high AND shiftleft(block, level) < tracks")
        .groupBy("album_path", "level", "block")
        .agg(*columns("max(seq) AS seq", "max_by(disc, seq) AS disc"))
    )
