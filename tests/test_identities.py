import random
import re
from itertools import combinations, product

from pyspark.sql.functions import spark_partition_id

from cratekeep.operators.graphs import find_chain_ends, connected_components
from cratekeep.operators.identities import find_one_edit_pairs
from cratekeep.operators.skew import SLICE_ROWS_SETTING
from cratekeep.plans.audit.jobs import duplicate_tracks, similar_artist_folders
from tests.odd_library import DELUXE, HITS, REISSUE
from tests.results import get_expected_result, rows
from tests.shelf import MIB, Shelf, create_df


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def find_all_similar_pairs(data_dir: str) -> list[tuple]:
    album_counts = {
        name: count or 0
        for name, count in rows(
            get_expected_result(data_dir, "catalog_artists"), "name", "albums"
        )
    }
    lowercase_names = {
        name: re.sub("[A-Z]", lambda match: match[0].lower(), name)
        for name in album_counts
    }
    match_keys = {
        n: "".join(c for c in s.removeprefix("the ") if c.isalnum() or not c.isascii())
        for n, s in lowercase_names.items()
    }
    pairs = combinations(
        sorted(name for name, key in match_keys.items() if len(key) >= 5), 2
    )
    scored_pairs = (
        (
            a,
            b,
            edit_distance(match_keys[a], match_keys[b]),
            album_counts[a],
            album_counts[b],
        )
        for a, b in pairs
    )
    return [pair for pair in scored_pairs if pair[2] <= 1]


def test_similar_artists_match_brute_force_comparison(odd, sample):
    for runs in (odd, sample):
        assert (
            rows(runs.result("similar_artist_folders"))
            == find_all_similar_pairs(runs.data_dir)
            != []
        )


def test_repeated_characters_do_not_produce_duplicate_pairs(spark):
    keys = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("a🎵", repeat=length)
    ]
    actual = rows(
        find_one_edit_pairs(create_df(spark, "key string", [(key,) for key in keys]))
    )
    expected = [
        sorted(pair) for pair in combinations(keys, 2) if edit_distance(*pair) == 1
    ]
    assert sorted(map(sorted, actual)) == sorted(expected)


def test_aliases_are_resolved_through_chains_and_cycles(odd):
    assert rows(
        odd.result("artist_alias_groups"), "name", "group_name", "group_folders"
    ) == [
        *((name, "Alpha", 3) for name in ("Alpha", "Bravo", "Delta", "Echo")),
        *((name, "Kilo", 2) for name in ("Kilo", "Lima")),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((299, leaf) for leaf in range(200, 299)),
        (7, 7),
    ]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    actual_df = connected_components(create_df(spark, "a int, b int", edges))
    assert rows(actual_df, "node", "component") == sorted(
        (node, min(members)) for node, members in components.items()
    )


def test_find_chain_ends_resolves_long_chain(spark):
    links_df = create_df(
        spark,
        "node int, next int",
        [(node, node - 1 if node else None) for node in range(100)],
    )
    assert rows(find_chain_ends(links_df), "node", "last", "steps") == [
        (node, 0, node) for node in range(100)
    ]


def test_move_origins_are_traced_through_reused_paths(odd):
    assert odd.of("file_move_origins", "/music/Moves/a", "moves", "back_home") == [
        (3, True)
    ]
    assert (
        odd.of("file_move_origins", "/music/Moves/copy", "origin_path", "moves")
        == [("/music/Moves/a", 7)] * 4
    )
    assert odd.of("file_move_origins", "/music/Moves/self", "moves", "back_home") == [
        (1, True)
    ]


def test_highest_bitrate_duplicate_is_marked_best(odd):
    assert rows(odd.result("duplicate_tracks"), "path", "status") == [
        (f"{HITS}/a.mp3", "redundant"),
        (f"{REISSUE}/1.m4a", "best"),
        (f"{DELUXE}/7.mp3", "variant"),
    ]


def test_deduplication_considers_all_tracks_and_matches_only_against_retained_copies(
    spark, tmp_path
):
    builder = Shelf()
    for artist in "AB":
        builder.track(
            f"/music/{artist}/X (2000) [MP3]/intro.mp3", title="Intro", artist=""
        )
    durations = [200, 202, 204, 500, 500, None]
    paths = [f"/music/A/X (2000) [MP3]/{i}.mp3" for i in range(len(durations))]
    for path, seconds in zip(paths, durations):
        builder.track(path, MIB, seconds, title="?")
    expected_statuses = [
        "best",
        "redundant",
        "variant",
        "variant",
        "redundant",
        "unknown_length",
    ]
    actual = rows(
        duplicate_tracks(spark, builder.write(tmp_path)), "path", "best_copy", "status"
    )
    assert actual == list(
        zip(paths, (paths[i] for i in (0, 0, 2, 3, 3, 0)), expected_statuses)
    )


def test_artist_pairs_for_skewed_key_are_spread_across_partitions(spark, tmp_path):
    session, builder = spark.newSession(), Shelf()
    session.conf.set(SLICE_ROWS_SETTING, "1000")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    for i in range(300):
        builder.folder(f"/music/Larks{i:b}".replace("0", "-").replace("1", "!"))
    pairs_df = similar_artist_folders(session, builder.write(tmp_path))
    partition_sizes = [
        count for _, count in rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 300 * 299 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
