"""A synthetic library in which nearly every album covers an edge case."""

from tests.shelf import (
    JPEG,
    BASE_TIMESTAMP,
    OLD_TIMESTAMP,
    MIB,
    WEBP,
    Shelf,
    make_album_page,
)

# Catalog
HITS = "/music/Abc/Hits (1999) [MP3]"
REISSUE = "/music/Abc/Hits (2009) [M4A]"
OTHER_HITS = "/music/Xyz/Hits (1999) [MP3]"
DELUXE = "/music/Abc/Live (Deluxe) (1999) [MP3 V0] bonus"
BOX = "/music/Abc/Box (1990-1995) [Vorbis]"

# Years
DATES = "/music/Years/Dates (1969) [MP3]"
FOLDER_YEAR_CORRECT = "/music/Years/Folder Right (1999) [MP3]"
TAG_YEAR_CORRECT = "/music/Years/1999 (1999) [MP3]"
NEITHER_YEAR_CORRECT = "/music/Years/Neither (1999) [MP3]"
RENAME_BLOCKED = "/music/Years/Blocked (1980) [MP3]"
RENAME_CHAIN_WAITING = "/music/Years/Queue (1970) [MP3]"
RENAME_CHAIN_VACATING = "/music/Years/Queue (1971) [MP3]"
OSCILLATING_YEAR = "/music/Years/Restless (1960) [MP3]"

# Covers
EMBEDDED_COVER = "/music/Art/Embedded (2001) [MP3]"
BROKEN_PICTURE = "/music/Art/Broken (2001) [MP3]"
COVER_PATH_CONFLICT = "/music/Art/In the Way (2001) [MP3]"
HAS_COVER = "/music/Art/Covered (2001) [MP3]"
DOWNLOADABLE_COVER = "/music/Art/Download (2001) [MP3]"
NO_COVER_BYTES = "/music/Art/Ça va* ~ a+b (2001) [MP3]"
DUPLICATE_COVERS = "/music/Art/Twins (2001) [MP3]"
BLANK_COVER = "/music/Art/Blank (2001) [MP3]"
COVER_NAME_TAKEN = "/music/Art/Name Taken (2001) [MP3]"

# Review
GUEST_ARTISTS = "/music/Band/Guests (2002) [MP3]"
UNTAGGED = "/music/Duo/Untagged (2002) [MP3]"
EXCUSED = "/music/Band/Excused (2002) [MP3]"
SELF_TITLED = "/music/Trio/Trio (2002) [MP3]"
MULTI_DISC = "/music/Band/Discs (2002) [MP3]"
WITH_SLASH = "/music/Band/Slashed (2002) [MP3]"
SPECIAL_CHARS_NOTE = ' say "no", \\ or\r\nmaybe\n不 '

# Edits and events
EDITED = "/music/Edit/Edited (2003) [MP3]"
WATCHED = "/music/Watch/Watched (2004) [MP3]"
NESTED = "/music/Watch/Nested (2004) [MP3]"

SIMILAR_NAMES = (
    "The Larks Of Sun",
    "Larks of Sun",
    "larks-of-sun!",
    "Larks of Suun",
    "Lark of Sun",
    "Barks of Sun",
    "Lärks of Sun",
    "Larks of Sun 🎵",
    "Lrsak of Sun",
    "The The Larks of Sun",
    "Abcd",
    "Abce",
)


def build() -> Shelf:
    shelf = Shelf()
    for add_cases in (
        _add_catalog_cases,
        _add_year_cases,
        _add_year_sheet_cases,
        _add_lookup_cases,
        _add_cover_cases,
        _add_review_cases,
        _add_alias_cases,
        _add_edit_cases,
        _add_event_cases,
    ):
        add_cases(shelf)
    return shelf


def _add_catalog_cases(shelf: Shelf) -> None:
    shelf.track("/music/.stfolder/Sync (2000) [MP3]/1.mp3")
    shelf.folder("/music/Playlists")
    shelf.file("/music/notes.txt")
    shelf.track("/music/Abc/single.mp3")
    for loose_file in ("bio.txt", "README", "z.txt", "end."):
        shelf.file(f"/music/Abc/{loose_file}")

    shelf.track(
        f"{HITS}/a.mp3",
        size=131_072,
        tracknumber="03",
        genre=[" Rock ", "Pop"],
        title="The Song",
    )
    for extra_file in ("b.MP3", "c.JPG", "notes", ".mp3", "rip.log", "zip.log"):
        shelf.file(f"{HITS}/{extra_file}")
    shelf.file(f"{HITS}/Scans/deep/er/page.png", modified=BASE_TIMESTAMP)
    shelf.folder(f"{HITS}/dir.mp3")

    shelf.track(
        f"{REISSUE}/1.m4a",
        size=MIB,
        comment="ripped",
        raw_keys=["covr"],
        title="song!",
        seconds=202,
    )
    shelf.track(
        f"{REISSUE}/2.m4a",
        size=MIB,
        raw_keys=["covr", "©nam", "covr", None],
        modified=None,
    )
    shelf.track(f"{REISSUE}/3.m4a", size=None, raw_keys=["Covr", "trkn"], seconds=None)
    shelf.track(
        f"{REISSUE}/4.ogg", size=0, raw_keys=None, seconds=0, title=[], composer="  "
    )

    shelf.track(
        f"{OTHER_HITS}/1.mp3",
        raw_keys=["COMM::eng", "PRIV:a", "TXXX:PRIV:b", "APIC:front"],
        genre="Jazz",
    )
    shelf.track(f"{OTHER_HITS}/2.mp3", error="")
    shelf.file(f"{OTHER_HITS}/3.mp3")
    shelf.track(f"{OTHER_HITS}/4.mp3")
    shelf.unlist(f"{OTHER_HITS}/4.mp3")

    shelf.tracks(DELUXE, "tracknumber", "1/9", "1", "4", "x", " 5", "0")
    shelf.track(f"{DELUXE}/7.mp3", tracknumber="2", title="Song", seconds=900)
    shelf.track(f"{BOX}/CD1/1.ogg", date=None)
    shelf.track(f"{BOX}/CD1/Bonus/1.ogg")
    shelf.folder(f"{BOX}/CD2", modified=BASE_TIMESTAMP)
    shelf.file(f"{BOX}/cover.jpg")
    shelf.folder("/music/Abc/Empty (2000) [MP3]")
    shelf.tracks(
        "/music/Abc/Misc", "date", "1987-02-03", "1987", "1986", album="Odds: Ends"
    )
    shelf.tracks("/music/Abc/Untitled", "date", None)
    shelf.tracks("/music/Abc/two discs/CD1", "date", "1993")
    shelf.folder("/music/Abc/Photos")
    shelf.track("/music/Orphan/Lost (2000) [MP3]/1.mp3")
    shelf.unlist("/music/Orphan")
    shelf.file("/music/Xyz/Null Map (07) [FLAC]/1.mp3")
    shelf.add("raw_tags", path="/music/Xyz/Null Map (07) [FLAC]/1.mp3")
    for name in SIMILAR_NAMES:
        shelf.folder(f"/music/{name}")


def _add_year_cases(shelf: Shelf) -> None:
    shelf.tracks(DATES, "date", "1969-01-02", "01-02-1969", "1970", None, "")
    shelf.track(f"{DATES}/6.ogg", date="1969-01-02")
    shelf.track(f"{DATES}/7.ogg", date=None)
    for album, title, release_year in (
        (FOLDER_YEAR_CORRECT, "Folder Right", 1999),
        (TAG_YEAR_CORRECT, "1999", 2000),
    ):
        shelf.tracks(album, "date", "2000-03-01", None)
        shelf.answer("Years", title, f"1 May {release_year}")
    shelf.tracks(NEITHER_YEAR_CORRECT, "date", "2000-03-01")
    shelf.answer("Years", "Neither", "2005")
    shelf.tracks(RENAME_BLOCKED, "date", "1981-01-01")
    shelf.folder(RENAME_BLOCKED.replace("1980", "1981"))
    shelf.answer("Years", "Blocked", "1981")

    # Chained renames: the first folder's target path is free only after the second folder is renamed.
    shelf.tracks(f"{RENAME_CHAIN_WAITING}/A", "date", "1971-01-01")
    shelf.answer("Years", "Queue A", "1971")
    shelf.tracks(f"{RENAME_CHAIN_VACATING}/B", "date", "1972-01-01")
    shelf.answer("Years", "Queue B", "1972")

    # Two discs with conflicting years cannot be retagged, so the folder's year oscillates and never converges.
    for disc, year in (("A", 1961), ("B", 1962)):
        shelf.track(f"{OSCILLATING_YEAR}/{disc}/1.ogg", date=f"{year}-01-01")
        shelf.answer("Years", f"Restless {disc}", str(year))


def _add_year_sheet_cases(shelf: Shelf) -> None:
    shelf.sheet(
        "album_path,year,tagged,release_year,result",
        f"{FOLDER_YEAR_CORRECT},1999,2000-03-01,2000,Tag",
        f'{FOLDER_YEAR_CORRECT},1999,"2000-03-01, ""or so""",1999.0,Folder',
        f"{TAG_YEAR_CORRECT},1999,2000-03-01,2000,Tag",
        f"{RENAME_BLOCKED},1980,1981-01-01,1981,Tag",
        f"{BOX}/CD1,1990-1995,,1991,Tag",
        f"{BOX}/CD2,1990-1995,,0993,Tag",
        f"{DATES},1969,,1969,Tag",
        f"{NEITHER_YEAR_CORRECT},,,n/a,",
        "/music/Gone/Gone (1999) [MP3],1999,,1999,Folder",
        "",
        None,
        "# stopped here",
        f'"{HITS},1999,,1998,Tag',
        f'{HITS},19"99,,1998,Tag',
        f"{HITS},1999,,1998,Tag,remark",
        '"",1999,,1998,Tag',
    )


def _add_lookup_cases(shelf: Shelf) -> None:
    # Deliberately malformed API responses and HTML pages.
    page_names = ("plain", "decoys", "commented", "undated", "gone", "bare")
    responses = {
        "cut off": '{"album": {"url": "u:plain", "image": [',
        "trailing": '{"album": {"url": "u:plain"}} and more',
        "second member": '{"album": {"url": "u:plain"}},"x":1',
        "second value": '{"album": {"url": "u:plain"}},1',
        "closed early": '{"album": {"url": "u:plain"}},""]',
        "repeated key": '{"a": 1, "a": 2, "album": {"b": 1, "url": "u:plain", "b": 2}}',
        "single quotes": "{'album': {'url': 'u:plain'}}",
        "number": '{"album": {"url": 7}}',
        "html": "<html>Try again</html>",
        "null": None,
        **{name: f'{{"album": {{"url": "u:{name}"}}}}' for name in page_names},
        **{
            f"shared {index}": '{"album": {"url": "u:\\u0070lain"}}'
            for index in range(4)
        },
    }
    for album, response in responses.items():
        shelf.add(
            "album_info",
            artist="Web",
            album=album,
            response_json=response,
            fetched_at=BASE_TIMESTAMP,
        )
    shelf.repeat("album_info")
    shelf.add(
        "album_info",
        artist="Web",
        album="null",
        response_json=responses["plain"],
        fetched_at=OLD_TIMESTAMP,
    )
    pages = {
        "u:plain": make_album_page("\n\t 3 May&nbsp;1984 <b>!</b>")
        + make_album_page("1985"),
        "u:decoys": (
            '<dt class="catalogue-metadata-heading-small">Release Date</dt><dd>2024</dd>'
            '<dt class="catalogue-metadata-heading">Release Date (reissue)</dt><dd>2023</dd>'
            '<dt id="x" class="wide catalogue-metadata-heading bold">Release Date</dt> <dd class="a">1986</dd>'
        ),
        "u:commented": (
            f"<!-- {make_album_page('1900')} -->"
            '<dt title="a>b" class="catalogue-metadata-heading">Release Date</dt><dd title="c>1901">1999</dd>'
        ),
        "u:undated": make_album_page("to be announced"),
        "u:gone": None,
        "u:bare": "<html></html>",
    }
    for url, html in pages.items():
        shelf.add("album_pages", url=url, html=html, fetched_at=BASE_TIMESTAMP)
    shelf.add(
        "album_pages",
        url="u:gone",
        html=make_album_page("1990"),
        fetched_at=OLD_TIMESTAMP,
    )


def _add_cover_cases(shelf: Shelf) -> None:
    shelf.track(
        f"{EMBEDDED_COVER}/1.mp3", picture=("image/gif", b"GIF89a made-up picture")
    )
    shelf.track(f"{EMBEDDED_COVER}/2.mp3", picture=("image/jpeg", JPEG))
    shelf.track(f"{BROKEN_PICTURE}/1.mp3", picture=(None, b""))
    shelf.track(f"{BROKEN_PICTURE}/2.mp3", picture=("image/jpeg", JPEG))
    shelf.track(f"{COVER_PATH_CONFLICT}/1.mp3", picture=("image/jpeg", JPEG))
    shelf.file(f"{COVER_PATH_CONFLICT}/folder.jpg", hidden=True)
    shelf.file(f"{COVER_PATH_CONFLICT}/folder.webp", size=None, hidden=True)
    shelf.answer("Art", "In the Way", image="i:stock")
    shelf.track(
        "/music/Art/No Image (2001) [MP3]/1.mp3", picture=("image/svg+xml", b"<svg/>")
    )
    shelf.track(f"{HAS_COVER}/1.mp3", picture=("image/png", JPEG))
    shelf.track(f"{HAS_COVER}/2.mp3", raw_keys=["APIC:"])
    shelf.file(f"{HAS_COVER}/Cover.jpg")

    for album in (
        DOWNLOADABLE_COVER,
        *(f"/music/Art/Download ({year}) [MP3]" for year in range(2002, 2006)),
    ):
        shelf.track(f"{album}/1.mp3")
    shelf.answer("Art", "Download", image="i:stock")
    shelf.add("cover_blobs", url="i:stock", content=WEBP, fetched_at=BASE_TIMESTAMP)
    shelf.repeat("cover_blobs", 4)
    shelf.track(f"{NO_COVER_BYTES}/1.mp3")
    shelf.answer("Art", "Ça va* ~ a+b", image="i:empty")
    shelf.add("cover_blobs", url="i:empty", content=WEBP, fetched_at=OLD_TIMESTAMP)
    shelf.add("cover_blobs", url="i:empty", content=b"", fetched_at=BASE_TIMESTAMP)

    shelf.track(f"{DUPLICATE_COVERS}/1.mp3")
    for name, size, hidden in (
        ("a.PNG", 90, True),
        ("b.png", 90, True),
        ("c.gif", None, True),
        ("d.gif", 5, True),
    ):
        shelf.file(f"{DUPLICATE_COVERS}/{name}", size, hidden)
    shelf.file(f"{DUPLICATE_COVERS}/folder.PNG", size=10)
    shelf.track(f"{COVER_NAME_TAKEN}/1.mp3")
    shelf.file(f"{COVER_NAME_TAKEN}/scan.jpg", hidden=True)
    shelf.folder(f"{COVER_NAME_TAKEN}/folder.jpg")
    shelf.track(f"{BLANK_COVER}/1.mp3")
    shelf.file(f"{BLANK_COVER}/folder.webp", size=0)
    shelf.file(f"{BLANK_COVER}/Cover.jpg", hidden=True)


def _add_review_cases(shelf: Shelf) -> None:
    shelf.tracks(
        "/music/Various Artists/Mix (2002) [MP3]",
        "albumartist",
        "Various Artists",
        "VA",
        "V.A.",
        None,
    )

    shelf.tracks(
        GUEST_ARTISTS,
        "artist",
        "Band feat. X",
        "BAND",
        None,
        "Band",
        albumartist="Various",
    )
    shelf.track(f"{GUEST_ARTISTS}/5.ogg", albumartist=None)
    shelf.decide("artist_either", GUEST_ARTISTS, "set_both")
    shelf.decide("artist_both", GUEST_ARTISTS, "drop_album_artist")
    shelf.decide("artist_either", GUEST_ARTISTS, "flag", note=SPECIAL_CHARS_NOTE)
    shelf.decide("artist_either", GUEST_ARTISTS, "rename_artist", "Abc")
    shelf.decide("artist_either", GUEST_ARTISTS, "ignore", "Temp MultiDisc")
    shelf.decide("artist_either", GUEST_ARTISTS, "skip")
    shelf.decide("artist_either", GUEST_ARTISTS, "set_album_artist")
    shelf.decide("artist_untagged", GUEST_ARTISTS, "set_artist")
    for rule, action in (
        ("genre", "flag"),
        (None, "skip"),
        ("album_name", None),
        ("album_name", "flag"),
    ):
        shelf.decide(rule, None, action)

    shelf.tracks(UNTAGGED, "artist", None, "Zwei", "Deux", "D u o", albumartist=None)
    shelf.decide("artist_untagged", UNTAGGED, "set_album_artist")
    shelf.decide("artist_untagged", UNTAGGED, "rename_artist", "not used")
    shelf.decide("artist_untagged", UNTAGGED, "ignore", "Artist DirChar")
    shelf.decide("artist_untagged", UNTAGGED, "ignore", "Artist DirChar")

    shelf.tracks(EXCUSED, "album", "EXCUSED", "Ex", None, artist="Someone")
    shelf.excuse(EXCUSED, "artist mix")
    shelf.repeat("album_exceptions", 4)
    shelf.excuse(EXCUSED, "Albums")
    shelf.excuse(HITS, "Album ExtraInfo")
    shelf.excuse(None, "Artist Mix")
    shelf.excuse(HITS, None)
    shelf.excuse(BOX, "Artist Mix")
    shelf.decide("album_name", EXCUSED, "set_album")
    shelf.decide("album_name", EXCUSED, "rename_album", "a/b")
    shelf.decide("album_name", EXCUSED, "flag", note="")
    shelf.tracks(
        "/music/Éli/A_B (2002) [MP3]",
        "artist",
        "ÉLI",
        "E\N{COMBINING ACUTE ACCENT}li",
        album="A/B",
    )
    shelf.tracks(SELF_TITLED, "album", "Trio II", "Trio $1")
    shelf.decide("album_name", SELF_TITLED, "rename_album")

    shelf.tracks(MULTI_DISC, "discnumber", "0", None, "1", "1", "1", "1", "1")
    selections = [
        ("2", "2-3"),
        (" 03 ", "1, 3"),
        ("4", "6-99"),
        ("5", "1-2,4"),
        ("6", "1,8"),
        ("7", "3-2"),
    ]
    for value, selection in [
        *selections,
        ("two", "1"),
        (None, "1"),
        ("8", None),
        ("9", "0-2"),
    ]:
        shelf.decide("mixed_discs", MULTI_DISC, "set_disc_selected", value, selection)
    shelf.tracks(WITH_SLASH, "discnumber", "1", "1/1")
    shelf.decide("mixed_discs", WITH_SLASH, "drop_disc")
    shelf.decide("mixed_discs", WITH_SLASH, "set_disc")
    shelf.tracks("/music/Band/Zeros (2002) [MP3]", "discnumber", "0", "0")
    shelf.tracks("/music/Band/Nulls (2002) [MP3]", "discnumber", None, None)
    shelf.tracks("/music/Band/Double (2002) [MP3]", "discnumber", "1", "2")
    shelf.decide("mixed_discs", "/music/Band/Double (2002) [MP3]", "flag")
    shelf.tracks("/music/Band/Double (2012) [MP3]", "discnumber", "1", "1")
    shelf.excuse("/music/Band/Double (2012) [MP3]", "Temp MultiDisc", "Band", "Double")


def _add_alias_cases(shelf: Shelf) -> None:
    for folder, tag_artist in {
        "Echo": "Alpha",
        "Delta": "Echo",
        "Bravo": "Delta",
        "Kilo": "Lima",
        "Lima": "Kilo",
    }.items():
        shelf.tracks(f"/music/{folder}/Alias (2002) [MP3]", "artist", tag_artist, "")
        shelf.excuse(f"/music/{folder}/Alias (2002) [MP3]", "Artist Info-AKA")


def _add_edit_cases(shelf: Shelf) -> None:
    first_track = f"{EDITED}/1.mp3"
    second_track = f"{EDITED}/2.mp3"
    shelf.track(
        first_track,
        picture=("image/jpeg", JPEG),
        raw_keys=["TIT2", None, "APIC:"],
        genre=["a", None, "b"],
    )
    shelf.track(second_track, date="2003-01-01")
    shelf.edit_tag(first_track, "date", "set", "2003", "2004")
    shelf.repeat("tag_edits", 4)
    shelf.edit_tag(first_track, "date", "delete", "2003", seconds=100)
    shelf.edit_tag(first_track, "date", "delete", seconds=200)
    shelf.edit_tag(first_track, "date", "set", None, "2005", seconds=9000)
    shelf.edit_tag(first_track, "APIC:", "drop_raw")
    shelf.edit_tag(first_track, "title", "delete", seconds=9001)
    shelf.edit_tag(first_track, "title", "set")
    shelf.edit_tag(first_track, None, "delete")
    shelf.edit_tag(None, "date", "SET", new="1")
    shelf.edit_tag(f"{OTHER_HITS}/2.mp3", "date", "delete")
    shelf.edit_tag("/music/nowhere.mp3", "date", "delete")
    shelf.edit_tag("/music/Xyz/Null Map (07) [FLAC]/1.mp3", "date", "set", new="2007")
    shelf.event(first_track, "put", 50, error="half copied")
    shelf.event(first_track, "put", 100, date="2004")
    shelf.event(first_track, "put", 12_601, title=None)

    shelf.file(f"{EDITED}/back.jpg", hidden=True)
    shelf.file(f"{EDITED}/x.txt")
    shelf.file(f"{EDITED}/y.txt")
    shelf.file(f"{EDITED}/gap/deep/z.txt")
    shelf.unlist(f"{EDITED}/gap")
    shelf.edit_file(second_track, "create", content=b"first")
    shelf.edit_file(second_track, "create", content=b"second")
    shelf.repeat("file_edits", 4)
    shelf.edit_file(second_track, "create", content=b"")
    shelf.edit_file(second_track, "delete")
    shelf.edit_file(f"{EDITED}/back.jpg", "unhide")
    for path, op in (
        (EDITED, "delete"),
        (first_track, "unhide"),
        (first_track, "chmod"),
        (None, "delete"),
    ):
        shelf.edit_file(path, op)
    for path in (first_track, f"{EDITED}/", f"{EDITED}/gap/new.txt", "new.txt"):
        shelf.edit_file(path, "create", content=b"text")
    # Stale tag rows of deleted files, at paths that listed files are about to be moved to.
    for stale_path in (
        f"{EDITED}/one",
        "/music/Final/Edit (2003) [MP3]/one",
        "/music/Years/1999 (2000) [MP3]/2",
    ):
        shelf.add("raw_tags", path=f"{stale_path}.mp3", tags=[("title", ["stale"])])
    renames = [
        ("/music/Edit", "/music/Draft"),
        ("/music/Edit", "/music/Final"),
        ("/music/Edit", "/music/a/b"),
        (EDITED, "/music/Edit/Edit (2003) [MP3]"),
        (first_track, f"{EDITED}/one.mp3"),
        (f"{EDITED}/x.txt", f"{EDITED}/y.txt"),
        (f"{EDITED}/y.txt", f"{EDITED}/x.txt"),
        (EXCUSED, EXCUSED.replace("Excused", "Moved")),
        *(
            (f"/music/{name}", "/music/Contested")
            for name in ("Echo", "Delta", "Kilo", "Lima")
        ),
        ("/music/Nobody", "/music/Somebody"),
        ("/music/Xyz", None),
    ]
    for path, new_path in renames:
        shelf.edit_file(path, "rename", new_path)


def _add_event_cases(shelf: Shelf) -> None:
    shelf.tracks(WATCHED, "genre", None, None, None)
    shelf.event(f"{WATCHED}/1.mp3", "delete", 600)
    shelf.event(f"{WATCHED}/1.mp3", "put", 0, delay=3601, date="2004-01-01")
    shelf.event(
        f"{WATCHED}/2.mp3",
        "put",
        1200,
        artist="Other",
        albumartist="VA",
        album="Else",
        date=None,
    )
    shelf.repeat("library_events", 4)
    shelf.event(f"{WATCHED}/3.mp3", "delete", 1800.000001)
    shelf.event(f"{WATCHED}/3.mp3", "put", 1800.000001, size=4 * MIB, delay=3600)
    shelf.event(f"{WATCHED}/3.mp3", "PUT", 5000)
    shelf.event(f"{WATCHED}/3.mp3", None, 5000)
    shelf.event(f"{WATCHED}/unknown.JPG", "delete", 86_399)
    shelf.event(f"{EXCUSED}/9.mp3", "put", 86_400, artist="Other", size=None)
    shelf.event("/music/Fleeting/1.mp3", "put", 10)
    shelf.event("/music/Fleeting/1.mp3", "delete", 20)

    # Audio directly in the album folder makes the disc folder a plain subfolder.
    # Adding the missing artist folder gives the orphaned album a parent.
    shelf.track(f"{NESTED}/CD1/1.mp3")
    shelf.event(f"{NESTED}/intro.mp3", "put", 30)
    shelf.event("/music/Orphan", "put", 40, size=None, is_dir=True)

    move_chain = ["a", "b", "c", "a", "d", "e", "f"]
    shelf.event("/music/Moves/a", "put", 0)
    for step, (source, target) in enumerate(
        zip(move_chain, move_chain[1:], strict=False)
    ):
        shelf.event(
            f"/music/Moves/{target}",
            "put",
            100 * (step // 2),
            moved_from=f"/music/Moves/{source}",
        )
    shelf.event("/music/Moves/self", "put", 700, moved_from="/music/Moves/self")
    for copy_index in range(4):
        shelf.event(
            f"/music/Moves/copy{copy_index}", "put", 800, moved_from="/music/Moves/f"
        )
