"""Generate a small synthetic test dataset with edge cases and deliberately corrupted values.

Values are sampled from small pools to produce duplicate keys, tied timestamps and NULLs wherever the schemas allow.
"""

import csv
import hashlib
import io
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cratewise.schemas import TABLES
from tests.packing import tar_bytes, zip_bytes

# Daylight saving time starts in New York on this date, skipping an hour.
START = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)

ROOTS = {
    1: "D:\\AA",
    2: "D:\\cleaned",
    3: "E:\\",
    4: "D:\\AA",
    6: "d:\\aa",
    7: "F:\\empty",
}
FOLDERS = [
    ".",
    "temp",
    "TEMP\\x",
    "temporary",
    "master",
    "Master\\É",
    "a\\b",
    "a\\\\b",
    "a\\",
    "\\a",
    ".\\a",
    "音_%",
]
NAMES = ["a.mp3", "A.MP3", "a.flac", "a.wav", ' rain, "door"\n.ogg']
NAMES += ["é.zip", "e\u0301.zip", ".zip", "雨.", "😀", "\uffee"]
HASHES = [None, "", "a" * 32, "A" * 32, "b" * 32, "b" * 32 + "\n", "c" * 40, "d" * 64]
SIZES = [None, 0, 0, 5, 5, 7, 5_000_000_000]
TIMES = [None, 0.0, -1.5, 1.6e9, 1.6e9, 1.7e9, 1_709_251_199.5, 1_709_251_200.0, 1e300]


def write_edge_case_tables(output_dir, seed):
    rng = random.Random(seed)
    entries = _random_entries(rng)
    archives = [
        (row["library_id"], row["full_path"]) for row in rng.sample(entries, 30)
    ] + [(9, "Z:\\gone.zip")]
    disk_files = _random_disk_files(rng)
    tables = {
        "libraries": [
            {
                "id": library_id,
                "name": "disk",
                "root_path": root,
                "note": rng.choice([None, ""]),
                "created_at": _random_time(rng),
            }
            for library_id, root in ROOTS.items()
        ],
        "folder_preferences": _make_preferences(),
        "file_entries": entries,
        "archive_members": _random_members(rng, archives),
        "archive_listings": [
            _random_listing(rng, listing_id, rng.choice(archives[:12]))
            for listing_id in range(40)
        ],
        "csv_imports": [
            _random_import(rng, import_id)
            for import_id in rng.sample(range(-5, 200), 60)
        ],
        "disk_files": disk_files,
        "flat_index_rows": _random_flat_rows(rng, disk_files),
        "scan_sightings": _with_duplicates(rng, _random_sightings(rng, entries)),
        "review_actions": _with_duplicates(
            rng,
            [
                _random_review_action(rng, action_id, len(entries))
                for action_id in range(900)
            ],
        ),
        "deletion_log": _with_duplicates(
            rng,
            [
                _random_deletion_event(rng, event_id, len(entries))
                for event_id in range(900)
            ],
        ),
    }
    tree_libraries, tree_entries = _make_stale_catalog(random.Random(seed), disk_files)
    tables |= {
        "tree_libraries": tree_libraries,
        "tree_entries": tree_entries,
        "tree_members": [],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])),
            output_dir / f"{name}.parquet",
        )


def _random_time(rng):
    return START + timedelta(
        hours=rng.choice([0, 0, 1, 21.5, 168, 169]),
        microseconds=rng.choice([0, 0, -1, 1]),
    )


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10)


def _make_preferences():
    rules = [
        (3, None, "d:\\aa\\MASTER"),
        (1, "D:\\AA\\Master\\É", "D:\\AA\\master\\é"),
        (2, "D:\\cleaned", "D:\\cleaned"),
        (120, "E:\\temp", "E:\\音__"),
        (0, None, None),
        (1, "/cleaned", "/CLEANED"),
    ]
    return [
        dict(zip(TABLES["folder_preferences"].names, (10 * i, *rule)))
        for i, rule in enumerate(rules)
    ]


def _random_entries(rng):
    files = []
    for _ in range(450):
        digest = rng.choice(HASHES) if rng.random() < 0.5 else f"h{rng.randrange(40)}"
        library_id = rng.choice([1, 1, 1, 2, 3, 4, 6, 9])
        files.append(
            (
                library_id,
                rng.choice(FOLDERS),
                rng.choice(NAMES),
                rng.choice(SIZES),
                digest,
            )
        )
    for album in range(45):
        library_id = rng.choice([1, 2, 3, 9])
        first_track = rng.randrange(10)
        for track in range(first_track, first_track + rng.choice([2, 4, 4, 6])):
            files.append(
                (
                    library_id,
                    f"music\\{album}\\disc",
                    f"{track}.wav",
                    100 + track,
                    f"t{track}",
                )
            )
    rows = []
    for i, (library_id, parent, name, size, digest) in enumerate(files):
        root = (
            ROOTS.get(library_id, "Z:")
            .upper()
            .rstrip("\\")
            .replace("CLEANED", "cleaned")
        )
        rows.append(
            {
                "id": i - 3,
                "library_id": library_id,
                "full_path": "\\".join(
                    [root, name] if parent == "." else [root, parent, name]
                ),
                "parent_path": parent,
                "name": name,
                "ext": rng.choice([None, "", *[name.rpartition(".")[2].lower()] * 8]),
                "is_dir": int(rng.random() < 0.03),
                "is_archive": int(name.endswith("zip")),
                "size_bytes": size,
                "mtime": rng.choice(TIMES),
                "hash_algo": rng.choice([None, "md5", "md5", "MD5", "sha1", "sha256"]),
                "hash_value": digest,
            }
        )
    return rows


def _random_members(rng, archives):
    rows = []
    for i, (library_id, path) in enumerate(archives):
        first_track = rng.randrange(3)
        members = [
            (f"{track}.wav", 100 + track)
            for track in range(first_track, first_track + rng.choice([2, 7, 10]))
        ]
        if i % 3 == 0:
            members += [(rng.choice(NAMES), rng.choice(SIZES)) for _ in range(6)]
        for name, size in [*members, members[0], (None, 9)]:
            rows.append(
                {
                    "id": 2 * len(rows),
                    "library_id": library_id,
                    "archive_full_path": path,
                    "archive_entry_id": rng.choice([None, rng.randrange(700)]),
                    "member_path": (
                        path
                        if name is None
                        else rng.choice(["", "x.y/", "x\\y/z\\"]) + name
                    ),
                    "member_size": size,
                    "hash_value": rng.choice([*HASHES, f"t{(size or 0) - 100}"]),
                }
            )
    return rows


def _random_listing(rng, listing_id, archive):
    line_pool = [
        *[
            "",
            "",
            " \t",
            "Path = a/b=c.WAV",
            "\tPath=x.y\\.z ",
            "Path =",
            "path = no",
            "Old Path = no",
            "Path",
        ],
        *[
            "Path = a\rb.",
            "Path = é\u2028.Z",
            "Size = 12",
            "Size = +3",
            "Size=-4",
            "Size = 1.5",
            "Size = ٣",
            "Size =",
        ],
        *[
            "Size = 9223372036854775808",
            "Packed Size = 8",
            "Attributes = D_",
            "Attributes = AD",
            "Encrypted = +",
        ],
        *["Encrypted = ++", "Method = m3:22 x", "Method =", "-----------"],
    ]
    lines = rng.choices(line_pool, k=rng.randrange(40))
    for _ in range(rng.randrange(3)):
        lines.insert(rng.randrange(8), rng.choice(["----------", " ----------\t"]))
    text = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines) + rng.choice(
        ["", "Path = last"]
    )
    return {
        "listing_id": listing_id,
        "library_id": archive[0],
        "archive_full_path": archive[1],
        "listed_at": _random_time(rng),
        "exit_code": rng.choice([0, 0, 0, 0, 2, None]),
        "listing": rng.choice([None, "", *[text] * 8]),
    }


def _random_csv_text(rng, valid_values, invalid_values):
    """Generate CSV text with fields sampled from ``valid_values`` and, in some files, ``invalid_values``."""
    error_rate = rng.choice([0, 0, 0, 0.2])
    header = [name for name in [*valid_values, "extra"] if rng.random() >= error_rate]
    rng.shuffle(header)
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\ufeff"]))
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 4, 15])):
        pools = [
            (invalid_values if rng.random() < error_rate else valid_values).get(
                name, [""]
            )
            for name in header
        ]
        record = [rng.choice(pool) for pool in pools] + rng.choice(
            [[], [], ["surplus"]]
        )
        writer.writerow(record[:2] if rng.random() < error_rate else record)
        buffer.write(rng.choice(["", "", "\n", "\r\n"]))
    return buffer.getvalue().rstrip("\r\n") if rng.random() < 0.3 else buffer.getvalue()


def _random_import(rng, import_id):
    strings = [*NAMES, " ", 'x\r\n"y",\n\nz\\', '"', "\ufeff", "#", "NULL"]
    valid_ints = ["", "0", "+5", "005", "5000000000"]
    valid_floats = ["", "", "1", "-1.5", ".5", "5.", "1.6E+9"]
    invalid_ints = [" 5", "5\n", "1.0", "1e3", "٣", "1_0", "9223372036854775808", "-"]
    invalid_floats = ["NaN", "inf", "1d", "0x1p3", "1 ", ".", "1e"]
    timestamps = [
        "",
        "2024-03-10T02:30:00",
        "1969-12-31T23:59:59",
        "2023-02-29T00:00:00",
        "2023-01-01 00:00:00",
        "2023",
    ]
    hash_values = {
        "hash_algo": ["", "md5"],
        "hash_value": ["", *"abcdefghijklmnopqrstuvwxyz"],
    }
    entry_values = {
        **dict.fromkeys(["full_path", "name"], strings),
        **dict.fromkeys(["is_dir", "is_archive"], ["", "0", "0", "-0", "1"]),
        **{
            "parent_path": FOLDERS,
            "ext": ["", "MP3"],
            "size_bytes": valid_ints,
            "mtime": valid_floats,
            "mtime_iso": timestamps,
        },
    }
    member_values = {
        "archive_full_path": strings,
        "member_path": strings,
        "member_size": valid_ints,
        "member_mtime": valid_floats,
    }
    invalid_values = {
        **dict.fromkeys(["size_bytes", "member_size"], invalid_ints),
        **dict.fromkeys(["is_dir", "is_archive"], ["no", "2147483648"]),
        **dict.fromkeys(["mtime", "member_mtime"], invalid_floats),
    }
    return {
        "import_id": import_id,
        "library_name": rng.choice(["", *NAMES]),
        "root_path": rng.choice(list(ROOTS.values())),
        "requested_at": _random_time(rng),
        "entries_csv": rng.choice(
            [
                "",
                *[_random_csv_text(rng, entry_values | hash_values, invalid_values)]
                * 15,
            ]
        ),
        "members_csv": rng.choice(
            [None, _random_csv_text(rng, member_values | hash_values, invalid_values)]
        ),
    }


def _random_disk_files(rng):
    inner_zip = zip_bytes(
        ("in.txt", b"abc"),
        ("deep.TGZ", tar_bytes(("core", b""), mode="w:gz")),
        ("bad.tar", b"junk"),
    )
    zip_pool = [
        zip_bytes(
            ("d/", b""),
            ("d/é.WAV", b"abc"),
            ("d/é.WAV", b"other"),
            ("in.zip", inner_zip),
            (".zip", inner_zip),
        ),
        zip_bytes(
            ("locked.zip", inner_zip),
            (' "a",\r\n.b ', b"x"),
            method=0,
            encrypted=["locked.zip"],
        ),
        zip_bytes(("x.rar", b"Rar!"), ("none.zip", zip_bytes()), method=12),
        zip_bytes(),
        inner_zip[:-30],
        b"",
    ]
    words = [f"w{i}" for i in range(40)]

    def random_text():
        start = rng.randrange(8)
        selected_words = words[start : start + rng.choice([2, 11, 12, 20, 20, 21])]
        return rng.choice([" ", "\t\r\n", "\v", "\u00a0"]).join(
            rng.choice([str.lower, str.upper])(w) for w in selected_words
        )

    content_factories = {
        "a.zip": lambda: rng.choice(zip_pool),
        "B.ZIP": lambda: rng.choice(zip_pool),
        "t.tar": lambda: rng.choice(
            [tar_bytes(("d/", b""), ("d/in.zip", inner_zip)), tar_bytes(), inner_zip]
        ),
        "t.tgz": lambda: rng.choice(
            [tar_bytes(("a.mp3", b"abc"), mode="w:gz"), tar_bytes(("a.mp3", b"abc"))]
        ),
        "t.tar.gz": lambda: tar_bytes(("a.mp3", b"abc"), mode="w:gz"),
        **dict.fromkeys(
            ["n.txt", "w.LRC", ".txt"],
            lambda: rng.choice([b"", b"", b"", b"\xff"]) + random_text().encode(),
        ),
        **dict.fromkeys(
            [*NAMES, "r.rar", "s.7z", "_x#?*:{[\\", "x.txt\n"],
            lambda: rng.choice([b"", b"abc", b"abd"]),
        ),
    }
    rows = [
        {
            "full_path": "/empty/d.zip",
            "root_path": "/empty",
            "is_dir": 1,
            "modified_at": START,
        }
    ]
    for root in ["/aa", "/aa2", "/cleaned", "/mnt/素 材"]:
        rows.append(
            {
                **rows[0],
                "full_path": f"{root}/up",
                "root_path": root,
                "link_target": "..",
            }
        )
        for folder in ["", "/TEMP", "/temp/.x", "/_y/a b%20"]:
            for name in rng.sample(sorted(content_factories), 16):
                rows.append(
                    {
                        "full_path": f"{root}{folder}/{name}",
                        "root_path": root,
                        "is_dir": 0,
                        "modified_at": rng.choice(
                            [
                                _random_time(rng),
                                datetime(1969, 5, 1, 0, 0, 0, 500, timezone.utc),
                            ]
                        ),
                        "content": (
                            None if rng.random() < 0.05 else content_factories[name]()
                        ),
                    }
                )
            rows.append(
                {
                    **rows[-1],
                    "full_path": f"{root}{folder}/link {name}",
                    "link_target": name,
                }
            )
    return rows


def _make_stale_catalog(rng, disk_files):
    """Build a stale file tree catalog whose IDs collide with the main catalog's. Library 5 has no library row."""
    library_ids_by_root = {
        "/aa": 1,
        "/aa2": 2,
        "/cleaned": 9,
        "/empty": 4,
        "/mnt/素 材": 5,
    }
    registered_roots = {1: "/aa", 2: "/aa2/", 9: "/cleaned", 4: "/empty"}
    libraries = [
        {"id": library_id, "name": "disk", "root_path": root, "created_at": START}
        for library_id, root in registered_roots.items()
    ]
    entries = []
    for row in disk_files + rng.sample(disk_files, 5):
        content = row.get("content") or b""
        algorithm = rng.choice(["md5", "sha1", "sha1"])
        digest = hashlib.new(
            algorithm, rng.choice([content] * 5 + [b"abc"])
        ).hexdigest()
        path = row["full_path"] + rng.choice([""] * 12 + [" gone"])
        parent, _, name = path[len(row["root_path"]) + 1 :].rpartition("/")
        entries.append(
            {
                "id": len(entries),
                "library_id": library_ids_by_root[row["root_path"]],
                "full_path": path,
                "parent_path": parent or ".",
                "name": name,
                "ext": rng.choice([None, *[name[-3:]] * 4]),
                "is_dir": row["is_dir"],
                "is_archive": 0,
                "size_bytes": rng.choice([len(content)] * 8 + [None, 5]),
                "mtime": rng.choice(
                    [row["modified_at"].timestamp()] * 4 + [None, 1e300]
                ),
                "hash_algo": algorithm,
                "hash_value": rng.choice([digest] * 4 + HASHES[:4]),
            }
        )
    return libraries, entries


def _random_flat_rows(rng, disk_files):
    versions = [
        (
            row["root_path"],
            row["full_path"],
            len(row["content"]) + rng.choice([0, 0, 1]),
            f"{row['modified_at']:%FT%T}",
        )
        for row in rng.sample(
            [row for row in disk_files if row.get("content") is not None], 80
        )
    ]
    for _ in range(60):
        root = rng.choice(["E:", "D:\\AA", "D:\\AAB"])
        path = "\\".join(
            [root, *rng.sample(FOLDERS, rng.randrange(2)), rng.choice(NAMES)]
        )
        for _ in range(2):
            versions.append(
                (
                    rng.choice(["E:\\", "D:\\AA"]),
                    path,
                    rng.choice([0, 5]),
                    rng.choice(["2020", "2021"]),
                )
            )
    return [
        {
            **dict(
                zip(
                    [
                        "root_path",
                        "archive_path",
                        "archive_size_bytes",
                        "archive_mtime_iso",
                    ],
                    version,
                )
            ),
            "archive_hash": rng.choice(HASHES) or None,
            "entry_path_in_archive": rng.choice([None, *NAMES]),
            "entry_size_bytes": rng.choice(SIZES),
            "is_dir": rng.choice([0, 0, 1]),
            "is_encrypted": rng.choice([0, 1]),
            "method": rng.choice([None, "Store", "Store", "store"]),
        }
        for version in versions
        for _ in range(rng.choice([1, 1, 2, 14]))
    ]


def _random_sightings(rng, entries):
    rows = []
    for entry in entries:
        for scan_no in {1: [1, 2, 3, 5], 2: [1], 9: [1, 2]}.get(
            entry["library_id"], []
        ):
            path = entry["full_path"] + (".moved" if rng.random() < 0.15 else "")
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                changes = [
                    {"size_bytes": rng.choice(SIZES)},
                    {"mtime": rng.choice(TIMES)},
                ]
                changes += [
                    {"hash_value": rng.choice(HASHES)},
                    {"error_msg": rng.choice(["", "denied"])},
                    {},
                    {},
                ]
                scan_metadata = {
                    "sighting_id": len(rows),
                    "scan_no": scan_no,
                    "seen_at": _random_time(rng),
                    "received_at": _random_time(rng),
                }
                rows.append(
                    {**entry, "full_path": path, **scan_metadata, **rng.choice(changes)}
                )
    return rows


def _random_entry_id(rng, entry_count):
    return 7 if rng.random() < 0.3 else rng.randrange(entry_count + 20)


def _random_review_action(rng, action_id, entry_count):
    return {
        "action_id": action_id,
        "entry_id": _random_entry_id(rng, entry_count),
        "verdict": rng.choice(
            ["approve", "approve", "approve", "reject", "Approve", "set_rank"]
        ),
        "new_rn": rng.choice([None, -1, 0, 1, 2, 9]),
        "reviewer": rng.choice([None, "ana", "bo"]),
        "acted_at": _random_time(rng),
        "received_at": _random_time(rng),
    }


def _random_deletion_event(rng, event_id, entry_count):
    return {
        "event_id": event_id,
        "entry_id": _random_entry_id(rng, entry_count),
        "ts": _random_time(rng),
        "error_msg": rng.choice([None, "", "locked"]),
        "received_at": _random_time(rng),
    }
