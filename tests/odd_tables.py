"""Small edge-case tables for tests. All values, including the corrupted ones, are synthetic."""

import random
import struct
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from reeltally.sources.tables import MOVIE_COLUMNS, SCHEMAS

NAN, INF = float("nan"), float("inf")
MIDNIGHT = datetime(2025, 3, 2, tzinfo=timezone.utc)
HEADER = ",".join(MOVIE_COLUMNS)

# Small enough to compute the expected output of every report by hand.
CSV_EXPORT = f"""{HEADER}
1,"Up, and ""away"" again",Drama/War,9,120,30,1994,Avia,Ko,"two
lines"
2,Second,Drama/ War/Unknown,8,80,9,1994.0,Avia,Lu,
3,No genres,,5,1,1,2001,,,
4,Empty list,[],6,3.1k,1,1949,,,
N/A,Marked id,War,4,7,7,2020,,,
6,Unrated,Drama,0,0,0,1980,,,
7,Unreadable,Drama,NaN,5,5,1980,,,
,No id,Drama,10,5,5,1980,,,
8,Only slashes,/,9,5,5,1980,,,
9,Cut short,Drama,8
"""

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<smallint>": pa.list_(pa.int16()),
    "array<float>": pa.list_(pa.float32()),
}

NON_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "NaN",
    "n/a",
    "Infinity",
    "1e999",
    "8.5d",
    "0x8p0",
    "7,5",
    "８",
    ".",
]
NON_NUMERIC_STRINGS += ["1_0", "8\u00a0", "\x1f8", "8 8", "e5", "--8"]
RATINGS = [
    "1",
    "10",
    "10.0",
    "1e1",
    "7.1",
    "7.15",
    "7.125",
    "8",
    "8.",
    " 8.0\t",
    "+8.345",
    ".5e1",
]
RATINGS = RATINGS * 4 + [
    "\v9\n",
    "0",
    "-0",
    "-1",
    "10.0000001",
    "0.99",
    "250",
    *NON_NUMERIC_STRINGS,
]
COUNTS = [
    "0",
    "-0",
    "3",
    "3.0",
    "-1",
    "1.2e3",
    "9223372036854775807",
    "9223372036854775808",
] * 4
YEARS = [
    "1949.9",
    "1950",
    "1951",
    "1953",
    "1956",
    "1994.0",
    " 2020.9",
    "2021",
    "-0.5",
] * 3
YEARS += ["2147483647.5", "2147483648", "-2147483649", "(1994)", None, "nan"]
IDS = [None, "", "N/A", "#N/A", "1", "01", "9", "10", " 1", *map(str, range(20, 45))]
TITLES = [
    None,
    "",
    "A",
    "a",
    " A",
    'say "hi", ok',
    '"',
    "two\nlines",
    "slash\\",
    "\U0001f3ac" * 21,
]
TITLES += ["～", "x" * 20, "gap\n\nhere", '""quoted""']
GENRES = [
    None,
    "",
    "[]",
    "/",
    "N/A",
    "Unknown",
    " Unknown",
    "Drama/Unknown",
    "[]/Drama",
    "a//a/",
]
GENRES += [
    "Drama",
    "Drama/Comedy",
    "Comedy/Drama",
    "drama",
    "Drama / War",
    "\u00a0War\u3000/ ",
]
GENRES += ["～/\U0001f3ac", "War/War/Comedy/Drama", "\x1cWar\x85", "Talk, Variety"]
PEOPLE = [
    None,
    "",
    "[]",
    " [] ",
    "/",
    "Ko",
    "Ko/Ko",
    " Ko\u2003/Lu",
    "Lu/ko",
    "Unknown",
    "Mi/ /Lu",
]
TEXTS = [
    None,
    "",
    " \t",
    "a b  a",
    "A a, a\u200bb",
    "é e\u0301\u00a0é",
    "x\x1cy\x1fz\x85x\u2028y",
]
TEXTS += [
    "\u3000一 二\u2003一",
    "b c d e f g h i j k l m",
    "a\u180eb \U0001f3ac ～\u1680\u202f",
]


def write(data_dir, tables):
    """Write all tables as Parquet and return the directory; those not in ``tables`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def build_arrow_table(name, rows):
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def shuffle_with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    return rng.sample(rows, len(rows))


def generate_timestamp(rng):
    seconds = rng.choice([None, -1, 0, 0, 0, 1, 3600, 86_399, 86_400, -(2**31)])
    return None if seconds is None else MIDNIGHT + timedelta(seconds=seconds)


def generate_movie_row(rng):
    pools = [
        IDS,
        TITLES,
        GENRES,
        RATINGS,
        COUNTS + NON_NUMERIC_STRINGS,
        COUNTS,
        YEARS,
        PEOPLE,
        PEOPLE,
    ]
    return tuple(rng.choice(pool) for pool in [*pools, [*TEXTS, "end\n"]])


def update(rng, update_id):
    return update_id, generate_timestamp(rng), *generate_movie_row(rng)[:7]


def format_csv_record(rng, fields):
    def format_field(text):
        must_quote = any(char in text for char in ',"\n') or (
            len(fields) == 1 and not text
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else text
        )

    return ",".join(format_field(text or "") for text in fields)


def generate_csv_content(rng, num_records, line_endings):
    lines = [HEADER]
    for _ in range(num_records):
        fields = (generate_movie_row(rng) + ("extra", None))[
            : rng.choice([10] * 12 + [1, 4, 9, 11, 12])
        ]
        lines += [format_csv_record(rng, fields)] + [""] * (rng.random() < 0.1)
    return "".join(line + rng.choice(line_endings) for line in lines)


def generate_movie_files(rng):
    lf_csv = generate_csv_content(rng, 80, ["\n"])
    contents = [
        lf_csv,
        lf_csv,
        "\ufeff" + generate_csv_content(rng, 80, ["\r\n"]),
        "\r\n\n" + generate_csv_content(rng, 120, ["\n", "\r\n"]),
        generate_csv_content(rng, 40, ["\r\n"]).removesuffix("\r\n"),
        "",
        "\ufeff",
        HEADER,
        "only,three,names\n7,Short header,Drama,9,1,1,1999,,,",
    ]
    ids = rng.sample([-7, 0, 1, 2, 10, 11, 12, 99, 2**62], len(contents))
    arrival_times = [MIDNIGHT + timedelta(hours=rng.randrange(3)) for _ in contents]
    return list(zip(ids, arrival_times, contents))


def digit_images(rng):
    def generate_image():
        return [rng.choice([0, 0, 0, 255, rng.randrange(256)]) for _ in range(784)]

    duplicate = generate_image()
    edge_cases = [
        None,
        [],
        [1] * 783,
        [1] * 785,
        [None] + [0] * 783,
        [0] * 783 + [None],
        [0] * 784,
    ]
    edge_cases += [duplicate, duplicate, [300, -5] * 392]
    images = edge_cases * 2 + [generate_image() for _ in range(60)]
    labels = [*range(10), *range(10), None, -1, 10]
    splits = ["train", "train", "train", "test", "Train"]
    rows = [
        (n, rng.choice(splits), rng.choice(labels), img)
        for n, img in enumerate(images, -3)
    ]
    return [*rows, (2**62, "broken", 3, None), (-(2**62), "blank", 3, [7] * 784)]


def generate_idx_pair(rng, count):
    labels = bytes(rng.choice([0, 5, 9, 10, 255]) for _ in range(count))
    images = struct.pack(">4i", 2051, count, 28, 28) + rng.randbytes(784 * count)
    return images, struct.pack(">2i", 2049, count) + labels


def digit_files(rng):
    images, labels = generate_idx_pair(rng, 3)
    pairs = [generate_idx_pair(rng, count) for count in (0, 1, 7)] + [
        (images, labels),
        (images, labels),
        (images, None),
        (None, labels),
        (b"", b""),
        (images[:10], labels),
        (images[:-1], labels),
        (images + b"\0", labels),
        (images, labels[:-1]),
        (images, labels + b"\0"),
        (labels + images[11:], labels),
        (images, images[:11]),
        (images, generate_idx_pair(rng, 2)[1]),
        (struct.pack(">4i", 2051, 3, 14, 56) + images[16:], labels),
        (struct.pack(">4i", 2051, -1, 28, 28), struct.pack(">2i", 2049, -1)),
    ]
    return [(n, rng.choice(["train", "test"]), *pair) for n, pair in enumerate(pairs)]


def class_scores(rng):
    def generate_scores():
        base = rng.choice([0, 0, 1000, -1000])
        valid = [
            base + rng.choice([0.0, 2.0, -1000.0, rng.gauss(0, 3)]) for _ in range(10)
        ]
        invalid = [
            None,
            [],
            valid[:9],
            [*valid, 1.0],
            *([*valid[:9], x] for x in (None, NAN, INF, -INF)),
        ]
        return rng.choice(
            [valid] * 25 + invalid + [[-0.0] + [0.0] * 9, [3e38] + [-3e38] * 9]
        )

    rows = [
        (n, rng.randrange(3), rng.randrange(-5, 85), generate_scores())
        for n in range(300)
    ]
    return [*rows, (-1, 7, 10**9, [1.0] * 10)]


def generate_batch_losses(rng):
    def generate_row(job, attempt, epoch, shard, batch):
        world_size = [1, 2, 3, 1, 0, 8][job % 6]
        loss = rng.choice([rng.random()] * 6 + [None, NAN, INF, -INF, -0.0])
        seconds = rng.choice([rng.random()] * 6 + [None, NAN, INF, 0.0, -1.0])
        batch_size = 0 if job == 9 else rng.choice([64, 64, 7, 0])
        logged_at = MIDNIGHT + timedelta(microseconds=rng.randrange(10**9))
        return (
            job,
            job // 4,
            world_size,
            attempt,
            epoch,
            shard,
            batch,
            batch_size,
            loss,
            seconds,
            logged_at,
        )

    keys = {tuple(rng.randrange(n) for n in (18, 3, 2, 2, 3)) for _ in range(300)}
    return shuffle_with_duplicates(rng, [generate_row(*key) for key in sorted(keys)])


def bench_runs(rng):
    cluster_sizes = {
        "local": None,
        "cluster(x1)": 1,
        "cluster(x2)": 2,
        "cluster(x4)": 4,
        "Local": 3,
    }

    def generate_row(bench, config, run):
        workload = ["sort", "Sort", None, "Unknown", "", f"rare{bench}"][bench % 6]
        workload = rng.choice([workload] * 9 + ["stray"])
        executors = rng.choice([cluster_sizes[config]] * 8 + [None, 0, -1, 2])
        seconds = rng.choice(
            [rng.uniform(0.1, 9)] * 8 + [0.1, None, NAN, INF, 0.0, -20.0]
        )
        return bench, workload, config, executors, run, seconds, MIDNIGHT

    keys = {
        (rng.randrange(30), rng.choice(list(cluster_sizes)), rng.randrange(3))
        for _ in range(400)
    }
    return shuffle_with_duplicates(rng, [generate_row(*key) for key in sorted(keys)])


def generate_sample_points(rng):
    values = [
        0.0,
        0.6,
        0.8,
        1.0,
        -0.5,
        1.5,
        1e200,
        None,
        NAN,
        INF,
        0.25,
        0.7071067811865476,
    ]
    rows = [
        (rng.randrange(4), rng.randrange(3), *rng.choices(values, k=2))
        for _ in range(300)
    ]
    return shuffle_with_duplicates(rng, [*rows, (9, 0, None, 0.5), (9, 1, NAN, NAN)])
