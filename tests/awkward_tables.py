"""Small synthetic pump tables that cover edge cases."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sensorlens import schema
from sensorlens.recipe import ENSEMBLE

NAN = float("nan")
HEADERS = list(schema.SENSOR_HEADERS.values())
HEADER = ",".join(HEADERS)
VALID_LINE = "812.5,1500.25,1400,16.3,52.2,6,17,446,1,0,1,0,ZV573"

_SCHEMAS = {
    "pump_readings": schema.LOGGED_READINGS,
    "sample_files": schema.SAMPLE_FILES,
    "sample_labels": schema.LABELS,
    "run_scores": schema.SCORES,
    "rerun_scores": schema.SCORES,
    "earlier_decisions": schema.LABELS,
}
_SAMPLE_IDS = [
    *(
        "a.csv",
        "A.csv",
        "a.csv ",
        "b c+d%20.csv",
        'q"uo,te.csv',
        "back\\slash",
        "#hash",
    ),
    *("补传.csv", "Ｚ.csv", "\U0001f69b.csv", "é.csv", "e\u0301.csv"),
    *(f"{number:03x}.csv" for number in range(30)),
]

# Logger files with synthetic errors and free text.
FILES = {
    "a.csv": f"{HEADER}\n{VALID_LINE}\n{VALID_LINE}\n",
    "A.csv": f"\ufeff{HEADER}\r\n{VALID_LINE}\r\n\r\n{VALID_LINE}",
    "b c+d%20.csv": f"{','.join(reversed(HEADERS))}\n{','.join(reversed(VALID_LINE.split(',')))}\n",
    "000.csv": f"{HEADER}\n",
    "001.csv": "",
    "002.csv": f"{HEADER}\n{VALID_LINE.replace('16.3', 'ERR')}\n",
    "blank-start.gz": f"\ufeff\n\r\n{HEADER}\n{VALID_LINE}\n",
    "only-mark.txt": "\ufeff",
    "glob[1]{a,b}*?.csv": f"{HEADER}\n{VALID_LINE}\n{HEADER}\n{VALID_LINE}{VALID_LINE}\n812.5,15\n,\n \n{VALID_LINE},\n",
    "numbers.csv": "\n".join(
        [f"{HEADERS[1]},{HEADERS[8]}"]
        + [
            f"{number},1"
            for number in ("1e3", "-.5", "+7.", "-0.0", "NaN", '"2.5"', '""')
        ]
        + [
            f"{invalid},1"
            for invalid in ("12.4.7", "1d", " 1", "Infinity", "nan", "0x1F", ".", "１")
        ]
        + [
            f"1,{switch}"
            for switch in ("+1", "-0", "007", "1.0", "1e0", "on", "NaN", "9" * 10)
        ]
    ),
    "notes.csv": "\n".join(
        [
            f'note,"{HEADERS[12]}",{HEADERS[0]},spare',
            '"moved, then ""flushed""", ZV573 ,1,',
            '"' + 'long, ""text"" ' * 2000 + '","ZV,""x""",2,',
            '"cut short, inside its quotes',
            "plain,NaN,3,",
        ]
    ),
    "text-only.csv": f"{HEADERS[12]}\nZV252\n{HEADERS[12]}\nzv252\n",
}


def _generate_readings(rng: random.Random) -> list[dict]:
    def draw_values(size: int, pool: list) -> list:
        subset = rng.sample(pool, rng.choice([1, 2, len(pool)]))
        return [rng.choice(subset) for _ in range(size)]

    valid_values = [0.0, -0.0, 0.1, 0.2, 0.3, 0.7, 1.0, 52.2, -40.0, 65535.0]
    timestamps = [
        datetime(2024, 3, 1) - timedelta(seconds=seconds) for seconds in (0, 1, 900_000)
    ]
    rows = []
    for split, sample_ids in (
        ("train", _SAMPLE_IDS[:34]),
        ("test", _SAMPLE_IDS[:8] + _SAMPLE_IDS[30:]),
    ):
        for sample_id in sample_ids:
            size = rng.choice([1, 2, 3, 4, 7, 8, 9, 70])
            columns = {
                "row_pos": rng.sample(range(size + rng.choice([0, 0, 200])), size),
                "work_time": draw_values(
                    size, [-0.0, 9.0, 10.0, 812.5, 16777215.0, None, NAN]
                ),
                **{
                    c: draw_values(size, valid_values + rng.choice([[], [None, NAN]]))
                    for c in schema.CHANNELS
                },
                **{
                    switch: draw_values(size, [0, 1, None])
                    for switch in schema.SWITCHES
                },
                "device_type": draw_values(
                    size, ["ZV573", "ZV252", "zv573", " ZVfd4 ", "", None]
                ),
                "logged_at": draw_values(size, [None, *timestamps]),
            }
            if split == "test":
                columns["oil_temp"] = [None] * size
            sample = [dict(zip(columns, values)) for values in zip(*columns.values())]
            sample += rng.choices(sample, k=rng.choice([0, 0, 3]))
            rows += [{"split": split, "sample_id": sample_id, **row} for row in sample]
    rng.shuffle(rows)
    return rows


def _generate_labels(rng: random.Random) -> list[dict]:
    label_cases = [[0], [1], [0], [1], [1, 1], [0, None], [0, 1], [None], []]
    sample_ids = [*_SAMPLE_IDS, "unknown.csv"]
    return [
        {"sample_id": sample_id, "label": label}
        for sample_id in sample_ids
        for label in rng.choice(label_cases)
    ]


def _generate_scores(
    rng: random.Random, runs: list[tuple[str, int]], splits: list[str]
) -> list[dict]:
    tied_scores = [0.0, 0.05, 0.15, 0.4588, 0.46, 0.5, 0.95, 1.0]
    rows = []
    for split in splits:
        for sample_id in [*_SAMPLE_IDS, "unread.csv"]:
            pool = rng.choice(
                [
                    [rng.choice(tied_scores)],
                    tied_scores,
                    [round(rng.random(), 4) for _ in tied_scores],
                ]
            )
            for family, run in runs:
                fold = rng.choice([0, 0, 1, 2, 7, None]) if split == "val" else None
                if rng.random() > 0.01:
                    values = family, run, split, sample_id, fold, rng.choice(pool)
                    rows.append(dict(zip(schema.SCORES.names, values)))
    return rows


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, table_schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table_schema)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    edge_case_runs = [
        ("gbt", 7),
        ("GBT", 1),
        ("a/b=c %", -1),
        ("007", 1),
        ("", 1),
        ("试验", 1),
    ]
    files = [
        {
            "file_name": name,
            "split": split,
            "modified_at": datetime(2024, 5, 1),
            "content": content,
        }
        for split in schema.SPLITS
        for name, content in FILES.items()
    ]
    tables = {
        "pump_readings": _generate_readings(rng),
        "sample_files": files,
        "sample_labels": _generate_labels(rng),
        "run_scores": _generate_scores(
            rng, [*ENSEMBLE.runs, *edge_case_runs], ["val", "test"]
        ),
        "rerun_scores": _generate_scores(
            rng, [("gbt", 1), ("7", 1), ("", 1), ("rf", 9)], ["test"]
        )[::2],
        "earlier_decisions": _generate_labels(rng),
    }
    return write_tables(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    return write_tables(output_dir, {})


# File names that Spark's built-in readers skip as hidden, cannot open or treat as compressed.
UNUSUAL_FILE_NAMES = ("_b.csv", ".d.csv", "c._COPYING_", "log 12:00.csv", "x.gz")


def make_numbered_csv(num_rows: int) -> str:
    """Return logger CSV content in which each reading's work time is its row index."""
    lines = (
        VALID_LINE.replace("812.5", str(row_index)) for row_index in range(num_rows)
    )
    return "\ufeff" + "\r\n".join([HEADER, *lines])
