"""Tests for landing and reading feed files. The malformed lines and headers are synthetic."""

import gzip

import pyarrow.fs
import pytest
from filmstrata.sources.feeds import TITLE_RATINGS
from filmstrata.sources.lines import read_lines
from tests.support import bag, configured


def read_folder_contents(folder) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def written(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "a+b c%20/long.tsv": [
            f"line {number}\r" * (number % 3) for number in range(3000)
        ],
        "short": ["", "x"],
    }
    folder = written(
        tmp_path,
        {name: "\n".join([*lines, ""]).encode() for name, lines in files.items()},
    )
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2kb"}):
        lines_df = read_lines(spark, folder)
        assert len(lines_df.inputFiles()) > 10
    # A new scan would now use different split boundaries, as happens when executors are added or removed.
    assert bag(lines_df) == bag(expected)
    assert bag(lines_df.where("file_path = 'short' AND line_text = 'x'")) == bag(
        [("short", 2, "x")]
    )
