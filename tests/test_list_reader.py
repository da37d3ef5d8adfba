"""The list-file reader numbers lines of raw text files like a sequential read."""

import pytest

from shelfspark.sources.isbn_lists import keys_from_lines, read_list_files
from tests.compare import rows_of, same_rows

# Made-up list files for the test: CR line ends, blank and white-space-only
# lines, a comment, a missing final newline, an empty file, a nested folder,
# a file name with a space, a plus and a percent sign.
FILES = {
    "a.txt": "9780306406157\r\n  978-0-306-40615-7 \n\n\t\n# comment\n030640615x",
    "b/c.txt": " 0306406152 \n\n",
    "b/empty.txt": "",
    "d.txt": "\n",
    "e f+g%h.txt": "9780306406157",
}


def expected_lines(files):
    rows, line_id = [], 0
    for name in sorted(files):
        text = files[name]
        parts = text.split("\n") if text else []
        if text.endswith("\n"):
            parts = parts[:-1]
        for no, line in enumerate(parts, start=1):
            rows.append((line_id, name, no, line))
            line_id += 1
    return rows


def write_files(root, files):
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("utf-8"))


def test_lines_keep_file_order_and_raw_text(spark, tmp_path):
    write_files(tmp_path, FILES)
    got = read_list_files(spark, str(tmp_path))
    assert got.columns == ["line_id", "list_name", "line_no", "line"]
    diff = same_rows(rows_of(got), expected_lines(FILES))
    assert not diff, diff


@pytest.mark.parametrize("split_bytes", [64, 1000])
def test_numbering_holds_across_many_file_splits(spark, tmp_path, split_bytes):
    files = {
        "big.txt": "".join(f"line {i:05d}\n" for i in range(3000)),
        "small.txt": "x\ny\r\nz",
    }
    write_files(tmp_path, files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = read_list_files(spark, str(tmp_path))
        assert got.rdd.getNumPartitions() >= 1
        diff = same_rows(rows_of(got), expected_lines(files))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert not diff, diff


def test_keys_from_read_lines_skip_blank_lines(spark, tmp_path):
    write_files(tmp_path, FILES)
    keys = keys_from_lines(read_list_files(spark, str(tmp_path)))
    expected = [
        (line_id, line.strip())
        for line_id, _, _, line in expected_lines(FILES)
        if line.strip()
    ]
    diff = same_rows(rows_of(keys.select("seq", "isbn")), expected)
    assert not diff, diff
