"""Counts over landed files don't depend on how the files are cut into blocks and batches."""

from __future__ import annotations

import re
from collections import Counter

from tidewater.streaming import landed_text


def tokens(line):
    """Tokens of a line by the rules of a JVM split on white space."""
    if not line:
        return [""]
    parts = re.split(r"[ \t\v\f\r]+", line)
    while parts and not parts[-1]:
        parts.pop()
    return parts


def test_large_and_small_files(spark, tmp_path):
    files = {
        "b.txt": "".join(f"line {i % 7} the\tthe \r\n" for i in range(3000)), "a.txt": " the first\n\n   \nlast, without an end",
        "d.txt": "", "c.txt": "the\n" * 500 + "\n",
    }
    landing = tmp_path / "landing"
    landing.mkdir()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    spark.conf.set("tidewater.scan.blockSize", "97")
    try:
        for names in (["a.txt", "b.txt"], ["c.txt", "d.txt"]):
            for name in names:
                (landing / name).write_bytes(files[name].encode())
            landed_text.run_landed_word_count(landed_text.landed_lines(spark, str(landing)), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("tidewater.scan.blockSize")
    expected, seen = [], Counter()
    for name in sorted(files):
        for line_no, line in enumerate(files[name].split("\n")[: None if files[name][-1:] not in ("", "\n") else -1], 1):
            for pos, word in enumerate(tokens(line)):
                seen[word] += 1
                expected.append((name, line_no, pos, word, seen[word]))
    rows = spark.read.parquet(str(tmp_path / "out")).select("file_name", "line_no", "pos", "word", "cnt").collect()
    assert sorted((r[0].rsplit("/", 1)[1], *r[1:]) for r in rows) == expected
