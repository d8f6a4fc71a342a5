"""Licences stated in texts and inherited along paths."""

from tests.llm.rows import ODD_TEXTS
from tickyard.llm.licenses import scan_licenses

MIT = "Released under the MIT License."
GPL = "this work is LICENSED under the GNU General Public License, version 3"
ROWS = [
    (1, "a/LICENSE", f"Some project\n{GPL}\nmore words here\nand more", "GPL-3.0", "text", None),
    (2, "a/b/c/one.txt", "plain words", "GPL-3.0", "directory", "a"),
    (3, "a/b/two.txt", f"words\nwords\nwords\n{MIT}", "MIT", "text", None),
    (4, "a/d/notes", MIT, "MIT", "text", None),  # all of the text is a licence
    (5, "a/d/e/three.txt", "plain words", "MIT", "directory", "a/d"),
    (6, "ab/four.txt", "a licensed driver needs permission to park on the green", None, None, None),
    (7, "a/b/five.txt", None, "GPL-3.0", "directory", "a"),
    (8, None, "plain", None, None, None),
    (9, None, MIT, "MIT", "text", None),
    (10, "top.txt", "x", None, None, None),
]


def test_stated_and_inherited(spark):
    df = spark.createDataFrame(ROWS, "id int, path string, text string, licence string, origin string, from_directory string")
    assert sorted(map(tuple, scan_licenses(df, "id").collect())) == [(r[0], *r[3:]) for r in ROWS]


def test_odd_and_repeated_rows(spark):
    rows = [(i % 4, f"d{i % 3}/f", t) for i, t in enumerate(ODD_TEXTS)] + [(1, "d1/COPYING", MIT)] * 2
    df = spark.createDataFrame(rows, "id int, path string, text string")
    found = scan_licenses(df, "id").collect()
    assert len(found) == len(rows)
    assert sum(r.origin == "text" for r in found) == 2
    assert scan_licenses(df.limit(0), "id").count() == 0
