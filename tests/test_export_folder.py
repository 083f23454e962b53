"""Folders of exports read by range, against the plain rules for whole files."""

import re

import pytest
from profitlake.operators import versions
from profitlake.sources import export_folder

# Made-up lines with line ends, letters and blanks in every place.
TEXTS = ["", "one", "a\r\n\r\nb\rc\n", "x\r\r\ny\r\r", "été \n" * 500, "ਊĀx\r\nਊĀĀ y\r\nlast",
         "\r\n", "\n\n", "no end", "🙂 pair\r\n" * 300, "Aഀਅ\n" * 40]


def plain_lines(text):
    lines = re.split("\r\n|\r|\n", text)
    return lines[:-1] if lines[-1] == "" else lines


@pytest.fixture
def small_ranges(spark, request):
    name = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(name, request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "100b")
    yield
    spark.conf.unset(name)
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("small_ranges", ["1000b"], indirect=True)
def test_lines_are_numbered_through_all_ranges(spark, tmp_path, small_ranges):
    wanted = {}
    for n, text in enumerate(TEXTS):
        for order in ("le", "be"):
            path = tmp_path / "land ing+%41" / f"{order} {n}.txt"
            path.parent.mkdir(exist_ok=True)
            path.write_bytes(f"﻿{text}".encode(f"utf-16-{order}"))
            wanted |= {(f"{order} {n}.txt", i + 1): line for i, line in enumerate(plain_lines(text))}
    (path.parent / "odd.txt").write_bytes(b"\xff\xfea")
    (path.parent / "plain.txt").write_bytes(b"no mark!")
    exports = export_folder.find_exports(spark, str(tmp_path))
    assert [len(exports[k]) for k in (None, "UTF-16LE", "UTF-16BE")] == [2, len(TEXTS), len(TEXTS)]
    got = export_folder.read_export_lines(spark, exports).collect()
    assert {(r.source_file, r.line_no): r.line for r in got} == wanted and len(got) == len(wanted)
    assert {r.source_path.rpartition("/")[0].removeprefix("file:") for r in got} == {str(path.parent)}


def test_text_alone_is_read_without_counting_the_lines_of_ranges(spark, tmp_path):
    (tmp_path / "1.txt").write_bytes("\ufeffone\r\ntwo".encode("utf-16-le"))
    lines = export_folder.read_export_lines(spark, export_folder.find_exports(spark, str(tmp_path)))

    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    assert "Join" in plan(lines) and "Join" not in plan(lines.select("line"))


def test_lines_are_stored_by_status_without_a_sort(spark, tmp_path, monkeypatch):
    # Made-up lines: a banner, a sale, and one on a day that doesn't exist.
    lines = ["From here", "A1".ljust(102) + "Jan 5, 2026", "A2".ljust(102) + "Feb 30, 2026"]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "1.txt").write_bytes("\r\n".join(["\ufeff" + lines[0], *lines[1:]]).encode("utf-16-le"))
    name, write, open_files = "spark.sql.maxConcurrentOutputFileWriters", versions.write_version, []
    before = spark.conf.get(name)

    def watched(*args):
        open_files.append(int(spark.conf.get(name)))
        return write(*args)

    monkeypatch.setattr(versions, "write_version", watched)
    run = export_folder.ingest_folder(spark, str(tmp_path / "landing"), str(tmp_path / "csv"), str(tmp_path / "parsed"))
    stored = {p.name for p in (tmp_path / "parsed").glob("run=*/status=*")}
    assert stored == {"status=skipped", "status=accepted", "status=rejected"}
    # Spark sorts a task's lines unless it may keep a file open for each status.
    assert open_files[0] >= len(stored) and spark.conf.get(name) == before
    assert [r.cust_code for r in run.accepted.collect()] == ["A1"]
    assert [r.line_no for r in run.rejected.collect()] == [3]
