"""Build decisions read from result archives.  The archives and their odd names are made up."""

from __future__ import annotations

import csv
import io
import os
import tempfile
import zipfile

from gridmetrics import jobs
from gridmetrics.sources.archive import archive_scenario, read_archive_members


def _archive(path: str, members: dict[str, list[tuple]]) -> None:
    with zipfile.ZipFile(path, "w") as out:
        for name, rows in members.items():
            text = io.StringIO(newline="")
            csv.writer(text).writerows([("Name", "Year", "Value"), *rows])
            out.writestr(name, text.getvalue())


def test_wanted_members_of_every_archive(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    odd = ["", "NA", " outer spaces ", 'a "quoted", name', "two\r\nlines", "two\nlines", "Überlandwerk 北"]
    _archive(f"{folder}/Model A Solution.zip", {
        "Generator Units.csv": [(n, 2030, 10.0) for n in odd], "Summary.csv": [("no", 2030, 1.0)], "Other units.csv": [("no", 2030, 1.0)]})
    _archive(f"{folder}/Model B%2F100%25 Solution.zip", {"Generator Units.csv": [("g", 2040, 2.5)], "Line Units.csv": []})
    _archive(f"{folder}/Model C Solution.zip", {"Summary.csv": [("no", 2030, 1.0)]})
    dest = tempfile.mkdtemp(prefix="units-") + "/written"
    found = sorted(map(tuple, jobs.load_build_archives(spark, folder, dest).collect()))
    # 10 x 1.05 = 10.5 and 2.5 x 1.05 = 2.625, halves to even
    assert found == sorted([("A", "Generator Units.csv", n, 2030, 10.0) for n in odd] + [("B/100%", "Generator Units.csv", "g", 2040, 3.0)])
    assert len([d for d in os.listdir(dest) if d.startswith("model=")]) == 2
    assert read_archive_members(spark, folder, "Summary.csv").count() == 2


def test_scenario_of_an_archive():
    assert archive_scenario("file:/x/Model Base r1 Solution.zip") == "Base r1"
    assert archive_scenario("s3://bucket/plain.ZIP") == "plain"
