"""Report files, read back as they were written."""

from __future__ import annotations

import pytest

from sendreach.sources.storage import fresh_folder, write_report


def test_report_lines_are_written_once(spark):
    path = fresh_folder(spark, "report")
    lines = ["(![](u)  猫  App,1)", "(![](v)  null  App,2)", ""]
    report = spark.createDataFrame([(x, i) for i, x in enumerate(lines)], "line string, other int")
    write_report(report, path)
    assert sorted(r["value"] for r in spark.read.text(path).collect()) == sorted(lines)
    with pytest.raises(Exception, match="(?i)already exists"):
        write_report(report, path)
    assert spark.read.text(path).count() == len(lines)
