"""The command-line jobs, run in-process on made-up exports."""

from __future__ import annotations

import os

import pytest

from fixtures import ENVELOPE, write
from logsieve import cli
from logsieve.sources import readers


def test_triage_inspect_and_convert_from_the_command_line(spark, tmp_dir, capsys):
    src, out = os.path.join(tmp_dir, "src"), os.path.join(tmp_dir, "out")
    write(src, "e.json", ENVELOPE)
    assert cli.main(["triage", src, out, "--schema", "envelope"], spark) == 0
    printed = capsys.readouterr().out
    assert "critical" in printed and "all_logs" in printed
    assert cli.main(["inspect", out, "critical_logs"], spark) == 0
    assert "critical_logs: 1 rows" in capsys.readouterr().out
    dest = os.path.join(tmp_dir, "copy")
    assert cli.main(["convert", os.path.join(out, "all_logs"), dest], spark) == 0
    assert readers.scan_table(spark, dest).count() == 2


def test_unknown_table_is_rejected_before_reading(spark, tmp_dir):
    with pytest.raises(SystemExit):
        cli.main(["inspect", tmp_dir, "other_logs"], spark)
