"""Tests for running jobs from the command line."""

import pytest

from tests.support import as_multiset, list_part_files, save_files, read_stored_rows
from tillwork.cli import JOBS, build_parser, run_job


def run_cli(spark, *args):
    run_job(spark, build_parser().parse_args([str(arg) for arg in args]))


@pytest.mark.parametrize("job", JOBS)
def test_job_help_describes_outputs(job, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert "Writes" in capsys.readouterr().out


def test_reads_raw_files_with_line_numbers(spark, tmp_path, capsys):
    log_dir = save_files(tmp_path / "in", {"visits.csv": ["user,source", "a,banner"]})
    run_cli(spark, "load-visit-log", log_dir, tmp_path / "out", "--show", 1)
    assert read_stored_rows(tmp_path / "out/records") == as_multiset(
        [("visits.csv", 2, "a", "banner")]
    )
    assert "banner" in capsys.readouterr().out


def test_resolves_listed_paths_relative_to_manifest(spark, tmp_path):
    input_dir = save_files(tmp_path / "in", {"list": ["notes"], "notes": ["a", "b"]})
    run_cli(
        spark,
        "count-listed-files",
        f"{input_dir}/list",
        tmp_path / "out",
        tmp_path / "out",
    )
    assert (
        "".join(part.read_text() for part in list_part_files(tmp_path / "out"))
        == "2 notes\n"
    )


def test_rejects_input_inside_output_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        run_cli(spark, "export-visits", tmp_path / "visits", tmp_path)


def test_boolean_flag_takes_no_value(spark, tmp_path):
    log_dir = save_files(tmp_path / "in", {"log": ["header", "not JSON"]})
    with pytest.raises(Exception, match="log, line 2: malformed"):
        run_cli(spark, "build-purchase-lookup", log_dir, tmp_path / "out", "--strict")
