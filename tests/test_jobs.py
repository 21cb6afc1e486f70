"""Composed jobs: the clean job's outputs, the end-to-end report job and the resumable backfill."""

import datetime as dt

from fleetpulse.operators import cleaning, diagnosis
from fleetpulse.operators.model import ReportModel
from fleetpulse.plans import jobs
from fleetpulse.plans.backfill import run_backfill
from fleetpulse.sources.tables import read_facts, read_table
from fleetpulse.storage import read_version, scratch_path

TAB_SCHEMA = "tab_id bigint, workbook_id bigint, tab_ord int, title string, header array<string>"


def test_backfill_resumes(spark, golden):
    out = scratch_path(spark, "t_backfill")
    first = run_backfill(golden, out, chunk_days=3)
    assert len(first) == 3
    assert run_backfill(golden, out, chunk_days=3) == []
    table = read_version(spark, f"{out}/city_report")
    assert sorted(table.select(*ReportModel(golden).city_report.columns).collect()) == sorted(
        ReportModel(golden).city_report.collect()
    )


def test_command_line_runs_one_date(spark, sample_dir):
    import pytest

    from fleetpulse.__main__ import main

    out = scratch_path(spark, "t_cli")
    assert main(["--export", sample_dir, "--out", out, "--date", "2025-3-7"], spark) == "2025-03-07"
    kpis = read_version(spark, f"{out}/report/kpi_changes")
    assert [r["report_date"] for r in kpis.collect()] == [dt.date(2025, 3, 7)]
    cities = read_version(spark, f"{out}/report/city_report")
    assert {r["report_date"] for r in cities.collect()} == {dt.date(2025, 3, 7)}
    with pytest.raises(ValueError):
        main(["--export", sample_dir, "--out", out, "--date", "07-03-2025"], spark)


def test_backfill_job_equals_the_diagnoses_of_all_dates(spark, sample_dir):
    want = diagnosis.backfill_reports(ReportModel(read_facts(spark, sample_dir)))
    got = jobs.backfill_reports(spark, sample_dir)
    assert got.columns == want.columns
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_cleaning_jobs_return_what_they_wrote(spark, sample_dir):
    export = read_table(spark, sample_dir, "yard_tabs"), read_table(spark, sample_dir, "tab_rows")
    for job in ("clean_rider_days", "quarantine_bad_rows", "validate_tab_headers"):
        got, want = getattr(jobs, job)(spark, sample_dir), getattr(cleaning, job)(*export)
        assert got.columns == want.columns
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
        assert any("/version=" in name for name in got.inputFiles())
