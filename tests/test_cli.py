"""The command line lists every job and rejects unknown ones."""

from __future__ import annotations

from rxledger.__main__ import job_names, main, parsed


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    for name in ("clean_claims", "executive_summary", "etl_run", "claims_stream_ingest", "denial_risk_scores"):
        assert name in listed


def test_unknown_job_is_a_usage_error(capsys):
    assert main(["no_such_job", "/nowhere"]) == 2
    assert "usage" in capsys.readouterr().err


def test_dashboard_jobs_take_a_selection(capsys):
    assert parsed(["kpi_cards", "/feed", "--years", "2023", "2024", "--statuses"]) == ("kpi_cards", "/feed", {"years": [2023, 2024], "statuses": []})
    assert main(["top_prescribers", "/feed", "--years", "2023"]) == 2
    assert "takes no selection" in capsys.readouterr().err
