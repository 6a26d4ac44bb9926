"""Tests that the CLI exposes each job's parameters."""

import pytest

from eddyline.cli import JOBS, build_parser, build_job_kwargs
from eddyline.streaming.job import TriggerConfig


def parse(command: str) -> dict:
    return build_job_kwargs(build_parser().parse_args(command.split()))


def test_help_shows_docstring_for_every_job(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
