from plumecast.catalog import JOBS
from plumecast.cli import build_parser


def test_every_job_has_a_command():
    parser = build_parser()
    assert all(
        parser.parse_args([name, "data"]).job is job for name, job in JOBS.items()
    )
    assert "drift_psi" in parser.format_help()
