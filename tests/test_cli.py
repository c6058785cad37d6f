"""Tests for the CLI and for job coverage in the README."""

from pathlib import Path

import pytest

from loanloom import read_table
from loanloom.cli import main
from loanloom.jobs import JOBS
from tests.compare import to_sorted_tuples
from tests.rows import credit


def test_every_job_is_listed_and_documented(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert not [
        name for name in JOBS if f" {name} " not in listing or f"`{name}`" not in readme
    ]


def test_describe_prints_job_documentation(capsys):
    main(["describe", "vintage"])
    assert "months on book" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["vintage", "--first-day", "2030-01-01"]]
)
def test_run_rejects_unknown_job_or_reversed_period(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--source", "anywhere"])


@pytest.mark.parametrize("job", ["issued_credits", "issuance_summary"])
def test_run_writes_table_for_given_period_and_products(spark, warehouse, target, job):
    source = warehouse(
        credits=[credit(1, "2020-01-05", product_id=1205, branch_id=4), credit(2)]
    )
    period_args = ["--first-day", "2020-01-01", "--last-day", "2020-12-31"]
    main(
        [
            "run",
            job,
            "--source",
            str(source),
            "--target",
            str(target),
            *period_args,
            "--exclude-products",
        ]
    )
    assert to_sorted_tuples(read_table(spark, target / job), "branch_id") == [(4,)]
