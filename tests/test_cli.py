"""Tests for the command-line interface."""

import pytest

from basketwise import cli
from basketwise.sources.commits import current_version
from tests.comparing import query


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and reads its published output."""

    def run_command(*args):
        cli.main(["--output", str(tmp_path / "result"), *map(str, args)])
        return spark.read.parquet(current_version(spark, str(tmp_path / "result")).path)

    return run_command


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_options_are_parsed_to_expected_types():
    options = cli.build_parser().parse_args(
        "tune-recommender --sales s --model m --ranks 4 8 --regularisations 0.5".split()
    )
    assert (options.ranks, options.regularisations, options.test_days) == (
        [4, 8],
        [0.5],
        28,
    )
    options = cli.build_parser().parse_args(
        "list-clusters --vectors v --model m --catalog c --cluster 3 --no-by-name".split()
    )
    assert (options.cluster, options.by_name) == (3, False)
