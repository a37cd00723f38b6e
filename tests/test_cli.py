"""Tests for the command-line interface."""

import pytest

from tunemart import cli
from tunemart.sources.catalog import Catalog
from tunemart.sources.store import read_table


def test_options_are_derived_from_job_parameters():
    command = "label-track-delivery --delivery a --output b --reports c --raw --topic-names X Y"
    options = cli.build_parser().parse_args(command.split())
    assert (options.raw, options.topic_names, options.layout) == (
        True,
        ["X", "Y"],
        "detect",
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_help_includes_job_docstring(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_query_runs_on_warehouse_written_by_job(spark, awkward_dir, tmp_path):
    sample_dir = f"{tmp_path}/sample"
    output_dir = f"{tmp_path}/answer"
    cli.main(
        [
            "copy-warehouse-sample",
            "--warehouse",
            awkward_dir,
            "--output",
            sample_dir,
            "--percent",
            "50",
        ]
    )
    cli.main(
        [
            "query",
            "--name",
            "date_hierarchy_rollup",
            "--data-dir",
            sample_dir,
            "--output",
            output_dir,
        ]
    )
    grand_total = read_table(spark, output_dir).where("depth = 0").first()
    assert 0 < grand_total.songs == Catalog(spark, sample_dir)["song_fact"].count()
