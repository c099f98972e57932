import tomllib
from pathlib import Path

import pandas as pd
import pytest

from doselens.cli import discover_jobs, main
from tests.helpers import read_tsv_parts
from tests.made_up import PLANTED_DRUG

EXAMPLE_CONFIG_PATHS = sorted(Path(__file__).parents[1].glob("examples/*.toml"))


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(len(line.split()) > 4 for line in lines)


@pytest.mark.usefixtures("spark")
def test_experiment_command_runs_from_config_file(planted_dir, tmp_path, capsys):
    config_path = tmp_path / "run.toml"
    config_path.write_text(
        'mode = "cv"\nselectors = ["chi2"]\nrun_date = 2025-02-03\n[models.rf]\nn_trees = 10\n'
    )
    main(
        [
            "experiment",
            str(config_path),
            "--data",
            planted_dir,
            "--output",
            str(tmp_path),
            "--set",
            f"drug={PLANTED_DRUG}",
        ]
    )
    output_dir = capsys.readouterr().out.strip()
    assert f"/{PLANTED_DRUG}/2025-02-03/cv/" in output_dir
    assert read_tsv_parts(f"{output_dir}/metrics").roc_auc.item() > 0.85
