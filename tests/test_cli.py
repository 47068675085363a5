"""The command line lists the jobs and runs one over a folder of tables."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> str:
    return subprocess.run([sys.executable, "-m", "starmart", *args], cwd=REPO,
                          capture_output=True, text=True, timeout=600, check=True).stdout


def test_list_names_every_job():
    from starmart.plans.catalog import JOBS

    listed = {line.split()[0] for line in _run("list").splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_run_writes_a_result(sf_small, tmp_path):
    out = str(tmp_path / "expiry")
    _run("run", "voucher_expiry", "--data", sf_small, "--out", out, "--master", "local[2]")
    assert any(name.endswith(".parquet") for name in os.listdir(out))
