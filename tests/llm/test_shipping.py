"""Tests that serialized task code loads without this package installed on the executors."""

import subprocess
import sys

from pyspark import cloudpickle

from keyloom.llm import queries


def test_operators_unpickle_without_package_installed(tmp_path):
    payload = cloudpickle.dumps(
        [value for name, value in vars(queries).items() if not name.startswith("__")]
    )
    script = "import pickle, sys; sys.modules['keyloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )
