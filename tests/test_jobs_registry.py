"""The job registry and the command line."""

import inspect

from cartlens.__main__ import _value
from cartlens.jobs import JOBS


def test_every_job_takes_spark_and_a_folder():
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "base_dir"], name


def test_command_line_values():
    assert _value("3") == 3 and _value("0.25") == 0.25 and _value("alcohol") == "alcohol"


def test_cli_runs_a_job(spark, data_root, scratch):
    import os

    from cartlens.__main__ import main
    main(["top_products", os.path.join(data_root, "sf0.001"), "--param", "k=3", "--out", f"{scratch}/top"])
    assert spark.read.parquet(f"{scratch}/top").count() == 3
