import inspect

from quarry.__main__ import main
from quarry.jobs import JOBS


def test_every_job_takes_session_and_folder():
    assert len(JOBS) >= 80
    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters.values())
        assert [p.name for p in params[:2]] == ["spark", "data_dir"], name
        assert all(p.default is not inspect.Parameter.empty for p in params[2:]), name


def test_runner_writes_a_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_items_by_quantity", sf001, "--show", "0", "--write", out]) == 0
    assert spark.read.parquet(out).count() == 5
