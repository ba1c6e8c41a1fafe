import pytest

from boxframe import cli
from boxframe.plans.catalog import discover_jobs


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_every_job_prints_help(capsys):
    for name in discover_jobs():
        with pytest.raises(SystemExit):
            cli.main([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_passes_cli_options_to_job(spark, odd_dir, output, tmp_path, capsys):
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "build_manifest",
            "--data-dir",
            odd_dir,
            "--output",
            output,
            "--version-id",
            "2",
            "--result",
            result_path,
        ]
    )
    assert {row.version_id for row in spark.read.parquet(result_path).collect()} == {2}
    assert f"{output}/edition-000001" in capsys.readouterr().out
