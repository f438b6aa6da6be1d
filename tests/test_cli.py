"""The command line lists the jobs and writes a job's result."""

import os

from vidlake.__main__ import job_names, main


def test_cli_lists_and_runs(spark, data_root, scratch, capsys):
    names = job_names()
    assert {"channel_engagement", "best_fields_search", "refresh_all", "stream_comment_load"} <= set(names)
    main(["--list"])
    assert "channel_engagement" in capsys.readouterr().out
    out = os.path.join(scratch, "daypart")
    main(["daypart_stats", os.path.join(data_root, "sf0.01"), out, "--master", "local[2]"])
    assert spark.read.parquet(out).columns[0] == "daypart"
