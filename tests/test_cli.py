"""The command line over landed CSV files and catalog tables."""

import os
import tempfile

from ledgerloom.cli import main
from ledgerloom.sinks.warehouse import Warehouse


def test_job_command_writes_parquet(spark, sf_tiny):
    import pytest

    out = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-cli-job-"), "report")
    assert main(["job", "check_gender_domain", "--sources", sf_tiny, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["value", "row_count"] and written.count() > 0
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", "--sources", sf_tiny, "--out", out + "-x"])
