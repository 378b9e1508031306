"""The command line runs a job and saves its result."""

import os

from segmentry.__main__ import main
from segmentry.session import OUTPUT_DIR_CONF


def test_cli_saves_segments_and_result(spark, sf0001, scratch_dir):
    try:
        main(["carrier_segments_monthly", sf0001, "--out", scratch_dir], stop=False)
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    assert os.path.isdir(os.path.join(scratch_dir, "carrier_segments_monthly"))
    result = spark.read.parquet(os.path.join(scratch_dir, "carrier_segments_monthly.result"))
    assert result.columns == ["carrier", "period", "ifa"] and result.count() > 0
