"""The landing dataset and scraped records written as a table and as CSV read back unchanged."""

import os

from touchdown.plans import launches
from touchdown.sources.csv import read_csv, write_csv
from touchdown.sources.tables import write_table


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_landing_dataset_round_trips(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = launches.launch_dataset_build(spark, root)
    write_table(df, os.path.join(scratch_dir, "table"))
    assert _rows(spark.read.parquet(os.path.join(scratch_dir, "table"))) == _rows(df)
    write_csv(df, os.path.join(scratch_dir, "csv"))
    back = read_csv(spark, os.path.join(scratch_dir, "csv"), df.schema, null_tokens=())
    assert _rows(back) == _rows(df)
