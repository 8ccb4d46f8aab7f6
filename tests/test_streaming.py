"""The staging stream, stopped and resumed, lands every line exactly once."""

import os
import shutil

from starmart.plans.staging import stage_sales
from tests.edge_fixture import extract_frame


def test_streamed_star_equals_the_modelled_one(spark, scratch):
    from starmart.plans.star import star_tables
    from starmart.schema import EXTRACT_SCHEMA
    from starmart.streaming.star_stream import read_star, run_star_stream, update_star

    raw = extract_frame(spark)
    landing, star, checkpoint = (os.path.join(scratch, name) for name in ("landing", "star", "cp"))
    # Later lines come first, so that earlier ones replace rows of the dimensions.
    for ids in (["6", "5"], ["3", "4"], ["2"], ["1"]):
        raw.where(raw.id.isin(ids)).coalesce(1).write.mode("append").parquet(landing)
        run_star_stream(stage_sales(spark.readStream.schema(EXTRACT_SCHEMA).parquet(landing)), star, checkpoint)
    # A stop before a batch was recorded makes the stream repeat it.
    update_star(stage_sales(raw.where("id = '1'")), 3, star)
    got = read_star(spark, star)
    for name, want in star_tables(stage_sales(raw)).items():
        assert got[name].columns == want.columns
        assert sorted(map(repr, got[name].collect())) == sorted(map(repr, want.collect())), name
