"""Stress-test sketches on high-cardinality synthetic logs."""

import pyarrow.parquet as pq
import pytest

from feedwright import queries
from tests import guarantees
from tests.tables import EXPOSURE_EVENT, NOON_MS, write_tables


@pytest.mark.parametrize("name", ["approx_heavy_items", "approx_item_weekly_reach"])
def test_sketch_guarantees_hold_with_high_cardinality_and_skew(spark, tmp_path, name):
    # One content ID has 110,000 devices, 40 have 1,000 each, and 60,000 have one each.
    content_expr = (
        "CASE WHEN id < 110000 THEN 1 WHEN id < 150000 THEN 2 + id % 40 ELSE id END"
    )
    log_df = spark.range(210_000, numPartitions=4).selectExpr(
        "map('_umid_', concat('d', id)) AS platform",
        f"map('_name_', '{EXPOSURE_EVENT}', '_time_', '{NOON_MS}') AS event_infos",
        f"map('content_id', string({content_expr})) AS event_values",
        "'1.1.0' AS pkg_ver",
        "2024060912L AS stat_date",
    )
    input_dir = write_tables(tmp_path, but="action_log")
    pq.write_table(log_df.toArrow(), f"{input_dir}/action_log.parquet")
    result_pdf = getattr(queries, name)(spark, input_dir).toArrow().to_pandas()
    assert len(result_pdf) > 0
    getattr(guarantees, f"check_{name}")(result_pdf, input_dir)
