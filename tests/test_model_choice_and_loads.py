import math

import pytest

from demandcast import streaming
from demandcast.plans import ( evaluation
                              )
from demandcast.sources import TableStore


def test_selections_need_the_scored_columns(spark, sf001):
    with pytest.raises(ValueError, match="perishable"):
        evaluation.score_sql_selections(spark, sf001, {"x": "SELECT unit_sales, actual_unit_sales FROM results_view"})
    assert spark.catalog.currentDatabase() == "default"


def test_selections_share_the_joined_results(spark, sf001):
    store = TableStore.fresh(spark, "selections")
    scores = evaluation.score_sql_selections(spark, sf001, {
        "all": "SELECT * FROM results_view", "none": "SELECT * FROM results_view WHERE false"}, store)
    assert not [f for f in scores.inputFiles() if "store_sales" in f]
    assert {r["name"]: r["n_rows"] for r in scores.collect()} == {"all": store.read("results_view").count(), "none": 0}
    assert [f for f in store.read("results_view").inputFiles() if "store_sales" in f]


@pytest.mark.parametrize("job", [streaming.stream_weekday_weights, streaming.stream_trailing_means,
                                 streaming.stream_submission_scores, streaming.stream_feed_quality])
def test_streams_without_files_give_empty_tables(spark, tmp_path, job):
    for name in ("store_sales", "products", "store_traffic", "submitted_forecasts", "sales_feed"):
        (tmp_path / f"{name}.parquet").mkdir()
    assert job(spark, str(tmp_path)).count() == 0
