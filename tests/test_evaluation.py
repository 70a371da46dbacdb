import glob
import gzip

import pytest

from demandcast.plans import evaluation, evaluation_sql
from tests.compare import assert_same_rows

CASES = [
    ("publish_results_view", evaluation_sql.PUBLISH_RESULTS_VIEW_SQL),
    ("score_results_slice", evaluation_sql.SCORE_RESULTS_SLICE_SQL),
    ("score_by_date", evaluation_sql.SCORE_BY_DATE_SQL),
    ("score_by_family", evaluation_sql.SCORE_BY_FAMILY_SQL),
    ("score_by_store", evaluation_sql.SCORE_BY_STORE_SQL),
    ("score_by_promotion", evaluation_sql.SCORE_BY_PROMOTION_SQL),
    ("compare_forecast_runs", evaluation_sql.COMPARE_FORECAST_RUNS_SQL),
    ("score_log_actuals", evaluation_sql.SCORE_LOG_ACTUALS_SQL),
    ("forecast_error_terms", evaluation_sql.FORECAST_ERROR_TERMS_SQL),
    ("export_submission", evaluation_sql.EXPORT_SUBMISSION_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, query, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(evaluation, name)(spark, data_dir), data_dir, query)


def test_export_writes_plain_gzip_csv(spark, tmp_path):
    forecasts = spark.createDataFrame(
        [(1, "r", 1234.5), (2, "r", None), (3, "r", 0.0625), (4, "r", float("nan")), (5, "r", -2.0004)],
        "id bigint, run_name string, unit_sales double")
    target = str(tmp_path / "out")
    evaluation.write_submission(evaluation.submission_lines(forecasts, "r"), target, single_file=True)
    parts = glob.glob(f"{target}/part-*.csv.gz")
    assert len(parts) == 1
    with gzip.open(parts[0], "rt") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "id,unit_sales"
    assert sorted(lines[1:]) == ["1,1234.500", "2,", "3,0.063", "4,", "5,-2.000"]
