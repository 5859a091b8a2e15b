"""Physical plans: no Python in the row path, filters and column pruning reach the scan."""

import pytest

from tablelearn.plans import digits, house_features as hf, house_profile as hp

DATAFRAME_QUERIES = [
    hf.keyed_split, hf.frontage_mean_by_neighborhood, hf.impute_frontage, hf.replace_na_levels,
    hf.total_area, hf.category_vocabulary, hf.index_listing_categories, hf.one_hot_listings,
    hf.assemble_listing_features, hf.price_line_scores, hf.filter_outliers,
    hp.approx_level_cardinality, hp.sales_column_profile, hp.duplicate_sales,
    hp.frontage_coverage, hp.unseen_listing_levels, hp.number_listings,
    digits.assemble_pixels, digits.constant_pixels, digits.conflicting_digit_duplicates,
    
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", DATAFRAME_QUERIES, ids=[q.__name__ for q in DATAFRAME_QUERIES])
def test_no_python_evaluation_in_plan(spark, data_root, query):
    plan = _plan(query(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


def test_outlier_filter_is_pushed_to_the_scan(spark, data_root):
    plan = _plan(hf.filter_outliers(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters" in plan and "GrLivArea" in plan.split("PushedFilters")[1].split("]")[0]


def test_narrow_queries_read_only_their_columns(spark, data_root):
    plan = _plan(hp.frontage_coverage(spark, f"{data_root}/sf0.001"))
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert schemas and all("SalePrice" not in s and "MSZoning" not in s for s in schemas)
    plan = _plan(hf.price_line_scores(spark, f"{data_root}/sf0.001"))
    schemas = [part.split(">")[0] for part in plan.split("ReadSchema: struct<")[1:]]
    assert any(s == "Id:bigint,GrLivArea:float" for s in schemas)
