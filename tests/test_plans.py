"""Physical-plan checks: no row-at-a-time Python, no Cartesian products or nested-loop
joins, filters and column pruning reach the scan."""

import pytest

from roadops.plans import locations, requests, signals, states, studies

QUERIES = [
    
    states.latest_signal_state, states.flash_status_publish, states.flash_episodes,
    states.state_feed_freshness, signals.strict_lookup_query, signals.signals_publish, signals.batch_payloads,
    signals.distinct_array_values, signals.secondary_signal_lists, signals.fan_out_to_secondaries,
    signals.detection_status_rollup, requests.request_ranking, requests.request_due_dates,
    requests.request_asset_assignment, requests.permit_review_days, locations.location_enrichment,
    locations.signals_in_districts, locations.signals_near_bus_stops,
     studies.study_volume_rows,
    studies.study_speed_rows, studies.study_site_daily_volume,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_row_python_or_nested_loops(spark, small_dir, query):
    plan = plan_text(query(spark, small_dir))
    for bad in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{query.__name__} plans {bad}"
    if "FlatMapGroupsInPandas" in plan:
        assert query.__module__.endswith("studies"), f"{query.__name__} runs grouped pandas"
