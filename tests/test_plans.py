"""Plan shapes: pruning and pushdown reach the scan; no Python in the rating chain."""

from courtside.operators.scoring import overall_scores
from courtside.plans import audit, history, pages, players, ratings, realign, rosters
from courtside.plans.store import Store


def executed(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_chain_stays_in_the_jvm(spark, small):
    plan = executed(rosters.national_rosters(spark, small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                        "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_anchor_filter_is_pushed_to_the_scan(spark, small):
    plan = executed(ratings.anchor_seasons(spark, small))
    assert "PushedFilters: [In(competition" in plan or "PushedFilters: [IsNotNull(competition), In(competition" in plan


def test_positions_audit_reads_one_column(spark, small):
    plan = executed(audit.check_positions(spark, small))
    assert "ReadSchema: struct<pos:string>" in plan


def test_cohort_audit_reads_only_cohort_columns(spark, small):
    plan = executed(audit.check_cohort_counts(spark, small))
    assert "ReadSchema: struct<competition:string,season:int>" in plan
    assert "player_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_html_is_shuffled(spark, small, tmp_path):
    """With a crawl in many files, pages are parsed where they are read."""
    spark.read.parquet(f"{small}/crawl_pages.parquet").repartition(16).write.parquet(f"{tmp_path}/crawl_pages.parquet")
    for job in (pages.extract_tables, pages.extract_options, pages.stat_rows, players.roster_rows):
        plan = job(spark, str(tmp_path))._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        nodes = plan.split("\n\n")
        moved = [n for n in nodes if "Exchange" in n.split("\n")[0] and "html#" in n]
        assert any("html#" in n for n in nodes) and not moved


def test_pages_cross_into_python_a_few_at_a_time(spark, small):
    """Arrow batches would hold thousands of whole pages in every task's memory."""
    for job in (pages.extract_tables, pages.extract_options):
        plan = executed(job(spark, small))
        assert "BatchEvalPython" in plan and "MapInArrow" not in plan


def test_page_records_leave_python_as_one_text(spark, small):
    """As Python objects, the records of a hundred pages would take many times the pages' memory."""
    for job in (pages.extract_tables, pages.extract_options):
        plan = executed(job(spark, small))
        assert "from_json" in plan and "BatchEvalPython" in plan


def test_lines_are_shuffled_once_to_match_players(spark, small):
    assert executed(realign._by_player(Store(spark, small).misc)).count("Exchange") == 1


def test_scores_before_and_after_share_shuffled_lines(spark, small):
    """The per-36 lines are the same before and after a repair of the other families."""
    one = overall_scores(ratings.raw_ratings(spark, small))
    both = realign.both_scores(one, overall_scores(ratings.raw_ratings(spark, small)))
    got = both.collect()
    assert "ReusedExchange" in executed(both)
    want = {tuple(r) for r in one.select("stat_id", "competition", "season", "ovr").collect()}
    for when in ("before", "after"):
        assert {tuple(r)[:4] for r in got if r.when == when} == want


def test_history_shuffles_no_copy_of_the_fields(spark):
    lines = spark.createDataFrame([], "page_id long, row_no int, stat_id long, player_id long, fields map<string,string>")
    fetches = spark.range(1000).selectExpr("id AS page_id", "concat('u', id % 9) AS url", "timestamp_seconds(id) AS fetched_at")
    plan = history.line_versions(lines, fetches, "row_no")._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = [n for n in plan.split("\n\n") if "Exchange" in n.split("\n")[0]]
    assert any("fields#" in n for n in moved) and not any("content#" in n for n in moved)
    assert sum("hashpartitioning(url" in n and "stat_id#" in n for n in moved) == 1
