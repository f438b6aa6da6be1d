"""Plan shapes that matter at scale: pushdown, partial top-k, no cartesian products, no row-wise Python."""

import re

from vidlake.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    from vidlake.plans.loads import load_from_feeds
    videos = load_from_feeds(spark, f"{data_root}/sf0.01", with_comments=False).videos
    text = plan(videos.select("id", "view_count"))
    assert "PushedFilters" in text
    assert "category_feed" not in text


def test_searches_use_partial_top_k_and_no_cartesian_product(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for df in (jobs.best_fields_search(spark, folder), jobs.more_like_this_comments(spark, folder),
               jobs.knn_title_search(spark, folder), jobs.similar_videos_in_channel(spark, folder)):
        df.collect()
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text
    assert "WindowGroupLimit" in plan(jobs.best_fields_search(spark, folder))


def test_graph_and_statistics_plans_have_no_cartesian_product(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for name in ("subscribers_by_continent", "creator_nationality", "channel_engagement", "load_report",
                 "duplicate_comment_report"):
        df = getattr(jobs, name)(spark, folder)
        df.collect()
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_comment_searches_make_no_rows_of_pairs(spark, data_root):
    for search in (jobs.more_like_this_comments, jobs.similar_comments_for_comment, jobs.similar_comments_for_video):
        df = search(spark, f"{data_root}/sf0.01")
        df.collect()
        text = plan(df)
        assert "MapInArrow" in text and not re.search(r"keys=\[query_id#\w+, id#", text)
