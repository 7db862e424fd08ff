"""Group refreshes over the small tables: a stopped and repeated run leaves the same edges."""

from entitrail.plans import pipeline_jobs as PJ
from entitrail.sources.tables import read_stored
from tests.helpers import rows_of


def test_repeated_refresh_leaves_the_same_edges(spark, small_dir):
    once = rows_of(PJ.group_refresh_edges(spark, small_dir))
    assert rows_of(PJ.group_refresh_resume(spark, small_dir)) == once
    stored = {r[:2] for r in rows_of(read_stored(spark, small_dir, "group_edges"))}
    assert len({r[:2] for r in once}) == len(once) and stored <= {r[:2] for r in once}
