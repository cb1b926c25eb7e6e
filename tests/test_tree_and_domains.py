"""Folder tree flattening, any-depth paths and group departments."""

from __future__ import annotations

from datetime import datetime

from auditlens import jobs
from tests.tables import write_extract

T0 = datetime(2024, 1, 1)
# Chain A > B > C > D > E > F on site 5, X under a missing parent, Y a root on site 7, Z on site 7 under B.
PROJECTS = [
    (1, "A", 5, None, None, T0), (2, "B", 5, 1, None, T0), (3, "C", 5, 2, None, T0), (4, "D", 5, 3, None, T0),
    (5, "E", 5, 4, None, T0), (6, "F", 5, 5, None, T0), (7, "X", 5, 99, None, T0), (8, "Y", 7, None, None, T0),
    (9, "Z", 7, 2, None, T0), (10, "W", 5, 9, None, T0),
]


def test_content_map_stops_at_five_levels_and_at_other_sites(spark, scratch):
    rows = jobs.content_map(spark, write_extract(spark, scratch, projects=PROJECTS)).collect()
    got = sorted(((r.project_domain, r.project_sub_domain, r.project_name, r.project_level) for r in rows),
                 key=lambda t: t[3])
    assert got == [("A", None, "A", 1), ("A", "B", "B", 2), ("A", "B", "C", 3), ("A", "B", "D", 4),
                   ("A", "B", "E", 5)]


def test_project_paths_at_any_depth(spark, scratch):
    rows = {r.project_id: r for r in jobs.project_paths(spark, write_extract(spark, scratch, projects=PROJECTS)).collect()}
    assert set(rows) == {1, 2, 3, 4, 5, 6, 8, 9, 10}
    assert rows[6].path == "A / B / C / D / E / F" and rows[6].depth == 6 and rows[6].same_site
    assert rows[9].path == "A / B / Z" and not rows[9].same_site
    assert rows[10].root_id == 1 and not rows[10].same_site
    assert rows[8].depth == 1 and rows[8].same_site


def test_group_domains(spark, scratch):
    groups = [(1, "Sales - Viewer", 5), (2, "A - B - C", 5), (3, "A  - B", 5), (4, " - x", 5), (5, "A-B", 5),
              (6, "All Users", 5), (7, None, 5), (8, "Other - Viewer", 7)]
    rows = jobs.group_domain_map(spark, write_extract(spark, scratch, site_groups=groups)).collect()
    assert sorted((r.group_id, r.group_domain) for r in rows) == [(1, "Sales"), (2, "A"), (3, "A "), (4, "")]
