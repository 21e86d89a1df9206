from collections import Counter, defaultdict

import numpy as np
import pytest

from rivulet.plans import authority, guide
from rivulet.session import run_dir
from rivulet.sinks.search import index_folder, read_documents
from rivulet.sources.tables import read_table
from rivulet.streaming.changelog import next_batch


def solved(visits):
    """Scores from a dense system over all pages."""
    sessions = defaultdict(set)
    for session, at, page in visits:
        sessions[session].add((at, page))
    moves = Counter()
    for seen in sessions.values():
        order = [page for _, page in sorted(seen, key=lambda v: (v[0], v[1].encode()))]
        moves.update((a, b) for a, b in zip(order, order[1:]) if a != b)
    pages = sorted({page for _, _, page in visits})
    place = {page: i for i, page in enumerate(pages)}
    n = len(pages)
    m = np.zeros((n, n))
    for (a, b), w in moves.items():
        m[place[b], place[a]] = w
    total = m.sum(axis=0)
    m = np.where(total > 0, m / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(pages, np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))))


def check(page_views):
    want = solved([tuple(r) for r in authority.page_visits(page_views).collect()])
    got = {r.page: r.score for r in authority.page_authority(page_views).collect()}
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1)
    for page, score in want.items():
        assert got[page] == pytest.approx(score, rel=1e-3)


def test_scores_solve_the_system(spark, tables):
    check(read_table(spark, tables, "page_views"))


@pytest.mark.parametrize("paths", [
    ["abc", "ad"],  # ends without a way on
    ["hahbhchdhehfh"],  # a hub that every second move returns to
    ["ab", "cdcdcd", "efgefg", "h"],  # parts without moves between them
    ["a"],
])
def test_scores_of_awkward_graphs(spark, paths):
    # one view every 25 minutes, so sessions run over several hours
    rows = [(("s/", page, f"2026-03-01T{i * 25 // 60:02d}:{i * 25 % 60:02d}:00Z"), (path,)) for path in paths for i, page in enumerate(path)]
    check(spark.createDataFrame(rows + rows[:2], "page struct<site:string,url:string,date:string>, session struct<session_id:string>"))


def test_scoring_again_leaves_the_index_unchanged(spark, tables):
    index = run_dir(spark, "authority")
    entries, views = read_table(spark, tables, "guide_entries"), read_table(spark, tables, "page_views")
    guide.load_guide(entries, index)
    before = {r.doc_id: r.document for r in read_documents(spark, guide.GUIDE_INDEX, index).collect()}
    for _ in range(2):
        authority.index_page_authority(authority.page_authority(views), entries, index)
        assert next_batch(spark, index_folder(index, guide.GUIDE_INDEX)) == 2
    after = {r.doc_id: r.document for r in read_documents(spark, guide.GUIDE_INDEX, index).collect()}
    assert after.keys() == before.keys() and after != before
