import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import chats, decontaminate, near_duplicates, shards, warc
from rivulet.llm.components import connected_components
from rivulet.session import run_dir
from tests.llm.rows import ODD_TEXTS, documents, prose, words


def _components_by_comparing_all(texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups_equal_those_of_all_pairs(spark, size, percent):
    r = random.Random(size)
    texts = list(ODD_TEXTS)
    for group in range(4):
        base = prose(120, group).split()
        for _ in range(40):
            copy = list(base)
            for _ in range(r.randint(0, 7)):
                copy[r.randrange(len(copy))] = f"changed{r.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += texts[10:14] + [prose(30, 100 + i) for i in range(20)] + ["one", "ONE two"]
    out = near_duplicates.group_near_duplicates(documents(spark, texts), size, percent)
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in out.collect()} == _components_by_comparing_all(texts, size, percent)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [prose(60, 1), prose(60, 2), prose(60, 1), None, ""])
    docs = docs.unionByName(docs.where("doc_id = 1")).unionByName(docs.where("doc_id = 0").selectExpr(
        "cast(null as bigint) doc_id", *docs.columns[1:]))
    out = near_duplicates.keep_one_of_each(docs)
    assert out.columns == docs.columns
    assert Counter(x.doc_id for x in out.collect()) == {0: 1, 1: 1, 3: 1, 4: 1, None: 1}
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_only_texts_of_likely_copies_are_compared(spark, monkeypatch):
    texts = []
    for group in range(12):
        base = prose(200, 40 + group).split()
        almost = [f"changed{i}" if i % 40 == 7 else w for i, w in enumerate(base)]  # 86 % of the shingles of both are shared
        texts += [" ".join(base), " ".join(almost), " ".join([*base, "more"])]
    compared, kept = [], []
    verified, staged = near_duplicates.verified, near_duplicates.staged
    monkeypatch.setattr(near_duplicates, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    monkeypatch.setattr(near_duplicates, "staged", lambda df, name, **how: kept.append(df.columns) or staged(df, name, **how))
    groups = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in groups} == {i: i - 2 if i % 3 == 2 else i for i in range(36)}
    assert sum(compared) == 12
    assert not [columns for columns in kept if "text" in columns]


def test_rows_without_an_id_are_alone_and_repeated_rows_together(spark):
    a, b = prose(60, 1), prose(60, 2)
    rows = [(5, a), (5, a), (5, b), (7, b + " more"), (None, a), (None, None), (8, None), (8, None), (9, "")]
    out = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in out.collect()) == {
        (5, 58, 5): 3, (7, 59, 5): 1, (None, 58, None): 1, (None, 0, None): 1, (8, 0, 8): 2, (9, 0, 9): 1}


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(7, 7), (201, 200), (200, 201)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 0 for i in range(50)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_benchmark_passages_are_found_with_replaced_words(spark):
    items = [prose(40, 500 + i) for i in range(5)] + [None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    changed = items[1].split()
    for k in range(6, 40, 9):
        changed[k] = "replaced"
    texts = [prose(30, 1) + " " + items[0] + " " + prose(30, 2), f"{prose(20, 3)} {' '.join(changed).upper()}", prose(200, 4), items[2][:60], *ODD_TEXTS]
    docs = documents(spark, texts)
    leaks = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert set(leaks) == {(0, 0), (1, 1)}
    assert (leaks[0, 0].n_words, leaks[0, 0].first_word, leaks[0, 0].last_word) == (40, 30, 69)
    assert decontaminate.drop_leaks(docs, benchmark).count() == len(texts) - 2
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0


def test_words_around_a_hit_count(spark):
    item = words(15, 910)
    benchmark = spark.createDataFrame([(0, " ".join(item)), (None, prose(30, 911))], "item_id bigint, text string")
    changed = [*item[:8], "replaced", *item[9:12], "replaced", *item[13:]]  # only the first eight words are a whole window
    docs = documents(spark, [" ".join(changed), " ".join(words(5, 912) + changed[:13]), " ".join(item[2:]), prose(30, 911)])
    docs = docs.unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.lit(None).cast("bigint")))
    leaks = {(r.doc_id, r.item_id): tuple(r)[2:] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert leaks == {(0, 0): (13, 0, 14), (2, 0): (13, 0, 12), (3, None): (30, 0, 29), (None, None): (30, 0, 29)}


def test_short_items_are_found_whole(spark):
    items = [words(n, 920 + n) for n in (1, 3, 7, 8, 11)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string")
    around = ["before"], ["after"]
    texts = [around[0] + x + around[1] for x in items] + [x[:-1] + around[1] for x in items]
    leaks = {(r.doc_id, r.item_id): tuple(r)[2:] for r in decontaminate.find_leaks(documents(spark, map(" ".join, texts)), benchmark).collect()}
    assert leaks == {(i, i): (len(x), 1, len(x)) for i, x in enumerate(items)}


def test_common_phrases_are_no_leaks(spark):
    items = ["the", "thank you for reading", " ".join(words(5, 930))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    texts = [f"{prose(9, i)} the {'thank you for reading' if i % 2 else ''} {items[2] if i < 3 else ''}" for i in range(40)]
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(i, 2) for i in range(3)}
    assert decontaminate.drop_leaks(docs, benchmark).count() == 37


def test_nine_in_ten_passages_are_found_however_many_words_are_replaced(spark):
    r = random.Random(9)
    cases = {}
    for size, replaced in ((14, 2), (15, 3), (16, 4), (20, 8), (25, 7), (40, 16)):
        while sum(k[0] == size for k in cases) < 40:
            gone = set(r.sample(range(size), replaced))
            if len(decontaminate.longest_stretch(np.array([i for i in range(size) if i not in gone]))) >= decontaminate.MIN_WORDS:
                cases[size, len(cases)] = gone
    items = {n: [f"w{n}x{i}" for i in range(size)] for size, n in cases}
    texts = {n: " ".join(["before", *["other" if i in gone else x for i, x in enumerate(items[n])], "after"]) for (_, n), gone in cases.items()}
    benchmark = spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()], "item_id bigint, text string")
    found = {r.doc_id for r in decontaminate.find_leaks(documents(spark, texts.values()), benchmark).collect()}
    for size in {k[0] for k in cases}:
        ours = [n for s, n in cases if s == size]
        assert len(found.intersection(ours)) >= 0.9 * len(ours), size


def test_texts_that_leak_go_whatever_their_ids(spark):
    item = prose(30, 940)
    benchmark = spark.createDataFrame([(0, item)], "item_id bigint, text string")
    docs = documents(spark, [item, prose(30, 941), None])
    same_id = docs.where("doc_id = 1").withColumn("text", F.lit(item))
    no_id = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    out = decontaminate.drop_leaks(docs.unionByName(same_id).unionByName(no_id), benchmark).collect()
    assert sorted(map(repr, ((r.doc_id, r.text) for r in out))) == sorted(map(repr, [(1, prose(30, 941)), (2, None), (None, prose(30, 941)), (None, None)]))


def test_more_copied_text_hides_no_leak(spark):
    item = words(59, 900)
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id bigint, text string")
    texts = [item[:17], item[:17] + words(25, 901) + item[-17:]]
    leaks = {r.doc_id: r for r in decontaminate.find_leaks(documents(spark, map(" ".join, texts)), benchmark).collect()}
    assert set(leaks) == {0, 1}
    assert leaks[1].n_words == 17


def test_longest_stretch_equals_that_of_all_stretches():
    r = random.Random(3)
    for _ in range(300):
        agreed = sorted(r.sample(range(40), r.randint(0, 25)))
        sizes = [j - i + 1 for i in range(len(agreed)) for j in range(i, len(agreed)) if 5 * (j - i + 1) >= 3 * (agreed[j] - agreed[i] + 1)]
        best = decontaminate.longest_stretch(np.array(agreed, np.int64))
        assert len(best) == max(sizes, default=0)
        assert not len(best) or 5 * len(best) >= 3 * (best[-1] - best[0] + 1)


def test_archives_give_back_all_pages(spark):
    html = [prose(50, i % 7) if i % 5 else None for i in range(60)] + ["x" * 300_000, ""]
    pages = spark.createDataFrame([(100 - i, None if i == 3 else f"http://a.example/ {i}", h) for i, h in enumerate(html)] + [(None, "u", "v")],
                                  "page_id bigint, url string, html string")
    folders = [run_dir(spark) + "/out" for _ in range(2)]
    sizes = [sorted(map(tuple, warc.write_archives(p, f, 2000).collect())) for p, f in zip([pages, pages.repartition(3)], folders)]
    assert sizes[0] == sizes[1] and len(sizes[0]) > 1
    first = {}
    for r in pages.collect():
        if r.page_id is not None:
            first[r.html or ""] = min(first.get(r.html or "", r.page_id), r.page_id)
    out = {r.page_id: r for r in warc.read_archives(spark, folders[0]).collect()}
    assert len(out) == pages.count()
    for r in pages.collect():
        payload, got = (r.html or "").encode(), out[r.page_id]
        stored = r.page_id is None or first[r.html or ""] == r.page_id
        assert (got.payload_bytes, got.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (got.record_type, got.refers_to, got.payload) == (("response", None, payload) if stored else ("revisit", first[r.html or ""], None))
    warc.write_archives(pages.limit(0), folders[0] + "-none")
    assert warc.read_archives(spark, folders[0] + "-none").count() == 0


def test_shards_share_evenly_and_keep_most_rows_when_one_leaves(spark):
    names = [f"s{i}" for i in range(20)]
    df = spark.range(20_000).selectExpr("id AS doc_id", "'old' AS shard").unionByName(spark.sql("SELECT cast(null as bigint) doc_id, 'old' shard"))
    before = {r.doc_id: r.shard for r in shards.place(df, "doc_id", names, 5003).collect()}
    after = {r.doc_id: r.shard for r in shards.place(df, "doc_id", names[1:], 5003).collect()}
    assert len(before) == 20_001 and max(Counter(before.values()).values()) < 1.25 * 1000
    assert sum(before[k] != after[k] for k in before) < 0.15 * len(before)
    assert list(shards.fill_slots(["b", "a"], 7)) == [1 - s for s in shards.fill_slots(["a", "b"], 7)]
    with pytest.raises(ValueError):
        shards.fill_slots(names, 5000)


def test_snapshots_of_longer_conversations_go(spark, monkeypatch):
    monkeypatch.setattr(chats, "BLOCK", 2)  # so that short conversations are summed in parts
    # made-up chat turns
    talk = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), ("assistant", "bye"), (None, "end")]
    logged = {1: talk[:2], 2: talk[:4], 3: talk, 4: talk, 5: talk[:1] + [("assistant", "other")], 6: talk[1:3], None: talk}
    rows = [(c, t + (c == 2), role, text) for c, turns in logged.items() for t, (role, text) in enumerate(turns)]
    out = {r.conv_id: r for r in chats.render_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert set(out) == {3, 4, 5, 6}
    assert out[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert out[3].n_turns == 5 and "hello <| im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>" in out[3].text
