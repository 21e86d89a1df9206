import random
from rivulet.plans.profiles import visitor_master


def _groups(links):
    """Components by repeated relabelling."""
    label = {x: x for link in links for x in link}
    for a, b in links * len(label):
        label[a] = label[b] = min(label[a], label[b])
    return label


def _persons(profiles, accounts, views):
    """One row per person, worked out row by row."""
    def clean(x):
        return (x or "").strip(" ").lower() or None

    ids, links, known = set(), [], []
    for v, email, segment in profiles:
        known += [(clean(v), "emails", clean(email)), (clean(v), "segments", clean(segment))]
    for account, v, plan in accounts:
        known += [(clean(v), "accounts", account), (clean(v), "plans", clean(plan))]
    for v, email in views:
        known += [(clean(v), "emails", clean(email)), (clean(v), "views", 1)]
    known = [x for x in known if x[0] is not None]
    ids = {x[0] for x in known}
    links = list({(f"1{v}", f"2{x}") for v, kind, x in known if kind == "emails" and x})
    label = {}
    neighbours = {}
    for a, b in links:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    for v in sorted(ids):
        todo = [f"1{v}"] if v not in label else []
        while todo:
            node = todo.pop()
            if node[0] == "1":
                if node[1:] in label:
                    continue
                label[node[1:]] = v
            todo += neighbours.pop(node, [])
    out = {}
    for v in ids:
        out.setdefault(label[v], {k: set() for k in ("ids", "emails", "segments", "plans", "accounts")} | {"views": 0})["ids"].add(v)
    for v, kind, x in known:
        if kind == "views":
            out[label[v]]["views"] += 1
        elif x is not None:
            out[label[v]][kind].add(x)
    return sorted((p, *[sorted(x[k]) for k in ("ids", "emails", "segments", "plans")], len(x["accounts"]), x["views"]) for p, x in out.items())


def test_ids_join_through_long_chains_and_a_common_email(spark):
    chain = [(f"v{i // 2 + i % 2:03}", f" Mail{i // 2} ", None) for i in range(120)]  # each id shares an email with the next
    profiles = [*chain, *[(f"w{i}", "office", "Pro") for i in range(50)], ("V000", "", " "), (None, "office", "x"), ("alone", None, None)]
    accounts, views = [("A1", "w3 ", "Free"), ("A2", "only", None)], [("w1", "OFFICE"), ("w1", None), (None, "office")]
    got = visitor_master(
        spark.createDataFrame(profiles, "visitor_id string, email string, segment string"),
        spark.createDataFrame(accounts, "account_ref string, visitor_id string, plan string"),
        spark.createDataFrame([(v,) for v in views], "visit struct<visitor_id:string,email:string>"))
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == _persons(profiles, accounts, views)
    assert len(rows) == 4 and len(rows[2][1]) == 61 and len(rows[3][1]) == 50
