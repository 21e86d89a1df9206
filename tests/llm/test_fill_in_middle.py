import hashlib
import random
import re

from rivulet.llm import fill_in_middle as fim
from tests.llm.rows import ODD_TEXTS, documents, prose


def _by_slicing(doc_id, text, rearranged, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rearranged:
        return len(units), "plain", text, None, None
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < suffix_first else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return len(units), form, out, len(p), len(m)


def test_samples_equal_those_by_slicing_and_give_back_their_texts(spark):
    r = random.Random(5)
    texts = ["".join(r.choices(["\n", "\n", "a", "é", "中😀", "<", ">", "P", "<S", "\r", "\x00"], k=r.randint(0, 12))) for _ in range(400)]
    texts += [*ODD_TEXTS, "a <P> b\nc", "<M>", prose(40, 1) + "\n" + prose(9, 2), "\n".join(prose(6, i) for i in range(30_000))]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id < 3")).unionByName(docs.where("doc_id = 409").selectExpr("cast(null as bigint) doc_id", *docs.columns[1:]))
    for rearranged, suffix_first in ((100, 50), (60, 0)):
        out = fim.restore_texts(fim.fill_in_middle(docs, 7, rearranged, suffix_first)).collect()
        assert len(out) == len(texts) + 4
        for x in out:
            text = texts[409 if x.doc_id is None else x.doc_id]
            assert (x.n_units, x.form, x.sample, x.prefix_chars, x.middle_chars) == _by_slicing(x.doc_id, text, rearranged, suffix_first)
            assert x.restored == (text or "")
    assert {x.form for x in out} == {"plain", "psm"}
    assert fim.restore_texts(fim.fill_in_middle(docs.limit(0))).count() == 0
