import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import byte_bpe, line_dedup, quality_rules, quality_votes, secrets
from tests.llm.rows import ODD_TEXTS, documents, prose, words


@pytest.fixture(scope="module")
def bpe():
    return byte_bpe.load_ranks(byte_bpe.default_ranks())


def test_tokens_equal_those_of_the_public_encoder(bpe):
    tiktoken = pytest.importorskip("tiktoken")
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    r = random.Random(1)
    texts = ["".join(r.choices("ab \n\t'sté\x1c\x85​٣½中😀12._A\r\x00", k=r.randint(0, 40))) for _ in range(3000)]
    texts += [t for t in ODD_TEXTS if t] + ["ab" * 3000, "x" * 64, "x" * 65, "".join(r.choices("abcdefgh", k=5000))]
    ids = bpe.encode(texts)
    assert ids.to_pylist() == [other.encode_ordinary(t) for t in texts]
    assert bpe.decode(ids).to_pylist() == [t.encode() for t in texts]


def test_round_trip_gives_back_every_text(spark):
    docs = documents(spark, [*ODD_TEXTS, prose(50, 1), prose(50, 1)])
    got = {r.doc_id: r for r in byte_bpe.round_trip(docs, byte_bpe.default_ranks()).collect()}
    for i, t, *_ in docs.collect():
        assert got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
        assert (got[i].n_tokens == 0) == (not t)
    assert byte_bpe.round_trip(docs.limit(0), byte_bpe.default_ranks()).count() == 0
    tokens = byte_bpe.tokenize(docs, byte_bpe.default_ranks())
    decoded = tokens.select("text", byte_bpe.decode_column(spark, "ids", byte_bpe.default_ranks()).alias("bytes")).collect()
    assert all(bytes(r.bytes) == (r.text or "").encode() for r in decoded)


def test_shared_lines_stay_in_the_last_document_only(spark):
    notice = "All Rights Reserved by the people who wrote this"
    texts = [f"{prose(9, i)}\n  {notice.upper() if i % 2 else notice}\t\nshort" for i in range(6)] + [*ODD_TEXTS, f"{notice}\n{notice}"]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 2"))
    out = sorted(line_dedup.drop_shared_lines(docs).collect(), key=lambda r: r.doc_id)
    last = len(texts) - 1
    assert len(out) == len(texts) + 1 and out[-1].doc_id == last and out[-1].text == texts[-1]
    for r in out:
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if r.doc_id == last or x.strip().lower() != notice.lower()]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert r.node == "x"
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_word_statistics_match_plain_counting(spark):
    texts = [*ODD_TEXTS, "a b c d e a b c d e x", "#a *b\n#a *b\n c\n c", prose(60, 3), " é ü\n\n é ü"]
    got = {r.doc_id: r for r in quality_rules.rate_documents(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        repeated = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_outliers_are_judged_among_their_peers(spark):
    clean = [prose(80, i) for i in range(150)]
    junk = [" ".join(f"{x}{'*#$%'[k % 4] * 3}" for k, x in enumerate(words(80, i))) for i in range(60)]
    docs = documents(spark, clean + junk)
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(150))
    # five texts say too little about what is usual
    assert quality_rules.keep_good_documents(documents(spark, junk[:5] + ["few words"])).count() == 5
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def plain_distances(rows):
    """Squared distances by exact halves of each group, all on one machine."""
    q = quality_rules
    n = np.array([r.n_words + q.PRIOR_WORDS for r in rows], float)
    x = np.column_stack([np.log((np.array([r.word_chars for r in rows]) + 5 * q.PRIOR_WORDS) / n),
                         *[np.sqrt(np.array([r[c] for r in rows]) / n) for c in ("n_symbols", "n_echoes", "n_upper", "n_marks")]])
    floors = np.diag(np.square(q.FLOORS))

    def distance(points, mean, covariance):
        off = points - mean
        return np.einsum("ij,jk,ik->i", off, np.linalg.inv(covariance + floors), off)

    def estimate(points):
        found = []
        low, middle, high = np.quantile(points, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf")
        for mean in (low, middle, high):
            covariance = np.diag(np.square((high - low) / 1.35))
            for _ in range(q.STEPS):
                half = points[np.argsort(distance(points, mean, covariance))[: (len(points) + 1) // 2]]
                mean, covariance = half.mean(axis=0), np.cov(half.T, bias=True) * q.CONSISTENCY
            found.append((np.linalg.slogdet(covariance + floors)[1], mean, covariance))
        return min(found, key=lambda f: f[0])[1:]

    usable = np.array([not r.base_failed for r in rows])
    out = np.zeros(len(rows))
    for source in {r.source for r in rows}:
        own = np.array([r.source == source for r in rows])
        wide_mean, wide = None, np.eye(5) * q.PRIOR_SPREAD**2
        # all texts have one language, so the two wider groups are the same
        for group in (usable, usable, usable & own):
            mean, covariance = estimate(x[group])
            share = group.sum() / (group.sum() + q.PRIOR_PEERS)
            off = mean - (mean if wide_mean is None else wide_mean)
            wide_mean, wide = mean - (1 - share) * off, share * covariance + (1 - share) * (wide + share * np.outer(off, off))
        out[own] = distance(x[own], wide_mean, wide)
    return out


def test_outliers_equal_those_of_a_plain_version(spark):
    r = random.Random(5)
    rows = []
    for source, size in {"a": 1, "b": 4, "c": 30, "d": 49, "e": 51, "f": 150}.items():
        for i in range(size):
            marked = r.random() < 0.2
            rows.append((len(rows), " ".join(w + "*#$%"[k % 4] * 3 if marked else w for k, w in enumerate(words(r.randint(20, 120), len(rows)))), "en", source))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    rated = quality_rules.rate_documents(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    want = plain_distances(rated)
    assert 20 < sum(want > quality_rules.CUTOFF) < 100
    assert [r.kept for r in rated] == [bool(d <= quality_rules.CUTOFF and not r.base_failed) for r, d in zip(rated, want)]


def test_votes_tell_held_out_texts_apart(spark):
    texts = [prose(40, i) if i % 3 else prose(40, i).upper().replace(" ", "!! ") for i in range(300)]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id bigint, label int")
    scores = {r.doc_id: r.score for r in quality_votes.score_texts(docs, quality_votes.fit_voters(docs, labels)).collect()}
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] > 0.7) == (i % 3 > 0) for i in range(200, 300))
    unlabelled = quality_votes.fit_voters(docs, labels.limit(0))
    assert {r.score for r in quality_votes.score_texts(docs, unlabelled).collect()} == {0.5}


def test_secrets_by_pattern_and_by_model(spark):
    # all credentials here are made up for the test
    r = random.Random(5)
    random_key = "".join(r.choices(string.ascii_letters + string.digits + "+/", k=36))
    texts = [
        f"é token = 'abcdef123' then {random_key} end", "secret=token: abcdefgh", "Password:\"hunter22\"",
        f"key AKIA{'ABCD1234' * 2} and {'0123456789abcdef' * 2}", "AKIA12 deadbeef token=abc",
        "averyveryordinaryidentifierwithwords and another_ordinary_identifier", *ODD_TEXTS]
    docs = documents(spark, texts)
    samples = [("".join(r.choices(string.ascii_letters + string.digits, k=40)), True) for _ in range(200)]
    samples += [(x, False) for i in range(200) for x in words(20, i) + ["averyordinaryidentifierwithwords", "another_identifier"]]
    ratios = secrets.fit_ratios(spark.createDataFrame(samples, "text string, random boolean"))
    found = {row.doc_id: [(s.kind, texts[row.doc_id][s.start : s.end]) for s in row.secrets] for row in secrets.find_secrets(docs, ratios).collect()}
    assert found[0] == [("assign", "token = 'abcdef123"), ("random", random_key)]
    assert found[1] == []  # the first match is too short and hides the second
    assert found[2] == [("assign", 'Password:"hunter22')]
    assert [k for k, _ in found[3]] == ["access", "hex"]
    # a long run of one hex digit has the shape of a known kind; the models add nothing
    assert {i: x for i, x in found.items() if i > 3 and x} == {texts.index("a" * 70_000): [("hex", "a" * 70_000)]}
    assert set(secrets.fit_ratios(secrets.labelled_strings(docs.limit(0)))) == {0.0}


def test_path_words_hide_no_secret(spark):
    # all credentials here are made up for the test
    r = random.Random(6)
    path = "com/organisation/repository/archive/"
    keys = ["".join(r.choices(string.ascii_letters + string.digits, k=32)) for _ in range(60)]
    split = keys[0][:18] + "/" + keys[1][:18]
    texts = [f"é {k} {path * 3}{k} end" for k in keys] + [f"{path * 3}{split}/{path * 3}{keys[2]}", path * 9]
    samples = [("".join(r.choices(string.ascii_letters + string.digits, k=40)), True) for _ in range(200)]
    ordinary = ["organisation", "repository", "archive", "integrations", "services", "incoming", *words(100, 7)]
    samples += [(y, False) for x in ordinary for y in (x, x.upper(), x.capitalize())] * 20
    ratios = secrets.fit_ratios(spark.createDataFrame(samples, "text string, random boolean"))
    found = {row.doc_id: [texts[row.doc_id][s.start : s.end] for s in row.secrets] for row in secrets.find_secrets(documents(spark, texts), ratios).collect()}
    assert [found[i] for i in range(60)] == [[k, k] for k in keys]
    assert found[60] == [split, keys[2]]
    assert found[61] == []


def test_secrets_beside_known_ones_are_found(spark):
    # all credentials here are made up for the test
    r = random.Random(11)
    keys = ["".join(r.choices(string.ascii_letters + string.digits, k=36)) for _ in range(100)]
    known = ["AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2]
    texts = [f"é {shape}" for k in keys for shape in (f"{known[0]}/{k}", f"{known[1]}/{k}", f"{k}/token=abcdef12", k)]
    rest = [f"const {x}{i} = values of {x}" for i, x in enumerate(words(300, 12))]
    docs = documents(spark, [f"secret: '{''.join(r.choices(string.ascii_letters + string.digits, k=40))}'" for _ in range(300)] + rest)
    ratios = secrets.fit_ratios(secrets.labelled_strings(docs).unionByName(
        spark.createDataFrame([(y, False) for i in range(30) for w in words(100, i) for y in (w * 3, w.upper() * 3, w.capitalize() * 2)], "text string, random boolean")))
    found = {row.doc_id: [(s.kind, texts[row.doc_id][s.start : s.end]) for s in row.secrets] for row in secrets.find_secrets(documents(spark, texts), ratios).collect()}
    for shape in range(4):
        assert sum(("random", k) in found[4 * i + shape] for i, k in enumerate(keys)) >= 95, shape
    assert all(("access", known[0]) in found[i] and ("hex", known[1]) in found[i + 1] for i in range(0, 400, 4))


def test_texts_of_one_style_differ_by_their_words():
    r = random.Random(8)
    vocabularies = [["".join(r.choices(string.ascii_lowercase, k=5)) for _ in range(40)] for _ in range(2)]
    texts = pa.array([" ".join(r.choices(vocabularies[i % 2], k=60)) for i in range(200)])
    labels = np.arange(200) % 2
    voters = quality_votes.Voters(texts[:100], labels[:100], np.ones(quality_votes.TERMS))
    assert ((voters.scores(texts[100:]) > 0.5) == labels[100:]).all()
