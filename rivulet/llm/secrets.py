"""Find secrets in texts: known shapes by pattern, and random-looking strings by a Markov model.

Keys and passwords without a telling shape still differ from words and identifiers in
how their characters follow one another.  Two first-order Markov models, one of random
strings and one of ordinary ones, score a string by its log-likelihood ratio.  They
learn from labelled strings, which the documents supply themselves: values found by
pattern are random ones, long words of texts are ordinary ones.
"""

from __future__ import annotations

import json
import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import table_path

#: Patterns of known kinds, the group that holds the secret's value, and the value's least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: Without one of these words, in small letters, a text has no match of the first kind.
ASSIGNED = ["password", "passwd", "secret", "token", "api_key", "apikey"]
#: Strings that the models score.
MIN_CANDIDATE = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_CANDIDATE},}}"
#: Parts of such a string, which may be a path or an assignment, that are long enough themselves.
PART = rf"[^/=]{{{MIN_CANDIDATE},}}"
#: Least log-likelihood ratio in all, and per pair of characters.
MIN_RATIO = 15.0
MIN_MEAN_RATIO = 0.5
#: Fewer different characters make a ruler or padding, which is as rare among words as a secret is.
MIN_DISTINCT = 8
#: Documents that the models learn ordinary strings from, and as many with secrets for the random ones: those with the smallest hashes.
FIT_DOCS = 1000
ORDINARY = r"[A-Za-z_-]{8,}"
ALPHABET = 66


def spans(text: str | Column, pattern: str, group: int, least: int) -> Column:
    """Array of ``(start, end)`` in code points of leftmost matches whose group has ``least`` characters or more."""
    text = F.col(text) if isinstance(text, str) else text
    parts = [F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")]
    if group:
        parts.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(state: Column, part: Column) -> Column:
        start = state.at + F.length(part.before)
        end = start + F.length(part.match)
        hit = F.length(part.value if group else part.match) >= least
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(hit, F.concat(state.out, F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(state.out).alias("out"))

    # between n matches lie n + 1 pieces, so lengths alone give the positions
    return F.aggregate(F.arrays_zip(*parts), F.struct(F.lit(0).alias("at"), _none().alias("out")), step, lambda state: state.out)


def _none() -> Column:
    return F.array().cast("array<struct<start:int,end:int>>")


def _long_enough(values: Column, least: int) -> Column:
    return F.filter(values, lambda v: F.length(v) >= least)


def _ranked(found: Column, rank: int, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(s.start.alias("start"), F.lit(rank).alias("rank"), s.end.alias("end"), F.lit(kind).alias("kind")))


def _of_kind(secrets: str, kind: str) -> Column:
    return F.filter(secrets, lambda s: s.kind == kind)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``(text, random)`` from bounded samples of documents.  Only hashes are sorted, never texts."""
    h = F.xxhash64("doc_id", "text")

    def sample(rows: DataFrame) -> DataFrame:
        last = rows.select(h.alias("h")).distinct().orderBy("h").limit(FIT_DOCS).agg(F.max("h")).first()[0]
        return rows.where(h <= F.lit(last)).select("text").distinct()

    telling = reduce(or_, [F.col("text").rlike(p) for p, _, _ in KINDS.values()])
    secrets = [_long_enough(F.regexp_extract_all("text", F.lit(p), F.lit(g)), n) for p, g, n in KINDS.values()]
    random = sample(docs.where(telling)).select(F.explode(F.flatten(F.array(*secrets))).alias("text"), F.lit(True).alias("random"))
    return random.unionByName(sample(docs).select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("text"), F.lit(False).alias("random")))


def fit_ratios(strings: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of every pair of ASCII characters at ``128 * first + second``.

    ``strings`` has ``text`` and ``random``.  Every pair counts once more than it occurs,
    so without any strings all ratios are 0.
    """
    pairs = (
        strings.where(F.length("text") > 1)
        .select("random", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring("text", i, F.lit(2)))).alias("pair"))
        .groupBy("random", "pair").count()
        .where(F.col("pair").rlike(r"^[\x00-\x7F]{2}$"))  # at most 2 * 128 * 128 rows
        .collect()
    )
    counts = {flag: [0] * (128 * 128) for flag in (True, False)}
    for random, pair, n in pairs:
        counts[random][128 * ord(pair[0]) + ord(pair[1])] += n
    rows = {flag: [sum(c[128 * a : 128 * a + 128]) for a in range(128)] for flag, c in counts.items()}
    return [math.log((counts[True][i] + 1) / (rows[True][i // 128] + ALPHABET)) - math.log((counts[False][i] + 1) / (rows[False][i // 128] + ALPHABET))
            for i in range(128 * 128)]


def ratio(text: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of an ASCII string."""
    table = F.from_json(F.lit(json.dumps([round(r, 4) for r in ratios])), "array<double>")
    codes = F.transform(F.split(text, ""), F.ascii)
    return F.aggregate(
        codes, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
        lambda s, c: F.struct(c.alias("last"), (s["sum"] + F.when(s["last"] >= 0, F.get(table, s["last"] * 128 + c)).otherwise(0.0)).alias("sum")),
        lambda s: s["sum"])


def random_stretches(text: Column, ratios: list[float]) -> Column:
    """Array of ``(start, end)`` of the stretches of an ASCII string that ordinary words don't pull below ``MIN_MEAN_RATIO``.

    They begin and end at a slash, an equals sign or an end of the string.  Any part between two
    of these that reaches the mean by itself lies in a stretch, if that is long enough to be scored.
    """
    parts = F.transform(F.split(text, "[/=]", -1), lambda p: F.struct(
        F.length(p).alias("length"), (ratio(p, ratios) - MIN_MEAN_RATIO * F.greatest(F.length(p) - 1, F.lit(0))).alias("surplus")))
    last = F.struct(F.lit(0).alias("length"), F.lit(float("-inf")).alias("surplus"))  # closes the stretch before it

    def step(state: Column, part: Column) -> Column:
        stop, total = state.at + part.length, state.total + part.surplus
        done = F.when(state.end - state.start >= MIN_CANDIDATE, F.concat(state.out, F.array(F.struct(state.start.alias("start"), state.end.alias("end")))))
        start = F.when(state.total > 0, state.start).otherwise(state.at)
        return F.struct(
            (stop + 1).alias("at"), F.when(total < 0, stop + 1).otherwise(start).alias("start"),
            F.when(total < 0, stop + 1).when(part.surplus >= 0, stop).otherwise(state.end).alias("end"),
            F.greatest(total, F.lit(0.0)).alias("total"), F.when(total < 0, F.coalesce(done, state.out)).otherwise(state.out).alias("out"))

    zero = F.struct(*[F.lit(0).alias(n) for n in ("at", "start", "end")], F.lit(0.0).alias("total"), _none().alias("out"))
    return F.aggregate(F.concat(parts, F.array(last)), zero, step, lambda state: state.out)


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Per document ``doc_id`` and ``secrets``, an array of ``(start, rank, end, kind)`` in order.

    Positions count code points, the end is exclusive, and ``rank`` orders kinds.  Strings that only the
    models find have the kind ``random``; of a string that overlaps known ones, the rest is scored.  A string that
    isn't random as a whole, such as a path, is searched for random parts.  Null and empty texts have no
    secrets; repeated rows are searched each; an empty table gives no rows; other columns are ignored.
    """
    # cheap tests first: most texts have neither a telling word nor a long run of key characters
    small = F.lower("text")
    marked = docs.select("doc_id", "text", F.col("text").rlike(CANDIDATE).alias("long"),
                         reduce(or_, [small.contains(w) for w in ASSIGNED]).alias("assigned"))
    named = [_ranked(F.when(F.col("assigned" if kind == "assign" else "long"), spans("text", *rule)).otherwise(_none()), i, kind)
             for i, (kind, rule) in enumerate(KINDS.items())]
    candidates = F.when(F.col("long"), spans("text", CANDIDATE, 0, MIN_CANDIDATE)).otherwise(_none())
    known = marked.select("doc_id", "text", F.concat(*named).alias("known"), candidates.alias("candidates"))

    def value(s: Column) -> Column:
        return F.substring("text", s.start + 1, s.end - s.start)

    def looks_random(s: Column) -> Column:
        least = F.greatest(F.lit(MIN_RATIO), MIN_MEAN_RATIO * (s.end - s.start - 1))
        return (F.size(F.array_distinct(F.split(value(s), ""))) >= MIN_DISTINCT) & (ratio(value(s), ratios) >= least)

    def within(s: Column, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct((s.start + x.start).alias("start"), (s.start + x.end).alias("end")))

    def itself_or(s: Column, smaller: Column) -> Column:
        return F.when(looks_random(s), F.array(F.struct(s.start.alias("start"), s.end.alias("end")))).otherwise(smaller)

    def random_parts(s: Column) -> Column:
        return F.filter(within(s, spans(value(s), PART, 0, MIN_CANDIDATE)), looks_random)

    def random_spans(s: Column) -> Column:
        stretches = within(s, random_stretches(value(s), ratios))
        return itself_or(s, F.flatten(F.transform(stretches, lambda t: itself_or(t, random_parts(t)))))

    def without_known(s: Column) -> Column:
        """The pieces of a string between known secrets, without the separators that joined them."""
        inside = F.array_sort(F.transform(F.filter("known", lambda k: (k.start < s.end) & (s.start < k.end)),
                                          lambda k: F.struct(k.start.alias("start"), k.end.alias("end"))))

        def cut(state: Column, k: Column) -> Column:
            gap = F.substring("text", state.at + 1, k.start - state.at)
            start = state.at + F.length(gap) - F.length(F.ltrim(gap, F.lit("/=")))
            end = k.start - F.length(gap) + F.length(F.rtrim(gap, F.lit("/=")))
            piece = F.when(end - start >= MIN_CANDIDATE, F.array(F.struct(start.alias("start"), end.alias("end"))))
            return F.struct(F.greatest(state.at, k.end).alias("at"), F.concat(state.out, F.coalesce(piece, _none())).alias("out"))

        after = F.array(F.struct(s.end.alias("start"), s.end.alias("end")))
        pieces = F.aggregate(F.concat(inside, after), F.struct(s.start.alias("at"), _none().alias("out")), cut, lambda state: state.out)
        return F.when(F.size(inside) > 0, pieces).otherwise(F.array(s))

    unknown = F.flatten(F.transform("candidates", without_known))
    new = F.flatten(F.transform(unknown, random_spans))
    added = _ranked(new, len(KINDS), "random")
    return known.select("doc_id", F.array_sort(F.concat(F.coalesce("known", F.array()), F.coalesce(added, F.array()))).alias("secrets"))


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts by kind, all spans, and a digest of those of known kinds."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = find_secrets(docs, fit_ratios(labelled_strings(docs)))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *[F.size(_of_kind("secrets", k)).cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
