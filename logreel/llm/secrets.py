"""Find secrets: by their form, and random strings by character Markov models.

Assigned passwords and tokens, access keys and long hexadecimal strings have a
form of their own.  Any other long token is scored by two first-order Markov
models over its characters, one fitted on random strings and one on ordinary
words and identifiers; the sum of log-likelihood ratios decides.

Only SQL functions run on the texts.  The models are tables of at most
``len(ALPHABET) ** 2`` numbers.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logreel.llm import spans as S

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ["assign", "access", "hex", "random"]
LEAST_SCORE = 15.0
PRIOR = 20.0


def with_base_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``assign``, ``access`` and ``hex``: the secrets that their form gives away."""
    t = F.col(text)
    return docs.withColumns({
        "assign": F.filter(S.matches(t, ASSIGN), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 8),
        "access": S.matches(t, ACCESS, F.contains(t, F.lit("AKIA"))),
        "hex": S.matches(t, HEX),
    })


def fit(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs, random against ordinary.

    ``samples`` has ``value`` and ``is_random``.  After a character that a label
    has seldom, its model falls back on how common the next character is at all.
    """
    pairs = samples.select("is_random", "value", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length("value") - 1))).alias("i")).select("is_random", F.substring("value", F.col("i"), F.lit(2)).alias("pair"))
    counts = {(r.is_random, r.pair): r["count"] for r in pairs.groupBy("is_random", "pair").count().where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect()}
    logs = []
    for label in (True, False):
        seen = {b: sum(counts.get((label, a + b), 0) for a in ALPHABET) + 1 for b in ALPHABET}
        share = {b: n / sum(seen.values()) for b, n in seen.items()}
        for a in ALPHABET:
            row = sum(counts.get((label, a + b), 0) for b in ALPHABET)
            logs.append([math.log((counts.get((label, a + b), 0) + PRIOR * share[b]) / (row + PRIOR)) for b in ALPHABET])
    size = len(ALPHABET)
    return [x - y for random, ordinary in zip(logs[:size], logs[size:]) for x, y in zip(random, ordinary)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """How much likelier the random model makes a token than the ordinary one, as a logarithm."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    place = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, F.lit(1)))
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(value) - 1)), F.lit(0.0),
        lambda total, i: total + F.coalesce(F.try_element_at(table, (place(i) - 1) * len(ALPHABET) + place(i + 1)), F.lit(0.0)),
    )


def labelled_samples(found: DataFrame, text: str = "text") -> DataFrame:
    """Training samples from documents with base spans: their secrets, and words of documents without any.

    Known secrets use few alphabets, so each also gives a random string over
    letters of both cases and digits: its SHA-256 digest in base 64.
    """
    values = F.concat(F.transform("assign", lambda s: F.regexp_extract(s["value"], ASSIGN, 1)), F.transform("access", lambda s: s["value"]), F.transform("hex", lambda s: s["value"]))
    secret = found.select(F.explode(values).alias("value")).distinct()
    clean = found.where((F.size("assign") == 0) & (F.size("access") == 0) & (F.size("hex") == 0)).select(text)
    words = clean.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("value"))
    secret = secret.select(F.explode(F.array("value", F.base64(F.unhex(F.sha2("value", 256))))).alias("value"))
    return secret.withColumn("is_random", F.lit(True)).union(words.withColumn("is_random", F.lit(False)))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", ratios: list[float] | None = None) -> DataFrame:
    """All secrets of every whole text: ``key``, ``base`` and ``spans``.

    ``base`` holds the spans of the first three kinds; ``spans`` also those of
    random strings that overlap none of them.  Both are sorted by start, then
    kind, and have ``start``, ``end`` and ``kind``.  Null and empty texts have
    no spans.  Without ``ratios`` the models are fitted on the documents' own
    labelled samples.  Other columns are ignored.
    """
    found = with_base_spans(docs.select(key, text), text)
    if ratios is None:
        ratios = fit(labelled_samples(found, text))
    tokens = F.filter(S.matches(F.col(text), TOKEN), lambda s: randomness(s["value"], ratios) >= LEAST_SCORE)
    base = found.select(key, F.concat(*[S.tagged(F.col(k), k, i) for i, k in enumerate(KINDS[:3])]).alias("base"), tokens.alias("_tokens"))
    more = S.tagged(S.clear_of(F.col("_tokens"), F.col("base")), KINDS[3], 3)
    return base.select(key, S.ordered(F.col("base"), "start", "order").alias("base"), S.ordered(F.concat("base", more), "start", "order").alias("spans"))
